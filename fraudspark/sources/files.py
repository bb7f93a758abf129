"""File sources and sinks: CSV exports, Parquet tables, row counts.

Writes replace their target (``overwrite``), so a rerun leaves the same
table as one run; appends are explicit.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


#: Quotes inside a quoted field are doubled, and spaces at its edges are kept.
CSV_TEXT = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False}


@contextmanager
def case_sensitive(spark: SparkSession) -> Iterator[None]:
    """Tell column names apart that differ only in case, while a table is written."""
    before = spark.conf.get("spark.sql.caseSensitive")
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.caseSensitive", before)


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None,
             header: bool = True) -> DataFrame:
    """Read a CSV export with a header, keeping every column.

    A field in double quotes may hold commas, and a doubled quote inside it is
    one quote character.  With a declared ``schema`` columns are found by their
    names in the header, and a missing one is an error; without one, types are inferred (avoid on large
    inputs: inference reads the data).
    """
    reader = (spark.read.option("header", header).option("quote", '"')
              .option("escape", '"').option("multiLine", False))
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    if not header:
        return reader.schema(schema).csv(path)
    names = reader.csv(path).columns  # reads one header line
    missing = set(schema.names) - set(names)
    if missing:
        raise ValueError(f"{path} has no column {', '.join(sorted(missing))}")
    in_file_order = StructType([schema[n] if n in schema.names else StructField(n, StringType())
                                for n in names])
    return reader.schema(in_file_order).csv(path).select(*schema.names)


def read_csv_exports(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read a folder of CSV exports whose files may order their columns differently.

    Fields may hold line breaks, so a file is read by one task.  Columns are
    found by the names in each file's header; a file that lacks one of
    ``schema`` is an error.  Only an empty field becomes NULL.
    """
    first_block = F.col("_metadata.file_block_start") == 0
    headers = spark.read.text(folder).where(first_block) \
        .groupBy(F.col("_metadata.file_path").alias("file")).agg(F.first("value").alias("header"))
    files: dict[tuple[str, ...], list[str]] = {}
    for row in headers.collect():
        names = tuple(next(csv.reader([row["header"].removeprefix("\ufeff")])))
        files.setdefault(names, []).append(unquote(row["file"]))
    parts = []
    for names, paths in files.items():
        missing = set(schema.names) - set(names)
        if missing:
            raise ValueError(f"{paths[0]} has no column {', '.join(sorted(missing))}")
        in_file_order = StructType([schema[n] if n in schema.names else StructField(n, StringType())
                                    for n in names])
        parts.append(spark.read.schema(in_file_order).options(
            header=True, multiLine=True, mode="FAILFAST", **CSV_TEXT).csv(paths)
            .select(*schema.names))
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)


def write_table(df: DataFrame, target: str, mode: str = "overwrite",
                fmt: str = "parquet") -> None:
    """Write ``df`` to a folder table, replacing it by default.

    ``target`` is a path; names without a slash are taken as catalog tables.
    CSV files have a header and keep every character of names and texts.
    """
    writer = df.write.mode(mode).format(fmt)
    if fmt == "csv":
        with case_sensitive(df.sparkSession):
            writer.options(header=True, **CSV_TEXT).save(target)
        return
    if "/" in target or ":" in target:
        writer.save(target)
    else:
        writer.saveAsTable(target)


def read_written(spark: SparkSession, target: str, fmt: str = "parquet") -> DataFrame:
    """Read back a table written by ``write_table``."""
    if "/" in target or ":" in target:
        reader = spark.read.format(fmt)
        if fmt == "csv":
            reader = reader.option("header", True)
        return reader.load(target)
    return spark.table(target)


def row_counts(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Rows in each named table, as (table, rows), one aggregation per table."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows")
             for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
