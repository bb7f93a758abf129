"""Relational database source and sink over JDBC.

Writes insert in batches from every partition in parallel; reads either a
whole table, split into parallel range scans on a numeric column, or the
result of a query that the database itself runs (so filters and aggregates
execute there).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "overwrite",
               batch_size: int = 50_000, properties: dict[str, str] | None = None,
               column_types: str | None = None) -> None:
    """Bulk-insert ``df`` into ``table``; ``overwrite`` replaces earlier loads.

    ``column_types`` (e.g. ``"category VARCHAR(64)"``) sets database column
    types where the defaults do not suit.
    """
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table) \
        .option("batchsize", batch_size).mode(mode)
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()


def read_jdbc(spark: SparkSession, url: str, table: str | None = None,
              query: str | None = None, partition_column: str | None = None,
              lower_bound: int | None = None, upper_bound: int | None = None,
              num_partitions: int | None = None, fetch_size: int = 10_000,
              properties: dict[str, str] | None = None) -> DataFrame:
    """Read a table (optionally in parallel ranges of a numeric column) or a query."""
    if (table is None) == (query is None):
        raise ValueError("give exactly one of table or query")
    reader = spark.read.format("jdbc").option("url", url).option("fetchsize", fetch_size) \
        .option("preferTimestampNTZ", True)
    if table is not None:
        reader = reader.option("dbtable", table)
        if partition_column is not None:
            reader = (reader.option("partitionColumn", partition_column)
                      .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                      .option("numPartitions",
                              num_partitions or spark.sparkContext.defaultParallelism))
    else:
        reader = reader.option("query", query)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()
