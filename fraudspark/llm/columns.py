"""Keep a table's own columns apart from the columns an operator adds."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

#: The white space that separates words: space, tab, line feed, vertical tab,
#: form feed and carriage return.
SPACES = r"[\x20\x09-\x0D]+"
NON_SPACES = r"[^\x20\x09-\x0D]+"


def col(name: str) -> Column:
    """A column by its exact name, dots included."""
    return F.col("`" + name.replace("`", "``") + "`")


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def text_or_empty(name: str) -> Column:
    return F.coalesce(col(name).cast("string"), F.lit(""))


def pack_row(df: DataFrame) -> Column:
    """All columns of ``df`` as one struct, so that added names cannot clash."""
    return F.struct(*[col(c) for c in df.columns])


def unpack_row(row: str, columns: Iterable[str], added: dict[str, Column]) -> list[Column]:
    """The packed columns, then the added ones; an added column replaces an
    input column of the same name (compared without case, as Spark does)."""
    taken = {name.lower() for name in added}
    return [F.col(row).getField(c).alias(c) for c in columns if c.lower() not in taken] + \
        [value.alias(name) for name, value in added.items()]


def add_from_texts(docs: DataFrame, text_col: str, added: str,
                   start: Callable[[], Callable[[bytes], tuple]],
                   keep: Iterable[str] | None = None) -> DataFrame:
    """Columns that Python computes from each whole text, in UTF-8.

    ``start`` runs once per task and returns the function from a text to the
    values of the columns that ``added`` declares.  A NULL text counts as
    empty.  ``keep`` names the columns of ``docs`` to return, by default all;
    an added column replaces one of the same name.
    """
    kept = list(docs.columns if keep is None else keep)
    places = [f"kept{i}" for i in range(len(kept))]
    inner = docs.select(text_or_empty(text_col).cast("binary").alias("text"),
                        *[col(c).alias(p) for c, p in zip(kept, places)])
    new = T.StructType.fromDDL(added)
    # Found names are numbered too: a kept column may have the same name.
    found = [T.StructField(f"new{i}", f.dataType) for i, f in enumerate(new)]
    schema = T.StructType([*inner.schema.fields[1:], *found])
    arrow_types = [to_arrow_type(f.dataType) for f in new]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            rows = [compute(text) for text in batch.column(0).to_pylist()]
            values = zip(*rows) if rows else [()] * len(arrow_types)
            yield pa.record_batch(
                [*batch.columns[1:], *[pa.array(v, t) for v, t in zip(values, arrow_types)]],
                names=schema.names)

    taken = {f.name.lower() for f in new}
    return inner.mapInArrow(add, schema).select(
        *[F.col(p).alias(c) for c, p in zip(kept, places) if c.lower() not in taken],
        *[F.col(f"new{i}").alias(f.name) for i, f in enumerate(new)])
