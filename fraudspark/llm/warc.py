"""Write web pages to WARC archives, and read archives back.

Pages are sorted by id and cut into shards of about equal size.  Each shard is
written by one task, which starts a new file whenever the current one has
reached its compressed size.  What a file holds depends only on the pages, so
a task that runs again writes the same bytes under the same name.

A file is written under a temporary name and renamed when complete.  The
manifest, a table with the name, size and digest of every file, is written
last; readers open only files that it lists, so leftovers of a failed task or
job are never read.

Of pages with equal payloads, the first gets a ``response`` record and the
others ``revisit`` records that refer to it.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
import zlib
from collections.abc import Callable, Iterator
from typing import BinaryIO

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fraudspark.llm.columns import col, read, text_or_empty
from fraudspark.operators.ordering import running_before
from fraudspark.session import fresh_path, materialize

#: Payload bytes of one shard, and compressed bytes at which a file ends.
SHARD_BYTES = 64 << 20
FILE_BYTES = 32 << 20
#: Shorter payloads are always stored, as a reference would save nothing.
LEAST_REVISIT_BYTES = 100
#: The date of all records, so that a rerun writes the same bytes.
RECORD_DATE = "2025-01-01T00:00:00Z"

FILES = "file string, records long, bytes long, sha256 string"
RECORDS = pa.schema([
    ("record_id", pa.string()), ("url", pa.string()), ("record_type", pa.string()),
    ("refers_to", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
    ("payload", pa.binary())])


def _record(row: dict, refers_to: int | None) -> bytes:
    """One record as a gzip member of its own."""
    payload = row["payload"] if refers_to is None else b""
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{row['id']}>",
        f"WARC-Date: {RECORD_DATE}",
        f"WARC-Payload-Digest: sha256:{hashlib.sha256(row['payload']).hexdigest()}",
        f"WARC-Payload-Length: {len(row['payload'])}",
        f"WARC-Block-Digest: sha256:{hashlib.sha256(payload).hexdigest()}",
        "Content-Type: text/html; charset=utf-8",
        f"Content-Length: {len(payload)}",
    ]
    if row["url"]:
        head.append("WARC-Target-URI: " + "".join(row["url"].split()))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    block = "\r\n".join(head).encode() + b"\r\n\r\n" + payload + b"\r\n\r\n"
    squeeze = zlib.compressobj(6, zlib.DEFLATED, 31)
    return squeeze.compress(block) + squeeze.flush()


class _ArchiveFile:
    """A file that appears under its name only once it is complete."""

    def __init__(self, folder: str, name: str):
        self._store, root = fs.FileSystem.from_uri(folder)
        self._name, self._path = name, f"{root}/{name}"
        self._temporary = f"{root}/_{name}.{uuid.uuid4().hex}"
        self._out = self._store.open_output_stream(self._temporary, compression=None)
        self._digest = hashlib.sha256()
        self.records = self.bytes = 0

    def add(self, record: bytes) -> None:
        self._out.write(record)
        self._digest.update(record)
        self.records += 1
        self.bytes += len(record)

    def commit(self) -> tuple[str, int, int, str]:
        self._out.close()
        self._store.move(self._temporary, self._path)
        return self._name, self.records, self.bytes, self._digest.hexdigest()


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", shard_bytes: int = SHARD_BYTES,
                   file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write one record per row of ``pages`` to ``folder`` and return the manifest.

    ``folder`` is new, a URI that every executor can write to.  Ids are
    integers; rows with a NULL id come first and are never referred to.  A
    NULL payload counts as empty.  Rows that repeat an id each get a record.
    """
    payload = F.encode(text_or_empty(html_col), "utf-8")
    digests = materialize(pages.select(
        col(id_col).cast("long").alias("id"), F.octet_length(payload).cast("long").alias("size"),
        F.sha2(payload, 256).alias("digest")), "page_digests")
    firsts = materialize(
        digests.where(F.col("size") >= LEAST_REVISIT_BYTES).groupBy("digest")
        .agg(F.min("id").alias("refers_to"), F.count(F.lit(1)).alias("copies"))
        .where("copies > 1").select("digest", "refers_to"), "repeated_payloads")
    in_shard = _shard_of(_first_ids(digests, shard_bytes))
    revisits = digests.join(firsts, "digest").where("id <> refers_to") \
        .select("id", "refers_to").distinct().withColumn("shard", in_shard(F.col("id")))
    rows = pages.select(col(id_col).cast("long").alias("id"),
                        col(url_col).cast("string").alias("url"), payload.alias("payload")) \
        .withColumn("shard", in_shard(F.col("id")))

    def write(key: tuple, of_shard: pa.Table, references: pa.Table) -> pa.Table:
        refers_to = dict(zip(references["id"].to_pylist(), references["refers_to"].to_pylist()))
        order = of_shard.sort_by([("id", "ascending"), ("payload", "ascending"),
                                  ("url", "ascending")])
        files, out = [], None
        for batch in order.to_batches(max_chunksize=256):
            for row in batch.to_pylist():
                out = out or _ArchiveFile(folder, f"{key[0].as_py():08d}-{len(files):04d}.warc.gz")
                out.add(_record(row, refers_to.get(row["id"])))
                if out.bytes >= file_bytes:
                    files.append(out.commit())
                    out = None
        if out:
            files.append(out.commit())
        return pa.table([pa.array(v) for v in zip(*files)],
                        names=["file", "records", "bytes", "sha256"])

    if "://" not in folder:
        folder = "file://" + folder.removeprefix("file:")
    fs.FileSystem.from_uri(folder)[0].create_dir(fs.FileSystem.from_uri(folder)[1])
    rows.groupBy("shard").cogroup(revisits.groupBy("shard")).applyInArrow(write, FILES) \
        .write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.parquet(f"{folder}/manifest")


def _first_ids(sizes: DataFrame, shard_bytes: int) -> np.ndarray:
    """The smallest id of every shard but the first.

    These are one integer for each shard, so a driver holds those of any
    corpus.  Sizes are summed within ranges of ids, and the ranges in order.
    """
    by_id = sizes.where("id IS NOT NULL").groupBy("id").agg(F.sum("size").alias("size"))
    summed = running_before(by_id, ["id"], "size", output="before", rows_per_bucket=50_000)
    shards = summed.groupBy(F.expr(f"before div {shard_bytes}").alias("shard")) \
        .agg(F.min("id").alias("first_id"))
    return np.sort(np.array([r["first_id"] for r in shards.collect()], np.int64))[1:]


def _shard_of(first_ids: np.ndarray) -> Callable:
    @F.pandas_udf("int")
    def shard(ids: pd.Series) -> pd.Series:
        known = ids.fillna(np.iinfo(np.int64).min).astype("int64")
        return pd.Series(np.searchsorted(first_ids, known, side="right"))

    return shard


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """The records of all files in the manifest of ``folder``.

    ``payload`` is NULL for revisits, and for all records without
    ``payloads``.  A payload that does not have its digest is an error.
    """
    if "://" not in folder:
        folder = "file://" + folder.removeprefix("file:")
    manifest = spark.read.parquet(f"{folder}/manifest")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                with gzip.open(store.open_input_stream(f"{root}/{name}", compression=None)) as file:
                    yield from _in_batches(_parse(file, payloads))

    files = manifest.select("file")
    return files.repartition(max(1, files.count()), "file").mapInArrow(
        records, from_arrow_schema(RECORDS))


def _parse(file: BinaryIO, payloads: bool) -> Iterator[dict]:
    while version := file.readline():
        if version != b"WARC/1.1\r\n":
            raise ValueError(f"not a WARC record: {version[:40]!r}")
        head = dict(line.rstrip(b"\r\n").decode().split(": ", 1)
                    for line in iter(file.readline, b"\r\n"))
        block = file.read(int(head["Content-Length"]))
        file.read(4)
        if hashlib.sha256(block).hexdigest() != head["WARC-Block-Digest"].removeprefix("sha256:"):
            raise ValueError(f"damaged record: {head['WARC-Record-ID']}")
        response = head["WARC-Type"] == "response"
        yield {"record_id": head["WARC-Record-ID"], "url": head.get("WARC-Target-URI"),
               "record_type": head["WARC-Type"], "refers_to": head.get("WARC-Refers-To"),
               "payload_bytes": int(head["WARC-Payload-Length"]),
               "payload_digest": head["WARC-Payload-Digest"].removeprefix("sha256:"),
               "payload": block if response and payloads else None}


def _in_batches(rows: Iterator[dict], most_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    batch: list[dict] = []
    held = 0
    for row in rows:
        batch.append(row)
        held += len(row["payload"] or b"") + 200
        if held >= most_bytes:
            yield pa.RecordBatch.from_pylist(batch, RECORDS)
            batch, held = [], 0
    if batch:
        yield pa.RecordBatch.from_pylist(batch, RECORDS)


def page_id(urn: str) -> Column:
    """The id in a record's name; NULL for a page without one."""
    return F.regexp_extract(urn, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, then list the records that the archives hold."""
    folder = fresh_path(spark, "page_archives")
    write_archives(read(spark, data_dir, "pages"), folder)
    return read_archives(spark, folder, payloads=False).select(
        page_id("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page_id("refers_to").alias("refers_to"))
