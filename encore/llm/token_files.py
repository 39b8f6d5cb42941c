"""Token ids as Parquet files made for selective reads.

A file holds one row per document: its key, the position of its first token
among its file's, its token count, and its ids as a list column. Small pages
with indexes let a reader of a few documents, or of the counts alone, skip the
rest; row groups are small enough to read one by one. Ids below the dictionary
limit are dictionary-encoded, all other integers as deltas.

Files follow the order of the keys. A small table beside them has the number
of tokens before each file, so any document's place in the whole token stream
is a sum of two numbers.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.llm.text_arrays import slices
from encore.llm.word_tokens import WordEncoder, load

ROW_GROUP_BYTES = 32 << 20
PAGE_BYTES = 256 << 10
LAYOUT = {
    "parquet.writer.version": "v2",  # delta encodings for integers
    "parquet.enable.dictionary": "true",
    "parquet.block.size": str(ROW_GROUP_BYTES),
    "parquet.page.size": str(PAGE_BYTES),
    "parquet.page.row.count.limit": "1000",
    "parquet.dictionary.page.size": str(1 << 20),
    "compression": "zstd",
}


@lru_cache(maxsize=2)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(load(path))


def write(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, key: str = "doc_id", text: str = "text") -> None:
    """Encode every whole text, append ``end_id`` to each document, and write
    the files in ascending order of ``key`` (nulls first) below ``path``.

    A null text counts as empty and has only the end id.
    """
    kind = docs.select(key).schema[0].dataType.simpleString()

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = 0
        for batch in slices(batches, "text"):
            ids, at = _encoder(tokenizer_path).encode(batch.column("text"))
            ids = np.insert(ids.astype(np.int32), at[1:], end_id)
            at = at + np.arange(len(at))
            lists = pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(ids))
            columns = [batch.column("key"), batch.column("part"), pa.array(before + at[:-1]), pa.array(np.diff(at)), lists]
            before += int(at[-1])
            yield pa.RecordBatch.from_arrays(columns, ["key", "part", "start_in_part", "n_tokens", "ids"])

    source = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    ordered = source.repartitionByRange(F.col("key")).sortWithinPartitions("key").withColumn("part", F.spark_partition_id())
    encoded = ordered.mapInArrow(task, f"key {kind}, part int, start_in_part long, n_tokens long, ids array<int>")
    encoded.withColumnRenamed("key", key).write.options(**LAYOUT).parquet(f"{path}/tokens")

    # One row for each file's range of keys, so a single task can add them up.
    spark = docs.sparkSession
    parts = spark.read.parquet(f"{path}/tokens").groupBy("part").agg(F.sum("n_tokens").alias("n_tokens"))
    before = F.sum("n_tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts.select("part", F.coalesce(before, F.lit(0)).alias("tokens_before")).coalesce(1).write.parquet(f"{path}/parts")


def read(spark: SparkSession, path: str) -> DataFrame:
    """The documents below ``path``: key, ``start`` (tokens of all documents
    before it), ``n_tokens`` and ``ids``. Columns that are not used, and pages
    that a filter on the key rules out, are not read."""
    tokens, parts = spark.read.parquet(f"{path}/tokens"), spark.read.parquet(f"{path}/parts")
    joined = tokens.join(parts, "part").withColumn("start", F.col("tokens_before") + F.col("start_in_part"))
    return joined.select(tokens.columns[0], "start", "n_tokens", "ids")


def checksums(tokens: DataFrame) -> DataFrame:
    """``tokens`` with ``ids_crc32``, the unsigned CRC-32 of the ids as
    little-endian 32-bit integers, in place of ``ids``."""
    columns = [c for c in tokens.columns if c != "ids"]

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            at, ids = lists.offsets.to_numpy(), lists.values.to_numpy(zero_copy_only=False).astype("<i4")
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in columns], pa.array(sums, pa.int64())], [*columns, "ids_crc32"])

    return tokens.select(*columns, "ids").mapInArrow(task, tokens.select(*columns).schema.add("ids_crc32", "long"))
