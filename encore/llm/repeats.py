"""Find every window of a fixed length that a table of texts has more than once.

The steps that word and byte deduplication share:

1. Each text picks its anchors (see ``anchors``). An anchor's surroundings hold
   all windows that contain it.
2. Anchors that occur once drop out. Where the surroundings are equal too, all
   their windows repeat, and nothing needs a closer look.
3. Different surroundings of the same anchor may still have some windows in
   common. One text of each is fetched and compared with the others by a
   ``compare`` function. Popular anchors are compared in blocks of bounded
   size, each pair of blocks by itself.
4. What was found for a text's anchors is merged into spans.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.anchors import find_anchors, surroundings
from encore.llm.text_arrays import byte_codes, slices, split_words, text_bytes
from encore.session import fresh_path

SLICE = 1 << 20  # bytes of text at once; where each byte is a symbol, that takes 100 times the memory
BLOCK = 1_000  # different surroundings of one anchor that are compared at once


@dataclass
class Symbols:
    """The symbols of some texts: ``codes`` of each, the number of the ``first``
    of each text, and where each begins and ends in ``data``."""

    codes: np.ndarray
    first: np.ndarray
    data: np.ndarray
    start: np.ndarray
    end: np.ndarray


def as_words(texts: pa.Array) -> Symbols:
    words = split_words(texts)
    return Symbols(words.hashes(), words.first, words.data, words.start, words.end)


def as_bytes(texts: pa.Array) -> Symbols:
    data, first = text_bytes(texts)
    at = np.arange(len(data))
    return Symbols(byte_codes(data), first, data, at, at + 1)


@dataclass(frozen=True)
class Group:
    """Surroundings of whole groups to compare. Row ``i`` has the text
    ``content[i]``, whose anchor begins ``left[i]`` symbols from its start.
    ``group`` is equal for rows to compare, and rows are in order of ``doc``
    within it."""

    group: np.ndarray
    doc: np.ndarray
    left: np.ndarray
    content: pa.Array


Compare = Callable[[Group], tuple[np.ndarray, np.ndarray]]


def _whole_groups(batches: Iterator[pa.RecordBatch], by: list[str], rows: int = 4_000) -> Iterator[pa.Table]:
    """Tables that hold all rows of each group they have, of rows sorted by
    ``by``. A table has about ``rows`` rows, or one group."""
    kept: list[pa.Table] = []
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            kept.append(pa.Table.from_batches([batch.slice(at, rows)]))
            table = pa.concat_tables(kept)
            keys = [table.column(c).to_numpy() for c in by]
            same = np.logical_and.reduce([k == k[-1] for k in keys])
            last = int(np.flatnonzero(~same)[-1]) + 1 if not same.all() else 0
            if last:
                yield table.slice(0, last)
            kept = [table.slice(last)]
    if kept and sum(t.num_rows for t in kept):
        yield pa.concat_tables(kept)


def find_repeats(docs: DataFrame, read: Callable[[pa.Array], Symbols], compare: Compare, window: int, gram: int, earlier: bool, key: str, text: str) -> DataFrame:
    """``key`` and ``spans``: where the symbols stand that are in a repeated
    window. With ``earlier``, a window counts as repeated if a document with a
    smaller key has it, else if it begins at any other place at all.

    ``compare`` gets surroundings and returns how far the repeated windows
    around each anchor reach to its left and right, both 0 for none.
    """
    spark = docs.sparkSession
    source = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("doc"), F.col(text).cast("string").alias("text"))
    kind = source.schema["doc"].dataType.simpleString()

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=SLICE):
            symbols = read(batch.column("text"))
            at, hashes = find_anchors(symbols.codes, symbols.first, window, gram)
            of, left, right, around = surroundings(symbols.codes, symbols.first, at, window, gram)
            numbers = [pa.array(x.astype(np.int32)) for x in (at - symbols.first[of], left, right)]
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(around.view(np.int64)), batch.column("doc").take(pa.array(of)), *numbers], ["anchor", "around", "doc", "at", "left", "right"])

    path = fresh_path(spark, "repeats")
    source.mapInArrow(anchors, f"anchor long, around long, doc {kind}, at int, left int, right int").write.parquet(f"{path}/anchors")
    found = spark.read.parquet(f"{path}/anchors")

    place = F.struct("doc", "at") if not earlier else F.col("doc")
    repeated = (
        found.groupBy("anchor")
        .agg(F.min(place).alias("low"), F.max(place).alias("high"), (F.min("around") != F.max("around")).alias("differs"))
        .where("low != high")
        .select("anchor", "differs")
    )
    found.join(repeated, "anchor").write.parquet(f"{path}/shared")
    shared = spark.read.parquet(f"{path}/shared")

    classes = shared.groupBy("anchor", "around").agg(
        F.min(F.struct("doc", "at", "left", "right")).alias("one"), F.max(F.struct("doc", "at")).alias("other"), F.first("differs").alias("differs")
    )
    reach = _compared(classes.where("differs"), source, read, compare, kind)
    again = F.col("doc") > F.col("one.doc") if earlier else (F.col("one.doc") != F.col("other.doc")) | (F.col("one.at") != F.col("other.at"))

    def span(full: str, part: str) -> Column:
        return F.when(again, F.col(full)).otherwise(F.col(part))

    return (
        shared.drop("differs")
        .join(classes.drop("differs").join(reach, ["anchor", "around"], "left"), ["anchor", "around"])
        .select("doc", (F.col("at") - span("left", "to_left")).alias("from"), (F.col("at") + span("right", "to_right")).alias("to"))
        .where("to > from")
        .groupBy("doc")
        .agg(F.collect_set(F.struct("from", "to")).alias("spans"))
        .withColumnRenamed("doc", key)
    )


def _compared(classes: DataFrame, source: DataFrame, read: Callable[[pa.Array], Symbols], compare: Compare, kind: str) -> DataFrame:
    """``anchor``, ``around``, ``to_left`` and ``to_right``: what ``compare``
    finds for each of ``classes``."""
    peers = Window.partitionBy("anchor")
    block = F.floor((F.row_number().over(peers.orderBy("one.doc", "around")) - 1) / BLOCK).cast("int")
    blocks = F.ceil(F.count(F.lit(1)).over(peers) / BLOCK).cast("int")
    wanted = (
        classes.select("anchor", "around", "one", block.alias("block"), blocks.alias("blocks"))
        .groupBy(F.col("one.doc").alias("doc"))
        .agg(F.collect_list(F.struct("anchor", "around", "block", "blocks", F.col("one.at").alias("at"), F.col("one.left").alias("left"), F.col("one.right").alias("right"))).alias("wanted"))
    )
    names = ["anchor", "around", "block", "blocks", "left"]

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=SLICE):
            symbols = read(batch.column("text"))
            lists = batch.column("wanted")
            of, flat = lists.value_parent_indices().to_numpy(), lists.flatten()
            at = symbols.first[of] + flat.field("at").to_numpy()
            begin = symbols.start[at - flat.field("left").to_numpy()]
            end = symbols.end[at + flat.field("right").to_numpy() - 1]
            data = symbols.data.tobytes()
            content = pa.array([data[a:b] for a, b in zip(begin.tolist(), end.tolist(), strict=True)], pa.binary())
            yield pa.RecordBatch.from_arrays([*[flat.field(n) for n in names], batch.column("doc").take(pa.array(of)), content], [*names, "doc", "content"])

    texts = source.join(wanted, "doc").mapInArrow(fetch, f"anchor long, around long, block int, blocks int, left int, doc {kind}, content binary")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    pairs = texts.select("*", other).withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
    group = ["anchor", "low", "high"]
    pairs = pairs.select(*group, "doc", "around", "left", "content").repartition(*group).sortWithinPartitions(*group, "doc")

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches, group):
            # Rows that repeat a key bring the same surroundings again.
            alike = np.column_stack([table.column(c).to_numpy() for c in (*group, "around")])
            table = table.take(np.sort(np.unique(alike, axis=0, return_index=True)[1]))
            keys = [table.column(c).to_numpy() for c in group]
            new = np.logical_or.reduce([np.diff(k, prepend=k[:1]) != 0 for k in keys])
            content = table.column("content").combine_chunks()
            left, right = compare(Group(np.cumsum(new), table.column("doc").to_numpy(), table.column("left").to_numpy(), content))
            yield from pa.table(
                {"anchor": table.column("anchor"), "around": table.column("around"), "to_left": left.astype(np.int32), "to_right": right.astype(np.int32)}
            ).filter(pa.array(right > 0)).combine_chunks().to_batches()

    reach = pairs.mapInArrow(task, "anchor long, around long, to_left int, to_right int")
    return reach.groupBy("anchor", "around").agg(F.max("to_left").alias("to_left"), F.max("to_right").alias("to_right"))


def mark(spans: pa.Array, first: np.ndarray) -> np.ndarray:
    """Which symbols lie in the spans of their text; a null has none."""
    of, flat = spans.value_parent_indices().to_numpy(), spans.flatten()
    steps = np.zeros(int(first[-1]) + 1, dtype=np.int64)
    for name, step in (("from", 1), ("to", -1)):
        np.add.at(steps, np.minimum(first[of] + flat.field(name).to_numpy(), first[of + 1]), step)
    return np.cumsum(steps[:-1]) > 0


def cut(docs: DataFrame, spans: DataFrame, key: str, text: str, names: tuple[str, ...], apply: Callable[[pa.Array, pa.Array], list[pa.Array]]) -> DataFrame:
    """``key``, the counts ``names`` and the bytes ``kept`` of each document
    once its ``spans`` are removed by ``apply``."""
    kind = docs.select(key).schema[0].dataType.simpleString()
    source = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    joined = source.join(spans.withColumnRenamed(key, "key"), "key", "left")

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column("key"), *apply(batch.column("text"), batch.column("spans"))], ["key", *names, "kept"])

    return joined.mapInArrow(task, f"key {kind}, " + "".join(f"{n} long, " for n in names) + "kept binary").withColumnRenamed("key", key)


def packed(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Binary values that lie one after another in ``data``."""
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(np.ascontiguousarray(offsets, dtype=np.int64)), pa.py_buffer(np.ascontiguousarray(data))]).cast(pa.binary())
