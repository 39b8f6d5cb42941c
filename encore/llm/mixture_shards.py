"""Deal documents into shards that all have the corpus's mixture of sources.

Within its source a document gets a place in a seeded shuffle. That place as a
fraction of the source's size, shifted around by a start of the source's own,
orders the whole corpus, so each stretch of the
order holds every source in proportion. Equal cuts of it are the shards.

Places are counted in two steps. Rows fall into many small ranges of the sort
key, the ranges are counted, and a row's place is the count of all ranges
before its own plus its place inside. No task sorts a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_RANGE = 20_000
HASH_SPAN = 1 << 31


def _places(rows: DataFrame, within: list[str], part: Column, order: list[Column], name: str) -> DataFrame:
    """Add ``name``, each row's place from 0 by ``order`` within ``within``.
    ``part`` numbers ranges of that order."""
    rows = rows.withColumn("_part", part)
    counts = rows.groupBy(*within, "_part").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy(*within).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select(
        *[F.col(c).alias(f"_{c}") for c in within], F.col("_part").alias("_range"),
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"),
    )
    inside = Window.partitionBy(*within, "_part").orderBy(*order)
    same = F.col("_part") == F.col("_range")
    for c in within:
        same &= F.col(c).eqNullSafe(F.col(f"_{c}"))
    return (
        rows.withColumn("_inside", F.row_number().over(inside) - 1)
        .join(before, same)
        .withColumn(name, F.col("_before") + F.col("_inside"))
        .drop("_part", "_inside", "_range", "_before", *[f"_{c}" for c in within])
    )


def mixture_shards(docs: DataFrame, shards: int, seed: int = 7, key: str = "doc_id", source: str = "source", carry: tuple[str, ...] = ()) -> DataFrame:
    """``key``, ``source`` and the columns ``carry`` with ``shard`` (from 0) and ``slot`` (from 0
    without gaps in each shard). Shards differ by one row at most, and so do
    their rows of any one source but for rounding.

    A null source is a source of its own. Rows with a null or repeated key
    are dealt like all others; rows alike in key and source may swap places.
    """
    shuffled = F.pmod(F.xxhash64(F.lit(seed), F.col("key")), F.lit(HASH_SPAN))
    rows = docs.select(F.col(key).alias("key"), F.col(source).alias("source"), F.struct(F.lit(0), *carry).alias("carried")).withColumn("shuffled", shuffled)
    sizes = rows.groupBy("source").agg(F.count(F.lit(1)).alias("in_source"))
    # The window holds one row for each source: its size, not its documents.
    sizes = sizes.withColumn("total", F.sum("in_source").over(Window.partitionBy())).withColumnRenamed("source", "of")
    rows = rows.join(sizes, F.col("source").eqNullSafe(F.col("of"))).drop("of")

    ranges = F.ceil(F.col("in_source") / ROWS_PER_RANGE)
    part = F.floor(F.col("shuffled") * ranges / HASH_SPAN)
    rows = _places(rows, ["source"], part, [F.col("shuffled"), F.col("key")], "place")

    # Each source begins elsewhere, or all sources of one row would meet at 0.5.
    shift = F.pmod(F.xxhash64(F.lit(seed), F.col("source")), F.lit(HASH_SPAN)) / HASH_SPAN
    rows = rows.withColumn("fraction", F.pmod((F.col("place") + 0.5) / F.col("in_source") + shift, F.lit(1.0)))
    part = F.floor(F.col("fraction") * F.ceil(F.col("total") / ROWS_PER_RANGE))
    rows = _places(rows, [], part, [F.col("fraction"), F.col("source"), F.col("key")], "position")

    shard = F.floor(F.col("position") * shards / F.col("total"))
    first = F.ceil(F.col("shard") * F.col("total") / shards)
    return rows.withColumn("shard", shard.cast("int")).select(
        F.col("key").alias(key), F.col("source").alias(source), *[F.col(f"carried.{c}").alias(c) for c in carry], "shard", (F.col("position") - first).cast("long").alias("slot")
    )
