"""Mix sources to target weights, to within a few words of each target.

A source's target may be several times its size or a small part of it. Whole
repeats of the source come first. For the rest, documents are counted by exact
length, and each length gives its share, so that the mix keeps the source's
lengths. The few words still missing are a subset-sum problem: a knapsack over
the lengths that are left finds documents that fill the gap exactly, if any do.
Which documents of a length are taken is decided by a seeded shuffle.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.places import number
from encore.session import fresh_path

GAP = 1 << 16  # words that the knapsack fills at most, or twice the longest document if that is more
SPARE = 2  # copies of each length that are left to the knapsack


def word_count(text: str) -> Column:
    """Words of a text: runs of anything but ASCII white space; 0 for a null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sources: DataFrame, most: int) -> DataFrame:
    """``sources`` (``weight``, ``source_size``) with the ``target`` of each:
    its share by weight of all sizes together, but never over ``most`` times
    its size. What is above that goes to the others by their weights."""
    full = F.col("source_size") * most
    level, held = None, -1
    while True:
        above = F.lit(False) if level is None else full * level[1] <= F.col("weight") * level[0]
        row = sources.agg(
            F.count(F.when(above, 1)).alias("held"), F.sum("source_size").alias("total"),
            F.coalesce(F.sum(F.when(above, full)), F.lit(0)).alias("given"), F.coalesce(F.sum(F.when(~above, F.col("weight"))), F.lit(0)).cast("double").alias("weights"),
        ).first()
        if row.held == held or not row.weights:
            return sources.withColumn("target", F.when(above, full.cast("double")).otherwise(F.col("weight") * level[0] / level[1] if level else F.lit(0.0)))
        held, level = row.held, (float(row.total - row.given), row.weights)


def fill(lengths: np.ndarray, copies: np.ndarray, budget: int) -> np.ndarray:
    """How many of each length to take, at most ``copies``, so that their sum
    is as near to ``budget`` as the knapsack finds. ``lengths`` are distinct
    and positive."""
    total = int((lengths * copies).sum())
    if budget >= total:
        return copies.copy()
    taken = np.maximum((copies.astype(object) * budget // total).astype(np.int64) - SPARE, 0)
    gap, most = budget - int((lengths * taken).sum()), max(GAP, 2 * int(lengths.max()))
    for at in np.argsort(-lengths):
        more = min(int(copies[at] - taken[at]), max(-((most - gap) // int(lengths[at])), 0))
        taken[at] += more
        gap -= more * int(lengths[at])

    # Sums up to the gap and one document beyond. ``by`` has the piece that
    # first reached each sum, so following it back uses no piece twice.
    left = copies - taken
    if gap <= 0 or not left.any():
        return taken
    limit = gap + min(int(lengths[left > 0].min()), gap)
    by = np.full(limit + 1, -1, dtype=np.int32)
    reached = np.zeros(limit + 1, dtype=bool)
    reached[0], pieces = True, []
    for at in np.flatnonzero((left > 0) & (lengths <= limit)):
        rest, size = min(int(left[at]), limit // int(lengths[at])), 1
        while rest and not reached[gap]:
            count = min(size, rest)
            step = count * int(lengths[at])
            new = step + np.flatnonzero(reached[: limit + 1 - step] & ~reached[step:])
            by[new], reached[new] = len(pieces), True
            pieces.append((at, count))
            rest, size = rest - count, 2 * size
    sums = np.flatnonzero(reached)
    at = int(sums[np.argmin(np.abs(sums - gap))])
    while at:
        which, count = pieces[by[at]]
        taken[which] += count
        at -= count * int(lengths[which])
    return taken


def mix(docs: DataFrame, weights: DataFrame, most: int = 3, seed: int = 11, key: str = "doc_id", source: str = "source", size: str = "size") -> DataFrame:
    """``key``, ``size``, ``source_size``, ``target`` and ``taken`` of each row
    of ``docs``: how many words the mix takes from it, repeats counted. That is
    a whole multiple of its size, ``most`` times at the most.

    ``weights`` has a ``weight`` for each ``source`` (null for rows without
    one); sources not in it get nothing. Rows with a null or repeated key are
    documents like all others. Empty documents give nothing, and a source of
    only empty ones has the target 0.

    One task sees the distinct lengths of one source, never its documents. A
    source of ``n`` words has fewer than ``sqrt(2 * n)`` distinct lengths.
    """
    spark, path = docs.sparkSession, fresh_path(docs.sparkSession, "mix")
    rows = docs.select(F.col(key).alias("key"), F.col(source).alias("source"), F.col(size).cast("long").alias("size"))
    rows.withColumn("shuffled", F.xxhash64(F.lit(seed), "key")).write.parquet(f"{path}/sizes")
    rows = spark.read.parquet(f"{path}/sizes")

    lengths = rows.groupBy("source", "size").agg(F.count(F.lit(1)).alias("copies"))
    sizes = lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("source_size"))
    weighted = sizes.join(weights.select(F.col("source").alias("_source"), "weight"), F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")
    weighted.withColumn("weight", F.coalesce("weight", F.lit(0))).write.parquet(f"{path}/weights")
    targets(spark.read.parquet(f"{path}/weights"), most).write.parquet(f"{path}/targets")
    aims = spark.read.parquet(f"{path}/targets").withColumnRenamed("source", "of")

    def one_source(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("size")  # so that reruns choose alike
        target, whole = float(part["target"].iloc[0]), int(part["source_size"].iloc[0])
        repeats = min(int(target // whole), most) if whole else 0
        used = part["size"].to_numpy() > 0
        chosen = np.zeros(len(part), dtype=np.int64)
        if whole and repeats < most:
            chosen[used] = fill(part["size"].to_numpy()[used], part["copies"].to_numpy()[used], round(target - repeats * whole))
        return pd.DataFrame({"of": part["of"], "length": part["size"], "source_size": whole, "target": target, "repeats": repeats, "chosen": chosen})

    joined = lengths.join(aims, F.col("source").eqNullSafe(F.col("of"))).select("of", "size", "copies", "source_size", "target")
    kind = rows.schema["source"].dataType.simpleString()
    joined.groupBy("of").applyInPandas(one_source, f"of {kind}, length long, source_size long, target double, repeats long, chosen long").write.parquet(f"{path}/plan")
    plan = spark.read.parquet(f"{path}/plan")

    placed = number(rows, ["source", "size"], ["shuffled", "key"], f"{path}/placed")
    same = F.col("source").eqNullSafe(F.col("of")) & (F.col("size") == F.col("length"))
    taken = F.col("size") * (F.col("repeats") + (F.col("place") < F.col("chosen")).cast("long"))
    return placed.join(plan, same).select(F.col("key").alias(key), "size", "source_size", "target", taken.alias("taken"))
