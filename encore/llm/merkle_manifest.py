"""A manifest that proves every row of a dataset by one hash.

Each row's hash is a leaf. Runs of neighbouring leaves are hashed together, and
so on until each group of rows (a source, say) has one hash, and then until the
whole dataset has one, the root. A row is proved by the hashes of its siblings
on every level: folding them into its own hash must give the root. Whoever has
the root can so check any row without the others.

On every level the first node of each run computes the places of its siblings
and joins them there, which gives the nodes of the next level. No task holds
more than one run, so a group may be of any size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.places import number
from encore.session import fresh_path

ARITY = 16
DIGEST = 64  # characters of a hash

_PATH = "array<struct<left:string,right:string>>"


def leaf(columns: Sequence[Column | str]) -> Column:
    """A row's hash: SHA-256 of its values one after another, each as its
    length in bytes, a colon and the value as text; ``-`` for a null."""

    def field(column: Column | str) -> Column:
        value = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(field, columns)).cast("binary"), 256)


def _runs(level: DataFrame, arity: int) -> DataFrame:
    """The runs of a level's unfinished trees: ``tree``, ``run``, ``nodes`` of
    the next level, and ``items``, the run's hashes and rows in order."""
    nodes = level.where("nodes > 1").select("tree", "nodes", "place", "digest", "row")
    heads = nodes.where(F.col("place") % arity == 0)
    asked = heads.select("tree", F.col("place").alias("head"), F.explode(F.sequence(F.lit(1), F.lit(arity - 1))).alias("slot"))
    siblings = asked.withColumn("place", F.col("head") + F.col("slot")).join(nodes, ["tree", "place"])
    run = ["tree", "nodes", "head", "slot", "digest", "row"]
    joined = siblings.select(*run).union(heads.withColumn("head", F.col("place")).withColumn("slot", F.lit(0)).select(*run))
    return joined.groupBy("tree", (F.col("head") / arity).cast("long").alias("run"), F.ceil(F.col("nodes") / arity).alias("nodes")).agg(
        F.sort_array(F.collect_list(F.struct("slot", "digest", "row"))).alias("items")
    )


def _grow(leaves: DataFrame, arity: int, path: str) -> tuple[list[DataFrame], DataFrame]:
    """The runs of each level, stored below ``path``, and the top of each tree:
    ``tree``, its ``height``, and its last node."""
    spark = leaves.sparkSession
    most = leaves.agg(F.max("nodes")).first()[0] or 0
    levels, tops, level = [], leaves.where("nodes = 1").withColumn("height", F.lit(0)), leaves
    while most > 1:
        _runs(level, arity).write.parquet(f"{path}/{len(levels)}")
        levels.append(spark.read.parquet(f"{path}/{len(levels)}"))
        digest = F.sha2(F.array_join("items.digest", "").cast("binary"), 256)
        level = levels[-1].select("tree", "nodes", F.col("run").alias("place"), digest.alias("digest"), F.lit(None).cast(leaves.schema["row"].dataType).alias("row"))
        tops = tops.unionByName(level.where("nodes = 1").withColumn("height", F.lit(len(levels))))
        most = -(-most // arity)
    return levels, tops


def _descend(levels: list[DataFrame], tops: DataFrame, arity: int) -> DataFrame:
    """``digest``, ``row``, ``path`` and ``above`` of every leaf. ``tops`` has
    the top of each tree, with the path and the hashes ``above`` it."""
    columns = ["tree", "place", "digest", "row", "path", "above"]
    found = tops.where(F.col("height") == len(levels)).select(*columns)
    for height in reversed(range(len(levels))):
        above = found.select("tree", F.col("place").alias("run"), "path", "above")
        nodes = levels[height].join(above, ["tree", "run"]).withColumn("all", F.array_join("items.digest", ""))
        nodes = nodes.select("tree", "run", "path", "above", "all", F.posexplode("items").alias("slot", "item"))
        left = F.expr(f"substring(all, 1, slot * {DIGEST})")
        right = F.expr(f"substring(all, (slot + 1) * {DIGEST} + 1)")
        step = F.array(F.struct(left.alias("left"), right.alias("right")))
        place = F.col("run") * arity + F.col("slot")
        below = nodes.select("tree", place.alias("place"), "item.digest", "item.row", F.concat(step, "path").alias("path"), "above")
        found = below.union(tops.where(F.col("height") == height).select(*columns))
    return found


def prove(rows: DataFrame, group: str = "source", key: str = "doc_id", digest: str = "leaf", carry: Sequence[str] = ()) -> DataFrame:
    """``key``, ``digest`` and the columns ``carry`` of each row, with the hash
    of its group (``subroot``), that of all rows (``root``), and its ``path``:
    on each level the hashes to the left and right of its own.

    A group's leaves are in ascending order of ``key``; groups are in order of
    their names as UTF-8 bytes. Null keys and the null group come first. Rows
    with the same key are ordered by their hashes, so the root never depends on
    how rows are stored. An empty table has no proofs.
    """
    spark, path = rows.sparkSession, fresh_path(rows.sparkSession, "manifest")
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = rows.select(tree.alias("tree"), F.col(key).alias("key"), F.col(digest).alias("digest"), F.struct(F.col(key).alias("key"), *[F.col(c).alias(f"c{n}") for n, c in enumerate(carry)]).alias("row"))
    leaves.write.parquet(f"{path}/leaves")  # so that texts are read once
    placed = number(spark.read.parquet(f"{path}/leaves"), ["tree"], ["key", "digest"], f"{path}/placed").withColumnRenamed("in_group", "nodes")
    low, subroots = _grow(placed.select("tree", "nodes", "place", "digest", "row"), ARITY, f"{path}/low")

    groups = subroots.select(F.lit("").alias("all"), "tree", "digest", F.struct("tree", "height", F.col("place").alias("top"), F.col("row").alias("lone")).alias("row"))
    placed = number(groups, ["all"], ["tree"], f"{path}/groups")
    high, root = _grow(placed.select(F.col("all").alias("tree"), F.col("in_group").alias("nodes"), "place", "digest", "row"), ARITY, f"{path}/high")

    start = root.withColumn("path", F.array().cast(_PATH)).withColumn("above", F.col("digest"))
    tops = _descend(high, start, ARITY).select(
        "row.tree", "row.height", F.col("row.top").alias("place"), "digest", F.col("row.lone").alias("row"), "path",
        F.struct(F.col("digest").alias("subroot"), F.col("above").alias("root")).alias("above"),
    )
    return _descend(low, tops, ARITY).select(
        F.col("row.key").alias(key), F.col("digest").alias(digest), *[F.col(f"row.c{n}").alias(c) for n, c in enumerate(carry)], "above.subroot", "above.root", "path"
    )


def siblings_digest(path: str = "path") -> Column:
    """One hash for all the siblings in a proof."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), "").cast("binary"), 256)


def fold(digest: str, path: str = "path") -> Column:
    """The root that a row with the hash ``digest`` has by the proof ``path``.
    It differs from the manifest's root if the row was changed."""
    return F.aggregate(path, F.col(digest), lambda own, step: F.sha2(F.concat(step["left"], own, step["right"]).cast("binary"), 256))
