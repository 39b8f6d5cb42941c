"""Feed inspection jobs: scanning polls, rejected items, batch figures.

These read the poll feed and the stored history without writing anything;
they are what a load would do, shown as tables for monitoring.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import feed as feed_ops
from encore.operators import incremental, payloads
from encore.sources import tables


def _items(spark: SparkSession, tables_dir: str) -> DataFrame:
    scanned = feed_ops.scan_play_feed(tables.play_feed(spark, tables_dir))
    return feed_ops.as_feed_items(scanned)


def scan_play_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per polled item, read with the declared nested schema."""
    return feed_ops.scan_play_feed(tables.play_feed(spark, tables_dir))


def scan_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored history, every row, with its declared column types."""
    return tables.listening_history(spark, tables_dir)


def rejected_feed_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Polled items that cannot load: play time missing or unparseable."""
    return feed_ops.rejected_items(_items(spark, tables_dir))


def flatten_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid polled item as a history-shaped row, before deduplication."""
    plays = feed_ops.valid_plays(_items(spark, tables_dir))
    return feed_ops.flatten_plays(plays, tables.artists(spark, tables_dir))


def dedupe_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One polled play per listener and second, the first in feed order."""
    return feed_ops.dedupe_batch(feed_ops.valid_plays(_items(spark, tables_dir)))


def latest_play(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listener's newest stored play: the load's high-water mark."""
    return incremental.latest_play(tables.listening_history(spark, tables_dir))


def history_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listener-seconds held by more than one stored row; none when clean."""
    return incremental.key_violations(tables.listening_history(spark, tables_dir))


def _polled_listeners(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.play_feed(spark, tables_dir).select("user_id").distinct()


def classify_feed_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listener: distinct polled plays that are replays, late or new,
    and the number of unusable items."""
    items = _items(spark, tables_dir)
    history = tables.listening_history(spark, tables_dir)
    labelled = incremental.classify_plays(feed_ops.valid_plays(items), history)
    status = F.col("status")
    counts = labelled.groupBy("user_id").agg(
        F.count(F.when(status == "replayed", 1)).alias("replayed"),
        F.count(F.when(status == "late", 1)).alias("late"),
        F.count(F.when(status == "new", 1)).alias("new_plays"),
    )
    invalid = feed_ops.rejected_items(items).groupBy("user_id").agg(F.count(F.lit(1)).alias("invalid"))
    result = _polled_listeners(spark, tables_dir).join(counts, "user_id", "left").join(invalid, "user_id", "left")
    return result.select(
        "user_id",
        *[F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c) for c in ("replayed", "late", "new_plays", "invalid")],
    )


def inserted_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per polled listener, how many plays one batch load of the whole feed
    adds: first per second in feed order, not stored, later than the mark."""
    plays = feed_ops.valid_plays(_items(spark, tables_dir))
    added = incremental.plays_to_add(plays, tables.listening_history(spark, tables_dir))
    counts = added.groupBy("user_id").agg(F.count(F.lit(1)).alias("inserted"))
    result = _polled_listeners(spark, tables_dir).join(counts, "user_id", "left")
    return result.select("user_id", F.coalesce(F.col("inserted"), F.lit(0).cast("long")).alias("inserted"))


def payload_rejections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected poll responses per reason (missing, empty, malformed,
    no_items), with the number of bodies and of listeners affected; the
    quarantine's monitoring figures."""
    parsed = payloads.parse_bodies(tables.feed_payloads(spark, tables_dir))
    return payloads.rejected_bodies(parsed).groupBy("reason").agg(
        F.count(F.lit(1)).alias("bodies"),
        F.countDistinct("user_id").alias("listeners"),
    )
