"""Incremental loading: which polled plays are new to the history.

A play is keyed by (listener, second). It is a replay when its key is stored,
late when it is not later than the listener's newest stored play (the
high-water mark), and new otherwise. Loads keep each key's first play in feed
order and, by default, drop late plays.

Only history partitions that can matter are read: keys are checked on the
batch's own play dates (others cannot share a key), and marks are read from recent partitions, reaching further back only for
listeners who have no recent stored plays.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.operators.feed import FEED_ORDER, first_per_key

KEY = ("user_id", "played_at")
LATE_MODES = ("drop", "keep")


def latest_play(history: DataFrame, by: Sequence[str] = ("user_id",)) -> DataFrame:
    """Newest stored play and number of stored plays per listener."""
    return history.groupBy(*by).agg(
        F.max("played_at").alias("latest_played_at"),
        F.count(F.lit(1)).alias("stored_plays"),
    )


def history_since_batch(history: DataFrame, plays: DataFrame) -> DataFrame:
    """History rows on or after the batch's earliest play date.

    The bound is a scalar subquery, so Spark evaluates it first and prunes
    partitions (and Parquet row groups) of the history before scanning.
    """
    earliest = plays.select(F.min("play_date")).scalar()
    return history.where(F.col("play_date") >= earliest)


def history_on_batch_dates(history: DataFrame, plays: DataFrame) -> DataFrame:
    """History rows of the batch's play dates, the only ones that can share a
    key with it. Spark evaluates the set of dates first and reads no other
    partition."""
    dates = plays.select(F.collect_set("play_date")).scalar()
    return history_since_batch(history, plays).where(F.array_contains(dates, F.col("play_date")))


def stored_marks(history: DataFrame) -> DataFrame:
    """Newest stored play per listener, as ``_stored_mark``."""
    return history.groupBy("user_id").agg(F.max("played_at").alias("_stored_mark"))


def marks_for_batch(history: DataFrame, plays: DataFrame) -> DataFrame:
    """Each batch listener's newest stored play, as far as the batch needs it.

    Read in two steps so that old late plays of active listeners do not widen
    the scan. First, history from the earliest of the listeners' newest batch
    dates onwards: a listener with stored plays there has its exact mark
    there, since older partitions hold only earlier plays. Then, only for
    listeners without such plays who also sent older plays, the partitions
    between their oldest batch date and that bound. Any listener left without
    a mark has nothing stored that could make a batch play late.
    """
    spans = plays.groupBy("user_id").agg(
        F.min("play_date").alias("_oldest"), F.max("play_date").alias("_newest")
    )
    recent_from = spans.select(F.min("_newest")).scalar()
    recent = stored_marks(history.where(F.col("play_date") >= recent_from))
    behind = spans.join(recent, "user_id", "left_anti").where(F.col("_oldest") < recent_from)
    older_from = behind.select(F.min("_oldest")).scalar()
    older = stored_marks(
        history.where((F.col("play_date") >= older_from) & (F.col("play_date") < recent_from))
        .join(behind.select("user_id"), "user_id", "left_semi")
    )
    return recent.unionByName(older)


def key_violations(history: DataFrame) -> DataFrame:
    """Keys held by more than one stored row, with their number of rows."""
    counts = history.groupBy(*KEY).agg(F.count(F.lit(1)).alias("copies"))
    return counts.where(F.col("copies") > 1)


def classify_plays(plays: DataFrame, history: DataFrame) -> DataFrame:
    """Distinct batch keys labelled ``replayed``, ``late`` or ``new``."""
    keys = plays.select(*KEY, "play_date").distinct()
    stored = history_on_batch_dates(history, keys).select(*KEY, "play_date").withColumn("_stored", F.lit(True))
    labelled = (
        keys.join(stored, [*KEY, "play_date"], "left")
        .join(marks_for_batch(history, keys), "user_id", "left")
    )
    status = (
        F.when(F.col("_stored").isNotNull(), F.lit("replayed"))
        .when(F.col("played_at") <= F.col("_stored_mark"), F.lit("late"))
        .otherwise(F.lit("new"))
    )
    return labelled.select(*KEY, "play_date", status.alias("status"))


def plays_to_add(plays: DataFrame, history: DataFrame, late: str = "drop", per_poll: bool = False, marks: DataFrame | None = None) -> DataFrame:
    """The plays a load appends, one per key. ``marks`` has each listener's
    newest stored play (``_stored_mark``), if known; else the history tells.

    ``plays`` are valid feed items. With ``per_poll=False`` the whole batch
    is one load: each key's first play in feed order counts. With
    ``per_poll=True`` every poll loads as if alone, in poll order, after the
    stored history and the polls before it; a listener's mark then rises
    with each earlier poll's newest play. ``late="keep"`` keeps plays older
    than the mark as long as their key is not stored.
    """
    if late not in LATE_MODES:
        raise ValueError(f"late must be one of {LATE_MODES}")
    if late == "drop" and marks is None:
        marks = marks_for_batch(history, plays)
    if per_poll and late == "drop":
        poll_newest = plays.groupBy("user_id", "poll_id", "poll_time").agg(F.max("played_at").alias("_poll_newest"))
        earlier = Window.partitionBy("user_id").orderBy("poll_time", "poll_id").rowsBetween(
            Window.unboundedPreceding, -1
        )
        # One mark per poll, so that plays meet it once, and replays, which are
        # most of a poll, are gone before the others are compared.
        earlier_marks = poll_newest.select(
            "user_id", "poll_id", F.max("_poll_newest").over(earlier).alias("_earlier_mark")
        )
        poll_marks = earlier_marks.join(marks, "user_id", "left").select(
            "poll_id", F.greatest("_stored_mark", "_earlier_mark").alias("_mark")
        )
        later = plays.join(poll_marks, "poll_id").where(F.col("_mark").isNull() | (F.col("played_at") > F.col("_mark")))
        candidates = first_per_key(later.drop("_mark"), key=("poll_id", "played_at"), order=("item_pos",))
    else:
        candidates = first_per_key(plays, order=FEED_ORDER)
        if late == "drop":
            candidates = candidates.join(marks, "user_id", "left").where(
                F.col("_stored_mark").isNull() | (F.col("played_at") > F.col("_stored_mark"))
            ).drop("_stored_mark")

    if late == "drop":
        # Every kept play is later than the listener's newest stored play, so
        # none can be stored already; only the marks were read.
        return candidates
    stored_keys = history_on_batch_dates(history, plays).select(*KEY, "play_date")
    return candidates.join(stored_keys, [*KEY, "play_date"], "left_anti")


def not_stored(rows: DataFrame, history: DataFrame, dated: DataFrame | None = None) -> DataFrame:
    """Rows whose key is absent from the history (only the batch's dates are read).
    ``dated`` has the same values of ``play_date``, if they can be had more cheaply
    than from ``rows``, which are else computed once more for them."""
    return rows.join(history_on_batch_dates(history, rows if dated is None else dated).select(*KEY, "play_date"), [*KEY, "play_date"], "left_anti")
