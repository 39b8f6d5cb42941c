"""Listening reports: windows, top songs, artists and genres.

Each report is one partial-plus-final aggregation followed by a top-k, so it
reads the needed columns once and shuffles only pre-aggregated groups.
Ranks break ties on the group columns ascending, nulls last, so every report
is deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions.time import DEFAULT_ZONE, local_month_and_hour, timestamp_literal, window_cutoff
from encore.functions.units import seconds_to_hms
from encore.operators.ranking import recent_plays, top_k


def trailing_window(
    history: DataFrame,
    as_of: datetime,
    days: int = 30,
    zone: str = DEFAULT_ZONE,
    exact: bool = False,
) -> DataFrame:
    """Plays from the window start onwards, with no upper bound.

    The cutoff is a constant, so the filter reaches the Parquet scan and a
    bound on ``play_date`` prunes whole partitions of the history.
    """
    cutoff = window_cutoff(as_of, days, zone, exact)
    return history.where(
        (F.col("play_date") >= F.lit(cutoff.date())) & (F.col("played_at") >= timestamp_literal(cutoff))
    )


def _figures(rows: DataFrame) -> tuple[Column, Column]:
    """Plays and listening time of ``rows``, which are plays, or totals of
    plays with the columns ``streams`` and ``total_time``."""
    totals = "streams" in rows.columns
    streams = F.sum("streams") if totals else F.count(F.lit(1))
    return streams.alias("streams"), F.sum("total_time" if totals else "duration_seconds").alias("total_time")


def song_totals(history: DataFrame, by: Sequence[str] = (), also: Sequence[str] = ()) -> DataFrame:
    """Plays and summed seconds per (artist, title) and the columns ``also``; a
    null is its own group. Every top report can be made from such totals."""
    return history.groupBy(*by, "artist_name", "track_name", *also).agg(*_figures(history))


def top_songs(history: DataFrame, k: int = 50, by: Sequence[str] = ()) -> DataFrame:
    """Most played (artist, title) pairs with plays and listening time."""
    order = [
        F.col("streams").desc(),
        F.col("artist_name").asc_nulls_last(),
        F.col("track_name").asc_nulls_last(),
    ]
    ranked = top_k(song_totals(history, by), order, k, by)
    return ranked.select(
        *by, "rank", "artist_name", "track_name", "streams", "total_time",
        seconds_to_hms("total_time").alias("total_time_hms"),
    )


def top_artists(history: DataFrame, k: int = 25, by: Sequence[str] = ()) -> DataFrame:
    """Artists ranked by total listening time (not plays)."""
    totals = history.groupBy(*by, "artist_name").agg(*_figures(history))
    order = [F.col("total_time").desc_nulls_last(), F.col("artist_name").asc_nulls_last()]
    ranked = top_k(totals, order, k, by)
    return ranked.select(
        *by, "rank", "artist_name", "total_time", "streams",
        seconds_to_hms("total_time").alias("total_time_hms"),
    )


def top_genres(history: DataFrame, k: int = 5, by: Sequence[str] = ()) -> DataFrame:
    """Most played genre strings. A genre is the whole joined list, so
    'pop, rock' and 'rock, pop' differ and '' is a group of its own."""
    counts = history.groupBy(*by, "genres").agg(_figures(history)[0])
    order = [F.col("streams").desc(), F.col("genres").asc_nulls_last()]
    return top_k(counts, order, k, by).select(*by, "rank", "genres", "streams")


def count_top(df: DataFrame, keys: Sequence[str], k: int, by: Sequence[str] = (), count_col: str = "play_count") -> DataFrame:
    """Rows per group of ``keys``, top ``k`` by count then keys (nulls last)."""
    counts = df.groupBy(*by, *keys).agg(F.count(F.lit(1)).alias(count_col))
    order = [F.col(count_col).desc()] + [F.col(c).asc_nulls_last() for c in keys]
    return top_k(counts, order, k, by).select(*by, "rank", *keys, count_col)


def recent_top_artists(history: DataFrame, n: int = 100, k: int = 5, by: Sequence[str] = ()) -> DataFrame:
    """Most played artists among the latest ``n`` plays; null names dropped."""
    recent = recent_plays(history, n, by).where(F.col("artist_name").isNotNull())
    return count_top(recent, ["artist_name"], k, by, "streams")


def recent_top_genres(history: DataFrame, n: int = 100, k: int = 5, by: Sequence[str] = ()) -> DataFrame:
    """Most played genre strings among the latest ``n`` plays."""
    return count_top(recent_plays(history, n, by), ["genres"], k, by, "streams")


def recent_top_songs(history: DataFrame, n: int = 100, k: int = 5, by: Sequence[str] = ()) -> DataFrame:
    """Most played songs among the latest ``n`` plays, with time listened."""
    recent = recent_plays(history, n, by).where(
        F.col("artist_name").isNotNull() & F.col("track_name").isNotNull()
    )
    ranked = top_songs(recent, k, by)
    return ranked.select(*by, "rank", "artist_name", "track_name", "streams", "total_time_hms")


# Display names used by the dashboard tables.
REPORT_LABELS = {
    "artist_name": "Artist",
    "track_name": "Song",
    "genres": "Genre",
    "streams": "Streams",
    "total_time": "Total Time",
    "total_time_hms": "Time Listened",
    "average_distance": "Similarity",
}


def label_report(report: DataFrame) -> DataFrame:
    """Rename report columns to their display names."""
    return report.withColumnsRenamed({k: v for k, v in REPORT_LABELS.items() if k in report.columns})


def listening_trends(history: DataFrame) -> DataFrame:
    """Plays and listening time per listener, local month and local hour of the
    day. Summed over hours it is a monthly trend, over months a daily pattern."""
    month, hour = local_month_and_hour("played_at")
    return history.groupBy("user_id", month.alias("month"), hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("streams"), F.sum("duration_seconds").alias("total_time")
    )
