"""Dashboard reports over the stored history, globally and per listener.

The single-listener dashboard ranks over the whole table; the per-listener
variants run the same operators with ``by=("user_id",)``. Windowed reports
take ``as_of``; by default it is the close of the 2024 listening year that
the year-end reports cover.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from encore.operators import ranking, reports
from encore.sources import tables

# Reference time of the year-end report run: the window's 30 days end here.
YEAR_END_AS_OF = datetime(2024, 12, 31, 0, 0, 0, tzinfo=timezone.utc)
LISTENER = ("user_id",)


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.listening_history(spark, tables_dir)


def _window(spark, tables_dir, as_of, exact=False) -> DataFrame:
    return reports.trailing_window(_history(spark, tables_dir), as_of, exact=exact)


def trailing_window(spark: SparkSession, tables_dir: str, as_of: datetime = YEAR_END_AS_OF) -> DataFrame:
    """Plays of the last 30 days as the dashboard counts them: from local
    midnight of the cutoff date, with no upper bound."""
    return _window(spark, tables_dir, as_of)


def trailing_window_exact(spark: SparkSession, tables_dir: str, as_of: datetime = YEAR_END_AS_OF) -> DataFrame:
    """Plays from exactly 30 days before ``as_of`` onwards."""
    return _window(spark, tables_dir, as_of, exact=True)


def listening_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listener's plays and listening time by month and hour of the day."""
    return reports.listening_trends(_history(spark, tables_dir))


def top_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time top 50 (artist, title) pairs by plays, with listening time."""
    return reports.top_songs(_history(spark, tables_dir), k=50)


def top_songs_by_listener(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listener's top 50 (artist, title) pairs by plays, with listening time."""
    return reports.top_songs(_history(spark, tables_dir), k=50, by=LISTENER)


def top_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time top 25 artists by listening time."""
    return reports.top_artists(_history(spark, tables_dir), k=25)


def top_artists_by_listener(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listener's top 25 artists by listening time."""
    return reports.top_artists(_history(spark, tables_dir), k=25, by=LISTENER)


def top_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time top 5 genre strings by plays."""
    return reports.top_genres(_history(spark, tables_dir), k=5)


def top_genres_by_listener(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listener's top 5 genre strings by plays."""
    return reports.top_genres(_history(spark, tables_dir), k=5, by=LISTENER)


def top_songs_30d(spark: SparkSession, tables_dir: str, as_of: datetime = YEAR_END_AS_OF) -> DataFrame:
    """Top 5 songs of the trailing 30-day window, with plays and time."""
    return reports.top_songs(_window(spark, tables_dir, as_of), k=5)


def top_songs_30d_exact(spark: SparkSession, tables_dir: str, as_of: datetime = YEAR_END_AS_OF) -> DataFrame:
    """Top 5 songs since exactly 30 days before ``as_of``."""
    return reports.top_songs(_window(spark, tables_dir, as_of, exact=True), k=5)


def top_songs_30d_by_listener(spark: SparkSession, tables_dir: str, as_of: datetime = YEAR_END_AS_OF) -> DataFrame:
    """Each listener's top 5 songs of the trailing 30-day window."""
    return reports.top_songs(_window(spark, tables_dir, as_of), k=5, by=LISTENER)


def top_artists_30d(spark: SparkSession, tables_dir: str, as_of: datetime = YEAR_END_AS_OF) -> DataFrame:
    """Top 5 artists by listening time in the trailing 30-day window."""
    return reports.top_artists(_window(spark, tables_dir, as_of), k=5)


def top_artists_30d_by_listener(spark: SparkSession, tables_dir: str, as_of: datetime = YEAR_END_AS_OF) -> DataFrame:
    """Each listener's top 5 artists by time in the trailing window."""
    return reports.top_artists(_window(spark, tables_dir, as_of), k=5, by=LISTENER)


def top_genres_30d(spark: SparkSession, tables_dir: str, as_of: datetime = YEAR_END_AS_OF) -> DataFrame:
    """Top 5 genre strings by plays in the trailing 30-day window."""
    return reports.top_genres(_window(spark, tables_dir, as_of), k=5)


def top_genres_30d_by_listener(spark: SparkSession, tables_dir: str, as_of: datetime = YEAR_END_AS_OF) -> DataFrame:
    """Each listener's top 5 genre strings in the trailing window."""
    return reports.top_genres(_window(spark, tables_dir, as_of), k=5, by=LISTENER)


def recent_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 newest plays of the whole table."""
    return ranking.recent_plays(_history(spark, tables_dir), n=100)


def recent_plays_by_listener(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listener's 100 newest plays, newest first."""
    return ranking.recent_plays(_history(spark, tables_dir), n=100, by=LISTENER)


def recent_top_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listener, top 5 artists among that listener's 100 latest plays."""
    return reports.recent_top_artists(_history(spark, tables_dir), by=LISTENER)


def recent_top_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listener, top 5 genre strings among that listener's 100 latest plays."""
    return reports.recent_top_genres(_history(spark, tables_dir), by=LISTENER)


def recent_top_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listener, top 5 songs among the 100 latest plays, with time listened."""
    return reports.recent_top_songs(_history(spark, tables_dir), by=LISTENER)


def recent_top_artists_global(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 5 artists among the 100 latest plays of the whole table."""
    return reports.recent_top_artists(_history(spark, tables_dir))


def recent_top_genres_global(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 5 genre strings among the 100 latest plays of the whole table."""
    return reports.recent_top_genres(_history(spark, tables_dir))


def recent_top_songs_global(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 5 songs among the 100 latest plays of the whole table."""
    return reports.recent_top_songs(_history(spark, tables_dir))
