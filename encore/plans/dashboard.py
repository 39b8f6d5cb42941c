"""The dashboard job: the ten report tables behind its four tabs.

Recently played (the latest 100 plays and their top artists, genres and
songs), past 30 days (top songs, artists and genres), all time (top 25
artists, top 50 songs) and recommendations (the stored ranking, closest
first). Columns carry display names.

The history is read three times, once for each of the first three tabs: for the
latest 100 plays, the month's totals and the all-time totals. The jobs store
these, and all tables are made from them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore import schemas
from encore.functions.units import seconds_to_hms
from encore.operators import ranking, reports
from encore.plans.recommend import GLOBAL_RANKING, LISTENER, Recommender, store_ranking
from encore.plans.reports import YEAR_END_AS_OF
from encore.session import fresh_path
from encore.sources import rankings, tables

TABS = {
    "recent_plays": "Recently Played",
    "recent_top_artists": "Recently Played",
    "recent_top_genres": "Recently Played",
    "recent_top_songs": "Recently Played",
    "top_songs_30d": "Past 30 Days",
    "top_artists_30d": "Past 30 Days",
    "top_genres_30d": "Past 30 Days",
    "top_artists": "All Time",
    "top_songs": "All Time",
    "recommendations": "Recommendations",
}


def dashboard_tables(
    history: DataFrame, ranking_rows: DataFrame | None, as_of: datetime, by: Sequence[str] = (),
    store: Callable[[str, DataFrame], DataFrame] = lambda name, rows: rows,
) -> dict[str, DataFrame]:
    """The report tables of the dashboard, by name; per listener with
    ``by=("user_id",)``.

    ``ranking_rows`` is the stored ranking (global, or per listener when
    ``by`` is given); without it the recommendations table is omitted.
    ``store`` gets what several tables are made from, under a name, and
    returns it, so that it can be computed once.
    """
    recent = ranking.recent_plays(history, 100, by)
    month = store("month", reports.song_totals(reports.trailing_window(history, as_of), by, also=["genres"]))
    all_time = store("all_time", reports.song_totals(history, by))
    recent_slice = recent.select(
        *[c for c in ("rank", "user_id") if c not in by], *by,
        "played_at", "track_name", "artist_name", "genres", "duration_seconds", "played_at_local",
    )
    recent_slice = store("recent", recent_slice)
    out = {
        "recent_plays": recent_slice.select(
            *by, "rank", "track_name", "artist_name", "genres",
            F.col("played_at_local").alias("Played At"),
            seconds_to_hms("duration_seconds").alias("total_time_hms"),
        ),
        "recent_top_artists": reports.count_top(recent_slice.where(F.col("artist_name").isNotNull()), ["artist_name"], 5, by, "streams"),
        "recent_top_genres": reports.count_top(recent_slice, ["genres"], 5, by, "streams"),
        "recent_top_songs": reports.top_songs(
            recent_slice.where(F.col("artist_name").isNotNull() & F.col("track_name").isNotNull()), 5, by
        ).drop("total_time"),
        "top_songs_30d": reports.top_songs(month, 5, by),
        "top_artists_30d": reports.top_artists(month, 5, by),
        "top_genres_30d": reports.top_genres(month, 5, by),
        "top_artists": reports.top_artists(all_time, 25, by),
        "top_songs": reports.top_songs(all_time, 50, by),
    }
    if ranking_rows is not None:
        out["recommendations"] = ranking_rows.select(*by, "rank", "track_name", "artist_name", "average_distance")
    return {name: reports.label_report(frame) for name, frame in out.items()}


def _long_table(parts: dict[str, DataFrame]) -> DataFrame:
    frames = [
        frame.select(F.lit(TABS[name]).alias("tab"), F.lit(name).alias("report"), *[F.col(f"`{c}`") for c in frame.columns])
        for name, frame in parts.items()
    ]
    combined = frames[0]
    for frame in frames[1:]:
        combined = combined.unionByName(frame, allowMissingColumns=True)
    return combined


def _stored(spark: SparkSession) -> Callable[[str, DataFrame], DataFrame]:
    folder = fresh_path(spark, "dashboard")

    def store(name: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    return store


def listening_report(
    spark: SparkSession, tables_dir: str, as_of: datetime = YEAR_END_AS_OF, ranking_root: str | None = None
) -> DataFrame:
    """All dashboard tables of the single-listener dashboard (the whole table
    as one listener) as one long table with ``tab`` and ``report`` columns.
    The global ranking is read from ``ranking_root``; without one it is
    computed from the tables and stored first."""
    history = tables.listening_history(spark, tables_dir)
    if ranking_root is None:
        ranking_root, _ = store_ranking(spark, Recommender.from_tables(spark, tables_dir, by=()).ranking, None, "ranked_recommendations_global")
    stored = rankings.read_ranking(spark, ranking_root, GLOBAL_RANKING)
    return _long_table(dashboard_tables(history, stored, as_of, store=_stored(spark)))


def listening_report_by_listener(
    spark: SparkSession, tables_dir: str, as_of: datetime = YEAR_END_AS_OF, ranking_root: str | None = None
) -> DataFrame:
    """Every listener's dashboard at once: the same ten tables keyed by
    ``user_id``, with each listener's own recommendations."""
    history = tables.listening_history(spark, tables_dir)
    if ranking_root is None:
        ranking_root, _ = store_ranking(spark, Recommender.from_tables(spark, tables_dir).ranking, None, "ranked_recommendations")
    stored = rankings.read_ranking(spark, ranking_root, schemas.RANKING)
    return _long_table(dashboard_tables(history, stored, as_of, LISTENER, _stored(spark)))
