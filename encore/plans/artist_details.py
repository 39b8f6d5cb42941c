"""Bring artist names and genres of stored plays up to the current catalog.

A renamed artist then counts as one in every report. Only the history's files with
an outdated play are written anew. They are swapped like merged files (see
``sources.compaction``): a swap that stops halfway is finished by the next load,
merge or refresh, without losing or repeating a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore import schemas
from encore.functions.text import join_genres
from encore.plans import ingest
from encore.sources import compaction, summaries
from encore.sources.history import read_history
from encore.sources.storage import create_marker, matching

CHANGES = "user_id bigint, played_at timestamp, artist_id string, artist_name string, genres string"


def refresh_artist_details(spark: SparkSession, history_path: str, artists: DataFrame) -> DataFrame:
    """Update the plays of all artists in ``artists``; return those that changed,
    with their new values.

    Values are compared exactly. Plays without an artist id, or with one that
    ``artists`` lacks, stay as they are. Song totals that are kept beside the
    history are rebuilt; if a stop prevents that, the next refresh does it.
    """
    path = history_path.rstrip("/")
    ingest.finish_loads(spark, path)
    compaction.finish_merges(spark, path)
    run = compaction.new_run(path)
    # One row per artist, so that no play is repeated whatever the catalog holds.
    details = F.struct(F.col("artist_name").alias("name"), join_genres("genres").alias("genres"))
    current = artists.groupBy("artist_id").agg(F.min(details).alias("now"))
    stored = read_history(spark, path).select(*schemas.HISTORY_COLUMNS, F.col("_metadata.file_name").alias("name"))

    same = F.col("artist_name").eqNullSafe(F.col("now.name")) & F.col("genres").eqNullSafe(F.col("now.genres"))
    outdated = stored.join(current, "artist_id").where(~same)
    outdated.select(
        "user_id", "played_at", "artist_id", F.col("now.name").alias("artist_name"), F.col("now.genres").alias("genres"), "play_date", "name"
    ).write.parquet(f"{run}/changes")
    changes = spark.read.parquet(f"{run}/changes")
    if not changes.isEmpty():
        changes.select("play_date", "name").distinct().write.parquet(f"{run}/files")
        rows = stored.join(spark.read.parquet(f"{run}/files"), ["play_date", "name"], "left_semi").join(current, "artist_id", "left")
        known = F.col("now").isNotNull()
        updated = rows.withColumns({
            "artist_name": F.when(known, F.col("now.name")).otherwise(F.col("artist_name")),
            "genres": F.when(known, F.col("now.genres")).otherwise(F.col("genres")),
        })
        # A task gets whole files, so there are no more of them than before.
        updated.repartition("play_date", "name").select(*schemas.HISTORY_COLUMNS).write.partitionBy("play_date").parquet(f"{run}/merged")
        compaction.switch_files(spark, path, run)

    runs = lambda mark: {found.removesuffix(mark) for found in matching(spark, f"{run.rsplit('/', 1)[0]}/run=*{mark}")}
    uncounted = runs("/files/_SUCCESS") & runs("/changes/_SUCCESS") - runs("/_COUNTED")
    if uncounted and summaries.is_kept(spark, summaries.SONG_TOTALS, path):
        ingest.keep_summary(spark, summaries.SONG_TOTALS, path)
    for done in sorted(uncounted):
        create_marker(spark, f"{done}/_COUNTED")
    return spark.read.schema(CHANGES).parquet(f"{run}/changes")
