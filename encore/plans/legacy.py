"""Import plays from tables that keep only names and local play times.

Such a table has a listener's plays with title, artist name, genres, length and
US/Eastern wall time. The import restores the instants, looks up catalog ids, and
appends the plays to the history like any other load: it can be run again after
a stop, and keeps the history's summaries current.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore import schemas
from encore.functions.time import DEFAULT_ZONE, parse_wall_text, utc_date
from encore.operators import catalog, incremental
from encore.plans import ingest
from encore.sources import history as history_io
from encore.sources.storage import is_committed, remove_own

COLUMNS = ("user_id", "track_name", "artist_name", "genres", "duration_seconds", "played_at_local")


@dataclass
class ImportResult:
    """The rows that the import put into the history, and those set aside."""

    added: DataFrame
    rejected: DataFrame
    rows_added: int
    rejected_rows: int


def import_plays(spark: SparkSession, plays: DataFrame, tracks: DataFrame, artists: DataFrame, history_path: str, zone: str = DEFAULT_ZONE) -> ImportResult:
    """Append ``plays`` (``COLUMNS``) to the history at ``history_path``.

    Rows whose play time can't be read, or doesn't exist in ``zone``, are set
    aside. Of several rows for one listener and instant the first by title,
    then artist, is taken. Plays that the history has already are not added,
    so importing a table again adds nothing.
    """
    old = plays.select(*COLUMNS)
    marks = old.agg(F.count(F.lit(1)).alias("rows"), F.expr(f"bit_xor(xxhash64({', '.join(COLUMNS)}))").alias("mark")).first()
    stage = os.path.join(ingest.stage_folder(history_path), f"batch=import-{marks.rows}-{(marks.mark or 0) & (1 << 64) - 1:016x}")
    history_io.init_history(spark, history_path)
    ingest.finish_loads(spark, history_path, but=stage)

    resumed = is_committed(spark, f"{stage}/added")
    if not resumed:
        # Reading wall times is most of the work, so it is done once and stored.
        timed_path = f"{stage}/timed-{uuid.uuid4().hex}"
        timed = old.withColumn("played_at", parse_wall_text("played_at_local", zone)).withColumn("play_date", utc_date("played_at"))
        timed.write.parquet(timed_path, compression=history_io.COMPRESSION)
        timed = spark.read.schema(timed.schema).parquet(timed_path)
        timed.where("played_at is null").select(*COLUMNS).write.mode("overwrite").parquet(f"{stage}/unreadable")
        rest = [c for c in COLUMNS if c != "user_id"]
        first = timed.where("played_at is not null").groupBy("user_id", "played_at").agg(F.min(F.struct(*rest)).alias("play")).select("user_id", "played_at", "play.*")
        named = first.join(catalog.ids_by_title(tracks, artists), ["track_name", "artist_name"], "left")
        shaped = named.select("*", "ids.track_id", "ids.artist_id", utc_date("played_at").alias("play_date")).select(*schemas.HISTORY_COLUMNS)
        new = incremental.not_stored(shaped, history_io.read_history(spark, history_path), timed.where("played_at is not null"))
        new.select(*schemas.HISTORY_COLUMNS).write.mode("overwrite").parquet(f"{stage}/added", compression=history_io.COMPRESSION)
        remove_own(spark, timed_path)
    appended = ingest.append_staged(spark, history_path, stage, again=resumed)
    rejected = spark.read.schema(old.schema).parquet(f"{stage}/unreadable")
    return ImportResult(spark.read.schema(schemas.HISTORY).parquet(f"{stage}/added"), rejected, appended.count(), rejected.count())
