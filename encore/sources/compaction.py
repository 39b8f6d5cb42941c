"""Merge the small files that frequent loads leave in the history table.

Files of less than half the target size are merged, date by date; larger files
and dates with at most one small file are left alone. The merged copy is written
first. Then the small files are moved out of the table, and the merged ones in.
Each step can be repeated, so a merge that stops halfway is finished by the next
load or merge, without losing or repeating a row. Until then, or while files are
being moved, a reader may miss rows.

Nothing is deleted: replaced files lie under ``<table>._merges`` until the
table's owner removes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from encore import schemas
from encore.sources.history import COMPRESSION, read_history
from encore.sources.storage import create_marker, matching, move

TARGET_BYTES = 128 << 20


def _merges(path: str) -> str:
    return path.rstrip("/") + "._merges"


def new_run(path: str) -> str:
    """A new folder for files that are to replace some of the history's."""
    return f"{_merges(path)}/run={uuid.uuid4().hex}"


def switch_files(spark: SparkSession, path: str, run: str) -> None:
    """Put a run's files in the place of those that they came from. The run has the
    new ones in ``merged`` and a table ``files`` with the ``play_date`` and ``name`` of
    the old ones."""
    # File names only, a few bytes for each file that is moved.
    for row in spark.read.parquet(f"{run}/files").toLocalIterator():
        move(spark, f"{path}/play_date={row.play_date}/{row.name}", f"{run}/replaced/play_date={row.play_date}/{row.name}")
    for merged in matching(spark, f"{run}/merged/play_date=*/*.parquet"):
        move(spark, merged, f"{path}/{'/'.join(merged.split('/')[-2:])}")
    create_marker(spark, f"{run}/_DONE")


def finish_merges(spark: SparkSession, path: str) -> None:
    """Finish merges that stopped after their merged files were written."""
    runs = lambda mark: {found.removesuffix(mark) for found in matching(spark, f"{_merges(path)}/run=*{mark}")}
    for run in sorted(runs("/merged/_SUCCESS") - runs("/_DONE")):
        switch_files(spark, path.rstrip("/"), run)


def compact_history(spark: SparkSession, path: str, target_bytes: int = TARGET_BYTES) -> int:
    """Merge small files of the history at ``path``; return how many were
    replaced. No date has more files than before, and running it again changes
    nothing. Rows keep all their values."""
    path = path.rstrip("/")
    finish_merges(spark, path)
    small, replaced = target_bytes // 2, 0
    while True:
        run = new_run(path)
        names = F.element_at(F.split("path", "/"), -1)
        files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(path).where(F.col("length") < small)
        files = files.select(F.regexp_extract("path", r"play_date=([0-9-]+)/", 1).cast("date").alias("play_date"), names.alias("name"), "length")
        plan = files.groupBy("play_date").agg(F.count(F.lit(1)).alias("n"), F.greatest(F.lit(1), F.floor(F.sum("length") / target_bytes)).alias("parts")).where("n > 1")
        files.join(plan, "play_date").select("play_date", "name", "parts").write.parquet(f"{run}/files")
        listed = spark.read.parquet(f"{run}/files")
        count = listed.count()
        if not count:
            return replaced

        # Spark leaves out files by size and date before it reads any.
        dates = listed.select(F.collect_set("play_date")).scalar()
        rows = read_history(spark, path).select(*schemas.HISTORY_COLUMNS, F.col("_metadata.file_name").alias("name"), F.col("_metadata.file_size").alias("_size"))
        rows = rows.where((F.col("_size") < small) & F.array_contains(dates, F.col("play_date"))).join(listed, ["play_date", "name"])
        part = F.pmod(F.xxhash64("user_id", "played_at"), F.col("parts"))
        rows.repartition("play_date", part).select(*schemas.HISTORY_COLUMNS).write.partitionBy("play_date").parquet(f"{run}/merged", compression=COMPRESSION)
        switch_files(spark, path, run)
        replaced += count
