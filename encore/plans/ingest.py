"""Batch loads of polled plays into the listening history.

A load validates items, keeps each listener-second's first play in feed
order, drops replays (and, by default, late plays), enriches the rest and
appends them partitioned by ``play_date``.

Loads are restartable and idempotent. The rows to add are first written to
a staging folder named after the batch, then appended. A retry of the same
batch reuses the staged rows and re-checks them against the history by key,
so a partly visible earlier append neither raises the high-water mark (which
would make the retry drop the rest) nor gets repeated. A rerun of an
already loaded batch under a new id adds nothing. One writer per history
table is assumed.

Summaries kept beside the history (see ``sources.summaries``) are updated after
the append. A load that stopped before that is finished by the next one, which
so never sees plays in the history that the summaries lack.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from encore import schemas
from encore.operators import catalog
from encore.operators import feed as feed_ops
from encore.operators import incremental, payloads
from encore.session import fresh_path
from encore.sources import history as history_io
from encore.sources import compaction, summaries, tables
from encore.sources.storage import create_marker, is_committed, matching, path_exists, remove_own


@dataclass
class LoadResult:
    """What one load did. ``added`` reads the batch's staged rows, ``appended``
    those that this call wrote: fewer if it resumed a load that had stopped."""

    added: DataFrame
    appended: DataFrame
    rows_added: int
    rejected_items: DataFrame
    invalid_items: int
    staging_path: str
    rejected_bodies: DataFrame | None = None


def stage_folder(history_path: str) -> str:
    """Where loads into this history stage their rows."""
    return history_path.rstrip("/") + "._loads"


def _quarantine_root(history_path: str) -> str:
    return history_path.rstrip("/") + "._quarantine"


def keep_summary(spark: SparkSession, summary: summaries.Summary, history_path: str) -> None:
    """Start a summary of the history, or rebuild it. Every later load keeps it
    current; rows that are appended in other ways need a rebuild.

    The record of polls can't be told from the history. It starts empty, and a
    rebuild leaves it as it is.
    """
    finish_loads(spark, history_path)
    if summary is not summaries.POLLS:
        figures = summary.over(history_io.read_history(spark, history_path), summary.counted)
    elif not summaries.is_kept(spark, summary, history_path):
        figures = spark.createDataFrame([], summary.schema)
    else:
        return
    summaries.write_base(spark, summary, history_path, figures)


def finish_loads(spark: SparkSession, history_path: str, but: str | None = None) -> None:
    """Finish loads that stopped after their rows were staged: append what is
    missing and update the summaries. ``but`` names a load to leave alone."""
    root = stage_folder(history_path)
    stages = lambda mark: {found.removesuffix(mark) for depth in ("", "*/") for found in matching(spark, f"{root}/{depth}batch=*{mark}")}
    for stage in sorted(stages("/added/_SUCCESS") - stages("/_FINISHED")):
        if but is None or not stage.endswith(but.removeprefix(root)):
            append_staged(spark, history_path, stage, again=True)


def append_staged(spark: SparkSession, history_path: str, stage: str, again: bool) -> DataFrame:
    """Append a load's staged rows and update the summaries. If it was tried
    before, only rows that the history lacks are appended. Returns them."""
    fresh = spark.read.schema(schemas.HISTORY).parquet(f"{stage}/added")
    if again:
        missing_path = os.path.join(stage, f"resumed-{uuid.uuid4().hex}")
        incremental.not_stored(fresh, history_io.read_history(spark, history_path)).write.parquet(missing_path)
        fresh = spark.read.schema(schemas.HISTORY).parquet(missing_path)
    history_io.append_history(fresh, history_path)

    if not path_exists(spark, f"{stage}/_FINISHED"):
        # Named after its last two folders: the path may be written in several ways.
        name = hashlib.sha256("/".join(stage.split("/")[-2:]).encode()).hexdigest()[:24]
        added = spark.read.schema(schemas.HISTORY).parquet(f"{stage}/added")
        for summary in (summaries.LISTENER_MARKS, summaries.SONG_TOTALS, summaries.POLLS):
            if summaries.is_kept(spark, summary, history_path):
                rows = _poll_figures(spark, stage) if summary is summaries.POLLS else added
                summaries.add(spark, summary, history_path, name, rows)
        create_marker(spark, f"{stage}/_FINISHED")
    return fresh


def _new_polls(spark: SparkSession, polls: DataFrame, time: str, history_path: str, stage: str) -> DataFrame:
    """Those of ``polls`` that no earlier load has seen, if a record of polls is
    kept. All deliveries are counted in the load's stage."""
    if not summaries.is_kept(spark, summaries.POLLS, history_path):
        return polls
    path = f"{stage}/deliveries"
    if not is_committed(spark, path):
        counted = polls.groupBy("poll_id").agg(F.min("user_id").alias("user_id"), F.min(time).alias("poll_time"), F.count(F.lit(1)).alias("deliveries"))
        seen = summaries.read(spark, summaries.POLLS, history_path, only=counted).select("poll_id", F.lit(True).alias("seen"))
        counted.join(seen, "poll_id", "left").write.mode("overwrite").parquet(path)
    new = spark.read.parquet(path).where("seen is null").select("poll_id")
    return polls.join(new, "poll_id", "left_semi")


def _poll_figures(spark: SparkSession, stage: str) -> DataFrame:
    """What one load adds to the record of polls."""
    if not path_exists(spark, f"{stage}/deliveries"):
        return spark.createDataFrame([], summaries.POLLS.schema)
    figures = ["deliveries", "invalid_items", "rows_added", "rejected_bodies"]
    count = lambda rows, figure: rows.groupBy("poll_id").agg(F.count(F.lit(1)).alias(figure))
    found = spark.read.parquet(f"{stage}/deliveries").select("poll_id", "user_id", "poll_time", "deliveries")
    found = found.join(count(spark.read.schema("poll_id bigint").parquet(f"{stage}/added"), "rows_added"), "poll_id", "left")
    rejected = spark.read.parquet(f"{stage}/rejected")
    for figure in ("invalid_items", "rejected_bodies"):
        found = found.join(rejected.where(F.col("figure") == figure).select("poll_id", F.col("n").alias(figure)), "poll_id", "left")
    return found.select("poll_id", "user_id", "poll_time", *[F.coalesce(c, F.lit(0)).alias(c) for c in figures])


def load_items(
    spark: SparkSession,
    items: DataFrame,
    artists: DataFrame,
    history_path: str,
    *,
    late: str = "drop",
    per_poll: bool = False,
    batch_id: str | None = None,
    stage_root: str | None = None,
    quarantine_root: str | None = None,
    rejected_bodies: DataFrame | None = None,
) -> LoadResult:
    """Load feed items (the common item shape) into the history at
    ``history_path``, creating the table if absent."""
    stage = os.path.join(stage_root or stage_folder(history_path), f"batch={batch_id or uuid.uuid4().hex}")
    added_path = os.path.join(stage, "added")
    rejected_path = os.path.join(quarantine_root or _quarantine_root(history_path), "items", os.path.basename(stage))

    history_io.init_history(spark, history_path)
    compaction.finish_merges(spark, history_path)
    finish_loads(spark, history_path, but=stage)
    resumed = is_committed(spark, added_path)
    if not resumed:
        # The batch's items are written once and read back, so the feed is
        # scanned and exploded once however often the load uses them.
        items_path = os.path.join(stage, f"items-{uuid.uuid4().hex}")
        timed = feed_ops.timed_items(items)
        timed.write.parquet(items_path, compression=history_io.COMPRESSION)
        stored_items = spark.read.schema(timed.schema).parquet(items_path)
        feed_ops.rejected_items(stored_items).write.mode("overwrite").parquet(rejected_path)
        if is_committed(spark, f"{stage}/deliveries"):
            rejected = spark.read.schema(schemas.REJECTED_ITEMS).parquet(rejected_path).select("poll_id", F.lit("invalid_items").alias("figure"))
            if rejected_bodies is not None:
                rejected = rejected.union(rejected_bodies.select("poll_id", F.lit("rejected_bodies")))
            rejected.groupBy("poll_id", "figure").agg(F.count(F.lit(1)).alias("n")).write.mode("overwrite").parquet(f"{stage}/rejected")
        plays = stored_items.where(F.col("played_at").isNotNull()).drop("played_at_text")
        stored = history_io.read_history(spark, history_path)
        marks = None
        if summaries.is_kept(spark, summaries.LISTENER_MARKS, history_path):
            known = summaries.read(spark, summaries.LISTENER_MARKS, history_path, only=plays)
            marks = known.select("user_id", F.col("latest_played_at").alias("_stored_mark"))
        to_add = feed_ops.flatten_plays(incremental.plays_to_add(plays, stored, late, per_poll, marks), artists)
        to_add.select(*schemas.HISTORY_COLUMNS, "poll_id").write.mode("overwrite").parquet(added_path, compression=history_io.COMPRESSION)
        remove_own(spark, items_path)

    appended = append_staged(spark, history_path, stage, again=resumed)
    rejected = spark.read.schema(schemas.REJECTED_ITEMS).parquet(rejected_path)
    return LoadResult(
        added=spark.read.schema(schemas.HISTORY).parquet(added_path),
        appended=appended,
        rows_added=appended.count(),  # a stored table: only its files' row counts are read
        rejected_items=rejected,
        invalid_items=rejected.count(),
        staging_path=stage,
    )


def batch_name(feed: DataFrame) -> str:
    """A batch id made of the feed's polls. A load that stopped halfway and is
    run again over the same polls gets the same id, and so resumes."""
    polls = feed.select("poll_id", "user_id", "polled_at").distinct()
    row = polls.agg(F.count(F.lit(1)).alias("polls"), F.expr("bit_xor(xxhash64(poll_id, user_id, polled_at))").alias("mark")).first()
    return f"{row.polls}-{(row.mark or 0) & (1 << 64) - 1:016x}"


def _named(polls: DataFrame, time: str, history_path: str, options: dict) -> str:
    """Give the load a batch id, unless it has one, that a rerun with the same
    polls and options gets too. Returns the load's stage."""
    if not options.get("batch_id"):
        how = f"{options.get('late', 'drop')}{'-per-poll' if options.get('per_poll') else ''}"
        options["batch_id"] = f"{batch_name(polls.withColumnRenamed(time, 'polled_at'))}-{how}"
    return os.path.join(options.get("stage_root") or stage_folder(history_path), f"batch={options['batch_id']}")


def load_play_feed(
    spark: SparkSession, feed: DataFrame, artists: DataFrame, history_path: str, **options
) -> LoadResult:
    """Load nested poll rows (the play feed) as one batch. If it stops halfway,
    the same call again adds exactly what is missing."""
    stage = _named(feed, "polled_at", history_path, options)
    finish_loads(spark, history_path, but=stage)
    polls = _new_polls(spark, feed, "polled_at", history_path, stage)
    return load_items(spark, feed_ops.as_feed_items(feed_ops.scan_play_feed(polls)), artists, history_path, **options)


def load_payloads(
    spark: SparkSession, raw: DataFrame, artists: DataFrame, history_path: str, **options
) -> LoadResult:
    """Load raw JSON poll responses as one batch; bad bodies go to the
    quarantine table with their poll id and a reason."""
    stage = _named(raw, "received_at", history_path, options)
    finish_loads(spark, history_path, but=stage)
    parsed = payloads.parse_bodies(_new_polls(spark, raw, "received_at", history_path, stage))
    quarantine = options.get("quarantine_root") or _quarantine_root(history_path)
    bodies_path = os.path.join(quarantine, "bodies", os.path.basename(stage))
    payloads.rejected_bodies(parsed).write.mode("overwrite").parquet(bodies_path)
    rejected = spark.read.schema(schemas.REJECTED_BODIES).parquet(bodies_path)
    items = feed_ops.as_feed_items(payloads.payload_items(parsed), poll_time="received_at")
    result = load_items(spark, items, artists, history_path, rejected_bodies=rejected, **options)
    result.rejected_bodies = rejected
    return result


def parse_payloads(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted items and rejected bodies of raw poll responses."""
    parsed = payloads.parse_bodies(raw)
    return payloads.payload_items(parsed), payloads.rejected_bodies(parsed)


def backfill_track_ids(
    spark: SparkSession,
    history_path: str,
    tracks: DataFrame,
    artists: DataFrame,
    stage_root: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Fill missing track ids (and missing artist ids) of stored plays by an
    exact match of title and first artist name against the catalog; the
    smallest matching track id wins. Returns one row per play that lacked a
    track id.

    Only partitions with a matched play are rewritten, from a staged copy of
    their new contents. A rerun with the same ``run_id`` re-applies that
    staged copy instead of recomputing from a half-rewritten table.
    """
    stage = os.path.join(stage_root or stage_folder(history_path), f"backfill={run_id or uuid.uuid4().hex}")
    partitions_path = os.path.join(stage, "partitions")
    updates_path = os.path.join(stage, "updates")
    if not is_committed(spark, partitions_path):
        stored = history_io.read_history(spark, history_path)
        lookup = catalog.ids_by_title(tracks, artists)
        legacy = stored.where(F.col("track_id").isNull())
        matched = legacy.join(lookup, ["track_name", "artist_name"], "left")
        updated = matched.select(
            "user_id", "played_at",
            F.coalesce("track_id", "ids.track_id").alias("track_id"),
            "track_name",
            F.coalesce("artist_id", "ids.artist_id").alias("artist_id"),
            "artist_name", "genres", "duration_seconds", "played_at_local", "play_date",
        )
        updated.select(*schemas.HISTORY_COLUMNS).write.mode("overwrite").parquet(updates_path, compression=history_io.COMPRESSION)
        staged_updates = spark.read.schema(schemas.HISTORY).parquet(updates_path)
        # Only dates on which a play was matched change.
        dates = staged_updates.where(F.col("track_id").isNotNull()).select("play_date").distinct()
        untouched = stored.where(F.col("track_id").isNotNull()).select(*schemas.HISTORY_COLUMNS)
        new_partitions = staged_updates.unionByName(untouched).join(dates, "play_date", "left_semi")
        new_partitions.select(*schemas.HISTORY_COLUMNS).write.mode("overwrite").parquet(partitions_path, compression=history_io.COMPRESSION)
    history_io.replace_partitions(spark.read.schema(schemas.HISTORY).parquet(partitions_path), history_path)
    staged_updates = spark.read.schema(schemas.HISTORY).parquet(updates_path)
    return staged_updates.select("user_id", "played_at", "track_id", "artist_id")


@dataclass
class ParsedPayloads:
    """Accepted items, quarantined bodies and their counts."""
    items: DataFrame
    rejected: DataFrame
    accepted_bodies: int
    rejected_bodies: int


def parse_payload_table(spark: SparkSession, raw: DataFrame, quarantine_root: str) -> ParsedPayloads:
    """Validate raw poll responses once: rejected bodies are written to the
    quarantine table, bodies are counted while they are written, and the
    accepted items are returned lazily."""
    parsed = payloads.parse_bodies(raw)
    observed = Observation(f"bodies-{uuid.uuid4().hex}")
    counted = parsed.observe(
        observed,
        F.count(F.when(F.col("reason").isNull(), 1)).alias("accepted"),
        F.count(F.col("reason")).alias("rejected"),
    )
    bodies_path = os.path.join(quarantine_root, "bodies", f"batch={uuid.uuid4().hex}")
    counted.select("poll_id", "user_id", "received_at", "reason", "body").where(
        F.col("reason").isNotNull()
    ).write.mode("errorifexists").parquet(bodies_path)
    figures = observed.get
    return ParsedPayloads(
        items=payloads.payload_items(parsed),
        rejected=spark.read.schema(schemas.REJECTED_BODIES).parquet(bodies_path),
        accepted_bodies=int(figures.get("accepted", 0)),
        rejected_bodies=int(figures.get("rejected", 0)),
    )


def parse_feed_payloads(spark: SparkSession, tables_dir: str, quarantine_root: str | None = None) -> DataFrame:
    """Validate the landed poll responses, quarantine bad bodies and return
    one row per item of every accepted body."""
    root = quarantine_root or fresh_path(spark, "payload_quarantine")
    return parse_payload_table(spark, tables.feed_payloads(spark, tables_dir), root).items
