"""Continuous loads of polled plays into the listening history.

The feed is read as a file stream and each micro-batch is loaded with
``foreachBatch`` by the same staged, idempotent load as batch jobs:

* Progress lives in the stream's checkpoint; a restart resumes after the
  last committed micro-batch.
* A micro-batch is staged under its batch id and the checkpoint's name. A
  replayed batch reuses its staged rows and re-checks them by key against
  the history, so no row is added twice or lost.
* Within a micro-batch, polls load one after another in poll order (the
  listener's high-water mark rises with each earlier poll), so the result
  does not depend on how polls are grouped into micro-batches.

A record of all polls is kept beside the history. A poll that is delivered again,
however much later, is set aside and only counted.

Spark's watermark deduplication is not used: its watermark is global across
listeners and trails by a batch, so it would drop valid plays of slow
listeners and keep some late ones. The history itself is the state.
"""

from __future__ import annotations

import hashlib
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from encore import schemas
from encore.functions.time import parse_played_at, utc_date
from encore.operators import payloads
from encore.plans import ingest
from encore.sources import history as history_io
from encore.sources import summaries
from encore.sources.storage import path_exists

POLL_INTERVAL = "90 minutes"


@dataclass
class StreamLoad:
    """A running (or finished) streaming load and where it keeps its state."""

    query: StreamingQuery
    history_path: str
    checkpoint: str

    @property
    def stage_root(self) -> str:
        """Staged rows of each micro-batch, by batch id. They lie with those of
        all loads into the history, so that any later load can finish one that
        stopped halfway."""
        name = hashlib.sha256(self.checkpoint.rstrip("/").encode()).hexdigest()[:16]
        return os.path.join(ingest.stage_folder(self.history_path), f"stream={name}")

    @property
    def quarantine_root(self) -> str:
        """Rejected items and bodies of each micro-batch."""
        return os.path.join(self.checkpoint, "_quarantine")

    @property
    def metrics_root(self) -> str:
        """Rows added and invalid items of each micro-batch."""
        return os.path.join(self.checkpoint, "_metrics")

    def added(self, spark: SparkSession) -> DataFrame:
        """Every row the stream has added, over all micro-batches."""
        if not path_exists(spark, self.stage_root):
            return spark.createDataFrame([], schemas.HISTORY)
        staged = spark.read.schema(schemas.HISTORY).parquet(os.path.join(self.stage_root, "batch=*", "added"))
        return staged.select(*schemas.HISTORY_COLUMNS)

    def batch_metrics(self, spark: SparkSession) -> DataFrame:
        """Rows added and invalid items per micro-batch."""
        return spark.read.parquet(self.metrics_root)


def interval_figures(spark: SparkSession, history_path: str, interval: str = POLL_INTERVAL) -> DataFrame:
    """Rows added, invalid items and rejected bodies per interval of the polls'
    times, whatever micro-batches they were loaded in. Intervals are counted
    from 1970-01-01 00:00 UTC and include their start."""
    polls = summaries.read(spark, summaries.POLLS, history_path)
    figures = [F.sum(c).alias(c) for c in ("rows_added", "invalid_items", "rejected_bodies")]
    return polls.groupBy(F.window("poll_time", interval).alias("interval")).agg(*figures).select(F.col("interval.start").alias("batch_start"), "rows_added", "invalid_items", "rejected_bodies")


def _trigger(writer, trigger: str):
    if trigger == "available_now":
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def _source(spark: SparkSession, path: str, schema, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def _record(spark: SparkSession, root: str, batch_id: int, result: ingest.LoadResult) -> None:
    # All staged rows: a replayed batch appends only what its first run had not.
    row = [(int(batch_id), result.added.count(), result.invalid_items)]
    frame = spark.createDataFrame(row, "batch_id long, rows_added long, invalid_items long")
    frame.write.mode("overwrite").parquet(os.path.join(root, f"batch={batch_id}"))


def start_ingest(
    spark: SparkSession,
    feed_path: str,
    artists: DataFrame,
    history_path: str,
    checkpoint: str,
    *,
    late: str = "drop",
    trigger: str = POLL_INTERVAL,
    max_files_per_trigger: int | None = None,
) -> StreamLoad:
    """Stream landed poll files (play-feed rows) into the history.

    ``trigger`` is a processing-time interval (every 90 minutes by default)
    or ``"available_now"`` to load what has landed and stop.
    """
    history_io.init_history(spark, history_path)
    ingest.keep_summary(spark, summaries.POLLS, history_path)
    load = StreamLoad(None, history_path, checkpoint)

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        result = ingest.load_play_feed(
            spark, batch, artists, history_path,
            late=late, per_poll=(late == "drop"), batch_id=str(batch_id),
            stage_root=load.stage_root, quarantine_root=load.quarantine_root,
        )
        _record(spark, load.metrics_root, batch_id, result)

    stream = _source(spark, feed_path, schemas.PLAY_FEED, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(load_batch).option("checkpointLocation", os.path.join(checkpoint, "stream"))
    load.query = _trigger(writer, trigger).start()
    return load


def start_payload_ingest(
    spark: SparkSession,
    payloads_path: str,
    artists: DataFrame,
    history_path: str,
    checkpoint: str,
    *,
    trigger: str = POLL_INTERVAL,
    max_files_per_trigger: int | None = None,
) -> StreamLoad:
    """Stream landed raw poll responses into the history; bad bodies go to
    the quarantine table under the checkpoint folder."""
    history_io.init_history(spark, history_path)
    ingest.keep_summary(spark, summaries.POLLS, history_path)
    load = StreamLoad(None, history_path, checkpoint)

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        result = ingest.load_payloads(
            spark, batch, artists, history_path,
            per_poll=True, batch_id=str(batch_id),
            stage_root=load.stage_root, quarantine_root=load.quarantine_root,
        )
        _record(spark, load.metrics_root, batch_id, result)

    stream = _source(spark, payloads_path, schemas.FEED_PAYLOADS, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(load_batch).option("checkpointLocation", os.path.join(checkpoint, "stream"))
    load.query = _trigger(writer, trigger).start()
    return load


@dataclass
class ParsedStream:
    """A running payload-validation stream and its output folder."""

    query: StreamingQuery
    output: str

    def items(self, spark: SparkSession) -> DataFrame:
        """Items of every accepted body over the whole stream."""
        path = os.path.join(self.output, "items")
        if not path_exists(spark, path):
            return spark.createDataFrame([], _ITEMS_SCHEMA)
        stored = spark.read.schema(_ITEMS_SCHEMA + _OUTPUT_PARTITIONS).parquet(path)
        return stored.drop("received_date", "batch")

    def rejected(self, spark: SparkSession) -> DataFrame:
        """Every rejected body with its reason."""
        path = os.path.join(self.output, "quarantine")
        if not path_exists(spark, path):
            return spark.createDataFrame([], schemas.REJECTED_BODIES)
        schema = T.StructType(
            schemas.REJECTED_BODIES.fields
            + [T.StructField("received_date", T.DateType()), T.StructField("batch", T.LongType())]
        )
        return spark.read.schema(schema).parquet(path).drop("received_date", "batch")


_ITEMS_SCHEMA = (
    "poll_id bigint, user_id bigint, received_at timestamp, item_pos int, played_at string, "
    "track_id string, track_name string, duration_ms bigint, artist_ids array<string>, "
    "artist_names array<string>"
)
_OUTPUT_PARTITIONS = ", received_date date, batch long"


def start_payload_parsing(
    spark: SparkSession,
    payloads_path: str,
    output: str,
    *,
    trigger: str = POLL_INTERVAL,
    max_files_per_trigger: int | None = None,
) -> ParsedStream:
    """Validate landed poll responses continuously: items of accepted bodies
    go to ``output/items`` and rejected bodies to ``output/quarantine``.

    Both are partitioned by the UTC date of ``received_at`` and by batch id.
    A micro-batch replaces only its own partitions, so a replayed batch
    replaces its earlier attempt. A redelivered poll is an identical row, with
    the same ``received_at``, so skipping polls already written only needs the
    partitions from the batch's earliest received date onwards.
    """
    items_root = os.path.join(output, "items")
    quarantine_root = os.path.join(output, "quarantine")

    def parse_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = payloads.parse_bodies(batch).withColumn("received_date", utc_date("received_at"))
        earliest = parsed.select(F.min("received_date")).scalar()
        seen = [
            spark.read.schema("poll_id bigint" + _OUTPUT_PARTITIONS).parquet(root)
            .where((F.col("received_date") >= earliest) & (F.col("batch") != batch_id))
            .select("poll_id")
            for root in (items_root, quarantine_root) if path_exists(spark, root)
        ]
        if seen:
            earlier = seen[0] if len(seen) == 1 else seen[0].unionByName(seen[1])
            parsed = parsed.join(earlier.distinct(), "poll_id", "left_anti")
        tagged = parsed.withColumn("batch", F.lit(batch_id).cast("long"))
        for frame, root in (
            (payloads.payload_items(tagged), items_root),
            (payloads.rejected_bodies(tagged), quarantine_root),
        ):
            dated = frame.withColumn("received_date", utc_date("received_at")).withColumn("batch", F.lit(batch_id).cast("long"))
            (
                dated.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                .partitionBy("received_date", "batch").parquet(root)
            )

    stream = _source(spark, payloads_path, schemas.FEED_PAYLOADS, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(parse_batch).option("checkpointLocation", os.path.join(output, "_checkpoint"))
    return ParsedStream(_trigger(writer, trigger).start(), output)


@dataclass
class MarkStream:
    """A running high-water-mark stream and where it writes changes."""
    query: StreamingQuery
    output: str
    history_path: str

    def latest(self, spark: SparkSession) -> DataFrame:
        """Each listener's high-water mark: stored plays and streamed polls."""
        stored = history_io.read_history(spark, self.history_path).groupBy("user_id").agg(
            F.max("played_at").alias("latest_played_at")
        )
        if path_exists(spark, self.output):
            streamed = spark.read.schema("user_id bigint, latest_played_at timestamp, batch long").parquet(self.output)
            stored = stored.unionByName(streamed.select("user_id", "latest_played_at"))
        return stored.groupBy("user_id").agg(F.max("latest_played_at").alias("latest_played_at"))


def start_latest_play(
    spark: SparkSession,
    feed_path: str,
    history_path: str,
    output: str,
    checkpoint: str,
    *,
    trigger: str = POLL_INTERVAL,
    max_files_per_trigger: int | None = None,
) -> MarkStream:
    """Keep each listener's newest polled play as running streaming state.

    Each poll contributes the newest valid play among its items (computed
    with array functions, no explode); a stateful aggregation keeps the
    maximum per listener across batches and restarts, and every batch writes
    the listeners it changed.
    """
    feed = _source(spark, feed_path, schemas.PLAY_FEED, max_files_per_trigger)
    poll_newest = feed.select(
        "user_id",
        F.array_max(F.transform("items", lambda item: parse_played_at(item["played_at"]))).alias("newest"),
    )
    marks = poll_newest.groupBy("user_id").agg(F.max("newest").alias("latest_played_at"))

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(output, f"batch={batch_id}"))

    writer = (
        marks.writeStream.outputMode("update").foreachBatch(write_changes)
        .option("checkpointLocation", checkpoint)
    )
    return MarkStream(_trigger(writer, trigger).start(), output, history_path)
