"""Session helpers: a tuned session for jobs, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
_LOCAL_FOLDERS: dict[str, str] = {}

# Settings every job in this library benefits from. AQE re-plans joins with
# runtime sizes, splits skewed partitions (one listener or one viral track can
# hold a large share of all rows) and coalesces small shuffle outputs.
JOB_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "encore", master: str | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session configured for the library's jobs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**JOB_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder shared by all executors for staged tables and checkpoints.

    It is the session's ``spark.checkpoint.dir``. Only a local session
    without that setting gets a private folder of its own; a cluster session
    must name a shared folder, since a machine-local one would not be seen by
    other executors.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster")
    # The setting can't be changed in a running session, so the folder is kept here.
    application = spark.sparkContext.applicationId
    if application not in _LOCAL_FOLDERS:
        _LOCAL_FOLDERS[application] = tempfile.mkdtemp(prefix="encore-")
    return _LOCAL_FOLDERS[application]


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused location under the shared folder for one run's output."""
    return os.path.join(shared_dir(spark), "encore", f"{name}-{uuid.uuid4().hex[:12]}")
