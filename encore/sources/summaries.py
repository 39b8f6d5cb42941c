"""Tables that every load keeps current, so that nothing rereads the history.

A summary is stored beside its history table, as one base and the parts that
later loads added. Readers add them up. A load's part has the load's name, so a
load that runs again counts once. After ``PARTS`` loads a new base takes in all
parts before it. A summary that doesn't exist is not kept: start it once with
``write_base``, and every later load updates it.

Nothing is changed in place. What a crash leaves half written has no success
mark, and readers pass over it.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.sources.storage import matching

PARTS = 64  # a new base is written when there are so many


@dataclass(frozen=True)
class Summary:
    """Figures per ``keys``. ``counted`` has their SQL over the rows that a load
    adds, ``merged`` their SQL over stored figures."""

    name: str
    schema: str
    keys: tuple[str, ...]
    counted: tuple[str, ...]
    merged: tuple[str, ...]

    def over(self, rows: DataFrame, figures: tuple[str, ...]) -> DataFrame:
        return rows.groupBy(*self.keys).agg(*map(F.expr, figures))


LISTENER_MARKS = Summary(
    "listener_marks", "user_id bigint, latest_played_at timestamp, stored_plays bigint", ("user_id",),
    ("max(played_at) as latest_played_at", "count(1) as stored_plays"),
    ("max(latest_played_at) as latest_played_at", "sum(stored_plays) as stored_plays"),
)
SONG_TOTALS = Summary(
    "song_totals", "user_id bigint, artist_name string, track_name string, streams bigint, total_time bigint, last_played_at timestamp",
    ("user_id", "artist_name", "track_name"),
    ("count(1) as streams", "sum(duration_seconds) as total_time", "max(played_at) as last_played_at"),
    ("sum(streams) as streams", "sum(total_time) as total_time", "max(last_played_at) as last_played_at"),
)
_POLL_FIGURES = ("min(user_id) as user_id", "min(poll_time) as poll_time", *(f"sum({c}) as {c}" for c in ("deliveries", "invalid_items", "rows_added", "rejected_bodies")))
POLLS = Summary(
    "polls", "poll_id bigint, user_id bigint, poll_time timestamp, deliveries bigint, invalid_items bigint, rows_added bigint, rejected_bodies bigint",
    ("poll_id",), _POLL_FIGURES, _POLL_FIGURES,
)


def _root(summary: Summary, history_path: str) -> str:
    return f"{history_path.rstrip('/')}._{summary.name}"


def _committed(spark: SparkSession, pattern: str) -> list[str]:
    return [found.removesuffix("/_SUCCESS") for found in matching(spark, f"{pattern}/_SUCCESS")]


def _newest_base(spark: SparkSession, root: str) -> tuple[int, str] | None:
    bases = _committed(spark, f"{root}/base=*")
    return (int(bases[-1].rsplit("base=", 1)[1].split("-")[0]), bases[-1]) if bases else None


def is_kept(spark: SparkSession, summary: Summary, history_path: str) -> bool:
    """Whether loads into this history keep the summary current."""
    return _newest_base(spark, _root(summary, history_path)) is not None


def write_base(spark: SparkSession, summary: Summary, history_path: str, figures: DataFrame) -> None:
    """Make ``figures`` the whole content, in place of all that was there."""
    root = _root(summary, history_path)
    number = (_newest_base(spark, root) or (0, ""))[0] + 1
    figures.write.parquet(f"{root}/base={number:08d}-{uuid.uuid4().hex[:8]}")


def add(spark: SparkSession, summary: Summary, history_path: str, load: str, rows: DataFrame) -> None:
    """Count ``rows`` under the name ``load``, once however often it is called."""
    root = _root(summary, history_path)
    if _committed(spark, f"{root}/parts=*/{load}-*"):
        return
    number, _ = _newest_base(spark, root)
    if len(_committed(spark, f"{root}/parts={number:08d}/*")) >= PARTS:
        write_base(spark, summary, history_path, read(spark, summary, history_path))
        number += 1
    summary.over(rows, summary.counted).write.parquet(f"{root}/parts={number:08d}/{load}-{uuid.uuid4().hex[:8]}")


def read(spark: SparkSession, summary: Summary, history_path: str, only: DataFrame | None = None) -> DataFrame:
    """The summary's rows. With ``only``, those whose first key is in that
    table's column of the same name; others are dropped before they are added up."""
    root = _root(summary, history_path)
    number, base = _newest_base(spark, root)
    parts = spark.read.schema(summary.schema).parquet(base, *_committed(spark, f"{root}/parts={number:08d}/*"))
    if only is not None:
        parts = parts.join(only.select(summary.keys[0]).distinct(), summary.keys[0], "left_semi")
    names = [field.split()[0] for field in summary.schema.split(", ")]
    return summary.over(parts, summary.merged).select(*names)
