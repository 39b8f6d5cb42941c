"""Durations: milliseconds to seconds and seconds to display text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ms_to_seconds(ms: Column | str) -> Column:
    """Whole seconds of a track length, floored; null stays null."""
    ms = F.col(ms) if isinstance(ms, str) else ms
    return F.floor(ms / F.lit(1000)).cast("long")


def seconds_to_hms(seconds: Column | str) -> Column:
    """``HH:MM:SS`` with at least two digits per part; hours do not wrap.

    3661 gives ``01:01:01`` and 360000 gives ``100:00:00``; null gives null.
    """
    s = F.col(seconds) if isinstance(seconds, str) else seconds
    text = F.format_string(
        "%02d:%02d:%02d",
        F.floor(s / 3600),
        F.floor((s % 3600) / 60),
        s % 60,
    )
    return F.when(s.isNotNull(), text)
