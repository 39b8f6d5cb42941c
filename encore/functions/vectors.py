"""Distances between audio-feature vectors held as columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def euclidean_distance(left: Sequence[Column | str], right: Sequence[Column | str]) -> Column:
    """Unscaled Euclidean distance between two equally long column lists.

    Plain arithmetic, so it stays inside whole-stage code generation. No
    feature is normalised: the widest one (tempo) dominates; pass scaled
    columns to weigh features evenly.
    """
    if len(left) != len(right) or not left:
        raise ValueError("feature lists must be non-empty and of equal length")
    squares = [
        (F.col(a) if isinstance(a, str) else a) - (F.col(b) if isinstance(b, str) else b)
        for a, b in zip(left, right)
    ]
    total = squares[0] * squares[0]
    for diff in squares[1:]:
        total = total + diff * diff
    return F.sqrt(total)
