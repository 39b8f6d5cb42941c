"""Top-k and latest-n, globally or per listener.

Globally (``by=()``) a top-k is ``orderBy().limit()``, which Spark runs as a
per-partition top-k merged on one task (``TakeOrderedAndProject``); only k
rows per partition move. Per key it is a ``row_number`` filter, which Spark
plans with a partial ``WindowGroupLimit`` before the shuffle, so even a key
holding a third of all rows ships at most k rows per map partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, by: Sequence[str] = (), rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` (per ``by`` group), numbered from 1.

    ``order`` must be a total order within a group, or ties are cut
    arbitrarily; callers always end it with the group's key columns.
    """
    if k < 0:
        raise ValueError("k must be non-negative")
    if not by:
        first = df.orderBy(*order).limit(k)
        return first.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    window = Window.partitionBy(*by).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(window))
    return ranked.where(F.col(rank_col) <= k)


def recent_plays(history: DataFrame, n: int = 100, by: Sequence[str] = ()) -> DataFrame:
    """The latest ``n`` plays (per ``by`` group), newest first, all columns.

    Plays at the same instant by different listeners are ordered by listener.
    """
    order = [F.col("played_at").desc()] + [F.col(c).asc() for c in ("user_id",) if c not in by]
    ranked = top_k(history, order, n, by)
    return ranked.select("rank", *history.columns)
