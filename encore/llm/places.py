"""Number the rows of each group in order, whatever a group's size.

A window function would sort a whole group in one task. Here Spark sorts all
rows by ranges, so a large group spans many tasks. Each task numbers its own
rows, and a small table has the number of a group's rows in earlier tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number(rows: DataFrame, group: Sequence[str], order: Sequence[str], path: str) -> DataFrame:
    """``rows`` with ``place``, from 0 by ``order`` within ``group``, and
    ``in_group``, the number of the group's rows.

    Nulls come first, and null groups are groups. Rows that are alike in
    ``group`` and ``order`` get neighbouring places in any order. The numbered
    rows are stored at ``path``, so that they keep their places when a task
    runs again.
    """
    columns = [*group, *order]
    ordered = rows.repartitionByRange(*columns).sortWithinPartitions(*columns)
    ordered.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    stored = rows.sparkSession.read.parquet(path).withColumn("_task", F.shiftright("_row", 33))

    tasks = stored.groupBy(*group, "_task").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    whole = Window.partitionBy(*group)
    earlier = whole.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = tasks.select(
        *[F.col(c).alias(f"_of_{n}") for n, c in enumerate(group)], F.col("_task").alias("_of_task"),
        (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"),
        F.sum("_rows").over(whole).alias("in_group"),
    )
    same = F.col("_task") == F.col("_of_task")
    for n, c in enumerate(group):
        same &= F.col(c).eqNullSafe(F.col(f"_of_{n}"))
    return stored.join(starts, same).select(*rows.columns, (F.col("_row") + F.col("_shift")).alias("place"), "in_group")
