"""The nearest neighbours of every row among all rows, exactly.

Equal vectors are searched once, whatever their number. The distinct ones are cut
into strips of a few thousand that are short in every direction: a sample of the
vectors is halved along its widest column until the parts are small enough. A
vector's neighbours within its own strip bound how far any better one can be, so it
only visits strips whose bounding box comes that close, and brings back only what
is closer. The sample decides where the cuts fall, never what is found. A task
compares one strip with the visitors of a few others at a time, also where many
vectors crowd together.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators.ranking import top_k
from encore.session import fresh_path

STRIP = 2000
SAMPLE = 200_000  # vectors that decide the cuts
VISITORS = 32  # strips whose vectors visit another strip together
DIGITS = 9
SLACK = 10.0 ** (1 - DIGITS)  # more than rounding can move a distance
BLOCK = 256  # vectors compared at once, to bound a task's memory


def _squares(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    total = np.zeros((len(left), len(right)))
    for i in range(left.shape[1]):
        gap = left[:, i, None] - right[None, :, i]
        total += gap * gap
    return total


def _cuts(sample: np.ndarray, most: float) -> np.ndarray:
    """Halve the sample along its widest column until no part has more than ``most``
    vectors. One row per part: column, value, and the rows of the parts below and from
    that value on. A final part has column -1 and its number as value."""
    cuts, waiting, strips = [], [(sample, None)], 0
    while waiting:
        part, parent = waiting.pop()
        if parent is not None:
            cuts[parent[0]][parent[1]] = len(cuts)
        spread = np.ptp(part, axis=0) if len(part) > max(most, 1) else np.zeros(1)
        if not spread.max() > 0:
            cuts.append([-1, strips, 0, 0])
            strips += 1
            continue
        column = int(spread.argmax())
        values = part[:, column]
        value = np.partition(values, len(values) // 2)[len(values) // 2]
        if value == values.min():
            value = values[values > value].min()
        waiting += [(part[values >= value], (len(cuts), 3)), (part[values < value], (len(cuts), 2))]
        cuts.append([column, value, 0, 0])
    return np.array(cuts, float)


def _strip_of(vectors: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    at = np.zeros(len(vectors), int)
    while True:
        column = cuts[at, 0].astype(int)
        inner = np.flatnonzero(column >= 0)
        if not len(inner):
            return cuts[at, 1].astype(int)
        upper = vectors[inner, column[inner]] >= cuts[at[inner], 1]
        at[inner] = np.where(upper, cuts[at[inner], 3], cuts[at[inner], 2])


def nearest_neighbours(rows: DataFrame, id_col: str, columns: Sequence[str], k: int, strip: int = STRIP) -> DataFrame:
    """Each row's ``k`` closest others as ``rank``, ``near_id`` and ``distance``: Euclidean,
    rounded to 9 decimals, ties by id. ``rows`` has distinct ids and finite values.

    A sample of at most about ``SAMPLE`` vectors and one bounding box for each ``strip``
    distinct vectors, about 100 bytes, pass through Spark's driver.
    """
    columns, spark = list(columns), rows.sparkSession
    # A vector's first k + 1 ids are all that can be listed, the row itself included.
    first = top_k(rows.select(id_col, *columns), [F.col(id_col).asc()], k + 1, columns)
    path = fresh_path(spark, "neighbour_points")
    first.groupBy(*columns).agg(F.collect_list(id_col).alias("ids")).write.parquet(path)
    points = spark.read.parquet(path)
    share = min(1.0, SAMPLE / max(points.count(), 1))
    sample = points.select(*columns) if share == 1 else points.select(*columns).sample(share, seed=1)
    cuts = _cuts(sample.toPandas().to_numpy(float), strip * share)

    @F.pandas_udf("int")
    def strip_of(*values: pd.Series) -> pd.Series:
        return pd.Series(_strip_of(np.column_stack(values).astype(float), cuts))

    # Few bytes mean much work here, so the number of tasks follows the number of strips.
    tasks = int((cuts[:, 0] < 0).sum()) // 4 + 1
    path = fresh_path(spark, "neighbour_strips")
    points.withColumn("strip", strip_of(*columns)).write.parquet(path)
    points = spark.read.parquet(path)
    corners = [f(c).alias(f"{name}_{c}") for name, f in (("low", F.min), ("high", F.max)) for c in columns]
    boxes = points.groupBy("strip").agg(*corners).toPandas()
    low, high = (boxes[[f"{name}_{c}" for c in columns]].to_numpy(float) for name in ("low", "high"))
    numbers = boxes["strip"].to_numpy()

    def visits(part: pd.DataFrame) -> pd.DataFrame:
        own, found = part[columns].to_numpy(float), []
        for start in range(0, len(own), BLOCK):
            block = own[start:start + BLOCK]
            reach = np.sqrt(np.partition(_squares(block, own), k, axis=1)[:, k]) if len(own) > k else np.full(len(block), np.inf)
            reach += SLACK
            gap = np.zeros((len(block), len(low)))
            for i in range(len(columns)):
                value = block[:, i, None]
                gap += np.maximum(np.maximum(low[:, i] - value, value - high[:, i]), 0) ** 2
            row, box = np.nonzero(np.sqrt(gap) <= reach[:, None])
            found.append(pd.DataFrame(block[row], columns=columns).assign(
                reach=reach[row], strip=numbers[box], visitors=part["strip"].iloc[0] // VISITORS
            ))
        return pd.concat(found)

    def compare(seekers: pd.DataFrame, part: pd.DataFrame) -> pd.DataFrame:
        wanted, held, reach = seekers[columns].to_numpy(float), part[columns].to_numpy(float), seekers["reach"].to_numpy()
        listed = part["ids"].explode()
        ids, counts = listed.to_numpy(), part["ids"].str.len().to_numpy()
        starts, order = np.cumsum(counts) - counts, listed.rank(method="first").to_numpy()
        found = []
        for start in range(0, len(wanted), BLOCK):
            squares = _squares(wanted[start:start + BLOCK], held)
            row, point = np.nonzero(squares <= reach[start:start + BLOCK, None] ** 2)
            distance = np.round(np.sqrt(squares[row, point]), DIGITS)
            # One entry for each id of a point, then each seeker's first k + 1.
            times = counts[point]
            entry = np.repeat(starts[point] - np.cumsum(times) + times, times) + np.arange(times.sum())
            row, distance = np.repeat(row, times), np.repeat(distance, times)
            best = np.lexsort((order[entry], distance, row))
            best = best[np.arange(len(best)) - np.searchsorted(row[best], row[best]) <= k]
            found.append(pd.DataFrame(wanted[start + row[best]], columns=columns).assign(near_id=ids[entry[best]], distance=distance[best]))
        return pd.concat(found) if found else pd.DataFrame(columns=[*columns, "near_id", "distance"])

    vector = ", ".join(f"`{c}` double" for c in columns)
    path = fresh_path(spark, "neighbour_visits")
    points.repartition(tasks, "strip").groupBy("strip").applyInPandas(visits, f"{vector}, reach double, strip int, visitors int").write.parquet(path)
    seekers, pair = spark.read.parquet(path), ["strip", "visitors"]
    visited = seekers.select(*pair).distinct().join(points, "strip").withColumnsRenamed({"strip": "visited", "visitors": "visited_by"})
    id_type = rows.schema[id_col].dataType.simpleString()
    visited = visited.repartition(tasks, "visited", "visited_by").groupBy("visited", "visited_by")
    matches = seekers.repartition(tasks, *pair).groupBy(*pair).cogroup(visited).applyInPandas(
        compare, f"{vector}, near_id {id_type}, distance double"
    )
    order = [F.col("distance").asc(), F.col("near_id").asc()]
    near = top_k(matches, order, k + 1, columns).drop("rank")
    others = rows.select(id_col, *columns).join(near, columns).where(F.col(id_col) != F.col("near_id"))
    return top_k(others, order, k, (id_col,)).select(id_col, "rank", "near_id", "distance")
