"""What each of several filters removes, in every order they could be applied.

A document is one of ``2 ** n`` combinations of passed and failed filters, so a
part of the corpus is an array of counts with one axis of length two for each
filter. Every question about an order of filters then selects "pass", "fail" or
"all" along each axis and adds up what is left. Texts are read once, whatever
the number of orders.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PASS, FAIL, ALL = (1, 0), (0, 1), (1, 1)

WORDS = r"array_remove(split(text, '[\\x20\\x09-\\x0D]+'), '')"

# Each condition is true for a document that fails. ``words`` is the array of
# its words; ``text`` is never null.
STANDARD = {
    "A": "size(words) < 100",
    "B": "100 * size(array_distinct(words)) < 80 * size(words)",
    "C": "100 * regexp_count(text, '[A-Z]') > 10 * length(text)",
    "D": "text rlike '[#$%&*|]'",
}


def tally(docs: DataFrame, filters: Mapping[str, str], labels: DataFrame, marks: Sequence[str], key: str = "doc_id", text: str = "text", part: str = "lang") -> DataFrame:
    """Documents per ``part`` and combination of failed filters: ``failures``
    has a bit for each of ``filters``, the first one's highest, and the lowest
    for a text that a smaller key has too. ``docs`` counts them, and each of
    ``marks`` those that ``labels`` gives a 1 there.

    A null text is an empty one, a null part is the part ``''``. Rows without a
    key are no one's copies and have no labels. If a key has several labels, a
    single 1 is enough. Each row counts, also if it repeats another.
    """
    source = docs.select(F.col(key).alias("key"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    bits = " + ".join(f"if({failed}, {1 << len(filters) - n}, 0)" for n, failed in enumerate(filters.values()))
    judged = source.withColumn("words", F.expr(WORDS)).select("key", "part", F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("digest"), F.expr(bits).alias("failures"))
    known = labels.groupBy(F.col(key).alias("key")).agg(*[F.coalesce(F.max(F.col(m) == 1), F.lit(False)).alias(m) for m in marks])
    rows = judged.join(known, "key", "left").select(*judged.columns, *[F.coalesce(m, F.lit(False)).alias(m) for m in marks])

    # Equal texts are first counted per part, so a text of any number of copies
    # is a few rows when its smallest key is looked up.
    kinds = ["digest", "failures", "part", *marks]
    keys = rows.groupBy(*kinds, "key").agg(F.count(F.lit(1)).alias("n"))
    copies = keys.groupBy(*kinds).agg(F.sum("n").alias("n"), F.sum(F.when(F.col("key").isNull(), F.col("n"))).alias("no_key"), F.min(F.when(F.col("key").isNotNull(), F.struct("key", "n"))).alias("first"))
    smallest = F.min("first.key").over(Window.partitionBy("digest"))
    original = F.coalesce("no_key", F.lit(0)) + F.when(F.col("first.key") == smallest, F.col("first.n")).otherwise(0)
    both = F.array(F.struct("failures", F.col("original").alias("docs")), F.struct((F.col("failures") + 1).alias("failures"), (F.col("n") - F.col("original")).alias("docs")))
    counted = copies.withColumn("original", original).select("part", *marks, F.inline(both)).where("docs > 0")
    return counted.groupBy("part", "failures").agg(F.sum("docs").alias("docs"), *[F.coalesce(F.sum(F.when(F.col(m), F.col("docs"))), F.lit(0)).alias(m) for m in marks])


def _select(choices: Sequence[Sequence[tuple[int, int]]], counts: np.ndarray) -> np.ndarray:
    """For each measure of ``counts`` and each of ``choices``, which picks
    "pass", "fail" or "all" along every axis, the sum of what was picked."""
    filters = counts.ndim - 1
    picks = np.array(choices, dtype=np.int64)
    operands = [x for axis in range(filters) for x in (picks[:, axis], [filters + 1, axis])]
    return np.einsum(counts, [filters, *range(filters)], *operands, [filters, filters + 1])


def interactions(counts: DataFrame, names: Sequence[str], marks: Sequence[str]) -> DataFrame:
    """For each part, each order of the filters ``names`` and each step, how many
    documents are ``kept`` after it, ``removed`` by it, ``redundant`` (they fail
    its filter, but an earlier one removed them), ``unique_fails`` (they fail no
    other filter), and removed with each of ``marks``. ``shapley`` is what the
    step's filter removes in all orders together, whatever its place.

    ``counts`` is a ``tally`` of the same filters. A part has ``2 ** n`` counts
    at most. Parts without documents have no rows.
    """
    orders, filters, measures = list(permutations(range(len(names)))), len(names), ["docs", *marks]
    before = [[PASS if f in order[:step] else ALL for f in range(filters)] for order in orders for step in range(filters)]
    own = [order[step] for order in orders for step in range(filters)]
    set_to = lambda choice, at, value: [value if f == at else c for f, c in enumerate(choice)]
    removes = [set_to(choice, f, FAIL) for choice, f in zip(before, own, strict=True)]
    keeps = [set_to(choice, f, PASS) for choice, f in zip(before, own, strict=True)]
    fails = [set_to([ALL] * filters, f, FAIL) for f in range(filters)]
    alone = [set_to([PASS] * filters, f, FAIL) for f in range(filters)]
    labels = ["".join(names[f] for f in order) for order in orders for _ in range(filters)]
    steps = [step + 1 for _ in orders for step in range(filters)]
    schema = "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, " + ", ".join(f"{m}_lost long" for m in marks) + ", shapley long"
    fields = [x.split()[0] for x in schema.split(", ")]

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                flat = np.zeros((len(measures), 1 << filters), dtype=np.int64)
                for cell in row["cells"]:
                    flat[:, cell["failures"]] = [cell[m] for m in measures]
                tensor = flat.reshape(-1, *[2] * filters)
                removed = _select(removes, tensor)
                shapley = np.zeros(filters, dtype=np.int64)
                np.add.at(shapley, own, removed[0])
                figures = [_select(keeps, tensor)[0], removed[0], _select(fails, tensor)[0][own] - removed[0], _select(alone, tensor)[0][own], *removed[1:], shapley[own]]
                yield pa.RecordBatch.from_arrays([pa.array([row["part"]] * len(own)), pa.array(labels), pa.array(steps, pa.int32()), *map(pa.array, figures)], fields)

    cells = counts.groupBy("part").agg(F.collect_list(F.struct("failures", *measures)).alias("cells"))
    return cells.mapInArrow(task, schema)
