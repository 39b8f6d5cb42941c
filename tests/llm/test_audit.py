"""Filter interactions, weighted mixtures and manifests against plain versions."""

import re
from hashlib import sha256
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from encore.llm import filter_audit, merkle_manifest, places, target_mix
from encore.session import fresh_path


def test_numbers_rows_in_groups(spark):
    rows = [(None if i % 7 == 0 else "big" if i % 3 else "small", i * 37 % 101) for i in range(500)]
    found = places.number(spark.createDataFrame(rows, "name string, value long"), ["name"], ["value"], fresh_path(spark, "places")).collect()
    for name in (None, "big", "small"):
        values = sorted(v for n, v in rows if n == name)
        assert [(r.value, r.in_group) for r in sorted((r for r in found if r.name == name), key=lambda r: r.place)] == [(v, len(values)) for v in values]
        assert sorted(r.place for r in found if r.name == name) == list(range(len(values)))


def _failed(text, copies):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return (len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), bool(re.search(r"[#$%&*|]", text)), copies)


def test_filter_interactions_equal_applying_them(spark, odd_texts, no_docs):
    rows = [(i, t, None if i % 4 == 0 else f"l{i % 2}", "x") for i, t in odd_texts.items()] * 2 + [(None, "", "l1", "x"), (1, odd_texts[10], "", "x")]
    labels = [(i, i % 2, (i + 1) % 3) for i in odd_texts if i % 5] + [(4, None, None), (4, 1, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, words string")
    labels_table = spark.createDataFrame(labels, "doc_id long, good int, toxic int")
    marks = ["good", "toxic"]
    found = filter_audit.interactions(filter_audit.tally(docs, filter_audit.STANDARD, labels_table, marks), "ABCDE", marks)

    least = {}
    for i, text, _, _ in rows:
        if i is not None:
            least[text or ""] = min(i, least.get(text or "", i))
    judged = [(lang or "", _failed(text or "", i is not None and least[text or ""] < i), *(any((i, 1) == (k, row[n]) for k, *row in labels) for n in (0, 1))) for i, text, lang, _ in rows]
    expected, removed_by = {}, {}
    for part in {part for part, *_ in judged}:
        for order in permutations(range(5)):
            left = [row for row in judged if row[0] == part]
            whole = list(left)
            for step, f in enumerate(order, start=1):
                gone = [row for row in left if row[1][f]]
                left = [row for row in left if not row[1][f]]
                removed_by[part, f] = removed_by.get((part, f), 0) + len(gone)
                failing = [row for row in whole if row[1][f]]
                expected[part, "".join("ABCDE"[x] for x in order), step] = (len(left), len(gone), len(failing) - len(gone), sum(sum(row[1]) == 1 for row in failing), sum(row[2] for row in gone), sum(row[3] for row in gone))
    result = {tuple(row)[:3]: tuple(row)[3:] for row in found.collect()}
    assert result == {key: (*row, removed_by[key[0], "ABCDE".index(key[1][key[2] - 1])]) for key, row in expected.items()}
    assert filter_audit.interactions(filter_audit.tally(no_docs.withColumn("lang", F.lit("en")), filter_audit.STANDARD, labels_table, marks), "ABCDE", marks).isEmpty()


@pytest.mark.parametrize("lengths, copies, budget, short", [([3, 5, 9], [4, 1, 7], 32, 0), ([10], [3], 14, 4), ([10], [3], 16, -4), ([2, 4], [50, 50], 301, 1), ([1, 2, 30_000], [90_000, 7, 40], 900_001, 0), ([1], [5], 9, 4)])
def test_fills_budgets(lengths, copies, budget, short):
    lengths, copies = np.array(lengths), np.array(copies)
    taken = target_mix.fill(lengths, copies, budget)
    assert (taken >= 0).all() and (taken <= copies).all()
    assert budget - int((taken * lengths).sum()) == short


def test_mixture_meets_its_targets(spark, no_docs):
    rows = [(i % 900, f"s{i % 2}" if i % 3 else "large", i * 7919 % 60) for i in range(1000)] + [(None, None, 1 + i % 9) for i in range(200)] + [(5, "empty", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long").withColumn("weight", F.lit("x"))
    weights = {None: 50, "s0": 2, "s1": 1, "large": 1, "absent": 9, "empty": 1}
    table = spark.createDataFrame(list(weights.items()), "source string, weight int")
    found = target_mix.mix(docs, table)
    assert sorted(map(str, found.collect())) == sorted(map(str, target_mix.mix(docs.repartition(5), table).collect()))

    sizes = {s: sum(size for _, source, size in rows if source == s) for s in {source for _, source, _ in rows}}
    full, goal = set(), {}
    while True:
        rest, open_weights = sum(sizes.values()) - sum(3 * sizes[s] for s in full), sum(weights[s] for s in sizes if s not in full)
        goal = {s: 3 * sizes[s] if s in full else rest * weights[s] / open_weights for s in sizes}
        above = {s for s in sizes if goal[s] > 3 * sizes[s]}
        if not above:
            break
        full |= above
    assert full == {None, "empty"}
    taken = {r.source_size: (r.taken, r.target) for r in found.groupBy("source_size").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect()}
    for source, size in sizes.items():
        assert taken[size][1] == pytest.approx(goal[source])
        assert abs(taken[size][0] - goal[source]) <= 2  # all lengths of one source are multiples of 3
    assert found.count() == len(rows)
    assert found.where("taken > 3 * size or size > 0 and taken % size != 0").isEmpty()
    assert target_mix.mix(no_docs, table).isEmpty()


def _digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _climb(nodes):
    """The last node, and the siblings of each leaf by levels."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, place in enumerate(at):
            start = place - place % 16
            paths[leaf] += [nodes[n] for n in range(start, min(start + 16, len(nodes))) if n != place]
        nodes, at = [_digest(*nodes[n : n + 16]) for n in range(0, len(nodes), 16)], [place // 16 for place in at]
    return nodes[0], paths


@pytest.mark.parametrize("groups", [1, 40])
def test_manifest_equals_hashing_by_hand(spark, no_docs, groups):
    rows = [(i, None if i % groups == 3 else f"é{i % groups}" if i % 2 else "big", None if i % 5 else f"text {i}") for i in range(700 if groups > 1 else 0)] + [(9_000, "one", "lone"), (9_000, "one", "same key")] * (groups > 1)
    rows = rows or [(i, "single", "x") for i in range(17)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("tree", F.lit(1)).repartition(5)
    leaves = docs.withColumn("leaf", merkle_manifest.leaf(["doc_id", "source", "text"])).withColumn("now", merkle_manifest.leaf(["doc_id", "source", F.when(F.col("doc_id") % 3 == 0, "changed").otherwise(F.col("text"))]))
    found = merkle_manifest.prove(leaves, carry=["now"]).select("*", merkle_manifest.siblings_digest().alias("siblings"), merkle_manifest.fold("now").alias("folded"), merkle_manifest.fold("leaf").alias("own"))

    value = lambda x: "-" if x is None else f"{len(str(x).encode())}:{x}"
    by_source = {}
    for row in rows:
        by_source.setdefault(row[1], []).append((row[0], _digest(*map(value, row))))
    order = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = [_climb([leaf for _, leaf in sorted(by_source[s])]) for s in order]
    root, above = _climb([top for top, _ in trees])
    expected = {}
    for source, (top, paths), higher in zip(order, trees, above, strict=True):
        for (_, leaf), path in zip(sorted(by_source[source]), paths, strict=True):
            expected[leaf] = (top, root, _digest(*path, *higher))
    found = found.collect()
    assert {r.leaf: (r.subroot, r.root, r.siblings) for r in found} == expected
    assert len(found) == len(rows)
    assert all(r.own == root for r in found)
    assert all((r.folded == root) == (r.doc_id % 3 != 0) for r in found)
    assert merkle_manifest.prove(no_docs.withColumn("leaf", F.lit("x"))).isEmpty()
