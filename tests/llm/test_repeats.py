"""Near copies, repeated passages and repeated bytes against brute force."""

import random

import numpy as np
import pytest

from encore.llm import near_copies, repeated_bytes, repeated_passages, repeats
from encore.llm.suffix_groups import suffix_array
from tests.llm import plain


def test_suffix_array_sorts_all_suffixes():
    pick = random.Random(2)
    for _ in range(500):
        symbols = [pick.randrange(pick.choice([1, 2, 4])) for _ in range(pick.randint(0, 15))]
        assert suffix_array(np.array(symbols, dtype=np.int64)).tolist() == sorted(range(len(symbols)), key=lambda i: symbols[i:])


def test_automaton_finds_longest_matches():
    pick = random.Random(3)
    for _ in range(200):
        known = [[pick.randrange(3) for _ in range(pick.randint(1, 12))] for _ in range(3)]
        automaton = repeated_passages.SuffixAutomaton()
        for sequence in known:
            automaton.add(sequence)
        parts = {tuple(s[a:b]) for s in known for a in range(len(s)) for b in range(a, len(s) + 1)}
        asked = [pick.randrange(4) for _ in range(12)]
        longest = [max(n for n in range(end + 1) if tuple(asked[end - n : end]) in parts or not n) for end in range(1, 13)]
        assert automaton.matches(asked) == longest


@pytest.mark.parametrize("percent, size", [(85, 4), (80, 5)])
def test_components_match_all_pairs(odd_docs, odd_texts, percent, size):
    rows = near_copies.components(odd_docs, percent, size).collect()
    assert {r.doc_id: r.component_id for r in rows} == plain.components(odd_texts, percent, size)
    assert {r.doc_id: r.n_shingles for r in rows} == {i: len(plain.shingles(t, size)) for i, t in odd_texts.items()}


def test_long_sets_match_all_pairs(spark):
    """Made-up texts on both sides of the sizes at which sketches get longer.
    Some are near copies, others share only a passage."""
    pick, texts = random.Random(5), {}
    for group, length in enumerate([1_020, 1_100, 2_040, 2_100, 4_090, 4_500]):
        words = [f"{group}.{n}" for n in range(length)]
        for copy, edits in enumerate([0, 8, 14, 20, 40, 80]):
            changed = list(words)
            for at in pick.sample(range(length), edits * length // 1_000):
                changed[at] = f"new{group}.{copy}.{at}"
            texts[10 * group + copy] = " ".join(changed + [f"grown{n}" for n in range(40 * copy)])
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = near_copies.components(docs, 85, 4).collect()
    assert {r.doc_id: r.component_id for r in rows} == plain.components(texts, 85, 4)


@pytest.mark.parametrize("block", [1_000, 3])
def test_passages_and_bytes_match_brute_force(odd_docs, odd_texts, monkeypatch, block):
    monkeypatch.setattr(repeats, "BLOCK", block)  # small blocks: anchors are compared piecewise
    rows = repeated_passages.remove_repeated_passages(odd_docs, 50).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, bytes(r.kept)) for r in rows} == plain.without_earlier_passages(odd_texts, 50)
    rows = repeated_bytes.remove_repeated_bytes(odd_docs, 400).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows} == plain.without_repeated_bytes(odd_texts, 400)


def test_repeated_rows_and_missing_keys(odd_docs, odd_texts):
    twice = odd_docs.union(odd_docs).union(odd_docs.selectExpr("cast(null as long) doc_id", "text", "source", "n_words", "size", "row"))
    passages, parts = plain.without_earlier_passages(odd_texts, 50), plain.without_repeated_bytes(odd_texts, 400)
    for row in repeated_passages.remove_repeated_passages(twice).collect():
        assert row.n_removed == (passages[row.doc_id][1] if row.doc_id is not None else 0)
    for row in repeated_bytes.remove_repeated_bytes(twice).collect():
        assert row.n_removed == (parts[row.doc_id][1] if row.doc_id is not None else 0)
    groups = near_copies.components(twice, 85, 4).collect()
    assert len(groups) == 3 * len(odd_texts)
    assert {(r.doc_id, r.component_id) for r in groups} == {(None, None), *plain.components(odd_texts, 85, 4).items()}


def test_empty_tables(no_docs):
    assert near_copies.components(no_docs).isEmpty()
    assert repeated_passages.remove_repeated_passages(no_docs).isEmpty()
    assert repeated_bytes.remove_repeated_bytes(no_docs).isEmpty()


def test_long_sets_right_at_the_limit(spark):
    word = lambda kind, n: f"{kind}{n}"
    text = lambda kind, size: " ".join(word(kind, n) for n in range(size + 3))
    # 85 of 100 shingles are shared, then one fewer.
    rows = [(1, text("a", 40_000)), (2, text("a", 34_000)), (3, text("b", 40_000)), (4, text("b", 33_999)), (5, text("c", 2_000)), (6, text("c", 1_700)), (7, text("d", 2_000)), (8, text("d", 1_699))]
    found = near_copies.components(spark.createDataFrame(rows, "doc_id long, text string"), percent=85, shingle=4)
    assert {r.doc_id: r.component_id for r in found.collect()} == {1: 1, 2: 1, 3: 3, 4: 4, 5: 5, 6: 5, 7: 7, 8: 8}


def test_a_pair_that_shares_many_shingles_meets_only_a_few_times(spark):
    """Three documents in components of their own; each pair shares hundreds of
    shingles, or just one."""
    holds = {1: [*range(0, 600), 5_000], 2: [n for n in range(0, 600) if n % 7], 3: [5_000]}
    buckets = spark.createDataFrame([(doc, n, doc) for doc, held in holds.items() for n in held], "doc long, shingle long, component long")
    parities = ", ".join(f"0L as {p}" for p in near_copies.PARITY)
    sketches = spark.range(1, 4).selectExpr("id as doc", "600L as size", *parities.split(", "), "cast(null as array<long>) as long_sketch")
    pairs = [tuple(sorted(row)) for row in near_copies._open_pairs(buckets, sketches, 80).collect()]
    assert set(pairs) == {(1, 2), (1, 3)}
    assert len(pairs) < 5
