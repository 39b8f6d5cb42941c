"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document. The ledger keeps the measurements
and one bit for each rule that failed, so a new policy, or the question of
what a single rule costs, needs no second pass over the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.text_arrays import bytes_hash, in_row, mix, slices, split_words, sums_by_text, windows_hash

MEASURES = ("n_words", "word_chars", "n_symbols", "n_upper", "n_lines", "n_dup_lines", "n_repeat_words")

# Each rule is true for a document that fails it. A rule's position is its bit,
# so rules are only ever added at the end.
RULES: dict[str, str] = {
    "few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "symbols": "5 * n_symbols > n_words",
    "shouting": "2 * n_upper > word_chars",
    "repeated_lines": "n_lines >= 4 and 2 * n_dup_lines > n_lines",
}


@dataclass(frozen=True)
class Policy:
    """The rules that reject a document, under a version name."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(rule) for rule in self.rules)


BASE = Policy("base", ("few_words", "repeated_phrases"))
STANDARD = Policy("standard", tuple(RULES))

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def _measure(texts: pa.Array) -> list[np.ndarray]:
    words = split_words(texts)
    data, offsets = words.data, words.offsets
    count = np.diff(words.first)
    begins_character = (data & 0xC0) != 0x80
    characters = np.zeros(len(data) + 1, dtype=np.int64)
    np.cumsum(begins_character, out=characters[1:])
    in_words = np.zeros(len(words.start) + 1, dtype=np.int64)
    np.cumsum(characters[words.end] - characters[words.start], out=in_words[1:])

    # Lines with a word, and how many of them differ within their text.
    breaks = np.flatnonzero(data == 0x0A)
    begins = np.union1d(breaks + 1, offsets[:-1])
    begins = begins[begins < len(data)]
    of = np.searchsorted(offsets, begins, side="right") - 1
    ends = np.minimum(np.append(breaks, len(data))[np.searchsorted(breaks, begins)], offsets[of + 1])
    full = np.searchsorted(words.start, ends) > np.searchsorted(words.start, begins)
    begins, ends, of = begins[full], ends[full], of[full]
    lines = np.bincount(of, minlength=len(count))
    salt = mix(np.arange(1, len(count) + 1))
    _, first = np.unique(bytes_hash(data, begins, ends) ^ salt[of], return_index=True)
    different = np.bincount(of[first], minlength=len(count))

    # Words inside a three-word window that its text has more than once.
    text = words.text
    windows = windows_hash(words.hashes(), 3)
    inside = np.flatnonzero(text[: len(windows)] == text[2:][: len(windows)])
    _, which, times = np.unique(windows[inside] ^ salt[text[inside]], return_inverse=True, return_counts=True)
    covered = np.zeros(len(text), dtype=bool)
    for step in range(3):
        covered[inside[times[which] > 1] + step] = True

    return [
        count,
        np.diff(in_words[words.first]),
        sums_by_text(_SYMBOL[data], offsets),
        sums_by_text((data >= 0x41) & (data <= 0x5A), offsets),
        lines,
        lines - different,
        sums_by_text(covered, words.first),
    ]


def measure(docs: DataFrame, key: str = "doc_id", text: str = "text", rows: bool = False) -> DataFrame:
    """``key`` and the measurements of each document's whole text. With
    ``rows``, the column ``row`` has the whole input row.

    Words are runs of anything but ASCII white space. A null text measures as
    an empty one, with zeros. Each input row gives one row.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, texts):
            figures = [pa.array(x.astype(np.int64)) for x in _measure(texts(batch))]
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in carried], *figures], [*carried, *MEASURES])

    source = docs.select(F.col(key).alias("key"), F.struct("*").alias("row") if rows else F.col(text).cast("string").alias("text"))
    texts = in_row(docs.columns.index(text)) if rows else lambda batch: batch.column("text")
    carried = [c for c in source.columns if c != "text"]
    schema = source.select(*carried).schema
    for name in MEASURES:
        schema = schema.add(name, "long")
    return source.mapInArrow(task, schema).withColumnRenamed("key", key)


def ledger(docs: DataFrame, key: str = "doc_id", text: str = "text", rows: bool = False) -> DataFrame:
    """The measurements with ``failures``, one bit for each failed rule."""
    bits = [F.when(F.expr(rule), F.lit(1 << n)).otherwise(F.lit(0)) for n, rule in enumerate(RULES.values())]
    return measure(docs, key, text, rows).withColumn("failures", reduce(Column.bitwiseOR, bits).cast("long"))


def passes(policy: Policy, failures: str = "failures") -> Column:
    """True where no rule of ``policy`` failed."""
    return F.col(failures).bitwiseAND(F.lit(policy.mask)) == 0


def accepted(docs: DataFrame, policy: Policy, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``policy`` lets through."""
    return ledger(docs, key, text, rows=True).where(passes(policy)).select("row.*")


def ablation(entries: DataFrame, policy: Policy) -> DataFrame:
    """For each rule of ``policy``: documents that fail it, and documents that
    only it rejects, which would come back without it. Documents are first
    counted per combination of bits, so the rest works on a few rows."""
    combinations = entries.groupBy(F.col("failures").bitwiseAND(F.lit(policy.mask)).alias("bits")).count()
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << list(RULES).index(r)).cast("long").alias("bit")) for r in policy.rules])
    return (
        combinations.select("bits", "count", F.inline(rules))
        .groupBy("rule")
        .agg(
            F.coalesce(F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("count"))), F.lit(0)).alias("failed"),
            F.coalesce(F.sum(F.when(F.col("bits") == F.col("bit"), F.col("count"))), F.lit(0)).alias("failed_only_this"),
        )
    )
