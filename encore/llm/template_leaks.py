"""Find benchmark items in documents, also where their details were changed.

Texts are reduced to templates: numbers, names and units give way to typed
placeholders, and the rest is lower-cased. Documents and items that share a
window of their templates are joined on its hash. A re-parameterised question
replaces each value by one other value throughout, so a match counts only if
the slots of a document agree with such a replacement. Windows of plain words
are joined too, so that a word-for-word copy is found whatever its templates
look like.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm import bit_filter
from encore.llm.text_arrays import mix, runs_hash, slices, split_words, windows_hash

WINDOW = 10  # words; a shorter item is compared whole
# Templates of fewer words, or with a smaller share that isn't placeholders,
# fit too many texts. Such items are found by their own words and values.
SHORTEST = 5
LITERALS = 0.6

UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms ton tons pound pounds ounce ounces "
    "ml l litre litres liter liters gallon gallons second seconds minute minutes hour hours day days week weeks month months year years "
    "percent degrees dollar dollars cent cents euro euros mph kmh volt volts watt watts joule joules"
).split()
_UNITS = np.sort(split_words(pa.array([" ".join(UNITS)])).hashes())
NUMBER, NAME, UNIT = (np.uint64(x) for x in mix(np.array([11, 12, 13])))

# Words end at white space and ASCII punctuation.
_BETWEEN = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])
_MARKS = _BETWEEN & np.array([not chr(b).isspace() for b in range(256)])
_IN_NUMBER = np.frombuffer(b",.:/", dtype=np.uint8)


def _readings(texts: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
    """The ways to read all texts: as plain words, then as templates. Each is
    the words (placeholders are their types), the hash of what stands there,
    the number of the plain word that each begins with, and where each text's
    begin."""
    words = split_words(texts, _BETWEEN)
    codes = words.hashes(lower=True)
    yield codes, codes, np.arange(len(codes)), words.first
    if not len(codes):
        return
    data = np.append(words.data, np.uint8(0))
    initial, second = data[words.start], data[words.start + 1]
    number = (initial >= 0x30) & (initial <= 0x39)
    same_text = np.append(False, words.text[1:] == words.text[:-1])
    one_byte = np.append(False, words.start[1:] - words.end[:-1] == 1) & same_text
    before = data[words.start - 1]
    marks = np.append(0, np.cumsum(_MARKS[words.data]))
    only_space = np.append(False, marks[words.start[1:]] == marks[words.end[:-1]]) & same_text
    # A name is capitalised inside a sentence. One space before it shows that;
    # a line break or more spaces may also stand before a new sentence.
    for adjoins in (one_byte & (before == 0x20), only_space):
        name = adjoins & (initial >= 0x41) & (initial <= 0x5A) & ((second >= 0x61) & (second <= 0x7A) | (second >= 0x80))
        unit = adjoins & np.append(False, number[:-1]) & np.isin(codes, _UNITS)
        kinds = np.select([number, unit, name], [NUMBER, UNIT, NAME], np.uint64(0))
        # "12,500" and "Maria Lopez" are one value each. "3, 5, 7" may be read
        # as a list of any length, but the "7." before a question isn't part of it.
        follows = same_text & np.append(False, (kinds[1:] == kinds[:-1]) & (kinds[1:] > 0))
        for joined in (follows, follows & (~number | one_byte & np.isin(before, _IN_NUMBER))):
            starts = np.flatnonzero(~joined)
            values = runs_hash(codes, starts, np.append(starts[1:], len(codes)))
            yield np.where(kinds[starts] > 0, kinds[starts], codes[starts]), values, starts, np.searchsorted(starts, words.first)


def _windows(reading: tuple[np.ndarray, ...], length: int, whole: bool, plain: bool) -> tuple[np.ndarray, ...]:
    """For each window of ``length`` words of a reading: its text, its place
    there in plain words and in the reading's, its hash, and where its slots
    are among all slots (with their values). ``whole`` keeps only texts of
    exactly that length. Templates without slots are left to the ``plain``
    reading."""
    codes, values, word, first = reading
    slot = np.zeros(len(codes), dtype=bool) if plain else np.isin(codes, [NUMBER, NAME, UNIT])
    slots = np.zeros(len(codes) + 1, dtype=np.int64)
    np.cumsum(slot, out=slots[1:])
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    at = np.arange(max(len(codes) - length + 1, 0))
    fits = text[at] == text[at + length - 1] if len(at) else np.zeros(0, dtype=bool)
    if whole:
        fits &= np.diff(first)[text[at]] == length
    held = slots[at + length] - slots[at]
    at = at[fits & (plain | (held > 0) & (held <= (1 - LITERALS) * length))]
    hashes = windows_hash(codes, length)[at] if len(at) else np.zeros(0, dtype=np.uint64)
    begins = first[text[at]]
    return text[at], word[at] - word[begins], at - begins, hashes, slots[at], slots[at + length], values[slot]


def _rows(source: DataFrame, wanted: set[tuple[int, int]] | None, known: np.ndarray | None) -> DataFrame:
    """``key``, ``reading``, ``word``, ``at``, ``length``, ``template`` (a
    hash) and the values of the ``slots`` of windows. Those of items are all;
    of documents only those of the ``wanted`` readings and lengths that
    ``known`` lets through."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            for number, reading in enumerate(_readings(batch.column("text"))):
                for length in range(SHORTEST if number else 1, WINDOW + 1):
                    if wanted is not None and (number, length) not in wanted:
                        continue
                    whole = length == 1 or wanted is None and length < WINDOW
                    text, *places, hashes, begin, end, values = _windows(reading, length, whole, number == 0)
                    if known is not None:
                        keep = bit_filter.may_have(known, hashes)
                        text, *places, hashes, begin, end = (x[keep] for x in (text, *places, hashes, begin, end))
                    values = values.view(np.int64)
                    slots = pa.array([values[a:b] for a, b in zip(begin.tolist(), end.tolist(), strict=True)], pa.list_(pa.int64()))
                    same = [pa.array(np.full(len(text), n)) for n in (number, length)]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("key").take(pa.array(text)), *same, *map(pa.array, places), pa.array(hashes.view(np.int64)), slots],
                        ["key", "reading", "length", "word", "at", "template", "slots"],
                    )

    kind = source.schema["key"].dataType.simpleString()
    return source.mapInArrow(task, f"key {kind}, reading long, length long, word long, at long, template long, slots array<long>")


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row for each document with benchmark items in it: ``key``,
    ``items`` (their ids) and ``n_windows`` (at how many words a window begins
    that it has in common with an item, summed over the items).

    Null texts and texts without words match nothing. An item of few words is
    found wherever they follow one another; punctuation isn't compared. An item
    of one word is only found in a text that has no other. Rows
    without a key or an item id are left out. Rows that repeat a key are
    judged as one document.
    """
    items = benchmark.where(F.col(item).isNotNull()).select(F.col(item).alias("key"), F.col(item_text).cast("string").alias("text"))
    source = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    wanted = _rows(items, None, None)
    present = {(row.reading, row.length) for row in wanted.select("reading", "length").distinct().collect()}
    found = _rows(source, present, bit_filter.build(wanted, "template")).withColumnRenamed("key", "doc")
    sought = wanted.select(F.col("key").alias("item"), F.col("at").alias("item_at"), "reading", "length", "template", F.col("slots").alias("item_slots"))
    pairs = found.join(sought, ["reading", "length", "template"]).select(
        "doc", "item", "reading", "word", (F.col("at") - F.col("item_at")).alias("shift"), F.arrays_zip("item_slots", "slots").alias("slots")
    )

    # One placing of an item in a document: its windows all have one shift.
    # Overlapping windows repeat their slots, so few distinct pairs remain.
    # Plain words have no slots, so what is copied word for word always counts.
    placing = ["doc", "item", "reading", "shift"]
    placed = pairs.groupBy(*placing).agg(F.collect_set("word").alias("words"), F.array_distinct(F.flatten(F.collect_set("slots"))).alias("slots"))
    replaced = F.transform("slots", lambda s: s["item_slots"])
    consistent = F.size(F.array_distinct(replaced)) == F.size("slots")
    return (
        placed.where(consistent)
        .groupBy("doc", "item")
        .agg(F.size(F.array_distinct(F.flatten(F.collect_list("words")))).alias("windows"))
        .groupBy(F.col("doc").alias(key))
        .agg(F.array_sort(F.collect_set("item")).alias("items"), F.sum("windows").alias("n_windows"))
    )
