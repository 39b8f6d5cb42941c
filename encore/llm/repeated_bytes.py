"""Remove byte strings that occur more than once anywhere in a corpus.

Around a shared anchor, two texts have a window in common exactly if their
matches to its left and to its right are long enough together. A suffix array
of what stands right of the anchors, and one of what stands left of them read
backwards, put texts with long matches next to each other, so that texts equal
to any depth form runs in both.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from encore.llm.repeats import Group, as_bytes, cut, find_repeats, mark, packed
from encore.llm.suffix_groups import suffix_array
from encore.llm.text_arrays import sums_by_text, text_bytes
from encore.llm.word_tokens import running_sum

STRIDE = 40  # bytes that make one symbol of the suffix arrays


def _runs(group: np.ndarray, rows: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of ``rows`` (one padded byte string each, ``sizes`` bytes of
    which count) within their groups, and how many bytes each has in common
    with the one before it; -1 where a group begins."""
    count, width = rows.shape
    blocks = np.zeros((count, width // STRIDE, STRIDE + 1), dtype=np.uint8)
    blocks[:, :, :STRIDE] = rows.reshape(count, -1, STRIDE)
    blocks[:, :, STRIDE] = 1  # numpy ignores zeros at the end of a string
    _, symbols = np.unique(blocks.reshape(-1, STRIDE + 1).view(f"S{STRIDE + 1}").ravel(), return_inverse=True)
    text = np.column_stack([group, symbols.reshape(count, -1) + group.max() + 1])
    starts = suffix_array(text.ravel())
    order = starts[starts % text.shape[1] == 0] // text.shape[1]
    a, b = order[:-1], order[1:]
    same = np.cumprod(rows[a] == rows[b], axis=1, dtype=np.uint8).sum(axis=1, dtype=np.int64)
    same = np.where(group[a] == group[b], np.minimum(same, np.minimum(sizes[a], sizes[b])), -1)
    return order, np.append(-1, same)


def _compare(window: int, gram: int, group: Group) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = text_bytes(group.content.cast(pa.large_binary()).view(pa.large_string()))
    count, reach = len(group.doc), window - gram
    width = -(-reach // STRIDE) * STRIDE
    anchor = offsets[:-1] + group.left
    sizes = (group.left, offsets[1:] - anchor - gram)
    step = np.arange(width)
    data = np.append(data, np.uint8(0))
    numbers = []
    for side, size in enumerate(sizes):
        at = anchor[:, None] - 1 - step if side == 0 else anchor[:, None] + gram + step
        rows = np.where(step < size[:, None], data[np.clip(at, 0, len(data) - 1)], 0).astype(np.uint8)
        numbers.append(_runs(group.group, rows, size))

    left, right = np.zeros(count, dtype=np.int64), np.zeros(count, dtype=np.int64)
    run = np.empty((2, count), dtype=np.int64)
    for before in range(reach + 1):
        for side, depth in enumerate((before, reach - before)):
            order, same = numbers[side]
            run[side, order] = np.cumsum(same < depth)
        both = run[0] * (count + 1) + run[1]
        _, which, times = np.unique(both, return_inverse=True, return_counts=True)
        found = times[which] > 1
        left[found] = before
        right[found] = np.maximum(right[found], gram + reach - before)
    return left, right


def remove_repeated_bytes(docs: DataFrame, window: int = 400, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_bytes``, ``n_removed``, ``n_spans`` (unbroken stretches
    removed) and ``kept`` (the bytes left) of each document's UTF-8 text.

    A byte goes if it is in a string of ``window`` bytes that also begins
    anywhere else, in the same document or another. Null and empty texts have
    no bytes. Documents without a key are kept as they are, and no other is
    compared with them. Copies of a row under the same key count as one.
    """
    gram = window // 2
    spans = find_repeats(docs, as_bytes, lambda group: _compare(window, gram, group), window, gram, False, key, text)

    def apply(texts: pa.Array, found: pa.Array) -> list[pa.Array]:
        data, first = text_bytes(texts)
        gone = mark(found, first)
        begins = gone.copy()
        begins[1:] &= ~gone[:-1]
        edges = first[:-1][np.diff(first) > 0]
        begins[edges] = gone[edges]
        removed = sums_by_text(gone, first)
        count = np.diff(first)
        return [pa.array(count), pa.array(removed), pa.array(sums_by_text(begins, first)), packed(data[~gone], running_sum(count - removed))]

    return cut(docs, spans, key, text, ("n_bytes", "n_removed", "n_spans"), apply)
