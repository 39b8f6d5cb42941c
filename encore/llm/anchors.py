"""Anchors: positions that any two equal windows choose alike.

To find windows of a fixed length that occur more than once, not every window
needs to be compared. Each window picks the short gram with the smallest hash
inside it. Equal windows pick the same gram, so only windows around equal
grams can be equal, and a text has few picked grams.
"""

from __future__ import annotations

import numpy as np

from encore.llm.text_arrays import mix, runs_hash

PLACE = np.uint64((1 << 28) - 1)  # low bits that hold a position, hence the most symbols at once


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values, in linear time:
    every window is the end of one block and the start of the next."""
    count = len(values) - width + 1
    if count <= 0:
        return values[:0]
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, dtype=values.dtype)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    forward = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return np.minimum(backward[:count], forward[width - 1 : width - 1 + count])


def find_anchors(codes: np.ndarray, first: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the picked grams begin, and their hashes. Text ``i`` has the
    symbols ``codes[first[i]:first[i + 1]]``; no window spans two texts."""
    if len(codes) < window:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    starts = np.arange(len(codes) - gram + 1)
    hashes = runs_hash(codes, starts, starts + gram)
    # Equal hashes are told apart by position: the last one counts.
    packed = (hashes & ~PLACE) | (PLACE - starts.astype(np.uint64))
    smallest = sliding_min(packed, window - gram + 1)
    sizes = np.diff(first)
    bad_from = np.maximum(first[1:] - window + 1, first[:-1])
    marks = np.zeros(len(codes) + 1, dtype=np.int64)
    np.add.at(marks, bad_from[sizes > 0], 1)
    np.add.at(marks, first[1:][sizes > 0], -1)
    whole = np.cumsum(marks)[: len(smallest)] == 0
    at = np.unique((PLACE - (smallest[whole] & PLACE)).astype(np.int64))
    return at, hashes[at]


def surroundings(codes: np.ndarray, first: np.ndarray, at: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each anchor the text it is in, how far the windows that contain it
    reach to its left and right (within the text), and a hash of all that."""
    text = np.searchsorted(first, at, side="right") - 1
    left = np.minimum(at - first[text], window - gram)
    right = np.minimum(first[text + 1] - at, window)
    return text, left, right, runs_hash(codes, at - left, at + right) ^ mix(left + 1)
