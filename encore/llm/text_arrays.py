"""Words and hashes of many texts at once, as numpy arrays.

The operators of this package read texts in Arrow batches. Splitting and
hashing a batch as one byte array costs a few nanoseconds a byte, where a loop
over words costs about a hundred. A word is a run of bytes other than space,
tab, line feed, vertical tab, form feed and carriage return.

Hashes are 64-bit and the same in every process. Two different texts get the
same hash with a chance of about 2**-64 per pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20  # text hashed at once; working memory is about 40 times this
BASE = np.uint64(0x9E3779B97F4A7C15 | 5)

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers, one to one (the splitmix64 finaliser)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_POWERS: dict[int, np.ndarray] = {}


def powers(base: np.uint64, count: int) -> np.ndarray:
    """``base**0 .. base**(count - 1)`` modulo 2**64, kept for the next call."""
    known = _POWERS.get(int(base))
    if known is None or len(known) < count:
        known = np.full(max(count, 1 << 16), base, dtype=np.uint64)
        known[0] = 1
        known = _POWERS[int(base)] = np.multiply.accumulate(known)
    return known[:count]


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def runs_hash(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``codes[start:end]`` for each pair of bounds."""
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * powers(BASE, len(codes)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(_INVERSE, len(codes) + 1)[starts] + (ends - starts).astype(np.uint64))


def byte_codes(data: np.ndarray) -> np.ndarray:
    """A 64-bit code for each byte, to be hashed by ``runs_hash``."""
    return _BYTE_CODES[data]


def bytes_hash(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes ``data[start:end]`` for each pair of bounds."""
    return runs_hash(byte_codes(data), starts, ends)


@dataclass
class Words:
    """The words of some texts. ``first[i]:first[i + 1]`` are text ``i``'s;
    ``start`` and ``end`` are byte positions in ``data``, where text ``i``
    lies at ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def hashes(self, lower: bool = False) -> np.ndarray:
        """A hash for each word; ``lower`` ignores the case of A to Z."""
        data = _LOWER[self.data] if lower else self.data
        return bytes_hash(data, self.start, self.end)

    @property
    def text(self) -> np.ndarray:
        """The number of the text that each word is in."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and where each begins. A
    null text is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64, count=texts.offset + len(texts) + 1)[texts.offset:]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, separators: np.ndarray = _SPACE) -> Words:
    """All words of ``texts``; ``separators`` says for each of the 256 bytes
    whether it stands between words."""
    data, offsets = text_bytes(texts)
    inside = ~separators[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][np.diff(offsets) > 0]
    begins[edges] = inside[edges]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    ends[edges[1:] - 1] = inside[edges[1:] - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(data, offsets, start, end, np.searchsorted(start, offsets))


def in_row(position: int) -> Callable[[pa.RecordBatch], pa.Array]:
    """Finds a text inside the column ``row``, by its place there. Tasks that
    return whole rows so get each text only once."""
    return lambda batch: batch.column("row").field(position).cast(pa.large_string())


def slices(batches: Iterator[pa.RecordBatch], column: str | Callable[[pa.RecordBatch], pa.Array] = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``size`` bytes of text, and one
    row at least."""
    for batch in batches:
        texts = column(batch) if callable(column) else batch.column(column)
        lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy()
        offsets = np.append(0, np.cumsum(lengths, dtype=np.int64))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def sums_by_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many of ``flags`` are set between each two offsets."""
    sums = np.zeros(len(flags) + 1, dtype=np.int64)
    np.cumsum(flags, out=sums[1:])
    return np.diff(sums[offsets])


def windows_hash(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` consecutive values; those that begin
    too near the end are left out."""
    if len(words) < length:
        return np.zeros(0, dtype=np.uint64)
    starts = np.arange(len(words) - length + 1)
    return runs_hash(words, starts, starts + length)
