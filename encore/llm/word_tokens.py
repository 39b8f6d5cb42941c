"""Token ids of many texts, for tokenizers that drop white space.

Such a tokenizer encodes each word by itself, so the ids of a text are those
of its words one after another. A worker keeps the ids of the words it has
seen, since text repeats its words far more often than it brings new ones.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from encore.llm.text_arrays import Words, bytes_hash, split_words

# A piece also ends where one of these follows an ASCII letter: pre-tokenizers
# that keep letters apart from other symbols split there in any case. "|" is
# left out, as special tokens contain it.
_MARK, _LETTER = np.zeros(256, dtype=bool), np.zeros(256, dtype=bool)
_MARK[list(b".,;:!?$%&*#)")] = True
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True

KEPT_IDS = 12_000_000  # a store is emptied when it holds more ids than this


@lru_cache(maxsize=2)
def load(path: str) -> Tokenizer:
    """The tokenizer at ``path``, loaded once in each worker process, without
    truncation and padding."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks side by side
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def running_sum(lengths: np.ndarray) -> np.ndarray:
    """0, then the sum up to each of ``lengths``."""
    sums = np.zeros(len(lengths) + 1, dtype=np.int64)
    np.cumsum(lengths, out=sums[1:])
    return sums


def join_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all ranges ``start .. start + length - 1``, one range
    after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


def split_pieces(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Where the pieces that are encoded by themselves begin and end."""
    cuts = np.flatnonzero(_MARK[words.data[1:]] & _LETTER[words.data[:-1]]) + 1
    cuts = cuts[~np.isin(cuts, words.offsets)]
    return np.sort(np.concatenate([words.start, cuts])), np.sort(np.concatenate([words.end, cuts]))


class IdStore:
    """Ids of pieces of text, found by the pieces' hashes."""

    def __init__(self, vocabulary: int):
        self.kind = np.uint16 if vocabulary <= 1 << 16 else np.uint32
        self._clear()

    def _clear(self) -> None:
        self.hashes = np.zeros(0, dtype=np.uint64)
        self.starts = self.lengths = np.zeros(0, dtype=np.int64)
        self.ids = np.zeros(0, dtype=self.kind)

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(self.hashes, hashes)
        known = at < len(self.hashes)
        known[known] = self.hashes[at[known]] == hashes[known]
        return at, known

    def locate(self, hashes: np.ndarray, encode: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        """Where in ``ids`` each piece's ids begin, and how many there are.
        ``hashes`` has no repeats. ``encode`` gets the numbers of unknown
        pieces, and returns all their ids and how many each has."""
        at, known = self._find(hashes)
        if not known.all():
            if len(self.ids) > KEPT_IDS:
                self._clear()
                known[:] = False
            new = np.flatnonzero(~known)
            ids, lengths = encode(new)
            starts = len(self.ids) + np.cumsum(lengths) - lengths
            self.ids = np.concatenate([self.ids, ids.astype(self.kind)])
            new = hashes[new]
            order = np.argsort(new)
            into = np.searchsorted(self.hashes, new[order])
            self.hashes = np.insert(self.hashes, into, new[order])
            self.starts = np.insert(self.starts, into, starts[order])
            self.lengths = np.insert(self.lengths, into, lengths[order])
            at, _ = self._find(hashes)
        return self.starts[at], self.lengths[at]


class WordEncoder:
    """Encodes texts piece by piece."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.store = IdStore(tokenizer.get_vocab_size())

    def pieces(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the pieces ``data[start:end]`` one after another, and
        how many each piece has."""
        distinct, first, which = np.unique(bytes_hash(data, starts, ends), return_index=True, return_inverse=True)

        def encode(new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            text, at = data.tobytes(), first[new]
            found = [text[a:b].decode() for a, b in zip(starts[at].tolist(), ends[at].tolist(), strict=True)]
            found = [e.ids for e in self.tokenizer.encode_batch_fast(found, add_special_tokens=False)]
            lengths = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
            return np.fromiter(chain.from_iterable(found), dtype=np.uint32, count=int(lengths.sum())), lengths

        begin, lengths = self.store.locate(distinct, encode)
        return self.store.ids[join_ranges(begin[which], lengths[which])], lengths[which]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``texts`` in one array, and where each text's begin
        (with the end of the last)."""
        words = split_words(texts)
        starts, ends = split_pieces(words)
        ids, lengths = self.pieces(words.data, starts, ends)
        return ids, running_sum(lengths)[np.searchsorted(starts, words.offsets)]
