"""Remove passages of words that an earlier document has already.

Texts around shared anchors are the reference shards. Each shard's documents
go through a suffix automaton in order of their keys: first a text is streamed
through the automaton of all earlier ones, which gives for every word the
length of the longest match that ends there, then it is added. Stretches with
matches of the wanted length are removed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from encore.llm.repeats import Group, as_words, cut, find_repeats, mark, packed
from encore.llm.text_arrays import split_words, sums_by_text
from encore.llm.word_tokens import join_ranges, running_sum


class SuffixAutomaton:
    """All substrings of the sequences added so far."""

    def __init__(self) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]

    def _state(self, moves: dict[int, int], link: int, length: int) -> int:
        self.next.append(moves)
        self.link.append(link)
        self.length.append(length)
        return len(self.link) - 1

    def _split(self, state: int, symbol: int) -> int:
        """The state of ``state``'s longest suffix followed by ``symbol``,
        made a state of its own if longer ones share it."""
        target = self.next[state][symbol]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._state(dict(self.next[target]), self.link[target], self.length[state] + 1)
        self.link[target] = clone
        while state >= 0 and self.next[state].get(symbol) == target:
            self.next[state][symbol] = clone
            state = self.link[state]
        return clone

    def add(self, sequence: list[int]) -> None:
        moves, link, length = self.next, self.link, self.length
        last = 0
        for symbol in sequence:
            if symbol in moves[last]:
                last = self._split(last, symbol)
                continue
            new = self._state({}, 0, length[last] + 1)
            while last >= 0 and symbol not in moves[last]:
                moves[last][symbol] = new
                last = link[last]
            if last >= 0:
                link[new] = self._split(last, symbol)
            last = new

    def matches(self, sequence: list[int]) -> list[int]:
        """For each symbol, the length of the longest known substring that
        ends with it."""
        moves, link, length = self.next, self.link, self.length
        state = matched = 0
        found = []
        for symbol in sequence:
            while symbol not in moves[state]:
                state = link[state]
                if state < 0:
                    state = matched = 0
                    break
                matched = length[state]
            else:
                state = moves[state][symbol]
                matched += 1
            found.append(matched)
        return found


def _compare(window: int, group: Group) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(group.content.cast(pa.large_binary()).view(pa.large_string()))
    _, codes = np.unique(words.hashes(), return_inverse=True)
    codes, first = codes.tolist(), words.first.tolist()
    left, right = np.zeros(len(group.doc), dtype=np.int64), np.zeros(len(group.doc), dtype=np.int64)
    automaton, waiting = SuffixAutomaton(), []
    groups, docs = group.group.tolist(), group.doc.tolist()
    for row, doc in enumerate(docs):
        if not row or groups[row] != groups[row - 1]:
            automaton, waiting = SuffixAutomaton(), []
        elif doc != docs[row - 1]:
            for sequence in waiting:
                automaton.add(sequence)
            waiting = []
        sequence = codes[first[row] : first[row + 1]]
        if len(automaton.link) > 1:
            ends = [at for at, matched in enumerate(automaton.matches(sequence), 1) if matched >= window]
            if ends:
                left[row], right[row] = group.left[row] - (ends[0] - window), ends[-1] - group.left[row]
        waiting.append(sequence)
    return left, right


def remove_repeated_passages(docs: DataFrame, window: int = 50, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_words``, ``n_removed`` and ``kept`` (the words that are
    left, joined by spaces, as UTF-8) of each document.

    A word goes if it is in ``window`` consecutive words that a document with
    a smaller key has too. Null and empty texts have no words. Documents
    without a key are kept as they are, and no other is compared with them.
    Copies of a row under the same key don't count against each other.
    """
    spans = find_repeats(docs, as_words, lambda group: _compare(window, group), window, window // 2, True, key, text)

    def apply(texts: pa.Array, found: pa.Array) -> list[pa.Array]:
        words = split_words(texts)
        gone = mark(found, words.first)
        start, size = words.start[~gone], (words.end - words.start)[~gone]
        ends = np.cumsum(size + 1)
        data = np.append(words.data, np.uint8(0))[join_ranges(start, size + 1)]
        data[ends - 1] = 0x20
        removed = sums_by_text(gone, words.first)
        count = np.diff(words.first)
        # Each text's last word has no space after it.
        bounds = running_sum(count - removed)
        at = np.append(0, ends)[bounds]
        data = np.delete(data, at[1:][np.diff(bounds) > 0] - 1)
        return [pa.array(count), pa.array(removed), packed(data, at - running_sum((np.diff(bounds) > 0).astype(np.int64)))]

    return cut(docs, spans, key, text, ("n_words", "n_removed"), apply)
