"""Encode a corpus to token ids and back, reusing what its documents share.

Texts are cut where a rolling hash of the last bytes says so. Such cuts depend
on the content alone, so a passage that several documents share is cut into
the same chunks wherever it stands, and its chunks are encoded once per worker.
A cut may fall inside a word, where the ids on both sides would be wrong.
Those joins are repaired: the words that touch a cut are encoded anew from
the whole text, which gives the ids that the tokenizer gives for it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.text_arrays import bytes_hash, in_row, slices, split_words
from encore.llm.word_tokens import IdStore, WordEncoder, join_ranges, load, running_sum, split_pieces

ROLLING = 24  # bytes that decide about a cut
MEAN_CHUNK = 1024  # bytes; a power of two


class ChunkEncoder:
    """Encodes texts chunk by chunk."""

    def __init__(self, path: str, mean_chunk: int = MEAN_CHUNK):
        self.mean_chunk = mean_chunk
        self.words = WordEncoder(load(path))
        self.store = IdStore(self.words.tokenizer.get_vocab_size())

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where chunks begin: at each text's start, and after each run of
        ``ROLLING`` bytes whose hash says so."""
        ends = np.arange(ROLLING, len(data))
        chosen = ends[bytes_hash(data, ends - ROLLING, ends) & np.uint64(self.mean_chunk - 1) == 0]
        return np.union1d(chosen, offsets[:-1][np.diff(offsets) > 0])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``texts`` in one array, and where each text's begin
        (with the end of the last)."""
        words = split_words(texts)
        data, offsets = words.data, words.offsets
        starts, ends = split_pieces(words)
        cuts = self._cuts(data, offsets)
        bounds = np.append(cuts, len(data))
        # Pieces of words that touch no edge of their chunk mean the same
        # wherever the chunk stands.
        chunk = np.searchsorted(cuts, starts, side="right") - 1
        word = np.searchsorted(words.start, starts, side="right") - 1
        inner = (words.start[word] > bounds[chunk]) & (words.end[word] < bounds[chunk + 1])

        distinct, first, which = np.unique(bytes_hash(data, cuts, bounds[1:]), return_index=True, return_inverse=True)
        inner_at = np.flatnonzero(inner)
        inner_first = np.searchsorted(chunk[inner_at], np.arange(len(cuts) + 1))

        def encode(new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            of = first[new]
            count = inner_first[of + 1] - inner_first[of]
            pieces = inner_at[join_ranges(inner_first[of], count)]
            ids, lengths = self.words.pieces(data, starts[pieces], ends[pieces])
            return ids, np.diff(running_sum(lengths)[running_sum(count)])

        begin, length = self.store.locate(distinct, encode)
        repaired, each = self.words.pieces(data, starts[~inner], ends[~inner])

        # Put both in order of their place: a chunk's inner ids stand where
        # its first inner piece does.
        has = np.flatnonzero(np.diff(inner_first))
        place = np.concatenate([inner_at[inner_first[has]], np.flatnonzero(~inner)])
        source = np.concatenate([begin[which[has]], len(self.store.ids) + running_sum(each)[:-1]])
        lengths = np.concatenate([length[which[has]], each])
        order = np.argsort(place)
        ids = np.concatenate([self.store.ids, repaired])[join_ranges(source[order], lengths[order])]
        first_of_text = np.searchsorted(starts[place[order]], offsets)
        return ids, running_sum(lengths[order])[first_of_text]


@lru_cache(maxsize=2)
def _encoder(path: str) -> ChunkEncoder:
    return ChunkEncoder(path)


def encode(docs: DataFrame, tokenizer_path: str, key: str = "doc_id", text: str = "text", rows: bool = False, back: bool = False) -> DataFrame:
    """``key``, ``n_tokens`` and ``ids`` of each whole text, the ids as
    little-endian unsigned 32-bit integers one after another. With ``rows``,
    the column ``row`` has the whole input row. With ``back``, ``decoded`` has
    the text that the ids give, as ``decode`` would.

    The tokenizer must drop white space and encode each word by itself. A null
    text is encoded as an empty one. Each input row gives one row.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, texts):
            ids, at = _encoder(tokenizer_path).encode(texts(batch))
            packed = pa.Array.from_buffers(pa.large_binary(), batch.num_rows, [None, pa.py_buffer(at * 4), pa.py_buffer(ids.astype("<u4"))])
            columns = [*[batch.column(c) for c in carried], pa.array(np.diff(at)), packed.cast(pa.binary())]
            if back:
                columns.append(_decoded([ids[a:b] for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)], tokenizer_path))
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    source = docs.select(F.col(key).alias("key"), F.struct("*").alias("row") if rows else F.col(text).cast("string").alias("text"))
    texts = in_row(docs.columns.index(text)) if rows else lambda batch: batch.column("text")
    carried = [c for c in source.columns if c != "text"]
    schema = source.select(*carried).schema.add("n_tokens", "long").add("ids", "binary")
    if back:
        schema = schema.add("decoded", "string")
    return source.mapInArrow(task, schema).withColumnRenamed("key", key)


def _decoded(ids: list[np.ndarray], tokenizer_path: str, at_once: int = 50) -> pa.Array:
    """The tokenizer's text for each array of ids."""
    tokenizer, texts = load(tokenizer_path), []
    for first in range(0, len(ids), at_once):
        texts += tokenizer.decode_batch([x.tolist() for x in ids[first : first + at_once]], skip_special_tokens=False)
    return pa.array(texts, pa.string())


def decode(encoded: DataFrame, tokenizer_path: str, ids: str = "ids", into: str = "decoded") -> DataFrame:
    """``encoded`` with the tokenizer's text for each row's ids in ``into``."""
    columns = [c for c in encoded.columns if c != into]
    schema = encoded.select(*columns).schema.add(into, "string")

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, ids):
            rows = [np.frombuffer(x or b"", dtype="<u4") for x in batch.column(ids).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, _decoded(rows, tokenizer_path)], [*columns, into])

    return encoded.select(*columns).mapInArrow(task, schema)
