"""Token ids and files against the tokenizer itself."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from encore.llm import chunk_encoding, token_files


@pytest.mark.parametrize("mean_chunk", [1, 16, 1024])
def test_chunks_give_the_tokenizers_ids(odd_texts, tokenizer, mean_chunk):
    ids, at = chunk_encoding.ChunkEncoder(tokenizer, mean_chunk).encode(pa.array(list(odd_texts.values())))
    whole = Tokenizer.from_file(tokenizer)
    for number, text in enumerate(odd_texts.values()):
        assert ids[at[number] : at[number + 1]].tolist() == whole.encode(text or "", add_special_tokens=False).ids


def test_round_trip(odd_docs, odd_texts, no_docs, tokenizer):
    whole = Tokenizer.from_file(tokenizer)
    rows = chunk_encoding.decode(chunk_encoding.encode(odd_docs, tokenizer), tokenizer).collect()
    for row in rows:
        ids = whole.encode(odd_texts[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids and row.n_tokens == len(ids)
        assert row.decoded == whole.decode(ids, skip_special_tokens=False)
    assert len(rows) == len(odd_texts)
    assert chunk_encoding.encode(no_docs, tokenizer).isEmpty()


def test_token_files(spark, odd_docs, odd_texts, no_docs, tokenizer, scratch_dir):
    token_files.write(odd_docs, f"{scratch_dir}/tokens", tokenizer, 2)
    stored = token_files.read(spark, f"{scratch_dir}/tokens")
    rows = {r.doc_id: r for r in token_files.checksums(stored).collect()}
    whole, start = Tokenizer.from_file(tokenizer), 0
    for key in sorted(odd_texts):
        ids = [*whole.encode(odd_texts[key] or "", add_special_tokens=False).ids, 2]
        assert (rows[key].start, rows[key].n_tokens, rows[key].ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    # A reader of the counts doesn't touch the ids.
    plan = stored.select("doc_id", "n_tokens")._jdf.queryExecution().executedPlan().toString()
    assert "ids" not in plan
    token_files.write(no_docs, f"{scratch_dir}/none", tokenizer, 2)
    assert token_files.read(spark, f"{scratch_dir}/none").isEmpty()
