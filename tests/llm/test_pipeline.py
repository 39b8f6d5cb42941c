"""The pipeline's stages over the small tables."""

import os

import corpus_pipeline
from tests.conftest import data_root


def test_stages_keep_columns_and_clean_documents(spark):
    tables = os.path.join(data_root(), "sf0.001")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    before = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, before, tables)
        assert after.columns == docs.columns, name
        assert 0.5 * before.count() < after.count() <= before.count(), name
        before = after
    result = corpus_pipeline.run(spark, tables)
    assert result.columns == [*docs.columns, "n_tokens", "ids", "decoded"]
    assert sorted(r.doc_id for r in result.select("doc_id").collect()) == sorted(r.doc_id for r in before.select("doc_id").collect())


def test_stages_clean_rows_with_missing_and_repeated_ids(spark):
    tables = os.path.join(data_root(), "sf0.001")
    item = max((r.text or "" for r in spark.read.parquet(f"{tables}/benchmark.parquet").collect()), key=len)
    prose = " ".join(f"word{n}" for n in range(200))
    table = lambda rows: spark.createDataFrame([(i, text, len(text)) for i, text in rows], "doc_id long, text string, n_chars int")
    texts = lambda stage, rows: sorted(((r.doc_id, r.text) for r in stage(spark, table(rows), tables).collect()), key=str)

    copies = [(None, prose), (7, prose + " end"), (5, prose), (5, prose), (5, "another text"), (None, "one more text")]
    assert texts(corpus_pipeline.drop_near_copies, copies) == sorted([(5, prose), (5, "another text"), (None, "one more text")], key=str)
    assert texts(corpus_pipeline.drop_benchmark_leaks, [(None, item), (1, item), (1, prose), (None, prose)]) == [(1, prose), (None, prose)]
    # The credentials here are made up for the test.
    weak = "login: robot at db://store.example with Xk29fLmQ72vTzR81pW"
    secrets = [(None, "password=abcdefgh1 a"), (None, weak), (2, "b password=abcdefgh1"), (2, "clean text that stays whole"), (2, weak)]
    hidden = weak.replace("Xk29fLmQ72vTzR81pW", "[secret]")
    assert texts(corpus_pipeline.redact_secrets, secrets) == sorted([(None, "[secret] a"), (None, hidden), (2, "b [secret]"), secrets[3], (2, hidden)], key=str)
