"""The package's operations applied to a folder of tables.

Each function takes the session and the folder that holds ``documents``,
``pages`` and ``benchmark``, and covers whole tables and whole texts.
Tokenizer files are looked up in the folder that the environment variable
TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.llm import (
    chunk_encoding, filter_audit, mixture_shards, near_copies, quality_rules, repeated_bytes, repeated_passages,
    secret_scan, target_mix, template_leaks, token_files, url_filter,
)
from encore.session import fresh_path
from encore.sources.tables import table_path

TOKENIZER = "word_bpe_49k.json"
DOCUMENT_END = 2
SHARDS = 24
WEIGHTS = [5, 2, 1]  # of the sources in order of their names, over and over
URL_RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]


def tokenizer_path(name: str = TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of near copies: those that links of a similarity
    of 0.85 or more on four-word shingles connect, named by the smallest id."""
    return near_copies.components(_read(spark, tables_dir, "documents"), percent=85, shingle=4)


def token_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place and length in the corpus's token files, with a
    checksum of its ids, as read back from the files."""
    path = fresh_path(spark, "tokens")
    token_files.write(_read(spark, tables_dir, "documents"), path, tokenizer_path(), DOCUMENT_END)
    return token_files.checksums(token_files.read(spark, path))


def passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the passages of 50 words that an
    earlier document has."""
    cut = repeated_passages.remove_repeated_passages(_read(spark, tables_dir, "documents"), window=50)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def quality_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's measurements, failure bits, and the verdicts of the
    base and the standard policy."""
    entries = quality_rules.ledger(_read(spark, tables_dir, "documents"))
    return entries.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality_rules.passes(quality_rules.BASE)).alias("base_failed"), quality_rules.passes(quality_rules.STANDARD).alias("kept"),
        "n_upper", "n_lines", "failures",
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that hold benchmark items, also with other numbers, names
    or units, and which items."""
    return template_leaks.find_leaks(_read(spark, tables_dir, "documents"), _read(spark, tables_dir, "benchmark"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document has credentials."""
    found = secret_scan.scan(_read(spark, tables_dir, "documents"))
    count = lambda kind: F.size(F.filter("strong", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(joined("strong").cast("binary"), 256).alias("base_sha256"), joined("spans").alias("spans"),
    )


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard and slot, with the size and checksum of its text."""
    docs = _read(spark, tables_dir, "documents")
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    sized = docs.select("doc_id", "source", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    dealt = mixture_shards.mixture_shards(sized, SHARDS, carry=("size", "text_crc32"))
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by the rules or by the model."""
    model = url_filter.train(url_filter.labelled_urls(spark))
    return url_filter.judge(_read(spark, tables_dir, "pages"), URL_RULES, model)


def bytes_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the strings of 400 bytes that
    occur anywhere else."""
    cut = repeated_bytes.remove_repeated_bytes(_read(spark, tables_dir, "documents"), window=400)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checksums of every document's token ids and of the text they give."""
    both = chunk_encoding.encode(_read(spark, tables_dir, "documents"), tokenizer_path(), back=True)
    return both.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def weighted_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix takes in which the sources have
    the weights ``WEIGHTS``, and which is as large as the corpus."""
    docs = _read(spark, tables_dir, "documents").select("doc_id", "source", target_mix.word_count("text").alias("size"))
    names = _read(spark, tables_dir, "documents").select("source").distinct()
    # One row for each source, never its documents.
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = names.withColumn("weight", F.element_at(F.lit(WEIGHTS), (place % len(WEIGHTS) + 1).cast("int")))
    return target_mix.mix(docs, weights)


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five filters remove from each language, for every order of them."""
    marks = {"quality": "good", "toxic": "toxic"}
    labels = _read(spark, tables_dir, "labels").withColumnsRenamed(marks)
    counts = filter_audit.tally(_read(spark, tables_dir, "documents"), filter_audit.STANDARD, labels, list(marks.values()))
    return filter_audit.interactions(counts, [*filter_audit.STANDARD, "E"], list(marks.values()))
