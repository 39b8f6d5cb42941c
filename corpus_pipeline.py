"""Turn raw documents into a tokenized training corpus, stage by stage.

Each stage takes the session, the documents that the stage before it kept, and
the folder of tables, and returns documents. Its result is written as Parquet
and read again, so a failure costs one stage at most. The last stage adds the
token ids.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import chunk_encoding, near_copies, quality_rules, secret_scan, template_leaks
from encore.llm.queries import tokenizer_path
from encore.session import fresh_path
from encore.sources.tables import table_path

SIMILAR_PERCENT, SHINGLE = 80, 5


def keep_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass every quality rule."""
    return quality_rules.accepted(docs, quality_rules.STANDARD)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of near
    copies. Ids may be null or repeated: each row is a document of its own."""
    path = fresh_path(spark, "numbered")
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)  # stored, so that a row keeps its number
    groups = near_copies.components(rows, SIMILAR_PERCENT, SHINGLE, key="_row").join(rows.select("_row", "doc_id"), "_row")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row"))
    kept = groups.groupBy("component_id").agg(first.alias("first")).select("first._row")
    copies = groups.join(kept, "_row", "left_anti").select("_row")
    return rows.join(copies, "_row", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without benchmark items. Only their texts decide."""
    benchmark = spark.read.parquet(table_path(tables_dir, "benchmark"))
    rows = docs.withColumn("_digest", F.sha2(F.col("text").cast("binary"), 256))
    leaks = template_leaks.find_leaks(rows, benchmark, key="_digest").select("_digest")
    return rows.join(leaks, "_digest", "left_anti").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with a mark in place of each credential."""
    clean = secret_scan.redact(docs, secret_scan.scan(docs))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents with their token ids (little-endian unsigned 32-bit
    integers) and the text that the ids give."""
    encoded = chunk_encoding.encode(docs, tokenizer_path(), rows=True, back=True)
    return encoded.select("row.*", "n_tokens", "ids", "decoded")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", keep_quality),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("token ids", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages applied to ``documents``."""
    docs, path = spark.read.parquet(table_path(tables_dir, "documents")), fresh_path(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
