"""Allow or block URLs by host and path rules, else by a trained model.

The model is a logistic regression on hashed character n-grams of the host and
the path. It is trained from a small table of labelled URLs. Everything runs
as DataFrame operations and Spark ML.
"""

from __future__ import annotations

import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

GRAMS = (3, 4, 5)
FEATURES = 1 << 16
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LABELLED = os.path.join(os.path.dirname(__file__), "labelled_urls.txt")


def host_and_path(url: str = "url") -> tuple[Column, Column]:
    """The host (from the first ``://``, ASCII letters lower-cased) and the
    path of a URL. Both are empty for a null or a URL without ``://``."""
    at = F.instr(F.col(url), "://")
    rest = F.when(at > 0, F.expr(f"substring(`{url}`, instr(`{url}`, '://') + 3)")).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    return F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), UPPER, LOWER), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def _grams() -> Column:
    """Distinct n-grams of the host (marked ``h``) and the path (``p``).
    Digits count as one symbol, as page numbers say nothing."""
    def of(text: Column, mark: str, n: int) -> Column:
        framed = F.concat(F.lit("^"), F.regexp_replace(text, "[0-9]", "0"), F.lit("$"))
        starts = F.sequence(F.lit(1), F.greatest(F.length(framed) - n + 1, F.lit(1)))
        return F.transform(starts, lambda i: F.concat(F.lit(mark), F.substring(framed, i, F.lit(n))))

    return F.array_distinct(F.concat(*[of(F.col(c), c[0], n) for c in ("host", "path") for n in GRAMS]))


def labelled_urls(spark: SparkSession, path: str = LABELLED) -> DataFrame:
    """``url`` and ``blocked`` (0 or 1) from a text file of labelled URLs."""
    with open(path, encoding="utf-8") as lines:
        rows = [line.split() for line in lines if line.strip() and not line.startswith("#")]
    table = F.array(*[F.struct(F.lit(url).alias("url"), F.lit(float(label == "block")).alias("blocked")) for label, url in rows])
    return spark.range(1).select(F.inline(table))


def train(labelled: DataFrame) -> PipelineModel:
    """Fit the model to ``labelled`` (``url``, ``blocked``)."""
    host, path = host_and_path()
    rows = labelled.withColumn("host", host).withColumn("path", path).withColumn("grams", _grams())
    hashing = HashingTF(inputCol="grams", outputCol="features", numFeatures=FEATURES, binary=True)
    regression = LogisticRegression(featuresCol="features", labelCol="blocked", regParam=0.01, standardization=False)
    return Pipeline(stages=[hashing, regression]).fit(rows.select("grams", "blocked"))


def judge(urls: DataFrame, rules: list[tuple[str, str, str]], model: PipelineModel, key: str = "page_id", url: str = "url") -> DataFrame:
    """``key``, ``host``, ``path``, ``rule``, ``verdict`` and ``score`` (the
    model's probability of a block) for each row.

    ``rules`` are (verdict, host, path). A rule holds for its host and all
    hosts below it, for paths that begin with its own; the longest that holds
    decides. Without one (``rule`` is null) the model does. A null URL has an
    empty host and path and is judged as such.
    """
    host, path = host_and_path()
    rows = urls.select(F.col(key).alias("key"), F.col(url).cast("string").alias("url"))
    rows = rows.select("key", host.alias("host"), path.alias("path")).withColumn("grams", _grams())
    scored = model.transform(rows).withColumn("score", vector_to_array("probability")[1])

    def holds(at: str, below: str) -> Column:
        return ((F.col("host") == at) | F.col("host").endswith("." + at)) & F.col("path").startswith(below)

    found = [
        F.when(holds(at, below), F.struct(F.lit(at + below).alias("rule"), F.lit(verdict).alias("verdict")))
        for verdict, at, below in sorted(rules, key=lambda rule: -len(rule[1] + rule[2]))
    ]
    ruled = F.coalesce(*found) if found else F.lit(None).cast("struct<rule:string,verdict:string>")
    return scored.withColumn("ruled", ruled).select(
        F.col("key").alias(key), "host", "path", F.col("ruled.rule").alias("rule"),
        F.coalesce("ruled.verdict", F.when(F.col("score") > 0.5, "block").otherwise("allow")).alias("verdict"), "score",
    )
