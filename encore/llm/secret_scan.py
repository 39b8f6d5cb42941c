"""Find credentials in texts, and weak candidates that only their neighbours
give away.

Strong patterns report by themselves. A random-looking word alone proves
nothing, but next to an account name and a server address it is most likely
that account's password. Such parts are collected over the whole table and
joined where they lie within one scope of the same document; a weak secret is
reported only if both of its complements are there, or a strong access id is.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.text_arrays import slices
from encore.session import fresh_path

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
LEAST_ASSIGNED, LEAST_ACCESS = 8, 16

# Parts of a credential that mean nothing alone.
IDENTIFIER = re.compile(r"""\b(?:user(?:name)?|login|account|client_?id)["']?\x20*[:=]\x20*["']?([A-Za-z0-9_.@-]{3,})""", re.I | re.A)
ENDPOINT = re.compile(r"\b(?:[a-z]{2,12}://[A-Za-z0-9.-]+(?::\d+)?|host(?:name)?\x20*[:=]\x20*[A-Za-z0-9.-]+)", re.A)
WEAK_SECRET = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*\d)(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])[A-Za-z0-9+/_-]{16,}(?![A-Za-z0-9+/_-])", re.A)

SCOPE = 300  # characters between parts that belong together
KINDS = ("assign", "access", "hex", "linked")
SPAN = "struct<kind:string,start:long,end:long>"


def _strong(text: str) -> list[tuple[str, int, int]]:
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST_ASSIGNED]
    found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= LEAST_ACCESS]
    return found + [("hex", *m.span()) for m in HEX.finditer(text)]


def _parts(text: str, strong: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    secrets = [("secret", *m.span()) for m in WEAK_SECRET.finditer(text)]
    secrets = [s for s in secrets if not any(s[1] < end and start < s[2] for _, start, end in strong)]
    if not secrets:
        return []
    found = [("access", start, end) for kind, start, end in strong if kind == "access"]
    found += [("identifier", *m.span()) for m in IDENTIFIER.finditer(text)]
    return secrets + found + [("endpoint", *m.span()) for m in ENDPOINT.finditer(text)]


def _digest(text: str) -> Column:
    return F.sha2(F.col(text).cast("string").cast("binary"), 256)


def find_parts(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``digest`` of the text, ``strong`` spans and ``parts`` that need
    company, in code points of the whole text."""
    kind = docs.select(key).schema[0].dataType.simpleString()
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            strong, parts = [], []
            for value in batch.column("text").to_pylist():
                strong.append(found := _strong(value or ""))
                parts.append(_parts(value or "", found))
            named = [[[dict(zip(("kind", "start", "end"), s, strict=True)) for s in row] for row in rows] for rows in (strong, parts)]
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("digest"), *[pa.array(x, type=span) for x in named]], ["key", "digest", "strong", "parts"])

    source = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"), _digest(text).alias("digest"))
    return source.mapInArrow(task, f"key {kind}, digest string, strong array<{SPAN}>, parts array<{SPAN}>").withColumnRenamed("key", key)


def link_parts(parts: DataFrame, scope: int = SCOPE) -> DataFrame:
    """Weak secrets of ``parts`` (``key``, ``kind``, ``start``, ``end``) whose
    complements begin within ``scope`` characters of their start or end: a
    strong access id, or both an identifier and an endpoint.

    The interval join meets on stretches of ``scope`` characters. A stretch
    holds few parts whatever the document's length, and a long document's
    stretches are spread over all tasks.
    """
    stretch, last = F.floor(F.col("start") / scope), F.floor(F.col("end") / scope)
    # Nothing begins inside a secret, but for its last few characters.
    near = F.array_distinct(F.concat(F.sequence(stretch - 1, stretch + 1), F.sequence(last - 1, last + 1)))
    secrets = parts.where("kind = 'secret'").select("key", "start", "end", F.explode(near).alias("stretch"))
    others = parts.where("kind != 'secret'").select("key", "kind", F.col("start").alias("at"), stretch.alias("stretch"))
    return (
        secrets.join(others, ["key", "stretch"])
        .where(F.col("at").between(F.col("start") - scope, F.col("end") + scope))
        .groupBy("key", "start", "end")
        .agg(F.collect_set("kind").alias("kinds"))
        .where(F.array_contains("kinds", "access") | (F.array_contains("kinds", "identifier") & F.array_contains("kinds", "endpoint")))
        .select("key", F.struct(F.lit("linked").alias("kind"), "start", "end").alias("span"))
    )


def scan(docs: DataFrame, key: str = "doc_id", text: str = "text", scope: int = SCOPE) -> DataFrame:
    """``key``, ``digest`` of the text, ``strong`` and ``spans`` (strong and
    linked ones, by start, then kind) of each row. A null or empty text has
    none. Keys may be null or repeated."""
    spark, path = docs.sparkSession, fresh_path(docs.sparkSession, "secrets")
    # A number per row keeps rows apart that have no key or the same one.
    find_parts(docs, key, text).withColumnRenamed(key, "key").withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    found = spark.read.parquet(path)  # read twice below; the texts are searched once
    single = found.where(F.size("parts") > 1).select(F.col("row").alias("key"), F.inline("parts"))
    linked = link_parts(single, scope).groupBy(F.col("key").alias("row")).agg(F.collect_set("span").alias("linked"))
    rank = lambda span: F.array_position(F.array(*map(F.lit, KINDS)), span["kind"])
    keyed = lambda spans: F.transform(
        F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), rank(s).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind")))),
        lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")),
    )
    every = F.concat("strong", F.coalesce("linked", F.array().cast(f"array<{SPAN}>")))
    return found.join(linked, "row", "left").select(F.col("key").alias(key), "digest", keyed(F.col("strong")).alias("strong"), keyed(every).alias("spans"))


def redact(docs: DataFrame, found: DataFrame, key: str = "doc_id", text: str = "text", mark: str = "[secret]") -> DataFrame:
    """``docs`` with each span of ``found`` (from ``scan``) replaced by
    ``mark``. Overlapping spans give one mark. Spans are matched by key and
    text, so keys may be null or repeated."""
    cut = F.aggregate(
        "_spans",
        F.struct(F.lit("").alias("out"), F.lit(0).cast("long").alias("at")),
        lambda done, span: F.struct(
            F.when(span["start"] >= done["at"], F.concat(done["out"], F.substring(F.col(text), (done["at"] + 1).cast("int"), (span["start"] - done["at"]).cast("int")), F.lit(mark))).otherwise(done["out"]).alias("out"),
            F.greatest(done["at"], span["end"]).alias("at"),
        ),
        lambda done: F.concat(done["out"], F.substring(F.col(text), (done["at"] + 1).cast("int"), F.length(text))),
    )
    spans = found.where(F.size("spans") > 0).select(F.col(key).alias("_key"), F.col("digest").alias("_digest"), F.col("spans").alias("_spans"))
    same = F.col(key).eqNullSafe(F.col("_key")) & (_digest(text) == F.col("_digest"))
    joined = docs.join(spans.dropDuplicates(["_key", "_digest"]), same, "left")
    return joined.withColumn(text, F.when(F.col("_spans").isNotNull(), cut).otherwise(F.col(text))).select(*docs.columns)
