"""Join documents whose sets of word shingles are nearly equal.

Two sets that are similar enough share a shingle among the first few of each,
whatever order all shingles are put in. So under every order, a document only
needs to look at documents it shares such a prefix shingle with, and several
orders at once leave few that are not similar. All orders put the shingles of
many documents last, so that no prefix is made of boilerplate.

A group of thousands of near copies has millions of links. Only its connected
components are wanted, so links that join nothing new are not looked for:

1. Equal sets become one class.
2. In each bucket of a prefix shingle, every document is compared with one hub
   only. This joins large groups of near copies.
3. What is left are pairs in different components. All of those are compared.

Before any pair is formed, a small parity sketch gives a lower bound for how
many shingles the two sets don't share, which rules out most pairs that are
merely alike. It never rules out a similar pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.llm import bit_filter
from encore.llm.text_arrays import mix, slices, split_words, windows_hash
from encore.llm.word_tokens import running_sum
from encore.session import fresh_path

ORDERS = 3
COMMON_SHARE = 5_000  # a shingle is common if one document in so many has it
LEAST_COMMON = 10
WIDE = 64  # longs of the sketches that candidates are compared by before their sets
COUNTED = 1 << 20  # parities that are counted at once
BATCH = 2_000
STRETCH = 4 << 20  # bytes of text in which repeated shingles are counted
PARITY = [f"p{n}" for n in range(8)]  # 64 bits each
EARLIER = 4  # shingles by which a pair is known to have met before
LONG_SET = 1_024  # shingles; the parity sketch says too little about larger sets


def shingle_sets(texts: pa.Array, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles of each text (in ascending order), and
    where each text's begin. ASCII letters are lower-cased. A text with fewer
    words is one shingle, one without words has none."""
    words = split_words(texts)
    codes, first, text = words.hashes(lower=True), words.first, words.text
    sizes = np.diff(first)
    at = np.arange(max(len(codes) - shingle + 1, 0))
    inside = text[at] == text[at + shingle - 1] if len(at) else np.zeros(0, dtype=bool)
    hashes, of = windows_hash(codes, shingle)[inside], text[at[inside]]
    short = np.flatnonzero((sizes > 0) & (sizes < shingle))
    whole = [int(mix(codes[first[i] : first[i + 1]] + np.arange(sizes[i], dtype=np.uint64)).sum(dtype=np.uint64)) for i in short]
    hashes, of = np.append(hashes, np.array(whole, dtype=np.uint64)), np.append(of, short)
    order = np.lexsort((hashes, of))
    hashes, of = hashes[order], of[order]
    new = np.ones(len(of), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (of[1:] != of[:-1])
    return hashes[new], np.searchsorted(of[new], np.arange(len(sizes) + 1))


def _parities(hashes: np.ndarray, first: np.ndarray, longs: int) -> np.ndarray:
    """For each set, one bit for each part of all shingles: whether the number
    of its shingles there is odd. Two sets differ in a shingle at least for
    each bit that is different."""
    bits, texts = 64 * longs, len(first) - 1
    found = np.zeros((texts, longs), dtype=np.int64)
    for at in range(0, texts, COUNTED // bits):  # a few sets at a time
        to = min(at + COUNTED // bits, texts)
        part = mix(hashes[first[at] : first[to]]) % np.uint64(bits)
        of = np.repeat(np.arange(to - at), np.diff(first[at : to + 1]))
        counts = np.bincount(of * bits + part.astype(np.int64), minlength=(to - at) * bits)
        found[at:to] = np.packbits((counts & 1).astype(np.uint8)).view(np.int64).reshape(to - at, longs)
    return found


def _long_sketches(hashes: np.ndarray, first: np.ndarray) -> pa.Array:
    """A parity sketch of about half a bit for each shingle, up to ``WIDE``
    longs, of each set above ``LONG_SET``; null for others."""
    rows: list[np.ndarray | None] = [None] * (len(first) - 1)
    for i in np.flatnonzero(np.diff(first) > LONG_SET).tolist():
        part = hashes[first[i] : first[i + 1]]
        longs = min(1 << (len(part) - 1).bit_length() - 7, WIDE)
        rows[i] = _parities(part, np.array([0, len(part)]), longs)[0]
    return pa.array(rows, pa.list_(pa.int64()))


def _profiles(source: DataFrame, shingle: int, kind: str) -> DataFrame:
    """``doc``, ``size``, ``digest`` (128 bits) and parity sketches of each set,
    and the shingles that a stretch of documents has more than once."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=STRETCH):
            parts = [shingle_sets(part.column("text"), shingle) for part in slices(iter([batch]))]
            hashes = np.concatenate([part for part, _ in parts])
            first = running_sum(np.concatenate([np.diff(at) for _, at in parts]))
            digest = [np.diff(running_sum(mix(hashes ^ np.uint64(salt)).view(np.int64))[first]) for salt in (1, 2)]
            seen, times = np.unique(hashes, return_counts=True)
            often = times > 1
            common = pa.ListArray.from_arrays(
                pa.array(np.append(0, np.full(batch.num_rows, often.sum())).astype(np.int32)),
                pa.StructArray.from_arrays([pa.array(seen[often].view(np.int64)), pa.array(times[often])], ["shingle", "times"]),
            )
            parities = [pa.array(column) for column in _parities(hashes, first, len(PARITY)).T.copy()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), pa.array(np.diff(first)), *map(pa.array, digest), *parities, _long_sketches(hashes, first), common],
                ["doc", "size", "digest", "digest2", *PARITY, "long_sketch", "often"],
            )

    schema = f"doc {kind}, size long, digest long, digest2 long, {', '.join(f'{p} long' for p in PARITY)}, long_sketch array<long>, often array<struct<shingle:long,times:long>>"
    return source.mapInArrow(task, schema)


def _ranks(hashes: np.ndarray, common: np.ndarray, order: int) -> np.ndarray:
    """Sort keys of shingles in one of the global orders."""
    at = np.minimum(np.searchsorted(common, hashes), max(len(common) - 1, 0))
    known = common[at] == hashes if len(common) else np.zeros(len(hashes), dtype=bool)
    return (mix(hashes + np.uint64(order)) >> np.uint64(1)) | (known.astype(np.uint64) << np.uint64(63))


def prefix_size(size: np.ndarray, percent: int) -> np.ndarray:
    """How many first shingles must include one of any similar set."""
    return size - -(-size * percent // 100) + np.minimum(size, 1)


def _prefixes(hashes: np.ndarray, first: np.ndarray, common: np.ndarray, order: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The prefix shingles of all sets, and the set that each is of."""
    of = np.repeat(np.arange(len(first) - 1), np.diff(first))
    sequence = np.lexsort((_ranks(hashes, common, order), of))
    place = np.arange(len(of)) - first[of]
    chosen = place < prefix_size(np.diff(first), percent)[of]
    return hashes[sequence[chosen]], of[chosen]


def _prefix_rows(source: DataFrame, common: np.ndarray, shingle: int, percent: int, kind: str) -> DataFrame:
    """``doc`` and ``shingle`` for each set's prefix in the first order."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hashes, first = shingle_sets(batch.column("text"), shingle)
            chosen, of = _prefixes(hashes, first, common, 0, percent)
            yield pa.RecordBatch.from_arrays([batch.column("doc").take(pa.array(of)), pa.array(chosen.view(np.int64))], ["doc", "shingle"])

    return source.mapInArrow(task, f"doc {kind}, shingle long")


def _sets(source: DataFrame, wanted: np.ndarray, shingle: int, kind: str) -> DataFrame:
    """``doc`` and its set as packed hashes, of the documents whose ``mark`` the
    filter ``wanted`` may have."""

    def pack(hashes: np.ndarray, first: np.ndarray) -> list[bytes]:
        return [hashes[a:b].tobytes() for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True)]

    return _packed(source, wanted, shingle, kind, pack)


def _outlines(source: DataFrame, wanted: np.ndarray, common: np.ndarray, shingle: int, percent: int, kind: str) -> DataFrame:
    """Like ``_sets``, but in place of each set its size, a wide parity sketch,
    and half of each hash of its prefix in every order but the first."""

    def pack(hashes: np.ndarray, first: np.ndarray) -> list[bytes]:
        sizes = np.diff(first).astype(np.int64)
        heads, at = np.hstack([sizes[:, None], _parities(hashes, first, WIDE)]), running_sum(prefix_size(sizes, percent))
        orders = [_prefixes(hashes, first, common, order, percent)[0].astype(np.uint32) for order in range(1, ORDERS)]
        return [head.tobytes() + b"".join(order[a:b].tobytes() for order in orders) for head, a, b in zip(heads, at[:-1].tolist(), at[1:].tolist(), strict=True)]

    return _packed(source, wanted, shingle, kind, pack)


def _packed(source: DataFrame, wanted: np.ndarray, shingle: int, kind: str, pack: Callable[[np.ndarray, np.ndarray], list[bytes]]) -> DataFrame:
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            batch = batch.filter(pa.array(bit_filter.may_have(wanted, batch.column("mark").to_numpy())))
            packed = pack(*shingle_sets(batch.column("text"), shingle))
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(packed, pa.binary())], ["doc", "shingles"])

    return source.withColumn("mark", F.xxhash64("doc")).mapInArrow(task, f"doc {kind}, shingles binary")


def _compared(pairs: DataFrame, read: Callable[[np.ndarray], DataFrame], similar: Callable[[bytes, bytes], bool], kind: str, path: str) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) whose sets, or outlines of them, are
    ``similar``. ``read`` gives those of the documents that a filter may have,
    so that only documents in ``pairs`` are stored and shuffled."""
    spark = pairs.sparkSession
    asked = pairs.select(F.explode(F.array("a", "b")).alias("doc")).distinct()
    wanted = bit_filter.build(asked.select(F.xxhash64("doc").alias("mark")), "mark")
    read(wanted).write.parquet(f"{path}/sets")
    sets = spark.read.parquet(f"{path}/sets")

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):  # a few sets at a time
                part = batch.slice(at, 500)
                sides = part.column("of_a").to_pylist(), part.column("of_b").to_pylist()
                yield part.select(["a", "b"]).filter(pa.array([similar(a, b) for a, b in zip(*sides, strict=True)], pa.bool_()))

    with_a = pairs.join(sets.select(F.col("doc").alias("a"), F.col("shingles").alias("of_a")), "a")
    with_both = with_a.join(sets.select(F.col("doc").alias("b"), F.col("shingles").alias("of_b")), "b")
    with_both.select("a", "b", "of_a", "of_b").mapInArrow(task, f"a {kind}, b {kind}").write.parquet(f"{path}/kept")
    return spark.read.parquet(f"{path}/kept")


def _verified(pairs: DataFrame, source: DataFrame, common: np.ndarray, shingle: int, percent: int, kind: str, path: str) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) that are similar. Sets are only read for
    pairs whose prefixes meet in all orders, and whose sketches are alike."""
    head = 1 + WIDE

    def close(a: bytes, b: bytes) -> bool:
        (size_a, *_), (size_b, *_) = one, other = np.frombuffer(a, np.int64, head), np.frombuffer(b, np.int64, head)
        apart = int(np.bitwise_count((one[1:] ^ other[1:]).view(np.uint64)).sum())
        if (100 + percent) * apart > (100 - percent) * int(size_a + size_b):
            return False
        orders = [np.frombuffer(x, np.uint32, offset=8 * head).reshape(ORDERS - 1, -1) for x in (a, b)]
        return all(np.isin(*both).any() for both in zip(*orders, strict=True))

    def similar(a: bytes, b: bytes) -> bool:
        both = np.frombuffer(a + b, dtype=np.uint64)
        shared = len(both) - len(np.unique(both))
        return 100 * shared >= percent * (len(both) - shared)

    pairs.write.parquet(f"{path}/pairs")
    pairs = source.sparkSession.read.parquet(f"{path}/pairs")
    near = _compared(pairs, lambda wanted: _outlines(source, wanted, common, shingle, percent, kind), close, kind, f"{path}/near")
    return _compared(near, lambda wanted: _sets(source, wanted, shingle, kind), similar, kind, f"{path}/links")


def connected(links: DataFrame, path: str) -> DataFrame:
    """``doc`` and ``component`` (the smallest document reachable) for each end
    of ``links`` (``a``, ``b``).

    Neighbours of each document are linked to the smallest among them, first
    the larger ones, then the smaller ones, until all links point to the
    smallest of their component. That takes few rounds however long the chains
    are. Each round is a table below ``path``.
    """
    spark = links.sparkSession
    oriented = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    oriented.write.parquet(f"{path}/0")
    turn = 0
    while True:
        edges = spark.read.parquet(f"{path}/{turn}")
        if edges.select("b").join(edges.select(F.col("a").alias("b")), "b", "left_semi").isEmpty() and edges.groupBy("a").count().where("count > 1").isEmpty():
            return edges.select(F.col("a").alias("doc"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        ends = F.explode(F.array("a", "b"))
        turn += 1
        larger.join(least, "a").select(ends.alias("a"), F.col("least").alias("b")).where("a != b").distinct().write.parquet(f"{path}/{turn}")


def _labelled(rows: DataFrame, links: DataFrame, path: str) -> DataFrame:
    """``rows`` with the ``component`` that ``links`` put their ``doc`` in."""
    labels = connected(links, path)
    return rows.join(labels, "doc", "left").withColumn("component", F.coalesce("component", "doc"))


def _may_link(one: Callable[[str], str], other: Callable[[str], str], percent: int) -> Column:
    """False for pairs of sets whose sizes or parity sketches show that they
    can't be similar. ``one`` and ``other`` name a set's columns."""
    apart = " + ".join(f"bit_count({one(p)} ^ {other(p)})" for p in PARITY)
    sizes = f"100 * least({one('size')}, {other('size')}) >= {percent} * greatest({one('size')}, {other('size')})"
    return F.expr(f"{sizes} and {100 + percent} * ({apart}) <= {100 - percent} * ({one('size')} + {other('size')})")


def _hub_pairs(buckets: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Each document with one hub: of its buckets' hubs that it may link with,
    the one it meets most often."""
    hubs = buckets.groupBy("shingle").agg(F.min("doc").alias("b"))
    met = buckets.select("shingle", F.col("doc").alias("a")).join(hubs, "shingle").where("a != b").groupBy("a", "b").count()
    side = lambda c: sketches.select(F.col("doc").alias(c), F.struct("size", *PARITY).alias(f"of_{c}"))
    near = met.join(side("a"), "a").join(side("b"), "b").where(_may_link(lambda c: f"of_a.{c}", lambda c: f"of_b.{c}", percent))
    return near.groupBy("a").agg(F.max(F.struct("count", "b")).alias("best")).select("a", "best.b")


def _long_may_link(percent: int) -> Column:
    """False for pairs of long sets whose long sketches are too different. The
    halves of a sketch, one laid over the other, are the sketch of half length,
    so that sets on both sides of a length's limit can be compared."""

    def folded(one: str, other: str) -> str:
        half = f"size({other})"
        halves = f"zip_with(slice({one}, 1, {half}), slice({one}, {half} + 1, {half}), (x, y) -> x ^ y)"
        return f"if(size({one}) = 2 * {half}, {halves}, {one})"

    sketches = f"{folded('long_sketch', 'long_sketch_a')}, {folded('long_sketch_a', 'long_sketch')}"
    apart = f"aggregate(zip_with({sketches}, (x, y) -> bit_count(x ^ y)), 0, (sum, n) -> sum + n)"
    return F.expr(f"{100 + percent} * coalesce({apart}, 0) <= {100 - percent} * (size + size_a)")


def _open_pairs(buckets: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """All pairs of a bucket's documents that are in different components.
    The documents of a bucket's largest component are only paired with the
    others, never gone through with each other. Long documents that quote the
    same passages meet in many buckets, so their long sketches are compared
    there, before a pair is formed.

    A pair that shares one of the last few shingles before this one, in
    ascending order, has met there already and is left out. The first shingle
    that it shares always gives it, so no pair is lost, and few come twice."""
    sizes = buckets.groupBy("shingle", "component").count()
    main = sizes.groupBy("shingle").agg(F.max(F.struct("count", "component")).alias("main"), F.count(F.lit(1)).alias("components")).where("components > 1")
    before = Window.partitionBy("doc").orderBy("shingle").rowsBetween(-EARLIER, -1)
    met = buckets.join(main.select("shingle", F.col("main.component").alias("main")), "shingle").withColumn("earlier", F.collect_list("shingle").over(before))
    mixed = met.join(sketches, "doc")
    rest = mixed.where("component != main").select("shingle", *[F.col(c).alias(f"{c}_a") for c in ("doc", "component", "earlier", "size", *PARITY, "long_sketch")])
    once = (F.col("component") == F.col("main")) | (F.col("doc") > F.col("doc_a"))
    new = ~F.arrays_overlap("earlier", "earlier_a")
    apart = (F.col("component") != F.col("component_a")) & once & new & _may_link(str, lambda c: f"{c}_a", percent) & _long_may_link(percent)
    return rest.join(mixed, "shingle").where(apart).select(F.col("doc_a").alias("a"), F.col("doc").alias("b"))


@contextmanager
def _small_batches(spark: SparkSession) -> Iterator[None]:
    """Texts are sent to Python in batches of ``BATCH`` rows at most. Spark's
    default of 10,000 takes as much memory as all the rest for long texts."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(min(BATCH, int(before)) if int(before) > 0 else BATCH))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def components(docs: DataFrame, percent: int = 80, shingle: int = 5, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` of each document.

    Two documents link if they share at least ``percent`` percent of all the
    distinct shingles that they have together. ``component_id`` is the smallest
    key that links lead to. Null texts and texts without words have no
    shingles and link with nothing. Rows without a key have no component. Rows
    that repeat a key are one document.
    """
    with _small_batches(docs.sparkSession):
        return _components(docs, percent, shingle, key, text)


def _components(docs: DataFrame, percent: int, shingle: int, key: str, text: str) -> DataFrame:
    spark, path = docs.sparkSession, fresh_path(docs.sparkSession, "near_copies")
    every = docs.select(F.col(key).alias("doc"), F.col(text).cast("string").alias("text"))
    source = every.where("doc is not null")
    kind = source.schema["doc"].dataType.simpleString()

    _profiles(every, shingle, kind).write.parquet(f"{path}/profiles")
    profiles = spark.read.parquet(f"{path}/profiles")
    sets = ["size", "digest", "digest2"]
    classes = profiles.where("doc is not null and size > 0").groupBy(*sets, *PARITY).agg(F.min("doc").alias("one"))

    # Shingles of one document in COMMON_SHARE: no more than that many times
    # the mean size of a set, however many documents there are.
    least = max(LEAST_COMMON, profiles.count() // COMMON_SHARE)
    often = profiles.select(F.inline("often")).groupBy("shingle").agg(F.sum("times").alias("times")).where(F.col("times") >= least)
    common = np.sort(often.select("shingle").toArrow().column(0).to_numpy().view(np.uint64))

    # Computed twice: that costs less than to keep them.
    prefixes = _prefix_rows(source, common, shingle, percent, kind)
    met = prefixes.groupBy("shingle").count().where("count > 1").select("shingle")
    prefixes.join(met, "shingle").join(classes.select(F.col("one").alias("doc")), "doc").distinct().write.parquet(f"{path}/met")
    # Most classes are alone in their buckets once their copies are gone.
    shared = spark.read.parquet(f"{path}/met")
    shared.join(shared.groupBy("shingle").count().where("count > 1").select("shingle"), "shingle").write.parquet(f"{path}/buckets")
    buckets = spark.read.parquet(f"{path}/buckets")
    sketches = classes.select(F.col("one").alias("doc"), "size", *PARITY)

    near = _verified(_hub_pairs(buckets, sketches, percent), source, common, shingle, percent, kind, f"{path}/hubs")
    labelled = _labelled(buckets, near, f"{path}/first")
    long_sets = profiles.where("long_sketch is not null").select("doc", "size", *PARITY, "long_sketch").dropDuplicates(["doc", "size", *PARITY])
    open_pairs = _open_pairs(labelled, sketches.join(long_sets, ["doc", "size", *PARITY], "left"), percent).distinct()
    rest = _verified(open_pairs, source, common, shingle, percent, kind, f"{path}/rest")
    links = near.union(rest)

    linked = _labelled(classes.withColumnRenamed("one", "doc"), links, f"{path}/components").select(*sets, "component")
    # Classes are joined by their sets, so a group of copies may be of any size.
    return profiles.join(linked, sets, "left").select(
        F.col("doc").alias(key), F.col("size").alias("n_shingles"), F.when(F.col("doc").isNotNull(), F.coalesce("component", "doc")).alias("component_id")
    )
