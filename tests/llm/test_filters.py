"""Quality rules, benchmark leaks, secrets, shards and URLs."""

from collections import Counter

from pyspark.sql import functions as F

from encore.llm import mixture_shards, quality_rules, secret_scan, template_leaks, url_filter
from tests.llm import plain


def test_measurements_and_policies(odd_docs, odd_texts, no_docs):
    entries = quality_rules.ledger(odd_docs)
    rows = entries.collect()
    assert {r.doc_id: {m: r[m] for m in quality_rules.MEASURES} for r in rows} == {i: plain.measures(t) for i, t in odd_texts.items()}
    mask = quality_rules.STANDARD.mask
    for row in quality_rules.ablation(entries, quality_rules.STANDARD).collect():
        bit = 1 << list(quality_rules.RULES).index(row.rule)
        assert row.failed == sum(bool(r.failures & bit) for r in rows)
        assert row.failed_only_this == sum(r.failures & mask == bit for r in rows)
    kept = quality_rules.accepted(odd_docs, quality_rules.STANDARD)
    assert kept.columns == odd_docs.columns
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in rows if not r.failures & mask}
    assert quality_rules.ledger(no_docs).isEmpty()


def test_leaks_follow_templates(spark, odd_docs, no_docs):
    question = "A train leaves the old station with 120 passengers while Maria Lopez waits 35 minutes and then counts 120 empty seats again."
    other = "With Tom gone, the kitchen needs exactly nine spoons before breakfast can start in the morning."
    items = spark.createDataFrame([(1, question), (2, other), (3, None), (4, ""), (5, "too short"), (None, question)], "item_id long, text string")
    changed = question.replace("120", "75").replace("Maria Lopez", "Ken Ito").replace("35 minutes", "8 hours")
    docs = [
        (1, f"Intro text here.\n{question} More text."), (2, changed), (3, changed.replace("75 empty", "76 empty")), (4, other.upper()),
        (5, "Nothing of that kind is in this text, which is long enough to have some windows of its own."), (6, None), (None, question), (7, question + other),
    ]
    docs = spark.createDataFrame(docs, "doc_id long, text string").withColumn("items", F.lit("x")).withColumn("key", F.lit(1))
    found = {r.doc_id: r["items"] for r in template_leaks.find_leaks(docs, items).collect()}
    # The third uses two values where the question has one.
    assert found == {1: [1], 2: [1], 4: [2], 7: [1, 2]}
    assert template_leaks.find_leaks(no_docs, items).isEmpty()
    assert template_leaks.find_leaks(odd_docs, items.limit(0)).isEmpty()


def _leaks(spark, items, docs):
    """The items found in each text; items and texts are numbered from 0."""
    items = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    found = {r.doc_id: r["items"] for r in template_leaks.find_leaks(docs, items).collect()}
    return [found.get(i, []) for i in range(docs.count())]


def test_leaks_in_numbered_lists(spark):
    item = "120 passengers board the slow train at noon and later on the same day all 120 passengers leave it at the last stop"
    changed = item.replace("120", "75")
    half = item.replace("all 120", "all 76")  # the first words are an exact copy
    assert _leaks(spark, [item], [item, "7. " + item, "6\n" + item, "7. " + changed, half]) == [[0]] * 5
    listed = "Add the numbers 3, 5, 7, 9 and then write the sum of them on the board"
    assert _leaks(spark, [listed], [listed.replace("3, 5, 7, 9", "2, 4")]) == [[0]]


def test_one_word_items_leave_texts_with_that_word(spark):
    assert _leaks(spark, ["Paris", "New York"], ["They left Paris in spring.", "Paris.", "A flight to New York"]) == [[], [0], [1]]


def test_leaks_in_any_layout(spark):
    item = "Before the long winter begins the baker Oskar counts every sack of flour in the cold cellar"
    changed = item.replace("Oskar", "Maria Lopez")
    layouts = [item.replace(" Oskar", "\nOskar"), item.replace(" Oskar", "  Oskar"), item.lower(), changed.replace(" Maria", "\n  Maria")]
    assert _leaks(spark, [item], layouts) == [[0]] * 4
    assert _leaks(spark, layouts[:1], [item, changed]) == [[0]] * 2


def test_leaks_of_short_and_numeric_items(spark):
    items = ["What is 12 + 35?", "Convert 5 km, 3 hours, 8 kg and 9 days.", "Add 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11 and 12", "?!"]
    docs = [f"Here is one: {item} Then go on." for item in items] + ["What is 12 + 36? Convert 5 km, 3 hours, 8 kg and 7 days."]
    assert _leaks(spark, items, docs) == [[0], [1], [2], [], []]


def test_secrets(spark, odd_docs, no_docs):
    # All credentials here are made up for the test.
    weak = "Xk29fLmQ72vTzR81pW"
    texts = {
        1: 'é Api_Key = "abcdefgh1" and token: short',
        2: "id AKIAABCDEFGHIJKL99 hash " + "0af3" * 8,
        3: f"login: robot at db://store.example:99 with {weak} set",
        4: f"only {weak} here",
        5: f"login: robot {weak} " + "and so on " * 100 + "db://store.example",
        6: f"{weak} beside AKIAABCDEFGHIJKL99",
        7: None,
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").withColumn("kind", F.lit(1)).withColumn("spans", F.lit(1))
    found = secret_scan.scan(docs)
    spans = {r.doc_id: [(s.kind, texts[r.doc_id][s.start : s.end]) for s in r.spans] for r in found.collect()}
    assert spans == {
        1: [("assign", 'Api_Key = "abcdefgh1')], 2: [("access", "AKIAABCDEFGHIJKL99"), ("hex", "0af3" * 8)], 3: [("linked", weak)],
        4: [], 5: [], 6: [("linked", weak), ("access", "AKIAABCDEFGHIJKL99")], 7: [],
    }
    clean = {r.doc_id: r.text for r in secret_scan.redact(docs, found).collect()}
    assert clean[1] == 'é [secret]" and token: short' and clean[4] == texts[4] and clean[6] == "[secret] beside [secret]" and clean[7] is None
    assert secret_scan.scan(odd_docs).count() == odd_docs.count() and secret_scan.scan(no_docs).isEmpty()


def test_long_secrets(spark):
    # The credentials here are made up for the test.
    long = "Xk29fLmQ72vTzR81pW" * 60
    texts = [f"login: robot at db://store.example with {long} set", f"{long} for login: robot at db://store.example", f"AKIAABCDEFGHIJKL99 {long}", f"only {long} here"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [texts[r.doc_id][s.start : s.end] for s in r.spans if s.kind == "linked"] for r in secret_scan.scan(docs).collect()}
    assert found == {0: [long], 1: [long], 2: [long], 3: []}


def test_shards_match_the_mixture(spark, no_docs, monkeypatch):
    monkeypatch.setattr(mixture_shards, "ROWS_PER_RANGE", 40)  # several ranges per source
    docs = spark.range(1_003).withColumnRenamed("id", "doc_id").withColumn("source", F.when(F.col("doc_id") % 3 == 0, "hot").when(F.col("doc_id") % 7 == 0, None).otherwise(F.concat(F.lit("s"), F.col("doc_id") % 5)))
    rows = mixture_shards.mixture_shards(docs, 10).collect()
    sizes = Counter(r.shard for r in rows)
    assert len(rows) == 1_003 and len(sizes) == 10 and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r.slot for r in rows if r.shard == shard) == list(range(size)) for shard, size in sizes.items())
    for shards in plain.by_source(rows).values():
        assert max(shards.values()) - min(shards[n] for n in range(10)) <= 2
    assert mixture_shards.mixture_shards(no_docs, 4).isEmpty()


def test_small_sources_are_in_all_shards(spark):
    docs = spark.range(1_000).withColumnRenamed("id", "doc_id").withColumn("source", F.when(F.col("doc_id") < 400, F.concat(F.lit("site"), F.col("doc_id"))).otherwise("hot"))
    small = Counter(r.shard for r in mixture_shards.mixture_shards(docs, 10).collect() if r.source != "hot")
    assert min(small[n] for n in range(10)) >= 20


def test_url_rules_and_model(spark):
    rules = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/")]
    urls = [
        "HTTP://A.Example.NET/en/1?x=/de/", "http://example.net/fr", "http://notexample.com/de/", "http://example.com/de/x#y", "http://x.net?q", None, "", "no url",
        "https://casino-bonus.test/en/5", "https://botany.test/en/5",
    ]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("host", F.lit("x"))
    model = url_filter.train(url_filter.labelled_urls(spark))
    rows = {r.page_id: r for r in url_filter.judge(pages, rules, model).collect()}
    assert [(rows[i].host, rows[i].path, rows[i].rule) for i in range(8)] == [
        ("a.example.net", "/en/1", "example.net/en/"), ("example.net", "/fr", "net/"), ("notexample.com", "/de/", None), ("example.com", "/de/x", "example.com/de/"),
        ("x.net", "", None), ("", "", None), ("", "", None), ("", "", None),
    ]
    assert [rows[i].verdict for i in (0, 1, 3, 8, 9)] == ["allow", "block", "block", "block", "allow"]


def test_url_model_on_held_out_names(spark):
    labelled = url_filter.labelled_urls(spark).withColumn("fold", F.pmod(F.xxhash64("url"), F.lit(4)))
    right = total = 0
    for fold in range(2):
        model = url_filter.train(labelled.where(F.col("fold") != fold))
        rows = url_filter.judge(labelled.where(F.col("fold") == fold), [], model, key="blocked").collect()
        right, total = right + sum((r.verdict == "block") == bool(r.blocked) for r in rows), total + len(rows)
    assert right >= 0.7 * total


def test_url_model_knows_trackers_and_adult_sites(spark):
    names = ["porn-videos", "adult-webcams", "ad-tracker", "pixel-ads", "village-school", "harbour-news"]
    labelled = url_filter.labelled_urls(spark)
    assert not any(name in row.url for row in labelled.collect() for name in names)
    pages = spark.createDataFrame([(name, f"https://{name}.test/en/5") for name in names], "page_id string, url string")
    verdicts = {r.page_id: r.verdict for r in url_filter.judge(pages, [], url_filter.train(labelled)).collect()}
    assert [verdicts[name] for name in names] == ["block"] * 4 + ["allow"] * 2
