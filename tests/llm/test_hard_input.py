"""Long, extreme and ordinary input that the corpus operators must take in their stride."""

from __future__ import annotations

import random
import string
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from tillstream.llm import html_text, mixing, secret_scan, topk, url_filter

ORDINARY = [
    "see https://example.com/wiki/Battle_of_Hastings_1066", "def testShouldReturn404WhenPageMissing(self)", "import org/apache/spark/sql/Dataset4Impl",
    "src/main/java/com/Foo2Bar/IO/Xml", "IMG_20240102_101112_HDR-Edited", "/home/User1/my_docs/Q3_Report_v2_final", "UTF8ToUTF16LEConverterV2Impl",
]


def test_names_and_paths_are_no_secrets(spark):
    docs = spark.createDataFrame([(i, text, "a") for i, text in enumerate(ORDINARY)], "doc_id long, text string, source string")
    found = secret_scan.find_secrets(docs)
    assert [r.text for r in found.where(F.size("secrets") > 0).collect()] == []
    assert {r[0] for r in found.select(secret_scan.mask_secrets("text", "secrets")).collect()} == set(ORDINARY)


# The keys are made up for the test.
def test_random_keys_are_found():
    rng = random.Random(6)
    for size, least in ((24, 0.9), (40, 0.95), (64, 0.98)):
        keys = ["".join(rng.choices(string.ascii_letters + string.digits, k=size)) for _ in range(2_000)]
        assert np.mean([len(secret_scan.scan_text(f"key {key}.")) for key in keys]) > least


# The keys are made up for the test.
def test_ownership_against_a_plain_count(spark):
    rng = random.Random(7)
    keys = [f"Zx{i}Qm4Lr7Tn2Wv8Ky5Bp3Hd6Gf" for i in range(6)]
    rows = [(i, " and ".join(rng.sample(keys, rng.randint(0, 3))), rng.choice(["a", "b", "c", None])) for i in range(40)]
    owners, holders = defaultdict(set), defaultdict(set)
    for doc, text, owner in rows:
        for key in keys:
            if key in text:
                owners[key].add(owner)
                holders[key].add(doc)
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for row in secret_scan.find_secrets(docs, max_owners=3).collect():
        live = [key for key in keys if key in row.text and len(owners[key]) <= 3]
        found = {row.text[s.start : s.end]: (s.owners, s.repositories) for s in row.secrets}
        assert found == {key: (len(owners[key]), len(holders[key])) for key in live}


def test_a_very_long_url(spark):
    rows = [(i, f"http://{host}/{path}{i}") for i in range(30) for host, path in (("a.good", "news"), ("b.bad", "xxx"), ("c.open", "news"))]
    rows += [(90, "http://c.open/" + "news" * 25_000), (91, "http://c.open/" + "xxx" * 30_000), (92, None)]
    rules = [url_filter.UrlRule("allow", "good"), url_filter.UrlRule("block", "bad")]
    judged = {r.id: r.verdict for r in url_filter.judge_urls(spark.createDataFrame(rows, "id int, url string"), rules).where("id >= 90").collect()}
    assert judged[90] == "allow" and judged[91] == "block" and set(judged) == {90, 91, 92}


def test_scores_of_urls_against_a_plain_model(spark):
    seen = [("abab", "allow"), ("abba", "allow"), ("bbbb", "block"), ("é🙂b", "block")]
    asked = ["ab", "bbé", ""]
    order, prior = 3, 2.0
    counts = {v: defaultdict(int) for v in ("allow", "block")}
    for url, verdict in seen:
        text = "\x02" * (order - 1) + url + "\x03"
        for at in range(order - 1, len(text)):
            for size in range(1, order):
                counts[verdict][text[at - size : at], text[at]] += 1
                counts[verdict][text[at - size : at], None] += 1

    def score(url):
        text, total = "\x02" * (order - 1) + url + "\x03", 0.0
        for at in range(order - 1, len(text)):
            p = dict.fromkeys(counts, 1 / 256)
            for size in range(1, order):
                for v in p:
                    p[v] = (counts[v][text[at - size : at], text[at]] + prior * p[v]) / (counts[v][text[at - size : at], None] + prior)
            total += np.log(p["allow"] / p["block"])
        return total / (len(url) + 1)

    contexts = url_filter.context_table(spark.createDataFrame(seen, "url string, verdict string"), order)
    scores = url_filter.url_scores(spark.createDataFrame(list(enumerate(asked)), "number long, url string"), contexts, order, prior)
    assert {r.number: round(r.score, 9) for r in scores.collect()} == {i: round(score(url), 9) for i, url in enumerate(asked)}


def test_a_source_repeated_a_million_times(spark):
    docs = spark.createDataFrame([(1, "a", "tiny"), (2, "b" * 2_000_000, "large")], "doc_id long, text string, source string")
    mixed = mixing.mix_sources(docs, targets={"tiny": 1, "large": 1}).groupBy("source").agg(F.count("*").alias("n"), F.countDistinct("copy").alias("copies"))
    tiny = next(r for r in mixed.collect() if r.source == "tiny")
    assert abs(tiny.n / 1_000_000 - 1) < 0.01 and tiny.copies == tiny.n


def test_poisson_steps_against_the_distribution(spark):
    rates = [0.01, 0.5, 3.0, 25.0, 400.0, 90_000.0]
    for row in mixing.poisson_steps(spark.createDataFrame([(str(r), r) for r in rates], "source string, rate double")).collect():
        rate, steps = float(row.source), np.array(row.steps)
        k = row.first + np.arange(len(steps))
        chances = np.diff(steps, prepend=0)
        assert abs(steps[-1] - 1) < 1e-6 and abs((k * chances).sum() / rate - 1) < 1e-5 and abs(((k - rate) ** 2 * chances).sum() / rate - 1) < 1e-4


def test_top_k_of_large_components(spark):
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(60, 6)) * 10.0 ** rng.integers(0, 6, size=(60, 1))
    vectors[3, 2] = 1e8
    whole = [[int(np.floor(256 * x)) for x in v] for v in vectors.tolist()]
    table = spark.createDataFrame([(i, v) for i, v in enumerate(vectors.tolist())], "vec_id long, embedding array<double>")
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in topk.top_inner_products(table, table.where("vec_id % 5 = 0"), k=3).collect()}
    for q in range(0, 60, 5):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], w)), i) for i, w in enumerate(whole) if i != q)
        assert [found[q, rank] for rank in (1, 2, 3)] == [(i, -s) for s, i in scores[:3]]


def test_a_megabyte_of_unclosed_tags():
    for tag in ("<div ", "<div>", "<a href='", '<p title="x" ', "</div ", "<script ", "<!-- "):
        page = "<article><p>Text</p></article>" + tag * (1_000_000 // len(tag))
        assert html_text.main_text(html_text.page_lines(page), None) == "Text"
