"""Near-duplicate groups, vector searches and URL judgement against brute-force versions."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tillstream.llm import neighbours, simhash, topk, url_filter, urls
from tillstream.operators import components


def test_fingerprint_of_short_and_repeated_words():
    def plain(text):
        words = text.split(" ")
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    for text in ("one", "one two", "a b c", "a b a b a b c", "ä ö ü x y"):
        assert simhash.simhash(text.upper().replace("Ä", "ä").replace("Ö", "ö").replace("Ü", "ü"), 3) % (1 << 64) == plain(text)
    assert simhash.simhash(None, 3) == simhash.simhash(" \n", 3) == 0


def _groups(prints, bits):
    group = {p: p for p in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (a ^ b).bit_count() <= bits:
                    group[a] = group[b] = min(group[a], group[b])
    return group


@pytest.mark.parametrize("bits", [0, 1, 2])
def test_links_join_the_right_fingerprints(spark, bits):
    rng = random.Random(bits)
    prints = {0}
    for _ in range(6):  # crowded balls, chains and single ones
        centre = rng.getrandbits(63)
        prints |= {centre ^ (1 << rng.randrange(64)) ^ (rng.getrandbits(1) << rng.randrange(64)) for _ in range(14)}
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in signed], "fp long"), bits)
    labels = {r.node: r.component for r in components.component_labels(links).collect()}
    expected = _groups([p % (1 << 64) for p in signed], bits)
    for a in signed:
        for b in signed:
            assert (labels.get(a, a) == labels.get(b, b)) == (expected[a % (1 << 64)] == expected[b % (1 << 64)])


def test_one_document_of_each_group_stays(spark):
    rows = [(5, "same text here"), (3, "Same  text here"), (3, "same text here"), (9, None), (8, ""), (None, "same text here"), (7, "something else entirely")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("component_id", F.lit("x"))
    groups = simhash.near_duplicate_groups(docs)
    assert sorted((r.doc_id or 0, r.component_id) for r in groups.collect()) == [(0, 3), (3, 3), (3, 3), (5, 3), (7, 7), (8, 8), (9, 8)]
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [3, 7, 8]
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == 0


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(600, 8)).round(3)
    points[100:200] = points[100]  # equal vectors
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(1000, None), (1001, [1.0, None]), (1002, [float("nan")] * 8), (1003, [float("inf")] * 8), (None, [1.0] * 8), (7, rows[7][1])]
    return points, spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")


def _best(scores, own, k=5):
    return [(i, scores[i]) for i in np.lexsort((np.arange(len(scores)), -scores)) if i != own][:k]


def test_exact_inner_products(vectors):
    points, table = vectors
    whole = np.floor(points * 256).astype(int)
    rows = topk.top_inner_products(table, table.where("vec_id % 50 = 0"), block_rows=100, block_queries=5).collect()
    for q in range(0, 600, 50):
        assert [(r.vec_id, r.score) for r in sorted((r for r in rows if r.query_id == q), key=lambda r: r["rank"])] == _best(whole @ whole[q], q)
    assert len(rows) == 60
    few = table.where("vec_id < 3")
    assert topk.top_inner_products(few, few).count() == 6
    assert topk.top_inner_products(few.limit(0), few).count() == 0


def test_nearest_neighbours_recall_and_scores(vectors):
    points, table = vectors
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    rows = neighbours.nearest_neighbours(table, table.where("vec_id % 50 = 0"), list_rows=40, part_rows=64).collect()
    hits = 0
    for q in range(0, 600, 50):
        found = sorted((r for r in rows if r.query_id == q), key=lambda r: r["rank"])
        hits += len({r.vec_id for r in found} & {i for i, _ in _best(unit @ unit[q], q)})
        assert all(abs(r.score - unit[r.vec_id] @ unit[q]) < 1e-12 for r in found)
    assert hits >= 54
    equal = sorted((r["rank"], r.vec_id) for r in rows if r.query_id == 150)
    assert [v for _, v in equal] == [100, 101, 102, 103, 104]
    assert neighbours.nearest_neighbours(table.limit(0), table).count() == 0


def test_url_parts(spark):
    made = ["http://A.É.com/X?y#z", "https://h?x/y", "a://b#c", "no scheme/x", None, "x://y/p#a?b", "u://v://w"]
    rows = spark.createDataFrame([(u,) for u in made], "u string").select(urls.url_host(F.col("u")), urls.url_path(F.col("u"))).collect()
    assert [tuple(r) for r in rows] == [("a.É.com", "/X"), ("h", ""), ("b", ""), ("", ""), ("", ""), ("y", "/p"), ("v:", "//w")]


def test_longest_rule_and_model_verdicts(spark):
    rules = [url_filter.UrlRule("allow", "good.org"), url_filter.UrlRule("block", "bad.org"), url_filter.UrlRule("block", "good.org", "/x/")]
    rng = random.Random(6)
    made = [(i, f"http://{h}/{w}{rng.randrange(99)}", None) for i in range(400) for h, w in [rng.choice([("good.org", "library"), ("w.bad.org", "casino")])]]
    asked = [(1000, "http://new.net/library7"), (1001, "http://new.net/casino7"), (1002, "http://a.good.org/x/1"), (1003, "http://notgood.org"), (1004, None)]
    pages = spark.createDataFrame([(i, u) for i, u, _ in made] + asked, "page_id long, url string").withColumn("score", F.lit("s"))
    got = {r.page_id: (r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules).collect()}
    assert len(got) == 405 and got[1000] == (None, "allow") and got[1001] == (None, "block") and got[1002] == ("good.org/x/", "block")
    assert got[1003][0] is None and got[1004][0] is None
    assert {r.verdict for r in url_filter.judge_urls(pages, []).collect()} == {"allow"}
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0


def test_models_read_the_whole_url(spark):
    rules = [url_filter.UrlRule("allow", "good.org"), url_filter.UrlRule("block", "bad.org")]
    made = [(i, f"http://{h}/a?id={w}{i}") for i in range(200) for h, w in [("good.org", "library") if i % 2 else ("bad.org", "casino")]]
    asked = [(1000, "HTTP://New.net/a?id=library7"), (1001, "http://new.net/a?id=casino7"), (1002, "new.net/library7"), (1003, "new.net/casino7")]
    judged = url_filter.judge_urls(spark.createDataFrame(made + asked, "page_id long, url string"), rules).where("page_id >= 1000")
    assert {r.page_id: r.verdict for r in judged.collect()} == {1000: "allow", 1001: "block", 1002: "allow", 1003: "block"}


def test_fitting_centroids_needs_little_memory():
    sample = np.random.default_rng(3).normal(size=(8_192, 8))
    tracemalloc.start()
    centroids = neighbours.balanced_centroids(sample / np.linalg.norm(sample, axis=1, keepdims=True), 512, rounds=2)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(centroids) == 512
    assert peak < 16_000_000  # all distances at once take 34 MB
