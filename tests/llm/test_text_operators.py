"""BPE coding, packing, secrets, toxicity, mixing and page text on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from tillstream.llm import bpe, html_text, mixing, packing, queries, secret_scan, toxicity


@pytest.fixture(scope="module")
def ranks():
    return queries.default_ranks()


ODD_TEXTS = ["", " ", "a", "it's  two\n\n words ", "naïve 中文 🙂", "x" * 50_000, "word " * 20_000, "end" + " " * 9_000, " " * 9_000 + "start", "<|endoftext|>"]


def test_long_texts_encode_like_whole_ones(ranks):
    codec = bpe.BpeCodec(ranks)
    rng = random.Random(3)
    made = ["".join(rng.choice("ab1 \n\t'é.") for _ in range(3_000)) for _ in range(20)]
    made += [f"w{' ' * n}x{chr(10) * n}" for n in (1, 2, 5_000)]
    for text in ODD_TEXTS + made:
        whole = codec._words.encode_ordinary(text)
        parts = [i for part, run in bpe.split_safely(text, 100) for i in (codec._runs if run else codec._words).encode_ordinary(part)]
        assert parts == whole
        assert codec.encode(text).tolist() == whole
        assert codec.decode(codec.encode(text)) == text.encode()


def test_white_space_beyond_the_library_limit(ranks):
    codec = bpe.BpeCodec(ranks)
    text = "a" + " " * 1_000_000 + "b"
    assert codec.decode(codec.encode(text)) == text.encode()


def test_token_columns(spark, ranks):
    docs = spark.createDataFrame([(1, "hello there"), (2, None), (None, "")], "doc_id long, text string")
    rows = docs.select("doc_id", bpe.encode_text("text", ranks).alias("ids")).withColumn("n", bpe.token_count("ids")).withColumn("back", bpe.decode_ids("ids", ranks)).collect()
    assert [(r.n, bytes(r.back)) for r in rows] == [(2, b"hello there"), (0, b""), (0, b"")]


def test_best_fit_places_each_segment_in_the_tightest_row():
    rng = random.Random(5)
    for _ in range(50):
        lengths = [rng.randint(1, 16) for _ in range(rng.randint(0, 40))]
        rows = packing.pack_lengths(lengths, 16)
        free, expected = [], []
        for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
            fits = [room for room in free if room >= lengths[i]]
            if fits:
                free[free.index(min(fits))] -= lengths[i]
            else:
                free.append(16 - lengths[i])
        assert sorted(i for row in rows for i in row) == list(range(len(lengths)))
        assert sorted(16 - sum(lengths[i] for i in row) for row in rows) == sorted(free)


def test_packed_rows_hold_every_token(spark, ranks):
    docs = spark.createDataFrame([(i, text) for i, text in enumerate(ODD_TEXTS)] + [(90, None), (90, "twice")], "doc_id long, text string")
    codec, parts = bpe.BpeCodec(ranks), {}
    for row in packing.pack_documents(docs.coalesce(1), ranks, row_tokens=64, pool_tokens=500).collect():
        ids, places = (np.frombuffer(x, "<u4") for x in (row.input_ids, row.position_ids))
        assert len(ids) == len(places) == 64 and row.cu_seqlens[-1] == row.n_tokens
        for doc, part, a, b in zip(row.doc_ids, row.parts, row.cu_seqlens, row.cu_seqlens[1:]):
            assert places[a:b].tolist() == list(range(b - a))
            parts.setdefault(doc, []).append((part, ids[a:b].tolist()))
    for i, text in enumerate(ODD_TEXTS):
        joined = [t for _, ids in sorted(parts[i]) for t in ids]
        assert joined == [*codec.encode(text).tolist(), 50256]
    assert len(parts[90]) == 2


# The credentials below are made up for the test.
def test_secrets_by_form_and_by_ownership(spark):
    opaque = "Zx9" + "Qm4Lr7Tn2Wv8Ky5Bp3Hd6Gf"
    copied = "Aa1" + "Bb2Cc3Dd4Ee5Ff6Gg7Hh8Ii"
    rows = [(1, 'é TOKEN = "abcdefgh1"', "a"), (2, "token=short", "a"), (3, None, "a"), (4, "", None), (5, "key AKIAABCDEFGHIJKL " + "0f" * 16, "b"),
            (6, f"see {opaque} and {copied}", "a"), (7, copied, "b"), (8, copied, "c"), (8, copied, "c"), (9, "ſecret=abcdefgh token: secret: abcdefgh", "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("secrets", F.lit(1))
    found = secret_scan.find_secrets(docs)
    assert found.columns == ["doc_id", "text", "source", "secrets"] and found.count() == len(rows)
    got = {r.doc_id: [(s.kind, s.start, s.end, s.live) for s in r.secrets] for r in found.collect()}
    assert got == {
        1: [("assign", 2, 20, True)], 2: [], 3: [], 4: [], 5: [("access", 4, 20, True), ("hex", 21, 53, True)],
        6: [("opaque", 4, 4 + len(opaque), True)], 7: [], 8: [], 9: [],
    }
    masked = {r.doc_id: r.m for r in found.select("doc_id", secret_scan.mask_secrets("text", "secrets").alias("m")).collect()}
    assert masked[1] == 'é [SECRET]"' and masked[5] == "key [SECRET] [SECRET]" and masked[3] is None and masked[2] == "token=short"


# The key is made up for the test.
def test_a_key_that_one_owner_repeats_stays_live(spark):
    key = "Zx9" + "Qm4Lr7Tn2Wv8Ky5Bp3Hd6Gf"
    docs = spark.createDataFrame([(i, f"see {key}", "a") for i in range(30)], "doc_id long, text string, source string")
    found = secret_scan.find_secrets(docs).select("secrets", secret_scan.mask_secrets("text", "secrets").alias("masked")).collect()
    assert [[(s.kind, s.live, s.repositories) for s in r.secrets] for r in found] == [[("opaque", True, 30)]] * 30
    assert {r.masked for r in found} == {"see [SECRET]"}


# Abuse in these texts is a made-up word with endings.
def test_severity_on_held_out_texts(spark):
    rng = random.Random(1)
    plain = ["table", "river", "green", "walks", "house", "seven", "cloud"]

    def text(abuse):
        return " ".join([*rng.choices(plain, k=30), *(f"grumpf{rng.choice(['en', 'er', 'ig', 'haft'])}" for _ in range(abuse))])

    rows = [(i, text(a), int(a > 0)) for i, a in enumerate([0, 0, 0, 1, 3, 9] * 60)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_severity(table.where("doc_id < 240"), table, grade_col="toxic")
    graded = table.where("doc_id >= 240").select("toxic", "text", toxicity.severity("text", model).alias("s")).collect()
    assert all(r.s.toxic == bool(r.toxic) for r in graded)
    means = {n: np.mean([r.s.severity for r in graded if r.text.count("grumpf") == n]) for n in (0, 1, 3, 9)}
    assert means[0] < means[1] < means[3] < means[9]
    unfit = toxicity.fit_severity(table.where("toxic = 0"), table, grade_col="toxic")
    odd = spark.createDataFrame([(None,), ("",)], "text string")
    assert {tuple(r[0]) for r in odd.select(toxicity.severity("text", unfit)).collect()} == {(0.0, False)}
    assert not any(r[0].toxic for r in odd.select(toxicity.severity("text", model)).collect())


# Abuse in these texts is a made-up word.
def test_few_labels_are_enough_for_a_model(spark):
    rng = random.Random(4)
    rows = [(i, " ".join([*rng.choices(["table", "river", "green", "walks", "house"], k=20), *["grumpfen"] * (i % 8 == 0)]), int(i % 8 == 0)) for i in range(80)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_severity(table, table, grade_col="toxic")
    unseen = spark.createDataFrame([("a green grumpfen walks",), ("a green house",), ("",)], "text string")
    assert [r[0].toxic for r in unseen.select(toxicity.severity("text", model)).collect()] == [True, False, False]
    joined = spark.createDataFrame([("river" * 15 + "grumpfen" + "green" * 15,), ("river" * 40_000,)], "text string")
    assert [r[0].toxic for r in joined.select(toxicity.severity("text", model)).collect()] == [True, False]


def test_sources_meet_their_targets(spark):
    docs = spark.range(20_000).select(
        F.col("id").alias("doc_id"), F.lit("abcdefghij").alias("text"), F.when(F.col("id") % 4 > 0, "big").when(F.col("id") % 8 > 0, "small").alias("source"), F.lit("x").alias("copy")
    )
    mixed = mixing.mix_sources(docs, targets={"big": 1, "small": 3})
    sizes = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert set(sizes) == {"big", "small"} and abs(sizes["small"] / 15_000 - 1) < 0.05 and abs(sizes["big"] / 5_000 - 1) < 0.05
    times = [r.n for r in mixed.where("source = 'small'").groupBy("doc_id").agg(F.max("copy").alias("n")).collect()]
    assert abs(np.mean(times) - 6 / (1 - np.exp(-6))) < 0.2 and abs(np.var(times) - 6) < 0.7
    assert mixed.exceptAll(mixing.mix_sources(docs, targets={"big": 1, "small": 3})).isEmpty()
    assert mixing.mix_sources(docs.limit(0)).count() == 0
    assert mixing.mix_sources(docs.limit(5).withColumn("text", F.lit(None).cast("string"))).count() == 5


def test_shared_lines_are_a_longest_common_subsequence():
    rng = random.Random(2)
    for _ in range(300):
        a, b = ([rng.choice("abcd") for _ in range(rng.randint(0, 12))] for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        places = sorted(html_text.shared_lines(a, b))
        assert len(places) == table[-1][-1]
        rest = iter(b)
        assert all(a[i] in rest for i in places)


# The pages are made up for the test.
@pytest.mark.parametrize("source", [
    "<div class='content-sidebar-wrap'><main><p>Text</main><p>More</div>",
    "<article class='post tag-search'><p>Text</article>",
    "<main class='search'><article class='post tag-search'><p>Text</article></main>",
    "<div class='has sidebar'><article><p>Text</article></div>",
    "<article><p>Text<section id=comments><article>Reply</article></section></article><div class=related><article>Teaser</article></div>",
    "<div class='has sidebar'><article><p>Text<div class=comments><article>Reply</article></div></article></div>",
    "<aside><article>Teaser</article></aside><article>Text</article>",
])
def test_frame_names_do_not_hide_articles(source):
    assert html_text.main_text(html_text.page_lines(source), None) == "Text"


# The pages are made up for the test.
def test_main_text(spark):
    frame = "<nav><ul><li>Home</ul></nav><div>Our site</div>{}<footer>&copy; us</footer>"
    article = "<article><h1>T&amp;itle</h1><script>var t='</p>'</script><p>one <b>bo</b>ld<br>two <div class='ad'>buy</div><p>last &#233;<section id=comments>me too</section></article>"
    rows = [
        (1, "http://a.b/x/1", frame.format(article)), (2, "http://a.b/x/2", frame.format("<p>Only here</p>")), (3, "http://a.b/x/3?q", frame.format("<p>And this")),
        (4, None, None), (5, "http://c.d", ""), (6, "http://e.f/", "<p>Alone</p>"), (6, "http://e.f/", "<p>Alone</p>"),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("text", F.lit(0))
    texts = sorted((r.page_id, r.text) for r in html_text.extract_main_text(pages).collect())
    assert texts == [(1, "T&itle one bold two last é"), (2, "Only here"), (3, "And this"), (4, ""), (5, ""), (6, "Alone"), (6, "Alone")]
