"""Token counts and the alignment of two tokenizers, against the tokenizers themselves and brute force."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillstream.llm import alignment, queries

TEXTS = [
    None, "", " ", "a", "it's  two\n\n words ", "naïve 中文 🙂 ｆｕｌｌ", "x" * 40_000, "word  " * 20_000, "end" + " " * 9_000, " " * 9_000 + "start",
    "<|endoftext|> in <|endoftext|>a text<s>", "\0\x1c\x85 ▁ odd\r\n\tends", "new letters ౜Ᲊ \U00010940", "Donaudampfschifffahrt été déjà-vu !!?", "it's  two\n\n words ",
]


@pytest.fixture(scope="module")
def folder() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="module")
def config(folder) -> str:
    return (folder / "byte_bpe_50k.json").read_text(encoding="utf-8")


def made_texts(rng: random.Random, n: int) -> list[str]:
    letters = ["a", "b", "the", " ", " ", "  ", "\n", "\t", "'s", ".", "é", "中", "🙂", "1", "23", "▁", "ing", "_"]
    return ["".join(rng.choices(letters, k=rng.randint(1, 60))) for _ in range(n)]


def test_shared_cuts_are_all_common_ends():
    rng = random.Random(2)
    for size in [1, 2, 5, 40, 300, 3_000] * 10:
        span = size * rng.choice([2, 5, 50])
        a, b = (np.array(sorted({*rng.sample(range(1, span), min(size, span - 1)), span})) for _ in range(2))
        assert a[alignment.shared_cuts(a, b)].tolist() == sorted(set(a.tolist()) & set(b.tolist()))


def brute_force(text: str | None, tokenizer: Tokenizer, aligner: alignment.Aligner) -> tuple[list, list, str, list[tuple[int, int]]]:
    """Tokens, groups and links of a whole text by looking at every byte."""
    if not text:
        return [], [], "", []
    sides = []
    for ids, names in zip((tokenizer.encode(" " + text).ids, aligner.words.model.encode(text)), aligner.words.bytes):
        spans, at = [], 0
        for i in ids:
            spans.append((at, at + len(names[i])))
            at = spans[-1][1]
        if b"".join(names[i] for i in ids) != b" " + text.encode():
            return [], [], "", []
        sides.append((ids, spans))
    (a, a_spans), (b, b_spans) = sides
    ends = sorted({e for _, e in a_spans} & {e for _, e in b_spans})
    groups, before = [], 0
    for end in ends:
        groups.append("|".join(",".join(str(i) for i, (s, e) in zip(ids, spans) if before <= s and e <= end) for ids, spans in sides))
        before = end
    links = [(i, j) for i, (s, e) in zip(a, a_spans) for j, (t, f) in zip(b, b_spans) if s < f and t < e]
    return a, b, ";".join(groups), links


@pytest.fixture(scope="module")
def plain_tokenizer(config) -> Tokenizer:
    """A tokenizer that reads special tokens' strings as plain text."""
    tokenizer = Tokenizer.from_str(config)
    tokenizer.encode_special_tokens = True
    return tokenizer


def test_alignment_against_brute_force(spark, folder, config, plain_tokenizer):
    model = (folder / "piece_bpe_32k.model").read_bytes()
    aligner = alignment.Aligner(alignment.byte_level_ranks(config), model)
    texts = [t for t in TEXTS if len(t or "") < 1_000] + made_texts(random.Random(3), 150)
    expected = [brute_force(text, plain_tokenizer, aligner) for text in texts]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("links", F.lit("x"))
    aligned = alignment.align_texts(docs, config, model)
    assert aligned.columns == ["doc_id", "text", "n_a", "n_b", "n_groups", "groups", "links"]
    rows = sorted(alignment.link_support(aligned).collect())
    counts = Counter(link for _, _, _, links in expected for link in links)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    assert len(rows) == len(texts) and any(r.n_a > r.n_groups for r in rows)
    for row, (a, b, groups, links) in zip(rows, expected):
        assert (row.n_a, row.n_b, row.groups, row.n_groups) == (len(a), len(b), groups, groups.count("|"))
        assert row.n_links == len(links) and row.count_sum == sum(counts[link] for link in links)
        assert row.n_best == sum(counts[link] == most[link[1]] for link in links)
    assert alignment.link_support(alignment.align_texts(docs.limit(0), config, model)).count() == 0


def test_words_have_the_tokens_of_whole_texts(folder, config, plain_tokenizer, monkeypatch):
    monkeypatch.setattr(alignment, "_HELD_CHARS", 2_000)
    words = alignment.WordTokens(alignment.byte_level_ranks(config), (folder / "piece_bpe_32k.model").read_bytes())
    for text in [*filter(None, TEXTS), "two  words \n here " * 5_000, *made_texts(random.Random(4), 300)]:
        (a, b), _ = words.encode([None, text, ""])
        whole = words.model.encode(text)
        if b"".join(words.bytes[1][i] for i in whole) == b" " + text.encode():
            assert a.tolist() == plain_tokenizer.encode(" " + text).ids and b.tolist() == whole
        else:
            assert not len(a) and not len(b)


def test_documents_of_the_stored_tables(spark, odd_dir):
    rows = queries.aligned_tokens(spark, odd_dir).collect()
    texts = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()
    assert len(rows) == len(texts)
    assert {r.groups_sha256 for r in rows if not r.n_a} <= {""} and all(len(r.groups_sha256) == 64 for r in rows if r.n_a)
    assert hashlib.sha256(b"").hexdigest() not in {r.groups_sha256 for r in rows}
