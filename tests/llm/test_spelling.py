"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random

import pytest

from tillstream.llm import spelling


def within_one(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced character turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)) :] == b[at + 1 :]


def groups_by_brute_force(counts: dict[str, int]) -> dict[str, tuple]:
    forms, near = {}, {}
    for word, n in counts.items():
        near[word] = [other for other in counts if within_one(word, other)]
        best = min(near[word], key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= 10 * n else None
    result = {}
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        result[word] = (forms[word], root, n, len(near[word]), counts[forms[word]] if forms[word] else None)
    return result


def words_like(rng: random.Random, letters: str, n: int, stems: int) -> dict[str, int]:
    counts = {}
    made = ["".join(rng.choices(letters, k=rng.randint(7, 13))) for _ in range(stems)]
    while len(counts) < n:
        word = list(rng.choice(made))
        for _ in range(rng.randint(0, 2)):
            at = rng.randrange(len(word))
            word[at : at + rng.randint(0, 1)] = rng.choice(["", *letters])
        if len(word) >= 7:
            counts["".join(word)] = int(10 ** rng.uniform(0.4, 5))
    return counts


@pytest.mark.parametrize("letters,stems,frequent,small_list", [("abcé", 60, 50, 100), ("ab", 200, 5, 100), ("abcdefÿ", 5, 3, 4), ("abc", 40, 10_000, 2)])
def test_groups_against_all_pairs(spark, monkeypatch, letters, stems, frequent, small_list):
    monkeypatch.setattr(spelling, "_FREQUENT", frequent)
    monkeypatch.setattr(spelling, "_SMALL_LIST", small_list)
    counts = words_like(random.Random(stems), letters, 700, stems)
    found = spelling.variant_groups(spark.createDataFrame(list(counts.items()), "word string, n int"))
    assert {r.word: tuple(r)[1:] for r in found.collect()} == groups_by_brute_force(counts)


def test_forms_lead_to_the_most_frequent_word(spark):
    chain = {"abcdefg": 2, "abcdefgh": 20, "abcdefghi": 200, "abcdefghij": 2_000, "abcdefghijk": 20_000}
    roots = {r.word: r.root for r in spelling.variant_groups(spark.createDataFrame(list(chain.items()), "word string, n long")).collect()}
    assert set(roots.values()) == {"abcdefghijk"} and len(roots) == 5


def test_words_of_texts(spark):
    rows = [(None,), ("",), ("Grüßen-grüßen GRÜßEN",), ("seventh3Seventh_seven",), ("x" * 100_000,), ("x" * 100_000 + "!",), ("1234567 ab",), ("Grüßen-grüßen GRÜßEN",)]
    docs = spark.createDataFrame(rows, "text string").repartition(3)
    assert {(r.word, r.n) for r in spelling.count_words(docs, min_chars=6).collect()} == {("grüßen", 4), ("grÜßen", 2), ("seventh", 2), ("x" * 100_000, 2)}
    none = spelling.variant_groups(spelling.count_words(docs.limit(0)))
    assert none.columns == ["word", "form", "root", "n", "n_near", "form_n"] and none.count() == 0
