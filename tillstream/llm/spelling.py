"""Groups of spelling variants: rare words that differ from a frequent one by a single character.

Near words are found through a gram index with grams of variable length. A
gram starts at each character of a word and grows while it is frequent among
the words, up to ``_LONGEST`` characters; the dictionary needs to hold frequent
grams only. One edit changes the grams that cover the edited character and no
others, so the largest number of grams over one character bounds how many of a
word's grams an edit can affect. If words are within one edit, at least one of
each word's ``bound + 1`` rarest grams is therefore the same in both. Only the
lists of those grams are merged.

An unaffected gram lies before or after the edit. Before it, everything up to
the gram's end is the same in both words; after it, everything from the gram's
start on. These longer strings are the keys of the index, which keeps the
lists short. Pairs from the lists are verified by edit distance.
"""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.shared import stored

_RUN = re.compile("[A-Za-zÀ-ÿ]+")
_LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}
#: Lengths of grams. With these, an edit of a word of seven characters or more leaves a gram untouched.
_SHORTEST, _LONGEST = 2, 5
SHORTEST_WORD = _SHORTEST + _LONGEST
#: A gram is frequent above this number of occurrences, and above the share that bounds the dictionary.
_FREQUENT, _DICTIONARY = 50, 300_000
#: Words in a list up to which its pairs are compared.
_SMALL_LIST = 100
_HELD_WORDS = 200_000


def count_words(docs: DataFrame, text_col: str = "text", min_chars: int = SHORTEST_WORD, min_count: int = 2) -> DataFrame:
    """``(word, n)``: runs of Latin letters with A-Z in lower case, of at least ``min_chars`` characters and ``min_count`` occurrences.

    Null texts hold no words. Tasks add up their own words before the shuffle.
    """

    def count(batches):
        found: Counter[str] = Counter()

        def table() -> pa.RecordBatch:
            words = [word.translate(_LOWER) for word in found]
            return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(found.values(), pa.int64())], names=["word", "n"])

        for batch in batches:
            for text in batch["text"]:
                found.update([run for run in _RUN.findall(text.as_py() or "") if len(run) >= min_chars])
                if len(found) > _HELD_WORDS:
                    yield table()
                    found.clear()
        yield table()

    counted = docs.select(docs[text_col].alias("text")).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def frequent_grams(words: DataFrame) -> dict[str, int]:
    """Occurrences of the frequent grams in ``words``: at most ``_DICTIONARY`` entries, however many words there are."""
    places = F.sequence(F.lit(1), F.length("word") - (_SHORTEST - 1))
    sizes = F.array(*[F.lit(size) for size in range(_SHORTEST, _LONGEST + 1)])
    grams = F.flatten(F.transform(places, lambda at: F.transform(sizes, lambda size: F.substring("word", at, size))))
    counts = words.select(F.explode(grams).alias("gram")).groupBy("gram").count()
    total = words.agg(F.sum(F.length("word") * (_LONGEST - _SHORTEST + 1))).first()[0] or 0
    return {gram: n for gram, n in counts.where(F.col("count") > max(_FREQUENT, total // _DICTIONARY)).collect()}


def index_keys(word: str, frequent: dict[str, int]) -> list[str]:
    """Keys under which ``word`` must meet every word within one edit: ``start*`` and ``*end`` strings.

    ``word`` needs at least ``SHORTEST_WORD`` characters.
    """
    grams, over = [], [0] * len(word)
    for start in range(len(word) - _SHORTEST + 1):
        end = start + _SHORTEST
        while end < min(len(word), start + _LONGEST) and word[start:end] in frequent:
            end += 1
        grams.append((frequent.get(word[start:end], 0), word[start:end], start, end))
        for at in range(start, end):
            over[at] += 1
    rarest = sorted(grams)[: max(over) + 1]
    return list({key for _, _, start, end in rarest for key in (word[:end] + "*", "*" + word[start:])})


def near_words(words: DataFrame) -> DataFrame:
    """``(a, a_n, b, b_n)``: all pairs of ``words`` (``word``, ``n``) that differ by one character inserted, deleted or replaced.

    ``a`` comes before ``b``. Words shorter than ``SHORTEST_WORD`` have no pairs.
    """
    frequent = words.sparkSession.sparkContext.broadcast(frequent_grams(words))

    @F.arrow_udf("array<string>")
    def keys(batch: pa.Array) -> pa.Array:
        return pa.array([index_keys(word, frequent.value) for word in batch.to_pylist()], pa.list_(pa.string()))

    entry = F.struct("word", "n").alias("entry")
    index = stored(
        words.where(F.length("word") >= SHORTEST_WORD).select(entry, F.explode(keys("word")).alias("key")), "gram-index"
    )
    sizes = stored(index.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where("size > 1"), "gram-lists")
    listed = index.join(sizes, "key")
    pairs = _meeting(listed.where(F.col("size") <= _SMALL_LIST))
    # Words of longer lists are compared if leaving out one character, or none, makes them alike: few words have that in common.
    crowded = listed.where(F.col("size") > _SMALL_LIST).select("entry").distinct()
    word = F.col("entry.word")
    shorter = F.transform(F.sequence(F.lit(1), F.length(word)), lambda at: F.concat(F.substr(word, F.lit(1), at - 1), F.substr(word, at + 1)))
    others = _meeting(crowded.select("entry", F.explode(F.array_distinct(F.array_append(shorter, word))).alias("key")))
    return pairs.unionByName(others).distinct().select(
        F.col("a.word").alias("a"), F.col("a.n").alias("a_n"), F.col("b.word").alias("b"), F.col("b.n").alias("b_n")
    )


def _meeting(index: DataFrame) -> DataFrame:
    """Verified pairs ``(a, b)`` of entries with a common key."""
    left, right = index.select("key", F.col("entry").alias("a")), index.select("key", F.col("entry").alias("b"))
    near = F.levenshtein(F.col("a.word"), F.col("b.word"), 1) == 1
    return left.join(right, "key").where((F.col("a.word") < F.col("b.word")) & near).select("a", "b")


def variant_groups(words: DataFrame, ratio: int = 10) -> DataFrame:
    """Each of ``words`` (``word``, ``n``; words distinct) with the form that it probably is a variant of.

    ``form`` is the near word with the largest ``n`` (of several, the first by
    code points) if that is at least ``ratio`` times the word's own, else null;
    ``form_n`` is the form's ``n``. ``root`` follows forms to the last one and
    is the word itself if it has none. ``n_near`` counts near words.
    """
    words = stored(words.select("word", F.col("n").cast("long").alias("n")), "words")
    pairs = stored(near_words(words), "near-words")
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("b_n").alias("a_n"), F.col("a").alias("b"), F.col("a_n").alias("b_n")))
    best = both.groupBy(F.col("a").alias("word")).agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("b_n")).alias("less"), "b")).alias("best")
    )
    frequent: Column = -F.col("best.less") >= ratio * F.col("n")
    formed = stored(
        words.join(best, "word", "left").select(
            "word", F.when(frequent, F.col("best.b")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
            F.when(frequent, -F.col("best.less")).alias("form_n"),
        ),
        "word-forms",
    )
    # counts grow by the ratio with each step to a form, and each round doubles the steps that are followed
    roots, steps, reach = formed.where("form IS NOT NULL").select("word", F.col("form").alias("root")), 1, 1
    largest = words.agg(F.max("n")).first()[0] or 1
    while ratio**reach <= largest:
        reach += 1
    while steps < reach:
        roots = stored(roots, "word-roots")
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots, steps = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), steps * 2
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
