"""Alignment of two tokenizers' tokens over the same texts.

Both tokenizers cut a text's bytes into tokens. Where a token of each ends at
the same byte, the text has a shared cut; between two neighbouring shared cuts
lies a group of tokens that stand for the same bytes. The cuts are found by
divide and conquer: look for a shared end near the middle of an interval by
bisection, split the interval there, and go on with both halves. An interval
without a shared end inside is a group.

Tokens of a group whose byte ranges overlap are linked. How often the corpus
links two ids tells which token of one vocabulary stands for which of the
other.
"""

from __future__ import annotations

import base64
import json
import re
from array import array

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.bpe import _SPACE, BpeCodec
from tillstream.llm.shared import carried, kept_with, restored, stored

_SPACE_PIECE = "▁"
#: A space, the white space after it, and all up to the next space that follows a visible character.
_WORD = re.compile(f"(?s: [{_SPACE}]*[^{_SPACE}]+(?:(?! )[{_SPACE}]+[^{_SPACE}]+)*(?:[{_SPACE}]+\\Z)?|.+)")
#: Characters of words whose tokens a worker remembers.
_HELD_CHARS = 5_000_000
#: Characters of texts that are aligned together, which bounds the memory of a task.
_CHUNK_CHARS = 500_000
#: An interval of so few tokens is finished at once, by bisecting for each of its ends.
_SMALL = 16
#: Linked id pairs up to which their counts are broadcast (at 40 bytes each); more are joined by a shuffle.
_BROADCAST_PAIRS = 4_000_000


def byte_level_ranks(config: str) -> bytes:
    """Rank file content for the vocabulary of a byte-level ``.json`` tokenizer, whose ids follow its merges.

    Such a vocabulary writes each byte as one visible character: printable
    bytes of Latin-1 as themselves, the others as the characters from 256 on.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or (161 <= b and b != 173)]
    others = [b for b in range(256) if b not in set(plain)]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    vocabulary = json.loads(config)["model"]["vocab"]
    return b"\n".join(
        base64.b64encode(bytes(byte_of[c] for c in token)) + b" " + str(rank).encode()
        for token, rank in sorted(vocabulary.items(), key=lambda entry: entry[1])
    )


class WordTokens:
    """Token ids of both tokenizers for words with the white space before them, each word encoded once.

    Words start at a space after a visible character. No token of either
    vocabulary reaches over such a place, so a text's tokens are those of its
    words.
    """

    def __init__(self, ranks: bytes, model: bytes):
        self.codec = BpeCodec(ranks)
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [(self.model.id_to_piece(i), self.model.is_byte(i)) for i in range(self.model.get_piece_size())]
        if any(_SPACE_PIECE in piece.lstrip(_SPACE_PIECE) for piece, _ in pieces):
            raise ValueError("the piece model has pieces with a space after another character")
        #: The bytes of each id of A and of B.
        self.bytes = (
            [base64.b64decode(line.split()[0]) for line in ranks.splitlines()],
            [bytes([int(p[3:5], 16)]) if byte else p.replace(_SPACE_PIECE, " ").encode() for p, byte in pieces],
        )
        self._piece_bytes = self.bytes[1].__getitem__
        self._forget()

    def _forget(self) -> None:
        self._numbers: dict[str, int] = {}
        self._ids, self._stops = (array("q"), array("q")), (array("q", [0]), array("q", [0]))
        self._changed: set[int] = set()
        self._held = 0

    def _learn(self, words: list[str]) -> None:
        # the piece model puts a space before each text, so a word goes in without its first one
        both = (map(self.codec.encode_word, words), self.model.encode([word[1:] for word in words], num_threads=1))
        for word, *tokens in zip(words, *both):
            number = self._numbers[word] = len(self._numbers)
            for ids, stops, found in zip(self._ids, self._stops, tokens):
                ids.extend(found)
                stops.append(len(ids))
            # byte-level tokens keep every text as it is, pieces may not
            if b"".join(map(self._piece_bytes, tokens[1])) != word.encode():
                self._changed.add(number)
            self._held += len(word)

    def encode(self, texts: list[str | None]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of all texts in a row for A and for B, and how many each text has; texts that a tokenizer changes have none."""
        if self._held > _HELD_CHARS:
            self._forget()
        words = [_WORD.findall(" " + text) if text else [] for text in texts]
        self._learn(list({word: None for found in words for word in found if word not in self._numbers}))
        numbers = [[self._numbers[word] for word in found] for found in words]
        kept = [found if self._changed.isdisjoint(found) else [] for found in numbers]
        places = np.array([number for found in kept for number in found], dtype=np.int64)
        last_words = np.cumsum([len(found) for found in kept])
        ids, counts = [], []
        for side in (0, 1):
            stops = np.array(self._stops[side])
            total = np.concatenate([[0], np.cumsum(stops[places + 1] - stops[places])])
            ids.append(np.array(self._ids[side])[_ranges(stops[places], stops[places + 1])])
            counts.append(np.diff(total[last_words], prepend=0))
        return ids, counts


def _ranges(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The numbers from each ``low`` up to its ``high`` (exclusive), one range after the other."""
    sizes = high - low
    return np.arange(sizes.sum()) + np.repeat(low - np.cumsum(sizes) + sizes, sizes)


def shared_cuts(a_ends: np.ndarray, b_ends: np.ndarray) -> np.ndarray:
    """Places in ``a_ends`` of all numbers that ``b_ends`` holds too; both ascend and have the last number in common.

    All intervals of one depth are split together.
    """

    def shared(at: np.ndarray) -> np.ndarray:
        return b_ends[np.searchsorted(b_ends, a_ends[at])] == a_ends[at]

    cuts = [np.array([len(a_ends) - 1])]
    low, high = np.array([0]), np.array([len(a_ends) - 1])
    while len(low):
        small = high - low <= _SMALL
        rest = _ranges(low[small], high[small])
        cuts.append(rest[shared(rest)])
        low, high = low[~small], high[~small]
        middle, cut = (low + high) // 2, np.full(len(low), -1)
        looking, width = np.arange(len(low)), 2
        while len(looking):
            left = np.maximum(low[looking], middle[looking] - width)
            right = np.minimum(high[looking], middle[looking] + width)
            at = _ranges(left, right)
            distance = np.where(shared(at), np.abs(at - np.repeat(middle[looking], right - left)), len(a_ends))
            starts = np.cumsum(right - left) - (right - left)
            nearest = np.minimum.reduceat(distance, starts)
            found = nearest < len(a_ends)
            place = at[np.flatnonzero(distance == np.repeat(nearest, right - left))]
            owner = np.searchsorted(starts, np.flatnonzero(distance == np.repeat(nearest, right - left)), "right") - 1
            cut[looking[owner[found[owner]]]] = place[found[owner]]
            whole = (left == low[looking]) & (right == high[looking])
            looking, width = looking[~found & ~whole], width * 4
        split = cut >= 0  # the others are groups
        cuts.append(cut[split])
        low, high = np.concatenate([low[split], cut[split] + 1]), np.concatenate([cut[split], high[split]])
    return np.sort(np.concatenate(cuts))


def overlaps(a_ends: np.ndarray, b_ends: np.ndarray, a_cuts: np.ndarray, b_cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all token pairs with common bytes; the cuts are the places of the last tokens of each group."""
    a_sizes, b_sizes = np.diff(a_cuts, prepend=-1), np.diff(b_cuts, prepend=-1)
    a_of, b_of = np.repeat(np.arange(len(a_cuts)), a_sizes), np.repeat(np.arange(len(b_cuts)), b_sizes)
    one_b = np.flatnonzero(b_sizes[a_of] == 1)
    one_a = np.flatnonzero((a_sizes[b_of] == 1) & (b_sizes[b_of] > 1))
    mixed = (a_sizes > 1) & (b_sizes > 1)
    # inside a mixed group, each end of a token lies in one pair, and no end but the last is shared
    a_mixed = np.flatnonzero(mixed[a_of])
    b_mixed = np.setdiff1d(np.flatnonzero(mixed[b_of]), b_cuts, assume_unique=True)
    return (
        np.concatenate([one_b, a_cuts[b_of[one_a]], a_mixed, np.searchsorted(a_ends, b_ends[b_mixed])]),
        np.concatenate([b_cuts[a_of[one_b]], one_a, np.searchsorted(b_ends, a_ends[a_mixed]), b_mixed]),
    )


class Aligner:
    """Aligns the tokens of a byte-level vocabulary (A) and a piece model (B)."""

    def __init__(self, ranks: bytes, model: bytes):
        self.words = WordTokens(ranks, model)
        self.sizes = [np.array([len(token) for token in names]) for names in self.words.bytes]
        self.written = [
            [np.array([f"{i}{mark}" for i in range(len(names))], dtype=object) for mark in marks] for names, marks in zip(self.words.bytes, (",|", ",;"))
        ]

    def align(self, texts: list[str | None]) -> list[tuple]:
        """For each text: token counts of A and B, number of groups, groups, and the distinct linked id pairs with counts."""
        # one after the other, texts are aligned like one text: they end in shared cuts
        (a, b), counts = self.words.encode(texts)
        results: list[tuple] = [(0, 0, 0, "", None)] * len(texts)
        places = np.flatnonzero(counts[0])
        if not len(places):
            return results
        a_ends, b_ends = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
        a_cuts = shared_cuts(a_ends, b_ends)
        b_cuts = np.searchsorted(b_ends, a_ends[a_cuts])
        a_last, b_last = np.zeros(len(a), dtype=bool), np.zeros(len(b), dtype=bool)
        a_last[a_cuts] = b_last[b_cuts] = True
        # in the written form, a group's A ids come before its B ids
        written = np.empty(len(a) + len(b), dtype=object)
        groups_before_a = np.cumsum(a_last) - a_last
        a_at = np.arange(len(a)) + np.concatenate([[0], b_cuts + 1])[groups_before_a]
        b_at = np.arange(len(b)) + a_cuts[np.cumsum(b_last) - b_last] + 1
        for at, last, ids, (inner, final) in ((a_at, a_last, a, self.written[0]), (b_at, b_last, b, self.written[1])):
            written[at] = np.where(last, final[ids], inner[ids])
        linked_a, linked_b = overlaps(a_ends, b_ends, a_cuts, b_cuts)
        a_stops, b_stops = (np.cumsum(side[places]) for side in counts)
        doc = np.searchsorted(a_stops, linked_a, "right")
        height, width = map(len, self.sizes)
        keys = (doc * height + a[linked_a]) * width + b[linked_b]
        keys, times = np.unique(keys, return_counts=True)
        doc_stops = np.searchsorted(keys, np.arange(1, len(places) + 1) * height * width)
        pairs, group_stops = keys % (height * width), np.searchsorted(a_cuts, a_stops)
        a_from = b_from = k_from = g_from = 0
        for i, a_to, b_to, k_to, g_to in zip(*(x.tolist() for x in (places, a_stops, b_stops, doc_stops, group_stops))):
            groups = "".join(written[a_from + b_from : a_to + b_to].tolist())[:-1]
            links = (pairs[k_from:k_to] // width, pairs[k_from:k_to] % width, times[k_from:k_to])
            results[i] = (a_to - a_from, b_to - b_from, g_to - g_from, groups, links)
            a_from, b_from, k_from, g_from = a_to, b_to, k_to, g_to
        return results


_LINK = pa.struct([("a", pa.int32()), ("b", pa.int32()), ("n", pa.int32())])


def _links_array(results: list[tuple]) -> pa.Array:
    links = [r[4] for r in results]
    offsets = np.cumsum([0, *(len(x[0]) if x else 0 for x in links)])
    columns = [np.concatenate([np.empty(0, np.int64), *(x[k] for x in links if x)]).astype(np.int32) for k in range(3)]
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(map(pa.array, columns), fields=list(_LINK)))


def align_texts(docs: DataFrame, byte_config: str, piece_model: bytes, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Each row of ``docs`` with its aligned tokens, A's from ``byte_config`` and B's from ``piece_model``.

    Adds ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``groups`` (ids in order,
    as ``a1,a2|b1;a3|b2,b3``) and ``links`` (each linked id pair ``a``, ``b``
    with its number ``n`` of links in the text); they replace columns of these
    names. Special tokens' strings are plain text. A text has no tokens if it is
    null or empty, or if a tokenizer changes it so that its tokens' bytes
    differ from it. ``keep`` names the columns to return (default: all).
    """
    vocabularies = docs.sparkSession.sparkContext.broadcast({"ranks": byte_level_ranks(byte_config), "model": piece_model})

    def align(batches):
        aligner = kept_with(vocabularies, Aligner)
        for batch in batches:
            sizes = np.cumsum([len(text.as_py() or "") for text in batch["text"]])
            start = 0
            while start < len(batch):
                before = sizes[start - 1] if start else 0
                stop = max(start + 1, int(np.searchsorted(sizes, before + _CHUNK_CHARS)))
                part = batch.slice(start, stop - start)
                results = aligner.align(part["text"].to_pylist())
                counts = [pa.array([r[k] for r in results], pa.int64()) for k in range(3)]
                yield pa.RecordBatch.from_arrays(
                    [part["row"], *counts, pa.array([r[3] for r in results], pa.string()), _links_array(results)],
                    names=["row", "n_a", "n_b", "n_groups", "groups", "links"],
                )
                start = stop

    packed = docs.select(carried(docs, keep).alias("row"), docs[text_col].alias("text"))
    zero = F.lit(0).cast("long")
    schema = packed.select(
        "row", zero.alias("n_a"), zero.alias("n_b"), zero.alias("n_groups"), F.lit("").alias("groups"),
        F.lit(None).cast("array<struct<a:int,b:int,n:int>>").alias("links"),
    ).schema
    added = ("n_a", "n_b", "n_groups", "groups", "links")
    return restored(packed.mapInArrow(align, schema), "row", **{name: F.col(name) for name in added})


def link_support(aligned: DataFrame) -> DataFrame:
    """``aligned`` with ``links`` replaced by how well the whole corpus supports them.

    ``n_links`` is the number of links; ``n_best`` counts those whose id pair
    is linked at least as often in the corpus as any other pair with the same B
    id; ``count_sum`` adds up the corpus-wide counts of the pairs of all links.
    """
    numbered = stored(aligned.withColumn("links", F.struct(F.monotonically_increasing_id().alias("number"), "links")), "aligned-texts")
    links = numbered.select("links.number", F.explode("links.links").alias("l")).select("number", "l.*")
    counts = stored(links.groupBy("a", "b").agg(F.sum("n").alias("count")), "link-counts")
    best = counts.groupBy("b").agg(F.max("count").alias("most"))
    judged = stored(counts.join(best, "b").select("a", "b", "count", (F.col("count") == F.col("most")).alias("best")), "link-support")
    known = F.broadcast(judged) if judged.count() <= _BROADCAST_PAIRS else judged
    zero = F.lit(0).cast("long")
    support = links.join(known, ["a", "b"]).groupBy("number").agg(
        F.sum("n").alias("n_links"), F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("count")).alias("count_sum")
    )
    packed = numbered.select(carried(numbered, [c for c in numbered.columns if c != "links"]).alias("row"), "links.number")
    added = {name: F.coalesce(F.col(name), zero) for name in ("n_links", "n_best", "count_sum")}
    return restored(packed.join(support, "number", "left"), "row", **added)
