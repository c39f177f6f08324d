"""SimHash fingerprints and near-duplicate groups by bit distance.

A fingerprint sums up the word shingles of a text in 64 bits: similar texts
differ in few bits. To find fingerprints within ``max_bits`` bits of each
other, each is cut into ``max_bits // 2 + 1`` segments, so that of any such
pair at least one segment differs by one bit at most. For each segment and
each of its bits, a signature leaves that bit out; the pair agrees in one of
them. An equality join on the signatures proposes pairs, a bit count verifies
them.

Signatures that very many fingerprints share (large groups of near copies)
would give a number of pairs that grows with the square of the group. Their
members are linked through fingerprints one bit away instead: two fingerprints
differ by two bits at most exactly when some fingerprint lies within one bit
of both. That gives the same groups with a number of links that grows with the
members.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.shared import carried, restored, stored
from tillstream.operators.components import component_labels

_SEED = 42
_CHUNK = 65_536
#: Fingerprints sharing a signature up to which all their pairs are compared.
_SMALL_BUCKET = 16


def simhash(text: str | None, shingle_words: int) -> int:
    """64-bit fingerprint of a text, as a signed integer.

    A-Z count as a-z, words end at ASCII white space, and every occurrence of
    a shingle counts. A text with fewer words has one shingle; one without
    words, or null, has fingerprint zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words])
    starts = (ends - [len(word) + 1 for word in words]).tolist()
    last = (ends - 1).tolist()[min(shingle_words, len(words)) - 1 :]
    ones = np.zeros(64, dtype=np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(last), _CHUNK):
        spans = zip(starts[at : at + _CHUNK], last[at : at + _CHUNK])
        hashes = np.array([digest(joined[a:b], _SEED) for a, b in spans], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > len(last), bitorder="little")
    return int(bits.view("<i8")[0])


def simhash_column(text: Column | str, shingle_words: int = 3) -> Column:
    """Fingerprint of each text as a long."""

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(text.as_py(), shingle_words) for text in texts], pa.int64())

    return fingerprints(text)


def _signatures(max_bits: int) -> Column:
    """For each segment and each of its bits: where it lies, and the segment without that bit."""
    pieces = max_bits // 2 + 1
    edges = [64 * i // pieces for i in range(pieces + 1)]
    masks = []
    for low, high in zip(edges, edges[1:]):
        segment = ((1 << high) - 1) ^ ((1 << low) - 1)
        masks += [segment ^ (1 << bit) for bit in range(low, high)]
    signed = np.array(masks, dtype=np.uint64).view(np.int64).tolist()
    return F.array(
        *[F.struct(F.lit(i).cast("byte").alias("place"), F.col("fp").bitwiseAND(F.lit(m)).alias("rest")) for i, m in enumerate(signed)]
    )


def fingerprint_links(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` that join all fingerprints within ``max_bits`` bits into the right groups.

    ``fingerprints`` has one distinct long column ``fp``. Every link is a
    verified pair; pairs whose link would add nothing to a group may be
    missing.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2")
    signed = fingerprints.select("fp", F.explode(_signatures(max_bits)).alias("s")).select("fp", "s.place", "s.rest")
    # combined before the shuffle: a signature costs one row a task, however many fingerprints share it
    buckets = stored(
        signed.groupBy("place", "rest")
        .agg(F.count(F.lit(1)).alias("n"), F.min("fp").alias("a"), F.max("fp").alias("b"), F.bit_xor("fp").alias("all"))
        .where("n > 1"),
        "signature-buckets",
    )
    # the exclusive or of three members gives the one between the smallest and the largest
    third = F.expr("`all` ^ a ^ b")
    of_three = buckets.where("n = 3").select(F.explode(F.array(F.struct("a", third.alias("b")), F.struct(third.alias("a"), "b"))).alias("p"))
    # stored: its measured size decides whether the signatures must be shuffled once more
    larger = stored(buckets.where("n > 3").select("place", "rest", "n"), "larger-buckets")
    members = stored(signed.join(larger, ["place", "rest"]), "bucket-members")
    few = members.where(F.col("n") <= _SMALL_BUCKET).select("place", "rest", "fp")
    compared = few.withColumnRenamed("fp", "a").join(few.withColumnRenamed("fp", "b"), ["place", "rest"]).where("a < b")
    links = (
        buckets.where("n <= 3").select("a", "b").unionByName(of_three.select("p.a", "p.b"))
        .unionByName(compared.select("a", "b"))
        .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    )
    crowded = members.where(F.col("n") > _SMALL_BUCKET).select("fp").distinct()
    return links.unionByName(_links_through_centres(crowded, max_bits)).distinct()


def _links_through_centres(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Link each fingerprint to the smallest one that shares a centre with it.

    A centre is any 64-bit number; a fingerprint belongs to those at most
    ``max_bits / 2`` bits away, so at most 65 fingerprints share one and each
    two of them are within ``max_bits`` bits. For an odd ``max_bits`` of one,
    the centre must itself be a fingerprint.
    """
    flips = [F.col("fp").bitwiseXOR(F.lit(1 << bit if bit < 63 else -(1 << 63))) for bit in range(64)]
    around = fingerprints.select("fp", F.explode(F.array(F.col("fp"), *flips) if max_bits else F.array("fp")).alias("centre"))
    shared = around.groupBy("centre").agg(F.collect_set("fp").alias("members")).where(F.size("members") > 1)
    if max_bits == 1:
        return shared.where(F.array_contains("members", F.col("centre"))).select(
            F.col("centre").alias("a"), F.explode("members").alias("b")
        ).where("a <> b")
    return shared.select(F.array_min("members").alias("a"), F.explode("members").alias("b")).where("a <> b")


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 2,
    keep: list[str] | None = None,
) -> DataFrame:
    """Each row of ``docs`` with ``fingerprint`` (long) and ``component_id``, the smallest id of its group.

    Documents belong to one group if a chain of fingerprints, each within
    ``max_bits`` bits of the next, connects them. Rows with a null id take
    part; a group without any id has component null. ``keep`` names the
    columns to return (default: all); the two new columns replace columns of
    the same name.
    """
    printed, groups = _grouped(docs.select(carried(docs, keep).alias("row"), docs[id_col].cast("long").alias("id"), docs[text_col].alias("text")), shingle_words, max_bits)
    return restored(printed.join(groups, "fp"), "row", fingerprint=F.col("fp"), component_id=F.col("component_id"))


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest id.

    If several rows repeat that id, one of them stays; in a group where no row
    has an id, any one.
    """
    printed, groups = _grouped(
        docs.select(carried(docs).alias("row"), docs[id_col].cast("long").alias("id"), docs[text_col].alias("text")), shingle_words, max_bits
    )
    firsts = groups.groupBy("component").agg(F.min("first").alias("first")).select(F.col("first.number").alias("number"))
    return restored(printed.join(firsts, "number", "left_semi"), "row")


def _grouped(docs: DataFrame, shingle_words: int, max_bits: int) -> tuple[DataFrame, DataFrame]:
    """Numbered rows with their fingerprints, and for each fingerprint its component, smallest id and first row."""
    printed = stored(
        docs.select("row", "id", simhash_column("text", shingle_words).alias("fp"), F.monotonically_increasing_id().alias("number")),
        "fingerprints",
    )
    # exact copies share a fingerprint: only distinct ones are compared
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "number")).alias("first")
    distinct = stored(printed.groupBy("fp").agg(first), "distinct-fingerprints")
    labels = component_labels(fingerprint_links(distinct.select("fp"), max_bits)).withColumnRenamed("node", "fp")
    linked = distinct.join(labels, "fp")
    firsts = linked.groupBy("component").agg(F.min("first").alias("least"))
    groups = linked.join(firsts, "component").select("fp", "component", "first", F.col("least.id").alias("component_id"))
    alone = distinct.join(labels, "fp", "left_anti").select("fp", F.col("fp").alias("component"), "first", F.col("first.id").alias("component_id"))
    return printed, groups.unionByName(alone)
