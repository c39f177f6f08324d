"""Secrets in texts, with corpus-wide ownership to tell live ones from copied examples.

Three patterns find secrets by their form. A fourth finds opaque strings that
may be keys: long, of digits and letters in both cases, and without order.
Names, paths and dates are long too, but they consist of words and numbers.
Most opaque strings are harmless if everybody has them. So each
candidate value is counted over the corpus: the distinct repositories and
owners that hold it. A value found with few owners looks live, however often
they repeat it; one that many owners copied is an example from some manual. Opaque strings are reported only
if they look live; the other kinds always are, with the verdict beside them.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.shared import carried, restored, stored

#: Kinds in the order in which secrets at one place are listed.
KINDS = ("assign", "access", "hex", "opaque")

_ASSIGN = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
_OPAQUE = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{24,}(?![A-Za-z0-9+/_-])")
_MIXED = (re.compile("[0-9]"), re.compile("[a-z]"), re.compile("[A-Z]"))

#: What names and paths consist of: words with or without a capital, short forms in capitals, and numbers.
_PIECE = re.compile("[A-Z]?[a-z]+|[A-Z]+|[0-9]+")
_WORD = re.compile("[A-Z]?[a-z]{3,}|[A-Z]{3,}(?![a-z])|[0-9]{3,}")

_FOUND = pa.list_(
    pa.struct([("start", pa.int32()), ("kind", pa.int8()), ("end", pa.int32()), ("value", pa.binary())])
)
_FOUND_SQL = "array<struct<start:int,kind:tinyint,end:int,value:binary>>"


def looks_random(text: str) -> bool:
    """Whether a string of letters and digits in mixed order, not one made of words and numbers.

    In a string of words, words make up more than half of the characters and
    the mean piece has 2.5 characters or more. About one in twenty random keys
    of 24 characters is like that by chance, and fewer of the longer ones.
    """
    pieces = _PIECE.findall(text)
    size = sum(map(len, pieces))
    return size < 2.5 * len(pieces) or sum(map(len, _WORD.findall(text))) <= size / 2


def scan_text(text: str) -> list[dict]:
    """All candidates in ``text``: kind, span in code points, and a hash of the secret value."""
    found = [(m.start(), 0, m.end(), m[1]) for m in _ASSIGN.finditer(text) if len(m[1]) >= 8]
    found += [(m.start(), 1, m.end(), m[0]) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end(), m[0]) for m in _HEX.finditer(text)]
    formed = [(start, end) for start, _, end, _ in found]
    for m in _OPAQUE.finditer(text):
        if all(kind.search(m[0]) for kind in _MIXED) and looks_random(m[0]) and not any(a < m.end() and m.start() < b for a, b in formed):
            found.append((m.start(), 3, m.end(), m[0]))
    return [
        {"start": start, "kind": kind, "end": end, "value": hashlib.blake2b(value.encode(), digest_size=16).digest()}
        for start, kind, end, value in sorted(found)
    ]


def _candidates(text: Column) -> Column:
    @F.arrow_udf(_FOUND_SQL)
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array([scan_text(text.as_py() or "") for text in texts], _FOUND)

    return scan(text)


def find_secrets(
    docs: DataFrame,
    text_col: str = "text",
    owner_col: str = "source",
    repository_col: str = "doc_id",
    max_owners: int = 2,
    keep: list[str] | None = None,
) -> DataFrame:
    """Each row of ``docs`` with ``secrets``: its reported secrets by start, then kind.

    A secret has ``kind``, ``start``, ``end`` (code points, end exclusive),
    ``owners``, ``repositories`` and ``live``: whether at most ``max_owners``
    owners hold the value, in any number of repositories. A null text is
    empty; a null owner or repository counts as one. ``keep`` names the
    columns to return (default: all).
    """
    scanned = stored(
        docs.select(
            carried(docs, keep).alias("row"), docs[owner_col].alias("owner"), docs[repository_col].alias("repository"),
            F.monotonically_increasing_id().alias("number"), _candidates(docs[text_col]).alias("found"),
        ),
        "secret-candidates",
    )
    single = scanned.where(F.size("found") > 0).select("number", "owner", "repository", F.explode("found").alias("c"))
    holders = (
        single.select("c.value", "owner", "repository").distinct()
        .groupBy("value", "owner").agg(F.count(F.lit(1)).alias("repositories"))
        .groupBy("value").agg(F.count(F.lit(1)).alias("owners"), F.sum("repositories").alias("repositories"))
    )
    live = F.col("owners") <= max_owners
    judged = (
        single.select("number", "c.*").join(holders, "value").withColumn("live", live)
        .where(F.col("live") | (F.col("kind") < KINDS.index("opaque")))
        .groupBy("number")
        .agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end", "owners", "repositories", "live"))).alias("secrets"))
    )
    named = F.transform(
        F.coalesce("secrets", F.array()),
        lambda s: F.struct(
            F.element_at(F.array(*map(F.lit, KINDS)), s["kind"].cast("int") + 1).alias("kind"),
            s["start"].alias("start"), s["end"].alias("end"), s["owners"].alias("owners"),
            s["repositories"].alias("repositories"), s["live"].alias("live"),
        ),
    )
    # rows without candidates, nearly all of them, stay out of the join
    hits = scanned.where(F.size("found") > 0).select("row", "number").join(judged, "number", "left")
    clean = scanned.where(F.size("found") == 0).select("row", F.lit(None).cast(hits.schema["secrets"].dataType).alias("secrets"))
    return restored(hits.select("row", "secrets").unionByName(clean), "row", secrets=named)


def mask_secrets(text: Column | str, secrets: Column | str, mask: str = "[SECRET]") -> Column:
    """``text`` with each span of ``secrets`` replaced by ``mask``; overlapping spans share one mask."""
    text, secrets = (F.col(c) if isinstance(c, str) else c for c in (text, secrets))

    def put(state: Column, s: Column) -> Column:
        fresh = s["start"] >= state["at"]
        between = F.substr(text, state["at"] + 1, F.greatest(s["start"] - state["at"], F.lit(0)))
        return F.struct(
            F.greatest(state["at"], s["end"]).alias("at"),
            F.when(fresh, F.concat(state["done"], between, F.lit(mask))).otherwise(state["done"]).alias("done"),
        )

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))
    masked = F.aggregate(secrets, start, put, lambda state: F.concat(state["done"], F.substr(text, state["at"] + 1)))
    return F.when(F.size(secrets) > 0, masked).otherwise(text)
