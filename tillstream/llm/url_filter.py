"""URL filter: listed rules first, and for all other URLs a ratio of two character models.

Rules look at host and path, the models at the whole URL. The rules' own
verdicts are the training data. For accepted and for rejected URLs a Markov model of variable order predicts each character from up to
``order - 1`` characters before it: the prediction of a longer context is
smoothed by that of the next shorter one, so contexts never seen fall back. A
URL's score is the difference of the two log-likelihoods divided by its
length. The border between the verdicts is set on judged URLs that the models
have not seen.

Counts, contexts and scores are tables; URLs meet them by equality joins on
short character sequences, so nothing in memory grows with the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.shared import carried, restored, stored
from tillstream.llm.urls import comparable_url, url_host, url_path

ALLOW, BLOCK = "allow", "block"
_START, _END = "\x02", "\x03"


@dataclass(frozen=True)
class UrlRule:
    """A verdict for a host with its subdomains, and for paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path


def matching_rule(host: Column, path: Column, rules: list[UrlRule]) -> Column:
    """Struct ``(rule, verdict)`` of the longest rule that fits, else null."""
    fits = [
        F.when(
            ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
            F.struct(F.lit(len(r.text)).alias("size"), F.lit(r.text).alias("rule"), F.lit(r.verdict).alias("verdict")),
        )
        for r in rules
    ]
    none = F.lit(None).cast("struct<size:int,rule:string,verdict:string>")
    best = F.array_max(F.array(none, *fits))
    return F.when(best.isNotNull(), F.struct(best["rule"].alias("rule"), best["verdict"].alias("verdict")))


def _sequences(urls: DataFrame, order: int, *kept: str) -> DataFrame:
    """The ``kept`` columns with one row for each character (and the end) of ``url``: ``gram`` holds it and the ``order - 1`` before it."""
    characters = F.split(F.concat(F.lit(_START * (order - 1)), "url", F.lit(_END)), "")
    # the list of characters beside itself, each time one further on: a gram is what stands side by side
    beside = F.arrays_zip(*[F.slice(characters, at, F.length("url") + 1) for at in range(1, order + 1)])
    return urls.select(*kept, F.explode(F.transform(beside, lambda z: F.concat(*[z[str(i)] for i in range(order)]))).alias("gram"))


def context_table(judged: DataFrame, order: int) -> DataFrame:
    """For each context seen in judged URLs (``url``, ``verdict``): its counts, and those of each next character."""
    grams = _sequences(judged, order, "verdict").groupBy("gram").agg(
        F.count_if(F.col("verdict") == ALLOW).alias("allow"), F.count_if(F.col("verdict") == BLOCK).alias("block")
    )
    contexts = grams.select("*", F.explode(F.sequence(F.lit(1), F.lit(order - 1))).alias("size")).select(
        F.substr("gram", F.lit(order) - F.col("size"), F.col("size")).alias("context"),
        F.substr("gram", F.lit(order)).alias("next"), "allow", "block",
    )
    followed = contexts.groupBy("context", "next").agg(F.sum("allow").alias("allow"), F.sum("block").alias("block"))
    return followed.groupBy("context").agg(
        F.sum("allow").alias("allow"), F.sum("block").alias("block"),
        F.map_from_entries(F.collect_list(F.struct("next", F.struct("allow", "block")))).alias("next"),
    )


def _log_ratio(levels: Column, prior: float) -> Column:
    """log P(character | accepted) - log P(character | rejected), smoothed from the shortest context to the longest."""

    def longer(p: Column, level: Column) -> Column:
        return F.struct(*[
            ((level[f"seen_{v}"] + prior * p[v]) / (level[f"all_{v}"] + prior)).alias(v) for v in (ALLOW, BLOCK)
        ])

    even = F.struct(F.lit(1 / 256).alias(ALLOW), F.lit(1 / 256).alias(BLOCK))
    return F.aggregate(levels, even, longer, lambda p: F.log(p[ALLOW]) - F.log(p[BLOCK]))


def url_scores(urls: DataFrame, contexts: DataFrame, order: int, prior: float) -> DataFrame:
    """``(number, score)``: mean log ratio over the characters of each ``url``, which ``number`` stands for."""
    sequences = _sequences(urls, order, "number")
    # each distinct sequence is scored once, however many URLs share it
    wanted = sequences.select("gram").distinct().select("gram", F.explode(F.sequence(F.lit(1), F.lit(order - 1))).alias("size"))
    looked_up = wanted.withColumn("context", F.substr("gram", F.lit(order) - F.col("size"), F.col("size"))).join(contexts, "context", "left")
    seen = F.try_element_at("next", F.substr("gram", F.lit(order)))
    zero = F.lit(0).cast("long")
    level = F.struct(
        "size", *[F.coalesce(seen[v], zero).alias(f"seen_{v}") for v in (ALLOW, BLOCK)],
        *[F.coalesce(F.col(v), zero).alias(f"all_{v}") for v in (ALLOW, BLOCK)],
    )
    ratios = looked_up.groupBy("gram").agg(F.sort_array(F.collect_list(level)).alias("levels")).select(
        "gram", _log_ratio(F.col("levels"), prior).alias("ratio")
    )
    return sequences.join(ratios, "gram").groupBy("number").agg(F.avg("ratio").alias("score"))


def calibrated_border(scored: DataFrame) -> float:
    """The score from which a URL is accepted: fewest errors on judged URLs, both verdicts weighing the same.

    Scores are counted in steps of 0.01 between -10 and 10, which bounds what
    is read back.
    """
    step = F.round(F.greatest(F.lit(-10.0), F.least(F.lit(10.0), "score")) * 100).cast("int").alias("step")
    steps = sorted(
        tuple(row) for row in scored.groupBy(step).agg(
            F.count_if(F.col("verdict") == ALLOW), F.count_if(F.col("verdict") == BLOCK)
        ).collect()
    )
    allowed, blocked = sum(s[1] for s in steps), sum(s[2] for s in steps)
    if not allowed or not blocked:
        return 0.0
    lost, passed = 0, blocked
    best = (passed / blocked, 0, steps[0][0] - 0.5)
    for at, (here, allow, block) in enumerate(steps):
        lost, passed = lost + allow, passed - block
        following = steps[at + 1][0] if at + 1 < len(steps) else here + 1
        best = min(best, (lost / allowed + passed / blocked, at + 1, (here + following) / 2))
    return best[2] / 100


def judge_urls(
    pages: DataFrame, rules: list[UrlRule], url_col: str = "url", order: int = 5, prior: float = 4.0, held_out: int = 5,
    keep: list[str] | None = None,
) -> DataFrame:
    """Each row of ``pages`` with ``host``, ``path``, ``rule``, ``verdict`` and ``score``.

    The longest rule that fits decides; ``score`` is null then. Else the
    models decide, and ``rule`` is null. One in ``held_out`` judged URLs, by
    hash, sets the border and trains no model. If all rules' verdicts are
    alike, or there are none, URLs without a rule are accepted. A null URL has
    an empty host and path and is scored as an empty text. The new columns replace columns of the same name;
    ``keep`` names the columns to return (default: all).
    """
    url = pages[url_col]
    parsed = pages.select(carried(pages, keep).alias("row"), url_host(url).alias("host"), url_path(url).alias("path"), comparable_url(url).alias("url"))
    judged = parsed.withColumn("fit", matching_rule(F.col("host"), F.col("path"), rules))
    urls = stored(
        judged.select("url", F.col("fit.verdict").alias("verdict")).distinct()
        .withColumn("held_out", F.pmod(F.xxhash64("url"), F.lit(held_out)) == 0).withColumn("number", F.monotonically_increasing_id()),
        "distinct-urls",
    )
    contexts = stored(context_table(urls.where("verdict IS NOT NULL AND NOT held_out"), order), "url-contexts")
    scored = stored(
        url_scores(urls.where("verdict IS NULL OR held_out"), contexts, order, prior).join(urls.select("number", "url", "verdict"), "number"), "url-scores"
    )
    known = {row[0] for row in urls.where("verdict IS NOT NULL").select("verdict").distinct().collect()}
    border = calibrated_border(scored.where("verdict IS NOT NULL")) if len(known) == 2 else float("-inf")
    ruled = judged.where("fit IS NOT NULL").select("row", "host", "path", "fit", F.lit(None).cast("double").alias("score"))
    others = judged.where("fit IS NULL").join(scored.where("verdict IS NULL").select("url", "score"), "url", "left")
    both = ruled.unionByName(others.select("row", "host", "path", "fit", "score"))
    verdict = F.coalesce(F.col("fit.verdict"), F.when(F.col("score") < border, BLOCK).otherwise(ALLOW))
    return restored(both, "row", host=F.col("host"), path=F.col("path"), rule=F.col("fit.rule"), verdict=verdict, score=F.col("score"))
