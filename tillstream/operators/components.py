"""Connected components of a distributed graph, without collecting links.

Alternates two steps until nothing changes: every node hands the smallest node
it knows to its larger neighbours, then to its smaller ones. The links turn
into stars around the smallest node of each component after a number of
rounds that grows with the logarithm of the longest chain. Each round is
aggregations and equality joins over the links; only a row count and a
checksum reach the session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.sources.tables import stored


def _hand_on(pairs: DataFrame, larger: bool) -> DataFrame:
    """For each ``node``, link its larger (or its smaller) neighbours to the smallest node it knows."""
    known = pairs if larger else pairs.where("other < node")
    least = known.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("node", "least"))
    moved = known.where("other > node") if larger else known
    links = moved.join(least, "node").select(F.col("other").alias("a"), F.col("least").alias("b"))
    if not larger:
        links = links.unionByName(least.select(F.col("node").alias("a"), F.col("least").alias("b")))
    return links.where("a <> b").distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def component_labels(links: DataFrame) -> DataFrame:
    """``(node, component)`` for each node of the links ``(a, b)``; the component is its smallest node."""
    stars = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), "links")
    before, now = None, _state(stars)
    while before != now:
        both = stars.select(F.col("a").alias("node"), F.col("b").alias("other")).unionByName(
            stars.select(F.col("b").alias("node"), F.col("a").alias("other"))
        )
        lifted = _hand_on(both, larger=True)
        stars = stored(_hand_on(lifted.select(F.col("a").alias("node"), F.col("b").alias("other")), larger=False), "links")
        before, now = now, _state(stars)
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
