"""Mixing sources to target weights by Poisson replication.

Each source gets a repetition rate: its target share of the corpus divided by
the share it has. Each document is repeated a Poisson-distributed number of
times with that mean, drawn by inverting the distribution at a number hashed
from the document, so that a rerun repeats the same documents. The copies are
then shuffled over the whole result. All steps are DataFrame functions; only
one small row for each source is aggregated.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.llm.shared import carried, restored, stored


def _unit(*parts: Column) -> Column:
    """A number in [0, 1) hashed from ``parts``."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(1 << 53))


def _log_factorial(k: Column) -> Column:
    """ln k!, by Stirling's series beyond the numbers whose factorial fits a long."""
    n = F.greatest(k, F.lit(10)).cast("double")
    series = n * F.log(n) - n + F.log(2 * math.pi * n) / 2 + 1 / (12 * n) - 1 / (360 * F.pow(n, F.lit(3)))
    return F.when(k <= 10, F.log(F.factorial(F.least(k, F.lit(10)).cast("int")).cast("double"))).otherwise(series)


def poisson_steps(rates: DataFrame) -> DataFrame:
    """``(source, first, steps)``: P(count <= k) for k = first, first + 1, ... as far as anything measurable lies there.

    ``rates`` has ``source`` and a positive ``rate``. The counts lie around the
    rate within a width that grows with its square root.
    """
    width = 12 * F.sqrt("rate") + 20
    counts = rates.select(
        "source", "rate", F.explode(F.sequence(F.greatest(F.lit(0), F.floor(F.col("rate") - width)), F.ceil(F.col("rate") + width))).alias("k")
    )
    chance = F.exp(F.col("k") * F.log("rate") - F.col("rate") - _log_factorial(F.col("k")))
    so_far = Window.partitionBy("source", "rate").orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    return counts.select("source", "k", F.sum(chance).over(so_far).alias("p")).groupBy("source").agg(
        F.min("k").alias("first"), F.sort_array(F.collect_list("p")).alias("steps")
    )


def repetition_rates(sizes: DataFrame, targets: dict[str, float] | None, tempering: float) -> DataFrame:
    """``(source, rate)`` from ``(source, size)``.

    With ``targets``, a source's share is its weight over the sum of weights
    (unlisted sources: none). Without, shares are proportional to
    ``size ** tempering``. The expected total size stays that of the input as
    long as every target names a source with documents.
    """
    if targets is None:
        wanted = F.pow(F.col("size"), F.lit(tempering))
    else:
        if not targets or min(targets.values()) < 0 or sum(targets.values()) <= 0:
            raise ValueError("targets need weights of zero or more with a positive sum")
        listed = [F.when(F.col("source") == name, F.lit(float(weight))) for name, weight in targets.items()]
        wanted = F.coalesce(*listed, F.lit(0.0))
    weighted = sizes.where("size > 0").withColumn("wanted", wanted)
    all_size, all_wanted = weighted.agg(F.sum("size"), F.sum("wanted")).first()
    if not all_wanted:
        return weighted.select("source", F.lit(0.0).alias("rate"))
    return weighted.select("source", (F.col("wanted") * F.lit(all_size / all_wanted) / F.col("size")).alias("rate"))


def mix_sources(
    docs: DataFrame,
    source_col: str = "source",
    id_col: str = "doc_id",
    text_col: str = "text",
    targets: dict[str, float] | None = None,
    tempering: float = 0.5,
    seed: int = 1729,
) -> DataFrame:
    """``docs`` with each row repeated to meet the sources' target weights in characters, in random order.

    Adds ``copy``, numbered from 1 for each row (a column of that name is
    replaced). A null source counts as a source of its own. Documents without
    text have no size: they are repeated at their source's rate, and a source
    that holds nothing else keeps each of them once. Equal rows are repeated
    equally often.
    """
    sizes = stored(
        docs.groupBy(docs[source_col].alias("source")).agg(F.sum(F.length(docs[text_col])).cast("double").alias("size")), "source-sizes"
    )
    rates = repetition_rates(sizes, targets, tempering)
    # stored: its measured size decides whether the join below broadcasts it
    steps = stored(
        poisson_steps(rates.where("rate > 0")).unionByName(
            rates.where("rate = 0").select("source", F.lit(0).cast("long").alias("first"), F.array(F.lit(1.0)).alias("steps"))
        ),
        "repetition-rates",
    )
    packed = docs.select(
        carried(docs).alias("row"), docs[source_col].alias("doc_source"),
        F.xxhash64(F.lit(seed), docs[id_col], docs[text_col]).alias("draw"),
    )
    joined = packed.join(steps, F.col("doc_source").eqNullSafe(F.col("source")), "left")
    times = F.when(F.col("steps").isNull(), 1).otherwise(F.col("first") + F.size(F.filter("steps", lambda p: p <= _unit(F.col("draw")))))
    copies = joined.withColumn("times", times).where("times > 0").select(
        "row", "draw", F.explode(F.sequence(F.lit(1).cast("long"), F.greatest("times", F.lit(1)))).alias("copy")
    )
    place = F.xxhash64(F.lit(seed + 1), "draw", F.col("copy").cast("int"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shuffled = copies.withColumn("place", place).repartition(parts, "place").sortWithinPartitions("place")
    return restored(shuffled, "row", copy=F.col("copy").cast("int"))
