"""Products that a customer has not bought yet, recommended from what similar customers buy.

Customers with similar baskets form segments. Within a segment a product
scores by the share of customers who bought it, drawn towards its share among
all customers where the segment is small. A customer who knows ``b`` products
finds ten new ones among the first ``b + 10`` of the segment's ranking, so the
work follows the number of purchases, not customers times products.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions import canonical_customer_id
from tillstream.operators.keys import assign_sequential_keys
from tillstream.schemas import STATUS_COMPLETED
from tillstream.sources.tables import stored

RESULT_SCHEMA = "customer_id string, rank int, product_id string, score double, bought_later boolean"


def purchases(silver: DataFrame) -> DataFrame:
    """First and last day on which each customer bought each product."""
    bought = silver.where((F.col("transaction_status") == STATUS_COMPLETED) & (F.col("quantity") > 0))
    bought = bought.where("product_id IS NOT NULL AND transaction_date IS NOT NULL")
    return bought.groupBy(canonical_customer_id("customer_id").alias("customer_id"), "product_id").agg(
        F.min("transaction_date").alias("first_day"), F.max("transaction_date").alias("last_day")
    )


def customer_segments(early: DataFrame, customers: int, segments: int, width: int = 48, seed: int = 7) -> DataFrame:
    """``(customer_id, segment)`` by k-means on baskets.

    Each product points in a direction given by the bits of its hash, and rare
    products count more. The sum over a basket keeps baskets apart in ``width``
    numbers, however many products there are.
    """
    weight = early.groupBy("product_id").agg(F.log(F.lit(1.0 + customers) / F.count(F.lit(1))).alias("weight"))
    hashed = early.join(weight, "product_id").withColumn("bits", F.xxhash64("product_id"))
    axes = [f"axis{i}" for i in range(width)]
    direction = [F.shiftright("bits", i).bitwiseAND(F.lit(1)) * 2 - 1 for i in range(width)]
    baskets = hashed.groupBy("customer_id").agg(*[F.sum(d * F.col("weight")).alias(axis) for axis, d in zip(axes, direction)])
    assembled = VectorAssembler(inputCols=axes, outputCol="basket").transform(stored(baskets, "baskets"))
    units = Normalizer(inputCol="basket", outputCol="features").transform(assembled)
    model = KMeans(k=segments, seed=seed, maxIter=20, predictionCol="segment").fit(units)
    return model.transform(units).select("customer_id", "segment")


def ranked_products(early: DataFrame, members: DataFrame, customers: int, segments: int, prior: float) -> DataFrame:
    """``(segment, rank, product_id, score)``: every product in every segment, best first."""
    sizes = members.groupBy("segment").agg(F.count(F.lit(1)).alias("size"))
    in_segment = early.join(members, "customer_id").groupBy("segment", "product_id").agg(F.count(F.lit(1)).alias("buyers"))
    overall = early.groupBy("product_id").agg((F.count(F.lit(1)) / F.lit(customers)).alias("share"))
    every = overall.withColumn("segment", F.explode(F.sequence(F.lit(0), F.lit(segments - 1))))
    score = (F.coalesce("buyers", F.lit(0)) + prior * F.col("share")) / (F.col("size") + prior)
    scored = every.join(sizes, "segment").join(in_segment, ["segment", "product_id"], "left")
    scored = stored(scored.select("segment", "product_id", score.alias("score")), "product-scores")
    numbered = assign_sequential_keys(scored, ["segment", F.desc("score"), "product_id"], "place")
    before = numbered.groupBy("segment").agg((F.min("place") - 1).alias("before"))
    return numbered.join(before, "segment").select("segment", (F.col("place") - F.col("before")).alias("place"), "product_id", "score")


def product_recommendations(
    silver: DataFrame, count: int = 10, days: int = 30, segments: int = 12, prior: float = 200.0
) -> DataFrame:
    """``count`` new products for each customer (all, if fewer are left), and whether the customer bought them later.

    Purchases of the last ``days`` days decide ``bought_later`` and nothing
    else. ``prior`` is the number of customers whose average behaviour each
    segment is mixed with. Without purchases the result is empty.
    """
    bought = stored(purchases(silver), "purchases")
    latest = bought.agg(F.max("last_day")).first()[0]
    cutoff = F.date_sub(F.lit(latest), days)
    early = bought.where(F.col("first_day") <= cutoff).select("customer_id", "product_id")
    known = stored(early.groupBy("customer_id").agg(F.count(F.lit(1)).alias("known")), "customers")
    customers = known.count()
    if not customers:
        return silver.sparkSession.createDataFrame([], RESULT_SCHEMA)
    segments = min(segments, customers)
    members = stored(customer_segments(early, customers, segments) if segments > 1 else known.select("customer_id", F.lit(0).alias("segment")), "segments")
    ranking = stored(ranked_products(early, members, customers, segments, prior), "ranking")

    offered = known.join(members, "customer_id").select("customer_id", "segment", F.explode(F.sequence(F.lit(1), F.col("known") + count)).alias("place"))
    fresh = offered.join(ranking, ["segment", "place"]).join(early, ["customer_id", "product_id"], "left_anti")
    best = Window.partitionBy("customer_id").orderBy("place")
    chosen = fresh.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)
    later = bought.where(F.col("last_day") > cutoff).select("customer_id", "product_id", F.lit(True).alias("later"))
    return chosen.join(later, ["customer_id", "product_id"], "left").select(
        "customer_id", "rank", "product_id", "score", F.coalesce("later", F.lit(False)).alias("bought_later")
    )
