"""Customer segmentation with k-means on log-scaled, standardized RFM features.

Spark ML's k-means (k-means|| initialisation) finds the clusters; a few
Lloyd steps written as DataFrame aggregations then run until the assignment
is a fixed point, so every customer sits with its nearest centroid and
every centroid is the mean of its members under exactly the features that
are returned. Only the k centroids travel to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.operators.sales import rfm_values

FEATURES = ("f_recency", "f_frequency", "f_monetary")


def rfm_features(silver: DataFrame) -> DataFrame:
    """Per customer: ln(1 + x) of recency, frequency and spend, standardized (population deviation)."""
    values = rfm_values(silver)
    raw = values.select(
        "customer_id",
        F.log1p("recency_days").alias("f_recency"),
        F.log1p("frequency").alias("f_frequency"),
        F.log1p(F.greatest(F.coalesce("monetary", F.lit(0.0)), F.lit(0.0))).alias("f_monetary"),
    )
    stats = raw.agg(
        *[F.avg(c).alias(f"mean_{c}") for c in FEATURES], *[F.stddev_pop(c).alias(f"sd_{c}") for c in FEATURES]
    ).first()
    cols = []
    for c in FEATURES:
        mean, sd = stats[f"mean_{c}"] or 0.0, stats[f"sd_{c}"] or 0.0
        scaled = (F.col(c) - F.lit(mean)) / F.lit(sd) if sd > 0 else F.lit(0.0)
        cols.append(scaled.cast("double").alias(c))
    return raw.select("customer_id", *cols)


def _nearest(centers: list[tuple[float, ...]]):
    """Column: index of the nearest center (lowest index on ties)."""
    dists = [
        reduce(lambda a, b: a + b, [(F.col(f) - F.lit(float(c[i]))) ** 2 for i, f in enumerate(FEATURES)])
        for c in centers
    ]
    best = F.lit(0)
    best_d = dists[0]
    for j in range(1, len(dists)):
        closer = dists[j] < best_d
        best = F.when(closer, F.lit(j)).otherwise(best)
        best_d = F.least(best_d, dists[j])
    return best


def kmeans_segments(features: DataFrame, k: int = 4, seed: int = 7, max_steps: int = 10_000) -> DataFrame:
    """Assign each customer to one of ``k`` segments at a fixed point of Lloyd's algorithm.

    Steps go on until no customer changes segment; a run that has not got there
    after ``max_steps`` raises an error instead of returning.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    features = features.checkpoint(eager=True)
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="_v").transform(features)
    model = KMeans(k=k, seed=seed, featuresCol="_v", maxIter=50, tol=0.0).fit(vectors)
    centers = [tuple(float(x) for x in c) for c in model.clusterCenters()]

    for _ in range(max_steps):
        assigned = features.withColumn("segment", _nearest(centers))
        means = assigned.groupBy("segment").agg(*[F.avg(f).alias(f) for f in FEATURES]).collect()
        if len(means) < k:
            raise RuntimeError(f"k-means left {k - len(means)} of {k} segments empty")
        new = [None] * k
        for row in means:
            new[row["segment"]] = tuple(float(row[f]) for f in FEATURES)
        settled = features.where(_nearest(centers) != _nearest(new)).isEmpty()
        centers = new
        if settled:
            return features.withColumn("segment", _nearest(centers).cast("int"))
    raise RuntimeError(f"k-means segments still change after {max_steps} steps")


def customer_segments(silver: DataFrame, k: int = 4) -> DataFrame:
    """Standardized RFM features and a k-means segment (0..k-1) per canonical customer."""
    return kmeans_segments(rfm_features(silver), k=k).select("customer_id", *FEATURES, "segment")
