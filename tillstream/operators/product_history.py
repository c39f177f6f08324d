"""Every name a product has carried, with the batches it was valid for."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _versions(openings: DataFrame) -> DataFrame:
    """Versions from ``(product_id, valid_from, product_name, known)``.

    A code's first row always opens a version, any other row only with a name
    that the version before does not have. There is one row for each code and
    batch, so a window holds as many rows as there are batches.
    """
    by_date = Window.partitionBy("product_id").orderBy(F.asc_nulls_first("valid_from"), F.desc("known"))
    named = openings.withColumn("place", F.row_number().over(by_date)).where("place = 1 OR product_name IS NOT NULL")
    opened = named.withColumn("before", F.lag("product_name").over(by_date)).where("place = 1 OR NOT product_name <=> before")
    return opened.select(
        "product_id",
        F.row_number().over(by_date).alias("version_no"),
        "product_name",
        "valid_from",
        F.lead("valid_from").over(by_date).alias("valid_to"),
    )


def _batch_names(silver: DataFrame) -> DataFrame:
    """The smallest name of each code in each batch."""
    coded = silver.where(F.col("product_id").isNotNull())
    return coded.groupBy("product_id", F.col("ingestion_date").alias("valid_from")).agg(F.min("product_name").alias("product_name"))


def product_versions(products: DataFrame, silver: DataFrame) -> DataFrame:
    """Name versions of each product code, from the members in the warehouse on and through all batches of ``silver``.

    A member's stored name is its first version and has no start.
    """
    members = (
        products.where(F.col("product_id").isNotNull())
        .groupBy("product_id").agg(F.min_by("product_name", "product_key").alias("product_name"))
        .withColumn("valid_from", F.lit(None).cast("date"))
    )
    return _versions(members.unionByName(_batch_names(silver)).withColumn("known", F.lit(False)))


def extend_versions(versions: DataFrame, silver: DataFrame) -> DataFrame:
    """``versions`` after loading further batches; a batch loaded before with the same names changes nothing."""
    known = versions.select("product_id", "valid_from", "product_name", F.lit(True).alias("known"))
    return _versions(known.unionByName(_batch_names(silver).withColumn("known", F.lit(False))))


def dim_product_history(versions: DataFrame, loaded_products: DataFrame) -> DataFrame:
    """``versions`` with the code's key in the loaded product dimension (the smallest, if it has several)."""
    keys = loaded_products.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(F.min("product_key").alias("product_key"))
    return versions.join(keys, "product_id", "left").select(
        "product_id", "version_no", "product_name", "valid_from", "valid_to", "product_key"
    )
