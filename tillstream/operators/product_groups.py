"""Product codes that stand for one product, found through shared spellings and names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions import exact_sum, round_money, trim_spaces
from tillstream.operators.components import component_labels


def product_master_groups(named: DataFrame, sold: DataFrame) -> DataFrame:
    """Each product code with the smallest code of its group, the group's size and revenue.

    ``named`` has the ``product_id`` and ``product_name`` pairs ever used,
    ``sold`` the lines with ``product_id`` and ``revenue``. Two codes belong
    together if they are equal in lower case, or have both carried a name that is
    equal in lower case without outer spaces; so do all that a chain of such
    codes connects. Codes are linked to the first one that shares their
    spelling or name, so a name of very many codes gives one link for each.
    """
    codes = named.where(F.col("product_id").isNotNull()).select("product_id", "product_name").distinct()
    traits = F.array(
        F.struct(F.lit("code").alias("kind"), F.lower("product_id").alias("value")),
        F.struct(F.lit("name").alias("kind"), F.lower(trim_spaces("product_name")).alias("value")),
    )
    shared = codes.select("product_id", F.inline(traits)).where("kind = 'code' OR value <> ''").distinct()
    firsts = shared.groupBy("kind", "value").agg(F.min("product_id").alias("first"), F.count(F.lit(1)).alias("codes")).where("codes > 1")
    links = shared.join(firsts, ["kind", "value"]).select(F.col("product_id").alias("a"), F.col("first").alias("b"))
    masters = component_labels(links).select(F.col("node").alias("product_id"), F.col("component").alias("master_id"))
    revenue = sold.groupBy("product_id").agg(exact_sum("revenue").alias("sum"))
    grouped = (
        codes.select("product_id").distinct().join(masters, "product_id", "left").join(revenue, "product_id", "left")
        .withColumn("master_id", F.coalesce("master_id", "product_id"))
    )
    groups = grouped.groupBy("master_id").agg(F.count(F.lit(1)).alias("group_size"), round_money(F.sum("sum")).alias("group_revenue"))
    return grouped.select("product_id", "master_id").join(groups, "master_id").select("product_id", "master_id", "group_size", "group_revenue")
