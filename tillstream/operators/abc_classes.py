"""ABC classes of products by their share of revenue, for stock planning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.money import as_money_decimal, round_money
from tillstream.operators.keys import total_of_greater


def product_abc_classes(silver: DataFrame, a_below: float = 0.80, b_below: float = 0.95) -> DataFrame:
    """Products by the revenue share of all better-selling ones: ``A`` below 80 %, ``B`` below 95 %, else ``C``.

    Products without positive revenue are in class C with a share of 1.
    """
    revenue = F.coalesce(round_money(F.sum(as_money_decimal("revenue"))), F.lit(0.0))
    products = silver.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(revenue.alias("revenue")).checkpoint(eager=True)
    selling = products.where("revenue > 0").select(F.col("revenue").cast("decimal(38,2)").alias("amount"))
    total = selling.agg(F.sum("amount")).first()[0]
    greater = total_of_greater(selling, "amount").select(
        F.col("amount").cast("double").alias("revenue"), (F.col("total_greater").cast("double") / F.lit(float(total or 1))).alias("share")
    )
    share = F.coalesce("share", F.lit(1.0))
    grade = F.when(share < a_below, "A").when(share < b_below, "B").otherwise("C")
    return products.join(greater, "revenue", "left").select("product_id", "revenue", share.alias("share_before"), grade.alias("class"))
