"""Cancelled and returned lines matched to the sales they most likely reverse."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.operators.sales import with_customer
from tillstream.schemas import STATUS_COMPLETED


def reversals_to_sales(silver: DataFrame) -> DataFrame:
    """Each cancelled or returned line with the customer's latest earlier sale of the same product.

    Of several sales at one time, the one with the smallest invoice number
    counts, then the earliest batch. Sales and reversals of a customer and
    product are sorted by time together and each reversal looks back to the
    last sale, so no pairs are formed. Lines without a time or a product
    match nothing.
    """
    lines = with_customer(silver)
    group = ["customer", "product_id", "transaction_timestamp"]
    completed = F.col("transaction_status") == STATUS_COMPLETED
    sale = F.struct(
        F.col("transaction_id").isNull().alias("no_id"), "transaction_id", "ingestion_date", "quantity", "unit_price",
        "transaction_timestamp", "transaction_date",
    )
    sales = (
        lines.where(completed & (F.col("quantity") > 0)).dropna(subset=group)
        .groupBy(*group).agg(F.min(sale).alias("sale"))
    )
    line = F.struct("ingestion_date", "transaction_id", "transaction_status", "quantity", "revenue", "transaction_date")
    reversals = lines.where(~completed).select(*group, line.alias("line"))
    by_time = (
        Window.partitionBy("customer", "product_id")
        .orderBy("transaction_timestamp", F.col("line").isNotNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    matched = (
        sales.unionByName(reversals, allowMissingColumns=True)
        .withColumn("sale", F.last("sale", ignorenulls=True).over(by_time))
        .where(F.col("line").isNotNull())
    )
    return matched.select(
        "line.ingestion_date", "line.transaction_id", "product_id", "line.transaction_status", "line.quantity", "line.revenue",
        F.col("sale.transaction_id").alias("sale_transaction_id"),
        F.col("sale.transaction_timestamp").alias("sale_timestamp"),
        F.col("sale.quantity").alias("sale_quantity"),
        F.col("sale.unit_price").alias("sale_unit_price"),
        F.datediff("line.transaction_date", "sale.transaction_date").alias("days_since_sale"),
    )
