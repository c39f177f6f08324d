"""Repair of stored facts by the rules of the fact load, and quarantine of those beyond repair."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions import date_from_key
from tillstream.operators.curate import transaction_status
from tillstream.schemas import FACT_COLUMNS

#: Columns that the load derives from the others, or numbers.
_DERIVED = ("sales_key", "revenue", "transaction_status")


def _quarantine_reason() -> Column:
    price = F.col("unit_price")
    unknown = F.col("known_keys") < 3
    return (
        F.when(price.isNull() | F.isnan(price) | (price == float("inf")) | (price <= 0), "bad_price")
        .when(unknown | date_from_key("date_key").isNull(), "unresolved")
        .when(F.col("sales_key") > F.col("first_key"), "duplicate")
    )


def judge_facts(facts: DataFrame, products: DataFrame, customers: DataFrame, countries: DataFrame) -> DataFrame:
    """``facts`` with ``outcome`` and ``reason``, and with status and revenue as the load would write them.

    ``outcome`` is ``quarantined`` (with the first ``reason``: ``bad_price``,
    ``unresolved`` or ``duplicate``; the stored status and revenue stay),
    ``repaired`` or ``kept``. Of facts that are equal but for what the load
    derives, the one with the smallest key is no duplicate.
    """
    known = facts.select(*FACT_COLUMNS).withColumn("known_keys", F.lit(0))
    for dim, key in ((products, "product_key"), (customers, "customer_key"), (countries, "country_key")):
        members = dim.where(F.col(key).isNotNull()).select(key, F.lit(1).alias("member")).distinct()
        known = known.join(members, key, "left").withColumn("known_keys", F.col("known_keys") + F.coalesce("member", F.lit(0))).drop("member")
    alike = Window.partitionBy(*[c for c in FACT_COLUMNS if c not in _DERIVED])
    judged = known.withColumn("first_key", F.min("sales_key").over(alike)).withColumn("reason", _quarantine_reason())
    status, revenue = transaction_status(), (F.col("quantity") * F.col("unit_price")).cast("double")
    same = status.eqNullSafe(F.col("transaction_status")) & revenue.eqNullSafe(F.col("revenue"))
    sound = F.col("reason").isNull()
    return judged.select(
        *[c for c in FACT_COLUMNS if c not in _DERIVED[1:]],
        F.when(~sound, "quarantined").when(same, "kept").otherwise("repaired").alias("outcome"), "reason",
        F.when(sound, status).otherwise(F.col("transaction_status")).alias("transaction_status"),
        F.when(sound, revenue).otherwise(F.col("revenue")).alias("revenue"),
    )


#: Reference SQL (DuckDB dialect) over tables registered under their own names.
STORED_FACTS_REPAIR_SQL = """
WITH judged AS (
  SELECT f.*,
         CASE WHEN unit_price IS NULL OR NOT isfinite(unit_price) OR unit_price <= 0 THEN 'bad_price'
              WHEN product_key IS NULL OR product_key NOT IN (SELECT product_key FROM warehouse_products)
                OR customer_key IS NULL OR customer_key NOT IN (SELECT customer_key FROM warehouse_customers)
                OR country_key IS NULL OR country_key NOT IN (SELECT country_key FROM warehouse_countries)
                OR try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d') IS NULL THEN 'unresolved'
              WHEN row_number() OVER (PARTITION BY transaction_id, date_key, product_key, customer_key, country_key, quantity,
                                      unit_price, ingestion_date ORDER BY sales_key) > 1 THEN 'duplicate' END AS reason,
         CASE WHEN transaction_id LIKE 'C%' THEN 'CANCELLED' WHEN quantity < 0 THEN 'RETURN' ELSE 'COMPLETED' END AS status,
         quantity * unit_price AS amount
  FROM warehouse_facts f
)
SELECT sales_key,
       CASE WHEN reason IS NOT NULL THEN 'quarantined'
            WHEN status IS DISTINCT FROM transaction_status OR amount IS DISTINCT FROM revenue THEN 'repaired' ELSE 'kept' END AS outcome,
       reason,
       CASE WHEN reason IS NULL THEN status ELSE transaction_status END AS transaction_status,
       CASE WHEN reason IS NULL THEN amount ELSE revenue END AS revenue
FROM judged
"""
