"""Reports and audits on a few made-up rows, with their results written out; and the plan of a load with one hot customer."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillstream.operators import facts, reports

D1, D2 = dt.date(2025, 1, 2), dt.date(2025, 1, 3)


@pytest.fixture()
def sold(spark):
    rows = [
        (20241231, 1, 10.0), (20250101, 1, -5.005), (20250131, 2, 2.5), (20250301, 1, 1.0), (20250301, 3, None), (20250230, 1, 99.0), (20250301, None, 7.0), (20250301, 9, 7.0),
    ]
    return spark.createDataFrame(rows, "date_key int, country_key long, revenue double")


@pytest.fixture()
def countries(spark):
    return spark.createDataFrame([(1, "France"), (2, "Spain"), (3, None)], "country_key long, country_name string")


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_growth_does_not_bridge_gaps(sold):
    assert _rows(reports.month_over_month_growth(sold)) == [
        (2024, 12, 10.0, None, None), (2025, 1, -2.51, 10.0, pytest.approx(-1.251)), (2025, 3, 15.0, None, None),
    ]


def test_running_revenue(sold, countries):
    assert _rows(reports.running_revenue_by_country(sold, countries)) == sorted([
        ("France", 2024, 12, 10.0, 10.0), ("France", 2025, 1, -5.01, 5.0), ("France", 2025, 3, 1.0, 6.0), ("Spain", 2025, 1, 2.5, 2.5), (None, 2025, 3, None, None),
    ], key=str)


def test_rollup(sold, countries):
    assert _rows(reports.revenue_rollup_country_month(sold, countries)) == sorted([
        ("country_month", "France", 2024, 12, 1, 10.0), ("country_month", "France", 2025, 1, 1, -5.01), ("country_month", "France", 2025, 3, 1, 1.0),
        ("country_month", "Spain", 2025, 1, 1, 2.5), ("country_month", None, 2025, 3, 1, None), ("country", "France", None, None, 3, 6.0),
        ("country", "Spain", None, None, 1, 2.5), ("country", None, None, None, 1, None), ("month", None, 2024, 12, 1, 10.0),
        ("month", None, 2025, 1, 2, -2.51), ("month", None, 2025, 3, 2, 1.0), ("total", None, None, None, 5, 8.5),
    ], key=str)


def test_a_hot_customer_is_split_over_tasks(spark):
    lines = spark.range(200_000).select(
        F.concat(F.lit("P"), F.col("id") % 50).alias("product_id"), F.when(F.col("id") % 10 > 0, "7").otherwise(F.col("id").cast("string")).alias("customer_id"),
        F.lit("UK").alias("country"), F.sha2(F.col("id").cast("string"), 256).alias("transaction_id"),
    )
    products = spark.range(50).select(F.col("id").alias("product_key"), F.concat(F.lit("P"), "id").alias("product_id"))
    customers = spark.range(20_000).select(F.col("id").alias("customer_key"), (F.col("id") * 10 + 7).cast("string").alias("customer_id"))
    countries = spark.createDataFrame([(1, "UK")], "country_key long, country_name string")
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5", "spark.sql.shuffle.partitions": "8",
    }
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        resolved = facts.resolve_line_keys(lines, products, customers, countries)
        assert len(resolved.where("customer_key = 0").select("transaction_id", "product_key", "country_key").collect()) == 180_000
        resolved = resolved.select("transaction_id", "product_key", "customer_key", "country_key")
        resolved.collect()
        assert "skew=true" in resolved._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
