"""Gold tables by name in SQL, and jobs written as SQL text over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.calendar import date_from_key
from tillstream.operators.dimensions import calendar_rows
from tillstream.sources.tables import read_table

#: Gold table names and the stored tables behind them; ``dim_date`` is derived from the facts.
STORED_TABLES = {
    "fact_sales": "warehouse_facts",
    "dim_product": "warehouse_products",
    "dim_customer": "warehouse_customers",
    "dim_country": "warehouse_countries",
}

SALES_STAR = """
SELECT f.sales_key, f.transaction_id, d.full_date, d.year, d.quarter, d.month, d.month_name, d.day_of_week, d.day_name,
       p.product_id, p.product_name, c.customer_id, l.country_name,
       f.quantity, f.unit_price, f.revenue, f.transaction_status, f.ingestion_date
FROM fact_sales f
LEFT JOIN dim_date d ON f.date_key = d.date_key
LEFT JOIN dim_product p ON f.product_key = p.product_key
LEFT JOIN dim_customer c ON f.customer_key = c.customer_key
LEFT JOIN dim_country l ON f.country_key = l.country_key
"""

_REVENUE = "CAST(round(sum(CAST(f.revenue AS DECIMAL(38, 10))), 2) AS DOUBLE)"

#: The five revenue reports by name.
REPORTS = {
    "total_revenue": f"SELECT {_REVENUE} AS total_revenue FROM fact_sales f",
    "revenue_by_country": f"""
SELECT l.country_name, {_REVENUE} AS revenue
FROM fact_sales f JOIN dim_country l ON f.country_key = l.country_key
GROUP BY l.country_name ORDER BY revenue DESC""",
    "monthly_revenue": f"""
SELECT d.year, d.month, d.month_name, {_REVENUE} AS revenue
FROM fact_sales f JOIN dim_date d ON f.date_key = d.date_key
GROUP BY d.year, d.month, d.month_name ORDER BY d.year, d.month""",
    "top_products": f"""
SELECT p.product_name, {_REVENUE} AS revenue
FROM fact_sales f JOIN dim_product p ON f.product_key = p.product_key
GROUP BY p.product_name ORDER BY revenue DESC NULLS LAST, p.product_name NULLS LAST LIMIT 10""",
    "status_breakdown": f"""
SELECT f.transaction_status, count(*) AS transaction_count, {_REVENUE} AS total_revenue
FROM fact_sales f GROUP BY f.transaction_status""",
}


def register_gold_tables(spark: SparkSession, data_dir: str) -> None:
    """Make the five gold tables of ``data_dir`` temporary views of this session."""
    for name, stored in STORED_TABLES.items():
        read_table(spark, data_dir, stored).createOrReplaceTempView(name)
    dates = spark.table("fact_sales").select(date_from_key(F.col("date_key")).alias("transaction_date"))
    calendar_rows(dates).createOrReplaceTempView("dim_date")


def store_side_by_side(facts: DataFrame, dim: DataFrame, key: str, names: tuple[str, str], root: str, buckets: int) -> None:
    """Store facts and one dimension as catalog tables in buckets of ``key``, so that joining them on it shuffles neither.

    This pays for a dimension too large to broadcast that is joined often. All
    facts of one member lie in one bucket: where a few members hold much of the
    facts, keep the plain tables, whose joins split such members.
    ``names`` are the tables of facts and dimension; ``root`` holds their files.
    """
    for rows, name in zip((facts, dim), names):
        # one task for each bucket, so that each is one sorted file
        placed = rows.repartition(buckets, key)
        placed.write.format("parquet").bucketBy(buckets, key).sortBy(key).option("path", f"{root}/{name}").saveAsTable(name)


def sales_star_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fact with the attributes of its date, product, customer and country; NULL where a key has no member."""
    register_gold_tables(spark, data_dir)
    return spark.sql(SALES_STAR)


def report(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the revenue ``REPORTS`` over the gold tables."""
    register_gold_tables(spark, data_dir)
    return spark.sql(REPORTS[name])
