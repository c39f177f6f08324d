"""Revenue reports over the fact table.

Revenue is net: nothing filters on status, so returns and cancellations
reduce it. Sums are exact decimals rounded once to cents (see
``tillstream.functions.money``). Grouping is done before any join where the
grouping key allows it, so the join sees one row per key instead of one row
per fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions import (
    date_from_key,
    exact_sum,
    iso_day_of_week,
    money_sum,
    month_name,
    round_money,
)


def _dated(facts: DataFrame) -> DataFrame:
    """Facts whose date_key is a real yyyyMMdd date, with that date as ``_date``."""
    return facts.withColumn("_date", date_from_key("date_key")).where(F.col("_date").isNotNull())


def total_revenue(facts: DataFrame) -> DataFrame:
    """One row: net revenue over every fact."""
    return facts.agg(money_sum("revenue").alias("total_revenue"))


def revenue_by_country(facts: DataFrame, countries: DataFrame) -> DataFrame:
    """Net revenue per country name as stored, highest first."""
    per_key = facts.groupBy("country_key").agg(exact_sum("revenue").alias("_sum"))
    joined = per_key.where(F.col("country_key").isNotNull()).join(
        countries.select("country_key", "country_name"), "country_key"
    )
    out = joined.groupBy("country_name").agg(round_money(F.sum("_sum")).alias("revenue"))
    return out.orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_last("country_name"))


def monthly_revenue(facts: DataFrame) -> DataFrame:
    """Net revenue per calendar month of the fact date, in calendar order."""
    dated = _dated(facts)
    out = dated.groupBy(F.year("_date").alias("year"), F.month("_date").alias("month")).agg(
        money_sum("revenue").alias("revenue")
    )
    named = out.select(
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        month_name(F.make_date("year", "month", F.lit(1))).alias("month_name"),
        "revenue",
    )
    return named.orderBy("year", "month")


def top_products(facts: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` product names with the highest net revenue (ids sharing a name merge)."""
    per_key = facts.where(F.col("product_key").isNotNull()).groupBy("product_key").agg(
        exact_sum("revenue").alias("_sum")
    )
    joined = per_key.join(products.select("product_key", "product_name"), "product_key")
    out = joined.groupBy("product_name").agg(round_money(F.sum("_sum")).alias("revenue"))
    return out.orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_last("product_name")).limit(k)


def status_breakdown(facts: DataFrame) -> DataFrame:
    """Line count and net revenue per transaction status, highest revenue first."""
    out = facts.groupBy("transaction_status").agg(
        F.count(F.lit(1)).alias("transaction_count"), money_sum("revenue").alias("total_revenue")
    )
    return out.orderBy(F.desc_nulls_last("total_revenue"), F.asc_nulls_last("transaction_status"))


def _country_month_sums(facts: DataFrame, countries: DataFrame) -> DataFrame:
    """Exact sums and line counts per (country_name, year, month) of dated, country-joined facts."""
    dated = _dated(facts)
    per_key = dated.groupBy(
        "country_key", F.year("_date").cast("int").alias("year"), F.month("_date").cast("int").alias("month")
    ).agg(exact_sum("revenue").alias("_sum"), F.count(F.lit(1)).alias("_n"))
    joined = per_key.where(F.col("country_key").isNotNull()).join(
        countries.select("country_key", "country_name"), "country_key"
    )
    return joined.groupBy("country_name", "year", "month").agg(
        F.sum("_sum").alias("_sum"), F.sum("_n").alias("_n")
    )


def revenue_by_country_month(facts: DataFrame, countries: DataFrame) -> DataFrame:
    """Net revenue and line count per country and calendar month."""
    sums = _country_month_sums(facts, countries)
    return sums.select(
        "country_name",
        "year",
        "month",
        F.col("_n").cast("long").alias("line_count"),
        round_money("_sum").alias("revenue"),
    )


def revenue_rollup_country_month(facts: DataFrame, countries: DataFrame) -> DataFrame:
    """Country x month revenue with country, month and grand-total subtotals in one result."""
    sums = _country_month_sums(facts, countries)
    sets = sums.groupingSets(
        [["country_name", "year", "month"], ["country_name"], ["year", "month"], []],
        "country_name",
        "year",
        "month",
    ).agg(
        F.sum("_sum").alias("_sum"),
        F.sum("_n").alias("_n"),
        F.grouping_id("country_name", "year", "month").alias("_gid"),
    )
    level = (
        F.when(F.col("_gid") == 0, "country_month")
        .when(F.col("_gid") == 3, "country")
        .when(F.col("_gid") == 4, "month")
        .otherwise("total")
    )
    return sets.select(
        level.alias("level"),
        "country_name",
        "year",
        "month",
        F.col("_n").cast("long").alias("line_count"),
        round_money("_sum").alias("revenue"),
    )


def revenue_by_quarter(facts: DataFrame) -> DataFrame:
    """Net revenue, distinct invoices and lines per calendar quarter and status."""
    dated = _dated(facts)
    return dated.groupBy(
        F.year("_date").cast("int").alias("year"),
        F.quarter("_date").cast("int").alias("quarter"),
        "transaction_status",
    ).agg(
        F.count_distinct("transaction_id").alias("invoice_count"),
        F.count(F.lit(1)).alias("line_count"),
        money_sum("revenue").alias("revenue"),
    )


def revenue_by_weekday(facts: DataFrame) -> DataFrame:
    """Net revenue and mean line revenue per ISO weekday."""
    dated = _dated(facts)
    out = dated.groupBy(iso_day_of_week("_date").alias("day_of_week")).agg(
        F.first(F.date_format("_date", "EEEE")).alias("day_name"),
        F.count(F.lit(1)).alias("line_count"),
        money_sum("revenue").alias("revenue"),
        F.avg("revenue").alias("avg_line_revenue"),
    )
    return out.orderBy("day_of_week")


def month_over_month_growth(facts: DataFrame) -> DataFrame:
    """Monthly revenue next to the preceding calendar month's; gaps are not bridged."""
    monthly = monthly_revenue(facts).select(
        "year", "month", "revenue", (F.col("year") * 12 + F.col("month") - 1).alias("_idx")
    )
    previous = monthly.select((F.col("_idx") + 1).alias("_idx"), F.col("revenue").alias("previous_revenue"))
    joined = monthly.join(previous, "_idx", "left")
    growth = F.when(
        F.col("previous_revenue").isNotNull() & (F.col("previous_revenue") != 0) & F.col("revenue").isNotNull(),
        (F.col("revenue") - F.col("previous_revenue")) / F.abs("previous_revenue"),
    )
    return joined.select("year", "month", "revenue", "previous_revenue", growth.alias("growth")).orderBy(
        "year", "month"
    )


def running_revenue_by_country(facts: DataFrame, countries: DataFrame) -> DataFrame:
    """Cumulative net revenue per country, month by month."""
    sums = _country_month_sums(facts, countries)
    so_far = Window.partitionBy("country_name").orderBy("year", "month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return sums.select(
        "country_name",
        "year",
        "month",
        round_money("_sum").alias("revenue"),
        round_money(F.sum("_sum").over(so_far)).alias("cumulative_revenue"),
    )


# Reference SQL (DuckDB dialect) over tables registered under their own
# names. Tests compare the DataFrame reports with these statements.

_FACT_DATE_SQL = (
    "CASE WHEN date_key BETWEEN 10000101 AND 99991231 "
    "AND strftime(try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d'), '%Y%m%d') = CAST(date_key AS VARCHAR) "
    "THEN CAST(try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE) END"
)

TOTAL_REVENUE_SQL = """
SELECT CAST(round(sum(CAST(revenue AS DECIMAL(38,10))), 2) AS DOUBLE) AS total_revenue
FROM warehouse_facts
"""

REVENUE_BY_COUNTRY_SQL = """
SELECT c.country_name, CAST(round(sum(CAST(f.revenue AS DECIMAL(38,10))), 2) AS DOUBLE) AS revenue
FROM warehouse_facts f JOIN warehouse_countries c ON f.country_key = c.country_key
GROUP BY c.country_name
"""

MONTHLY_REVENUE_SQL = f"""
SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, monthname(d) AS month_name,
       CAST(round(sum(CAST(revenue AS DECIMAL(38,10))), 2) AS DOUBLE) AS revenue
FROM (SELECT {_FACT_DATE_SQL} AS d, revenue FROM warehouse_facts) t
WHERE d IS NOT NULL
GROUP BY 1, 2, 3
"""

TOP_PRODUCTS_SQL = """
SELECT product_name, revenue FROM (
  SELECT p.product_name, CAST(round(sum(CAST(f.revenue AS DECIMAL(38,10))), 2) AS DOUBLE) AS revenue
  FROM warehouse_facts f JOIN warehouse_products p ON f.product_key = p.product_key
  GROUP BY p.product_name
) t
ORDER BY revenue DESC NULLS LAST, product_name ASC NULLS LAST
LIMIT 10
"""

STATUS_BREAKDOWN_SQL = """
SELECT transaction_status, count(*) AS transaction_count,
       CAST(round(sum(CAST(revenue AS DECIMAL(38,10))), 2) AS DOUBLE) AS total_revenue
FROM warehouse_facts
GROUP BY transaction_status
"""

REVENUE_BY_COUNTRY_MONTH_SQL = f"""
SELECT c.country_name, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       count(*) AS line_count, CAST(round(sum(CAST(revenue AS DECIMAL(38,10))), 2) AS DOUBLE) AS revenue
FROM (SELECT {_FACT_DATE_SQL} AS d, revenue, country_key FROM warehouse_facts) f
JOIN warehouse_countries c ON f.country_key = c.country_key
WHERE d IS NOT NULL
GROUP BY 1, 2, 3
"""

REVENUE_BY_QUARTER_SQL = f"""
SELECT CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter, transaction_status,
       count(DISTINCT transaction_id) AS invoice_count, count(*) AS line_count,
       CAST(round(sum(CAST(revenue AS DECIMAL(38,10))), 2) AS DOUBLE) AS revenue
FROM (SELECT {_FACT_DATE_SQL} AS d, * FROM warehouse_facts) t
WHERE d IS NOT NULL
GROUP BY 1, 2, 3
"""

REVENUE_BY_WEEKDAY_SQL = f"""
SELECT CAST(isodow(d) AS INTEGER) AS day_of_week, dayname(d) AS day_name, count(*) AS line_count,
       CAST(round(sum(CAST(revenue AS DECIMAL(38,10))), 2) AS DOUBLE) AS revenue,
       avg(revenue) AS avg_line_revenue
FROM (SELECT {_FACT_DATE_SQL} AS d, revenue FROM warehouse_facts) t
WHERE d IS NOT NULL
GROUP BY 1, 2
"""
