"""Sales analytics over curated silver lines.

Invoice, customer and product summaries, cohorts, RFM scores, baskets and
price histories, plus approximate aggregates for long histories. Customers
are always identified by their canonical id, so spelling variants of one
customer number merge. Grouped sums are exact decimals (see
``tillstream.functions.money``), combined map-side before any shuffle.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions import canonical_customer_id, exact_sum, money_sum, round_money
from tillstream.operators.keys import count_smaller
from tillstream.schemas import STATUS_CANCELLED, STATUS_COMPLETED, STATUS_RETURN


def _cancelled(tid="transaction_id"):
    return F.col(tid).startswith("C")


def with_customer(silver: DataFrame) -> DataFrame:
    """Silver lines with ``customer`` = canonical customer id."""
    return silver.withColumn("customer", canonical_customer_id("customer_id"))


def invoice_summary(silver: DataFrame) -> DataFrame:
    """One row per (batch, invoice): lines, units, net revenue, return lines and first time."""
    lines = with_customer(silver).where(F.col("transaction_id").isNotNull())
    return lines.groupBy("ingestion_date", "transaction_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("quantity").cast("long").alias("total_quantity"),
        money_sum("revenue").alias("revenue"),
        F.count_if(F.col("transaction_status") == STATUS_RETURN).alias("return_lines"),
        F.first(F.coalesce(_cancelled(), F.lit(False))).alias("cancelled"),
        F.min("transaction_timestamp").alias("first_timestamp"),
        F.min("customer").alias("customer_id"),
        F.min("country").alias("country"),
    )


def customer_revenue_summary(silver: DataFrame) -> DataFrame:
    """Per canonical customer: invoices, lines, net revenue, first and last purchase, countries."""
    lines = with_customer(silver).where(F.col("customer").isNotNull())
    # one row for each invoice first: distinct counts multiply the rows they read
    invoices = lines.groupBy("customer", "transaction_id", "country").agg(
        F.count(F.lit(1)).alias("_n"),
        exact_sum("revenue").alias("_sum"),
        F.min("transaction_date").alias("_first"),
        F.max("transaction_date").alias("_last"),
    )
    out = invoices.groupBy(F.col("customer").alias("customer_id")).agg(
        F.count_distinct("transaction_id").alias("invoice_count"),
        F.sum("_n").alias("line_count"),
        round_money(F.sum("_sum")).alias("revenue"),
        F.min("_first").alias("first_purchase"),
        F.max("_last").alias("last_purchase"),
        F.count_distinct("country").alias("country_count"),
    )
    return out


def top_customers(silver: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest net revenue, ranked."""
    order = [F.desc_nulls_last("revenue"), F.asc_nulls_last("customer_id")]
    top = customer_revenue_summary(silver).orderBy(*order).limit(k)
    # The window runs over the k rows left after the top-k, not over the data.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "customer_id", "revenue", "invoice_count")


def product_revenue_by_code(silver: DataFrame) -> DataFrame:
    """Net revenue, units, lines and name count per product code."""
    coded = silver.where(F.col("product_id").isNotNull())
    return coded.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("quantity").cast("long").alias("units"),
        money_sum("revenue").alias("revenue"),
        F.count_distinct("product_name").alias("name_count"),
    )


def product_return_rates(silver: DataFrame) -> DataFrame:
    """Units sold, returned and cancelled per product code, and the share of sold units returned."""
    status, qty = F.col("transaction_status"), F.col("quantity")
    coded = silver.where(F.col("product_id").isNotNull())
    out = coded.groupBy("product_id").agg(
        F.coalesce(F.sum(F.when((status == STATUS_COMPLETED) & (qty > 0), qty)), F.lit(0)).cast("long").alias("sold_units"),
        F.coalesce(-F.sum(F.when(status == STATUS_RETURN, qty)), F.lit(0)).cast("long").alias("returned_units"),
        F.coalesce(-F.sum(F.when((status == STATUS_CANCELLED) & (qty < 0), qty)), F.lit(0)).cast("long").alias("cancelled_units"),
    )
    rate = F.when(F.col("sold_units") != 0, F.col("returned_units") / F.col("sold_units"))
    return out.withColumn("return_rate", rate.cast("double"))


def daily_revenue(silver: DataFrame) -> DataFrame:
    """Per business date: lines, invoices, canonical customers and net revenue."""
    dated = with_customer(silver).where(F.col("transaction_date").isNotNull())
    invoices = dated.groupBy("transaction_date", "transaction_id", "customer").agg(
        F.count(F.lit(1)).alias("_n"), exact_sum("revenue").alias("_sum")
    )
    return invoices.groupBy("transaction_date").agg(
        F.sum("_n").alias("line_count"),
        F.count_distinct("transaction_id").alias("invoice_count"),
        F.count_distinct("customer").alias("customer_count"),
        round_money(F.sum("_sum")).alias("revenue"),
    )


def country_cancellation_rates(silver: DataFrame) -> DataFrame:
    """Per country of sale: invoices, cancelled invoices, their share and the revenue they reverse."""
    lines = silver.where(F.col("country").isNotNull())
    cancelled = F.when(F.col("transaction_status") == STATUS_CANCELLED, F.col("revenue"))
    invoices = lines.groupBy("country", "transaction_id").agg(exact_sum(cancelled).alias("_sum"))
    out = invoices.groupBy("country").agg(
        F.count("transaction_id").alias("invoice_count"),
        F.count_if(_cancelled()).alias("cancelled_invoices"),
        round_money(F.sum("_sum")).alias("cancelled_revenue"),
    )
    rate = F.when(F.col("invoice_count") > 0, F.col("cancelled_invoices") / F.col("invoice_count"))
    return out.select(
        "country", "invoice_count", "cancelled_invoices", rate.cast("double").alias("cancellation_rate"), "cancelled_revenue"
    )


def net_gross_revenue_by_month(silver: DataFrame) -> DataFrame:
    """Monthly completed, return and cancelled revenue and the net, by business month."""
    dated = silver.where(F.col("transaction_date").isNotNull())
    status = F.col("transaction_status")
    return dated.groupBy(
        F.year("transaction_date").cast("int").alias("year"), F.month("transaction_date").cast("int").alias("month")
    ).agg(
        money_sum(F.when(status == STATUS_COMPLETED, F.col("revenue"))).alias("completed_revenue"),
        money_sum(F.when(status == STATUS_RETURN, F.col("revenue"))).alias("return_revenue"),
        money_sum(F.when(status == STATUS_CANCELLED, F.col("revenue"))).alias("cancelled_revenue"),
        money_sum("revenue").alias("net_revenue"),
    )


def customer_cohort_retention(silver: DataFrame) -> DataFrame:
    """Active customers of each first-purchase-month cohort in each later month."""
    activity = (
        with_customer(silver)
        .where(F.col("transaction_date").isNotNull())
        .select("customer", F.trunc("transaction_date", "month").alias("month"))
        .distinct()
    )
    cohorts = activity.groupBy("customer").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (
        activity.join(cohorts, "customer")
        .withColumn("months_since", F.months_between("month", "cohort_month").cast("int"))
        .groupBy("cohort_month", "months_since")
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    out = active.join(sizes, "cohort_month")
    return out.select(
        "cohort_month",
        "months_since",
        F.col("cohort_size").cast("long"),
        F.col("active_customers").cast("long"),
        (F.col("active_customers") / F.col("cohort_size")).cast("double").alias("retention"),
    )


def rfm_values(silver: DataFrame) -> DataFrame:
    """Per canonical customer: days since last purchase, invoices and net revenue."""
    dated = with_customer(silver).where(F.col("transaction_date").isNotNull())
    as_of = dated.agg(F.date_add(F.max("transaction_date"), 1)).scalar()
    per = dated.groupBy(F.col("customer").alias("customer_id")).agg(
        F.max("transaction_date").alias("_last"),
        F.count_distinct("transaction_id").alias("frequency"),
        money_sum("revenue").alias("monetary"),
    )
    return per.select(
        "customer_id",
        F.datediff(as_of, "_last").cast("int").alias("recency_days"),
        F.col("frequency").cast("long"),
        "monetary",
    )


def rfm_scores(silver: DataFrame) -> DataFrame:
    """RFM values with 1-to-5 scores from each customer's rank among all customers."""
    # one row for each customer, read by all three rankings
    values = rfm_values(silver).withColumn("_m", F.coalesce("monetary", F.lit(0.0))).checkpoint(eager=True)
    n = values.agg(F.count(F.lit(1))).scalar()
    ranked = count_smaller(values, "recency_days", "_r_below")
    ranked = count_smaller(ranked, "frequency", "_f_below")
    ranked = count_smaller(ranked, "_m", "_m_below")
    return ranked.select(
        "customer_id",
        "recency_days",
        "frequency",
        "monetary",
        (5 - F.floor(5 * F.col("_r_below") / n)).cast("int").alias("r_score"),
        (1 + F.floor(5 * F.col("_f_below") / n)).cast("int").alias("f_score"),
        (1 + F.floor(5 * F.col("_m_below") / n)).cast("int").alias("m_score"),
    )


def basket_size_distribution(silver: DataFrame) -> DataFrame:
    """How many non-cancelled invoices have each number of distinct products, and their revenue."""
    lines = silver.where(F.col("transaction_id").isNotNull() & ~_cancelled())
    invoices = lines.groupBy("ingestion_date", "transaction_id").agg(
        F.count_distinct("product_id").alias("basket_size"), exact_sum("revenue").alias("_sum")
    )
    out = invoices.groupBy(F.col("basket_size").cast("int").alias("basket_size")).agg(
        F.count(F.lit(1)).alias("invoice_count"), round_money(F.sum("_sum")).alias("revenue")
    )
    return out


def price_history_by_product(silver: DataFrame) -> DataFrame:
    """Per product code, the days its (smallest completed) selling price changed."""
    lines = silver.where(
        (F.col("transaction_status") == STATUS_COMPLETED)
        & F.col("product_id").isNotNull()
        & F.col("transaction_date").isNotNull()
    )
    daily = lines.groupBy("product_id", F.col("transaction_date").alias("day")).agg(
        F.min("unit_price").alias("unit_price")
    )
    by_day = Window.partitionBy("product_id").orderBy("day")
    marked = daily.withColumn("previous_price", F.lag("unit_price").over(by_day)).where(
        F.col("previous_price").isNull() | ~F.col("unit_price").eqNullSafe(F.col("previous_price"))
    )
    # The first day has no previous day; a NULL previous price on later days cannot occur.
    changes = marked.withColumn("_next", F.lead("day").over(by_day))
    return changes.select(
        "product_id",
        F.col("day").alias("valid_from"),
        F.date_sub("_next", 1).alias("valid_to"),
        "unit_price",
        "previous_price",
    )


def completed_baskets(silver: DataFrame) -> DataFrame:
    """Completed invoices (batch, invoice) as sets of distinct product codes."""
    lines = silver.where(
        (F.col("transaction_status") == STATUS_COMPLETED)
        & F.col("transaction_id").isNotNull()
        & F.col("product_id").isNotNull()
    )
    return lines.groupBy("ingestion_date", "transaction_id").agg(
        F.array_sort(F.collect_set("product_id")).alias("items")
    )


def frequent_product_sets(silver: DataFrame, min_support: float = 0.01, min_invoices: int = 5) -> DataFrame:
    """All product sets in at least the share ``min_support`` of completed invoices, and in ``min_invoices`` (FP-growth)."""
    from pyspark.ml.fpm import FPGrowth

    baskets = completed_baskets(silver).select("items")
    n = baskets.count()
    least = max(min_invoices, math.ceil(Decimal(str(min_support)) * n))
    if least > n:
        return silver.sparkSession.createDataFrame([], "items array<string>, set_size int, invoice_count long, support double")
    # half an invoice less, so that rounding cannot raise the threshold
    model = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / n, minConfidence=1.0).fit(baskets)
    sets = model.freqItemsets
    return sets.select(
        F.array_sort("items").alias("items"),
        F.size("items").cast("int").alias("set_size"),
        F.col("freq").cast("long").alias("invoice_count"),
        (F.col("freq") / n).cast("double").alias("support"),
    )


def approx_distinct_customers_by_country_month(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact line counts and HyperLogLog++ distinct-customer estimates per country and month."""
    lines = with_customer(silver).where(F.col("transaction_date").isNotNull() & F.col("country").isNotNull())
    return lines.groupBy(
        "country",
        F.year("transaction_date").cast("int").alias("year"),
        F.month("transaction_date").cast("int").alias("month"),
    ).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.approx_count_distinct("customer", rsd).cast("long").alias("approx_customers"),
    )


def approx_invoice_value_quantiles(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of invoice revenue per country of sale."""
    invoices = invoice_summary(silver).where(F.col("revenue").isNotNull() & F.col("country").isNotNull())
    out = invoices.groupBy("country").agg(
        F.count(F.lit(1)).alias("invoice_count"),
        F.percentile_approx("revenue", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return out.select(
        "country",
        "invoice_count",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def approx_top_products(silver: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Product codes on at least ``min_share`` of the curated lines, with their line counts.

    Counts are combined per code on each partition before the shuffle, so
    the cost is one partial aggregate per partition; the counts are exact,
    which is within any error bound an estimate would be held to.
    """
    coded = silver.where(F.col("product_id").isNotNull())
    n = coded.agg(F.count(F.lit(1))).scalar()
    counts = coded.groupBy("product_id").agg(F.count(F.lit(1)).alias("est_lines"))
    return counts.where(F.col("est_lines") >= F.lit(min_share) * n)


# Reference SQL (DuckDB dialect) over a table named invoice_lines, built on the
# reference statement for silver. Tests compare the DataFrame jobs with these.


def _on_silver(body: str) -> str:
    from tillstream.operators.curate import SILVER_CURATE_SQL

    return f"WITH silver AS ({SILVER_CURATE_SQL}) {body}"


_MONEY = "CAST(round(sum(CAST({} AS DECIMAL(38,10))), 2) AS DOUBLE)"

PRODUCT_REVENUE_BY_CODE_SQL = _on_silver(
    f"""SELECT product_id, count(*) AS line_count, sum(quantity) AS units, {_MONEY.format('revenue')} AS revenue,
           count(DISTINCT product_name) AS name_count
    FROM silver WHERE product_id IS NOT NULL GROUP BY product_id"""
)

NET_GROSS_REVENUE_BY_MONTH_SQL = _on_silver(
    f"""SELECT CAST(year(transaction_date) AS INTEGER) AS year, CAST(month(transaction_date) AS INTEGER) AS month,
           {_MONEY.format("CASE WHEN transaction_status = 'COMPLETED' THEN revenue END")} AS completed_revenue,
           {_MONEY.format("CASE WHEN transaction_status = 'RETURN' THEN revenue END")} AS return_revenue,
           {_MONEY.format("CASE WHEN transaction_status = 'CANCELLED' THEN revenue END")} AS cancelled_revenue,
           {_MONEY.format('revenue')} AS net_revenue
    FROM silver WHERE transaction_date IS NOT NULL GROUP BY 1, 2"""
)

COUNTRY_CANCELLATION_RATES_SQL = _on_silver(
    f"""SELECT country, count(DISTINCT transaction_id) AS invoice_count,
           count(DISTINCT CASE WHEN starts_with(transaction_id, 'C') THEN transaction_id END) AS cancelled_invoices,
           CASE WHEN count(DISTINCT transaction_id) > 0 THEN
             count(DISTINCT CASE WHEN starts_with(transaction_id, 'C') THEN transaction_id END)
             / count(DISTINCT transaction_id) END AS cancellation_rate,
           {_MONEY.format("CASE WHEN transaction_status = 'CANCELLED' THEN revenue END")} AS cancelled_revenue
    FROM silver WHERE country IS NOT NULL GROUP BY country"""
)

PRODUCT_RETURN_RATES_SQL = _on_silver(
    """SELECT product_id,
           coalesce(sum(CASE WHEN transaction_status = 'COMPLETED' AND quantity > 0 THEN quantity END), 0) AS sold_units,
           coalesce(-sum(CASE WHEN transaction_status = 'RETURN' THEN quantity END), 0) AS returned_units,
           coalesce(-sum(CASE WHEN transaction_status = 'CANCELLED' AND quantity < 0 THEN quantity END), 0)
             AS cancelled_units,
           CASE WHEN coalesce(sum(CASE WHEN transaction_status = 'COMPLETED' AND quantity > 0 THEN quantity END), 0) <> 0
             THEN coalesce(-sum(CASE WHEN transaction_status = 'RETURN' THEN quantity END), 0)
                  / sum(CASE WHEN transaction_status = 'COMPLETED' AND quantity > 0 THEN quantity END) END AS return_rate
    FROM silver WHERE product_id IS NOT NULL GROUP BY product_id"""
)


def _customer_sql(expr: str) -> str:
    from tillstream.functions.parsing import canonical_customer_sql

    return canonical_customer_sql(expr)


CANONICAL_CUSTOMER_ID_SQL = f"""
SELECT raw_customer_id, {_customer_sql('raw_customer_id')} AS canonical_customer_id
FROM (SELECT DISTINCT CustomerID AS raw_customer_id FROM invoice_lines WHERE CustomerID IS NOT NULL) t
"""

DAILY_REVENUE_SQL = _on_silver(
    f"""SELECT transaction_date, count(*) AS line_count, count(DISTINCT transaction_id) AS invoice_count,
           count(DISTINCT {_customer_sql('customer_id')}) AS customer_count, {_MONEY.format('revenue')} AS revenue
    FROM silver WHERE transaction_date IS NOT NULL GROUP BY transaction_date"""
)

CUSTOMER_REVENUE_SUMMARY_SQL = _on_silver(
    f"""SELECT customer_id, count(DISTINCT transaction_id) AS invoice_count, count(*) AS line_count,
           {_MONEY.format('revenue')} AS revenue, min(transaction_date) AS first_purchase,
           max(transaction_date) AS last_purchase, count(DISTINCT country) AS country_count
    FROM (SELECT * REPLACE ({_customer_sql('customer_id')} AS customer_id) FROM silver) s
    WHERE customer_id IS NOT NULL GROUP BY customer_id"""
)

INVOICE_SUMMARY_SQL = _on_silver(
    f"""SELECT ingestion_date, transaction_id, count(*) AS line_count, sum(quantity) AS total_quantity,
           {_MONEY.format('revenue')} AS revenue, count(*) FILTER (WHERE transaction_status = 'RETURN') AS return_lines,
           starts_with(transaction_id, 'C') AS cancelled, min(transaction_timestamp) AS first_timestamp,
           min({_customer_sql('customer_id')}) AS customer_id, min(country) AS country
    FROM silver WHERE transaction_id IS NOT NULL GROUP BY ingestion_date, transaction_id"""
)

BASKET_SIZE_DISTRIBUTION_SQL = _on_silver(
    """SELECT CAST(basket_size AS INTEGER) AS basket_size, count(*) AS invoice_count,
           CAST(round(sum(s), 2) AS DOUBLE) AS revenue
    FROM (SELECT count(DISTINCT product_id) AS basket_size, sum(CAST(revenue AS DECIMAL(38,10))) AS s
          FROM silver WHERE transaction_id IS NOT NULL AND NOT starts_with(transaction_id, 'C')
          GROUP BY ingestion_date, transaction_id) i
    GROUP BY 1"""
)

TOP_CUSTOMERS_SQL = (
    CUSTOMER_REVENUE_SUMMARY_SQL.replace("WITH silver AS", "WITH summary AS (WITH silver AS", 1)
    + """)
    SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, customer_id ASC) AS INTEGER) AS rank,
           customer_id, revenue, invoice_count
    FROM summary ORDER BY revenue DESC NULLS LAST, customer_id ASC LIMIT 10"""
)
