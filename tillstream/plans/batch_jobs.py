"""Batch jobs over the stored tables: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds one Parquet table per name (``invoice_lines.parquet``,
``warehouse_facts.parquet``, ...). Bronze lines are ``invoice_lines``; the
existing warehouse is ``warehouse_products``, ``warehouse_customers``,
``warehouse_countries`` and ``warehouse_facts``. Jobs that need silver curate
it from bronze in the same plan, so Catalyst prunes every column the job
does not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions import canonical_customer_id
from tillstream.operators import (
    abc_classes, audits, curate, dimensions, facts, forecast, product_groups, product_history, quality, recommendations, reports,
    reversals, sales, segments,
)
from tillstream.sources.tables import read_table


def _bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "invoice_lines")


def _silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return curate.curate_silver(_bronze(spark, data_dir))


def _dims(spark: SparkSession, data_dir: str):
    return (
        read_table(spark, data_dir, "warehouse_products"),
        read_table(spark, data_dir, "warehouse_customers"),
        read_table(spark, data_dir, "warehouse_countries"),
    )


def _facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "warehouse_facts")


# --- curation -----------------------------------------------------------------


def standardize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return curate.standardize_lines(_bronze(spark, data_dir))


def coerce_line_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return curate.coerce_line_types(curate.standardize_lines(_bronze(spark, data_dir)))


def valid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return curate.filter_valid_lines(coerce_line_types(spark, data_dir))


def dedup_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return curate.dedup_invoice_lines(valid_lines(spark, data_dir))


def classify_transaction_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return curate.classify_transaction_status(dedup_invoice_lines(spark, data_dir))


def derive_line_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return curate.derive_line_measures(classify_transaction_status(spark, data_dir))


def silver_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _silver(spark, data_dir)


def canonical_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw customer id of the bronze lines and its canonical form."""
    raw = _bronze(spark, data_dir).where(F.col("CustomerID").isNotNull()).select(
        F.col("CustomerID").alias("raw_customer_id")
    ).distinct()
    return raw.select("raw_customer_id", canonical_customer_id("raw_customer_id").alias("canonical_customer_id"))


# --- audits of curation ---------------------------------------------------------


def duplicate_lines_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.duplicate_lines_report(valid_lines(spark, data_dir))


def row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    bronze = _bronze(spark, data_dir)
    silver = curate.curate_silver(bronze).checkpoint(eager=True)
    products, customers, countries = _dims(spark, data_dir)
    loaded = _loaded_dims(silver, products, customers, countries)
    unresolved = facts.unresolved_lines(silver, *loaded)
    return audits.row_accounting(bronze, silver, unresolved)


def batch_completeness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.batch_completeness_audit(
        read_table(spark, data_dir, "load_runs"), read_table(spark, data_dir, "export_files"), _bronze(spark, data_dir)
    )


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.bronze_column_profile(_bronze(spark, data_dir))


def product_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.product_name_variants(_silver(spark, data_dir))


def resent_lines_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.resent_lines_audit(_silver(spark, data_dir))


def late_lines_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.late_lines_report(_silver(spark, data_dir))


def dimension_name_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    products, _, _ = _dims(spark, data_dir)
    return audits.dimension_name_drift(products, _silver(spark, data_dir))


def country_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.country_spelling_variants(_silver(spark, data_dir))


# --- warehouse loads --------------------------------------------------------------


def _loaded_dims(silver: DataFrame, products: DataFrame, customers: DataFrame, countries: DataFrame):
    """The three dimensions after loading every silver batch (new keys are numbered once, on a checkpoint)."""
    return (
        dimensions.load_dim_product(products, silver),
        dimensions.load_dim_customer(customers, silver),
        dimensions.load_dim_country(countries, silver),
    )


def dim_date_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.load_dim_date(None, _silver(spark, data_dir))


def dim_product_load(spark: SparkSession, data_dir: str) -> DataFrame:
    products, _, _ = _dims(spark, data_dir)
    return dimensions.load_dim_product(products, _silver(spark, data_dir))


def dim_product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every name of each product code with the batches it was valid for, and the code's key."""
    products, _, _ = _dims(spark, data_dir)
    silver = _silver_checkpointed(spark, data_dir, "product_id", "product_name", "ingestion_date")
    versions = product_history.product_versions(products, silver)
    return product_history.dim_product_history(versions, dimensions.load_dim_product(products, silver))


def product_master_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of product codes that stand for one product, from all lines and the product dimension."""
    silver = _silver_checkpointed(spark, data_dir, "product_id", "product_name", "revenue")
    names = ["product_id", "product_name"]
    return product_groups.product_master_groups(silver.select(*names).unionByName(_dims(spark, data_dir)[0].select(*names)), silver)


def dim_customer_load(spark: SparkSession, data_dir: str) -> DataFrame:
    _, customers, _ = _dims(spark, data_dir)
    return dimensions.load_dim_customer(customers, _silver(spark, data_dir))


def dim_country_load(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, countries = _dims(spark, data_dir)
    return dimensions.load_dim_country(countries, _silver(spark, data_dir))


def _silver_checkpointed(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Silver lines, read more than once by the job: the named columns (default: all)."""
    return _silver(spark, data_dir).select(*(columns or "*")).checkpoint(eager=True)


def line_key_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.line_key_resolution(_silver(spark, data_dir), *_dims(spark, data_dir))


def unresolved_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    silver = _silver_checkpointed(spark, data_dir)
    return facts.unresolved_lines(silver, *_loaded_dims(silver, *_dims(spark, data_dir)))


def fact_sales_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """New facts of every silver batch, keyed after the existing facts."""
    silver = _silver_checkpointed(spark, data_dir)
    loaded = _loaded_dims(silver, *_dims(spark, data_dir))
    start = dimensions.max_key(_facts(spark, data_dir), "sales_key")
    return facts.build_facts(silver, *loaded, start)


# --- quality ----------------------------------------------------------------------


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quality_checks(_facts(spark, data_dir))


def key_uniqueness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.key_uniqueness_audit(*_dims(spark, data_dir), _facts(spark, data_dir))


def orphan_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.orphan_key_audit(_facts(spark, data_dir), *_dims(spark, data_dir))


def fact_duplicate_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.fact_duplicate_loads(_facts(spark, data_dir))


def fact_duplicate_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.fact_duplicate_cleanup(_facts(spark, data_dir))


# --- reports over the fact table ---------------------------------------------------


def report_total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.total_revenue(_facts(spark, data_dir))


def report_revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_by_country(_facts(spark, data_dir), _dims(spark, data_dir)[2])


def report_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_revenue(_facts(spark, data_dir))


def report_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_products(_facts(spark, data_dir), _dims(spark, data_dir)[0])


def report_status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.status_breakdown(_facts(spark, data_dir))


def revenue_by_country_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_by_country_month(_facts(spark, data_dir), _dims(spark, data_dir)[2])


def revenue_rollup_country_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_rollup_country_month(_facts(spark, data_dir), _dims(spark, data_dir)[2])


def revenue_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_by_quarter(_facts(spark, data_dir))


def revenue_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_by_weekday(_facts(spark, data_dir))


def month_over_month_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.month_over_month_growth(_facts(spark, data_dir))


def running_revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.running_revenue_by_country(_facts(spark, data_dir), _dims(spark, data_dir)[2])


# --- sales analytics over silver -------------------------------------------------


def invoice_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.invoice_summary(_silver(spark, data_dir))


def customer_revenue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.customer_revenue_summary(_silver(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.top_customers(_silver(spark, data_dir))


def product_revenue_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.product_revenue_by_code(_silver(spark, data_dir))


def product_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.product_return_rates(_silver(spark, data_dir))


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.daily_revenue(_silver(spark, data_dir))


def country_cancellation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.country_cancellation_rates(_silver(spark, data_dir))


def net_gross_revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.net_gross_revenue_by_month(_silver(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.customer_cohort_retention(_silver(spark, data_dir))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = ["customer_id", "transaction_id", "transaction_date", "revenue"]
    return sales.rfm_scores(_silver_checkpointed(spark, data_dir, *columns))


def basket_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.basket_size_distribution(_silver(spark, data_dir))


def price_history_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.price_history_by_product(_silver(spark, data_dir))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = ["ingestion_date", "transaction_id", "product_id", "transaction_status"]
    return sales.frequent_product_sets(_silver_checkpointed(spark, data_dir, *columns))


def approx_distinct_customers_by_country_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.approx_distinct_customers_by_country_month(_silver(spark, data_dir))


def approx_invoice_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.approx_invoice_value_quantiles(_silver(spark, data_dir))


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.approx_top_products(_silver_checkpointed(spark, data_dir, "product_id"))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return abc_classes.product_abc_classes(_silver(spark, data_dir))


def reversals_to_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return reversals.reversals_to_sales(_silver(spark, data_dir))


def customer_segments_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.customer_segments(_silver_checkpointed(spark, data_dir))


def weekly_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.weekly_demand_forecast(_silver_checkpointed(spark, data_dir))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = ["customer_id", "product_id", "quantity", "transaction_status", "transaction_date"]
    return recommendations.product_recommendations(_silver_checkpointed(spark, data_dir, *columns))
