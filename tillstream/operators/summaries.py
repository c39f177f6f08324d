"""Small summaries of facts from which revenue reports and quality checks are answered.

A summary has one row per month, product, country and status of a set of
facts, with exact partial results. Summaries of different sets add up, so a
warehouse keeps one per batch, replaces it when the batch is reloaded, and
never reads all facts for a report.

The columns are named like those of facts, with ``date_key`` as the first day
of the month (NULL without a real date) and ``revenue`` as a partial sum. The
reports on total, country, monthly and product revenue therefore take a summary
in place of facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstream.functions import date_from_key, date_key, exact_sum, round_money
from tillstream.operators.quality import CHECK_COUNTS, check_counts

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("date_key", T.IntegerType()),
        T.StructField("product_key", T.LongType()),
        T.StructField("country_key", T.LongType()),
        T.StructField("transaction_status", T.StringType()),
        T.StructField("revenue", T.DecimalType(38, 10)),
        *[T.StructField(name, T.LongType()) for name in CHECK_COUNTS],
        T.StructField("ingestion_date", T.DateType()),
    ]
)


def summarise_facts(facts: DataFrame) -> DataFrame:
    """The summary of ``facts``, per batch."""
    month = date_key(F.trunc(date_from_key("date_key"), "month"))
    groups = facts.groupBy("ingestion_date", month.alias("month_key"), "product_key", "country_key", "transaction_status")
    summed = groups.agg(exact_sum("revenue").alias("sum"), *check_counts())
    return summed.withColumnsRenamed({"month_key": "date_key", "sum": "revenue"}).select(*SUMMARY_SCHEMA.fieldNames())


def status_breakdown(summary: DataFrame) -> DataFrame:
    """Line count and net revenue per transaction status, highest revenue first."""
    out = summary.groupBy("transaction_status").agg(
        F.sum("fact_rows").alias("transaction_count"), round_money(F.sum("revenue")).alias("total_revenue")
    )
    return out.orderBy(F.desc_nulls_last("total_revenue"), F.asc_nulls_last("transaction_status"))


def month_figures(summary: DataFrame) -> DataFrame:
    """(month, lines, revenue) of the facts with a real date."""
    dated = summary.where(F.col("date_key").isNotNull())
    return dated.groupBy(date_from_key("date_key").alias("month")).agg(
        F.sum("fact_rows").alias("lines"), round_money(F.sum("revenue")).alias("revenue")
    )


def restated_months(before: DataFrame, after: DataFrame) -> DataFrame:
    """Months whose figures differ between two summaries, with the figures of both (no lines: no revenue)."""
    old, new = (
        month_figures(summary).select("month", F.col("lines").alias(f"{name}_lines"), F.col("revenue").alias(f"{name}_revenue"))
        for name, summary in (("old", before), ("new", after))
    )
    none = F.lit(0).cast("long")
    both = old.join(new, "month", "full").select(
        "month", F.coalesce("old_lines", none).alias("old_lines"), F.coalesce("new_lines", none).alias("new_lines"), "old_revenue", "new_revenue"
    )
    return both.where("old_lines <> new_lines OR NOT old_revenue <=> new_revenue")
