"""Fact load: resolve silver lines to dimension keys and number the new facts.

The lookups are three equi-joins, not point queries for each line. The members
to look up are stored first: Spark broadcasts them if their measured size is
under the broadcast threshold. Otherwise it sort-merge joins them and splits
skewed keys (one wholesale customer, one dominant country) across tasks, which
it can do only if a join's other side is not aggregated in the same step.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions import canonical_customer_id, date_key
from tillstream.operators.keys import assign_sequential_keys
from tillstream.schemas import FACT_COLUMNS
from tillstream.sources.tables import stored


def member_lookup(dim: DataFrame, natural_col: str, key_col: str, as_col: str) -> DataFrame:
    """Natural key -> surrogate key; NULL members never match, repeated codes take the smallest key."""
    return (
        dim.where(F.col(natural_col).isNotNull())
        .groupBy(F.col(natural_col).alias(as_col))
        .agg(F.min(key_col).alias(key_col))
    )


def resolve_line_keys(
    silver: DataFrame, products: DataFrame, customers: DataFrame, countries: DataFrame
) -> DataFrame:
    """Silver lines with ``product_key``, ``customer_key`` and ``country_key`` (NULL when unmatched)."""
    looked_up = [
        (products, "product_id", "product_key", "product_id"), (customers, "customer_id", "customer_key", "_customer"),
        (countries, "country_name", "country_key", "country"),
    ]
    members = [
        member_lookup(dim, natural, key, "member").select(F.lit(key).alias("kind"), "member", F.col(key).alias("key")) for dim, natural, key, _ in looked_up
    ]
    known = stored(reduce(DataFrame.unionByName, members), "members")
    lines = silver.withColumn("_customer", canonical_customer_id("customer_id"))
    for _, _, key, column in looked_up:
        lines = lines.join(known.where(F.col("kind") == key).select(F.col("member").alias(column), F.col("key").alias(key)), column, "left")
    return lines


def line_key_resolution(
    silver: DataFrame, products: DataFrame, customers: DataFrame, countries: DataFrame
) -> DataFrame:
    """Each silver line with its three member keys and whether all resolved."""
    resolved = resolve_line_keys(silver, products, customers, countries)
    return resolved.select(
        "ingestion_date",
        "transaction_id",
        "product_id",
        "product_key",
        "customer_key",
        "country_key",
        (
            F.col("product_key").isNotNull()
            & F.col("customer_key").isNotNull()
            & F.col("country_key").isNotNull()
        ).alias("resolved"),
    )


def _loads(resolved: DataFrame):
    return (
        F.col("product_key").isNotNull()
        & F.col("customer_key").isNotNull()
        & F.col("country_key").isNotNull()
        & F.col("transaction_date").isNotNull()
    )


def unresolved_reason():
    """First reason a resolved line loads no fact."""
    return (
        F.when(F.col("product_key").isNull(), F.lit("no_product"))
        .when(F.col("customer_key").isNull(), F.lit("no_customer"))
        .when(F.col("country_key").isNull(), F.lit("no_country"))
        .when(F.col("transaction_date").isNull(), F.lit("no_date"))
    )


def unresolved_from(resolved: DataFrame, extra_cols: tuple[str, ...] = ()) -> DataFrame:
    return resolved.where(~_loads(resolved)).select(
        "ingestion_date",
        "transaction_id",
        "product_id",
        "customer_id",
        "country",
        "transaction_date",
        unresolved_reason().alias("reason"),
        *extra_cols,
    )


def unresolved_lines(
    silver: DataFrame, products: DataFrame, customers: DataFrame, countries: DataFrame
) -> DataFrame:
    """Silver lines that produce no fact, with the first reason."""
    return unresolved_from(resolve_line_keys(silver, products, customers, countries))


def fact_candidates(resolved: DataFrame, extra_cols: tuple[str, ...] = ()) -> DataFrame:
    """Resolved lines that load, shaped as facts without ``sales_key``."""
    return resolved.where(_loads(resolved)).select(
        "transaction_id",
        "product_id",
        date_key("transaction_date").alias("date_key"),
        "product_key",
        "customer_key",
        "country_key",
        "quantity",
        "unit_price",
        "revenue",
        "transaction_status",
        "ingestion_date",
        *extra_cols,
    )


def number_facts(candidates: DataFrame, start: int, extra_cols: tuple[str, ...] = (), rows: int | None = None) -> DataFrame:
    """``sales_key`` = start + 1, ... by (ingestion_date, transaction_id, product_id), NULLs first."""
    keyed = assign_sequential_keys(
        candidates, ["ingestion_date", "transaction_id", "product_id"], "sales_key", start, rows=rows
    )
    return keyed.select(*FACT_COLUMNS, *extra_cols)


def build_facts(
    silver: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    countries: DataFrame,
    start: int,
) -> DataFrame:
    """New line-level facts of the silver lines, keyed after ``start``."""
    resolved = resolve_line_keys(silver, products, customers, countries)
    return number_facts(fact_candidates(resolved), start)
