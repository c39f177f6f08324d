"""Data-quality checks and audits of the warehouse tables.

The warehouse enforces no constraints, so these audits are the only guard:
the four-check gate on facts, key uniqueness, orphan foreign keys and
repeated fact loads. Each check is one aggregation pass; only the small
result reaches the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions import date_from_key, money_sum
from tillstream.schemas import FACT_COLUMNS, STATUS_CANCELLED, STATUS_RETURN
from tillstream.sources.tables import stored

CHECK_NAMES = ("not_empty", "keys_present", "revenue_sign", "price_sign")


class QualityGateError(RuntimeError):
    """Raised when a quality check fails; names the first failed check."""


def _check(order: int, violations):
    return F.struct(
        F.lit(order).alias("check_order"),
        F.lit(CHECK_NAMES[order - 1]).alias("check_name"),
        violations.cast("long").alias("violations"),
    )


#: Counts that the four checks need; those of parts of the facts add up to those of the whole.
CHECK_COUNTS = ("fact_rows", "missing_keys", "negative_revenues", "negative_prices")


def check_counts() -> list:
    """Aggregates over facts, named as in ``CHECK_COUNTS``."""
    any_key_null = (
        F.col("date_key").isNull()
        | F.col("product_key").isNull()
        | F.col("customer_key").isNull()
        | F.col("country_key").isNull()
    )
    bad_revenue = (F.col("revenue") < 0) & ~F.col("transaction_status").isin(STATUS_RETURN, STATUS_CANCELLED)
    counts = (F.count(F.lit(1)), F.count_if(any_key_null), F.count_if(F.coalesce(bad_revenue, F.lit(False))), F.count_if(F.col("unit_price") < 0))
    return [count.alias(name) for count, name in zip(counts, CHECK_COUNTS)]


def quality_checks(facts: DataFrame) -> DataFrame:
    """The four fact checks, computed in one pass: (check_order, check_name, violations, passed)."""
    return checks_from_counts(facts.agg(*check_counts()))


def summary_checks(summary: DataFrame) -> DataFrame:
    """The four checks from stored counts of parts of the facts."""
    return checks_from_counts(summary.agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in CHECK_COUNTS]))


def checks_from_counts(counts: DataFrame, *keep: str) -> DataFrame:
    """The four check rows for each row of counts, with the columns to ``keep``."""
    checks = F.array(
        _check(1, F.when(F.col("fact_rows") == 0, 1).otherwise(0)),
        _check(2, F.col("missing_keys")),
        _check(3, F.col("negative_revenues")),
        _check(4, F.col("negative_prices")),
    )
    rows = counts.select(*keep, F.inline(checks))
    return rows.select(
        *keep,
        F.col("check_order").cast("int"),
        "check_name",
        "violations",
        (F.col("violations") == 0).alias("passed"),
    )


def enforce_quality_gate(checks: DataFrame) -> list:
    """Collect the four check rows and raise ``QualityGateError`` at the first failure."""
    rows = sorted(checks.collect(), key=lambda r: r["check_order"])
    for r in rows:
        if not r["passed"]:
            raise QualityGateError(
                f"quality check {r['check_order']} {r['check_name']} failed with {r['violations']} violations"
            )
    return rows


def _ranges_with_repeats(df: DataFrame, key: str) -> DataFrame:
    """The rows of those ranges of a whole-number key that hold a value more than once.

    A range of neighbouring keys is one bitmap. It has fewer bits set than
    rows if a key repeats, so only the bitmaps are shuffled, not all keys.
    """
    value = F.col(key).cast("long")
    bits = F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position(value)))
    ranges = df.where(value.isNotNull()).groupBy(F.bitmap_bucket_number(value).alias("key_range")).agg(F.count(F.lit(1)).alias("rows"), bits.alias("bits"))
    repeats = stored(ranges.where("rows > bits").select("key_range"), "key-ranges")
    return df.join(repeats, F.bitmap_bucket_number(value) == F.col("key_range"), "left_semi")


def key_uniqueness_audit(
    products: DataFrame, customers: DataFrame, countries: DataFrame, facts: DataFrame
) -> DataFrame:
    """Non-NULL key values that occur in two or more rows, per audited table column."""
    audited = [
        ("warehouse_products", products, "product_key"),
        ("warehouse_products", products, "product_id"),
        ("warehouse_customers", customers, "customer_key"),
        ("warehouse_customers", customers, "customer_id"),
        ("warehouse_countries", countries, "country_key"),
        ("warehouse_countries", countries, "country_name"),
        ("warehouse_facts", facts, "sales_key"),
    ]
    parts = []
    for table, df, column in audited:
        suspect = _ranges_with_repeats(df, column) if column.endswith("_key") else df
        repeated = (
            suspect.where(F.col(column).isNotNull())
            .groupBy(F.col(column).cast("string").alias("key_value"))
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1)
        )
        parts.append(
            repeated.select(
                F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "key_value", "occurrences"
            )
        )
    return reduce(DataFrame.unionByName, parts)


def orphan_key_audit(
    facts: DataFrame, products: DataFrame, customers: DataFrame, countries: DataFrame
) -> DataFrame:
    """Non-NULL fact keys with no dimension member (or no real date), with fact count and revenue."""
    stacked = facts.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(k).alias("key_name"), F.col(k).cast("long").alias("key_value"))
                    for k in ("product_key", "customer_key", "country_key", "date_key")
                ]
            )
        ),
        "revenue",
    ).where(F.col("key_value").isNotNull())
    per_value = stacked.groupBy("key_name", "key_value").agg(
        F.count(F.lit(1)).alias("fact_count"), F.sum(F.col("revenue").try_cast("decimal(38,10)")).alias("_sum")
    )
    members = reduce(
        DataFrame.unionByName,
        [
            dim.where(F.col(key).isNotNull()).select(F.lit(key).alias("key_name"), F.col(key).cast("long").alias("key_value"))
            for dim, key in ((products, "product_key"), (customers, "customer_key"), (countries, "country_key"))
        ],
    ).distinct()
    dim_orphans = per_value.where(F.col("key_name") != "date_key").join(members, ["key_name", "key_value"], "left_anti")
    date_orphans = per_value.where(
        (F.col("key_name") == "date_key") & date_from_key(F.col("key_value").try_cast("int")).isNull()
    )
    orphans = dim_orphans.unionByName(date_orphans)
    return orphans.select(
        "key_name", "key_value", "fact_count", F.round("_sum", 2).cast("double").alias("revenue")
    )


def _fact_value_columns() -> list[str]:
    return [c for c in FACT_COLUMNS if c != "sales_key"]


def fact_duplicate_loads(facts: DataFrame) -> DataFrame:
    """Groups of facts equal in every column but ``sales_key`` (NULLs equal) with two or more rows."""
    cols = _fact_value_columns()
    groups = facts.groupBy(*cols).agg(
        F.count(F.lit(1)).alias("copies"), F.min("sales_key").alias("first_sales_key")
    )
    return groups.where(F.col("copies") > 1).select(
        "ingestion_date",
        "transaction_id",
        "date_key",
        "product_key",
        "customer_key",
        "country_key",
        "quantity",
        "unit_price",
        "revenue",
        "transaction_status",
        "copies",
        "first_sales_key",
        ((F.col("copies") - 1) * F.col("revenue")).cast("double").alias("excess_revenue"),
    )


def fact_duplicate_cleanup(facts: DataFrame) -> DataFrame:
    """The fact table with each duplicate group reduced to its row with the smallest ``sales_key``.

    Equal hashes tell which batches may hold duplicates. Only those are
    regrouped; all other facts pass as they are.
    """
    cols = _fact_value_columns()
    hashed = facts.select("ingestion_date", F.xxhash64(*cols).alias("hash"))
    suspect = stored(hashed.groupBy("ingestion_date", "hash").count().where("count > 1").select("ingestion_date").distinct(), "suspect-batches")
    in_suspect = F.col("ingestion_date").eqNullSafe(F.col("suspect_date"))
    dates = suspect.select(F.col("ingestion_date").alias("suspect_date"))
    kept = facts.join(dates, in_suspect, "left_semi").groupBy(*cols).agg(F.min("sales_key").alias("sales_key"))
    return facts.join(dates, in_suspect, "left_anti").select(*FACT_COLUMNS).unionByName(kept.select(*FACT_COLUMNS))


def duplicated_batches(facts: DataFrame) -> DataFrame:
    """The ingestion dates that hold at least one duplicate fact group."""
    return fact_duplicate_loads(facts).select("ingestion_date").distinct()


def revenue_total(facts: DataFrame) -> DataFrame:
    """One-row net revenue, used by cleanup invariants."""
    return facts.agg(money_sum("revenue").alias("total_revenue"))


# Reference SQL (DuckDB dialect) over tables registered under their own names.

QUALITY_GATE_SQL = """
WITH c AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE date_key IS NULL OR product_key IS NULL OR customer_key IS NULL
                          OR country_key IS NULL) AS keys_present,
         count(*) FILTER (WHERE revenue < 0 AND transaction_status NOT IN ('RETURN', 'CANCELLED')) AS revenue_sign,
         count(*) FILTER (WHERE unit_price < 0) AS price_sign
  FROM warehouse_facts
)
SELECT 1 AS check_order, 'not_empty' AS check_name, CAST(CASE WHEN n = 0 THEN 1 ELSE 0 END AS BIGINT) AS violations,
       n > 0 AS passed FROM c
UNION ALL SELECT 2, 'keys_present', keys_present, keys_present = 0 FROM c
UNION ALL SELECT 3, 'revenue_sign', revenue_sign, revenue_sign = 0 FROM c
UNION ALL SELECT 4, 'price_sign', price_sign, price_sign = 0 FROM c
"""

FACT_DUPLICATE_LOADS_SQL = """
SELECT ingestion_date, transaction_id, date_key, product_key, customer_key, country_key, quantity, unit_price,
       revenue, transaction_status, count(*) AS copies, min(sales_key) AS first_sales_key,
       (count(*) - 1) * revenue AS excess_revenue
FROM warehouse_facts
GROUP BY ingestion_date, transaction_id, date_key, product_key, customer_key, country_key, quantity, unit_price,
         revenue, transaction_status
HAVING count(*) > 1
"""

KEY_UNIQUENESS_AUDIT_SQL = """
SELECT table_name, column_name, key_value, count(*) AS occurrences FROM (
  SELECT 'warehouse_products' AS table_name, 'product_key' AS column_name, CAST(product_key AS VARCHAR) AS key_value FROM warehouse_products
  UNION ALL SELECT 'warehouse_products', 'product_id', product_id FROM warehouse_products
  UNION ALL SELECT 'warehouse_customers', 'customer_key', CAST(customer_key AS VARCHAR) FROM warehouse_customers
  UNION ALL SELECT 'warehouse_customers', 'customer_id', customer_id FROM warehouse_customers
  UNION ALL SELECT 'warehouse_countries', 'country_key', CAST(country_key AS VARCHAR) FROM warehouse_countries
  UNION ALL SELECT 'warehouse_countries', 'country_name', country_name FROM warehouse_countries
  UNION ALL SELECT 'warehouse_facts', 'sales_key', CAST(sales_key AS VARCHAR) FROM warehouse_facts
) t
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
"""
