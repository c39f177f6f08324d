"""Star-schema dimension loads: insert members not yet present, keys never change.

All loads are set-based. Loading batches one after another in ascending
``ingestion_date`` is the same as numbering, in one pass, the members not
yet in the dimension by (first batch that has them, natural key): the
earlier batch's new members come first, and within a batch they follow the
natural key in code-point order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions import calendar_columns, canonical_customer_id
from tillstream.operators.keys import assign_sequential_keys
from tillstream.schemas import DIM_DATE_SCHEMA


def max_key(dim: DataFrame, key_col: str) -> int:
    """Largest surrogate key of a dimension or fact table (0 when empty)."""
    value = dim.agg(F.max(key_col)).first()[0]
    return int(value) if value is not None else 0


def calendar_rows(dates: DataFrame, date_col: str = "transaction_date") -> DataFrame:
    """Date dimension rows for every distinct non-NULL date of ``date_col``."""
    distinct = dates.where(F.col(date_col).isNotNull()).select(date_col).distinct()
    return distinct.select(*calendar_columns(date_col))


def load_dim_date(existing: DataFrame | None, silver: DataFrame) -> DataFrame:
    """The date dimension after adding the observed dates not yet present (no gap filling)."""
    incoming = calendar_rows(silver)
    if existing is None:
        return incoming
    new = incoming.join(existing.select("date_key"), "date_key", "left_anti")
    return existing.select(*DIM_DATE_SCHEMA.fieldNames()).unionByName(new)


def add_new_members(
    existing: DataFrame,
    candidates: DataFrame,
    natural_col: str,
    existing_natural_col: str,
    key_col: str,
    attribute_cols: tuple[str, ...] = (),
    start: int | None = None,
) -> DataFrame:
    """Members of ``candidates`` whose natural key the dimension lacks, with new keys.

    ``candidates`` has one row per non-NULL natural key with ``first_batch``
    (the batch that first carries it) and the attribute columns. Keys are
    ``max + 1, max + 2, ...`` in (first_batch, natural key) order. Matching
    is exact: no trimming or case folding. ``start`` is the largest key in
    use when the caller already knows it; otherwise it is read from ``existing``.
    """
    present = existing.where(F.col(existing_natural_col).isNotNull()).select(
        F.col(existing_natural_col).alias(natural_col)
    )
    new = candidates.join(present.distinct(), natural_col, "left_anti").checkpoint(eager=True)
    start = max_key(existing, key_col) if start is None else start
    keyed = assign_sequential_keys(new, ["first_batch", natural_col], key_col, start, rows=new.count())
    return keyed.select(key_col, F.col(natural_col).alias(existing_natural_col), *attribute_cols)


def product_candidates(silver: DataFrame, batch_col: str = "ingestion_date") -> DataFrame:
    """Per product code: first batch and the smallest non-NULL name in that batch."""
    per_batch = (
        silver.where(F.col("product_id").isNotNull())
        .groupBy("product_id", batch_col)
        .agg(F.min("product_name").alias("name"))
    )
    return per_batch.groupBy("product_id").agg(
        F.min(batch_col).alias("first_batch"),
        F.min_by("name", batch_col).alias("product_name"),
    )


def customer_candidates(silver: DataFrame, batch_col: str = "ingestion_date") -> DataFrame:
    """Per canonical customer id: the first batch that has it."""
    return (
        silver.where(F.col("customer_id").isNotNull())
        .select(canonical_customer_id("customer_id").alias("customer_id"), batch_col)
        .groupBy("customer_id")
        .agg(F.min(batch_col).alias("first_batch"))
    )


def country_candidates(silver: DataFrame, batch_col: str = "ingestion_date") -> DataFrame:
    """Per country string, taken verbatim: the first batch that has it."""
    return (
        silver.where(F.col("country").isNotNull())
        .groupBy("country")
        .agg(F.min(batch_col).alias("first_batch"))
    )


def new_products(existing: DataFrame, silver: DataFrame, start: int | None = None, batch_col: str = "ingestion_date", keep: tuple[str, ...] = ()) -> DataFrame:
    return add_new_members(
        existing, product_candidates(silver, batch_col), "product_id", "product_id", "product_key", ("product_name", *keep), start
    )


def new_customers(existing: DataFrame, silver: DataFrame, start: int | None = None, batch_col: str = "ingestion_date", keep: tuple[str, ...] = ()) -> DataFrame:
    return add_new_members(
        existing, customer_candidates(silver, batch_col), "customer_id", "customer_id", "customer_key", keep, start
    )


def new_countries(existing: DataFrame, silver: DataFrame, start: int | None = None, batch_col: str = "ingestion_date", keep: tuple[str, ...] = ()) -> DataFrame:
    return add_new_members(
        existing, country_candidates(silver, batch_col), "country", "country_name", "country_key", keep, start
    )


def load_dim_product(existing: DataFrame, silver: DataFrame) -> DataFrame:
    """The product dimension after the load: existing rows unchanged plus new codes."""
    cols = ["product_key", "product_id", "product_name"]
    return existing.select(*cols).unionByName(new_products(existing, silver))


def load_dim_customer(existing: DataFrame, silver: DataFrame) -> DataFrame:
    """The customer dimension after the load: existing rows plus new canonical ids."""
    cols = ["customer_key", "customer_id"]
    return existing.select(*cols).unionByName(new_customers(existing, silver))


def load_dim_country(existing: DataFrame, silver: DataFrame) -> DataFrame:
    """The country dimension after the load: existing rows plus new country strings."""
    cols = ["country_key", "country_name"]
    return existing.select(*cols).unionByName(new_countries(existing, silver))
