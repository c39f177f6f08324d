"""Bronze to silver: standardize, type, filter, deduplicate, classify and measure lines.

Each step is a ``DataFrame -> DataFrame`` function, and ``curate_silver``
chains them in the order that defines silver: the validity filter runs
before deduplication, because it changes which line survives.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions import (
    date_key,
    null_if_blank,
    parse_local_timestamp,
    parse_price,
    parse_quantity,
    trim_spaces,
)
from tillstream.schemas import (
    LINE_KEY,
    SILVER_COLUMNS,
    STANDARD_COLUMNS,
    STANDARD_NAMES,
    STATUS_CANCELLED,
    STATUS_COMPLETED,
    STATUS_RETURN,
    SURVIVOR_ORDER,
    TYPED_COLUMNS,
)


def standardize_lines(bronze: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rename the eight source fields to silver names and drop lineage, except for the columns to ``keep``.

    Values stay text and are copied byte for byte, except that empty text
    becomes NULL (a landed CSV cannot tell the two apart).
    """
    renamed = [null_if_blank(F.col(src)).alias(dst) for src, dst in STANDARD_NAMES.items()]
    return bronze.select(*renamed, F.col("ingestion_date"), *keep).select(*STANDARD_COLUMNS, *keep)


def coerce_line_types(standard: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Type quantity, price, customer and time; unparseable values become NULL."""
    return standard.select(
        "transaction_id",
        "product_id",
        "product_name",
        parse_quantity("quantity_text").alias("quantity"),
        parse_price("unit_price_text").alias("unit_price"),
        trim_spaces("customer_text").alias("customer_id"),
        parse_local_timestamp("timestamp_text").alias("transaction_timestamp"),
        "country",
        "ingestion_date",
        *keep,
    )


def valid_line_condition():
    """The curation filter: a positive price and a customer id (empty text counts as one)."""
    return (F.col("unit_price") > 0) & F.col("customer_id").isNotNull()


def filter_valid_lines(typed: DataFrame) -> DataFrame:
    """Keep lines with a positive price and a customer id; nothing else is tested."""
    return typed.where(valid_line_condition())


def survivor_rank():
    """Struct whose minimum is the surviving line: each order column ascending, NULLs last."""
    parts = []
    for i, c in enumerate(SURVIVOR_ORDER):
        parts += [F.col(c).isNull().alias(f"_null{i}"), F.col(c).alias(c)]
    return F.struct(*parts)


def dedup_invoice_lines(valid: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One line per (batch, invoice, product code): the first in survivor order.

    Columns to ``keep`` divide a date's lines into further batches.

    Discarded lines are dropped, not summed. Implemented as a ``min`` over a
    struct, so Spark combines partial results before the shuffle and a
    group with many repeated lines never has to be sorted in one task.
    """
    best = valid.groupBy(*LINE_KEY, *keep).agg(F.min(survivor_rank()).alias("_best"))
    fields = {c: F.col("_best").getField(c).alias(c) for c in SURVIVOR_ORDER}
    cols = [fields.get(c, F.col(c)) for c in TYPED_COLUMNS]
    return best.select(*cols, *keep)


def same_line_key(prefix: str = "_"):
    """Whether a line's key equals that of a joined row, whose key columns have ``prefix``; NULLs are equal."""
    return reduce(and_, [F.col(c).eqNullSafe(F.col(f"{prefix}{c}")) for c in LINE_KEY])


def transaction_status(transaction_id="transaction_id", quantity="quantity"):
    """CANCELLED for an upper-case 'C' prefix, else RETURN for negative quantity, else COMPLETED."""
    tid = F.col(transaction_id) if isinstance(transaction_id, str) else transaction_id
    qty = F.col(quantity) if isinstance(quantity, str) else quantity
    return (
        F.when(tid.startswith("C"), F.lit(STATUS_CANCELLED))
        .when(qty < 0, F.lit(STATUS_RETURN))
        .otherwise(F.lit(STATUS_COMPLETED))
    )


def classify_transaction_status(lines: DataFrame) -> DataFrame:
    """Add ``transaction_status`` from the invoice number and quantity."""
    return lines.withColumn("transaction_status", transaction_status())


def derive_line_measures(lines: DataFrame) -> DataFrame:
    """Add signed revenue, business date and integer date key."""
    return lines.withColumns(
        {
            "revenue": (F.col("quantity") * F.col("unit_price")).cast("double"),
            "transaction_date": F.to_date("transaction_timestamp"),
        }
    ).withColumn("date_key", date_key("transaction_date"))


def curate_silver(bronze: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The whole curation chain from bronze lines to silver lines; columns to ``keep`` are part of a batch's identity."""
    return silver_from_typed(bronze.transform(standardize_lines, keep).transform(coerce_line_types, keep), keep)


def silver_from_typed(typed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The curation chain from lines that have their types already."""
    lines = (
        typed.transform(filter_valid_lines)
        .transform(dedup_invoice_lines, keep)
        .transform(classify_transaction_status)
        .transform(derive_line_measures)
    )
    return lines.select(*SILVER_COLUMNS, *keep)


def typed_bronze(bronze: DataFrame) -> DataFrame:
    """Bronze rows as ``raw_<field>`` text next to the typed silver fields and the lineage.

    Used by audits that must report the raw line (quarantine, profiles).
    Spark column names are case-insensitive, so the raw fields get a prefix
    to keep ``Quantity`` apart from ``quantity``.
    """
    std = {dst: null_if_blank(F.col(src)) for src, dst in STANDARD_NAMES.items()}
    return bronze.select(
        *[F.col(src).alias(f"raw_{src}") for src in STANDARD_NAMES],
        "ingestion_date",
        "source_file",
        std["transaction_id"].alias("transaction_id"),
        std["product_id"].alias("product_id"),
        std["product_name"].alias("product_name"),
        parse_quantity(std["quantity_text"]).alias("quantity"),
        parse_price(std["unit_price_text"]).alias("unit_price"),
        trim_spaces(std["customer_text"]).alias("customer_id"),
        parse_local_timestamp(std["timestamp_text"]).alias("transaction_timestamp"),
        std["country"].alias("country"),
    )


# Reference SQL (DuckDB dialect) for silver over a table named invoice_lines:
# the same rules written as one statement, used by the tests as a second opinion.
_WS = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"
_NUMBER = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"
_ISO_TIME = r"'[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?'"

_STANDARD_SQL = """
  SELECT NULLIF(InvoiceNo, '') AS transaction_id, NULLIF(StockCode, '') AS product_id,
         NULLIF(Description, '') AS product_name, NULLIF(Quantity, '') AS quantity_text,
         NULLIF(UnitPrice, '') AS unit_price_text, NULLIF(CustomerID, '') AS customer_text,
         NULLIF(InvoiceDate, '') AS timestamp_text, NULLIF(Country, '') AS country, ingestion_date
  FROM invoice_lines"""

_TYPED_SQL = f"""
  SELECT transaction_id, product_id, product_name,
         CASE WHEN regexp_full_match(trim(quantity_text, {_WS}), {_NUMBER})
              THEN TRY_CAST(trunc(TRY_CAST(trim(quantity_text, {_WS}) AS DOUBLE)) AS INTEGER) END AS quantity,
         CASE WHEN regexp_full_match(trim(unit_price_text, {_WS}), {_NUMBER})
                   AND isfinite(TRY_CAST(trim(unit_price_text, {_WS}) AS DOUBLE))
              THEN TRY_CAST(trim(unit_price_text, {_WS}) AS DOUBLE) END AS unit_price,
         trim(customer_text, ' ') AS customer_id,
         CASE WHEN regexp_full_match(timestamp_text, {_ISO_TIME}) THEN TRY_CAST(timestamp_text AS TIMESTAMP) END
           AS transaction_timestamp,
         country, ingestion_date
  FROM std"""

_VALID_SQL = "SELECT * FROM typed WHERE unit_price > 0 AND customer_id IS NOT NULL"

_DEDUP_SQL = """
  SELECT transaction_id, product_id, product_name, quantity, unit_price, customer_id, transaction_timestamp, country,
         ingestion_date
  FROM (SELECT *, row_number() OVER (
                    PARTITION BY ingestion_date, transaction_id, product_id
                    ORDER BY transaction_timestamp ASC NULLS LAST, quantity ASC NULLS LAST, unit_price ASC NULLS LAST,
                             customer_id ASC NULLS LAST, product_name ASC NULLS LAST, country ASC NULLS LAST) AS rn
        FROM valid) ranked
  WHERE rn = 1"""

_MEASURED_SQL = """
  SELECT *,
         CASE WHEN starts_with(transaction_id, 'C') THEN 'CANCELLED' WHEN quantity < 0 THEN 'RETURN'
              ELSE 'COMPLETED' END AS transaction_status,
         quantity * unit_price AS revenue,
         CAST(transaction_timestamp AS DATE) AS transaction_date,
         CAST(year(transaction_timestamp) * 10000 + month(transaction_timestamp) * 100 + day(transaction_timestamp)
              AS INTEGER) AS date_key
  FROM dedup"""

_CHAIN = f"WITH std AS ({_STANDARD_SQL}), typed AS ({_TYPED_SQL}), valid AS ({_VALID_SQL}), dedup AS ({_DEDUP_SQL}), measured AS ({_MEASURED_SQL})"

STANDARDIZE_LINES_SQL = f"{_CHAIN} SELECT * FROM std"
COERCE_LINE_TYPES_SQL = f"{_CHAIN} SELECT * FROM typed"
FILTER_VALID_LINES_SQL = f"{_CHAIN} SELECT * FROM valid"
DEDUP_INVOICE_LINES_SQL = f"{_CHAIN} SELECT * FROM dedup"
DERIVE_LINE_MEASURES_SQL = (
    f"{_CHAIN} SELECT transaction_id, product_id, product_name, quantity, unit_price, customer_id, "
    "transaction_timestamp, country, ingestion_date, transaction_status, revenue, transaction_date, date_key FROM measured"
)
SILVER_CURATE_SQL = (
    f"{_CHAIN} SELECT transaction_id, product_id, product_name, quantity, unit_price, customer_id, "
    "transaction_timestamp, country, transaction_status, revenue, transaction_date, ingestion_date FROM measured"
)
