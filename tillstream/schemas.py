"""Column names and schemas of the bronze, silver and warehouse tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The eight fields of a shop export, in the order the exports list them.
SOURCE_COLUMNS = (
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
    "Country",
)

# Source field -> standardized (still textual) silver field.
STANDARD_NAMES = {
    "InvoiceNo": "transaction_id",
    "StockCode": "product_id",
    "Description": "product_name",
    "Quantity": "quantity_text",
    "UnitPrice": "unit_price_text",
    "CustomerID": "customer_text",
    "InvoiceDate": "timestamp_text",
    "Country": "country",
}

STANDARD_COLUMNS = (
    "transaction_id",
    "product_id",
    "product_name",
    "quantity_text",
    "unit_price_text",
    "customer_text",
    "timestamp_text",
    "country",
    "ingestion_date",
)

TYPED_COLUMNS = (
    "transaction_id",
    "product_id",
    "product_name",
    "quantity",
    "unit_price",
    "customer_id",
    "transaction_timestamp",
    "country",
    "ingestion_date",
)

# The key a batch is deduplicated on.
LINE_KEY = ("ingestion_date", "transaction_id", "product_id")

# Survivor order of deduplication: each ascending, NULLs last.
SURVIVOR_ORDER = (
    "transaction_timestamp",
    "quantity",
    "unit_price",
    "customer_id",
    "product_name",
    "country",
)

SILVER_COLUMNS = (
    "transaction_id",
    "product_id",
    "product_name",
    "quantity",
    "unit_price",
    "customer_id",
    "transaction_timestamp",
    "country",
    "transaction_status",
    "revenue",
    "transaction_date",
    "ingestion_date",
)

FACT_COLUMNS = (
    "sales_key",
    "transaction_id",
    "date_key",
    "product_key",
    "customer_key",
    "country_key",
    "quantity",
    "unit_price",
    "revenue",
    "transaction_status",
    "ingestion_date",
)

STATUS_COMPLETED = "COMPLETED"
STATUS_CANCELLED = "CANCELLED"
STATUS_RETURN = "RETURN"

BRONZE_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in SOURCE_COLUMNS]
    + [
        T.StructField("ingestion_date", T.DateType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

SILVER_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("transaction_timestamp", T.TimestampNTZType()),
        T.StructField("country", T.StringType()),
        T.StructField("transaction_status", T.StringType()),
        T.StructField("revenue", T.DoubleType()),
        T.StructField("transaction_date", T.DateType()),
        T.StructField("ingestion_date", T.DateType()),
    ]
)

DIM_DATE_SCHEMA = T.StructType(
    [
        T.StructField("date_key", T.IntegerType()),
        T.StructField("full_date", T.DateType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("month_name", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("quarter", T.IntegerType()),
        T.StructField("day_of_week", T.IntegerType()),
        T.StructField("day_name", T.StringType()),
    ]
)

DIM_PRODUCT_SCHEMA = T.StructType(
    [
        T.StructField("product_key", T.LongType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
    ]
)

DIM_CUSTOMER_SCHEMA = T.StructType(
    [T.StructField("customer_key", T.LongType()), T.StructField("customer_id", T.StringType())]
)

DIM_COUNTRY_SCHEMA = T.StructType(
    [T.StructField("country_key", T.LongType()), T.StructField("country_name", T.StringType())]
)

FACT_SCHEMA = T.StructType(
    [
        T.StructField("sales_key", T.LongType()),
        T.StructField("transaction_id", T.StringType()),
        T.StructField("date_key", T.IntegerType()),
        T.StructField("product_key", T.LongType()),
        T.StructField("customer_key", T.LongType()),
        T.StructField("country_key", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("revenue", T.DoubleType()),
        T.StructField("transaction_status", T.StringType()),
        T.StructField("ingestion_date", T.DateType()),
    ]
)
