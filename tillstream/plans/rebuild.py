"""A new warehouse from everything that the shops have delivered.

An existing warehouse may hold facts of files that were corrected since, and
lines that shops sent again in later batches. The rebuild reads each file's
last acceptable delivery, counts a line that was sent again once, and numbers
all dimension members and facts anew. It writes below a folder of its own:

* ``dim_date``, ``dim_product``, ``dim_customer``, ``dim_country``, ``fact_sales``,
* ``rejected_deliveries`` (deliveries that could not be read, or lack columns),
* ``lines_without_fact`` with the reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.operators import curate, dimensions, facts, quality
from tillstream.plans.corrections import write_batches
from tillstream.schemas import BRONZE_SCHEMA, DIM_COUNTRY_SCHEMA, DIM_CUSTOMER_SCHEMA, DIM_PRODUCT_SCHEMA, FACT_COLUMNS
from tillstream.sources.bronze import bronze_lines
from tillstream.sources.exports import column_contract_check, export_format_dispatch
from tillstream.sources.tables import read_table, stored, work_root

_FILE = ["ingestion_date", "source_file"]


def last_deliveries(bronze: DataFrame, exports: DataFrame, redeliveries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The lines of each file's last acceptable delivery, and the deliveries that were rejected.

    A file is a batch date and a name. Its lines in ``bronze`` are its oldest
    delivery, the one in ``exports`` follows, and ``redeliveries`` come last in
    order of arrival.
    """
    first = exports.select("file_name", "batch_date", "received_at", "content", F.lit(0).alias("again"), F.lit(0).cast("long").alias("delivery_id"))
    later = redeliveries.select("file_name", "batch_date", "received_at", "content", F.lit(1).alias("again"), "delivery_id")
    deliveries = first.unionByName(later).where("file_name IS NOT NULL AND batch_date IS NOT NULL")
    # one name for each delivery keeps deliveries of one file apart; its suffix still tells the format
    named = deliveries.withColumn("delivery", F.concat_ws("/", "batch_date", "again", "delivery_id", "file_name"))
    files = named.select(F.col("delivery").alias("file_name"), "batch_date", "content")
    contract = stored(column_contract_check(files).drop("header"), "contract")
    passed = contract.where("passed").select(F.col("file_name").alias("delivery")).distinct()
    order = F.struct("again", "received_at", "delivery_id")
    last = stored(
        named.join(passed, "delivery", "left_semi")
        .groupBy(F.col("batch_date").alias("ingestion_date"), F.col("file_name").alias("source_file"))
        .agg(F.max_by("delivery", order).alias("delivery")),
        "last-deliveries",
    )
    chosen = files.join(last.select(F.col("delivery").alias("file_name")), "file_name", "left_semi")
    columns = BRONZE_SCHEMA.fieldNames()
    lines = bronze.select(*columns).join(last, _FILE, "left_anti").unionByName(bronze_lines(chosen, contract).select(*columns))

    formats = export_format_dispatch(files).select(F.col("file_name").alias("delivery"), "reason")
    judged = named.drop("content").join(formats, "delivery").join(passed, "delivery", "left_anti")
    reason = F.coalesce("reason", F.lit("damaged_or_missing_columns"))
    return lines, judged.select("batch_date", "file_name", "received_at", "delivery_id", reason.alias("reason"))


def lines_with_reason(silver: DataFrame) -> DataFrame:
    """``silver`` with the ``reason`` why a line gives no fact: a missing value, or a later batch that holds it again."""
    complete = F.col("product_id").isNotNull() & F.col("country").isNotNull() & F.col("transaction_date").isNotNull()
    latest = (
        silver.where(complete & F.col("transaction_id").isNotNull())
        .groupBy("transaction_id", "product_id").agg(F.max("ingestion_date").alias("latest"))
    )
    reason = (
        F.when(F.col("product_id").isNull(), "no_product")
        .when(F.col("country").isNull(), "no_country")
        .when(F.col("transaction_date").isNull(), "no_date")
        .when(F.col("latest") > F.coalesce("ingestion_date", F.lit("0001-01-01").cast("date")), "sent_again")
    )
    return silver.join(latest, ["transaction_id", "product_id"], "left").withColumn("reason", reason).drop("latest")


def rebuild_warehouse(bronze: DataFrame, exports: DataFrame, redeliveries: DataFrame, root: str) -> DataFrame:
    """Build all tables under ``root`` and return the facts with their natural values beside the keys.

    Raises ``QualityGateError`` if the new facts fail a check; the tables then stay for inspection.
    """
    spark = bronze.sparkSession
    lines, rejected = last_deliveries(bronze, exports, redeliveries)
    rejected.write.parquet(f"{root}/rejected_deliveries")
    judged = stored(lines_with_reason(stored(curate.curate_silver(lines), "curated")), "judged-lines")
    judged.where("reason IS NOT NULL").write.parquet(f"{root}/lines_without_fact")
    silver = judged.where("reason IS NULL").drop("reason")

    dimensions.load_dim_date(None, silver).write.parquet(f"{root}/dim_date")
    members = []
    for name, load, schema in (
        ("dim_product", dimensions.load_dim_product, DIM_PRODUCT_SCHEMA),
        ("dim_customer", dimensions.load_dim_customer, DIM_CUSTOMER_SCHEMA),
        ("dim_country", dimensions.load_dim_country, DIM_COUNTRY_SCHEMA),
    ):
        load(spark.createDataFrame([], schema), silver).write.parquet(f"{root}/{name}")
        members.append(spark.read.parquet(f"{root}/{name}"))
    natural = ("product_id", "_customer", "country")
    candidates = stored(facts.fact_candidates(facts.resolve_line_keys(silver, *members), natural[1:]), "candidates")
    new = write_batches(facts.number_facts(candidates, 0, natural), f"{root}/fact_sales")
    quality.enforce_quality_gate(quality.quality_checks(new.select(*FACT_COLUMNS)))
    return new.withColumnRenamed("_customer", "customer_id")


def warehouse_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales facts rebuilt from all deliveries, with corrected files in place of the first ones."""
    bronze, exports, again = (read_table(spark, data_dir, name) for name in ("invoice_lines", "export_files", "export_redeliveries"))
    return rebuild_warehouse(bronze, exports, again, work_root(spark, "rebuild")).select(
        "ingestion_date", "transaction_id", "product_id", "customer_id", "country",
        "date_key", "quantity", "unit_price", "revenue", "transaction_status",
    )

