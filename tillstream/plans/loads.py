"""Warehouse load jobs: bronze ingest, the daily load and the replay of requested runs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.operators import quality
from tillstream.operators.curate import typed_bronze, valid_line_condition
from tillstream.plans import bulk_loads
from tillstream.plans.warehouse import Warehouse, parse_batch_date
from tillstream.schemas import SOURCE_COLUMNS
from tillstream.sources.bronze import bronze_lines, delivery_report, land_exports, landed_files, read_bronze
from tillstream.sources.tables import read_table, work_root

LOAD_LOG_COLUMNS = (
    "files", "rejected_files", "raw_rows", "valid_rows", "silver_rows", "fact_rows", "unresolved_rows",
    "new_products", "new_customers", "new_countries", "first_failed_check",
)
LOAD_LOG_SCHEMA = f"batch_date date, {', '.join(f'{c} long' for c in LOAD_LOG_COLUMNS[:-1])}, first_failed_check string"


def attach_warehouse(spark: SparkSession, data_dir: str, root: str) -> Warehouse:
    """A warehouse under ``root`` on top of the existing warehouse tables of ``data_dir``."""
    return Warehouse(
        spark,
        root,
        base_products=read_table(spark, data_dir, "warehouse_products"),
        base_customers=read_table(spark, data_dir, "warehouse_customers"),
        base_countries=read_table(spark, data_dir, "warehouse_countries"),
        base_facts=read_table(spark, data_dir, "warehouse_facts"),
    )


def load_all_days(spark: SparkSession, data_dir: str, fail_on_quality: bool = False) -> Warehouse:
    """A new warehouse with the daily load of every delivered batch date, in ascending order."""
    exports = read_table(spark, data_dir, "export_files")
    warehouse = attach_warehouse(spark, data_dir, work_root(spark, "daily-load"))
    if not fail_on_quality:
        load_days_together(spark, exports, warehouse)
        return warehouse
    for row in exports.select("batch_date").distinct().orderBy("batch_date").collect():
        daily_warehouse_load(spark, exports, warehouse, row[0])
    return warehouse


def load_days_together(spark: SparkSession, exports: DataFrame, warehouse: Warehouse) -> None:
    """Load every batch date of ``exports`` into a warehouse that has none of them, as daily loads in ascending order would.

    Members, facts and their keys, the quality results and the load log of each
    date are those of one load after another. The days become current at once,
    so a failed check never stops the days after it; rerun a single one with
    ``daily_warehouse_load``.
    """
    days = [row[0] for row in exports.select("batch_date").distinct().collect()]
    if not days:
        return
    land_exports(spark, exports, warehouse.path("bronze"))
    landed = read_bronze(spark, warehouse.path("bronze"))
    bulk_loads.load_batches(warehouse, landed, days)
    checks = warehouse.record_daily_quality(days)
    accepted = exports.join(landed_files(spark, warehouse.path("bronze")).select("file_name"), "file_name", "left_semi")
    logged = _logged_counts(warehouse, exports, accepted, landed, set(days))
    failed = checks.where("NOT passed").groupBy("ingestion_date").agg(F.min_by("check_name", "check_order").alias("first_failed_check"))
    rows = logged.join(failed, F.col("batch_date") == F.col("ingestion_date"), "left").select("batch_date", *LOAD_LOG_COLUMNS)
    warehouse.write_by_day("load_log", rows, "batch_date")


def _logged_counts(warehouse: Warehouse, files: DataFrame, accepted: DataFrame, landed: DataFrame, days: set) -> DataFrame:
    """The counts of the load log for each of ``days``."""
    counted = {
        "files": (files, "batch_date"), "accepted_files": (accepted, "batch_date"), "raw_rows": (landed, "ingestion_date"),
        "valid_rows": (typed_bronze(landed).where(valid_line_condition()), "ingestion_date"), "silver_rows": (warehouse.silver(days), "ingestion_date"),
        "fact_rows": (warehouse.own_facts(days), "ingestion_date"), "unresolved_rows": (warehouse.unresolved(days), "ingestion_date"),
        "new_products": (warehouse.added_members("dim_product"), "added_by"), "new_customers": (warehouse.added_members("dim_customer"), "added_by"),
        "new_countries": (warehouse.added_members("dim_country"), "added_by"),
    }
    sizes = reduce(DataFrame.unionAll, [df.select(F.lit(name).alias("name"), F.col(day).alias("batch_date")) for name, (df, day) in counted.items()])
    # one row for each date and counted table, turned into columns
    rows = sizes.groupBy("batch_date").agg(*[F.count_if(F.col("name") == name).alias(name) for name in counted])
    return rows.withColumn("rejected_files", F.col("files") - F.col("accepted_files"))


def daily_warehouse_load(
    spark: SparkSession, exports: DataFrame, warehouse: Warehouse, batch, fail_on_quality: bool = True
) -> DataFrame:
    """Ingest the batch date's exports, curate them as one batch, load members and facts, gate.

    Safe to rerun after a stop at any step: bronze rows of the files are
    replaced, members present are not added again, and the date's facts are
    replaced as a whole, with the same keys. A date with no accepted lines
    leaves no facts for that date. The date's row of the load log is written
    before a failed check ends the load.
    """
    batch = parse_batch_date(batch)
    day_files = exports.where(F.col("batch_date") == F.lit(batch))
    contract = land_exports(spark, day_files, warehouse.path("bronze"))
    landed = read_bronze(spark, warehouse.path("bronze")).where(F.col("ingestion_date") == F.lit(batch))
    new_facts = warehouse.load_batch(landed, batch, source_file=None, mode="replace", replace_all_files=True)
    checks = warehouse.record_quality(batch)
    log_daily_load(warehouse, batch, day_files, contract, landed, checks)
    if fail_on_quality:
        quality.enforce_quality_gate(checks)
    return new_facts


def log_daily_load(
    warehouse: Warehouse, batch, files: DataFrame, contract: DataFrame, landed: DataFrame, checks: DataFrame
) -> None:
    """Store the batch date's row of the load log; a rerun replaces it.

    The row tells what the tables hold for the date, not what the last
    attempt did, so a rerun leaves it as it was.
    """
    typed = typed_bronze(landed)
    counted = {
        "files": files, "accepted_files": contract.where("passed"), "raw_rows": landed, "valid_rows": typed.where(valid_line_condition()),
        "silver_rows": warehouse.silver(batch), "fact_rows": warehouse.own_facts(batch), "unresolved_rows": warehouse.unresolved(batch),
    }
    for name in ("product", "customer", "country"):
        plural = "countries" if name == "country" else f"{name}s"
        counted[f"new_{plural}"] = warehouse.added_members(f"dim_{name}").where(F.col("added_by") == F.lit(batch))
    sizes = reduce(DataFrame.unionAll, [df.select(F.lit(name).alias("name")) for name, df in counted.items()])
    # one row for each counted table, turned into columns
    row = sizes.groupBy().agg(*[F.count_if(F.col("name") == name).alias(name) for name in counted])
    failed = checks.where("NOT passed").agg(F.min_by("check_name", "check_order").alias("first_failed_check"))
    logged = row.withColumn("rejected_files", F.col("files") - F.col("accepted_files")).withColumn("first_failed_check", failed.scalar())
    logged.select(*LOAD_LOG_COLUMNS).write.mode("overwrite").parquet(f"{warehouse.path('load_log')}/batch_date={batch.isoformat()}")


def daily_load_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every delivered batch date in order and return the load log, one row for each date."""
    warehouse = load_all_days(spark, data_dir)
    if read_table(spark, data_dir, "export_files").isEmpty():
        return spark.createDataFrame([], LOAD_LOG_SCHEMA)
    return spark.read.schema(LOAD_LOG_SCHEMA).parquet(warehouse.path("load_log")).select("batch_date", *LOAD_LOG_COLUMNS)


def daily_loads(spark: SparkSession, data_dir: str, fail_on_quality: bool = False) -> DataFrame:
    """Run the daily load for every delivered batch date in ascending order; all facts they loaded."""
    return load_all_days(spark, data_dir, fail_on_quality).own_facts().select(
        "sales_key", "transaction_id", "date_key", "product_key", "customer_key", "country_key",
        "quantity", "unit_price", "revenue", "transaction_status", "ingestion_date",
    )


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every delivered export as bronze and return the landed table."""
    exports = read_table(spark, data_dir, "export_files")
    root = work_root(spark, "bronze")
    land_exports(spark, exports, root)
    return read_bronze(spark, root)


def export_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and repeated deliveries of every export file, numbered from 1 for each exact file name."""
    first = read_table(spark, data_dir, "export_files").withColumn("delivery_id", F.lit(None).cast("long"))
    again = read_table(spark, data_dir, "export_redeliveries")
    columns = ["file_name", "batch_date", "received_at", "content", "delivery_id"]
    both = first.select(*columns, F.lit(0).alias("round")).unionByName(again.select(*columns, F.lit(1).alias("round")))
    order = Window.partitionBy("file_name").orderBy("round", "received_at", "delivery_id")
    return both.withColumn("delivery_no", F.row_number().over(order))


def ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all deliveries round by round, and report on each; the report is stored beside the bronze table."""
    root = work_root(spark, "ingest")
    deliveries = export_deliveries(spark, data_dir)
    delivery_report(deliveries).write.parquet(f"{root}/ingest_report")
    for number in range(1, deliveries.agg(F.max("delivery_no")).first()[0] + 1 if not deliveries.isEmpty() else 1):
        land_exports(spark, deliveries.where(F.col("delivery_no") == number), f"{root}/bronze")
    return spark.read.parquet(f"{root}/ingest_report")


def run_lines(spark: SparkSession, data_dir: str, contents: DataFrame) -> DataFrame:
    """Bronze lines of the files that runs name (``item``, ``batch``, ``file``): landed ``invoice_lines`` of a file, else the delivered export."""
    lines = read_table(spark, data_dir, "invoice_lines")
    columns = [*SOURCE_COLUMNS, F.col("batch").alias("ingestion_date"), "item"]
    landed = lines.join(contents, F.col("source_file") == F.col("file")).select(*columns)
    others = contents.join(lines.select("source_file").distinct(), F.col("source_file") == F.col("file"), "left_anti")
    if others.isEmpty():
        return landed
    exports = read_table(spark, data_dir, "export_files")
    wanted = exports.join(others.select("file").distinct(), F.col("file_name") == F.col("file"), "left_semi")
    return landed.unionByName(bronze_lines(wanted).join(contents, F.col("file_name") == F.col("file")).select(*columns))


def natural_facts(warehouse: Warehouse) -> DataFrame:
    """This warehouse's facts with natural values in place of member keys."""
    products = warehouse.products().groupBy("product_key").agg(F.min("product_id").alias("product_id"))
    customers = warehouse.customers().groupBy("customer_key").agg(F.min("customer_id").alias("customer_id"))
    countries = warehouse.countries().groupBy("country_key").agg(F.min("country_name").alias("country"))
    f = warehouse.own_facts()
    return (
        f.join(products, "product_key", "left")
        .join(customers, "customer_key", "left")
        .join(countries, "country_key", "left")
        .select(
            "ingestion_date", "source_file", "transaction_id", "product_id", "customer_id", "country",
            "date_key", "quantity", "unit_price", "revenue", "transaction_status",
        )
    )


def replay_runs(spark: SparkSession, data_dir: str, warehouse: Warehouse, runs: DataFrame, runs_at_once: int = 1_000) -> None:
    """Replay requested runs in (requested_at, run_id) order; finished runs are skipped on resume.

    Up to ``runs_at_once`` runs are loaded, and finished, together.
    """
    open_runs = runs.join(warehouse.run_log(), "run_id", "left_anti").orderBy("requested_at", "run_id")
    requested = [
        bulk_loads.Run(run_id, parse_batch_date(batch), file, mode)
        for run_id, batch, file, mode in open_runs.select("run_id", "batch_date", "source_file", "load_mode").collect()
    ]
    for at in range(0, len(requested), runs_at_once):
        bulk_loads.load_runs(warehouse, requested[at : at + runs_at_once], lambda contents: run_lines(spark, data_dir, contents))


def load_runs_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts present after replaying every requested load, with natural values."""
    warehouse = attach_warehouse(spark, data_dir, work_root(spark, "replay"))
    replay_runs(spark, data_dir, warehouse, read_table(spark, data_dir, "load_runs"))
    return natural_facts(warehouse)


def revenue_restatement_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay every requested load; each run's changes to the monthly figures that were published before it."""
    warehouse = attach_warehouse(spark, data_dir, work_root(spark, "restatements"))
    replay_runs(spark, data_dir, warehouse, read_table(spark, data_dir, "load_runs"))
    return warehouse.restatements()
