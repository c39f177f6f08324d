"""Repair of an existing warehouse's fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstream.operators.fact_repair import judge_facts
from tillstream.operators.quality import enforce_quality_gate, quality_checks
from tillstream.schemas import FACT_COLUMNS
from tillstream.sources.tables import read_table, work_root


def stored_facts_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the stored facts, quarantine those beyond repair, and return what became of each.

    Writes three tables beside the old warehouse, which stays as it is: the
    outcome of every fact, the new facts of those batches that change
    (partitioned by ``ingestion_date``, keys unchanged), and the quarantined
    facts with their reason. Raises ``QualityGateError`` if the facts of the
    warehouse would fail a check with these batches in place.
    """
    root = work_root(spark, "fact-repair")
    facts = read_table(spark, data_dir, "warehouse_facts")
    dims = [read_table(spark, data_dir, f"warehouse_{name}") for name in ("products", "customers", "countries")]
    judge_facts(facts, *dims).write.parquet(f"{root}/outcomes")
    judged = spark.read.parquet(f"{root}/outcomes")
    changed = judged.where("outcome <> 'kept'").select("ingestion_date").distinct()
    sound, rejected = judged.where("reason IS NULL").select(*FACT_COLUMNS), judged.where("reason IS NOT NULL")
    sound.join(changed, "ingestion_date", "left_semi").write.partitionBy("ingestion_date").parquet(f"{root}/facts")
    rejected.select(*FACT_COLUMNS, "reason").write.partitionBy("ingestion_date").parquet(f"{root}/quarantine")
    rewritten = spark.read.schema(sound.schema).parquet(f"{root}/facts").select(*FACT_COLUMNS)
    current = facts.select(*FACT_COLUMNS).join(changed, "ingestion_date", "left_anti").unionByName(rewritten)
    if not current.isEmpty():
        enforce_quality_gate(quality_checks(current))
    return judged.select("sales_key", "outcome", "reason", "transaction_status", "revenue")
