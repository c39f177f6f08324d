"""Jobs over the delivered export files: each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstream.sources import exports
from tillstream.sources.tables import read_table


def _exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "export_files")


def export_format_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports.export_format_dispatch(_exports(spark, data_dir))


def column_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports.column_contract_check(_exports(spark, data_dir))


def csv_export_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports.csv_export_scan(_exports(spark, data_dir))


def workbook_export_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports.workbook_export_scan(_exports(spark, data_dir))
