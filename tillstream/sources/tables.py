"""Named Parquet tables of a data folder, and intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` stored as ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from the folder ``root``."""
    return spark.read.parquet(table_path(root, name))


def local_table(spark: SparkSession, rows: list[tuple], schema: T.StructType | str) -> DataFrame:
    """A few rows as a table that is part of the query plan.

    A table from a plain list is read by Python workers each time it is used,
    and Spark does not know that it is small, or empty.
    """
    schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = [list(column) for column in zip(*rows)] or [[] for _ in schema]
    return spark.createDataFrame(pa.table([pa.array(column) for column in columns], names=schema.fieldNames()), schema)


def work_root(spark: SparkSession, name: str) -> str:
    """A fresh folder for a job's tables inside the cluster's shared checkpoint folder."""
    base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("set a shared checkpoint folder (spark.checkpoint.dir) before running load jobs")
    return f"{base.rstrip('/')}/tillstream/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a shared Parquet table and read again, so that Spark plans with its measured size."""
    path = work_root(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
