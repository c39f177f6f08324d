"""Helpers that several corpus operators use: shared intermediate tables and column carrying."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession, purpose: str) -> str:
    """A new path below the session's checkpoint folder, which every executor can reach."""
    root = spark.sparkContext.getCheckpointDir()
    if root is None:
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    return f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as a shared Parquet table and read it back.

    Cuts the lineage, so later jobs neither repeat the work nor see other
    values after an executor is lost.
    """
    path = shared_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def carried(df: DataFrame, columns: Iterable[str] | None = None) -> Column:
    """All (or the named) columns of ``df`` as one struct, so that no name can clash with a helper column."""
    names = df.columns if columns is None else list(columns)
    return F.struct(*[df[f"`{name}`"].alias(name) for name in names])


def restored(df: DataFrame, struct: str, **added: Column) -> DataFrame:
    """Unpack ``struct`` and append the ``added`` columns; an added column replaces one of the same name."""
    names = [f.name for f in df.schema[struct].dataType.fields]
    taken = {name.lower() for name in added}
    kept = [F.col(struct).getField(name).alias(name) for name in names if name.lower() not in taken]
    return df.select(*kept, *[value.alias(name) for name, value in added.items()])


def kept_with(arguments: Broadcast, build: Callable):
    """What ``build`` makes of a broadcast dictionary of arguments, kept with it.

    Python workers hold broadcast values from task to task, so each worker
    builds the object once, and caches inside it stay warm.
    """
    values = arguments.value
    if "built" not in values:
        values["built"] = build(**values)
    return values["built"]
