"""Distributed numbering: surrogate keys and prefix counts without a single-task window.

A ``row_number()`` over an unpartitioned window moves every row into one
task. Here rows are range-partitioned on the order columns and sorted within
each partition; a row's global position is the number of rows in earlier
partitions plus its position inside its own partition. Only one count per
partition reaches the driver. The ranged rows are checkpointed first, so a
recomputation after a lost executor sees exactly the same partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.sources.tables import local_table

_PID = "_rank_pid"
_POS = "_rank_pos"
_ONE_TASK_ROWS = 20_000


def _partition_count(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _offsets(ranged: DataFrame, weight: Column) -> DataFrame:
    """Small table (one row per partition) of the weight total in earlier partitions."""
    totals = ranged.groupBy(_PID).agg(F.sum(weight).alias("_w")).collect()
    running, rows = 0, []
    for pid, w in sorted((r[0], int(r[1] or 0)) for r in totals):
        rows.append((pid, running))
        running += w
    return local_table(ranged.sparkSession, rows, f"{_PID} int, _before long")


def assign_sequential_keys(
    df: DataFrame,
    order_cols: list[Column | str],
    key_col: str,
    start: int = 0,
    num_partitions: int | None = None,
    rows: int | None = None,
) -> DataFrame:
    """Add ``key_col`` = start + 1, start + 2, ... following ``order_cols`` ascending.

    The order must be total (no ties) for the keys to be reproducible. If the
    caller knows the number of ``rows`` and it is small, one task numbers them.
    """
    if rows is not None and rows <= _ONE_TASK_ROWS:
        return df.withColumn(key_col, (F.lit(start) + F.row_number().over(Window.orderBy(*order_cols))).cast("long"))
    n = _partition_count(df, num_partitions)
    ranged = (
        df.repartitionByRange(n, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_POS, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    # monotonically_increasing_id = partition index << 33 | position in partition
    position = F.col(_POS).bitwiseAND(F.lit((1 << 33) - 1))
    offsets = _offsets(ranged, F.lit(1))
    keyed = ranged.join(F.broadcast(offsets), _PID, "left").withColumn(
        key_col, (F.lit(start) + F.col("_before") + position + 1).cast("long")
    )
    return keyed.drop(_PID, _POS, "_before")


def count_smaller(
    df: DataFrame,
    value_col: str,
    out_col: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``out_col``: how many rows of ``df`` have a strictly smaller ``value_col``.

    Works on the histogram of distinct values, numbered in range partitions,
    then joined back on the value. NULL values get NULL.
    """
    hist = df.where(F.col(value_col).isNotNull()).groupBy(value_col).agg(F.count(F.lit(1)).alias("_n"))
    n = _partition_count(df, num_partitions)
    ranged = (
        hist.repartitionByRange(n, value_col)
        .withColumn(_PID, F.spark_partition_id())
        .checkpoint(eager=True)
    )
    offsets = _offsets(ranged, F.col("_n"))
    inside = Window.partitionBy(_PID).orderBy(value_col).rowsBetween(Window.unboundedPreceding, -1)
    smaller = (
        ranged.join(F.broadcast(offsets), _PID, "left")
        .withColumn(out_col, F.col("_before") + F.coalesce(F.sum("_n").over(inside), F.lit(0)))
        .select(value_col, out_col)
    )
    return df.join(smaller, value_col, "left")


def total_of_greater(df: DataFrame, value_col: str, num_partitions: int | None = None) -> DataFrame:
    """``(value_col, total_greater)``: for each distinct value, the sum of all strictly greater ones with repeats."""
    sums = df.where(F.col(value_col).isNotNull()).groupBy(value_col).agg(F.sum(value_col).alias("_sum"))
    ranged = (
        sums.repartitionByRange(_partition_count(df, num_partitions), F.desc(value_col))
        .withColumn(_PID, F.spark_partition_id())
        .checkpoint(eager=True)
    )
    parts = ranged.groupBy(_PID).agg(F.sum("_sum").alias("_part")).collect()
    earlier = [(p[0], sum((q[1] for q in parts if q[0] < p[0]), start=p[1] * 0)) for p in parts]
    offsets = df.sparkSession.createDataFrame(earlier, f"{_PID} int, _before decimal(38,2)")
    inside = Window.partitionBy(_PID).orderBy(F.desc(value_col)).rowsBetween(Window.unboundedPreceding, -1)
    return ranged.join(F.broadcast(offsets), _PID).select(
        value_col, (F.col("_before") + F.coalesce(F.sum("_sum").over(inside), F.lit(0))).alias("total_greater")
    )
