"""Many loads in one pass, with the result of loading one after another.

A load costs dozens of small jobs, whatever its size. Here the lines of many
loads are curated, resolved and stored together. Which of the loads remain is
decided on their list alone (batch date, file and mode), and what each run
changed in the monthly figures follows from the running totals of its changes.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions import as_money_decimal, date_from_key, exact_sum, round_money
from tillstream.operators import curate, facts, quality, summaries
from tillstream.operators.keys import assign_sequential_keys
from tillstream.plans.warehouse import STORED_FACT_SCHEMA, UNRESOLVED_SCHEMA, Warehouse
from tillstream.schemas import SILVER_SCHEMA
from tillstream.sources.tables import local_table, stored


class Run(NamedTuple):
    """A requested load; without a file, ``replace`` empties the batch date."""

    run_id: int | None
    batch: dt.date
    source_file: str | None
    mode: str


class Outcome(NamedTuple):
    """What a list of runs leaves: ``contents`` are (item, batch, file), ``placed`` (item, run number, file) that remain."""

    contents: list[tuple[int, dt.date, str]]
    placed: list[tuple[int, int, str | None]]
    removed: list[tuple[int, dt.date, str | None]]
    changes: list[tuple[int, int, int]]


def outcome(runs: list[Run], held: Iterable[tuple[dt.date, str | None]]) -> Outcome:
    """Which contents remain after ``runs``, and the (run number, item, +1 or -1) on the way.

    A content is what a file holds for a batch date, however often it is
    loaded. Those ``held`` before have negative items and come in run -1.
    """
    items: dict[tuple[dt.date, str], int] = {}
    earlier = {-1 - i: pair for i, pair in enumerate(held)}
    present: dict[dt.date, list[tuple[int, int, str | None]]] = {}
    changes = []
    for item, (batch, file) in earlier.items():
        present.setdefault(batch, []).append((item, -1, file))
        changes.append((-1, item, 1))
    for number, run in enumerate(runs):
        if run.mode not in ("replace", "append"):
            raise ValueError(f"unknown load mode {run.mode!r}")
        loads = present.setdefault(run.batch, [])
        if run.mode == "replace":
            gone = [load for load in loads if run.source_file in (None, load[2])]
            changes += [(number, load[0], -1) for load in gone]
            loads[:] = [load for load in loads if load not in gone]
        if run.source_file is not None:
            item = items.setdefault((run.batch, run.source_file), len(items))
            loads.append((item, number, run.source_file))
            changes.append((number, item, 1))
    left = [load for loads in present.values() for load in loads]
    kept = {load[0] for load in left}
    return Outcome(
        [(item, *pair) for pair, item in items.items()], [load for load in left if load[0] >= 0],
        [(item, *pair) for item, pair in earlier.items() if item not in kept], changes,
    )


def load_runs(warehouse: Warehouse, runs: list[Run], lines_of: Callable[[DataFrame], DataFrame]) -> None:
    """Load ``runs`` in their order; they become current and finished together.

    ``lines_of`` gets the contents to load (``item``, ``batch``, ``file``) and
    returns their bronze lines with ``item`` and the batch as ``ingestion_date``.
    """
    if not runs:
        return
    spark, dates = warehouse.spark, {run.batch for run in runs}
    before, lost_before = warehouse.own_facts(dates), warehouse.unresolved(dates)
    pairs = before.select("ingestion_date", "source_file").union(lost_before.select("ingestion_date", "source_file")).distinct()
    held = [tuple(row) for row in pairs.collect()]
    result = outcome(runs, held)
    contents = F.broadcast(local_table(spark, result.contents, "item int, batch date, file string"))
    resolved = _resolved(warehouse, lines_of(contents))

    def remaining(rows: DataFrame) -> DataFrame:
        gone = local_table(spark, result.removed, "item int, _batch date, _file string")
        same = (F.col("ingestion_date") == F.col("_batch")) & F.col("source_file").eqNullSafe(F.col("_file"))
        return rows.join(F.broadcast(gone), same, "left_anti")

    log = None
    if any(run.run_id is not None for run in runs):
        items = F.broadcast(local_table(spark, [(-1 - i, *pair) for i, pair in enumerate(held)], "item int, _batch date, _file string"))
        same = (F.col("ingestion_date") == F.col("_batch")) & F.col("source_file").eqNullSafe(F.col("_file"))
        loaded = facts.fact_candidates(resolved, ("item",))
        log = _log_runs(warehouse, runs, result.changes, loaded.unionByName(before.join(items, same), allowMissingColumns=True))
    loads = _store(warehouse, resolved, result.placed, dates, remaining(before), remaining(lost_before))
    warehouse.commit(loads, [run.run_id for run in runs if run.run_id is not None], log)


def load_batches(warehouse: Warehouse, landed: DataFrame, dates: list[dt.date]) -> None:
    """Load the ``landed`` bronze lines of batch ``dates`` that the warehouse doesn't hold yet, as one load for each date."""
    known = F.broadcast(local_table(warehouse.spark, list(enumerate(sorted(dates))), "item int, batch date"))
    resolved = _resolved(warehouse, landed.join(known, F.col("ingestion_date") == F.col("batch")))
    placed = [(item, item, None) for item in range(len(dates))]
    loads = _store(warehouse, resolved, placed, set(dates), warehouse.own_facts(set()), warehouse.unresolved(set()))
    loads += warehouse.write_batches("silver", SILVER_SCHEMA, resolved, set(dates))[1]
    warehouse.commit(loads)


def _resolved(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """The curated lines of each item with their member keys, after adding members in the order of the items."""
    silver = stored(curate.curate_silver(lines, ("item",)), "curated")
    warehouse.add_members(silver)
    return stored(facts.resolve_line_keys(silver, warehouse.products(), warehouse.customers(), warehouse.countries()), "resolved")


def _store(
    warehouse: Warehouse, resolved: DataFrame, placed: list[tuple[int, int, str | None]], dates: set[dt.date], kept: DataFrame, kept_unresolved: DataFrame
) -> list[tuple]:
    """Write facts, their summary and unresolved lines of ``dates``; entries for ``commit``."""
    places = F.broadcast(local_table(warehouse.spark, placed, "item int, place int, source_file string"))
    new = facts.fact_candidates(resolved, ("item",)).join(places, "item")
    order = ["place", "transaction_id", "product_id"]
    keyed = assign_sequential_keys(new, order, "sales_key", warehouse.largest_sales_key(), rows=new.count())
    columns = STORED_FACT_SCHEMA.fieldNames()
    written, loads = warehouse.write_batches("fact_sales", STORED_FACT_SCHEMA, kept.unionByName(keyed.select(*columns)), dates, "sales_key")
    loads += warehouse.write_batches("revenue_summary", summaries.SUMMARY_SCHEMA, summaries.summarise_facts(written), dates)[1]
    lost = facts.unresolved_from(resolved, ("item",)).join(places, "item").select(*UNRESOLVED_SCHEMA.fieldNames())
    return loads + warehouse.write_batches("unresolved", UNRESOLVED_SCHEMA, kept_unresolved.unionByName(lost), dates)[1]


def _log_runs(warehouse: Warehouse, runs: list[Run], changes: list[tuple[int, int, int]], loaded: DataFrame) -> str:
    """Store the monthly figures that each run changes and the quality checks after it, from running totals; the load to name in ``commit``."""
    spark, counts = warehouse.spark, [*quality.CHECK_COUNTS, "priced"]
    month = F.trunc(date_from_key("date_key"), "month")
    parts = loaded.groupBy("item", month.alias("month")).agg(
        exact_sum("revenue").alias("sum"), F.count(as_money_decimal("revenue")).alias("priced"), *quality.check_counts()
    )
    steps = F.broadcast(local_table(spark, changes, "number int, item int, sign int"))
    signed = parts.join(steps, "item").select(
        "number", "month", F.when(F.col("sign") > 0, F.col("sum")).otherwise(-F.col("sum")).alias("sum"), *[(F.col(c) * F.col("sign")).alias(c) for c in counts]
    )
    untouched = warehouse.summary(instead={run.batch: None for run in runs}).select(
        F.lit(-1).alias("number"), date_from_key("date_key").alias("month"), F.col("revenue").alias("sum"), *quality.CHECK_COUNTS,
        F.when(F.col("revenue").isNotNull(), 1).otherwise(0).cast("long").alias("priced"),
    )
    changed = signed.unionByName(untouched).groupBy("number", "month").agg(F.sum("sum").alias("sum"), *[F.sum(c).alias(c) for c in counts])
    changed = stored(changed, "run-changes")

    numbers = [(i, run.run_id, run.source_file is not None or run.mode == "replace") for i, run in enumerate(runs)]
    known = F.broadcast(local_table(spark, numbers, "number int, run_id long, logged boolean"))
    in_order = Window.partitionBy("month").orderBy("number")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    figures = changed.where(F.col("month").isNotNull()).select(
        "number", "month", F.sum("fact_rows").over(so_far).alias("new_lines"),
        F.when(F.sum("priced").over(so_far) > 0, round_money(F.sum("sum").over(so_far))).alias("new_revenue"),
    )
    restated = figures.select(
        "*", F.coalesce(F.lag("new_lines").over(in_order), F.lit(0)).alias("old_lines"), F.lag("new_revenue").over(in_order).alias("old_revenue")
    ).where("number >= 0 AND (old_lines <> new_lines OR NOT old_revenue <=> new_revenue)")
    restated = restated.join(known, "number").select("run_id", "month", "old_lines", "new_lines", "old_revenue", "new_revenue")

    # one row for each run, which one task can add up
    after = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = changed.select("number", *quality.CHECK_COUNTS).unionByName(known.select("number", *[F.lit(0).cast("long").alias(c) for c in quality.CHECK_COUNTS]))
    totals = totals.groupBy("number").agg(*[F.sum(c).alias(c) for c in quality.CHECK_COUNTS])
    running = totals.select("number", *[F.sum(c).over(after).alias(c) for c in quality.CHECK_COUNTS])
    checks = quality.checks_from_counts(running.join(known.where("logged"), "number"), "run_id")
    return warehouse.write_run_rows(restatements=restated, run_checks=checks)
