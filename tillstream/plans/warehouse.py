"""A persistent star-schema warehouse on Parquet, loaded batch by batch.

Layout under the warehouse root (all Parquet):

* ``bronze/ingestion_date=D`` - landed export lines,
* ``silver/ingestion_date=D/load=L`` - curated lines of each batch,
* ``dim_date``, ``dim_product``, ``dim_customer``, ``dim_country`` - members
  added by this warehouse (append-only, with the batch that added them),
* ``fact_sales/ingestion_date=D/load=L`` - facts, with the source file as a column,
* ``unresolved/ingestion_date=D/load=L`` - silver lines that loaded no fact,
* ``revenue_summary/ingestion_date=D/load=L`` - partial results of each batch's facts,
  from which reports and quality checks are answered,
* ``restatements/load=L``, ``run_checks/load=L`` - what runs changed in the monthly
  figures, and the quality checks after each, in one folder for all runs of a load,
* ``commits`` - which load of each batch is current, and the finished runs with the
  load that logged them.

An existing warehouse (dimension members and facts loaded elsewhere) can be
attached read-only as the base; its members keep their keys and new keys
continue after its largest key.

Plain Parquet has no transactions, so a load never overwrites what readers
see. It appends dimension members first (a rerun finds them present and adds
nothing), then writes its rows to folders of its own, and makes them current
with one small file in ``commits``, which also marks the run as finished. A
load that stops before leaves the tables as they were. Folders that are no
longer current stay on disk as earlier versions. One ``Warehouse`` object
writes at a time.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from tillstream.operators import curate, dimensions, facts, quality, summaries
from tillstream.schemas import (
    DIM_COUNTRY_SCHEMA,
    DIM_CUSTOMER_SCHEMA,
    DIM_DATE_SCHEMA,
    DIM_PRODUCT_SCHEMA,
    FACT_COLUMNS,
    FACT_SCHEMA,
    SILVER_SCHEMA,
)
from tillstream.sources.tables import local_table

STORED_FACT_SCHEMA = T.StructType(FACT_SCHEMA.fields + [T.StructField("source_file", T.StringType())])
UNRESOLVED_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("transaction_date", T.DateType()),
        T.StructField("reason", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("ingestion_date", T.DateType()),
    ]
)
COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("commit_no", T.LongType()),
        T.StructField("table", T.StringType()),
        T.StructField("ingestion_date", T.DateType()),
        T.StructField("folder", T.StringType()),
        T.StructField("largest_key", T.LongType()),
        T.StructField("run_id", T.LongType()),
    ]
)
#: Tables stored batch by batch, each batch in the folder of the load that wrote it last.
BATCH_TABLES = ("silver", "fact_sales", "unresolved", "revenue_summary")
RESTATEMENT_SCHEMA = "run_id long, month date, old_lines long, new_lines long, old_revenue double, new_revenue double"
RUN_CHECK_SCHEMA = "run_id long, check_order int, check_name string, violations long, passed boolean"


def parse_batch_date(value) -> dt.date:
    """A batch date from a ``date`` or 'yyyy-MM-dd' text; anything else raises ``ValueError``."""
    if isinstance(value, dt.datetime):
        raise ValueError(f"batch date must be a date, not a timestamp: {value!r}")
    if isinstance(value, dt.date):
        return value
    if isinstance(value, str):
        return dt.date.fromisoformat(value.strip())
    raise ValueError(f"not a batch date: {value!r}")


def _without(schema: T.StructType, name: str) -> T.StructType:
    return T.StructType([f for f in schema.fields if f.name != name])


class Warehouse:
    """Star schema under ``root``, optionally on top of an existing base warehouse."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        base_products: DataFrame | None = None,
        base_customers: DataFrame | None = None,
        base_countries: DataFrame | None = None,
        base_facts: DataFrame | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = {
            "dim_product": base_products,
            "dim_customer": base_customers,
            "dim_country": base_countries,
            "fact_sales": base_facts,
        }
        # The base tables are read-only, so their largest keys are looked up once.
        self._base_max: dict[str, int] = {}
        self._base_summary: DataFrame | None = None
        self._commits: dict[tuple[str, dt.date], tuple[str, int | None]] | None = None
        self._commit_no = 0

    # --- paths and reads ---------------------------------------------------------

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _current(self) -> dict[tuple[str, dt.date], tuple[str, int | None]]:
        """(table, batch) -> (folder, largest key) of the current loads: one entry for each batch date of a table."""
        if self._commits is None:
            log = self._read("commits", COMMIT_SCHEMA)
            newest = log.where(F.col("table").isNotNull()).groupBy("table", "ingestion_date").agg(
                F.max_by(F.struct("folder", "largest_key"), "commit_no").alias("load")
            )
            self._commits = {(r[0], r[1]): tuple(r[2]) for r in newest.collect() if r[2]["folder"] is not None}
            self._commit_no = dimensions.max_key(log, "commit_no")
        return self._commits

    def _read_batches(self, name: str, schema: T.StructType, wanted=lambda batch: True) -> DataFrame:
        folders = [folder for (table, batch), (folder, _) in self._current().items() if table == name and wanted(batch)]
        if not folders:
            return local_table(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path(name))
        return reader.parquet(*map(self.path, folders)).select(*schema.fieldNames())

    def _read(self, name: str, schema: T.StructType) -> DataFrame:
        if name in BATCH_TABLES:
            return self._read_batches(name, schema)
        try:
            return self.spark.read.schema(schema).parquet(self.path(name)).select(*schema.fieldNames())
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return local_table(self.spark, [], schema)

    def _with_base(self, name: str, schema: T.StructType) -> DataFrame:
        own = self._read(name, schema)
        base = self.base.get(name)
        if base is None:
            return own
        cols = [F.col(c) if c in base.columns else F.lit(None).cast(schema[c].dataType).alias(c) for c in schema.fieldNames()]
        return base.select(*cols).unionByName(own)

    def _largest_key(self, name: str, schema: T.StructType, key_col: str) -> int:
        """Largest key of a table: cached for the base part, read for this warehouse's own rows."""
        if name not in self._base_max:
            base = self.base.get(name)
            self._base_max[name] = dimensions.max_key(base, key_col) if base is not None else 0
        return max(self._base_max[name], dimensions.max_key(self._read(name, schema), key_col))

    def dim_date(self) -> DataFrame:
        return self._read("dim_date", DIM_DATE_SCHEMA)

    def products(self) -> DataFrame:
        return self._with_base("dim_product", DIM_PRODUCT_SCHEMA)

    def customers(self) -> DataFrame:
        return self._with_base("dim_customer", DIM_CUSTOMER_SCHEMA)

    def countries(self) -> DataFrame:
        return self._with_base("dim_country", DIM_COUNTRY_SCHEMA)

    def own_facts(self, batch: dt.date | set[dt.date] | None = None) -> DataFrame:
        """Facts loaded by this warehouse, of one batch, of some or of all."""
        return self._partition("fact_sales", STORED_FACT_SCHEMA, batch)

    def unresolved(self, batch: dt.date | set[dt.date] | None = None) -> DataFrame:
        """Silver lines that loaded no fact, of one batch, of some or of all."""
        return self._partition("unresolved", UNRESOLVED_SCHEMA, batch)

    def facts(self, until: dt.date | None = None) -> DataFrame:
        """Every fact: the base warehouse's and this warehouse's (of batches up to ``until``, if given)."""
        own = self._read_batches("fact_sales", FACT_SCHEMA, lambda batch: until is None or batch <= until)
        base = self.base["fact_sales"]
        return own if base is None else base.select(*FACT_COLUMNS).unionByName(own)

    def silver(self, batch: dt.date | None = None) -> DataFrame:
        """Curated lines of one batch or of all."""
        return self._partition("silver", SILVER_SCHEMA, batch)

    def run_log(self) -> DataFrame:
        """``run_id`` of every finished run."""
        return self._read("commits", COMMIT_SCHEMA).where(F.col("run_id").isNotNull()).select("run_id").distinct()

    def finished_runs(self) -> set[int]:
        return {r[0] for r in self.run_log().collect()}

    # --- writes --------------------------------------------------------------------

    def _partition_path(self, name: str, batch: dt.date) -> str:
        return f"{self.path(name)}/ingestion_date={batch.isoformat()}"

    def summary(self, until: dt.date | None = None, instead: dict[dt.date, str | None] | None = None) -> DataFrame:
        """Summary of all facts (of batches up to ``until``); ``instead`` names other folders for single batches."""
        instead = instead or {}
        own = self._read_batches(
            "revenue_summary", summaries.SUMMARY_SCHEMA, lambda batch: batch not in instead and (until is None or batch <= until)
        )
        for folder in filter(None, instead.values()):
            own = own.unionByName(self._read_load("revenue_summary", summaries.SUMMARY_SCHEMA, folder))
        if self.base["fact_sales"] is None:
            return own
        if self._base_summary is None:  # the base facts never change, so they are read once
            self._base_summary = summaries.summarise_facts(self.base["fact_sales"]).checkpoint(eager=True)
        return self._base_summary.unionByName(own)

    def restatements(self) -> DataFrame:
        """Months whose published figures a finished run changed: lines and revenue before and after it."""
        return self._of_finished_runs("restatements", RESTATEMENT_SCHEMA)

    def run_checks(self) -> DataFrame:
        """The four quality checks after each finished run."""
        return self._of_finished_runs("run_checks", RUN_CHECK_SCHEMA)

    def _of_finished_runs(self, name: str, schema: str) -> DataFrame:
        """What was logged for runs by the loads that finished them; rows of a load that stopped before stay unseen."""
        logged = self._read(name, T.StructType.fromDDL(f"{schema}, load string"))
        finished = self._read("commits", COMMIT_SCHEMA).where(F.col("table").isNull()).select("run_id", F.col("folder").alias("load"))
        return logged.join(finished, ["run_id", "load"], "left_semi").select(*T.StructType.fromDDL(schema).fieldNames())

    def _log_run(self, run_id: int, batch: dt.date, summary_folder: str | None) -> str:
        """Store what the run is about to change; returns the load to name in ``commit``."""
        after = self.summary(instead={batch: summary_folder})
        number = F.lit(run_id).cast("long").alias("run_id")
        restated = summaries.restated_months(self.summary(), after).select(number, "*")
        return self.write_run_rows(restatements=restated, run_checks=quality.summary_checks(after).select(number, "*"))

    def _write_load(self, name: str, schema: T.StructType, batch: dt.date, rows: DataFrame) -> str:
        """Write a batch's rows to a new folder, which readers see once it is committed; returns its relative path."""
        folder = f"{name}/ingestion_date={batch.isoformat()}/load=v{uuid.uuid4().hex}"
        rows.select(*_without(schema, "ingestion_date").fieldNames()).write.parquet(self.path(folder))
        return folder

    def _read_load(self, name: str, schema: T.StructType, folder: str) -> DataFrame:
        reader = self.spark.read.schema(schema).option("basePath", self.path(name))
        return reader.parquet(self.path(folder)).select(*schema.fieldNames())

    def commit(
        self, loads: Iterable[tuple[str, dt.date, str | None, int | None]] = (), run_ids: Iterable[int] = (), run_log: str | None = None
    ) -> None:
        """Make ``loads`` (table, batch, folder or None for no rows, largest key) current and the runs finished, at once.

        ``run_log`` is the load that ``write_run_rows`` returned for these runs.
        """
        current = self._current()
        number = self._commit_no + 1
        loads = list(loads)
        rows = [(number, *load, None) for load in loads] + [(number, None, None, run_log, None, finished) for finished in run_ids]
        local_table(self.spark, rows, COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(self.path("commits"))
        self._commit_no = number
        for name, batch, folder, largest in loads:
            current.pop((name, batch), None)
            if folder is not None:
                current[name, batch] = (folder, largest)

    def _partition(self, name: str, schema: T.StructType, batch: dt.date | set[dt.date] | None) -> DataFrame:
        return self._read_batches(name, schema, lambda b: b in batch if isinstance(batch, set) else batch in (None, b))

    def write_batches(
        self, name: str, schema: T.StructType, rows: DataFrame, batches: set[dt.date], key_col: str | None = None
    ) -> tuple[DataFrame, list[tuple[str, dt.date, str | None, int | None]]]:
        """Write the rows of ``batches`` to new folders in one job; returns them as stored, and the entries for ``commit``."""
        load = f"v{uuid.uuid4().hex}"
        # few files for each batch, and several tasks for a large one
        parted = rows.select(*schema.fieldNames(), F.lit(load).alias("load")).hint("rebalance", "ingestion_date")
        parted.write.mode("append").partitionBy("ingestion_date", "load").parquet(self.path(name))
        try:
            reader = self.spark.read.schema(schema).option("basePath", self.path(name))
            written = reader.parquet(f"{self.path(name)}/ingestion_date=*/load={load}").select(*schema.fieldNames())
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            written = local_table(self.spark, [], schema)
        largest = F.max(key_col) if key_col else F.lit(None).cast("long")
        found = dict(written.groupBy("ingestion_date").agg(largest).collect())
        return written, [
            (name, batch, f"{name}/ingestion_date={batch.isoformat()}/load={load}" if batch in found else None, found.get(batch)) for batch in sorted(batches)
        ]

    def write_run_rows(self, **tables: DataFrame) -> str:
        """Store what was found for runs, by table; readers see it once ``commit`` names the returned load with these runs."""
        load = f"v{uuid.uuid4().hex}"
        for name, rows in tables.items():
            rows.coalesce(1).write.parquet(f"{self.path(name)}/load={load}")
        return load

    def write_by_day(self, name: str, rows: DataFrame, day: str) -> None:
        """Store small rows in a folder for each ``day``, in place of what it held before; the folders are written side by side."""
        tasks = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        writer = rows.repartition(tasks, day).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(day).parquet(self.path(name))

    def largest_sales_key(self) -> int:
        """Largest key of all facts: read once for the base, and kept with each load for this warehouse's own."""
        if "fact_sales" not in self._base_max:
            base = self.base.get("fact_sales")
            self._base_max["fact_sales"] = dimensions.max_key(base, "sales_key") if base is not None else 0
        return max([self._base_max["fact_sales"], *(key or 0 for (name, _), (_, key) in self._current().items() if name == "fact_sales")])

    def add_members(self, silver: DataFrame, batch: dt.date | None = None) -> None:
        """Append dimension members first seen in ``silver``, marked with ``batch``; existing members never change.

        Without ``batch``, ``silver`` holds several loads, which ``item`` numbers in
        their order; members are added and marked as if each was loaded on its own.
        """
        if batch is None:
            silver = silver.withColumn("_load", F.struct("item", "ingestion_date"))
        new_dates = dimensions.calendar_rows(silver).join(self.dim_date().select("date_key"), "date_key", "left_anti")
        new_dates.write.mode("append").parquet(self.path("dim_date"))
        for name, build, read, schema, key in (
            ("dim_product", dimensions.new_products, self.products, DIM_PRODUCT_SCHEMA, "product_key"),
            ("dim_customer", dimensions.new_customers, self.customers, DIM_CUSTOMER_SCHEMA, "customer_key"),
            ("dim_country", dimensions.new_countries, self.countries, DIM_COUNTRY_SCHEMA, "country_key"),
        ):
            start = self._largest_key(name, schema, key)
            if batch is None:
                added = build(read(), silver, start, "_load", ("first_batch",))
                added = added.withColumn("added_by", F.col("first_batch.ingestion_date")).drop("first_batch")
            else:
                added = build(read(), silver, start).withColumn("added_by", F.lit(batch))
            added.write.mode("append").parquet(self.path(name))

    def added_members(self, name: str) -> DataFrame:
        """``added_by``, the batch date, for each member that this warehouse added to dimension ``name``."""
        return self._read(name, T.StructType([T.StructField("added_by", T.DateType())]))

    # --- loads ----------------------------------------------------------------------

    def load_facts(
        self,
        silver: DataFrame,
        batch: dt.date,
        source_file: str | None,
        mode: str = "replace",
        replace_all_files: bool = False,
        run_id: int | None = None,
        silver_folder: str | None = None,
    ) -> DataFrame:
        """Resolve ``silver`` (one batch) to facts and store them with the batch's others.

        ``replace`` first removes facts earlier loaded for (batch, source_file),
        or all of the batch's facts when ``replace_all_files``; ``append``
        adds the facts again. Facts, unresolved lines, the batch's silver lines
        if ``silver_folder`` holds new ones, and the end of the run become
        visible together. Returns the facts of this load.
        """
        if mode not in ("replace", "append"):
            raise ValueError(f"unknown load mode {mode!r}")
        current = self._partition("fact_sales", STORED_FACT_SCHEMA, batch)
        if mode == "replace":
            removed = F.lit(True) if replace_all_files else F.col("source_file").eqNullSafe(F.lit(source_file))
            kept, replaced = current.where(~removed), current.where(removed)
        else:
            kept, replaced = current, current.limit(0)
        if "fact_sales" not in self._base_max:
            base = self.base.get("fact_sales")
            self._base_max["fact_sales"] = dimensions.max_key(base, "sales_key") if base is not None else 0
        others = (key for (name, day), (_, key) in self._current().items() if name == "fact_sales" and day != batch)
        start = max([self._base_max["fact_sales"], *(key or 0 for key in others), dimensions.max_key(kept, "sales_key")])
        resolved = facts.resolve_line_keys(silver, self.products(), self.customers(), self.countries()).checkpoint(
            eager=True
        )
        candidates = facts.fact_candidates(resolved)
        first, last, loaded = replaced.agg(F.min("sales_key"), F.max("sales_key"), F.count("sales_key")).first()
        count = candidates.count()
        if loaded and last - first + 1 == loaded and count <= loaded:
            start = first - 1  # a reload takes its own keys again, so unchanged facts keep theirs
        new = facts.number_facts(candidates, start, rows=count).withColumn(
            "source_file", F.lit(source_file).cast("string")
        )
        unresolved = facts.unresolved_from(resolved).withColumn("source_file", F.lit(source_file).cast("string"))
        kept_unresolved = self._partition("unresolved", UNRESOLVED_SCHEMA, batch)
        if mode == "replace":
            kept_unresolved = kept_unresolved.where(
                F.lit(False) if replace_all_files else ~F.col("source_file").eqNullSafe(F.lit(source_file))
            )
        loads = self._fact_loads(batch, kept.unionByName(new.select(*STORED_FACT_SCHEMA.fieldNames())))
        log = None if run_id is None else self._log_run(run_id, batch, loads[1][2])
        lost = kept_unresolved.unionByName(unresolved.select(*UNRESOLVED_SCHEMA.fieldNames()))
        loads.append(("unresolved", batch, self._write_load("unresolved", UNRESOLVED_SCHEMA, batch, lost), None))
        if silver_folder:
            loads.append(("silver", batch, silver_folder, None))
        self.commit(loads, [] if run_id is None else [run_id], log)
        return new.select(*FACT_COLUMNS)

    def _fact_loads(self, batch: dt.date, rows: DataFrame) -> list[tuple[str, dt.date, str, int | None]]:
        """Write a batch's facts and their summary; entries for ``commit``.

        The largest key is taken while writing, so that later loads need no scan for it.
        """
        keys = Observation()
        folder = self._write_load("fact_sales", STORED_FACT_SCHEMA, batch, rows.observe(keys, F.max("sales_key").alias("largest")))
        written = self._read_load("fact_sales", STORED_FACT_SCHEMA, folder)
        summary = self._write_load("revenue_summary", summaries.SUMMARY_SCHEMA, batch, summaries.summarise_facts(written))
        return [("fact_sales", batch, folder, keys.get["largest"] or 0), ("revenue_summary", batch, summary, None)]

    def clean_duplicate_facts(self) -> list[dt.date]:
        """Keep one fact (the smallest key) of each group loaded twice; rewrite only affected batches.

        Returns the batch dates that were rewritten; a second run finds none.
        """
        stored = self.own_facts()
        values = [c for c in STORED_FACT_SCHEMA.fieldNames() if c not in ("sales_key", "source_file")]
        groups = stored.groupBy(*values).agg(
            F.min("sales_key").alias("sales_key"), F.min_by("source_file", "sales_key").alias("source_file"), F.count(F.lit(1)).alias("_n")
        )
        affected = [r[0] for r in groups.where("_n > 1").select("ingestion_date").distinct().collect()]
        kept = groups.select(*STORED_FACT_SCHEMA.fieldNames())
        if affected:
            self.commit([load for batch in affected for load in self._fact_loads(batch, kept.where(F.col("ingestion_date") == F.lit(batch)))])
        return affected

    def clear_batch(self, batch: dt.date, run_id: int | None = None) -> None:
        """Remove every fact this warehouse loaded for ``batch``."""
        log = None if run_id is None else self._log_run(run_id, batch, None)
        self.commit([(name, batch, None, None) for name in ("fact_sales", "unresolved", "revenue_summary")], [] if run_id is None else [run_id], log)

    def quality_checks(self, until: dt.date | None = None) -> DataFrame:
        """The four checks over all facts (of batches up to ``until``), from the stored counts of each batch."""
        return quality.summary_checks(self.summary(until))

    def record_quality(self, batch: dt.date) -> DataFrame:
        """Run the four checks over all facts up to ``batch`` and store their results for it; returns them as stored."""
        path = self._partition_path("quality_results", batch)
        self.quality_checks(until=batch).write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def record_daily_quality(self, batches: list[dt.date]) -> DataFrame:
        """Store the four checks over all facts up to each of ``batches``, from running totals; returns them with ``ingestion_date``."""
        counts = quality.CHECK_COUNTS
        loaded = self._read("revenue_summary", summaries.SUMMARY_SCHEMA).select("ingestion_date", *counts)
        # the base warehouse's facts come before all batches
        base = self.summary(until=dt.date.min).select(F.lit(None).cast("date").alias("ingestion_date"), *counts)
        days = local_table(self.spark, [(batch, *[0] * len(counts)) for batch in batches], loaded.schema)
        totals = loaded.unionByName(base).unionByName(days).groupBy("ingestion_date").agg(*[F.sum(c).alias(c) for c in counts])
        # one row for each batch, which one task can add up
        so_far = Window.orderBy("ingestion_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        running = totals.select("ingestion_date", *[F.sum(c).over(so_far).alias(c) for c in counts])
        wanted = F.broadcast(days.select("ingestion_date"))
        checks = quality.checks_from_counts(running.join(wanted, "ingestion_date"), "ingestion_date").checkpoint(eager=True)
        self.write_by_day("quality_results", checks, "ingestion_date")
        return checks

    def load_batch(
        self,
        lines: DataFrame,
        batch,
        source_file: str | None = None,
        mode: str = "replace",
        replace_all_files: bool = True,
        store_silver: bool = True,
        run_id: int | None = None,
    ) -> DataFrame:
        """Curate bronze ``lines`` as one batch, add members, load facts; returns the new facts.

        With ``store_silver`` the batch's silver partition is replaced; a
        load of a single file among several of the same date keeps its
        curated lines as a checkpoint instead.
        """
        batch = parse_batch_date(batch)
        batch_lines = lines.withColumn("ingestion_date", F.lit(batch))
        curated = curate.curate_silver(batch_lines)
        folder = self._write_load("silver", SILVER_SCHEMA, batch, curated) if store_silver else None
        silver = self._read_load("silver", SILVER_SCHEMA, folder) if folder else curated.checkpoint(eager=True)
        self.add_members(silver, batch)
        return self.load_facts(silver, batch, source_file, mode, replace_all_files, run_id, folder)
