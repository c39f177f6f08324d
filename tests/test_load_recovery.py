"""Loads that stop halfway leave the warehouse as it was; the load log tells what each day holds."""

from __future__ import annotations

import datetime as dt

import pytest

from tillstream.plans.loads import LOAD_LOG_SCHEMA, daily_warehouse_load, replay_runs
from tillstream.plans.warehouse import Warehouse
from tillstream.schemas import BRONZE_SCHEMA

HEADER = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country\n"
DAY = dt.date(2025, 1, 2)


class Stopped(Exception):
    """Stands for a stop of the whole job."""


def _stop(*args, **kwargs):
    raise Stopped


def test_an_append_stopped_before_its_commit_is_loaded_once(spark, scratch, monkeypatch):
    # Made-up landed lines for the test: two files of one batch.
    lines = [
        (inv, code, "MUG", "2", "2025-01-02 09:00:00", "1.50", "7", "UK", DAY, file, dt.datetime(2025, 1, 2, 2))
        for inv, code, file in (("1", "A", "a.csv"), ("2", "B", "b.csv"))
    ]
    spark.createDataFrame(lines, BRONZE_SCHEMA).write.parquet(f"{scratch}/invoice_lines.parquet")
    runs = spark.createDataFrame(
        [(1, DAY, "a.csv", "replace", 1), (2, DAY, "b.csv", "append", 2)],
        "run_id long, batch_date date, source_file string, load_mode string, requested_at long",
    )
    warehouse = Warehouse(spark, f"{scratch}/warehouse")
    replay_runs(spark, scratch, warehouse, runs.where("run_id = 1"))
    with monkeypatch.context() as patched:
        patched.setattr(Warehouse, "commit", _stop)
        with pytest.raises(Stopped):
            replay_runs(spark, scratch, warehouse, runs)
    again = Warehouse(spark, f"{scratch}/warehouse")
    assert [r.transaction_id for r in again.own_facts().collect()] == ["1"] and again.finished_runs() == {1}
    replay_runs(spark, scratch, again, runs)
    assert sorted((r.transaction_id, r.sales_key) for r in again.own_facts().collect()) == [("1", 1), ("2", 2)]


def test_load_log(spark, scratch):
    # Made-up export: one line without a customer, one repeated, one without a country.
    text = HEADER + (
        "1,A,MUG,1,2025-01-02,2.0,7,UK\n1,A,MUG,1,2025-01-02,2.0,7,UK\n2,B,BOX,1,2025-01-02,2.0,,UK\n3,C,JAR,1,2025-01-02,2.0,8,\n"
    )
    rows = [(name, DAY, dt.datetime(2025, 1, 3), bytearray(body.encode())) for name, body in (("a.csv", text), ("b.json", "{}"), ("c.csv", "InvoiceNo\n1\n"))]
    exports = spark.createDataFrame(rows, "file_name string, batch_date date, received_at timestamp, content binary")
    warehouse = Warehouse(spark, f"{scratch}/warehouse")
    for _ in range(2):  # a rerun leaves the row as it was
        daily_warehouse_load(spark, exports, warehouse, DAY)
        log = spark.read.schema(LOAD_LOG_SCHEMA).parquet(warehouse.path("load_log")).collect()
        assert [r.asDict() for r in log] == [{
            "batch_date": DAY, "files": 3, "rejected_files": 2, "raw_rows": 4, "valid_rows": 3, "silver_rows": 2, "fact_rows": 1,
            "unresolved_rows": 1, "new_products": 2, "new_customers": 2, "new_countries": 1, "first_failed_check": None,
        }]
