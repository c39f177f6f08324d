"""Loads in one pass leave what loading one after another leaves."""

from __future__ import annotations

import datetime as dt

from tillstream.plans.bulk_loads import Run, outcome
from tillstream.plans.loads import LOAD_LOG_COLUMNS, LOAD_LOG_SCHEMA, daily_warehouse_load, load_days_together
from tillstream.plans.warehouse import Warehouse

D1, D2 = dt.date(2025, 1, 2), dt.date(2025, 1, 3)
HEADER = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country\n"


def test_outcome_of_runs():
    runs = [
        Run(1, D1, "a", "replace"), Run(2, D1, "a", "append"), Run(3, D2, "a", "replace"), Run(4, D1, "b", "replace"),
        Run(5, D1, "a", "replace"), Run(6, D2, None, "replace"), Run(7, D2, None, "append"),
    ]
    result = outcome(runs, [(D1, "b"), (D1, None), (D2, "c")])
    assert result.contents == [(0, D1, "a"), (1, D2, "a"), (2, D1, "b")]
    assert sorted(result.placed) == [(0, 4, "a"), (2, 3, "b")]
    assert result.removed == [(-1, D1, "b"), (-3, D2, "c")]
    assert [change for change in result.changes if change[0] == 4] == [(4, 0, -1), (4, 0, -1), (4, 0, 1)]


def test_days_loaded_together_equal_one_after_another(spark, scratch):
    # Made-up exports for the test.
    texts = {
        ("b.csv", D2): "3,A,MUG NEW,1,2025-01-03,2.0,7,UK\n4,AA,BOX,1,2025-01-03,2.0,6,France\n",
        ("a.csv", D1): "1,B,JAR,1,2025-01-02,2.0,7,UK\n1,B,JAR,2,2025-01-02,2.0,7,UK\n2,A,MUG,1,2025-01-02,2.0,8,\n",
        ("c.json", dt.date(2025, 1, 4)): "{}",
    }
    rows = [(name, day, dt.datetime(2025, 1, 5), bytearray((HEADER + text).encode())) for (name, day), text in texts.items()]
    exports = spark.createDataFrame(rows, "file_name string, batch_date date, received_at timestamp, content binary")
    together, single = Warehouse(spark, f"{scratch}/together"), Warehouse(spark, f"{scratch}/single")
    load_days_together(spark, exports, together)
    for day in sorted(day for _, day in texts):
        daily_warehouse_load(spark, exports, single, day)
    assert len({r[0] for r in spark.read.parquet(together.path("commits")).select("commit_no").collect()}) == 1

    def tables(warehouse):
        log = spark.read.schema(LOAD_LOG_SCHEMA).parquet(warehouse.path("load_log")).select("batch_date", *LOAD_LOG_COLUMNS)
        checks = spark.read.parquet(warehouse.path("quality_results")).select("ingestion_date", "check_order", "violations", "passed")
        found = [warehouse.own_facts(), warehouse.unresolved(), warehouse.products(), warehouse.customers(), warehouse.countries(), warehouse.silver(), log, checks]
        return [sorted(map(repr, table.collect())) for table in found]

    assert tables(together) == tables(single)
    assert together.own_facts().count() == 3
