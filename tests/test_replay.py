"""Replay of requested loads: order, replace, append, empty runs and resume."""

from __future__ import annotations

import datetime as dt

from tillstream.plans.loads import natural_facts, replay_runs
from tillstream.plans.warehouse import Warehouse
from tillstream.schemas import BRONZE_SCHEMA

D1, D2 = dt.date(2025, 5, 1), dt.date(2025, 5, 2)
AT = dt.datetime(2025, 5, 1, 2, 0)


def _line(inv, code, file, day):
    # Made-up landed export line for the test.
    return (inv, code, "MUG", "2", f"{day.isoformat()} 09:00:00", "1.50", "7", "UK", day, file, AT)


def _tables(spark, root):
    lines = [_line("1", "A", "a.csv", D1), _line("2", "B", "a.csv", D1), _line("3", "C", "b.csv", D2)]
    spark.createDataFrame(lines, BRONZE_SCHEMA).write.parquet(f"{root}/invoice_lines.parquet")
    spark.createDataFrame([], "file_name string, batch_date date, received_at timestamp, content binary").write.parquet(
        f"{root}/export_files.parquet"
    )


def _runs(spark, rows):
    return spark.createDataFrame(
        [(rid, day, f, mode, dt.datetime(2025, 5, 1, 0, i)) for i, (rid, day, f, mode) in enumerate(rows)],
        "run_id long, batch_date date, source_file string, load_mode string, requested_at timestamp",
    )


def test_replay_modes_and_resume(spark, scratch):
    data = f"{scratch}/data"
    _tables(spark, data)
    wh = Warehouse(spark, f"{scratch}/wh")
    runs = _runs(spark, [(1, D1, "a.csv", "replace"), (2, D2, "b.csv", "replace"), (3, D1, "a.csv", "replace")])
    replay_runs(spark, data, wh, runs)
    facts = natural_facts(wh).collect()
    assert sorted((r["ingestion_date"], r["transaction_id"]) for r in facts) == [(D1, "1"), (D1, "2"), (D2, "3")]

    more = _runs(spark, [(1, D1, "a.csv", "replace"), (2, D2, "b.csv", "replace"), (3, D1, "a.csv", "replace"),
                         (4, D1, "a.csv", "append"), (5, D2, None, "replace")])
    replay_runs(spark, data, wh, more)
    facts = natural_facts(wh).collect()
    assert sorted((r["ingestion_date"], r["transaction_id"]) for r in facts) == [
        (D1, "1"), (D1, "1"), (D1, "2"), (D1, "2"),
    ]
    assert {r["customer_id"] for r in facts} == {"7"} and {r["revenue"] for r in facts} == {3.0}
    assert wh.own_facts().select("sales_key").distinct().count() == 4
    assert wh.finished_runs() == {1, 2, 3, 4, 5}
