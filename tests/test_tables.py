"""Small tables that a query carries with it."""

from __future__ import annotations

import datetime as dt

from tillstream.sources.tables import local_table

SCHEMA = "item int, batch date, file string, known boolean"


def test_local_table_is_part_of_the_plan(spark, capsys):
    rows = [(1, dt.date(2025, 1, 2), None, True), (2, None, None, None)]
    table = local_table(spark, rows, SCHEMA)
    assert [tuple(row) for row in table.collect()] == rows
    assert local_table(spark, [], SCHEMA).schema == table.schema
    # joining an empty table reads nothing
    table.join(local_table(spark, [], "item int"), "item").explain()
    assert "Join" not in capsys.readouterr().out
