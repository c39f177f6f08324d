"""Reversals matched to sales, and the least number of invoices behind a frequent product set."""

from __future__ import annotations

import datetime as dt

from tillstream.operators.reversals import reversals_to_sales
from tillstream.operators.sales import frequent_product_sets
from tillstream.schemas import SILVER_SCHEMA

BATCH = dt.date(2025, 2, 1)


def _line(inv, code, qty, status, day, customer="7", hour=9, price=2.0):
    """A made-up curated line; ``day`` None means that it has no time."""
    time = None if day is None else dt.datetime(2025, 1, day, hour)
    return (inv, code, "MUG", qty, price, customer, time, "UK", status, qty * price, time and time.date(), BATCH)


def test_reversals_take_the_latest_earlier_sale(spark):
    rows = [
        _line("1", "A", 5, "COMPLETED", 1),
        _line("3", "A", 2, "COMPLETED", 4, customer="7.0"),
        _line("2", "A", 3, "COMPLETED", 4),  # same time as invoice 3: the smaller number counts
        _line("4", "A", 0, "COMPLETED", 5),  # nothing sold
        _line("5", "A", 9, "COMPLETED", 20),  # after the reversal
        _line("C6", "A", -1, "CANCELLED", 9),
        _line("7", "A", -1, "RETURN", 4),  # at the time of the sale itself
        _line("8", "A", -1, "RETURN", None),
        _line("9", "A", -1, "RETURN", 9, customer="8"),
        _line("10", None, -1, "RETURN", 9),
        _line(None, None, 1, "COMPLETED", 1),
    ]
    out = reversals_to_sales(spark.createDataFrame(rows, SILVER_SCHEMA)).collect()
    got = {r.transaction_id: (r.sale_transaction_id, r.sale_quantity, r.days_since_sale) for r in out}
    nothing = (None, None, None)
    assert len(out) == 5
    assert got == {"C6": ("2", 3, 5), "7": ("2", 3, 0), "8": nothing, "9": nothing, "10": nothing}


def test_frequent_sets_need_five_invoices(spark):
    baskets = ["AB"] * 5 + ["AC"] * 4
    rows = [_line(str(i), code, 1, "COMPLETED", 1) for i, basket in enumerate(baskets) for code in basket]
    silver = spark.createDataFrame(rows, SILVER_SCHEMA)
    got = {tuple(r["items"]): r.invoice_count for r in frequent_product_sets(silver).collect()}
    assert got == {("A",): 9, ("B",): 5, ("A", "B"): 5}
    assert frequent_product_sets(silver.where("transaction_id < '3'")).count() == 0
    assert frequent_product_sets(silver.limit(0)).count() == 0
