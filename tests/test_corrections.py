"""Quarantine, corrected deliveries, restated facts and product names over time, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from tillstream.operators.product_history import extend_versions, product_versions
from tillstream.schemas import BRONZE_SCHEMA, DIM_PRODUCT_SCHEMA, SILVER_SCHEMA

HEADER = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country\n"
DAY = dt.date(2025, 1, 2)
TIME = "2025-01-02 10:00:00"


def _line(invoice, code, quantity="2", price="1.5", customer="17850", file="a.csv"):
    return (invoice, code, "THING", quantity, TIME, price, customer, "France", DAY, file, dt.datetime(2025, 1, 3))


@pytest.fixture()
def bronze(spark):
    rows = [
        _line("1", "X"), _line("2", "Y", customer=None), _line("3", "Z", price="0"), _line("4", "W", customer=None),
        _line("7", "T"), _line("5", "V", customer=None, file="b.csv"), _line("8", "S", file="b.csv"),
    ]
    return spark.createDataFrame(rows, BRONZE_SCHEMA)


@pytest.fixture()
def redeliveries(spark):
    def text(*lines):
        return bytearray((HEADER + "".join(f"{i},{c},THING,{q},{TIME},{p},17850,France\n" for i, c, q, p in lines)).encode())

    rows = [
        (1, "a.csv", 5, text(("9", "OLD", 1, 1))),
        (2, "a.csv", 6, text(("1", "X", 3, 1.5), ("2", "Y", 2, 1.5), ("3", "Z", 2, 0), ("6", "U", 1, 4))),
        (3, "a.csv", 7, bytearray(b"InvoiceNo,StockCode\n1,X\n")),  # lacks columns, so it is not accepted
        (4, "c.csv", 7, text(("1", "X", 9, 9))),  # never landed before
    ]
    table = [(i, name, DAY, dt.datetime(2025, 1, day), content) for i, name, day, content in rows]
    return spark.createDataFrame(table, "delivery_id long, file_name string, batch_date date, received_at timestamp, content binary")


def test_product_names_over_time(spark):
    days = [DAY + dt.timedelta(days=i) for i in range(4)]
    products = spark.createDataFrame([(2, "A", "other"), (1, "A", "old")], DIM_PRODUCT_SCHEMA)
    named = [(0, "A", "old"), (1, "A", "new"), (2, "A", None), (3, "A", "old"), (1, "B", None), (2, "B", "b"), (2, "B", "c"), (3, "B", "b")]

    def silver(rows):
        lines = [{"ingestion_date": days[day], "product_id": code, "product_name": name} for day, code, name in rows]
        return spark.createDataFrame([tuple(line.get(c) for c in SILVER_SCHEMA.fieldNames()) for line in lines], SILVER_SCHEMA)

    whole = product_versions(products, silver(named))
    expected = [
        ("A", 1, "old", None, days[1]), ("A", 2, "new", days[1], days[3]), ("A", 3, "old", days[3], None),
        ("B", 1, None, days[1], days[2]), ("B", 2, "b", days[2], None),
    ]
    assert sorted(map(tuple, whole.collect())) == expected
    first = product_versions(products, silver([row for row in named if row[0] < 2]))
    assert sorted(map(tuple, extend_versions(first, silver([row for row in named if row[0] >= 1])).collect())) == expected
