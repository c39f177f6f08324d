"""The 14-line golden batch and its follow-up batch, through ingest, curation, load and reports."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillstream.operators import quality, reports
from tillstream.plans.loads import daily_warehouse_load
from tillstream.plans.warehouse import Warehouse

# Made-up shop export lines for the test; each row pins down one rule.
BATCH_1 = """InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country
1001,A1,RED MUG,6,2023-12-31 08:26:00,2.50,101.0,United Kingdom
1001,A1,RED MUG,6,2023-12-31 08:26:00,2.50,101.0,United Kingdom
1001,B2,"FRAME 7"" WIDE, OAK",2,2023-12-31 08:26:00,10.00,101.0,United Kingdom
1001,B2,"FRAME 7"" WIDE, OAK",5,2023-12-31 08:27:00,10.00,101.0,United Kingdom
1002,A1,RED MUG,1,2024-01-01 09:00:00,0,102,France
1002,A1,RED MUG V2,4,2024-01-01 09:05:00,2.50, 102 ,France
C1003,A1,RED MUG,-2,2024-01-01 10:00:00,2.50,101,United Kingdom
C1004,C3,RED MUG,1,2024-01-01 10:30:00,3.00,102,France
1005,B2,"FRAME 7"" WIDE, OAK",-1,2024-01-01 11:00:00,10.00,103,Germany
c1006,C3,RED MUG,0,2024-01-01 12:00:00,3.00,103,Germany
1007,D4,,,2024-01-01 13:00:00,1.25,103,Germany
1008,A1,RED MUG,3,2024-01-01 14:00:00,2.50,,France
1009,A1,RED MUG,1,2024-01-01 15:00:00,-4.00,102,France
1010,E5,TIN BOX,2,2024-01-01 16:00:00,4.00,104,
"""

BATCH_2 = """InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country
1011,A1,BLUE MUG,2,2024-01-02 09:00:00,2.50,101,United Kingdom
1012,A0,CANDLE,10,2024-01-02 10:00:00,1.10,GUEST7,Austria
1001,A1,RED MUG,6,2023-12-31 08:26:00,2.50,101,United Kingdom
"""

D1, D2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)


def _exports(spark, files):
    rows = [(name, day, dt.datetime(2024, 1, 1, 6, 0), bytearray(text.encode())) for name, day, text in files]
    return spark.createDataFrame(rows, "file_name string, batch_date date, received_at timestamp, content binary")


@pytest.fixture()
def exports(spark):
    return _exports(spark, [("in/d1/export.csv", D1, BATCH_1), ("in/d2/export.csv", D2, BATCH_2)])


def _warehouse(spark, scratch):
    return Warehouse(spark, f"{scratch}/warehouse")


def _total(wh):
    return reports.total_revenue(wh.facts()).first()["total_revenue"]


def test_first_batch_star_schema_and_reports(spark, exports, scratch):
    wh = _warehouse(spark, scratch)
    new = daily_warehouse_load(spark, exports, wh, D1)
    assert new.count() == 8
    products = [tuple(r) for r in wh.products().orderBy("product_key").collect()]
    assert products == [
        (1, "A1", "RED MUG"),
        (2, "B2", 'FRAME 7" WIDE, OAK'),
        (3, "C3", "RED MUG"),
        (4, "D4", None),
        (5, "E5", "TIN BOX"),
    ]
    assert [tuple(r) for r in wh.customers().orderBy("customer_key").collect()] == [
        (1, "101"), (2, "102"), (3, "103"), (4, "104"),
    ]
    assert [tuple(r) for r in wh.countries().orderBy("country_key").collect()] == [
        (1, "France"), (2, "Germany"), (3, "United Kingdom"),
    ]
    dates = [tuple(r) for r in wh.dim_date().orderBy("date_key").collect()]
    assert dates == [
        (20231231, dt.date(2023, 12, 31), 31, 12, "December", 2023, 4, 7, "Sunday"),
        (20240101, dt.date(2024, 1, 1), 1, 1, "January", 2024, 1, 1, "Monday"),
    ]
    facts = wh.facts()
    assert _total(wh) == 33.0
    assert [tuple(r) for r in reports.revenue_by_country(facts, wh.countries()).collect()] == [
        ("United Kingdom", 30.0), ("France", 13.0), ("Germany", -10.0),
    ]
    assert [tuple(r) for r in reports.monthly_revenue(facts).collect()] == [
        (2023, 12, "December", 35.0), (2024, 1, "January", -2.0),
    ]
    assert [tuple(r) for r in reports.top_products(facts, wh.products()).collect()] == [
        ("RED MUG", 23.0), ('FRAME 7" WIDE, OAK', 10.0), (None, None),
    ]
    assert [tuple(r) for r in reports.status_breakdown(facts).collect()] == [
        ("COMPLETED", 5, 45.0), ("CANCELLED", 2, -2.0), ("RETURN", 1, -10.0),
    ]
    assert all(r["passed"] for r in quality.enforce_quality_gate(wh.quality_checks()))


def test_empty_reload_leaves_no_rows(spark, exports, scratch):
    wh = _warehouse(spark, scratch)
    daily_warehouse_load(spark, exports, wh, D1)
    header_only = _exports(spark, [("in/d1/export.csv", D1, BATCH_1.splitlines()[0] + "\n")])
    # The reload empties the only batch, so the gate's first check fails; the load itself stays.
    with pytest.raises(quality.QualityGateError, match="not_empty"):
        daily_warehouse_load(spark, header_only, wh, D1)
    assert wh.facts().where(F.col("ingestion_date") == D1).count() == 0


def test_batch_date_is_validated(spark, exports, scratch):
    with pytest.raises(ValueError):
        daily_warehouse_load(spark, exports, _warehouse(spark, scratch), "2024-13-40")
