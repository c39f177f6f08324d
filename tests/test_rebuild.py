"""A warehouse rebuilt from all deliveries: corrections replace files, and lines sent again count once."""

from __future__ import annotations

import datetime as dt

from tillstream.plans.rebuild import rebuild_warehouse
from tillstream.schemas import BRONZE_SCHEMA

D1, D2 = dt.date(2025, 3, 1), dt.date(2025, 3, 2)
AT = dt.datetime(2025, 3, 3, 2, 0)
HEADER = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country\n"


def _line(invoice, code, quantity, day, file, country="France"):
    # Made-up export line for the test.
    return (invoice, code, "MUG", quantity, "2025-02-28 10:00:00", "2.0", "101.0", country, day, file, AT)


def _csv(*rows):
    return bytearray((HEADER + "".join(f"{i},{c},MUG,{q},2025-02-28 10:00:00,2.0,101,France\n" for i, c, q in rows)).encode())


def test_last_acceptable_delivery_counts(spark, scratch):
    bronze = spark.createDataFrame(
        [
            _line("1", "A", "1", D1, "a.csv"),
            _line("2", "B", "1", D1, "b.csv"),
            _line("2", "C", "1", D1, "b.csv", country=None),
            _line(None, "E", "1", D1, "b.csv"),
            _line("2", "B", "7", D2, "c.csv"),  # sent again in a later batch
            _line(None, "E", "1", D2, "c.csv"),  # no invoice number: another sale
            _line("9", "Z", "1", D2, "gone.csv"),
        ],
        BRONZE_SCHEMA,
    )
    exports = spark.createDataFrame(
        [("a.csv", D1, AT, _csv(("1", "A", 2))), ("a.csv", D2, AT, _csv(("4", "D", 4)))],
        "file_name string, batch_date date, received_at timestamp, content binary",
    )
    later = AT + dt.timedelta(days=1)
    again = spark.createDataFrame(
        [
            (5, "a.csv", D1, later, _csv(("1", "A", 3))),
            (4, "a.csv", D1, later, _csv(("1", "A", 8))),  # same time, smaller number: older
            (6, "a.csv", D1, later + dt.timedelta(days=1), bytearray(b"InvoiceNo,StockCode\n1,A\n")),
            (7, "gone.csv", D2, later, bytearray(HEADER.encode())),
            (8, "b.json", D1, later, bytearray(b"{}")),
        ],
        "delivery_id long, file_name string, batch_date date, received_at timestamp, content binary",
    )
    facts = rebuild_warehouse(bronze, exports, again, scratch)
    got = {(r["ingestion_date"], r["transaction_id"], r["product_id"], r["quantity"], r["customer_id"], r["revenue"]) for r in facts.collect()}
    assert got == {
        (D1, "1", "A", 3, "101", 6.0), (D1, None, "E", 1, "101", 2.0), (D2, None, "E", 1, "101", 2.0),
        (D2, "2", "B", 7, "101", 14.0), (D2, "4", "D", 4, "101", 8.0),
    }
    assert sorted(r["sales_key"] for r in facts.collect()) == [1, 2, 3, 4, 5]
    lost = spark.read.parquet(f"{scratch}/lines_without_fact").select("transaction_id", "product_id", "reason")
    assert sorted(map(tuple, lost.collect())) == [("2", "B", "sent_again"), ("2", "C", "no_country")]
    rejected = spark.read.parquet(f"{scratch}/rejected_deliveries")
    assert sorted(r["delivery_id"] for r in rejected.collect()) == [6, 8]
    assert spark.read.parquet(f"{scratch}/dim_product").count() == 4
