"""Rules for single values and records, each with its expected result written out."""

from __future__ import annotations

from pyspark.sql import functions as F

from tillstream.functions import parsing
from tillstream.operators import forecast
from tillstream.sources import exports

# The export below is made up for the test.
EXPORT = (
    "Country,InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID\r\n"
    ",536365,85123A,PLAIN,6,2025-01-02,2.5,17850\r\n"
    'France,536366,22752,12" RULER,1,2025-01-02,3,17850\n'
    'France,536367,22753,6" RULER,1,2025-01-02,3,17850\n'
    "\n"
    "Spain,536368,X\n"
    'Spain,536369,X,"two ""quoted""\nlines, one field"s,1,2025-01-02,1,9'
)


def _files(spark, text):
    return spark.createDataFrame([("a/x.csv", bytearray(text.encode()))], "file_name string, content binary")


def test_csv_records(spark):
    rows = exports.csv_export_scan(_files(spark, EXPORT)).orderBy("record_number").collect()
    assert [(r.Country, r.InvoiceNo, r.StockCode, r.Description, r.CustomerID) for r in rows] == [
        (None, "536365", "85123A", "PLAIN", "17850"),
        ("France", "536366", "22752", '12" RULER', "17850"),
        ("France", "536367", "22753", '6" RULER', "17850"),
        ("Spain", "536368", "X", None, None),
        ("Spain", "536369", "X", 'two "quoted"\nlines, one fields', "9"),
    ]


def test_header_with_an_empty_first_name(spark):
    header = exports.export_headers(_files(spark, ",InvoiceNo,StockCode\n1,2,3")).first().header
    assert header == ["", "InvoiceNo", "StockCode"]


def _values(spark, rule, texts):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select("i", rule("t").alias("v"))
    return [r.v for r in rows.orderBy("i").collect()]


def test_quantities_are_cut_toward_zero(spark):
    texts = ["6.99999999999999", "-6.7", ".5", " 12\n", "1.2e1", "3e10", "abc", None, "99999999999"]
    assert _values(spark, parsing.parse_quantity, texts) == [6, -6, 0, 12, 12, None, None, None, None]


def test_timestamps_end_with_the_text(spark):
    got = _values(spark, parsing.parse_local_timestamp, ["2025-01-03\n", "2025-01-03", "2025-01-03T08:26"])
    assert [str(v) for v in got] == ["None", "2025-01-03 00:00:00", "2025-01-03 08:26:00"]


def test_customer_ids_whole_by_their_text(spark):
    long_id = "123456789012345678901234567890"
    texts = ["17850.0", "17850.00000000001", f"\t00{long_id}", "1.785e4", "-0.0", "17850\n", " guest 7 "]
    assert _values(spark, parsing.canonical_customer_id, texts) == ["17850", "17850.00000000001", long_id, "17850", "0", "17850\n", "guest 7"]


def test_forecast_uses_the_whole_history(spark):
    rows = [("A", "2025-01-06", 20), ("A", "2025-04-07", 6), ("B", "2025-04-07", 5)]
    silver = spark.createDataFrame(rows, "product_id string, d string, quantity int").select(
        "product_id", F.to_date("d").alias("transaction_date"), "quantity", F.lit("COMPLETED").alias("transaction_status")
    )
    got = {(r.product_id, r.horizon): r for r in forecast.weekly_demand_forecast(silver).collect()}
    units = [6] + [0] * 12 + [20]
    weights = [0.7**age for age in range(14)]
    level = sum(u * w for u, w in zip(units, weights)) / sum(weights)
    assert got["A", 1].history_weeks == 14 and got["A", 1].last_week_units == 6
    assert abs(got["A", 1].forecast_units - (level - 14 / 13 * 0.8)) < 0.01
    assert got["B", 4].forecast_units == 5.0 and len(got) == 8
