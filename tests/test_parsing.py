"""Text parsing of export fields: quantities, prices, timestamps and customer ids."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from tillstream.functions import parsing
from tillstream.functions import (
    canonical_customer_id,
    date_from_key,
    parse_local_timestamp,
    parse_price,
    parse_quantity,
    trim_spaces,
)


def _one(spark, expr, value, typ="string"):
    return spark.createDataFrame([(value,)], f"v {typ}").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text,expected",
    [("6", 6), ("6.0", 6), ("6.7", 6), ("-6.7", -6), (" 12", 12), ("+3", 3), ("1e2", 100), ("NA", None),
     ("abc", None), ("1,25", None), ("3e10", None), ("", None), (None, None), ("2147483648", None), ("0x10", None),
     ("6.99999999999e0", 6), ("-1.29e1", -12), ("1234e-2", 12), ("5e-1", 0), ("0e999", 0), ("1e-999999999999", 0), ("1e999999999999", None), ("0.00000000000000000000012e23", 12), ("1e400", None), (".5e1", 5)],
)
def test_quantity(spark, text, expected):
    assert _one(spark, parse_quantity, text) == expected


@pytest.mark.parametrize(
    "text,expected",
    [("2.50", 2.5), ("0", 0.0), ("-4", -4.0), ("NaN", None), ("Infinity", None), ("-Infinity", None),
     ("1,25", None), ("7.5300000000003", 7.5300000000003), (" 1.5 ", 1.5), ("1.5d", None), ("1e400", None)],
)
def test_price(spark, text, expected):
    assert _one(spark, parse_price, text) == expected


@pytest.mark.parametrize(
    "text,expected",
    [("2024-01-01 09:05:00", dt.datetime(2024, 1, 1, 9, 5)), ("2024-01-01T09:05", dt.datetime(2024, 1, 1, 9, 5)),
     ("2024-01-01", dt.datetime(2024, 1, 1)), ("2024-01-01 09:05:07.250", dt.datetime(2024, 1, 1, 9, 5, 7, 250000)),
     ("12/1/2010 8:26", None), ("03/01/2025 08:26", None), ("2025-02-30 10:00:00", None), ("garbage", None)],
)
def test_local_timestamp(spark, text, expected):
    assert _one(spark, parse_local_timestamp, text) == expected


@pytest.mark.parametrize(
    "raw,expected",
    [("17850", "17850"), ("17850.0", "17850"), (" 17850 ", "17850"), ("\t17850", "17850"), ("017850", "17850"),
     ("G1000042", "G1000042"), ("", ""), ("  ", ""), (" GUEST7 ", "GUEST7"), ("-5.00", "-5"), ("17850.5", "17850.5"),
     ("1e-11", "1e-11"), ("1e30", "1" + "0" * 30), ("1.785e4", "17850"), ("-1.5e1", "-15"), ("0e999", "0"), ("1e999", "1e999"), ("12.0e-1", "12.0e-1"), ("120e-1", "12")],
)
def test_canonical_customer_id(spark, raw, expected):
    assert _one(spark, canonical_customer_id, raw) == expected


def test_trim_keeps_tabs(spark):
    assert _one(spark, trim_spaces, "\t101 ") == "\t101"


@pytest.mark.parametrize(
    "key,expected",
    [(20240229, dt.date(2024, 2, 29)), (20230229, None), (2024011, None), (None, None), (99991231, dt.date(9999, 12, 31))],
)
def test_date_from_key(spark, key, expected):
    assert _one(spark, date_from_key, key, "int") == expected


def test_generated_code_of_typed_lines_can_be_compiled(spark, capsys):
    # the JVM interprets methods of more than 8,000 bytes, which takes several times as long
    text = spark.range(10).select(F.col("id").cast("string").alias("text"))
    text.select(parse_quantity("text"), canonical_customer_id("text")).explain(mode="codegen")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8_000


def test_usual_customer_numbers_take_no_slow_path(spark):
    # padded numbers and those with a fraction of zeros are common; the rule for rare forms costs many times as much
    raw = spark.createDataFrame([(text,) for text in ("17850", "17850.0", " 17850 ", "\t17850.00 ", "17850.")], "raw string")
    usual = raw.where(F.col("raw").rlike(parsing.USUAL_CUSTOMER))
    assert [r[0] for r in usual.select(canonical_customer_id("raw")).collect()] == ["17850"] * 5
