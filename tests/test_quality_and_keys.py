"""Quality gate on corrupted facts, warehouse audits, and distributed numbering."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillstream.operators import keys, quality
from tillstream.schemas import FACT_SCHEMA


def _facts(spark, rows):
    base = dict(sales_key=1, transaction_id="1", date_key=20240101, product_key=1, customer_key=1, country_key=1,
                quantity=1, unit_price=1.0, revenue=1.0, transaction_status="COMPLETED", ingestion_date=None)
    return spark.createDataFrame([tuple({**base, "sales_key": i + 1, **r}[f] for f in FACT_SCHEMA.fieldNames())
                                  for i, r in enumerate(rows)], FACT_SCHEMA)


def _violations(df):
    return {r["check_name"]: r["violations"] for r in quality.quality_checks(df).collect()}


def test_gate_checks(spark):
    assert _violations(spark.createDataFrame([], FACT_SCHEMA))["not_empty"] == 1
    assert _violations(_facts(spark, [{"product_key": None, "country_key": None}, {}]))["keys_present"] == 1
    assert _violations(_facts(spark, [{"revenue": -1.0}]))["revenue_sign"] == 1
    assert _violations(_facts(spark, [{"revenue": -1.0, "transaction_status": None}]))["revenue_sign"] == 0
    assert _violations(_facts(spark, [{"unit_price": -1.0}]))["price_sign"] == 1
    assert _violations(_facts(spark, [{"unit_price": 0.0}, {"unit_price": None}]))["price_sign"] == 0


def test_gate_names_first_failure(spark):
    df = _facts(spark, [{"product_key": None, "unit_price": -2.0}])
    with pytest.raises(quality.QualityGateError, match="keys_present"):
        quality.enforce_quality_gate(quality.quality_checks(df))


def test_orphans_and_duplicates(spark):
    facts = _facts(spark, [{"product_key": 999, "revenue": 2.005}, {}, {"date_key": 20230230}])
    dims = spark.createDataFrame([(1, "A", "n"), (1, "A", "m")], "product_key long, product_id string, product_name string")
    cust = spark.createDataFrame([(1, "7")], "customer_key long, customer_id string")
    ctry = spark.createDataFrame([(1, "UK")], "country_key long, country_name string")
    orphans = {(r["key_name"], r["key_value"]): (r["fact_count"], r["revenue"])
               for r in quality.orphan_key_audit(facts, dims, cust, ctry).collect()}
    assert orphans == {("product_key", 999): (1, 2.01), ("date_key", 20230230): (1, 1.0)}
    dup = {(r["column_name"], r["key_value"]) for r in quality.key_uniqueness_audit(dims, cust, ctry, facts).collect()}
    assert dup == {("product_key", "1"), ("product_id", "A")}


def test_duplicate_loads_cleanup(spark):
    facts = _facts(spark, [{}, {}, {"transaction_id": None}, {"transaction_id": None}, {"quantity": 5}])
    loads = quality.fact_duplicate_loads(facts).collect()
    assert sorted((r["copies"], r["first_sales_key"]) for r in loads) == [(2, 1), (2, 3)]
    cleaned = quality.fact_duplicate_cleanup(facts)
    assert sorted(r[0] for r in cleaned.select("sales_key").collect()) == [1, 3, 5]
    assert quality.fact_duplicate_cleanup(cleaned).count() == 3


def test_sequential_keys_match_row_number(spark):
    df = spark.range(0, 5000).select(
        (F.col("id") % 97).cast("string").alias("a"), F.when(F.col("id") % 7 == 0, None).otherwise(F.col("id")).alias("b")
    ).dropDuplicates(["a", "b"])
    keyed = keys.assign_sequential_keys(df, ["a", "b"], "k", start=100, num_partitions=7)
    expected = df.withColumn("k", F.row_number().over(Window.orderBy("a", "b")) + 100)
    assert keyed.exceptAll(expected.select(keyed.columns)).count() == 0
    assert keyed.count() == df.count()


def test_count_smaller_matches_brute_force(spark):
    values = [3, 1, 4, 1, 5, 9, 2, 6, 5, 3, 5, None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v int")
    got = {r["id"]: r["below"] for r in keys.count_smaller(df, "v", "below", num_partitions=3).collect()}
    for i, v in enumerate(values):
        want = None if v is None else sum(1 for w in values if w is not None and w < v)
        assert got[i] == want


def test_repeated_keys_are_found_in_their_ranges(spark):
    keys = [*range(1, 70_000), 5, 5, 40_000, -3, -3, 0, None, None]
    facts = spark.createDataFrame([(k,) for k in keys], "sales_key long")
    products = spark.createDataFrame([(1, "a"), (2, "a"), (2, "A")], "product_key int, product_id string")
    none = spark.createDataFrame([], "customer_key int, customer_id string, country_key int, country_name string")
    found = quality.key_uniqueness_audit(products, none, none, facts)
    assert sorted(tuple(r)[1:] for r in found.collect()) == [
        ("product_id", "a", 2), ("product_key", "2", 2), ("sales_key", "-3", 2), ("sales_key", "40000", 2), ("sales_key", "5", 3),
    ]
