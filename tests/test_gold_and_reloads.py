"""Gold tables in SQL, ABC classes, delivery reports, landing by full name, and keys after reloads."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillstream.operators.abc_classes import product_abc_classes
from tillstream.plans import batch_jobs, gold
from tillstream.plans.loads import daily_warehouse_load
from tillstream.plans.warehouse import Warehouse

HEADER = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country\n"
DAY = [dt.date(2025, 1, 2), dt.date(2025, 1, 3)]


def _lines(*codes):
    """Made-up export lines, one invoice for each code."""
    return HEADER + "".join(f"{600 + i},{code},THING,2,2025-01-02 10:00:00,1.5,17850,France\n" for i, code in enumerate(codes))


def _exports(spark, rows):
    table = [(name, number, day, dt.datetime(2025, 1, 5), bytearray(text.encode())) for name, number, day, text in rows]
    return spark.createDataFrame(table, "file_name string, delivery_no int, batch_date date, received_at timestamp, content binary")


def test_star_keeps_every_fact(spark, small_dir):
    facts = spark.read.parquet(f"{small_dir}/warehouse_facts.parquet")
    star = gold.sales_star_view(spark, small_dir)
    assert star.count() == facts.count()
    no_member = facts.where("product_key IS NULL OR date_key IS NULL").select("sales_key")
    assert star.join(no_member, "sales_key").where("product_id IS NOT NULL AND full_date IS NOT NULL").count() == 0


@pytest.mark.parametrize("name", sorted(gold.REPORTS))
def test_sql_reports_equal_the_jobs(spark, small_dir, name):
    jobs = {
        "total_revenue": batch_jobs.report_total_revenue, "revenue_by_country": batch_jobs.report_revenue_by_country,
        "monthly_revenue": batch_jobs.report_monthly_revenue, "top_products": batch_jobs.report_top_products,
        "status_breakdown": batch_jobs.report_status_breakdown,
    }
    expected = jobs[name](spark, small_dir)
    got = gold.report(spark, small_dir, name).select(expected.columns)
    assert sorted(map(str, got.collect())) == sorted(map(str, expected.collect()))


def test_abc_classes(spark):
    rows = [("a", 50.0), ("a", 20.0), ("b", 10.0), ("c", 10.0), ("d", 6.0), ("e", 4.0), ("f", -3.0), ("g", None), (None, 9.0)]
    got = {r.product_id: (r.revenue, round(r.share_before, 4), r["class"]) for r in product_abc_classes(spark.createDataFrame(rows, "product_id string, revenue double")).collect()}
    assert got == {
        "a": (70.0, 0.0, "A"), "b": (10.0, 0.7, "A"), "c": (10.0, 0.7, "A"), "d": (6.0, 0.9, "B"), "e": (4.0, 0.96, "C"), "f": (-3.0, 1.0, "C"), "g": (0.0, 1.0, "C"),
    }


def test_reloading_an_older_day_keeps_its_keys(spark, scratch):
    exports = _exports(spark, [("a.csv", 1, DAY[0], _lines("X", "Y", "Z")), ("b.csv", 1, DAY[1], _lines("X", "Q"))])
    warehouse = Warehouse(spark, f"{scratch}/warehouse")
    for day in DAY:
        daily_warehouse_load(spark, exports, warehouse, day)
    before = sorted(map(str, warehouse.own_facts().collect()))
    daily_warehouse_load(spark, exports, warehouse, DAY[0])
    assert sorted(map(str, warehouse.own_facts().collect())) == before
    results = spark.read.parquet(warehouse.path("quality_results"))
    assert results.groupBy("ingestion_date").agg(F.count_if("passed").alias("n")).select("n").distinct().collect() == [(4,)]


def test_tables_stored_side_by_side_join_without_a_shuffle(spark, scratch):
    facts = spark.range(5_000).select("id", (F.col("id") % 700).alias("customer_key"), F.lit(2.0).alias("revenue"))
    customers = spark.range(600).select(F.col("id").alias("customer_key"), F.concat(F.lit("c"), "id").alias("customer_id"))
    names = ("facts_by_customer", "customers_by_key")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        gold.store_side_by_side(facts, customers, "customer_key", names, scratch, 4)
        joined = spark.table(names[0]).join(spark.table(names[1]), "customer_key")
        per_customer = joined.groupBy("customer_key", "customer_id").agg(F.sum("revenue").alias("revenue"))
        plan = per_customer._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        plain = facts.join(customers, "customer_key").groupBy("customer_key", "customer_id").agg(F.sum("revenue").alias("revenue"))
        assert per_customer.exceptAll(plain).count() == 0 and per_customer.count() == 600
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        for name in names:
            spark.sql(f"DROP TABLE IF EXISTS {name}")
