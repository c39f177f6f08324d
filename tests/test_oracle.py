"""Fact-table reports and audits against their reference SQL run in DuckDB."""

from __future__ import annotations

import pytest

from tests.helpers import assert_same_rows, duckdb_query
from tillstream.operators import curate, fact_repair, quality, reports
from tillstream.plans import batch_jobs, repairs

WAREHOUSE = ["warehouse_facts", "warehouse_products", "warehouse_customers", "warehouse_countries"]

CASES = [
    (batch_jobs.report_total_revenue, reports.TOTAL_REVENUE_SQL),
    (batch_jobs.report_revenue_by_country, reports.REVENUE_BY_COUNTRY_SQL),
    (batch_jobs.report_monthly_revenue, reports.MONTHLY_REVENUE_SQL),
    (batch_jobs.report_top_products, reports.TOP_PRODUCTS_SQL),
    (batch_jobs.report_status_breakdown, reports.STATUS_BREAKDOWN_SQL),
    (batch_jobs.revenue_by_country_month, reports.REVENUE_BY_COUNTRY_MONTH_SQL),
    (batch_jobs.revenue_by_quarter, reports.REVENUE_BY_QUARTER_SQL),
    (batch_jobs.revenue_by_weekday, reports.REVENUE_BY_WEEKDAY_SQL),
    (batch_jobs.quality_gate, quality.QUALITY_GATE_SQL),
    (batch_jobs.fact_duplicate_loads, quality.FACT_DUPLICATE_LOADS_SQL),
    (repairs.stored_facts_repair, fact_repair.STORED_FACTS_REPAIR_SQL),
    (batch_jobs.key_uniqueness_audit, quality.KEY_UNIQUENESS_AUDIT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    expected = duckdb_query(data_dir, sql, WAREHOUSE)
    assert_same_rows(job(spark, data_dir), expected)


def test_report_order(spark, small_dir):
    rows = batch_jobs.report_revenue_by_country(spark, small_dir).collect()
    revenues = [r["revenue"] for r in rows]
    assert revenues == sorted(revenues, key=lambda v: (v is None, -(v or 0)))
    months = [(r["year"], r["month"]) for r in batch_jobs.report_monthly_revenue(spark, small_dir).collect()]
    assert months == sorted(months)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_silver_matches_reference_sql(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    expected = duckdb_query(data_dir, curate.SILVER_CURATE_SQL, ["invoice_lines"])
    assert_same_rows(batch_jobs.silver_lines(spark, data_dir), expected)
