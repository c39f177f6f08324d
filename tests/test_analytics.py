"""Sales analytics checked against brute-force pandas computations over the curated lines."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd
import pytest

from tillstream.functions import canonical_customer_id
from tillstream.operators import sales, segments
from tillstream.plans import batch_jobs


@pytest.fixture(scope="module")
def silver(spark, small_dir):
    return batch_jobs.silver_lines(spark, small_dir).checkpoint(eager=True)


@pytest.fixture(scope="module")
def lines(silver):
    return silver.withColumn("customer", canonical_customer_id("customer_id")).toPandas()


def test_rfm_scores_brute_force(silver, lines):
    got = sales.rfm_scores(silver).toPandas().set_index("customer_id")
    dated = lines[lines["transaction_date"].notna()]
    as_of = dated["transaction_date"].max() + pd.Timedelta(days=1)
    per = dated.groupby("customer").agg(last=("transaction_date", "max"), freq=("transaction_id", "nunique"))
    per["recency"] = [(as_of - d).days for d in per["last"]]
    per["m"] = got["monetary"].fillna(0.0).reindex(per.index)
    n = len(per)
    for cid, row in per.iterrows():
        r = got.loc[cid]
        assert r["recency_days"] == row["recency"] and r["frequency"] == row["freq"]
        assert r["r_score"] == 5 - math.floor(5 * (per["recency"] < row["recency"]).sum() / n)
        assert r["f_score"] == 1 + math.floor(5 * (per["freq"] < row["freq"]).sum() / n)
        assert r["m_score"] == 1 + math.floor(5 * (per["m"] < row["m"]).sum() / n)


def test_cohort_retention_brute_force(silver, lines):
    got = sales.customer_cohort_retention(silver).toPandas()
    dated = lines[lines["transaction_date"].notna()].copy()
    dated["month"] = pd.to_datetime(dated["transaction_date"]).dt.to_period("M")
    first = dated.groupby("customer")["month"].min()
    dated["cohort"] = dated["customer"].map(first)
    dated["since"] = (dated["month"] - dated["cohort"]).apply(lambda x: x.n)
    want = dated.groupby(["cohort", "since"])["customer"].nunique()
    assert len(got) == len(want)
    for _, r in got.iterrows():
        key = (pd.Period(r["cohort_month"], "M"), r["months_since"])
        assert want[key] == r["active_customers"]
        assert r["cohort_size"] == (first == key[0]).sum()


def test_basket_sizes_brute_force(silver, lines):
    got = sales.basket_size_distribution(silver).toPandas().set_index("basket_size")
    inv = lines[lines["transaction_id"].notna() & ~lines["transaction_id"].str.startswith("C")]
    sizes = inv.groupby(["ingestion_date", "transaction_id"])["product_id"].nunique()
    want = sizes.value_counts()
    assert dict(got["invoice_count"]) == dict(want)


def test_frequent_sets_brute_force(silver, lines):
    got = sales.frequent_product_sets(silver, min_support=0.05, min_invoices=1).toPandas()
    done = lines[(lines["transaction_status"] == "COMPLETED") & lines["transaction_id"].notna() & lines["product_id"].notna()]
    baskets = [frozenset(g) for _, g in done.groupby(["ingestion_date", "transaction_id"])["product_id"]]
    n, need = len(baskets), math.ceil(0.05 * len(baskets))
    counts = {}
    items = sorted({i for b in baskets for i in b})
    frontier = [frozenset([i]) for i in items]
    while frontier:
        kept = []
        for s in frontier:
            c = sum(1 for b in baskets if s <= b)
            if c >= need:
                counts[s] = c
                kept.append(s)
        nxt = {a | b for a, b in itertools.combinations(kept, 2) if len(a | b) == len(a) + 1}
        frontier = [s for s in nxt if all(s - {x} in counts for x in s)]
    assert {frozenset(r["items"]): r["invoice_count"] for _, r in got.iterrows()} == counts
    assert max(len(s) for s in counts) >= 2
    assert all(abs(r["support"] - r["invoice_count"] / n) < 1e-12 for _, r in got.iterrows())


def test_kmeans_fixed_point_laws(silver):
    out = segments.customer_segments(silver).toPandas()
    x = out[list(segments.FEATURES)].to_numpy()
    assert sorted(out["segment"].unique()) == [0, 1, 2, 3]
    centers = np.stack([x[out["segment"] == k].mean(axis=0) for k in range(4)])
    d = ((x[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(x)), out["segment"].to_numpy()]
    assert np.all(own <= d.min(axis=1) + 1e-6)
    assert np.allclose(x.mean(axis=0), 0, atol=1e-6)


def test_approximations_within_bounds(silver, lines):
    approx = sales.approx_distinct_customers_by_country_month(silver).toPandas()
    dated = lines[lines["transaction_date"].notna() & lines["country"].notna()].copy()
    dated["y"] = pd.to_datetime(dated["transaction_date"]).dt.year
    dated["m"] = pd.to_datetime(dated["transaction_date"]).dt.month
    exact = dated.groupby(["country", "y", "m"])["customer"].nunique()
    for _, r in approx.iterrows():
        e = exact[(r["country"], r["year"], r["month"])]
        assert abs(r["approx_customers"] - e) <= max(0.15 * e, 0) and r["approx_customers"] >= 1
    top = sales.approx_top_products(silver).toPandas()
    coded = lines[lines["product_id"].notna()]
    counts = coded["product_id"].value_counts()
    n = len(coded)
    assert set(top["product_id"]) == set(counts[counts >= 0.01 * n].index)
    q = sales.approx_invoice_value_quantiles(silver).toPandas()
    inv = sales.invoice_summary(silver).toPandas()
    inv = inv[inv["revenue"].notna() & inv["country"].notna()]
    for _, r in q.iterrows():
        vals = np.sort(inv[inv["country"] == r["country"]]["revenue"].to_numpy())
        m = len(vals)
        for col, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            ranks = np.nonzero(vals == r[col])[0] + 1
            assert len(ranks) and np.min(np.abs(ranks - p * m)) <= 0.01 * m + 1


def test_price_history_brute_force(silver, lines):
    got = sales.price_history_by_product(silver).toPandas()
    done = lines[(lines["transaction_status"] == "COMPLETED") & lines["product_id"].notna() & lines["transaction_date"].notna()]
    daily = done.groupby(["product_id", "transaction_date"])["unit_price"].min().reset_index()
    rows = 0
    for pid, g in daily.groupby("product_id"):
        prev = None
        for _, r in g.sort_values("transaction_date").iterrows():
            if prev is None or r["unit_price"] != prev:
                rows += 1
            prev = r["unit_price"]
    assert len(got) == rows
