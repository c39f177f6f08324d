"""Recommendations: only new products, learned from early purchases of similar customers."""

from __future__ import annotations

import datetime as dt

from tillstream.operators.recommendations import product_recommendations

EARLY, LATE = dt.date(2025, 1, 1), dt.date(2025, 3, 1)
SCHEMA = "customer_id string, product_id string, quantity int, transaction_status string, transaction_date date"


def _rows(baskets, day):
    return [(customer, product, 1, "COMPLETED", day) for customer, products in baskets.items() for product in products]


def test_groups_with_separate_tastes_get_their_own_products(spark):
    # Customers of two made-up groups each lack one of their group's products and buy it later.
    baskets, missing = {}, {}
    for group in "gt":
        for i in range(30):
            name = f"{group}{i}"
            missing[name] = f"{group.upper()}{i % 15}"
            baskets[name] = {f"{group.upper()}{p}" for p in range(15)} - {missing[name]}
    later = {name: [product] for name, product in missing.items()}
    returned = [("g0", "T1", -1, "RETURN", EARLY), ("g0", "NEW", 1, "COMPLETED", LATE)]
    silver = spark.createDataFrame(_rows(baskets, EARLY) + _rows(later, LATE) + returned, SCHEMA)
    rows = product_recommendations(silver, segments=2, prior=1.0).collect()
    by_customer = {}
    for r in sorted(rows, key=lambda r: (r["customer_id"], r["rank"])):
        by_customer.setdefault(r["customer_id"], []).append(r)
    assert set(by_customer) == set(baskets)
    for name, offers in by_customer.items():
        assert [r["rank"] for r in offers] == list(range(1, 11))
        products = [r["product_id"] for r in offers]
        assert len(set(products)) == 10 and not set(products) & baskets[name] and "NEW" not in products
        scores = [r["score"] for r in offers]
        assert scores == sorted(scores, reverse=True)
        assert products[0] == missing[name]
        assert [r["bought_later"] for r in offers] == [True] + [False] * 9


def test_few_products_and_no_purchases(spark):
    silver = spark.createDataFrame(_rows({"a": ["X", "Y"], "b": ["Y", "Z"], "c": ["X", "Y", "Z"]}, EARLY) + _rows({"d": ["X"]}, LATE), SCHEMA)
    got = {(r["customer_id"], r["rank"], r["product_id"]) for r in product_recommendations(silver).collect()}
    assert got == {("a", 1, "Z"), ("b", 1, "X")}
    assert product_recommendations(silver.limit(0)).collect() == []
