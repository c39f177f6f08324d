"""Product groups against a plain search through all pairs of codes."""

from __future__ import annotations

import random

from tillstream.operators.product_groups import product_master_groups


def test_groups_against_all_pairs(spark):
    rng = random.Random(3)
    names = [None, "  ", "", "MUG", " mug ", "Box", "BOX", *[f"n{i}" for i in range(40)]]
    codes = [f"{rng.choice('abAB')}{i % 25}" for i in range(60)]
    named = [(rng.choice(codes), rng.choice(names)) for _ in range(90)] + [(None, "MUG")]
    sold = [(code, rng.choice([None, 0.335, -2.0, 7.25])) for code in rng.choices(codes, k=50)]
    sold = [(code, revenue) for code, revenue in sold if code in dict(named)]
    groups = {code: {code} for code, _ in named if code}
    for a, a_name in named:
        for b, b_name in named:
            same_name = (a_name or "").strip(" ").lower() == (b_name or "").strip(" ").lower() != ""
            if a and b and (a.lower() == b.lower() or same_name) and groups[a] is not groups[b]:
                groups[a] |= groups[b]
                for code in groups[b]:
                    groups[code] = groups[a]
    found = product_master_groups(spark.createDataFrame(named, "product_id string, product_name string"), spark.createDataFrame(sold, "product_id string, revenue double"))
    rows = {r.product_id: r for r in found.collect()}
    assert set(rows) == set(groups) and len(found.collect()) == len(groups)
    for code, group in groups.items():
        assert (rows[code].master_id, rows[code].group_size) == (min(group), len(group))
        values = [revenue for sold_code, revenue in sold if sold_code in group and revenue is not None]
        assert (rows[code].group_revenue is None) == (not values)
        assert not values or abs(rows[code].group_revenue - sum(values)) < 0.0051
