"""Recommendations against a direct comparison of all baskets."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from keyloom.plans.baskets import recommendations


def compared(rows: list[tuple], n: int, one_in: int) -> list[tuple]:
    baskets, buyers = defaultdict(set), defaultdict(set)
    for user, product in rows:
        if user is not None:
            baskets[user].add(product)
            buyers[product].add(user)
    common = {p for p, own in buyers.items() if p and len(own) * one_in >= len(baskets)}
    found = []
    for user, basket in baskets.items():
        scores = {p: sum(len(basket & baskets[v] & common) for v in buyers[p]) / len(buyers[p]) for p in common - basket}
        best = sorted((-score, p) for p, score in scores.items() if score)[:n]
        found += [(user, rank, p, -score) for rank, (score, p) in enumerate(best, 1)]
    return sorted(found)


def test_recommendations_equal_a_comparison_of_all_baskets(spark):
    pick = random.Random(4)
    rows = [(pick.choice(["u", "U", "v ", *map(str, range(30)), None]), f"p{min(pick.randrange(25), pick.randrange(25))}") for _ in range(250)]
    rows += rows[:40] + [("u", f"p{k}") for k in range(25)] + [("alone", "q"), ("1", None)]
    purchases = spark.createDataFrame(rows, "user_id string, product_id string").repartition(3)
    for n, one_in, cells in ((3, 1000, 1 << 20), (5, 8, 60), (40, 1000, 1)):
        found = sorted(map(tuple, recommendations(purchases, n, one_in, cells).collect()))
        assert found == compared(rows, n, one_in)


def test_many_blocks_are_ranked_without_a_further_shuffle(spark):
    pick = random.Random(5)
    rows = [(f"u{pick.randrange(90)}", f"p{min(pick.randrange(30), pick.randrange(30))}") for _ in range(500)]
    found = recommendations(spark.createDataFrame(rows, "user_id string, product_id string"), 4, block=20)
    assert sorted(map(tuple, found.collect())) == compared(rows, 4, 1000)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "MapInArrow" in plan and "Window" not in plan


def test_recommendations_of_nobody(spark):
    purchases = spark.createDataFrame([(None, "p")], "user_id string, product_id string")
    assert recommendations(purchases).collect() == recommendations(purchases.limit(0)).collect() == []
    with pytest.raises(ValueError):
        recommendations(purchases, 0)
