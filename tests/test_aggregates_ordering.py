"""Keyed aggregations, secondary sort and top-N / bottom-N."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from keyloom.operators import aggregates as agg
from keyloom.operators import ordering

WEIGHTS = [("a", 5), ("b", 9), ("c", 7), ("a", 4), ("d", 1)]


def weights(spark, rows=WEIGHTS):
    return spark.createDataFrame(rows, "key string, weight int")


def test_top_and_bottom_by_sum(spark):
    w = weights(spark)
    top = [(r.rank, r.key, r.total) for r in ordering.top_n_by_sum(w, "key", "weight", 2).collect()]
    assert top == [(1, "a", 9), (2, "b", 9)]
    bottom = [(r.rank, r.key, r.total) for r in ordering.bottom_n_by_sum(w, "key", "weight", 2).collect()]
    assert bottom == [(1, "d", 1), (2, "c", 7)]
    totals = agg.sum_by_key(w, "key", "weight").select("key", "total")
    distinct = [(r.key, r.total) for r in ordering.top_n_distinct_scores(totals, "key", "total", 2).collect()]
    assert distinct == [("b", 9), ("c", 7)]


def test_top_n_edges(spark):
    w = weights(spark, WEIGHTS + [("e", None)])
    assert ordering.top_n_by_sum(w, "key", "weight", 50).count() == 4  # 'e' has no total
    for bad in (0, -1, 2.5):
        with pytest.raises(ValueError):
            ordering.top_n_by_sum(w, "key", "weight", bad)
    assert ordering.top_n_by_sum(w.limit(0), "key", "weight", 3).count() == 0


def test_sums_do_not_wrap(spark):
    big = 2_000_000_000
    got = dict(agg.sum_by_key(weights(spark, [("k", big), ("k", big), ("n", None)]), "key", "weight").collect())
    assert got == {"k": 2 * big, "n": None}


def test_top_n_plans_as_take_ordered(spark):
    plan = ordering.top_n_by_sum(weights(spark), "key", "weight", 3)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_lists_and_sets(spark):
    w = weights(spark, WEIGHTS + [("a", 5), ("a", None), ("z", None), ("c", -10)])
    lists = {r.key: Counter(r.values) for r in agg.group_values(w, "key", "weight").collect()}
    assert lists == {"a": Counter([5, 4, 5]), "b": Counter([9]), "c": Counter([7, -10]), "d": Counter([1])}
    text = dict(agg.sorted_values_by_key(w, "key", "weight").collect())
    assert text == {"a": "4,5,5", "b": "9", "c": "-10,7", "d": "1"}


def test_numeric_not_text_order(spark):
    w = weights(spark, [("m", 100), ("m", 9), ("m", 10), ("m", -40)])
    assert dict(agg.sorted_values_by_key(w, "key", "weight").collect()) == {"m": "-40,9,10,100"}


def test_distinct_counts_and_sets(spark):
    df = spark.createDataFrame(
        [("p", "u1"), ("p", "u1"), ("p", "U1"), ("p", None), ("q", None), ("r", "u2 ")], "k string, v string"
    )
    assert dict(agg.count_distinct_by_key(df, "k", "v").collect()) == {"p": 2, "q": 0, "r": 1}
    sets = {r.k: (r.values, r.n) for r in agg.distinct_set_by_key(df, "k", "v").collect()}
    assert sets == {"p": (["U1", "u1"], 2), "q": ([], 0), "r": (["u2 "], 1)}


def test_results_do_not_depend_on_partitioning(spark):
    rows = [(f"k{i % 7}", i * 13 % 101 - 50) for i in range(500)]
    one = weights(spark, rows).coalesce(1)
    many = weights(spark, rows).repartition(9)
    for fn in (agg.sum_by_key, agg.sorted_values_by_key):
        assert sorted(fn(one, "key", "weight").collect()) == sorted(fn(many, "key", "weight").collect())


def test_secondary_sort_keeps_keys_together_and_ordered(spark):
    rows = [(f"2000-{m}", t) for m in range(1, 13) for t in (5, -3, None, 40, 5)]
    df = spark.createDataFrame(rows, "year_month string, temperature int")
    order = [F.col("year_month").desc(), F.col("temperature").desc_nulls_last()]
    placed = ordering.secondary_sort(df, ["year_month"], order, 3).collect()
    assert len(placed) == len(rows)
    parts = {}
    for r in placed:
        parts.setdefault(r.part, []).append(r)
    key_parts = {}
    for part, rs in parts.items():
        rs.sort(key=lambda r: r.pos)
        assert [r.pos for r in rs] == list(range(len(rs)))
        expected = sorted(rs, key=lambda r: (r.year_month, -1e9 if r.temperature is None else r.temperature), reverse=True)
        assert [(r.year_month, r.temperature) for r in rs] == [(r.year_month, r.temperature) for r in expected]
        for r in rs:
            key_parts.setdefault(r.year_month, set()).add(part)
    assert all(len(p) == 1 for p in key_parts.values())
    with pytest.raises(ValueError):
        ordering.secondary_sort(df, ["year_month"], order, 0)
