"""Approximate aggregates checked against brute-force counts."""

from __future__ import annotations

from collections import Counter

import pytest

from keyloom.operators import sketches


def test_heavy_hitters_with_a_dominant_key(spark):
    # A key with a third of all rows, a few mid-size keys, a long tail and null keys.
    keys = ["hot"] * 3000 + [f"mid{i}" for i in range(6) for _ in range(150)] + [f"t{i}" for i in range(5000)] + [None] * 100
    df = spark.createDataFrame([(k,) for k in keys], "key string").repartition(7)
    n = len(keys)
    truth = Counter(keys)
    got = {r.key: r.n_est for r in sketches.heavy_hitters(df, "key", 0.01, 0.001).collect()}
    must = {k for k, c in truth.items() if c > 0.01 * n}
    never = {k for k, c in truth.items() if c <= 0.005 * n}
    assert must <= set(got)
    assert not (set(got) & never)
    for k, est in got.items():
        assert abs(est - truth[k]) <= 0.001 * n


def test_heavy_hitters_parameter_checks(spark):
    df = spark.createDataFrame([("a",)], "key string")
    with pytest.raises(ValueError):
        sketches.heavy_hitters(df, "key", 0.01, 0.01)


def test_approx_distinct_close_for_small_sets(spark):
    rows = [(f"p{i % 40}", f"v{(i * 7) % (i % 40 + 1)}") for i in range(4000)]
    df = spark.createDataFrame(rows, "k string, v string")
    truth = {}
    for k, v in rows:
        truth.setdefault(k, set()).add(v)
    got = dict(sketches.approx_distinct_by_key(df, "k", "v").collect())
    assert all(abs(got[k] - len(vs)) <= max(1, 0.05 * len(vs)) for k, vs in truth.items())
