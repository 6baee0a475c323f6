"""Property tests on generated inputs, each example checked in one Spark job."""

from __future__ import annotations

import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from keyloom.functions.text import split_fields, whitespace_tokens
from keyloom.operators import pairs

SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
LINES = st.lists(st.text(alphabet="ab,\t \r\x0b", max_size=12), min_size=1, max_size=12)


def java_split(s: str, pattern: str) -> list[str]:
    """String.split semantics: trailing empty pieces dropped; an empty input gives one empty piece."""
    if s == "":
        return [""]
    parts = re.split(pattern, s)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@SETTINGS
@given(LINES)
def test_split_dialects_match_reference(spark, lines):
    df = spark.createDataFrame([(s,) for s in lines], "s string")
    got = df.select(
        "s", split_fields("s", ",", "keep"), split_fields("s", ",", "drop_trailing"), split_fields("s", ",", "drop_all")
    ).collect()
    for s, keep, trailing, dropped in got:
        assert keep == s.split(",")
        assert trailing == java_split(s, ",")
        assert dropped == [p for p in s.split(",") if p]


@SETTINGS
@given(LINES)
def test_whitespace_tokens_match_reference(spark, lines):
    got = spark.createDataFrame([(s,) for s in lines], "s string").select("s", whitespace_tokens("s")).collect()
    for s, tokens in got:
        assert tokens == java_split(s, "[ \t\n\x0b\f\r]")


TOKEN_LISTS = st.lists(st.lists(st.sampled_from(["x", "y", "z", ""]), max_size=9), min_size=1, max_size=8)


@SETTINGS
@given(TOKEN_LISTS, st.integers(min_value=1, max_value=3), st.booleans())
def test_pairs_match_brute_force(spark, lines, window, half_open):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(lines)], "line long, tokens array<string>")
    got = sorted(tuple(r) for r in pairs.neighbor_pairs(df, "tokens", window, half_open, keep=("line",)).collect())
    expected = []
    for line, toks in enumerate(lines):
        n = len(toks)
        for i in range(n):
            lo, hi = max(i - window, 0), min(i + window, n - 1)
            for j in range(lo, hi if half_open else hi + 1):
                if j != i:
                    expected.append((line, i, j, toks[i], toks[j]))
    assert got == sorted(expected)


POINTS = st.lists(
    st.tuples(st.sampled_from(["a", "b"]), st.integers(min_value=0, max_value=60), st.one_of(st.none(), st.integers(-5, 5))),
    min_size=1,
    max_size=40,
    unique_by=lambda p: (p[0], p[1]),
)


USERS = st.one_of(st.none(), st.sampled_from(["u1", "U1", "u2", "u2 ", "u3"]))
LOCATIONS = st.one_of(st.none(), st.sampled_from(["GA", "ga", "", " GA", "UNKNOWN"]))
BUYER_ROWS = st.lists(st.tuples(st.sampled_from(["u1", "U1", "u2", "u3", "u4"]), LOCATIONS), max_size=8)
PURCHASE_ROWS = st.lists(st.tuples(st.sampled_from(["p1", "p2", "p3"]), USERS), min_size=1, max_size=12)


@SETTINGS
@given(PURCHASE_ROWS, BUYER_ROWS)
def test_location_joins_match_brute_force(spark, purchase_rows, buyer_rows):
    from collections import Counter

    from keyloom.operators import joins
    from keyloom.plans import locations

    p = spark.createDataFrame(
        [(f"t{i}", prod, user, 1, 1.0) for i, (prod, user) in enumerate(purchase_rows)],
        "transaction_id string, product_id string, user_id string, quantity int, price double",
    )
    b = spark.createDataFrame([(u, loc, None) for u, loc in buyer_rows], "user_id string, location string, recorded_at timestamp_ntz")

    located = []
    for i, (prod, user) in enumerate(purchase_rows):
        matches = [loc for u, loc in buyer_rows if user is not None and u == user]
        located += [(f"t{i}", prod, "UNKNOWN" if loc is None else loc) for loc in matches] or [(f"t{i}", prod, "UNKNOWN")]
    got_left = Counter((r.transaction_id, r.product_id, r.location) for r in locations.attach_locations(p, b).collect())
    assert got_left == Counter(located)

    sets = {}
    for _, prod, loc in located:
        sets.setdefault(prod, set()).add(loc)
    got_sets = {r.product_id: r.locations for r in locations.locations_per_product(p, b).collect()}
    assert got_sets == {k: sorted(v) for k, v in sets.items()}

    full = Counter()
    for i, (prod, user) in enumerate(purchase_rows):
        matches = [(u, loc) for u, loc in buyer_rows if user is not None and u == user]
        for u, loc in matches:
            full[(u, loc, f"t{i}")] += 1
        if not matches:
            full[(None, None, f"t{i}")] += 1
    for u, loc in buyer_rows:
        if not any(user == u for _, user in purchase_rows):
            full[(u, loc, None)] += 1
    renamed = p.withColumnRenamed("user_id", "pu")
    for split in (None, "right"):
        got_full = Counter(
            (r.user_id, r.location, r.transaction_id)
            for r in joins.full_outer_join(b.drop("recorded_at"), renamed, "user_id", "pu", split=split).collect()
        )
        assert got_full == full


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["k1", "k2", "k3"]), st.integers(0, 3), st.one_of(st.none(), st.sampled_from(["A", "B"]))),
                min_size=1, max_size=10),
       st.randoms(use_true_random=False))
def test_upsert_ignores_batching_and_order(spark, rows, rnd):
    import os
    import tempfile

    from keyloom.operators import merge

    schema = "k string, t int, v string"
    expected = {}
    for k, t, v in rows:
        cand = (t, (v is not None, v or ""))
        if k not in expected or cand > expected[k][0]:
            expected[k] = (cand, (k, t, v))
    shuffled = rows[:]
    rnd.shuffle(shuffled)
    cut = rnd.randint(0, len(shuffled))
    target = os.path.join(tempfile.mkdtemp(prefix="keyloom-prop-", dir="/tmp"), "t")
    for batch in (shuffled[:cut], shuffled[cut:], rows):
        if batch:
            merge.upsert(spark, target, spark.createDataFrame(batch, schema), ["k"], ["t", "v"])
    got = {tuple(r) for r in merge.read_keyed_table(spark, target, schema).collect()}
    assert got == {row for _, row in expected.values()}
