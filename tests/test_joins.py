"""Joins and the purchase/buyer jobs on the classic sample rows and odd rows."""

from __future__ import annotations

import datetime
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fixtures import buyers, purchases
from keyloom.operators import joins
from keyloom.plans import locations


def test_join_row_counts(spark):
    p, b = purchases(spark), buyers(spark)
    assert joins.inner_join(p, b.select("user_id", "location"), "user_id").count() == 8
    assert locations.attach_locations(p, b).count() == 9
    renamed = p.withColumnRenamed("user_id", "purchase_user_id")
    assert joins.full_outer_join(b, renamed, "user_id", "purchase_user_id").count() == 11
    tagged = joins.union_tagged(
        {"L": b.select("user_id", F.col("location").alias("value")), "P": p.select("user_id", F.col("product_id").alias("value"))},
        key="user_id",
    )
    assert tagged.count() == 15
    assert set(tagged.columns) == {"user_id", "tag", "value"}


def test_unique_and_known_locations(spark):
    p, b = purchases(spark), buyers(spark)
    got = {r.product_id: (r.locations, r.n_locations) for r in locations.locations_per_product(p, b).collect()}
    assert got == {
        "p2": (["NY", "TX"], 2),
        "p3": (["UNKNOWN"], 1),
        "p5": (["NY", "OR", "TX"], 3),
        "p7": (["NY", "TX"], 2),
    }
    known = {r.product_id: r.n_locations for r in locations.known_locations_count(p, b).collect()}
    assert known == {"p2": 2, "p5": 3, "p7": 2}


def test_min_price_per_user_keeps_null_group(spark):
    got = {r.user_id: r.price for r in locations.cheapest_price_per_user(buyers(spark), purchases(spark)).collect()}
    assert got == {"u1": 27.0, "u2": 12.0, "u3": 20.5, "u4": None, "u5": 45.0, "u6": None, None: 8.0}


def test_min_price_without_orphans_has_no_null_row(spark):
    rows = [r for r in purchases(spark).collect() if r.user_id != "u9"]
    got = locations.cheapest_price_per_user(buyers(spark), purchases(spark, rows)).collect()
    assert None not in {r.user_id for r in got}


def test_odd_rows_null_and_case_sensitive_keys(spark):
    # Made-up rows: null user, upper-case id, padded id, null and empty locations, a repeated buyer.
    t = datetime.datetime(2024, 1, 1)
    b = buyers(spark, [("u1", "UT", t), ("u1", "UT", t), ("u2", None, t), ("u3", "", t), ("u4", " ga", t)])
    p = purchases(spark, [
        ("t1", "p1", "u1", 1, 1.0), ("t2", "p1", None, 1, 2.0), ("t3", "p1", "U1", 1, 3.0),
        ("t4", "p2", "u2", 1, 4.0), ("t5", "p2", "u3", None, None), ("t6", "p3", "u4 ", 1, 5.0),
        ("t6", "p3", "u4 ", 1, 5.0), ("t7", "p3", "u4", 2, 6.0),
    ])
    left = locations.attach_locations(p, b)
    assert left.count() == 9  # u1 has two buyer rows
    got = {r.product_id: r.locations for r in locations.locations_per_product(p, b).collect()}
    assert got == {"p1": ["UNKNOWN", "UT"], "p2": ["", "UNKNOWN"], "p3": [" ga", "UNKNOWN"]}
    latest = locations.attach_latest_location(p, b)
    assert latest.count() == p.count()
    unmatched = locations.unmatched(b, p).collect()
    orphans = Counter((r.user_id, r.transaction_id) for r in unmatched if r.side == "purchase")
    assert orphans == Counter([(None, "t2"), ("U1", "t3"), ("u4 ", "t6"), ("u4 ", "t6")])
    idle = {r.user_id for r in unmatched if r.side == "buyer"}
    assert idle == set()


def test_lookup_join_latest_row_wins(spark):
    b = buyers(spark, [
        ("u1", "CA", datetime.datetime(2024, 1, 1)),
        ("u1", "NY", datetime.datetime(2024, 2, 1)),
        ("u2", None, datetime.datetime(2024, 3, 1)),
        ("u2", "TX", datetime.datetime(2024, 3, 1)),
        ("u3", None, datetime.datetime(2024, 5, 1)),
        ("u3", "WA", datetime.datetime(2024, 4, 1)),
    ])
    p = purchases(spark, [("t1", "p", "u1", 1, 1.0), ("t2", "p", "u2", 1, 1.0), ("t3", "p", "u3", 1, 1.0), ("t4", "p", "zz", 1, 1.0)])
    got = {r.transaction_id: r.location for r in locations.attach_latest_location(p, b).collect()}
    assert got == {"t1": "NY", "t2": "TX", "t3": "UNKNOWN", "t4": "UNKNOWN"}


def test_full_outer_join_rejects_colliding_columns(spark):
    with pytest.raises(ValueError):
        joins.full_outer_join(buyers(spark), purchases(spark), "user_id", "user_id")


def test_share_of_group(spark):
    df = spark.createDataFrame(
        [("a", "p", 1), ("b", "p", 3), ("c", "q", None), ("d", "r", 2), ("e", "r", -2), ("f", None, 1), ("g", None, 1)],
        "id string, k string, v int",
    )
    got = {r.id: (r.total, r.share) for r in joins.share_of_group(df, ["k"], "v").collect()}
    assert got == {"a": (4, 0.25), "b": (4, 0.75), "c": (None, None), "d": (0, None), "e": (0, None),
                   "f": (2, 0.5), "g": (2, 0.5)}


def test_sql_over_views_composes(spark):
    out = joins.sql_over_views(spark, "SELECT user_id, count(*) AS n FROM tx GROUP BY user_id", tx=purchases(spark))
    assert dict(out.where(F.col("n") > 2).collect()) == {"u1": 4}


def test_sql_over_views_leaves_the_sessions_views_alone(spark):
    spark.range(3).createOrReplaceTempView("mine")
    out = joins.sql_over_views(spark, "SELECT m.user_id FROM mine m JOIN other o ON m.user_id = o.user_id", mine=purchases(spark), other=buyers(spark))
    assert spark.table("mine").count() == 3 and not spark.catalog.tableExists("other")
    assert out.count() == 8
    spark.catalog.dropTempView("mine")


@pytest.mark.parametrize("split", [None, "left", "right"])
def test_full_outer_join_split_forms_agree(spark, split):
    # Made-up rows: null keys on both sides, a hot key, repeated rows, keys on one side only.
    left = spark.createDataFrame(
        [("k1", 1), ("k1", 1), ("k2", 2), (None, 3), (None, 3), ("only_l", 4)], "lk string, lv int"
    )
    right = spark.createDataFrame(
        [("k1", "a")] * 5 + [("k2", "b"), (None, "c"), ("only_r", "d"), ("only_r", "d")], "rk string, rv string"
    )
    got = Counter(tuple(r) for r in joins.full_outer_join(left, right, "lk", "rk", split=split).collect())
    expected = Counter(
        [("k1", 1, "k1", "a")] * 10 + [("k2", 2, "k2", "b"), (None, 3, None, None), (None, 3, None, None),
         ("only_l", 4, None, None), (None, None, None, "c"), (None, None, "only_r", "d"), (None, None, "only_r", "d")]
    )
    assert got == expected


def test_spend_does_not_depend_on_partitioning(spark):
    rows = [(f"t{i}", f"p{i % 3}", f"u{i % 5}", i % 7 - 2, (i * 37 % 1000) / 100.0 + 0.1) for i in range(400)]
    p = purchases(spark, rows)
    one = sorted(tuple(r) for r in locations.spend_by_location(p.coalesce(1), buyers(spark)).collect())
    many = sorted(tuple(r) for r in locations.spend_by_location(p.repartition(13), buyers(spark)).collect())
    assert [r[:3] for r in one] == [r[:3] for r in many]
    assert [r[3] for r in one] == pytest.approx([r[3] for r in many])


def test_spend_counts_tiny_huge_and_nan_prices(spark):
    p = purchases(spark, [(f"t{i}", "p", "u1", 1, 4e-11) for i in range(1000)] + [("h", "p", "u2", 2, 1e30), ("n", "p", "u3", 1, float("nan"))])
    spend = {r.location: r.spend for r in locations.spend_by_location(p, buyers(spark)).collect()}
    assert spend["TX"] == pytest.approx(4e-8) and spend["NY"] == 2e30 and spend["OR"] != spend["OR"]


def test_left_join_pushes_filters_to_the_scan(spark, tmp_path):
    purchases(spark).write.parquet(str(tmp_path / "p"))
    joined = locations.attach_locations(spark.read.parquet(str(tmp_path / "p")), buyers(spark)).where("product_id = 'p2'")
    plan = joined.select("product_id", "location")._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(product_id,p2)" in plan and "ReadSchema: struct<product_id:string,user_id:string>" in plan
