"""Edge cases: every operator family on empty input returns no rows and no error."""

from __future__ import annotations

from keyloom.operators import aggregates as agg
from keyloom.operators import joins, ordering, pairs
from keyloom.plans import locations, words


def empty(spark, schema):
    return spark.createDataFrame([], schema)


PURCHASES = "transaction_id string, product_id string, user_id string, quantity int, price double"
BUYERS = "user_id string, location string, recorded_at timestamp_ntz"


def test_all_null_values(spark):
    w = spark.createDataFrame([("a", None), ("a", None), (None, None)], "key string, weight int")
    assert dict(agg.sum_by_key(w, "key", "weight").collect()) == {"a": None, None: None}
    assert agg.group_values(w, "key", "weight").count() == 0
    assert agg.sorted_values_by_key(w, "key", "weight").count() == 0
    assert ordering.top_n_by_sum(w, "key", "weight").count() == 0
    assert dict(agg.count_distinct_by_key(w, "key", "weight").collect()) == {"a": 0, None: 0}


def test_lines_shorter_than_a_pair(spark):
    lines = spark.createDataFrame([("solo",), ("",), ("   ",), ("a",)], "text string")
    assert words.raw_pair_counts(lines).count() == 0
    assert words.short_lines_removed(lines).count() == 0


def test_spread_deals_only_on_request(spark, tmp_path):
    from keyloom.operators.partitioning import spread

    stream = spark.readStream.schema("text string").parquet(str(tmp_path))
    assert spread(stream, 4) is stream
    one = spark.range(100).coalesce(1)
    assert spread(one) is one
    assert spread(spark.range(10).coalesce(1), 4).rdd.getNumPartitions() == 4


def test_api_argument_checks(spark):
    import pytest

    from keyloom.functions.text import tokenize
    from keyloom.sources import columnar, text
    from keyloom.sources.tables import read_table

    df = spark.createDataFrame([("a", "b")], "x string, y string")
    assert joins.project_columns(df, {"y": "first", "x": "second"}).columns == ["first", "second"]
    assert joins.project_columns(df, [("x", "x1"), ("x", "x2")]).collect()[0] == ("a", "a")
    with pytest.raises(ValueError):
        joins.union_tagged({})
    with pytest.raises(ValueError):
        tokenize("x", "tabs")
    with pytest.raises(ValueError):
        text.sink_delimited_text(df, "/nonexistent", mode="replace")
    with pytest.raises(ValueError):
        columnar.sink_parquet(df, "/nonexistent", mode="replace")
    with pytest.raises(ValueError):
        read_table(spark, "/nonexistent", "orders")
