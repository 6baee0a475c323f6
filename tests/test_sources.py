"""Readers and writers: text, delimited, SequenceFile, Parquet, landed-line ingestion and keyed upserts."""

from __future__ import annotations

import datetime
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from keyloom.operators import merge
from keyloom.plans import tables
from keyloom.sources import landing, sequence, text
from keyloom.sources.workspace import materialize, new_folder


def scratch() -> str:
    return tempfile.mkdtemp(prefix="keyloom-test-", dir="/tmp")


def test_delimited_text_round_trip_keeps_null_fields(spark):
    df = spark.createDataFrame([("a", 1, [1, 2]), ("b", None, []), ("c", 3, None)], "k string, n int, xs array<int>")
    out = os.path.join(scratch(), "out")
    text.sink_delimited_text(df, out)
    assert sorted(r.value for r in text.scan_text_lines(spark, out).collect()) == ["a\t1\t1,2", "b\t\t", "c\t3\t"]
    text.sink_delimited_text(df.limit(1), out, mode="overwrite")
    assert [r.value for r in text.scan_text_lines(spark, out).collect()] == ["a\t1\t1,2"]
    with pytest.raises(Exception):
        text.sink_delimited_text(df, out)


def test_tuple_text(spark):
    df = spark.createDataFrame([("p4", 3, ["CA", "GA"])], "k string, n bigint, s array<string>")
    out1, out2 = os.path.join(scratch(), "a"), os.path.join(scratch(), "b")
    text.sink_tuple_text(df, "k", "n", out1)
    text.sink_tuple_text(df, "k", "s", out2)
    assert [r.value for r in text.scan_text_lines(spark, out1).collect()] == ["(p4,3)"]
    assert [r.value for r in text.scan_text_lines(spark, out2).collect()] == ["(p4,[CA,GA])"]


def test_scan_delimited_malformed_lines(spark):
    folder = scratch()
    # Made-up landed lines: wrong field counts, trailing commas, bad numbers, a tab-separated line.
    lines = ["t1,p1,u1,3,1.5", "t2,p2,u2,x,2.0", "t3,p3,u3,4,", "t4,p4,u4,5,6,", "t5,p5,u5,6,7,extra",
             "t6\tp6\tu6\t7\t8", "", "t7,,,8,1e3", "t8,p8,u8,99999999999,1.0"]
    with open(os.path.join(folder, "part-1.csv"), "w") as fh:
        fh.write("\n".join(lines) + "\n")
    schema = "transaction_id string, product_id string, user_id string, quantity int, price double"
    got = sorted(tuple(r) for r in landing.scan_delimited(spark, folder, schema).collect())
    assert got == [
        ("t1", "p1", "u1", 3, 1.5), ("t2", "p2", "u2", None, 2.0), ("t4", "p4", "u4", 5, 6.0),
        ("t7", "", "", 8, 1000.0), ("t8", "p8", "u8", None, 1.0),
    ]


def test_field_count_filter(spark):
    df = spark.createDataFrame([("a,b,c",), ("a,b,c,,",), ("a,,c",), ("a,b",), ("",)], "line string")
    assert [r.line for r in landing.field_count_filter(df, 3).collect()] == ["a,b,c", "a,b,c,,", "a,,c"]


def test_ingest_accounts_for_every_line(spark):
    rows = [("f1", i, line) for i, line in enumerate(
        ["t1,p1,u1,3,1.5", "t2,p2,u2,x,2.0", "bad", "#t3,p3,u3,1,1", "t4,p4,u4,2147483648,1", "t5,p5,u5,-1,-2.5e1,,"], start=1)]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    out = os.path.join(scratch(), "landing")
    valid = landing.ingest_lines(spark, lines, "purchases", out)
    quarantine = landing.read_quarantine(spark, out, landing.LAYOUTS["purchases"])
    assert sorted(r.line_no for r in valid.collect()) == [1, 4, 6]
    reasons = {r.line_no: r.reason for r in quarantine.collect()}
    assert reasons == {2: "bad_quantity", 3: "field_count", 5: "bad_quantity"}
    assert valid.count() + quarantine.count() == len(rows)


def test_weight_and_series_layouts_ignore_extra_fields(spark):
    rows = [("w", 1, "k,5,extra"), ("w", 2, "k,"), ("w", 3, "k, 5"), ("w", 4, "k,+7")]
    checked = landing.check_lines(spark.createDataFrame(rows, "file_name string, line_no int, line string"), landing.LAYOUTS["weights"])
    valid = {r.line_no: r.weight for r in landing.valid_rows(checked, landing.LAYOUTS["weights"]).collect()}
    assert valid == {1: 5, 4: 7}


def test_sequence_file_round_trip(spark):
    df = spark.createDataFrame([("p1", "GA"), ("p1", "GA"), ("p2", "")], "k string, v string")
    out = os.path.join(scratch(), "seq")
    sequence.sink_sequence_file(df, "k", "v", out)
    back = sequence.scan_sequence_file(spark, out, "k", "v")
    assert sorted(tuple(r) for r in back.collect()) == [("p1", "GA"), ("p1", "GA"), ("p2", "")]
    assert back.columns == ["k", "v"]


def test_materialize_round_trip(spark):
    df = spark.createDataFrame([(1, ["a"], None)], "a int, b array<string>, c double")
    back = materialize(df, "test")
    assert back.collect() == df.collect()
    assert new_folder(spark, "x") != new_folder(spark, "x")


def test_upsert_is_idempotent_and_order_free(spark):
    t = datetime.datetime
    rows = [("u1", "CA", t(2024, 1, 1)), ("u1", "NY", t(2024, 2, 1)), ("u2", None, t(2024, 1, 1)),
            ("u2", "TX", t(2024, 1, 1)), ("u3", "WA", t(2023, 1, 1)), ("u3", "WA", t(2023, 1, 1))]
    schema = "user_id string, location string, recorded_at timestamp_ntz"
    expected = {("u1", "NY", t(2024, 2, 1)), ("u2", "TX", t(2024, 1, 1)), ("u3", "WA", t(2023, 1, 1))}

    one = os.path.join(scratch(), "one")
    tables.merge_buyers(spark, one, spark.createDataFrame(rows, schema))
    assert {tuple(r) for r in merge.read_keyed_table(spark, one, schema).collect()} == expected
    assert tables.merge_buyers(spark, one, spark.createDataFrame(rows, schema)) == 2
    assert {tuple(r) for r in merge.read_keyed_table(spark, one, schema).collect()} == expected

    other = os.path.join(scratch(), "other")
    for chunk in (rows[3:], rows[:1], rows[1:3]):
        tables.merge_buyers(spark, other, spark.createDataFrame(chunk, schema))
    assert {tuple(r) for r in merge.read_keyed_table(spark, other, schema).collect()} == expected
    assert merge.committed_versions(spark, other) == [1, 2, 3]


def test_purchase_merge_keeps_one_whole_row(spark):
    schema = "transaction_id string, product_id string, user_id string, quantity int, price double"
    rows = [("t1", "p", "u", 1, 2.0), ("t1", "p", "u", 1, 2.0), ("t1", "p", "u", 5, 2.0), ("t2", "q", None, None, None)]
    target = os.path.join(scratch(), "tx")
    tables.merge_purchases(spark, target, spark.createDataFrame(rows, schema))
    got = merge.read_keyed_table(spark, target, schema).collect()
    assert len(got) == 2
    assert all(tuple(r) in set(rows) for r in got)
    assert merge.read_keyed_table(spark, os.path.join(scratch(), "none"), schema).count() == 0


def test_upsert_survives_a_failed_merge(spark):
    # A made-up leftover: a snapshot folder without Spark's commit marker, as a failed merge leaves it.
    schema = "k string, v int"
    target = os.path.join(scratch(), "t")
    merge.upsert(spark, target, spark.createDataFrame([("a", 1)], schema), ["k"], ["v"])
    os.makedirs(os.path.join(target, "v=00000002"))
    with open(os.path.join(target, "v=00000002", "part-00000.parquet"), "wb") as fh:
        fh.write(b"partial")
    assert {tuple(r) for r in merge.read_keyed_table(spark, target, schema).collect()} == {("a", 1)}
    assert merge.upsert(spark, target, spark.createDataFrame([("a", 2), ("b", 1)], schema), ["k"], ["v"]) == 3
    assert {tuple(r) for r in merge.read_keyed_table(spark, target, schema).collect()} == {("a", 2), ("b", 1)}
    assert merge.committed_versions(spark, target) == [1, 3]


def test_upsert_rewrites_only_the_parts_it_touches(spark):
    target = os.path.join(scratch(), "t")
    merge.upsert(spark, target, spark.range(500).select("id", F.lit(0).alias("v")), ["id"], ["v"], parts=8)
    merge.upsert(spark, target, spark.createDataFrame([(7, 1)], "id long, v int"), ["id"], ["v"], parts=3)
    folders = [sorted(os.listdir(os.path.join(target, v, "key_parts=8"))) for v in ("v=00000001", "v=00000002")]
    assert len(folders[0]) == 8 and len(folders[1]) == 1
    got = {r.id: r.v for r in merge.read_keyed_table(spark, target, "id long, v int").collect()}
    assert got == {i: int(i == 7) for i in range(500)}
    merge.upsert(spark, target, spark.createDataFrame([], "id long, v int"), ["id"], ["v"])
    assert merge.read_keyed_table(spark, target, "id long, v int").count() == 500
