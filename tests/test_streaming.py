"""Streaming jobs on small built inputs, with a stop and restart between arrivals."""

from __future__ import annotations

import os
import tempfile

import pytest

from keyloom.operators import pairs
from keyloom.plans import words
from keyloom.sources import landing
from keyloom.sources.workspace import new_folder
from keyloom.streaming import changelog, jobs
from keyloom.streaming.moving_average import moving_average_stream


def scratch() -> str:
    return tempfile.mkdtemp(prefix="keyloom-stream-", dir="/tmp")


def arrive(df, src, batch):
    df.write.parquet(os.path.join(src, f"arrival={batch}"))


QUOTE_SCHEMA = "quote_id bigint, symbol string, price double, arrived long"


def test_moving_average_stream_rejects_bad_period(spark):
    stream = spark.readStream.schema(QUOTE_SCHEMA).parquet(scratch())
    with pytest.raises(ValueError):
        moving_average_stream(stream, ["symbol"], ["arrived"], "price", 0)


def test_running_totals_and_top_n(spark):
    schema = "key string, weight int"
    batches = [[("a", 5), ("b", 9)], [("c", 7), ("a", 4), ("n", None)], [("d", 1), ("b", None)]]
    root = scratch()
    src, log, ckpt = (os.path.join(root, p) for p in ("src", "log", "ckpt"))
    for b, rows in enumerate(batches):
        arrive(spark.createDataFrame(rows, schema), src, b)
        stream = spark.readStream.schema(schema).parquet(src)
        changelog.start_changelog(jobs.key_total_updates(stream), log, ckpt, keys=["key"], snapshot_every=2).awaitTermination()
    current = dict(changelog.read_current(spark, log, "key string, total bigint", ["key"]).collect())
    assert current == {"a": 9, "b": 9, "c": 7, "d": 1, "n": None}
    assert os.path.isdir(os.path.join(log, "snapshots", "upto=1"))
    top = [(r.rank, r.key, r.total) for r in jobs.current_top_n(spark, log, 2).collect()]
    assert top == [(1, "a", 9), (2, "b", 9)]


def test_pair_counts_stream_keeps_each_pair_once(spark):
    # Made-up lines: a repeated line, a word beside itself, empty pieces, no text.
    batches = [["a b a", "b b", None], ["a b a", ""], [" x  x", "b a c"]]
    root = scratch()
    src, log, ckpt = (os.path.join(root, p) for p in ("src", "log", "ckpt"))
    for b, texts in enumerate(batches):
        arrive(spark.createDataFrame([(t,) for t in texts], "text string"), src, b)
        updates = jobs.pair_count_updates(spark.readStream.schema("text string").parquet(src))
        query = changelog.start_changelog(updates, log, ckpt, keys=["word", "neighbor"], snapshot_every=2)
        query.awaitTermination()
    counts = words.raw_pair_counts(spark.createDataFrame([(t,) for texts in batches for t in texts], "text string"))
    kept = changelog.read_current(spark, log, "word string, neighbor string, n bigint", ["word", "neighbor"])
    assert sorted(kept.collect()) == sorted(counts.collect())
    assert sorted(jobs.current_relative_frequency(spark, log).collect()) == sorted(pairs.relative_frequency(counts).collect())
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == counts.where("word <= neighbor").count()


def test_new_product_locations_stream(spark):
    buyers = spark.createDataFrame([("u1", "GA"), ("u1", "GA"), ("u2", None)], "user_id string, location string")
    schema = "transaction_id string, product_id string, user_id string, quantity int, price double"
    batches = [[("t1", "p1", "u1", 1, 1.0), ("t2", "p1", None, 1, 1.0)], [("t3", "p1", "u1", 1, 1.0), ("t4", "p2", "u2", 1, 1.0)]]
    root = scratch()
    src, out, ckpt = (os.path.join(root, p) for p in ("src", "out", "ckpt"))
    for b, rows in enumerate(batches):
        arrive(spark.createDataFrame(rows, schema), src, b)
        stream = spark.readStream.schema(schema).parquet(src)
        jobs.start_append(jobs.new_product_locations(stream, buyers), out, ckpt).awaitTermination()
    assert dict(jobs.current_location_counts(spark, out).collect()) == {"p1": 2, "p2": 1}
    assert spark.read.parquet(out).count() == 3  # each pair emitted once
    reach = [(r.rank, r.product_id, r.n_locations) for r in jobs.current_location_reach(spark, out, 5).collect()]
    assert reach == [(1, "p1", 2), (2, "p2", 1)]


def test_file_lines_numbering(spark):
    files = spark.createDataFrame([("f", "a\n\nb\n"), ("g", "x"), ("h", "")], "file_name string, value string")
    got = sorted(tuple(r) for r in jobs.file_lines(files).collect())
    assert got == [("f", 1, "a"), ("f", 2, ""), ("f", 3, "b"), ("g", 1, "x"), ("h", 1, "")]


def test_file_ingest_exactly_once_across_restarts(spark):
    root = scratch()
    src, out, ckpt = (os.path.join(root, p) for p in ("src", "out", "ckpt"))
    # Made-up landed purchase files.
    files = {
        "landing/a.csv": ["t1,p1,u1,1,2.5", "t2,p2,u2,x,1"],
        "landing/b.csv": ["t3,p3,u3,3,3", "", "t4,p4,u4,4,4,,"],
    }
    for name, lines in files.items():
        rows = [(name, line) for line in lines]
        (spark.createDataFrame(rows, "file_name string, value string").coalesce(1)
         .write.mode("append").partitionBy("file_name").text(src))
        stream = spark.readStream.schema("value string, file_name string").text(src, wholetext=True)
        jobs.start_file_ingest(stream, "purchases", out, ckpt).awaitTermination()
    # A restart with nothing new changes nothing.
    stream = spark.readStream.schema("value string, file_name string").text(src, wholetext=True)
    jobs.start_file_ingest(stream, "purchases", out, ckpt).awaitTermination()
    layout = landing.LAYOUTS["purchases"]
    valid = sorted((r.file_name, r.line_no) for r in landing.read_valid(spark, out, layout).collect())
    quarantine = sorted((r.file_name, r.line_no, r.reason) for r in landing.read_quarantine(spark, out, layout).collect())
    assert valid == [("landing/a.csv", 1), ("landing/b.csv", 1), ("landing/b.csv", 3)]
    assert quarantine == [("landing/a.csv", 2, "bad_quantity"), ("landing/b.csv", 2, "field_count")]


def test_changelog_snapshots_need_keys(spark):
    stream = spark.readStream.schema("key string, weight int").parquet(scratch())
    with pytest.raises(ValueError):
        changelog.start_changelog(jobs.key_total_updates(stream), scratch(), scratch(), snapshot_every=3)


def test_rolling_helper_uses_state_prefix():
    import pandas as pd

    from keyloom.streaming.moving_average import _rolling

    means, keep = _rolling(pd.Series([20.0, 30.0]), [10.0, 18.0], 3)
    assert means.tolist() == pytest.approx([16.0, 68 / 3])
    assert keep == [20.0, 30.0]
    means, keep = _rolling(pd.Series([5.0]), [], 4)
    assert means.tolist() == [5.0] and keep == [5.0]
    means, keep = _rolling(pd.Series([1.0, 2.0]), [], 1)
    assert means.tolist() == [1.0, 2.0] and keep == []


def test_changelog_read_before_any_batch(spark):
    assert changelog.read_current(spark, scratch(), "key string, total bigint", ["key"]).count() == 0


def test_event_time_average_is_corrected_by_quotes_in_time(spark):
    # Quotes made up for this test: one comes exactly at the limit, one a second beyond it.
    from datetime import datetime

    schema = "quote_id bigint, symbol string, quote_time string, price double, arrived_at timestamp_ntz"
    at = lambda hour, second=0: datetime(2024, 1, 2, hour, 0, second)
    batches = [
        [(1, "a", "2024-01-02 01:00:00", 1.0, at(1)), (2, "a", "2024-01-02 03:00:00", 3.0, at(3)), (3, "b", "2024-01-02 03:00:00", 5.0, at(3))],
        [(4, "a", "2024-01-02 02:00:00", 8.0, at(8)), (5, "a", "2024-01-02 02:30:00", 99.0, at(8, 1)), (6, "a", "2024-01-02 02:00:00", 99.0, at(8, 1))],
    ]
    src, out, ckpt = (new_folder(spark, f"late-{p}") for p in ("src", "out", "ckpt"))
    for n, batch in enumerate(batches):
        spark.createDataFrame(batch, schema).coalesce(1).write.parquet(f"{src}/arrival={n}")
        for query in jobs.start_event_time_average(spark.readStream.schema(schema).parquet(src), out, ckpt, period=2):
            query.awaitTermination()
    got = {r.quote_id: r.moving_avg for r in jobs.current_event_time_average(spark, out).collect()}
    assert got == {1: 1.0, 4: 4.5, 5: 53.5, 2: 51.0, 3: 5.0}
    assert [r.quote_id for r in spark.read.parquet(f"{out}/late").collect()] == [6]
