"""Line ends and stray carriage returns in text that is read and parsed; replayed stream batches."""

from __future__ import annotations

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from keyloom.functions import parse
from keyloom.sources import landing, text
from keyloom.streaming import changelog
from keyloom.streaming.moving_average import _rolling


@pytest.mark.parametrize("end", ["\n", "\r", "\r\n"])
def test_parsers_refuse_a_trailing_line_end(spark, end):
    row = spark.range(1).select(
        parse.parse_int(F.lit("12" + end)), parse.parse_finite_double(F.lit("1.5" + end)), parse.parse_epoch_millis(F.lit("2024-01-02 03:04:05" + end))
    ).first()
    assert tuple(row) == (None, None, None)


def test_lines_end_at_line_feeds_only(spark, tmp_path):
    # Made-up file with stray carriage returns.
    (tmp_path / "f.txt").write_bytes(b"a\rb\n1,2\r\n3,4\n")
    assert sorted(r.value for r in text.scan_text_lines(spark, str(tmp_path)).collect()) == ["1,2\r", "3,4", "a\rb"]
    rows = landing.scan_delimited(spark, str(tmp_path), "x int, y int").collect()
    assert sorted(map(tuple, rows)) == [(1, None), (3, 4)]


def test_nan_carries_into_every_mean_that_includes_it():
    means, keep = _rolling(pd.Series([float("nan"), 3.0, 5.0, 7.0]), [1.0], 3)
    assert [math.isnan(m) for m in means] == [True, True, True, False] and means[3] == 5.0 and keep == [5.0, 7.0]


def test_a_replayed_batch_rewrites_its_own_snapshot(spark, tmp_path):
    root = str(tmp_path)
    frame = lambda n: spark.createDataFrame([("k", n)], "key string, total bigint")
    for batch in (0, 1):
        frame(batch + 1).write.parquet(f"{root}/log/batch_id={batch}")
    for _ in range(2):  # the second time a snapshot of this batch exists already
        current = changelog.read_current(spark, root, "key string, total bigint", ["key"], before=1)
        current.write.mode("overwrite").parquet(f"{root}/snapshots/upto=1")
    assert [tuple(r) for r in changelog.read_current(spark, root, "key string, total bigint", ["key"]).collect()] == [("k", 2)]
