"""Temperature jobs on a few readings, plus a month that tells numeric from text order."""

from __future__ import annotations

from collections import defaultdict
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from keyloom.plans import temperatures

READINGS = [
    ("2004", "03", "02", 11), ("2004", "03", "15", -7), ("2004", "03", "30", 4),
    ("2004", "10", "05", 19), ("2004", "10", "28", 2),
    ("2017", "06", "01", 25), ("2017", "06", "09", 31), ("2017", "06", "10", 18), ("2017", "06", "22", 25),
]


def readings(spark, rows):
    return spark.createDataFrame([("ST1", *r) for r in rows], "station string, year string, month string, day string, temperature int")


def test_monthly_sorted_golden(spark):
    got = dict(temperatures.sorted_temperatures(readings(spark, READINGS)).collect())
    assert got == {"200403": "-7,4,11", "200410": "2,19", "201706": "18,25,25,31"}


def test_numeric_order_nulls_and_unpadded_months(spark):
    rows = [("2001", "3", "1", 100), ("2001", "3", "2", 9), ("2001", "3", "3", 10), ("2001", "3", "4", None),
            ("2001", "03", "1", 5), ("2001", "3", "5", 9), ("2002", "01", "1", None)]
    got = dict(temperatures.sorted_temperatures(readings(spark, rows)).collect())
    assert got == {"20013": "9,9,10,100", "200103": "5"}
    extremes = {r.year_month: (r.min_temp, r.max_temp, r.n) for r in temperatures.temperature_extremes(readings(spark, rows)).collect()}
    assert extremes == {"20013": (9, 100, 4), "200103": (5, 5, 1)}


def test_secondary_sort_writes_one_sorted_file_per_partition(spark, small, odd, tmp_path):
    out = str(tmp_path / "out")
    temperatures.readings_secondary_sort(spark, odd, 2, out)
    with pytest.raises(AnalysisException):  # nothing is replaced unless the caller asks for it
        temperatures.readings_secondary_sort(spark, small, 5, out)
    rows = temperatures.readings_secondary_sort(spark, small, 5, out, "overwrite")
    files = defaultdict(set)
    for part, name in rows.select("part", F.input_file_name()).distinct().collect():
        files[part].add(name)
    assert len(rows.inputFiles()) == len(files) > 1
    for part, names in files.items():
        assert len(names) == 1
        held = pq.read_table(urlparse(names.pop()).path, columns=["part", "pos"])
        assert set(held["part"].to_pylist()) == {part}
        assert held["pos"].to_pylist() == list(range(len(held)))
