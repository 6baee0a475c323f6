"""Named time series: last-value-wins series and additive merges of partial series.

``series_points`` rows are points ``(name, time, value)`` with an arrival
number ``seq``; a name often has several points at one time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.operators import series, timeline
from keyloom.sources.tables import read_table
from keyloom.sources.text import sink_tuple_text
from keyloom.sources.workspace import materialize, new_folder


def series_last_value_by_time(spark: SparkSession, folder: str, out: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """Each name's points ordered by time, the last-arrived value winning at a repeated time.

    The series are materialized once in the shared folder, written as ``(name,{time=value, ...})``
    text lines to ``out`` (by default a new folder) under Spark's save mode ``mode``, and returned.
    """
    points = read_table(spark, folder, "series_points")
    result = materialize(series.sorted_series_by_key(points, "name", "time", "value", "seq"), "series_last_value_by_time")
    sink_tuple_text(result, "name", "series", out or new_folder(spark, "series_last_value_by_time"), mode)
    return result


SERIES_LAST_VALUE_BY_TIME_SQL = """
SELECT name, list({'time': time, 'value': value} ORDER BY time) AS series
FROM (SELECT name, time, arg_max(value, seq) AS value FROM series_points GROUP BY name, time)
GROUP BY name
"""


def series_merge_add(spark: SparkSession, folder: str) -> DataFrame:
    """Each row taken as a one-point partial series; partial series merged per name, adding at equal times."""
    points = read_table(spark, folder, "series_points")
    partial = series.point_series(points, "time", "value").select("name", "series")
    return series.merge_series(partial, "name")


SERIES_MERGE_ADD_SQL = """
SELECT name, list({'time': time, 'value': value} ORDER BY time) AS series
FROM (SELECT name, time, CAST(sum(value) AS BIGINT) AS value FROM series_points GROUP BY name, time)
GROUP BY name
"""


def series_moving_average(spark: SparkSession, folder: str, period: int = 3, chunk_width: int = 100) -> DataFrame:
    """Moving average of each named series over its last ``period`` points in time order.

    Points are first reduced to one per ``(name, time)``, the last-arrived value
    winning; a long series is cut between time spans of ``chunk_width`` and so
    spreads over many tasks.
    """
    if not isinstance(period, int) or period < 1:
        raise ValueError(f"period must be a positive integer, got {period!r}")
    points = read_table(spark, folder, "series_points")
    latest = points.groupBy("name", "time").agg(F.max_by("value", "seq").alias("value"))
    chunk = F.floor(F.col("time") / F.lit(chunk_width))
    averaged = series.moving_average(latest, "name", ["time"], "value", period, chunk=chunk)
    return averaged.select("name", "time", "value", "moving_avg")


SERIES_MOVING_AVERAGE_SQL = """
SELECT name, time, value,
       avg(value) OVER (PARTITION BY name ORDER BY time ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS moving_avg
FROM (SELECT name, time, arg_max(value, seq) AS value FROM series_points GROUP BY name, time)
"""


def series_regular_grid(spark: SparkSession, folder: str, step: int = 10) -> DataFrame:
    """Every named series at the multiples of ``step``, with gaps filled on a straight line."""
    if not isinstance(step, int) or step < 1:
        raise ValueError(f"step must be a positive integer, got {step!r}")
    return timeline.regular_grid(read_table(spark, folder, "series_points"), "name", "time", "value", "seq", step)


SERIES_REGULAR_GRID_SQL = """
WITH p AS (SELECT name, time, CAST(arg_max(value, seq) AS DOUBLE) AS value FROM series_points GROUP BY name, time),
g AS (SELECT name, unnest(range(CAST(ceil(min(time) / 10) * 10 AS BIGINT), max(time) + 1, 10)) AS t FROM p GROUP BY name),
b AS (SELECT g.name, t, p.time AS t0, p.value AS v0 FROM g ASOF JOIN p ON g.name = p.name AND g.t >= p.time),
a AS (SELECT b.*, p.time AS t1, p.value AS v1 FROM b ASOF JOIN p ON b.name = p.name AND b.t <= p.time)
SELECT name, CAST(t AS INTEGER) AS time, CASE WHEN t0 = t THEN v0 ELSE (v0 * (t1 - t) + v1 * (t - t0)) / (t1 - t0) END AS value, t0 <> t AS is_filled
FROM a
"""
