"""Lasting shifts in the level of a seasonal series.

Readings are added up per key and month before anything else, so a key's whole
history is a short list however many readings it has.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_periods(counts: np.ndarray, sums: list[Fraction], least: Fraction) -> list[int]:
    """Where periods start, from the number and sum of anomalies of each month.

    A period is cut where that lowers the sum of squares most, the earliest place
    among equals, if by more than ``least``; both parts are cut likewise. Floating
    point finds the places worth a look, and exact fractions decide.
    """
    n = np.concatenate([[0], np.cumsum(counts)])
    exact = [Fraction(0)]
    for s in sums:
        exact.append(exact[-1] + s)
    rough = np.array([float(s) for s in exact])

    def gain(a: int, k: int, b: int) -> Fraction:
        part = lambda i, j: (exact[j] - exact[i]) ** 2 / int(n[j] - n[i])
        return part(a, k) + part(k, b) - part(a, b)

    starts, open_periods = [], [(0, len(counts))]
    while open_periods:
        a, b = open_periods.pop()
        starts.append(a)
        if b - a < 2:
            continue
        k = np.arange(a + 1, b)
        gains = (rough[k] - rough[a]) ** 2 / (n[k] - n[a]) + (rough[b] - rough[k]) ** 2 / (n[b] - n[k])
        near = k[gains >= gains.max() * (1 - 1e-9)].tolist()
        best = max(near, key=lambda place: (gain(a, place, b), -place))
        if gain(a, best, b) > least:
            starts.pop()
            open_periods += [(best, b), (a, best)]
    return starts


def level_shifts(readings: DataFrame, key: str, value: str, factor: int = 8) -> DataFrame:
    """Periods of one level per key: ``(key, from_month, to_month, n_readings, level)``.

    ``readings`` has whole numbers ``value`` with ``year`` and ``month``. Seasons are taken
    out by subtracting the key's mean of the calendar month over all years. A period
    is cut if that lowers its sum of squares by more than ``factor`` times the key's mean
    square. Months are ``yyyy-MM``.
    """
    months = readings.groupBy(key, "year", "month").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col(value).cast("long")).alias("total"), F.sum(F.col(value).cast("long") * F.col(value)).alias("squares")
    )
    row = F.struct("year", "month", "n", "total", "squares")
    listed = months.groupBy(F.col(key).alias("key")).agg(F.array_sort(F.collect_list(row)).alias("months"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["key", "from_month", "to_month", "n_readings", "level"]
        for batch in batches:
            found = []
            for own, rows in zip(batch.column("key").to_pylist(), batch.column("months").to_pylist()):
                count, total = sum(r["n"] for r in rows), sum(r["total"] for r in rows)
                season = {m: Fraction(sum(r["total"] for r in rows if r["month"] == m), sum(r["n"] for r in rows if r["month"] == m)) for m in {r["month"] for r in rows}}
                anomalies = [r["total"] - r["n"] * season[r["month"]] for r in rows]
                square = sum(r["squares"] - r["total"] * season[r["month"]] for r in rows) / count
                starts = split_periods(np.array([r["n"] for r in rows]), anomalies, factor * square)
                for a, b in zip(starts, [*starts[1:], len(rows)]):
                    n = sum(r["n"] for r in rows[a:b])
                    ends = [f"{r['year']:04}-{r['month']:02}" for r in (rows[a], rows[b - 1])]
                    found.append((own, *ends, n, float(Fraction(total, count) + sum(anomalies[a:b]) / n)))
            kinds = batch.schema.field("key").type, pa.string(), pa.string(), pa.int64(), pa.float64()
            yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], kind) for k, kind in enumerate(kinds)], names=names)

    kind = readings.schema[key].dataType.simpleString()
    return listed.mapInArrow(run, f"key {kind}, from_month string, to_month string, n_readings bigint, level double").withColumnRenamed("key", key)
