"""Bounded-memory approximate aggregates.

* Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``): a
  fixed-size register array per group, merged across tasks.
* Heavy hitters use Misra-Gries summaries. Every task keeps at most ``k``
  counters while it scans its rows; the per-task summaries are added per key
  and cut back to ``k`` counters by subtracting the ``(k+1)``-th largest
  count. Mergeable summaries keep the classic guarantee: each estimate is
  at most the true count and at least ``true - N/(k+1)``, for ``N`` rows in
  total. Memory is ``k`` counters per task whatever the number of keys, and a
  key holding a large share of rows is just one counter.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.sources.workspace import materialize


def approx_distinct_by_key(
    df: DataFrame, keys: str | Sequence[str], value: str, rsd: float = 0.02, name: str = "n_est"
) -> DataFrame:
    """HyperLogLog++ estimate of the distinct non-null values per key (relative error about ``rsd``)."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(F.approx_count_distinct(value, rsd).alias(name))


def _cut(counts: pd.Series, k: int) -> pd.Series:
    """Misra-Gries reduction: subtract the (k+1)-th largest count and keep positive counters."""
    if len(counts) <= k:
        return counts
    floor = counts.nlargest(k + 1).iloc[-1]
    counts = counts - floor
    return counts[counts > 0]


def misra_gries_summaries(df: DataFrame, key: str, k: int) -> DataFrame:
    """Per-task Misra-Gries summaries of ``key``: rows ``(key, n, rows)``.

    Each task emits at most ``k`` counter rows plus one row (``key`` null,
    ``rows`` set) carrying the number of rows it scanned. Null keys are
    counted as a key of their own under the marker ``is_null``.
    """

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc = pd.Series(dtype="int64")
        seen = 0
        for pdf in batches:
            seen += len(pdf)
            counts = pdf[key].value_counts(dropna=True)
            nulls = int(pdf[key].isna().sum())
            acc = _cut(acc.add(counts, fill_value=0).astype("int64"), k)
            if nulls:
                acc = _cut(acc.add(pd.Series({"\x00null": nulls}), fill_value=0).astype("int64"), k)
        keys = [None if x == "\x00null" else x for x in acc.index]
        is_null = [x == "\x00null" for x in acc.index]
        out = pd.DataFrame({"key": keys, "is_null": is_null, "n": acc.values.astype("int64"), "rows": 0})
        total = pd.DataFrame({"key": [None], "is_null": [False], "n": [0], "rows": [seen]})
        yield pd.concat([out, total], ignore_index=True)

    schema = "key string, is_null boolean, n bigint, rows bigint"
    return df.select(F.col(key).cast("string").alias("key")).mapInPandas(summarize, schema)


def heavy_hitters(df: DataFrame, key: str, support: float = 0.01, error: float = 0.001, name: str = "n_est") -> DataFrame:
    """Keys seen in more than ``support`` of all rows, with counts within ``error * N``.

    One pass builds the summaries. A key is reported when its estimate passes
    ``0.75 * support * N``: every key above ``support`` qualifies, and none at
    or below ``support / 2`` can, as long as ``error < support / 4``.
    """
    if not 0 < error < support / 4 < 1:
        raise ValueError("need 0 < error < support / 4 < 1")
    k = math.ceil(1 / error)
    # The summaries are small (at most k + 1 rows per task); storing them once
    # keeps the scan of the data to a single pass for the steps below.
    summaries = materialize(misra_gries_summaries(df, key, k), "misra-gries")
    total_rows = summaries.agg(F.sum("rows")).first()[0] or 0
    merged = (
        summaries.where(F.col("rows") == 0)
        .groupBy("key", "is_null")
        .agg(F.sum("n").alias("n"))
    )
    ranked = merged.orderBy(F.col("n").desc()).limit(k + 1).agg(F.count(F.lit(1)), F.min("n")).first()
    floor = ranked[1] if ranked[0] > k else 0
    estimates = merged.withColumn(name, F.col("n") - F.lit(floor))
    reported = estimates.where(F.col(name) > F.lit(0.75 * support * total_rows))
    return reported.select(F.col("key").alias(key), name)
