"""Weighted keys: per-key totals, lists and top-N / bottom-N rankings.

``weights`` holds one observation per row: a category key and an integer
weight. Keys repeat heavily and are skewed; weights may be null, zero, negative
or large enough that per-key sums pass 32 bits, so all sums are 64-bit.
Keys are compared exactly as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyloom.operators import aggregates as agg
from keyloom.operators import ordering, sketches
from keyloom.sources.tables import read_table


def _weights(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "weights")


def sum_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """64-bit total weight per key; null when all the key's weights are null."""
    return agg.sum_by_key(_weights(spark, folder), "key", "weight", "total")


SUM_BY_KEY_SQL = "SELECT key, CAST(sum(weight) AS BIGINT) AS total FROM weights GROUP BY key"


def group_values(spark: SparkSession, folder: str) -> DataFrame:
    """Each key's non-null weights as one list, duplicates kept, in no set order."""
    return agg.group_values(_weights(spark, folder), "key", "weight", "weights")


GROUP_VALUES_SQL = """
SELECT key, list(weight) AS weights FROM weights WHERE weight IS NOT NULL GROUP BY key
"""


def sorted_values_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Each key's non-null weights in ascending numeric order as comma-separated text."""
    return agg.sorted_values_by_key(_weights(spark, folder), "key", "weight", "values")


SORTED_VALUES_BY_KEY_SQL = """
SELECT key, string_agg(CAST(weight AS VARCHAR), ',' ORDER BY weight) AS "values"
FROM weights WHERE weight IS NOT NULL GROUP BY key
"""


def top_n_by_sum(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ``n`` keys with the largest total weight, ties by key."""
    return ordering.top_n_by_sum(_weights(spark, folder), "key", "weight", n)


TOP_N_BY_SUM_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total DESC, key) AS INTEGER) AS rank, key, total
FROM (SELECT key, CAST(sum(weight) AS BIGINT) AS total FROM weights GROUP BY key HAVING total IS NOT NULL)
ORDER BY rank LIMIT 10
"""


def bottom_n_by_sum(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ``n`` keys with the smallest total weight, ties by key, equal totals kept apart."""
    return ordering.bottom_n_by_sum(_weights(spark, folder), "key", "weight", n)


BOTTOM_N_BY_SUM_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total, key) AS INTEGER) AS rank, key, total
FROM (SELECT key, CAST(sum(weight) AS BIGINT) AS total FROM weights GROUP BY key HAVING total IS NOT NULL)
ORDER BY rank LIMIT 10
"""


def top_n_distinct_scores(spark: SparkSession, folder: str, n: int = 12) -> DataFrame:
    """The ``n`` highest distinct weights, each with the greatest key carrying it."""
    return ordering.top_n_distinct_scores(_weights(spark, folder), "key", "weight", n)


TOP_N_DISTINCT_SCORES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY weight DESC) AS INTEGER) AS rank, key, weight
FROM (SELECT weight, max(key) AS key FROM weights WHERE weight IS NOT NULL GROUP BY weight)
ORDER BY rank LIMIT 12
"""


def approx_heavy_weight_keys(spark: SparkSession, folder: str, support: float = 0.01, error: float = 0.001) -> DataFrame:
    """Keys in more than 1% of weight rows, with row counts within 0.1% of all rows, in one pass."""
    return sketches.heavy_hitters(_weights(spark, folder), "key", support, error)
