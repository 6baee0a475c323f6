"""Keyed aggregations.

Every aggregation here combines partially on the map side before the shuffle
(Spark's partial/final ``HashAggregate`` or ``ObjectHashAggregate``), so a key
holding a large share of the rows is collapsed inside each map task first.
Distinct counts and sets run in two levels -- first deduplicate ``(key, value)``
pairs, which spreads a hot key over many tasks by the value's hash, then count
or gather per key -- so a key with very many distinct values is never
deduplicated in a single task (Spark plans ``count(distinct)`` the same way;
writing it out lets sets and lists share the shape).

Operators that return a whole group in one row (lists, sets, joined text) are
bounded only by the group itself: the output row must hold it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def sum_by_key(df: DataFrame, keys: str | Sequence[str], value: str, total: str = "total") -> DataFrame:
    """64-bit sum of the non-null values per key; null when all are null."""
    return df.groupBy(*_keys(keys)).agg(F.sum(F.col(value).cast("bigint")).alias(total))


def min_by_key(df: DataFrame, keys: str | Sequence[str], value: str, name: str | None = None) -> DataFrame:
    """Minimum non-null value per key; a null key is a group of its own."""
    return df.groupBy(*_keys(keys)).agg(F.min(value).alias(name or value))


def _counted_lists(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Per key, ``__vn``: its distinct non-null values with their row counts, sorted by value.

    Counting ``(key, value)`` first spreads a hot key over many tasks by the
    value's hash and collapses repeats on the map side; the final step per key
    receives each distinct value once.
    """
    return (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys, value)
        .agg(F.count(F.lit(1)).cast("int").alias("__n"))
        .groupBy(*keys)
        .agg(F.array_sort(F.collect_list(F.struct(F.col(value).alias("v"), F.col("__n").alias("n")))).alias("__vn"))
    )


def _expand(vn: Column) -> Column:
    """The values of a counted list, each repeated by its count, in list order."""
    return F.flatten(F.transform(vn, lambda x: F.array_repeat(x["v"], x["n"])))


def group_values(df: DataFrame, keys: str | Sequence[str], value: str, name: str = "values") -> DataFrame:
    """Each key's non-null values as one list, duplicates kept, in no set order.

    Keys whose values are all null are left out.
    """
    keys = _keys(keys)
    return _counted_lists(df, keys, value).select(*keys, _expand(F.col("__vn")).alias(name))


def distinct_pairs(df: DataFrame, keys: str | Sequence[str], value: str) -> DataFrame:
    """Distinct ``(keys, value)`` rows, null values kept as a value of their own."""
    return df.select(*_keys(keys), value).distinct()


def count_distinct_by_key(df: DataFrame, keys: str | Sequence[str], value: str, name: str = "n") -> DataFrame:
    """Exact number of distinct non-null values per key (0 when all are null)."""
    keys = _keys(keys)
    return distinct_pairs(df, keys, value).groupBy(*keys).agg(F.count(value).alias(name))


def distinct_set_by_key(
    df: DataFrame, keys: str | Sequence[str], value: str, name: str = "values", size: str = "n"
) -> DataFrame:
    """The distinct non-null values of each key, sorted ascending, and their number."""
    keys = _keys(keys)
    sets = distinct_pairs(df, keys, value).groupBy(*keys).agg(F.sort_array(F.collect_list(value)).alias(name))
    return sets.withColumn(size, F.size(name).cast("bigint"))


def sorted_values_by_key(
    df: DataFrame, keys: str | Sequence[str], value: str, name: str = "values", sep: str = ","
) -> DataFrame:
    """Each key's non-null values in ascending numeric order, duplicates kept, joined by ``sep``.

    Values are counted per ``(key, value)`` before the shuffle (see
    :func:`_counted_lists`), so only distinct values travel and are sorted; the
    text is expanded from them at the end.
    """
    keys = _keys(keys)
    expanded = _expand(F.transform(F.col("__vn"), lambda x: F.struct(x["v"].cast("string").alias("v"), x["n"].alias("n"))))
    return _counted_lists(df, keys, value).select(*keys, F.array_join(expanded, sep).alias(name))


def distinct_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct combinations of ``cols``."""
    return df.select(*cols).distinct()
