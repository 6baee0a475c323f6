"""Secondary sort and top-N / bottom-N selection.

Top-N is written as ``orderBy(...).limit(n)``, which Spark executes as
``TakeOrderedAndProject``: every task keeps only its own best ``n`` rows and a
single final step merges ``n`` rows per task. Ranks are numbered over those at
most ``n`` rows, so no step ever gathers more than ``n`` rows per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyloom.operators.aggregates import sum_by_key
from keyloom.sources.workspace import materialize


def _check_n(n: int) -> None:
    if not isinstance(n, int) or n < 1:
        raise ValueError(f"n must be a positive integer, got {n!r}")


def ranked_limit(df: DataFrame, order: Sequence[Column], n: int, rank: str = "rank") -> DataFrame:
    """The first ``n`` rows of ``df`` in ``order``, numbered 1..n in a ``rank`` column.

    ``order`` must be a total order on the kept rows for the ranks to be stable.
    """
    _check_n(n)
    top = df.orderBy(*order).limit(n)
    numbered = top.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered.select(rank, *df.columns)


def top_n(df: DataFrame, key: str, score: str, n: int = 10, rank: str = "rank") -> DataFrame:
    """The ``n`` rows with the highest non-null ``score``, ties broken by ``key`` ascending."""
    rows = df.where(F.col(score).isNotNull())
    return ranked_limit(rows, [F.col(score).desc(), F.col(key).asc()], n, rank)


def top_n_distinct_scores(df: DataFrame, key: str, score: str, n: int = 12, rank: str = "rank") -> DataFrame:
    """The ``n`` highest distinct scores, each once, with the greatest key carrying it."""
    best = (
        df.where(F.col(score).isNotNull())
        .groupBy(score)
        .agg(F.max(key).alias(key))
        .select(key, score)
    )
    return ranked_limit(best, [F.col(score).desc()], n, rank)


def top_n_by_sum(df: DataFrame, key: str, value: str, n: int = 10, total: str = "total", rank: str = "rank") -> DataFrame:
    """Sum ``value`` per key (64-bit), then keep the ``n`` largest totals; ties by key ascending.

    Keys whose values are all null have no total and are left out.
    """
    _check_n(n)
    sums = sum_by_key(df, key, value, total).where(F.col(total).isNotNull())
    return ranked_limit(sums, [F.col(total).desc(), F.col(key).asc()], n, rank)


def bottom_n_by_sum(df: DataFrame, key: str, value: str, n: int = 10, total: str = "total", rank: str = "rank") -> DataFrame:
    """Sum ``value`` per key (64-bit), then keep the ``n`` smallest totals; ties by key ascending.

    Equal totals are not collapsed: several keys may share a total.
    """
    _check_n(n)
    sums = sum_by_key(df, key, value, total).where(F.col(total).isNotNull())
    return ranked_limit(sums, [F.col(total).asc(), F.col(key).asc()], n, rank)


def secondary_sort(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    partitions: int,
    part: str = "part",
    pos: str = "pos",
) -> DataFrame:
    """Put every key in one partition and order each partition by ``order_by``.

    Hash-partitions on ``keys`` into exactly ``partitions`` partitions (one
    shuffle), sorts within each partition, and records the partition index
    ``part`` and the 0-based position ``pos`` inside it. Nothing is ordered
    across partitions. A key's rows always share one partition, so one very
    large key makes one large partition; the sort spills to disk as needed.
    """
    if not isinstance(partitions, int) or partitions < 1:
        raise ValueError(f"partitions must be a positive integer, got {partitions!r}")
    sorted_df = df.repartition(partitions, *keys).sortWithinPartitions(*order_by)
    pid = F.spark_partition_id()
    # monotonically_increasing_id packs (partition index << 33) + row index.
    row_in_part = F.monotonically_increasing_id() - F.shiftleft(pid.cast("bigint"), 33)
    return sorted_df.withColumn(part, pid.cast("int")).withColumn(pos, row_in_part)


def running_totals(df: DataFrame, order_by: Sequence[Column], value: str) -> DataFrame:
    """``df`` with each row's ``position`` in the whole order, from 1, and the sum ``so_far`` of ``value`` before it.

    Rows are dealt out by ranges of the order. One row per range adds up what the
    ranges before it hold, so no task sees all rows. ``order_by`` orders them totally.
    """
    dealt = materialize(df.repartitionByRange(*order_by).withColumn("__range", F.spark_partition_id()), "ranges")
    earlier = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = dealt.groupBy("__range").agg(F.count(F.lit(1)).alias("__n"), F.sum(value).alias("__sum"))
    ranges = ranges.select("__range", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in ("__n", "__sum")])
    within = Window.partitionBy("__range").orderBy(*order_by)
    before = F.coalesce(F.sum(value).over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = dealt.withColumn("__row", F.row_number().over(within)).withColumn("__before", before).join(ranges, "__range")
    return placed.select(*df.columns, (F.col("__row") + F.col("__n")).alias("position"), (F.col("__before") + F.col("__sum")).alias("so_far"))
