"""Partition-count helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """``df`` dealt round-robin over ``partitions``; unchanged without a number, and for streams.

    Worth asking for when few input splits feed a row-multiplying step, such as
    expanding lines into word pairs.
    """
    return df if partitions is None or df.isStreaming else df.repartition(partitions)
