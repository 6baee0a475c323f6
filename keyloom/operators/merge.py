"""Keyed tables maintained by upsert.

A keyed table is split into parts by the hash of its key. Each upsert commits a
folder ``v=00000001``, ``v=00000002``, ... that holds only the parts it touched,
rewritten whole; a folder counts once Spark has committed it (its ``_SUCCESS``
marker). The current table is the newest committed copy of every part. Nothing is
ever overwritten in place, so a failed merge leaves the table as it was and
readers never see a half-written part; the next merge numbers past the failed
attempt's folder. Expiring replaced parts is left to the table's owner.

The row kept for a key is the greatest by ``order_by`` (then by the remaining
columns), compared as a struct with nulls lowest. That choice is associative
and idempotent: merging the same rows again, or in other batches or orders,
gives the same table. The reduction is a ``max`` aggregate that combines
partially on the map side, so a key with many rows never reaches one task
whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.sources.workspace import committed_numbers, materialize

_PREFIX = "v="


def committed_versions(spark: SparkSession, path: str) -> list[int]:
    """Committed snapshot numbers of the table at ``path``, ascending."""
    return committed_numbers(spark, path, _PREFIX)


def snapshot_path(path: str, version: int) -> str:
    return f"{path.rstrip('/')}/{_PREFIX}{version:08d}"


def _current_parts(spark: SparkSession, path: str) -> tuple[int | None, dict[int, str]]:
    """The number of parts the table is split into (None for a new table), and the newest folder of each part."""
    split, newest = None, {}
    for version in committed_versions(spark, path):
        root = snapshot_path(path, version)
        for split in committed_numbers(spark, root, "key_parts=", committed=False):
            base = f"{root}/key_parts={split}"
            newest |= {n: f"{base}/key_part={n}" for n in committed_numbers(spark, base, "key_part=", committed=False)}
    return split, newest


def read_keyed_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The current rows of the table (empty with ``schema`` when there is none)."""
    folders = _current_parts(spark, path)[1].values()
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def keep_greatest(rows: DataFrame, key: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per key: the greatest by ``order_by`` then the other columns (nulls lowest)."""
    key = list(key)
    rest = [c for c in rows.columns if c not in key and c not in order_by]
    ranked = [*order_by, *rest]
    best = F.max(F.struct(*[F.col(c) for c in ranked])).alias("__best")
    return rows.groupBy(*key).agg(best).select(*key, *[F.col(f"__best.{c}").alias(c) for c in ranked]).select(*rows.columns)


def upsert(
    spark: SparkSession, path: str, updates: DataFrame, key: Sequence[str], order_by: Sequence[str] = (), parts: int = 32
) -> int:
    """Merge ``updates`` into the keyed table at ``path``; returns the committed snapshot number.

    A new table is split into ``parts`` parts and keeps that number. Only parts
    that hold a key of ``updates`` are read and written again.
    """
    split, newest = _current_parts(spark, path)
    split = split or parts
    part = F.pmod(F.xxhash64(*key), F.lit(split)).cast("int").alias("key_part")
    rows = materialize(updates, "updates")
    touched = [newest[r[0]] for r in rows.select(part).distinct().collect() if r[0] in newest]
    if touched:
        rows = spark.read.schema(rows.schema).parquet(*touched).unionByName(rows)
    # Number past every folder, committed or not: a failed merge may have left one.
    version = max(committed_numbers(spark, path, _PREFIX, committed=False), default=0) + 1
    merged = keep_greatest(rows, key, order_by).select("*", F.lit(split).alias("key_parts"), part)
    # Rebalancing gathers a part into few files and still splits a large one over tasks.
    merged.hint("rebalance", F.col("key_part")).write.partitionBy("key_parts", "key_part").parquet(snapshot_path(path, version))
    return version
