"""Parquet, Spark's default columnar format, in and out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyloom.sources.text import WRITE_MODES


def sink_parquet(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: tuple[str, ...] = ()) -> None:
    """Write ``df`` as Parquet files (optionally partitioned into ``col=value`` folders)."""
    if mode not in WRITE_MODES:
        raise ValueError(f"mode must be one of {WRITE_MODES}, got {mode!r}")
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def scan_parquet(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read Parquet files, with a fixed schema when one is given."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(path)
