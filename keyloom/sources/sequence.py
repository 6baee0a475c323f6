"""Hadoop SequenceFiles of text keys and text values.

SequenceFiles are only reachable through the RDD API, so rows cross into
Python workers here (in pickled batches). Use them at the boundary with jobs
that need the format; keep everything else in DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TEXT = "org.apache.hadoop.io.Text"


def sink_sequence_file(df: DataFrame, key: str, value: str, path: str) -> None:
    """Write ``(key, value)`` as a SequenceFile of ``Text`` pairs; both must be non-null strings."""
    pairs = df.select(df[key].cast("string"), df[value].cast("string")).rdd.map(tuple)
    pairs.saveAsNewAPIHadoopFile(
        path,
        "org.apache.hadoop.mapreduce.lib.output.SequenceFileOutputFormat",
        keyClass=TEXT,
        valueClass=TEXT,
    )


def scan_sequence_file(spark: SparkSession, path: str, key: str = "key", value: str = "value") -> DataFrame:
    """Read a SequenceFile of text pairs into columns ``key`` and ``value``."""
    rdd = spark.sparkContext.sequenceFile(path, TEXT, TEXT)
    return spark.createDataFrame(rdd, f"{key} string, {value} string")
