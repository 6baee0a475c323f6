"""Shared folders for intermediate and output data.

Jobs that must materialize data -- sinks that are read back, two-phase jobs,
streaming checkpoints, keyed tables -- place it under the cluster's shared
checkpoint folder (``spark.checkpoint.dir``), never under a machine-local
temporary folder, so that any executor can read it after another is lost.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder the session checkpoints into.

    Taken from ``SparkContext.getCheckpointDir()`` or the ``spark.checkpoint.dir``
    setting. Only a local-mode session without either gets a fresh local folder,
    which is then also installed as its checkpoint folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and sc.master.startswith("local"):
        configured = tempfile.mkdtemp(prefix="keyloom-checkpoints-")
    if not configured:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder every executor can reach "
            "(HDFS, S3, a shared mount) before running jobs that materialize data"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def new_folder(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder path under the shared root, unique per call."""
    return f"{shared_root(spark)}/keyloom/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, label: str, **options: str) -> DataFrame:
    """Write ``df`` once as Parquet to a fresh shared folder and read it back.

    Cuts the lineage: later actions -- writing text copies, returning the rows --
    read the stored table instead of recomputing the plan, and a lost executor
    costs a re-read rather than a recomputation. ``options`` go to the Parquet writer.
    """
    spark = df.sparkSession
    path = new_folder(spark, label)
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def committed_numbers(spark: SparkSession, path: str, prefix: str, committed: bool = True) -> list[int]:
    """Numbers ``n`` of the subfolders ``<prefix><n>`` of ``path``, ascending.

    With ``committed`` (the default) only folders holding Spark's ``_SUCCESS``
    marker count; otherwise every numbered folder does, including ones a failed
    write left behind. Only folder names are listed on the driver; no data is read.
    """
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        digits = name[len(prefix):]
        if status.isDirectory() and name.startswith(prefix) and digits.isdigit():
            if not committed or fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                found.append(int(digits))
    return sorted(found)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists (checked on the driver through the Hadoop file system)."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))
