"""Running keyed aggregates kept in Spark's state store and published as a changelog.

A streaming aggregation in update mode emits, per micro-batch, the keys whose
aggregate changed, with their new full value. Each micro-batch's updates are
written to their own folder ``log/batch_id=<n>``; a retried micro-batch
rewrites only its own folder, so the changelog is exactly-once. The current
table is the newest row per key. Every ``snapshot_every`` micro-batches the
current table is also written to ``snapshots/upto=<n>``, so a reader combines
the newest snapshot with only the later log folders instead of the whole log.

Large state belongs in the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass`` =
``org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider``),
set on the session before the first start of a query.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyloom.sources.workspace import committed_numbers, path_exists


def start_changelog(
    updates: DataFrame,
    path: str,
    checkpoint: str,
    keys: Sequence[str] = (),
    snapshot_every: int = 0,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start writing an update-mode aggregation's changes to the changelog at ``path``.

    With ``snapshot_every > 0`` (which needs ``keys``), every that many
    micro-batches the current table is written as a snapshot.
    """
    if snapshot_every and not keys:
        raise ValueError("snapshots need the key columns")
    root = path.rstrip("/")

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/log/batch_id={batch_id}")
        if snapshot_every and (batch_id + 1) % snapshot_every == 0:
            schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in batch.schema.fields)
            current = read_current(batch.sparkSession, root, schema, keys, before=batch_id)
            current.write.mode("overwrite").parquet(f"{root}/snapshots/upto={batch_id}")

    writer = updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(publish)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=available_now)
    return writer.start()


def read_current(spark: SparkSession, path: str, schema: str, keys: Sequence[str], before: int | None = None) -> DataFrame:
    """The newest row of every key: the current aggregate table.

    ``schema`` is the DDL of the published rows (keys and values). With ``before``
    only snapshots older than that micro-batch are read, so a replayed batch can
    rewrite its own snapshot.
    """
    keys = list(keys)
    root = path.rstrip("/")
    if not path_exists(spark, f"{root}/log"):
        return spark.createDataFrame([], schema)
    log = spark.read.schema(f"{schema}, batch_id bigint").parquet(f"{root}/log")
    snapshots = [n for n in committed_numbers(spark, f"{root}/snapshots", "upto=") if before is None or n < before]
    if snapshots:
        upto = snapshots[-1]
        base = spark.read.schema(schema).parquet(f"{root}/snapshots/upto={upto}").withColumn("batch_id", F.lit(upto).cast("bigint"))
        log = base.unionByName(log.where(F.col("batch_id") > upto))
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    latest = F.max_by(F.struct(*values), F.col("batch_id")).alias("__row")
    return log.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"__row.{v}").alias(v) for v in values])
