"""Streaming versions of the keyed jobs.

Each ``*_updates`` / ``*_stream`` function turns a streaming DataFrame into the
streaming result; the ``start_*`` functions attach a sink with a checkpoint so
that a stopped query resumes where it left off; the ``current_*`` functions
read the maintained result as an ordinary DataFrame.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyloom.functions.parse import parse_epoch_millis
from keyloom.functions.text import whitespace_tokens
from keyloom.functions.times import clock_micros, micros
from keyloom.operators import pairs, timeline
from keyloom.operators.ordering import ranked_limit
from keyloom.sources import landing
from keyloom.streaming import changelog
from keyloom.streaming.moving_average import arrived_late, event_time_average_updates


def _trigger(writer, available_now: bool, processing_time: str | None):
    return writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=available_now)


# ---------------------------------------------------------------- word pairs


def pair_count_updates(lines: DataFrame, window: int = 2, text: str = "text") -> DataFrame:
    """Running ``(word, neighbor, n)`` counts over a stream of lines (update mode).

    The state holds each pair of words once; updates give its count in both orders.
    """
    tokens = lines.select(whitespace_tokens(text).alias("tokens"))
    return pairs.pair_counts(pairs.word_pairs(tokens, "tokens", window), symmetric=True)


def current_relative_frequency(spark: SparkSession, path: str) -> DataFrame:
    """Relative frequencies from the current pair counts of a changelog.

    A pair has the same count in both orders, so the newest one is looked up for one order only.
    """
    counts = changelog.read_current(spark, path, "word string, neighbor string, n bigint", ["word", "neighbor"])
    return pairs.relative_frequency(pairs.both_orders(counts.where(F.col("word") <= F.col("neighbor"))))


# ---------------------------------------------------------- key totals / top-N


def key_total_updates(records: DataFrame, key: str = "key", value: str = "weight") -> DataFrame:
    """Running 64-bit totals per key over a stream (update mode)."""
    return records.groupBy(key).agg(F.sum(F.col(value).cast("bigint")).alias("total"))


def current_top_n(spark: SparkSession, path: str, n: int = 10, key: str = "key") -> DataFrame:
    """Top ``n`` keys by current total, ties by key; keys with only null values left out."""
    totals = changelog.read_current(spark, path, f"{key} string, total bigint", [key]).where(F.col("total").isNotNull())
    return ranked_limit(totals, [F.col("total").desc(), F.col(key).asc()], n)


# ------------------------------------------------------- locations per product


def new_product_locations(purchases: DataFrame, buyers: DataFrame, default: str = "UNKNOWN") -> DataFrame:
    """Each (product, location) pair the first time it is seen in a purchase stream.

    ``buyers`` is a static table; every purchase takes the location of each
    buyers row of its user, or ``default``. Streaming deduplication keeps the
    pairs seen so far in the state store -- the per-product location sets --
    so only new pairs are emitted (append mode).
    """
    dim = buyers.select(F.col("user_id").alias("__uid"), "location", F.lit(0).cast("bigint").alias("__zero")).distinct()
    # Null users match nobody; the second key spreads them over tasks by product.
    spread = F.when(F.col("user_id").isNull(), F.xxhash64("product_id")).otherwise(F.lit(0).cast("bigint")).alias("__spread")
    met = (F.col("user_id") == F.col("__uid")) & (F.col("__spread") == F.col("__zero"))
    located = purchases.select("product_id", "user_id", spread).join(dim, met, "left_outer")
    located = located.select("product_id", F.coalesce("location", F.lit(default)).alias("location"))
    return located.dropDuplicates(["product_id", "location"])


def current_location_counts(spark: SparkSession, path: str) -> DataFrame:
    """Distinct location count per product from the appended new pairs."""
    seen = spark.read.schema("product_id string, location string").parquet(path)
    return seen.groupBy("product_id").agg(F.count_distinct("location").alias("n_locations"))


def current_location_reach(spark: SparkSession, path: str, n: int = 10) -> DataFrame:
    """The ``n`` products reaching the most locations so far, ties by product id, ranked 1..n."""
    counts = current_location_counts(spark, path)
    return ranked_limit(counts, [F.col("n_locations").desc(), F.col("product_id").asc()], n)


# ------------------------------------------------------------- late quotes


def quotes_by_lateness(quotes: DataFrame, lateness: timedelta = timedelta(hours=6)) -> tuple[DataFrame, DataFrame]:
    """Priced quotes with a valid time, with ``event_ms``: those that arrived in time, and the late ones."""
    valid = quotes.withColumn("event_ms", parse_epoch_millis("quote_time")).where("event_ms is not null and price is not null")
    late = arrived_late("event_ms", "arrived_at", lateness)
    return valid.where(~late), valid.where(late)


def start_event_time_average(
    quotes: DataFrame, path: str, checkpoint: str, period: int = 3, lateness: timedelta = timedelta(hours=6), **trigger
) -> list[StreamingQuery]:
    """Keep each symbol's moving average right in event-time order; late quotes go to ``path/late``.

    The averages are published as a changelog, which `current_event_time_average` reads.
    """
    in_time, late = quotes_by_lateness(quotes, lateness)
    updates = event_time_average_updates(in_time, "symbol", "event_ms", "quote_id", "price", "arrived_at", lateness, period)
    return [
        changelog.start_changelog(updates, f"{path}/averages", f"{checkpoint}/averages", **trigger),
        start_append(late, f"{path}/late", f"{checkpoint}/late", **trigger),
    ]


def current_event_time_average(spark: SparkSession, path: str) -> DataFrame:
    """``(quote_id, symbol, moving_avg)``: the newest average of every quote in time."""
    return changelog.read_current(spark, f"{path}/averages", "quote_id bigint, symbol string, moving_avg double", ["quote_id"])


# ---------------------------------------------------------------- sessions


def start_sessions(
    events: DataFrame, path: str, checkpoint: str, key: str, time: str, gap: timedelta, lateness: timedelta = timedelta(days=1), **trigger
) -> StreamingQuery:
    """Keep each key's sessions current; `current_sessions` reads them.

    The state holds one row per key and span of time as long as ``gap``, until the
    newest time read is ``lateness`` past the span. An event up to that late still
    counts, also where it joins two sessions.
    """
    known = events.where(F.col(key).isNotNull() & F.col(time).isNotNull())
    timed = known.withColumn("__instant", F.timestamp_micros(clock_micros(time))).withWatermark("__instant", f"{micros(lateness)} microseconds")
    cell = F.window("__instant", f"{micros(gap)} microseconds")
    cells = timeline.activity_cells(timed, key, time, gap, cell)
    updates = cells.select(key, F.floor(F.unix_micros("cell.start") / F.lit(micros(gap))).alias("cell"), "first", "last", "n")
    return changelog.start_changelog(updates, path, checkpoint, keys=[key, "cell"], **trigger)


def current_sessions(spark: SparkSession, path: str, key: str, key_type: str, gap: timedelta) -> DataFrame:
    """``(key, started_at, ended_at, n_events)`` of all events read so far."""
    schema = f"{key} {key_type}, cell bigint, first timestamp_ntz, last timestamp_ntz, n bigint"
    return timeline.merge_sessions(changelog.read_current(spark, path, schema, [key, "cell"]), key, gap)


# ------------------------------------------------------------- file ingestion


def file_lines(files: DataFrame, content: str = "value", name: str = "file_name") -> DataFrame:
    """Explode whole-file rows into ``(file_name, line_no, line)``, numbering lines from 1.

    A final line feed ends the last line rather than starting an empty one.
    """
    text = F.col(content)
    ended = F.when(text.endswith("\n"), F.left(text, F.length(text) - 1)).otherwise(text)
    exploded = files.select(F.col(name).alias("file_name"), F.posexplode(F.split(ended, "\n", -1)).alias("__pos", "line"))
    return exploded.select("file_name", (F.col("__pos") + 1).cast("int").alias("line_no"), "line")


def start_file_ingest(
    files: DataFrame,
    kind: str,
    path: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Validate every line of arriving files and append valid rows and quarantined lines.

    ``files`` is a whole-text file stream with columns ``file_name`` and ``value``.
    The output folder has the layout of :func:`keyloom.sources.landing.write_landing`;
    the file sink's commit log makes every file's lines land exactly once, also
    across restarts.
    """
    layout = landing.LAYOUTS[kind]
    rows = landing.landing_rows(landing.check_lines(file_lines(files), layout), layout)
    writer = (
        rows.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .partitionBy("outcome")
        .outputMode("append")
    )
    return _trigger(writer, available_now, processing_time).start()


def start_append(
    stream: DataFrame, path: str, checkpoint: str, available_now: bool = True, processing_time: str | None = None
) -> StreamingQuery:
    """Append a stream's rows to Parquet files at ``path`` (exactly once per checkpoint)."""
    writer = stream.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint).outputMode("append")
    return _trigger(writer, available_now, processing_time).start()
