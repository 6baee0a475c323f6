"""Jobs that write their results for later jobs and read them back.

Each job writes to the folder ``out``, by default a fresh one under the shared
checkpoint folder, and returns what a later reader sees there. ``mode`` is Spark's
save mode: the default refuses a folder that exists, ``overwrite`` replaces what it held.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.operators import aggregates as agg
from keyloom.plans import locations
from keyloom.sources import columnar, sequence
from keyloom.sources.tables import read_table
from keyloom.sources import text as text_io
from keyloom.sources.workspace import materialize, new_folder


def sink_delimited_text(spark: SparkSession, folder: str, out: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """Per-key weight totals written as ``key<TAB>total`` lines, read back as lines."""
    totals = agg.sum_by_key(read_table(spark, folder, "weights"), "key", "weight", "total")
    out = out or new_folder(spark, "weight_totals_text")
    text_io.sink_delimited_text(totals, out, "\t", mode)
    return text_io.scan_text_lines(spark, out)


SINK_DELIMITED_TEXT_SQL = """
SELECT key || chr(9) || coalesce(CAST(CAST(sum(weight) AS BIGINT) AS VARCHAR), '') AS value
FROM weights GROUP BY key
"""


def sink_tuple_text(spark: SparkSession, folder: str, out: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """Known-location counts per product written as ``(product,count)`` lines, read back."""
    counts = locations.known_locations_per_product(spark, folder)
    out = out or new_folder(spark, "known_locations_tuples")
    text_io.sink_tuple_text(counts, "product_id", "n_locations", out, mode)
    return text_io.scan_text_lines(spark, out)


SINK_TUPLE_TEXT_SQL = f"""
SELECT '(' || product_id || ',' || CAST(n_locations AS VARCHAR) || ')' AS value
FROM ({locations.KNOWN_LOCATIONS_PER_PRODUCT_SQL})
"""


def sink_parquet(spark: SparkSession, folder: str, out: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """Cheapest price per user saved as Parquet and read back unchanged."""
    result = locations.min_price_per_user(spark, folder)
    out = out or new_folder(spark, "min_price_per_user")
    columnar.sink_parquet(result, out, mode)
    return columnar.scan_parquet(spark, out, "user_id string, price double")


SINK_PARQUET_SQL = locations.MIN_PRICE_PER_USER_SQL


def sink_sequence_file(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """(product, location-or-UNKNOWN) pairs of every purchase written as a SequenceFile, read back.

    SequenceFiles have no save mode: a folder that exists is always refused.
    """
    purchases, buyers = read_table(spark, folder, "purchases"), read_table(spark, folder, "buyers")
    pairs = locations.attach_locations(purchases.select("product_id", "user_id"), buyers)
    out = out or new_folder(spark, "product_location_pairs")
    sequence.sink_sequence_file(pairs, "product_id", "location", out)
    return sequence.scan_sequence_file(spark, out, "product_id", "location")


SINK_SEQUENCE_FILE_SQL = """
SELECT p.product_id, coalesce(b.location, 'UNKNOWN') AS location
FROM purchases p LEFT JOIN buyers b ON p.user_id = b.user_id
"""


def location_counts_two_phase(spark: SparkSession, folder: str, out: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """Two chained jobs: distinct (product, location) pairs to a SequenceFile, then counts from that file.

    Phase two reads only phase one's file and writes ``product<TAB>count``
    lines to ``out``; the counts are returned.
    """
    purchases, buyers = read_table(spark, folder, "purchases"), read_table(spark, folder, "buyers")
    pairs_path = new_folder(spark, "two_phase_pairs")
    sequence.sink_sequence_file(locations.product_locations(purchases, buyers), "product_id", "location", pairs_path)

    pairs = sequence.scan_sequence_file(spark, pairs_path, "product_id", "location")
    counts = materialize(pairs.groupBy("product_id").agg(F.count_distinct("location").alias("n_locations")), "two_phase_result")
    text_io.sink_delimited_text(counts, out or new_folder(spark, "two_phase_counts"), "\t", mode)
    return counts


LOCATION_COUNTS_TWO_PHASE_SQL = """
SELECT product_id, count(DISTINCT location) AS n_locations
FROM (SELECT p.product_id, coalesce(b.location, 'UNKNOWN') AS location
      FROM purchases p LEFT JOIN buyers b ON p.user_id = b.user_id)
GROUP BY product_id
"""
