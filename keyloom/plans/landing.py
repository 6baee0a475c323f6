"""Landed comma-separated files: validate, type and quarantine each kind.

The ``landed_lines`` table holds raw lines of landed files (file name, line
number, line text, file kind). Each job below takes the lines of one kind,
writes a landing folder with valid typed rows and quarantined lines (with a
reason) under the shared folder, and returns the valid rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.sources import landing
from keyloom.sources.tables import read_table
from keyloom.sources.workspace import new_folder


def landed(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    """Lines of one file kind: ``file_name``, ``line_no``, ``line``."""
    lines = read_table(spark, folder, "landed_lines")
    return lines.where(F.col("kind") == kind).select(*landing.LINE_COLUMNS)


def _ingest(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    return landing.ingest_lines(spark, landed(spark, folder, kind), kind, new_folder(spark, f"landing-{kind}"))


def ingest_purchase_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed purchases from landed purchase lines (exactly 5 fields, strict quantity and price)."""
    return _ingest(spark, folder, "purchases")


def ingest_buyer_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed buyers from landed buyer lines (exactly 2 fields)."""
    return _ingest(spark, folder, "buyers")


def ingest_reading_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed readings from landed reading lines (exactly 4 fields, integer temperature)."""
    return _ingest(spark, folder, "readings")


def ingest_weight_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed weights from landed weight lines (at least 2 fields, 32-bit weight)."""
    return _ingest(spark, folder, "weights")


def ingest_series_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed series points from landed series lines (at least 3 fields, integer time and value)."""
    return _ingest(spark, folder, "series")


def filter_field_count(spark: SparkSession, folder: str) -> DataFrame:
    """Landed purchase lines with exactly five comma-separated fields (trailing empties dropped)."""
    return landing.field_count_filter(landed(spark, folder, "purchases"), 5)


def landed_files_daily_load(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Loads the landed files of every kind into ``target`` and reports per day and kind what it then holds.

    Files that ``target`` already has add nothing. Without a ``target`` the load starts anew.
    """
    folders = landing.load_lines(spark, read_table(spark, folder, "landed_lines"), target or new_folder(spark, "daily-load"))
    return landing.load_report(spark, folders)


# Reference statements. Java-style splitting: with trailing empty fields dropped,
# an empty line has one field and a line of separators none.
_FIELDS_DROP_TRAILING = """(CASE WHEN line = '' THEN ['']
      WHEN regexp_replace(line, ',+$', '') = '' THEN CAST([] AS VARCHAR[])
      ELSE string_split(regexp_replace(line, ',+$', ''), ',') END)"""
_FIELDS_KEEP = "string_split(line, ',')"
_INT = "(CASE WHEN regexp_full_match({f}, '[+-]?[0-9]+') THEN TRY_CAST({f} AS INTEGER) END)"
_DOUBLE = (
    "(CASE WHEN regexp_full_match({f}, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?') "
    "AND isfinite(TRY_CAST({f} AS DOUBLE)) THEN TRY_CAST({f} AS DOUBLE) END)"
)


def _lines(kind: str, fields: str) -> str:
    return f"(SELECT file_name, line_no, {fields} AS f FROM landed_lines WHERE kind = '{kind}')"


INGEST_PURCHASE_LINES_SQL = f"""
SELECT file_name, line_no, f[1] AS transaction_id, f[2] AS product_id, f[3] AS user_id,
       {_INT.format(f="f[4]")} AS quantity, {_DOUBLE.format(f="f[5]")} AS price
FROM {_lines("purchases", _FIELDS_DROP_TRAILING)}
WHERE len(f) = 5 AND {_INT.format(f="f[4]")} IS NOT NULL AND {_DOUBLE.format(f="f[5]")} IS NOT NULL
"""

INGEST_BUYER_LINES_SQL = f"""
SELECT file_name, line_no, f[1] AS user_id, f[2] AS location
FROM {_lines("buyers", _FIELDS_DROP_TRAILING)} WHERE len(f) = 2
"""

INGEST_READING_LINES_SQL = f"""
SELECT file_name, line_no, f[1] AS year, f[2] AS month, f[3] AS day, {_INT.format(f="f[4]")} AS temperature
FROM {_lines("readings", _FIELDS_KEEP)}
WHERE len(f) = 4 AND {_INT.format(f="f[4]")} IS NOT NULL
"""

INGEST_WEIGHT_LINES_SQL = f"""
SELECT file_name, line_no, f[1] AS key, {_INT.format(f="f[2]")} AS weight
FROM {_lines("weights", _FIELDS_KEEP)}
WHERE len(f) >= 2 AND {_INT.format(f="f[2]")} IS NOT NULL
"""

INGEST_SERIES_LINES_SQL = f"""
SELECT file_name, line_no, f[1] AS name, {_INT.format(f="f[2]")} AS time, {_INT.format(f="f[3]")} AS value
FROM {_lines("series", _FIELDS_KEEP)}
WHERE len(f) >= 3 AND {_INT.format(f="f[2]")} IS NOT NULL AND {_INT.format(f="f[3]")} IS NOT NULL
"""

FILTER_FIELD_COUNT_SQL = f"""
SELECT file_name, line_no, line FROM landed_lines
WHERE kind = 'purchases' AND len({_FIELDS_DROP_TRAILING}) = 5
"""

LANDED_FILES_DAILY_LOAD_SQL = f"""
WITH split AS (SELECT kind, file_name, {_FIELDS_DROP_TRAILING} AS f, {_FIELDS_KEEP} AS g FROM landed_lines),
checked AS (
  SELECT kind, file_name, string_split(file_name, '/')[3] AS landed_on, coalesce(CASE kind
    WHEN 'purchases' THEN len(f) = 5 AND {_INT.format(f="f[4]")} IS NOT NULL AND {_DOUBLE.format(f="f[5]")} IS NOT NULL
    WHEN 'buyers' THEN len(f) = 2
    WHEN 'readings' THEN len(g) = 4 AND {_INT.format(f="g[4]")} IS NOT NULL
    WHEN 'weights' THEN len(g) >= 2 AND {_INT.format(f="g[2]")} IS NOT NULL
    WHEN 'series' THEN len(g) >= 3 AND {_INT.format(f="g[2]")} IS NOT NULL AND {_INT.format(f="g[3]")} IS NOT NULL
    END, false) AS valid FROM split)
SELECT kind, landed_on, count(DISTINCT file_name) AS n_files, count(*) AS n_lines,
       count(*) FILTER (valid) AS n_valid, count(*) FILTER (NOT valid) AS n_refused
FROM checked GROUP BY 1, 2
"""
