"""Fixed schemas of the keyed-data tables and a reader that applies them.

Every table is read with its declared schema instead of an inferred one, so a
file with an unexpected type fails at the scan rather than producing silently
different results, and Catalyst prunes columns and pushes filters into the
Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Column layouts of the keyed-data tables, as Spark DDL.
SCHEMAS: dict[str, str] = {
    "buyers": "user_id string, location string, recorded_at timestamp_ntz",
    "purchases": "transaction_id string, product_id string, user_id string, quantity int, price double",
    "readings": "station string, year string, month string, day string, temperature int",
    "weights": "key string, weight int",
    "series_points": "name string, time int, value int, seq bigint",
    "quotes": "quote_id bigint, symbol string, quote_time string, price double, arrived_at timestamp_ntz",
    "passages": "doc_id bigint, line_no int, text string",
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string",
    "landed_lines": "file_name string, kind string, line_no int, line string",
}


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder`` (one Parquet file or folder per table)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its fixed schema."""
    if name not in SCHEMAS:
        raise ValueError(f"unknown table {name!r}; known: {sorted(SCHEMAS)}")
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
