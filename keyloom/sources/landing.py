"""Validation and quarantine of landed comma-separated lines.

Landed files arrive as raw lines with no header, quoting or escapes. Each file
kind has a fixed positional layout; a line is split on the separator, checked
(field count, strictly typed numbers) and either typed into a row or
quarantined with a reason. Nothing is dropped silently: every input line ends
up in exactly one of the two outputs.

One pass writes both outputs into one landing folder partitioned by
``outcome`` (``valid`` / ``quarantine``); readers of either side touch only
their own partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.parse import parse_finite_double, parse_int
from keyloom.functions.text import split_fields
from keyloom.sources.workspace import path_exists

LINE_COLUMNS = ["file_name", "line_no", "line"]


@dataclass(frozen=True)
class Layout:
    """Positional layout of one landed file kind.

    ``fields`` lists ``(name, type)`` for positions 1.. of the line, with type
    ``string``, ``int`` (optional sign and ASCII digits, 32-bit) or ``double``
    (finite decimal). ``exact`` demands exactly that many fields; otherwise at
    least that many are needed and the rest are ignored. ``empties`` is the
    splitting dialect (see :mod:`keyloom.functions.text`).
    """

    fields: Sequence[tuple[str, str]]
    exact: bool = True
    empties: str = "drop_trailing"
    sep: str = ","
    names: tuple[str, ...] = field(init=False)

    def __post_init__(self) -> None:
        object.__setattr__(self, "names", tuple(n for n, _ in self.fields))

    @property
    def ddl(self) -> str:
        return ", ".join(f"{n} {t}" for n, t in self.fields)


# Landed layouts per file kind.
LAYOUTS: dict[str, Layout] = {
    "purchases": Layout(
        [("transaction_id", "string"), ("product_id", "string"), ("user_id", "string"), ("quantity", "int"), ("price", "double")]
    ),
    "buyers": Layout([("user_id", "string"), ("location", "string")]),
    "readings": Layout([("year", "string"), ("month", "string"), ("day", "string"), ("temperature", "int")], empties="keep"),
    "weights": Layout([("key", "string"), ("weight", "int")], exact=False, empties="keep"),
    "series": Layout([("name", "string"), ("time", "int"), ("value", "int")], exact=False, empties="keep"),
}

_PARSERS = {"string": lambda c: c, "int": parse_int, "double": parse_finite_double}


def typed_fields(fields: Column, layout: Layout) -> list[Column]:
    """Typed column per layout position (null where the text is not a valid value)."""
    out = []
    for i, (name, typ) in enumerate(layout.fields):
        if typ not in _PARSERS:
            raise ValueError(f"unsupported field type {typ!r}")
        out.append(_PARSERS[typ](F.get(fields, i)).alias(name))
    return out


def check_lines(lines: DataFrame, layout: Layout, line: str = "line") -> DataFrame:
    """Add the typed layout columns and ``reason`` (null for a valid line) to each line."""
    fields = split_fields(F.col(line), layout.sep, layout.empties)
    n = len(layout.fields)
    count_ok = F.size(fields) == n if layout.exact else F.size(fields) >= n
    typed = lines.select("*", fields.alias("__fields")).select("*", *typed_fields(F.col("__fields"), layout))
    reason = F.when(~F.coalesce(count_ok, F.lit(False)), F.lit("field_count"))  # a null line has no fields
    for name, typ in layout.fields:
        if typ != "string":
            reason = reason.when(F.col(name).isNull(), F.lit(f"bad_{name}"))
    return typed.withColumn("reason", reason).drop("__fields")


def valid_rows(checked: DataFrame, layout: Layout, keep: Sequence[str] = ("file_name", "line_no")) -> DataFrame:
    """The typed rows of valid lines."""
    return checked.where(F.col("reason").isNull()).select(*keep, *layout.names)


def quarantined(checked: DataFrame, keep: Sequence[str] = LINE_COLUMNS) -> DataFrame:
    """Invalid lines with their ``reason``."""
    return checked.where(F.col("reason").isNotNull()).select(*keep, "reason")


def landing_rows(checked: DataFrame, layout: Layout) -> DataFrame:
    """Rows of a landing folder: typed fields for valid lines, line text and reason for
    quarantined ones, and the ``outcome`` partition column."""
    outcome = F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("quarantine"))
    line = F.when(F.col("reason").isNotNull(), F.col("line"))
    typed = [F.when(F.col("reason").isNull(), F.col(c)).alias(c) for c in layout.names]
    return checked.select("file_name", "line_no", *typed, line.alias("line"), "reason", outcome.alias("outcome"))


def write_landing(checked: DataFrame, layout: Layout, path: str, mode: str = "errorifexists") -> None:
    """Write valid rows and quarantined lines in one pass, partitioned by ``outcome``."""
    landing_rows(checked, layout).write.mode(mode).partitionBy("outcome").parquet(path)


def _landing_schema(layout: Layout) -> str:
    return f"file_name string, line_no int, {layout.ddl}, line string, reason string, outcome string"


def read_valid(spark: SparkSession, path: str, layout: Layout) -> DataFrame:
    """Valid typed rows of a landing folder."""
    df = spark.read.schema(_landing_schema(layout)).parquet(path)
    return df.where(F.col("outcome") == "valid").select("file_name", "line_no", *layout.names)


def read_quarantine(spark: SparkSession, path: str, layout: Layout) -> DataFrame:
    """Quarantined lines of a landing folder, with their reasons."""
    df = spark.read.schema(_landing_schema(layout)).parquet(path)
    return df.where(F.col("outcome") == "quarantine").select(*LINE_COLUMNS, "reason")


def ingest_lines(spark: SparkSession, lines: DataFrame, kind: str, path: str, mode: str = "errorifexists") -> DataFrame:
    """Validate ``lines`` (file_name, line_no, line) of ``kind``, write the landing folder, return valid rows."""
    layout = LAYOUTS[kind]
    write_landing(check_lines(lines, layout), layout, path, mode)
    return read_valid(spark, path, layout)


def load_lines(spark: SparkSession, lines: DataFrame, target: str) -> dict[str, str]:
    """Append landed lines of every kind to the landing folders ``target/<kind>``; returns the folders by kind.

    ``lines`` has ``file_name, kind, line_no, line``. Lines that a folder already
    holds, by file and line number, are left out, so that loading a file again, also
    after a load that broke off, adds nothing twice. Lines of a kind without a
    layout are quarantined in ``target/other`` with the reason ``unknown_kind``.
    """
    folders = {kind: f"{target.rstrip('/')}/{kind}" for kind in [*LAYOUTS, "other"]}
    for kind, path in folders.items():
        layout = LAYOUTS.get(kind, Layout([]))
        if kind in LAYOUTS:
            rows = landing_rows(check_lines(lines.where(F.col("kind") == kind), layout), layout)
        else:
            unknown = lines.where(~F.coalesce(F.col("kind").isin(*LAYOUTS), F.lit(False)))
            rows = unknown.select("file_name", "line_no", "line", F.lit("unknown_kind").alias("reason"), F.lit("quarantine").alias("outcome"), "kind")
        if path_exists(spark, path):
            loaded = spark.read.schema("file_name string, line_no int").parquet(path)
            seen = loaded.select(F.col("file_name").alias("__file"), F.col("line_no").alias("__no"))
            rows = rows.join(seen, F.expr("file_name <=> __file and line_no <=> __no"), "left_anti")
        rows.write.mode("append").partitionBy("outcome").parquet(path)
    return folders


def load_report(spark: SparkSession, folders: dict[str, str]) -> DataFrame:
    """Files, lines, valid and refused lines per kind and landing day in the folders of `load_lines`.

    The day is the third part of the file name's path, null where there is none.
    """
    loaded = None
    for kind, path in folders.items():
        named = "kind string" if kind == "other" else "reason string"
        rows = spark.read.schema(f"file_name string, outcome string, {named}").parquet(path)
        rows = rows.select(F.col("kind") if kind == "other" else F.lit(kind).alias("kind"), "file_name", "outcome")
        loaded = rows if loaded is None else loaded.unionByName(rows)
    valid = F.col("outcome") == "valid"
    return loaded.groupBy("kind", F.get(F.split("file_name", "/"), F.lit(2)).alias("landed_on")).agg(
        F.count_distinct("file_name").alias("n_files"), F.count("*").alias("n_lines"), F.count_if(valid).alias("n_valid"), F.count_if(~valid).alias("n_refused")
    )


def field_count_filter(lines: DataFrame, n: int, sep: str = ",", empties: str = "drop_trailing", line: str = "line") -> DataFrame:
    """Lines with exactly ``n`` fields after splitting; columns unchanged."""
    if not isinstance(n, int) or n < 0:
        raise ValueError(f"n must be a non-negative integer, got {n!r}")
    return lines.where(F.size(split_fields(F.col(line), sep, empties)) == n)


def scan_delimited(
    spark: SparkSession, path: str | Sequence[str], schema: str | Sequence[tuple[str, str]], sep: str = ",",
    empties: str = "drop_trailing",
) -> DataFrame:
    """Read delimited text files by a fixed positional schema.

    Lines whose field count differs from the schema's give no row; fields that
    are not valid numbers of their declared type become null. No header is
    assumed. ``schema`` is DDL (``"a string, b int"``) or ``[(name, type)]``
    with types ``string``, ``int`` or ``double``.
    """
    if isinstance(schema, str):
        cols = [tuple(part.strip().split(None, 1)) for part in schema.split(",")]
    else:
        cols = list(schema)
    layout = Layout([(n, t.strip().lower()) for n, t in cols], exact=True, empties=empties, sep=sep)
    paths = [path] if isinstance(path, str) else list(path)
    text = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(paths)
    fields = split_fields(F.col("value"), sep, empties)
    kept = text.select(fields.alias("__fields")).where(F.size("__fields") == len(layout.fields))
    return kept.select(*typed_fields(F.col("__fields"), layout))
