"""Text lines in and out.

Readers return one row per line in a ``value`` column. Writers turn rows into
lines with built-in expressions and hand them to Spark's text writer, one file
per partition. A null field is written as an empty string so that fields never
shift position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

WRITE_MODES = ("errorifexists", "error", "overwrite", "append", "ignore")


def scan_text_lines(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Every line of a file, a folder of files (searched recursively) or a list of paths, as ``value``.

    Lines end at ``\\n`` only, so a carriage return stays part of its line; empty
    and blank lines give rows too.
    """
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(paths)


def field_text(df: DataFrame, name: str, list_sep: str = ",") -> Column:
    """Plain text of column ``name``: numbers in decimal, arrays joined by ``list_sep``,
    structs of arrays as ``{a=b, ...}``; null gives null."""
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, ArrayType) and isinstance(dtype.elementType, StructType):
        fields = dtype.elementType.fieldNames()

        def pair(x: Column) -> Column:
            return F.concat_ws("=", *[x[f].cast("string") for f in fields])

        return F.concat(F.lit("{"), F.array_join(F.transform(c, pair), ", "), F.lit("}"))
    if isinstance(dtype, ArrayType):
        return F.array_join(F.transform(c, lambda x: x.cast("string")), list_sep)
    if isinstance(dtype, MapType):
        entries = F.transform(F.map_entries(c), lambda e: F.concat_ws("=", e["key"].cast("string"), e["value"].cast("string")))
        return F.concat(F.lit("{"), F.array_join(entries, ", "), F.lit("}"))
    return c.cast("string")


def delimited_line(df: DataFrame, cols: Sequence[str], sep: str = "\t", list_sep: str = ",") -> Column:
    """One text line from ``cols`` joined by ``sep``; null fields become empty text."""
    parts = [F.coalesce(field_text(df, c, list_sep), F.lit("")) for c in cols]
    return F.concat_ws(sep, *parts) if parts else F.lit("")


def _check_mode(mode: str) -> None:
    if mode not in WRITE_MODES:
        raise ValueError(f"mode must be one of {WRITE_MODES}, got {mode!r}")


def sink_delimited_text(
    df: DataFrame, path: str, sep: str = "\t", mode: str = "errorifexists", cols: Sequence[str] | None = None
) -> None:
    """Write each row as ``sep``-separated fields, one line per row.

    ``mode`` is Spark's save mode; ``overwrite`` replaces whatever the folder held.
    """
    _check_mode(mode)
    cols = list(cols or df.columns)
    df.select(delimited_line(df, cols, sep).alias("value")).write.mode(mode).text(path)


def tuple_line(df: DataFrame, key: str, value: str) -> Column:
    """``(key,value)`` text; arrays inside are joined by commas and wrapped in brackets."""
    dtype = df.schema[value].dataType
    v = field_text(df, value)
    if isinstance(dtype, ArrayType) and not isinstance(dtype.elementType, StructType):
        v = F.concat(F.lit("["), v, F.lit("]"))
    return F.concat(F.lit("("), F.coalesce(field_text(df, key), F.lit("")), F.lit(","), F.coalesce(v, F.lit("")), F.lit(")"))


def sink_tuple_text(df: DataFrame, key: str, value: str, path: str, mode: str = "errorifexists") -> None:
    """Write each row as a ``(key,value)`` line."""
    _check_mode(mode)
    df.select(tuple_line(df, key, value).alias("value")).write.mode(mode).text(path)
