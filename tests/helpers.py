"""Comparison helpers: run SQL in DuckDB over the same Parquet tables and
compare results with a Spark DataFrame as multisets of rows."""

from __future__ import annotations

import math
import os

import duckdb

from keyloom.sources.tables import SCHEMAS


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in (*SCHEMAS, "conversations"):
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, unordered_lists: bool):
    """Comparable form of a nested value; floats inside lists or structs keep 12 digits."""
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.12g}")
    if isinstance(v, (list, tuple)):
        items = [_norm(x, unordered_lists) for x in v]
        if unordered_lists:
            items = sorted(items, key=repr)
        return tuple(items)
    if isinstance(v, dict):
        return tuple(_norm(x, unordered_lists) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x, unordered_lists) for x in v)
    return v


def _split(row, unordered_lists: bool):
    """(non-float fields, top-level float fields) of a row."""
    exact, floats = [], []
    for v in row:
        if isinstance(v, float) and not math.isnan(v):
            exact.append("<float>")
            floats.append(v)
        else:
            exact.append(_norm(v, unordered_lists))
    return tuple(exact), tuple(floats)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def _grouped(rows, unordered_lists: bool) -> dict:
    groups: dict = {}
    for r in rows:
        exact, floats = _split(r, unordered_lists)
        groups.setdefault(exact, []).append(floats)
    return {k: sorted(v) for k, v in groups.items()}


def _close(a: tuple, b: tuple) -> bool:
    return len(a) == len(b) and all(math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9) for x, y in zip(a, b))


def assert_same_rows(df, folder: str, sql: str, unordered_lists: bool = False) -> int:
    """Assert the DataFrame and the DuckDB query give the same columns and multiset of rows.

    Rows are matched on their non-float fields; top-level floats must agree to
    a relative tolerance of 1e-9, since sums of doubles depend on their order.
    """
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(folder, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    left, right = _grouped(s_rows, unordered_lists), _grouped(d_rows, unordered_lists)
    only_spark = [k for k in left if k not in right or len(left[k]) != len(right[k])]
    only_duck = [k for k in right if k not in left]
    assert not only_spark and not only_duck, f"rows differ: spark-only {only_spark[:5]} duckdb-only {only_duck[:5]}"
    for k, floats in left.items():
        others = right[k]
        assert all(_close(a, b) for a, b in zip(floats, others)), f"values differ for {k}: {floats[:3]} vs {others[:3]}"
    return len(s_rows)
