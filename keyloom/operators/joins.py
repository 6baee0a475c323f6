"""Single-key equi-joins and the row operators that feed them.

Join strategy is left to Catalyst and adaptive query execution: a side whose
measured size is under ``spark.sql.autoBroadcastJoinThreshold`` is broadcast at
runtime, otherwise both sides are shuffled on the key and AQE splits skewed
partitions (``spark.sql.adaptive.skewJoin.enabled``). Nothing here broadcasts a
side on faith.

Null keys never match, but in an outer join Spark still shuffles them -- all to
the one partition that null hashes to. In a left join adaptive execution splits
that partition. It cannot split a full outer join, which therefore joins on
``(key, salt)``, where the salt is 0 for a non-null key and a hash of the row
(and its input partition) for a null key: equal keys still meet, a null key
still matches nothing, and null-key rows -- even many copies of one row -- spread
over the partitions, in a single scan of each side.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _salted(df: DataFrame, key: str, name: str) -> DataFrame:
    """Add column ``name``: 0 for a non-null key, else a hash of the row and its input partition.

    The input partition index spreads even identical null-key rows over the
    partitions, and it is the same when a lost task is recomputed, so the salt
    is stable.
    """
    row_hash = F.xxhash64(F.spark_partition_id(), *[F.col(c) for c in df.columns])
    salt = F.when(F.col(key).isNull(), row_hash).otherwise(F.lit(0).cast("bigint"))
    return df.withColumn(name, salt)


def project_columns(df: DataFrame, mapping: Sequence[tuple[str, str]] | Mapping[str, str]) -> DataFrame:
    """Pick, reorder, repeat and rename columns: ``[(source, alias), ...]``."""
    items = mapping.items() if isinstance(mapping, Mapping) else mapping
    return df.select(*[F.col(src).alias(dst) for src, dst in items])


def left_join_default(
    facts: DataFrame,
    dim: DataFrame,
    on: str,
    defaults: Mapping[str, str],
) -> DataFrame:
    """Keep every fact row and attach the dimension's value columns.

    Each fact row pairs with every dimension row of an equal, non-null key (so
    repeated dimension keys multiply facts, as in SQL) or, with no match, appears
    once. A value column that is null -- because nothing matched or because the
    dimension stored null -- takes its entry from ``defaults``.
    Output: the fact columns, then the value columns in ``defaults`` order.
    """
    values = list(defaults)
    left, right = facts, dim.select(F.col(on).alias("__key"), *values)
    joined = left.join(right, left[on] == right["__key"], "left")
    return joined.select(
        *[left[c] for c in facts.columns],
        *[F.coalesce(right[v], F.lit(d)).alias(v) for v, d in defaults.items()],
    )


def latest_per_key(dim: DataFrame, key: str, order_by: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One row per key: the row greatest by ``order_by`` (compared left to right, nulls lowest).

    Computed as a ``max`` over a struct, which aggregates partially on the map
    side, so a key with very many rows never reaches one task whole.
    ``order_by`` may name value columns to break ties among them.
    """
    cols = list(dict.fromkeys([*order_by, *values]))
    best = F.max(F.struct(*[F.col(c) for c in cols])).alias("__best")
    return dim.groupBy(key).agg(best).select(key, *[F.col(f"__best.{v}").alias(v) for v in values])


def lookup_join(
    facts: DataFrame,
    dim: DataFrame,
    on: str,
    order_by: Sequence[str],
    defaults: Mapping[str, str],
) -> DataFrame:
    """Left join to a dimension with repeated keys where the latest row wins.

    The dimension is first reduced to one row per key (see
    :func:`latest_per_key`), so each fact row yields exactly one output row.
    """
    current = latest_per_key(dim, on, order_by, list(defaults))
    return left_join_default(facts, current, on, defaults)


def inner_join(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
    """All pairs of rows with equal, non-null keys; unmatched rows are dropped.

    Output: the left columns, then the right columns other than the key.
    """
    rest = [c for c in right.columns if c != on]
    r = right.select(F.col(on).alias("__key"), *rest)
    joined = left.join(r, left[on] == r["__key"], "inner")
    return joined.select(*[left[c] for c in left.columns], *[r[c] for c in rest])


def full_outer_join(
    left: DataFrame, right: DataFrame, left_on: str, right_on: str, split: str | None = None
) -> DataFrame:
    """Full outer equi-join keeping both key columns; nulls never match.

    Rows whose key is null match nothing and appear once with the other side's
    columns null; they are salted so that they spread over the partitions.
    Column names of the two sides must not collide.

    Spark cannot split a skewed partition of a full outer join. With ``split``
    naming the large, skewed side (``"left"`` or ``"right"``), the join is
    computed as that side left-joined to the other -- a join whose hot keys
    adaptive execution splits -- plus the other side's rows whose key the large
    side never carries, found by an anti join against the large side's
    distinct keys (deduplicated on the map side). The large side's key column
    is then scanned a second time, alone.
    """
    clash = set(left.columns) & set(right.columns)
    if clash:
        raise ValueError(f"rename colliding columns first: {sorted(clash)}")
    if split not in (None, "left", "right"):
        raise ValueError(f"split must be None, 'left' or 'right', got {split!r}")
    out = [*left.columns, *right.columns]
    if split is None:
        lk = _salted(left, left_on, "__salt")
        rk = _salted(right, right_on, "__rsalt")
        joined = lk.join(rk, [lk[left_on] == rk[right_on], lk["__salt"] == rk["__rsalt"]], "full")
        return joined.select(*[lk[c] for c in left.columns], *[rk[c] for c in right.columns])

    big, big_on, small, small_on = (left, left_on, right, right_on) if split == "left" else (right, right_on, left, left_on)
    preserved = big.join(small, big[big_on] == small[small_on], "left")
    carried = big.select(F.col(big_on).alias("__k")).where(F.col("__k").isNotNull()).distinct()
    lonely = small.join(carried, small[small_on] == carried["__k"], "left_anti")
    lonely = lonely.select(*small.columns, *[F.lit(None).cast(big.schema[c].dataType).alias(c) for c in big.columns])
    return preserved.select(*out).unionByName(lonely.select(*out))


def coalesce_join_key(df: DataFrame, left: str, right: str, name: str = "user") -> DataFrame:
    """Add ``name``: the left key when it is not null, else the right key."""
    return df.withColumn(name, F.coalesce(F.col(left), F.col(right)))


def sql_over_views(spark: SparkSession, sql: str, **tables: DataFrame) -> DataFrame:
    """Run ``sql`` with each DataFrame visible as a temporary view under its keyword name.

    The names last for this call only; a view that the session already has under
    one of them is there again afterwards. The result is an ordinary DataFrame and
    composes with further DataFrame calls.
    """
    catalog = spark.catalog
    before = {n: spark.table(n) for n in tables if catalog.tableExists(n) and catalog.getTable(n).isTemporary}
    try:
        for name, df in tables.items():
            df.createOrReplaceTempView(name)
        return spark.sql(sql)
    finally:
        for name in tables:
            if name in before:
                before[name].createOrReplaceTempView(name)
            else:
                catalog.dropTempView(name)


def share_of_group(df: DataFrame, keys: Sequence[str], value: str, total: str = "total", share: str = "share") -> DataFrame:
    """Attach each group's total of ``value`` and each row's share of it.

    Totals are aggregated first (partially, map side) and joined back, instead of
    a window over the group, so a hot group is never sorted in one task. The
    share is null when the value or total is null or the total is zero.
    """
    keys = list(keys)
    totals = df.groupBy(*[F.col(k).alias(f"__g_{k}") for k in keys]).agg(F.sum(value).alias(total))
    # Null-safe so that rows with a null key form one group, as in a window.
    joined = df.join(totals, [df[k].eqNullSafe(totals[f"__g_{k}"]) for k in keys], "left")
    shared = F.try_divide(F.col(value).cast("double"), F.col(total).cast("double"))
    return joined.select(*[df[c] for c in df.columns], total, shared.alias(share))


def union_tagged(tagged: Mapping[str, DataFrame], key: str = "key", value: str = "value") -> DataFrame:
    """Bag union of ``(key, value)`` inputs, each row marked with its source tag.

    ``tagged`` maps a tag to a DataFrame with columns ``key`` and ``value``.
    Output columns: ``key``, ``tag``, ``value``.
    """
    parts = [
        df.select(F.col(key).cast("string").alias(key), F.lit(tag).alias("tag"), F.col(value).cast("string").alias(value))
        for tag, df in tagged.items()
    ]
    if not parts:
        raise ValueError("union_tagged needs at least one input")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

