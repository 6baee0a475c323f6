"""Operators that follow each key's rows through time.

A key may hold a large share of all rows, so no operator here needs all rows of a
key in one task. Time is cut into cells; what a cell must know of the cells before
or after it is worked out from one small row per key and cell, and travels to the
cell as one more row.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyloom.functions.times import clock_micros, micros


def as_of_join(
    rows: DataFrame, history: DataFrame, key: str, time: str, at: str, value: str, default: str, cell: timedelta = timedelta(days=1)
) -> DataFrame:
    """``rows`` with ``value`` as it was in ``history`` at each row's ``time``.

    The value comes from the key's history row with the latest ``at`` that is not after
    ``time``; of several at one time the greatest counts, null lowest. ``default``
    stands for a null value, and for rows without key, time or earlier history. Every
    row comes out once. A key's rows spread over tasks by spans of ``cell``. Times are
    timestamps without zone, and ``key`` has one name and type on both sides.
    """
    span = F.lit(micros(cell))
    known = history.where(F.col(key).isNotNull() & F.col(at).isNotNull())
    known = known.groupBy(key, F.col(at).alias("__at")).agg(F.max(F.struct(F.col(value).alias("value"))).alias("__value"))
    known = known.withColumn("__cell", F.floor(clock_micros("__at") / span))
    dated = F.col(key).isNotNull() & F.col(time).isNotNull()
    asked = rows.where(dated).select(key, F.col(time).alias("__at"), F.floor(clock_micros(time) / span).alias("__cell"), F.struct(*rows.columns).alias("__row"))

    latest = known.groupBy(key, "__cell").agg(F.max(F.struct("__at", "__value")).alias("__last"))
    cells = latest.unionByName(asked.select(key, "__cell").distinct(), allowMissingColumns=True).groupBy(key, "__cell").agg(F.max("__last").alias("__last"))
    before = Window.partitionBy(key).orderBy("__cell").rowsBetween(Window.unboundedPreceding, -1)
    carried = cells.select(key, "__cell", F.last("__last", ignorenulls=True).over(before).alias("__last")).where("__last is not null")

    facts = known.unionByName(carried.select(key, "__cell", "__last.*"))
    merged = facts.unionByName(asked, allowMissingColumns=True)
    # Facts come before the rows of the same time.
    so_far = Window.partitionBy(key, "__cell").orderBy("__at", F.col("__row").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    found = merged.withColumn("__value", F.last("__value", ignorenulls=True).over(so_far)).where("__row is not null")
    found = found.select("__row.*", F.coalesce("__value.value", F.lit(default)).alias(value))
    return found.unionByName(rows.where(~dated).withColumn(value, F.lit(default)))


def activity_cells(rows: DataFrame, key: str, time: str, gap: timedelta, cell: Column | None = None) -> DataFrame:
    """``(key, cell, first, last, n)``: each key's rows, added up by spans of time as long as ``gap``.

    Rows of one cell are less than a gap apart, so they are of one session.
    """
    cell = F.floor(clock_micros(time) / F.lit(micros(gap))) if cell is None else cell
    return rows.groupBy(key, cell.alias("cell")).agg(F.min(time).alias("first"), F.max(time).alias("last"), F.count(F.lit(1)).alias("n"))


def merge_sessions(cells: DataFrame, key: str, gap: timedelta) -> DataFrame:
    """``(key, started_at, ended_at, n_events)`` from `activity_cells`: a session starts after a quiet ``gap`` or more."""
    by_time = Window.partitionBy(key).orderBy("cell")
    quiet = clock_micros("first") - clock_micros(F.lag("last").over(by_time))
    numbered = cells.withColumn("starts", F.coalesce(quiet >= micros(gap), F.lit(True)).cast("int"))
    numbered = numbered.withColumn("session", F.sum("starts").over(by_time))
    found = numbered.groupBy(key, "session").agg(F.min("first").alias("started_at"), F.max("last").alias("ended_at"), F.sum("n").alias("n_events"))
    return found.drop("session")


def sessions(rows: DataFrame, key: str, time: str, gap: timedelta) -> DataFrame:
    """Each key's rows as sessions that a quiet ``gap`` separates; rows without key or time are left out."""
    micros(gap)
    return merge_sessions(activity_cells(rows.where(F.col(key).isNotNull() & F.col(time).isNotNull()), key, time, gap), key, gap)


def funnel(rows: DataFrame, key: str, time: str, step: str, steps: Sequence[str], limit: timedelta) -> DataFrame:
    """``(key, steps_done)``: how many of ``steps`` each key took in order within ``limit``, at most.

    Each step comes later than the one before, the last at most ``limit`` after the
    first; what else happens in between does not matter. All of a chain lies in two
    neighbouring cells as long as the limit, so every row goes to its own cell and
    to the one before, and a key's cells are searched apart. For each step only the
    latest start from which it can be reached counts.
    """
    steps, length = list(steps), micros(limit)
    if not steps:
        raise ValueError("a funnel needs at least one step")
    known = rows.where(F.col(key).isNotNull())
    events = known.where(F.col(step).isin(steps) & F.col(time).isNotNull()).select(key, F.col(step).alias("step"), clock_micros(time).alias("at")).distinct()
    cell = F.floor(F.col("at") / F.lit(length))
    events = events.withColumn("cell", F.explode(F.array(cell, cell - 1)))
    earlier = Window.partitionBy(key, "cell").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    found = events.withColumn("start_1", F.when(F.col("step") == steps[0], F.col("at")))
    for k, name in enumerate(steps[1:], 2):
        start = F.max(f"start_{k - 1}").over(earlier)
        found = found.withColumn(f"start_{k}", F.when((F.col("step") == name) & (F.col("at") - start <= length), start))
    done = F.greatest(*[F.when(F.col(f"start_{k}").isNotNull(), k).otherwise(0) for k in range(1, len(steps) + 1)], F.lit(0))
    every = found.select(key, done.cast("int").alias("steps_done")).unionByName(known.select(key, F.lit(0).alias("steps_done")))
    return every.groupBy(key).agg(F.max("steps_done").alias("steps_done"))


def regular_grid(points: DataFrame, key: str, time: str, value: str, order_by: str, step: int, cell: int = 100_000) -> DataFrame:
    """``(key, time, value, is_filled)`` at every multiple of ``step`` between a key's first and last time.

    Where a key has several rows at one time, the greatest by ``order_by`` counts.
    Between two points the value lies on the straight line. A point fills the grid up to
    the next one; the last point of a cell of ``cell`` time units finds its next in
    a later cell.
    """
    if not isinstance(step, int) or step < 1:
        raise ValueError(f"step must be a positive integer, got {step!r}")
    at = points.groupBy(key, F.col(time).cast("long").alias("t")).agg(F.max_by(F.col(value).cast("double"), order_by).alias("v"))
    at = at.withColumn("cell", F.floor(F.col("t") / cell))
    firsts = at.groupBy(key, "cell").agg(F.min(F.struct("t", "v")).alias("next"))
    later = firsts.select(key, "cell", F.lead("next").over(Window.partitionBy(key).orderBy("cell")).alias("next")).where("next is not null")
    ends = later.select(key, "cell", "next.t", "next.v", F.lit(True).alias("lent"))
    within = Window.partitionBy(key, "cell").orderBy("t")
    paired = at.withColumn("lent", F.lit(False)).unionByName(ends).withColumn("next", F.lead(F.struct("t", "v")).over(within)).where("not lent")
    first = F.ceil(F.col("t") / step) * step
    last = F.coalesce(F.col("next.t") - 1, F.col("t"))
    grid = paired.where(first <= last).select(key, "t", "v", "next", F.explode(F.sequence(first, last, F.lit(step).cast("long"))).alias("g"))
    # Whole-number weights keep the value exactly zero where the line crosses zero.
    span = F.col("next.t") - F.col("t")
    line = (F.col("v") * (F.col("next.t") - F.col("g")) + F.col("next.v") * (F.col("g") - F.col("t"))) / span
    filled = F.col("g") != F.col("t")
    return grid.select(key, F.col("g").cast(points.schema[time].dataType).alias(time), F.when(filled, line).otherwise(F.col("v")).alias(value), filled.alias("is_filled"))


def overlaps(left: DataFrame, right: DataFrame, key: str, cell: timedelta) -> DataFrame:
    """All pairs of a ``left`` and a ``right`` row with one ``key`` whose times overlap, each pair once.

    Both sides have ``start`` and ``stop``, timestamps without zone. The stop is not part
    of a row's time, unless it is also the start. Rows meet in spans of ``cell``, so that
    a key with very many rows spreads over tasks, and a pair counts in the span where the
    later of the two starts. Rows without key, start or stop meet nobody. The result
    has ``key``, ``start`` and ``stop`` of the overlap, and the other columns of both.
    """
    span = F.lit(micros(cell))

    def spread(df: DataFrame, side: str) -> DataFrame:
        rest = [c for c in df.columns if c not in (key, "start", "stop")]
        rows = df.where(F.col(key).isNotNull() & (F.col("start") <= F.col("stop")))
        times = F.struct("start", "stop", F.greatest("stop", F.expr("start + INTERVAL '0.000001' SECOND")).alias("end"), F.floor(clock_micros("start") / span).alias("first"))
        cells = F.sequence(F.floor(clock_micros("start") / span), F.floor(clock_micros("stop") / span))
        return rows.select(key, *rest, times.alias(f"__{side}"), F.explode(cells).alias("__cell"))

    pairs = spread(left, "a").join(spread(right, "b"), [key, "__cell"]).where(F.col("__cell") == F.greatest("__a.first", "__b.first"))
    start, stop = F.greatest("__a.start", "__b.start"), F.least("__a.stop", "__b.stop")
    found = pairs.where(start < F.least("__a.end", "__b.end"))
    return found.select(key, start.alias("start"), stop.alias("stop"), *[c for c in found.columns if c != key and not c.startswith("__")])
