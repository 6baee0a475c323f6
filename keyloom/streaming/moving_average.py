"""Moving average over a stream: each arriving value's mean with the values before it.

State per key holds only the last ``period - 1`` values, so it stays constant
in size however long the stream runs. Values of one key must arrive in order
across micro-batches; inside a micro-batch they are sorted by ``order_by``.
Each output row is final when emitted (append mode) and never revised.

`event_time_average_updates` orders by event time instead. Values may then arrive
out of order, up to a stated lateness, and averages given out before are corrected.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from keyloom.functions.times import clock_micros


def _rolling(values: pd.Series | np.ndarray, history: list[float], period: int) -> tuple[np.ndarray, list[float]]:
    """Means of each value with up to ``period - 1`` predecessors (``history`` first),
    and the last ``period - 1`` values to keep as state. NaN carries into every
    mean that includes it, as in SQL."""
    seq = np.concatenate([np.array(history, dtype="float64"), np.asarray(values, dtype="float64")])
    total, count = np.zeros(len(seq)), np.zeros(len(seq))
    for back in range(min(period, len(seq))):
        total[back:] += seq[: len(seq) - back]
        count[back:] += 1
    keep = seq[max(len(seq) - (period - 1), 0) :].tolist() if period > 1 else []
    return (total / count)[len(history) :], keep


def moving_average_stream(
    stream: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: str,
    period: int,
    carry: Sequence[str] = (),
    name: str = "moving_avg",
) -> DataFrame:
    """Streaming moving average per key; output columns ``keys``, ``carry``, ``name``.

    Rows with a null value are skipped. ``carry`` names extra columns (such as
    an id) copied to each output row.
    """
    if not isinstance(period, int) or period < 1:
        raise ValueError(f"period must be a positive integer, got {period!r}")
    keys, order_by, carry = list(keys), list(order_by), list(carry)
    rows = stream.where(F.col(value).isNotNull()).select(*dict.fromkeys([*keys, *order_by, *carry, value]))
    fields = [rows.schema[c] for c in [*keys, *carry]]
    out_schema = StructType([StructField(f.name, f.dataType, True) for f in fields] + [StructField(name, DoubleType())])
    state_schema = StructType([StructField("recent", ArrayType(DoubleType()))])

    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(batches), ignore_index=True).sort_values(order_by, kind="stable")
        history = list(state.get[0]) if state.exists else []
        means, keep = _rolling(pdf[value], history, period)
        state.update((keep,))
        out = pdf[[*keys, *carry]].copy()
        out[name] = means
        yield out

    return rows.groupBy(*keys).applyInPandasWithState(
        step, out_schema, state_schema, "append", GroupStateTimeout.NoTimeout
    )


def arrived_late(event_ms: str, arrived: str, lateness: timedelta) -> Column:
    """Whether ``arrived`` (a timestamp without zone) is over ``lateness`` after ``event_ms`` on the same clock."""
    event = F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=(F.col(event_ms) / 1000).cast("decimal(18,6)"))
    return F.col(arrived) > event + F.lit(lateness)


def event_time_average_updates(
    stream: DataFrame, key: str, event_ms: str, id_col: str, value: str, arrived: str, lateness: timedelta, period: int, name: str = "moving_avg"
) -> DataFrame:
    """New and corrected rows ``(id_col, key, name)`` of the moving average in the order of event time, then id (update mode).

    ``stream`` holds rows that count: no nulls, none that `arrived_late`. They come in
    the order of ``arrived``, so a row still to come is no older than the newest
    arrival less ``lateness``. The state of a key holds the rows from there on and
    the ``period - 1`` before them. The newest update of an id is its current average.
    """
    if not isinstance(period, int) or period < 1:
        raise ValueError(f"period must be a positive integer, got {period!r}")
    rows = stream.select(key, event_ms, id_col, value, clock_micros(arrived).alias(arrived))
    out_schema = StructType([StructField(c, rows.schema[c].dataType) for c in (id_col, key)] + [StructField(name, DoubleType())])
    state_schema = StructType([StructField("times", ArrayType(LongType())), StructField("ids", ArrayType(rows.schema[id_col].dataType)), StructField("values", ArrayType(DoubleType()))])

    # Works on arrays: most keys get few rows, for which pandas frames take far longer than the averages.
    def step(group: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        new = pd.concat(list(batches), ignore_index=True)
        old_times, old_ids, old_values = state.get if state.exists else ([], [], [])
        new_times, new_ids, new_values, new_arrived = (new[c].to_numpy() for c in (event_ms, id_col, value, arrived))
        times = np.concatenate([np.array(old_times, dtype="int64"), new_times])
        ids = np.concatenate([np.array(old_ids, dtype=new_ids.dtype), new_ids])
        values = np.concatenate([np.array(old_values, dtype="float64"), new_values])
        order = np.lexsort((ids, times))
        # A new row changes its own average and those of the next period - 1 rows.
        arrivals = np.cumsum(order >= len(old_ids))
        changed = arrivals > np.concatenate([np.zeros(period, dtype="int64"), arrivals])[: len(order)]
        means, _ = _rolling(values[order], [], period)
        open_from = (int(new_arrived.max()) - lateness // timedelta(microseconds=1)) // 1000
        keep = order[max(int((times < open_from).sum()) - (period - 1), 0) :]
        state.update((times[keep].tolist(), pd.Series(ids[keep]).tolist(), values[keep].tolist()))
        yield pd.DataFrame({id_col: ids[order[changed]], key: group[0], name: means[changed]})

    return rows.groupBy(key).applyInPandasWithState(step, out_schema, state_schema, "update", GroupStateTimeout.NoTimeout)
