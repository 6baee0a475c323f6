"""Timestamps without a time zone as numbers."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MICROS = 86_400_000_000


def clock_micros(time: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00 to a timestamp without zone, both on one clock.

    The session's time zone plays no part, so no hour is missing or repeated.
    """
    time = F.col(time) if isinstance(time, str) else time
    of_day = F.hour(time) * 3600 + F.minute(time) * 60 + F.date_part(F.lit("SECOND"), time)
    return F.unix_date(time.cast("date")).cast("long") * DAY_MICROS + (of_day * 1_000_000).cast("long")


def micros(span: timedelta) -> int:
    """The length of ``span``, which must be above zero, in microseconds."""
    if span <= timedelta(0):
        raise ValueError(f"the time span must be above zero, got {span}")
    return span // timedelta(microseconds=1)
