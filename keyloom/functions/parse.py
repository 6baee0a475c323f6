"""Strict parsing of numbers and timestamps held as text.

Spark's casts are lenient (they trim blanks and accept other spellings), so
each parser first checks the exact textual form with a regular expression and
only then casts. Every function returns null for text it rejects.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, then ASCII digits only. Unlike $, \z does not match before a final line end.
INT_PATTERN = "^[+-]?[0-9]+\\z"
# Optional sign, digits, optional fraction, optional exponent.
DECIMAL_PATTERN = "^[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?\\z"
# yyyy-MM-dd HH:mm:ss with two-digit fields and an in-range clock time.
TIMESTAMP_PATTERN = "^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int(text: Column | str) -> Column:
    """A 32-bit integer written as optional sign plus ASCII digits, else null."""
    text = _col(text)
    return F.when(text.rlike(INT_PATTERN), text.try_cast("int"))


def parse_finite_double(text: Column | str) -> Column:
    """A finite decimal number (sign, digits, fraction, exponent), else null."""
    text = _col(text)
    value = text.try_cast("double")
    finite = ~F.isnan(value) & (F.abs(value) < F.lit(float("inf")))
    return F.when(text.rlike(DECIMAL_PATTERN) & finite, value)


def parse_epoch_millis(text: Column | str, tz: str = "UTC") -> Column:
    """Milliseconds since the epoch of ``yyyy-MM-dd HH:mm:ss`` text read in zone ``tz``.

    The text must have exactly that form with two-digit fields and name a real
    calendar date; anything else gives null. The result does not depend on the
    session time zone.
    """
    text = _col(text)

    def part(start: int, length: int) -> Column:
        return F.substring(text, start, length).cast("int")

    ts = F.try_make_timestamp(
        part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2), F.lit(tz)
    )
    return F.when(text.rlike(TIMESTAMP_PATTERN), F.unix_millis(ts))


def year_month_key(year: Column | str, month: Column | str, sep: str = "") -> Column:
    """Group key of a year and month as stored, joined by ``sep``, without padding."""
    return F.concat(_col(year), F.lit(sep), _col(month)) if sep else F.concat(_col(year), _col(month))
