"""Scalar conversions of amounts, timestamps and event times.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest magnitude of epoch milliseconds whose microsecond value still fits a
# signed 64-bit integer, the range of Spark's timestamp type.
MAX_EPOCH_MILLIS = 9223372036854775

# Text accepted as epoch milliseconds: an optional sign, then ASCII digits only.
EPOCH_TEXT_PATTERN = r"\A[+-]?[0-9]+\z"


def rescale(col: Column | str, precision: int = 20, scale: int = 0) -> Column:
    """Read a decimal at a new scale, rounding half away from zero.

    Spark's decimal cast rounds HALF_UP, which for decimals is half away from
    zero: 60000.50 becomes 60001 and -2.50 becomes -3.  Nulls stay null.
    """
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(f"decimal({precision},{scale})")


def truncate_millis(col: Column | str) -> Column:
    """Cut a timestamp_ntz to millisecond precision, keeping its type.

    Works on the wall-clock value alone, so the session time zone cannot move
    it: the sub-millisecond part is read from the seconds field and subtracted
    as an interval.
    """
    c = F.col(col) if isinstance(col, str) else col
    seconds = F.date_part(F.lit("SECOND"), c)
    micros_below_ms = F.pmod((seconds * 1000000).cast("long"), F.lit(1000))
    return (c - F.make_dt_interval(secs=(micros_below_ms / F.lit(1000000)).cast("decimal(18,6)"))).cast(
        "timestamp_ntz"
    )


def wall_clock_date(col: Column | str) -> Column:
    """Calendar date of a timestamp_ntz, without any time zone shift."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("date")


def wall_clock_month(col: Column | str) -> Column:
    """The text yyyy-MM of a timestamp_ntz's wall-clock date."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c.cast("date"), "yyyy-MM")


def utc_date(col: Column | str) -> Column:
    """UTC calendar date of an instant (timestamp), whatever the session time zone."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86400000000)).cast("int"))


def millis_to_time(col: Column | str) -> Column:
    """Epoch milliseconds (UTC) as a timestamp."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_millis(c)


def parse_epoch_millis(col: Column | str) -> Column:
    """Parse text holding epoch milliseconds, or give null.

    Accepted: an optional + or -, then one or more ASCII digits and nothing
    else (no blanks, point or exponent), with a value that fits a signed 64-bit
    integer and a timestamp.  A pattern guard comes first because Spark's cast
    would also accept surrounding blanks.
    """
    c = F.col(col) if isinstance(col, str) else col
    number = F.when(c.rlike(EPOCH_TEXT_PATTERN), c.try_cast("long"))
    return F.when(number.between(-MAX_EPOCH_MILLIS, MAX_EPOCH_MILLIS), number)


def epoch_millis_time(col: Column | str) -> Column:
    """``parse_epoch_millis`` read as a timestamp; null when the text does not parse."""
    return F.timestamp_millis(parse_epoch_millis(col))


def millis_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole milliseconds from ``earlier`` to ``later`` (floor), both timestamps."""
    a = F.col(later) if isinstance(later, str) else later
    b = F.col(earlier) if isinstance(earlier, str) else earlier
    return F.floor((F.unix_micros(a) - F.unix_micros(b)) / F.lit(1000)).cast("long")


def digits_order_key(col: Column | str) -> Column:
    """A sort key that orders decimal-digit text by numeric value.

    Leading zeros are dropped, then shorter text sorts first; equal lengths
    compare as text.  No overflow, whatever the number of digits.
    """
    c = F.col(col) if isinstance(col, str) else col
    stripped = F.regexp_replace(c, r"^0+(?=.)", "")
    return F.struct(F.length(stripped).alias("digits"), stripped.alias("text"))
