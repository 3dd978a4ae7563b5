"""Arithmetic on timezone-naive UTC timestamps, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, timestamp_micros, trunc, when

# Spark's default JSON timestamp format truncates to milliseconds.
JSON_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def epoch_micros(timestamp: str) -> Column:
    """Return the microseconds since the Unix epoch."""
    return expr(_micros_between(_EPOCH, timestamp))


def clock_to_ticks(column: str, clock: str) -> Column:
    """Convert a value of ``clock`` (``seq`` or ``arrival_ts``) to integer ticks."""
    return expr(column) if clock == "seq" else epoch_micros(column)


def ticks_to_clock(clock: str, tick: int) -> Column:
    """Convert ``tick`` to a ``clock`` literal. Inverse of ``clock_to_ticks``."""
    return expr(
        f"{tick}L" if clock == "seq" else f"{_EPOCH} + {_MICROSECOND} * {tick}L"
    )


def is_before(clock: str, tick: int) -> Column:
    """Check whether the ``clock`` column, in ticks, is less than ``tick``, which may exceed the 64-bit range.

    Only the bound is converted. Converting each row's timestamp would cost more than reading the row.
    """
    if not -(2**63) < tick < 2**63:
        return when(col(clock).isNotNull(), tick > 0)
    return col(clock) < ticks_to_clock(clock, tick)


def epoch_millis(timestamp: str) -> Column:
    """Return the milliseconds since the Unix epoch, rounded down."""
    return _floor_div(_micros_between(_EPOCH, timestamp), 1_000)


def seconds_between(start: str, end: str) -> Column:
    """Return the seconds from ``start`` to ``end``, rounded down."""
    return _floor_div(_micros_between(start, end), 1_000_000)


def to_instant(timestamp: str) -> Column:
    """Convert to the timezone-aware timestamp that watermarks need. A plain cast would apply the session time zone."""
    return timestamp_micros(epoch_micros(timestamp))


def from_instant(instant: str) -> Column:
    """Convert an instant to a timezone-naive UTC timestamp. Inverse of ``to_instant``."""
    return expr(f"{_EPOCH} + {_MICROSECOND} * unix_micros({instant})")


def date_of(timestamp: str) -> Column:
    """Return the calendar date of a timezone-naive timestamp."""
    return expr(f"CAST({timestamp} AS DATE)")


def week_of(timestamp: str) -> Column:
    """Truncate a date or timezone-naive timestamp to the start of its week (Monday)."""
    return trunc(date_of(timestamp), "week")


def month_of(timestamp: str) -> Column:
    """Truncate a date or timezone-naive timestamp to the first day of its month."""
    return trunc(date_of(timestamp), "month")


def is_weekend(date: str) -> Column:
    """Check whether ``date`` is a Saturday or Sunday."""
    return expr(f"weekday({date}) >= 5")


def age_in_years(birth_date: str, date: str) -> Column:
    """Return the age on ``date``, or null before birth. A 29 February birthday falls on 1 March in non-leap years."""

    def to_yyyymmdd(column: str) -> str:
        return f"(year({column}) * 10000L + month({column}) * 100 + day({column}))"

    return expr(
        f"IF({birth_date} <= {date}, int(({to_yyyymmdd(date)} - {to_yyyymmdd(birth_date)}) DIV 10000), NULL)"
    )


def _micros_between(start: str, end: str) -> str:
    return f"(({end} - {start}) DIV {_MICROSECOND})"


def _floor_div(dividend: str, divisor: int) -> Column:
    return expr(f"({dividend} - pmod({dividend}, {divisor})) DIV {divisor}")
