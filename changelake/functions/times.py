"""Date and time helpers. Timestamps are ``timestamp_ntz`` values in UTC; nothing depends on the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    date_sub,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    timestamp_add,
    trunc,
)

EPOCH = datetime(1970, 1, 1)


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def epoch_millis(moment: datetime) -> int:
    return duration_millis(moment - EPOCH)


def duration_millis(duration: timedelta) -> int:
    return duration // timedelta(milliseconds=1)


def micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def time_literal(moment: datetime) -> Column:
    return expr(f"TIMESTAMP_NTZ '{moment.isoformat(sep=' ')}'")


def from_micros(epoch_micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp."""
    return timestamp_add("MICROSECOND", epoch_micros, time_literal(EPOCH))


def from_millis(epoch_ms: Column) -> Column:
    """Convert epoch milliseconds to a timestamp."""
    return timestamp_add("MILLISECOND", epoch_ms, time_literal(EPOCH))


def to_micros(timestamp: Column) -> Column:
    # timestamp_diff and unix_micros use the session time zone and give wrong results across DST transitions.
    return ((timestamp - time_literal(EPOCH)).cast("decimal(18,6)") * 1_000_000).cast(
        "bigint"
    )


def date_from_millis(epoch_ms: Column) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return date_from_unix_date(
        floor_div(epoch_ms, duration_millis(timedelta(days=1))).cast("int")
    )


def week_start(timestamp: Column) -> Column:
    return trunc(timestamp.cast("date"), "week")


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity. Exact for every bigint."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def next_interval_boundary(timestamp: Column, interval: timedelta) -> Column:
    """Return the first UTC-aligned multiple of ``interval`` strictly after ``timestamp``."""
    interval_micros = micros(interval)
    return from_micros(
        (floor_div(to_micros(timestamp), interval_micros) + 1) * interval_micros
    )


def explode_date_range(start: Column, end: Column) -> Column:
    """Generate one row per day from ``start`` (inclusive) to ``end`` (exclusive). ``end`` must be after ``start``."""
    return explode(sequence(start, date_sub(end, 1)))
