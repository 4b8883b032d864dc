"""Conversions between timezone-naive UTC timestamps, dates and epoch milliseconds.

Spark's built-in conversions use the session time zone, which shifts midnight to the previous day
for negative UTC offsets. These functions use interval arithmetic instead, and round down.
"""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MS = 86_400_000

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def timestamp(dt: datetime) -> Column:
    """Create a TIMESTAMP_NTZ literal in UTC. A naive `dt` is assumed to be UTC."""
    if dt.tzinfo is not None:
        dt = dt.astimezone(timezone.utc).replace(tzinfo=None)
    return F.lit(dt.isoformat()).cast("timestamp_ntz")


def to_utc(ts: Column) -> Column:
    """Convert a timestamp in the session time zone to a TIMESTAMP_NTZ in UTC."""
    return F.expr(_EPOCH) + F.expr(_MICROSECOND) * F.unix_micros(ts)


def floor_div(value: Column, divisor: int) -> Column:
    """Perform integer division, rounding toward negative infinity."""
    return F.call_function("div", value, F.lit(divisor)) - (value % divisor < 0).cast(
        "long"
    )


def epoch_micros(ts: Column) -> Column:
    """Convert a TIMESTAMP_NTZ to epoch microseconds."""
    return F.call_function("div", ts - F.expr(_EPOCH), F.expr(_MICROSECOND))


def epoch_millis(ts: Column) -> Column:
    """Convert a TIMESTAMP_NTZ to epoch milliseconds."""
    return floor_div(epoch_micros(ts), 1000)


def midnight_millis(date: Column) -> Column:
    """Return the epoch milliseconds at the start of `date` in UTC."""
    return F.unix_date(date).cast("long") * DAY_MS


def millis_to_date(millis: Column) -> Column:
    """Convert epoch milliseconds to a UTC date, or null if out of range."""
    return F.date_from_unix_date(floor_div(millis, DAY_MS).try_cast("int"))


def millis_to_text(millis: Column) -> Column:
    """Format epoch milliseconds as UTC `yyyy-MM-dd HH:mm:ss`, or null if out of timestamp range."""
    return _from_epoch_seconds(floor_div(millis, 1000)).cast("string")


def period_start(ts: Column, seconds: int) -> Column:
    """Truncate `ts` to the start of its epoch-aligned window of length `seconds`."""
    return _from_epoch_seconds(
        floor_div(epoch_micros(ts), seconds * 1_000_000) * seconds
    )


def month_start(date: Column) -> Column:
    """Truncate a date or TIMESTAMP_NTZ to the first day of its month."""
    return F.trunc(date.cast("date"), "month")


def _from_epoch_seconds(seconds: Column) -> Column:
    return F.try_add(
        F.expr(_EPOCH), F.try_multiply(F.expr("INTERVAL '1' SECOND"), seconds)
    )
