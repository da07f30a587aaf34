"""UTC time arithmetic. Uses epoch values, so results do not depend on the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC; a naive datetime is assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def hours_before(dt: datetime, hours: float) -> datetime:
    """Return the start of a lookback window of `hours` ending at `dt`."""
    return as_utc(dt) - hours * HOUR


def to_epoch_hour(dt: datetime) -> int:
    """Convert a Python datetime to whole hours since the epoch, like `epoch_hour`."""
    return (as_utc(dt) - EPOCH) // HOUR


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to microseconds, the precision of a Spark timestamp."""
    return duration // timedelta(microseconds=1)


def from_epoch_micros(epoch_micros: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime, clamping underflow to `datetime.min`."""
    min_micros = to_microseconds(datetime.min.replace(tzinfo=UTC) - EPOCH)
    return EPOCH + timedelta(microseconds=max(epoch_micros, min_micros))


def floor_div(number: Column, divisor: int) -> Column:
    """Divide integers exactly, rounding toward negative infinity to handle pre-1970 timestamps."""
    return F.call_function(
        "div", number - F.pmod(number, F.lit(divisor)), F.lit(divisor)
    )


def time_bucket(instant: Column | str, duration: timedelta) -> Column:
    """Return the index of the epoch-aligned bucket of size `duration` containing `instant`."""
    return floor_div(F.unix_micros(instant), to_microseconds(duration))


def epoch_hour(instant: Column | str) -> Column:
    """Convert `instant` to hours since the epoch, rounded down."""
    return time_bucket(instant, HOUR)


def hour_start(hour: Column) -> Column:
    """Return the start timestamp of an epoch hour."""
    return F.timestamp_seconds(hour.cast("bigint") * 3600)


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of `instant`."""
    return F.date_from_unix_date(time_bucket(instant, DAY).cast("int"))


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return `end` minus `start` after truncating each to whole seconds."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def format_hour(hour: Column) -> Column:
    """Format an epoch hour as `YYYY-MM-DD HH:00`."""
    day = utc_date(hour_start(hour)).cast("string")
    return F.concat(day, F.lit(" "), _zero_pad(hour, 24), F.lit(":00"))


def iso_text(instant: Column | str) -> Column:
    """Format `instant` as `YYYY-MM-DDTHH:MM:SS.ffffff` in UTC, omitting a zero fraction."""
    fraction = _zero_pad(F.unix_micros(instant), 1_000_000)
    return F.concat(
        utc_date(instant).cast("string"),
        F.lit("T"),
        _zero_pad(epoch_hour(instant), 24),
        F.lit(":"),
        _zero_pad(time_bucket(instant, MINUTE), 60),
        F.lit(":"),
        _zero_pad(F.unix_seconds(instant), 60),
        F.when(fraction == "000000", "").otherwise(F.concat(F.lit("."), fraction)),
    )


def _zero_pad(number: Column, modulus: int) -> Column:
    width = len(str(modulus - 1))
    return F.lpad(F.pmod(number, F.lit(modulus)).cast("string"), width, "0")
