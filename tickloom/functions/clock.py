"""UTC time arithmetic on epoch microseconds, independent of the session time zone."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.columns import ColumnOrName, as_column

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

# Inclusive bounds of the years 1 to 9999, in epoch milliseconds.
MIN_EPOCH_MS = -62_135_596_800_000
MAX_EPOCH_MS = 253_402_300_799_999
MAX_TIMESTAMP = EPOCH + timedelta(milliseconds=MAX_EPOCH_MS)


def utc(text: str) -> datetime:
    """Parse an ISO 8601 string into a UTC datetime, assuming UTC if it has no offset."""
    dt = datetime.fromisoformat(text)
    return dt.astimezone(timezone.utc) if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // MICROSECOND


def moment_at(epoch_micros: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime."""
    return EPOCH + epoch_micros * MICROSECOND


def collect_timestamps(df: DataFrame, *aggregates: Column) -> list[datetime | None]:
    """Collect timestamp aggregates as UTC datetimes. A plain collect would return local times."""
    row = df.agg(*map(F.unix_micros, aggregates)).collect()[0]
    return [None if micros is None else moment_at(micros) for micros in row]


def floor_datetime(dt: datetime, width: timedelta) -> datetime:
    """Truncate a Python datetime to the start of its epoch-aligned window, like ``floor_time``."""
    return dt - (dt - EPOCH) % width


def period_index(ts: ColumnOrName, width: timedelta) -> Column:
    """Return the index of the epoch-aligned window of size ``width`` containing the timestamp."""
    start_micros = F.unix_micros(floor_time(ts, width))
    return F.call_function("div", start_micros, F.lit(to_micros(width)))


def floor_time(ts: ColumnOrName, width: timedelta) -> Column:
    """Truncate a timestamp to the start of its epoch-aligned window of size ``width``."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(to_micros(width))))


def utc_date(ts: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_index(ts, DAY).cast("int"))


def shift_time(ts: ColumnOrName, duration: timedelta) -> Column:
    """Shift a timestamp by an exact duration, regardless of daylight saving time."""
    return F.timestamp_micros(F.unix_micros(ts) + to_micros(duration))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end - start`` in whole microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end - start`` in fractional seconds."""
    return micros_between(start, end) / to_micros(SECOND)


def from_epoch_millis(millis: ColumnOrName) -> Column:
    """Convert epoch milliseconds to a timestamp, or null if outside the years 1 to 9999."""
    value = as_column(millis)
    return F.timestamp_millis(F.when(value.between(MIN_EPOCH_MS, MAX_EPOCH_MS), value))
