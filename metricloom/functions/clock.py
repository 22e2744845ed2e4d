"""UTC date and time bucket helpers, independent of the session and system time zones."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

QUARTER_HOUR = timedelta(minutes=15)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
MICROSECOND = timedelta(microseconds=1)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def as_utc(instant: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC."""
    return instant.astimezone(UTC) if instant.tzinfo else instant.replace(tzinfo=UTC)


def start_of_day(day: date) -> datetime:
    """Return midnight UTC at the start of the given date."""
    return datetime.combine(day, time.min, UTC)


def from_micros(micros: int) -> datetime:
    """Convert epoch microseconds, as returned by Spark's ``unix_micros``, to a UTC datetime."""
    return EPOCH + micros * MICROSECOND


def sql_literal(moment: date | datetime) -> str:
    """Format a date or datetime as a SQL literal.

    Unlike ``lit``, this is exact even for the very old dates that a faulty clock can report.
    """
    if isinstance(moment, datetime):
        return f"TIMESTAMP '{as_utc(moment).isoformat()}'"
    return f"DATE '{moment.isoformat()}'"


def current_bucket_start(now: datetime, width: timedelta = QUARTER_HOUR) -> datetime:
    """Return the start of the bucket that is still open at ``now``."""
    return EPOCH + (as_utc(now) - EPOCH) // width * width


def bucket_number(instant: Column | str, width: timedelta = QUARTER_HOUR) -> Column:
    """Return the timestamp's bucket index, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(instant) / width.total_seconds())


def bucket_start_from_number(number: Column, width: timedelta = QUARTER_HOUR) -> Column:
    """Return the start timestamp for the given ``bucket_number``."""
    return F.timestamp_seconds(number * int(width.total_seconds()))


def bucket_start(instant: Column | str, width: timedelta = QUARTER_HOUR) -> Column:
    """Truncate a timestamp to the start of its bucket."""
    return bucket_start_from_number(bucket_number(instant, width), width)


def shift_timestamp(instant: Column | str, offset: timedelta) -> Column:
    """Shift a timestamp by a fixed duration, unaffected by daylight saving time."""
    return F.timestamp_micros(F.unix_micros(instant) + offset // MICROSECOND)


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(bucket_number(instant, DAY).cast("int"))


def period_flag(day: Column, first_day: date, last_day: date) -> Column:
    """Return 1 for dates from ``first_day`` to ``last_day`` inclusive, otherwise 0."""
    return day.between(first_day, last_day).cast("int")
