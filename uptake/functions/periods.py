"""Timestamp, duration and time window helpers, all in UTC."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_seconds,
    unix_seconds,
    when,
    window,
)

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

# Weeks are aligned to the first Monday after the Unix epoch.
FIRST_MONDAY = datetime(1970, 1, 5, tzinfo=UTC)

# The only timestamp format allowed in messages, as a Spark datetime pattern and as a regex.
MESSAGE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"
MESSAGE_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC, treating naive datetimes as already in UTC."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def timestamp_literal(dt: datetime) -> Column:
    """Build a timestamp literal that is independent of the system time zone."""
    return lit(as_utc(dt))


def to_whole_seconds(duration: timedelta) -> int:
    """Convert a duration to seconds, raising ValueError unless the result is a positive integer."""
    if duration <= timedelta(0) or duration.microseconds:
        raise ValueError(f"expected a positive whole number of seconds, got {duration}")
    return int(duration.total_seconds())


def period_start(ts: Column | str, period: timedelta) -> Column:
    """Floor `ts` to its period start, aligned to the epoch (or to Monday for whole weeks)."""
    epoch_seconds = unix_seconds(ts)
    period_seconds = lit(to_whole_seconds(period))
    return timestamp_seconds(
        epoch_seconds
        - pmod(epoch_seconds - _period_origin_seconds(period), period_seconds)
    )


def event_window(ts: Column | str, period: timedelta) -> Column:
    """Build a tumbling window aligned with `period_start`, so watermarks can evict stream state."""
    window_duration = f"{to_whole_seconds(period)} seconds"
    return window(
        ts,
        window_duration,
        window_duration,
        f"{_period_origin_seconds(period)} seconds",
    )


def _period_origin_seconds(period: timedelta) -> int:
    return 0 if period % WEEK else int(FIRST_MONDAY.timestamp())


def to_utc_date(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(ts) / to_whole_seconds(DAY)).cast("int")
    )


def week_start(ts: Column | str) -> Column:
    """Return the Monday of the week containing `ts`."""
    return to_utc_date(period_start(ts, WEEK))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return `end` minus `start`, after truncating each to whole seconds."""
    return unix_seconds(end) - unix_seconds(start)


def truncate_to_seconds(ts: Column | str) -> Column:
    """Truncate a timestamp to whole seconds."""
    return timestamp_seconds(unix_seconds(ts))


def format_message_time(ts: Column | str) -> Column:
    """Format a timestamp for a message, e.g. 2024-02-01T00:00:00Z."""
    return date_format(ts, MESSAGE_TIME_FORMAT)


def parse_message_time(text: Column) -> Column:
    """Parse a message timestamp, returning null for other formats and invalid dates."""
    return when(text.rlike(MESSAGE_TIME_PATTERN), text.try_cast("timestamp"))


def parse_duration(text: str) -> timedelta:
    """Parse a duration such as 30s, 5m, 6h, 90d or 26w."""
    units = {"s": timedelta(seconds=1), "m": MINUTE, "h": HOUR, "d": DAY, "w": WEEK}
    if not text[:-1].isdecimal() or text[-1] not in units:
        raise ValueError(
            f"expected a duration such as 30s, 5m, 6h, 90d or 26w, got {text!r}"
        )
    return int(text[:-1]) * units[text[-1]]
