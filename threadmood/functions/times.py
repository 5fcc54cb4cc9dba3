"""Date and time expressions. All use UTC, regardless of the session time zone."""

import re
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

TimestampLike = str | date | datetime
BucketWidth = str | timedelta

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# The timestamp format used in all CSV files, and a regex that matches it exactly.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"

# Lenient pattern for timestamps from external sources.
# Capture groups: date, hour and minute, seconds, sub-microsecond digits, time zone.
_INSTANT_PATTERN = (
    r"\A\s*+((?!0000)\d{4}[-/]\d\d?[-/]\d\d?)"
    r"(?:[T ](\d\d?:\d\d)(?:(:\d\d(?!\d)(?:\.\d{1,6}+)?)(\d*+))?"
    r"(?: ?(Z|UTC|[+-]\d\d(?::?\d\d)?))?)?\s*+\z"
)

# Accepted aliases for each fixed-length unit in a bucket width.
_UNIT_ALIASES = {
    "seconds": ("s", "sec", "second", "seconds"),
    "minutes": ("t", "min", "minute", "minutes"),
    "hours": ("h", "hour", "hours"),
    "days": ("d", "day", "days"),
}
_UNITS = {alias: unit for unit, aliases in _UNIT_ALIASES.items() for alias in aliases}


def as_utc(moment: TimestampLike) -> datetime:
    """Convert an ISO string, date or datetime to a UTC datetime. Dates map to midnight."""
    if isinstance(moment, str):
        moment = datetime.fromisoformat(moment)
    if not isinstance(moment, datetime):
        moment = datetime.combine(moment, time.min)
    if moment.tzinfo is None:
        return moment.replace(tzinfo=UTC)
    return moment.astimezone(UTC)


def as_width(width: BucketWidth) -> timedelta:
    """Parse a bucket width such as ``"H"``, ``"15min"`` or ``"2 days"``.

    Raises:
        ValueError: for calendar widths (weeks, months, years) and widths that are not a positive
            number of whole seconds.
    """
    if isinstance(width, str):
        match = re.fullmatch(r"\s*(\d*)\s*([a-z]+)\s*", width.lower())
        if not match or match[2] not in _UNITS:
            raise ValueError(
                f"Bucket width {width!r} is not a fixed length of time. Use seconds, minutes, "
                "hours or days; calendar widths such as a week or a month are not supported."
            )
        width = timedelta(**{_UNITS[match[2]]: int(match[1] or 1)})
    if width <= timedelta(0) or width.microseconds:
        raise ValueError(
            f"Bucket width must be a positive number of whole seconds, not {width}."
        )
    return width


def width_micros(width: BucketWidth) -> int:
    """Return a bucket width in microseconds."""
    return as_width(width) // timedelta(microseconds=1)


def instant(moment: TimestampLike) -> Column:
    """Build a UTC timestamp literal."""
    return F.lit(as_utc(moment))


def in_time_range(
    timestamp: Column, start: TimestampLike | None, end: TimestampLike | None
) -> Column:
    """Check whether a timestamp is in an inclusive range. ``None`` leaves that side unbounded.

    A date-only ``end`` means midnight, so the rest of that day is excluded.
    """
    in_range = timestamp.isNotNull()
    if start is not None:
        in_range &= timestamp >= instant(start)
    if end is not None:
        in_range &= timestamp <= instant(end)
    return in_range


def floor_time(timestamp: Column | str, width: BucketWidth) -> Column:
    """Round a timestamp down to a multiple of ``width`` since the Unix epoch."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width_micros(width))))


def ceil_time(timestamp: Column | str, width: BucketWidth) -> Column:
    """Round a timestamp up to a multiple of ``width`` since the Unix epoch."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros + F.pmod(-micros, F.lit(width_micros(width))))


def epoch_bucket_index(timestamp: Column | str, width: BucketWidth) -> Column:
    """Return the number of whole ``width`` intervals from the Unix epoch to the timestamp."""
    return F.floor(F.unix_seconds(timestamp) / as_width(width).total_seconds())


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1_000_000


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(epoch_bucket_index(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of day, from 0 to 23."""
    return F.pmod(epoch_bucket_index(timestamp, HOUR), F.lit(24)).cast("int")


def utc_week(timestamp: Column | str) -> Column:
    """Return the Monday that starts the timestamp's UTC week."""
    return F.trunc(utc_day(timestamp), "week")


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return F.trunc(utc_day(timestamp), "month")


def parse_time(text: Column) -> Column:
    """Parse a ``TIME_FORMAT`` string. Invalid input, such as 30 February, returns null."""
    return F.when(
        text.rlike(_TIME_PATTERN), F.concat(text, F.lit("Z")).try_cast("timestamp")
    )


def parse_instant(text: Column) -> Column:
    """Parse a year-first date with an optional time. Invalid input returns null.

    The time follows a space or a ``T`` and may include seconds, a fraction (truncated to
    microseconds) and an offset. The offset defaults to UTC and the time to midnight.
    """
    day, hour_minute, second, zone = (
        F.regexp_extract(text, _INSTANT_PATTERN, n) for n in (1, 2, 3, 5)
    )
    # Spark only parses a time zone if the time includes seconds.
    time_of_day = F.concat(
        _default_if_empty(hour_minute, "00:00"),
        _default_if_empty(second, ":00"),
        _default_if_empty(zone, "Z"),
    )
    normalized = F.concat(F.translate(day, "/", "-"), F.lit(" "), time_of_day)
    return F.coalesce(
        parse_time(text), F.when(day != "", normalized.try_cast("timestamp"))
    )


def _default_if_empty(text: Column, default: str) -> Column:
    return F.when(text == "", default).otherwise(text)


def unparsed_remainder(text: Column, parsed: Column) -> Column:
    """Return the part of the input that ``parse_instant`` discarded.

    This is the sub-microsecond digits, or the whole trimmed string if parsing failed. Blank input
    returns null.
    """
    extra_digits = F.rtrim(F.regexp_extract(text, _INSTANT_PATTERN, 4), F.lit("0"))
    return F.when(parsed.isNotNull(), extra_digits).when(
        F.trim(text) != "", F.trim(text)
    )


def format_instant(timestamp: Column) -> Column:
    """Format a timestamp as ``TIME_FORMAT``, appending microseconds if they are nonzero."""
    micros = F.pmod(F.unix_micros(timestamp), F.lit(1_000_000))
    fraction = F.when(micros == 0, "").when(
        micros > 0, F.format_string(".%06d", micros)
    )
    return F.concat(format_time(timestamp), fraction)


def format_time(timestamp: Column | str) -> Column:
    """Format a timestamp as ``TIME_FORMAT``."""
    return F.format_string(
        "%s %02d:%02d:%02d",
        utc_day(timestamp).cast("string"),
        utc_hour(timestamp),
        F.pmod(epoch_bucket_index(timestamp, "minute"), F.lit(60)),
        F.pmod(F.unix_seconds(timestamp), F.lit(60)),
    )
