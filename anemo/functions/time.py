"""Time arithmetic on instants that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Wire times are local wall time at this offset from UTC.
SOURCE_OFFSET = "-06:00"
WIRE_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"
WIRE_TIME_REGEX = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
# Other ISO 8601 spellings: T or a space, fractions, Z or an offset.
ISO_TIME_REGEX = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def offset_seconds(offset: str) -> int:
    """Seconds east of UTC for an offset written as +HH:MM or -HH:MM."""
    sign = -1 if offset.startswith("-") else 1
    hours, minutes = offset.lstrip("+-").split(":")
    return sign * (int(hours) * 3600 + int(minutes) * 60)


def parse_wire_time(text: Column | str, offset: str = SOURCE_OFFSET) -> Column:
    """Turn ``yyyy-MM-dd HH:mm:ss`` local text into an instant; null unless the text names a real time."""
    text = _col(text)
    parsed = F.try_to_timestamp(F.concat(text, F.lit(offset)), F.lit(WIRE_TIME_PATTERN + "XXX"))
    return F.when(text.rlike(WIRE_TIME_REGEX), parsed)


def parse_iso_time(text: Column | str, offset: str = SOURCE_OFFSET) -> Column:
    """An ISO 8601 date and time as an instant; local time at ``offset`` if the text names no zone of its own."""
    text = _col(text)
    zoned = F.when(text.rlike(r"(Z|[+-]\d{2}:\d{2})$"), text).otherwise(F.concat(text, F.lit(offset)))
    return F.when(text.rlike(ISO_TIME_REGEX), zoned.try_cast("timestamp"))


def floor_to(ts: Column | str, micros: int) -> Column:
    """Truncate an instant to a multiple of ``micros`` since the epoch (UTC buckets)."""
    return F.timestamp_micros(F.floor(F.unix_micros(_col(ts)) / F.lit(micros)).cast("long") * F.lit(micros))


def utc_hour(ts: Column | str) -> Column:
    return floor_to(ts, MICROS_PER_HOUR)


def utc_minute(ts: Column | str) -> Column:
    return floor_to(ts, 60 * MICROS_PER_SECOND)


def utc_date(ts: Column | str) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def local_date(ts: Column | str, offset: str = SOURCE_OFFSET) -> Column:
    """Calendar date of an instant as seen at a fixed UTC offset."""
    shift = offset_seconds(offset) * MICROS_PER_SECOND
    return F.date_from_unix_date(
        F.floor((F.unix_micros(_col(ts)) + F.lit(shift)) / F.lit(MICROS_PER_DAY)).cast("int"))


def local_wall_time(ts: Column | str, offset: str = SOURCE_OFFSET) -> Column:
    """The instant shifted to the wall clock at ``offset``, as a zone-less timestamp.

    Built by adding microseconds to a zone-less epoch: a cast from an instant to
    a zone-less timestamp would use the session time zone.
    """
    shift = offset_seconds(offset) * MICROS_PER_SECOND
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)) + F.lit(shift), epoch)


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Difference of two instants in seconds, as a double with microsecond precision."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(float(MICROS_PER_SECOND))
