"""Time arithmetic on ``timestamp_ntz`` columns.

Spark's ``date_trunc``, ``date_format`` and ``timestampdiff`` convert through the session time zone
and give incorrect results in DST gaps. These functions use intervals and strings instead.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

# UTC offset of the platform's local time zone.
ZONE_OFFSET = timedelta(hours=5, minutes=30)

_EPOCH = datetime(1970, 1, 1)
# Midnight on a Monday before all data, so slots align with weeks and indexes are non-negative.
_SLOT_ORIGIN = datetime(1, 1, 1)

_ISO_TIME = r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d"
_ISO_SECONDS = r":\d\d(\.\d+)?"
_ISO_OFFSET = r"(Z|[+-]\d\d(:?\d\d)?)"
_OFFSET_TIME = r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d[+-]\d\d:\d\d\z"


def timestamp_ntz_literal(value: datetime | None) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return F.lit(value and value.isoformat()).cast("timestamp_ntz")


def count_whole_units(interval: Column, unit: timedelta) -> Column:
    """Divide an interval by ``unit``, truncating towards zero."""
    return F.call_function("div", interval, F.lit(unit))


def to_slot_index(time: Column, width: timedelta) -> Column:
    """Return the index of the fixed-width time slot containing ``time``."""
    return count_whole_units(time - timestamp_ntz_literal(_SLOT_ORIGIN), width)


def slot_start(slot_index: Column, width: timedelta) -> Column:
    """Return the start timestamp of the slot at ``slot_index``."""
    return timestamp_ntz_literal(_SLOT_ORIGIN) + F.lit(width) * slot_index


def floor_time(time: Column, width: timedelta) -> Column:
    """Round ``time`` down to a multiple of ``width``. Weeks start on Monday."""
    return slot_start(to_slot_index(time, width), width)


def shift(time: Column, delta: timedelta) -> Column:
    """Shift ``time`` by a fixed interval, which may be negative."""
    return time + F.lit(delta)


def to_local_date(time: Column, offset: timedelta = ZONE_OFFSET) -> Column:
    """Convert a UTC timestamp to the local date at the given UTC ``offset``."""
    return shift(time, offset).cast("date")


def truncate_to_month(time: Column) -> Column:
    """Truncate a timestamp or date to the first day of its month."""
    return F.trunc(time.cast("date"), "month")


def to_epoch_micros(time: Column) -> Column:
    """Convert a UTC timestamp to microseconds since the Unix epoch."""
    return count_whole_units(time - timestamp_ntz_literal(_EPOCH), MICROSECOND)


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a UTC timestamp."""
    return timestamp_ntz_literal(_EPOCH) + F.lit(MICROSECOND) * micros


def to_instant(time: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to ``timestamp``, the type that watermarks require."""
    return F.timestamp_micros(to_epoch_micros(time))


def from_instant(instant: Column) -> Column:
    """Convert a ``timestamp`` to a UTC ``timestamp_ntz``."""
    return from_epoch_micros(F.unix_micros(instant))


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp to UTC, or null if invalid.

    Seconds are optional, and a missing offset is treated as UTC.
    """
    minute_pattern = rf"({_ISO_TIME}){_ISO_OFFSET}\z"
    normalized = (
        F.when(text.rlike(rf"{_ISO_TIME}{_ISO_SECONDS}{_ISO_OFFSET}\z"), text)
        .when(text.rlike(rf"{_ISO_TIME}{_ISO_SECONDS}\z"), F.concat(text, F.lit("Z")))
        .when(text.rlike(rf"{_ISO_TIME}\z"), F.concat(text, F.lit(":00Z")))
        .when(
            text.rlike(minute_pattern),
            F.regexp_replace(text, minute_pattern, "$1:00$2"),
        )
    )
    return from_instant(normalized.try_cast("timestamp"))


def format_iso_time(time: Column) -> Column:
    """Format a UTC timestamp as ISO 8601, e.g. ``2025-06-22T08:05:00.120000Z``."""
    text = time.cast("string")
    fraction = F.rpad(F.substring(text, 21, 6), 6, "0")
    date_time = F.replace(F.substring(text, 1, 19), F.lit(" "), F.lit("T"))
    return F.concat(date_time, F.lit("."), fraction, F.lit("Z"))


def parse_offset_time(text: Column) -> Column:
    """A time written like ``2025-06-08 12:00:00+05:30`` in UTC, or null."""
    return from_instant(F.when(text.rlike(_OFFSET_TIME), text).try_cast("timestamp"))


def format_offset_time(time: Column, offset: timedelta = ZONE_OFFSET) -> Column:
    """A UTC time in whole seconds, written like ``2025-06-08 12:00:00+05:30``."""
    hours, minutes = divmod(abs(offset) // MINUTE, 60)
    suffix = f"{'-' if offset < timedelta(0) else '+'}{hours:02}:{minutes:02}"
    return F.concat(
        F.substring(shift(time, offset).cast("string"), 1, 19), F.lit(suffix)
    )


def format_stamp(time: Column) -> Column:
    """Format a timestamp in compact form, e.g. ``20250622_030000``."""
    return F.translate(F.substring(time.cast("string"), 1, 19), " -:", "_")


def parse_stamp(text: Column) -> Column:
    """Parse a compact timestamp like ``20250622_030000``, returning null if invalid."""
    pattern = r"^(\d{4})(\d\d)(\d\d)_(\d\d)(\d\d)(\d\d)\z"
    normalized = F.regexp_replace(text, pattern, "$1-$2-$3 $4:$5:$6")
    return F.when(text.rlike(pattern), normalized.try_cast("timestamp_ntz"))
