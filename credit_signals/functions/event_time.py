"""Event time parsing and calendar fields, always in UTC regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    floor,
    left,
    lit,
    pmod,
    substring,
    substring_index,
    timestamp_micros,
    timestamp_seconds,
    trim,
    trunc,
    unix_micros,
    unix_seconds,
    weekday,
    when,
)

from credit_signals.functions.columns import ColumnOrName, as_column, is_true

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Matches a date with optional time, fractional seconds and UTC offset. Spark's cast alone is too lenient (it
# accepts a bare year, for example), so this checks the format and the cast validates the date and time values.
_ISO_8601 = r"^ *(?!0000)\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?)? *\z"


def parse_event_time(text: ColumnOrName) -> Column:
    """Parse an ISO-8601 string to a timestamp, assuming UTC if it has no offset. Return null for any other input."""
    text, trimmed = as_column(text), trim(text)
    with_offset = (
        when(text.contains("+") | text.contains("Z"), text)
        .when(~text.contains(":"), concat(trimmed, lit("T00:00:00Z")))
        .when(substring(trimmed, -len("-hh:mm"), 1) == "-", text)
        .otherwise(concat(trimmed, lit("Z")))
    )
    return when(
        text.rlike(_ISO_8601),
        coalesce(with_offset.try_cast("timestamp"), _parse_offset_timestamp(trimmed)),
    )


def event_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))


def event_hour(timestamp: ColumnOrName) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return pmod(_hours_since_epoch(timestamp), 24).cast("int")


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(_hours_since_epoch(timestamp) * 3_600)


def event_month(date_col: ColumnOrName) -> Column:
    """Return the month of a date as YYYY-MM."""
    return substring_index(trunc(date_col, "month").cast("string"), "-", 2)


def weekend_flag(date_col: ColumnOrName) -> Column:
    """Return true for Saturdays and Sundays, and false for other days or a null date."""
    return is_true(weekday(date_col) >= 5)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the microseconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the whole seconds from ``start`` to ``end``, rounded down."""
    return unix_seconds(timestamp_micros(micros_between(start, end)))


def _parse_offset_timestamp(text: Column) -> Column:
    """Parse a timestamp string that ends in a UTC offset. Spark's cast rejects offsets beyond 18 hours."""
    local_time = left(text, F.length(text) - len("-hh:mm"))
    sign, hours, minutes = (
        substring(text, start, length) for start, length in ((-6, 1), (-5, 2), (-2, 2))
    )
    offset_minutes = concat(sign, hours).try_cast("long") * 60 + concat(
        sign, minutes
    ).try_cast("long")
    as_utc = concat(local_time, lit("Z")).try_cast("timestamp")
    return when(
        sign.isin("+", "-"),
        timestamp_micros(unix_micros(as_utc) - offset_minutes * 60 * MICROS_PER_SECOND),
    )


def _hours_since_epoch(timestamp: ColumnOrName) -> Column:
    return floor(unix_seconds(timestamp) / 3_600)
