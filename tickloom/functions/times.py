"""Timestamp parsing and UTC date and hour helpers.

Calendar fields are computed from epoch microseconds, so they are in UTC regardless of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    lit,
    lpad,
    pmod,
    regexp_extract,
    substring_index,
    timestamp_micros,
    unix_date,
    unix_micros,
    when,
)

from tickloom.functions.expressions import ColumnOrName, column, floor_div

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Regex components of an ISO 8601 timestamp.
_UP_TO_MINUTES = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d"
_SECONDS = r":\d\d(?:\.\d+)?"
_ZONE = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
_FULL_TIMESTAMP_PATTERN = rf"\A{_UP_TO_MINUTES}{_SECONDS}{_ZONE}\z"
_SHORT_TIMESTAMP_PATTERN = rf"\A({_UP_TO_MINUTES})({_SECONDS})?({_ZONE})?\z"


def parse_iso_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no offset. Return null for any other input.

    A plain cast would be too lenient: it also accepts ``2024``, ``10:15`` or a date without a time.
    """
    text = column(text)

    def extract_group(group: int, default: str) -> Column:
        matched = regexp_extract(text, _SHORT_TIMESTAMP_PATTERN, group)
        return when(matched == "", default).otherwise(matched)

    full_text = concat(
        regexp_extract(text, _SHORT_TIMESTAMP_PATTERN, 1),
        extract_group(2, ":00"),
        extract_group(3, "Z"),
    )
    return (
        when(text.rlike(_FULL_TIMESTAMP_PATTERN), text)
        .when(text.rlike(_SHORT_TIMESTAMP_PATTERN), full_text)
        .try_cast("timestamp")
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end`` minus ``start`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / SECOND


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the timestamp's UTC date."""
    return date_from_unix_date(floor_div(unix_micros(timestamp), DAY).cast("int"))


def utc_time(timestamp: ColumnOrName) -> Column:
    """Format the timestamp's UTC time of day as ``HH:mm:ss``, truncating fractional seconds."""
    micros = unix_micros(timestamp)
    hours, minutes, seconds = (
        _pad_two_digits(floor_div(pmod(micros, lit(period)), unit))
        for period, unit in ((DAY, HOUR), (HOUR, MINUTE), (MINUTE, SECOND))
    )
    return concat(hours, lit(":"), minutes, lit(":"), seconds)


def calendar_columns(col_name: str) -> dict[str, Column]:
    """Return UTC ``<col_name>_date`` and ``<col_name>_time`` columns for a timestamp column."""
    return {
        f"{col_name}_date": utc_date(col_name),
        f"{col_name}_time": utc_time(col_name),
    }


def after_midnight(date: ColumnOrName, micros: int) -> Column:
    """Return the timestamp ``micros`` microseconds after midnight UTC on ``date``."""
    return timestamp_micros(unix_date(date).cast("long") * DAY + micros)


def epoch_hour(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to hours since the Unix epoch, rounded down."""
    return floor_div(unix_micros(timestamp), HOUR)


def hour_label(hour: ColumnOrName) -> Column:
    """Format an epoch hour as ``yyyy-MM-dd HH``, which sorts chronologically."""
    date = date_from_unix_date(floor_div(hour, 24).cast("int"))
    return concat(date.cast("string"), lit(" "), _pad_two_digits(pmod(hour, lit(24))))


def label_to_date(label: ColumnOrName) -> Column:
    """Extract the date from an hour label."""
    return substring_index(label, " ", 1).cast("date")


def label_to_epoch_hour(label: ColumnOrName) -> Column:
    """Convert an hour label to an epoch hour."""
    return unix_date(label_to_date(label)).cast("long") * 24 + substring_index(
        label, " ", -1
    ).cast("int")


def _pad_two_digits(number: Column) -> Column:
    return lpad(number.cast("string"), 2, "0")
