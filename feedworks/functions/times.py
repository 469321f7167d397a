"""Date and timestamp parsing, and UTC date arithmetic."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    call_function,
    coalesce,
    concat,
    expr,
    lit,
    pmod,
    regexp_extract,
    timestamp_micros,
    to_utc_timestamp,
    trunc,
    unix_micros,
    when,
)

from feedworks.functions.text import ASCII_WHITESPACE

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND

_DATE_PATTERN = r"\d{4}-\d\d?-\d\d?"
_DATETIME_MINUTES_PATTERN = _DATE_PATTERN + r"[ T]\d\d?:\d\d?"
_DATETIME_SECONDS_PATTERN = _DATETIME_MINUTES_PATTERN + r":\d\d?(?:\.\d++)?"


def parse_day(text: Column) -> Column:
    """Parse the leading year-month-day, ignoring any time or offset. Return null if invalid."""
    return regexp_extract(text, rf"^\s*+({_DATE_PATTERN})(?:[ T]|\s*+\z)", 1).try_cast(
        "date"
    )


def parse_instant(text: Column, zone: Column | str | None = None) -> Column:
    """Parse an ISO-like string as a timestamp. Return null for any other format.

    An explicit offset takes precedence. Strings without one are interpreted as local time in
    ``zone`` (UTC by default), and date-only strings as midnight.
    """
    trimmed = btrim(text, lit(ASCII_WHITESPACE))
    suffix = (
        when(trimmed.rlike(rf"^{_DATETIME_SECONDS_PATTERN}\z"), "Z")
        .when(trimmed.rlike(rf"^{_DATE_PATTERN}\z"), " 00:00:00Z")
        .when(trimmed.rlike(rf"^{_DATETIME_MINUTES_PATTERN}\z"), ":00Z")
    )
    local_ts = concat(trimmed, suffix).try_cast("timestamp")
    zoned_ts = when(
        trimmed.rlike(rf"^{_DATETIME_SECONDS_PATTERN} ?[A-Z+-]"),
        trimmed.try_cast("timestamp"),
    )
    return coalesce(shift_to_utc(local_ts, zone), zoned_ts)


def shift_to_utc(local_ts: Column, zone: Column | str | None) -> Column:
    """Reinterpret the UTC date and time of ``local_ts`` as local to ``zone`` and convert to UTC.

    Times in a DST gap or overlap use the offset in effect before the transition.
    """
    if not isinstance(zone, Column) and is_utc(zone):
        return local_ts
    return to_utc_timestamp(local_ts, zone)


def is_utc(zone: str | None) -> bool:
    """Return whether a time zone setting is empty or UTC (case-insensitive)."""
    return (zone or "").lower() in ("", "utc")


def lookup_source_timezone(source_name: Column, zones: dict[str, str]) -> Column:
    """Look up the time zone of each row's source in ``zones``, defaulting to UTC."""
    zone = lit("UTC")
    for source, zone_name in zones.items():
        if not is_utc(zone_name):
            zone = when(source_name == source, zone_name).otherwise(zone)
    return zone


def floor_div_micros(micros: Column, unit_micros: int) -> Column:
    """Floor-divide ``micros`` by ``unit_micros`` using exact integer arithmetic."""
    unit = lit(unit_micros)
    return call_function("div", micros - pmod(micros, unit), unit)


def to_utc_timestamp_ntz(timestamp: Column) -> Column:
    """Convert ``timestamp`` to a TIMESTAMP_NTZ holding its UTC date and time."""
    since_epoch = expr("INTERVAL '0.000001' SECOND") * unix_micros(timestamp)
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since_epoch


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of ``timestamp``."""
    return to_utc_timestamp_ntz(timestamp).cast("date")


def utc_month(timestamp: Column) -> Column:
    """Return the first day of the UTC month of ``timestamp``."""
    return trunc(utc_day(timestamp), "month")


def micros_between(start: Column, end: Column) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def next_full_hour(timestamp: Column) -> Column:
    """Return the first UTC hour boundary strictly after ``timestamp``."""
    return timestamp_micros(
        (floor_div_micros(unix_micros(timestamp), MICROS_PER_HOUR) + 1)
        * MICROS_PER_HOUR
    )
