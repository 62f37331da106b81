"""Timestamp, date and duration helpers. Epoch arithmetic keeps them independent of the session time zone."""

from datetime import datetime

from vitalstrata.functions.numbers import whole_number

# Durations in seconds.
MINUTE = 60
HOUR = 3_600
DAY = 86_400
WEEK = 604_800

MICROS_PER_SECOND = 1_000_000

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"

# Inclusive epoch-second bounds of the years 1 to 9999.
_MIN_EPOCH_SECONDS = -62_135_596_800
_MAX_EPOCH_SECONDS = 253_402_300_799


def _cast_if_matches(text: str, pattern: str, data_type: str) -> str:
    return rf"IF(rlike({text}, r'^{pattern}\z'), try_cast({text} AS {data_type}), NULL)"


def timestamp_literal(timestamp: datetime) -> str:
    """Format a time-zone-aware datetime as a SQL timestamp literal."""
    if timestamp.tzinfo is None:
        raise ValueError(f"{timestamp} has no time zone")
    return f"TIMESTAMP_LTZ '{timestamp.isoformat()}'"


def utc_instant(text: str) -> str:
    """Parse a UTC timestamp such as 2025-03-01T23:30:00Z, with optional fractional seconds."""
    return _cast_if_matches(
        text, rf"{_DATE_PATTERN}T{_TIME_PATTERN}(?:\.\d+)?Z", "timestamp_ltz"
    )


def parse_offset_timestamp(text: str) -> str:
    """Parse a timestamp with a UTC offset, such as 2025-03-01 23:30:00 +0100."""
    return _cast_if_matches(
        text, rf"{_DATE_PATTERN} {_TIME_PATTERN} [+-]\d{{4}}", "timestamp_ltz"
    )


def parse_iso_date(text: str) -> str:
    """Parse a date in YYYY-MM-DD format."""
    return _cast_if_matches(text, _DATE_PATTERN, "date")


def leading_date(text: str) -> str:
    """Parse the date prefix of a local timestamp string, without time zone conversion."""
    return parse_iso_date(f"left({text}, 10)")


def civil_date(parts: str) -> str:
    """Convert a {year, month, day} struct of strings to a date; null if incomplete or invalid."""
    year, month, day = (
        whole_number(f"{parts}.{name}") for name in ("year", "month", "day")
    )
    date_string = f"concat(lpad({year}, 4, '0'), '-', {month}, '-', {day})"
    return f"IF({year} BETWEEN 1 AND 9999, try_cast({date_string} AS date), NULL)"


def civil_date_struct(date: str) -> str:
    """Convert a date to the {year, month, day} struct used in rollup requests."""
    return f"struct(year({date}) AS year, month({date}) AS month, day({date}) AS day)"


def _valid_epoch_or_null(seconds: str) -> str:
    return f"IF(({seconds}) >= {_MIN_EPOCH_SECONDS} AND ({seconds}) <= {_MAX_EPOCH_SECONDS}, {seconds}, NULL)"


def epoch_to_timestamp(seconds: str) -> str:
    """Convert epoch `seconds` to a timestamp; null outside the years 1 to 9999."""
    return f"timestamp_seconds({_valid_epoch_or_null(seconds)})"


def epoch_to_date(seconds: str) -> str:
    """Convert epoch `seconds` to a UTC date; null outside the years 1 to 9999."""
    return f"date_from_unix_date(int(floor({_valid_epoch_or_null(seconds)} / {DAY})))"


def utc_date(instant: str) -> str:
    """Return the UTC date of a timestamp."""
    return epoch_to_date(f"unix_seconds({instant})")


def local_seconds(instant: str, offset_s: str) -> str:
    """Return whole epoch seconds shifted to local time. A null offset is treated as 0."""
    return f"try_add(unix_seconds({instant}), coalesce({offset_s}, 0))"


def local_date(instant: str, offset_s: str) -> str:
    """Return the local date of a timestamp. A null offset is treated as 0."""
    return epoch_to_date(local_seconds(instant, offset_s))


def local_date_pushdown_filter(
    instant: str, offset_s: str, start_date: str, end_date: str
) -> str:
    """Build a predicate matching a slight superset of the rows with a local date in [`start_date`, `end_date`].

    A filter on a computed date cannot be pushed down to the scan. This one uses only stored columns, so it
    allows data skipping.
    """
    lower_bound = f"timestamp_seconds((unix_date({start_date}) - 1L) * {DAY})"
    upper_bound = f"timestamp_seconds((unix_date({end_date}) + 2L) * {DAY})"
    return f"(({instant} >= {lower_bound} AND {instant} < {upper_bound}) OR {offset_s} > {DAY} OR {offset_s} < -{DAY})"


def time_bucket(instant: str, width_s: int) -> str:
    """Return the index of the epoch-aligned bucket of `width_s` seconds that contains the timestamp."""
    return f"floor(unix_seconds({instant}) / {width_s})"


def slot_start(instant: str, width_s: int) -> str:
    """Truncate a timestamp to the start of its UTC bucket of `width_s` seconds."""
    return f"timestamp_seconds({time_bucket(instant, width_s)} * {width_s})"


def minutes_between(start: str, end: str) -> str:
    """Count minute boundaries crossed, not elapsed time: 10:00:50 to 10:01:10 is 1. Negative if reversed."""
    return f"({time_bucket(end, MINUTE)} - {time_bucket(start, MINUTE)})"
