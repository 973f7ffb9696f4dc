"""Calendar arithmetic. Timestamps are always truncated to days and hours in UTC, ignoring the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def month_number(date: str) -> str:
    """Return the number of months since January of year 0, so that month differences are simple subtractions."""
    return f"(year({date}) * 12 + month({date}) - 1)"


def month_start(month_index: str) -> str:
    """Convert a `month_number` value to the first day of that month."""
    return f"add_months(DATE'2000-01-01', CAST({month_index} - 24000 AS int))"


def quarter_number(date: str) -> str:
    """Return the number of calendar quarters since year 0."""
    return f"(year({date}) * 4 + quarter({date}) - 1)"


def week_number(date: str) -> str:
    """Return the number of Monday-to-Sunday weeks since the week containing 1970-01-01."""
    return f"CAST(floor((unix_date({date}) + 3) / 7) AS int)"


def _floor_micros(timestamp: str, unit_micros: int) -> str:
    return (
        f"(unix_micros({timestamp}) - pmod(unix_micros({timestamp}), {unit_micros}L))"
    )


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(CAST({_floor_micros(timestamp, MICROS_PER_DAY)} DIV {MICROS_PER_DAY}L AS int))"


def utc_hour(timestamp: str) -> str:
    """Truncate a timestamp to the hour in UTC."""
    return f"timestamp_micros({_floor_micros(timestamp, MICROS_PER_HOUR)})"


def to_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(timezone.utc) if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


def timestamp_literal(dt: datetime) -> str:
    """Format a datetime as a SQL timestamp literal."""
    return f"TIMESTAMP_LTZ'{to_utc(dt).isoformat()}'"
