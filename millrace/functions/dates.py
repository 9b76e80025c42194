"""Reporting periods and UTC conversions. Nothing here depends on the session's time zone.

Periods relative to an as-of date have no upper bound, so they include future-dated plans as well
as rows with an erroneous future date.
"""

from datetime import date, datetime, time, timedelta, timezone

_SECONDS_PER_DAY = 86_400
_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 24 * _MICROS_PER_HOUR

# Expressions that truncate ``date`` to the start of each period. Weeks start on Monday.
PERIODS = {
    "week_start": "trunc(date, 'week')",
    "month": "trunc(date, 'month')",
    "quarter": "trunc(date, 'quarter')",
    "year": "trunc(date, 'year')",
}


def period_column(name: str) -> str:
    """Return the ``PERIODS`` expression for ``name``, aliased to that name."""
    return f"{PERIODS[name]} AS {name}"


def date_range_filter(start: date | None, end: date | None) -> str:
    """Build a predicate for dates from ``start`` to ``end`` inclusive. Both bounds are optional."""
    bounds = [(">=", start), ("<=", end)]
    conditions = [f"date {op} DATE '{day.isoformat()}'" for op, day in bounds if day]
    return " AND ".join(conditions) or "true"


def last_days_filter(as_of: date, days: int) -> str:
    """Build a predicate for dates on or after ``as_of`` minus ``days`` days."""
    return date_range_filter(as_of - timedelta(days=days), None)


def current_month_filter(as_of: date) -> str:
    """Build a predicate for dates on or after the start of the month containing ``as_of``."""
    return date_range_filter(as_of.replace(day=1), None)


def current_quarter_filter(as_of: date) -> str:
    """Build a predicate for dates on or after the start of the quarter containing ``as_of``."""
    return date_range_filter(
        date(as_of.year, as_of.month - (as_of.month - 1) % 3, 1), None
    )


def start_of_day(day: date) -> datetime:
    """Return midnight UTC on the given date."""
    return datetime.combine(day, time.min, timezone.utc)


def utc_day(timestamp: str) -> str:
    """Build an expression for the UTC date of a timestamp."""
    epoch_days = f"{_floor_micros(timestamp, _MICROS_PER_DAY)} DIV {_MICROS_PER_DAY}"
    return f"date_from_unix_date(CAST({epoch_days} AS INT))"


def utc_hour(timestamp: str) -> str:
    """Build an expression that truncates a timestamp to the UTC hour."""
    return f"timestamp_micros({_floor_micros(timestamp, _MICROS_PER_HOUR)})"


def utc_midnight(day: str) -> str:
    """Build an expression for midnight UTC on a date."""
    return f"timestamp_seconds(unix_date({day}) * {_SECONDS_PER_DAY}L)"


def _floor_micros(timestamp: str, unit: int) -> str:
    return f"(unix_micros({timestamp}) - pmod(unix_micros({timestamp}), {unit}))"
