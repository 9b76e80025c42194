"""Dates affected by an increment, as literal predicates for partition pruning and file skipping."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Days:
    """A filter for the ``listed`` dates (None matches null) and all dates on or after ``since``."""

    listed: frozenset[date | None] = frozenset()
    since: date | None = None

    def holds(self, day: str, month: str | None = None) -> str:
        """Build a SQL predicate on a date column and, optionally, a month-start column."""
        if self == ALL_DAYS:
            return "true"
        day_predicate = _build_date_predicate(day, self.listed, self.since)
        if month is None:
            return day_predicate
        return f"{day_predicate} AND {_build_date_predicate(month, map(_month_start, self.listed), _month_start(self.since))}"


ALL_DAYS = Days(frozenset([None]), date.min)


def collect_distinct_days(df: DataFrame, day: str = "date") -> Days:
    """Collect the distinct dates in ``df``. Their cardinality stays low regardless of row count."""
    return Days(
        frozenset(value for (value,) in df.selectExpr(day).distinct().collect())
    )


def _month_start(day: date | None) -> date | None:
    return day and day.replace(day=1)


def _build_date_predicate(
    column: str, days: Iterable[date | None], since: date | None
) -> str:
    days, predicates = set(days), []
    if None in days:
        predicates.append(f"{column} IS NULL")
    if date_literals := [f"DATE '{day}'" for day in sorted(days - {None})]:
        predicates.append(f"{column} IN ({', '.join(date_literals)})")
    if since:
        predicates.append(f"{column} >= DATE '{since}'")
    return f"({' OR '.join(predicates) or 'false'})"
