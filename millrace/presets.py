"""Default arguments for the entry points in each package's ``queries`` module.

They define a fixed reporting run, so a query called with only a session and a directory is
deterministic. Jobs and reports do not read them: they take their dates as arguments, and the
CLI passes the current date.
"""

from datetime import date, datetime, timezone

REPORT_DAY = date(2025, 11, 20)

# The last full fiscal year before the report day.
RANGE_START = date(2024, 10, 1)
RANGE_END = date(2025, 9, 30)

# Batches ingested before this timestamp form the baseline for drift reports and incremental runs.
BASELINE_CUTOFF = datetime(2025, 9, 1, tzinfo=timezone.utc)

SCORED_AT = datetime(2025, 11, 20, 13, tzinfo=timezone.utc)
LANDED_AT = datetime(2025, 11, 21, 6, tzinfo=timezone.utc)

# The last three complete months, for walk-forward backtesting of the risk model.
BACKTEST_MONTHS = (date(2025, 8, 1), date(2025, 9, 1), date(2025, 10, 1))

# Refresh dates before the report day for which data profiles are retained.
EARLIER_PROFILE_DAYS = (date(2025, 9, 1), date(2025, 10, 1))
