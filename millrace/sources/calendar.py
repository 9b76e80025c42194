"""The calendar dimension."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

CALENDAR_TABLE = "silver_dim_date"

# Date range of the standard reporting calendar.
FIRST_DAY = date(2023, 1, 1)
LAST_DAY = date(2026, 12, 31)

# ``year`` is the calendar year and ``week`` the ISO week, so 2024-12-30 is week 1 of year 2024.
_ATTRIBUTES = {
    "year": "year(date)",
    "quarter": "quarter(date)",
    "month": "month(date)",
    "week": "weekofyear(date)",
    "day_of_week": "weekday(date) + 1",
    "is_weekend": "weekday(date) >= 5",
}


def build_calendar(
    spark: SparkSession, start_date: date = FIRST_DAY, end_date: date = LAST_DAY
) -> DataFrame:
    """Return one row per day from ``start_date`` to ``end_date``, inclusive."""
    offsets_df = spark.range((end_date - start_date).days + 1, numPartitions=1)
    dates_df = offsets_df.selectExpr(
        f"date_add(DATE '{start_date.isoformat()}', CAST(id AS INT)) AS date"
    )
    return with_calendar_attributes(dates_df)


def with_calendar_attributes(df: DataFrame) -> DataFrame:
    """Add year, quarter, month, week, weekday and weekend flag columns derived from ``date``."""
    attribute_exprs = (
        f"CAST({expr} AS BIGINT) AS {name}" for name, expr in _ATTRIBUTES.items()
    )
    return df.selectExpr("*", *attribute_exprs)
