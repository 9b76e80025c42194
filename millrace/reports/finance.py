"""Reports on operating margin."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.dates import (
    date_range_filter,
    last_days_filter,
    current_quarter_filter,
)
from millrace.functions.numbers import round_for_comparison
from millrace.metrics.measure import measure
from millrace.metrics.views import MARGIN
from millrace.plans.gold import PLANT_MARGIN
from millrace.sources.schemas import CUSTOMER, PLANT, PRODUCT, Tables

_MEAN_MARGIN = {"avg_margin_pct": "Margin %"}
_BY_MARGIN = round_for_comparison("avg_margin_pct")


def margin_detail(
    tables: Tables, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Return daily margin metrics per plant, product and customer for a date range."""
    daily_df = tables[PLANT_MARGIN.name].filter(date_range_filter(start, end))
    return daily_df.selectExpr(*PLANT_MARGIN.columns)


def current_margin_by_plant(tables: Tables, as_of: date) -> DataFrame:
    """Return each plant's region and margin over the last 90 days, lowest margin first."""
    plants_df = measure(
        tables,
        MARGIN,
        _MEAN_MARGIN,
        by=["plant_id", "plant_name", "region"],
        where=last_days_filter(as_of, 90),
        masters=[PLANT],
    )
    return plants_df.orderBy(F.expr(_BY_MARGIN), "plant_id")


def margin_this_quarter(tables: Tables, as_of: date) -> DataFrame:
    """Return each plant's margin since the start of the current quarter, highest first."""
    plants_df = measure(
        tables,
        MARGIN,
        _MEAN_MARGIN,
        by=["plant_id", "plant_name"],
        where=current_quarter_filter(as_of),
        masters=[PLANT],
    )
    return plants_df.orderBy(F.expr(_BY_MARGIN).desc(), "plant_id")


def lowest_margin_programs(tables: Tables, as_of: date, limit: int = 10) -> DataFrame:
    """Return the lowest-margin customer programs since the start of the current quarter."""
    programs_df = measure(
        tables,
        MARGIN,
        _MEAN_MARGIN,
        by=["customer_id", "program_name"],
        where=current_quarter_filter(as_of),
        masters=[CUSTOMER],
    )
    return programs_df.orderBy(F.expr(_BY_MARGIN), "customer_id").limit(limit)


def margin_ev_vs_adas(tables: Tables, as_of: date) -> DataFrame:
    """Compare electric vehicle and driver assistance product margins over the last 90 days."""
    programs_df = measure(
        tables,
        MARGIN,
        _MEAN_MARGIN,
        by=["program_type"],
        where=last_days_filter(as_of, 90),
        masters={PRODUCT: "program_type IN ('EV', 'ADAS')"},
    )
    return programs_df.orderBy(F.expr(_BY_MARGIN), "program_type")
