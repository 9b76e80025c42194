"""Executive reports that combine multiple KPIs."""

from datetime import date

from pyspark.sql import DataFrame

from millrace.functions.dates import date_range_filter, last_days_filter
from millrace.functions.numbers import (
    round_for_comparison,
    format_currency,
    format_percent,
)
from millrace.metrics.measure import measure
from millrace.metrics.views import CAPACITY, MARGIN, OEE, ON_TIME, SUPPLY
from millrace.operators.combine import merge_on_keys
from millrace.sources.schemas import PLANT, Tables

# Lookback window per KPI. Margin changes slowly, while a single week of low OEE is significant.
MARGIN_DAYS = 90
ON_TIME_DAYS = 30
OEE_DAYS = 7

MARGIN_TARGET_PCT = 9.0


def executive_summary(tables: Tables, as_of: date) -> DataFrame:
    """Return one row with margin, on-time rate and OEE, each over its own lookback window."""
    kpi_specs = [
        (MARGIN, {"avg_margin_pct": "Margin %"}, MARGIN_DAYS),
        (ON_TIME, {"on_time_pct": "On-time %"}, ON_TIME_DAYS),
        (OEE, {"avg_oee_pct": "OEE %"}, OEE_DAYS),
    ]
    return merge_on_keys(
        measure(tables, view, measures, where=last_days_filter(as_of, lookback_days))
        for view, measures, lookback_days in kpi_specs
    )


def range_headlines(
    tables: Tables, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Return one row with the mean on-time rate, margin and lead time for a date range."""
    kpi_specs = [
        (ON_TIME, {"on_time_pct": "On-time %"}),
        (MARGIN, {"margin_pct": "Margin %"}),
        (SUPPLY, {"avg_lead_time_days": "Lead time days"}),
    ]
    return merge_on_keys(
        measure(tables, view, measures, where=date_range_filter(start, end))
        for view, measures in kpi_specs
    )


def kpi_scorecard(
    tables: Tables, as_of: date, margin_target: float = MARGIN_TARGET_PCT
) -> DataFrame:
    """Return headline KPIs per plant with formatted labels. Missing metrics default to zero."""
    kpi_specs = [
        (MARGIN, {"margin_pct": "Margin %", "revenue": "Revenue"}, MARGIN_DAYS),
        (ON_TIME, {"on_time_pct": "On-time %"}, ON_TIME_DAYS),
        (OEE, {"oee_pct": "OEE %"}, OEE_DAYS),
    ]
    plant_kpi_dfs = [
        measure(
            tables,
            view,
            measures,
            by=["plant_id"],
            where=last_days_filter(as_of, lookback_days),
        )
        for view, measures, lookback_days in kpi_specs
    ]
    metric_columns = ["margin_pct", "on_time_pct", "oee_pct", "revenue"]
    return (
        tables[PLANT.table]
        .join(merge_on_keys(plant_kpi_dfs, ["plant_id"]), "plant_id", "left")
        .fillna(0.0, metric_columns)
        .selectExpr(
            "plant_id",
            "plant_name",
            *metric_columns,
            f"{round_for_comparison('margin_pct')} < {float(margin_target)} AS below_target",
            f"{format_percent('margin_pct')} AS margin_label",
            f"{format_percent('on_time_pct')} AS on_time_label",
            f"{format_percent('oee_pct')} AS oee_label",
            f"{format_currency('revenue')} AS revenue_label",
        )
    )


def plant_month_overview(tables: Tables) -> DataFrame:
    """Return two metrics from each of the five KPI tables, per plant and month in any of them."""
    keys = ["plant_id", "month"]
    measures_by_view = {
        OEE: {"oee_pct": "OEE %", "downtime_min": "Downtime min"},
        ON_TIME: {"on_time_pct": "On-time %", "total_shipments": "Total shipments"},
        MARGIN: {"margin_pct": "Margin %", "revenue": "Revenue"},
        SUPPLY: {
            "avg_lead_time_days": "Lead time days",
            "received_qty": "Received qty",
        },
        CAPACITY: {"utilization_pct": "Utilization %", "demand_qty": "Demand qty"},
    }
    monthly_dfs = [
        measure(tables, view, measures, by=keys)
        for view, measures in measures_by_view.items()
    ]
    metric_columns = [
        column for measures in measures_by_view.values() for column in measures
    ]
    return (
        merge_on_keys(monthly_dfs, keys)
        .join(tables[PLANT.table], "plant_id", "left")
        .selectExpr(*keys, "plant_name", "region", *metric_columns)
    )
