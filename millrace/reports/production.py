"""Reports on overall equipment effectiveness (OEE) and downtime."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.dates import date_range_filter, last_days_filter
from millrace.functions.numbers import round_for_comparison
from millrace.metrics.measure import measure
from millrace.metrics.views import OEE
from millrace.operators.combine import aggregate
from millrace.sources.calendar import CALENDAR_TABLE
from millrace.sources.schemas import MACHINE_EVENTS, PLANT, PRODUCT, WORK_CENTER, Tables

_LINE_AND_PRODUCT = ("plant_id", "work_center_id", "product_id")
_DAILY_METRICS = ("oee_pct", "availability_pct", "downtime_min", "throughput_qty")


def top_plants_oee(tables: Tables, as_of: date, limit: int = 3) -> DataFrame:
    """Return the plants with the highest OEE over the last 30 days."""
    plants = measure(
        tables,
        OEE,
        {"avg_oee_pct": "OEE %"},
        by=["plant_id", "plant_name"],
        where=last_days_filter(as_of, 30),
        masters=[PLANT],
    )
    return plants.orderBy(
        F.expr(round_for_comparison("avg_oee_pct")).desc(), "plant_id"
    ).limit(limit)


def lowest_oee_plants(tables: Tables, as_of: date, limit: int = 10) -> DataFrame:
    """Return the plants with the lowest OEE over the last 30 days, with their downtime."""
    plants = measure(
        tables,
        OEE,
        {"avg_oee_pct": "OEE %", "total_downtime_min": "Downtime min"},
        by=["plant_id", "plant_name"],
        where=last_days_filter(as_of, 30),
        masters=[PLANT],
    )
    return plants.orderBy(
        F.expr(round_for_comparison("avg_oee_pct")), "plant_id"
    ).limit(limit)


def most_downtime(tables: Tables, as_of: date, limit: int = 10) -> DataFrame:
    """Return the production lines with the most downtime over the last 30 days."""
    lines = measure(
        tables,
        OEE,
        {"downtime_min": "Downtime min"},
        by=["plant_id", "work_center_id", "plant_name"],
        where=last_days_filter(as_of, 30),
        masters=[PLANT],
    )
    return lines.orderBy(F.desc("downtime_min"), "plant_id", "work_center_id").limit(
        limit
    )


def plant_oee_detail(
    tables: Tables, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Return daily OEE metrics per line and product for a date range."""
    daily_oee = tables[OEE.source].filter(date_range_filter(start, end))
    return daily_oee.selectExpr(*_LINE_AND_PRODUCT, "date", *_DAILY_METRICS)


def plant_oee_by_program(
    tables: Tables, program: str, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Return daily OEE metrics for one product program, such as 'EV'. 'All' applies no filter."""
    if program == "All":
        return plant_oee_detail(tables, start, end)
    products = tables[PRODUCT.table].filter(F.col("program_type") == program)
    daily_oee = plant_oee_detail(tables, start, end).join(products, "product_id")
    return daily_oee.selectExpr(
        *_LINE_AND_PRODUCT, "program_type", "date", *_DAILY_METRICS
    )


def line_oee_by_quarter(tables: Tables) -> DataFrame:
    """Return OEE metrics per known line and calendar quarter, split by weekday and weekend."""
    group_keys = ["work_center_id", "year", "quarter", "is_weekend"]
    agg_exprs = {
        "oee_pct": OEE.measures["OEE %"],
        "downtime_min": OEE.measures["Downtime min"],
        "throughput_qty": OEE.measures["Throughput qty"],
    }
    daily_oee = tables[OEE.source].join(tables[CALENDAR_TABLE], "date")
    return (
        aggregate(daily_oee, group_keys, agg_exprs)
        .join(tables[WORK_CENTER.table], "work_center_id")
        .selectExpr(*group_keys, *WORK_CENTER.attributes, *agg_exprs)
    )


def line_reliability(tables: Tables, as_of: date) -> DataFrame:
    """Return the stop count, MTBF and MTTR per line over the last 90 days.

    Mean time between failures (MTBF) and mean time to repair (MTTR), both in minutes, distinguish
    frequent stops from long outages, which need different fixes even at the same OEE. A null or
    negative duration is treated as unknown: the stop is counted, but adds no minutes and is
    excluded from MTTR. Each mean is null if the line never stopped or has no known durations for
    that metric.
    """
    valid_duration = "if(duration_min >= 0, duration_min, NULL)"
    agg_exprs = {
        "stops": "count_if(state = 'down')",
        "running_min": f"sum({valid_duration}) FILTER (WHERE NOT state <=> 'down')",
        "min_per_stop": f"avg({valid_duration}) FILTER (WHERE state = 'down')",
    }
    group_keys = ["plant_id", "work_center_id"]
    events = tables[MACHINE_EVENTS.silver].filter(last_days_filter(as_of, 90))
    return aggregate(events, group_keys, agg_exprs).selectExpr(
        *group_keys,
        "stops",
        "try_divide(running_min, stops) AS min_between_stops",
        "min_per_stop",
    )
