"""Reports on on-time delivery and predicted late-delivery risk."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.dates import (
    date_range_filter,
    last_days_filter,
    period_column,
    current_month_filter,
    utc_midnight,
)
from millrace.functions.numbers import round_for_comparison
from millrace.metrics.measure import measure
from millrace.metrics.views import DELIVERY_RISK, ON_TIME
from millrace.operators.combine import aggregate
from millrace.plans.gold import ON_TIME_DELIVERY
from millrace.risk.predictions import (
    HIGH_RISK_PREDICATE,
    PREDICTION_COLUMNS,
    PREDICTIONS_TABLE,
)
from millrace.sources.schemas import CARRIER, CUSTOMER, PLANT, SHIPMENTS, Tables

ON_TIME_TARGET_PCT = 95.0


def on_time_detail(
    tables: Tables, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Return daily on-time metrics per plant, customer and product family for a date range."""
    daily_df = tables[ON_TIME_DELIVERY.name].filter(date_range_filter(start, end))
    return daily_df.selectExpr(*ON_TIME_DELIVERY.columns)


def ev_on_time_this_month(tables: Tables, as_of: date) -> DataFrame:
    """Return one row with this month's on-time rate for programs with 'EV' in their name."""
    return measure(
        tables,
        ON_TIME,
        {"on_time_pct": "On-time %"},
        where=current_month_filter(as_of),
        masters={CUSTOMER: "contains(program_name, 'EV')"},
    )


def plants_missing_delivery_target(
    tables: Tables, as_of: date, target: float = ON_TIME_TARGET_PCT
) -> DataFrame:
    """Return the plants whose on-time rate over the last 30 days is below target, worst first."""
    plants_df = measure(
        tables,
        ON_TIME,
        {"on_time_pct": "On-time %"},
        by=["plant_id", "plant_name"],
        where=last_days_filter(as_of, 30),
        masters=[PLANT],
    )
    on_time_rate = F.expr(round_for_comparison("on_time_pct"))
    return plants_df.filter(on_time_rate < target).orderBy(on_time_rate, "plant_id")


def on_time_monthly_by_customer(tables: Tables, as_of: date) -> DataFrame:
    """Return each customer's monthly on-time rate over the last 180 days, across all programs."""
    monthly_df = measure(
        tables,
        ON_TIME,
        {"on_time_pct": "On-time %"},
        by=["customer_name", "month"],
        where=last_days_filter(as_of, 180),
        masters=[CUSTOMER],
    )
    trend_df = monthly_df.selectExpr(
        "customer_name", f"{utc_midnight('month')} AS month", "on_time_pct"
    )
    return trend_df.orderBy("customer_name", "month")


def carrier_delivery_by_month(tables: Tables) -> DataFrame:
    """Return monthly shipments, on-time rate and transit time per carrier, including unknown ones."""
    agg_exprs = {
        "total_shipments": "count(1)",
        "on_time_pct": "100D * sum(on_time) / count(1)",
        "avg_transit_days": "avg(transit_days)",
    }
    return (
        aggregate(
            tables[SHIPMENTS.silver],
            ["carrier_id", F.expr(period_column("month"))],
            agg_exprs,
        )
        .join(tables[CARRIER.table], "carrier_id", "left")
        .selectExpr("carrier_id", "month", "carrier_name", *agg_exprs)
    )


def delivery_risk_by_plant(tables: Tables, as_of: date) -> DataFrame:
    """Return each plant's mean late-delivery probability over the last 30 days, highest first."""
    plants_df = measure(
        tables,
        DELIVERY_RISK,
        {"avg_late_prob": "Avg late probability"},
        by=["plant_id", "plant_name"],
        where=last_days_filter(as_of, 30),
        masters=[PLANT],
    )
    return plants_df.orderBy(F.desc("avg_late_prob"), "plant_id")


def top_risk_shipments(tables: Tables, limit: int = 100) -> DataFrame:
    """Rank the shipments most likely to be late and count how many of them are high risk."""
    top_df = (
        tables[PREDICTIONS_TABLE]
        .orderBy(F.desc("probability"), "shipment_id")
        .limit(limit)
    )
    # Both unpartitioned windows run over only the top ``limit`` rows.
    return top_df.selectExpr(
        "row_number() OVER (ORDER BY probability DESC, shipment_id) AS risk_rank",
        *PREDICTION_COLUMNS,
        f"count_if({HIGH_RISK_PREDICATE}) OVER () AS high_risk_in_top",
    )
