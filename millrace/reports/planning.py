"""Demand and capacity reports. All of them include future-dated plans."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.dates import (
    date_range_filter,
    last_days_filter,
    period_column,
    current_month_filter,
    current_quarter_filter,
)
from millrace.functions.numbers import round_for_comparison
from millrace.metrics.measure import measure
from millrace.metrics.views import CAPACITY, MARGIN
from millrace.operators.combine import aggregate, union_by_name
from millrace.sources.schemas import (
    PLANNER_FORECASTS,
    PRODUCTION_ORDERS,
    SHIPMENTS,
    Tables,
)


def utilization_this_month(tables: Tables, as_of: date) -> DataFrame:
    """Return average utilization per plant from the start of the current month, highest first."""
    plants = measure(
        tables,
        CAPACITY,
        {"util_pct": "Utilization %"},
        by=["plant_id"],
        where=current_month_filter(as_of),
    )
    return plants.orderBy(F.expr(round_for_comparison("util_pct")).desc(), "plant_id")


def plants_over_capacity(tables: Tables, as_of: date) -> DataFrame:
    """Return plants whose average planned utilization exceeds 100%, from 30 days ago onward."""
    plants = measure(
        tables,
        CAPACITY,
        {"util": "Utilization %"},
        by=["plant_id"],
        where=last_days_filter(as_of, 30),
    )
    utilization = F.expr(round_for_comparison("util"))
    return plants.filter(utilization > 100).orderBy(utilization.desc(), "plant_id")


def demand_vs_capacity(tables: Tables, as_of: date, limit: int = 10) -> DataFrame:
    """Return the top products by demand, with their capacity, from the current quarter onward."""
    products = aggregate(
        tables[PLANNER_FORECASTS.silver].filter(current_quarter_filter(as_of)),
        ["product_id"],
        {"demand": "sum(demand_qty)", "capacity_hrs": "sum(capacity_hrs)"},
    )
    return products.orderBy(F.desc("demand"), "product_id").limit(limit)


def demand_orders_shipments(tables: Tables) -> DataFrame:
    """Return forecast, ordered, planned and shipped units and margin per plant, product and month.

    The four tables are unioned and aggregated once. This keeps months that appear in any table,
    groups null IDs together, and replaces three outer joins with one pre-aggregated shuffle.
    """
    columns_by_table = {
        PLANNER_FORECASTS.silver: ["demand_qty"],
        PRODUCTION_ORDERS.silver: ["order_qty", "planned_qty"],
        SHIPMENTS.silver: ["qty AS shipped_qty"],
        MARGIN.source: ["margin_pct"],
    }
    unioned = union_by_name(
        tables[name].selectExpr(
            "plant_id", "product_id", period_column("month"), *columns
        )
        for name, columns in columns_by_table.items()
    )
    quantity_columns = ("demand_qty", "order_qty", "planned_qty", "shipped_qty")
    agg_exprs = {name: f"coalesce(sum({name}), 0)" for name in quantity_columns}
    agg_exprs["margin_pct"] = MARGIN.measures["Margin %"]
    return aggregate(unioned, ["plant_id", "product_id", "month"], agg_exprs)


def forecast_accuracy(tables: Tables, as_of: date) -> DataFrame:
    """Return forecast error and bias as a percentage of orders, per plant and completed month.

    Absolute error is computed per product, so over- and under-forecasts of different products do
    not cancel out. Bias uses the signed error and is positive when the forecast was too high.
    """
    completed_months = date_range_filter(None, as_of.replace(day=1) - timedelta(days=1))
    column_by_table = {
        PLANNER_FORECASTS.silver: "demand_qty",
        PRODUCTION_ORDERS.silver: "order_qty",
    }
    unioned = union_by_name(
        tables[name]
        .filter(completed_months)
        .selectExpr("plant_id", "product_id", period_column("month"), column)
        for name, column in column_by_table.items()
    )
    total_exprs = {
        column: f"coalesce(sum({column}), 0)" for column in column_by_table.values()
    }
    product_totals = aggregate(
        unioned, ["plant_id", "product_id", "month"], total_exprs
    )
    ordered_qty_expr = "if(sum(order_qty) > 0, sum(order_qty), NULL)"
    error_exprs = {
        "error_pct": f"100D * sum(abs(demand_qty - order_qty)) / {ordered_qty_expr}",
        "bias_pct": f"100D * sum(demand_qty - order_qty) / {ordered_qty_expr}",
    }
    return aggregate(product_totals, ["plant_id", "month"], total_exprs | error_exprs)


def constrained_build_plan(tables: Tables) -> DataFrame:
    """Cap daily planned hours at capacity per plant and product, carrying the excess forward.

    The daily recurrence ``carried = max(0, previous carried + planned - capacity)`` has a closed
    form. With ``excess`` as the cumulative sum of planned minus capacity, the carried hours are
    ``excess`` minus its running minimum, or minus 0 if it has never been negative. This needs only
    a few window functions that share one sort. Each window partition has one row per date,
    regardless of how many forecasts a product has.

    Hours are scaled to whole hundredths, which sum exactly in doubles up to 9e13 hours. Usable
    capacity is capped at the cumulative planned hours, so a large placeholder capacity does not
    corrupt the results for later days.
    """

    def to_hundredths(column: str) -> str:
        return f"rint(100 * round(greatest({column}, 0D), 2))"

    cumulative_window = "OVER (PARTITION BY plant_id, product_id ORDER BY date ROWS UNBOUNDED PRECEDING)"
    lag_window = "OVER (PARTITION BY plant_id, product_id ORDER BY date)"
    return (
        tables[CAPACITY.source]
        .selectExpr(
            *CAPACITY.dimensions,
            f"{to_hundredths('capacity_hrs')} AS capacity",
            f"{to_hundredths('planned_hrs')} AS planned",
        )
        .selectExpr("*", f"least(capacity, sum(planned) {cumulative_window}) AS usable")
        .selectExpr("*", f"sum(planned - usable) {cumulative_window} AS excess")
        .selectExpr(
            "*", f"excess - least(min(excess) {cumulative_window}, 0) AS carried"
        )
        .selectExpr("*", f"planned + lag(carried, 1, 0) {lag_window} AS due")
        .selectExpr(
            *CAPACITY.dimensions,
            "capacity / 100 AS capacity_hrs",
            "planned / 100 AS planned_hrs",
            "least(due, capacity) / 100 AS built_hrs",
            "carried / 100 AS carried_hrs",
        )
    )
