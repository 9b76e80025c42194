"""Feature engineering from shipment attributes and daily plant operating conditions."""

from pyspark.sql import DataFrame

from millrace.operators.combine import aggregate, union_by_name
from millrace.risk.predictions import LATE_LABEL_EXPR
from millrace.sources.schemas import (
    MATERIAL_AVAILABILITY,
    PLANNER_FORECASTS,
    PRODUCTION_ORDERS,
    Tables,
)

# Model input columns, in feature vector order.
FEATURES = (
    "plant_enc",
    "customer_enc",
    "carrier_enc",
    "day_of_week",
    "month",
    "qty",
    "order_backlog",
    "order_qty_sum",
    "avg_lead_time",
    "avail_pct",
    "utilization_pct",
)

# Values imputed when a feed has no data for a plant and day.
PLANT_DAY_DEFAULTS = {
    "order_backlog": 0,
    "order_qty_sum": 0,
    "avg_lead_time": 7.0,
    "avail_pct": 1.0,
    "utilization_pct": 80.0,
}

# Source feeds for the plant-day features.
PLANT_DAY_FEEDS = (PRODUCTION_ORDERS, MATERIAL_AVAILABILITY, PLANNER_FORECASTS)

_PLANT_DAY_KEYS = ["plant_id", "date"]


def build_shipment_features(shipments: DataFrame) -> DataFrame:
    """Return the IDs, label and shipment-level features for each cleaned shipment."""
    return shipments.selectExpr(
        "shipment_id",
        "plant_id",
        "customer_id",
        "carrier_id",
        "date",
        f"{LATE_LABEL_EXPR} AS late",
        "weekday(date) AS day_of_week",
        "month(date) AS month",
        "coalesce(qty, 0) AS qty",
    )


def build_plant_day_features(tables: Tables) -> DataFrame:
    """Aggregate order, material and utilization features per plant and day in one shuffle.

    Unlike in the KPI table, hours planned against zero capacity give high utilization, not 0.
    """
    columns_by_feed = {
        PRODUCTION_ORDERS: ["order_id IS NOT NULL AS is_order", "order_qty"],
        MATERIAL_AVAILABILITY: ["lead_time_days", "available"],
        PLANNER_FORECASTS: ["true AS is_forecast", "capacity_hrs", "planned_hrs"],
    }
    unioned = union_by_name(
        tables[feed.silver].selectExpr(*_PLANT_DAY_KEYS, *columns)
        for feed, columns in columns_by_feed.items()
    )
    utilization = "100D * coalesce(sum(planned_hrs), 0) / coalesce(nullif(sum(capacity_hrs), 0), 1)"
    plant_day_features = aggregate(
        unioned.filter("plant_id IS NOT NULL"),
        _PLANT_DAY_KEYS,
        {
            "order_backlog": "count_if(is_order)",
            "order_qty_sum": "sum(order_qty)",
            "avg_lead_time": "avg(lead_time_days)",
            "avail_pct": "avg(available)",
            "utilization_pct": f"if(count(is_forecast) > 0, {utilization}, NULL)",
        },
    )
    return plant_day_features.fillna(PLANT_DAY_DEFAULTS)


def join_plant_day_features(
    shipment_features: DataFrame, plant_day_features: DataFrame
) -> DataFrame:
    """Left join plant-day features to shipments, filling missing values with defaults.

    Materialize ``plant_day_features`` first so that Spark knows its size and can broadcast it when
    small. Otherwise, adaptive query execution splits partitions skewed by a hot plant-day key.
    """
    joined = shipment_features.join(plant_day_features, _PLANT_DAY_KEYS, "left").fillna(
        PLANT_DAY_DEFAULTS
    )
    return joined.selectExpr(*shipment_features.columns, *PLANT_DAY_DEFAULTS)
