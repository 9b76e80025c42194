"""Metric view definitions shared by reports, dashboards and alerts.

Percentages roll up as unweighted averages of the daily rows, not as ratios of sums: a day with one
shipment has the same weight as a day with a thousand. This matches how business targets are set.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from millrace.plans import gold
from millrace.risk.predictions import HIGH_RISK_PREDICATE, PREDICTIONS_TABLE


@dataclass(frozen=True, eq=False)
class MetricView:
    """A source table with its dimensions and measures (named SQL aggregate expressions).

    Every measure must ignore null inputs, e.g. use ``count(column)`` rather than ``count(*)``.
    """

    name: str
    about: str
    source: str
    dimensions: tuple[str, ...]
    measures: Mapping[str, str]


OEE = MetricView(
    name="mv_plant_oee",
    about="Equipment effectiveness, downtime and output",
    source=gold.PLANT_OEE.name,
    dimensions=(*gold.PLANT_OEE.keys, "week"),
    measures={
        "OEE %": "avg(oee_pct)",
        "Availability %": "avg(availability_pct)",
        "Downtime min": "sum(downtime_min)",
        "Throughput qty": "sum(throughput_qty)",
    },
)

ON_TIME = MetricView(
    name="mv_on_time_delivery",
    about="Shipments and the share of them that arrived on time",
    source=gold.ON_TIME_DELIVERY.name,
    dimensions=gold.ON_TIME_DELIVERY.keys,
    measures={
        "On-time %": "avg(on_time_pct)",
        "Total shipments": "sum(total_shipments)",
        "On-time count": "sum(on_time_count)",
    },
)

MARGIN = MetricView(
    name="mv_plant_margin",
    about="Operating margin, revenue and cost",
    source=gold.PLANT_MARGIN.name,
    dimensions=gold.PLANT_MARGIN.keys,
    measures={
        "Margin %": "avg(margin_pct)",
        "Revenue": "sum(revenue)",
        "Cost": "sum(cost)",
    },
)

DELIVERY_RISK = MetricView(
    name="mv_delivery_risk",
    about="Predicted chance of late delivery",
    source=PREDICTIONS_TABLE,
    dimensions=("plant_id", "customer_id", "date"),
    measures={
        "Avg late probability": "avg(probability)",
        "High-risk count": f"count_if({HIGH_RISK_PREDICATE})",
        "Shipments scored": "count(probability)",
    },
)

SUPPLY = MetricView(
    name="mv_material_supply",
    about="Material received, its lead time and its availability",
    source=gold.INVENTORY_LEAD_TIME.name,
    dimensions=gold.INVENTORY_LEAD_TIME.keys,
    measures={
        "Lead time days": "avg(avg_lead_time_days)",
        "Availability": "avg(availability_pct)",
        "Received qty": "sum(received_qty)",
    },
)

CAPACITY = MetricView(
    name="mv_capacity",
    about="Demand, and planned hours against capacity",
    source=gold.CAPACITY_UTILIZATION.name,
    dimensions=gold.CAPACITY_UTILIZATION.keys,
    measures={"Utilization %": "avg(utilization_pct)", "Demand qty": "sum(demand_qty)"},
)

# Views published to the catalog for dashboard tools.
PUBLISHED_VIEWS = (OEE, ON_TIME, MARGIN, DELIVERY_RISK)
