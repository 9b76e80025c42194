"""Gold KPI table definitions, shared by the batch and streaming jobs."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from millrace.functions.dates import utc_day, utc_hour
from millrace.functions.names import alias_expressions
from millrace.operators.combine import aggregate
from millrace.operators.rules import Rule
from millrace.sources.schemas import (
    MACHINE_EVENTS,
    MATERIAL_AVAILABILITY,
    PLANNER_FORECASTS,
    PLANT_PNL,
    PRODUCT,
    SHIPMENTS,
    Feed,
    Master,
    Tables,
)


@dataclass(frozen=True)
class AttributeLookup:
    """A master data attribute to join onto facts, with a default for missing values."""

    master: Master
    attribute: str
    missing: str

    def add_to(self, df: DataFrame, master_df: DataFrame) -> DataFrame:
        """Left join the attribute on the master table's key, filling nulls with the default."""
        lookup_df = master_df.select(self.master.key, self.attribute)
        return df.join(lookup_df, self.master.key, "left").fillna(
            {self.attribute: self.missing}
        )


@dataclass(frozen=True, eq=False)
class KpiTable:
    """An aggregation of one feed's silver rows, filtered by ``where`` and grouped by ``keys``.

    ``sums`` and ``means`` map output columns to the row-level expressions to aggregate, and
    ``derived`` columns are computed from those aggregates. Keys absent from the feed come from
    ``computed_keys`` or ``look_up``. ``headline`` is the primary metric shown in summaries,
    and ``day`` is the expression that derives the date from the keys.
    """

    name: str
    feed: Feed
    keys: tuple[str, ...]
    headline: str
    sums: Mapping[str, str]
    means: Mapping[str, str] = field(default_factory=dict)
    derived: Mapping[str, str] = field(default_factory=dict)
    rules: tuple[Rule, ...] = ()
    where: str = "true"
    computed_keys: Mapping[str, str] = field(default_factory=dict)
    look_up: AttributeLookup | None = None
    day: str = "date"

    @property
    def columns(self) -> list[str]:
        return [*self.keys, *self.sums, *self.means, *self.derived]

    def build(self, facts_df: DataFrame, master_tables: Tables) -> DataFrame:
        """Build the KPI table from silver rows.

        Facts are pre-aggregated by the join key before the lookup, which limits hot key skew under
        any join strategy. Tables with means skip this, since averages cannot be re-aggregated.
        """
        if self.look_up is None:
            return self.summarise(facts_df)
        lookup = self.look_up
        master_df = master_tables[self.look_up.master.table]
        if self.means:
            return self.summarise(lookup.add_to(facts_df, master_df))
        pre_agg_keys = [
            lookup.master.key if key == lookup.attribute else key for key in self.keys
        ]
        pre_agg_df = lookup.add_to(
            aggregate(self.members(facts_df), pre_agg_keys, self._figures()), master_df
        )
        totals_df = aggregate(
            pre_agg_df, self.keys, {name: f"sum({name})" for name in self.sums}
        )
        return self.with_derived(totals_df)

    def summarise(self, facts_df: DataFrame) -> DataFrame:
        """Build the KPI table from rows that already include the lookup attribute."""
        return self.with_derived(
            aggregate(self.members(facts_df), self.keys, self._figures())
        )

    def members(self, facts_df: DataFrame) -> DataFrame:
        """Apply the ``where`` filter and add the computed keys."""
        return facts_df.filter(self.where).selectExpr(
            "*", *alias_expressions(self.computed_keys)
        )

    def with_derived(self, totals_df: DataFrame) -> DataFrame:
        """Add the columns derived from each group's sums and means."""
        return totals_df.selectExpr("*", *alias_expressions(self.derived))

    def _figures(self) -> dict[str, str]:
        sum_aggs = {name: f"sum({expr})" for name, expr in self.sums.items()}
        return sum_aggs | {name: f"avg({expr})" for name, expr in self.means.items()}


# ``greatest`` skips nulls, so a line with only downtime events of unknown duration scores 0.
_AVAILABILITY = (
    "least(100D, greatest(0D, 100D - 100D * downtime_min / greatest(total_min, 1)))"
)

PLANT_OEE = KpiTable(
    name="gold_plant_oee",
    feed=MACHINE_EVENTS,
    keys=("plant_id", "work_center_id", "product_id", "date"),
    headline="oee_pct",
    sums={
        "total_min": "duration_min",
        "downtime_events": "if(state = 'down', 1, 0)",
        "downtime_min": "if(state = 'down', duration_min, 0)",
        "throughput_qty": "throughput_qty",
        "event_count": "1",
    },
    # The machines report neither ideal speed nor scrap, so OEE is based on availability alone.
    derived={
        "availability_pct": _AVAILABILITY,
        "oee_pct": _AVAILABILITY,
        "week": "weekofyear(date)",
    },
    rules=(Rule("oee_in_range", "oee_pct BETWEEN 0 AND 100"),),
)

ON_TIME_DELIVERY = KpiTable(
    name="gold_on_time_delivery",
    feed=SHIPMENTS,
    keys=("plant_id", "customer_id", "product_family", "date"),
    headline="on_time_pct",
    sums={"total_shipments": "1", "on_time_count": "on_time"},
    derived={"on_time_pct": "100D * on_time_count / total_shipments"},
    look_up=AttributeLookup(PRODUCT, "product_family", missing="Unknown"),
)

PLANT_MARGIN = KpiTable(
    name="gold_plant_margin",
    feed=PLANT_PNL,
    keys=("plant_id", "product_id", "customer_id", "date"),
    headline="margin_pct",
    sums={"revenue": "revenue", "cost": "cost"},
    means={"margin_pct": "margin_pct"},
)

INVENTORY_LEAD_TIME = KpiTable(
    name="gold_inventory_lead_time",
    feed=MATERIAL_AVAILABILITY,
    keys=("plant_id", "supplier_id", "date"),
    headline="avg_lead_time_days",
    sums={"asn_qty": "asn_qty", "received_qty": "received_qty"},
    means={"avg_lead_time_days": "lead_time_days", "availability_pct": "available"},
)

CAPACITY_UTILIZATION = KpiTable(
    name="gold_capacity_utilization",
    feed=PLANNER_FORECASTS,
    keys=("plant_id", "product_id", "date"),
    headline="utilization_pct",
    sums={
        "demand_qty": "demand_qty",
        "capacity_hrs": "capacity_hrs",
        "planned_hrs": "planned_hrs",
    },
    derived={
        "utilization_pct": "if(capacity_hrs > 0, 100D * planned_hrs / capacity_hrs, 0D)"
    },
)

DAILY_KPIS = (
    PLANT_OEE,
    ON_TIME_DELIVERY,
    PLANT_MARGIN,
    INVENTORY_LEAD_TIME,
    CAPACITY_UTILIZATION,
)

# Backs the live shop floor dashboard. Maintained by streaming jobs, not the daily refresh.
HOURLY_DOWNTIME = KpiTable(
    name="gold_hourly_downtime",
    feed=MACHINE_EVENTS,
    keys=("plant_id", "hour_start"),
    headline="downtime_min",
    sums={
        "event_count": "1",
        "downtime_events": "if(state = 'down', 1, 0)",
        "downtime_min": "if(state = 'down', coalesce(duration_min, 0), 0)",
        "throughput_qty": "coalesce(throughput_qty, 0)",
    },
    where="event_ts IS NOT NULL",
    computed_keys={"hour_start": utc_hour("event_ts")},
    day=utc_day("hour_start"),
)
