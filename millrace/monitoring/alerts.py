"""Threshold alerts on margin, on-time delivery and equipment effectiveness."""

from collections.abc import Mapping
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.dates import last_days_filter
from millrace.functions.numbers import round_for_comparison
from millrace.metrics import views
from millrace.metrics.measure import measure
from millrace.operators.combine import union_by_name
from millrace.sources.schemas import Tables
from millrace.sources.warehouse import Warehouse

ALERTS_TABLE = "alerts_kpi_breaches"
WINDOW_DAYS = 30


@dataclass(frozen=True)
class Links:
    """Follow-up URLs included in alerts."""

    app: str
    chat: str


DEFAULT_LINKS = Links(app="https://app.example", chat="https://chat.example")


@dataclass(frozen=True)
class Alert:
    """An alert rule that sets a minimum threshold for a measure at a given grain.

    ``follow_up`` is a format string that may reference ``Links`` fields.
    """

    kpi: str
    view: views.MetricView
    measure: str
    column: str
    grain: tuple[str, ...]
    threshold: float
    follow_up: str


# Default alert rules. Thresholds are percentages, and each rule points to the relevant app page.
LOW_MARGIN = Alert(
    kpi="margin",
    view=views.MARGIN,
    measure="Margin %",
    column="margin_pct",
    grain=("plant_id", "product_id", "customer_id"),
    threshold=8.0,
    follow_up="{app} (Margin by program)",
)
LATE_DELIVERY = Alert(
    kpi="on_time_delivery",
    view=views.ON_TIME,
    measure="On-time %",
    column="on_time_pct",
    grain=("plant_id", "customer_id"),
    threshold=95.0,
    follow_up="{app} (On-time delivery)",
)
LOW_OEE = Alert(
    kpi="oee",
    view=views.OEE,
    measure="OEE %",
    column="oee_pct",
    grain=("plant_id", "work_center_id"),
    threshold=75.0,
    follow_up="{app} (Plant performance) | {chat}",
)
ALERTS = (LOW_MARGIN, LATE_DELIVERY, LOW_OEE)


def breaches(
    tables: Tables, alert: Alert, as_of: date, threshold: float | None = None
) -> DataFrame:
    """Return the groups whose trailing 30-day average is strictly below the threshold."""
    effective_threshold = alert.threshold if threshold is None else threshold
    metrics_df = measure(
        tables,
        alert.view,
        {alert.column: alert.measure},
        by=alert.grain,
        where=last_days_filter(as_of, WINDOW_DAYS),
    )
    return metrics_df.filter(
        F.expr(round_for_comparison(alert.column)) < effective_threshold
    )


def breach_summary(
    tables: Tables,
    as_of: date,
    thresholds: Mapping[str, float] | None = None,
    links: Links = DEFAULT_LINKS,
) -> DataFrame:
    """Return one row per KPI with breaches. ``thresholds`` overrides the defaults by KPI."""
    kpi_thresholds = {alert.kpi: alert.threshold for alert in ALERTS}
    if unknown := set(thresholds or ()).difference(kpi_thresholds):
        raise ValueError(
            f"No alert for {sorted(unknown)}; there are alerts for {sorted(kpi_thresholds)}"
        )
    kpi_thresholds.update(thresholds or {})

    def count_breaches(alert: Alert) -> DataFrame:
        return breaches(tables, alert, as_of, kpi_thresholds[alert.kpi]).agg(
            F.lit(alert.kpi).alias("kpi"),
            F.lit(float(kpi_thresholds[alert.kpi])).alias("threshold"),
            F.expr("count(1) AS breach_count"),
            F.lit(alert.follow_up.format(**asdict(links))).alias("action_link"),
        )

    return union_by_name(map(count_breaches, ALERTS)).filter("breach_count > 0")


def store_alerts(
    tables: Tables,
    warehouse: Warehouse,
    as_of: date,
    thresholds: Mapping[str, float] | None = None,
    links: Links = DEFAULT_LINKS,
) -> None:
    """Overwrite the alerts table, even when there are no breaches, to clear stale alerts."""
    warehouse.replace(ALERTS_TABLE, breach_summary(tables, as_of, thresholds, links))
