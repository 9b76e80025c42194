"""CLI command implementations. ``cli`` derives each command's options from its parameters."""

import inspect
from datetime import date, datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from millrace.functions.dates import start_of_day
from millrace.metrics import publish
from millrace.monitoring import alerts, outcomes, prediction_drift, profiles
from millrace.monitoring.queries import category_drift, numeric_drift
from millrace.operators.combine import union_by_name
from millrace.plans import gold, medallion
from millrace.plans.daily import run_daily, table_inventory
from millrace.plans.dictionary import sync_table_comments, read_data_dictionary
from millrace.plans.history import write_history
from millrace.plans.live import LiveTables
from millrace.quality import coverage, lineage, orphans, violations
from millrace.reports import (
    dashboard,
    delivery,
    executive,
    finance,
    planning,
    production,
    supply,
)
from millrace.risk import jobs
from millrace.risk.features import PLANT_DAY_FEEDS
from millrace.risk.queries import delivery_risk_backtest, delivery_risk_drivers
from millrace.risk.what_if import score_scenarios
from millrace.sources import ingest
from millrace.sources.feed_folder import FeedFolder
from millrace.sources.schemas import SHIPMENTS, Feed, Tables
from millrace.sources.warehouse import Warehouse
from millrace.streaming import upkeep
from millrace.streaming.loads import apply_new_loads
from millrace.streaming.streams import start_stream

REPORTS = {
    report.__name__: report
    for report in (
        executive.executive_summary,
        executive.range_headlines,
        executive.kpi_scorecard,
        executive.plant_month_overview,
        production.top_plants_oee,
        production.lowest_oee_plants,
        production.most_downtime,
        production.plant_oee_detail,
        production.plant_oee_by_program,
        production.line_oee_by_quarter,
        production.line_reliability,
        delivery.on_time_detail,
        delivery.ev_on_time_this_month,
        delivery.plants_missing_delivery_target,
        delivery.on_time_monthly_by_customer,
        delivery.carrier_delivery_by_month,
        delivery.delivery_risk_by_plant,
        delivery.top_risk_shipments,
        finance.margin_detail,
        finance.current_margin_by_plant,
        finance.margin_this_quarter,
        finance.lowest_margin_programs,
        finance.margin_ev_vs_adas,
        supply.inventory_detail,
        supply.lead_time_alert,
        supply.receipts_by_plant,
        supply.worst_suppliers,
        supply.supplier_fill_rate,
        planning.utilization_this_month,
        planning.plants_over_capacity,
        planning.demand_vs_capacity,
        planning.demand_orders_shipments,
        planning.forecast_accuracy,
        planning.constrained_build_plan,
        dashboard.filtered_oee,
        dashboard.filtered_on_time,
        dashboard.filtered_margin,
        violations.rule_report,
        orphans.orphan_report,
        lineage.lineage_report,
        coverage.coverage_report,
        profiles.weekly_profiles,
        outcomes.monthly_outcomes,
    )
} | {
    "margin_breaches": partial(alerts.breaches, alert=alerts.LOW_MARGIN),
    "on_time_breaches": partial(alerts.breaches, alert=alerts.LATE_DELIVERY),
    "oee_breaches": partial(alerts.breaches, alert=alerts.LOW_OEE),
}


def daily(
    feeds: FeedFolder, warehouse: Warehouse, as_of: date, app_link: str, chat_link: str
) -> DataFrame:
    """Run the full daily pipeline, from file ingestion to the dashboard."""
    run_daily(feeds, warehouse, as_of, _now(), alerts.Links(app_link, chat_link))
    return table_inventory(warehouse)


def land_extracts(feeds: FeedFolder, warehouse: Warehouse) -> DataFrame:
    """Overwrite the raw tables with full extracts, using a single load timestamp."""
    ingest.ingest_extracts(feeds, warehouse, _now())
    return ingest.landing_summary(warehouse)


def load_masters(feeds: FeedFolder, warehouse: Warehouse) -> DataFrame:
    """Validate the master data and overwrite the master tables."""
    ingest.load_masters(feeds, warehouse)
    return ingest.master_summary(warehouse)


def refresh(warehouse: Warehouse, feeds: FeedFolder | None = None) -> DataFrame:
    """Rebuild the silver and KPI tables from a feed folder if given, or from the raw tables."""
    return medallion.refresh_with_audit(feeds or warehouse, warehouse)


def rebuild_kpis(warehouse: Warehouse) -> DataFrame:
    """Rebuild the KPI tables from the stored silver tables."""
    medallion.rebuild_kpis(warehouse)
    return medallion.monthly_kpi_summary(warehouse)


def keep_history(
    feed: Feed, warehouse: Warehouse, feeds: FeedFolder | None = None
) -> DataFrame:
    """Write every version of a feed's records with its validity interval (SCD Type 2)."""
    return write_history(feed, feeds or warehouse, warehouse)


def quarantine(warehouse: Warehouse, feeds: FeedFolder | None = None) -> DataFrame:
    """Quarantine rejected records and list all rule violations."""
    return violations.quarantine_and_list_violations(feeds or warehouse, warehouse)


def score_risk(warehouse: Warehouse, model_version: str) -> DataFrame:
    """Train the delivery risk model, score all shipments and list the recorded runs."""
    jobs.train_and_score(warehouse, warehouse, _now(), model_version)
    return (
        warehouse[jobs.RUNS_TABLE]
        .orderBy("trained_at")
        .drop("feature_list", "model_folder")
    )


def backtest_risk(feeds: FeedFolder, month: list[date]) -> DataFrame:
    """Retrain the risk model as of the start of each given month and evaluate it on that month."""
    return delivery_risk_backtest(feeds.spark, feeds.path, month)


def explain_risk(feeds: FeedFolder) -> DataFrame:
    """Rank the risk model's features by their impact on held-out ROC AUC."""
    return delivery_risk_drivers(feeds.spark, feeds.path)


def keep_predictions(warehouse: Warehouse, as_of: date) -> None:
    """Save the current predictions as the snapshot for the as-of date."""
    prediction_drift.keep_snapshot(warehouse, warehouse, as_of.isoformat())


def compare_predictions(warehouse: Warehouse, since: date, as_of: date) -> DataFrame:
    """Compute and store the prediction drift between two daily snapshots."""
    return prediction_drift.store_drift(warehouse, since.isoformat(), as_of.isoformat())


def what_if(warehouse: Warehouse, scenarios: str) -> DataFrame:
    """Score a Parquet table of scenarios with the latest model."""
    return score_scenarios(
        jobs.load_latest_model(warehouse), warehouse.spark.read.parquet(scenarios)
    )


def publish_views(warehouse: Warehouse) -> DataFrame:
    """Create or replace the metric views whose sources exist."""
    return publish.publication_report(warehouse, publish.publish_views(warehouse))


def dictionary(warehouse: Warehouse) -> DataFrame:
    """Sync comments on the silver and KPI tables and show the data dictionary."""
    sync_table_comments(warehouse)
    return read_data_dictionary(warehouse)


def profile(warehouse: Warehouse, as_of: date) -> DataFrame:
    """Profile the KPI tables and predictions, and store the daily profile and its changes."""
    profiles.profile_and_compare(warehouse, as_of.isoformat())
    return profiles.read_profile(warehouse, as_of.isoformat())


def compare_profiles(warehouse: Warehouse, since: date, as_of: date) -> DataFrame:
    """Show column-level changes between two stored daily profiles."""
    return profiles.profile_changes(warehouse, since.isoformat(), as_of.isoformat())


def estimate_profile(warehouse: Warehouse) -> DataFrame:
    """Compute a cheap sketch-based profile of the KPI tables and predictions without storing it."""
    tables = {
        name: warehouse[name] for name in profiles.MONITORED_TABLES if name in warehouse
    }
    if not tables:
        raise SystemExit(f"Database {warehouse.database} has no table to profile")
    return profiles.approximate_profile(tables)


def drift(feeds: FeedFolder, since: date) -> DataFrame:
    """Show the drift in each KPI table column caused by loads since the given date."""
    reports = (numeric_drift, category_drift)
    return union_by_name(
        report_fn(feeds.spark, feeds.path, start_of_day(since)) for report_fn in reports
    )


def check_alerts(
    warehouse: Warehouse,
    as_of: date,
    threshold: list[tuple[str, float]],
    app_link: str,
    chat_link: str,
) -> DataFrame:
    """Check KPIs against their thresholds and overwrite the alerts table."""
    links = alerts.Links(app_link, chat_link)
    alerts.store_alerts(warehouse, warehouse, as_of, dict(threshold), links)
    return warehouse[alerts.ALERTS_TABLE]


def refresh_dashboard(warehouse: Warehouse, as_of: date) -> DataFrame:
    """Overwrite the operations dashboard datasets."""
    dashboard.write_datasets(warehouse, warehouse, as_of)
    return dashboard.dataset_summary(warehouse)


def merge_loads(feed: Feed, feeds: FeedFolder, warehouse: Warehouse) -> None:
    """Merge a feed's new loads into its silver table, KPI tables and open alerts."""
    apply_new_loads(
        feed, feeds, warehouse, _build_downstream_consumers(feed, feeds, warehouse)
    )


def stream(
    feed: Feed,
    feeds: FeedFolder,
    warehouse: Warehouse,
    every: str | None,
    model_from: str | None,
    model_location: str | None,
) -> None:
    """Stream a feed's incoming files to update its silver table, KPI tables and open alerts."""
    consumers = _build_downstream_consumers(feed, feeds, warehouse)
    if model_from:
        if feed is not SHIPMENTS:
            raise SystemExit("Only shipments can be scored")
        model_warehouse = Warehouse(warehouse.spark, model_from, model_location)
        if jobs.RUNS_TABLE not in model_warehouse:
            raise SystemExit(
                f"Database {model_from} has no model; is --model-location missing?"
            )

        def load_feature_tables() -> Tables:
            return {
                source.silver: model_warehouse.latest(source.silver)
                for source in PLANT_DAY_FEEDS
            }

        consumers.append(
            upkeep.make_risk_updater(
                jobs.load_latest_model(model_warehouse), load_feature_tables, warehouse
            )
        )
    start_stream(feed, feeds, warehouse, consumers, every).awaitTermination()


def report(
    name: str,
    spark: SparkSession,
    as_of: date,
    start: date | None,
    end: date | None,
    plant: str | None,
    program: str,
    limit: int | None,
    below: float | None,
    max_lead_days: float | None,
    min_availability: float | None,
    warehouse: Warehouse | None = None,
    feeds: FeedFolder | None = None,
) -> DataFrame:
    """Run a report on the warehouse tables or directly on a feed folder."""
    if (warehouse is None) == (feeds is None):
        raise SystemExit("Give either --database or --feeds")
    options = {
        "as_of": as_of,
        "start": start,
        "end": end,
        "plant": plant,
        "program": program,
    }
    overrides = {
        "limit": limit,
        "threshold": below,
        "max_lead_days": max_lead_days,
        "min_availability": min_availability,
    }
    overrides = {key: value for key, value in overrides.items() if value is not None}
    parameters = inspect.signature(REPORTS[name]).parameters
    if unsupported := overrides.keys() - parameters.keys():
        raise SystemExit(f"The report {name} has no {' or '.join(sorted(unsupported))}")
    kwargs = {key: options[key] for key in parameters if key in options} | overrides
    return REPORTS[name](warehouse or LiveTables(spark, feeds.path), **kwargs)


COMMANDS = (
    daily,
    land_extracts,
    load_masters,
    refresh,
    rebuild_kpis,
    keep_history,
    quarantine,
    score_risk,
    backtest_risk,
    explain_risk,
    keep_predictions,
    compare_predictions,
    what_if,
    publish_views,
    dictionary,
    profile,
    compare_profiles,
    estimate_profile,
    drift,
    check_alerts,
    refresh_dashboard,
    merge_loads,
    stream,
    report,
)


def _build_downstream_consumers(
    feed: Feed, feeds: FeedFolder, warehouse: Warehouse
) -> list[upkeep.Follower]:
    kpis = [kpi for kpi in (*gold.DAILY_KPIS, gold.HOURLY_DOWNTIME) if kpi.feed is feed]
    kpi_alerts = [
        alert
        for alert in alerts.ALERTS
        if alert.view.source in {kpi.name for kpi in kpis}
    ]
    return [
        *(upkeep.make_kpi_updater(kpi, warehouse, feeds) for kpi in kpis),
        *(upkeep.make_alert_updater(alert, warehouse) for alert in kpi_alerts),
    ]


def _now() -> datetime:
    return datetime.now(timezone.utc)
