"""Entry points that run each report against a directory of raw feeds.

These compute the KPI tables on the fly. To run a report on persisted tables instead, pass a
``Warehouse`` to the function of the same name in the report's own module.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from millrace.plans import gold, medallion
from millrace.plans.live import LiveTables
from millrace.presets import RANGE_END, RANGE_START, REPORT_DAY, SCORED_AT
from millrace.reports import (
    dashboard,
    delivery,
    executive,
    finance,
    planning,
    production,
    supply,
)
from millrace.risk.jobs import train_and_score
from millrace.risk.queries import scored_tables
from millrace.session import run_concurrently
from millrace.sources.warehouse import Warehouse


def executive_summary(
    spark: SparkSession, feed_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Return margin, on-time rate and OEE, each over its own lookback period."""
    return executive.executive_summary(LiveTables(spark, feed_dir), as_of)


def range_headlines(
    spark: SparkSession,
    feed_dir: str,
    start: date | None = RANGE_START,
    end: date | None = RANGE_END,
) -> DataFrame:
    """Return the average on-time rate, margin and lead time for a date range."""
    return executive.range_headlines(LiveTables(spark, feed_dir), start, end)


def kpi_scorecard(
    spark: SparkSession, feed_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Return each plant's headline KPIs as formatted labels, flagging margins below target."""
    return executive.kpi_scorecard(LiveTables(spark, feed_dir), as_of)


def plant_month_overview(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return metrics from all five KPI tables per plant and month."""
    return executive.plant_month_overview(LiveTables(spark, feed_dir))


def top_plants_oee(
    spark: SparkSession, feed_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Return the three plants with the highest OEE over the last 30 days."""
    return production.top_plants_oee(LiveTables(spark, feed_dir), as_of)


def lowest_oee_plants(
    spark: SparkSession, feed_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Return the ten plants with the lowest OEE over the last 30 days."""
    return production.lowest_oee_plants(LiveTables(spark, feed_dir), as_of)


def most_downtime(
    spark: SparkSession, feed_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Return the ten production lines with the most downtime over the last 30 days."""
    return production.most_downtime(LiveTables(spark, feed_dir), as_of)


def plant_oee_detail(
    spark: SparkSession,
    feed_dir: str,
    start: date | None = RANGE_START,
    end: date | None = RANGE_END,
) -> DataFrame:
    """Return daily OEE, downtime and throughput for a date range."""
    return production.plant_oee_detail(LiveTables(spark, feed_dir), start, end)


def plant_oee_by_program(
    spark: SparkSession,
    feed_dir: str,
    program: str = "EV",
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Return daily OEE metrics for one product program."""
    return production.plant_oee_by_program(
        LiveTables(spark, feed_dir), program, start, end
    )


def line_oee_by_quarter(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return OEE per line and quarter, split by weekday and weekend."""
    return production.line_oee_by_quarter(LiveTables(spark, feed_dir))


def line_reliability(
    spark: SparkSession, feed_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Return the stop count, MTBF and MTTR per line over the last 90 days."""
    return production.line_reliability(LiveTables(spark, feed_dir), as_of)


def on_time_detail(
    spark: SparkSession,
    feed_dir: str,
    start: date | None = RANGE_START,
    end: date | None = RANGE_END,
) -> DataFrame:
    """Return daily shipments and on-time rates for a date range."""
    return delivery.on_time_detail(LiveTables(spark, feed_dir), start, end)


def ev_on_time_this_month(
    spark: SparkSession, feed_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Return the current month's on-time rate for customers' electric vehicle (EV) programs."""
    return delivery.ev_on_time_this_month(LiveTables(spark, feed_dir), as_of)


def plants_missing_delivery_target(
    spark: SparkSession, feed_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Return plants with an on-time rate below 95% over the last 30 days."""
    return delivery.plants_missing_delivery_target(LiveTables(spark, feed_dir), as_of)


def on_time_monthly_by_customer(
    spark: SparkSession, feed_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Return the monthly on-time rate per customer over the last 180 days."""
    return delivery.on_time_monthly_by_customer(LiveTables(spark, feed_dir), as_of)


def carrier_delivery_by_month(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return shipments, on-time rate and transit time per carrier and month."""
    return delivery.carrier_delivery_by_month(LiveTables(spark, feed_dir))


def delivery_risk_by_plant(
    spark: SparkSession,
    feed_dir: str,
    as_of: date = REPORT_DAY,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Return each plant's 30-day average risk, training a model if no predictions exist."""
    return delivery.delivery_risk_by_plant(
        scored_tables(spark, feed_dir, warehouse), as_of
    )


def top_risk_shipments(
    spark: SparkSession, feed_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the 100 shipments most likely to be late, training a model if no predictions exist."""
    return delivery.top_risk_shipments(scored_tables(spark, feed_dir, warehouse))


def margin_detail(
    spark: SparkSession,
    feed_dir: str,
    start: date | None = RANGE_START,
    end: date | None = RANGE_END,
) -> DataFrame:
    """Return daily revenue, cost and margin for a date range."""
    return finance.margin_detail(LiveTables(spark, feed_dir), start, end)


def current_margin_by_plant(
    spark: SparkSession, feed_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Return margin per plant over the last 90 days, lowest first."""
    return finance.current_margin_by_plant(LiveTables(spark, feed_dir), as_of)


def margin_this_quarter(
    spark: SparkSession, feed_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Return margin per plant for the current quarter, highest first."""
    return finance.margin_this_quarter(LiveTables(spark, feed_dir), as_of)


def lowest_margin_programs(
    spark: SparkSession, feed_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Return the ten customer programs with the lowest margin in the current quarter."""
    return finance.lowest_margin_programs(LiveTables(spark, feed_dir), as_of)


def margin_ev_vs_adas(
    spark: SparkSession, feed_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Compare the margins of EV and driver assistance (ADAS) products over the last 90 days."""
    return finance.margin_ev_vs_adas(LiveTables(spark, feed_dir), as_of)


def inventory_detail(
    spark: SparkSession,
    feed_dir: str,
    start: date | None = RANGE_START,
    end: date | None = RANGE_END,
) -> DataFrame:
    """Return daily receipts, lead time and material availability for a date range."""
    return supply.inventory_detail(LiveTables(spark, feed_dir), start, end)


def lead_time_alert(
    spark: SparkSession, feed_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Return the ten slowest plant-supplier pairs that breach a lead time or availability limit."""
    return supply.lead_time_alert(LiveTables(spark, feed_dir), as_of)


def receipts_by_plant(
    spark: SparkSession, feed_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Return received quantity and average lead time per plant over the last 90 days."""
    return supply.receipts_by_plant(LiveTables(spark, feed_dir), as_of)


def worst_suppliers(
    spark: SparkSession, feed_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Return the ten suppliers with the lowest availability over the last 90 days."""
    return supply.worst_suppliers(LiveTables(spark, feed_dir), as_of)


def supplier_fill_rate(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return fill rate and lead time variability per supplier and month."""
    return supply.supplier_fill_rate(LiveTables(spark, feed_dir))


def utilization_this_month(
    spark: SparkSession, feed_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Return utilization per plant from the start of the current month."""
    return planning.utilization_this_month(LiveTables(spark, feed_dir), as_of)


def plants_over_capacity(
    spark: SparkSession, feed_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Return plants whose average planned utilization exceeds 100%, from 30 days ago onward."""
    return planning.plants_over_capacity(LiveTables(spark, feed_dir), as_of)


def demand_vs_capacity(
    spark: SparkSession, feed_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Return the top ten products by demand, with capacity, from the current quarter onward."""
    return planning.demand_vs_capacity(LiveTables(spark, feed_dir), as_of)


def demand_orders_shipments(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return forecast, ordered and shipped units and margin per plant, product and month."""
    return planning.demand_orders_shipments(LiveTables(spark, feed_dir))


def forecast_accuracy(
    spark: SparkSession, feed_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Return forecast error and bias against orders, per plant and completed month."""
    return planning.forecast_accuracy(LiveTables(spark, feed_dir), as_of)


def constrained_build_plan(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return daily build hours capped at capacity, and the excess hours carried forward."""
    return planning.constrained_build_plan(LiveTables(spark, feed_dir))


def kpi_snapshot(
    spark: SparkSession,
    feed_dir: str,
    as_of: date = REPORT_DAY,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Return the dashboard's four 90-day KPIs, training a model if no predictions exist."""
    return dashboard.kpi_snapshot(scored_tables(spark, feed_dir, warehouse), as_of)


def oee_by_plant(
    spark: SparkSession, feed_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Return the 15 plants with the lowest OEE over the last 90 days."""
    return dashboard.oee_by_plant(LiveTables(spark, feed_dir), as_of)


def on_time_by_plant(
    spark: SparkSession, feed_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Return the 15 plants with the lowest on-time rate over the last 90 days."""
    return dashboard.on_time_by_plant(LiveTables(spark, feed_dir), as_of)


def margin_by_plant(
    spark: SparkSession, feed_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Return the 15 plants with the lowest margin over the last 90 days."""
    return dashboard.margin_by_plant(LiveTables(spark, feed_dir), as_of)


def oee_trend(
    spark: SparkSession, feed_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Return daily OEE per plant over the last 90 days."""
    return dashboard.oee_trend(LiveTables(spark, feed_dir), as_of)


def on_time_trend(
    spark: SparkSession, feed_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Return the daily on-time rate per plant over the last 90 days."""
    return dashboard.on_time_trend(LiveTables(spark, feed_dir), as_of)


def filtered_oee(
    spark: SparkSession,
    feed_dir: str,
    as_of: date = REPORT_DAY,
    plant: str | None = None,
) -> DataFrame:
    """Return OEE and downtime over the last 90 days, optionally filtered by plant."""
    return dashboard.filtered_oee(LiveTables(spark, feed_dir), as_of, plant)


def filtered_on_time(
    spark: SparkSession,
    feed_dir: str,
    as_of: date = REPORT_DAY,
    plant: str | None = None,
) -> DataFrame:
    """Return 90-day on-time rates by customer and product family, optionally filtered by plant."""
    return dashboard.filtered_on_time(LiveTables(spark, feed_dir), as_of, plant)


def filtered_margin(
    spark: SparkSession,
    feed_dir: str,
    as_of: date = REPORT_DAY,
    plant: str | None = None,
) -> DataFrame:
    """Return margin and revenue over the last 90 days, optionally filtered by plant."""
    return dashboard.filtered_margin(LiveTables(spark, feed_dir), as_of, plant)


def dashboard_filter_lists(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the plant and product family options for the dashboard filters."""
    return dashboard.filter_lists(LiveTables(spark, feed_dir))


def dashboard_refresh(
    spark: SparkSession,
    feed_dir: str,
    warehouse: Warehouse | None = None,
    as_of: date = REPORT_DAY,
) -> DataFrame:
    """Write the dashboard's source tables, refresh its eleven datasets and return row counts."""
    warehouse = warehouse or Warehouse.temporary(spark)
    tables = LiveTables(spark, feed_dir)
    kpis = (gold.PLANT_OEE, gold.ON_TIME_DELIVERY, gold.PLANT_MARGIN)
    run_concurrently(
        spark,
        lambda: medallion.store_kpis(kpis, tables, warehouse),
        lambda: train_and_score(tables, warehouse, SCORED_AT),
    )
    dashboard.write_datasets(warehouse, warehouse, as_of)
    return dashboard.dataset_summary(warehouse)
