"""Entry points that run the silver and KPI jobs on a directory of raw feeds.

Each writes its tables to ``warehouse`` (a temporary one by default) and reads back the result.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from millrace.plans import dictionary, gold, history, medallion
from millrace.plans.live import LiveTables
from millrace.presets import REPORT_DAY, SCORED_AT
from millrace.session import run_concurrently, map_concurrently
from millrace.sources import schemas
from millrace.sources.feed_folder import FeedFolder
from millrace.sources.warehouse import Warehouse


def medallion_refresh(
    spark: SparkSession, feed_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Refresh all silver and KPI tables and return the row count audit."""
    warehouse = warehouse or Warehouse.temporary(spark)
    return medallion.refresh_with_audit(FeedFolder(spark, feed_dir), warehouse)


def gold_rebuild(
    spark: SparkSession, feed_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the silver tables, run the fallback rebuild and return a monthly KPI summary."""
    warehouse = warehouse or Warehouse.temporary(spark)
    source = FeedFolder(spark, feed_dir)
    product_table = schemas.PRODUCT.table
    feeds = [kpi.feed for kpi in gold.DAILY_KPIS]
    run_concurrently(
        spark,
        lambda: warehouse.replace(product_table, source[product_table]),
        lambda: map_concurrently(
            spark, lambda feed: medallion.write_silver(feed, source, warehouse), feeds
        ),
    )
    medallion.rebuild_kpis(warehouse)
    return medallion.monthly_kpi_summary(warehouse)


def data_dictionary(
    spark: SparkSession, feed_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the silver and KPI tables, sync comments and list their columns from the catalog."""
    warehouse = warehouse or Warehouse.temporary(spark)
    medallion.refresh(FeedFolder(spark, feed_dir), warehouse)
    dictionary.sync_table_comments(warehouse)
    return dictionary.read_data_dictionary(warehouse)


def silver_machine_events(
    spark: SparkSession, feed_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Clean and write the machine events."""
    return _materialize_silver_table(schemas.MACHINE_EVENTS, spark, feed_dir, warehouse)


def silver_production_orders(
    spark: SparkSession, feed_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Clean and write the production orders."""
    return _materialize_silver_table(
        schemas.PRODUCTION_ORDERS, spark, feed_dir, warehouse
    )


def silver_shipments(
    spark: SparkSession, feed_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Clean and write the shipments."""
    return _materialize_silver_table(schemas.SHIPMENTS, spark, feed_dir, warehouse)


def silver_material_availability(
    spark: SparkSession, feed_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Clean and write the material receipts."""
    return _materialize_silver_table(
        schemas.MATERIAL_AVAILABILITY, spark, feed_dir, warehouse
    )


def silver_planner_forecasts(
    spark: SparkSession, feed_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Clean and write the demand and capacity plan."""
    return _materialize_silver_table(
        schemas.PLANNER_FORECASTS, spark, feed_dir, warehouse
    )


def silver_plant_pnl(
    spark: SparkSession, feed_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Clean and write the profit and loss postings."""
    return _materialize_silver_table(schemas.PLANT_PNL, spark, feed_dir, warehouse)


def production_order_history(
    spark: SparkSession, feed_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write every version of each order with its validity interval (SCD Type 2)."""
    warehouse = warehouse or Warehouse.temporary(spark)
    return history.write_history(
        schemas.PRODUCTION_ORDERS, FeedFolder(spark, feed_dir), warehouse
    )


def gold_plant_oee(
    spark: SparkSession, feed_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write daily OEE, downtime and output per plant, line and product."""
    return _materialize_kpi_table(gold.PLANT_OEE, spark, feed_dir, warehouse)


def gold_on_time_delivery(
    spark: SparkSession, feed_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the daily on-time rate per plant, customer and product family."""
    return _materialize_kpi_table(gold.ON_TIME_DELIVERY, spark, feed_dir, warehouse)


def gold_plant_margin(
    spark: SparkSession, feed_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write daily revenue, cost and margin per plant, product and customer."""
    return _materialize_kpi_table(gold.PLANT_MARGIN, spark, feed_dir, warehouse)


def gold_inventory_lead_time(
    spark: SparkSession, feed_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write daily receipts, lead time and material availability per plant and supplier."""
    return _materialize_kpi_table(gold.INVENTORY_LEAD_TIME, spark, feed_dir, warehouse)


def gold_capacity_utilization(
    spark: SparkSession, feed_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write daily demand, capacity and utilization per plant and product."""
    return _materialize_kpi_table(gold.CAPACITY_UTILIZATION, spark, feed_dir, warehouse)


def _materialize_silver_table(
    feed: schemas.Feed, spark: SparkSession, feed_dir: str, warehouse: Warehouse | None
) -> DataFrame:
    warehouse = warehouse or Warehouse.temporary(spark)
    counts = medallion.write_silver(feed, FeedFolder(spark, feed_dir), warehouse)
    medallion.record_rule_counts({feed.silver: counts}, warehouse)
    return warehouse[feed.silver]


def _materialize_kpi_table(
    kpi: gold.KpiTable, spark: SparkSession, feed_dir: str, warehouse: Warehouse | None
) -> DataFrame:
    warehouse = warehouse or Warehouse.temporary(spark)
    counts_by_table = medallion.store_kpis(
        [kpi], LiveTables(spark, feed_dir), warehouse
    )
    if kpi.rules:
        medallion.record_rule_counts(counts_by_table, warehouse)
    return warehouse[kpi.name]
