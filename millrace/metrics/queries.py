"""Predefined metric view queries over a directory of raw feeds."""

from pyspark.sql import DataFrame, SparkSession

from millrace.metrics import publish
from millrace.metrics.measure import measure, measure_at_grains
from millrace.metrics.views import DELIVERY_RISK, MARGIN, OEE, ON_TIME
from millrace.plans import gold, medallion
from millrace.plans.live import LiveTables
from millrace.risk.queries import scored_tables
from millrace.sources.schemas import CUSTOMER, PLANT, PRODUCT
from millrace.sources.warehouse import Warehouse


def mv_plant_oee(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return OEE, downtime and throughput overall and by plant, week, work center and product."""
    measures = {
        "oee_pct": "OEE %",
        "availability_pct": "Availability %",
        "downtime_min": "Downtime min",
        "throughput_qty": "Throughput qty",
    }
    grains = {
        "plant": ["plant_id"],
        "plant_week": ["plant_id", "week"],
        "work_center": ["plant_id", "work_center_id"],
        "product": ["product_id"],
    }
    return measure_at_grains(LiveTables(spark, feed_dir), OEE, measures, grains)


def mv_on_time_delivery(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return on-time rate and shipments overall, by plant, by customer and family, and by day."""
    measures = {
        "on_time_pct": "On-time %",
        "total_shipments": "Total shipments",
        "on_time_count": "On-time count",
    }
    grains = {
        "plant": ["plant_id"],
        "customer_family": ["customer_id", "product_family"],
        "date": ["date"],
    }
    return measure_at_grains(LiveTables(spark, feed_dir), ON_TIME, measures, grains)


def mv_plant_margin(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return margin, revenue and cost overall, by plant, by product and customer, and by day."""
    measures = {"margin_pct": "Margin %", "revenue": "Revenue", "cost": "Cost"}
    grains = {
        "plant": ["plant_id"],
        "product_customer": ["product_id", "customer_id"],
        "date": ["date"],
    }
    return measure_at_grains(LiveTables(spark, feed_dir), MARGIN, measures, grains)


def mv_delivery_risk(
    spark: SparkSession, feed_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Aggregate stored or fresh risk scores overall, by plant, and by plant, customer and day."""
    measures = {
        "shipments_scored": "Shipments scored",
        "avg_late_prob": "Avg late probability",
        "high_risk_count": "High-risk count",
    }
    grains = {
        "plant": ["plant_id"],
        "plant_customer_date": ["plant_id", "customer_id", "date"],
    }
    tables = scored_tables(spark, feed_dir, warehouse)
    return measure_at_grains(tables, DELIVERY_RISK, measures, grains)


def measure_any_grain(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return EV and ADAS product margins by region, product family, customer program and quarter."""
    return measure(
        LiveTables(spark, feed_dir),
        MARGIN,
        {"margin_pct": "Margin %", "revenue": "Revenue", "cost": "Cost"},
        by=["region", "product_family", "program_name", "quarter"],
        masters={
            PRODUCT: "program_type IN ('EV', 'ADAS')",
            PLANT: None,
            CUSTOMER: None,
        },
    )


def publish_metric_views(
    spark: SparkSession, feed_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the three source KPI tables, publish views whose source exists, and return a report."""
    warehouse = warehouse or Warehouse.temporary(spark)
    sources = (gold.PLANT_OEE, gold.ON_TIME_DELIVERY, gold.PLANT_MARGIN)
    medallion.store_kpis(sources, LiveTables(spark, feed_dir), warehouse)
    return publish.publication_report(warehouse, publish.publish_views(warehouse))
