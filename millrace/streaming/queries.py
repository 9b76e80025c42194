"""Ready-to-run incremental and streaming jobs over a directory of raw feeds.

Each job stores its tables in ``warehouse``, or in a temporary one by default. A stream runs until
it has consumed the whole feed, then its resulting table is returned. When called again with the
same warehouse, a job resumes where it stopped and processes only new data.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from millrace.monitoring.alerts import LOW_OEE
from millrace.plans import gold
from millrace.plans.live import LiveTables
from millrace.presets import BASELINE_CUTOFF, REPORT_DAY
from millrace.risk import jobs
from millrace.risk.predictions import PREDICTIONS_TABLE
from millrace.sources.feed_folder import FeedFolder
from millrace.sources.schemas import (
    INGESTED_AT,
    MACHINE_EVENTS,
    PRODUCTION_ORDERS,
    SHIPMENTS,
    Feed,
)
from millrace.sources.warehouse import Warehouse
from millrace.streaming import upkeep
from millrace.streaming.loads import apply_new_loads
from millrace.streaming.streams import start_stream


def silver_incremental_upsert(
    spark: SparkSession,
    feed_dir: str,
    warehouse: Warehouse | None = None,
    cutoff: datetime = BASELINE_CUTOFF,
) -> DataFrame:
    """Load orders ingested before ``cutoff``, upsert the rest, and return the action per order."""
    feed = PRODUCTION_ORDERS
    warehouse = warehouse or Warehouse.temporary(spark)
    old_df, new_df = _load_before_and_after_cutoff(
        feed, feed_dir, cutoff, warehouse, feed.silver
    )
    return _join_snapshots(old_df, new_df, [feed.key]).selectExpr(
        feed.key,
        "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete'"
        f" WHEN old.{INGESTED_AT} != new.{INGESTED_AT} THEN 'update' ELSE 'keep' END AS action",
        *(
            f"new.{name}"
            for name in ("plant_id", "date", "order_qty", "status", INGESTED_AT)
        ),
    )


def gold_incremental_refresh(
    spark: SparkSession,
    feed_dir: str,
    warehouse: Warehouse | None = None,
    cutoff: datetime = BASELINE_CUTOFF,
) -> DataFrame:
    """Store the margins as of ``cutoff``, apply later postings, and compare the two snapshots."""
    kpi = gold.PLANT_MARGIN
    warehouse = warehouse or Warehouse.temporary(spark)
    updater = upkeep.make_kpi_updater(kpi, warehouse, FeedFolder(spark, feed_dir))
    old_df, new_df = _load_before_and_after_cutoff(
        kpi.feed, feed_dir, cutoff, warehouse, kpi.name, [updater]
    )
    return _join_snapshots(old_df, new_df, kpi.keys).selectExpr(
        *kpi.keys,
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'both' END"
        " AS presence",
        "old.revenue AS old_revenue",
        *(f"new.{name}" for name in ("revenue", "cost", "margin_pct")),
    )


def stream_silver_machine_events(
    spark: SparkSession, feed_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream machine events into the silver table, deduplicating and applying corrections."""
    warehouse = warehouse or Warehouse.temporary(spark)
    start_stream(
        MACHINE_EVENTS, FeedFolder(spark, feed_dir), warehouse
    ).awaitTermination()
    return warehouse[MACHINE_EVENTS.silver]


def stream_plant_oee(
    spark: SparkSession, feed_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Incrementally update daily OEE, retracting values superseded by corrections."""
    return _stream_kpi(gold.PLANT_OEE, spark, feed_dir, warehouse)


def stream_hourly_downtime(
    spark: SparkSession, feed_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Incrementally update each plant's downtime and output per event-time hour."""
    return _stream_kpi(gold.HOURLY_DOWNTIME, spark, feed_dir, warehouse)


def stream_on_time_delivery(
    spark: SparkSession, feed_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Update the daily on-time rate as shipments are dispatched, delivered and corrected."""
    return _stream_kpi(gold.ON_TIME_DELIVERY, spark, feed_dir, warehouse)


def stream_oee_breaches(
    spark: SparkSession,
    feed_dir: str,
    warehouse: Warehouse | None = None,
    as_of: date = REPORT_DAY,
) -> DataFrame:
    """Raise and clear low-OEE alerts per production line, and return those still open."""
    folder = FeedFolder(spark, feed_dir)
    warehouse = warehouse or Warehouse.temporary(spark)
    updaters = [
        upkeep.make_kpi_updater(gold.PLANT_OEE, warehouse, folder),
        upkeep.make_alert_updater(LOW_OEE, warehouse, as_of),
    ]
    start_stream(MACHINE_EVENTS, folder, warehouse, updaters).awaitTermination()
    return warehouse[upkeep.open_alerts_table_name(LOW_OEE)]


def _stream_kpi(
    kpi: gold.KpiTable, spark: SparkSession, feed_dir: str, warehouse: Warehouse | None
) -> DataFrame:
    folder = FeedFolder(spark, feed_dir)
    warehouse = warehouse or Warehouse.temporary(spark)
    updater = upkeep.make_kpi_updater(kpi, warehouse, folder)
    start_stream(kpi.feed, folder, warehouse, [updater]).awaitTermination()
    return warehouse[kpi.name]


def _load_before_and_after_cutoff(
    feed: Feed,
    feed_dir: str,
    cutoff: datetime,
    warehouse: Warehouse,
    table_name: str,
    updaters: Sequence[upkeep.Follower] = (),
) -> tuple[DataFrame, DataFrame]:
    """Return snapshots of a table after applying the loads before ``cutoff``, and after all loads.

    The baseline snapshot is stored separately so that it stays the same when the job is resumed.
    """
    folder = FeedFolder(warehouse.spark, feed_dir)
    baseline_table = f"baseline_{table_name}"
    if baseline_table not in warehouse:
        apply_new_loads(feed, folder, warehouse, updaters, loaded_before=cutoff)
        warehouse.replace(baseline_table, warehouse[table_name])
    apply_new_loads(feed, folder, warehouse, updaters)
    return warehouse[baseline_table], warehouse[table_name]


def _join_snapshots(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Full outer join two snapshots on ``keys`` (null-safe) into ``old`` and ``new`` structs."""
    key_expr = f"struct({', '.join(keys)}) AS key"
    before_df = old_df.selectExpr(key_expr, "struct(*) AS old")
    after_df = new_df.selectExpr(key_expr, "struct(*) AS new")
    return before_df.join(after_df, "key", "full").select("key.*", "old", "new")
