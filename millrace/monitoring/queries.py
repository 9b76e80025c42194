"""Entry points for running alerts, profiles and drift reports on a directory of raw feeds."""

from collections.abc import Mapping, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.dates import start_of_day
from millrace.monitoring import alerts, drift, profiles
from millrace.plans import medallion
from millrace.plans.gold import DAILY_KPIS
from millrace.plans.live import LiveTables, live_tables_before
from millrace.presets import BASELINE_CUTOFF, EARLIER_PROFILE_DAYS, REPORT_DAY
from millrace.risk.queries import scored_tables
from millrace.scratch import materialize
from millrace.session import map_concurrently
from millrace.sources.warehouse import Warehouse


def margin_breaches(
    spark: SparkSession, feed_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Return plant, product and customer groups under 8 percent margin in the last 30 days."""
    return alerts.breaches(LiveTables(spark, feed_dir), alerts.LOW_MARGIN, as_of)


def on_time_breaches(
    spark: SparkSession, feed_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Return plant and customer pairs under 95 percent on-time delivery in the last 30 days."""
    return alerts.breaches(LiveTables(spark, feed_dir), alerts.LATE_DELIVERY, as_of)


def oee_breaches(
    spark: SparkSession, feed_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Return production lines under 75 percent OEE in the last 30 days."""
    return alerts.breaches(LiveTables(spark, feed_dir), alerts.LOW_OEE, as_of)


def kpi_breach_summary(
    spark: SparkSession,
    feed_dir: str,
    warehouse: Warehouse | None = None,
    as_of: date = REPORT_DAY,
    thresholds: Mapping[str, float] | None = None,
    links: alerts.Links = alerts.DEFAULT_LINKS,
) -> DataFrame:
    """Run the alert job: write the number of groups breaching each KPI, with a follow-up link."""
    warehouse = warehouse or Warehouse.temporary(spark)
    alerts.store_alerts(
        LiveTables(spark, feed_dir), warehouse, as_of, thresholds, links
    )
    return warehouse[alerts.ALERTS_TABLE]


def monitor_profiles(
    spark: SparkSession,
    feed_dir: str,
    warehouse: Warehouse | None = None,
    as_of: date = REPORT_DAY,
) -> DataFrame:
    """Write the KPI tables, then an exact profile of the monitored tables as a daily snapshot."""
    warehouse = warehouse or Warehouse.temporary(spark)
    medallion.store_kpis(DAILY_KPIS, LiveTables(spark, feed_dir), warehouse)
    profiles.store_profiles(warehouse, as_of.isoformat())
    return profiles.read_profile(warehouse, as_of.isoformat())


def profile_changes(
    spark: SparkSession,
    feed_dir: str,
    warehouse: Warehouse | None = None,
    earlier_days: Sequence[date] = EARLIER_PROFILE_DAYS,
    as_of: date = REPORT_DAY,
) -> DataFrame:
    """Refresh and profile the KPI tables as of each date, and return the per-column changes."""
    warehouse = warehouse or Warehouse.temporary(spark)
    cutoffs = {day.isoformat(): start_of_day(day) for day in sorted(earlier_days)}
    cutoffs[as_of.isoformat()] = None
    feeds = {kpi.feed for kpi in DAILY_KPIS}
    with live_tables_before(
        spark, feed_dir, feeds, list(cutoffs.values())
    ) as snapshots:
        for snapshot_id, tables in zip(cutoffs, snapshots):
            medallion.store_kpis(DAILY_KPIS, tables, warehouse)
            profiles.profile_and_compare(warehouse, snapshot_id)
    changes_df = warehouse[profiles.CHANGES_TABLE].filter(
        F.col("snapshot_id").isin(*cutoffs)
    )
    return changes_df.selectExpr("snapshot_id", "* EXCEPT (snapshot_id)")


def approximate_profiles(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Profile every KPI column cheaply, using approximate distinct counts and quartiles."""
    tables = LiveTables(spark, feed_dir)
    return profiles.approximate_profile(
        {kpi.name: tables[kpi.name] for kpi in DAILY_KPIS}
    )


def weekly_kpi_profiles(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the weekly mean and 5th, 50th and 95th percentiles of each headline KPI."""
    return profiles.weekly_profiles(LiveTables(spark, feed_dir))


def numeric_drift(
    spark: SparkSession, feed_dir: str, cutoff: datetime = BASELINE_CUTOFF
) -> DataFrame:
    """Measure drift in each numeric KPI column against the baseline loaded before ``cutoff``."""
    return drift.numeric_drift(*_materialize_snapshots(spark, feed_dir, cutoff))


def category_drift(
    spark: SparkSession, feed_dir: str, cutoff: datetime = BASELINE_CUTOFF
) -> DataFrame:
    """Measure drift in the KPI tables' ID and product family distributions since ``cutoff``."""
    return drift.category_drift(*_materialize_snapshots(spark, feed_dir, cutoff))


def _materialize_snapshots(
    spark: SparkSession, feed_dir: str, cutoff: datetime
) -> list[dict[str, DataFrame]]:
    """Materialize the pre-cutoff and current KPI tables, since drift detection reads them twice."""
    names = [kpi.name for kpi in DAILY_KPIS]

    def build_snapshot(loaded_before: datetime | None) -> dict[str, DataFrame]:
        tables = LiveTables(spark, feed_dir, loaded_before)
        return dict(
            zip(
                names,
                map_concurrently(spark, lambda name: materialize(tables[name]), names),
            )
        )

    return map_concurrently(spark, build_snapshot, [cutoff, None])
