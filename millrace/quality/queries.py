"""Entry points that run the data quality reports on a directory of raw feeds."""

from pyspark.sql import DataFrame, SparkSession

from millrace.plans.live import LiveTables
from millrace.quality import coverage, lineage, orphans, violations
from millrace.sources.feed_folder import FeedFolder
from millrace.sources.warehouse import Warehouse


def quality_report(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return pass/fail row counts for each of the 21 quality rules."""
    return violations.rule_report(LiveTables(spark, feed_dir))


def rule_violations(
    spark: SparkSession, feed_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """List every record that violates a rule and write dropped records to quarantine tables."""
    warehouse = warehouse or Warehouse.temporary(spark)
    return violations.quarantine_and_list_violations(
        FeedFolder(spark, feed_dir), warehouse
    )


def orphan_key_report(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Count silver rows whose plant, product, line or partner is missing from the master tables."""
    return orphans.orphan_report(LiveTables(spark, feed_dir, ids_only=True))


def batch_lineage_report(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Count the current, dropped and superseded rows in each ingestion batch."""
    return lineage.lineage_report(LiveTables(spark, feed_dir))


def calendar_coverage(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Count each feed's silver records per calendar day to detect missing and mistyped dates."""
    return coverage.coverage_report(LiveTables(spark, feed_dir, ids_only=True))
