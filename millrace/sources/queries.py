"""Entry points that run the ingestion jobs against a landing directory.

Each writes its tables to ``warehouse`` (a temporary one by default) and returns a summary of them.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from millrace.presets import LANDED_AT
from millrace.sources import ingest
from millrace.sources.feed_folder import FeedFolder
from millrace.sources.warehouse import Warehouse


def bronze_ingest(
    spark: SparkSession,
    feed_dir: str,
    warehouse: Warehouse | None = None,
    loaded_at: datetime = LANDED_AT,
) -> DataFrame:
    """Ingest full extracts of the six feeds into bronze tables and return a per-table summary."""
    warehouse = warehouse or Warehouse.temporary(spark)
    ingest.ingest_extracts(FeedFolder(spark, feed_dir), warehouse, loaded_at)
    return ingest.landing_summary(warehouse)


def dimension_load(
    spark: SparkSession, feed_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Validate and load the six master tables and return a per-column summary."""
    warehouse = warehouse or Warehouse.temporary(spark)
    ingest.load_masters(FeedFolder(spark, feed_dir), warehouse)
    return ingest.master_summary(warehouse)
