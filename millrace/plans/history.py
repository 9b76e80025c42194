"""SCD Type 2 history of feed records, for point-in-time queries as of any load."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.rules import drop_invalid_rows
from millrace.operators.versions import get_latest_records
from millrace.plans import silver
from millrace.sources.schemas import INGESTED_AT, Feed, Tables
from millrace.sources.warehouse import Warehouse


def history_table_name(feed: Feed) -> str:
    """Return the name of a feed's history table."""
    return f"history_{feed.name}"


def build_scd2_history(feed: Feed, bronze_df: DataFrame) -> DataFrame:
    """Build SCD Type 2 history with one row per interval in which a record was unchanged.

    ``valid_from`` is inclusive; ``valid_to`` is exclusive and null for the current version.
    Versions that fail a ``DROP`` rule are omitted, leaving a gap. Each load is deduplicated first,
    so the windows process at most one row per key and load.
    """
    key, *value_cols = feed.business_columns
    typed_df = silver.cast_int_columns(
        feed, bronze_df.select(key, *value_cols, INGESTED_AT)
    )
    window = f"OVER (PARTITION BY {key} ORDER BY valid_from)"
    value_struct = f"struct({', '.join(value_cols)})"
    deduped_df = get_latest_records(typed_df, [key, INGESTED_AT], INGESTED_AT)
    changes_df = (
        deduped_df.withColumnRenamed(INGESTED_AT, "valid_from")
        .selectExpr(
            "*", f"{value_struct} <=> lag({value_struct}) {window} AS is_repeat"
        )
        .filter("NOT is_repeat")
    )
    history_df = changes_df.selectExpr(
        key, "valid_from", f"lead(valid_from) {window} AS valid_to", *value_cols
    )
    return drop_invalid_rows(history_df, silver.RULES[feed])


def write_history(feed: Feed, source: Tables, warehouse: Warehouse) -> DataFrame:
    """Overwrite a feed's history table and return it."""
    history_df = build_scd2_history(feed, source[feed.bronze]).sortWithinPartitions(
        "valid_from"
    )
    warehouse.replace(history_table_name(feed), history_df)
    return warehouse[history_table_name(feed)]


def as_of(history_df: DataFrame, as_of: datetime) -> DataFrame:
    """Return the silver records in effect at ``as_of``, including loads at that timestamp."""
    is_expired = F.coalesce(F.col("valid_to") <= as_of, F.lit(False))
    return history_df.filter((F.col("valid_from") <= as_of) & ~is_expired).drop(
        "valid_from", "valid_to"
    )
