"""Silver tables: typed, deduplicated by key and validated against the data quality rules."""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from millrace.operators.rules import DROP, Rule, drop_invalid_rows
from millrace.operators.versions import (
    cast_columns,
    get_latest_records,
    get_latest_records_before,
)
from millrace.sources.schemas import (
    INGESTED_AT,
    MACHINE_EVENTS,
    MATERIAL_AVAILABILITY,
    PLANNER_FORECASTS,
    PLANT_PNL,
    PRODUCTION_ORDERS,
    SHIPMENTS,
    Feed,
)

# Every KPI has a daily grain, so records without a date are dropped. All other rules only warn.
_SHARED_RULES = (
    Rule("valid_plant_id", "plant_id IS NOT NULL"),
    Rule("valid_date", "date IS NOT NULL", DROP),
)

# Data quality rules for each silver table. Pass/fail counts are reported under the rule names.
RULES = {
    MACHINE_EVENTS: (*_SHARED_RULES, Rule("valid_event_ts", "event_ts IS NOT NULL")),
    PRODUCTION_ORDERS: (
        *_SHARED_RULES,
        Rule("valid_order_id", "order_id IS NOT NULL"),
        Rule("order_qty_non_neg", "order_qty >= 0"),
    ),
    SHIPMENTS: (
        *_SHARED_RULES,
        Rule("valid_shipment_id", "shipment_id IS NOT NULL"),
        Rule("qty_non_neg", "qty >= 0"),
    ),
    MATERIAL_AVAILABILITY: (
        *_SHARED_RULES,
        Rule("lead_time_non_neg", "lead_time_days >= 0"),
    ),
    PLANNER_FORECASTS: (*_SHARED_RULES, Rule("demand_non_neg", "demand_qty >= 0")),
    PLANT_PNL: (
        *_SHARED_RULES,
        Rule("margin_reasonable", "margin_pct BETWEEN -100 AND 100"),
    ),
}


def cast_int_columns(feed: Feed, bronze_df: DataFrame) -> DataFrame:
    """Cast bigint columns to int. Values that overflow are sentinels and become null."""
    bigint_columns = [
        name for name, data_type in feed.columns.items() if data_type == "bigint"
    ]
    return cast_columns(bronze_df, dict.fromkeys(bigint_columns, "int"))


def survivors(feed: Feed, bronze_df: DataFrame) -> DataFrame:
    """Deduplicate to the latest ingested record per key, without applying quality rules."""
    return get_latest_records(
        cast_int_columns(feed, bronze_df), [feed.key], INGESTED_AT
    )


def build_silver(feed: Feed, bronze_df: DataFrame) -> DataFrame:
    """Build the silver table. If a rule drops a key's latest record, no older one replaces it."""
    return drop_invalid_rows(survivors(feed, bronze_df), RULES[feed])


def build_silver_snapshots(
    feed: Feed,
    bronze_df: DataFrame,
    cutoffs: Sequence[datetime | None],
    materialize_fn: Callable[[DataFrame], DataFrame],
) -> list[DataFrame]:
    """Build a snapshot from the rows ingested before each cutoff (None for all) in one shuffle."""
    snapshots = get_latest_records_before(
        cast_int_columns(feed, bronze_df),
        [feed.key],
        INGESTED_AT,
        cutoffs,
        materialize_fn,
    )
    return [drop_invalid_rows(df, RULES[feed]) for df in snapshots]
