"""Pass/fail counts and record-level violations for the data quality rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.combine import union_by_name
from millrace.operators.rules import (
    DROP,
    all_rules_condition,
    drop_invalid_rows,
    explode_failed_rules,
    rule_counts,
)
from millrace.plans import silver
from millrace.plans.gold import DAILY_KPIS
from millrace.scratch import materialize
from millrace.session import map_concurrently
from millrace.sources.schemas import BATCH_ID, FEEDS, Feed, Tables
from millrace.sources.warehouse import Warehouse


def rule_report(tables: Tables) -> DataFrame:
    """Return pass/fail row counts for every rule on the silver and KPI tables.

    Silver rules are evaluated after deduplication and before invalid rows are dropped.
    """
    counts_by_table = {}
    for feed in FEEDS:
        latest_df = silver.survivors(feed, tables[feed.bronze].drop(BATCH_ID))
        counts_by_table[feed.silver] = rule_counts(latest_df, silver.RULES[feed])
        for kpi in DAILY_KPIS:
            if kpi.feed is feed and kpi.rules:
                kpi_df = kpi.build(
                    drop_invalid_rows(latest_df, silver.RULES[feed]), tables
                )
                counts_by_table[kpi.name] = rule_counts(kpi_df, kpi.rules)
    return union_by_name(
        df.selectExpr(f"'{name}' AS table_name", "*")
        for name, df in counts_by_table.items()
    )


def quarantine_table_name(feed: Feed) -> str:
    """Return the name of the table that holds a feed's dropped records."""
    return f"quarantine_{feed.name}"


def quarantine_and_list_violations(tables: Tables, warehouse: Warehouse) -> DataFrame:
    """Quarantine each feed's dropped records and return one row per record and failed rule.

    Failing records are materialized and reused for both outputs, so each feed is shuffled once.
    """

    def process_feed(feed: Feed) -> DataFrame:
        rules = silver.RULES[feed]
        latest_df = silver.survivors(feed, tables[feed.bronze])
        failed_df = materialize(latest_df.filter(f"NOT {all_rules_condition(rules)}"))
        warehouse.replace(
            quarantine_table_name(feed),
            failed_df.filter(f"NOT {all_rules_condition(rules, DROP)}"),
        )
        return failed_df.select(
            F.lit(feed.silver).alias("table_name"),
            F.col(feed.key).alias("record_key"),
            explode_failed_rules(rules),
            "plant_id",
            "date",
            F.col(BATCH_ID).alias("source_batch_id"),
        )

    return union_by_name(map_concurrently(warehouse.spark, process_feed, FEEDS))
