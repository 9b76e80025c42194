"""Full-refresh jobs for the silver and KPI tables, with row count auditing."""

from collections import ChainMap
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from millrace.functions.dates import period_column
from millrace.functions.names import alias_expressions
from millrace.operators.combine import aggregate, union_by_name
from millrace.operators.rules import (
    Rule,
    Tally,
    drop_invalid_rows,
    rule_count_aggregates,
)
from millrace.plans import silver
from millrace.plans.gold import DAILY_KPIS, KpiTable
from millrace.session import run_concurrently, map_concurrently, create_literal_df
from millrace.sources.schemas import FEEDS, PRODUCT, Feed, Tables
from millrace.sources.warehouse import Warehouse, cluster_by_date

RULE_COUNTS_TABLE = "quality_rule_counts"

# No metric view or report reads these columns, so the fallback rebuild omits them.
_EVENT_COUNTERS = ("downtime_events", "event_count")


def write_silver(feed: Feed, source: Tables, warehouse: Warehouse) -> Tally:
    """Overwrite a feed's silver table, collecting rule counts in the same pass.

    Each file is sorted by date, which enables data skipping on read without a second shuffle here.
    """
    latest_df = silver.survivors(feed, source[feed.bronze]).sortWithinPartitions("date")
    return _write_with_rule_counts(
        feed.silver, latest_df, silver.RULES[feed], warehouse
    )


def store_kpis(
    kpis: Sequence[KpiTable], source: Tables, warehouse: Warehouse
) -> dict[str, Tally]:
    """Overwrite KPI tables from the silver and master tables in ``source``; return rule counts."""

    def write_kpi_table(kpi: KpiTable) -> tuple[str, Tally]:
        return kpi.name, _write_kpi(kpi, source[kpi.feed.silver], source, warehouse)

    return dict(map_concurrently(warehouse.spark, write_kpi_table, kpis))


def record_rule_counts(
    counts_by_table: Mapping[str, Tally], warehouse: Warehouse
) -> None:
    """Overwrite the pass/fail counts for the given tables, preserving other tables' partitions."""
    rule_counts_df = create_literal_df(
        warehouse.spark,
        [
            (table, rule.name, rule.action, passed, counts.seen - passed)
            for table, counts in counts_by_table.items()
            for rule, passed in counts.passed.items()
        ],
        "table_name string, rule string, action string, passed bigint, failed bigint",
    )
    warehouse.replace_partitions(RULE_COUNTS_TABLE, rule_counts_df, "table_name")


def refresh(source: Tables, warehouse: Warehouse) -> dict[str, Tally]:
    """Rebuild all silver tables from the raw feeds, and all KPI tables from silver.

    Feeds are independent, so each KPI build starts as soon as its silver table is written.
    """

    def refresh_feed(feed: Feed) -> dict[str, Tally]:
        counts_by_table = {feed.silver: write_silver(feed, source, warehouse)}
        for kpi in DAILY_KPIS:
            if kpi.feed is feed:
                counts_by_table[kpi.name] = _write_kpi(
                    kpi, warehouse[feed.silver], source, warehouse
                )
        return counts_by_table

    counts_by_table = dict(
        ChainMap(*map_concurrently(warehouse.spark, refresh_feed, FEEDS))
    )
    record_rule_counts(counts_by_table, warehouse)
    return counts_by_table


def rebuild_kpis(warehouse: Warehouse) -> None:
    """Rebuild only the KPI tables from the existing silver tables (the fallback job)."""

    def rebuild_kpi(kpi: KpiTable) -> None:
        kpi_df = kpi.build(warehouse[kpi.feed.silver], warehouse)
        warehouse.replace_dated(kpi.name, kpi_df.drop(*_EVENT_COUNTERS))

    map_concurrently(warehouse.spark, rebuild_kpi, DAILY_KPIS)


def refresh_with_audit(source: Tables, warehouse: Warehouse) -> DataFrame:
    """Refresh and return the input, superseded, dropped, output and warned row counts per table.

    Each feed is opened once, so files arriving mid-run are neither processed nor counted. Raw rows
    are counted separately: an observation before a shuffle would double-count on a stage retry.
    """
    spark = warehouse.spark
    table_names = [PRODUCT.table, *(feed.bronze for feed in FEEDS)]
    snapshot = dict(
        zip(table_names, map_concurrently(spark, source.__getitem__, table_names))
    )
    counts_by_table, *input_counts = run_concurrently(
        spark,
        lambda: refresh(snapshot, warehouse),
        *(snapshot[feed.bronze].count for feed in FEEDS),
    )
    audit_rows = []
    for feed, input_rows in zip(FEEDS, input_counts):
        counts = counts_by_table[feed.silver]
        superseded = input_rows - counts.seen
        dropped = counts.seen - counts.kept
        audit_rows.append(
            (feed.silver, input_rows, superseded, dropped, counts.kept, counts.warned)
        )
    for kpi in DAILY_KPIS:
        counts = counts_by_table[kpi.name]
        audit_rows.append(
            (
                kpi.name,
                counts_by_table[kpi.feed.silver].kept,
                0,
                0,
                counts.kept,
                counts.warned,
            )
        )
    return create_literal_df(
        spark,
        audit_rows,
        "table_name string, input_rows bigint, superseded_rows bigint, dropped_rows bigint,"
        " output_rows bigint, warned_rows bigint",
    )


def monthly_kpi_summary(tables: Tables) -> DataFrame:
    """Return the column count, row count and mean headline metric per KPI table and month."""

    def summarize_kpi(kpi: KpiTable) -> DataFrame:
        kpi_df = tables[kpi.name]
        agg_exprs = {"row_count": "count(1)", "kpi_mean": f"avg({kpi.headline})"}
        return aggregate(
            kpi_df, [F.expr(period_column("month"))], agg_exprs
        ).selectExpr(
            f"'{kpi.name}' AS table_name",
            "month",
            f"{len(kpi_df.columns)} AS column_count",
            *agg_exprs,
        )

    return union_by_name(map(summarize_kpi, DAILY_KPIS))


def _write_kpi(
    kpi: KpiTable, fact_df: DataFrame, masters: Tables, warehouse: Warehouse
) -> Tally:
    return _write_with_rule_counts(
        kpi.name, cluster_by_date(kpi.build(fact_df, masters)), kpi.rules, warehouse
    )


def _write_with_rule_counts(
    name: str, df: DataFrame, rules: Sequence[Rule], warehouse: Warehouse
) -> Tally:
    """Write valid rows, observing rule counts in the write tasks so retries count only once."""
    observation = Observation()
    observed_df = df.observe(
        observation, *map(F.expr, alias_expressions(rule_count_aggregates(rules)))
    )
    warehouse.replace(name, drop_invalid_rows(observed_df, rules))
    return Tally.read(rules, observation.get)
