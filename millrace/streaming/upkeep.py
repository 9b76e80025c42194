"""One incremental step: upsert raw rows into the silver table, then update downstream tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType

from millrace.functions.names import alias_expressions
from millrace.monitoring.alerts import WINDOW_DAYS, Alert, breaches
from millrace.operators.combine import aggregate
from millrace.operators.rules import DROP, all_rules_condition
from millrace.operators.versions import get_latest_records
from millrace.plans import silver
from millrace.plans.gold import DAILY_KPIS, KpiTable
from millrace.risk.features import (
    build_plant_day_features,
    build_shipment_features,
    join_plant_day_features,
)
from millrace.risk.model import RiskModel
from millrace.risk.predictions import PREDICTIONS_TABLE, SCORE_COLUMNS
from millrace.scratch import materialized
from millrace.sources.schemas import INGESTED_AT, SHIPMENTS, Feed, Tables
from millrace.sources.warehouse import Warehouse
from millrace.streaming.days import Days, collect_distinct_days
from millrace.streaming.keyed_table import SIGN, KeyedTable


@dataclass(frozen=True)
class Follower:
    """Callbacks that maintain a table derived from a silver table.

    ``update`` advances the table to a given step. ``annotate`` adds hidden columns to silver rows
    on write, preserving any values the updater needs when a row is later retracted.
    """

    update: Callable[[int], None]
    annotate: Callable[[DataFrame], DataFrame] = lambda df: df


def keyed_silver_table(feed: Feed, warehouse: Warehouse) -> KeyedTable:
    """Return a feed's silver table. Invalid latest rows are kept hidden to block older versions."""
    valid_condition = all_rules_condition(silver.RULES[feed], DROP)
    return KeyedTable(
        warehouse,
        feed.silver,
        [feed.key],
        list(feed.columns),
        valid_condition,
        day="date",
        change_day=True,
    )


def keyed_kpi_table(kpi: KpiTable, warehouse: Warehouse) -> KeyedTable:
    """Return the incrementally maintained table for a KPI."""
    return KeyedTable(warehouse, kpi.name, kpi.keys, kpi.columns, day=kpi.day)


def open_alerts_table_name(alert: Alert) -> str:
    """Return the name of the table listing the groups that currently breach an alert."""
    return f"alerts_open_{alert.kpi}"


def apply_step(
    feed: Feed,
    warehouse: Warehouse,
    followers: Sequence[Follower],
    raw: DataFrame,
    step: int,
) -> None:
    """Upsert the latest record per key into silver, then run the downstream updaters in order.

    The record selected for a key does not depend on arrival order, so neither does any table.
    """

    def deduplicate_and_annotate(versions_df: DataFrame) -> DataFrame:
        latest_df = get_latest_records(versions_df, [feed.key], INGESTED_AT)
        for updater in followers:
            latest_df = updater.annotate(latest_df)
        return latest_df

    keyed_silver_table(feed, warehouse).merge(
        step, silver.cast_int_columns(feed, raw), deduplicate_and_annotate
    )
    for updater in followers:
        updater.update(step)


def make_kpi_updater(
    kpi: KpiTable, warehouse: Warehouse, master_tables: Tables
) -> Follower:
    """Create an updater that refreshes the affected groups of a KPI table and deletes empty ones.

    Integer sums are updated by applying deltas. Groups with floating-point sums are recomputed
    instead, since retracting an incorrect amount would leave its rounding error behind.

    Master data lookups are stored with each record, so a retraction applies to the record's
    original group even if the master data has since changed.
    """
    silver_table = keyed_silver_table(kpi.feed, warehouse)
    kpi_table = keyed_kpi_table(kpi, warehouse)

    def update(step: int) -> None:
        changes_df = silver_table.changes(step)
        if _has_only_integer_sums(kpi, changes_df):
            kpi_table.merge(
                step,
                _compute_deltas(kpi, changes_df),
                lambda df: _aggregate_deltas(kpi, df),
            )
        elif step == 0:
            kpi_table.replace(step, kpi.summarise(changes_df))
        else:
            with materialized(
                changes_df.select(*kpi.keys).distinct()
            ) as affected_keys_df:
                facts_df = silver_table.rows(step, among=affected_keys_df).filter(
                    silver_table.visible
                )
                kpi_table.replace(step, kpi.summarise(facts_df), among=affected_keys_df)

    if lookup := kpi.look_up:
        return Follower(
            update, lambda df: lookup.add_to(df, master_tables[lookup.master.table])
        )
    return Follower(update)


def make_alert_updater(
    alert: Alert, warehouse: Warehouse, as_of: date | None = None
) -> Follower:
    """Create an updater that raises and clears alerts. It must run after its KPI table's updater.

    It reads only the alert's 30-day window of the KPI table, but all groups within it, because an
    alert also clears when its breaching days fall out of the window. Without ``as_of``, the window
    is relative to the current date.
    """
    columns = [*alert.grain, alert.column]
    alerts_table = KeyedTable(
        warehouse, open_alerts_table_name(alert), alert.grain, columns
    )
    kpi_table = keyed_kpi_table(
        next(kpi for kpi in DAILY_KPIS if kpi.name == alert.view.source), warehouse
    )

    def update(step: int) -> None:
        report_date = as_of or date.today()
        recent_df = kpi_table.rows(
            step, days=Days(since=report_date - timedelta(days=WINDOW_DAYS))
        )
        alerts_table.replace(
            step, breaches({kpi_table.name: recent_df}, alert, report_date)
        )

    return Follower(update)


def make_risk_updater(
    model: RiskModel, load_tables: Callable[[], Tables], warehouse: Warehouse
) -> Follower:
    """Create an updater that scores new or corrected shipments and drops scores of deleted ones.

    Every step calls ``load_tables`` for the current silver orders, receipts and plans, and uses
    them to build the plant-day features for its shipments' dates.
    """
    shipments_table = keyed_silver_table(SHIPMENTS, warehouse)
    predictions_table = KeyedTable(
        warehouse,
        PREDICTIONS_TABLE,
        [SHIPMENTS.key],
        SCORE_COLUMNS,
        day="date",
        change_day=True,
    )

    def update(step: int) -> None:
        changes_df = shipments_table.changes(step)
        features_df = build_shipment_features(changes_df.filter(f"{SIGN} = 1"))
        plant_day_df = build_plant_day_features(load_tables()).filter(
            collect_distinct_days(features_df).holds("date")
        )
        with materialized(plant_day_df) as materialized_df:
            scores_df = model.score(
                join_plant_day_features(features_df, materialized_df)
            ).selectExpr(*SCORE_COLUMNS)
            predictions_table.replace(
                step, scores_df, among=changes_df.select(SHIPMENTS.key, "date")
            )

    return Follower(update)


def _has_only_integer_sums(kpi: KpiTable, df: DataFrame) -> bool:
    schema = df.selectExpr(*alias_expressions(kpi.sums)).schema
    return not kpi.means and all(
        isinstance(field.dataType, IntegralType) for field in schema
    )


def _compute_deltas(kpi: KpiTable, changes_df: DataFrame) -> DataFrame:
    """Return each change's delta to its group's sums, non-null counts and row count."""
    delta_exprs = {"_rows": f"bigint({SIGN})"}
    for name, expr in kpi.sums.items():
        delta_exprs[name] = f"bigint({SIGN}) * ({expr})"
        delta_exprs[f"_values_{name}"] = f"if(({expr}) IS NULL, 0L, {SIGN})"
    return kpi.members(changes_df).selectExpr(
        *kpi.keys, *alias_expressions(delta_exprs)
    )


def _aggregate_deltas(kpi: KpiTable, deltas_df: DataFrame) -> DataFrame:
    """Sum the deltas per group. A sum whose values have all been retracted is null, not 0."""
    agg_exprs = {"_rows": "sum(_rows)"}
    for name in kpi.sums:
        agg_exprs[name] = f"if(sum(_values_{name}) > 0, sum({name}), NULL)"
        agg_exprs[f"_values_{name}"] = f"sum(_values_{name})"
    return kpi.with_derived(
        aggregate(deltas_df, kpi.keys, agg_exprs).filter("_rows > 0")
    )
