"""Tests for the warehouse output of batch jobs, including reruns and interrupted runs."""

import pyarrow.parquet as pq
import pytest

from millrace import plain_sql
from millrace.metrics.publish import publish_views
from millrace.monitoring import alerts
from millrace.plans import dictionary, gold, history, medallion
from millrace.plans.live import LiveTables
from millrace.plans.queries import (
    data_dictionary,
    gold_plant_oee,
    production_order_history,
    silver_shipments,
)
from millrace.presets import REPORT_DAY
from millrace.quality import violations
from millrace.reports import dashboard
from millrace.reports.queries import dashboard_refresh
from millrace.risk.jobs import RUNS_TABLE
from millrace.sources.feed_folder import FeedFolder, SchemaMismatchError
from millrace.sources.schemas import (
    FEEDS,
    INGESTED_AT,
    MACHINE_EVENTS,
    PLANT_PNL,
    PRODUCTION_ORDERS,
)
from tests.compare import (
    as_tuples,
    assert_rows_equal,
    assert_tables_equal,
    connect_duckdb,
)
from tests.made_up import make_feed_table, load, write_feed_folder


def run_reference_query(feed_dir: str, name: str):
    return connect_duckdb(feed_dir).sql(plain_sql.build_standalone_sql(name))


def test_history_reconstructs_orders_as_of_any_load(spark, odd_dir, warehouse):
    history_df = production_order_history(spark, odd_dir, warehouse)
    for load_number in (1, 4, 7):
        expected = LiveTables(spark, odd_dir, load(load_number + 1)[INGESTED_AT])[
            PRODUCTION_ORDERS.silver
        ]
        assert_tables_equal(
            history.as_of(history_df, load(load_number)[INGESTED_AT]),
            expected.drop(INGESTED_AT),
        )


def test_kpi_job_rejects_feed_with_missing_column(spark, tmp_path, warehouse):
    invalid_events = make_feed_table(MACHINE_EVENTS, {}).drop_columns(["state"])
    with pytest.raises(SchemaMismatchError, match="state is missing"):
        gold_plant_oee(
            spark,
            write_feed_folder(tmp_path, {MACHINE_EVENTS: invalid_events}),
            warehouse,
        )


def test_dashboard_charts_match_tables_exactly(spark, sample_dir, warehouse):
    summary = dashboard_refresh(spark, sample_dir, warehouse)
    for metric in ("oee", "margin"):
        chart_rows = as_tuples(
            warehouse[dashboard.dataset_table_name(f"{metric}_by_plant")]
        )
        assert set(chart_rows) < set(
            as_tuples(warehouse[dashboard.dataset_table_name(f"filtered_{metric}")])
        )

    filter_lists = run_reference_query(sample_dir, "dashboard_filter_lists")
    plant_count_expr = "CASE WHEN list_name = 'plant_list' THEN count(choice) END"
    expected = [("kpi_snapshot", 1, None)]
    expected += filter_lists.aggregate(
        f"list_name, count(*), {plant_count_expr}", "list_name"
    ).fetchall()
    for name in set(dashboard.DATASETS) & set(plain_sql.names()):
        counts = run_reference_query(sample_dir, name).aggregate(
            "count(*), count(DISTINCT plant_id)"
        )
        expected.append((name, *counts.fetchall()[0]))
    assert_rows_equal(summary, expected)


def test_single_table_jobs_replace_only_their_own_rule_counts(
    spark, odd_dir, warehouse
):
    for job in (silver_shipments, gold_plant_oee, silver_shipments):
        job(spark, odd_dir, warehouse)
    table_filter = "table_name IN ('silver_shipments', 'gold_plant_oee')"
    expected = run_reference_query(odd_dir, "quality_report").filter(table_filter)
    assert_tables_equal(
        warehouse[medallion.RULE_COUNTS_TABLE].select(expected.columns), expected
    )


def test_data_dictionary_covers_all_columns_of_existing_tables(
    spark, odd_dir, warehouse
):
    assert dictionary.read_data_dictionary(warehouse).isEmpty()
    entries = data_dictionary(spark, odd_dir, warehouse).collect()
    spark_types = {
        "VARCHAR": "string",
        "INTEGER": "int",
        "TIMESTAMP WITH TIME ZONE": "timestamp",
    }
    expected = [
        (name, column, position, spark_types.get(str(dtype), str(dtype).lower()))
        for name in dictionary.ANALYST_TABLES
        for position, (column, dtype, *_) in enumerate(
            run_reference_query(odd_dir, name).description, start=1
        )
    ]
    assert [tuple(entry[:4]) for entry in entries] == expected
    for entry in entries:
        assert entry.table_comment
        assert (entry.column_comment is None) == entry.column_name.startswith("_")
        assert entry.column_name != "plant_id" or entry.column_comment == "Plant's id"


def test_syncs_comments_to_table_written_by_another_tool(spark, warehouse):
    name = gold.PLANT_MARGIN.name
    spark.sql("SELECT 'P1' AS plant_id").write.saveAsTable(warehouse.qualified(name))
    dictionary.sync_table_comments(warehouse)
    entry = dictionary.read_data_dictionary(warehouse).first()
    assert "margin" in entry.table_comment and entry.column_comment == "Plant's id"


def test_published_view_reflects_later_refreshes(spark, live, empty_dir, warehouse):
    medallion.store_kpis([gold.PLANT_MARGIN], LiveTables(spark, empty_dir), warehouse)
    assert publish_views(warehouse) == ["mv_plant_margin"]
    assert warehouse["mv_plant_margin"].isEmpty()
    updated_tables = live({PLANT_PNL: make_feed_table(PLANT_PNL, {"revenue": 5.0})})
    medallion.store_kpis([gold.PLANT_MARGIN], updated_tables, warehouse)
    assert_rows_equal(warehouse["mv_plant_margin"].select("Revenue"), [(5.0,)])


def test_quarantine_tables_contain_full_dropped_records(spark, odd_dir, warehouse):
    violations.quarantine_and_list_violations(FeedFolder(spark, odd_dir), warehouse)
    for feed in FEEDS:
        dropped = run_reference_query(odd_dir, f"latest_{feed.name}").filter(
            "date IS NULL"
        )
        assert_tables_equal(warehouse[violations.quarantine_table_name(feed)], dropped)


def test_alerts_apply_settings_and_clear_when_no_longer_breached(live, warehouse):
    tables = live({PLANT_PNL: make_feed_table(PLANT_PNL, {"margin_pct": 9.0})})
    links = alerts.Links("https://ops.example/?q='x'", "https://talk.example")
    alerts.store_alerts(tables, warehouse, REPORT_DAY, {"margin": 10}, links)
    expected = [("margin", 10.0, 1, f"{links.app} (Margin by program)")]
    assert_rows_equal(warehouse[alerts.ALERTS_TABLE], expected)
    alerts.store_alerts(tables, warehouse, REPORT_DAY)
    assert warehouse[alerts.ALERTS_TABLE].isEmpty()
    with pytest.raises(ValueError, match="marging"):
        alerts.store_alerts(tables, warehouse, REPORT_DAY, {"marging": 10})
