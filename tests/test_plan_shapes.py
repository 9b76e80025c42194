"""Tests for physical plan properties that determine whether the jobs scale to large tables."""

import inspect
import re
from datetime import date

import pytest

from millrace import plain_sql
from millrace.commands import REPORTS
from millrace.operators.versions import get_latest_records
from millrace.plans.gold import PLANT_MARGIN
from millrace.plans.live import LiveTables
from millrace.presets import REPORT_DAY
from millrace.reports import production
from millrace.risk.features import PLANT_DAY_DEFAULTS, join_plant_day_features
from millrace.scratch import materialize
from millrace.sources.schemas import PLANT_PNL
from millrace.streaming import upkeep
from millrace.streaming.days import Days
from millrace.streaming.keyed_table import KeyedTable
from tests.compare import assert_tables_equal, connect_duckdb
from tests.made_up import make_feed_table, load

MODEL_DEPENDENT_QUERIES = {
    "delivery_risk_by_plant",
    "top_risk_shipments",
    "monthly_outcomes",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def large_tables(configure):
    """Disable automatic broadcast joins to simulate large tables."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture
def visible_skew(configure, large_tables):
    """Lower the AQE thresholds so that a few kilobytes trigger skew join handling."""
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")


def skewed_rows(spark):
    return spark.range(30_000).selectExpr("id", "if(id % 3 = 0, id % 100, 0) AS member")


@pytest.mark.parametrize("name", sorted(REPORTS.keys() - MODEL_DEPENDENT_QUERIES))
def test_reports_avoid_udfs_cross_joins_and_broadcasts(
    spark, odd_dir, plan_of, large_tables, name
):
    parameters = inspect.signature(REPORTS[name]).parameters
    options = {"as_of": REPORT_DAY, "program": "EV"}
    kwargs = {key: value for key, value in options.items() if key in parameters}
    plan = plan_of(REPORTS[name](LiveTables(spark, odd_dir), **kwargs))
    assert not re.search("Python|Cartesian|Broadcast", plan)


def test_partial_deduplication_runs_before_shuffle(spark, plan_of):
    df = spark.range(100).selectExpr("id % 3 AS key", "id AS version")
    pre_shuffle_plan = plan_of(get_latest_records(df, ["key"], "version")).split(
        "Exchange"
    )[-1]
    assert re.search(r"WindowGroupLimit .* 1, Partial", pre_shuffle_plan)


def test_ids_only_prunes_unused_columns(spark, odd_dir, plan_of):
    plan = plan_of(LiveTables(spark, odd_dir, ids_only=True)["silver_machine_events"])
    assert "work_center_id" in plan and not re.search(
        "state|duration_min|_source_batch_id", plan
    )


def test_ranking_avoids_global_sort_and_aggregates_before_join(spark, odd_dir, plan_of):
    plan = plan_of(production.top_plants_oee(LiveTables(spark, odd_dir), REPORT_DAY))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan
    assert plan.index("Join") < plan.index("HashAggregate")


def test_shipments_are_aggregated_before_joining_large_product_master(
    spark, odd_dir, plan_of, large_tables
):
    df = LiveTables(spark, odd_dir)["gold_on_time_delivery"]
    assert "partial_sum" in plan_of(df).split("SortMergeJoin")[1]
    assert_tables_equal(
        df,
        connect_duckdb(odd_dir).sql(
            plain_sql.build_standalone_sql("gold_on_time_delivery")
        ),
    )


def test_feature_join_splits_skewed_plant_day_partition(spark, plan_of, visible_skew):
    facts_df = skewed_rows(spark).selectExpr(
        "id", "member AS plant_id", "current_date AS date"
    )
    plant_day_df = spark.range(100).selectExpr(
        "id AS plant_id",
        "current_date AS date",
        *(f"1 AS {name}" for name in PLANT_DAY_DEFAULTS),
    )
    features_df = join_plant_day_features(
        materialize(facts_df), materialize(plant_day_df)
    )
    assert len(features_df.collect()) == 30_000 and "skew=true" in plan_of(features_df)


def test_group_reaggregation_splits_skewed_partition(
    spark, warehouse, plan_of, visible_skew
):
    table = KeyedTable(warehouse, "things", ["id"], ["id", "member"])
    table.replace(0, skewed_rows(spark))
    matched_df = table.rows(0, among=materialize(spark.range(100).toDF("member")))
    assert len(matched_df.collect()) == 30_000 and "skew=true" in plan_of(matched_df)


def count_scanned_rows(df, table_name: str) -> int:
    """Execute the query and return the total output rows of its file scans on the given table."""

    def walk_plan(plan):
        yield plan
        class_name = plan.getClass().getSimpleName()
        if class_name == "AdaptiveSparkPlanExec":
            yield from walk_plan(plan.executedPlan())
        elif class_name.endswith("QueryStageExec"):
            yield from walk_plan(plan.plan())
        for i in range(plan.children().size()):
            yield from walk_plan(plan.children().apply(i))

    df.collect()
    scans = [
        n
        for n in walk_plan(df._jdf.queryExecution().executedPlan())
        if table_name in n.nodeName()
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def test_incremental_step_scans_only_affected_months(
    spark, warehouse, plan_of, large_tables
):
    postings = [
        {"date": date(2025, month, 9), "revenue": 1.0} for month in range(1, 12)
    ] * 5
    updater = upkeep.make_kpi_updater(PLANT_MARGIN, warehouse, {})
    for step, batch in enumerate(
        [postings, [{**postings[0], "revenue": 2.0, **load(1)}]]
    ):
        raw_df = spark.createDataFrame(make_feed_table(PLANT_PNL, *batch))
        upkeep.apply_step(PLANT_PNL, warehouse, [updater], raw_df, step)
    silver_table = upkeep.keyed_silver_table(PLANT_PNL, warehouse)
    margin_table = upkeep.keyed_kpi_table(PLANT_MARGIN, warehouse)
    changed_keys_df = materialize(
        silver_table.changes(1).select(*PLANT_MARGIN.keys).distinct()
    )

    # January has five postings and one group; the correction adds two entries to each change log.
    assert (
        count_scanned_rows(
            silver_table.rows(1, raw_df.select("record_id")), silver_table.name
        )
        == 7
    )
    assert (
        count_scanned_rows(silver_table.rows(1, changed_keys_df), silver_table.name)
        == 7
    )
    assert (
        count_scanned_rows(margin_table.rows(1, changed_keys_df), margin_table.name)
        == 3
    )
    assert (
        count_scanned_rows(
            margin_table.rows(1, days=Days(since=date(2025, 10, 5))), margin_table.name
        )
        == 2
    )
    warehouse[margin_table.name].filter("date >= DATE '2025-10-05'").explain(
        "formatted"
    )
    assert "GreaterThanOrEqual(_key.date,2025-10-05)" in plan_of(spark.range(0))
