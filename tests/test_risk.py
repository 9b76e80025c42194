import random
from datetime import date
from statistics import mean

import pytest
from pyspark.sql import functions as F

from millrace import plain_sql
from millrace.metrics.queries import mv_delivery_risk
from millrace.plans.live import LiveTables
from millrace.presets import SCORED_AT
from millrace.reports.queries import (
    delivery_risk_by_plant,
    kpi_snapshot,
    top_risk_shipments,
)
from millrace.risk import jobs
from millrace.risk.evaluation import evaluate_scores
from millrace.risk.predictions import PREDICTIONS_TABLE
from millrace.risk.queries import (
    score_delivery_risk,
    stratified_split,
    train_delivery_risk,
)
from millrace.risk.split import plan_stratified_split
from millrace.risk.what_if import SCENARIO_DEFAULTS, score_scenarios
from millrace.session import create_literal_df
from millrace.sources.schemas import SHIPMENTS
from millrace.sources.warehouse import Warehouse
from tests.compare import (
    as_tuples,
    assert_rows_equal,
    assert_tables_equal,
    connect_duckdb,
    pairwise_auc,
)
from tests.made_up import make_feed_table, write_feed_folder


def connect_with_predictions(feed_dir: str, predictions):
    connection = connect_duckdb(feed_dir)
    connection.sql(
        f"CREATE TABLE shipments AS {plain_sql.build_standalone_sql('silver_shipments')}"
    )
    return connection.register("predictions", predictions)


@pytest.fixture(scope="module")
def trained(spark, sample_dir) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    score_delivery_risk(spark, sample_dir, warehouse)
    return warehouse


@pytest.fixture(scope="module")
def connection(trained, sample_dir):
    return connect_with_predictions(sample_dir, trained[PREDICTIONS_TABLE].toArrow())


def test_every_silver_shipment_has_valid_prediction(connection):
    columns = "shipment_id, plant_id, customer_id, date"
    assert_tables_equal(
        *(
            connection.table(name).select(columns)
            for name in ("predictions", "shipments")
        )
    )
    scored_rows = connection.sql(
        "SELECT on_time IS NOT DISTINCT FROM 0, probability, prediction, model_version, scored_at"
        " FROM predictions p JOIN shipments s ON p.shipment_id IS NOT DISTINCT FROM s.shipment_id"
    ).fetchall()
    for _, probability, *rest in scored_rows:
        assert 0 <= probability <= 1 and rest == [probability >= 0.5, "1", SCORED_AT]
    assert abs(sum(row[1] - row[0] for row in scored_rows)) / len(scored_rows) <= 0.02
    assert pairwise_auc([row[:2] for row in scored_rows]) >= 0.72


def test_recorded_metrics_are_computed_on_holdout_set(spark, sample_dir, trained):
    run = trained[jobs.RUNS_TABLE].first()
    probability_by_id = dict(
        as_tuples(trained[PREDICTIONS_TABLE].select("shipment_id", "probability"))
    )
    split_rows = stratified_split(spark, sample_dir).collect()
    holdout = [
        (row.late, probability_by_id[row.shipment_id])
        for row in split_rows
        if row.split == "test"
    ]
    assert (run.n_trees, run.max_depth, run.seed) == (50, 8, 42)
    assert (run.total_rows, run.late_rows) == (
        len(split_rows),
        sum(row.late for row in split_rows),
    )
    assert (run.train_rows, run.test_rows) == (
        len(split_rows) - len(holdout),
        len(holdout),
    )
    correct_count = sum(late == (score >= 0.5) for late, score in holdout)
    assert (
        run.accuracy == pytest.approx(correct_count / len(holdout))
        and run.accuracy >= 0.9
    )
    assert run.roc_auc == pytest.approx(pairwise_auc(holdout)) and run.roc_auc >= 0.7


def test_training_is_deterministic_across_partition_counts(
    spark, sample_dir, trained, warehouse, configure, many_partitions
):
    configure("spark.sql.shuffle.partitions", "3")
    retrained = jobs.train(LiveTables(spark, sample_dir), warehouse)
    scores_df = retrained.model.score(retrained.features).select(
        "shipment_id", "probability"
    )
    assert_tables_equal(scores_df, trained[PREDICTIONS_TABLE].select(scores_df.columns))


def test_holdout_set_does_not_leak_into_training(spark, tmp_path):
    # The labels are random, so the model could only rank the test rows well through data leakage.
    rng = random.Random(3)
    random_rows = [
        {"qty": rng.randrange(10**6), "on_time": rng.randrange(2)} for _ in range(30)
    ]
    feed_dir = write_feed_folder(
        tmp_path, {SHIPMENTS: make_feed_table(SHIPMENTS, *random_rows)}
    )
    run = train_delivery_risk(spark, feed_dir).first()
    assert (run.train_rows, run.test_rows) == (24, 6) and run.accuracy < 1


def test_scenarios_use_defaults_and_accept_unseen_ids(spark, trained):
    rows = [
        ("open", "PLT-07", None, None, None),
        (
            "spelt out",
            "PLT-07",
            SCENARIO_DEFAULTS["qty"],
            50,
            SCENARIO_DEFAULTS["avail_pct"],
        ),
        ("strained", "PLT-07", 5000, 200, 0.2),
        ("unseen", "no such plant", None, None, None),
    ]
    schema = (
        "name string, plant_id string, qty int, order_backlog int, avail_pct double"
    )
    scored_df = score_scenarios(
        jobs.load_latest_model(trained), create_literal_df(spark, rows, schema)
    )
    results = {row.name: row for row in scored_df.collect()}
    assert results["open"].probability == results["spelt out"].probability
    assert results["strained"].probability > results["open"].probability
    assert (results["open"].order_qty_sum, results["strained"].order_qty_sum) == (
        500,
        2000,
    )
    for row in results.values():
        assert row.risk_label == (
            "High risk" if row.probability >= 0.5 else "Lower risk"
        )


def test_scored_scenario_can_be_edited_and_rescored(spark, trained):
    model = jobs.load_latest_model(trained)
    original_df, expected_df = (
        score_scenarios(
            model, create_literal_df(spark, [scenario], "plant_id string, qty int")
        )
        for scenario in [("PLT-07", 10), ("PLT-12", 5000)]
    )
    edited_df = original_df.withColumns(
        {"plant_id": F.lit("PLT-12"), "qty": F.lit(5000)}
    )
    rescored_df = score_scenarios(model, edited_df)
    assert len(rescored_df.columns) == len(expected_df.columns)
    assert rescored_df.first().asDict() == expected_df.first().asDict()


def test_reports_identify_late_shipments_and_match_actual_late_rate(
    spark, sample_dir, trained, connection
):
    is_late = "on_time IS NOT DISTINCT FROM 0"
    late_by_id = dict(
        connection.sql(f"SELECT shipment_id, {is_late} FROM shipments").fetchall()
    )
    top_risk_rows = top_risk_shipments(spark, sample_dir, trained).collect()
    assert mean(late_by_id[row.shipment_id] for row in top_risk_rows) >= 3 * mean(
        late_by_id.values()
    )
    late_rate_sql = (
        f"SELECT avg(({is_late})::INT) FROM shipments WHERE date >= '2025-08-22'"
    )
    predicted_rate = (
        kpi_snapshot(spark, sample_dir, warehouse=trained).first().late_prob
    )
    assert predicted_rate == pytest.approx(
        connection.sql(late_rate_sql).fetchall()[0][0], abs=0.03
    )


@pytest.mark.parametrize("size", [0, 7, 400, 50_000])
def test_split_holds_out_20_percent_per_class_regardless_of_row_order(spark, size):
    df = spark.range(size).selectExpr(
        "nullif(string(id), '0') AS key", "int(id % 17 = 0) AS y"
    )
    split = plan_stratified_split(df, "key", "y")
    assert split == plan_stratified_split(df.repartition(5), "key", "y")
    counts_df = (
        df.selectExpr("y", f"int({split.is_test}) AS test", "1 AS one")
        .groupBy("y")
        .sum()
    )
    for _, _, test_count, class_size in counts_df.collect():
        assert abs(test_count - class_size / 5) <= max(3, 0.005 * class_size)
    if size > 100:
        reseeded_split = plan_stratified_split(df, "key", "y", seed=1)
        assert (
            df.filter(f"{split.is_test} AND {reseeded_split.is_test}").count()
            < 0.1 * size
        )


def test_roc_auc_matches_pairwise_reference(spark, many_partitions):
    rng = random.Random(5)
    scores = [round(rng.random(), 2) for _ in range(900)]
    samples = [(rng.random() < score, score) for score in scores]
    df = create_literal_df(spark, samples, "missed boolean, `risk score` double")
    correct_count = sum(label == (score >= 0.5) for label, score in samples)
    expected = (
        900,
        sum(label for label, _ in samples),
        correct_count / 900,
        pairwise_auc(samples),
    )
    assert_rows_equal(evaluate_scores(df, "missed", "risk score"), [expected])


@pytest.mark.parametrize(
    ("cases", "expected"),
    [
        ([], (0, 0, None, None)),
        ([(1, 0.9, 2)], (2, 2, 1.0, None)),
        ([(1, 0.5, 1), (0, 0.5, 1), (None, None, 2)], (4, 1, 0.75, 2.5 / 3)),
        ([(1, 0.9, 10**12), (0, 0.1, 10**13)], (11 * 10**12, 10**12, 1.0, 1.0)),
    ],
)
def test_evaluation_handles_missing_classes_ties_and_large_counts(
    spark, cases, expected
):
    df = create_literal_df(spark, cases, "late int, probability double, n bigint")
    assert_rows_equal(evaluate_scores(df, count="n"), [expected])
