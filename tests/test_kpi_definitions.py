"""Edge-case tests for KPI and report definitions, with hand-calculated expected values."""

from datetime import timedelta

import pytest

from millrace.metrics import views
from millrace.metrics.measure import UnknownFieldError, measure, measure_at_grains
from millrace.monitoring import alerts
from millrace.plans.silver import build_silver
from millrace.quality.coverage import coverage_report
from millrace.reports import dashboard, delivery, planning, production, supply
from millrace.risk.features import (
    build_plant_day_features,
    build_shipment_features,
    join_plant_day_features,
)
from millrace.risk.predictions import PREDICTIONS_TABLE
from millrace.session import create_literal_df
from millrace.sources.feed_folder import FeedFolder
from millrace.sources.schemas import (
    CARRIER,
    FEEDS,
    MACHINE_EVENTS,
    MATERIAL_AVAILABILITY,
    PLANNER_FORECASTS,
    PLANT,
    PLANT_PNL,
    PRODUCT,
    PRODUCTION_ORDERS,
    SHIPMENTS,
)
from tests.compare import assert_rows_equal, assert_tables_equal
from tests.made_up import DAY, make_feed_table, load, table


def feed(table_spec, *records):
    return {table_spec: make_feed_table(table_spec, *records)}


def make_prediction_tables(spark, *scores):
    scores_df = create_literal_df(
        spark, scores, "shipment_id string, date date, probability double"
    )
    predictions_df = scores_df.selectExpr(
        "*",
        "'P1' AS plant_id",
        "'C1' AS customer_id",
        "bigint(probability >= 0.5) AS prediction",
        "'1' AS model_version",
        "timestamp_seconds(0) AS scored_at",
    )
    return {PREDICTIONS_TABLE: predictions_df}


def test_correction_with_null_date_removes_record(live):
    tables = live(
        feed(
            MACHINE_EVENTS,
            {"event_id": "e"},
            {"event_id": "e", "date": None, **load(1)},
        )
    )
    assert tables[MACHINE_EVENTS.silver].isEmpty()


@pytest.mark.parametrize("layout", FEEDS, ids=lambda layout: layout.name)
def test_build_silver_is_idempotent_and_ignores_order_and_duplicates(
    spark, odd_dir, layout
):
    raw_df = FeedFolder(spark, odd_dir)[layout.bronze]
    duplicated_df = raw_df.union(raw_df).repartition(5)
    assert_tables_equal(
        build_silver(layout, build_silver(layout, duplicated_df)),
        build_silver(layout, raw_df),
    )


def test_oee_handles_edge_case_durations_and_states(live):
    cases = {
        "plain": ([("running", 90), ("down", 30)], 75.0),
        "no minutes": ([("down", 0)], 100.0),
        "down for an unknown time": ([("down", None)], 0.0),
        "running for an unknown time": ([("running", 2**32)], 100.0),
        "other spellings": ([("DOWN", 5), ("down ", 5), (None, 5)], 100.0),
        "negative running time": ([("running", -50), ("down", 30)], 0.0),
    }
    events = [
        {"work_center_id": name, "state": state, "duration_min": minutes}
        for name, (state_durations, _) in cases.items()
        for state, minutes in state_durations
    ]
    actual = live(feed(MACHINE_EVENTS, *events))["gold_plant_oee"]
    expected = [(name, oee) for name, (_, oee) in cases.items()]
    assert_rows_equal(actual.select("work_center_id", "oee_pct"), expected)


def test_in_transit_shipments_count_against_on_time_rate(live):
    tables = live(feed(SHIPMENTS, *({"on_time": flag} for flag in (1, 0, None, 1))))
    assert_rows_equal(
        tables["gold_on_time_delivery"], [("P1", None, "Unknown", DAY, 4, 2, 50.0)]
    )


def test_percentages_roll_up_unweighted(live):
    late_shipments = [{"on_time": 0, "date": DAY + timedelta(1)}] * 9
    postings = {"revenue": 100.0, "margin_pct": 10.0}, {
        "revenue": 900.0,
        "margin_pct": 2.0,
    }
    tables = live(
        feed(SHIPMENTS, {"on_time": 1}, *late_shipments) | feed(PLANT_PNL, *postings)
    )
    assert_rows_equal(measure(tables, views.ON_TIME, {"rate": "On-time %"}), [(50.0,)])
    assert_rows_equal(measure(tables, views.MARGIN, {"margin": "Margin %"}), [(6.0,)])


def test_measures_can_be_grouped_by_an_expression(live):
    postings = [{"plant_id": plant, "revenue": 1.0} for plant in ("P1", "p1 ", "P2")]
    derived_dims = {"site": "upper(trim(plant_id))"}
    tables = live(feed(PLANT_PNL, *postings))
    revenue_by_site = measure(
        tables, views.MARGIN, {"revenue": "Revenue"}, by=["site"], derived=derived_dims
    )
    assert_rows_equal(revenue_by_site, [("P1", 2.0), ("P2", 1.0)])


def test_risk_is_averaged_over_shipments_not_over_days(spark):
    tables = make_prediction_tables(
        spark, ("a", DAY, 0.2), ("b", DAY, 0.4), ("c", DAY + timedelta(1), 0.9)
    )
    measures = {
        "risk": "Avg late probability",
        "high": "High-risk count",
        "n": "Shipments scored",
    }
    assert_rows_equal(
        measure_at_grains(tables, views.DELIVERY_RISK, measures, {"day": ["date"]}),
        [
            ("all", None, 0.5, 1, 3),
            ("day", DAY, 0.3, 0, 2),
            ("day", DAY + timedelta(1), 0.9, 1, 1),
        ],
    )
    empty_input_result = measure_at_grains(
        make_prediction_tables(spark), views.DELIVERY_RISK, measures, {"d": ["date"]}
    )
    assert_rows_equal(empty_input_result, [("all", None, None, 0, 0)])


def test_high_risk_count_includes_only_top_n_shipments(spark):
    tables = make_prediction_tables(
        spark, *((key, DAY, 0.5) for key in ("d", "b", None, "a", "c"))
    )
    top_df = delivery.top_risk_shipments(tables, limit=3)
    expected = [(1, None, 3), (2, "a", 3), (3, "b", 3)]
    assert_rows_equal(
        top_df.select("risk_rank", "shipment_id", "high_risk_in_top"),
        expected,
        ordered=True,
    )


@pytest.mark.parametrize(
    "arguments",
    [
        {"measures": {"x": "Profit"}},
        {"measures": {"x": "Revenue"}, "by": ["cost"]},
        {"measures": {"x": "Revenue"}, "by": ["region"], "masters": [PRODUCT]},
        {"measures": {"x": "Revenue"}, "masters": [CARRIER]},
    ],
)
def test_unknown_measures_and_dimensions_are_rejected(arguments):
    with pytest.raises(UnknownFieldError):
        measure({}, views.MARGIN, **arguments)


def test_period_has_inclusive_start_and_no_upper_bound(live):
    events = [
        {"date": DAY + timedelta(offset), "state": "down", "duration_min": minutes}
        for offset, minutes in [(-31, 1), (-30, 10), (400, 100)]
    ]
    tables = live(
        feed(MACHINE_EVENTS, *events) | {PLANT: table(PLANT, [{"plant_id": "P1"}])}
    )
    assert_rows_equal(production.most_downtime(tables, DAY), [("P1", None, None, 110)])
    assert production.plant_oee_by_program(tables, "All").count() == 3
    assert production.plant_oee_detail(tables, end=DAY - timedelta(30)).count() == 2
    assert production.plant_oee_detail(tables, start=DAY).count() == 1


def test_value_equal_to_threshold_is_not_a_breach(live):
    # These margins sum to just under 24 due to floating-point rounding.
    postings = [{"margin_pct": margin} for margin in (8.1, 8.2, 7.7)]
    receipts = [{"lead_time_days": 14, "available": int(n > 0)} for n in range(10)]
    tables = live(feed(PLANT_PNL, *postings) | feed(MATERIAL_AVAILABILITY, *receipts))
    assert alerts.breaches(tables, alerts.LOW_MARGIN, DAY).isEmpty()
    assert alerts.breaches(tables, alerts.LOW_MARGIN, DAY, threshold=8.01).count() == 1
    assert supply.lead_time_alert(tables, DAY).isEmpty()
    assert supply.lead_time_alert(tables, DAY, min_availability=0.91).count() == 1


def test_plant_filter_returns_only_selected_plant_metrics(live):
    postings = {"plant_id": "O'Hare", "revenue": 5.0}, {"revenue": 7.0}
    filtered_df = dashboard.filtered_margin(
        live(feed(PLANT_PNL, *postings)), DAY, plant="O'Hare"
    )
    assert_rows_equal(filtered_df, [("O'Hare", None, 5.0)])


def test_zero_capacity_gives_zero_utilization_kpi_but_high_model_feature(live):
    plan = feed(PLANNER_FORECASTS, {"capacity_hrs": 0.0, "planned_hrs": 5.0})
    tables = live(plan | feed(SHIPMENTS, {}, {"plant_id": "P2"}))
    assert_rows_equal(
        tables["gold_capacity_utilization"].select("utilization_pct"), [(0.0,)]
    )
    shipment_features = build_shipment_features(tables[SHIPMENTS.silver])
    features = join_plant_day_features(
        shipment_features, build_plant_day_features(tables)
    )
    assert_rows_equal(
        features.select("plant_id", *features.columns[-5:]),
        [("P1", 0, 0, 7.0, 1.0, 500.0), ("P2", 0, 0, 7.0, 1.0, 80.0)],
    )


def test_build_plan_carries_forward_backlog_but_not_spare_capacity(live):
    daily_hours = [(50.0, 1.0), (10.0, 15.1), (-1.0, 0.2), (4.0, None), (9.0, 3.005)]
    forecasts = [
        {
            "date": DAY + timedelta(3 * n),
            "capacity_hrs": capacity,
            "planned_hrs": planned,
        }
        for n, (capacity, planned) in enumerate(daily_hours)
    ]
    plan = planning.constrained_build_plan(live(feed(PLANNER_FORECASTS, *forecasts)))
    actual = [
        tuple(row)
        for row in plan.orderBy("date").select("built_hrs", "carried_hrs").take(9)
    ]
    assert actual == [(1.0, 0.0), (10.0, 5.1), (0.0, 5.3), (4.0, 1.3), (4.31, 0.0)]


def test_build_plan_handles_sentinel_capacity_without_precision_loss(live):
    daily_hours = [(1.0, 2.5), (1e17, 1.0), (1.0, 1.01)]
    forecasts = [
        {"date": DAY + timedelta(n), "capacity_hrs": capacity, "planned_hrs": planned}
        for n, (capacity, planned) in enumerate(daily_hours)
    ]
    plan = planning.constrained_build_plan(live(feed(PLANNER_FORECASTS, *forecasts)))
    assert_rows_equal(
        plan.select("built_hrs", "carried_hrs"), [(1.0, 1.5), (2.5, 0.0), (1.0, 0.01)]
    )


def test_stop_with_unknown_duration_is_counted_but_not_averaged(live):
    state_durations = [("down", 60), ("down", None), ("down", -5)]
    state_durations += [("running", 90), (None, 30), ("idle", -7)]
    events = [
        {"state": state, "duration_min": minutes} for state, minutes in state_durations
    ]
    running_event = {
        "work_center_id": "steady",
        "state": "running",
        "duration_min": 480,
    }
    report = production.line_reliability(
        live(feed(MACHINE_EVENTS, *events, running_event)), DAY
    )
    assert_rows_equal(
        report, [("P1", None, 3, 40.0, 60.0), ("P1", "steady", 0, None, None)]
    )


def test_over_delivery_does_not_offset_shortfall_in_fill_rate(live):
    cases = [
        (100, 150, 2),
        (100, 50, 4),
        (100, None, 6),
        (-10, 5, None),
        (10, -1, None),
    ]
    receipts = [
        dict(zip(("asn_qty", "received_qty", "lead_time_days"), case)) for case in cases
    ]
    report = supply.supplier_fill_rate(live(feed(MATERIAL_AVAILABILITY, *receipts)))
    assert_rows_equal(report, [(None, DAY.replace(day=1), None, 5, 1, 75.0, 4.0, 2.0)])


def test_forecast_errors_cancel_only_in_bias(live):
    forecasts = [
        {"product_id": p, "demand_qty": n}
        for p, n in [("a", 130), ("b", 80), ("b", None)]
    ]
    orders = [
        {"product_id": p, "order_qty": n}
        for p, n in [("a", 100), ("b", 110), ("b", -10)]
    ]
    return_order = {"plant_id": "P2", "order_qty": -5}
    tables = live(
        feed(PLANNER_FORECASTS, *forecasts)
        | feed(PRODUCTION_ORDERS, *orders, return_order)
    )
    month = DAY.replace(day=1)
    expected = [("P1", month, 210, 200, 25.0, 5.0), ("P2", month, 0, -5, None, None)]
    assert_rows_equal(planning.forecast_accuracy(tables, DAY + timedelta(30)), expected)
    assert planning.forecast_accuracy(tables, DAY).isEmpty()


def test_coverage_reports_missed_load_despite_late_arriving_rows(live):
    missed_date = load(1)["_ingested_at"].date()
    tables = live(
        feed(SHIPMENTS, {"date": missed_date, **load(2)}, {"date": None, **load(2)})
    )
    coverage_df = coverage_report(tables).filter("shipments + loaded_shipments > 0")
    expected = [(missed_date, 1, 0), (missed_date + timedelta(1), 0, 2)]
    assert_rows_equal(
        coverage_df.select("date", "shipments", "loaded_shipments"), expected
    )
