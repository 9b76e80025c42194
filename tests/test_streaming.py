"""Tables kept step by step must equal a full refresh, whatever the order, batches and stops."""

import random
from collections import Counter
from itertools import product
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException

from millrace import plain_sql
from millrace.monitoring.alerts import LOW_OEE
from millrace.operators.combine import aggregate
from millrace.plans import gold
from millrace.plans.live import LiveTables
from millrace.presets import REPORT_DAY
from millrace.risk.predictions import PREDICTIONS_TABLE
from millrace.session import create_literal_df
from millrace.sources.feed_folder import FeedFolder
from millrace.sources.schemas import (
    MACHINE_EVENTS,
    PLANT_PNL,
    PRODUCT,
    PRODUCTION_ORDERS,
    SHIPMENTS,
)
from millrace.sources.warehouse import Warehouse
from millrace.streaming import keyed_table, loads, upkeep
from millrace.streaming.loads import apply_new_loads, ledger_table_name
from millrace.streaming.queries import (
    gold_incremental_refresh,
    silver_incremental_upsert,
    stream_on_time_delivery,
)
from millrace.streaming.streams import start_stream
from tests import made_up
from tests.compare import assert_rows_equal, assert_tables_equal, connect_duckdb
from tests.made_up import append_feed_file, make_feed_table, load


@pytest.fixture(autouse=True)
def short_logs(monkeypatch):
    """Makes a few steps enough to move to the second log and back to the first."""
    monkeypatch.setattr(keyed_table, "STEPS_PER_LOG", 2)


def make_out_of_order_folder(spark, path, feed, files: int) -> FeedFolder:
    """The dirty tables, with one feed dealt over several files in no order of loading."""
    tables = made_up.make_dirty_tables()
    rows = tables[feed]
    order = random.Random(2).sample(range(len(rows)), len(rows))
    first, *rest = (rows.take(order[n::files]) for n in range(files))
    feed_dir = made_up.write_feed_folder(path, {**tables, feed: first})
    for part in rest:
        append_feed_file(feed_dir, feed, part)
    return FeedFolder(spark, feed_dir)


def make_fail_once_updater(failing_step: int, seen: list[int]) -> upkeep.Follower:
    def update(step: int) -> None:
        seen.append(step)
        if step == failing_step and seen.count(step) == 1:
            raise RuntimeError("made-up failure")

    return upkeep.Follower(update)


def stream_with_restart(feed, folder, warehouse, followers, stop_at: int) -> list[int]:
    """Stream file by file. One step fails after all but the last follower, and is resumed."""
    seen = []
    followers = [*followers[:-1], make_fail_once_updater(stop_at, seen), followers[-1]]
    with pytest.raises(StreamingQueryException, match="made-up"):
        start_stream(
            feed, folder, warehouse, followers, max_batch_bytes=1
        ).awaitTermination()
    start_stream(
        feed, folder, warehouse, followers, max_batch_bytes=1
    ).awaitTermination()
    return seen


def assert_equals_full_refresh(warehouse, folder, statements: dict[str, str]) -> None:
    connection = connect_duckdb(folder.path)
    for table, statement in statements.items():
        assert_tables_equal(
            warehouse[table], connection.sql(plain_sql.build_standalone_sql(statement))
        )


def test_a_keyed_table_follows_a_dict_through_repeats_and_other_partitions(
    spark, warehouse, configure
):
    def add_up(rows):
        return aggregate(rows, ["a", "b"], {"n": "sum(n)"}).filter("n != 0")

    dice, expected = random.Random(4), Counter()
    table = keyed_table.KeyedTable(warehouse, "counts", ["a", "b"], ["a", "b", "n"])
    keys = list(product([None, "", "x"], repeat=2))
    for step, (partitions, attempts) in enumerate(
        [(3, 1), (8, 2), (2, 2), (5, 1), (4, 1)]
    ):
        configure("spark.sql.shuffle.partitions", str(partitions))
        changes = [(*dice.choice(keys), dice.choice([-1, 1])) for _ in range(8)]
        for _ in range(attempts):
            table.merge(
                step,
                create_literal_df(spark, changes, "a string, b string, n bigint"),
                add_up,
            )
        for a, b, n in changes:
            expected[a, b] += n
        assert_rows_equal(
            warehouse["counts"], [(*key, n) for key, n in expected.items() if n]
        )


def test_a_table_refuses_to_skip_a_step_or_go_back(spark, warehouse):
    table = keyed_table.KeyedTable(warehouse, "gold_plant_oee", ["id"], ["id"])
    for refused, taken in [(1, 0), (2, 1), (0, 1)]:
        with pytest.raises(keyed_table.OutOfStep):
            table.replace(refused, spark.range(9))
        table.replace(taken, spark.range(2))
    assert warehouse[table.name].count() == 2
    assert (
        "day's" in spark.catalog.getTable(warehouse.qualified(table.name)).description
    )


def test_the_machine_event_tables_survive_disorder_and_a_stop(
    spark, tmp_path, warehouse
):
    folder = make_out_of_order_folder(spark, tmp_path, MACHINE_EVENTS, files=3)
    followers = [
        upkeep.make_kpi_updater(gold.PLANT_OEE, warehouse, folder),
        upkeep.make_alert_updater(LOW_OEE, warehouse, REPORT_DAY),
        upkeep.make_kpi_updater(gold.HOURLY_DOWNTIME, warehouse, folder),
    ]
    assert stream_with_restart(MACHINE_EVENTS, folder, warehouse, followers, 1) == [
        0,
        1,
        1,
        2,
    ]
    statements = {
        "silver_machine_events": "silver_machine_events",
        "gold_plant_oee": "gold_plant_oee",
        "gold_hourly_downtime": "stream_hourly_downtime",
        "alerts_open_oee": "oee_breaches",
    }
    assert_equals_full_refresh(warehouse, folder, statements)


def test_on_time_delivery_survives_a_stop_while_logs_are_switched(
    spark, tmp_path, warehouse
):
    folder = make_out_of_order_folder(spark, tmp_path, SHIPMENTS, files=5)
    followers = [upkeep.make_kpi_updater(gold.ON_TIME_DELIVERY, warehouse, folder)]
    assert stream_with_restart(SHIPMENTS, folder, warehouse, followers, 2) == [
        0,
        1,
        2,
        2,
        3,
        4,
    ]
    names = ["silver_shipments", "gold_on_time_delivery"]
    assert_equals_full_refresh(warehouse, folder, dict(zip(names, names)))


def test_a_stream_resumes_after_the_catalog_is_lost(spark, tmp_path):
    tables = made_up.make_dirty_tables()
    feed_dir = made_up.write_feed_folder(
        tmp_path, {**tables, SHIPMENTS: tables[SHIPMENTS][:400]}
    )

    def run_in_a_new_catalog() -> None:
        warehouse = Warehouse(spark, "resumed", str(tmp_path / "warehouse"))
        for view in warehouse.views():
            spark.sql(f"DROP VIEW {warehouse.qualified(view)}")
        for table in spark.catalog.listTables("resumed"):
            spark.sql(f"DROP TABLE {warehouse.qualified(table.name)}")
        expected = connect_duckdb(feed_dir).sql(
            plain_sql.build_standalone_sql("gold_on_time_delivery")
        )
        assert_tables_equal(
            stream_on_time_delivery(spark, feed_dir, warehouse), expected
        )

    run_in_a_new_catalog()
    append_feed_file(feed_dir, SHIPMENTS, tables[SHIPMENTS][400:])
    run_in_a_new_catalog()
    run_in_a_new_catalog()


def test_a_correction_withdraws_an_alert_and_an_old_copy_cannot_undo_it(
    spark, tmp_path, warehouse
):
    outage = {
        "event_id": "e",
        "work_center_id": "L1",
        "state": "down",
        "duration_min": 60,
    }
    first = make_feed_table(MACHINE_EVENTS, outage)
    folder = FeedFolder(
        spark, made_up.write_feed_folder(tmp_path, {MACHINE_EVENTS: first})
    )
    followers = [
        upkeep.make_kpi_updater(gold.PLANT_OEE, warehouse, folder),
        upkeep.make_alert_updater(LOW_OEE, warehouse, REPORT_DAY),
    ]
    stream = start_stream(
        MACHINE_EVENTS, folder, warehouse, followers, every="1 second"
    )
    try:
        stream.processAllAvailable()
        assert_rows_equal(warehouse["alerts_open_oee"], [("P1", "L1", 0.0)])
        for arrival in (
            make_feed_table(MACHINE_EVENTS, {**outage, "date": None, **load(1)}),
            first,
        ):
            append_feed_file(folder.path, MACHINE_EVENTS, arrival)
            stream.processAllAvailable()
            assert all(warehouse[name].isEmpty() for name in warehouse.views())
    finally:
        stream.stop()


def test_a_shipment_leaves_the_family_it_entered_when_the_master_changes(
    spark, warehouse
):
    reports = [(None, []), (1, [("new part", "Safety")])]
    for step, (flag, products) in enumerate(reports):
        master = create_literal_df(
            spark, products, "product_id string, product_family string"
        )
        follower = upkeep.make_kpi_updater(
            gold.ON_TIME_DELIVERY, warehouse, {PRODUCT.table: master}
        )
        report = make_feed_table(
            SHIPMENTS, {"product_id": "new part", "on_time": flag, **load(step)}
        )
        upkeep.apply_step(
            SHIPMENTS, warehouse, [follower], spark.createDataFrame(report), step
        )
    expected = [("P1", None, "Safety", made_up.DAY, 1, 1, 100.0)]
    assert_rows_equal(warehouse[gold.ON_TIME_DELIVERY.name], expected)


def test_loads_are_applied_once_also_after_a_stop_and_out_of_order(
    spark, tmp_path, warehouse
):
    def posting(key: str, number: int, revenue: float, **other) -> dict:
        return {"record_id": key, "revenue": revenue, **load(number), **other}

    first = [
        posting("typo", 1, 1e20),
        posting("fine", 1, 0.1),
        posting("moved", 1, 3.0, date=None),
    ]
    feed_dir = made_up.write_feed_folder(
        tmp_path, {PLANT_PNL: make_feed_table(PLANT_PNL, *first)}
    )
    folder, seen = FeedFolder(spark, feed_dir), []
    followers = [
        make_fail_once_updater(1, seen),
        upkeep.make_kpi_updater(gold.PLANT_MARGIN, warehouse, folder),
    ]

    def run_after(*postings: dict) -> int:
        append_feed_file(feed_dir, PLANT_PNL, make_feed_table(PLANT_PNL, *postings))
        return apply_new_loads(PLANT_PNL, folder, warehouse, followers)

    assert run_after() == 0
    with pytest.raises(RuntimeError, match="made-up"):
        run_after(posting("typo", 3, 0.2), posting("moved", 3, 3.0, plant_id="P2"))
    assert (
        run_after(posting("overdue", 0, 5.0, plant_id=None), posting("typo", 2, 9.0))
        == 2
    )
    assert run_after() == 2

    assert seen == [0, 1, 1, 2]
    assert (
        warehouse[ledger_table_name(PLANT_PNL)].filter("entry = 'claimed'").count() == 4
    )
    revenue = warehouse[gold.PLANT_MARGIN.name].select("plant_id", "revenue")
    assert_rows_equal(revenue, [("P1", 0.3), ("P2", 3.0), (None, 5.0)])
    assert_equals_full_refresh(
        warehouse, folder, {"silver_plant_pnl": "silver_plant_pnl"}
    )


@pytest.mark.parametrize("job", [silver_incremental_upsert, gold_incremental_refresh])
def test_an_incremental_job_that_stops_at_any_point_ends_like_an_unbroken_one(
    spark, odd_dir, warehouse, job
):
    after_the_claim = loads, "apply_step"
    after_the_clean_merge = keyed_table.KeyedTable, "_publish"
    before_the_last_mark = loads._Ledger, "mark_applied"
    for owner, name in (after_the_claim, after_the_clean_merge, before_the_last_mark):

        def stop_in_step_one(*arguments, go_on=getattr(owner, name)):
            if arguments[-1] == 1:
                raise RuntimeError("made-up failure")
            go_on(*arguments)

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            RuntimeError, match="made-up"
        ):
            patch.setattr(owner, name, stop_in_step_one)
            job(spark, odd_dir, warehouse)

    for _ in range(2):
        expected = connect_duckdb(odd_dir).sql(
            plain_sql.build_standalone_sql(job.__name__)
        )
        assert_tables_equal(job(spark, odd_dir, warehouse), expected)


def test_a_load_that_comes_in_two_files_is_applied_whole(spark, tmp_path, warehouse):
    one_load = make_feed_table(PLANT_PNL, {"revenue": 1.0}, {"revenue": 2.0})
    folder = FeedFolder(
        spark, made_up.write_feed_folder(tmp_path, {PLANT_PNL: one_load[:1]})
    )
    apply_new_loads(PLANT_PNL, folder, warehouse)
    append_feed_file(folder.path, PLANT_PNL, one_load[1:])
    apply_new_loads(PLANT_PNL, folder, warehouse)
    assert_rows_equal(warehouse[PLANT_PNL.silver].select("revenue"), [(1.0,), (2.0,)])


def test_an_exact_redelivery_appends_nothing(spark, odd_dir, warehouse):
    followers = [
        upkeep.make_kpi_updater(gold.PLANT_OEE, warehouse, {}),
        upkeep.make_alert_updater(LOW_OEE, warehouse, REPORT_DAY),
    ]
    raw = FeedFolder(spark, odd_dir)[MACHINE_EVENTS.bronze]
    for step in (0, 1):
        upkeep.apply_step(MACHINE_EVENTS, warehouse, followers, raw, step)
    for view in warehouse.views():
        assert_rows_equal(warehouse[f"{view}_log_0"].select("_step").distinct(), [(0,)])


def test_each_step_scores_with_the_orders_that_are_stored_by_then(
    spark, tmp_path, warehouse
):
    def backlog_as_score(rows):
        return rows.selectExpr(
            "*", "order_backlog AS probability", "0 prediction", "1 model_version"
        )

    feed_dir = made_up.write_feed_folder(tmp_path, {})
    model = SimpleNamespace(score=backlog_as_score)
    follower = upkeep.make_risk_updater(
        model, lambda: LiveTables(spark, feed_dir), warehouse
    )
    for step, shipment in enumerate(["early", "later"]):
        raw = spark.createDataFrame(
            make_feed_table(SHIPMENTS, {"shipment_id": shipment})
        )
        upkeep.apply_step(SHIPMENTS, warehouse, [follower], raw, step)
        append_feed_file(
            feed_dir, PRODUCTION_ORDERS, make_feed_table(PRODUCTION_ORDERS, {}, {})
        )
    scores = warehouse[PREDICTIONS_TABLE].select("shipment_id", "probability")
    assert_rows_equal(scores, [("early", 0), ("later", 2)])
