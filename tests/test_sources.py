import time
from datetime import date, datetime, timedelta, timezone
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

from millrace import files, scratch
from millrace.session import run_concurrently, create_literal_df
from millrace.sources import ingest
from millrace.sources.calendar import build_calendar
from millrace.sources.feed_folder import FeedFolder, SchemaMismatchError
from millrace.sources.schemas import CARRIER, LINEAGE, PLANT, SHIPMENTS
from millrace.sources.warehouse import Warehouse
from tests import made_up
from tests.compare import assert_rows_equal
from tests.made_up import utc


def make_feed_folder(spark, path: Path, tables: dict) -> FeedFolder:
    return FeedFolder(spark, made_up.write_feed_folder(path, tables))


def test_schema_mismatch_fails_before_any_table_is_written(spark, tmp_path, warehouse):
    shipments = made_up.make_feed_table(SHIPMENTS, {}).drop_columns(
        ["carrier_id", "qty"]
    )
    folder = make_feed_folder(
        spark, tmp_path, {SHIPMENTS: shipments.append_column("qty", [["5"]])}
    )
    with pytest.raises(
        SchemaMismatchError, match="carrier_id is missing.*qty is string"
    ):
        ingest.ingest_extracts(folder, warehouse, utc(2025, 1, 1))
    assert not spark.catalog.listTables(warehouse.database)


def test_narrower_source_types_and_extra_columns_are_accepted(spark, tmp_path):
    shipments = (
        made_up.make_feed_table(SHIPMENTS, {})
        .drop_columns(["qty", "_ingested_at"])
        .append_column("qty", pa.array([5], pa.int32()))
        .append_column(
            "_ingested_at", pa.array([datetime(2025, 1, 1, 6)], pa.timestamp("us"))
        )
        .append_column("note", [["not declared"]])
    )
    df = make_feed_folder(spark, tmp_path, {SHIPMENTS: shipments})[SHIPMENTS.bronze]
    assert dict(df.dtypes) == SHIPMENTS.columns
    assert_rows_equal(df.select("qty", "_ingested_at"), [(5, utc(2025, 1, 1, 6))])


def test_ingest_adds_missing_lineage_and_overwrites_previous_load(
    spark, tmp_path, warehouse
):
    extract = made_up.make_feed_table(
        SHIPMENTS, {"shipment_id": "s"}, {"shipment_id": "s"}
    )
    folder = make_feed_folder(
        spark, tmp_path, {SHIPMENTS: extract.drop_columns(list(LINEAGE))}
    )
    ingest.ingest_extracts(folder, warehouse, utc(2025, 1, 1))
    tokyo_time = datetime(2025, 1, 3, 8, 5, 9, tzinfo=timezone(timedelta(hours=9)))
    ingest.ingest_extracts(folder, warehouse, tokyo_time)
    lineage = (utc(2025, 1, 2, 23, 5, 9), "batch_20250102_230509")
    assert_rows_equal(warehouse[SHIPMENTS.bronze].select(*LINEAGE), [lineage, lineage])


@pytest.mark.parametrize("ids", [["T1", "T1"], ["T1", None]])
def test_invalid_master_key_fails_before_any_master_is_replaced(
    spark, tmp_path, warehouse, ids
):
    carriers = made_up.table(
        CARRIER, [{"carrier_id": carrier_id} for carrier_id in ids]
    )
    with pytest.raises(ingest.InvalidMasterKeyError, match="dim_carrier"):
        ingest.load_masters(
            make_feed_folder(spark, tmp_path, {CARRIER: carriers}), warehouse
        )
    assert PLANT.table not in warehouse


def test_calendar_uses_iso_week_with_calendar_year(spark):
    assert build_calendar(spark).count() == 1461
    assert_rows_equal(
        build_calendar(spark, date(2024, 12, 29), date(2024, 12, 30)),
        [
            (date(2024, 12, 29), 2024, 4, 12, 52, 7, 1),
            (date(2024, 12, 30), 2024, 4, 12, 1, 1, 0),
        ],
    )


def test_comment_preserves_special_characters_and_skips_empty_values(spark, warehouse):
    warehouse.replace(
        "notes", create_literal_df(spark, [("P1", 1)], "plant_id string, n int")
    )
    comment = 'It\'s a "count" \\ of ${things}'
    warehouse.comment(
        "notes", comment, {"n": comment, "plant_id": "", "absent": "ignored"}
    )
    warehouse.comment("notes", "", {})
    assert spark.catalog.getTable(warehouse.qualified("notes")).description == comment
    columns = spark.catalog.listColumns(warehouse.qualified("notes"))
    assert [column.description for column in columns] == ["Plant's id", comment]


def test_replace_preserves_table_on_failure_and_open_readers_on_success(
    spark, warehouse
):
    for size in (1, 2):
        warehouse.replace("ids", spark.range(size))
    previous_df = warehouse["ids"]
    with pytest.raises(PySparkException, match="made-up"):
        warehouse.replace(
            "ids", spark.range(9).filter("id < 8 OR raise_error('made-up failure')")
        )
    assert warehouse["ids"].count() == 2
    warehouse.replace("ids", warehouse["ids"].union(spark.range(1)))
    assert (previous_df.count(), warehouse["ids"].count()) == (2, 3)


def test_replace_with_same_schema_does_not_drop_table(spark, warehouse, monkeypatch):
    df = create_literal_df(spark, [("P1", 1.0)], "plant_id string, revenue double")
    warehouse.replace("margins", df)
    statements, run_sql = [], spark.sql
    monkeypatch.setattr(
        spark, "sql", lambda *args: statements.append(args[0]) or run_sql(*args)
    )
    warehouse.replace("margins", df.union(df))
    assert warehouse["margins"].count() == 2 and not any(
        "DROP" in sql for sql in statements
    )
    warehouse.replace("margins", df.drop("revenue"))
    assert_rows_equal(warehouse["margins"], [("P1",)])


def test_latest_reads_table_replaced_by_another_process(spark, tmp_path):
    writer, reader = (
        Warehouse(spark, name, str(tmp_path)) for name in ("writing", "reading")
    )
    for size in (1, 2, 3):
        writer.replace("ids", spark.range(size))
        assert reader.latest("ids").count() == size


def test_replace_rejects_table_created_by_another_tool(spark, warehouse):
    spark.range(3).write.saveAsTable(warehouse.qualified("theirs"))
    with pytest.raises(ValueError, match="another tool"):
        warehouse.replace("theirs", spark.range(1))
    assert warehouse["theirs"].count() == 3


def test_replace_removes_old_partitions_in_dynamic_overwrite_mode(
    spark, tmp_path, configure
):
    configure("spark.sql.sources.partitionOverwriteMode", "dynamic")
    warehouse = Warehouse(spark, "by_day", str(tmp_path))
    for day in (1, 2, 3):
        df = spark.sql(f"SELECT 1 AS n, DATE '2025-01-0{day}' AS date")
        warehouse.replace("days", df, partition_by="date")
    assert_rows_equal(warehouse["days"], [(1, date(2025, 1, 3))])


def test_replace_partitions_preserves_other_partitions(spark, warehouse):
    for rows in ([(1, "a"), (2, "a"), (3, "b/c")], [(4, "a")]):
        warehouse.replace_partitions(
            "log", create_literal_df(spark, rows, "n int, run string"), "run"
        )
    assert_rows_equal(warehouse["log"], [(4, "a"), (3, "b/c")])


def test_tables_are_recovered_after_catalog_loss(spark, tmp_path):
    df = create_literal_df(
        spark, [(1, "2025-01-01", made_up.DAY)], "n int, run string, date date"
    )
    warehouse = Warehouse(spark, "forgetful", str(tmp_path / "with space"))
    warehouse.replace("plain", spark.range(5))
    warehouse.replace("plain", df)
    warehouse.replace_dated("dated", df)
    warehouse.replace_partitions("log", df, "run")
    for name in ("plain", "dated", "log"):
        spark.sql(f"DROP TABLE {warehouse.qualified(name)}")
        recovered_df = Warehouse(spark, "forgetful")[name].select("n", "run", "date")
        assert_rows_equal(recovered_df, [(1, "2025-01-01", made_up.DAY)])
    with pytest.raises(KeyError):
        warehouse["never_written"]


def test_empty_tables_are_recovered_with_schema_and_partitioning(spark, warehouse):
    empty_df = create_literal_df(spark, [], "n int, key string")
    warehouse.replace("partitioned", empty_df, partition_by="key")
    warehouse.replace("plain", empty_df)
    for name in ("partitioned", "plain"):
        columns = spark.catalog.listColumns(warehouse.qualified(name))
        spark.sql(f"DROP TABLE {warehouse.qualified(name)}")
        assert warehouse[name].isEmpty()
        assert spark.catalog.listColumns(warehouse.qualified(name)) == columns


def test_table_file_format_is_configurable(spark, tmp_path):
    Warehouse(spark, "in_orc", str(tmp_path), file_format="orc").replace(
        "ids", spark.range(3)
    )
    assert spark.read.orc(str(tmp_path / "ids" / "a")).count() == 3


def test_materialized_files_are_deleted_on_exit(spark):
    with scratch.materialized(spark.range(3)) as df:
        first_file = df.inputFiles()[0]
        assert df.count() == 3 and files.glob_files(spark, first_file)
    assert not files.glob_files(spark, first_file)


def test_cluster_requires_shared_scratch_directory():
    def make_fake_session(conf: dict) -> SimpleNamespace:
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    configured_session = make_fake_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert scratch.new_scratch_path(configured_session).startswith(
        "hdfs:///shared/millrace_"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(make_fake_session({}))


def test_new_database_on_cluster_rejects_local_warehouse_directory():
    cluster_session = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": "file:/home/someone/spark-warehouse"},
        sparkContext=SimpleNamespace(master="yarn"),
        catalog=SimpleNamespace(databaseExists=lambda name: False),
    )
    with pytest.raises(RuntimeError, match="location"):
        Warehouse(cluster_session, "ops")


def test_run_concurrently_raises_after_other_tasks_finish(spark):
    finished = []

    def slow_task() -> None:
        time.sleep(0.2)
        finished.append("slow")

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, slow_task)
    assert finished == ["slow"]
