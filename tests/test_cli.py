import shlex

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from millrace import cli
from millrace.commands import COMMANDS
from millrace.sources.warehouse import Warehouse


@pytest.fixture
def run(spark, capsys):
    def run_command(command_line: str) -> str:
        cli.run(spark, cli.build_parser().parse_args(shlex.split(command_line)))
        return capsys.readouterr().out

    return run_command


@pytest.mark.parametrize("command", COMMANDS, ids=lambda command: command.__name__)
def test_every_command_has_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([command.__name__.replace("_", "-"), "--help"])
    assert (
        exc_info.value.code == 0
        and command.__doc__.split()[0] in capsys.readouterr().out
    )


def test_daily_job_runs_as_individual_commands(run, odd_dir, tmp_path):
    db_args = f"--database by_hand --location {tmp_path}/db"
    feed_args = f"--feeds {odd_dir}"
    date_args = "--as-of 2025-11-20"
    pq.write_table(pa.table({"qty": [10]}), tmp_path / "scenarios.parquet")
    for command_line, expected in {
        f"land-extracts {feed_args} {db_args}": "bronze_shipments",
        f"load-masters {feed_args} {db_args}": "silver_dim_plant",
        f"refresh {db_args}": "superseded_rows",
        f"rebuild-kpis {db_args}": "kpi_mean",
        f"keep-history production_orders {db_args}": "valid_from",
        f"quarantine {db_args}": "valid_date",
        f"score-risk {db_args} --model-version 7": "_v7",
        f"keep-predictions {db_args} {date_args}": "",
        f"compare-predictions {db_args} {date_args} --since 2025-11-20": "baseline_mean",
        f"what-if {db_args} --scenarios {tmp_path}/scenarios.parquet": " risk",
        f"publish-views {db_args}": "High-risk count",
        f"dictionary {db_args}": "Plant's id",
        f"profile {db_args} {date_args}": "probability",
        f"compare-profiles {db_args} {date_args} --since 2025-11-20": "oee_pct",
        f"estimate-profile {db_args}": "distinct_estimate",
        f"drift {feed_args} --since 2025-09-01": "lost_categories",
        f"check-alerts {db_args} {date_args} --threshold oee=99.5": "99.5",
        f"refresh-dashboard {db_args} {date_args}": "oee_trend",
        f"report filtered_oee {db_args} {date_args} --plant PL10": "PL10",
        f"report oee_breaches {db_args} {date_args} --below 101": "WO10",
    }.items():
        assert expected in run(command_line), command_line

    live_db_args = f"--database scored_live --location {tmp_path}/live"
    # Use a database name unknown to this session to simulate a new session without a metastore.
    with pytest.raises(SystemExit, match="--model-location"):
        run(f"stream shipments {feed_args} {live_db_args} --model-from nowhere")
    run(
        f"stream shipments {feed_args} {live_db_args} --model-from unseen --model-location {tmp_path}/db"
    )
    run(f"load-masters {feed_args} {live_db_args}")
    assert "PL10" in run(f"report delivery_risk_by_plant {live_db_args} {date_args}")


def test_report_runs_on_raw_feeds_and_writes_output(run, odd_dir, tmp_path):
    report_command = f"report top_plants_oee --feeds {odd_dir} --as-of 2025-11-20"
    run(f"{report_command} --output {tmp_path}/top")
    assert pq.read_table(tmp_path / "top").num_rows == 3
    run(f"{report_command} --limit 2 --output {tmp_path}/2")
    assert pq.read_table(tmp_path / "2").num_rows == 2
    with pytest.raises(SystemExit, match="no max_lead_days"):
        run(f"{report_command} --max-lead-days 3")
    with pytest.raises(SystemExit, match="either"):
        run("report top_plants_oee")


def test_incremental_commands_publish_silver_kpi_and_alert_views(
    spark, run, odd_dir, tmp_path
):
    options = f"--feeds {odd_dir} --database kept_current --location {tmp_path}"
    run(f"merge-loads plant_pnl {options}")
    run(f"stream planner_forecasts {options}")
    assert Warehouse(spark, "kept_current").views() == [
        "alerts_open_margin",
        "gold_capacity_utilization",
        "gold_plant_margin",
        "silver_planner_forecasts",
        "silver_plant_pnl",
    ]
