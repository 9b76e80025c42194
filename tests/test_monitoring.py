import math
from collections import defaultdict
from datetime import date, timedelta
from itertools import pairwise

import pytest

from millrace import plain_sql
from millrace.functions.dates import start_of_day
from millrace.monitoring import drift, profiles
from millrace.monitoring.queries import (
    approximate_profiles,
    profile_changes,
    weekly_kpi_profiles,
)
from millrace.plans import medallion
from millrace.plans.gold import DAILY_KPIS
from millrace.session import create_literal_df
from tests.compare import assert_rows_equal, connect_duckdb


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir", "empty_dir"])
def feed_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def kpi_columns(feed_dir) -> dict[str, dict[str, list]]:
    connection = connect_duckdb(feed_dir)
    return {
        kpi.name: connection.sql(plain_sql.build_standalone_sql(kpi.name))
        .to_arrow_table()
        .to_pydict()
        for kpi in DAILY_KPIS
    }


def assert_near_percentiles(row, values: list, percentiles: list[int]) -> None:
    """Assert that each estimate of percentile p lies between the exact percentiles p - 1 and p + 1."""
    ordered = sorted(value for value in values if isinstance(value, int | float))
    for percentile in percentiles:
        estimate = row[f"p{percentile:02d}"]
        if not ordered:
            assert estimate is None
            continue
        low, high = (
            ordered[math.ceil(len(ordered) * (percentile + d) / 100) - 1]
            for d in (-1, 1)
        )
        assert low - 1e-6 <= estimate <= high + 1e-6


def test_approximate_profiles_stay_within_error_bounds(spark, feed_dir, kpi_columns):
    rows = approximate_profiles(spark, feed_dir).collect()
    assert len({(row.table_name, row.column_name) for row in rows}) == len(rows) == 40
    for row in rows:
        values = kpi_columns[row.table_name][row.column_name]
        distinct_count = len(
            {round(v, 6) if isinstance(v, float) else v for v in values} - {None}
        )
        assert (row.row_count, row.null_count) == (len(values), values.count(None))
        assert abs(row.distinct_estimate - distinct_count) <= max(
            2, 0.05 * distinct_count
        )
        assert_near_percentiles(row, values, [25, 50, 75])


def test_sketches_stay_within_error_bounds_at_high_cardinality(spark):
    df = spark.range(300_000).selectExpr("id * id / 7 AS square")
    profile = profiles.approximate_profile({"squares": df}).first()
    assert profile.distinct_estimate == pytest.approx(300_000, rel=0.05)
    assert_near_percentiles(profile, [n * n / 7 for n in range(300_000)], [25, 50, 75])


def test_weekly_profiles_match_python_reference(spark, feed_dir, kpi_columns):
    weekly_values = defaultdict(list)
    for kpi in DAILY_KPIS:
        for day, value in zip(
            kpi_columns[kpi.name]["date"], kpi_columns[kpi.name][kpi.headline]
        ):
            weekly_values[kpi.headline, day - timedelta(day.weekday())].append(value)
    rows = weekly_kpi_profiles(spark, feed_dir).collect()
    assert sorted((row.kpi, row.week_start) for row in rows) == sorted(weekly_values)
    for row in rows:
        values = weekly_values[row.kpi, row.week_start]
        non_null = [value for value in values if value is not None]
        assert (row.row_count, row.null_count) == (
            len(values),
            len(values) - len(non_null),
        )
        assert row.mean == (
            pytest.approx(sum(non_null) / len(non_null)) if non_null else None
        )
        assert_near_percentiles(row, values, [5, 50, 95])


def test_store_profiles_overwrites_only_same_snapshot_and_reports_missing_tables(
    spark, warehouse
):
    assert profiles.store_profiles(warehouse, "none", ["absent"]) == ["absent"]
    for snapshot_id, row_count in [("monday", 1), ("tuesday", 2), ("tuesday", 3)]:
        warehouse.replace("ids", spark.range(row_count).selectExpr("string(id) AS id"))
        assert profiles.store_profiles(warehouse, snapshot_id, ["ids", "absent"]) == [
            "absent"
        ]
    stored_df = warehouse[profiles.PROFILES_TABLE].select(
        "snapshot_id", "distinct_count"
    )
    assert_rows_equal(stored_df, [("monday", 1), ("tuesday", 3)])


def test_changes_between_two_stored_snapshots(spark, warehouse):
    for snapshot_id, sizes in {"monday": [1, 3, 5], "tuesday": [6, 6, 9, None]}.items():
        warehouse.replace("parts", create_literal_df(spark, zip(sizes), "size int"))
        profiles.store_profiles(warehouse, snapshot_id, ["parts"])
    for snapshot_id in ("monday", "tuesday", "tuesday"):
        profiles.store_changes(warehouse, snapshot_id)
    expected = (
        "parts",
        "size",
        "monday",
        1,
        -1,
        0.25,
        2.0,
        1.5,
        0.866025404,
        "tuesday",
    )
    assert_rows_equal(warehouse[profiles.CHANGES_TABLE], [expected])


def test_successive_refreshes_do_not_rescan_raw_feeds(spark, odd_dir, monkeypatch):
    def spy_store_kpis(kpis, source, warehouse):
        input_files.append(
            [path for kpi in kpis for path in source[kpi.feed.silver].inputFiles()]
        )
        return store_kpis(kpis, source, warehouse)

    store_kpis, input_files = medallion.store_kpis, []
    monkeypatch.setattr(medallion, "store_kpis", spy_store_kpis)
    assert (
        profile_changes(spark, odd_dir, earlier_days=[date(2025, 9, 1)]).count() == 40
    )
    assert (
        len(input_files) == 2 and all(input_files) and "bronze_" not in str(input_files)
    )


def test_profile_changes_compares_consecutive_refreshes(spark, odd_dir):
    def get_profiles_before(day: date | None) -> dict:
        connection = connect_duckdb(odd_dir, day and start_of_day(day))
        rows = (
            connection.sql(plain_sql.build_standalone_sql("monitor_profiles"))
            .to_arrow_table()
            .to_pylist()
        )
        return {(row["table_name"], row["column_name"]): row for row in rows}

    def safe_divide(numerator, denominator):
        return None if numerator is None or not denominator else numerator / denominator

    def safe_subtract(current, previous):
        return None if None in (current, previous) else current - previous

    days = [date(2025, 8, 1), date(2025, 9, 1)]
    snapshot_ids = [*map(str, days), "2025-11-20"]
    expected = []
    for i, (previous_profiles, current_profiles) in enumerate(
        pairwise(map(get_profiles_before, [*days, None]))
    ):
        for column_key, current in current_profiles.items():
            previous = previous_profiles[column_key]
            metrics = (
                *(
                    safe_subtract(current[name], previous[name])
                    for name in ("row_count", "distinct_count")
                ),
                safe_subtract(
                    *(
                        safe_divide(row["null_count"], row["row_count"])
                        for row in (current, previous)
                    )
                ),
                *(
                    safe_divide(
                        safe_subtract(current[name], previous[name]), previous["stddev"]
                    )
                    for name in ("mean", "p50")
                ),
                safe_divide(current["stddev"], previous["stddev"]),
            )
            expected.append(
                (snapshot_ids[i + 1], *column_key, snapshot_ids[i], *metrics)
            )
    assert_rows_equal(profile_changes(spark, odd_dir, earlier_days=days), expected)


def test_drift_matches_hand_calculated_values(spark):
    def make_snapshot(*rows):
        return {"t": create_literal_df(spark, rows, "kind string, size int")}

    def compute_psi(*proportions: tuple[float, float]) -> float:
        return sum((p - q) * math.log(p / q) for p, q in proportions)

    baseline = make_snapshot(("a", 0), ("gone", 10))
    current = make_snapshot(("a", 9), ("a", 10), ("a", 11), (None, None))
    numeric_psi = compute_psi((1e-6, 0.5), (0.5, 0.5), (0.25, 1e-6), (0.25, 1e-6))
    category_psi = compute_psi((0.75, 0.5), (1e-6, 0.5), (0.25, 1e-6))
    expected_numeric = [("t", "size", 2, 4, 0.0, 0.25, 5.0, 10.0, numeric_psi)]
    assert_rows_equal(drift.numeric_drift(baseline, current), expected_numeric)
    assert_rows_equal(
        drift.category_drift(baseline, current),
        [("t", "kind", 2, 4, 1, 1, category_psi)],
    )
    assert drift.numeric_drift(current, current).first().psi == 0
    assert drift.category_drift(current, current).first().psi == 0
