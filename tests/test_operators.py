import random
from collections import Counter
from datetime import date

import pytest
from pyspark.errors import ArithmeticException

from millrace.functions import dates, numbers
from millrace.operators.coercion import coerce_numerics
from millrace.operators.combine import merge_on_keys
from millrace.operators.ranking import exact_percentiles, positions, running_total
from millrace.operators.rules import (
    DROP,
    Rule,
    drop_invalid_rows,
    explode_failed_rules,
    rule_counts,
)
from millrace.operators.versions import (
    cast_columns,
    get_latest_records,
    get_latest_records_before,
)
from millrace.scratch import materialize
from millrace.session import create_literal_df
from tests.compare import as_tuples, assert_rows_equal
from tests.made_up import utc

RULES = (Rule("has_id", "id IS NOT NULL", DROP), Rule("qty_non_neg", "qty >= 0"))


@pytest.mark.parametrize("days", [[2, 4, None], [None], [3], [4, None, 1, 4]])
def test_latest_records_for_multiple_cutoffs_match_single_cutoff_results(spark, days):
    rng = random.Random(3)
    choices = (
        [None, *range(60)],
        [None, "", "a", "b"],
        [None, *(utc(2025, 1, day) for day in range(1, 6))],
        [None, -1.5, 2.0, float("inf")],
    )
    records = [tuple(map(rng.choice, choices)) for _ in range(300)] + [
        (99, None, None, None)
    ]
    df = create_literal_df(
        spark, records * 2, "id int, `odd name` string, at timestamp, qty double"
    )
    cutoffs = [day and utc(2025, 1, day) for day in days]
    snapshots = get_latest_records_before(df, ["id"], "at", cutoffs, materialize)
    for cutoff, snapshot in zip(cutoffs, snapshots, strict=True):
        expected = get_latest_records(
            df.filter(df.at < cutoff) if cutoff else df, ["id"], "at"
        )
        assert snapshot.dtypes == expected.dtypes
        assert Counter(snapshot.collect()) == Counter(expected.collect())


def test_cast_returns_null_on_overflow_unless_strict(spark):
    df = create_literal_df(
        spark, [("a", 2**31 - 1), ("b", 2**31)], "id string, `odd name` bigint"
    )
    assert_rows_equal(
        cast_columns(df, {"odd name": "int"}), [("a", 2**31 - 1), ("b", None)]
    )
    with pytest.raises(ArithmeticException):
        cast_columns(df, {"odd name": "int"}, strict=True).collect()


def test_latest_records_break_ties_in_column_order_with_nulls_last(spark):
    rows = [
        ("newer", "a", 1, 1),
        ("newer", None, None, 2),
        ("tie", None, 0, 1),
        ("tie", "b", 5, 1),
        ("tie", "b", 4, 1),
        ("code point", "\U0001f697", 0, 1),
        ("code point", "Ａ", 0, 1),
        (None, "x", 1, 1),
        (None, "x", 1, 1),
    ]
    df = create_literal_df(
        spark, rows, "id string, text string, qty int, version int"
    ).repartition(3)
    assert_rows_equal(
        get_latest_records(df, ["id"], "version"), [rows[1], rows[4], rows[6], rows[7]]
    )


def test_null_condition_fails_rule_and_only_drop_rules_remove_rows(spark):
    df = create_literal_df(
        spark, [("a", 1), ("b", None), (None, -1)], "id string, qty int"
    )
    assert_rows_equal(
        rule_counts(df, RULES),
        [("has_id", "drop", 2, 1), ("qty_non_neg", "warn", 1, 2)],
    )
    assert_rows_equal(drop_invalid_rows(df, RULES), [("a", 1), ("b", None)])
    assert_rows_equal(
        df.select("id", explode_failed_rules(RULES)),
        [
            ("b", "qty_non_neg", "warn"),
            (None, "has_id", "drop"),
            (None, "qty_non_neg", "warn"),
        ],
    )


@pytest.mark.parametrize("arguments", [("it's", "true"), ("fine", "true", "explode")])
def test_malformed_rules_are_rejected(arguments):
    with pytest.raises(ValueError):
        Rule(*arguments)


def test_merge_on_keys_matches_null_keys_and_keeps_unmatched_rows(spark):
    left = create_literal_df(spark, [(None, 1), ("a", 2)], "id string, x int")
    right = create_literal_df(spark, [(None, 3), ("b", 4)], "id string, y int")
    assert_rows_equal(
        merge_on_keys([left, right], ["id"]),
        [(None, 1, 3), ("a", 2, None), ("b", None, 4)],
    )


def test_running_totals_accumulate_across_range_partitions(spark, many_partitions):
    rng = random.Random(1)
    rows = [
        (group, value, rng.randrange(9)) for group in "ab" for value in range(-200, 200)
    ]
    expected = []
    for group, value, weight in rows:
        group_rows = [row for row in rows if row[0] == group]
        preceding_total = sum(row[2] for row in group_rows if row[1] < value)
        expected.append(
            (group, value, weight, preceding_total, sum(row[2] for row in group_rows))
        )
    rng.shuffle(rows)
    df = create_literal_df(spark, rows, "label string, value int, weight bigint")
    assert_rows_equal(running_total(df, "value", "weight", ["label"]), expected)


def test_positions_use_code_point_order_with_nulls_first(spark, many_partitions):
    ordered = [None, "", "CU1", "CU10", "CU2", "cu1", "Ａ", "\U0001f697"]
    df = create_literal_df(
        spark, [(text,) for text in reversed(ordered)], "text string"
    )
    expected = [(text, position) for position, text in enumerate(ordered, start=1)]
    assert_rows_equal(positions(df, "text", first=1), expected)


def test_exact_percentiles_do_not_interpolate(spark, many_partitions):
    uniform = [("even", value, 1) for value in (1.0, 2.0, 3.0, 4.0)]
    skewed = [
        ("lopsided", -1.0, 3),
        ("lopsided", 0.0, 10**12),
        ("lopsided", 7.0, 10**12),
    ]
    counts_df = create_literal_df(
        spark, uniform + skewed, "label string, value double, n bigint"
    )
    assert_rows_equal(
        exact_percentiles(counts_df, "value", "n", [25, 50, 75], ["label"]),
        [("even", 1.0, 2.0, 3.0), ("lopsided", 0.0, 0.0, 7.0)],
    )


def test_coerces_column_with_any_numeric_value(spark):
    numeric = {" -1.5e2 ": -150.0, "+.5": 0.5, "7.": 7.0}
    non_numeric = [
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "0x1F",
        "1,000",
        "١",
        "1\n",
        "\t1",
        "",
        None,
    ]
    rows = [
        (text, text if text in non_numeric else "word", 1)
        for text in [*numeric, *non_numeric]
    ]
    coerced_df, report = coerce_numerics(
        create_literal_df(spark, rows, "`a.b` string, c string, d int")
    )
    assert_rows_equal(
        coerced_df, [(numeric.get(text), unchanged, 1) for text, unchanged, _ in rows]
    )
    assert_rows_equal(
        report, [("a.b", "double", 13, 3, -142.5), ("c", "string", 13, 13, None)]
    )


def test_coercion_is_noop_without_string_columns(spark):
    coerced_df, report = coerce_numerics(spark.range(2))
    assert as_tuples(coerced_df) == [(0,), (1,)] and report.isEmpty()


@pytest.mark.parametrize(
    ("value", "percent", "money"),
    [
        (1234.5, "1234.5%", "$1,234.50"),
        (-0.75, "-0.8%", "-$0.75"),
        (0.25, "0.3%", "$0.25"),
        (1.005, "1.0%", "$1.01"),
        (8.9499999999999, "9.0%", "$8.95"),
        (-0.004, "0.0%", "$0.00"),
    ],
)
def test_number_formatting_rounds_half_away_from_zero(spark, value, percent, money):
    formatted_df = spark.sql(f"SELECT {value}D AS x").selectExpr(
        numbers.format_percent("x"), numbers.format_currency("x")
    )
    assert tuple(formatted_df.first()) == (percent, money)


def test_utc_conversions_floor_pre_epoch_timestamps(spark):
    df = create_literal_df(spark, [(utc(1969, 12, 31, 23, 59),)], "at timestamp")
    day_expr = dates.utc_day("at")
    actual = df.selectExpr(
        f"{day_expr} AS day", dates.utc_hour("at"), dates.utc_midnight(day_expr)
    )
    assert_rows_equal(
        actual, [(date(1969, 12, 31), utc(1969, 12, 31, 23), utc(1969, 12, 31))]
    )


@pytest.mark.parametrize(("month", "first"), [(1, 1), (3, 1), (4, 4), (9, 7), (12, 10)])
def test_current_quarter_filter_starts_on_first_day_of_quarter(month, first):
    assert (
        dates.current_quarter_filter(date(2025, month, 15))
        == f"date >= DATE '2025-{first:02d}-01'"
    )
