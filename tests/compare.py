"""Helpers for running reference SQL in DuckDB and comparing Spark results against it."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from numpy.testing import assert_allclose
from pyspark.sql import DataFrame

from millrace.sources.schemas import FEEDS, MASTERS


def connect_duckdb(
    feed_dir: str, loaded_before: datetime | None = None
) -> duckdb.DuckDBPyConnection:
    """Open an in-memory connection with a view for each feed and master table in ``feed_dir``."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for name in [feed.bronze for feed in FEEDS] + [
        master.extract for master in MASTERS
    ]:
        path = Path(feed_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        has_cutoff = loaded_before and name.startswith("bronze_")
        predicate = f"_ingested_at < '{loaded_before}'" if has_cutoff else "true"
        connection.sql(
            f"CREATE VIEW {name} AS FROM read_parquet('{files}') WHERE {predicate}"
        )
    return connection


def as_arrow(result) -> pa.Table:
    if isinstance(result, DataFrame):
        return result.toArrow()
    return result if isinstance(result, pa.Table) else result.to_arrow_table()


def as_tuples(result) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in as_arrow(result).columns)))


def assert_tables_equal(actual, expected, ordered: bool = False) -> None:
    """Assert equal columns, types and rows. Floats use a tolerance, as summation order may vary."""
    actual = as_arrow(actual)
    expected = as_arrow(expected)
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    if not ordered:
        actual = _sort_table(actual)
        expected = _sort_table(expected)
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"{name} has other nulls"
        if pa.types.is_floating(actual_col.type):
            assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=name,
            )
        else:
            assert actual_col.equals(
                expected_col.cast(actual_col.type)
            ), f"{name} has other values"


def assert_rows_equal(actual, expected: list[tuple], ordered: bool = False) -> None:
    """Assert that a result's rows match a list of expected tuples."""
    actual_rows = as_tuples(actual)
    assert len(actual_rows) == len(
        expected
    ), f"{len(actual_rows)} rows, expected {len(expected)}"
    if not ordered:
        actual_rows = sorted(actual_rows, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual_rows, expected):
        assert len(row) == len(expected_row) and all(
            map(_is_close, row, expected_row)
        ), f"{row} != {expected_row}"


def pairwise_auc(samples: list[tuple]) -> float:
    """Compute the ROC AUC of (label, score) samples by comparing every positive-negative pair."""
    positives = [score for label, score in samples if label]
    negatives = [score for label, score in samples if not label]
    return sum((a > b) + (a == b) / 2 for a in positives for b in negatives) / (
        len(positives) * len(negatives)
    )


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split("[")[0]) for field in table.schema]


def _sort_table(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _is_close(value, wanted) -> bool:
    if isinstance(value, float) and isinstance(wanted, float):
        return math.isclose(value, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return value == wanted
