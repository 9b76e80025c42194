"""Column-level table profiling: exact, approximate and weekly statistics."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from millrace.functions.dates import period_column
from millrace.functions.names import quoted
from millrace.functions.numbers import round_for_comparison
from millrace.monitoring.columns import LABEL_COLUMNS, ColumnSet, is_discrete, is_number
from millrace.operators.combine import aggregate, merge_on_keys, union_by_name
from millrace.operators.ranking import exact_percentiles
from millrace.plans.gold import DAILY_KPIS
from millrace.risk.predictions import PREDICTIONS_TABLE
from millrace.scratch import materialize
from millrace.sources.schemas import Tables
from millrace.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

PROFILES_TABLE = "monitor_profiles"
CHANGES_TABLE = "monitor_profile_changes"
MONITORED_TABLES = (*(kpi.name for kpi in DAILY_KPIS), PREDICTIONS_TABLE)

_COUNTS = {"row_count": "count(1)", "null_count": "count_if(value IS NULL)"}
_MOMENTS = ("min_value", "max_value", "mean", "stddev")
_QUARTILES = ("p25", "p50", "p75")
_STATISTICS = (*_COUNTS, "distinct_count", *_MOMENTS, *_QUARTILES)

# 2^14 HyperLogLog registers give distinct count estimates a standard error of 0.8 percent.
_SKETCH_BITS = 14
# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000


def exact_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table and column with counts and, if numeric, distribution statistics.

    Each table is scanned once to compute value frequencies, from which all statistics are derived.
    Quartiles use range-partitioned running totals, so no task holds an entire column.
    """
    columns = ColumnSet(tables, lambda data_type: True)
    frequencies = materialize(
        aggregate(
            columns.mixed_cells(tables), ["slot", "text", "number"], {"n": "count(1)"}
        )
    )
    count_aggs = {
        "row_count": "sum(n)",
        "null_count": "sum(if(text IS NULL AND number IS NULL, n, 0))",
        "distinct_count": "count(text)",
    }
    numeric_df = frequencies.filter("number IS NOT NULL").select("slot", "number", "n")
    # Clamp the mean: floating-point error could otherwise give a constant column a nonzero stddev.
    mean_expr = "least(greatest(sum(n * number) / sum(n), min(number)), max(number))"
    moment_aggs = {
        "min_value": "min(number)",
        "max_value": "max(number)",
        "stddev": "sqrt(try_divide(sum(n * pow(number - mean, 2)), sum(n) - 1))",
    }
    # Safe to broadcast: there is one mean per column, regardless of table size.
    with_mean_df = numeric_df.join(
        F.broadcast(aggregate(numeric_df, ["slot"], {"mean": mean_expr})), "slot"
    )
    stats_dfs = [
        aggregate(frequencies, ["slot"], count_aggs),
        aggregate(with_mean_df, ["slot", "mean"], moment_aggs),
        exact_percentiles(numeric_df, "number", "n", [25, 50, 75], ["slot"]),
    ]
    profile_df = columns.labels().join(
        merge_on_keys(stats_dfs, ["slot"]), "slot", "left"
    )
    return (
        profile_df.fillna(0, list(count_aggs))
        .withColumn("distinct_count", F.expr("if(is_discrete, distinct_count, NULL)"))
        .select(*LABEL_COLUMNS, *_STATISTICS)
    )


def store_profiles(
    warehouse: Warehouse,
    snapshot_id: str,
    table_names: Sequence[str] = MONITORED_TABLES,
) -> list[str]:
    """Write the tables' exact profiles as one snapshot and return the names of missing tables.

    Rerunning with the same ID overwrites that snapshot and preserves the others.
    """
    existing_tables = {
        name: warehouse[name] for name in table_names if name in warehouse
    }
    if missing_tables := [name for name in table_names if name not in existing_tables]:
        log.warning(
            "Not profiled, because they do not exist: %s", ", ".join(missing_tables)
        )
    if existing_tables:
        profile_df = exact_profile(existing_tables).withColumn(
            "snapshot_id", F.lit(snapshot_id)
        )
        warehouse.replace_partitions(PROFILES_TABLE, profile_df, "snapshot_id")
    return missing_tables


def read_profile(tables: Tables, snapshot_id: str) -> DataFrame:
    """Read a stored profile snapshot."""
    snapshot_df = tables[PROFILES_TABLE].filter(
        F.col("snapshot_id").cast("string") == snapshot_id
    )
    return snapshot_df.selectExpr(
        *LABEL_COLUMNS, "string(snapshot_id) AS snapshot_id", *_STATISTICS
    )


def profile_changes(
    tables: Tables, baseline_id: str | None, current_id: str
) -> DataFrame:
    """Compare two stored snapshots column by column, reading only the profiles table.

    Shifts are measured in baseline standard deviations, so they can be used to rank columns. A
    metric is null if any of its inputs is null or its denominator is 0.
    """
    baseline_df = read_profile(tables, baseline_id).selectExpr(
        *LABEL_COLUMNS, "struct(*) AS was"
    )
    current_df = read_profile(tables, current_id).selectExpr(
        *LABEL_COLUMNS, "struct(*) AS now"
    )
    null_rate = "try_divide({0}.null_count, {0}.row_count)"
    ratios = {
        "null_rate_change": f"{null_rate.format('now')} - {null_rate.format('was')}",
        "mean_shift": "try_divide(now.mean - was.mean, was.stddev)",
        "median_shift": "try_divide(now.p50 - was.p50, was.stddev)",
        "stddev_ratio": "try_divide(now.stddev, was.stddev)",
    }
    return baseline_df.join(current_df, list(LABEL_COLUMNS)).selectExpr(
        "now.snapshot_id",
        *LABEL_COLUMNS,
        "was.snapshot_id AS previous_snapshot_id",
        "now.row_count - was.row_count AS row_change",
        "now.distinct_count - was.distinct_count AS distinct_change",
        *(f"{round_for_comparison(ratio)} AS {name}" for name, ratio in ratios.items()),
    )


def store_changes(warehouse: Warehouse, snapshot_id: str) -> None:
    """Write the changes since the previous snapshot by ID. The first snapshot yields no rows."""
    earlier_df = warehouse[PROFILES_TABLE].filter(F.col("snapshot_id") < snapshot_id)
    previous_id = earlier_df.selectExpr("max(snapshot_id)").first()[0]
    changes_df = profile_changes(warehouse, previous_id, snapshot_id)
    warehouse.replace_partitions(CHANGES_TABLE, changes_df, "snapshot_id")


def profile_and_compare(warehouse: Warehouse, snapshot_id: str) -> None:
    """Run the monitoring job: write a profile snapshot of the monitored tables and its changes."""
    if len(store_profiles(warehouse, snapshot_id)) < len(MONITORED_TABLES):
        store_changes(warehouse, snapshot_id)


def approximate_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact row and null counts, plus approximate distinct counts and quartiles.

    Each table is scanned once, and only fixed-size sketches are shuffled, never input rows.
    Fractional values that match to six decimal places count as one distinct value.
    """

    def build_stats_expr(field: StructField) -> str:
        column = quoted(field.name)
        discretized = column if is_discrete(field.dataType) else f"rint({column} * 1e6)"
        # Hash first so the sketch gets a single input type and counts empty strings.
        hash_expr = f"if({column} IS NULL, NULL, xxhash64({discretized}))"
        numeric_expr = (
            f"double({column})" if is_number(field.dataType) else "double(NULL)"
        )
        return (
            f"struct(count(1) AS row_count, count_if({column} IS NULL) AS null_count,"
            f" hll_sketch_estimate(hll_sketch_agg({hash_expr}, {_SKETCH_BITS})) AS distinct_estimate,"
            f" {_approx_percentiles(numeric_expr, [0.25, 0.5, 0.75])} AS quartiles)"
        )

    def profile_table(name: str, df: DataFrame) -> DataFrame:
        wide_df = aggregate(
            df, [], {field.name: build_stats_expr(field) for field in df.schema}
        )
        long_df = wide_df.unpivot([], None, "column_name", "figures")
        return long_df.select(
            F.lit(name).alias("table_name"), "column_name", "figures.*"
        )

    return union_by_name(
        profile_table(name, df) for name, df in tables.items()
    ).selectExpr(
        "* EXCEPT (quartiles)",
        *(f"quartiles[{i}] AS {name}" for i, name in enumerate(_QUARTILES)),
    )


def weekly_profiles(tables: Tables) -> DataFrame:
    """Compute the weekly mean and approximate percentiles of each KPI table's headline metric."""
    aggs = {
        **_COUNTS,
        "mean": "avg(value)",
        "spread": _approx_percentiles("value", [0.05, 0.5, 0.95]),
    }
    return union_by_name(
        aggregate(
            tables[kpi.name].selectExpr(
                period_column("week_start"), f"{kpi.headline} AS value"
            ),
            ["week_start"],
            aggs,
        ).selectExpr(
            f"'{kpi.headline}' AS kpi",
            "* EXCEPT (spread)",
            "spread[0] AS p05",
            "spread[1] AS p50",
            "spread[2] AS p95",
        )
        for kpi in DAILY_KPIS
    )


def _approx_percentiles(value_expr: str, probabilities: Sequence[float]) -> str:
    probabilities_sql = ", ".join(map(str, probabilities))
    return f"percentile_approx({value_expr}, array({probabilities_sql}), {_PERCENTILE_ACCURACY})"
