"""Measure column distribution drift between a baseline and a current snapshot.

The metric is the population stability index (PSI): the sum over bins of ``(p - q) * ln(p / q)``,
where p and q are the proportions of current and baseline rows in the bin. By convention, a PSI
below 0.1 is stable and a PSI above 0.25 indicates significant drift.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.monitoring.columns import ColumnSet, is_number, is_text
from millrace.operators.combine import aggregate

BINS = 10

# Offset from the baseline minimum, in bin widths. The 5e-10 epsilon prevents floating-point error
# from pushing a value on a bin edge into the lower bin.
_BIN_POSITION = f"{BINS} * (value - low) / if(high = low, 1, high - low) + 5e-10"
_BIN_INDEX = f"""CASE WHEN step <= 0 THEN -1
                WHEN step >= {BINS} + 1e-9 THEN {BINS}
                WHEN step >= {BINS} THEN {BINS - 1}
                ELSE floor(step) END"""

BIN_COUNTS = {
    "baseline_count": "count_if(NOT is_current)",
    "current_count": "count_if(is_current)",
}
ROW_COUNTS = {
    "baseline_rows": "sum(baseline_count)",
    "current_rows": "sum(current_count)",
}
_NULL_RATE = "try_divide(sum({side}_count - {side}_values), sum({side}_count))"

# Clamp proportions to at least 1e-6 so the PSI stays finite when a bin is empty in one snapshot.
_P = "greatest(current_count / current_total, 1e-6)"
_Q = "greatest(baseline_count / baseline_total, 1e-6)"
PSI = f"sum(if(baseline_total > 0 AND current_total > 0, ({_P} - {_Q}) * ln({_P} / {_Q}), NULL))"


def numeric_drift(
    baseline: Mapping[str, DataFrame], current: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the PSI and each snapshot's row count, null rate and mean for every numeric column.

    Uses ten equal-width bins over the baseline range, plus underflow, overflow and null bins.
    """
    columns = ColumnSet(baseline, is_number)
    baseline_df = columns.cells(baseline, "double")
    current_df = columns.cells(current, "double")
    ranges_df = aggregate(
        baseline_df, ["slot"], {"low": "min(value)", "high": "max(value)"}
    )
    # Safe to broadcast: there is one range per column, regardless of table size.
    long_df = union_snapshots(baseline_df, current_df).join(
        F.broadcast(ranges_df), "slot", "left"
    )
    bins_df = aggregate(
        long_df.selectExpr("*", f"{_BIN_POSITION} AS step", f"{_BIN_INDEX} AS bin"),
        ["slot", "bin"],
        {
            **BIN_COUNTS,
            "baseline_values": "count(value) FILTER (WHERE NOT is_current)",
            "current_values": "count(value) FILTER (WHERE is_current)",
            "baseline_sum": "sum(value) FILTER (WHERE NOT is_current)",
            "current_sum": "sum(value) FILTER (WHERE is_current)",
        },
    ).selectExpr(
        "*",
        "sum(baseline_count) OVER (PARTITION BY slot) AS baseline_total",
        "sum(current_count) OVER (PARTITION BY slot) AS current_total",
    )
    agg_exprs = {
        **ROW_COUNTS,
        "baseline_null_rate": _NULL_RATE.format(side="baseline"),
        "current_null_rate": _NULL_RATE.format(side="current"),
        "baseline_mean": "try_divide(sum(baseline_sum), sum(baseline_values))",
        "current_mean": "try_divide(sum(current_sum), sum(current_values))",
        "psi": f"if(sum(baseline_values) > 0, {PSI}, NULL)",
    }
    return columns.labelled(aggregate(bins_df, ["slot"], agg_exprs)).fillna(
        0, list(ROW_COUNTS)
    )


def category_drift(
    baseline: Mapping[str, DataFrame], current: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the PSI, snapshot row counts and new/lost category counts for every string column.

    Each distinct value, including null, is a bin. Cardinality is unbounded, so the bins stay
    distributed and only the per-column totals are broadcast.
    """
    columns = ColumnSet(baseline, is_text)
    long_df = union_snapshots(
        columns.cells(baseline, "string"), columns.cells(current, "string")
    )
    bins_df = aggregate(long_df, ["slot", "value"], BIN_COUNTS)
    totals_df = aggregate(bins_df, ["slot"], ROW_COUNTS).toDF(
        "slot", "baseline_total", "current_total"
    )
    count_exprs = {
        **ROW_COUNTS,
        "new_categories": "count_if(baseline_count = 0)",
        "lost_categories": "count_if(current_count = 0)",
    }
    # Safe to broadcast: there is one row of totals per column, regardless of table size.
    drift_df = aggregate(
        bins_df.join(F.broadcast(totals_df), "slot"),
        ["slot"],
        {**count_exprs, "psi": PSI},
    )
    return columns.labelled(drift_df).fillna(0, list(count_exprs))


def union_snapshots(baseline_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Union both snapshots, adding an ``is_current`` flag to distinguish them."""
    flagged_baseline_df = baseline_df.selectExpr("*", "false AS is_current")
    return flagged_baseline_df.unionByName(
        current_df.selectExpr("*", "true AS is_current")
    )
