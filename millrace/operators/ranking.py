"""Running totals, row numbers and exact percentiles over groups of any size.

An ordered window over an entire group sorts that group in a single task. These operators instead
range-partition the rows into roughly equal partitions, compute a running total within each one,
and offset it by the total of the preceding partitions.

``groups`` must be non-null, low-cardinality label columns whose values are set by the caller,
such as a list name or column name.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.combine import aggregate
from millrace.scratch import materialize


def running_total(
    df: DataFrame, order_col: str, weight_expr: str, groups: Sequence[str] = ()
) -> DataFrame:
    """Add each group's exclusive running total (``weight_before``) and sum (``weight_total``).

    ``order_col`` must be unique within a group. Callers pre-aggregate to counts per value, which
    also reduces a frequent value to a single row.
    """
    # Range boundaries are sampled. Materialize so both downstream reads see the same partitions.
    partitioned_df = materialize(
        df.repartitionByRange(*groups, order_col).selectExpr(
            "*", f"{weight_expr} AS _weight", "spark_partition_id() AS _range"
        )
    )
    range_keys = [*groups, "_range"]
    group_window = f"PARTITION BY {', '.join(groups)}" if groups else ""
    offsets_df = aggregate(
        partitioned_df, range_keys, {"_sum": "sum(_weight)"}
    ).selectExpr(
        *range_keys,
        f"sum(_sum) OVER ({group_window} ORDER BY _range) - _sum AS _offset",
        f"sum(_sum) OVER ({group_window}) AS weight_total",
    )
    range_window = f"PARTITION BY {', '.join(range_keys)} ORDER BY {order_col} ROWS UNBOUNDED PRECEDING"
    # Safe to broadcast: the offset count is bounded by shuffle partitions plus group labels.
    return partitioned_df.join(F.broadcast(offsets_df), range_keys).selectExpr(
        *df.columns,
        f"_offset + sum(_weight) OVER ({range_window}) - _weight AS weight_before",
        "weight_total",
    )


def positions(
    df: DataFrame, order_col: str, groups: Sequence[str] = (), first: int = 0
) -> DataFrame:
    """Add ``position``, ranking a group's distinct ``order_col`` values ascending, nulls first."""
    totals_df = running_total(df, order_col, "1", groups)
    return totals_df.selectExpr(
        *df.columns, f"CAST(weight_before + {first} AS INT) AS position"
    )


def exact_percentiles(
    counts_df: DataFrame,
    value_col: str,
    count_col: str,
    percents: Sequence[int],
    groups: Sequence[str] = (),
) -> DataFrame:
    """Compute exact nearest-rank percentiles per group.

    Each percentile is the smallest value with at least that percentage of rows at or below it.
    ``counts_df`` has one row per group and distinct value. Output columns are named like ``p25``.
    """
    scaled_rank = f"100 * (weight_before + {count_col})"
    return aggregate(
        running_total(counts_df, value_col, count_col, groups),
        groups,
        {
            f"p{percent:02d}": f"min({value_col}) FILTER (WHERE {scaled_rank} >= {percent} * weight_total)"
            for percent in percents
        },
    )
