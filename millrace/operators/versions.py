"""Type casting and version-based deduplication of raw records."""

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.names import quoted
from millrace.operators.combine import aggregate


def cast_columns(
    df: DataFrame, column_types: Mapping[str, str], strict: bool = False
) -> DataFrame:
    """Cast the named columns, preserving order. Invalid values become null, or raise if strict."""
    cast_func = "cast" if strict else "try_cast"

    def build_select_expr(name: str) -> str:
        if name not in column_types:
            return quoted(name)
        return f"{cast_func}({quoted(name)} AS {column_types[name]}) AS {quoted(name)}"

    return df.selectExpr(*map(build_select_expr, df.columns))


def get_latest_records(
    df: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``version_col``. Null is a valid key.

    Ties are broken by the remaining columns in schema order, ascending with nulls last, so the
    result is deterministic regardless of input order or task retries.

    Hot keys do not cause skew. Spark applies ``row_number() = 1`` to each input partition before
    the shuffle (a partial ``WindowGroupLimit``), so each partition emits at most one row per key.
    """
    keys_sql = ", ".join(map(quoted, keys))
    tiebreak_cols = [name for name in df.columns if name not in (*keys, version_col)]
    order_sql = ", ".join(
        [
            f"{quoted(version_col)} DESC",
            *(f"{quoted(c)} NULLS LAST" for c in tiebreak_cols),
        ]
    )
    # Lead with a hash: sorts compare an 8-byte prefix first, and sequential IDs all share theirs.
    rank_expr = f"row_number() OVER (PARTITION BY xxhash64({keys_sql}), {keys_sql} ORDER BY {order_sql})"
    return df.selectExpr("*", f"{rank_expr} AS _rank").filter("_rank = 1").drop("_rank")


def get_latest_records_before(
    df: DataFrame,
    keys: Sequence[str],
    version_col: str,
    cutoffs: Sequence[datetime | None],
    materialize_fn: Callable[[DataFrame], DataFrame],
) -> list[DataFrame]:
    """For each cutoff, deduplicate the rows timestamped before it, as ``get_latest_records`` does.

    A cutoff of None includes all rows. All cutoffs share one shuffle: they split time into
    periods, ``materialize_fn`` persists the latest record per key and period, and each cutoff
    selects the latest from its preceding periods. Each partition emits at most one row per key,
    even for hot keys.
    """
    boundaries = sorted({cutoff for cutoff in cutoffs if cutoff})
    before_flags = (
        (F.col(quoted(version_col)) < ts).eqNullSafe(True).cast("int")
        for ts in boundaries
    )
    with_period_df = df.withColumn(
        "_period", len(boundaries) - sum(before_flags, F.lit(0))
    )
    if None not in cutoffs:
        with_period_df = with_period_df.filter(f"_period < {len(boundaries)}")
    tiebreak_cols = [name for name in df.columns if name not in (*keys, version_col)]
    sort_exprs = [f"-unix_micros({quoted(version_col)})", *map(quoted, tiebreak_cols)]
    # Structs sort nulls first, so precede each field with an IS NULL flag to sort them last.
    struct_fields = ", ".join(
        [*(f"{expr} IS NULL, {expr}" for expr in sort_exprs), quoted(version_col)]
    )
    latest_aggs = {
        f"_best_{period}": f"min(struct({struct_fields})) FILTER (WHERE _period = {period})"
        for period in range(len(boundaries) + 1)
    }
    key_cols = list(map(quoted, keys))
    key_hash = F.xxhash64(*key_cols).alias("_spread")
    candidates_df = materialize_fn(
        aggregate(with_period_df, [key_hash, *key_cols], latest_aggs).drop("_spread")
    )

    def build_snapshot(cutoff: datetime | None) -> DataFrame:
        period_cols = list(latest_aggs)[: [*boundaries, None].index(cutoff) + 1]
        latest_df = candidates_df.selectExpr(
            *key_cols, f"least(NULL, {', '.join(period_cols)}) AS _row"
        )
        return latest_df.filter(
            f"coalesce({', '.join(period_cols)}) IS NOT NULL"
        ).select(
            *(
                quoted(name) if name in keys else f"_row.{quoted(name)}"
                for name in df.columns
            )
        )

    return list(map(build_snapshot, cutoffs))
