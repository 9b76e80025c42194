"""Helpers for aggregating DataFrames and combining them without joins."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.names import alias_expressions, quoted


def aggregate(
    df: DataFrame, keys: Sequence[str | Column], aggs: Mapping[str, str]
) -> DataFrame:
    """Group by ``keys`` and compute the named SQL aggregates. With no keys, return a single row."""
    return df.groupBy(*keys).agg(*map(F.expr, alias_expressions(aggs)))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def merge_on_keys(dfs: Iterable[DataFrame], keys: Sequence[str] = ()) -> DataFrame:
    """Merge DataFrames that each have at most one row per key and share no non-key columns.

    Equivalent to a null-safe full outer join, but needs only one shuffle regardless of the number
    of inputs, and avoids a cross join for single-row DataFrames.
    """
    union_df = union_by_name(dfs)
    value_cols = [name for name in union_df.columns if name not in keys]
    return aggregate(
        union_df, keys, {name: f"max({quoted(name)})" for name in value_cols}
    )
