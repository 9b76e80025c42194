"""Jobs that ingest source feeds and master data into the warehouse."""

from collections.abc import Mapping
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.coercion import coerce_numerics
from millrace.operators.combine import aggregate, union_by_name
from millrace.session import map_concurrently, create_literal_df
from millrace.sources.feed_folder import FeedFolder
from millrace.sources.schemas import BATCH_ID, FEEDS, INGESTED_AT, MASTERS, Tables
from millrace.sources.warehouse import Warehouse

_MAX_ERROR_EXAMPLES = 5


class InvalidMasterKeyError(ValueError):
    """Raised for a null or duplicate master key, which would drop or fan out fact rows in joins."""


def add_lineage_columns(df: DataFrame, loaded_at: datetime) -> DataFrame:
    """Add the lineage columns: the ingestion timestamp and a batch ID derived from it."""
    loaded_at_utc = loaded_at.astimezone(timezone.utc)
    batch_id = f"batch_{loaded_at_utc:%Y%m%d_%H%M%S}"
    return df.withColumns(
        {INGESTED_AT: F.lit(loaded_at_utc), BATCH_ID: F.lit(batch_id)}
    )


def ingest_extracts(
    folder: FeedFolder, warehouse: Warehouse, loaded_at: datetime
) -> None:
    """Overwrite the bronze tables with full, uncleaned extracts, all tagged as a single batch.

    Every extract is validated against its schema before any table is written.
    """
    extracts = map_concurrently(warehouse.spark, folder.extract, FEEDS)
    bronze_dfs = {
        feed.bronze: add_lineage_columns(df, loaded_at)
        for feed, df in zip(FEEDS, extracts)
    }
    _replace_all(warehouse, bronze_dfs)


def ingest_untyped_extract(
    extract_df: DataFrame, warehouse: Warehouse, name: str
) -> DataFrame:
    """Cast an all-string extract's numeric columns, store it and return a report of lost values."""
    coerced_df, report_df = coerce_numerics(extract_df)
    warehouse.replace(name, coerced_df)
    return report_df


def copy_feeds(source: Tables, warehouse: Warehouse) -> None:
    """Overwrite the bronze tables with feeds that already have lineage columns."""
    _replace_all(
        warehouse, _read_all(source, warehouse, [feed.bronze for feed in FEEDS])
    )


def load_masters(source: Tables, warehouse: Warehouse) -> None:
    """Overwrite the master tables. Nothing is written if any has a null or duplicate key."""
    master_dfs = _read_all(source, warehouse, [master.table for master in MASTERS])
    keys_df = union_by_name(
        master_dfs[master.table].selectExpr(
            f"'{master.extract}' AS master", f"{master.key} AS id"
        )
        for master in MASTERS
    )
    key_counts_df = aggregate(keys_df, ["master", "id"], {"uses": "count(1)"})
    invalid_keys = key_counts_df.filter("id IS NULL OR uses > 1").take(
        _MAX_ERROR_EXAMPLES
    )
    if invalid_keys:
        raise InvalidMasterKeyError(
            "; ".join(
                f"{row.master} has id {row.id!r} in {row.uses} row(s)"
                for row in invalid_keys
            )
        )
    _replace_all(warehouse, master_dfs)


def landing_summary(tables: Tables) -> DataFrame:
    """Return each bronze table's row count, distinct key count, date range and latest batch."""
    return union_by_name(
        aggregate(
            tables[feed.bronze],
            [],
            {
                "table_name": f"'{feed.bronze}'",
                "row_count": "count(1)",
                "key_count": f"count(DISTINCT {feed.key})",
                "first_date": "min(date)",
                "last_date": "max(date)",
                "ingested_at": f"max({INGESTED_AT})",
                "source_batch_id": f"max({BATCH_ID})",
            },
        )
        for feed in FEEDS
    )


def master_summary(tables: Tables) -> DataFrame:
    """Profile each master table column: row, null and distinct counts, and maximum length."""
    unpivoted_df = union_by_name(
        tables[master.table].selectExpr(
            f"'{master.table}' AS table_name",
            f"posexplode(array({', '.join(master.columns)})) AS (index, value)",
        )
        for master in MASTERS
    )
    stats_df = aggregate(
        unpivoted_df,
        ["table_name", "index"],
        {
            "cells": "count(1)",
            "nulls": "count_if(value IS NULL)",
            "different": "count(DISTINCT value)",
            "max_length": "max(length(value))",
        },
    )
    columns_df = create_literal_df(
        unpivoted_df.sparkSession,
        [
            (master.table, *column)
            for master in MASTERS
            for column in enumerate(master.columns)
        ],
        "table_name string, index int, column_name string",
    )
    return columns_df.join(stats_df, ["table_name", "index"], "left").selectExpr(
        "table_name",
        "column_name",
        "index + 1 AS position",
        "coalesce(cells, 0) AS row_count",
        "coalesce(nulls, 0) AS null_count",
        "coalesce(different, 0) AS distinct_count",
        "max_length",
    )


def _read_all(
    source: Tables, warehouse: Warehouse, names: list[str]
) -> dict[str, DataFrame]:
    return dict(
        zip(names, map_concurrently(warehouse.spark, source.__getitem__, names))
    )


def _replace_all(warehouse: Warehouse, tables: Mapping[str, DataFrame]) -> None:
    map_concurrently(
        warehouse.spark, lambda name: warehouse.replace(name, tables[name]), tables
    )
