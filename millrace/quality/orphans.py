"""Referential integrity checks between the silver fact tables and the master tables."""

from pyspark.sql import DataFrame

from millrace.operators.combine import aggregate, union_by_name
from millrace.session import create_literal_df
from millrace.sources.schemas import FEEDS, MASTERS, WORK_CENTER, Feed, Tables

_FOREIGN_KEYS = {
    feed: [master.key for master in MASTERS if master.key in feed.columns]
    for feed in FEEDS
}


def orphan_report(tables: Tables) -> DataFrame:
    """Count nulls, orphan keys and plant mismatches per silver table and foreign key.

    Keys must match exactly, including case and trailing whitespace. Facts are pre-aggregated by
    key before joining the master tables, so the join has no skew and needs no broadcast.
    """
    key_counts_df = aggregate(
        union_by_name(
            _explode_foreign_keys(feed, tables[feed.silver]) for feed in FEEDS
        ),
        ["table_name", "column_name", "id", "stated_plant"],
        {"uses": "count(1)"},
    )
    master_keys_df = union_by_name(
        tables[master.table].selectExpr(
            f"'{master.key}' AS column_name",
            f"{master.key} AS id",
            f"{_plant_id_expr(master.key)} AS home_plant",
            "true AS known",
        )
        for master in MASTERS
    )
    # Add a zero-count row per foreign key so that an empty table still reports zeros.
    zero_counts_df = create_literal_df(
        key_counts_df.sparkSession,
        [
            (feed.silver, column, 0)
            for feed, columns in _FOREIGN_KEYS.items()
            for column in columns
        ],
        "table_name string, column_name string, uses bigint",
    )
    orphan_condition = "id IS NOT NULL AND known IS NULL"
    mismatch_count_expr = "sum(if(stated_plant != home_plant, uses, 0))"
    return aggregate(
        union_by_name(
            [
                key_counts_df.join(master_keys_df, ["column_name", "id"], "left"),
                zero_counts_df,
            ]
        ),
        ["table_name", "column_name"],
        {
            "row_count": "sum(uses)",
            "null_rows": "sum(if(id IS NULL, uses, 0))",
            "orphan_rows": f"sum(if({orphan_condition}, uses, 0))",
            "orphan_values": f"count(DISTINCT if({orphan_condition}, id, NULL))",
            "wrong_plant_rows": f"if(column_name = '{WORK_CENTER.key}', {mismatch_count_expr}, NULL)",
        },
    )


def _explode_foreign_keys(feed: Feed, fact_df: DataFrame) -> DataFrame:
    struct_exprs = ", ".join(
        f"struct('{column}' AS column_name, {column} AS id, {_plant_id_expr(column)} AS stated_plant)"
        for column in _FOREIGN_KEYS[feed]
    )
    return fact_df.selectExpr(
        f"'{feed.silver}' AS table_name", f"inline(array({struct_exprs}))"
    )


def _plant_id_expr(column: str) -> str:
    """Return the plant ID expression for a key, or NULL. Only work centers belong to a plant."""
    return "plant_id" if column == WORK_CENTER.key else "string(NULL)"
