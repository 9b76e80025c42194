"""Row lineage for each ingestion batch."""

from pyspark.sql import DataFrame

from millrace.functions.dates import utc_day
from millrace.operators.combine import aggregate, union_by_name
from millrace.operators.rules import DROP, all_rules_condition
from millrace.plans import silver
from millrace.sources.schemas import BATCH_ID, FEEDS, INGESTED_AT, Tables


def lineage_report(tables: Tables) -> DataFrame:
    """Return current, dropped and superseded row counts and max ingestion delay per feed and batch.

    Flagging every raw row as latest or not would shuffle all versions of a hot key into one task.
    Instead, raw and deduplicated rows are counted separately; the difference is the superseded rows.
    """
    flagged_dfs = []
    for feed in FEEDS:
        bronze_df = tables[feed.bronze]
        batch_exprs = (
            f"'{feed.bronze}' AS table_name",
            f"{BATCH_ID} AS source_batch_id",
        )
        delay_expr = f"datediff({utc_day(INGESTED_AT)}, date) AS delay_days"
        is_valid_expr = f"{all_rules_condition(silver.RULES[feed], DROP)} AS kept"
        flagged_dfs.append(
            bronze_df.selectExpr(
                *batch_exprs, "true AS loaded", INGESTED_AT, delay_expr
            )
        )
        flagged_dfs.append(
            silver.survivors(feed, bronze_df).selectExpr(*batch_exprs, is_valid_expr)
        )
    return aggregate(
        union_by_name(flagged_dfs),
        ["table_name", "source_batch_id"],
        {
            "ingested_at": f"max({INGESTED_AT})",
            "loaded_rows": "count(loaded)",
            "current_rows": "count_if(kept)",
            "dropped_rows": "count_if(NOT kept)",
            "superseded_rows": "count(loaded) - count(kept)",
            "max_delay_days": "max(delay_days)",
        },
    )
