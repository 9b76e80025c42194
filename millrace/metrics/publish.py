"""Job that publishes the metric views to the catalog for SQL-only clients."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.names import alias_expressions, quoted
from millrace.metrics.views import PUBLISHED_VIEWS, MetricView
from millrace.operators.combine import aggregate, merge_on_keys, union_by_name
from millrace.plans.dictionary import sync_table_comments
from millrace.session import create_literal_df
from millrace.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_REPORT_SCHEMA = (
    "view_name string, measure string, source_table string, status string, view_rows bigint,"
    " total double"
)


def publish_views(
    warehouse: Warehouse, views: Sequence[MetricView] = PUBLISHED_VIEWS
) -> list[str]:
    """Create or replace each view whose source table exists, and return the published view names.

    A published view has one row per combination of all its dimensions and one column per measure.
    """
    sync_table_comments(warehouse)
    created = []
    for view in views:
        if view.source not in warehouse:
            log.warning("Skipped %s: there is no table %s", view.name, view.source)
            continue
        grain = ", ".join(view.dimensions)
        warehouse.replace_view(
            view.name,
            f"SELECT {grain}, {', '.join(alias_expressions(view.measures))}"
            f" FROM {warehouse.qualified(view.source)} GROUP BY {grain}",
            source=view.source,
            comment=view.about,
        )
        created.append(view.name)
    log.info("Views in %s: %s", warehouse.database, ", ".join(warehouse.views()))
    return created


def publication_report(
    warehouse: Warehouse,
    created: Sequence[str],
    views: Sequence[MetricView] = PUBLISHED_VIEWS,
) -> DataFrame:
    """Return the publish status, view row count and grand total for each view and measure."""

    def report_created(view: MetricView) -> DataFrame:
        agg_exprs = {
            name: f"CAST({sql} AS DOUBLE)" for name, sql in view.measures.items()
        }
        stats_df = merge_on_keys(
            [
                aggregate(warehouse[view.name], [], {"view_rows": "count(1)"}),
                aggregate(warehouse[view.source], [], agg_exprs),
            ]
        )
        return stats_df.unpivot(
            "view_rows", list(map(quoted, agg_exprs)), "measure", "total"
        ).select(
            F.lit(view.name).alias("view_name"),
            "measure",
            F.lit(view.source).alias("source_table"),
            F.lit("created").alias("status"),
            "view_rows",
            "total",
        )

    def report_skipped(view: MetricView) -> DataFrame:
        rows = [
            (view.name, name, view.source, "skipped", None, None)
            for name in view.measures
        ]
        return create_literal_df(warehouse.spark, rows, _REPORT_SCHEMA)

    return union_by_name(
        report_created(v) if v.name in created else report_skipped(v) for v in views
    )
