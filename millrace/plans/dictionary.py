"""Sync table and column comments to the catalog and read them back as a data dictionary."""

from pyspark.sql import DataFrame

from millrace.plans.gold import DAILY_KPIS
from millrace.session import create_literal_df
from millrace.sources.glossary import column_comment, table_comment
from millrace.sources.schemas import FEEDS
from millrace.sources.warehouse import Warehouse

ANALYST_TABLES = (*(feed.silver for feed in FEEDS), *(kpi.name for kpi in DAILY_KPIS))


def sync_table_comments(warehouse: Warehouse) -> None:
    """Update comments on existing tables to match the glossary, without modifying data."""
    existing_tables = {name for name in ANALYST_TABLES if name in warehouse}
    for name in existing_tables.difference(warehouse.views()):
        comments = {
            column: column_comment(name, column) for column in warehouse[name].columns
        }
        warehouse.comment(name, table_comment(name), comments)


def read_data_dictionary(warehouse: Warehouse) -> DataFrame:
    """Return one row per column of each existing table, with its catalog type and comments."""
    rows = []
    for name in filter(warehouse.__contains__, ANALYST_TABLES):
        table_description = warehouse.spark.catalog.getTable(
            warehouse.qualified(name)
        ).description
        for position, field in enumerate(warehouse[name].schema, start=1):
            data_type = field.dataType.simpleString()
            comment = field.metadata.get("comment")
            rows.append(
                (name, field.name, position, data_type, table_description, comment)
            )
    return create_literal_df(
        warehouse.spark,
        rows,
        "table_name string, column_name string, position int, data_type string,"
        " table_comment string, column_comment string",
    )
