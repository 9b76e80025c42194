"""The database in which jobs store their tables."""

import json
import logging
import threading
from collections.abc import Mapping

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructField, StructType

from millrace import files, scratch
from millrace.functions.names import literal, quoted
from millrace.sources.glossary import column_comment, table_comment

log = logging.getLogger(__name__)


class Warehouse:
    """A catalog database of file-based tables, created if it does not exist.

    Each table alternates between two directories (blue/green). An overwrite writes to the inactive
    one and updates the catalog once the write completes. A failed job therefore leaves the old
    table intact and is safe to retry, and in-flight queries can still read their files.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        location: str | None = None,
        file_format: str = "parquet",
    ) -> None:
        self.spark = spark
        self.database = database
        self.file_format = file_format
        self._reattaching = threading.RLock()
        create_sql = f"CREATE DATABASE IF NOT EXISTS {quoted(database)}"
        if location:
            spark.sql(f"{create_sql} LOCATION :location", {"location": location})
        elif not spark.catalog.databaseExists(quoted(database)):
            _require_shared_warehouse_dir(spark)
            spark.sql(create_sql)
        self.location = spark.catalog.getDatabase(quoted(database)).locationUri.rstrip(
            "/"
        )

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create a database scoped to this run in the shared scratch directory."""
        return cls(spark, scratch.new_database_name(), scratch.new_scratch_path(spark))

    def qualified(self, name: str) -> str:
        """Return the quoted, database-qualified name of a table or view."""
        return f"{quoted(self.database)}.{quoted(name)}"

    def folder(self, name: str) -> str:
        """Return the storage path for a table, model or streaming checkpoint."""
        return f"{self.location}/{name}"

    def __contains__(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(name)) or self._reattach(
            name
        )

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self:
            raise KeyError(f"Database {self.database} has no table {name}")
        return self.spark.table(self.qualified(name))

    def latest(self, name: str) -> DataFrame:
        """Read the latest version of a table, even if another process has overwritten it."""
        catalog_df = self[name]
        if folder := self._newest_definition(name).get("folder"):
            return self.spark.read.load(folder, self.file_format, catalog_df.schema)
        self.spark.catalog.refreshTable(self.qualified(name))
        return self[name]

    def replace(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> None:
        """Overwrite a table with ``df`` and apply the comments from the glossary."""
        folder = self._spare_folder(name)
        schema = _with_comments(name, df.schema)
        self._writer(df.to(schema)).save(folder, partitionBy=partition_by)
        layout = f"({schema.toDDL()}) USING {self.file_format}"
        if partition_by:
            layout += f" PARTITIONED BY ({quoted(partition_by)})"
        definition = {
            "folder": folder,
            "layout": layout,
            "partitioned": bool(partition_by),
        }
        self._remember(folder, definition)
        self._point_at(name, **definition)
        log.info("Stored %s.%s", self.database, name)

    def replace_dated(self, name: str, df: DataFrame) -> None:
        """Overwrite a table, clustering by ``date`` to enable data skipping on date filters."""
        self.replace(name, cluster_by_date(df))

    def replace_partitions(self, name: str, df: DataFrame, partition_col: str) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        if name not in self:
            self.replace(name, df, partition_by=partition_col)
            return
        writer = self._writer(df).option("partitionOverwriteMode", "dynamic")
        writer.save(self._details(name)["Location"], partitionBy=partition_col)
        self.spark.catalog.recoverPartitions(self.qualified(name))

    def append(self, name: str, df: DataFrame) -> None:
        """Append to a table, creating it if missing. Readers must tolerate duplicate appends."""
        if name not in self:
            self.replace(name, df)
            return
        df.selectExpr(*map(quoted, self[name].columns)).write.insertInto(
            self.qualified(name)
        )
        self.spark.catalog.refreshTable(self.qualified(name))

    def replace_view(
        self, name: str, query: str, source: str, comment: str, **properties: str
    ) -> None:
        """Create or replace a view over a single source table, evaluated at query time."""
        definition = {
            "query": query,
            "source": source,
            "comment": comment,
            **properties,
        }
        self._define_view(name, **definition)
        self._remember(self.folder(f"{name}/view"), definition)

    def properties(self, name: str) -> dict[str, str]:
        """Return the properties of a table or view, or an empty dict if it does not exist."""
        if name not in self:
            return {}
        return dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(name)}").collect()
        )

    def views(self) -> list[str]:
        """Return the sorted names of the database's views, excluding temporary views."""
        view_rows = self.spark.sql(f"SHOW VIEWS IN {quoted(self.database)}").collect()
        return sorted(view.viewName for view in view_rows if not view.isTemporary)

    def comment(
        self, name: str, description: str, column_comments: Mapping[str, str]
    ) -> None:
        """Set the comments of a table and its columns. Empty comments are skipped."""
        table = self.qualified(name)
        if description:
            self.spark.sql(f"COMMENT ON TABLE {table} IS :text", {"text": description})
        for field in self[name].schema:
            new_comment = column_comments.get(field.name)
            if new_comment and new_comment != field.metadata.get("comment"):
                self.spark.sql(
                    f"ALTER TABLE {table} ALTER COLUMN {quoted(field.name)} COMMENT :text",
                    {"text": new_comment},
                )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        writer = df.write.format(self.file_format).mode("overwrite")
        return writer.option("partitionOverwriteMode", "static")

    def _point_at(self, name: str, folder: str, layout: str, partitioned: bool) -> None:
        """Point the catalog table at the fully written files in ``folder`` without moving them.

        This is a single statement for an unpartitioned table with an unchanged schema. Otherwise
        the files are registered as a staging table, and the target is briefly missing mid-swap.
        """
        table = self.qualified(name)
        staging_table = self.qualified(f"{name}__incoming")
        if self.spark.catalog.tableExists(table) and layout == self._plain_layout(name):
            self.spark.sql(
                f"ALTER TABLE {table} SET LOCATION :folder", {"folder": folder}
            )
            return
        self.spark.sql(f"DROP TABLE IF EXISTS {staging_table}")
        self.spark.sql(
            f"CREATE TABLE {staging_table} {layout} LOCATION :folder COMMENT :comment",
            {"folder": folder, "comment": table_comment(name)},
        )
        if partitioned:
            self.spark.catalog.recoverPartitions(staging_table)
        self.spark.sql(f"DROP TABLE IF EXISTS {table}")
        self.spark.sql(f"ALTER TABLE {staging_table} RENAME TO {table}")

    def _define_view(
        self, name: str, query: str, source: str, comment: str, **properties: str
    ) -> None:
        if source not in self:
            raise KeyError(f"View {name} needs the missing table {source}")
        props_sql = ", ".join(
            f"{literal(key)} = {literal(value)}" for key, value in properties.items()
        )
        clauses = f"COMMENT {literal(comment)}" + (
            f" TBLPROPERTIES ({props_sql})" if props_sql else ""
        )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.qualified(name)} {clauses} AS {query}"
        )

    def _remember(self, path: str, definition: Mapping[str, object]) -> None:
        """Save a definition as a JSON sidecar, as the catalog is ephemeral without a metastore."""
        files.write_text(self.spark, f"{path}.json", json.dumps(definition))

    def _reattach(self, name: str) -> bool:
        """Register a table or view missing from the catalog, using its latest saved definition."""
        with self._reattaching:
            if self.spark.catalog.tableExists(self.qualified(name)):
                return True
            if not (definition := self._newest_definition(name)):
                return False
            register = self._define_view if "query" in definition else self._point_at
            register(name, **definition)
            return True

    def _newest_definition(self, name: str) -> dict:
        paths = files.glob_files(self.spark, self.folder(f"{name}/*.json"))
        return (
            json.loads(self.spark.read.text(paths[-1]).first().value) if paths else {}
        )

    def _plain_layout(self, name: str) -> str | None:
        details = self._details(name)
        schema = self.spark.table(self.qualified(name)).schema
        if "# Partition Information" in details:
            return None
        return f"({schema.toDDL()}) USING {details['Provider']}"

    def _folders(self, name: str) -> tuple[str, str]:
        return self.folder(f"{name}/a"), self.folder(f"{name}/b")

    def _spare_folder(self, name: str) -> str:
        path_a, path_b = self._folders(name)
        if name not in self:
            return path_a
        active_path = self._details(name).get("Location")
        if active_path not in (path_a, path_b):
            raise ValueError(
                f"{self.database}.{name} is a view or belongs to another tool"
            )
        return path_b if active_path == path_a else path_a

    def _details(self, name: str) -> dict[str, str]:
        rows = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.qualified(name)}"
        ).collect()
        return {row.col_name: row.data_type for row in rows}


def cluster_by_date(df: DataFrame) -> DataFrame:
    """Cluster and sort by ``date`` so each file holds few dates and has useful min/max statistics.

    Unlike a repartition, a rebalance splits a skewed date that is too large for one task.
    """
    return df.hint("rebalance", "date").sortWithinPartitions("date")


def _require_shared_warehouse_dir(spark: SparkSession) -> None:
    on_cluster = not spark.sparkContext.master.startswith("local")
    if on_cluster and spark.conf.get("spark.sql.warehouse.dir").startswith("file:"):
        raise RuntimeError("Give the new database a location that all executors share")


def _with_comments(table: str, schema: StructType) -> StructType:
    def add_comment(field: StructField) -> StructField:
        text = column_comment(table, field.name)
        return StructField(
            field.name, field.dataType, metadata={"comment": text} if text else {}
        )

    return StructType([add_comment(field) for field in schema])
