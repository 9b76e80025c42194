"""Read the Parquet files that source systems deliver to the landing directory."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from millrace.functions.names import quoted
from millrace.sources.schemas import FEEDS, MASTERS, Feed

# Table name -> (source file or subdirectory name, expected schema).
_LAYOUT = {
    **{feed.bronze: (feed.bronze, feed.columns) for feed in FEEDS},
    **{master.table: (master.extract, master.columns) for master in MASTERS},
}

# Source types that Spark reads losslessly as the expected type. Naive timestamps are read as UTC.
_READ_TYPE_OVERRIDES = {"int": "bigint", "timestamp_ntz": "timestamp"}


class SchemaMismatchError(ValueError):
    """Raised when an expected column is missing from a source table or has the wrong type."""


@dataclass(frozen=True)
class FeedFolder:
    """A directory with one Parquet file or subdirectory per table, such as ``dim_plant.parquet``.

    Spark would read a missing column as nulls. This reader raises an error instead, at the cost of
    one Parquet footer read per table. Columns outside the expected schema are ignored.
    """

    spark: SparkSession
    path: str

    def __getitem__(self, table: str) -> DataFrame:
        """Read a raw feed or master extract by its target table name."""
        return self._read(*_LAYOUT[table])

    def extract(self, feed: Feed) -> DataFrame:
        """Read a feed's business columns. Lineage columns are not required."""
        return self._read(feed.bronze, feed.business_columns)

    def stream(self, feed: Feed, max_batch_bytes: int | None = None) -> DataFrame:
        """Read a raw feed as a file stream that picks up both existing and new files."""
        self._check(feed.bronze, feed.columns)
        reader = self.spark.readStream.schema(_to_ddl(feed.columns))
        if max_batch_bytes:
            reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
        # A file stream requires a directory or a glob. The braces turn a file path into a glob.
        return reader.parquet(f"{self.path}/{{{feed.bronze}.parquet}}")

    def _read(self, name: str, columns: Mapping[str, str]) -> DataFrame:
        self._check(name, columns)
        return self.spark.read.schema(_to_ddl(columns)).parquet(
            f"{self.path}/{name}.parquet"
        )

    def _check(self, name: str, columns: Mapping[str, str]) -> None:
        actual_types = dict(
            self.spark.read.parquet(f"{self.path}/{name}.parquet").dtypes
        )
        mismatches = [
            f"{column} is {actual_types.get(column, 'missing')}, expected {expected_type}"
            for column, expected_type in columns.items()
            if expected_type
            not in (
                actual_types.get(column),
                _READ_TYPE_OVERRIDES.get(actual_types.get(column)),
            )
        ]
        if mismatches:
            raise SchemaMismatchError(f"{name}: {'; '.join(mismatches)}")


def _to_ddl(columns: Mapping[str, str]) -> str:
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in columns.items()
    )
