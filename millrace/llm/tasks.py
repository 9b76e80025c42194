"""Run Python functions on the executors in bounded batches of rows."""

import tempfile
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Rows = Iterator[tuple]

_MAX_BATCH_ROWS = 512
_MAX_BATCH_BYTES = 4 * 2**20

_ship_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def map_rows(
    df: DataFrame, function: Callable[[Rows], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through a generator of tuples, using Arrow for input and output.

    Numeric arrays are passed as read-only NumPy views and may be returned as NumPy arrays.
    """
    ship_library(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    return df.mapInArrow(
        lambda batches: to_batches(function(_iter_rows(batches)), arrow_schema),
        spark_schema,
    )


def to_batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Group tuples into Arrow batches, flushing at the row count or byte size limit."""
    pending, pending_bytes = [], 0
    for row in rows:
        pending.append(row)
        pending_bytes += sum(
            len(value) for value in row if isinstance(value, (bytes, str, np.ndarray))
        )
        if len(pending) >= _MAX_BATCH_ROWS or pending_bytes >= _MAX_BATCH_BYTES:
            yield _to_record_batch(pending, schema)
            pending, pending_bytes = [], 0
    if pending:
        yield _to_record_batch(pending, schema)


def ship_library(spark: SparkSession) -> None:
    """Distribute this library to the executors, once per application."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    with _ship_lock:
        # A package imported from an archive was already distributed with --py-files.
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        # Spark serves the file from here, and removes its own folder when the application ends.
        folder = Path(
            tempfile.mkdtemp(prefix=package_dir.name, dir=SparkFiles.getRootDirectory())
        )
        archive_path = folder / f"{folder.name}.zip"
        with zipfile.ZipFile(archive_path, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(package_dir.parent)), module.read_bytes()
                )
        sc.addPyFile(str(archive_path))
        _shipped_app_ids.add(sc.applicationId)


def _to_record_batch(rows: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = [
        pa.array(values, field.type) for values, field in zip(zip(*rows), schema)
    ]
    return pa.RecordBatch.from_arrays(columns, schema=schema)


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Rows:
    for batch in batches:
        for start in range(0, batch.num_rows, _MAX_BATCH_ROWS):
            yield from zip(
                *map(_column_to_list, batch.slice(start, _MAX_BATCH_ROWS).columns)
            )


def _column_to_list(column: pa.Array) -> list:
    if not (
        pa.types.is_list(column.type) and pa.types.is_primitive(column.type.value_type)
    ):
        return column.to_pylist()
    offsets = column.offsets.to_numpy()
    flat_values = column.values[offsets[0] : offsets[-1]].to_numpy(zero_copy_only=False)
    relative_offsets = (offsets - offsets[0]).tolist()
    return [
        flat_values[start:end]
        for start, end in zip(relative_offsets, relative_offsets[1:])
    ]
