"""Intermediate results in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Rows that a job reads more than once are written there as Parquet. Unlike a cache they outlive any
executor, and their size on disk lets Spark decide from facts whether to broadcast them.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from millrace import files

_RUN_NAME = f"millrace_{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under this run's scratch directory, accessible to all executors."""
    return f"{_get_shared_root(spark)}/{_RUN_NAME}/{uuid.uuid4().hex}"


def new_database_name() -> str:
    """Return a unique database name scoped to this run."""
    return f"{_RUN_NAME}_{uuid.uuid4().hex[:12]}"


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a unique shared directory path and delete the directory on exit."""
    path = new_scratch_path(spark)
    try:
        yield path
    finally:
        _delete_folder(spark, path)


def materialize(rows: DataFrame, within: str | None = None) -> DataFrame:
    """Write ``rows`` to Parquet and return a DataFrame backed by those files.

    The files last as long as the ``within`` directory if given, otherwise until ``cleanup_run``.
    """
    path = (
        f"{within}/{uuid.uuid4().hex}"
        if within
        else new_scratch_path(rows.sparkSession)
    )
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the files on exit."""
    with temporary_folder(rows.sparkSession) as temp_dir:
        yield materialize(rows, temp_dir)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows``. Unlike a Parquet round trip, this keeps partitioning and row order."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(new_scratch_path(rows.sparkSession))
    return rows.checkpoint()


def cleanup_run(spark: SparkSession) -> None:
    """Delete this run's scratch directory and databases. Call once no results are still needed."""
    for database in spark.sql(f"SHOW DATABASES LIKE '{_RUN_NAME}_*'").collect():
        spark.sql(f"DROP DATABASE {database.namespace} CASCADE")
    _delete_folder(spark, f"{_get_shared_root(spark)}/{_RUN_NAME}")


def _get_shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.partition(f"/{_RUN_NAME}")[0].rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    return _get_local_root()


@cache
def _get_local_root() -> str:
    return tempfile.mkdtemp(prefix="millrace-")


def _delete_folder(spark: SparkSession, own_folder: str) -> None:
    file_system, path = files.resolve_hadoop_path(spark, own_folder)
    file_system.delete(path, True)
