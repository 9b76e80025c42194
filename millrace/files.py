"""File utilities missing from the PySpark API, for any Hadoop-compatible file system."""

from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def glob_files(spark: SparkSession, pattern: str) -> list[str]:
    """Return the non-empty files matching a glob pattern, oldest first."""
    file_system, path = resolve_hadoop_path(spark, pattern)
    statuses = sorted(
        file_system.globStatus(path) or (),
        key=lambda status: status.getModificationTime(),
    )
    return [status.getPath().toString() for status in statuses if status.getLen()]


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a small text file without running a Spark job."""
    file_system, path = resolve_hadoop_path(spark, location)
    with closing(file_system.create(path)) as file:
        file.write(text.encode())


def resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
