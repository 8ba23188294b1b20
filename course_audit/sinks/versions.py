"""Safely replace Parquet output by writing each update to a new version folder.

A version is committed once its `_SUCCESS` marker exists, and readers use the latest committed
version. An interrupted write therefore leaves the previous version readable, even on object stores
without atomic folder renames. Concurrent writers to the same folder are not supported.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from course_audit.sinks.folders import exists, list_partition_values, write_file


def write_version(df: DataFrame, folder: str, partition_by: Sequence[str] = ()) -> str:
    """Write `df` as a new version in `folder` and return the version's path."""
    path = _get_next_version_path(df.sparkSession, folder)
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    writer.partitionBy(*partition_by).parquet(path)
    return path


@contextmanager
def new_version(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the path for a new multi-table version, and commit it if the block exits without an error."""
    path = _get_next_version_path(spark, folder)
    yield path
    write_file(spark, f"{path}/_SUCCESS", b"")


def _get_next_version_path(spark: SparkSession, folder: str) -> str:
    return f"{folder}/version={max(map(int, list_partition_values(spark, folder, 'version')), default=0) + 1}"


def get_current_version_path(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the latest committed version in `folder`, or None if there is none."""
    for version in sorted(
        map(int, list_partition_values(spark, folder, "version")), reverse=True
    ):
        if exists(spark, f"{folder}/version={version}/_SUCCESS"):
            return f"{folder}/version={version}"
    return None


def get_current_version_paths(
    spark: SparkSession, folder: str, partition_column: str
) -> dict[str, str]:
    """Map each partition value to the path of its latest committed version, omitting partitions without one."""
    values = list_partition_values(spark, folder, partition_column)
    paths_by_value = {
        value: get_current_version_path(spark, f"{folder}/{partition_column}={value}")
        for value in values
    }
    return {value: path for value, path in paths_by_value.items() if path}


def publish(df: DataFrame, folder: str) -> DataFrame:
    """Write `df` as the current version of the table in `folder` and read it back."""
    return df.sparkSession.read.schema(df.schema).parquet(write_version(df, folder))


def read_published(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current version of a table written by `publish`."""
    path = get_current_version_path(spark, folder)
    if path is None:
        raise FileNotFoundError(f"nothing has been published in {folder}")
    return spark.read.parquet(path)
