"""Helpers for folders and small files on any Hadoop-compatible file system."""

from contextlib import closing

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def require_new_folder(spark: SparkSession, folder: str) -> None:
    """Fail fast if the output folder already exists, before any output is computed."""
    if exists(spark, folder):
        raise FileExistsError(f"{folder} already exists")


def list_partition_values(
    spark: SparkSession, folder: str, partition_column: str
) -> list[str]:
    """Return the sorted values of the `<partition_column>=<value>` subfolders, or `[]` if `folder` doesn't exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    entries = (
        status.getPath().getName().partition("=")
        for status in fs.listStatus(hadoop_path)
    )
    return sorted(value for key, _, value in entries if key == partition_column)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the scheme, so it resolves identically on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a new file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as file:
        file.write(content)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as file:
        return bytes(file.readAllBytes()).decode()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
