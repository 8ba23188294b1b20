"""General-purpose helpers for creating, combining and partitioning DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few parameter or result rows, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a one-row generator so the optimizer never inlines it into later filters."""
    return F.explode(F.array(expr))


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the initial number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def ensure_parallelism(scan_df: DataFrame) -> DataFrame:
    """Repartition a plain scan if it would leave most cores idle.

    Use this before expensive per-row work on a small table or an unpartitioned database read. A large
    table has more splits than there are cores, and is returned unchanged.
    """
    num_cores = scan_df.sparkSession.sparkContext.defaultParallelism
    if scan_df.isStreaming or 2 * scan_df.rdd.getNumPartitions() > num_cores:
        return scan_df
    return scan_df.repartition(num_cores, scan_df.columns[0])
