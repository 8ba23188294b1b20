"""Helpers for running Python functions on size-bounded Arrow batches inside Spark tasks."""

import ctypes
import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import course_audit
from course_audit.sinks.folders import write_file
from course_audit.workspace import new_temp_path

# Intermediate arrays use tens of bytes per input byte, so Spark's batches are split down to this size.
BATCH_BYTES = 4 * 2**20

# One list or array per output column. `zip(*rows)` builds this from rows, and also works when there are none.
Columns = Iterable[Sequence]

# By default Spark sends up to 64 MB of text to Python per batch, and both the JVM and Python hold several copies.
_TRANSFER_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_TRANSFER_BYTES = 9 * 2**20
_LIBRARY_ARCHIVE = "course_audit_sources.zip"
_ship_library_lock = threading.Lock()


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Stream the batches of each partition through `func`."""
    arrow_schema = _prepare_arrow_execution(df.sparkSession, schema)

    def apply(batches):
        for columns in func(batches):
            yield _to_record_batch(columns, arrow_schema)
        _release_memory()

    return df.mapInArrow(apply, schema)


def map_batches(
    df: DataFrame,
    func: Callable[..., Columns],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Call `func` with the columns of each batch. Only single-row batches can exceed `batch_bytes`."""

    def apply(batches):
        for batch in split_batches(batches, batch_bytes):
            yield func(*batch.columns)

    return map_partitions(df, apply, schema)


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[..., Columns], schema: str
) -> DataFrame:
    """Call `func` with the non-key columns of each group. The caller must bound the group size."""
    arrow_schema = _prepare_arrow_execution(df.sparkSession, schema)

    def apply(group):
        columns = (
            column.combine_chunks() for column in group.drop_columns(list(keys)).columns
        )
        result = pa.Table.from_batches([_to_record_batch(func(*columns), arrow_schema)])
        if group.nbytes > BATCH_BYTES:
            _release_memory()
        return result

    return df.groupBy(*keys).applyInArrow(apply, schema)


def map_to_struct(
    spark: SparkSession, func: Callable[..., Columns], schema: str, *input_cols: Column
) -> Column:
    """Apply `func` to `input_cols` as a scalar Arrow UDF returning a struct. Other columns stay in the JVM."""
    arrow_schema = _prepare_arrow_execution(spark, schema)

    def apply(*columns):
        batch = pa.record_batch(
            list(columns), names=[str(i) for i in range(len(columns))]
        )
        results = [
            _to_record_batch(func(*chunk.columns), arrow_schema)
            for chunk in _split_batch(batch, BATCH_BYTES)
        ]
        return pa.concat_batches(
            [_to_record_batch((), arrow_schema), *results]
        ).to_struct_array()

    return F.arrow_udf(apply, StructType.fromDDL(schema))(*input_cols)


def split_batches(
    batches: Iterable[pa.RecordBatch], batch_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches until each fits in `batch_bytes` or has a single row. Empty batches are dropped."""
    for batch in batches:
        yield from _split_batch(batch, batch_bytes)


def iter_rows(*columns: pa.Array) -> Iterator[tuple]:
    """Iterate over the columns row by row, as tuples of Python values."""
    return zip(*(column.to_pylist() for column in columns), strict=True)


def _split_batch(batch: pa.RecordBatch, max_bytes: int) -> Iterator[pa.RecordBatch]:
    if len(batch) > 1 and batch.nbytes > max_bytes:
        yield from _split_batch(batch[: len(batch) // 2], max_bytes)
        yield from _split_batch(batch[len(batch) // 2 :], max_bytes)
    elif len(batch):
        yield batch


def _release_memory() -> None:
    """Return freed memory to the OS. Workers outlive tasks, and Arrow and NumPy can't reuse each other's memory."""
    pa.default_memory_pool().release_unused()
    if malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        malloc_trim(0)


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        list(columns) or [[] for _ in arrow_schema], schema=arrow_schema
    )


def _prepare_arrow_execution(spark: SparkSession, schema: str) -> pa.Schema:
    """Ship this library to the executors, set the batch size limit if unset, and return `schema` as an Arrow schema."""
    if spark.conf.get(_TRANSFER_SETTING, None) is None:
        spark.conf.set(_TRANSFER_SETTING, _TRANSFER_BYTES)
    sc = spark.sparkContext
    package_dir = Path(course_audit.__file__).parent
    with _ship_library_lock:
        # If the package isn't a directory, it was imported from an archive that spark-submit already ships.
        if package_dir.is_dir() and not any(
            file.endswith(_LIBRARY_ARCHIVE) for file in sc.listFiles
        ):
            buffer = io.BytesIO()
            with zipfile.ZipFile(buffer, "w") as archive:
                for module in package_dir.rglob("*.py"):
                    archive.writestr(
                        module.relative_to(package_dir.parent).as_posix(),
                        module.read_bytes(),
                    )
            archive_path = f"{new_temp_path(spark, 'library')}/{_LIBRARY_ARCHIVE}"
            write_file(spark, archive_path, buffer.getvalue())
            sc.addPyFile(archive_path)
    return to_arrow_schema(StructType.fromDDL(schema))
