"""Parquet sink tables for streaming queries, with one folder per micro-batch.

After a restart, Spark replays the unfinished batch with the same batch ID. Writes are idempotent:
each depends only on earlier batches and replaces its own output, so no row is lost or duplicated.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from course_audit.operators.frames import create_small_df
from course_audit.operators.joins import bitmap_prefilter
from course_audit.sinks.folders import list_partition_values
from course_audit.sinks.versions import get_current_version_path, write_version
from course_audit.workspace import materialize

# An `UpsertTable` writes a full copy when the batch ID is a multiple of this, and a delta otherwise.
FULL_COPY_EVERY = 16
# Fan-in of `AppendTable` compaction: each level merges this many folders from the level below.
MERGE_FACTOR = 16


@dataclass(frozen=True)
class _BatchTable:
    spark: SparkSession
    folder: str
    schema: str
    key: Sequence[str]

    def _write(self, df: DataFrame, batch_id: int) -> None:
        write_version(
            df.select(*self._empty().columns), f"{self.folder}/batch={batch_id}"
        )

    def _complete_batches(
        self, before_batch_id: int | None
    ) -> Iterator[tuple[int, str]]:
        """Yield the ID and path of each committed batch before `before_batch_id`, latest first."""
        for batch_id in sorted(
            map(int, list_partition_values(self.spark, self.folder, "batch")),
            reverse=True,
        ):
            if (before_batch_id is None or batch_id < before_batch_id) and (
                path := self._current(f"batch={batch_id}")
            ):
                yield batch_id, path

    def _current(self, subfolder: str) -> str | None:
        return get_current_version_path(self.spark, f"{self.folder}/{subfolder}")

    def _empty(self) -> DataFrame:
        return create_small_df(self.spark, [], self.schema)


class AppendTable(_BatchTable):
    """An append-only table deduplicated by key. Each batch folder contains only that batch's new rows.

    Consecutive batches are also compacted into folders sorted by key, so a read opens only a
    logarithmic number of folders, and a batch skips the files outside its key range.
    """

    def append_new(self, df: DataFrame, batch_id: int) -> None:
        """Append the rows whose key is not yet in the table. Keys in `df` must be unique and non-null."""
        if (span := _get_compacted_span(batch_id)) > 1:
            compacted_df = self._between(batch_id - span, batch_id).orderBy(*self.key)
            write_version(
                compacted_df,
                f"{self.folder}/{_format_batch_range_folder(batch_id, span)}",
            )
        if batch_id:
            df = materialize(df)
            df = df.join(
                bitmap_prefilter(self._between(0, batch_id), df, self.key[0]),
                list(self.key),
                "left_anti",
            )
        self._write(df, batch_id)

    def read(self) -> DataFrame:
        return self._between(
            0, next((batch_id + 1 for batch_id, _ in self._complete_batches(None)), 0)
        )

    def _between(self, first: int, end: int) -> DataFrame:
        """Read the batches from `first` (inclusive) to `end` (exclusive)."""
        paths = []
        while end > first:
            # A batch range is compacted only when the next batch starts.
            span = _get_compacted_span(end) if paths else 1
            paths.append(self._current(_format_batch_range_folder(end, span)))
            end -= span
        if None in paths:
            raise FileNotFoundError(f"{self.folder} lacks some of its batches")
        return (
            self.spark.read.schema(self.schema).parquet(*paths)
            if paths
            else self._empty()
        )


def _format_batch_range_folder(end: int, span: int) -> str:
    return f"batch={end - 1}" if span == 1 else f"batches={end - span}-{end - 1}"


def _get_compacted_span(end: int) -> int:
    """Return the number of batches in the largest compacted range ending just before batch `end`."""
    span = 1
    while end and end % (span * MERGE_FACTOR) == 0:
        span *= MERGE_FACTOR
    return span


class UpsertTable(_BatchTable):
    """A merge-on-read table with one current row per key. Most batches write only the changed rows."""

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Insert new rows and replace existing rows by key. Keys in `df` must be unique."""
        if batch_id % FULL_COPY_EVERY == 0 and (
            previous_paths := self._since_full_copy(batch_id)
        ):
            df = self._newest(
                self._rows(previous_paths).unionByName(
                    df.withColumn("batch", F.lit(batch_id))
                )
            )
        self._write(df, batch_id)

    def amend(self, updates_df: DataFrame) -> None:
        """Update existing rows between micro-batches by rewriting the latest batch with the updates merged in."""
        if not updates_df.isEmpty():
            batch_id, path = next(self._complete_batches(None))
            self._write(
                self._newest(
                    self._rows([path]).unionByName(
                        updates_df.withColumn("batch", F.lit(batch_id + 1))
                    )
                ),
                batch_id,
            )

    def read(self, before_batch_id: int | None = None) -> DataFrame:
        paths = self._since_full_copy(before_batch_id)
        return (
            self._newest(self._rows(paths))
            if len(paths) > 1
            else self._rows(paths).drop("batch")
        )

    def _since_full_copy(self, before_batch_id: int | None) -> list[str]:
        paths = []
        for batch_id, path in self._complete_batches(before_batch_id):
            paths.append(path)
            if batch_id % FULL_COPY_EVERY == 0:
                break
        return paths

    def _rows(self, paths: Sequence[str]) -> DataFrame:
        """Read the given batch paths, including the `batch` partition column."""
        if not paths:
            return self._empty().withColumn("batch", F.lit(0))
        return (
            self.spark.read.schema(self.schema)
            .option("basePath", self.folder)
            .parquet(*paths)
            .drop("version")
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        row_struct = F.struct(*df.drop("batch").columns)
        return (
            df.groupBy(*self.key)
            .agg(F.max_by(row_struct, "batch").alias("row"))
            .select("row.*")
        )
