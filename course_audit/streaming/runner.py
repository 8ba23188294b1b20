"""Helpers to read a table as a stream and run a streaming query over all available data."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from course_audit.sources.schemas import SourceError
from course_audit.sources.site import Site
from course_audit.sources.snapshot import Snapshot
from course_audit.workspace import materialize

# Every micro-batch rescans the static tables, so batches should be large.
FILES_PER_BATCH = 10_000


def with_streaming_table(site: Site, table: str, files_per_batch: int) -> Site:
    """Return a copy of `site` that reads `table` as a stream with its declared schema. Other tables stay static."""
    if not isinstance(site.store, Snapshot):
        raise SourceError("only a snapshot folder can be read as a stream")
    return site.with_table(
        table, site.store.read_stream(site.spark, table, files_per_batch)
    )


def process_available_batches(
    stream_df: DataFrame,
    folder: str,
    write_batch: Callable[[DataFrame, int], None],
    output_mode: str,
) -> None:
    """Pass each available micro-batch to `write_batch`, resuming from the checkpoint in `folder`."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize updates: a partition commits its state only when fully consumed, which a join doesn't guarantee.
        write_batch(
            materialize(batch_df) if output_mode == "update" else batch_df, batch_id
        )

    query = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .option("checkpointLocation", f"{folder}/progress")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
