"""Read and write WARC 1.1 records in seekable Zstandard bundles, with an index for random access.

An archive is a folder containing `bundles/*.warc.zst` and the Parquet table `index`. Tasks read and write
the bundles directly, on any file system that Arrow supports. Each task attempt writes to unique file
names, and Spark commits the index rows of only one attempt. The index is therefore the source of truth
for which bundles belong to the archive, and a lost executor leaves at most orphaned output.
"""

import base64
import hashlib
import string
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import accumulate, chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from course_audit.llm.seekable_zstd import FrameReader, FrameWriter
from course_audit.llm.tasks import Columns, map_partitions, iter_rows
from course_audit.llm.texts import to_utf8
from course_audit.operators.frames import get_shuffle_partitions
from course_audit.operators.joins import semi_join, skew_join, split_by_key_bitmap
from course_audit.sinks.folders import qualify_path, require_new_folder
from course_audit.workspace import materialize

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Placeholder for a missing URL, since every record requires a target URI.
FALLBACK_TARGET_URI = "about:invalid"
# Number of consecutive frames assigned to the same reader, to amortize the cost of opening a bundle.
_FRAMES_PER_READ = 32

_INDEX_SCHEMA = "record_id string, bundle string, frame int, offset long, length long"
_RECORD_SCHEMA = (
    "record_id string, record_type string, page_id long, url string, refers_to_record string, "
    "payload_digest string, payload binary"
)


@dataclass(frozen=True)
class BundleLayout:
    """Rollover thresholds: `frame_bytes` of uncompressed records per frame, `bundle_bytes` compressed per bundle."""

    frame_bytes: int = 2**18
    bundle_bytes: int = 2**30
    level: int = 3


def write_archive(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
    layout: BundleLayout = BundleLayout(),
) -> DataFrame:
    """Write one record per row of `page_id`, `url` and `html` to a new `folder`, and return the index.

    The index maps each `record_id` to its `bundle`, its `frame`, and its `offset` and `length` within that
    frame. Payloads of at least `min_revisit_bytes` are deduplicated by SHA-256: the row with the largest
    `page_id` is written as a `response`, and the others as `revisit` records that reference it instead of
    storing the payload. Records are timestamped with `captured_at`, which defaults to the current time.

    A null `html` becomes an empty payload. A null or empty `url` becomes `about:invalid`, and characters
    not allowed in a header are percent-encoded. A null `page_id` sorts lowest. Record ids are derived from
    row content, so duplicate rows are each written with the same id. Other columns are ignored.
    Empty input produces an archive with no records.
    """
    spark = pages.sparkSession
    require_new_folder(spark, folder)
    captures = (
        pages.select(
            F.col("page_id").cast("long"),
            to_utf8("url").alias("url"),
            to_utf8("html").alias("payload"),
        )
        .withColumn("content", F.sha2("payload", 256))
        .withColumn("record_id", _record_id("page_id", F.hex("url"), "content"))
    )
    large_captures = materialize(
        captures.filter(F.length("payload") >= min_revisit_bytes).drop("payload"),
        narrow=True,
    )
    originals = large_captures.groupBy("content").agg(
        F.max(F.struct("page_id", "record_id", "url")).alias("original")
    )
    revisits = skew_join(large_captures, originals, "content").filter(
        "record_id != original.record_id"
    )
    revisits = materialize(
        revisits.select("record_id", "page_id", "original").distinct(), narrow=True
    )
    revisit_candidates, responses = split_by_key_bitmap(captures, revisits, "page_id")
    records = (
        skew_join(revisit_candidates, revisits.drop("page_id"), "record_id", "left")
        .unionByName(responses, allowMissingColumns=True)
        .selectExpr(
            "record_id",
            "page_id",
            "url",
            "payload",
            "original.record_id AS its_id",
            "original.url AS its_url",
        )
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_bundles, f"{qualify_path(spark, folder)}/bundles", layout, date
    )
    map_partitions(records, write_partition, _INDEX_SCHEMA).write.parquet(
        f"{folder}/index"
    )
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")


def read_archive(
    spark: SparkSession, folder: str, record_ids: DataFrame | None = None
) -> DataFrame:
    """Read all records, or those whose `record_id` is in `record_ids`. Only the frames containing them are read.

    Returns `record_id`, `record_type`, `page_id`, `url`, `refers_to_record`, `payload_digest` (hexadecimal
    SHA-1) and `payload`, which is null for revisit records. A corrupt frame raises an error.
    """
    index = read_index(spark, folder)
    locations = (
        index if record_ids is None else semi_join(index, record_ids, "record_id")
    ).withColumn("run", F.expr(f"frame DIV {_FRAMES_PER_READ}"))
    # Index rows are much smaller than their records, so set the partition count to keep Spark from coalescing.
    partitioned = locations.repartition(
        get_shuffle_partitions(locations), "bundle", "run"
    ).drop("record_id", "run")
    read_partition = partial(_read_frames, f"{qualify_path(spark, folder)}/bundles")
    return map_partitions(
        partitioned.sortWithinPartitions("bundle", "frame", "offset"),
        read_partition,
        _RECORD_SCHEMA,
    )


def build_archive_catalog(records: DataFrame) -> DataFrame:
    """Return `page_id`, `payload_bytes`, `payload_digest`, `record_type` and `refers_to` per `read_archive` record.

    Size and digest are computed from the stored payload. A revisit takes them from the response it
    references, whose `page_id` is given in `refers_to`.
    """
    payload_stats = [
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
    ]
    columns = [
        "page_id",
        *payload_stats,
        "record_type",
        "record_id",
        "refers_to_record",
    ]
    metadata = materialize(records.select(*columns), narrow=True)
    responses = metadata.filter("record_type = 'response'")
    revisits = metadata.filter("record_type = 'revisit'")
    targets = responses.selectExpr(
        "record_id AS refers_to_record",
        "page_id AS refers_to",
        "payload_bytes",
        "payload_digest",
    )
    resolved = skew_join(
        revisits.drop("payload_bytes", "payload_digest"),
        targets.distinct(),
        "refers_to_record",
        "left",
    )
    return responses.unionByName(resolved, allowMissingColumns=True).drop(
        "record_id", "refers_to_record"
    )


def _record_id(*key_columns: Column | str) -> Column:
    """Derive a deterministic version 8 (application-defined) UUID from the key columns."""
    digest = F.sha2(F.concat_ws(":", *key_columns), 256)
    groups = [
        F.substring(digest, start, length)
        for start, length in ((1, 8), (9, 4), (13, 3), (16, 3), (19, 12))
    ]
    return F.format_string("urn:uuid:%s-%s-8%s-8%s-%s", *groups)


def _write_bundles(
    folder: str, layout: BundleLayout, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    records = (
        (row[0], _encode(date, *row))
        for batch in batches
        for row in iter_rows(*batch.columns)
    )
    frames = _batch_into_frames(records, layout.frame_bytes)
    file_system, path = _resolve_file_system(folder)
    for first_frame in frames:
        file_system.create_dir(path)
        bundle = f"{uuid.uuid4().hex}.warc.zst"
        with file_system.open_output_stream(
            f"{path}/{bundle}", compression=None
        ) as file:
            writer = FrameWriter(file, layout.level)
            for frame in chain([first_frame], frames):
                record_ids, encoded = zip(*frame, strict=True)
                frame_index, lengths = writer.add(b"".join(encoded)), [
                    len(record) for record in encoded
                ]
                yield record_ids, [bundle] * len(frame), [frame_index] * len(frame), [
                    0,
                    *accumulate(lengths[:-1]),
                ], lengths
                if file.tell() >= layout.bundle_bytes:
                    break
            writer.finish()


def _batch_into_frames(
    records: Iterable[tuple[str, bytes]], frame_bytes: int
) -> Iterator[list[tuple[str, bytes]]]:
    frame, size = [], 0
    for record_id, encoded in records:
        frame.append((record_id, encoded))
        size += len(encoded)
        if size >= frame_bytes:
            yield frame
            frame, size = [], 0
    if frame:
        yield frame


def _read_frames(folder: str, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    file_system, path = _resolve_file_system(folder)
    for bundle, bundle_rows in groupby(
        (row for batch in batches for row in iter_rows(*batch.columns)), itemgetter(0)
    ):
        with file_system.open_input_file(f"{path}/{bundle}") as file:
            reader = FrameReader(file)
            for frame_index, frame_rows in groupby(bundle_rows, itemgetter(1)):
                frame = reader.read(frame_index)
                yield zip(
                    *[
                        _parse_record(frame[offset : offset + length])
                        for _, _, offset, length in frame_rows
                    ]
                )


def _resolve_file_system(hadoop_uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a Hadoop URI, which is unescaped and uses `s3a` for S3."""
    scheme, _, rest = hadoop_uri.partition(":")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


def _encode(
    date: str,
    record_id: str,
    page_id: int | None,
    url: bytes,
    payload: bytes,
    original_id: str | None,
    original_url: bytes,
) -> bytes:
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    block = http_header if original_id else http_header + payload
    fields = {
        "WARC-Type": "revisit" if original_id else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(url),
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original_id:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": f"<{original_id}>",
            "WARC-Refers-To-Target-URI": _encode_target_uri(original_url),
            "WARC-Refers-To-Date": date,
        }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block)


def _encode_target_uri(url: bytes) -> str:
    return quote(url, safe=string.punctuation) or FALLBACK_TARGET_URI


def _parse_record(record: bytes) -> tuple:
    header, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    is_response = fields["WARC-Type"] == "response"
    return (
        fields["WARC-Record-ID"].strip("<>"),
        fields["WARC-Type"],
        int(fields["Page-ID"]) if "Page-ID" in fields else None,
        fields["WARC-Target-URI"],
        None if is_response else fields["WARC-Refers-To"].strip("<>"),
        base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex(),
        (
            block[block.index(b"\r\n\r\n") + 4 : int(fields["Content-Length"])]
            if is_response
            else None
        ),
    )
