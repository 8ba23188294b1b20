"""Test WARC archive reading and writing with synthetic pages."""

import hashlib
import io
import random
import re
import uuid
from datetime import UTC, datetime

import pytest
import zstandard

from course_audit.llm.queries import archived_pages
from course_audit.llm.seekable_zstd import FrameReader, FrameWriter
from course_audit.llm.warc import (
    BundleLayout,
    build_archive_catalog,
    read_archive,
    read_index,
    write_archive,
)
from course_audit.operators.frames import create_small_df
from tests.llm.support import prose, with_conflicting_columns
from tests.support import to_multiset, rows

PAGES = [(n, f"http://example.org/{n}", prose(random.Random(n))) for n in range(120)]


def make_pages_df(spark, data):
    return create_small_df(spark, data, "page_id long, url string, html string")


def decompress_zstd(content):
    return (
        zstandard.ZstdDecompressor()
        .stream_reader(content, read_across_frames=True)
        .read()
    )


@pytest.fixture
def archive(spark, tmp_path):
    layout = BundleLayout(frame_bytes=4000, bundle_bytes=8000)
    captured_at = datetime(2020, 1, 2, tzinfo=UTC)
    write_archive(
        make_pages_df(spark, PAGES).coalesce(2),
        str(tmp_path / "an archive"),
        1000,
        captured_at,
        layout,
    )
    return tmp_path / "an archive"


def test_frames_support_random_access_and_standard_zstd_decoding():
    file = io.BytesIO()
    contents = [b"first", b"", b"third" * 1000]
    writer = FrameWriter(file, level=3)
    assert [writer.add(content) for content in contents] == [0, 1, 2]
    with pytest.raises(ValueError, match="seek table"):
        FrameReader(file)
    writer.finish()
    reader = FrameReader(file)
    assert [reader.read(n) for n in reversed(range(len(reader)))] == contents[::-1]
    assert file.getvalue().endswith(bytes.fromhex("03000000 00 b1ea928f"))
    assert decompress_zstd(file.getvalue()) == b"".join(contents)


def test_bundles_parse_as_standard_warc_without_index(archive):
    bundles = list((archive / "bundles").glob("*.warc.zst"))
    actual = []
    for bundle in bundles:
        remaining = decompress_zstd(bundle.read_bytes())
        while remaining:
            header, _, remaining = remaining.partition(b"\r\n\r\n")
            fields = dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header.decode()))
            length = int(fields["Content-Length"])
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and remaining[length : length + 4] == b"\r\n\r\n"
            )
            assert fields["WARC-Date"] == "2020-01-02T00:00:00Z"
            assert uuid.UUID(fields["WARC-Record-ID"][1:-1]).version == 8
            actual.append(
                (
                    fields["WARC-Target-URI"],
                    remaining[:length].partition(b"\r\n\r\n")[2].decode(),
                )
            )
            remaining = remaining[length + 4 :]
    assert len(bundles) > 4 and to_multiset(actual) == to_multiset(
        page[1:] for page in PAGES
    )


def test_record_lookup_reads_only_its_own_frame(spark, archive):
    lookup_df = (
        read_index(spark, str(archive))
        .filter("frame = 1 AND offset > 0")
        .orderBy("record_id")
        .limit(1)
    )
    # Deliberately corrupt the first frame of every bundle.
    for bundle in (archive / "bundles").iterdir():
        bundle.write_bytes(bytes(100) + bundle.read_bytes()[100:])
    (record,) = read_archive(spark, str(archive), lookup_df).collect()
    assert record.record_id == lookup_df.first().record_id
    assert (record.page_id, record.url, record.payload.decode()) == PAGES[
        record.page_id
    ]
    assert record.payload_digest == hashlib.sha1(record.payload).hexdigest()


def test_ignores_orphaned_bundle_from_failed_attempt(spark, archive):
    (archive / "bundles" / "lost.warc.zst").write_bytes(
        next((archive / "bundles").iterdir()).read_bytes()[:-20]
    )
    records_df = read_archive(spark, str(archive)).select("page_id", "url", "payload")
    assert to_multiset(records_df) == to_multiset(
        (page_id, url, html.encode()) for page_id, url, html in PAGES
    )
    with pytest.raises(FileExistsError):
        write_archive(make_pages_df(spark, PAGES), str(archive))


def test_revisit_records_and_edge_case_rows(spark, tmp_path):
    large = "é" * 500
    small = "x" * 999
    nested = "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n" * 100_000
    cases = [
        (1, "http://example.org/a", large, "revisit", 9),
        (1, "http://example.org/a", large, "revisit", 9),
        (9, "http://example.org/b\r\nWARC-Type: revisit", large, "response", None),
        (9, "http://example.org/b\r\nWARC-Type: revisit", large, "response", None),
        (None, "http://example.org/c", large, "revisit", 9),
        (2, None, small, "response", None),
        (3, "", small, "response", None),
        (4, "http://example.org/é", None, "response", None),
        (5, "http://example.org/d", nested, "response", None),
    ]
    pages_df = with_conflicting_columns(
        make_pages_df(spark, [case[:3] for case in cases]),
        "payload",
        "record_id",
        "original",
    )
    write_archive(pages_df, str(tmp_path / "odd"))
    payloads = [(case[2] or "").encode() for case in cases]
    expected = [
        (case[0], len(payload), hashlib.sha1(payload).hexdigest(), *case[3:])
        for case, payload in zip(cases, payloads)
    ]
    assert to_multiset(
        build_archive_catalog(read_archive(spark, str(tmp_path / "odd")))
    ) == to_multiset(expected)


def test_archived_pages_match_reference_with_many_duplicates(spark, tmp_path):
    rng = random.Random(19)
    bodies = [
        None,
        "",
        "é" * 499,
        "é" * 500,
        *(prose(rng, num_lines) for num_lines in range(1, 30)),
    ]
    data = [
        (page_id, f"http://example.org/{page_id}", rng.choice(bodies))
        for page_id in range(200)
    ]
    make_pages_df(spark, data).write.parquet(str(tmp_path / "pages.parquet"))
    expected = []
    for page_id, _, html in data:
        payload = (html or "").encode()
        canonical_id = (
            max(other_id for other_id, _, other_html in data if other_html == html)
            if len(payload) >= 1000
            else page_id
        )
        record = (
            ("response", None) if canonical_id == page_id else ("revisit", canonical_id)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *record)
        )
    assert to_multiset(archived_pages(spark, tmp_path)) == to_multiset(expected)


def test_empty_table(spark, tmp_path):
    assert rows(write_archive(make_pages_df(spark, []), str(tmp_path / "empty"))) == []
    assert (
        rows(build_archive_catalog(read_archive(spark, str(tmp_path / "empty")))) == []
    )
