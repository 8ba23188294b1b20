"""Tests that each streaming job matches its batch SQL result, regardless of arrival order or restarts."""

import os
import time
from datetime import date, datetime
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from course_audit.sinks import batch_tables
from course_audit.sinks.versions import read_published, write_version
from course_audit.sources.schemas import SourceError
from course_audit.statements import statement
from course_audit.streaming.access import stream_course_last_access, stream_daily_access
from course_audit.streaming.alerts import (
    stream_force_completion_alerts,
    stream_large_file_alerts,
)
from course_audit.streaming.findings import stream_hardlink_findings
from tests.messy_site import generate_messy_tables
from tests.support import (
    to_multiset,
    course,
    connect_duckdb,
    get_physical_plan,
    rows,
    make_site,
    write_snapshot,
    write_table,
)

STREAMS = {
    "stream_course_last_access": (stream_course_last_access, "course_users"),
    "stream_daily_access": (stream_daily_access, "course_users"),
    "hardlink_findings": (stream_hardlink_findings, "course_contents"),
    "large_file_alerts": (stream_large_file_alerts, "xyf_urls"),
    "force_completion_alerts": (stream_force_completion_alerts, "content_link"),
}


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_batch_with_late_data_duplicates_and_crash(
    spark, tmp_path, monkeypatch, name
):
    job, table = STREAMS[name]
    tables = generate_messy_tables(seed=2, null_course_ids=True)
    shuffled_rows = Random(0).sample(tables[table], len(tables[table]))
    first_rows = shuffled_rows[::3]
    second_rows = shuffled_rows[1::3]
    late_rows = shuffled_rows[2::3]
    snapshot = write_snapshot(tmp_path / "snapshot", **(tables | {table: None}))
    job_dir = str(tmp_path / "job")

    def add_source_file(file_name, table_rows):
        """Write a source file with its modification time backdated by a year to simulate late arrival."""
        file = tmp_path / "snapshot" / f"{table}.parquet" / f"{file_name}.parquet"
        write_table(file, table, table_rows)
        os.utime(file, (time.time() - 365 * 24 * 3600,) * 2)

    def crash_after_writing_second_batch(df, target_dir):
        write_version(df, target_dir)
        if target_dir.endswith("batch=1"):
            raise InterruptedError("stopped for the test")

    assert job(spark, snapshot, job_dir).isEmpty()
    add_source_file("first", first_rows)
    add_source_file("second", second_rows)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped for the test"
    ):
        patch.setattr(batch_tables, "write_version", crash_after_writing_second_batch)
        job(spark, snapshot, job_dir, files_per_batch=1)

    # Content items have a unique key; the other tables may receive duplicate rows.
    add_source_file(
        "late", late_rows if table == "course_contents" else late_rows + first_rows
    )
    expected = to_multiset(connect_duckdb(snapshot).sql(statement(name)).fetchall())
    assert to_multiset(job(spark, snapshot, job_dir)) == expected
    assert to_multiset(result_df := job(spark, snapshot, job_dir)) == expected
    table_cls = (
        batch_tables.AppendTable
        if name.endswith("alerts")
        else batch_tables.UpsertTable
    )
    assert (
        to_multiset(
            table_cls(
                spark,
                f"{job_dir}/table",
                result_df.schema.toDDL(),
                result_df.columns[:2],
            ).read()
        )
        == expected
    )


def test_stored_courses_become_stale_without_new_rows(spark, tmp_path):
    last_access = datetime(2015, 6, 1)
    job_dir = str(tmp_path / "job")
    enrolments = [(1, 1, "S", last_access), (9, 1, "S", last_access)]
    snapshot = write_snapshot(
        tmp_path / "snapshot", course_main=[course(1, "ORG")], course_users=enrolments
    )
    for as_of, is_stale in [(date(2016, 3, 1), False), (date(2016, 7, 1), True)]:
        assert rows(
            stream_course_last_access(spark, snapshot, job_dir, as_of=as_of)
        ) == [(1, "ORG", last_access, is_stale)]
        assert rows(read_published(spark, f"{job_dir}/table/batch=0")) == [
            (1, "ORG", last_access, is_stale)
        ]
    with pytest.raises(ValueError, match="belongs to the job last-access"):
        stream_daily_access(spark, snapshot, job_dir)


def test_streaming_requires_snapshot_source(spark):
    with pytest.raises(SourceError, match="snapshot"):
        stream_daily_access(spark, make_site(spark))


def test_alert_batches_use_adaptive_query_execution(spark, data_dir, monkeypatch):
    plans = []
    monkeypatch.setattr(
        batch_tables, "write_version", lambda df, _: plans.append(get_physical_plan(df))
    )
    stream_large_file_alerts(spark, data_dir / "sf0.001")
    assert plans[0].startswith("AdaptiveSparkPlan")


def test_stream_reads_decimal_keys(spark, tmp_path):
    last_access = datetime(2016, 1, 1)
    snapshot = write_snapshot(tmp_path, course_main=[course(1)], course_users=None)
    key = pa.array([1]).cast(pa.decimal128(38, 0))
    source_table = pa.table(
        {
            "grade": ["A"],
            "CRSMAIN_PK1": key,
            "users_pk1": key,
            "role": ["S"],
            "last_access_date": [last_access],
        }
    )
    pq.write_table(source_table, tmp_path / "course_users.parquet" / "part-0.parquet")
    assert rows(
        stream_course_last_access(spark, snapshot).select("course_pk1", "last_access")
    ) == [(1, last_access)]
