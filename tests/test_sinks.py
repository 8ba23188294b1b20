from datetime import datetime
from random import Random

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from course_audit.operators.frames import create_small_df
from course_audit.sinks import batch_tables
from course_audit.sinks.archive import Archive
from course_audit.sinks.batch_tables import AppendTable, UpsertTable
from course_audit.sinks.report_files import read_report, write_report
from course_audit.sinks.versions import publish, read_published
from tests.support import to_multiset, read_csv_files, rows

KEY_VALUE_SCHEMA = "key bigint, value string"
LABELS = {"first": "First, Label", "second": "size (mb)"}
MONDAY = datetime(2016, 2, 29, 6)
TUESDAY = datetime(2016, 3, 1, 6)


def pairs(spark, *values):
    return create_small_df(spark, values, KEY_VALUE_SCHEMA)


def test_report_round_trips_special_characters(spark, tmp_path):
    rng = Random(0)
    fragments = [*" \t,;\"'\\#=\n\r\x00\x1a\x85\u2028\ufeffaé📚", "\r\n", '""', "N/A"]
    cells = [
        None,
        "",
        *fragments,
        *("".join(rng.choices(fragments, k=rng.randint(2, 5))) for _ in range(3000)),
    ]
    input_rows = [
        *zip(cells, reversed(cells)),
        (None, None),
        ("", ""),
        tuple(LABELS.values()),
        ("x" * 2_000_000, ""),
    ]
    expected = to_multiset(
        [("N/A" if cell is None else cell for cell in row) for row in input_rows]
    )

    write_report(
        create_small_df(spark, input_rows, "first string, second string"),
        f"{tmp_path}/report",
        LABELS,
        "N/A",
    )

    files = read_csv_files(tmp_path / "report")
    assert {tuple(lines[0]) for lines in files} == {tuple(LABELS.values())}
    assert to_multiset(line for lines in files for line in lines[1:]) == expected
    assert to_multiset(read_report(spark, f"{tmp_path}/report", LABELS)) == expected


def test_write_report_does_not_overwrite_existing_directory(spark, tmp_path):
    (tmp_path / "keep.txt").write_text("mine")
    with pytest.raises(AnalysisException, match="already exists"):
        write_report(pairs(spark, (1, "a")), str(tmp_path), {"key": "Key"})
    assert (tmp_path / "keep.txt").read_text() == "mine"


def test_failed_publish_keeps_previous_version_readable(spark, tmp_path):
    table_dir = str(tmp_path)
    publish(pairs(spark, (1, "old")), table_dir)
    failing_df = spark.range(8).select(
        "id", F.when(F.col("id") == 7, F.raise_error("stop")).otherwise("x")
    )
    with pytest.raises(Exception, match="stop"):
        publish(failing_df.toDF("key", "value"), table_dir)
    assert rows(read_published(spark, table_dir)) == [(1, "old")]

    publish(pairs(spark, (2, "new")), table_dir)
    assert rows(read_published(spark, table_dir)) == [(2, "new")]


def test_archive_overwrites_only_matching_run(spark, tmp_path):
    archive = Archive(spark, str(tmp_path))
    archive.store(pairs(spark, (1, "first try")), "media", "1157", MONDAY)
    archive.store(pairs(spark, (2, None), (2, None)), "media", None, TUESDAY)
    archive.store(pairs(spark, (3, "withdrawn")), "media", "1161", TUESDAY)
    archive.store(spark.range(1), "other", "1157", MONDAY)
    archive.store(pairs(spark, (1, "second try")), "media", "1157", MONDAY)
    archive.store(pairs(spark), "media", "1161", TUESDAY)
    assert to_multiset(archive.history("media")) == to_multiset(
        [
            ("media", "1157", "2016-02-29_060000", 1, "second try"),
            *[("media", "all", "2016-03-01_060000", 2, None)] * 2,
        ]
    )


def test_reading_missing_output_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Archive(spark, str(tmp_path)).history("media")
    with pytest.raises(FileNotFoundError):
        read_published(spark, f"{tmp_path}/table")


def test_upsert_with_replayed_batches_matches_reference_dict(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batch_tables, "FULL_COPY_EVERY", 3)
    table = UpsertTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    expected = {}
    assert rows(table.read()) == []
    for batch_id in [0, 1, 1, 2, 3, 3, 4]:
        updates = {
            key: f"batch {batch_id}"
            for key in Random(batch_id).sample([None, *range(8)], 4)
        }
        table.upsert(pairs(spark, *updates.items()), batch_id)
        expected |= updates
        assert to_multiset(table.read()) == to_multiset(expected.items())
    assert {file.split("/")[-3] for file in table.read().inputFiles()} == {
        "batch=3",
        "batch=4",
    }


def test_append_table_skips_existing_keys(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    table.append_new(pairs(spark, (1, "first")), 0)
    for _ in range(2):
        table.append_new(pairs(spark, (1, "again"), (2, "second")), 1)
    assert to_multiset(table.read()) == to_multiset([(1, "first"), (2, "second")])


def test_append_table_reads_compacted_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batch_tables, "MERGE_FACTOR", 2)
    table = AppendTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    for batch_id in [0, 1, 2, 3, 4, 4, 5, 6]:
        table.append_new(
            pairs(spark, *((key, f"batch {batch_id}") for key in range(batch_id + 1))),
            batch_id,
        )
        assert to_multiset(table.read()) == to_multiset(
            (key, f"batch {key}") for key in range(batch_id + 1)
        )
    assert {file.split("/")[-3] for file in table.read().inputFiles()} == {
        "batches=0-3",
        "batches=4-5",
        "batch=6",
    }
