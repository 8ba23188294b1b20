from datetime import date, datetime
from decimal import Decimal
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from course_audit import open_site
from course_audit.plans.overview.custom import run_query
from course_audit.plans.overview.quality import load_snapshot
from course_audit.sources.schemas import LMS_TABLES, SourceError
from course_audit.workspace import materialize, get_shared_folder
from tests.support import course, rows, make_site

COURSES = {
    "pk1": [1],
    "course_id": ["A"],
    "course_name": ["Art"],
    "dtcreated": [datetime(2015, 1, 2)],
}


def read_courses(spark, snapshot_dir, columns):
    pq.write_table(pa.table(columns), snapshot_dir / "course_main.parquet")
    return open_site(spark, snapshot_dir).table("course_main")


def test_casts_compatible_types_and_ignores_extra_columns(spark, tmp_path):
    source_columns = {
        "PK1": [Decimal(1)],
        "course_id": ["A"],
        "course_name": ["Art"],
        "dtcreated": [date(2015, 1, 2)],
    }
    courses_df = read_courses(spark, tmp_path, {"extra": [0]} | source_columns)
    assert courses_df.schema == LMS_TABLES["course_main"]
    assert rows(courses_df) == [(1, "A", "Art", datetime(2015, 1, 2))]


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(SourceError, match="table course_main is missing"):
        load_snapshot(spark, tmp_path)


def test_missing_column_error_includes_column_name(spark, tmp_path):
    with pytest.raises(SourceError, match="course_main.course_id is missing"):
        read_courses(
            spark,
            tmp_path,
            {name: values for name, values in COURSES.items() if name != "course_id"},
        )


@pytest.mark.parametrize(
    ("column", "value"),
    [("pk1", "1"), ("pk1", 1.5), ("course_id", 7), ("dtcreated", "today")],
)
def test_incompatible_type_error_includes_column_name(spark, tmp_path, column, value):
    with pytest.raises(SourceError, match=f"course_main.{column} is .*cannot be used"):
        read_courses(spark, tmp_path, COURSES | {column: [value]})


def test_decimal_key_must_be_integral(spark, tmp_path):
    assert (
        read_courses(spark, tmp_path, COURSES | {"pk1": [Decimal("2.00")]}).first().pk1
        == 2
    )
    with pytest.raises(Exception, match="course_main.pk1 holds 1.25"):
        read_courses(spark, tmp_path, COURSES | {"pk1": [Decimal("1.25")]}).selectExpr(
            "count(pk1)"
        ).collect()


def test_load_snapshot_profiles_empty_tables_and_blank_strings(spark):
    site = make_site(
        spark, course_main=[course(1, ""), course(2, " "), course(3, None)]
    )
    counts = {row[:2]: row[2:] for row in rows(load_snapshot(spark, site))}
    assert len(counts) == sum(map(len, LMS_TABLES.values()))
    assert counts["course_main", "course_id"] == (3, 1, 1)
    assert counts["xyf_urls", "full_path"] == (0, 0, 0)


def test_query_parameters_prevent_sql_injection(spark):
    # Synthetic injection payloads.
    payloads = [
        "' OR '1'='1",
        "\\' OR true --",
        "%",
        ":name",
        "{course_main}",
        "${spark.app.name}",
    ]
    site = make_site(
        spark,
        course_main=[course(n, name=payload) for n, payload in enumerate(payloads)],
    )
    query = "WITH named AS (SELECT * FROM Course_Main) SELECT pk1, '{x}' FROM named WHERE course_name = :name;"
    for n, payload in enumerate(payloads):
        assert rows(run_query(spark, site, query, {"name": payload})) == [(n, "{x}")]
    assert not spark.catalog.tableExists("course_main")


def test_run_query_preserves_sort_order(spark):
    site = make_site(spark, course_main=[course(2), course(3), course(1)])
    assert rows(
        run_query(
            spark, site, "SELECT pk1 FROM course_main ORDER BY pk1 DESC -- newest"
        )
    ) == [(3,), (2,), (1,)]


@pytest.mark.parametrize(
    "ending", ["", ";", "; -- it's done", " ; /* a; b */\n-- c;\n"]
)
def test_run_query_allows_comments_after_trailing_semicolon(spark, ending):
    assert rows(run_query(spark, make_site(spark), "SELECT '; -- x'" + ending)) == [
        ("; -- x",)
    ]


@pytest.mark.parametrize("parameters", [{}, {"other": 1}])
def test_run_query_rejects_unbound_parameter(spark, parameters):
    with pytest.raises(AnalysisException, match="wanted"):
        run_query(
            spark,
            make_site(spark),
            "SELECT * FROM course_main WHERE pk1 = :wanted",
            parameters,
        )


def test_run_query_rejects_ddl_statement(spark):
    with pytest.raises(AnalysisException):
        run_query(spark, make_site(spark), "CREATE TEMPORARY VIEW sneaked AS SELECT 1")


def test_materialize_writes_to_checkpoint_dir(spark):
    (file,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
