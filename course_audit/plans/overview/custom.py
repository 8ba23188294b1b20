"""Custom reports: user-defined SQL queries over the source tables, with named parameters."""

import re
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from course_audit.operators.frames import union_all
from course_audit.policy import DEFAULT_TERM
from course_audit.sources.schemas import LMS_TABLES
from course_audit.sources.site import Source, open_site

FILE_SEARCH_SQL = """
SELECT DISTINCT :needle AS needle, full_path, file_id, file_size
FROM xyf_urls JOIN xyf_files USING (file_id)
WHERE startswith(full_path, :folder) AND contains(file_name, :needle) AND file_size > :min_bytes
"""

ROLE_HEADCOUNT_SQL = """
SELECT role, count(*) AS enrolment_count, count(DISTINCT users_pk1) AS user_count
FROM course_users JOIN course_main ON crsmain_pk1 = pk1
WHERE startswith(course_id, :prefix)
GROUP BY role
"""

_COMMENT_PATTERN = r"--[^\n]*|/\*.*?\*/"
_QUOTED_PATTERN = r"""'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`"""
# Quoted text and comments are captured and preserved, since a semicolon inside them is not a statement terminator.
_TRAILING_SEMICOLON_RE = re.compile(
    rf"({_QUOTED_PATTERN}|{_COMMENT_PATTERN})|;(?=(?:\s|{_COMMENT_PATTERN})*+\Z)",
    re.DOTALL,
)


def run_query(
    spark: SparkSession,
    source: Source,
    query: str,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run a SQL query that references source tables and named `:parameters`.

    Spark binds the values, which prevents SQL injection; an unbound parameter is an error. The SQL
    must be a query, not a command. The session's existing views are not modified.
    """
    site = open_site(spark, source)
    tokens = set(re.findall(r"\w+", query.lower()))
    tables = {name: site.table(name) for name in LMS_TABLES if name in tokens}
    ctes = [f"{name} AS (SELECT * FROM {{{name}}})" for name in tables]
    sql_text = _TRAILING_SEMICOLON_RE.sub(r"\1", query)
    if tables:
        # Spark substitutes the tables into `{name}` placeholders, so literal braces in the query must be escaped.
        sql_text = sql_text.replace("{", "{{").replace("}", "}}")
    ctes.append(f"report AS (\n{sql_text}\n)")
    return spark.sql(
        f"WITH {', '.join(ctes)} SELECT * FROM report",
        args=dict(parameters or {}),
        **tables,
    )


def custom_report(
    spark: SparkSession,
    source: Source,
    query: str = "",
    parameter_sets: Sequence[Mapping[str, Any]] = ({},),
) -> DataFrame:
    """Run a custom query, such as `FILE_SEARCH_SQL`, once per parameter set and union the results."""
    if not query:
        raise ValueError("custom_report needs a query")
    site = open_site(spark, source)
    return union_all(
        run_query(spark, site, query, parameters) for parameters in parameter_sets
    )


def role_headcount(
    spark: SparkSession, source: Source, term: str = DEFAULT_TERM
) -> DataFrame:
    """Count a term's enrolments and distinct users per role."""
    site = open_site(spark, source)
    return run_query(
        spark,
        site,
        ROLE_HEADCOUNT_SQL,
        {"prefix": site.policy.courses.term_prefix(term)},
    )
