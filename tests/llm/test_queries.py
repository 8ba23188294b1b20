"""Compare each query with its SQL equivalent in DuckDB on a sample corpus."""

import duckdb
import pytest

from course_audit.llm import queries, query_sql
from tests.support import to_multiset


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.near_duplicate_components, query_sql.NEAR_DUPLICATE_COMPONENTS),
        (queries.url_verdicts, query_sql.URL_VERDICTS),
        (queries.deduplicated_lines, query_sql.DEDUPLICATED_LINES),
        (queries.archived_pages, query_sql.ARCHIVED_PAGES),
        (queries.exact_duplicate_groups, query_sql.EXACT_DUPLICATE_GROUPS),
        (queries.nearest_embeddings, query_sql.NEAREST_EMBEDDINGS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_sql(spark, data_dir, query, statement):
    conn = duckdb.connect()
    for table in ("documents", "pages", "embeddings"):
        conn.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/sf0.01/{table}.parquet'"
        )
    result_df = query(spark, data_dir / "sf0.01")
    expected = conn.sql(statement)
    assert result_df.columns == expected.columns
    assert to_multiset(result_df) == to_multiset(expected.fetchall())
