"""Test data builders and helpers for comparing results."""

import csv
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from html.parser import HTMLParser
from pathlib import Path
from urllib.parse import urlparse
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from course_audit import Policy, Site
from course_audit.operators.frames import create_small_df
from course_audit.sources.schemas import SCHEMAS
from course_audit.workspace import get_shared_folder

TEST_HANDLER = "resource/x-bb-asmt-test-link"
CREATED_AT = datetime(2010, 1, 1)


def course(pk1, course_id="1157-UNI00-BIO-1", name="Biology", created=CREATED_AT):
    return (pk1, course_id, name, created)


def user(pk1, login="abc", email="abc@example.edu"):
    return (pk1, login, "First", "Last", email)


def item(
    pk1,
    parent=None,
    course=1,
    title="Item",
    handler="resource/x-bb-document",
    available="Y",
    body=None,
):
    return (pk1, parent, course, title, handler, available, body)


def path(file_id, full_path, parent=None):
    return (file_id, parent, full_path.rpartition("/")[2], full_path)


def anchor(url):
    return f'<a href="{url}">link</a>'


@dataclass(frozen=True)
class _InMemoryTableStore:
    tables: dict

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return create_small_df(
            spark, self.tables.get(table, []), SCHEMAS[table].toDDL()
        )


def make_site(
    spark: SparkSession, policy: Policy = Policy(), **tables: Sequence[tuple]
) -> Site:
    """Build an in-memory site from the given rows. Omitted tables are empty."""
    return Site(spark, _InMemoryTableStore(tables), policy)


def with_extra_columns(site: Site) -> Site:
    """Add undeclared columns with the values a, b, c and d to every table.

    Their names either collide with columns that jobs use or need quoting.
    """
    extra_columns = {
        name: F.lit(value)
        for name, value in zip(("owner", "term", "row", "grade.old"), "abcd")
    }
    for table in SCHEMAS:
        site = site.with_table(table, site.table(table).withColumns(extra_columns))
    return site


def write_table(file_path: Path, table: str, table_rows: Iterable[tuple]) -> None:
    schema = SCHEMAS[table]
    records = [dict(zip(schema.names, row, strict=True)) for row in table_rows]
    file_path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), file_path)


def write_snapshot(folder: Path, **tables: Sequence[tuple] | None) -> str:
    """Write the given rows as a Parquet snapshot and return its path.

    Omitted tables are empty. A table set to None gets a directory with no data files.
    """
    for table in SCHEMAS:
        (folder / f"{table}.parquet").mkdir(parents=True, exist_ok=True)
        if (table_rows := tables.get(table, [])) is not None:
            write_table(
                folder / f"{table}.parquet" / "part-0.parquet", table, table_rows
            )
    return str(folder)


def connect_duckdb(snapshot: str | Path) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in SCHEMAS:
        table_path = Path(snapshot, f"{table}.parquet")
        files = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
    return connection


def rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, preserving their order."""
    return [tuple(row) for row in df.collect()]


def to_multiset(source: DataFrame | Iterable[Sequence]) -> Counter:
    """Return the rows as a multiset, ignoring order but keeping duplicates.

    Floats are rounded to nine significant digits and at most six decimal places.
    """
    return Counter(
        tuple(map(_normalize_value, row))
        for row in (rows(source) if isinstance(source, DataFrame) else source)
    )


def _normalize_value(value):
    if isinstance(value, float):
        return round(float(f"{value:.9g}"), 6)
    return tuple(value) if isinstance(value, list) else value


def assert_rows(df: DataFrame, *expected: Sequence) -> None:
    """Assert that the DataFrame contains exactly the expected rows, in any order."""
    missing, extra = to_multiset(expected) - (
        actual := to_multiset(df)
    ), actual - to_multiset(expected)
    assert (
        not missing and not extra
    ), f"missing {list(missing.elements())}, but has {list(extra.elements())}"


@contextmanager
def stored_tables(
    spark: SparkSession, names: str = "stage-*"
) -> Iterator[list[pa.Table]]:
    """Capture the intermediate tables written inside the block. The yielded list is populated on exit."""
    folder = Path(urlparse(get_shared_folder(spark)).path)
    tables = []
    existing_paths = set(folder.glob(names))
    yield tables
    tables.extend(map(pq.read_table, set(folder.glob(names)) - existing_paths))


@contextmanager
def jobs_started(spark: SparkSession) -> Iterator[list[int]]:
    """Capture the IDs of the Spark jobs started inside the block. The yielded list is populated on exit."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids.extend(sc.statusTracker().getJobIdsForGroup(job_group))
    assert job_ids


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return an equivalent DataFrame and an accumulator that counts the rows read, including repeated reads."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def read_csv_files(folder: str | Path) -> list[list[list[str]]]:
    """Read the rows of each CSV file in a folder, in file name order, without using Spark."""
    csv.field_size_limit(2**30)
    contents = []
    for csv_path in sorted(Path(folder).glob("*.csv")):
        with csv_path.open(encoding="utf-8", newline="") as csv_file:
            contents.append(list(csv.reader(csv_file)))
    return contents


class _LinkCollector(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.links = []
        self.feed(html)

    def handle_starttag(self, tag, attrs):
        attributes = dict(attrs)
        url_attribute = {"a": "href", "img": "src"}.get(tag)
        if url_attribute in attributes:
            self.links.append((tag, attributes[url_attribute] or ""))


def parse_reference_links(html: str) -> list[tuple[str, str]]:
    """Extract (tag, URL) pairs with the standard library's HTML parser, anchors first."""
    return sorted(_LinkCollector(html).links, key=lambda link: link[0])


def evaluate(
    spark: SparkSession,
    column_fn: Callable[[Column], Column],
    values: Iterable,
    data_type: str = "string",
) -> list:
    """Apply a column function to each value and collect the results."""
    df = create_small_df(spark, zip(values), f"value {data_type}")
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
