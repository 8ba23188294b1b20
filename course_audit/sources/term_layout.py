"""A snapshot partitioned by term, so that a single-term audit reads only that term's files.

    <folder>/version=<n>/<table>/layout_term=<term>             rows for one term, `none`, or `all`
    <folder>/version=<n>/borrowed/<table>/layout_term=<term>    items needed from other terms, and their links
    <folder>/version=<n>/ancestor_index                         ancestor index of all content trees
    <folder>/version=<n>/term_indexes/part=<term>               ancestor index of one term's own and borrowed items
    <folder>/version=<n>/layout.json                            table schemas and the rules used to derive terms

A row needed by several terms is replicated to each. All copies but the first go in the subpartition
`layout_spare=true`, which full-table reads exclude so that keys stay unique.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from course_audit.functions.courses import ALL_TERMS
from course_audit.policy import CourseRules
from course_audit.sinks.folders import exists, read_text, write_file
from course_audit.sinks.versions import get_current_version_path
from course_audit.sources.schemas import SourceError
from course_audit.workspace import is_owned_by_job

LAYOUT_JOB = "term-layout"
TERM_COLUMN = "layout_term"
SPARE_COLUMN = "layout_spare"
# Tables with borrowed (cross-term) rows, mapped to the column that holds the content item key.
BORROWED_TABLES = {"course_contents": "pk1", "content_link": "course_contents_pk1"}


@dataclass(frozen=True)
class TermLayout:
    """One version of a layout. Reads full tables or, if `term` is set, only that term's partition and `all`.

    If `borrows` is also set, reads include the rows that the term needs from other terms.
    """

    version: str
    term_pattern: str
    campus_marker: str
    schemas: Mapping[str, StructType] = field(repr=False)
    term: str | None = None
    borrows: bool = False

    @classmethod
    def find(cls, spark: SparkSession, folder: str) -> Self | None:
        """Load the latest committed layout, or return None if `folder` is not a layout (e.g. a flat snapshot)."""
        if not is_owned_by_job(spark, folder, LAYOUT_JOB):
            return None
        version_path = get_current_version_path(spark, folder)
        if version_path is None:
            raise SourceError(f"no layout in {folder} has been written to its end")
        metadata = json.loads(read_text(spark, f"{version_path}/layout.json"))
        schemas = {
            table: StructType.fromJson(schema)
            for table, schema in metadata.pop("schemas").items()
        }
        return cls(version_path, schemas=schemas, **metadata)

    def describe(self, spark: SparkSession) -> None:
        """Write the metadata read by `find`. It includes the schemas, so readers never open another term's files."""
        schemas = {table: schema.jsonValue() for table, schema in self.schemas.items()}
        metadata = {
            "term_pattern": self.term_pattern,
            "campus_marker": self.campus_marker,
            "schemas": schemas,
        }
        write_file(spark, f"{self.version}/layout.json", json.dumps(metadata).encode())

    def follows(self, rules: CourseRules) -> bool:
        """Check whether `rules` derive terms the same way as the rules this layout was partitioned with."""
        return (self.term_pattern, self.campus_marker) == (
            rules.term_pattern,
            rules.campus_marker,
        )

    @property
    def index_folder(self) -> str:
        return f"{self.version}/ancestor_index"

    @property
    def term_indexes_folder(self) -> str:
        return f"{self.version}/term_indexes"

    @property
    def borrowed(self) -> Self:
        """The layout of just the borrowed (cross-term) rows, which use the same partitioning."""
        return replace(self, version=f"{self.version}/borrowed", borrows=False)

    def path(self, table: str) -> str:
        return f"{self.version}/{table}"

    def write(self, df: DataFrame, table: str) -> None:
        """Write the fields of the `row` struct, partitioned by `term` and the optional `spare` replica flag.

        Adaptive query execution coalesces a small term into one task and splits a large one across many, so
        the file count scales with table size rather than with tasks times terms.
        """
        is_replica = F.col("spare") if "spare" in df.columns else F.lit(False)
        output_df = df.select(
            "row.*", F.col("term").alias(TERM_COLUMN), is_replica.alias(SPARE_COLUMN)
        )
        output_df.hint("rebalance", TERM_COLUMN).write.partitionBy(
            TERM_COLUMN, SPARE_COLUMN
        ).parquet(self.path(table))

    def stored_terms(self, spark: SparkSession, table: str) -> DataFrame:
        """Return the `term` of every stored row, including replicas."""
        return self._scan(spark, table, self.path(table)).select(
            F.col(TERM_COLUMN).alias("term")
        )

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        if table not in self.schemas:
            raise SourceError(f"table {table} is missing from {self.version}")
        if self.term is None:
            df = self._scan(spark, table, self.path(table)).filter(~F.col(SPARE_COLUMN))
        else:
            # Unlike a partition filter, explicit partition paths also avoid listing the other terms' files.
            partition_paths = (
                f"{self.path(table)}/{TERM_COLUMN}={term}"
                for term in (self.term, ALL_TERMS)
            )
            df = self._scan(
                spark, table, *(path for path in partition_paths if exists(spark, path))
            )
        df = df.drop(TERM_COLUMN, SPARE_COLUMN)
        return (
            df.union(self.borrowed.read(spark, table))
            if self.borrows and table in BORROWED_TABLES
            else df
        )

    def _scan(self, spark: SparkSession, table: str, *paths: str) -> DataFrame:
        schema = (
            StructType([*self.schemas[table]])
            .add(TERM_COLUMN, "string")
            .add(SPARE_COLUMN, "boolean")
        )
        return (
            spark.read.schema(schema)
            .option("basePath", self.path(table))
            .parquet(*paths)
        )
