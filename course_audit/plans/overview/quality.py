"""Data quality checks on the source tables: column profiles, and foreign key violations that reports silently drop."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from course_audit.codes import ASSESSMENT_LINK
from course_audit.operators.frames import create_small_df, union_all
from course_audit.sources.schemas import LMS_TABLES
from course_audit.sources.site import Site, Source, open_site


class ForeignKey(NamedTuple):
    """A column that references the first column of `target`, checked only for rows matching `only_where`."""

    table: str
    column: str
    target: str
    only_where: str = "true"


FOREIGN_KEYS = (
    ForeignKey("course_users", "crsmain_pk1", "course_main"),
    ForeignKey("course_contents", "crsmain_pk1", "course_main"),
    ForeignKey("course_assessment", "crsmain_pk1", "course_main"),
    ForeignKey("domain_course_coll", "course_main_pk1", "course_main"),
    ForeignKey("course_users", "users_pk1", "lms_users"),
    ForeignKey("content_link", "course_contents_pk1", "course_contents"),
    ForeignKey("course_contents_files", "course_contents_pk1", "course_contents"),
    ForeignKey("course_contents_files", "files_pk1", "attached_files"),
    ForeignKey("xyf_urls", "file_id", "xyf_files"),
    ForeignKey(
        "content_link",
        "link_source_pk1",
        "course_assessment",
        f"link_source_table = '{ASSESSMENT_LINK}'",
    ),
)
_COLUMN_ID_FIELDS = ["table_name", "column_name"]


def load_snapshot(spark: SparkSession, source: Source) -> DataFrame:
    """Load every source table and count the rows, nulls and empty strings of each declared column.

    Raises a `SourceError` identifying any missing table, missing column or incompatible type.
    """
    site = open_site(spark, source)
    return union_all(_profile_table(site.table(name), name) for name in LMS_TABLES)


def _profile_table(df: DataFrame, table_name: str) -> DataFrame:
    column_stats = []
    for field in df.schema:
        is_empty = (
            F.col(field.name) == ""
            if isinstance(field.dataType, StringType)
            else F.lit(False)
        )
        counts = (F.count("*"), F.count_if(F.isnull(field.name)), F.count_if(is_empty))
        column_stats.append(F.struct(F.lit(table_name), F.lit(field.name), *counts))
    return df.agg(F.array(*column_stats).alias("columns")).select(
        F.inline("columns").alias(
            *_COLUMN_ID_FIELDS, "row_count", "null_count", "empty_count"
        )
    )


def count_foreign_key_values(site: Site) -> DataFrame:
    """Count rows per foreign key: one count for each dangling `key`, one for nulls and one for all valid keys.

    Rows are aggregated by key before joining to the referenced tables, which avoids join skew.
    """
    references = union_all(
        site.table(fk.table)
        .filter(fk.only_where)
        .select(*map(F.lit, (fk.table, fk.column, fk.target)), fk.column)
        .toDF(*_COLUMN_ID_FIELDS, "target", "key")
        for fk in FOREIGN_KEYS
    )
    target_keys = union_all(
        site.table(target)
        .select(F.lit(target), LMS_TABLES[target].names[0], F.lit(True))
        .toDF("target", "key", "found")
        for target in sorted({fk.target for fk in FOREIGN_KEYS})
    )
    state = (
        F.when(F.col("key").isNull(), "null")
        .when(F.col("found").isNull(), "dangling")
        .otherwise("sound")
    )
    return (
        references.groupBy(*references.columns)
        .count()
        .join(target_keys, ["target", "key"], "left")
        .groupBy(
            *_COLUMN_ID_FIELDS,
            state.alias("state"),
            F.when(state == "dangling", F.col("key")).alias("key"),
        )
        .agg(F.sum("count").alias("rows"))
    )


def summarize_foreign_keys(key_counts: DataFrame) -> DataFrame:
    """Aggregate the output of `count_foreign_key_values` to one row per foreign key."""
    row_count, state = F.col("rows"), F.col("state")
    totals = key_counts.groupBy(*_COLUMN_ID_FIELDS).agg(
        F.sum(row_count).alias("checked_rows"),
        F.sum(F.when(state == "null", row_count)).alias("null_rows"),
        F.sum(F.when(state == "dangling", row_count)).alias("dangling_rows"),
        F.count("key").alias("dangling_keys"),
    )
    fk_columns = [(fk.table, fk.column) for fk in FOREIGN_KEYS]
    all_fks = create_small_df(
        key_counts.sparkSession, fk_columns, "table_name string, column_name string"
    )
    return all_fks.join(totals, _COLUMN_ID_FIELDS, "left").fillna(0)


def offending_rows(site: Site, key_counts: DataFrame) -> DataFrame:
    """Return each source row with a `null` or `dangling` key as JSON, with the foreign key it violates.

    `key_counts` is the materialized output of `count_foreign_key_values`. Spark then knows how few keys
    are invalid, and can broadcast them instead of shuffling each source table.
    """
    return union_all(_find_violating_rows(site, key_counts, fk) for fk in FOREIGN_KEYS)


def _find_violating_rows(
    site: Site, key_counts: DataFrame, fk: ForeignKey
) -> DataFrame:
    source_rows = site.table(fk.table).filter(fk.only_where)
    matches_fk = (F.col("table_name") == fk.table) & (F.col("column_name") == fk.column)
    invalid_keys = key_counts.filter(matches_fk & (F.col("state") != "sound"))
    return source_rows.join(
        invalid_keys, F.col(fk.column).eqNullSafe(F.col("key"))
    ).select(
        *_COLUMN_ID_FIELDS,
        F.col("state").alias("problem"),
        "key",
        F.to_json(F.struct(*source_rows.columns), {"ignoreNullFields": "false"}).alias(
            "row"
        ),
    )
