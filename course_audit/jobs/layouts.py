"""Prepare a snapshot for repeated audits by partitioning it by term and indexing its content trees."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from course_audit.functions.courses import ALL_TERMS, NO_TERM, term_label
from course_audit.functions.files import course_folder
from course_audit.jobs.parallel import side_by_side
from course_audit.operators.ancestry import SPAN, AncestorIndex
from course_audit.operators.frames import union_all
from course_audit.operators.joins import skew_join, split_by_key_bitmap, salted_join
from course_audit.plans.content.borrowing import (
    find_cross_term_dependencies,
    get_item_home_terms,
)
from course_audit.plans.content.tree import get_folder_edges
from course_audit.plans.courses.catalog import course_terms
from course_audit.sinks.versions import new_version
from course_audit.sources.schemas import LMS_TABLES, SourceError
from course_audit.sources.site import Site, Source, open_site
from course_audit.sources.term_layout import (
    BORROWED_TABLES,
    LAYOUT_JOB,
    SPARE_COLUMN,
    TERM_COLUMN,
    TermLayout,
)
from course_audit.workspace import JobFolder, job_folder, materialize


def partition_snapshot_by_term(
    spark: SparkSession, source: Source, folder: JobFolder = None
) -> DataFrame:
    """Write every table to `folder`, partitioned by term, and return the row counts per table and term.

    The output can be used as the source of any audit. Each row is assigned the term of its course, item or
    course folder, or `none` if it has no term. Attachments and stored files are replicated to every term that
    references them, so each partition is self-contained. Users and unit roles go to a single `all` partition.
    All stored columns are preserved, and the source is not modified.

    Each term also gets copies of its cross-term dependencies and its own partition of the ancestor index,
    which are excluded from the counts. Reports that follow tests and paths across terms therefore never
    need to read another term's files.

    A rerun writes a new version, which becomes visible to readers only once it is complete.
    """
    site = open_site(spark, source)
    schemas = {
        table: site.whole_rows(table).schema["row"].dataType for table in LMS_TABLES
    }
    for table, schema in schemas.items():
        if conflicts := [
            name for name in schema.names if name.lower() in (TERM_COLUMN, SPARE_COLUMN)
        ]:
            raise SourceError(
                f"column {table}.{conflicts[0]} has a name that the layout needs for itself"
            )

    with new_version(spark, job_folder(spark, folder, LAYOUT_JOB)) as version:
        layout = TermLayout(
            version,
            site.policy.courses.term_pattern,
            site.policy.courses.campus_marker,
            schemas,
        )
        home_terms = materialize(get_item_home_terms(site))
        rows_by_table = _assign_rows_to_terms(
            site, home_terms.selectExpr("item_pk1 AS owner", "home_term AS term")
        )

        def write_table(table: str) -> None:
            layout.write(rows_by_table[table].fillna(NO_TERM, "term"), table)

        side_by_side(spark, write_table, rows_by_table)
        _write_term_dependencies(site, layout, home_terms)
        layout.describe(spark)
    written = (
        layout.stored_terms(spark, table).withColumn("table_name", F.lit(table))
        for table in schemas
    )
    return (
        union_all(written)
        .groupBy("table_name", "term")
        .agg(F.count("*").alias("row_count"))
    )


def _write_term_dependencies(
    site: Site, layout: TermLayout, home_terms: DataFrame
) -> None:
    """Write the ancestor index, plus each term's cross-term dependencies and index partition."""
    index = AncestorIndex.build(
        materialize(get_folder_edges(site)), layout.index_folder
    )
    dependencies = materialize(
        find_cross_term_dependencies(site, home_terms, index).selectExpr(
            "term", "item_pk1 AS owner"
        ),
        narrow=True,
    )
    for table, key in BORROWED_TABLES.items():
        candidates, _ = split_by_key_bitmap(
            site.whole_rows(table).select("row", F.col(key).alias("owner")),
            dependencies,
            "owner",
        )
        layout.borrowed.write(skew_join(candidates, dependencies, "owner"), table)
    term_items = home_terms.filter(F.col("home_term") != NO_TERM).select(
        "home_term", "item_pk1"
    )
    index.write_parts(
        term_items.union(dependencies).toDF("part", "node"), layout.term_indexes_folder
    )


def _assign_rows_to_terms(site: Site, item_terms: DataFrame) -> dict[str, DataFrame]:
    """Return each table's stored `row` structs with a nullable `term`. A row in several terms appears once per term."""
    rules = site.policy.courses
    courses = course_terms(site).toDF("owner", "term")

    def join_owner_terms(
        table: str, join_key: str, owner_terms: DataFrame
    ) -> DataFrame:
        return skew_join(
            site.whole_rows(table).withColumn("owner", F.col(join_key)),
            owner_terms,
            "owner",
            "left",
        )

    def replicate_per_term(
        table: str, join_key: str, references: DataFrame
    ) -> DataFrame:
        terms = references.toDF("owner", "term").fillna(NO_TERM, "term")
        # The collected sets stay small because the term pattern allows only a few hundred codes.
        terms = terms.groupBy("owner").agg(
            F.sort_array(F.collect_set("term")).alias("terms")
        )
        copies = join_owner_terms(table, join_key, terms).select(
            "row", F.posexplode_outer("terms").alias("number", "term")
        )
        return copies.withColumn("spare", F.coalesce("number", F.lit(0)) > 0)

    contents = site.whole_rows("course_contents").withColumn(
        "owner", F.col("crsmain_pk1")
    )
    item_attachments = join_owner_terms(
        "course_contents_files", "course_contents_pk1", item_terms
    )
    # Append a slash so that the course folder itself matches the same way as the paths under it.
    path_term = term_label(course_folder(F.concat("full_path", F.lit("/"))), rules)
    paths = site.whole_rows("xyf_urls").withColumn("term", path_term)
    return {
        "course_main": site.whole_rows("course_main").withColumn(
            "term", term_label(F.col("course_id"), rules)
        ),
        "lms_users": site.whole_rows("lms_users").withColumn("term", F.lit(ALL_TERMS)),
        "course_users": join_owner_terms("course_users", "crsmain_pk1", courses),
        "course_contents": salted_join(contents, courses, "owner", "pk1", "left"),
        "course_assessment": join_owner_terms(
            "course_assessment", "crsmain_pk1", courses
        ),
        "content_link": join_owner_terms(
            "content_link", "course_contents_pk1", item_terms
        ),
        "attached_files": replicate_per_term(
            "attached_files", "pk1", item_attachments.select("files_pk1", "term")
        ),
        "course_contents_files": item_attachments,
        "xyf_urls": paths,
        "xyf_files": replicate_per_term(
            "xyf_files", "file_id", paths.select("file_id", "term")
        ),
        "domain_course_coll": join_owner_terms(
            "domain_course_coll", "course_main_pk1", courses
        ),
        "domain_admin": site.whole_rows("domain_admin").withColumn(
            "term", F.lit(ALL_TERMS)
        ),
    }


def index_content_tree(
    spark: SparkSession, source: Source, folder: JobFolder = None
) -> DataFrame:
    """Build an ancestor index of the content folders in `folder`, unless one already exists for this snapshot.

    A site opened with this `index_folder` reads paths from the index instead of traversing the tree. Indexes
    are keyed by the state of the snapshot's content files, so a stale one is never used. The result has one
    row per `level`, with the depth it covers, its folder count, and the number of folders it may not fully resolve.
    """
    site = open_site(
        spark, source, index_folder=job_folder(spark, folder, "content-index")
    )
    index_path = site.content_index_folder()
    if index_path is None:
        raise SourceError("only the content of a snapshot folder can be indexed")
    index = AncestorIndex.find(spark, index_path) or AncestorIndex.build(
        materialize(get_folder_edges(site)), index_path
    )
    return union_all(
        segments.select(
            F.lit(level).alias("level"),
            F.lit(SPAN ** (level + 1)).cast("long").alias("reach"),
            F.count("*").alias("folder_count"),
            F.count_if("open").alias("deeper_count"),
        )
        for level, segments in enumerate(index.levels)
    )
