"""Apply deletion plans to a copy of the data by splitting each table into removed and retained rows."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from course_audit.functions.files import course_folder
from course_audit.jobs.parallel import side_by_side
from course_audit.operators.frames import create_small_df, union_all
from course_audit.operators.joins import (
    semi_join,
    anti_join,
    skew_join,
    only,
    prefiltered_anti_join,
)
from course_audit.plans.links.course_graph import stale_course_deletion_plan
from course_audit.plans.storage.purge import storage_purge_plan
from course_audit.policy import DEFAULT_AS_OF, STALE_AFTER_DAYS
from course_audit.sources.site import Site, Source, open_site
from course_audit.sources.snapshot import Snapshot
from course_audit.workspace import OutputFolder, materialize, new_temp_path


def archive_stale_courses(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    days: int = STALE_AFTER_DAYS,
    folder: OutputFolder = None,
) -> DataFrame:
    """Write the deletable stale courses, with all their rows and files, to one snapshot, and the rest to another.

    The snapshots are `archived` and `kept` in `folder`. Every row is written to exactly one, with all its columns.
    Attachments and stored files are retained if any retained row references them, as are rows with a
    null or dangling foreign key. The source is not modified. Returns the row counts written for each table.
    """
    site, folder = open_site(spark, source), folder or new_temp_path(
        spark, "stale-course-archive"
    )
    owners_by_table = _resolve_row_owners(
        site,
        stale_course_deletion_plan(spark, site, as_of, days).filter(
            "decision = 'delete'"
        ),
    )

    def split_table(table: str) -> tuple[str, int, int]:
        owner_key, archived_keys = owners_by_table[table]
        # Most rows are retained, and are copied from the source without a shuffle.
        rows = site.whole_rows(table).select("row", owner_key.alias("owner"))
        splits = {
            "archived": only(rows, archived_keys, "owner"),
            "kept": prefiltered_anti_join(rows, archived_keys, "owner"),
        }
        _write_splits(splits, folder, table)
        return table, *(
            Snapshot(f"{folder}/{split_name}").read(spark, table).count()
            for split_name in splits
        )

    row_counts = side_by_side(spark, split_table, owners_by_table)
    return create_small_df(
        spark, row_counts, "table_name string, archived_rows bigint, kept_rows bigint"
    )


def purge_unused_storage(
    spark: SparkSession, source: Source, folder: OutputFolder = None
) -> DataFrame:
    """Apply `storage_purge_plan` to a copy of the file store's two tables, and return the plan.

    Purging an entry removes its `xyf_files` row and every `xyf_urls` row that references it as file or parent.
    Those rows are written to the `removed` snapshot in `folder` and all others to `kept`, with all their columns,
    so the union of the two restores the original tables. The plan is written last, as `plan`. The source is
    not modified.
    """
    site = open_site(spark, source)
    folder = folder or new_temp_path(spark, "storage-purge")
    plan = materialize(storage_purge_plan(spark, site))
    purged_ids = plan.filter("action = 'purged'").select("file_id")

    files = site.whole_rows("xyf_files").select("row", "file_id")
    splits = {
        "removed": only(files, purged_ids, "file_id"),
        "kept": prefiltered_anti_join(files, purged_ids, "file_id"),
    }
    _write_splits(splits, folder, "xyf_files")

    # Wrapping the two columns in a struct makes the composite join key null-safe.
    paths = site.whole_rows("xyf_urls").select(
        "row", F.struct("file_id", "parent_id").alias("filing")
    )
    # Find the rows to remove in a single scan. Each appears once per purged entry that it references.
    referenced_id = F.explode(
        F.array_distinct(F.array("filing.file_id", "filing.parent_id"))
    )
    removed_paths = materialize(
        only(paths.withColumn("file_id", referenced_id), purged_ids, "file_id")
    )
    file_matches = removed_paths.filter("file_id = filing.file_id").select("row")
    parent_only_matches = anti_join(
        removed_paths.select("row", "filing.file_id"), purged_ids, "file_id"
    ).select("row")
    splits = {
        "removed": union_all([file_matches, parent_only_matches]),
        "kept": prefiltered_anti_join(paths, removed_paths, "filing"),
    }
    _write_splits(splits, folder, "xyf_urls")

    plan.write.parquet(f"{folder}/plan")
    return plan


def _write_splits(splits: dict[str, DataFrame], folder: str, table: str) -> None:
    for split_name, rows in splits.items():
        rows.select("row.*").write.parquet(
            Snapshot(f"{folder}/{split_name}").path(table)
        )


def _resolve_row_owners(
    site: Site, deletable_courses: DataFrame
) -> dict[str, tuple[Column, DataFrame]]:
    """Map each table to its owner key expression and a DataFrame of the `owner` values to archive."""
    courses = materialize(
        semi_join(
            site.courses.withColumn("course", F.lower("course_id")),
            deletable_courses,
            "course",
        )
    )
    course_keys = courses.selectExpr("course_pk1 AS owner")
    course_ids = courses.selectExpr("course_id AS owner")
    item_keys = materialize(
        semi_join(site.items, courses, "course_pk1").selectExpr("item_pk1 AS owner")
    )
    # Append a slash so that the course folder itself matches the same way as the paths under it.
    path_owner = course_folder(F.concat("full_path", F.lit("/")))
    attachment_keys = _find_exclusively_referenced_keys(
        site.item_attachments.selectExpr("item_pk1 AS owner", "file_pk1 AS named"),
        item_keys,
    )
    file_ids = _find_exclusively_referenced_keys(
        site.paths.select(path_owner.alias("owner"), F.col("file_id").alias("named")),
        course_ids,
    )
    return {
        "course_main": (F.col("pk1"), course_keys),
        "course_users": (F.col("crsmain_pk1"), course_keys),
        "course_contents": (F.col("crsmain_pk1"), course_keys),
        "course_assessment": (F.col("crsmain_pk1"), course_keys),
        "domain_course_coll": (F.col("course_main_pk1"), course_keys),
        "access_log": (F.col("crsmain_pk1"), course_keys),
        "content_link": (F.col("course_contents_pk1"), item_keys),
        "course_contents_files": (F.col("course_contents_pk1"), item_keys),
        "attached_files": (F.col("pk1"), attachment_keys),
        "xyf_urls": (path_owner, course_ids),
        "xyf_files": (F.col("file_id"), file_ids),
    }


def _find_exclusively_referenced_keys(
    references: DataFrame, archived_owners: DataFrame
) -> DataFrame:
    """Return the keys in the `named` column that are referenced only by `archived_owners`."""
    flagged = skew_join(
        references,
        archived_owners.distinct().withColumn("leaves", F.lit(True)),
        "owner",
        "left",
    )
    flags_by_key = flagged.groupBy(F.col("named").alias("owner")).agg(
        F.bool_and(F.isnotnull("leaves")).alias("all_leave")
    )
    return materialize(flags_by_key.filter("all_leave").select("owner"))
