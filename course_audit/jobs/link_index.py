"""A persisted index of classified links, refreshed incrementally by parsing only the HTML that changed.

The index has one row per item with a body, holding the body's digest, a digest of the classification rules, and
its links. Each refresh with changes publishes a new version, so an interrupted run leaves the previous one readable.
"""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from course_audit.operators.frames import ensure_parallelism, create_small_df
from course_audit.operators.joins import only, prefiltered_anti_join
from course_audit.operators.links import classify_link_array, with_links
from course_audit.policy import LinkRules
from course_audit.sinks.versions import get_current_version_path, publish
from course_audit.sources.site import Source, open_site
from course_audit.workspace import JobFolder, job_folder, materialize_flagged

_INDEX_SCHEMA = (
    "item_pk1 bigint, body_digest binary, rules_digest string,"
    " links array<struct<pos int, url string, rule string, flagged boolean>>"
)


def refresh_link_index(
    spark: SparkSession, source: Source, folder: JobFolder = None
) -> DataFrame:
    """Incrementally refresh the link index in `folder` from the source, and return each item's change status.

    `change` is `added`, `removed`, `edited` or `unchanged`, based on the body digests. Only bodies that were
    added, edited or classified under different link rules are audited. The other entries are copied
    without a shuffle. Link and hard link counts are taken from the index before and after the refresh.
    """
    site = open_site(spark, source)
    folder = job_folder(spark, folder, "link-index")
    rules = site.policy.links
    old_index = _entries(spark, folder)
    bodies = (
        ensure_parallelism(site.items)
        .filter(F.col("body").isNotNull())
        .select("item_pk1", "body")
    )

    new_index = old_index
    if get_current_version_path(spark, folder) is None:
        # The initial load has no previous version to compare against, so every entry counts as added.
        new_index = publish(_build_index_entries(bodies, rules), folder)
        changes = new_index.select("item_pk1", F.lit("added").alias("change"))
    else:
        changes, any_outdated = materialize_flagged(
            _detect_changes(old_index, bodies, rules), "outdated"
        )
        if any_outdated:
            outdated = changes.filter("outdated")
            rebuilt_entries = _build_index_entries(
                only(bodies, outdated, "item_pk1"), rules
            )
            new_index = publish(
                prefiltered_anti_join(old_index, outdated, "item_pk1").unionByName(
                    rebuilt_entries
                ),
                folder,
            )
    return (
        changes.join(_counts(old_index, "before"), "item_pk1", "left")
        .join(_counts(new_index, "after"), "item_pk1", "left")
        .select(
            "item_pk1",
            "change",
            "links_before",
            "links_after",
            "flagged_before",
            "flagged_after",
        )
        .fillna(0)
    )


def read_link_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return the classified links as of the latest completed refresh, or an empty DataFrame if there is none."""
    return _entries(spark, folder).select("item_pk1", F.inline("links"))


def _entries(spark: SparkSession, folder: str) -> DataFrame:
    version_path = get_current_version_path(spark, folder)
    return (
        spark.read.schema(_INDEX_SCHEMA).parquet(version_path)
        if version_path
        else create_small_df(spark, [], _INDEX_SCHEMA)
    )


def _digest_columns(rules: LinkRules) -> list[Column]:
    rules_digest = hashlib.sha256(repr(rules).encode()).hexdigest()[:16]
    return [
        F.unhex(F.sha2("body", 256)).alias("body_digest"),
        F.lit(rules_digest).alias("rules_digest"),
    ]


def _detect_changes(
    entries: DataFrame, bodies: DataFrame, rules: LinkRules
) -> DataFrame:
    """Return `change` and an `outdated` flag for every item in either input. The join carries digests, not bodies."""
    change = (
        F.when(F.isnull("old.body_digest"), "added")
        .when(F.isnull("new.body_digest"), "removed")
        .when(F.col("old.body_digest") != F.col("new.body_digest"), "edited")
        .otherwise("unchanged")
    )
    is_outdated = (change != "unchanged") | (
        F.col("old.rules_digest") != F.col("new.rules_digest")
    )
    joined = entries.alias("old").join(
        bodies.select("item_pk1", *_digest_columns(rules)).alias("new"),
        "item_pk1",
        "full",
    )
    return joined.select(
        "item_pk1", change.alias("change"), is_outdated.alias("outdated")
    )


def _build_index_entries(bodies: DataFrame, rules: LinkRules) -> DataFrame:
    return with_links(bodies).select(
        "item_pk1",
        *_digest_columns(rules),
        classify_link_array(F.col("links"), rules).alias("links"),
    )


def _counts(entries: DataFrame, suffix: str) -> DataFrame:
    flags = F.col("links.flagged")
    return entries.select(
        "item_pk1",
        F.size(flags).cast("long").alias(f"links_{suffix}"),
        F.size(F.array_remove(flags, False)).cast("long").alias(f"flagged_{suffix}"),
    )
