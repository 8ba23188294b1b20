"""Resolve, validate and repair links to stored files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from course_audit.codes import CONTENT_ROOT, TRASH
from course_audit.functions.html import replace_urls, urls_by_tag
from course_audit.functions.urls import (
    extract_linked_path,
    links_to_course_files,
    managed_file_id,
    managed_url,
    normalize_url,
)
from course_audit.operators.frames import ensure_parallelism
from course_audit.operators.joins import skew_join
from course_audit.operators.links import (
    extract_hardlink_urls,
    with_links,
    with_link_rule,
)
from course_audit.plans.links.extraction import get_classified_item_links
from course_audit.plans.storage.files import live_paths
from course_audit.sources.site import Site, Source, open_site


def is_file_hardlink() -> Column:
    """Return a predicate for whether a classified link is a hard link into a course's content folder."""
    return F.col("flagged") & links_to_course_files(F.col("url"))


def _resolve_link_targets(site: Site, links: DataFrame) -> DataFrame:
    """Filter classified links to file hard links, adding `target_path`, `status` and, if found, `file_id`."""
    files_by_path = (
        live_paths(site.spark, site)
        .groupBy(F.lower("full_path").alias("target_path"))
        .agg(F.min("file_id").alias("lowest"), F.max("file_id").alias("highest"))
        .filter(F.col("target_path").startswith(CONTENT_ROOT + "/"))
    )
    file_links = links.filter(is_file_hardlink()).withColumn(
        "target_path", extract_linked_path(F.col("url"))
    )
    is_unique = F.col("lowest") == F.col("highest")
    return skew_join(file_links, files_by_path, "target_path", "left").withColumns(
        {
            "status": F.when(is_unique, "found")
            .when(~is_unique, "ambiguous")
            .otherwise("missing"),
            "file_id": F.when(is_unique, F.col("lowest")),
        }
    )


def resolve_file_hardlinks(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve each hard link into a course folder to the live file at that path and its managed URL.

    Path matching is case-insensitive, so the status may be `found`, `ambiguous` or `missing`.
    """
    site = open_site(spark, source)
    return _resolve_link_targets(site, get_classified_item_links(site)).select(
        "item_pk1",
        "pos",
        "target_path",
        "status",
        "file_id",
        managed_url(F.col("file_id")).alias("managed_url"),
    )


def split_by_file_hardlinks(
    site: Site, items: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split items into those whose `body` has a hard link into a course's content folder, and the rest."""
    has_file_hardlink = F.exists(
        extract_hardlink_urls(F.col("links"), site.policy.links), links_to_course_files
    )
    items = with_links(ensure_parallelism(items))
    return items.filter(has_file_hardlink).drop("links"), items.filter(
        ~has_file_hardlink
    ).drop("links")


def with_managed_links(site: Site, items: DataFrame) -> DataFrame:
    """Rewrite every resolved file hard link as a managed link, and add the count as `repaired_links`.

    Only the links go through the lookup join. The replacement map for an item is no larger than its body.
    """
    rules = site.policy.links
    urls = F.transform(
        urls_by_tag(F.col("body")), lambda url: normalize_url(url, rules)
    )
    links = with_link_rule(
        items.select("item_pk1", F.posexplode(urls).alias("tag_no", "url")), rules
    )
    replacements = (
        _resolve_link_targets(site, links)
        .filter(F.col("file_id").isNotNull())
        .groupBy("item_pk1")
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("tag_no", managed_url(F.col("file_id"))))
            ).alias("new_urls")
        )
    )
    body, new_urls = F.col("body"), F.col("new_urls")
    return (
        items.join(replacements, "item_pk1", "left")
        .withColumn(
            "body",
            F.when(new_urls.isNull(), body).otherwise(replace_urls(body, new_urls)),
        )
        .withColumn(
            "repaired_links",
            F.when(new_urls.isNull(), 0).otherwise(F.size(new_urls)).cast("long"),
        )
        .drop("new_urls")
    )


def broken_managed_links(spark: SparkSession, source: Source) -> DataFrame:
    """Find managed links that pass the audit but whose file is `missing` or in the `trash`, one row per item and file."""
    site = open_site(spark, source)
    managed_links = (
        get_classified_item_links(site)
        .filter(F.col("rule") == "managed_file")
        .select(
            "item_pk1", "course_pk1", managed_file_id(F.col("url")).alias("file_id")
        )
        .dropna(subset="file_id")
    )
    files = site.files.select(
        "file_id", F.col("mime_type").eqNullSafe(TRASH).alias("trashed")
    )
    problem = F.when(F.col("trashed").isNull(), "missing").when(
        F.col("trashed"), "trash"
    )
    return (
        skew_join(managed_links, files, "file_id", "left")
        .filter(problem.isNotNull())
        .groupBy("item_pk1", "file_id", "course_pk1", problem.alias("problem"))
        .agg(F.count("*").alias("occurrences"))
    )
