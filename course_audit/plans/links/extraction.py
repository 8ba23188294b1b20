"""Extract and classify the links in content bodies and fetched HTML files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from course_audit.operators.frames import ensure_parallelism
from course_audit.operators.joins import bitmap_prefilter
from course_audit.operators.links import (
    find_first_hardlinks,
    judged_links,
    with_link_counts,
    explode_raw_links,
    with_links,
)
from course_audit.sources.site import Site, Source, open_site

# The hard-link report only scans bodies that contain this substring (case-sensitive).
ANCHOR_TEXT = "<a"


def _parse_item_bodies(site: Site) -> DataFrame:
    items = ensure_parallelism(site.items).filter(F.col("body").isNotNull())
    items_with_anchor_flag = items.withColumn(
        "has_anchor_text", F.col("body").contains(ANCHOR_TEXT)
    )
    return with_links(items_with_anchor_flag).select(
        "item_pk1", "parent_pk1", "course_pk1", "title", "has_anchor_text", "links"
    )


def get_html_items(site: Site, courses: DataFrame | None = None) -> DataFrame:
    """Return the items with a non-null body, replacing the body with its parsed `links`.

    If `courses` is given, items from other courses are prefiltered out where that is cheap. The filter
    is best-effort, so the caller must still join with `courses`.
    """
    items = site.shared(_parse_item_bodies)
    return (
        items
        if courses is None or site.has_one_term
        else bitmap_prefilter(items, courses, "course_pk1")
    )


def get_classified_item_links(site: Site) -> DataFrame:
    """Return one classified row per non-blank link, with the other columns of its item."""
    return judged_links(get_html_items(site), site.policy.links)


def extract_links(spark: SparkSession, source: Source) -> DataFrame:
    """Return the raw anchor and image links of every item, numbered by `pos` with anchors first."""
    return explode_raw_links(get_html_items(open_site(spark, source))).select(
        "item_pk1", "pos", "tag", "url"
    )


def classify_links(spark: SparkSession, source: Source) -> DataFrame:
    """Return every non-blank link, normalised, with its matching rule and whether it is flagged."""
    return get_classified_item_links(open_site(spark, source)).select(
        "item_pk1", "pos", "url", "rule", "flagged"
    )


def first_hardlink_per_item(spark: SparkSession, source: Source) -> DataFrame:
    """Return the first hard link of every item that has a body, or null if there is none."""
    site = open_site(spark, source)
    return find_first_hardlinks(
        get_html_items(site), site.policy.links, keep_clean=True
    ).select("item_pk1", "hardlink")


def flagged_items(spark: SparkSession, source: Source) -> DataFrame:
    """Return the items that contain a hard link, with their course and first hard link."""
    site = open_site(spark, source)
    first_hardlinks = find_first_hardlinks(get_html_items(site), site.policy.links)
    return first_hardlinks.select(
        "course_pk1", "item_pk1", F.col("hardlink").alias("link_found")
    )


def audit_fetched_html_files(spark: SparkSession, source: Source) -> DataFrame:
    """Return the link count, hard link count and first hard link of each fetched HTML file."""
    site = open_site(spark, source)
    pages = with_links(ensure_parallelism(site.table("pages")), "html").drop("html")
    return with_link_counts(pages, site.policy.links)
