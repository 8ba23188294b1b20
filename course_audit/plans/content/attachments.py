"""Audits of HTML files deployed as content. Their links cannot be read from the database."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from course_audit.codes import FILE_HANDLER, YES
from course_audit.functions.text import contains_pattern, matches_pattern
from course_audit.operators.joins import skew_join
from course_audit.sources.site import Site, Source, open_site

REPORTED = "reported"


def deployed_file_items(spark: SparkSession, source: Source) -> DataFrame:
    """Return the available items that use the file handler."""
    is_deployed = (F.col("available") == YES) & (F.col("handler") == FILE_HANDLER)
    return (
        open_site(spark, source)
        .items.filter(is_deployed)
        .select("item_pk1", "course_pk1", "title")
    )


def html_attachments(spark: SparkSession, source: Source) -> DataFrame:
    """Return the attachments whose name contains `.htm`, classified by `kind`.

    A `reserve` is a library file, which the greedy hard-link report excludes. A `hidden` file is
    excluded by mistake, as its name matches only the loose reserve pattern. All others are `reported`.
    """
    site = open_site(spark, source)
    rules = site.policy.content
    link_name = F.col("link_name")
    kind = (
        F.when(matches_pattern(link_name, rules.reserve_pattern), "reserve")
        .when(
            contains_pattern(link_name, rules.loose_reserve_pattern, ignore_case=True),
            "hidden",
        )
        .otherwise(REPORTED)
    )
    return site.attachments.filter(link_name.contains(".htm")).withColumn("kind", kind)


def get_html_deployments(site: Site) -> DataFrame:
    """Return the distinct pairs of a deployed item and one of its HTML attachments."""
    item_html_files = skew_join(
        site.item_attachments, html_attachments(site.spark, site), "file_pk1"
    ).distinct()
    return skew_join(item_html_files, deployed_file_items(site.spark, site), "item_pk1")


def deployed_html_files(spark: SparkSession, source: Source) -> DataFrame:
    """Return the HTML files deployed in existing courses, with their `kind` from `html_attachments`."""
    site = open_site(spark, source)
    return skew_join(get_html_deployments(site), site.courses, "course_pk1").select(
        "item_pk1", "file_pk1", "course_pk1", "course_id", "link_name", "kind"
    )
