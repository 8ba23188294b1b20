"""Triage hard links that cannot be repaired in bulk: resolve their targets and prioritise the fixes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from course_audit.functions.urls import (
    extract_linked_course_key,
    normalize_url,
    redirect_target,
)
from course_audit.operators.joins import skew_join
from course_audit.operators.links import explode_raw_links
from course_audit.plans.content.tree import content_effective_availability
from course_audit.plans.courses.people import count_students_by_course
from course_audit.plans.links.extraction import (
    flagged_items,
    get_html_items,
    get_classified_item_links,
)
from course_audit.sources.site import Source, open_site


def mail_redirect_targets(spark: SparkSession, source: Source) -> DataFrame:
    """Extract the target URL of each mail redirect link. These links require their author's mail login.

    `target` preserves case so that it can replace the link. It is null if the link has no target.
    """
    site = open_site(spark, source)
    rules, url = site.policy.links, F.col("url")
    redirects = explode_raw_links(get_html_items(site)).filter(
        normalize_url(url, rules).contains(rules.mail_redirect)
    )
    return redirects.select(
        "item_pk1", "pos", "course_pk1", redirect_target(url).alias("target")
    )


def course_page_links(spark: SparkSession, source: Source) -> DataFrame:
    """Count hard links to LMS pages that reference a course key, per linking and linked course.

    `target` is `own_course`, which works until the course is copied; `other_course`, which
    students may not have access to; or `deleted_course`. If the linking item has no course, the
    first two cannot be distinguished and the target is `existing_course`.
    """
    site = open_site(spark, source)
    link_counts = (
        get_classified_item_links(site)
        .filter(F.col("rule") == "lms_path")
        .groupBy(
            "course_pk1", extract_linked_course_key(F.col("url")).alias("linked_pk1")
        )
        .agg(F.count("*").alias("link_count"))
        .filter(F.col("linked_pk1").isNotNull())
    )
    existing_courses = site.courses.selectExpr(
        "course_pk1 AS linked_pk1", "true AS found"
    )
    target_type = (
        F.when(F.col("found").isNull(), "deleted_course")
        .when(F.col("course_pk1").isNull(), "existing_course")
        .when(F.col("linked_pk1") == F.col("course_pk1"), "own_course")
        .otherwise("other_course")
    )
    joined = skew_join(link_counts, existing_courses, "linked_pk1", "left")
    return joined.select(
        "course_pk1", "linked_pk1", target_type.alias("target"), "link_count"
    )


def hardlink_priorities(spark: SparkSession, source: Source) -> DataFrame:
    """Return each course with hard links, with its count of student-visible flagged items and its student count.

    `exposure` is the product of the two. Rows are sorted by it descending, so the highest-impact fixes come first.
    """
    site = open_site(spark, source)
    item_counts = (
        flagged_items(spark, site)
        .join(content_effective_availability(spark, site), "item_pk1")
        .groupBy("course_pk1")
        .agg(
            F.count("*").alias("flagged_items"),
            F.count_if("visible").alias("visible_items"),
        )
    )
    return (
        site.courses.select("course_pk1", "course_id")
        .join(item_counts, "course_pk1")
        .join(count_students_by_course(site), "course_pk1", "left")
        .fillna(0, "student_count")
        .withColumn("exposure", F.col("visible_items") * F.col("student_count"))
        .orderBy(F.desc("exposure"), "course_pk1")
    )
