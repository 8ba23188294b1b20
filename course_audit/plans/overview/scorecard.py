"""Findings from all course audits, aggregated by course, instructor, term and unit.

These count every finding, without the initial-letter and anchor shortcuts used by the standard reports.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from course_audit.codes import CONTENT_ROOT, INSTRUCTOR
from course_audit.functions.courses import term_of
from course_audit.functions.files import extract_child_folder
from course_audit.functions.text import any_of
from course_audit.operators.joins import skew_join
from course_audit.operators.links import find_first_hardlinks
from course_audit.plans.content.assessments import count_forced_tests_by_course
from course_audit.plans.content.attachments import REPORTED, get_html_deployments
from course_audit.plans.courses.activity import get_course_staleness
from course_audit.plans.courses.catalog import term_courses
from course_audit.plans.courses.people import course_members
from course_audit.plans.courses.units import get_unit_memberships
from course_audit.plans.links.extraction import get_html_items
from course_audit.plans.storage.media import oversized_paths
from course_audit.policy import DEFAULT_AS_OF, DEFAULT_TERM, STALE_AFTER_DAYS
from course_audit.sources.site import Site, Source, open_site

AUDITS = ("forced_tests", "hardlink_items", "html_files", "large_files")
# Findings that an instructor can act on. HTML files are excluded because they are only potential issues.
FIXABLE_AUDITS = ("forced_tests", "hardlink_items", "large_files")


def _count_hardlink_items(site: Site, courses: DataFrame | None = None) -> DataFrame:
    flagged_items = find_first_hardlinks(
        get_html_items(site, courses), site.policy.links
    )
    return flagged_items.groupBy("course_pk1").agg(F.count("*").alias("hardlink_items"))


def _count_html_files(site: Site) -> DataFrame:
    reported_files = get_html_deployments(site).filter(F.col("kind") == REPORTED)
    return reported_files.groupBy("course_pk1").agg(
        F.count_distinct("file_pk1").alias("html_files")
    )


def _count_large_files(site: Site) -> DataFrame:
    counts_by_folder = (
        oversized_paths(site.spark, site)
        .groupBy(
            extract_child_folder(F.col("full_path"), CONTENT_ROOT).alias("course_id")
        )
        .agg(F.count_distinct("full_path").alias("large_files"))
    )
    return skew_join(site.courses, counts_by_folder, "course_id").select(
        "course_pk1", "large_files"
    )


def _count_all_findings(site: Site) -> list[DataFrame]:
    return [
        count_forced_tests_by_course(site),
        _count_hardlink_items(site),
        _count_html_files(site),
        _count_large_files(site),
    ]


def _join_counts(courses: DataFrame, count_dfs: Sequence[DataFrame]) -> DataFrame:
    """Left-join counts to courses. Each input has one row per course, so the joins share a partitioning without skew."""
    for count_df in count_dfs:
        courses = courses.join(count_df, "course_pk1", "left").fillna(
            0, count_df.columns[1:]
        )
    return courses


def course_findings(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    days: int = STALE_AFTER_DAYS,
) -> DataFrame:
    """Return each course's stale flag and counts of forced tests, items with hard links, HTML files and large files."""
    site = open_site(spark, source)
    courses = get_course_staleness(site, as_of, days).select(
        "course_pk1", "course_id", "stale"
    )
    has_findings = F.col("stale") | any_of(F.col(audit) > 0 for audit in AUDITS)
    return _join_counts(courses, _count_all_findings(site)).withColumn(
        "has_findings", has_findings
    )


def instructor_notification_digest(
    spark: SparkSession, source: Source, term: str | None = DEFAULT_TERM
) -> DataFrame:
    """Return one notification per instructor, with their courses in the term that need fixes and the finding totals."""
    site = open_site(spark, source)
    courses = term_courses(spark, site, term)
    count_dfs = [
        count_forced_tests_by_course(site),
        _count_hardlink_items(site, courses),
        _count_large_files(site),
    ]
    courses_to_fix = _join_counts(courses, count_dfs).filter(
        any_of(F.col(audit) > 0 for audit in FIXABLE_AUDITS)
    )
    notifications = (
        skew_join(course_members(spark, site, INSTRUCTOR), courses_to_fix, "course_pk1")
        .groupBy("user_pk1")
        .agg(
            F.sort_array(F.collect_set("course_id")).alias("course_ids"),
            *(F.sum(audit).alias(audit) for audit in FIXABLE_AUDITS),
        )
    )
    return notifications.join(site.users, "user_pk1").select(
        "user_pk1", "user_id", "email", "course_ids", *FIXABLE_AUDITS
    )


def term_audit_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the share of courses with findings per term and audit, along with the previous term's share."""
    site = open_site(spark, source)
    courses = site.courses.select(
        "course_pk1", term_of(F.col("course_id"), site.policy.courses).alias("term")
    ).dropna()
    return (
        _join_counts(courses, _count_all_findings(site))
        .unpivot("term", list(AUDITS), "audit", "findings")
        .groupBy("term", "audit")
        .agg(
            F.count("*").alias("course_count"),
            F.count_if(F.col("findings") > 0).alias("affected_courses"),
            F.sum("findings").alias("finding_count"),
        )
        .withColumn("share", F.col("affected_courses") / F.col("course_count"))
        # Each window partition has only one row per term.
        .withColumn(
            "previous_share",
            F.lag("share").over(Window.partitionBy("audit").orderBy("term")),
        )
    )


def unit_audit_rollup(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    days: int = STALE_AFTER_DAYS,
) -> DataFrame:
    """Aggregate findings by unit and flag units with an enrolment manager. A course counts toward all of its units."""
    site = open_site(spark, source)
    totals = (
        skew_join(
            get_unit_memberships(site),
            course_findings(spark, site, as_of, days),
            "course_pk1",
            "left",
        )
        .groupBy("domain_pk1")
        .agg(
            F.count("has_findings").alias("course_count"),
            F.count_if("has_findings").alias("courses_with_findings"),
            F.count_if("stale").alias("stale_courses"),
            *(F.sum(audit).alias(audit) for audit in FIXABLE_AUDITS),
        )
    )
    manager_flags = (
        site.unit_roles.dropna(subset="domain_pk1")
        .groupBy("domain_pk1")
        .agg(
            F.bool_or(F.col("system_role") == site.policy.courses.manager_role).alias(
                "has_manager"
            )
        )
    )
    return totals.join(manager_flags, "domain_pk1", "full").fillna(0).fillna(False)
