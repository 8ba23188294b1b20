"""Audits of tests, their placements, and the users affected by force-completion tests.

A *force-completion* test must be finished in one sitting, so a lost connection ends the
attempt. A test belongs to the course that owns it, which may differ from its item's course.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from course_audit.codes import (
    ASSESSMENT_HANDLERS,
    ASSESSMENT_LINK,
    INSTRUCTOR,
    STUDENT,
    YES,
)
from course_audit.operators.joins import fan_out, skew_join
from course_audit.operators.ranking import sort_distinct
from course_audit.plans.content.tree import with_ancestry
from course_audit.plans.courses.catalog import term_courses
from course_audit.plans.courses.people import (
    course_members,
    has_reported_login,
    reported_users,
    teaching_assignments,
)
from course_audit.policy import DEFAULT_TERM
from course_audit.sources.site import Site, Source, open_site


def assessment_items(spark: SparkSession, source: Source) -> DataFrame:
    """Return the items whose handler deploys a test of any kind."""
    items = open_site(spark, source).items.filter(
        F.col("handler").like(ASSESSMENT_HANDLERS)
    )
    return items.select("item_pk1", "parent_pk1", "course_pk1", "title", "handler")


def assessment_breadcrumbs(spark: SparkSession, source: Source) -> DataFrame:
    """Return every item that deploys a test, with its breadcrumb."""
    site = open_site(spark, source)
    return with_ancestry(site, assessment_items(spark, site)).select(
        "item_pk1", "title", "breadcrumb"
    )


def placements(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct pairs of a test and an item that deploys it, with the course of each."""
    site = open_site(spark, source)
    return _get_test_placements(site, _get_tests(site))


def _get_test_placements(site: Site, tests: DataFrame) -> DataFrame:
    # The target key is polymorphic, so links must be filtered by target kind before the join.
    test_links = site.item_targets.filter(
        F.col("target_kind") == ASSESSMENT_LINK
    ).select(F.col("target_pk1").alias("test_pk1"), "item_pk1")
    items = assessment_items(site.spark, site).withColumnRenamed(
        "course_pk1", "item_course_pk1"
    )
    return skew_join(
        skew_join(test_links.distinct(), tests, "test_pk1"), items, "item_pk1"
    ).select(
        "test_pk1",
        "item_pk1",
        "forced",
        "course_pk1",
        "item_course_pk1",
        "parent_pk1",
        "title",
    )


def _get_tests(site: Site) -> DataFrame:
    return site.tests.select(
        "test_pk1",
        "course_pk1",
        F.col("force_completion").eqNullSafe(YES).alias("forced"),
    )


def assessment_placements(spark: SparkSession, source: Source) -> DataFrame:
    """Count each test's placements, in total and in other courses."""
    site = open_site(spark, source)
    placement_counts = (
        placements(spark, site)
        .groupBy("test_pk1")
        .agg(
            F.count("*").alias("placements"),
            F.count_if(F.col("item_course_pk1") != F.col("course_pk1")).alias(
                "foreign_placements"
            ),
        )
    )
    return (
        _get_tests(site)
        .join(placement_counts, "test_pk1", "left")
        .fillna(0, ["placements", "foreign_placements"])
    )


def count_forced_tests_by_course(site: Site) -> DataFrame:
    """Return `course_pk1` and `forced_tests`, the number of deployed force-completion tests the course owns."""
    forced_placements = placements(site.spark, site).filter("forced")
    return forced_placements.groupBy("course_pk1").agg(
        F.count_distinct("test_pk1").alias("forced_tests")
    )


def force_completion(
    spark: SparkSession, source: Source, term: str | None = DEFAULT_TERM
) -> DataFrame:
    """The force-completion report: each deployed forced test, per instructor, with its place in the course.

    With no term it covers every course. A cycle above a reported item fails the report, since no
    path to that item can be given; `content_tree_defects` shows where the cycle is.
    """
    site = open_site(spark, source).around_term(term)
    courses = term_courses(spark, site, term)
    forced_placements = skew_join(
        _get_test_placements(site, _get_tests(site).filter("forced")),
        courses,
        "course_pk1",
    )
    forced_placements = forced_placements.select(
        "course_pk1", "course_id", "course_name", "item_pk1", "parent_pk1", "title"
    )
    findings = with_ancestry(site, forced_placements).select(
        "course_pk1",
        "item_pk1",
        "course_id",
        "course_name",
        F.col("title").alias("test_name"),
        "breadcrumb",
    )
    instructor_enrolments = skew_join(
        course_members(spark, site, INSTRUCTOR), courses, "course_pk1", "left_semi"
    )
    instructors = skew_join(
        instructor_enrolments, reported_users(spark, site), "user_pk1"
    ).selectExpr(
        "course_pk1",
        "user_id AS pi_uid",
        "first_name AS pi_first_name",
        "last_name AS pi_last_name",
        "email AS pi_email",
    )
    cycle_error = F.raise_error(
        F.format_string("content item %d lies on or below a cycle", "item_pk1")
    )
    report = fan_out(findings, instructors, "course_pk1").select(
        *instructors.columns[1:],
        "course_id",
        "course_name",
        "test_name",
        F.coalesce("breadcrumb", cycle_error).alias("path_to_test"),
        "item_pk1",
    )
    return sort_distinct(report, "pi_uid").drop("item_pk1")


def force_completion_alerts(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per deployed force-completion test, item and instructor of the test's course, across all terms."""
    site = open_site(spark, source)
    forced_placements = (
        placements(spark, site)
        .filter("forced")
        .select("course_pk1", "test_pk1", "item_pk1", "title")
    )
    return fan_out(
        forced_placements, teaching_assignments(spark, site), "course_pk1"
    ).select(
        "test_pk1",
        "item_pk1",
        "user_pk1",
        "course_id",
        "email",
        F.col("title").alias("test_name"),
    )


def force_completion_student_exposure(
    spark: SparkSession, source: Source, term: str | None = DEFAULT_TERM
) -> DataFrame:
    """Count the deployed force-completion tests, and the courses that own them, per affected student in the term."""
    site = open_site(spark, source).around_term(term)
    affected_courses = count_forced_tests_by_course(site).join(
        term_courses(spark, site, term), "course_pk1", "left_semi"
    )
    exposure = (
        skew_join(course_members(spark, site, STUDENT), affected_courses, "course_pk1")
        .groupBy("user_pk1")
        .agg(
            F.count("*").alias("course_count"),
            F.sum("forced_tests").alias("test_count"),
        )
    )
    return exposure.join(site.users, "user_pk1").select(
        "user_pk1", "user_id", "course_count", "test_count"
    )


def force_completion_blind_spots(spark: SparkSession, source: Source) -> DataFrame:
    """Return the courses whose force-completion tests are missing from the report because they have no recipient.

    The `reason` is `no_instructor`, or `initial` when no instructor's login starts with a-z.
    """
    site = open_site(spark, source)
    recipient_status = (
        skew_join(course_members(spark, site, INSTRUCTOR), site.users, "user_pk1")
        .groupBy("course_pk1")
        .agg(F.bool_or(has_reported_login(site.policy.courses)).alias("addressed"))
    )
    reason = F.when(F.col("addressed").isNull(), "no_instructor").when(
        ~F.col("addressed"), "initial"
    )
    return (
        count_forced_tests_by_course(site)
        .join(term_courses(spark, site, term=None), "course_pk1")
        .join(recipient_status, "course_pk1", "left")
        .select(
            "course_pk1",
            "course_id",
            reason.alias("reason"),
            F.col("forced_tests").alias("test_count"),
        )
        .dropna(subset="reason")
    )
