"""Course instructors, student enrolments and user listings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from course_audit.codes import INSTRUCTOR, STUDENT
from course_audit.functions.text import initial
from course_audit.operators.joins import skew_join
from course_audit.operators.ranking import sort_deterministically
from course_audit.policy import CourseRules
from course_audit.sources.site import Site, Source, open_site


def course_members(
    spark: SparkSession, source: Source, role: str = STUDENT
) -> DataFrame:
    """Return the distinct (`course_pk1`, `user_pk1`) pairs enrolled with the given role."""
    enrolments = open_site(spark, source).enrolments
    has_keys = F.col("course_pk1").isNotNull() & F.col("user_pk1").isNotNull()
    return (
        enrolments.filter((F.col("role") == role) & has_keys)
        .select("course_pk1", "user_pk1")
        .distinct()
    )


def teaching_assignments(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per existing course and instructor."""
    site = open_site(spark, source)
    assignments = skew_join(
        course_members(spark, site, INSTRUCTOR), site.courses, "course_pk1"
    )
    return skew_join(assignments, site.users, "user_pk1").select(
        "course_pk1", "user_pk1", "course_id", "user_id", "email"
    )


def count_students_by_course(site: Site) -> DataFrame:
    """Return the `student_count` for each `course_pk1` that has students."""
    return (
        course_members(site.spark, site, STUDENT)
        .groupBy("course_pk1")
        .agg(F.count("*").alias("student_count"))
    )


def has_reported_login(rules: CourseRules) -> Column:
    """Whether the force-completion report addresses a user; never null."""
    if not rules.letter_initials_only:
        return F.lit(True)
    return F.col("user_id").isNotNull() & initial(F.col("user_id")).between("a", "z")


def reported_users(spark: SparkSession, source: Source) -> DataFrame:
    """The users whom the force-completion report addresses: by default, those whose login starts with a-z."""
    site = open_site(spark, source)
    return site.users.filter(has_reported_login(site.policy.courses))


def user_directory(spark: SparkSession, source: Source) -> DataFrame:
    """Return all users sorted by last and first name, with nulls last."""
    return sort_deterministically(
        open_site(spark, source).users, "last_name", "first_name"
    )


def course_instructors(spark: SparkSession, source: Source) -> DataFrame:
    """Return every course with its instructor count, sorted instructor emails and latest instructor access.

    Courses without instructors are included, with a count of 0 and an empty email array.
    """
    site = open_site(spark, source)
    assignments = (
        site.enrolments.filter(F.col("role") == INSTRUCTOR)
        .groupBy("course_pk1", "user_pk1")
        .agg(F.max("last_access").alias("last_access"))
    )
    instructor_stats = (
        skew_join(assignments, site.users, "user_pk1")
        .groupBy("course_pk1")
        .agg(
            F.count("*").alias("instructor_count"),
            F.sort_array(F.collect_set("email")).alias("emails"),
            F.max("last_access").alias("last_instructor_access"),
        )
    )
    return site.courses.join(instructor_stats, "course_pk1", "left").select(
        "course_pk1",
        "course_id",
        F.coalesce("instructor_count", F.lit(0)).alias("instructor_count"),
        F.coalesce("emails", F.array()).alias("emails"),
        "last_instructor_access",
    )
