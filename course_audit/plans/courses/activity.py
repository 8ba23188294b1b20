"""Course activity audits: last access, latest visitors and stale courses.

A course is *stale* when it is non-credit, was accessed at some time after its creation, and has not
been accessed for `days` before `as_of`. A course that was never accessed is not stale.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from course_audit.functions.courses import cutoff_timestamp, is_inactive, is_non_credit
from course_audit.operators.joins import skew_join
from course_audit.operators.ranking import (
    max_per_key,
    max_per_key_with_ties,
    sort_deterministically,
)
from course_audit.policy import DEFAULT_AS_OF, STALE_AFTER_DAYS, CourseRules
from course_audit.sources.site import Site, Source, open_site


def last_access_by_course(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest access, across all roles, for each course key that has one."""
    return max_per_key(open_site(spark, source).enrolments, "course_pk1", "last_access")


def latest_enrolments(spark: SparkSession, source: Source) -> DataFrame:
    """Return the enrolment rows with the latest access in each course, including ties and duplicates."""
    latest = max_per_key_with_ties(
        open_site(spark, source).enrolments, "course_pk1", "last_access"
    )
    return latest.select("course_pk1", "user_pk1", "role", "last_access")


def lapsed_enrolments(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    days: int = STALE_AFTER_DAYS,
) -> DataFrame:
    """Return the enrolment rows whose last access was at least `days` before `as_of`."""
    return open_site(spark, source).enrolments.filter(
        F.col("last_access") <= cutoff_timestamp(as_of, days)
    )


def inactive_courses(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    days: int = STALE_AFTER_DAYS,
) -> DataFrame:
    """Return previously used courses of any kind that have been inactive for `days`, with their `last_access`."""
    site = open_site(spark, source)
    accessed_courses = site.courses.join(
        last_access_by_course(spark, site), "course_pk1"
    )
    return accessed_courses.filter(
        is_inactive(
            F.col("last_access"), F.col("date_created"), cutoff_timestamp(as_of, days)
        )
    )


def is_stale(rules: CourseRules, as_of: date, days: int) -> Column:
    """Return a non-null boolean column marking stale courses. The course rows must have a `last_access` column."""
    inactive = is_inactive(
        F.col("last_access"), F.col("date_created"), cutoff_timestamp(as_of, days)
    )
    return F.coalesce(is_non_credit(F.col("course_id"), rules) & inactive, F.lit(False))


def get_course_staleness(site: Site, as_of: date, days: int) -> DataFrame:
    """Return every course with its `last_access` and a `stale` flag."""
    courses = site.courses.join(
        last_access_by_course(site.spark, site), "course_pk1", "left"
    )
    return courses.withColumn("stale", is_stale(site.policy.courses, as_of, days))


def stale_courses(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    days: int = STALE_AFTER_DAYS,
) -> DataFrame:
    """Build the stale-course report, sorted by course id, with one row per enrolment tied for the latest access."""
    site = open_site(spark, source)
    stale = inactive_courses(spark, site, as_of, days).filter(
        is_non_credit(F.col("course_id"), site.policy.courses)
    )
    output_cols = ["last_access", "date_created", "course_id", "course_name"]
    tied_enrolments = skew_join(
        lapsed_enrolments(spark, site, as_of, days),
        stale,
        ["course_pk1", "last_access"],
    )
    # Use the user key as a tiebreaker so that the sort can spread a skewed course across partitions.
    return sort_deterministically(
        tied_enrolments.select(*output_cols, "user_pk1"), "course_id"
    ).select(*output_cols)


def course_activity_status(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    days: int = STALE_AFTER_DAYS,
) -> DataFrame:
    """Return every course with its user count, latest access, idle days and activity status.

    Unlike the stale-course report, this includes courses that are `never_accessed` or
    `unused_since_creation`. The others are `active` or `idle`.
    """
    site = open_site(spark, source)
    last_access = F.col("last_access")
    usage = site.enrolments.groupBy("course_pk1").agg(
        F.count_distinct("user_pk1").alias("user_count"),
        F.max("last_access").alias("last_access"),
    )
    status = (
        F.when(last_access.isNull(), "never_accessed")
        .when(last_access > cutoff_timestamp(as_of, days), "active")
        .when(last_access > F.col("date_created"), "idle")
        .otherwise("unused_since_creation")
    )
    return site.courses.join(usage, "course_pk1", "left").select(
        "course_pk1",
        "course_id",
        F.coalesce("user_count", F.lit(0)).alias("user_count"),
        "last_access",
        F.datediff(
            cutoff_timestamp(as_of).cast("date"), last_access.cast("date")
        ).alias("idle_days"),
        status.alias("status"),
    )


def course_latest_visitors(spark: SparkSession, source: Source) -> DataFrame:
    """Return the users who last accessed each course, including ties, as contacts to consult before deletion."""
    site = open_site(spark, source)
    latest_visits = skew_join(
        latest_enrolments(spark, site).distinct(), site.courses, "course_pk1"
    )
    return skew_join(latest_visits, site.users, "user_pk1", "left").select(
        "course_pk1", "user_pk1", "role", "course_id", "last_access", "user_id", "email"
    )
