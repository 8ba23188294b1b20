"""Organisational units: their courses, managers and active user counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from course_audit.functions.courses import ALL_TERMS
from course_audit.operators.joins import semi_join, skew_join
from course_audit.operators.ranking import sort_deterministically
from course_audit.plans.courses.catalog import course_terms
from course_audit.sources.site import Site, Source, open_site

# 2**15 registers give a HyperLogLog sketch a standard error of about 0.6%.
SKETCH_BITS = 15


def get_unit_memberships(site: Site) -> DataFrame:
    """Return the distinct (`domain_pk1`, `course_pk1`) pairs. The course key may be null or dangling."""
    return site.unit_courses.filter(F.col("domain_pk1").isNotNull()).distinct()


def managed_courses(
    spark: SparkSession, source: Source, role: str | None = None
) -> DataFrame:
    """Return the courses in units where a user has `role`, which defaults to enrolment manager."""
    site = open_site(spark, source)
    managed_units = site.unit_roles.filter(
        F.col("system_role") == (role or site.policy.courses.manager_role)
    )
    return semi_join(
        site.courses,
        semi_join(site.unit_courses, managed_units, "domain_pk1"),
        "course_pk1",
    )


def courses_by_domain_role(
    spark: SparkSession,
    source: Source,
    suffix: str | None = None,
    role: str | None = None,
) -> DataFrame:
    """Return the ids and names of managed courses whose id ends in `suffix`, by default the zero-credit suffix."""
    site = open_site(spark, source)
    suffix = site.policy.courses.zero_credit_suffix if suffix is None else suffix
    courses = managed_courses(spark, site, role).filter(
        F.col("course_id").endswith(suffix)
    )
    return sort_deterministically(
        courses.select("course_id", "course_name").distinct(), "course_name"
    )


def approx_active_users(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the distinct users who accessed each unit's courses, per term and across `all` terms.

    Users are pre-aggregated into one HyperLogLog sketch per course, so the join with units never fans
    out enrolments. The sketches are merged per term, then merged again for the overall row.
    """
    site = open_site(spark, source)
    active_enrolments = site.enrolments.filter(
        F.col("user_pk1").isNotNull() & F.col("last_access").isNotNull()
    )
    course_sketches = active_enrolments.groupBy("course_pk1").agg(
        F.hll_sketch_agg("user_pk1", SKETCH_BITS).alias("users")
    )
    term_sketches = (
        skew_join(
            get_unit_memberships(site),
            course_sketches.join(course_terms(site), "course_pk1"),
            "course_pk1",
        )
        .groupBy("domain_pk1", "term")
        .agg(F.hll_union_agg("users").alias("users"))
    )
    return (
        term_sketches.withColumn("term", F.explode(F.array("term", F.lit(ALL_TERMS))))
        .groupBy("domain_pk1", "term")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("users")).alias("active_users"))
    )
