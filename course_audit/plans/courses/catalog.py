"""Classify courses by term, subject and kind, all of which are encoded in the course id."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from course_audit.functions.courses import (
    in_term,
    is_non_credit,
    kind_of,
    subject_of,
    term_label,
    term_of,
)
from course_audit.operators.joins import skew_join
from course_audit.policy import DEFAULT_TERM
from course_audit.sources.site import Site, Source, open_site


def term_courses(
    spark: SparkSession, source: Source, term: str | None = DEFAULT_TERM
) -> DataFrame:
    """Return the courses in `term`, or every course that has an id if `term` is None."""
    site = open_site(spark, source).for_term(term)
    return site.courses.filter(in_term(F.col("course_id"), term, site.policy.courses))


def non_credit_courses(spark: SparkSession, source: Source) -> DataFrame:
    """Return the courses with no automatic cleanup: neither synced from the student system nor master copies."""
    site = open_site(spark, source)
    return site.courses.filter(is_non_credit(F.col("course_id"), site.policy.courses))


def course_terms(site: Site) -> DataFrame:
    """Return `course_pk1` and `term` for every course, using `none` for courses outside all terms."""
    return site.courses.select(
        "course_pk1", term_label(F.col("course_id"), site.policy.courses).alias("term")
    )


def course_catalog(spark: SparkSession, source: Source) -> DataFrame:
    """Return every course with the term, subject and kind parsed from its id.

    `suspect` flags an id that contains the campus marker but no valid term, so every
    term filter misses it. `id_uses` counts the courses that share the id.
    """
    site = open_site(spark, source)
    rules = site.policy.courses
    course_id = F.col("course_id")
    has_campus_marker = course_id.rlike("(?i)" + re.escape(rules.campus_marker))
    id_counts = site.courses.groupBy("course_id").agg(F.count("*").alias("id_uses"))
    return skew_join(site.courses, id_counts, "course_id", "left").select(
        "course_pk1",
        "course_id",
        term_of(course_id, rules).alias("term"),
        subject_of(course_id, rules).alias("subject"),
        kind_of(course_id, rules).alias("kind"),
        F.coalesce(
            term_of(course_id, rules).isNull() & has_campus_marker, F.lit(False)
        ).alias("suspect"),
        F.coalesce("id_uses", F.lit(0)).alias("id_uses"),
    )
