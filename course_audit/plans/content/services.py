"""Impact analysis for retiring an integration, a media player or the library reserves."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from course_audit.codes import CONTENT_ROOT, YES
from course_audit.functions.courses import ALL_TERMS, in_term
from course_audit.functions.files import extract_child_folder
from course_audit.functions.text import matches_pattern
from course_audit.operators.joins import fan_out, skew_join
from course_audit.operators.ranking import sort_distinct
from course_audit.plans.content.tree import with_ancestry
from course_audit.plans.courses.catalog import course_terms, term_courses
from course_audit.plans.courses.people import (
    count_students_by_course,
    teaching_assignments,
)
from course_audit.policy import DEFAULT_TERM
from course_audit.sources.site import Site, Source, open_site


def items_mentioning(
    spark: SparkSession, source: Source, text: str | None = None
) -> DataFrame:
    """Return the items whose raw body contains `text`, which defaults to the retiring player's URL."""
    site = open_site(spark, source)
    contains_text = F.col("body").contains(text or site.policy.content.retiring_player)
    return site.items.filter(contains_text).select("item_pk1", "course_pk1", "title")


def content_by_handler(
    spark: SparkSession, source: Source, handler: str | None = None
) -> DataFrame:
    """Return instructors, courses and titles for items that use `handler`, by default the retiring integration's."""
    site = open_site(spark, source)
    items = site.items.filter(
        F.col("handler") == (handler or site.policy.content.retiring_handler)
    )
    return sort_distinct(
        _join_instructors(items, teaching_assignments(spark, site)),
        "user_id",
        "course_id",
    )


def content_by_embedded_url(
    spark: SparkSession,
    source: Source,
    term: str | None = DEFAULT_TERM,
    text: str | None = None,
) -> DataFrame:
    """Return instructors, courses and titles for a term's items that link to, embed or mention a URL."""
    site = open_site(spark, source).for_term(term)
    instructors = teaching_assignments(spark, site).filter(
        in_term(F.col("course_id"), term, site.policy.courses)
    )
    items = skew_join(
        items_mentioning(spark, site, text),
        term_courses(spark, site, term),
        "course_pk1",
        "left_semi",
    )
    return sort_distinct(_join_instructors(items, instructors), "course_id", "title")


def _join_instructors(items: DataFrame, instructors: DataFrame) -> DataFrame:
    titles = (
        items.filter(F.col("course_pk1").isNotNull())
        .select("course_pk1", "title")
        .distinct()
    )
    return fan_out(titles, instructors, "course_pk1").select(
        "user_id", "email", "course_id", "title"
    )


def files_by_name_pattern(
    spark: SparkSession,
    source: Source,
    term: str | None = DEFAULT_TERM,
    pattern: str | None = None,
) -> DataFrame:
    """Return the files in a term's course folders whose whole name matches `pattern`, by default library reserves."""
    site = open_site(spark, source).for_term(term)
    return (
        site.paths.filter(
            in_term(
                F.col("full_path"), term, site.policy.courses, under=CONTENT_ROOT + "/"
            )
        )
        .filter(
            matches_pattern(
                F.col("file_name"), pattern or site.policy.content.reserve_pattern
            )
        )
        .select("file_name", "full_path")
        .distinct()
    )


def _find_retired_service_uses(site: Site) -> DataFrame:
    """Return one row per item and retiring `service` that it uses: `integration` or `player`."""
    rules = site.policy.content
    services = F.array(
        F.when(F.col("handler") == rules.retiring_handler, "integration"),
        F.when(F.col("body").contains(rules.retiring_player), "player"),
    )
    service = F.explode(F.array_compact(services)).alias("service")
    return site.items.select("item_pk1", "parent_pk1", "course_pk1", "title", service)


def retired_service_worklist(spark: SparkSession, source: Source) -> DataFrame:
    """List every use of the retiring integration or player, with the item's location, so staff can replace it."""
    site = open_site(spark, source)
    return skew_join(
        with_ancestry(site, _find_retired_service_uses(site)),
        site.courses,
        "course_pk1",
        "left",
    ).select(
        "item_pk1",
        "service",
        "course_id",
        "title",
        "ancestor_pk1s",
        "breadcrumb",
        "chain_end",
    )


def retired_service_exposure(spark: SparkSession, source: Source) -> DataFrame:
    """Count each course's uses of the retiring `integration`, `player` and `reserves`, along with its students."""
    site = open_site(spark, source)
    use_count = F.count("*").alias("use_count")
    item_usage = (
        _find_retired_service_uses(site).groupBy("course_pk1", "service").agg(use_count)
    )
    reserve_usage = (
        files_by_name_pattern(spark, site, term=None)
        .select("full_path")
        .distinct()
        .groupBy(
            extract_child_folder(F.col("full_path"), CONTENT_ROOT).alias("course_id")
        )
        .agg(F.lit("reserves").alias("service"), use_count)
    )
    usage = item_usage.join(site.courses, "course_pk1").unionByName(
        skew_join(site.courses, reserve_usage, "course_id")
    )
    return usage.join(count_students_by_course(site), "course_pk1", "left").select(
        "course_pk1",
        "service",
        "course_id",
        "use_count",
        F.coalesce("student_count", F.lit(0)).alias("student_count"),
    )


def handler_usage_by_term(spark: SparkSession, source: Source) -> DataFrame:
    """Return each handler's item counts and share of courses, per term and across `all` terms."""
    site = open_site(spark, source)
    terms = course_terms(site)
    usage_by_course = site.items.groupBy(
        "course_pk1", F.coalesce("handler", F.lit("(none)")).alias("handler")
    ).agg(
        F.count("*").alias("items"),
        F.count_if(F.col("available") == YES).alias("available"),
    )
    usage = (
        skew_join(usage_by_course, terms, "course_pk1")
        .withColumn("term", _explode_term_and_all())
        .groupBy("term", "handler")
        .agg(
            F.sum("items").alias("item_count"),
            F.sum("available").alias("available_count"),
            F.count("*").alias("course_count"),
        )
    )
    course_counts = (
        terms.withColumn("term", _explode_term_and_all())
        .groupBy("term")
        .agg(F.count("*").alias("courses"))
    )
    course_share = F.col("course_count") / F.col("courses")
    return (
        usage.join(course_counts, "term")
        .withColumn("course_share", course_share)
        .drop("courses")
    )


def _explode_term_and_all() -> Column:
    return F.explode(F.array("term", F.lit(ALL_TERMS)))
