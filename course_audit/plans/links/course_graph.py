"""The graph of hard links between courses. Course ids are lower-cased to match the normalised links."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from course_audit.functions.urls import extract_linked_course
from course_audit.operators.graphs import connected_components, find_nearest_source
from course_audit.operators.joins import semi_join, anti_join, skew_join
from course_audit.plans.courses.activity import get_course_staleness
from course_audit.plans.links.extraction import get_classified_item_links
from course_audit.plans.links.file_links import is_file_hardlink
from course_audit.policy import DEFAULT_AS_OF, STALE_AFTER_DAYS
from course_audit.sources.site import Site, Source, open_site
from course_audit.workspace import materialize


def _with_lowercase_course_id(courses: DataFrame) -> DataFrame:
    return courses.filter(F.col("course_id").isNotNull()).withColumn(
        "course", F.lower("course_id")
    )


def _build_course_edges(site: Site) -> DataFrame:
    """Return one edge per (`from_course`, `to_course`), excluding self-loops. The target course may not exist."""
    link_counts = (
        get_classified_item_links(site)
        .filter(is_file_hardlink())
        .groupBy("course_pk1", extract_linked_course(F.col("url")).alias("to_course"))
        .agg(F.count("*").alias("links"), F.count_distinct("item_pk1").alias("items"))
    )
    return (
        skew_join(link_counts, _with_lowercase_course_id(site.courses), "course_pk1")
        .filter((F.col("to_course") != "") & (F.col("to_course") != F.col("course")))
        .groupBy(F.col("course").alias("from_course"), "to_course")
        .agg(F.sum("links").alias("link_count"), F.sum("items").alias("item_count"))
    )


def _get_incoming_edges(site: Site, courses: DataFrame) -> DataFrame:
    edges = _build_course_edges(site).selectExpr(
        "from_course AS tail", "to_course AS head"
    )
    return semi_join(edges, courses.selectExpr("course AS head"), "head")


def cross_course_links(spark: SparkSession, source: Source) -> DataFrame:
    """Count hard links from each course to other courses' files, which its students may be unable to open."""
    site = open_site(spark, source)
    existing_courses = (
        _with_lowercase_course_id(site.courses)
        .selectExpr("course AS to_course", "true AS target_exists")
        .distinct()
    )
    return (
        skew_join(_build_course_edges(site), existing_courses, "to_course", "left")
        .fillna(False, "target_exists")
        .select("from_course", "to_course", "link_count", "item_count", "target_exists")
    )


def course_link_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each course to its connected component of hard links, which must be archived or migrated together."""
    site = open_site(spark, source)
    courses = _with_lowercase_course_id(site.courses).select("course").distinct()
    components = connected_components(_get_incoming_edges(site, courses)).toDF(
        "course", "group_id"
    )
    members = courses.join(components, "course", "left").withColumn(
        "group_id", F.coalesce("group_id", "course")
    )
    non_root_counts = components.groupBy("group_id").agg(
        F.count("*").alias("followers")
    )
    return skew_join(members, non_root_counts, "group_id", "left").select(
        "course",
        "group_id",
        (F.coalesce("followers", F.lit(0)) + 1).alias("group_size"),
    )


def stale_course_deletion_plan(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    days: int = STALE_AFTER_DAYS,
) -> DataFrame:
    """Mark each stale course as `keep` or `delete`, so that no retained course loses a linked file.

    A stale course is kept if it is reachable through hard links from a non-stale course; `hops` is
    the shortest path length. This only builds the plan and deletes nothing.
    """
    site = open_site(spark, source)
    staleness = (
        _with_lowercase_course_id(get_course_staleness(site, as_of, days))
        .groupBy("course")
        .agg(F.bool_and("stale").alias("stale"))
    )
    stale_courses = materialize(staleness.filter("stale").select("course"))
    edges = materialize(_get_incoming_edges(site, stale_courses))
    active_nodes = anti_join(
        edges.selectExpr("tail AS node"), stale_courses.toDF("node"), "node"
    )
    reachable_courses = find_nearest_source(edges, active_nodes).selectExpr(
        "node AS course", "steps AS hops"
    )
    decision = F.when(F.col("hops").isNull(), "delete").otherwise("keep")
    return stale_courses.join(reachable_courses, "course", "left").select(
        "course", decision.alias("decision"), "hops"
    )
