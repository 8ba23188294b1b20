"""Link statistics for validating and tuning the link rules."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from course_audit.functions.courses import NO_TERM
from course_audit.functions.text import contains_any, find_substrings
from course_audit.functions.urls import host_of, is_flagged, normalize_url
from course_audit.operators.frames import create_small_df
from course_audit.operators.joins import skew_join
from course_audit.operators.ranking import top_per_key
from course_audit.plans.courses.catalog import course_terms
from course_audit.plans.links.extraction import extract_links, get_classified_item_links
from course_audit.sources.site import Source, open_site
from course_audit.workspace import materialize


def _build_coverage_aggregates(course_key_col: str) -> list[Column]:
    """Build aggregate expressions for the link count and the distinct URL, item and course counts."""
    return [
        F.count("*").alias("link_count"),
        # Inline image URLs can be megabytes long, so count distinct hashes to keep the shuffle small.
        F.count_distinct(F.unhex(F.sha2("url", 256))).alias("url_count"),
        F.count_distinct("item_pk1").alias("item_count"),
        F.count_distinct(course_key_col).alias("course_count"),
    ]


def url_spellings(spark: SparkSession, source: Source) -> DataFrame:
    """Return each raw URL with its normalised form (null if blank) and link count."""
    site = open_site(spark, source)
    raw_url_counts = (
        extract_links(spark, site)
        .groupBy(F.col("url").alias("spelling"))
        .agg(F.count("*").alias("link_count"))
    )
    normalized_url = F.nullif(
        normalize_url(F.col("spelling"), site.policy.links), F.lit("")
    )
    return raw_url_counts.select("spelling", normalized_url.alias("url"), "link_count")


def url_inventory(spark: SparkSession, source: Source) -> DataFrame:
    """Return each normalised URL with its rule, link count and the lowest `item_pk1` that contains it."""
    return (
        get_classified_item_links(open_site(spark, source))
        .groupBy("url", "rule")
        .agg(
            F.count("*").alias("link_count"),
            F.min("item_pk1").alias("example_item_pk1"),
        )
    )


def link_rule_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Count the links, URLs, items and existing courses each rule matches per term, with its share of the term's links."""
    site = open_site(spark, source)
    terms = course_terms(site).withColumn("existing_course", F.col("course_pk1"))
    summary = (
        skew_join(get_classified_item_links(site), terms, "course_pk1", "left")
        .groupBy(F.coalesce("term", F.lit(NO_TERM)).alias("term"), "rule")
        .agg(*_build_coverage_aggregates("existing_course"))
    )
    # Each window partition has only one row per rule.
    return summary.withColumn(
        "share",
        F.col("link_count") / F.sum("link_count").over(Window.partitionBy("term")),
    )


def external_host_inventory(spark: SparkSession, source: Source) -> DataFrame:
    """Count the links, URLs, items and courses that depend on each external host."""
    links = get_classified_item_links(open_site(spark, source)).filter(
        F.col("rule") == "external"
    )
    return (
        links.groupBy(host_of(F.col("url")).alias("host"))
        .agg(*_build_coverage_aggregates("course_pk1"))
        .filter(F.col("host") != "")
    )


def link_exemption_impact(spark: SparkSession, source: Source) -> DataFrame:
    """For each exemption, count the matching links and the links and courses that removing only it would newly flag.

    A link depends on an exemption if it points into the LMS, falls through to the last rule and
    matches no other exemption. This allows all exemptions to be evaluated in a single pass.
    """
    site = open_site(spark, source)
    rules, url = site.policy.links, F.col("url")
    exemptions = list(dict.fromkeys(rules.exemptions))
    depends_on_exemption = (
        (F.col("rule") == "other")
        & (F.size("contained") == 1)
        & contains_any(url, rules.lms_markers)
    )
    course_stats = (
        get_classified_item_links(site)
        .withColumn("contained", find_substrings(url, exemptions))
        .withColumn("exemption", F.explode_outer("contained"))
        .groupBy("course_pk1", "exemption")
        .agg(
            F.count("*").alias("links"),
            F.count_if(depends_on_exemption).alias("dependent"),
            F.bool_or("flagged").alias("flagged"),
        )
        # Each window partition has only one row per exemption.
        .withColumn(
            "flagged", F.bool_or("flagged").over(Window.partitionBy("course_pk1"))
        )
    )
    is_unflagged_course = F.col("course_pk1").isNotNull() & ~F.col("flagged")
    impact = course_stats.groupBy("exemption").agg(
        F.sum("links").alias("matching_links"),
        F.sum("dependent").alias("newly_flagged_links"),
        F.count_if(is_unflagged_course & (F.col("dependent") > 0)).alias(
            "newly_flagged_courses"
        ),
    )
    return (
        create_small_df(spark, zip(exemptions), "exemption string")
        .join(impact, "exemption", "left")
        .fillna(0)
    )


def link_review_sample(
    spark: SparkSession, source: Source, per_rule: int = 50
) -> DataFrame:
    """Sample each rule's URLs for manual review. Ranking by hash makes the sample unbiased and deterministic."""
    urls = url_inventory(spark, source)
    sample = top_per_key(
        urls, "rule", [F.sha2("url", 256)], per_rule, rank_as="sample_rank", salts=16
    )
    return sample.select("rule", "sample_rank", "url", "link_count", "example_item_pk1")


def frequent_flagged_urls(
    spark: SparkSession, source: Source, one_in: int = 1000
) -> DataFrame:
    """Return the URLs that each account for at least 1/`one_in` of all hard links, as candidates for a bulk fix.

    The counts are exact. Partial aggregation before the shuffle keeps very common URLs cheap.
    """
    flagged_urls = materialize(
        url_inventory(spark, source)
        .filter(is_flagged(F.col("rule")))
        .drop("example_item_pk1")
    )
    total_links = flagged_urls.agg(F.sum("link_count")).scalar()
    return flagged_urls.withColumn("total_links", total_links).filter(
        F.col("link_count") * one_in >= F.col("total_links")
    )
