"""Group flagged URLs into families by prefix and propose link rule changes for each."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from course_audit.codes import TOOL_ROOT
from course_audit.functions.text import find_substrings
from course_audit.functions.urls import (
    COURSE_FILES,
    extract_linked_course_key,
    links_to_course_files,
    strip_query,
)
from course_audit.plans.links.extraction import get_classified_item_links
from course_audit.policy import LinkRules
from course_audit.sources.site import Source, open_site

# Matches the URL prefix that identifies a family: a non-HTTP(S) scheme, `www.` without a
# scheme, or an optional HTTP(S) host followed by up to three path segments without digits.
_FAMILY_PREFIX_PATTERN = (
    r"\A(?:(?!https?:)[a-z][a-z0-9+-]*:|www\.|(?:https?://[^/]*)?/?(?:[^/0-9]+/){0,3})"
)


def url_family(url: Column, rules: LinkRules) -> Column:
    """Return the prefix that groups a normalised URL with similar ones. The site's base URL is treated as `/`."""
    base_url = F.regexp_replace(
        strip_query(url), r"\A" + re.escape(rules.site_url.lower()), "/"
    )
    return F.when(links_to_course_files(url), COURSE_FILES).otherwise(
        F.regexp_extract(base_url, _FAMILY_PREFIX_PATTERN, 0)
    )


def suggest_link_rules(
    spark: SparkSession, source: Source, min_courses: int = 3
) -> DataFrame:
    """Return each family of flagged URLs with its counts, an example, and a `proposal` with its `value`.

    - `repair`: the links point to course files, and `repair_file_hardlinks` can rewrite them in bulk.
    - `add_rule`: they share a root cause that needs its own rule and message, named by `value`.
    - `add_exemption`, `add_safe_prefix`, `add_safe_substring`: they look harmless and occur in at
      least `min_courses` courses. Adding `value` to the matching `LinkRules` list would allow them.
    - `keep`: they are ordinary hard links.
    """
    site = open_site(spark, source)
    rules, url = site.policy.links, F.col("url")
    families = (
        get_classified_item_links(site)
        .filter("flagged")
        .groupBy("rule", url_family(url, rules).alias("start"))
        .agg(
            F.count("*").alias("link_count"),
            F.count_distinct("url").alias("url_count"),
            F.count_distinct("course_pk1").alias("course_count"),
            F.min("url").alias("example_url"),
            F.count(extract_linked_course_key(url)).alias("course_bound_links"),
        )
    )
    return families.withColumn("advice", _choose_proposal(rules, min_courses)).select(
        "rule",
        F.concat("start", F.lit("*")).alias("family"),
        "link_count",
        "url_count",
        "course_count",
        "example_url",
        "advice.*",
    )


def _choose_proposal(rules: LinkRules, min_courses: int) -> Column:
    prefix, rule = F.col("start"), F.col("rule")
    is_scheme = (rule == "relative") & prefix.endswith(":")
    is_shared_tool = (
        (rule == "lms_path")
        & prefix.like(TOOL_ROOT + "/_%")
        & (F.col("course_bound_links") == 0)
    )
    # An exemption bypasses only one rule, so matching links are still flagged when they have no host.
    exemption = F.get(find_substrings(prefix, rules.exemptions), 0)
    return (
        F.when(prefix == COURSE_FILES, _build_proposal("repair"))
        .when(
            prefix.rlike(r"\A(?:file|[a-z]):\z"),
            _build_proposal("add_rule", "local_file"),
        )
        .when(
            is_scheme & prefix.rlike(r"\A[htps]{3,6}:\z"),
            _build_proposal("add_rule", "mistyped_scheme"),
        )
        .when(prefix == "www.", _build_proposal("add_rule", "missing_scheme"))
        .when(F.col("course_count") < min_courses, _build_proposal("keep"))
        .when(is_scheme, _build_proposal("add_safe_prefix", prefix))
        .when(is_shared_tool, _build_proposal("add_exemption", prefix))
        .when(
            (rule == "relative") & exemption.isNotNull(),
            _build_proposal("add_safe_substring", exemption),
        )
        .otherwise(_build_proposal("keep"))
    )


def _build_proposal(name: str, value: Column | str | None = None) -> Column:
    return F.struct(
        F.lit(name).alias("proposal"), F.lit(value).cast("string").alias("value")
    )
