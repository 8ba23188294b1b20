"""The hard-link report, its detailed work list, and its false negatives."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from course_audit.functions.courses import in_term, subject_of
from course_audit.functions.text import any_of, initial
from course_audit.operators.joins import semi_join, skew_join, bitmap_prefilter
from course_audit.operators.links import find_first_hardlinks, judged_links
from course_audit.operators.ranking import first_per_key
from course_audit.plans.content.attachments import REPORTED, get_html_deployments
from course_audit.plans.content.tree import with_ancestry
from course_audit.plans.courses.catalog import term_courses
from course_audit.plans.links.extraction import flagged_items, get_html_items
from course_audit.policy import DEFAULT_TERM, CourseRules
from course_audit.sources.site import Site, Source, open_site
from course_audit.workspace import materialize

# Placeholder `link_found` value in the greedy report for a course that deploys an HTML file.
HTML_FILE = "HTML FILE"


def _has_reported_subject(rules: CourseRules) -> Column:
    if not rules.letter_initials_only:
        return F.lit(True)
    return initial(subject_of(F.col("course_id"), rules)).between("A", "Z")


def _get_reported_courses(site: Site, terms: Sequence[str | None]) -> DataFrame:
    if None in terms:
        raise ValueError("the hard-link report needs a term")
    rules = site.policy.courses
    in_terms = any_of(in_term(F.col("course_id"), term, rules) for term in terms)
    return site.courses.filter(in_terms & _has_reported_subject(rules)).select(
        "course_pk1", "course_id"
    )


def find_hardlinks_for_terms(site: Site, terms: Sequence[str]) -> DataFrame:
    """Compute `hardlinks_lazy` for multiple terms in a single pass over the content."""
    courses = _get_reported_courses(site, terms)
    candidates = get_html_items(site, courses).filter("has_anchor_text")
    first_hardlinks = find_first_hardlinks(candidates, site.policy.links).select(
        "course_pk1", "item_pk1", "hardlink"
    )
    first_per_course = first_per_key(first_hardlinks, "course_pk1", "item_pk1").join(
        courses, "course_pk1"
    )
    return first_per_key(first_per_course, "course_id", "item_pk1").select(
        "course_id", F.col("hardlink").alias("link_found")
    )


def hardlinks_lazy(
    spark: SparkSession, source: Source, term: str = DEFAULT_TERM
) -> DataFrame:
    """Return each course id in the term that has hard links, with the first one from its lowest flagged `item_pk1`.

    The report applies two prefilters: it skips subjects that don't start with A-Z, and bodies without
    a lower-case `<a`. See `hardlink_blind_spots` for the courses this misses.
    """
    return find_hardlinks_for_terms(open_site(spark, source).for_term(term), [term])


def hardlinks_greedy(
    spark: SparkSession, source: Source, term: str = DEFAULT_TERM
) -> DataFrame:
    """Return the lazy report plus an `HTML FILE` row per course id that deploys one, as these often contain hard links."""
    site = open_site(spark, source).for_term(term)
    courses_with_html = semi_join(
        _get_reported_courses(site, [term]),
        get_html_deployments(site).filter(F.col("kind") == REPORTED),
        "course_pk1",
    )
    html_file_rows = courses_with_html.select(
        "course_id", F.lit(HTML_FILE).alias("link_found")
    ).distinct()
    return html_file_rows.unionByName(hardlinks_lazy(spark, site, term))


def aggregate_findings_by_course_key(site: Site) -> DataFrame:
    """Count `flagged_items` per `course_pk1`, with the first hard link of the lowest `item_pk1`. Supports streaming."""
    return first_per_key(
        flagged_items(site.spark, site),
        "course_pk1",
        "item_pk1",
        count_as="flagged_items",
    )


def with_course_ids(site: Site, findings: DataFrame) -> DataFrame:
    """Add `course_id` to the output of `aggregate_findings_by_course_key`, dropping rows with no matching course."""
    return findings.join(site.courses, "course_pk1").select(
        "course_pk1", "course_id", "flagged_items", "item_pk1", "link_found"
    )


def hardlink_findings(spark: SparkSession, source: Source) -> DataFrame:
    """Return the flagged item count and an example hard link per existing course, across all terms and without prefilters."""
    site = open_site(spark, source)
    return with_course_ids(site, aggregate_findings_by_course_key(site))


def hardlink_examples(spark: SparkSession, source: Source) -> DataFrame:
    """Return each course's example hard link with its item's title and full body, for manual review.

    The example is selected on narrow rows, and its body is only joined in afterwards.
    """
    site = open_site(spark, source)
    examples = materialize(
        hardlink_findings(spark, site).select("course_pk1", "item_pk1", "link_found")
    )
    bodies = bitmap_prefilter(
        site.items.select("item_pk1", "title", "body"), examples, "item_pk1"
    )
    return examples.join(bodies, "item_pk1").select(*examples.columns, "title", "body")


def hardlink_worklist(
    spark: SparkSession, source: Source, term: str | None = DEFAULT_TERM
) -> DataFrame:
    """Return a term's hard links, deduplicated per item, with the item's title and breadcrumb."""
    site = open_site(spark, source)
    courses = term_courses(spark, site, term)
    links = (
        judged_links(get_html_items(site.for_term(term), courses), site.policy.links)
        .filter("flagged")
        .groupBy("item_pk1", "parent_pk1", "course_pk1", "title", "url", "rule")
        .agg(F.count("*").alias("occurrences"))
    )
    return with_ancestry(
        site.around_term(term), skew_join(links, courses, "course_pk1")
    ).select(
        "item_pk1", "url", "course_id", "title", "breadcrumb", "rule", "occurrences"
    )


def hardlink_blind_spots(
    spark: SparkSession, source: Source, term: str = DEFAULT_TERM
) -> DataFrame:
    """Return the term's course ids that have hard links but are missing from the lazy report.

    `reason` names the prefilter that excluded them: the subject's `initial`, or `no_anchor_text`.
    """
    site = open_site(spark, source).for_term(term)
    courses = term_courses(spark, site, term)
    findings = (
        skew_join(
            find_first_hardlinks(get_html_items(site, courses), site.policy.links),
            courses,
            "course_pk1",
        )
        .groupBy("course_id")
        .agg(
            F.bool_or("has_anchor_text").alias("is_read"),
            F.count("*").alias("flagged_items"),
            F.min_by("hardlink", "item_pk1").alias("link_found"),
        )
    )
    reason = F.when(~_has_reported_subject(site.policy.courses), "initial").when(
        ~F.col("is_read"), "no_anchor_text"
    )
    return findings.select(
        "course_id", reason.alias("reason"), "flagged_items", "link_found"
    ).dropna(subset="reason")
