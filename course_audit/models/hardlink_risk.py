"""Predict which courses in a new term contain hard links, without reading their HTML."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from course_audit.codes import DOCUMENT_HANDLER
from course_audit.functions.courses import in_term, kind_of, subject_of
from course_audit.models.logistic import with_risk
from course_audit.operators.joins import semi_join
from course_audit.operators.links import find_first_hardlinks
from course_audit.plans.content.attachments import html_attachments
from course_audit.plans.links.extraction import get_html_items
from course_audit.policy import DEFAULT_TERM
from course_audit.sources.site import Site, Source, open_site
from course_audit.workspace import materialize


def build_course_features(site: Site) -> DataFrame:
    """Return `course_pk1`, `course_id` and per-course features derived from metadata, without reading item bodies.

    A stored label key in a title identifies the legacy system the course was imported from. Counts are
    log-transformed, and a reciprocal of the document count distinguishes courses with very few documents.
    """
    rules = site.policy.courses
    course_id = F.col("course_id")
    label_keys = {
        f"has_label_{i}": key for i, (key, _) in enumerate(site.policy.content.labels)
    }
    items_with_html = semi_join(
        site.item_attachments, html_attachments(site.spark, site), "file_pk1"
    )
    counts = (
        site.items.join(
            items_with_html.selectExpr("item_pk1", "true AS has_html").distinct(),
            "item_pk1",
            "left",
        )
        .groupBy("course_pk1")
        .agg(
            F.count("*").alias("items"),
            F.count_if(F.col("handler") == DOCUMENT_HANDLER).alias("documents"),
            F.count("has_html").alias("html_files"),
            *(
                F.max(F.col("title").contains(key).cast("int")).alias(name)
                for name, key in label_keys.items()
            ),
        )
    )
    return (
        site.courses.join(counts, "course_pk1", "left")
        .fillna(0)
        .select(
            "course_pk1",
            "course_id",
            subject_of(course_id, rules).alias("subject"),
            kind_of(course_id, rules).alias("kind"),
            *(
                F.log1p(name).alias(f"log_{name}")
                for name in ("items", "documents", "html_files")
            ),
            (1 / (F.col("documents") + 1)).alias("few_documents"),
            *label_keys,
        )
    )


def predict_hardlink_risk(
    spark: SparkSession, source: Source, term: str = DEFAULT_TERM
) -> DataFrame:
    """Predict the `risk` of containing a hard link for each course in `term`, training on all other courses."""
    site = open_site(spark, source)
    in_target_term = F.coalesce(
        in_term(F.col("course_id"), term, site.policy.courses), F.lit(False)
    )
    courses = materialize(build_course_features(site))
    audited = courses.filter(~in_target_term)
    positives = find_first_hardlinks(
        get_html_items(site, audited), site.policy.links
    ).selectExpr("course_pk1", "true AS label")
    training_df = audited.join(positives.distinct(), "course_pk1", "left").fillna(
        False, "label"
    )
    feature_cols = courses.drop("course_pk1", "course_id").columns
    return with_risk(courses.filter(in_target_term), training_df, feature_cols).select(
        "course_pk1", "course_id", "risk"
    )
