"""Predict which active non-credit courses will be stale a year from now.

The model is trained on the outcomes of courses that were active a year ago. The LMS stores only
each enrolment's latest access, so the historical snapshot is missing visits by users who returned later.
Visit counts would therefore measure churn in training but activity in scoring, and are excluded. So are
enrolment and item counts, for which only current values exist. The only access-based feature is
idle time. It is overstated in the training data for courses that stayed active, so the model
underestimates its effect. The risk ranking is more reliable than the absolute probabilities.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from course_audit.functions.courses import cutoff_timestamp, kind_of
from course_audit.models.logistic import with_risk
from course_audit.plans.courses.activity import is_stale
from course_audit.plans.courses.catalog import non_credit_courses
from course_audit.policy import DEFAULT_AS_OF, STALE_AFTER_DAYS
from course_audit.sources.site import Site, Source, open_site

FEATURES = ("family", "kind", "age_band", "log_idle_days")


def get_active_courses(site: Site, as_of: date, days: int) -> DataFrame:
    """Return a point-in-time snapshot of non-credit courses accessed in the `days` up to and including `as_of`.

    `can_go_stale` is true if, without further access, the course would meet the stale rule `days` later.
    That rules out courses whose creation date is missing or after the last access. `label` is true if the
    course can go stale and was not accessed again.
    """
    snapshot_date = cutoff_timestamp(as_of).cast("date")
    access_date = F.col("last_access").cast("date")
    activity = site.enrolments.groupBy("course_pk1").agg(
        F.max(F.when(access_date <= snapshot_date, F.col("last_access"))).alias(
            "last_access"
        ),
        F.bool_and(access_date <= snapshot_date).alias("left_alone"),
    )
    can_go_stale = is_stale(site.policy.courses, as_of + timedelta(days), days)
    # The creation date may be missing or too late, but a course is at least as old as its latest access.
    age_months = (
        F.datediff(snapshot_date, F.least("date_created", "last_access").cast("date"))
        / 30
    )
    return (
        non_credit_courses(site.spark, site)
        .join(
            activity.filter(F.col("last_access") > cutoff_timestamp(as_of, days)),
            "course_pk1",
        )
        .withColumn("idle_days", F.datediff(snapshot_date, access_date))
        .select(
            "course_pk1",
            "course_id",
            "last_access",
            "idle_days",
            can_go_stale.alias("can_go_stale"),
            (can_go_stale & F.col("left_alone")).alias("label"),
            # Manually created ids have a prefix indicating their purpose, such as SANDBOX; term course ids don't.
            F.upper(F.regexp_extract("course_id", r"\A[A-Za-z]*", 0)).alias("family"),
            kind_of(F.col("course_id"), site.policy.courses).alias("kind"),
            # Risk spikes when a term ends and drops for long-running courses, so bucket age as a categorical feature.
            F.floor(F.log2(age_months + 1)).cast("string").alias("age_band"),
            F.log1p("idle_days").alias("log_idle_days"),
        )
    )


def predict_course_abandonment(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    days: int = STALE_AFTER_DAYS,
) -> DataFrame:
    """Predict each active non-credit course's `risk` of being stale in `days`, so owners can be contacted early."""
    site = open_site(spark, source)
    training_df = get_active_courses(site, as_of - timedelta(days), days).filter(
        "can_go_stale"
    )
    scored_df = with_risk(
        get_active_courses(site, as_of, days).drop("label"), training_df, FEATURES
    )
    risk = F.when(F.col("can_go_stale"), F.col("risk")).otherwise(0.0)
    return scored_df.select(
        "course_pk1", "course_id", "last_access", "idle_days", risk.alias("risk")
    )
