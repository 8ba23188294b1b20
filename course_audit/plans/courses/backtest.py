"""Backtest the stale-course rule against the historical visit log."""

from collections.abc import Sequence
from datetime import date
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from course_audit.functions.courses import cutoff_timestamp, is_inactive
from course_audit.operators.frames import create_small_df
from course_audit.operators.joins import skew_join, bitmap_prefilter
from course_audit.plans.courses.catalog import non_credit_courses
from course_audit.policy import DEFAULT_AS_OF
from course_audit.sources.site import Source, open_site
from course_audit.workspace import materialize

# A visit counts as a reactivation if it occurs within this many days of the course being flagged as stale.
REACTIVATION_WINDOW_DAYS = 365


def stale_rule_backtest(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    months: int = 19,
    waits: Sequence[int] = (180, 365, 730),
) -> DataFrame:
    """Count the courses flagged as stale, and those later reactivated, for each inactivity threshold in `waits` (days).

    The rule is evaluated on the first day of each of `months` months, ending a year before `as_of`.
    A course is reactivated if anyone visits it in the following year. The log is aggregated to one row
    per course, and one per visitor of a stale course, before it is exploded by evaluation date.
    """
    site = open_site(spark, source)
    visited_at = F.col("visited_at")
    last_month = 12 * (as_of.year - 1) + as_of.month - 1
    eval_dates = [
        date(month // 12, month % 12 + 1, 1)
        for month in range(last_month - months + 1, last_month + 1)
    ]
    waits = sorted(set(waits))

    def unpivot_by_date(value_col: str, aggregates: list[Column]) -> Column:
        aggregates_by_date = zip(eval_dates, aggregates, strict=True)
        return F.inline(
            F.array(
                *(
                    F.struct(F.lit(day).alias("as_of"), value.alias(value_col))
                    for day, value in aggregates_by_date
                )
            )
        )

    last_visit_aggs = [
        F.max(F.when(visited_at <= cutoff_timestamp(day), visited_at))
        for day in eval_dates
    ]
    inactivity_cutoff = F.date_sub("as_of", F.col("days")).cast("timestamp_ntz")
    stale_courses = materialize(
        site.visits.filter(visited_at <= cutoff_timestamp(eval_dates[-1]))
        .groupBy("course_pk1")
        .agg(unpivot_by_date("last_visit", last_visit_aggs))
        .join(non_credit_courses(spark, site), "course_pk1")
        .withColumn("days", F.explode(F.lit(waits)))
        .filter(
            is_inactive(F.col("last_visit"), F.col("date_created"), inactivity_cutoff)
        )
        .select("course_pk1", "as_of", "days")
    )

    reactivation_aggs = [
        F.bool_or(
            (visited_at > cutoff_timestamp(day))
            & (visited_at <= cutoff_timestamp(day, -REACTIVATION_WINDOW_DAYS))
        )
        for day in eval_dates
    ]
    visitors = (
        bitmap_prefilter(
            site.visits.filter(visited_at > cutoff_timestamp(eval_dates[0])),
            stale_courses,
            "course_pk1",
        )
        .groupBy("course_pk1", "user_pk1")
        .agg(unpivot_by_date("came", reactivation_aggs))
    )
    reactivation_counts = (
        skew_join(visitors.filter("came"), stale_courses, ["course_pk1", "as_of"])
        .groupBy("as_of", "days")
        .agg(
            F.count_distinct("course_pk1").alias("revived_courses"),
            F.count_distinct("user_pk1").alias("returning_users"),
        )
    )
    return (
        create_small_df(spark, product(eval_dates, waits), "as_of date, days int")
        .join(
            stale_courses.groupBy("as_of", "days").agg(
                F.count("*").alias("stale_courses")
            ),
            ["as_of", "days"],
            "left",
        )
        .join(reactivation_counts, ["as_of", "days"], "left")
        .fillna(0)
        .withColumn("revived_share", F.try_divide("revived_courses", "stale_courses"))
    )
