"""Forecast the storage each subject will need in its next term."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from course_audit.functions.courses import subject_of, term_of, term_season, term_year
from course_audit.plans.storage.usage import storage_by_course
from course_audit.sources.site import Source, open_site


def forecast_term_storage(spark: SparkSession, source: Source) -> DataFrame:
    """Fit a least-squares yearly trend of course content size per subject and season, and forecast next year's bytes.

    Seasons are fitted separately because summer terms are much smaller than autumn terms. A fit requires
    at least two terms, and negative forecasts are clamped to zero.
    """
    site = open_site(spark, source)
    rules = site.policy.courses
    course_id = F.col("course_id")
    storage_by_term = (
        storage_by_course(spark, site)
        .groupBy(
            subject_of(course_id, rules).alias("subject"),
            term_of(course_id, rules).alias("term"),
        )
        .agg(F.sum(F.col("content_bytes").cast("decimal(28, 0)")).alias("bytes"))
        .dropna(subset="term")
        .withColumns(
            {"season": term_season(F.col("term")), "year": term_year(F.col("term"))}
        )
    )
    # Use exact integer arithmetic until the final division, so that the result does not depend on row order.
    n = F.count("*")
    sum_years = F.sum("year")
    sum_bytes = F.sum("bytes")
    next_year = F.max("year") + 1
    scaled_cov = n * F.sum(F.col("year") * F.col("bytes")) - sum_years * sum_bytes
    scaled_var = n * F.sum(F.col("year") * F.col("year")) - sum_years * sum_years
    slope = F.try_divide(scaled_cov.cast("double"), scaled_var)
    forecast = F.try_divide(
        (sum_bytes * scaled_var + scaled_cov * (n * next_year - sum_years)).cast(
            "double"
        ),
        n * scaled_var,
    )
    return (
        storage_by_term.groupBy("subject", "season")
        .agg(
            F.count("*").cast("int").alias("term_count"),
            slope.alias("bytes_per_year"),
            next_year.alias("forecast_year"),
            F.greatest(forecast, F.lit(0.0)).alias("forecast_bytes"),
        )
        .filter(F.col("term_count") >= 2)
    )
