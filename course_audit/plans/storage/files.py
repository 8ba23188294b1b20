"""Stored files and their sizes. A file is *live* if it has a MIME type and is not in the trash."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from course_audit.functions.files import is_live_file, size_mb
from course_audit.operators.joins import skew_join
from course_audit.operators.ranking import sort_deterministically
from course_audit.sources.site import Source, open_site

# Accuracy for `percentile_approx`: the relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def live_files(spark: SparkSession, source: Source) -> DataFrame:
    """Return the stored files, excluding folders and deleted files."""
    return open_site(spark, source).files.filter(is_live_file(F.col("mime_type")))


def live_paths(spark: SparkSession, source: Source) -> DataFrame:
    """Return every path of a live file, with the file's size and MIME type. A file may have multiple paths."""
    site = open_site(spark, source)
    return skew_join(site.paths, live_files(spark, site), "file_id")


def file_sizes_mb(spark: SparkSession, source: Source) -> DataFrame:
    """Return every file and folder with its size in megabytes, as shown in the reports."""
    return open_site(spark, source).files.withColumn(
        "size_mb", size_mb(F.col("file_size"))
    )


def files_by_size(spark: SparkSession, source: Source) -> DataFrame:
    """Return live files sorted by size descending. Null sizes sort first, since those files may be the largest."""
    return sort_deterministically(
        live_files(spark, source), "file_size", descending=True
    )


def approx_file_size_quantiles(
    spark: SparkSession, source: Source, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute approximate size percentiles of live files per MIME type, to help choose the size threshold."""
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles_by_type = (
        live_files(spark, source)
        .filter(F.col("file_size").isNotNull())
        .groupBy("mime_type")
        .agg(
            F.count("*").alias("file_count"),
            F.lit(list(percentiles)).alias("percentile"),
            F.percentile_approx("file_size", fractions, QUANTILE_ACCURACY).alias(
                "size_bytes"
            ),
        )
    )
    return quantiles_by_type.select(
        "mime_type", "file_count", F.inline(F.arrays_zip("percentile", "size_bytes"))
    ).select("mime_type", "percentile", "file_count", "size_bytes")
