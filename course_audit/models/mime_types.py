"""Impute missing MIME types for files that the media report would otherwise skip."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from course_audit.functions.files import extract_extension, is_live_file
from course_audit.operators.joins import anti_join, skew_join
from course_audit.sources.site import Site, Source, open_site
from course_audit.workspace import materialize

# Predict from the extension alone when at least this fraction of its files have the same type.
MIN_CONFIDENT_SHARE = 0.8
# Otherwise use files with the same extension and similar size, if there are at least this many.
MIN_SIMILAR_FILES = 5


def _get_files_with_extension(site: Site) -> DataFrame:
    """Return leaf entries whose first name in sort order has an extension, with their size's order of magnitude."""
    extensions = (
        site.paths.groupBy("file_id")
        .agg(extract_extension(F.min("file_name")).alias("extension"))
        .dropna()
    )
    leaves = anti_join(
        extensions.join(site.files, "file_id"),
        site.paths.selectExpr("parent_id AS file_id"),
        "file_id",
    )
    magnitude = F.coalesce(F.floor(F.log10("file_size")), F.lit(-1))
    return leaves.select(
        "file_id", "extension", magnitude.alias("magnitude"), "mime_type"
    )


def _explode_peer_groups(df: DataFrame) -> DataFrame:
    """Explode each row into four `peers` grouping sets: extension and magnitude, extension, magnitude, and global."""
    grouping_sets = [
        F.struct(extension.alias("extension"), magnitude.alias("magnitude"))
        for extension in (F.col("extension"), F.lit(None))
        for magnitude in (F.col("magnitude"), F.lit(None))
    ]
    return df.select(
        "*", F.posexplode(F.array(*grouping_sets)).alias("breadth", "peers")
    )


def predict_missing_mime_type(spark: SparkSession, source: Source) -> DataFrame:
    """Predict each missing MIME type as the most frequent type in the file's best-matching peer group.

    `confidence` is that type's share of the group, smoothed by adding one to the denominator so that a small
    group cannot yield certainty. `predicted_type` and `confidence` are null only if no file has a type.
    """
    files = materialize(_get_files_with_extension(open_site(spark, source)))
    untyped_files = files.filter(F.coalesce("mime_type", F.lit("")) == "")
    group_modes = (
        _explode_peer_groups(files.filter(is_live_file(F.col("mime_type"))))
        .groupBy("peers", "mime_type")
        .agg(F.count("*").alias("votes"))
        .groupBy("peers")
        .agg(
            F.max(F.struct("votes", "mime_type")).alias("winner"),
            F.sum("votes").alias("voters"),
        )
    )

    group_level = F.col("breadth")
    mode_count = F.col("winner.votes")
    group_size = F.col("voters")
    priority = F.when(
        (group_level == 1) & (mode_count / group_size >= MIN_CONFIDENT_SHARE), -1
    ).otherwise(group_level)
    predictions = (
        _explode_peer_groups(untyped_files.select("extension", "magnitude").distinct())
        .join(group_modes, "peers")
        .filter((group_level > 0) | (group_size >= MIN_SIMILAR_FILES))
        .groupBy("extension", "magnitude")
        .agg(
            F.min_by("winner.mime_type", priority).alias("predicted_type"),
            F.min_by(mode_count / (group_size + 1), priority).alias("confidence"),
        )
    )
    return skew_join(
        untyped_files, predictions, ["extension", "magnitude"], "left"
    ).select("file_id", "extension", "predicted_type", "confidence")
