"""File store consistency checks. Some reports rely on its paths, others on its parent ids and stored totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from course_audit.operators.joins import semi_join, skew_join
from course_audit.operators.rollups import compute_distinct_descendant_totals
from course_audit.sources.site import Source, open_site
from course_audit.workspace import materialize


def folder_size_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Recompute each folder's size from its distinct leaf descendants, and report the drift of its stored size."""
    site = open_site(spark, source)
    edges = site.paths.filter(F.col("file_id").isNotNull()).selectExpr(
        "file_id AS node", "parent_id AS parent"
    )
    nodes = materialize(
        edges.groupBy("node")
        .agg(
            F.min("parent").alias("parent"),
            (F.min("parent") < F.max("parent")).alias("shared"),
        )
        .join(
            edges.selectExpr("parent AS node", "true AS is_folder").distinct(),
            "node",
            "left",
        )
        .join(site.files.selectExpr("file_id AS node", "file_size"), "node", "left")
        .fillna(False)
    )
    # Pre-aggregate single-parent leaves into their parent. A leaf with multiple parents stays a separate
    # node, so it is not double-counted in a folder that reaches it through more than one path.
    leaf_totals = (
        nodes.filter("NOT is_folder")
        .groupBy(
            F.when(F.col("shared"), F.col("node"))
            .otherwise(F.col("parent"))
            .alias("node")
        )
        .agg(
            F.count("*").alias("leaf_count"), F.sum("file_size").alias("computed_bytes")
        )
    )
    return (
        compute_distinct_descendant_totals(
            semi_join(edges, nodes.filter("is_folder OR shared"), "node"), leaf_totals
        )
        .fillna(0)
        .join(nodes.filter("is_folder"), "node")
        .selectExpr(
            "node AS folder_id",
            "leaf_count",
            "computed_bytes",
            "file_size AS stored_bytes",
            "file_size - computed_bytes AS drift_bytes",
        )
    )


def file_path_check(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct store entries that fail path validation as `incomplete`, `missing_parent` or `mismatch`.

    A parent may have many paths and many children. To avoid a many-to-many join, the expected
    parent path is derived from each child's path and used as part of the join key.
    """
    paths = open_site(spark, source).paths
    path = F.col("full_path")
    last_segment = F.concat(F.lit("/"), "file_name")
    folder_path = F.when(
        path.endswith(last_segment),
        F.left(path, F.length(path) - F.length(last_segment)),
    )
    entries = (
        paths.groupBy(*paths.columns)
        .agg(F.count("*").alias("copies"))
        .withColumn("folder_path", folder_path)
    )

    parents = paths.groupBy(F.col("file_id").alias("parent_id")).agg(
        (F.count(path) > 0).alias("parent_has_path")
    )
    parent_paths = paths.selectExpr(
        "file_id AS parent_id", "full_path AS folder_path", "true AS explained"
    ).distinct()
    joined = skew_join(
        skew_join(entries, parents, "parent_id", "left"),
        parent_paths,
        ["parent_id", "folder_path"],
        "left",
    )

    problem = (
        F.when(
            F.col("file_id").isNull() | F.col("file_name").isNull() | path.isNull(),
            "incomplete",
        )
        .when(F.col("parent_id").isNull(), F.when(path != last_segment, "mismatch"))
        .when(F.col("parent_has_path").isNull(), "missing_parent")
        .when(F.col("parent_has_path") & F.col("explained").isNull(), "mismatch")
    )
    return joined.select(*paths.columns, problem.alias("problem"), "copies").dropna(
        subset="problem"
    )
