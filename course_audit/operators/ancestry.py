"""Look up the ancestor keys of selected nodes in a forest, from a stored index or by direct traversal.

A forest has the columns `node` and `parent`. A node's *chain* is a row with the `node`, its `keys` (its own key
followed by each existing ancestor's, without duplicates, nearest first) and the `last_parent`. `last_parent` is
null at a root, one of the keys on or below a cycle, and otherwise a parent that has no row. A *segment* is a
prefix of a chain, and is `open` if the chain may continue past it. Traversal reads only the key columns.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from course_audit.operators.frames import union_all
from course_audit.operators.joins import semi_join, skew_join, split_by_key_bitmap
from course_audit.sinks.folders import list_partition_values
from course_audit.sinks.versions import get_current_version_path, new_version
from course_audit.workspace import materialize, materialize_flagged, new_temp_path

# A stored segment holds up to `SPAN` keys, built from `_SHORT_SPAN` short segments of `_SHORT_SPAN` keys each.
_SHORT_SPAN = 6
SPAN = _SHORT_SPAN**2
# Maximum path length, in keys, after each pass of an unindexed traversal. Most paths end in the first pass.
DIRECT_SPANS = (8, 32, 64, 100)

_CHAIN_COLUMNS = ("node", "keys", "last_parent")
_SEGMENT_SCHEMA = "node bigint, keys array<bigint>, last_parent bigint, open boolean"


@dataclass(frozen=True)
class AncestorIndex:
    """A multi-level index of segments of up to `SPAN` keys, which resolves any chain with one join per level.

    A hop on level 0 goes from child to parent. A hop on each higher level covers a full segment of the level
    below, and only nodes at least that deep have a row there. Nearly every forest therefore needs one level, a
    chain of 40,000 nodes needs three, and the index size stays linear in the number of nodes.
    """

    levels: tuple[DataFrame, ...]

    @classmethod
    def build(cls, forest: DataFrame, folder: str | None = None) -> Self:
        """Index the forest as the latest version in `folder`, which defaults to a new shared temp path."""
        spark = forest.sparkSession
        parent_links = forest
        levels = []
        with new_version(
            spark, folder or new_temp_path(spark, "ancestor-index")
        ) as version_path:
            while True:
                one_hop_paths = _build_one_hop_paths(parent_links)
                short_paths = materialize(
                    _extended(one_hop_paths, one_hop_paths, _SHORT_SPAN - 1)
                )
                segments = _paths_to_segments(
                    _extended(short_paths, short_paths, _SHORT_SPAN - 1), SPAN
                )
                level_df, any_open = materialize_flagged(
                    segments, "open", f"{version_path}/level={len(levels)}"
                )
                levels.append(level_df)
                # Segments on a long cycle stay open forever, but no chain has more keys than the forest has nodes.
                if not any_open or SPAN ** len(levels) > levels[0].count():
                    return cls(tuple(levels))
                parent_links = level_df.filter("open").selectExpr(
                    "node", "last_parent AS parent"
                )

    @classmethod
    def find(cls, spark: SparkSession, folder: str) -> Self | None:
        """Load the latest complete index in `folder`, or return None if there is none. Its keys must be longs."""
        version_path = get_current_version_path(spark, folder)
        return cls._stored(spark, version_path) if version_path else None

    @classmethod
    def find_part(cls, spark: SparkSession, folder: str, part: str) -> Self | None:
        """Load one partition written by `write_parts`, or None if it is empty. No others are listed or read."""
        return cls._stored(spark, f"{folder}/part={part}")

    @classmethod
    def _stored(cls, spark: SparkSession, folder: str) -> Self | None:
        paths = [
            f"{folder}/level={level}"
            for level in range(len(list_partition_values(spark, folder, "level")))
        ]
        return (
            cls(
                tuple(
                    spark.read.schema(_SEGMENT_SCHEMA).parquet(path) for path in paths
                )
            )
            if paths
            else None
        )

    def write_parts(self, memberships: DataFrame, folder: str) -> None:
        """Write a copy of the index, partitioned according to the distinct (`part`, `node`) pairs in `memberships`.

        Partitions may overlap. A partition that contains all ancestors of its nodes is a complete index for them.
        """
        all_levels = union_all(
            segments.withColumn("level", F.lit(level))
            for level, segments in enumerate(self.levels)
        )
        partitioned_df = skew_join(memberships, all_levels, "node").hint(
            "rebalance", "part"
        )
        partitioned_df.write.partitionBy("part", "level", "open").parquet(folder)

    def chains(self, seeds: DataFrame | None = None) -> DataFrame:
        """Return the chain of each indexed node, or only of those in `seeds`. Only deep seeds are materialized."""
        paths = (
            self.levels[0]
            if seeds is None
            else semi_join(self.levels[0], seeds, "node")
        )
        completed = []
        for top in range(1, len(self.levels)):
            deep_nodes = materialize(paths.filter("open").select("node"))
            if deep_nodes.isEmpty():
                break
            completed.append(paths.filter("NOT open"))
            paths = self._joined_stretches(deep_nodes, top)
        return union_all([*completed, paths]).select(*_CHAIN_COLUMNS)

    def landings(self, df: DataFrame, level: int) -> DataFrame:
        """Explode each row into one per node on the segment starting at its `ancestor`, increasing `distance`."""
        # Above level 0, the final node has no row of its own because no further full hop starts there.
        hop_keys = (
            F.col("keys")
            if level == 0
            else F.expr("if(open, keys, array_append(keys, last_parent))")
        )
        segments = self.levels[level].select(
            F.col("node").alias("ancestor"), hop_keys.alias("stops")
        )
        joined = skew_join(df, segments, "ancestor", "left" if level else "inner")
        exploded = joined.select(
            "*",
            F.posexplode(F.coalesce("stops", F.array("ancestor"))).alias(
                "steps", "stop"
            ),
        )
        updates = {
            "ancestor": F.col("stop"),
            "distance": F.col("distance") + F.col("steps") * SPAN**level,
        }
        return exploded.withColumns(updates).select(*df.columns)

    def _joined_stretches(self, nodes: DataFrame, top: int) -> DataFrame:
        """Expand each node's segment on level `top` into all the keys it covers."""
        segment_starts = nodes.selectExpr("node", "node AS ancestor", "0L AS distance")
        for level in range(top, 0, -1):
            segment_starts = self.landings(segment_starts, level)
        sorted_segments = F.sort_array(
            F.collect_list(F.struct("distance", "keys", "last_parent", "open"))
        )
        return (
            skew_join(
                segment_starts,
                self.levels[0].withColumnRenamed("node", "ancestor"),
                "ancestor",
            )
            .groupBy("node")
            .agg(sorted_segments.alias("parts"))
            .selectExpr(
                "node",
                "array_distinct(flatten(parts.keys)) AS keys",
                "element_at(parts, -1) AS last",
            )
            .select("node", "keys", "last.last_parent", "last.open")
            .withColumn("open", F.col("open") & ~has_cycle())
        )


def chains(forest: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return the chain of each `node` in `seeds` that exists in the forest, without a prebuilt index.

    Only the seeds' own paths are computed and materialized, one hop per join. Seeds deeper than the last of
    `DIRECT_SPANS` would need too many passes that way, so they fall back to building an index.
    """
    one_hop_paths = _build_one_hop_paths(forest)
    completed = []
    span = 0
    paths = (
        seeds.select("node")
        .distinct()
        .selectExpr("node", "array_repeat(node, 0) AS keys", "node AS last_parent")
    )
    for next_span in DIRECT_SPANS:
        extended = _extended(paths, one_hop_paths, next_span - span).filter(
            F.size("keys") > 0
        )
        paths, any_open = materialize_flagged(
            _paths_to_segments(extended, next_span), "open"
        )
        completed.append(paths.filter("NOT open").select(*_CHAIN_COLUMNS))
        if not any_open:
            return union_all(completed)
        paths = paths.filter("open").select(*_CHAIN_COLUMNS)
        span = next_span
    pruned_forest = semi_join(
        forest, forest.selectExpr("parent AS node").union(paths.select("node")), "node"
    )
    return union_all([*completed, AncestorIndex.build(pruned_forest).chains(paths)])


def has_cycle() -> Column:
    """Return a non-null boolean column that is true if a chain leads into a cycle."""
    return F.array_contains("keys", F.col("last_parent")).eqNullSafe(True)


def with_values(chains_df: DataFrame, values_df: DataFrame) -> DataFrame:
    """Add a `values` array to each chain, in the order of its keys, from a table of `node` and `value`.

    A bitmap of the keys filters the table during its scan, which avoids shuffling unneeded values.
    """
    pairs = chains_df.select(
        "node", "last_parent", F.posexplode("keys").alias("distance", "ancestor")
    )
    candidate_values, _ = split_by_key_bitmap(
        values_df.withColumnRenamed("node", "ancestor"), pairs, "ancestor"
    )
    return (
        skew_join(pairs, candidate_values, "ancestor")
        .groupBy("node", "last_parent")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("distance", "ancestor", "value"))
            ).alias("links")
        )
        .selectExpr(
            "node", "links.ancestor AS keys", "last_parent", "links.value AS `values`"
        )
    )


def _build_one_hop_paths(forest: DataFrame) -> DataFrame:
    return forest.selectExpr("node", "array(node) AS keys", "parent AS last_parent")


def _extended(walks: DataFrame, stretches: DataFrame, num_joins: int) -> DataFrame:
    """Extend each path `num_joins` times with the segment that starts at its `last_parent`."""
    # A path that has reached a root joins on its own node, so that null keys don't skew one partition.
    join_clauses = (
        f"LEFT JOIN {{stretches}} s{n + 1}"
        f" ON coalesce(s{n}.last_parent, s0.node) = s{n + 1}.node AND s{n}.last_parent IS NOT NULL"
        for n in range(num_joins)
    )
    key_arrays = ", ".join(
        f"coalesce(s{n}.keys, array())" for n in range(num_joins + 1)
    )
    when_clauses = " ".join(
        f"WHEN s{n}.node IS NOT NULL THEN s{n}.last_parent"
        for n in range(num_joins, -1, -1)
    )
    return walks.sparkSession.sql(
        f"SELECT s0.node, concat({key_arrays}) AS keys, CASE {when_clauses} END AS last_parent"
        f" FROM {{walks}} s0 {' '.join(join_clauses)}",
        walks=walks,
        stretches=stretches,
    )


def _paths_to_segments(walks: DataFrame, span: int) -> DataFrame:
    """Convert paths of up to `span` keys to segments by deduplicating their keys and adding the `open` flag."""
    is_open = (F.size("keys") == span) & F.isnotnull("last_parent") & ~has_cycle()
    return walks.withColumn("keys", F.array_distinct("keys")).withColumn(
        "open", is_open
    )
