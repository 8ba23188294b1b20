"""Tests for the join and ranking operators: correct results, and distribution of skewed keys across tasks."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from course_audit.operators import joins
from course_audit.operators.frames import ensure_parallelism, create_small_df
from course_audit.operators.joins import (
    fan_out,
    semi_join,
    anti_join,
    skew_join,
    null_aware_anti_join,
    bitmap_prefilter,
    split_by_key_bitmap,
    salted_join,
    prefiltered_anti_join,
)
from course_audit.operators.ranking import (
    first_per_key,
    max_per_key_with_ties,
    sort_deterministically,
    top_per_key,
)
from tests.support import to_multiset, get_physical_plan, rows


def keys(spark, *values):
    return create_small_df(spark, zip(values), "key bigint")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame of 60,000 rows, a third of which have the hot key 0."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5000)
    return spark.range(60_000, numPartitions=16).select(
        key.alias("key"), F.xxhash64("id").alias("value")
    )


def largest_task_share(df):
    partition_sizes = Counter(
        row[-1] for row in df.withColumn("task", F.spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_semi_and_anti_join_treat_null_keys_as_unmatched(spark):
    left_df = keys(spark, 1, 1, 2, None)
    right_df = keys(spark, 1, 1, None)
    assert to_multiset(semi_join(left_df, right_df, "key")) == to_multiset([(1,), (1,)])
    assert to_multiset(anti_join(left_df, right_df, "key")) == to_multiset(
        [(2,), (None,)]
    )


@pytest.mark.parametrize(
    ("others", "expected"), [([1], [2, 2]), ([1, None], []), ([], [1, 2, 2])]
)
def test_null_aware_anti_join(spark, others, expected):
    assert to_multiset(
        null_aware_anti_join(keys(spark, 1, 2, 2, None), keys(spark, *others), "key")
    ) == to_multiset(zip(expected))


def test_null_aware_anti_join_does_not_force_a_broadcast(skewed, large_cluster):
    assert "Broadcast" not in get_physical_plan(
        null_aware_anti_join(
            skewed, skewed.select(F.nullif("value", "key").alias("key")), "key"
        )
    )


def test_bitmap_prefilter_keeps_rows_with_matching_keys(spark):
    left_df = keys(spark, 1, 2, 3, 4, None)
    assert to_multiset(
        bitmap_prefilter(left_df, keys(spark, 1, 3), "key")
    ) == to_multiset([(1,), (3,)])
    assert rows(bitmap_prefilter(left_df, keys(spark), "key")) == []


def test_bitmap_prefilter_stays_selective_with_millions_of_keys(spark):
    all_keys_df = spark.range(9_000_000).toDF("key")
    filtered_df = bitmap_prefilter(
        all_keys_df, all_keys_df.filter("key % 3 = 0"), "key"
    )
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(key % 3 = 0)", "count_if(key % 3 != 0)"
    ).first()
    assert true_positives == 3_000_000 and false_positives < 0.05 * 6_000_000


def test_saturated_bitmap_drops_no_rows(spark):
    all_keys_df = spark.range(2000).toDF("key")
    candidates_df, unmatched_df = split_by_key_bitmap(
        all_keys_df, all_keys_df.filter("key < 100"), "key", words=1
    )
    assert candidates_df.filter("key < 100").count() == 100
    assert to_multiset(candidates_df.union(unmatched_df)) == to_multiset(all_keys_df)


def test_prefiltered_anti_join_matches_int_and_bigint_keys(spark):
    excluded_df = keys(spark, 1, 3, None).select(F.col("key").cast("int"))
    assert to_multiset(
        prefiltered_anti_join(keys(spark, 1, 1, 2, 2, 3, None), excluded_df, "key")
    ) == to_multiset([(2,), (2,), (None,)])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_splits_hot_key_when_plain_join_does_not(skewed, large_cluster, how):
    lookup_df = (
        skewed.filter("key % 2 = 0")
        .groupBy("key")
        .agg(F.max("value").alias("greatest"))
        .filter("greatest != 0")
    )

    def uses_skew_optimization(joined_df):
        aggregated_df = joined_df.groupBy("key").agg(*map(F.min, joined_df.columns[1:]))
        aggregated_df.collect()
        return "skew=true" in get_physical_plan(aggregated_df)

    assert not uses_skew_optimization(skewed.join(lookup_df, "key", how))
    assert uses_skew_optimization(skew_join(skewed, lookup_df, "key", how))
    assert to_multiset(skew_join(skewed, lookup_df, "key", how)) == to_multiset(
        skewed.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("key", ["key", "nullif(key, 0) AS key"])
def test_salted_join_splits_hot_key_that_spark_would_not_split(
    spark, skewed, shuffled_joins, how, key
):
    left_df = skewed.selectExpr(key, "value")
    lookup_df = keys(spark, None, 0, *range(4000)).withColumn("name", F.hex("key"))
    joined_df = salted_join(left_df, lookup_df, "key", "value", how)
    assert to_multiset(joined_df) == to_multiset(left_df.join(lookup_df, "key", how))
    assert largest_task_share(joined_df) < 0.25


def test_salted_join_keeps_all_rows_when_hot_keys_exceed_limit(
    spark, skewed, monkeypatch
):
    monkeypatch.setattr(joins, "SPREAD_KEY_LIMIT", 3)
    lookup_df = keys(spark, *range(5000))
    assert to_multiset(
        salted_join(skewed, lookup_df, "key", "value", rows_per_part=2)
    ) == to_multiset(skewed)


def test_salted_join_avoids_shuffle_for_small_lookup_table(spark, skewed):
    assert "hashpartitioning" not in get_physical_plan(
        salted_join(skewed, keys(spark, 0, 1), "key", "value", "left")
    )


def test_fan_out_salts_hot_key_without_adaptive_execution(spark, skewed, session_conf):
    session_conf(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    right_df = create_small_df(
        spark,
        [(0, "a"), (0, "b"), (0, "b"), (1, "c"), (None, "d")],
        "key bigint, name string",
    )
    joined_df = fan_out(skewed, right_df, "key", pairs_per_cell=600)
    assert to_multiset(joined_df) == to_multiset(skewed.join(right_df, "key"))
    assert largest_task_share(joined_df) < 0.25


@pytest.mark.parametrize("pairs_per_cell", [4, 10_000])
def test_fan_out_on_struct_key_with_null_fields(spark, pairs_per_cell):
    key_expr = "if(id = 0, NULL, struct(nullif(id % 3, 0) AS part, struct(id % 2 = 0 AS even) AS inner)) AS key"
    left_df = spark.range(40).selectExpr(key_expr, "id AS row")
    right_df = spark.range(25).selectExpr("id AS partner", key_expr)
    assert to_multiset(
        fan_out(left_df, right_df, "key", pairs_per_cell)
    ) == to_multiset(left_df.join(right_df, "key"))


def test_fan_out_distributes_key_with_few_rows_but_many_matches(spark, large_cluster):
    findings_df = spark.range(5000).select(
        F.lit(0).alias("key"), F.col("id").alias("finding")
    )
    instructors_df = spark.range(400).select(
        (F.col("id") % 2).alias("key"), F.col("id").alias("instructor")
    )
    partition_sizes = dict(
        rows(
            fan_out(findings_df, instructors_df, "key")
            .groupBy(F.spark_partition_id())
            .count()
        )
    )
    assert sum(partition_sizes.values()) == 5000 * 200
    assert max(partition_sizes.values()) < sum(partition_sizes.values()) / 3


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
@pytest.mark.parametrize(
    ("n_findings", "n_instructors"), [(200, 20_000), (5000, 2000), (2, 1_000_000)]
)
def test_fan_out_stays_balanced_when_partitions_are_coalesced(
    spark, session_conf, n_findings, n_instructors, broadcast_limit
):
    session_conf({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    findings_df = spark.range(n_findings).select(
        (F.col("id") < 0).alias("key"), F.col("id").alias("finding")
    )
    instructors_df = spark.range(n_instructors).select(
        (F.col("id") < 0).alias("key"), F.col("id").alias("instructor")
    )
    partition_sizes = dict(
        rows(
            fan_out(findings_df, instructors_df, "key")
            .groupBy(F.spark_partition_id())
            .count()
        )
    )
    assert sum(partition_sizes.values()) == n_findings * n_instructors
    assert max(partition_sizes.values()) < sum(partition_sizes.values()) / 3


def test_max_per_key_with_ties_keeps_duplicates_and_ignores_nulls(spark):
    df = create_small_df(
        spark,
        [(1, 5), (1, 5), (1, 4), (1, None), (2, None), (3, 0)],
        "key bigint, value bigint",
    )
    assert to_multiset(max_per_key_with_ties(df, "key", "value")) == to_multiset(
        [(1, 5), (1, 5), (3, 0)]
    )


def test_first_per_key_takes_all_columns_from_one_row(spark):
    df = create_small_df(
        spark,
        [(1, 9, "a"), (1, 5, None), (2, 7, "c")],
        "key bigint, pk1 bigint, text string",
    )
    assert to_multiset(first_per_key(df, "key", "pk1", count_as="rows")) == to_multiset(
        [(1, 5, None, 2), (2, 7, "c", 1)]
    )


@pytest.mark.parametrize(("limit", "salts"), [(3, 1), (3, 8), (1500, 8)])
def test_top_per_key(skewed, limit, salts):
    top_df = top_per_key(
        skewed, "key", [F.asc("value")], limit, rank_as="place", salts=salts
    )
    lowest_values = sorted(value for key, value in rows(skewed) if key == 0)[:limit]
    assert to_multiset(top_df.filter("key = 0")) == to_multiset(
        (0, value, rank) for rank, value in enumerate(lowest_values, start=1)
    )


def test_sort_treats_null_as_largest_and_orders_strings_by_code_point(spark):
    ascending_rows = [("B",), ("a",), ("é",), ("\uffee",), ("📚",), (None,)]
    names_df = create_small_df(
        spark, ascending_rows[::2] + ascending_rows[1::2], "name string"
    )
    assert rows(sort_deterministically(names_df, "name")) == ascending_rows
    assert (
        rows(sort_deterministically(names_df, "name", descending=True))
        == ascending_rows[::-1]
    )


def test_sort_distributes_hot_key_across_partitions(skewed, large_cluster):
    assert largest_task_share(sort_deterministically(skewed, "key")) < 0.2


def test_ensure_parallelism_repartitions_only_underpartitioned_input(spark):
    default_parallelism = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(1000, numPartitions=default_parallelism)
    assert ensure_parallelism(partitioned_df) is partitioned_df
    assert (
        ensure_parallelism(partitioned_df.coalesce(1)).rdd.getNumPartitions()
        == default_parallelism
    )
