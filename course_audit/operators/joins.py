"""Joins for skewed tables, where one key may account for a large share of all rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, MapType

from course_audit.operators.frames import get_shuffle_partitions
from course_audit.workspace import materialize

# Maximum number of 64-bit words in a key bitmap: tens of megabytes as a broadcast table of longs.
BITMAP_WORDS = 2**20
# Maximum number of hot keys that `fan_out` salts. Every other key accounts for under 0.01% of the output.
SALTED_KEY_LIMIT = 10_000
# Maximum number of hot keys that `salted_join` salts. Every other key accounts for under 0.1% of the rows.
SPREAD_KEY_LIMIT = 1_000


def skew_join(
    rows: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution (AQE) can always split hot keys.

    Spark splits a skewed partition only if the join has its own shuffles. It cannot when one side is
    already partitioned by the key, after an aggregation or another join, and it will not when a later
    step relies on the join's partitioning. This adds an extra join key, derived from the others, that
    no other step shares. Filters on the real keys are still pushed down to both scans. Outer, semi and
    anti joins can only split `rows`, so `lookup_df` must then have no hot key. Spark still broadcasts
    a side that it measures to be small.
    """
    keys = [on] if isinstance(on, str) else list(on)
    derived_key = {"_key_parity": F.hash(*keys).bitwiseAND(1)}
    return (
        rows.withColumns(derived_key)
        .join(lookup_df.withColumns(derived_key), [*keys, *derived_key], how)
        .drop(*derived_key)
    )


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    row_id: str,
    how: str = "inner",
    rows_per_part: int = 1_000,
) -> DataFrame:
    """Like `skew_join`, but salt hot keys whose rows are too wide or too numerous for one task.

    AQE only splits partitions above a few hundred megabytes compressed, which can be gigabytes once sorted.
    So the keys are counted first, reading only the key column. A hot key's rows are hashed by `row_id` into
    buckets of about `rows_per_part`, and that key's rows in `lookup_df` are replicated to each bucket. Every
    other key has one bucket. Rows with a null key match nothing, and are distributed across all tasks.
    """
    salt_counts = (
        rows.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.ceil(F.count("*") / rows_per_part).alias("_parts"))
    )
    hot_keys = (
        salt_counts.filter("_parts > 1")
        .orderBy(F.desc("_parts"), key)
        .take(SPREAD_KEY_LIMIT)
    )
    # Use a map literal: another join would hide from the optimizer that `lookup_df` is small enough to broadcast.
    salts_by_key = F.create_map(
        *(F.lit(value) for entry in hot_keys for value in entry)
    )
    num_salts = F.coalesce(
        salts_by_key.cast(MapType(rows.schema[key].dataType, LongType()))[F.col(key)],
        F.lit(1),
    )
    row_hash = F.xxhash64(row_id)
    salted_df = rows.withColumn(
        "_part",
        F.when(F.col(key).isNull(), row_hash).otherwise(F.pmod(row_hash, num_salts)),
    )
    replicated_df = lookup_df.withColumn(
        "_part", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return skew_join(salted_df, replicated_df, [key, "_part"], how).drop("_part")


def semi_join(rows: DataFrame, other_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key occurs in `other_df`. The key may be skewed on both sides."""
    return skew_join(rows, other_df.select(key).distinct(), key, "left_semi")


def anti_join(rows: DataFrame, other_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is null or does not occur in `other_df`. The key may be skewed on both sides."""
    return skew_join(rows, other_df.select(key).distinct(), key, "left_anti")


def null_aware_anti_join(rows: DataFrame, other_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is non-null and absent from `other_df`, or no rows if `other_df` has a null key.

    This is SQL's `NOT IN`, which Spark would run by broadcasting `other_df` regardless of its size.
    """
    null_key_count = other_df.filter(F.col(key).isNull()).select(F.count("*")).scalar()
    return anti_join(
        rows.filter(F.col(key).isNotNull() & (null_key_count == 0)), other_df, key
    )


def bitmap_prefilter(
    rows: DataFrame, keys: DataFrame, key: str, words: int = BITMAP_WORDS
) -> DataFrame:
    """Drop rows that cannot match `keys`, without a shuffle. The caller must still apply an exact join.

    This avoids expensive work on wide rows, such as reading HTML. The key range is pushed down to
    the scan, and the rows within it are filtered with `split_by_key_bitmap`.
    """
    min_key, max_key = keys.agg(F.min(key), F.max(key)).first()
    return split_by_key_bitmap(
        rows.filter(F.col(key).between(F.lit(min_key), F.lit(max_key))),
        keys,
        key,
        words,
    )[0]


def split_by_key_bitmap(
    rows: DataFrame, keys: DataFrame, key: str, words: int = BITMAP_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split `rows`, without shuffling them, into those that may match `keys` and those that definitely do not.

    The keys are hashed into a broadcast bitmap of at most `words` words. The false positive rate
    equals the fraction of bits that are set.
    """
    bit_index = F.pmod(
        F.xxhash64(F.col(key).cast(rows.schema[key].dataType.simpleString())),
        F.lit(64 * words),
    )
    word_index = F.shiftright(bit_index, 6)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (bit_index % 64).cast("int")
    )
    bitmap = F.broadcast(
        keys.groupBy(word_index.alias("_bitmap_word")).agg(
            F.bit_or(bit_mask).alias("_bitmap_bits")
        )
    )
    is_bit_set = (word_index == F.col("_bitmap_word")) & (
        F.col("_bitmap_bits").bitwiseAND(bit_mask) != 0
    )
    return rows.join(bitmap, is_bit_set, "left_semi"), rows.join(
        bitmap, is_bit_set, "left_anti"
    )


def only(rows: DataFrame, other_df: DataFrame, key: str) -> DataFrame:
    """Like `semi_join`, for a wide table with few matches. Only rows that pass a bitmap prefilter are shuffled."""
    return semi_join(split_by_key_bitmap(rows, other_df, key)[0], other_df, key)


def prefiltered_anti_join(rows: DataFrame, other_df: DataFrame, key: str) -> DataFrame:
    """Like `anti_join`, for a wide table with few matches. It is read twice, but only possible matches are shuffled."""
    candidates_df, unmatched_df = split_by_key_bitmap(rows, other_df, key)
    return unmatched_df.unionByName(anti_join(candidates_df, other_df, key))


def fan_out(
    rows: DataFrame, partners: DataFrame, key: str, pairs_per_cell: int = 40_000
) -> DataFrame:
    """Join `rows` to `partners` many-to-many on `key`, for example to notify each instructor of each finding.

    AQE detects skew from a partition's input size, but here it is the output that grows. So a hot key's
    pairs are split into a grid of cells of about `pairs_per_cell` by salting whichever sides are large.
    The cells are hashed into a fixed number of partitions, which Spark does not coalesce.

    Both inputs are materialized once, as a single table, and their keys are counted there. If there are
    no hot keys, this falls back to an unsalted join.
    """
    combined_df = rows.select(
        key, F.struct("*").alias("row"), F.lit(True).alias("is_row")
    ).unionByName(
        partners.select(
            key, F.struct("*").alias("partner"), F.lit(False).alias("is_row")
        ),
        allowMissingColumns=True,
    )
    combined_df = materialize(combined_df.filter(F.col(key).isNotNull()))
    rows = combined_df.filter("is_row").select("row.*")
    partners = combined_df.filter("NOT is_row").select("partner.*")
    n_rows = F.col("n_rows").cast("double")
    n_partners = F.col("n_partners").cast("double")

    def count_salts(side_count: Column, other_count: Column) -> Column:
        return F.ceil(
            side_count
            / F.greatest(F.lit(pairs_per_cell**0.5), pairs_per_cell / other_count)
        )

    hot_keys = (
        combined_df.groupBy(key)
        .agg(
            F.count_if("is_row").alias("n_rows"),
            F.count_if(~F.col("is_row")).alias("n_partners"),
        )
        .filter(n_rows * n_partners > pairs_per_cell)
        .orderBy(F.desc(n_rows * n_partners), key)
        .select(
            key,
            count_salts(n_rows, n_partners).alias("_down"),
            count_salts(n_partners, n_rows).alias("_across"),
        )
        .limit(SALTED_KEY_LIMIT)
    )
    hot_keys_arrow = hot_keys.toArrow()
    if not len(hot_keys_arrow):
        return skew_join(rows, partners, key)
    grid_sizes = F.broadcast(
        combined_df.sparkSession.createDataFrame(hot_keys_arrow, hot_keys.schema)
    )
    cell_keys = [key, "_down", "_across"]

    def salt_and_replicate(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        return (
            df.join(grid_sizes, key, "left")
            .withColumn(
                salt_col,
                F.pmod(F.xxhash64(*df.columns), F.coalesce(salt_col, F.lit(1))),
            )
            .withColumn(
                replica_col,
                F.explode(F.sequence(F.lit(0), F.coalesce(replica_col, F.lit(1)) - 1)),
            )
            .repartition(get_shuffle_partitions(df), *cell_keys)
        )

    return (
        salt_and_replicate(rows, "_down", "_across")
        .join(salt_and_replicate(partners, "_across", "_down"), cell_keys)
        .drop("_down", "_across")
    )
