"""Per-group ranking and global sorting that avoid sending a whole group to one task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from course_audit.operators.joins import skew_join


def max_per_key(rows: DataFrame, key: str, value_col: str) -> DataFrame:
    """Return the maximum value for each key. Keys with only null values are omitted."""
    return (
        rows.filter(F.col(value_col).isNotNull())
        .groupBy(key)
        .agg(F.max(value_col).alias(value_col))
    )


def max_per_key_with_ties(rows: DataFrame, key: str, value_col: str) -> DataFrame:
    """Return every row that has the maximum value for its key.

    A window would sort a whole group in one task. Instead, the maximum is partially aggregated before
    the shuffle and joined back on both key and value, which spreads a hot key across partitions.
    """
    return skew_join(
        rows, max_per_key(rows, key, value_col), [key, value_col], "left_semi"
    )


def first_per_key(
    rows: DataFrame, key: str, order: str, count_as: str | None = None
) -> DataFrame:
    """Return each key's row with the lowest `order`, which must be unique, and optionally the key's row count."""
    first_aggs = [
        F.min_by(column, order).alias(column)
        for column in rows.columns
        if column != key
    ]
    count_aggs = [F.count("*").alias(count_as)] if count_as else []
    return rows.groupBy(key).agg(*first_aggs, *count_aggs)


def top_per_key(
    rows: DataFrame,
    key: str,
    order: list[Column],
    limit: int,
    rank_as: str,
    salts: int = 1,
) -> DataFrame:
    """Return the top `limit` rows for each key in the given order, ranked from 1.

    Spark applies a limit of up to 1,000 within each input partition before the shuffle, so a hot
    key shuffles only `limit` rows per partition. For a higher limit, or when a few keys account for
    all rows, set `salts`: the limit is then first applied within that many salt buckets per key.
    """

    def take_top_rows(df: DataFrame, *partition_cols: Column | str) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*partition_cols).orderBy(*order))
        return df.withColumn(rank_as, rank).filter(F.col(rank_as) <= limit)

    if salts > 1:
        rows = take_top_rows(rows, key, F.pmod(F.xxhash64(*rows.columns), F.lit(salts)))
    return take_top_rows(rows, key)


def sort_deterministically(
    rows: DataFrame, *keys: str, descending: bool = False
) -> DataFrame:
    """Sort by `keys`, comparing strings by code point and treating null as the greatest value.

    The remaining columns break ties. This makes the order deterministic and lets the sort spread the
    rows of a hot key across many partitions.
    """
    return rows.orderBy(*_build_sort_order(rows, keys, descending))


def sort_distinct(rows: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate and sort as `sort_deterministically` does, in one shuffle. Range sampling computes `rows` twice."""
    order = _build_sort_order(rows, keys)
    return rows.repartitionByRange(*order).distinct().sortWithinPartitions(*order)


def _build_sort_order(
    rows: DataFrame, keys: tuple[str, ...], descending: bool = False
) -> list[Column]:
    direction = F.desc_nulls_first if descending else F.asc_nulls_last
    return [
        *map(direction, keys),
        *(F.asc_nulls_last(column) for column in rows.columns if column not in keys),
    ]
