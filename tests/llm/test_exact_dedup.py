import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from course_audit.llm.exact_dedup import (
    combine_groups,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from course_audit.llm.queries import exact_duplicate_groups, read_table
from course_audit.operators.frames import create_small_df
from tests.llm.support import documents, with_conflicting_columns
from tests.support import to_multiset, rows

LONG_TEXT = "word " * 600_000
EDGE_CASE_ROWS = [
    # Input: doc_id, text. Expected: normalized text, keep_id, group_size, kept.
    (3, "a \t\r\n b", "a b", 2, 4, False),
    (2, "a b", "a b", 2, 4, True),
    (2, "a b", "a b", 2, 4, False),
    (None, "a\x0b\x0cb", "a b", 2, 4, False),
    (4, "\n a b", " a b", 4, 1, True),
    (5, "A b", "A b", 5, 1, True),
    (6, "a\xa0b", "a\xa0b", 6, 1, True),
    (7, None, "", 7, 2, True),
    (8, "", "", 7, 2, False),
    (8, "same id", "same id", 8, 1, True),
    (None, "no id", "no id", None, 1, True),
    (9, LONG_TEXT + "x", LONG_TEXT + "x", 9, 1, True),
    (10, LONG_TEXT + "y", LONG_TEXT + "y", 10, 1, True),
]


@pytest.mark.parametrize(("partitions", "salts"), [(1, 256), (8, 1), (8, 256)])
def test_edge_cases_across_partition_and_salt_counts(spark, partitions, salts):
    df = with_conflicting_columns(
        documents(spark, (row[:2] for row in EDGE_CASE_ROWS)), "salt", "digest", "kept"
    )
    expected = [
        (doc_id, *rest, hashlib.sha256(normalized.encode()).hexdigest())
        for doc_id, _, normalized, *rest in EDGE_CASE_ROWS
    ]
    assert to_multiset(
        find_exact_duplicates(df.repartition(partitions), salts)
    ) == to_multiset(expected)


def test_query_matches_reference(spark, data_dir):
    groups = defaultdict(list)
    for doc_id, text in rows(
        read_table(spark, data_dir / "sf0.01", "documents").select("doc_id", "text")
    ):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    assert max(map(len, groups.values())) > 1
    assert to_multiset(
        exact_duplicate_groups(spark, data_dir / "sf0.01")
    ) == to_multiset(
        (
            doc_id,
            min(ids),
            len(ids),
            doc_id == min(ids),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in groups.items()
        for doc_id in ids
    )


def test_drop_exact_duplicates_preserves_original_rows(spark):
    df = with_conflicting_columns(
        documents(spark, (row[:2] for row in EDGE_CASE_ROWS)), "identity", "row"
    )
    deduplicated_df = drop_exact_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert to_multiset(deduplicated_df) == to_multiset(
        (*row[:2], "extra", "extra", "extra") for row in EDGE_CASE_ROWS if row[-1]
    )


def test_handles_skewed_input(spark):
    text = F.when(F.col("id") % 3 == 1, "hot").otherwise(F.col("id").cast("string"))
    df = spark.range(30_000, numPartitions=24).select(
        F.col("id").alias("doc_id"), text.alias("text")
    )
    groups_df = find_exact_duplicates(df, salts=4)
    expected = (
        (n, 1, 10_000, n == 1) if n % 3 == 1 else (n, n, 1, True) for n in range(30_000)
    )
    assert to_multiset(groups_df.drop("text_sha256")) == to_multiset(expected)


@pytest.mark.parametrize("salts", [1, 64])
def test_hash_collisions_do_not_merge_distinct_texts(spark, salts):
    colliding_rows = [(b"\x01", b"ab"[n % 2 :][:1], [n]) for n in range(10)]
    groups_df = combine_groups(
        create_small_df(
            spark, colliding_rows, "digest binary, content binary, doc_ids array<long>"
        ),
        salts,
    )
    assert to_multiset(groups_df) == to_multiset(
        (n, n % 2, 5, n < 2, "01") for n in range(10)
    )


def test_empty_table(spark):
    assert rows(find_exact_duplicates(documents(spark, []))) == []
