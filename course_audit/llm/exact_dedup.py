"""Exact deduplication in three stages, so that no single task receives every copy of a frequent text."""

import hashlib
import re
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from course_audit.llm.tasks import Columns, map_batches, iter_rows
from course_audit.llm.texts import WHITESPACE_PATTERN, null_to_empty, to_utf8
from course_audit.operators.joins import semi_join, skew_join, split_by_key_bitmap
from course_audit.workspace import materialize

# Maximum batch size for the first stage, which deduplicates each input batch locally.
LOCAL_BUFFER_BYTES = 64 * 2**20

_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_MULTIPLE_SPACES = re.compile(b"   *")


def find_exact_duplicates(documents: DataFrame, salts: int = 256) -> DataFrame:
    """Group identical texts, returning `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each row.

    Texts are compared after collapsing each run of ASCII whitespace to a single space. Duplicates are
    combined within each batch, then within `salts` salted groups per digest, and finally across those
    groups. Every stage groups by the full text, so hash collisions never merge different texts.

    Null text is treated as empty. Exactly one row per group is marked `kept`, even if that row is itself
    duplicated: the one with the smallest `doc_id` (nulls last), which is the group's `keep_id`. Only `doc_id`
    and `text` are read, and empty input returns no rows.
    """
    texts = documents.select(F.col("doc_id").cast("long"), to_utf8("text"))
    local_groups = map_batches(
        texts,
        _combine_locally,
        "digest binary, content binary, doc_ids array<long>",
        LOCAL_BUFFER_BYTES,
    )
    return combine_groups(local_groups, salts)


def combine_groups(local_groups: DataFrame, salts: int) -> DataFrame:
    """Run the two distributed stages of `find_exact_duplicates` on rows of `digest`, `content` and sorted `doc_ids`."""
    local_groups = local_groups.withColumn("local_id", F.col("doc_ids")[0])
    salt_window = Window.partitionBy("digest", "salt", "content").orderBy(
        F.asc_nulls_last("local_id")
    )
    full_salt_window = salt_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    salted = local_groups.withColumn(
        "salt", F.pmod(F.xxhash64("doc_ids"), F.lit(salts))
    ).withColumns(
        {
            "wins_salt": F.row_number().over(salt_window) == 1,
            "salt_id": F.min("local_id").over(full_salt_window),
            "salt_size": F.sum(F.size("doc_ids")).over(full_salt_window),
        }
    )
    # Duplicates within a salted group drop their text and stay partitioned by salt, so one pass writes all rows.
    final_stage_input = salted.withColumns(
        {
            "content": F.when(F.col("wins_salt"), F.col("content")),
            "lane": F.when(~F.col("wins_salt"), F.col("salt")),
        }
    )
    final_window = Window.partitionBy("digest", "lane", "content").orderBy(
        F.asc_nulls_last("salt_id"), "salt"
    )
    full_final_window = final_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = materialize(
        final_stage_input.select(
            F.struct("digest", "salt", "salt_id").alias("salt_group"),
            "doc_ids",
            "wins_salt",
            (F.col("wins_salt") & (F.row_number().over(final_window) == 1)).alias(
                "wins"
            ),
            F.min("salt_id").over(full_final_window).alias("keep_id"),
            F.sum("salt_size").over(full_final_window).alias("group_size"),
        ),
        narrow=True,
    )
    representatives = ranked.filter("wins_salt")
    duplicates = ranked.filter("NOT wins_salt").drop("keep_id", "group_size")
    resolved_duplicates = skew_join(
        duplicates,
        representatives.select("salt_group", "keep_id", "group_size"),
        "salt_group",
    )
    return (
        representatives.unionByName(resolved_duplicates)
        .select("*", F.posexplode("doc_ids").alias("place", "doc_id"))
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            (F.col("wins") & (F.col("place") == 0)).alias("kept"),
            F.lower(F.hex("salt_group.digest")).alias("text_sha256"),
        )
    )


def drop_exact_duplicates(documents: DataFrame, salts: int = 256) -> DataFrame:
    """Return the rows that `find_exact_duplicates` marks as `kept`, with all their columns."""
    decisions = materialize(find_exact_duplicates(documents, salts), narrow=True)
    candidates, unaffected = split_by_key_bitmap(
        documents, decisions.filter("NOT kept"), "doc_id"
    )
    digest = F.sha2(
        F.regexp_replace(null_to_empty("text"), f"{WHITESPACE_PATTERN}+", " "), 256
    )
    join_key = F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), digest.alias("text_sha256")
    )
    kept_keys = decisions.filter("kept").select(
        F.struct("doc_id", "text_sha256").alias("identity")
    )
    kept_rows = semi_join(
        candidates.select(join_key.alias("identity"), F.struct("*").alias("row")),
        kept_keys,
        "identity",
    )
    return unaffected.union(kept_rows.dropDuplicates(["identity"]).select("row.*"))


def _combine_locally(doc_ids: pa.Array, texts: pa.Array) -> Columns:
    ids_by_text = defaultdict(list)
    for doc_id, text in iter_rows(doc_ids, texts):
        ids_by_text[
            _MULTIPLE_SPACES.sub(b" ", text.translate(_WHITESPACE_TO_SPACE))
        ].append(doc_id)
    sorted_ids = [
        sorted(ids, key=lambda doc_id: (doc_id is None, doc_id))
        for ids in ids_by_text.values()
    ]
    return (
        [hashlib.sha256(content).digest() for content in ids_by_text],
        list(ids_by_text),
        sorted_ids,
    )
