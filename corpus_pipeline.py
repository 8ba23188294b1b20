"""Turn raw documents into packed training sequences: quality filtering, deduplication, mixing and packing.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages except the last preserve the input columns and return no rows for an empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from course_audit.llm.exact_dedup import drop_exact_duplicates
from course_audit.llm.jaccard_join import drop_near_duplicates
from course_audit.llm.mixing import build_mixed_corpus
from course_audit.llm.quality import drop_low_quality
from course_audit.llm.queries import (
    MIN_QUALITY,
    compute_mix_allocation,
    train_quality_model,
    read_table,
    build_training_sequences,
)
from course_audit.workspace import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text is rejected by a quality classifier trained on `labels`. Null text is treated as empty."""
    return drop_low_quality(
        docs,
        train_quality_model(docs, read_table(spark, sf_dir, "labels")),
        MIN_QUALITY,
    )


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalised text, keeping the smallest `doc_id`. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest `doc_id` in each cluster of near-duplicates (Jaccard threshold 0.8, five-word shingles).

    Rows with no id or no words are kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target allocation. Rows with no id or no words are dropped.

    Rows are ordered by the mixing schedule. Documents are never truncated, so a source may miss its target by
    half a document. `n_chars` is recomputed. If several rows share a `doc_id`, only the longest is used.
    """
    return build_mixed_corpus(docs, compute_mix_allocation(docs)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token ids of all rows, including repeats, into one row per sequence. Null text is treated as empty.

    Train in ascending `position` order, which follows the order of `docs`. No sequence contains a document twice.
    """
    return build_training_sequences(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", keep_one_exact_copy),
    ("ngram_jaccard_join", keep_one_near_copy),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
