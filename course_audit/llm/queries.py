"""Queries that run each operator with its production settings on a folder of Parquet tables.

The tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality), `pages`
(page_id, url, html), `conversations` (conv_id, turn, role, text) and `embeddings` (vec_id, embedding).
"""

import os
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from course_audit.llm.alignment import TokenAlignment
from course_audit.llm.chat import build_speaker_examples
from course_audit.llm.crf import ChainCRF
from course_audit.llm.exact_dedup import find_exact_duplicates
from course_audit.llm.jaccard_join import JaccardJoin
from course_audit.llm.line_dedup import drop_repeated_lines
from course_audit.llm.mixing import (
    compute_document_sizes,
    mix_blocks,
    compute_source_sizes,
    allocate_source_targets,
    with_sampled_tokens,
)
from course_audit.llm.packing import pack_pieces, assemble_sequences, with_positions
from course_audit.llm.quality import fit_quality_model, with_quality
from course_audit.llm.tokens import tokenize_into_pieces, with_decompressed_ids
from course_audit.llm.top_k import top_k_search
from course_audit.llm.url_filter import ALLOW, BLOCK, build_rule_index, apply_url_rules
from course_audit.llm.vectors import quantize_embeddings
from course_audit.llm.warc import build_archive_catalog, read_archive, write_archive
from course_audit.llm.whitening import fit_whitening, with_whitened
from course_audit.operators.frames import create_small_df
from course_audit.sources.snapshot import Snapshot
from course_audit.workspace import new_temp_path

# Weights are assigned to sources round-robin. The mix is 1.5x the corpus word count, with at most 2 epochs per source.
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SCALE = 1.5
MAX_EPOCHS = 2
# Each rule is (host, path prefix, verdict).
URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)
MIN_QUALITY = 0.3
TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
ALIGNED_TOKENIZERS = ("byte_bpe_50k.json", "piece_bpe_32k.model")
# Embedding values are quantized in steps of 1/64.
VECTOR_SCALE = 64
WHITENING_OFFSET = 1_000_000
WHITENED_COMPONENTS = 16
# Use every 20th id as a query and return its 20 nearest neighbours.
QUERY_EVERY, NEIGHBOURS = 20, 20


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return Snapshot(os.fspath(folder)).read(spark, table)


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's 4-word shingle count and connected component at a Jaccard threshold of 0.85."""
    return JaccardJoin(
        read_table(spark, folder, "documents"), shingle_words=4, threshold=0.85
    ).components()


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's sampled word count, the first block it appears in, and its source's target."""
    allocation_df = compute_mix_allocation(read_table(spark, folder, "documents"))
    return allocation_df.withColumn("first_position", F.get("positions", 0)).drop(
        "positions"
    )


def compute_mix_allocation(documents: DataFrame) -> DataFrame:
    """Return `doc_id`, `size`, `source_size`, `target`, `taken` and `positions` for a mix using `SOURCE_WEIGHTS`."""
    sizes_df = compute_document_sizes(documents)
    source_sizes = compute_source_sizes(sizes_df)
    weights = dict(zip(source_sizes, cycle(SOURCE_WEIGHTS)))
    targets = allocate_source_targets(
        source_sizes, weights, MIX_SCALE * sum(source_sizes.values()), MAX_EPOCHS
    )
    source_rows = [
        (source, size, targets[source]) for source, size in source_sizes.items()
    ]
    sources_df = create_small_df(
        documents.sparkSession,
        source_rows,
        "name string, source_size long, target double",
    )
    return (
        with_sampled_tokens(sizes_df, mix_blocks(sizes_df, targets))
        .join(F.broadcast(sources_df), F.col("source").eqNullSafe(F.col("name")))
        .select("doc_id", "size", "source_size", "target", "taken", "positions")
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's host, path, longest match in `URL_RULES` and verdict (`allow` if no rule matches)."""
    rule_index = build_rule_index(
        create_small_df(spark, URL_RULES, "host string, path string, verdict string")
    )
    return apply_url_rules(
        read_table(spark, folder, "pages").select("page_id", "url"), rule_index
    ).drop("url")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document after deduplicating long lines found in 5+ documents. The highest `doc_id` keeps them."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    deduplicated_df = drop_repeated_lines(
        documents, min_length=40, min_documents=5, keeper=F.max
    )
    return deduplicated_df.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages to a WARC archive in the shared folder, read it back and return its catalog."""
    archive_path = new_temp_path(spark, "web-archive")
    write_archive(
        read_table(spark, folder, "pages"), archive_path, min_revisit_bytes=1000
    )
    return build_archive_catalog(read_archive(spark, archive_path))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score, whether it meets `MIN_QUALITY`, and whether its label was held out."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    scored_df = with_quality(
        documents, train_quality_model(documents, read_table(spark, folder, "labels"))
    )
    predicted = (F.col("score") >= MIN_QUALITY).cast("int")
    return scored_df.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def train_quality_model(documents: DataFrame, labels: DataFrame) -> ChainCRF:
    """Train the quality model, holding out one fifth of the labels for evaluation."""
    return fit_quality_model(documents, labels.filter(~_is_held_out()))


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Return one example per conversation and speaker, rendered and masked with that speaker as the assistant."""
    return build_speaker_examples(read_table(spark, folder, "conversations"))


def packed_documents(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the placement of each document piece in packed sequences of `SEQUENCE_TOKENS` tokens."""
    return build_packing_plan(read_table(spark, folder, "documents"), tokenizer_dir)


def build_packing_plan(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the packed pieces with a checksum instead of token ids. `tokenizer_dir` defaults to `$TOKENIZER_DIR`."""
    pieces_df = tokenize_into_pieces(
        documents,
        _resolve_tokenizer_path(tokenizer_dir),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT,
    )
    return pack_pieces(
        pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def build_training_sequences(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all tokens into sequences of up to `SEQUENCE_TOKENS`, with `ids` and per-piece `doc_ids` and `offsets`.

    Sorting the sequences by `position` follows the document order. No sequence contains the same document twice.
    """
    texts_df = with_positions(documents.select("doc_id", "text"))
    tokenizer_path = _resolve_tokenizer_path(tokenizer_dir)
    pieces_df = tokenize_into_pieces(
        texts_df,
        tokenizer_path,
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT,
        compressed=True,
        keys=("doc_id", "position"),
    )
    packed_df = pack_pieces(
        pieces_df, SEQUENCE_TOKENS, along="position", apart="doc_id"
    )
    return with_decompressed_ids(assemble_sequences(packed_df, "position"))


def _resolve_tokenizer_path(
    tokenizer_dir: str | None, filename: str = TOKENIZER_FILE
) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the one retained from its exact-duplicate group, after normalizing whitespace."""
    return find_exact_duplicates(read_table(spark, folder, "documents"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per valid embedding and leading component, with the whitened value and fit statistics.

    `deviation` grows quadratically with `n` and is null if it overflows a long. `wide_deviation` has the full value.
    """
    vectors_df = quantize_embeddings(
        read_table(spark, folder, "embeddings"), VECTOR_SCALE, WHITENING_OFFSET
    )
    model = fit_whitening(vectors_df, WHITENED_COMPONENTS)
    exploded_df = with_whitened(vectors_df, model).select(
        "*", F.posexplode("whitened").alias("place", "value")
    )
    return exploded_df.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"),
        F.col("value").alias("whitened"),
        F.lit(model.explained.tolist())
        .cast("array<double>")[F.col("place")]
        .alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
        F.col("deviation").alias("wide_deviation"),
    )


def aligned_tokens(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token alignment between the two `ALIGNED_TOKENIZERS`, with a digest of its groups."""
    tokenizer_paths = (
        _resolve_tokenizer_path(tokenizer_dir, filename)
        for filename in ALIGNED_TOKENIZERS
    )
    aligned_df = TokenAlignment(
        read_table(spark, folder, "documents"), *tokenizer_paths
    ).documents()
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    return aligned_df.withColumn("groups_sha256", digest).drop("groups")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the nearest neighbours by inner product of each embedding whose id is a multiple of `QUERY_EVERY`."""
    vectors_df = quantize_embeddings(
        read_table(spark, folder, "embeddings"), VECTOR_SCALE
    )
    return top_k_search(
        vectors_df.filter(F.col("vec_id") % QUERY_EVERY == 0), vectors_df, NEIGHBOURS
    )
