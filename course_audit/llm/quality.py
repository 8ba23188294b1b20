"""Document quality scoring with a conditional random field (CRF) that labels each line good or bad."""

import string
from collections.abc import Sequence
from functools import cache, partial
from itertools import batched, chain
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from course_audit.llm.crf import ChainCRF
from course_audit.llm.tasks import Columns, map_to_struct, map_batches
from course_audit.llm.texts import to_utf8

# Byte classes whose per-line ratios are features: uppercase, digits, punctuation, symbols, whitespace, non-ASCII.
_SENTENCE_PUNCTUATION = ".,;:'\"()-"
_BYTE_CLASSES = (
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    _SENTENCE_PUNCTUATION.encode(),
    "".join(
        char for char in string.punctuation if char not in _SENTENCE_PUNCTUATION
    ).encode(),
    b" \t\v\f\r",
    bytes(range(128, 256)),
)
_BYTE_CLASS_TABLE = bytes(
    next((i for i, chars in enumerate(_BYTE_CLASSES) if byte in chars), 255)
    for byte in range(256)
)
# Line metrics are computed in chunks of this size, regardless of document boundaries.
_LINES_PER_CHUNK = 2**14
# Maximum lines a spliced training chain takes from its base document and from a document with the opposite label.
_HOST_LINES, _GUEST_LINES = 8, 2


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    sample_documents: int = 5000,
    sample_lines: int = 64,
    penalty: float = 0.1,
) -> ChainCRF:
    """Fit a CRF on the documents whose `quality` in `labels` is 0 or 1. Lines inherit their document's label.

    Training uses a bounded sample: up to `sample_documents` documents selected by hash, and at most `sample_lines`
    consecutive lines from each. So that the CRF learns label transitions within a text, the sample is augmented
    with chains that have one or two lines of the opposite label spliced in.

    Other label values, null labels, null ids and documents with conflicting labels are ignored.
    With no labels, the model scores everything 0.5.
    """
    valid_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .filter("label IN (0, 1)")
    )
    matched_labels = valid_labels.join(
        documents.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sample = F.broadcast(
        matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_documents)
    )
    texts = (
        documents.select("doc_id", to_utf8("text").alias("text"))
        .join(sample, "doc_id")
        .select("label", "text")
    )
    schema = "draw long, label double, measures array<float>"
    chains = map_batches(texts, partial(_sample_training_chains, sample_lines), schema)
    # Deduplicate identical texts, and reapply the limit because duplicate ids can fan out in the join.
    train_table = (
        chains.distinct().orderBy("draw", "label").limit(sample_documents).toArrow()
    )

    num_metrics = _compute_line_metrics([b""])[0].shape[1]
    excerpts = [
        row.values.to_numpy().reshape(-1, num_metrics)
        for row in train_table["measures"]
    ]
    originals = [
        (lines, np.full(len(lines), label))
        for lines, label in zip(excerpts, train_table["label"].to_pylist())
    ]
    examples = originals + _augment_by_splicing(originals)
    lengths = np.array([len(lines) for lines, _ in examples], np.int64)
    metrics = np.vstack([np.empty((0, num_metrics)), *(lines for lines, _ in examples)])
    line_labels = np.concatenate([[], *(chain_labels for _, chain_labels in examples)])
    return ChainCRF.fit(
        _build_feature_matrix(metrics, lengths), lengths, line_labels, penalty
    )


def with_quality(documents: DataFrame, model: ChainCRF) -> DataFrame:
    """Add `line_scores`, each line's probability of being good, and `score`, their length-weighted mean.

    Scores depend only on `text`, which is never truncated. A line's length includes its line break, and null
    text is treated as one empty line. Existing `score` and `line_scores` columns are overwritten; other columns
    pass through. Empty input produces empty output. Time and memory are linear in the number of lines,
    regardless of how they are distributed across documents.
    """
    scored = documents.withColumn(
        "score", _quality_column(documents.sparkSession, model)
    )
    return scored.withColumns(
        {"line_scores": F.col("score.line_scores"), "score": F.col("score.score")}
    )


def drop_low_quality(
    documents: DataFrame, model: ChainCRF, min_score: float
) -> DataFrame:
    """Keep the rows whose `with_quality` score is at least `min_score`, leaving their columns unchanged."""
    return documents.filter(
        _quality_column(documents.sparkSession, model)["score"] >= min_score
    )


def extract_line_features(text: bytes) -> np.ndarray:
    """Return a feature matrix with one row per line of the text.

    Each row contains the metrics of the current, previous and next lines, first-line and last-line
    indicators, and a bias term.
    """
    lines = text.split(b"\n")
    return _build_feature_matrix(
        _compute_line_metrics(lines)[0], np.array([len(lines)])
    )


def _build_feature_matrix(metrics: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    is_first, is_last = (mask[:, None] for mask in _chain_boundary_masks(lengths))
    prev_metrics = np.roll(metrics, 1, axis=0) * ~is_first
    next_metrics = np.roll(metrics, -1, axis=0) * ~is_last
    return np.hstack(
        [metrics, prev_metrics, next_metrics, is_first, is_last, np.ones_like(is_last)]
    )


def _compute_unary_scores(
    weights: np.ndarray, texts: list[bytes], lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each line's unary score (the dot product of its features and `weights`) and code point count.

    Instead of its full metrics, each line retains only three values: its contributions to its own score and to
    the scores of the two adjacent lines.
    """
    lines = chain.from_iterable(text.split(b"\n") for text in texts)
    contributions = np.empty((3, lengths.sum()))
    code_points = np.empty(lengths.sum())
    for chunk_index, chunk in enumerate(batched(lines, _LINES_PER_CHUNK)):
        rows = slice(
            chunk_index * _LINES_PER_CHUNK, (chunk_index + 1) * _LINES_PER_CHUNK
        )
        metrics, code_points[rows] = _compute_line_metrics(chunk)
        contributions[:, rows] = weights[:-3].reshape(3, -1) @ metrics.T
    (scores, next_contrib, prev_contrib), (first_weight, last_weight, bias) = (
        contributions,
        weights[-3:],
    )
    is_first, is_last = _chain_boundary_masks(lengths)
    scores += np.where(is_first, first_weight, np.roll(next_contrib, 1))
    scores += np.where(is_last, last_weight, np.roll(prev_contrib, -1))
    return scores + bias, code_points


def _chain_boundary_masks(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return boolean masks marking the first and the last line of each text."""
    is_last = np.zeros(lengths.sum(), bool)
    is_last[np.cumsum(lengths) - 1] = True
    return np.roll(is_last, 1), is_last


def _compute_line_metrics(lines: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix with one row of metrics per line, and each line's code point count."""
    counts = np.array(list(map(cache(_compute_line_counts), lines)), np.float64).T
    (
        code_points,
        num_bytes,
        words,
        distinct_words,
        adjacent_repeats,
        starts_upper,
        ends_sentence,
        *class_counts,
    ) = counts
    metrics = [
        np.log1p(num_bytes) / 4,
        np.log1p(num_bytes / (words + 1)) / 2,
        (words - distinct_words) / (words + 1),
        adjacent_repeats / (words + 1),
        starts_upper,
        ends_sentence,
        *(np.sqrt(class_count / (num_bytes + 8)) for class_count in class_counts),
    ]
    return np.column_stack(metrics), code_points


def _compute_line_counts(line: bytes) -> tuple[int, ...]:
    words = line.split()
    class_ids = line.translate(_BYTE_CLASS_TABLE)
    return (
        len(line.decode(errors="replace")),
        len(line),
        len(words),
        len(set(words)),
        sum(map(eq, words, words[1:])),
        line.lstrip()[:1].isupper(),
        line.rstrip().endswith((b".", b"?", b"!")),
        *map(class_ids.count, range(len(_BYTE_CLASSES))),
    )


def _sample_training_chains(
    max_lines: int, labels: pa.Array, texts: pa.Array
) -> Columns:
    hashes, excerpts = [], []
    for text in texts.to_pylist():
        hashes.append(xxh3_64_intdigest(text) >> 1)
        lines = text.split(b"\n")
        start = hashes[-1] % max(len(lines) - max_lines + 1, 1)
        excerpts.append(
            _compute_line_metrics(lines[start : start + max_lines])[0]
            .astype(np.float32)
            .ravel()
        )
    return hashes, labels, excerpts


def _augment_by_splicing(
    chains: list[tuple[np.ndarray, np.ndarray]],
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Generate synthetic chains by inserting a few lines of the opposite label at a random position.

    Returns two chains, one based on each label, for every chain in the minority class.
    """
    rng, spliced = np.random.default_rng(0), []
    bad, good = (
        [lines for lines, labels in chains if labels[0] == label] for label in (0, 1)
    )
    for pair in zip(bad, good, strict=False):
        for label in (0, 1):
            base = pair[label][:_HOST_LINES]
            donor = pair[1 - label]
            donor = donor[rng.integers(len(donor)) :][: rng.integers(_GUEST_LINES) + 1]
            idx = [rng.integers(len(base) + 1)] * len(donor)
            spliced.append(
                (
                    np.insert(base, idx, donor, axis=0),
                    np.insert(np.full(len(base), label), idx, 1 - label),
                )
            )
    return spliced


def _quality_column(spark: SparkSession, model: ChainCRF) -> Column:
    return map_to_struct(
        spark,
        partial(_score_batch, model),
        "score double, line_scores array<double>",
        to_utf8("text"),
    )


def _score_batch(model: ChainCRF, column: pa.Array) -> Columns:
    texts = column.to_pylist()
    lengths = np.array([text.count(b"\n") + 1 for text in texts])
    unary_scores, code_points = _compute_unary_scores(model.weights, texts, lengths)
    probs = model.marginals_from(unary_scores, lengths)
    weights = code_points + 1
    offsets = np.append(0, np.cumsum(lengths))
    scores = np.add.reduceat(probs * weights, offsets[:-1]) / np.add.reduceat(
        weights, offsets[:-1]
    )
    return scores, pa.ListArray.from_arrays(offsets.astype(np.int32), probs)
