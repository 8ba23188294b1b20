import random
import time
import tracemalloc
import zlib
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from course_audit.llm import crf, quality
from course_audit.llm.crf import ChainCRF
from course_audit.llm.quality import (
    drop_low_quality,
    fit_quality_model,
    extract_line_features,
    with_quality,
)
from course_audit.llm.queries import train_quality_model, quality_scores, read_table
from course_audit.operators.frames import create_small_df
from tests.llm.support import documents, junk, prose, with_conflicting_columns
from tests.support import to_multiset, rows

LENGTHS = np.array([1, 5, 2])
FEATURES = np.random.default_rng(9).normal(size=(8, 3))
LABELS = np.array([1, 0, 0, 1, 1, 0, 1, 1])
CRF_MODEL = ChainCRF(np.array([0.5, -2.0, 1.0]), 0.8)


def make_labels_df(spark, data):
    return create_small_df(spark, data, "doc_id long, quality int")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(10)
    docs_df = documents(
        spark,
        [(n, (prose if n % 3 else junk)(rng, 1 + n % 5)) for n in range(150)]
        + [(1, None)],
    )
    labels = [(n, int(n % 3 > 0)) for n in range(150)] + [
        (None, 1),
        (4, None),
        (5, 0),
        (7, 1),
        (8, 3),
        (999, 0),
    ]
    return fit_quality_model(
        with_conflicting_columns(docs_df, "label", "quality"),
        make_labels_df(spark, labels),
        sample_lines=3,
    )


def test_marginals_and_loss_match_brute_force_enumeration():
    marginals, loss = [], 0
    for start, end in pairwise([0, *np.cumsum(LENGTHS)]):
        labellings = np.array(list(product((0, 1), repeat=end - start)))
        agreements = (labellings[:, 1:] == labellings[:, :-1]).sum(axis=1)
        weights = np.exp(
            labellings @ FEATURES[start:end] @ CRF_MODEL.weights
            + CRF_MODEL.coupling * agreements
        )
        marginals.extend(weights @ labellings / weights.sum())
        loss -= np.log(
            weights[(labellings == LABELS[start:end]).all(axis=1)].item()
            / weights.sum()
        )
    assert CRF_MODEL.marginals(FEATURES, LENGTHS) == pytest.approx(marginals)
    assert CRF_MODEL.loss(FEATURES, LENGTHS, LABELS)[0] == pytest.approx(loss)


def test_gradient_matches_finite_differences_and_fit_converges():
    loss, gradient = CRF_MODEL.loss(FEATURES, LENGTHS, LABELS)
    perturbed_models = [
        ChainCRF(CRF_MODEL.weights + step[:3], CRF_MODEL.coupling + step[3])
        for step in 1e-6 * np.eye(4)
    ]
    numerical_gradient = [
        (perturbed.loss(FEATURES, LENGTHS, LABELS)[0] - loss) / 1e-6
        for perturbed in perturbed_models
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-4)
    fitted = ChainCRF.fit(FEATURES, LENGTHS, LABELS, penalty=1)
    negative_penalty_gradient = -np.append(fitted.weights, fitted.coupling)
    assert fitted.loss(FEATURES, LENGTHS, LABELS)[1] == pytest.approx(
        negative_penalty_gradient, abs=0.02
    )


def test_document_score_is_length_weighted_mean_of_line_scores(spark, model):
    rng = random.Random(11)
    text = prose(rng, 6) + "\n" + junk(rng, 6)
    (scored,) = with_quality(documents(spark, [(1, text)]), model).collect()
    assert min(scored.line_scores[:5]) > 0.9 and max(scored.line_scores[7:]) < 0.1
    lengths = [len(line) + 1 for line in text.split("\n")]
    assert scored.score == pytest.approx(
        np.average(scored.line_scores, weights=lengths)
    )


def reference_marginals(model, text):
    """Compute per-line marginals for one document with the forward-backward algorithm."""
    potentials = [
        np.array([1, np.exp(logit)])
        for logit in extract_line_features(text.encode()) @ model.weights
    ]
    transition = np.exp(model.coupling * np.eye(2))

    def pass_messages(chain):
        message = np.ones(2)
        for potential in chain:
            yield message
            message = (message * potential) @ transition
            message /= message.sum()

    beliefs = (
        np.array([*pass_messages(potentials)])
        * potentials
        * [*pass_messages(potentials[::-1])][::-1]
    )
    return beliefs[:, 1] / beliefs.sum(axis=1)


def test_quality_scores_match_reference(spark, data_dir):
    docs_df, labels_df = (
        read_table(spark, data_dir / "sf0.001", table)
        for table in ("documents", "labels")
    )
    fitted = train_quality_model(docs_df, labels_df)
    expected = []
    for doc_id, text in rows(docs_df.select("doc_id", "text")):
        score = np.average(
            reference_marginals(fitted, text),
            weights=[len(line) + 1 for line in text.split("\n")],
        )
        expected.append(
            (
                doc_id,
                zlib.crc32(str(doc_id).encode()) % 5 == 0,
                score,
                int(score >= 0.3),
            )
        )
    assert to_multiset(quality_scores(spark, data_dir / "sf0.001")) == to_multiset(
        expected
    )


def test_chunking_does_not_change_scores(model, monkeypatch):
    monkeypatch.setattr(quality, "_LINES_PER_CHUNK", 7)
    monkeypatch.setattr(crf, "_ROWS_PER_SCAN", 5)
    rng = random.Random(16)
    texts = [
        "\n".join(rng.choice([prose, junk])(rng, 1) for _ in range(n))
        for n in (1, 30, 0, 4, 5, 1)
    ]
    _, line_scores = quality._score_batch(model, pa.array(texts, pa.binary()))
    for text, actual in zip(texts, line_scores.to_pylist(), strict=True):
        assert actual == pytest.approx(reference_marginals(model, text))


def test_scores_millions_of_short_lines_within_time_and_memory_limits(model):
    batch = pa.array([b"a\n" * 1_000_000] * 2)
    start = time.process_time()
    assert len(quality._score_batch(model, batch[:1])[1][0]) == 1_000_001
    assert time.process_time() - start < 10
    tracemalloc.start()
    quality._score_batch(model, batch)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 250e6


def test_flags_isolated_junk_line_but_not_adjacent_lines(spark, model):
    rng = random.Random(17)
    data = [
        (n, "\n".join([prose(rng, 4), junk(rng, 1), prose(rng, 4)])) for n in range(300)
    ]
    is_good = (
        np.array(
            [
                row.line_scores
                for row in with_quality(documents(spark, data), model).collect()
            ]
        )
        > 0.5
    )
    assert is_good[:, 4].mean() < 0.1 and np.delete(is_good, 4, axis=1).mean() > 0.99


def test_edge_case_rows(spark, model):
    rng = random.Random(12)
    good_text = prose(rng)
    noisy_text = prose(rng, 200) + "\n" + junk(rng, 5000)
    data = [
        (1, None),
        (2, ""),
        (None, good_text),
        (3, good_text),
        (3, good_text),
        (4, noisy_text),
    ]
    df = with_conflicting_columns(documents(spark, data), "score")
    null_score, empty_score, *good_scores, noisy_score = (
        row.score for row in with_quality(df, model).collect()
    )
    assert 0 <= null_score == pytest.approx(empty_score) and null_score <= 1
    assert (
        good_scores == pytest.approx(good_scores[:1] * 3)
        and good_scores[0] > 0.9
        and noisy_score < 0.1
    )
    filtered_df = drop_low_quality(df.filter("text != ''"), model, 0.3)
    assert rows(filtered_df) == [
        (doc_id, good_text, "extra", "extra") for doc_id in (None, 3, 3)
    ]


def test_accuracy_on_held_out_labels(spark, data_dir):
    scored_df = quality_scores(spark, data_dir / "sf0.1").join(
        read_table(spark, data_dir / "sf0.1", "labels"), "doc_id"
    )
    acceptance_rates = dict(
        rows(scored_df.filter("held_out").groupBy("quality").avg("predicted"))
    )
    assert acceptance_rates[1] > 0.99 and acceptance_rates[0] < 0.02


def test_held_out_labels_do_not_leak_into_training(spark, data_dir):
    docs_df, labels_df = (
        read_table(spark, data_dir / "sf0.001", table)
        for table in ("documents", "labels")
    )
    flipped_df = labels_df.withColumn(
        "quality", F.expr("if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality)")
    )
    assert train_quality_model(
        docs_df.repartition(3), flipped_df
    ).weights == pytest.approx(train_quality_model(docs_df, labels_df).weights)


def test_empty_tables(spark):
    untrained = fit_quality_model(documents(spark, []), make_labels_df(spark, []))
    assert rows(with_quality(documents(spark, []), untrained)) == []
    assert with_quality(
        documents(spark, [(1, "a\nb")]), untrained
    ).first().score == pytest.approx(0.5)
