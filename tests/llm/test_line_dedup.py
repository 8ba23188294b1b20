import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from course_audit.llm.line_dedup import drop_repeated_lines, build_duplicate_filter
from course_audit.operators.frames import create_small_df
from tests.llm.support import (
    ascii_lower,
    documents,
    random_words,
    with_conflicting_columns,
)
from tests.support import to_multiset, rows


def brute_force_line_dedup(records, min_length, min_documents, select_doc_id):
    def normalize(line):
        return ascii_lower(line.strip(" \t\n\v\f\r"))

    def should_keep(line_key, doc_id):
        ids = doc_ids_by_line[line_key]
        return (
            len(line_key) < min_length
            or len(ids) < min_documents
            or select_doc_id(ids) == doc_id
        )

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in records:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    for doc_id, text in records:
        lines = (text or "").split("\n")
        kept_lines = [line for line in lines if should_keep(normalize(line), doc_id)]
        yield doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines)


@pytest.mark.parametrize(
    ("min_documents", "keepers", "filter_bytes"),
    [(2, (F.min, min), 2**20), (5, (F.max, max), 2**20), (3, (F.min, min), 8)],
)
def test_matches_brute_force_regardless_of_filter_saturation(
    spark, min_documents, keepers, filter_bytes
):
    generator = random.Random(5)
    line_pool = [
        " ".join(random_words(generator, generator.randint(0, 4))) for _ in range(300)
    ]
    formatters = [str, str.upper, " {}\r".format, "\xa0{}".format]

    def random_line():
        return generator.choice(formatters)(
            line_pool[int(len(line_pool) * generator.random() ** 3)]
        )

    records = [
        (n, "\n".join(random_line() for _ in range(generator.randint(0, 9))))
        for n in range(200)
    ]
    cleaned_df = drop_repeated_lines(
        documents(spark, records), 10, min_documents, keepers[0], filter_bytes
    )
    assert to_multiset(cleaned_df) == to_multiset(
        brute_force_line_dedup(records, 10, min_documents, keepers[1])
    )


def test_edge_cases(spark):
    long_text = "\n".join(f"line {n}" for n in range(100_000))
    records = [(1, "same\nsame"), (2, "SAME\nééé\n same"), (2, "SAME\nééé\n same")]
    records += [(None, "same\nonce"), (3, None), (4, "")]
    records += [
        (5, "once\nééé"),
        (5, "once\nééé"),
        (6, long_text + "\nsame"),
        (7, "same"),
    ]
    df = with_conflicting_columns(
        documents(spark, records), "row", "key", "lost_keys", "n_lines"
    )
    cleaned_df = drop_repeated_lines(df, min_length=4)
    assert cleaned_df.columns == [*df.columns, "n_dropped"]
    assert to_multiset(
        cleaned_df.select("doc_id", "text", "n_lines", "n_dropped")
    ) == to_multiset(
        [
            (1, "same\nsame", 2, 0),
            (2, "ééé", 3, 2),
            (2, "ééé", 3, 2),
            (None, "same\nonce", 2, 0),
            (3, "", 1, 0),
        ]
        + [
            (4, "", 1, 0),
            (5, "once\nééé", 2, 0),
            (5, "once\nééé", 2, 0),
            (6, long_text, 100_001, 1),
            (7, "", 1, 1),
        ]
    )


def test_duplicate_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes = np.random.default_rng(6).integers(-(2**63), 2**63 - 1, size=200_000)
    hashes_df = create_small_df(
        spark, zip([*hashes.tolist(), *hashes[:20_000].tolist()]), "hash long"
    )
    is_candidate = build_duplicate_filter(hashes_df, 2**20).holds(hashes)
    assert is_candidate[:20_000].all() and is_candidate[20_000:].mean() < 0.01
    assert build_duplicate_filter(hashes_df, 1000).words.nbytes <= 1000


def test_empty_table(spark):
    assert rows(drop_repeated_lines(documents(spark, []))) == []
