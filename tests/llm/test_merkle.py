import hashlib
import re

import pytest
from pyspark.sql import functions as F

from course_audit.llm.merkle import (
    tree_similarity,
    locate_edits,
    locate_sentence_edits,
    build_merkle_tree,
    with_fingerprints,
)
from course_audit.operators.frames import create_small_df
from tests.llm.support import documents, with_conflicting_columns
from tests.support import to_multiset, get_physical_plan, rows

LINES = [f"paragraph {n}" for n in range(50_000)]


def plain_root(text):
    def digest(*parts):
        return hashlib.sha256(":".join(parts).encode()).hexdigest()

    sections = [[]]
    for paragraph in (text or "").split("\n"):
        sentences = re.split("(?<=[.!?]) ", paragraph)
        sections[-1].append(
            digest(
                "paragraph", *(digest("sentence", sentence) for sentence in sentences)
            )
        )
        if not paragraph or sections[-1][-1][0] in "01":
            sections.append([])
    return digest(
        "root",
        *(
            digest("section", *paragraph_hashes)
            for paragraph_hashes in sections
            if paragraph_hashes
        ),
    )


def test_root_hashes_match_reference_and_differ_for_distinct_texts(spark):
    texts = [
        "",
        "\n",
        "\n\n",
        "a",
        "a\n",
        "a\nb",
        "b\na",
        "a\n\nb",
        "a:b",
        "é📚",
        "\n".join(LINES),
    ]
    texts += [
        " ",
        "a.",
        "a. ",
        "a.b",
        "a. b",
        "a.  b",
        "a.\nb",
        "a! b? c",
        ". ".join(LINES),
    ]
    records = [*enumerate(texts), (None, "a"), (3, "a"), (20, None)]
    fingerprinted_df = with_fingerprints(
        with_conflicting_columns(documents(spark, records), "tree", "fingerprint")
    )
    assert to_multiset(fingerprinted_df.select("doc_id", "fingerprint")) == to_multiset(
        (doc_id, plain_root(text)) for doc_id, text in records
    )
    assert len(set(map(plain_root, texts))) == len(texts)


def test_tree_similarity(spark):
    cases = [
        (None, "", 1.0),
        ("abc\nde", "abc\nde", 1.0),
        ("abc\nde", "de\nabc", 14 / 15),
        ("abc\nde", "abc\nxyzw", 8 / 17),
        ("abc", "", 0.0),
        ("ab. de", "ab. xyzw", 8 / 17),
        ("\n".join(LINES[10_000:30_000]), "\n".join(LINES[20_000:40_000]), 0.5),
    ]
    pairs_df = create_small_df(
        spark, cases, "one string, other string, expected double"
    )
    for actual, expected in rows(
        pairs_df.select(
            tree_similarity(build_merkle_tree("one"), build_merkle_tree("other")),
            "expected",
        )
    ):
        assert actual == pytest.approx(expected, abs=1e-5)


def test_locates_added_and_removed_paragraphs(spark):
    old_lines = LINES[:200]
    new_lines = ["inserted", *old_lines[:120], "changed", *old_lines[121:]]
    records = [
        (1, "\n".join(old_lines)),
        (2, "a\nb"),
        (3, "gone"),
        (None, "x"),
        (4, None),
    ]
    before_df = with_fingerprints(documents(spark, records))
    after_df = with_fingerprints(
        documents(
            spark,
            [(1, "\n".join(new_lines)), (2, "b\na"), (2, "b\na"), (None, "x"), (4, "")],
        )
    )
    assert to_multiset(
        locate_edits(before_df, after_df).drop("section")
    ) == to_multiset(
        [
            (1, "added", 0, 8),
            (1, "removed", 120, 13),
            (1, "added", 121, 7),
            (3, "removed", 0, 4),
        ]
    )
    section_hashes = [
        set(df.filter("doc_id = 1").select("tree.sections.digest").first()[0])
        for df in (before_df, after_df)
    ]
    assert (
        len(section_hashes[0]) > 15 and len(section_hashes[0] - section_hashes[1]) <= 3
    )


def test_edits_in_long_paragraph_affect_only_changed_sentences(spark):
    old_text = ". ".join(LINES[:200])
    new_text = ". ".join(["inserted", *LINES[:120], "changed", *LINES[121:200]])
    pair_df = create_small_df(spark, [(old_text, new_text)], "one string, other string")
    assert (
        0.99
        < pair_df.select(
            tree_similarity(build_merkle_tree("one"), build_merkle_tree("other"))
        ).first()[0]
        < 1
    )

    before_df, after_df = (
        with_fingerprints(documents(spark, [(1, f"title\n{text}")]))
        for text in (old_text, new_text)
    )
    assert to_multiset(
        locate_sentence_edits(before_df, after_df).drop("section")
    ) == to_multiset(
        [(1, "added", 1, 0, 9), (1, "removed", 1, 120, 14), (1, "added", 1, 121, 8)]
    )


def test_plan_has_no_python_udfs(spark):
    plan = get_physical_plan(
        with_fingerprints(
            spark.range(3).select(F.col("id").cast("string").alias("text"))
        )
    )
    assert "Python" not in plan and "Arrow" not in plan


def test_empty_table(spark):
    empty_df = with_fingerprints(documents(spark, []))
    assert (
        rows(empty_df)
        == rows(locate_edits(empty_df, empty_df))
        == rows(locate_sentence_edits(empty_df, empty_df))
        == []
    )
