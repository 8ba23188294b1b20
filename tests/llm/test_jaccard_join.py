import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from course_audit.llm.hashing import build_shingle_sets
from course_audit.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from course_audit.llm.partenum import PartEnum, SimilarityVerifier
from tests.llm.support import (
    ascii_lower,
    documents,
    random_words,
    with_conflicting_columns,
    split_words,
)
from tests.support import to_multiset, rows


def shingles(text, width):
    words = split_words(ascii_lower(text or ""))
    return (
        {tuple(words[n : n + width]) for n in range(max(len(words) - width + 1, 1))}
        if words
        else set()
    )


def brute_force_links(records, width, threshold):
    shingle_sets = [(doc_id, shingles(text, width)) for doc_id, text in sorted(records)]
    candidates = (
        (left_id, right_id, len(left & right), len(left | right))
        for (left_id, left), (right_id, right) in combinations(shingle_sets, 2)
    )
    return [
        link
        for link in candidates
        if link[2] and link[2] >= Fraction(str(threshold)) * link[3]
    ]


def brute_force_components(records, width, threshold):
    component_ids = {doc_id: doc_id for doc_id, _ in records}
    for left_id, right_id, *_ in brute_force_links(records, width, threshold):
        low, high = sorted((component_ids[left_id], component_ids[right_id]))
        component_ids = {
            doc_id: low if current == high else current
            for doc_id, current in component_ids.items()
        }
    return [
        (doc_id, len(shingles(text, width)), component_ids[doc_id])
        for doc_id, text in records
    ]


@pytest.fixture(scope="module")
def corpus():
    """Build near-duplicates around the threshold, a chain of successive edits, and texts sharing a long passage."""
    generator = random.Random(1)

    def apply_random_edits(words, n_edits):
        words = list(words)
        for _ in range(n_edits):
            position = generator.randrange(len(words) + 1)
            words[position : position + generator.randint(0, 2)] = random_words(
                generator, generator.randint(0, 2)
            )
        return words

    originals = [random_words(generator, size) for size in (2, 6, 12, 30, 60, 120, 400)]
    texts = [
        apply_random_edits(words, generator.randint(0, 1 + len(words) // 25))
        for words in originals
        for _ in range(16)
    ]
    texts.append(random_words(generator, 100))
    texts.extend(apply_random_edits(texts[-1], 1) for _ in range(30))
    passage = random_words(generator, 90)
    texts += [
        passage + random_words(generator, generator.randint(4, 40)) for _ in range(50)
    ]
    generator.shuffle(texts)
    return [(7 * n - 100, " ".join(words)) for n, words in enumerate(texts)]


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("aAbé\x00\xa0 \n\x0b", max_size=60), min_size=1, max_size=4),
    st.integers(1, 5),
)
def test_shingle_hashes_preserve_set_and_intersection_sizes(texts, width):
    hash_sets = build_shingle_sets([text.encode() for text in texts], width)
    for text, hashes in zip(texts, hash_sets, strict=True):
        assert len(hashes) == len(shingles(text, width))
        assert len(np.intersect1d(hashes, hash_sets[0])) == len(
            shingles(text, width) & shingles(texts[0], width)
        )


def test_word_hash_depends_on_every_byte():
    words = {
        b"a" * prefix_len + b"b" + b"a" * suffix_len
        for prefix_len in range(40)
        for suffix_len in range(40)
    }
    assert len(build_shingle_sets([b" ".join(words)], 1)[0]) == len(words)


@pytest.mark.parametrize("threshold", [0.3, 0.8, 0.85, 1.0])
def test_sets_at_threshold_share_a_signature(threshold):
    scheme = PartEnum(threshold)
    generator = np.random.default_rng(2)
    for union_size in [*range(1, 400), 5000, 60_000]:
        n_differences = int(union_size * (1 - Fraction(str(threshold))))
        for n_left_only in {
            0,
            n_differences // 2,
            generator.integers(n_differences + 1),
        }:
            elements = generator.integers(2**64, size=union_size, dtype=np.uint64)
            left = np.sort(elements[: union_size - n_differences + n_left_only])
            right = np.sort(elements[n_left_only:])
            assert np.isin(scheme.signatures(left), scheme.signatures(right)).any()
            assert list(SimilarityVerifier(scheme, [left, right]).links()) == [
                (0, 1, union_size - n_differences, union_size)
            ]


def test_sets_with_evenly_spread_differences_share_a_signature():
    scheme = PartEnum(0.8)
    for union_size in range(5, 1500, 5):
        elements = np.arange(1, union_size + 1, dtype=np.uint64) * (
            2**64 // (union_size + 1)
        )
        left = np.delete(elements, np.s_[0::10])
        right = np.delete(elements, np.s_[5::10])
        assert np.isin(scheme.signatures(left), scheme.signatures(right)).any()


def test_unrelated_sets_share_no_signature():
    scheme = PartEnum(0.8)
    generator = np.random.default_rng(3)
    sets = (
        np.sort(generator.integers(2**64, size=size, dtype=np.uint64))
        for size in range(1, 600)
    )
    signatures = np.concatenate([scheme.signatures(elements) for elements in sets])
    assert len(np.unique(signatures)) == len(signatures)


@pytest.mark.parametrize(
    ("width", "threshold", "tile_bytes"), [(4, 0.85, 2**23), (5, 0.8, 4000)]
)
def test_components_and_links_match_brute_force(
    spark, corpus, width, threshold, tile_bytes
):
    join = JaccardJoin(documents(spark, corpus), width, threshold, tile_bytes)
    assert to_multiset(join.components()) == to_multiset(
        brute_force_components(corpus, width, threshold)
    )
    representatives = {representative for _, _, representative in rows(join.membership)}
    distinct_records = [row for row in corpus if row[0] in representatives]
    assert to_multiset(join.links()) == to_multiset(
        brute_force_links(distinct_records, width, threshold)
    )


@pytest.fixture
def verified(monkeypatch):
    """Record the number of texts per tile in each verification pass."""
    tile_counts = []
    original_verify = JaccardJoin._verify

    def verify_spy(self, tiles, *args):
        tile_counts.append(
            {tuple(tile): count for tile, count in rows(tiles.groupBy("tile").count())}
        )
        return original_verify(self, tiles, *args)

    monkeypatch.setattr(JaccardJoin, "_verify", verify_spy)
    return tile_counts


def test_near_duplicate_and_shared_passage_clusters_scale_linearly(spark, verified):
    generator = random.Random(4)
    original = random_words(generator, 150)
    passage = random_words(generator, 150)
    texts = [original + [f"end{n}"] for n in range(600)] + [
        passage + random_words(generator, 45) for _ in range(600)
    ]
    components_df = JaccardJoin(
        documents(spark, enumerate(map(" ".join, texts))), tile_bytes=60_000
    ).components()
    assert to_multiset(components_df.drop("n_shingles")) == to_multiset(
        (n, n if n >= 600 else 0) for n in range(1200)
    )
    first_pass, final_pass = verified
    assert max(first_pass.values()) < 70 and not final_pass


def make_templated_texts(count):
    """Return a template and texts that append 20 words to it, so each is similar to it but not to the others."""
    generator = random.Random(5)
    template = random_words(generator, 150)
    return " ".join(template), [
        " ".join(template + random_words(generator, 20)) for _ in range(count)
    ]


def test_templated_texts_with_short_suffixes_scale_linearly(spark, verified):
    for count in (500, 2000):
        components_df = JaccardJoin(
            documents(spark, enumerate(make_templated_texts(count)[1])),
            4,
            0.85,
            tile_bytes=60_000,
        ).components()
        assert components_df.filter("component_id = doc_id").count() == count
    small_first, small_final, large_first, large_final = (
        sum(tiles.values()) for tiles in verified
    )
    assert (
        large_first < 5 * small_first
        and large_first <= 2 * 2000
        and small_final == large_final == 0
    )


def test_verifier_skips_texts_that_only_share_a_template(monkeypatch):
    monkeypatch.delattr(SimilarityVerifier, "_partners")
    verifier = SimilarityVerifier(
        PartEnum(0.85),
        build_shingle_sets([text.encode() for text in make_templated_texts(50)[1]], 4),
    )
    assert list(verifier.ties()) == list(verifier.links()) == []


def test_templated_texts_are_compared_once_to_template_and_not_to_each_other(
    spark, verified
):
    template, texts = make_templated_texts(1000)
    components_df = JaccardJoin(
        documents(spark, enumerate([*texts, template])), 4, 0.85, tile_bytes=60_000
    ).components()
    assert rows(components_df.groupBy("component_id").count()) == [(0, 1001)]
    first_pass, final_pass = verified
    assert (
        len({tile[0] for tile in first_pass})
        == len({tile[0] for tile in final_pass})
        == 1
    )
    assert sum(final_pass.values()) < 1100


def test_edge_cases(spark):
    long_text = " ".join(f"w{n}" for n in range(200_000))
    records = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "a B"),
        (5, " A\tb "),
        (5, " A\tb "),
        (None, "a b"),
        (6, "b a"),
    ]
    records += [
        (7, long_text),
        (8, long_text + " end"),
        (9, long_text[: len(long_text) // 2]),
        (10, "b a"),
        (10, "É"),
        (11, "É"),
        (12, "é"),
    ]
    df = with_conflicting_columns(
        documents(spark, records), "pivot", "component_id", "n_shingles", "weight"
    )
    expected = [
        (1, 0, 1),
        (2, 0, 2),
        (3, 0, 3),
        (4, 1, 4),
        (5, 1, 4),
        (5, 1, 4),
        (None, 1, None),
        (6, 1, 6),
    ]
    expected += [
        (7, 199_996, 7),
        (8, 199_997, 7),
        (9, len(shingles(records[10][1], 5)), 9),
    ]
    expected += [(10, 1, 6), (10, 1, 6), (11, 1, 6), (12, 1, 12)]
    assert to_multiset(JaccardJoin(df).components()) == to_multiset(expected)
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert to_multiset(deduplicated_df.select("doc_id")) == to_multiset(
        zip([1, 2, 3, 4, None, 6, 7, 9, 12])
    )


def test_empty_table(spark):
    assert rows(JaccardJoin(documents(spark, [])).components()) == []
