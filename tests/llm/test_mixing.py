import math
import random
from collections import Counter, defaultdict
from itertools import accumulate, cycle

import pytest
from pyspark.sql import functions as F

from course_audit.llm.mixing import (
    mix_blocks,
    build_mixed_corpus,
    build_slot_schedule,
    allocate_source_targets,
)
from course_audit.llm.queries import compute_mix_allocation, read_table, source_mix
from course_audit.operators.frames import create_small_df
from tests.llm.support import with_conflicting_columns, split_words
from tests.support import to_multiset, rows

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


def test_allocation_redistributes_excess_from_capped_sources():
    available = {"a": 10, "b": 55, "c": 1000, None: 1000, "d": 0, "e": 9}
    weights = {"a": 5, "b": 2, "c": 1, None: 2, "d": 1}
    assert allocate_source_targets(available, weights, 430, 2) == {
        "a": 20,
        "b": 110,
        "c": 100,
        None: 200,
        "d": 0,
        "e": 0,
    }
    assert allocate_source_targets({"a": 10}, {"a": 1}, 100, 1.5) == {"a": 15}


@pytest.mark.parametrize("blocks", [[], [1], [3, 1, 4], [500, 1, 0, 200, 77]])
def test_slot_schedule_matches_bit_reversal_reference(spark, blocks):
    bits = max(sum(blocks) - 1, 0).bit_length()
    ends = list(accumulate(blocks))
    ranks = Counter()
    expected = []
    for slot in range(2**bits):
        if (point := int(f"{slot:0{bits}b}"[::-1], 2)) < sum(blocks):
            stream = sum(end <= point for end in ends)
            expected.append((len(expected), stream, ranks[stream]))
            ranks[stream] += 1
            assert all(
                abs(ranks[n] - len(expected) * count / sum(blocks)) < 4
                for n, count in enumerate(blocks)
            )
    assert sorted(rows(build_slot_schedule(spark, blocks))) == expected


def reference_targets(available):
    weights, capped = dict(zip(sorted(available), cycle([5, 2, 1]))), set()
    while True:
        remaining = 1.5 * available.total() - sum(
            2 * available[source] for source in capped
        )
        share = remaining / sum(
            weight for source, weight in weights.items() if source not in capped
        )
        over_cap = {
            source
            for source in weights
            if share * weights[source] > 2 * available[source]
        }
        if over_cap <= capped:
            return {
                source: min(share * weights[source], 2.0 * available[source])
                for source in weights
            }
        capped |= over_cap


def test_source_mix_matches_reference(spark, data_dir):
    corpus_df = read_table(spark, data_dir / "sf0.01", "documents")
    epoch_hashes = F.array(
        *(F.xxhash64(F.lit(0), F.lit(epoch), "doc_id") for epoch in range(2))
    )
    data = [
        (*row[:3], len(split_words(row[3])))
        for row in rows(corpus_df.select("doc_id", "source", epoch_hashes, "text"))
    ]
    available = sum((Counter({source: size}) for _, source, _, size in data), Counter())
    targets = reference_targets(available)
    schedule = rows(
        build_slot_schedule(
            spark, [math.ceil(round(target) / 2048) for target in targets.values()]
        )
    )
    positions = {(stream, block): position for position, stream, block in schedule}
    assert sorted(positions.values()) == list(range(len(positions)))

    sampled_tokens, first_positions = Counter(), {}
    for stream, (source, target) in enumerate(targets.items()):
        num_buckets, offset = math.isqrt(available[source] // 100) + 1, 0
        source_docs = [
            (hashes, doc_id, size)
            for doc_id, name, hashes, size in data
            if name == source and size
        ]
        copies = [
            (epoch, h % num_buckets, h, *doc)
            for hashes, *doc in source_docs
            for epoch, h in enumerate(hashes)
        ]
        for *_, doc_id, size in sorted(copies):
            if offset < round(target):
                first_positions.setdefault(doc_id, positions[stream, offset // 2048])
                sampled_tokens[doc_id] += min(size, round(target) - offset)
            offset += size
    assert to_multiset(source_mix(spark, data_dir / "sf0.01")) == to_multiset(
        (
            doc_id,
            size,
            available[source],
            targets[source],
            sampled_tokens[doc_id],
            first_positions.get(doc_id),
        )
        for doc_id, source, _, size in data
    )


def test_blocks_are_full_meet_targets_and_are_deterministic_per_seed(spark):
    rng = random.Random(7)
    data = [
        (n, rng.choice(["hot", "hot", "rare", None, "unused"]), rng.randrange(90))
        for n in range(600)
    ]
    sizes_df = create_small_df(spark, data, "doc_id long, source string, size long")
    targets = {"hot": 3000.4, "rare": 9000, None: 1}
    spans = sorted(mix_blocks(sizes_df, targets, block_tokens=64).collect())
    tokens_by_block = Counter()
    tokens_by_source = Counter()
    tokens_read = defaultdict(int)
    for span in spans:
        assert (span.offset, span.start) == (
            tokens_by_block[span.position],
            tokens_read[span.doc_id, span.epoch],
        )
        tokens_by_block[span.position] += span.length
        tokens_by_source[span.source] += span.length
        tokens_read[span.doc_id, span.epoch] += span.length
    assert tokens_by_source == {"hot": 3000, "rare": 9000, None: 1}
    assert list(tokens_by_block) == list(range(len(tokens_by_block)))
    assert sorted(tokens_by_block.values()) == sorted(
        [1, 3000 % 64, 9000 % 64] + [64] * (len(tokens_by_block) - 3)
    )
    assert (
        sum(tokens != data[doc_id][2] for (doc_id, _), tokens in tokens_read.items())
        <= 3
    )
    assert (
        sorted(mix_blocks(sizes_df.repartition(3), targets, block_tokens=64).collect())
        == spans
    )
    assert (
        sorted(mix_blocks(sizes_df, targets, block_tokens=64, seed=1).collect())
        != spans
    )


def test_edge_case_rows(spark):
    long_text = " one\ttwo\n" * 100_000
    data = [
        (1, long_text, "b"),
        (2, None, "a"),
        (3, " ", "b"),
        (4, "x y", None),
        (4, "x y", None),
        (None, "z", "b"),
    ]
    data += [(5, "p q r", "B"), (5, "p", "b")]
    df = with_conflicting_columns(
        create_small_df(spark, data, DOCUMENTS_SCHEMA), "size", "taken", "row", "name"
    )
    allocation_df = compute_mix_allocation(df)
    remaining = 1.5 * 200_005 - 10
    assert to_multiset(allocation_df.drop("positions")) == to_multiset(
        [
            (1, 200_000, 200_000, remaining, round(remaining)),
            (2, 0, 0, 0.0, 0),
            (3, 0, 200_000, remaining, 0),
        ]
        + [(4, 2, 2, 4.0, 4), (5, 3, 3, 6.0, 6)]
    )
    mixed_df = build_mixed_corpus(df, allocation_df)
    assert mixed_df.columns == df.columns
    actual = sorted(rows(mixed_df.select("doc_id", "text")))
    assert actual == [
        (1, long_text),
        (4, "x y"),
        (4, "x y"),
        (5, "p q r"),
        (5, "p q r"),
    ]


def test_partial_copies_are_rounded_to_whole_documents(spark):
    copies = {0: 0, 1: 0, 2: 1, 3: 1, 4: 1, 5: 1, 6: 2, 7: 2, 8: 2}
    df = create_small_df(
        spark, [(taken, " w x y z ", "a") for taken in copies], DOCUMENTS_SCHEMA
    )
    allocation = [
        (taken, 4, taken, [10 - taken, 20 + taken][: math.ceil(taken / 4)])
        for taken in copies
    ]
    allocation_df = create_small_df(
        spark, allocation, "doc_id long, size long, taken long, positions array<long>"
    )
    mixed_df = build_mixed_corpus(df, allocation_df)
    assert to_multiset(mixed_df) == to_multiset(
        (taken, " w x y z ", "a")
        for taken, count in copies.items()
        for _ in range(count)
    )
    assert [row.doc_id for row in mixed_df.collect()] == [8, 7, 6, 5, 4, 3, 2, 6, 7, 8]


def test_empty_table(spark):
    assert (
        rows(compute_mix_allocation(create_small_df(spark, [], DOCUMENTS_SCHEMA))) == []
    )
