import os
import random
import zlib
from collections import Counter
from itertools import permutations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from course_audit.llm.packing import (
    best_fit_decreasing,
    bin_count_lower_bound,
    pack_pieces,
    assemble_sequences,
    with_positions,
)
from course_audit.llm.queries import packed_documents, build_packing_plan, read_table
from course_audit.llm.tokens import TOKEN_DTYPE, Encoder, tokenize_into_pieces
from course_audit.operators.frames import create_small_df
from tests.llm.support import documents, with_conflicting_columns
from tests.support import to_multiset, rows

FRAGMENTS = ["It", "'s", "ΟΣ", "12", "<|endoftext|>", *"'İe\u0301!📚 \n\t\xa0\x1c\x00"]


def get_tokenizer_path(name="word_bpe_49k.json"):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def reference_pieces(data, max_tokens):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    for doc_id, text in data:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1],
            TOKEN_DTYPE,
        )
        for piece, start in enumerate(range(0, len(ids), max_tokens)):
            yield doc_id, piece, start, len(ids[start : start + max_tokens]), ids[
                start : start + max_tokens
            ].tobytes()


def sequence_lengths(packed_df, capacity):
    """Return the token count per sequence, asserting that pieces are contiguous and fit within the capacity."""
    token_counts = Counter()
    for sequence_id, offset, length in sorted(
        rows(packed_df.selectExpr("sequence_id", "offset", "greatest(length, 0)"))
    ):
        assert offset == token_counts[sequence_id] and offset + length <= capacity
        token_counts[sequence_id] += length
    return token_counts


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_full_text_tokenization(name):
    rng = random.Random(13)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    encoder = Encoder(tokenizer.to_str(), cache_bytes=20_000)
    for _ in range(30):
        lengths = rng.choices(range(26), k=rng.randint(1, 60))
        texts = ["".join(rng.choices(FRAGMENTS, k=length)) for length in lengths]
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            ids.tolist()
            for ids in encoder.encode(pa.array(["not in the slice", *texts])[1:])
        ] == expected


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=7))
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(lengths):
    def count_next_fit_bins(order):
        num_bins, remaining = 0, 0
        for length in order:
            num_bins, remaining = (
                (num_bins, remaining - length)
                if length <= remaining
                else (num_bins + 1, 20 - length)
            )
        return num_bins

    bins = best_fit_decreasing(np.array(lengths), 20)
    assert np.bincount(bins, lengths).max() <= 20
    optimum = min(map(count_next_fit_bins, permutations(lengths)))
    assert (
        sum(lengths) / 20
        <= bin_count_lower_bound(np.array(lengths), 20)
        <= optimum
        <= bins.max() + 1
    )


def test_dual_feasible_bound_is_tighter_than_total_length_bound():
    assert bin_count_lower_bound(np.array([35] * 30), 100) == 15
    assert bin_count_lower_bound(np.array([85] * 10 + [16] * 12), 100) == 12


def test_assigns_items_by_best_fit_not_first_fit():
    assert best_fit_decreasing(np.array([1, 14, 9, 9]), 20).tolist() == [1, 0, 1, 1]


def test_exchanges_reduce_padding(spark):
    rng = random.Random(14)
    pieces_df = create_small_df(
        spark, [(rng.randint(1, 1000),) for _ in range(3000)], "length long"
    )
    baseline_df, exchanged_df = (
        pack_pieces(pieces_df, 1000, partition_pieces=100, exchanges=count)
        for count in (0, 3)
    )
    assert len(sequence_lengths(exchanged_df, 1000)) < len(
        sequence_lengths(baseline_df, 1000)
    )
    assert (
        exchanged_df.filter("gap = 0").count()
        > baseline_df.filter("gap = 0").count()
        > 0
    )
    assert to_multiset(exchanged_df.select("length")) == to_multiset(pieces_df)


def test_packing_preserves_locality_and_separates_duplicate_keys(spark):
    ids_df = (
        spark.range(1200, numPartitions=7)
        .filter("id < 300 OR id % 3 > 0")
        .orderBy("id")
    )
    pieces_df = with_positions(
        ids_df.selectExpr("id", "id DIV 2 AS key", "1 + id * 7 % 30 AS length")
    )
    assert [row.id for row in pieces_df.orderBy("position").collect()] == [
        row.id for row in ids_df.collect()
    ]
    packed_df = pack_pieces(
        pieces_df, 100, partition_pieces=90, exchanges=0, along="position", apart="key"
    )
    assert len(sequence_lengths(packed_df, 100)) < 160
    sequences_df = packed_df.groupBy("sequence_id").agg(
        F.count_distinct(F.expr("position DIV 90")), F.collect_list("key")
    )
    assert all(
        num_ranges == 1 and len(set(keys)) == len(keys)
        for _, num_ranges, keys in rows(sequences_df)
    )


def test_edge_case_lengths(spark):
    pieces_df = with_conflicting_columns(
        create_small_df(spark, zip([None, 0, -1, 5, 5, 10]), "length int"),
        "item",
        "offset",
        "row",
    )
    packed_df = pack_pieces(pieces_df, 10)
    assert packed_df.count() == 6 and list(
        sequence_lengths(packed_df, 10).values()
    ) == [10, 10]
    with pytest.raises(Exception, match="exceeds the capacity"):
        pack_pieces(pieces_df, 9)


def test_edge_case_rows_round_trip_through_sequences(spark):
    data = [(1, None), (2, ""), (None, "no id"), (3, "a " * 63), (3, "a " * 63)]
    data += [(4, "a " * 64), (5, "long text " * 40_000)]
    pieces_df = tokenize_into_pieces(
        with_conflicting_columns(documents(spark, data), "piece", "ids"),
        get_tokenizer_path(),
        64,
        end_id=1,
    )
    expected = list(reference_pieces(data, 64))
    assert to_multiset(pieces_df) == to_multiset(expected)
    unpacked = [
        (doc_id, ids.tobytes())
        for row in assemble_sequences(pack_pieces(pieces_df, 64)).collect()
        for doc_id, ids in zip(
            row.doc_ids,
            np.split(np.frombuffer(row.ids, TOKEN_DTYPE), row.offsets[1:]),
            strict=True,
        )
    ]
    assert to_multiset(unpacked) == to_multiset(
        (piece[0], piece[-1]) for piece in expected
    )


def test_corpus_packing_is_lossless_and_near_optimal(spark, data_dir):
    packed_df = packed_documents(spark, data_dir / "sf0.01")
    data = rows(
        read_table(spark, data_dir / "sf0.01", "documents").select("doc_id", "text")
    )
    expected = [
        (*piece[:-1], zlib.crc32(piece[-1])) for piece in reference_pieces(data, 4096)
    ]
    assert to_multiset(
        packed_df.select("doc_id", "piece", "start", "length", "ids_crc32")
    ) == to_multiset(expected)
    token_counts = sequence_lengths(packed_df, 4096)
    assert len(token_counts) <= token_counts.total() / 4096 + 2


def test_empty_table(spark):
    assert rows(build_packing_plan(documents(spark, []))) == []
