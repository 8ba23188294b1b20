"""Test token alignment against a reference that encodes each full text and aligns per byte. Inline text is synthetic."""

import hashlib
import os
import random
import tracemalloc
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.normalizers import Lowercase

from course_audit.llm import alignment, tokenizer_pair
from course_audit.llm.alignment import TokenAlignment
from course_audit.llm.queries import ALIGNED_TOKENIZERS, aligned_tokens
from course_audit.llm.tokenizer_pair import (
    TokenizerPair,
    load_byte_level_vocabulary,
    load_sentencepiece_vocabulary,
)
from tests.llm.support import documents, prose, with_conflicting_columns
from tests.support import to_multiset, get_physical_plan, rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a ",
    "  two  spaces \n\n and\ttabs   too\r\n",
    "<|endoftext|> <s> </s> <unk> <0x41>",
    "naïve 東京 📚📚 é \x00",
    "a piece▁mark reads as a space",
    "it's 1234567 they'll",
    "it's 1234567 they'll",
    "x" * 20_000 + " " * 3000 + "y",
]


def files():
    return [
        os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ALIGNED_TOKENIZERS
    ]


@cache
def tokenizers():
    tokenizer_a = Tokenizer.from_file(files()[0])
    tokenizer_a.encode_special_tokens = True
    return tokenizer_a, SentencePieceProcessor(model_file=files()[1])


def make_tokenizer_pair():
    model_a, model_b = (Path(file).read_bytes() for file in files())
    return TokenizerPair(
        load_byte_level_vocabulary(model_a), load_sentencepiece_vocabulary(model_b)
    )


def reference_tokens(text):
    """Return a list of (token ID, end byte offset) tuples for each tokenizer."""
    tokenizer_a, tokenizer_b = tokenizers()
    if not text or "▁" in text:
        return [], []
    encoding = tokenizer_a.encode(" " + text, add_special_tokens=False)
    b_ids = tokenizer_b.encode(text)
    b_sizes = [
        (
            1
            if tokenizer_b.is_byte(token)
            else len(tokenizer_b.id_to_piece(token).replace("▁", " ").encode())
        )
        for token in b_ids
    ]
    return list(zip(encoding.ids, accumulate(map(len, encoding.tokens)))), list(
        zip(b_ids, accumulate(b_sizes))
    )


@cache
def plain_alignment(text):
    """Return the reference alignment: groups as (start, end, A IDs, B IDs) and links as (A ID, B ID)."""
    sides = reference_tokens(text)
    tokens_by_byte = [
        [
            token
            for (_, start), token in pairwise([(None, 0), *side])
            for _ in range(start, token[1])
        ]
        for side in sides
    ]
    boundaries = sorted(
        {0} | {end for _, end in sides[0]} & {end for _, end in sides[1]}
    )
    groups = [
        (
            start,
            end,
            *(
                [token for token, _ in dict.fromkeys(side[start:end])]
                for side in tokens_by_byte
            ),
        )
        for start, end in pairwise(boundaries)
    ]
    return groups, [(a[0], b[0]) for a, b in set(zip(*tokens_by_byte, strict=True))]


def reference_documents(records):
    aligned = [(doc_id, *plain_alignment(text)) for doc_id, text in records]
    counts = Counter(link for _, _, links in aligned for link in links)
    max_counts = Counter()
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    for doc_id, groups, links in aligned:
        sizes = (
            sum(len(group[2]) for group in groups),
            sum(len(group[3]) for group in groups),
            len(groups),
            len(links),
        )
        text = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group[2:]) for group in groups
        )
        n_best = sum(counts[link] == max_counts[link[1]] for link in links)
        yield doc_id, *sizes, n_best, sum(counts[link] for link in links), text


@pytest.fixture(scope="module")
def table():
    generator = random.Random(0)
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (None, prose(generator)),
        (3, prose(generator, lines=2000)),
    ]


@pytest.fixture(scope="module")
def pair():
    return make_tokenizer_pair()


def test_query_matches_reference(spark, data_dir):
    corpus = pq.read_table(data_dir / "sf0.001" / "documents.parquet").to_pylist()
    expected = reference_documents((row["doc_id"], row["text"]) for row in corpus)
    result_df = aligned_tokens(spark, data_dir / "sf0.001")
    assert (
        result_df.columns
        == "doc_id n_a n_b n_groups n_links n_best count_sum groups_sha256".split()
    )
    assert to_multiset(result_df) == to_multiset(
        (*row, text and hashlib.sha256(text.encode()).hexdigest())
        for *row, text in expected
    )
    assert "Exchange" not in get_physical_plan(result_df)


@pytest.mark.parametrize("broadcast_pairs", [0, 500, 10**6])
def test_edge_cases_match_reference_for_any_broadcast_limit(
    spark, table, broadcast_pairs
):
    df = with_conflicting_columns(
        documents(spark, table), "a", "row", "n_best", "groups"
    ).repartition(3)
    assert to_multiset(
        TokenAlignment(df, *files(), broadcast_pairs).documents()
    ) == to_multiset(reference_documents(table))


def test_groups_and_pair_counts(spark, table):
    aligned = [(doc_id, *plain_alignment(text)) for doc_id, text in table[:-1]]
    result = TokenAlignment(documents(spark, table[:-1]), *files())
    assert to_multiset(result.groups()) == to_multiset(
        (doc_id, *group) for doc_id, groups, _ in aligned for group in groups
    )
    counts = Counter(link for _, _, links in aligned for link in links)
    assert to_multiset(result.pair_counts()) == to_multiset(
        (
            a,
            b,
            count,
            all(
                count >= other_count
                for (_, other_b), other_count in counts.items()
                if other_b == b
            ),
        )
        for (a, b), count in counts.items()
    )


@pytest.mark.parametrize("texts", [[], [None], ["", "▁"]])
def test_corpus_without_tokens(spark, texts):
    result = TokenAlignment(documents(spark, enumerate(texts)), *files())
    assert to_multiset(result.documents()) == to_multiset(
        (doc_id, 0, 0, 0, 0, 0, 0, "") for doc_id in range(len(texts))
    )
    assert rows(result.groups()) == rows(result.pair_counts()) == []


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.text(
            st.sampled_from("    \n\r\t\x1c\x85  　▁'sa1.à…я📚")
            | st.characters(codec="utf-8")
        )
    )
)
def test_per_word_encoding_matches_full_text_encoding(pair, texts):
    encoded = pair.encode([text.encode() for text in texts])
    for side_index, (side, packed) in enumerate(zip(pair.sides, encoded, strict=True)):
        expected = [
            [token for token, _ in reference_tokens(text)[side_index]] for text in texts
        ]
        assert [np.frombuffer(ids, side.id_type).tolist() for ids in packed] == expected


def test_full_word_cache_does_not_affect_encoding(pair, monkeypatch):
    batches = [[prose(random.Random(seed % 3), 1).encode()] for seed in range(6)]
    expected = list(map(pair.encode, batches))
    monkeypatch.setattr(tokenizer_pair, "CACHED_WORD_BYTES", 500)
    assert list(map(make_tokenizer_pair().encode, batches)) == expected


def test_normalizing_tokenizer_falls_back_to_full_text_encoding(pair):
    lowercase_tokenizer = Tokenizer.from_file(files()[0])
    lowercase_tokenizer.normalizer = Lowercase()
    lowercase_pair = TokenizerPair(
        load_byte_level_vocabulary(lowercase_tokenizer.to_str().encode()), pair.sides[1]
    )
    assert lowercase_pair.encode([b"a Capital", b"no capital"]) == pair.encode(
        [b"", b"no capital"]
    )


def test_memory_is_bounded_for_many_long_repetitive_texts():
    broadcast_stub = SimpleNamespace(
        value=tuple(Path(file).read_bytes() for file in files())
    )
    _, a, b = alignment._encode(broadcast_stub, None, pa.array([b"a " * 100_000]))
    batch = pa.record_batch({"a": a * 100, "b": b * 100})
    tracemalloc.start()
    n_links = sum(
        len(aligned.pairs)
        for (aligned,) in alignment._align_batches(broadcast_stub, [batch])
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert batch.nbytes < 20_000 and n_links == 100 * 100_001 and peak_bytes < 100e6


def test_invalid_utf8_produces_no_tokens(spark):
    # The text is intentionally invalid UTF-8.
    invalid_df = spark.sql("SELECT 1L AS doc_id, CAST(X'61FF62' AS string) AS text")
    assert rows(TokenAlignment(invalid_df, *files()).documents()) == [
        (1, 0, 0, 0, 0, 0, 0, "")
    ]
