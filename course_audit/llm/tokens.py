"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from collections.abc import Sequence
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from zstandard import ZstdCompressor, ZstdDecompressor

from course_audit.llm.tasks import Columns, map_to_struct, map_batches, iter_rows
from course_audit.llm.texts import null_to_empty

# Token ids are stored in binary columns as little-endian unsigned 32-bit integers.
TOKEN_DTYPE = np.dtype("<u4")
# When a worker's cached words and ids exceed this size, it evicts the most recently added half.
WORD_CACHE_BYTES = 40 * 2**20

_BATCH_BYTES = 10 * 2**20
_WORDS_PER_CALL = 256
# A whitespace-sensitive tokenizer gives different ids for this text than for its words encoded separately.
_SPACING_PROBE = " The cat's\n\n1 2  hat,\tin New York .\r\n(é)\x0ba\x0cb "


class Encoder:
    """Encodes texts with a `tokenizers` tokenizer, without adding special tokens, padding or truncation.

    Most words in a corpus repeat, so if the tokenizer simply discards whitespace, each distinct word
    is encoded once and cached. Otherwise whole texts are encoded.
    """

    def __init__(self, definition: str, cache_bytes: int = WORD_CACHE_BYTES):
        self._tokenizer = Tokenizer.from_str(definition)
        self._cache_bytes = cache_bytes
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        per_word_ids = [
            token_id
            for word in _SPACING_PROBE.split()
            for token_id in self._encode(word).ids
        ]
        self._drops_white_space = self._encode(_SPACING_PROBE).ids == per_word_ids
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        if not self._drops_white_space:
            return [
                np.array(self._encode(text).ids, TOKEN_DTYPE)
                for text in texts.to_pylist()
            ]
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = word_lists.flatten().dictionary_encode()
        word_ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        return np.split(
            word_ids.values.to_numpy(),
            word_ids.offsets.to_numpy()[word_lists.offsets.to_numpy()[1:-1]],
        )

    def _ids_of(self, distinct_words: pa.Array) -> pa.ListArray:
        # Look up the cached words in the batch, rather than the reverse, to build the smaller hash table.
        batch_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        new_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        chunks = (
            new_words[i : i + _WORDS_PER_CALL].to_pylist()
            for i in range(0, len(new_words), _WORDS_PER_CALL)
        )
        words = pa.concat_arrays([self._words, new_words])
        word_ids = pa.concat_arrays([self._word_ids, *map(self._encode_words, chunks)])
        num_cached = len(words) // (
            1 + (words.nbytes + word_ids.nbytes) // self._cache_bytes
        )
        self._words, self._word_ids = words[:num_cached], word_ids[:num_cached]
        return word_ids.take(cache_indices)

    def _encode(self, text: str):
        return self._tokenizer.encode(text, add_special_tokens=False)

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        encoding = self._encode(" ".join(words))
        word_starts = np.cumsum([0, *(len(word) + 1 for word in words)])
        offsets = np.searchsorted([start for start, _ in encoding.offsets], word_starts)
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), pa.array(encoding.ids, pa.uint32())
        )


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    max_tokens: int,
    end_id: int,
    compressed: bool = False,
    keys: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split results longer than `max_tokens` into pieces of that length.

    The output has the `keys` cast to long, `piece` (0-based), `start` (token offset), `length`, and `ids` as
    `TOKEN_DTYPE` bytes. Only the driver needs access to `tokenizer_path`. A null text is treated as empty and
    yields a single one-token piece. Rows are processed independently, even if `doc_id` is null or duplicated.
    Other columns are not read, and empty input gives an empty result.

    If `compressed`, each piece's `ids` are a Zstandard frame, which is cheaper to store and shuffle.
    Frames can be concatenated like uncompressed ids, and `with_decompressed_ids` decompresses them.
    """
    definition = documents.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    texts_df = documents.select(
        *(F.col(key).cast("long") for key in keys),
        F.make_valid_utf8(null_to_empty("text")),
    )
    tokenize_batch = partial(
        _tokenize_and_split, definition, max_tokens, end_id, compressed
    )
    schema = (
        "".join(f"{key} long, " for key in keys)
        + "piece int, start long, length long, ids binary"
    )
    return map_batches(texts_df, tokenize_batch, schema, _BATCH_BYTES)


def with_decompressed_ids(df: DataFrame) -> DataFrame:
    """Decompress the `ids` column, which holds one or more compressed pieces per row, to `TOKEN_DTYPE` bytes."""
    return df.withColumn(
        "ids",
        map_to_struct(df.sparkSession, _decompress, "ids binary", F.col("ids"))["ids"],
    )


def _compress(compressor: ZstdCompressor, ids: np.ndarray) -> bytes:
    # The high 16 bits of each id are nearly always zero, so they compress to almost nothing when stored together.
    return compressor.compress(ids.view("<u2").reshape(-1, 2).T.tobytes())


def _decompress(ids: pa.Array) -> Columns:
    decompressor = ZstdDecompressor()

    def decompress_frames(frames: bytes) -> bytes:
        pieces = []
        while frames:
            reader = decompressor.decompressobj()
            pieces.append(
                np.frombuffer(reader.decompress(frames), "<u2")
                .reshape(2, -1)
                .T.tobytes()
            )
            frames = reader.unused_data
        return b"".join(pieces)

    return [list(map(decompress_frames, ids.to_pylist()))]


@lru_cache(maxsize=1)
def _load_encoder(definition: str) -> Encoder:
    return Encoder(definition)


def _tokenize_and_split(
    definition: Broadcast,
    max_tokens: int,
    end_id: int,
    compressed: bool,
    *columns: pa.Array,
) -> Columns:
    *keys, texts = columns
    serialize = (
        partial(_compress, ZstdCompressor(level=1))
        if compressed
        else np.ndarray.tobytes
    )
    pieces = []
    end_token = np.array([end_id], TOKEN_DTYPE)
    for key, text_ids in zip(
        iter_rows(*keys), _load_encoder(definition.value).encode(texts), strict=True
    ):
        ids = np.concatenate((text_ids, end_token), dtype=TOKEN_DTYPE)
        for piece_index, start in enumerate(range(0, len(ids), max_tokens)):
            piece_ids = ids[start : start + max_tokens]
            pieces.append(
                (*key, piece_index, start, len(piece_ids), serialize(piece_ids))
            )
    # Arrays that grow with each batch can't reuse earlier allocations, which Arrow's pool would otherwise retain.
    pa.default_memory_pool().release_unused()
    return zip(*pieces)
