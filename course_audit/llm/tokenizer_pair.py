"""Encoding with two different kinds of tokenizer over the same bytes: the text prefixed with a space."""

import json
from collections.abc import Callable, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

# Each worker caches the first words it sees and their token ids, until the words reach this size.
CACHED_WORD_BYTES = 8 * 2**20

# SentencePiece's marker for a space.
_SPACE_MARKER = "▁"
_WORDS_PER_CALL = 1024
# Bytes that can end a UTF-8 character that either tokenizer treats as whitespace, and a lookup table for them.
_WHITESPACE_LAST_BYTES = [
    char.encode()[-1]
    for char in (_SPACE_MARKER, *filter(str.isspace, map(chr, range(2**16))))
]
_IS_WHITESPACE_LAST_BYTE = np.isin(np.arange(256), _WHITESPACE_LAST_BYTES)


class Vocabulary:
    """A tokenizer and its mapping from token ids to bytes.

    `encode` takes space-prefixed texts and returns their flattened token ids and per-text offsets. If
    `keeps_words_apart` is true, encoding a whole text gives the same ids as encoding its words separately.
    """

    def __init__(
        self,
        token_bytes: Sequence[bytes],
        encode: Callable[[pa.Array], tuple],
        keeps_words_apart: bool,
    ):
        self.lengths = np.array([len(token) for token in token_bytes], np.int32)
        self.id_type = np.min_scalar_type(len(token_bytes)).newbyteorder("<")
        self.keeps_words_apart = keeps_words_apart
        self._entries = pa.array(token_bytes, pa.binary())
        self._encode = encode

    def exact_ids(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's token ids, or null if they don't decode back to the original text."""
        ids, offsets = self._encode(texts)
        ids = ids.astype(self.id_type)
        offsets = offsets.astype(np.int32)
        decoded = pc.binary_join(
            pa.ListArray.from_arrays(offsets, self._entries.take(ids)), b""
        )
        return pa.ListArray.from_arrays(
            offsets, ids, mask=pc.not_equal(decoded, texts.cast(pa.binary()))
        )


def load_byte_level_vocabulary(tokenizer_json: bytes) -> Vocabulary:
    """Load a byte-level tokenizer from `tokenizers` JSON. Special token strings are encoded as plain text."""
    tokenizer = Tokenizer.from_buffer(tokenizer_json)
    config = json.loads(tokenizer_json)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    tokenizer.encode_special_tokens = True
    # Printable bytes map to themselves. The rest map to consecutive code points starting at 256.
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    codepoint_to_byte = {
        256 + i: byte for i, byte in enumerate(sorted(set(range(256)) - set(printable)))
    }
    tokens = (
        tokenizer.id_to_token(token_id) or ""
        for token_id in range(tokenizer.get_vocab_size())
    )
    token_bytes = [
        token.translate(codepoint_to_byte).encode("latin-1", "replace")
        for token in tokens
    ]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    only_splits = not config.get("normalizer") and all(
        token["special"] for token in config["added_tokens"]
    )
    keeps_words_apart = (
        only_splits
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
    )

    def encode_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return _flatten_ids(
            [
                tokenizer.encode(text, add_special_tokens=False).ids
                for text in _to_strings(texts)
            ]
        )

    def encode_word_batch(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # Rejoin the words, since the tokenizer splits them faster itself, but break after any that ends in whitespace.
        break_indices = pc.indices_nonzero(
            pc.utf8_is_space(pc.utf8_slice_codeunits(words, -1))
        ).to_pylist()
        runs = pc.binary_join(
            pa.ListArray.from_arrays(
                [0, *(i + 1 for i in break_indices), len(words)], words
            ),
            "",
        )
        (encoding,) = tokenizer.encode_batch_fast(
            [_to_strings(runs)], is_pretokenized=True, add_special_tokens=False
        )
        # This kind of tokenizer is lossless, so cumulative token lengths locate the end of each word's ids.
        ids = np.array(encoding.ids)
        word_ends = np.cumsum(pc.binary_length(words).to_numpy())
        return ids, np.append(
            0, np.cumsum(vocabulary.lengths[ids]).searchsorted(word_ends, side="right")
        )

    vocabulary = Vocabulary(
        token_bytes,
        encode_word_batch if keeps_words_apart else encode_texts,
        keeps_words_apart,
    )
    return vocabulary


def load_sentencepiece_vocabulary(model: bytes) -> Vocabulary:
    """Load a tokenizer from a SentencePiece model. SentencePiece adds the leading space itself."""
    processor = SentencePieceProcessor(model_proto=model)
    pieces = processor.id_to_piece(list(range(processor.get_piece_size())))
    token_bytes = [
        (
            bytes.fromhex(piece[3:-1])
            if processor.is_byte(token_id)
            else piece.replace(_SPACE_MARKER, " ").encode()
        )
        for token_id, piece in enumerate(pieces)
    ]

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return _flatten_ids(
            processor.encode(
                _to_strings(pc.utf8_slice_codeunits(texts, 1)), num_threads=1
            )
        )

    return Vocabulary(
        token_bytes,
        encode,
        not any(_SPACE_MARKER in piece.lstrip(_SPACE_MARKER) for piece in pieces),
    )


class TokenizerPair:
    """Encodes texts with both tokenizers in `sides`. Most words in a corpus repeat, so their ids are cached."""

    def __init__(self, a: Vocabulary, b: Vocabulary):
        self.sides = a, b
        self._words = pa.array([], pa.string())
        self._word_ids = [
            pa.array([], pa.list_(pa.from_numpy_dtype(vocab.id_type)))
            for vocab in self.sides
        ]

    def encode(self, texts: Sequence[bytes]) -> list[list[bytes]]:
        """Return each UTF-8 text's packed ids per tokenizer. Empty if the text is empty or either encoding is lossy."""
        words, offsets = self._split([b" " + text if text else b"" for text in texts])
        dict_encoded = words.dictionary_encode()
        ids_by_tokenizer = [
            ids.take(dict_encoded.indices)
            for ids in self._ids_of(dict_encoded.dictionary)
        ]
        lossy_indices = pc.indices_nonzero(
            pc.or_(*(ids.is_null() for ids in ids_by_tokenizer))
        ).to_numpy()
        spans = (
            np.column_stack((offsets[:-1], offsets[1:]))
            * (np.diff(lossy_indices.searchsorted(offsets)) == 0)[:, None]
        )
        return [_pack_ids(ids, spans) for ids in ids_by_tokenizer]

    def _split(self, texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
        """Split the texts into a flat array of words, and return it with the per-text offsets.

        A space starts a new word unless it is the last byte of its text or may follow any whitespace character.
        """
        joined = b"".join(texts)
        text_starts = np.cumsum([0, *map(len, texts)])
        is_word_start = np.zeros(len(joined) + 1, bool)
        if all(vocab.keeps_words_apart for vocab in self.sides):
            byte_values = np.frombuffer(joined, np.uint8)
            is_word_start[1:-1] = (
                byte_values[1:] == ord(" ")
            ) & ~_IS_WHITESPACE_LAST_BYTE[byte_values[:-1]]
            is_word_start[text_starts - 1] = False
        is_word_start[text_starts] = True
        word_starts = np.flatnonzero(is_word_start).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(word_starts) - 1, pa.py_buffer(word_starts), pa.py_buffer(joined)
        )
        return words, word_starts.searchsorted(text_starts)

    def _ids_of(self, distinct_words: pa.Array) -> list[pa.ListArray]:
        # Look up the cached words in the batch, rather than the reverse, to build the smaller hash table.
        batch_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(batch_indices >= 0)
        misses = np.setdiff1d(
            np.arange(len(distinct_words)), batch_indices[hits], assume_unique=True
        )
        new_words = distinct_words.take(misses)
        order = np.concatenate((batch_indices[hits], misses)).argsort()
        chunks = [
            new_words[start:end]
            for start, end in pairwise(
                [*range(0, len(misses), _WORDS_PER_CALL), len(misses)]
            )
        ]
        new_ids = [list(map(vocab.exact_ids, chunks)) for vocab in self.sides]
        cached_and_new_ids = list(zip(self._word_ids, new_ids, strict=True))
        if self._words.nbytes + new_words.nbytes <= CACHED_WORD_BYTES:
            self._words = pa.concat_arrays([self._words, new_words])
            self._word_ids = [
                pa.concat_arrays([cached, *new]) for cached, new in cached_and_new_ids
            ]
        return [
            pa.concat_arrays([cached.take(hits), *new]).take(order)
            for cached, new in cached_and_new_ids
        ]


def _to_strings(texts: pa.Array) -> list[str]:
    return texts.to_numpy(zero_copy_only=False).tolist()


def _flatten_ids(ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.fromiter(chain.from_iterable(ids), np.int64), np.cumsum(
        [0, *map(len, ids)]
    )


def _pack_ids(word_ids: pa.ListArray, spans: np.ndarray) -> list[bytes]:
    ids = word_ids.values.to_numpy()
    return [
        ids[start:end].tobytes()
        for start, end in word_ids.offsets.to_numpy()[spans].tolist()
    ]
