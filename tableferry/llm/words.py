"""Tokenization with a word-level cache, so each distinct word is encoded once.

Tokenizers split text on whitespace and punctuation before applying merges, and most words in a corpus are repeats.
A "word" here is the span between two such split points, including its leading whitespace.
"""

import os
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tableferry.llm.batches import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
)

# The cache's hash table uses 32 bytes per slot, and each cached value uses 4 bytes.
CACHE_SLOT_BITS = 21
CACHE_VALUES = 8 << 20

# A flat array of values, and the offsets that delimit each word or text.
RaggedArray = tuple[np.ndarray, np.ndarray]
ComputeFn = Callable[[list[str]], RaggedArray]

_KEY_BYTES = 24
# Key padding masks, indexed by word length. The pad byte 0xFF never occurs in UTF-8.
_KEY_PADDING = (
    (255 * (np.arange(_KEY_BYTES) >= np.arange(_KEY_BYTES + 1)[:, None]))
    .astype(np.uint8)
    .view(np.uint64)
)
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64
)
_WORDS_PER_CALL = 200

# ASCII whitespace, plus the UTF-8 lead bytes of all other whitespace characters.
_IS_WHITESPACE_LEAD_BYTE = np.isin(np.arange(256), list(b" \t\n\v\f\r\xc2\xe1\xe2\xe3"))
_IS_PUNCTUATION = np.isin(np.arange(256), list(b'!"#$%&()*,.:;?@'))
_IS_ASCII_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
# Space and line feed as represented in byte-level vocabularies.
_BYTE_LEVEL_WHITESPACE = ("Ġ", "Ċ")


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class WordCache:
    """A direct-mapped cache of the values computed for each word, with vectorized batch lookups.

    A word of up to 24 bytes hashes to one slot, which stores its bytes and the location of its values until a
    colliding word evicts it. Longer words are never cached. The cache is cleared once it exceeds `max_values` values.
    """

    def __init__(
        self, slot_bits: int = CACHE_SLOT_BITS, max_values: int = CACHE_VALUES
    ):
        self._slot_bits = slot_bits
        self._max_values = max_values
        self._table = np.empty((1 << slot_bits, 4), np.uint64)
        self._start_afresh()

    def look_up(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        split_points: np.ndarray,
        compute_fn: ComputeFn,
    ) -> RaggedArray:
        """Split texts in `flatten_bytes` format into words at `split_points`, and return the values for each text."""
        if self._used > self._max_values:
            self._start_afresh()
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[split_points] = is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        keys = _keys(data, word_offsets)
        is_cacheable = np.diff(word_offsets) <= _KEY_BYTES
        slots = (
            (keys ^ keys >> 31) @ _HASH_MULTIPLIERS >> (64 - self._slot_bits)
        ).view(np.int64)

        entries = self._table.take(slots, axis=0)
        packed_ranges = entries[:, 3].astype(np.int64)
        key_diffs = entries[:, :3] ^ keys
        misses = np.flatnonzero(
            (key_diffs[:, 0] | key_diffs[:, 1] | key_diffs[:, 2] != 0) | ~is_cacheable
        )
        packed_ranges[misses] = self._store(
            to_binary_array(data, word_offsets).take(misses), compute_fn
        )
        cacheable_misses = misses[is_cacheable[misses]]
        self._table[slots[cacheable_misses]] = np.column_stack(
            [keys[cacheable_misses], packed_ranges[cacheable_misses].view(np.uint64)]
        )

        counts = packed_ranges & 0xFFFFFFFF
        return (
            self._values.take(concat_ranges(packed_ranges >> 32, counts)),
            lengths_to_offsets(counts)[np.searchsorted(word_offsets, offsets)],
        )

    def _start_afresh(self) -> None:
        # Empty slots hold the key of the empty word, which is never looked up.
        self._table.fill(_KEY_PADDING[0, 0])
        self._values, self._used = np.zeros(0, np.int32), 0

    def _store(self, words: pa.Array, compute_fn: ComputeFn) -> np.ndarray:
        """Compute and store the values of the distinct words. Return each word's range as `start << 32 | count`."""
        dictionary_array = words.cast(pa.string()).dictionary_encode()
        values, offsets = compute_fn(
            dictionary_array.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        start, self._used = self._used, self._used + len(values)
        if self._used > len(self._values):
            self._values = np.append(
                self._values[:start], np.zeros(len(values) + self._used // 2, np.int32)
            )
        self._values[start : self._used] = values
        return ((start + offsets[:-1]) << 32 | np.diff(offsets))[
            dictionary_array.indices.to_numpy()
        ]


class CachedTokenizer:
    """Wraps a `tokenizers` tokenizer, loaded from JSON, without adding special tokens or truncating.

    With `by_word`, the tokenizer must always start a new token at the last whitespace before a word and at punctuation
    after a letter, as byte-level and end-of-word BPE do. Otherwise, each text is passed to the library unsplit.
    """

    def __init__(self, tokenizer_json: str, by_word: bool = True):
        # Spark runs one worker per core, so the library must not start threads of its own.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = WordCache() if by_word else None

        # A vocabulary marks word boundaries on either the last or the first token of a word.
        vocabulary = self._tokenizer.get_vocab()
        self._suffix = getattr(self._tokenizer.model, "end_of_word_suffix", "")
        self._is_marked = np.zeros(max(vocabulary.values()) + 1, bool)
        for token, token_id in vocabulary.items():
            self._is_marked[token_id] = (
                token.endswith(self._suffix)
                if self._suffix
                else token.startswith(_BYTE_LEVEL_WHITESPACE)
            )

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token IDs of each text."""
        if self._cache is None:
            return self._encode_apart(texts.to_pylist())
        data, offsets = flatten_bytes(texts)
        return self._cache.look_up(
            data, offsets, _find_safe_split_points(data), self._encode_words
        )

    def _encode_words(self, words: list[str]) -> RaggedArray:
        """Encode words, concatenating alphabetic ones to halve the time and splitting them again at boundary markers."""
        is_alpha = np.array(
            [word[0] in " \n" and word[1:].isalpha() for word in words], bool
        )
        alpha_words, other_words = (
            np.array(words, object)[mask].tolist() for mask in (is_alpha, ~is_alpha)
        )
        chunks = [
            "".join(alpha_words[start : start + _WORDS_PER_CALL])
            for start in range(0, len(alpha_words), _WORDS_PER_CALL)
        ]
        token_ids, offsets = self._encode_apart(chunks + other_words)
        marker_positions = np.flatnonzero(
            self._is_marked[token_ids[: offsets[len(chunks)]]]
        )
        if len(marker_positions) != len(alpha_words):
            return self._encode_apart(words)
        word_offsets = np.append(
            (
                np.append(0, marker_positions + 1)[:-1]
                if self._suffix
                else marker_positions
            ),
            offsets[len(chunks) :],
        )
        encoded_indices = (
            np.where(
                is_alpha, np.cumsum(is_alpha), len(alpha_words) + np.cumsum(~is_alpha)
            )
            - 1
        )
        counts = np.diff(word_offsets)[encoded_indices]
        return token_ids[
            concat_ranges(word_offsets[encoded_indices], counts)
        ], lengths_to_offsets(counts)

    def _encode_apart(self, texts: list[str]) -> RaggedArray:
        id_lists = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(id_lists), np.int32), lengths_to_offsets(
            np.fromiter(map(len, id_lists), np.int64)
        )


def _keys(data: np.ndarray, word_offsets: np.ndarray) -> np.ndarray:
    """Return each word's cache key: its first 24 bytes, padded and viewed as three uint64 values."""
    padded = np.append(data, np.zeros(_KEY_BYTES, np.uint8))
    prefixes = np.ndarray(len(data) + 1, f"V{_KEY_BYTES}", padded, strides=(1,))[
        word_offsets[:-1]
    ]
    return prefixes.view(np.uint64).reshape(-1, 3) | _KEY_PADDING.take(
        np.diff(word_offsets), axis=0, mode="clip"
    )


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    positions = np.flatnonzero(data < ord("A"))
    current_bytes, prev_bytes, next_bytes = (
        data.take(positions + shift, mode="clip") for shift in (0, -1, 1)
    )
    is_last_space = (
        (current_bytes == ord(" ")) | (current_bytes == ord("\n"))
    ) & ~_IS_WHITESPACE_LEAD_BYTE.take(next_bytes)
    return positions.compress(
        is_last_space
        | _IS_PUNCTUATION.take(current_bytes) & _IS_ASCII_LETTER.take(prev_bytes)
    )
