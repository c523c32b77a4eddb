"""Byte-level BPE: encode text to token IDs with character offsets, and decode IDs back to bytes and text."""

import base64
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import count, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from tableferry.llm.batches import (
    WorkerSingleton,
    to_binary_array,
    to_list_array,
    flatten_bytes,
    map_texts,
    lengths_to_offsets,
)
from tableferry.llm.words import CachedTokenizer

# Pre-tokenization regex of the common 50k vocabularies: contractions, letters, digits, symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_REPLACEMENT_CHAR_BYTES = "\ufffd".encode()
_DECODE_BATCH_ROWS = 512


def byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if visible, otherwise the next unused code point from U+0100."""
    fallback_chars = map(chr, count(256))
    return [
        char if char.isprintable() and char != " " else next(fallback_chars)
        for char in map(chr, range(256))
    ]


def load_tokenizer(path: str) -> str:
    """Load a byte-level tokenizer's JSON definition from a `.json` file or a file of Base64 tokens and their ranks."""
    text = Path(path).read_text(encoding="utf-8")
    if path.endswith(".json"):
        return text
    entries = (line.split() for line in text.splitlines() if line)
    return tokenizer_from_ranks(
        {base64.b64decode(token): int(rank) for token, rank in entries}
    )


def tokenizer_from_ranks(ranks: Mapping[bytes, int]) -> str:
    """Build a tokenizer definition that always merges the adjacent pair whose combined bytes have the lowest rank."""
    alphabet = byte_alphabet()

    def to_token_string(token: bytes) -> str:
        return token.decode("latin-1").translate(alphabet)

    merge_candidates = (
        _find_last_merge(token, ranks) for token in sorted(ranks, key=ranks.get)
    )
    merges = [
        (to_token_string(parts[0]), to_token_string(parts[1]))
        for parts in merge_candidates
        if len(parts) == 2
    ]
    vocabulary = {to_token_string(token): rank for token, rank in ranks.items()}
    tokenizer = Tokenizer(models.BPE(vocabulary, merges, ignore_merges=True))
    splitter = pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated")
    byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([splitter, byte_level])
    return tokenizer.to_str()


def _find_last_merge(token: bytes, ranks: Mapping[bytes, int]) -> list[bytes]:
    """Apply BPE merges to a token's bytes until two parts remain. Only that pair can produce the token in any text."""
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        candidates = [
            (ranks[a + b], i)
            for i, (a, b) in enumerate(pairwise(parts))
            if a + b in ranks
        ]
        if not candidates:
            break
        _, i = min(candidates)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts


def encode(
    docs_df: DataFrame,
    tokenizer_json: str,
    offsets: bool = False,
    round_trip: bool = False,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Tokenize each text using a definition from `load_tokenizer`, returning the `keep` columns and `token_ids`.

    `offsets` adds `starts` and `ends`, the character span `[start, end)` of each token. Spans overlap when a character
    is split across tokens. `round_trip` adds `decoded_bytes`, decoded from the IDs in the same task.
    Null or empty text produces empty arrays.
    """
    codec = WorkerSingleton(docs_df.sparkSession, ByteCodec, tokenizer_json)

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        token_ids, row_offsets = codec.get().tokenizer.encode(texts)
        flat_columns = [
            token_ids,
            *(codec.get().character_spans(token_ids, row_offsets) if offsets else ()),
        ]
        decoded = [codec.get().decode(token_ids, row_offsets)] if round_trip else []
        return [
            *(to_list_array(values, row_offsets) for values in flat_columns),
            *decoded,
        ]

    schema = "token_ids array<int>" + ", starts array<int>, ends array<int>" * offsets
    return map_texts(
        docs_df, encode_batch, schema + ", decoded_bytes binary" * round_trip, keep
    )


def decode(df: DataFrame, tokenizer_json: str) -> DataFrame:
    """Decode each row's `token_ids`, returning `doc_id`, `decoded_bytes` and `text`.

    Bytes are concatenated before UTF-8 decoding, so a character may span multiple tokens. A truncated character
    becomes U+FFFD in `text`; a null or unknown ID becomes U+FFFD in both `text` and `decoded_bytes`.
    A null array is treated as empty.
    """
    codec = WorkerSingleton(df.sparkSession, ByteCodec, tokenizer_json)
    input_df = df.select("doc_id", "token_ids")
    schema = (
        StructType(input_df.schema.fields[:1])
        .add("decoded_bytes", "binary")
        .add("text", "string")
    )

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _DECODE_BATCH_ROWS):
                doc_ids, token_id_lists = batch.slice(start, _DECODE_BATCH_ROWS).columns
                row_offsets = lengths_to_offsets(
                    pc.list_value_length(token_id_lists).fill_null(0).to_numpy()
                )
                decoded = codec.get().decode(
                    token_id_lists.flatten().fill_null(-1).to_numpy(), row_offsets
                )
                texts = pa.array(
                    [
                        raw_bytes.decode(errors="replace")
                        for raw_bytes in decoded.to_pylist()
                    ],
                    pa.string(),
                )
                yield pa.record_batch([doc_ids, decoded, texts], names=schema.names)

    return input_df.mapInArrow(decode_batches, schema)


class ByteCodec:
    """A tokenizer with a lookup table from token ID to bytes."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = CachedTokenizer(tokenizer_json)
        hf_tokenizer = Tokenizer.from_str(tokenizer_json)
        char_to_byte = {char: byte for byte, char in enumerate(byte_alphabet())}
        id_to_bytes = {
            token_id: token.content.encode()
            for token_id, token in hf_tokenizer.get_added_tokens_decoder().items()
        }
        for token, token_id in hf_tokenizer.get_vocab().items():
            if token_id not in id_to_bytes:
                id_to_bytes[token_id] = bytes(map(char_to_byte.get, token))
        self._unknown = max(id_to_bytes) + 1
        self._bytes = pa.array(
            [
                id_to_bytes.get(token_id, _REPLACEMENT_CHAR_BYTES)
                for token_id in range(self._unknown + 1)
            ],
            pa.binary(),
        )

    def decode(self, token_ids: np.ndarray, row_offsets: np.ndarray) -> pa.Array:
        """Decode flat token IDs into one binary value per row, as delimited by `row_offsets`."""
        data, token_offsets = self._spell(token_ids)
        return to_binary_array(data, token_offsets[row_offsets])

    def character_spans(
        self, token_ids: np.ndarray, row_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's start (inclusive) and end (exclusive) character offsets within its own text."""
        data, token_offsets = self._spell(token_ids)
        cumulative_chars = lengths_to_offsets(data & 0xC0 != 0x80)
        row_char_offsets = np.repeat(
            cumulative_chars[token_offsets[row_offsets[:-1]]], np.diff(row_offsets)
        )
        starts = cumulative_chars[token_offsets[:-1] + 1] - 1
        ends = cumulative_chars[token_offsets[1:]]
        return (starts - row_char_offsets).astype(np.int32), (
            ends - row_char_offsets
        ).astype(np.int32)

    def _spell(self, token_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return flatten_bytes(
            self._bytes.take(
                np.where(
                    (token_ids >= 0) & (token_ids < self._unknown),
                    token_ids,
                    self._unknown,
                )
            )
        )
