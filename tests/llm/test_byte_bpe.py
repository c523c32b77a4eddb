"""Tests for byte-level BPE: parity with `tiktoken` and `tokenizers`, and encode/decode round trips."""

import base64
from hashlib import sha256
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tableferry.execution import create_local_df
from tableferry.llm import byte_bpe, queries
from tableferry.llm.batches import flatten_bytes
from tableferry.llm.words import CachedTokenizer, WordCache, get_tokenizer_path
from tests.llm.support import documents, random_text, with_edge_case_rows
from tests.support import assert_same_rows, collect_sorted_tuples


@pytest.fixture(scope="module")
def definition():
    return byte_bpe.load_tokenizer(get_tokenizer_path(queries.BYTE_VOCABULARY))


@pytest.fixture(scope="module")
def tokenizer(definition):
    return CachedTokenizer(definition)


@pytest.fixture(scope="module")
def by_ranks():
    lines = Path(get_tokenizer_path(queries.BYTE_VOCABULARY)).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    encoding = tiktoken.Encoding(
        "test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.text(
            st.sampled_from(" \n\t\r\x1c\x85\u00a0\u2003'aasle1.-é漢")
            | st.characters(codec="utf-8")
        )
    )
)
def test_word_splitting_preserves_token_ids(tokenizer, by_ranks, texts):
    ids, bounds = tokenizer.encode(pa.array(texts, pa.string()))
    assert [ids[start:end].tolist() for start, end in pairwise(bounds)] == list(
        map(by_ranks, texts)
    )


@pytest.mark.parametrize(("slot_bits", "max_values"), [(1, 1000), (16, 0), (16, 1000)])
def test_cache_handles_collisions_and_long_words_and_hits_when_capacity_allows(
    slot_bits, max_values
):
    def encode_words(words):
        calls.append(words)
        return flatten_bytes(pa.array(words, pa.string()))

    calls = []
    words = ["a", "a\0", "", "a", "x" * 24, "x" * 25, "x" * 24 + "y", "é"]
    cache, (data, offsets) = WordCache(slot_bits, max_values), flatten_bytes(
        pa.array(words)
    )
    for _ in range(2):
        values, bounds = cache.look_up(data, offsets, offsets, encode_words)
        assert (values.tolist(), bounds.tolist()) == (data.tolist(), offsets.tolist())
    assert (calls[1] == words[5:7]) == (slot_bits > 1 and max_values > 0)


def test_edge_case_rows_match_reference_ids_and_offsets_and_round_trip(
    spark, definition, by_ranks
):
    rows = with_edge_case_rows(
        [random_text(1, 50), random_text(2, 30_000), "ab" * 10_000]
    )
    encoded_df = byte_bpe.encode(documents(spark, rows), definition, offsets=True)
    reference_tokenizer = Tokenizer.from_str(definition)
    expected = []
    for doc_id, text in rows:
        offsets = reference_tokenizer.encode(text or "").offsets
        offset_cols = {
            "starts": [start for start, _ in offsets],
            "ends": [end for _, end in offsets],
        }
        expected.append({"doc_id": doc_id, "token_ids": by_ranks(text), **offset_cols})
    assert_same_rows(encoded_df, expected)

    expected_decoded = [
        {"doc_id": doc_id, "text": text or "", "decoded_bytes": (text or "").encode()}
        for doc_id, text in rows
    ]
    assert_same_rows(byte_bpe.decode(encoded_df, definition), expected_decoded)
    assert byte_bpe.decode(
        byte_bpe.encode(documents(spark, []), definition), definition
    ).isEmpty()


def test_truncated_characters_and_invalid_ids_decode_to_replacement_character(spark):
    definition = byte_bpe.load_tokenizer(get_tokenizer_path("byte_bpe_50k.json"))
    ids = Tokenizer.from_str(definition).encode("a😀").ids
    rows = [
        (1, ids),
        (2, ids[:-1]),
        (3, [ids[0], None, -4, 10**6]),
        (4, None),
        (5, [50256]),
    ]
    decoded_df = byte_bpe.decode(
        create_local_df(spark, rows, "doc_id bigint, token_ids array<int>").coalesce(1),
        definition,
    )
    expected = ["a😀", "a\ufffd", "a\ufffd\ufffd\ufffd", "", "<|endoftext|>"]
    assert collect_sorted_tuples(decoded_df.select("doc_id", "text")) == list(
        enumerate(expected, 1)
    )


def test_round_trip_query_hashes_every_document(
    spark, sample_dir, sample_docs, by_ranks
):
    expected = [
        {
            "doc_id": doc_id,
            "n_tokens": len(by_ranks(text)),
            "ids_sha256": sha256(
                ",".join(map(str, by_ranks(text))).encode()
            ).hexdigest(),
            "decoded_sha256": sha256(text.encode()).hexdigest(),
        }
        for doc_id, text in sample_docs
    ]
    assert_same_rows(queries.byte_bpe_round_trip(spark, sample_dir), expected)
