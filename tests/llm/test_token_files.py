"""Test rANS compression round trips and check token files against Hugging Face Tokenizers."""

import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tableferry.llm import queries, rans
from tableferry.llm.token_files import (
    Segment,
    read_manifest,
    read_token_files,
    write_token_files,
)
from tableferry.llm.words import CachedTokenizer, get_tokenizer_path
from tests.llm.support import documents, random_text, with_edge_case_rows
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def vocabulary():
    return get_tokenizer_path(queries.WORD_VOCABULARY)


@pytest.fixture(scope="module")
def tokenizers(vocabulary):
    return CachedTokenizer(
        Path(vocabulary).read_text(encoding="utf-8")
    ), Tokenizer.from_file(vocabulary)


def expected_token_stream(rows, vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    offset = 0
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is not None, row[0], row[1] or "")
    ):
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        yield {
            "doc_id": doc_id,
            "start": offset,
            "n_tokens": len(token_ids),
            "token_ids": token_ids,
        }
        offset += len(token_ids)


def skewed_ids(count):
    return np.random.default_rng(0).zipf(1.4, count) % 50_000


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 3) | st.integers(0, 200_000), max_size=400),
    st.integers(1, 30),
    st.integers(1, 9),
)
def test_rans_round_trip_preserves_token_ids(values, repeats, steps_per_block):
    token_ids = np.array(values * repeats, np.int64)
    assert (
        rans.decompress(rans.compress(token_ids, steps_per_block * rans.LANES)).tolist()
        == token_ids.tolist()
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.sampled_from([*"   \n\u00a0'aAs1.,İΣ\u0301\u0344", "<|endoftext|>"])
        | st.characters(codec="utf-8")
    )
)
def test_word_splitting_preserves_token_ids(tokenizers, fragments):
    (cached, reference), text = tokenizers, "".join(fragments)
    assert (
        cached.encode(pa.array([text]))[0].tolist()
        == reference.encode(text, add_special_tokens=False).ids
    )


def test_compressed_size_is_close_to_entropy_bound():
    token_ids = skewed_ids(300_000)
    _, counts = np.unique(token_ids, return_counts=True)
    assert (
        8 * rans.compress(token_ids).words.nbytes
        < 1.01 * -(counts * np.log2(counts / len(token_ids))).sum()
    )


def test_block_decodes_from_checkpoint_when_another_block_is_corrupt():
    token_ids = skewed_ids(100_000)
    compressed = rans.compress(token_ids)
    compressed.words[5] ^= 1
    assert (
        rans.decompress(compressed, slice(1, None)).tolist()
        == token_ids[rans.BLOCK_TOKENS :].tolist()
    )
    with pytest.raises(rans.CorruptTokensError):
        rans.decompress(compressed, slice(1))


def test_detects_corruption_anywhere_in_segment():
    serialized = Segment(
        pa.array([None, 7]), np.array([1000, 2000]), skewed_ids(3000)
    ).to_bytes()
    # Simulate corruption with bit flips and truncated files.
    offsets = [*range(0, len(serialized), 97), len(serialized) - 1]
    bit_flipped = [
        serialized[:offset]
        + bytes([serialized[offset] ^ 16])
        + serialized[offset + 1 :]
        for offset in offsets
    ]
    for corrupted in (*bit_flipped, serialized[:-4], serialized[:20], b""):
        with pytest.raises(rans.CorruptTokensError):
            Segment.from_bytes(corrupted)


@pytest.mark.parametrize("by_word", [True, False])
def test_round_trips_edge_case_rows_in_order_and_ignores_orphan_files(
    spark, tmp_path, vocabulary, by_word
):
    rows = with_edge_case_rows([random_text(1, 50), random_text(2, 30_000)])
    output_dir = str(tmp_path / "token files")
    write_token_files(
        documents(spark, rows), output_dir, vocabulary, end_id=2, by_word=by_word
    )
    Path(output_dir, "tokens-000000-lost.rans").write_bytes(b"made-up leftover")
    assert_same_rows(
        read_token_files(spark, output_dir), expected_token_stream(rows, vocabulary)
    )


def test_token_offsets_are_contiguous_across_segments_and_files(
    spark, tmp_path, vocabulary
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 2)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = [(doc_id, f"text {doc_id % 11}") for doc_id in range(9000)]
    write_token_files(
        documents(session, rows),
        str(tmp_path),
        vocabulary,
        end_id=2,
        segment_tokens=100,
    )
    manifest_df = read_manifest(spark, str(tmp_path))
    assert manifest_df.count() > manifest_df.select("file").distinct().count() == 2
    assert_same_rows(
        read_token_files(spark, str(tmp_path)), expected_token_stream(rows, vocabulary)
    )


def test_empty_input_produces_empty_token_stream(spark, tmp_path, vocabulary):
    write_token_files(documents(spark, []), str(tmp_path), vocabulary, end_id=2)
    assert read_token_files(spark, str(tmp_path)).isEmpty()


def test_query_round_trips_all_documents(spark, sample_dir, sample_docs, vocabulary):
    expected = list(expected_token_stream(sample_docs, vocabulary))
    for row in expected:
        row["ids_crc32"] = zlib.crc32(np.array(row.pop("token_ids"), "<u4"))
    assert_same_rows(queries.token_file_round_trip(spark, sample_dir), expected)
