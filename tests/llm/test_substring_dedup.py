"""Test radix sort and substring deduplication against brute-force references that index every window."""

import random
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tableferry.llm import queries
from tableferry.llm.radix import DigitView, find_shared_prefixes
from tableferry.llm.stretches import Stretches, ByteWindows
from tableferry.llm.substring_dedup import BucketRouter, dedup_substrings
from tests.llm import models
from tests.llm.support import documents, random_text, with_edge_case_rows
from tests.support import assert_same_rows, collect_sorted_tuples

TEXT_FRAGMENTS = ["a", "b", "\0", "é", "abababab", "a longer piece of text "]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join)


@settings(deadline=None)
@given(TEXTS, st.integers(1, 20))
def test_returns_only_prefixes_shared_across_documents_in_sorted_order(
    text, prefix_length
):
    data = text.encode()
    starts = np.arange(max(len(data) - prefix_length + 1, 0))
    windows = [data[start : start + prefix_length] for start in starts]
    doc_ids = starts % 3
    indices, _ = find_shared_prefixes(
        DigitView(np.frombuffer(data, np.uint8)), starts, doc_ids, prefix_length
    )
    shared_windows = [
        window
        for window in windows
        if len({doc_ids[pos] for pos in starts if windows[pos] == window}) > 1
    ]
    assert [windows[index] for index in indices] == sorted(shared_windows)


@settings(max_examples=300, deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=6), st.integers(1, 50))
def test_detected_spans_cover_exactly_the_duplicate_windows(texts, window_size):
    windows = ByteWindows(window_size)
    first_doc_by_window = {}
    expected = {
        (doc_id, start)
        for doc_id, data in enumerate(text.encode() for text in texts)
        for start in range(len(data) - window_size + 1)
        if first_doc_by_window.setdefault(data[start : start + window_size], doc_id)
        < doc_id
    }
    batches = [
        Stretches.unpack(batch.pack())
        for batch in windows.cut(pa.array(range(len(texts))), pa.array(texts))
    ]
    spans = windows.repeats(Stretches.join(batches))[0].tolist() if batches else []
    actual = [
        (doc_id, start + offset)
        for doc_id, start, size, *_ in spans
        for offset in range(size - window_size + 1)
    ]
    assert actual == sorted(expected)


@pytest.mark.parametrize(
    "sizes",
    [{}, {"bucket_windows": 400, "fan_out": 8}],
    ids=["one pass", "crowded, relayed"],
)
def test_handles_frequent_substrings_edge_case_rows_and_long_texts(spark, sizes):
    rng = random.Random(0)
    passage = f"{random_text(1, 30)} Zoë 漢字 {random_text(2, 10)}"
    long_text = random_text(3, 15_000)
    texts = [
        f"{random_text(seed, rng.randrange(9))}{passage[rng.randrange(60) :]}{random_text(-seed, 3)}"
        for seed in range(9, 99)
    ]
    texts += [
        long_text,
        long_text[20_000:60_000],
        long_text[100:149],
        long_text[200:250],
        "z" * 300,
        "z" * 70,
        random_text(4, 20) * 2,
    ]
    # Periodic runs where earlier documents contain one rotation of the pattern, all rotations, or less than a window.
    for pattern in (
        "=",
        "-+",
        "é漢",
        "~" * 30 + " ",
        random_text(5, 10)[:49],
        random_text(6, 20)[:50],
        random_text(7, 20)[:51],
    ):
        texts += [
            (pattern * 50)[:20],
            (pattern * 50)[1:51],
            f"{pattern * 90}#{pattern * 60}",
            f"x{pattern * 120}y",
        ]
    rows = with_edge_case_rows(texts)
    assert_same_rows(
        dedup_substrings(documents(spark, rows), **sizes),
        models.substring_dedup(rows, 50),
    )


def test_long_single_byte_run_shuffles_few_windows(spark, monkeypatch, tmp_path):
    original_route = BucketRouter._deal

    def record_and_route(router, batch):
        with open(tmp_path / "dealt", "a") as log_file:
            log_file.write(f"{len(batch.places)}\n")
        return original_route(router, batch)

    monkeypatch.setattr(BucketRouter, "_deal", record_and_route)
    result_df = dedup_substrings(
        documents(
            spark, [(1, "=" * 1_000_000), (2, f"a{'=' * 400_000}b"), (3, "=" * 49)]
        )
    )
    assert collect_sorted_tuples(result_df.select("doc_id", "n_removed")) == [
        (1, 0),
        (2, 400_000),
        (3, 0),
    ]
    assert sum(map(int, (tmp_path / "dealt").read_text().split())) < 100


def test_removes_spans_per_text_when_doc_ids_are_duplicated(spark):
    text_a = random_text(1, 20)
    text_b = random_text(2, 20)
    rows = [
        (1, text_a),
        (2, f"{text_a}|"),
        (2, f"{text_b}|{text_a}"),
        (2, f"|{text_b}"),
        (2, random_text(3, 40)),
        (2, None),
    ]
    assert_same_rows(
        dedup_substrings(documents(spark, rows)), models.substring_dedup(rows, 50)
    )


def test_handles_empty_input(spark):
    assert dedup_substrings(documents(spark, [])).isEmpty()


def test_query_matches_reference(spark, sample_dir, sample_docs):
    expected = list(models.substring_dedup(sample_docs, 50))
    for row in expected:
        row |= {
            "n_spans": len(row.pop("spans")),
            "kept_sha256": sha256(row.pop("kept")).hexdigest(),
        }
    assert any(row["n_removed"] for row in expected)
    assert_same_rows(queries.substring_dedup(spark, sample_dir), expected)
