"""Test that each corpus pipeline stage removes its injected bad records and preserves clean documents."""

from pathlib import Path

import pytest

import corpus_pipeline
from tableferry.execution import WorkFolder, create_local_df, stage
from tests.llm import models
from tests.llm.support import with_clashing_columns
from tests.support import collect_dicts, read_rows

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def test_stages_handle_injected_bad_records_and_edge_case_rows(spark, sample_dir):
    words = list(
        dict.fromkeys(
            " ".join(row["text"] for row in read_rows(sample_dir, "documents")).split()
        )
    )
    lines = [" ".join(words[start : start + 60]) for start in range(0, 1200, 60)]
    footer = "\n".join(lines[:3])
    # Synthetic documents built from words in the sample dataset.
    texts = {
        1: f"{lines[3]}\n{footer}",
        2: f"{lines[4]}\n{footer}",
        3: footer,
        4: " ".join(lines[5:8]),
        5: " ".join([*lines[5:8], "and more"]),
        6: f"{lines[8]} {read_rows(sample_dir, 'benchmark')[0]['text']}",
        7: "12345 !!!",
        8: None,
        9: "",
        10: " ".join(reversed(words)),
        None: lines[9],
    }
    rows = [
        (doc_id, text, None if doc_id == 4 else "xx", None, None)
        for doc_id, text in texts.items()
    ]
    docs_df = with_clashing_columns(
        create_local_df(spark, [*rows, rows[0]], DOCUMENTS_SCHEMA).coalesce(2)
    )

    remaining_ids = set(texts)
    for (_, stage_fn), dropped_ids in zip(
        corpus_pipeline.STAGES, [{7, 8, 9}, {3}, {5}, {6}], strict=False
    ):
        result_df, remaining_ids = (
            stage(stage_fn(spark, docs_df, sample_dir)),
            remaining_ids - dropped_ids,
        )
        assert result_df.dtypes == docs_df.dtypes
        assert {row["doc_id"] for row in collect_dicts(result_df)} == remaining_ids
        docs_df = result_df
    assert docs_df.where("doc_id = 2").select("text", "n_chars", "spans").first() == (
        lines[4],
        len(lines[4]),
        "unrelated",
    )

    token_rows = collect_dicts(corpus_pipeline.tokenize(spark, docs_df, sample_dir))
    assert [row["lang"] for row in token_rows] == ["xx"] * (len(remaining_ids) + 1)
    assert all(
        row["round_trips"] and row["n_tokens"] == len(row["token_ids"]) > 0
        for row in token_rows
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_null_rows_and_empty_input(spark, sample_dir, name):
    stage_fn = dict(corpus_pipeline.STAGES)[name]
    docs_df = create_local_df(
        spark, [(None,) * 5, (1, "word", None, None, None)], DOCUMENTS_SCHEMA
    ).coalesce(1)
    assert len(collect_dicts(stage_fn(spark, docs_df, sample_dir))) == (
        1 if name == "language_id" else 2
    )
    assert stage_fn(spark, docs_df.limit(0), sample_dir).isEmpty()


def test_full_pipeline_keeps_same_documents_as_reference(
    spark, sample_dir, sample_docs
):
    rows = [
        (row["doc_id"], row["text"])
        for row in models.line_dedup(sample_docs)
        if row["text"].strip()
    ]
    rows = [
        row
        for row, dedup_result in zip(rows, models.near_dedup(rows, 5, 0.8), strict=True)
        if dedup_result["kept"]
    ]
    items = [
        (row["item_id"], row["text"]) for row in read_rows(sample_dir, "benchmark")
    ]
    expected_ids = [
        row["doc_id"]
        for row in models.contamination(rows, items)
        if not row["contaminated"]
    ]
    with WorkFolder(spark) as work_dir:
        token_rows = collect_dicts(corpus_pipeline.run(spark, sample_dir))
        # All staged data except the last stage's input has been cleaned up.
        assert len(list(Path(work_dir.uri.removeprefix("file:")).rglob("stage-*"))) == 1
    assert sorted(row["doc_id"] for row in token_rows if row["round_trips"]) == sorted(
        expected_ids
    )
