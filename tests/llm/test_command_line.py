"""Tests for running corpus queries from the command line."""

import pytest

from tableferry.llm.__main__ import main


def test_query_writes_output(spark, sample_dir, sample_docs, tmp_path):
    main(["token_counts", "--data", sample_dir, "--output", str(tmp_path / "counts")])
    assert spark.read.parquet(str(tmp_path / "counts")).where(
        "n_tokens > 0"
    ).count() == len(sample_docs)


def test_rejects_helper_function_as_query_name(sample_dir, tmp_path):
    with pytest.raises(SystemExit):
        main(
            [
                "read_corpus_table",
                "--data",
                sample_dir,
                "--output",
                str(tmp_path / "never"),
            ]
        )
