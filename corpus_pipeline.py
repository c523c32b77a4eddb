"""Preprocess raw documents into token IDs for training.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <data folder> <output folder>

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` contains the `documents` and `benchmark` tables.
All stages but the last return the retained rows with their input columns, regardless of column names.
Empty input gives empty output, texts are never truncated, and rows that share a `doc_id` are kept or dropped together.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size

from tableferry.execution import WorkFolder
from tableferry.llm import byte_bpe
from tableferry.llm.decontamination import drop_contaminated
from tableferry.llm.language_id import fit_profiles, filter_by_language
from tableferry.llm.line_dedup import remove_repeated_lines
from tableferry.llm.near_dedup import drop_near_duplicates
from tableferry.llm.queries import BYTE_VOCABULARY
from tableferry.llm.tables import read_corpus_table
from tableferry.llm.words import get_tokenizer_path
from tableferry.session import build_session


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that match any language labeled in the corpus, regardless of their own label.

    Texts that are null or contain no letters are dropped. If no row is labeled, no profiles can be fitted and only
    those texts are dropped. Otherwise, missing labels are filled with the detected language.
    """
    profiles = fit_profiles(docs)
    return (
        filter_by_language(docs, profiles, fill="lang")
        if profiles
        else docs.where(col("text").rlike(r"\p{L}"))
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated three-line windows, drop documents left blank, and recompute `n_chars`."""
    return remove_repeated_lines(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest `doc_id` in each near-duplicate cluster. Texts without words are all kept."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from a benchmark item. Texts without words are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's `token_ids`, `n_tokens` and a round-trip check. Null text is treated as empty."""
    tokenizer = byte_bpe.load_tokenizer(get_tokenizer_path(BYTE_VOCABULARY))
    encoded = byte_bpe.encode(
        docs, tokenizer, round_trip=True, keep=("doc_id", "lang", "source", "text")
    )
    is_lossless = col("decoded_bytes") == coalesce("text", lit("")).cast("binary")
    n_tokens = size("token_ids").cast("bigint")
    return encoded.withColumns({"n_tokens": n_tokens, "round_trips": is_lossless}).drop(
        "text", "decoded_bytes"
    )


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_documents),
    ("decontamination", decontaminate),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents. Each reads the previous stage's output from the checkpoint directory.

    A stage's staged input and intermediate results are deleted once its output is written.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    work_dir = WorkFolder(spark)
    *upstream_stages, final_stage = (stage_fn for _, stage_fn in STAGES)
    for stage_fn in upstream_stages:
        next_work_dir = WorkFolder(spark)
        with work_dir:
            docs = next_work_dir.stage(stage_fn(spark, docs, sf_dir))
        work_dir = next_work_dir
    return final_stage(spark, docs, sf_dir)


if __name__ == "__main__":
    data_dir, output_dir = sys.argv[1:]
    session = build_session()
    with WorkFolder(session):
        run(session, data_dir).write.parquet(output_dir)
