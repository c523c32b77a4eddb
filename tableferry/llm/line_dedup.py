"""Line-level deduplication of text repeated across the corpus, such as menus, footers and copied paragraphs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    col,
    flatten,
    greatest,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    size,
    split,
    struct,
    when,
    xxhash64,
    zip_with,
)

from tableferry.execution import stage
from tableferry.functions.binding import evaluate_once
from tableferry.llm.identity import with_text_ids
from tableferry.llm.joins import unique_column_name, with_group_minimum
from tableferry.llm.spans import total_span_length, merge_spans, spans_or_empty

WINDOW_LINES = 3


def find_repeated_line_spans(
    docs: DataFrame, window_size: int = WINDOW_LINES
) -> DataFrame:
    """Return `doc_id` and the zero-based line `spans` covered by any occurrence of a window after its first.

    A window is `window_size` consecutive lines, matched exactly by a 128-bit hash. Entirely blank windows are ignored.
    The first occurrence is the one with the smallest `doc_id`, then the lowest line number. Lines are split on LF.
    Each `doc_id` must identify a single text; use `with_text_ids` to generate such IDs.
    """
    doc_lines = docs.where(isnotnull("doc_id")).select(
        "doc_id", _lines(col("text")).alias("lines")
    )
    exploded = doc_lines.select(
        "doc_id", "lines", posexplode_outer("lines").alias("start", "line")
    )
    content = array_join(F.slice("lines", col("start") + 1, window_size), "\n")
    windows = stage(
        exploded.where(
            (col("start") + window_size <= size("lines")) & content.rlike(r"\S")
        ).select(
            xxhash64(content).alias("high"),
            xxhash64(lit(1), content).alias("low"),
            "doc_id",
            "start",
        )
    )
    position = struct("doc_id", "start")
    duplicates = with_group_minimum(windows, ["high", "low"], position, "first").where(
        position != col("first")
    )
    return merge_spans(
        duplicates.select("doc_id", "start", (col("start") + window_size).alias("end"))
    )


def dedup_lines(docs: DataFrame, window_size: int = WINDOW_LINES) -> DataFrame:
    """Remove the lines found by `find_repeated_line_spans` and report what was removed.

    Returns `doc_id`, the cleaned `text`, the removed `spans`, `n_lines` and `n_removed` for each input row.

    Windows are matched against the original input, not the cleaned text. A text shorter than one window is unchanged.
    A null text stays null; null and empty texts have zero lines. Duplicate rows count as one document, while different
    texts with the same ID count as separate documents, ordered by their SHA-256.
    """
    with_spans = _with_repeated_spans(
        docs.select("doc_id", "text"), window_size, "spans"
    )
    text = col("text")
    spans = spans_or_empty(col("spans"))
    return with_spans.select(
        "doc_id",
        _remove_line_spans(text, col("spans")).alias("text"),
        spans.alias("spans"),
        when(text != "", size(_lines(text)))
        .otherwise(0)
        .cast("bigint")
        .alias("n_lines"),
        total_span_length(spans).alias("n_removed"),
    )


def remove_repeated_lines(
    docs: DataFrame, window_size: int = WINDOW_LINES
) -> DataFrame:
    """Clean `text` as in `dedup_lines`, preserving all columns and dropping rows that the removal leaves blank."""
    spans_col = unique_column_name(docs, "spans")
    with_spans = _with_repeated_spans(docs, window_size, spans_col)
    cleaned = with_spans.withColumn(
        "text", _remove_line_spans(col("text"), col(spans_col))
    )
    return cleaned.where(isnull(spans_col) | col("text").rlike(r"\S")).drop(spans_col)


def _with_repeated_spans(
    docs: DataFrame, window_size: int, spans_col: str
) -> DataFrame:
    text_id_col = unique_column_name(docs, "text_id")
    with_ids = with_text_ids(docs, text_id_col).rows
    spans = find_repeated_line_spans(
        with_ids.select(col(text_id_col).alias("doc_id"), "text"), window_size
    )
    return with_ids.join(spans.toDF(text_id_col, spans_col), text_id_col, "left").drop(
        text_id_col
    )


def _lines(text: Column) -> Column:
    return split(text, "\n")


def _remove_line_spans(text: Column, spans: Column) -> Column:
    def exclude_spans(lines: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], size(lines))
        gaps = zip_with(
            starts,
            ends,
            lambda start, end: F.slice(lines, start + 1, greatest(end - start, lit(0))),
        )
        return flatten(gaps)

    return when(spans.isNull(), text).otherwise(
        array_join(evaluate_once(_lines(text), exclude_spans), "\n")
    )
