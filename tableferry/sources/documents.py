"""Extract per-page text from documents.

In `page_texts`, a null array means the file could not be opened, and a null element means the page is unreadable.
"""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_remove,
    array_size,
    arrow_udf,
    coalesce,
    collect_list,
    concat,
    isnull,
    lit,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    transform,
)

from tableferry.functions.text import strip
from tableferry.operators.page_layout import page_texts
from tableferry.sources.page_drawings import extract_drawn_items
from tableferry.sources.pdf_objects import extract_page_streams

# Decodes a file's bytes into per-page text, with tab-separated cells in table rows.
Decoder = Callable[[bytes], Sequence[str | None]]

_DECODE_RESULT_TYPE = pa.struct(
    {"page_texts": pa.list_(pa.string()), "error": pa.string()}
)


def decode_pdfs(files_df: DataFrame, fallback: Decoder | None = None) -> DataFrame:
    """Replace each file's `content` with its `page_texts` or an `error`. `file_key` must be unique.

    Simple PDFs are parsed natively in Spark, in parallel by page, and corrupt pages produce empty text. Only files
    rejected by that parser go to `fallback`; without a fallback, `error` holds the rejection reason. The input is
    scanned more than once, so materialize it first if it is read from a directory.
    """
    (pages_df, failed_df), page_key = extract_page_streams(files_df), [
        "file_key",
        "page_no",
    ]
    page_text_df = (
        pages_df.select(*page_key)
        .join(
            page_texts(extract_drawn_items(pages_df, page_key), page_key),
            page_key,
            "left",
        )
        .fillna({"text": ""})
    )
    ordered_texts = sort_array(collect_list(struct("page_no", "text"))).getField("text")
    file_texts_df = page_text_df.groupBy("file_key").agg(
        ordered_texts.alias("page_texts")
    )
    accepted_df = (
        files_df.drop("content")
        .join(failed_df, "file_key", "anti")
        .join(file_texts_df, "file_key", "left")
    )
    decoded_df = accepted_df.withColumn("page_texts", coalesce("page_texts", array()))
    if fallback:
        rejected_df = decode_documents(
            files_df.join(failed_df, "file_key", "semi"), fallback
        )
    else:
        rejected_df = files_df.drop("content").join(
            failed_df.withColumnRenamed("reason", "error"), "file_key"
        )
    return decoded_df.unionByName(rejected_df, allowMissingColumns=True)


def decode_documents(files_df: DataFrame, decoder: Decoder) -> DataFrame:
    """Replace each file's `content` with its `page_texts`, or with the `error` raised by the decoder."""

    def decode(content: bytes) -> dict[str, object]:
        try:
            return {"page_texts": list(decoder(content))}
        except Exception as error:
            return {"error": f"{type(error).__name__}: {error}"}

    @arrow_udf("page_texts array<string>, error string")
    def decode_batch(contents: pa.Array) -> pa.Array:
        return pa.array(
            [decode(content.as_py()) for content in contents], _DECODE_RESULT_TYPE
        )

    passthrough_columns = [name for name in files_df.columns if name != "content"]
    return files_df.withColumn("_decoded", decode_batch("content")).select(
        *passthrough_columns, "_decoded.*"
    )


def extract_page_tables(text: Column) -> Column:
    """Extract a page's tables as arrays of rows of cells. A table is two or more consecutive lines containing tabs."""
    blocks = regexp_extract_all(
        concat(text, lit("\n")), lit(r"(?dm)(?:^[^\t\n]*+\t[^\n]*+\n){2,}+"), 0
    )

    def parse_table(block: Column) -> Column:
        lines = array_remove(split(block, "\n"), "")
        return transform(lines, lambda line: transform(split(line, "\t"), strip))

    return transform(blocks, parse_table)


def assemble_text(documents_df: DataFrame) -> DataFrame:
    """Add `failed`, `pages`, `unreadable_pages`, and `full_text` (the page texts joined with newlines)."""
    page_count = array_size("page_texts")
    return documents_df.withColumns(
        {
            "failed": isnull("page_texts"),
            "pages": page_count,
            "unreadable_pages": page_count - array_size(array_compact("page_texts")),
            "full_text": array_join("page_texts", "\n", null_replacement=""),
        }
    )
