"""Jobs that decode binary documents in parallel."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, lit, posexplode, to_json

from tableferry.destination import Destination
from tableferry.execution import stage
from tableferry.loading import get_saved_timestamp
from tableferry.operators.key_sets import KeySet
from tableferry.operators.page_layout import CELL, page_texts, extract_table_cells
from tableferry.sources.documents import Decoder, decode_documents, extract_page_tables
from tableferry.sources.files import filter_new_files, read_folder
from tableferry.sources.page_drawings import extract_drawn_items
from tableferry.sources.pdf_objects import extract_page_streams
from tableferry.sources.tables import read_table
from tableferry.specs import TableSpec

DOCUMENTS = TableSpec("documents", key=("file_key",))


def sync_pdf_folder(
    folder: str, target: Destination, decoder: Decoder, max_tasks: int | None = None
) -> DataFrame:
    """Decode PDF files modified since the last run using `decoder`, and upsert them into the `documents` table.

    That table is the input to `invoices.sync_invoices`. Files that fail to decode are listed in `skipped_documents`
    with their error and do not fail the job. `max_tasks` limits the number of files decoded concurrently.

    Returns:
        One row per stored page: `file_key`, 1-based `page_no`, `text`, and `tables` as JSON.
    """
    files = read_folder(
        target.spark, folder, "*.pdf", get_saved_timestamp(target, "documents_cursor")
    ).drop("size_bytes")
    if max_tasks:
        files = files.coalesce(max_tasks)
    decoded_df = stage(
        decode_documents(files.withColumnRenamed("object_key", "file_key"), decoder)
    )
    target.upsert(DOCUMENTS, decoded_df.where(isnull("error")).drop("error"))
    target.quarantine(
        "skipped_documents", decoded_df.dropna(subset="error").drop("page_texts")
    )
    target.commit(decoded_df.agg(F.max("last_modified").alias("documents_cursor")))

    pages = target.table(DOCUMENTS.name).select(
        "file_key", posexplode("page_texts").alias("page_no", "text")
    )
    return pages.withColumns(
        {
            "page_no": pages["page_no"] + 1,
            "tables": to_json(extract_page_tables(pages["text"])),
        }
    )


def pdf_text_decode(
    spark: SparkSession, data_dir: str, target: Destination | None = None
) -> DataFrame:
    """Parse the simple, machine-generated PDFs in `pdf_files` into the `pdf_pages` and `pdf_table_cells` tables.

    Only files modified after the saved cursor are read, and their existing rows are replaced. Files that fail to
    decode are listed in `failed_files`. Returns the union of cells and pages; pages have table, row and column 0.
    """
    target = target or Destination(spark)
    page_key = ["file_key", "page_no"]
    files = filter_new_files(
        read_table(spark, data_dir, "pdf_files"),
        ".pdf",
        get_saved_timestamp(target, "pdf_cursor"),
        "file_key",
    )
    (pages, failed_files), file_metadata = extract_page_streams(files), files.drop(
        "content"
    )
    decoded_files = file_metadata.join(failed_files, "file_key", "anti")
    drawn_items = stage(extract_drawn_items(pages, page_key))
    text_df = (
        pages.select(*page_key)
        .join(page_texts(drawn_items, page_key), page_key, "left")
        .fillna({"text": ""})
    )

    for table_name, df in {
        "pdf_pages": text_df,
        "pdf_table_cells": extract_table_cells(drawn_items, page_key),
    }.items():
        if (existing_df := target.stored(table_name)) is not None:
            df = df.unionByName(KeySet(decoded_files, ["file_key"]).others(existing_df))
        target.replace(table_name, df)
    target.quarantine("failed_files", file_metadata.join(failed_files, "file_key"))
    target.commit(decoded_files.agg(F.max("last_modified").alias("pdf_cursor")))
    page_rows = target.table("pdf_pages").withColumns(dict.fromkeys(CELL, lit(0)))
    return target.table("pdf_table_cells").unionByName(page_rows)
