"""Jobs that extract invoices from the page text in `invoice_files` or from a folder of PDF files."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull

from tableferry.destination import Destination
from tableferry.execution import WorkFolder, stage, with_computed
from tableferry.functions.numbers import parse_amount
from tableferry.functions.text import (
    extract_first_match,
    extract_labelled_value,
    strip,
    split_nonempty_lines,
)
from tableferry.functions.times import parse_written_date
from tableferry.loading import get_saved_timestamp
from tableferry.operators.merge import get_latest_records
from tableferry.operators.quality import quarantine
from tableferry.sources.documents import Decoder, assemble_text, decode_pdfs
from tableferry.sources.files import FileTree, filter_new_files, read_folder
from tableferry.sources.tables import read_table
from tableferry.specs import TableSpec

# Patterns for labelled invoice fields. They are case-insensitive, and the first one that matches is used.
INVOICE_ID_PATTERNS = (
    r"INVOICE\s+Serial\s+No\.\s*([a-z0-9.-]+)",
    r"Invoice\s*Serial\s*No\.\s*[:-]?\s*(\S+)",
    r"Invoice\s*No\.?\s*[:#-]?\s*(\S+)",
    r"Serial\s*No\.\s*[:-]?\s*(\S+)",
)
_YEAR_FIRST_PATTERN = r"[:\s]*([0-9]{4}[-/][0-9]{2}[-/][0-9]{2})"
_YEAR_LAST_PATTERN = r"[:\s]*([0-9]{1,2}[-/][0-9]{1,2}[-/][0-9]{2,4})"
_MONTH_NAME_PATTERN = r"[:\s]*([a-z]+\s+[0-9]{1,2},?\s+[0-9]{4})"
DATE_PATTERNS = {
    "invoice_date": (
        rf"Invoice\s+date{_YEAR_FIRST_PATTERN}",
        rf"Invoice\s+date{_YEAR_LAST_PATTERN}",
        rf"Invoice\s+date{_MONTH_NAME_PATTERN}",
    ),
    "due_date": (
        rf"Please pay until{_YEAR_FIRST_PATTERN}",
        rf"Please pay until{_YEAR_LAST_PATTERN}",
        rf"Due\s+date{_YEAR_LAST_PATTERN}",
        rf"Due\s+date{_MONTH_NAME_PATTERN}",
    ),
}
CONTACT_PATTERNS = {
    "address": r"Address[:\s]([^\n]+)",
    "email": r"Email[:\s]*([a-z0-9._%+-]{1,64}@[a-z0-9.-]{1,255}\.[a-z]{2,})",
    "phone": r"Phone[:\s]*([0-9+\s()-]{1,30})",
    "code": r"Code[:\s]*([0-9a-z_-]{1,50})",
    "vat_code": r"VAT\s*code[:\s]*([0-9a-z_-]{1,30})",
    "amount_in_words": r"Amount in words[:\s]([^\n]+)",
}
TOTAL_LABELS = {
    "discount": r"Total\s*discount",
    "taxable_amount": r"Taxable\s*amount",
    "tax_rate": r"Tax\s*rate",
    "total_taxes": r"Total\s*taxes",
    "shipping": r"Shipping",
    "total_amount": r"Total\s*amount",
}
TOTAL_FALLBACK_PATTERNS = (
    r"Total amount[:\s]*([0-9.,]+)",
    r"Total\s*amount[:\s]*([0-9.,]+)",
    r"Total\s*due[:\s]*([0-9.,]+)",
)
TAX_RATE_PATTERN = r"([0-9]{1,3})"

INVOICES = TableSpec("invoices", key=("invoice_id",))


def sync_invoices(files_df: DataFrame, target: Destination) -> DataFrame:
    """Upsert the PDF documents modified since the last run into a table keyed by invoice number.

    If several files share an invoice number, the latest is kept. Unreadable files and files without an invoice
    number are recorded in `skipped_files`.
    """
    documents_df = _assemble_new_documents(
        files_df, get_saved_timestamp(target, "invoices_cursor")
    )
    keyed_df = with_computed(
        documents_df,
        "invoice_id",
        extract_first_match(col("full_text"), INVOICE_ID_PATTERNS),
    )
    rules = {"unreadable": col("failed"), "no_invoice_number": isnull("invoice_id")}
    accepted_df, skipped_df = quarantine(keyed_df, rules)
    invoice_text_df = accepted_df.select(
        "invoice_id", "file_key", "last_modified", "pages", "full_text"
    )
    target.upsert(
        INVOICES,
        extract_invoices(
            get_latest_records(
                invoice_text_df, INVOICES.key, ["last_modified", "file_key"]
            )
        ),
    )
    target.quarantine(
        "skipped_files", skipped_df.select("file_key", "last_modified", "reason")
    )
    target.commit(documents_df.agg(F.max("last_modified").alias("invoices_cursor")))
    return target.table(INVOICES.name)


def sync_invoice_folder(
    folder: str | FileTree, target: Destination, fallback: Decoder | None = None
) -> DataFrame:
    """Incrementally load a directory tree of PDF files into `invoices` and return the table. See `sync_invoices`.

    Executors list the tree and fetch each new file once. Files that cannot be decoded, including empty files, are also
    recorded in `failed_files` with their `error`. The tables and cursor are published in a single commit.

    Args:
        folder: Root of the directory tree.
        target: Destination whose state stores the cursor.
        fallback: PDF decoder for files that `decode_pdfs` does not support.
    """
    with WorkFolder(target.spark):
        files_df = read_folder(
            target.spark,
            folder,
            "*.pdf",
            get_saved_timestamp(target, "invoices_cursor"),
        )
        fetched_df = stage(
            files_df.select(
                col("object_key").alias("file_key"), "last_modified", "content"
            )
        )
        documents_df = stage(decode_pdfs(fetched_df, fallback))
        target.quarantine(
            "failed_files", documents_df.dropna(subset="error").drop("page_texts")
        )
        return sync_invoices(documents_df, target)


def extract_invoices(documents_df: DataFrame) -> DataFrame:
    """Extract dates, contact fields and totals from `full_text`, then rename that column to `raw_text`.

    A total at the start of a line takes precedence over one found elsewhere in the text.
    """
    extracted_df = _with_totals(
        documents_df.withColumns(_extract_dates() | _extract_contact_fields())
    )
    fallback_total = parse_amount(
        extract_first_match(col("full_text"), TOTAL_FALLBACK_PATTERNS)
    )
    invoices_df = extracted_df.withColumn(
        "total_amount", coalesce("total_amount", fallback_total)
    )
    return invoices_df.withColumnRenamed("full_text", "raw_text")


def invoice_sync(
    spark: SparkSession, data_dir: str, target: Destination | None = None
) -> DataFrame:
    """Load `invoice_files` into the `invoices` table and return each invoice's source file and total."""
    invoices_df = sync_invoices(
        read_table(spark, data_dir, "invoice_files"), target or Destination(spark)
    )
    return invoices_df.select("invoice_id", "file_key", "pages", "total_amount")


def document_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each document's page text and flag files that could not be opened."""
    documents_df = _assemble_new_documents(read_table(spark, data_dir, "invoice_files"))
    return documents_df.select(
        "file_key", "failed", "pages", "unreadable_pages", "full_text"
    )


def invoice_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each document's invoice date and due date in any supported format."""
    return (
        _read_valid_documents(spark, data_dir)
        .withColumns(_extract_dates())
        .select("file_key", *DATE_PATTERNS)
    )


def invoice_contact_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the labelled contact fields from each document."""
    return (
        _read_valid_documents(spark, data_dir)
        .withColumns(_extract_contact_fields())
        .select("file_key", *CONTACT_PATTERNS)
    )


def invoice_labelled_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each document's labelled totals, handling different decimal and thousands separators."""
    return _with_totals(_read_valid_documents(spark, data_dir)).select(
        "file_key", *TOTAL_LABELS
    )


def _assemble_new_documents(
    files_df: DataFrame, modified_after: datetime | None = None
) -> DataFrame:
    return assemble_text(
        filter_new_files(files_df, ".pdf", modified_after, key="file_key")
    )


def _read_valid_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return _assemble_new_documents(read_table(spark, data_dir, "invoice_files")).where(
        ~col("failed")
    )


def _extract_dates() -> dict[str, Column]:
    text = col("full_text")
    return {
        name: parse_written_date(extract_first_match(text, patterns))
        for name, patterns in DATE_PATTERNS.items()
    }


def _extract_contact_fields() -> dict[str, Column]:
    text = col("full_text")
    return {
        name: strip(extract_first_match(text, [pattern]))
        for name, pattern in CONTACT_PATTERNS.items()
    }


def _with_totals(documents_df: DataFrame) -> DataFrame:
    def parse_tax_rate(line: Column) -> Column:
        return extract_first_match(line, [TAX_RATE_PATTERN]).cast("int")

    lines = col("_lines")
    totals = {
        name: extract_labelled_value(
            lines, label, parse_tax_rate if name == "tax_rate" else parse_amount
        )
        for name, label in TOTAL_LABELS.items()
    }
    return (
        with_computed(documents_df, "_lines", split_nonempty_lines(col("full_text")))
        .withColumns(totals)
        .drop("_lines")
    )
