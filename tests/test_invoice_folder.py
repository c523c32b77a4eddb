"""Tests for incremental invoice ingestion from a PDF folder. All files are synthetic, some deliberately corrupt."""

from tableferry.plans.invoices import sync_invoice_folder
from tests.odd_tables import build_pdf_from_objects, build_simple_pdf
from tests.support import write_file, collect_sorted_tuples


def invoice(*pages):
    return build_simple_pdf(
        [b"BT /F1 9 Tf 10 700 Td (%s) Tj ET" % text for text in pages], packed=True
    )


def test_sync_loads_new_files_records_failures_and_uses_fallback_only_for_unreadable_pdfs(
    target, tmp_path
):
    folder = tmp_path / "inbox"
    write_file(
        folder,
        "2024/a.pdf",
        invoice(b"Invoice No: A-1", b"", b"Total amount: 1.012,50"),
    )
    write_file(folder, "b.pdf", invoice(b"Invoice No: B-2", b"Total amount: 5"))
    write_file(
        folder,
        "no pages.pdf",
        build_pdf_from_objects(
            [b"<< /Type /Catalog /Pages 2 0 R >>", b"<< /Type /Pages /Kids [] >>"]
        ),
    )
    write_file(folder, "cut.pdf", invoice(b"Invoice No: X-0")[:-20])
    write_file(folder, "empty.pdf", b"")
    write_file(folder, "other.txt", invoice(b"Invoice No: X-1"))
    first_run_df = sync_invoice_folder(str(folder), target).select(
        "invoice_id", "raw_text"
    )
    assert (
        dict(collect_sorted_tuples(first_run_df))["A-1"]
        == "Invoice No: A-1\n\nTotal amount: 1.012,50"
    )

    write_file(
        folder, "reissue.pdf", invoice(b"Invoice No: B-2 Total amount: 7"), day=2
    )
    write_file(folder, "scan.pdf", b"Invoice No: C-3", day=2)
    write_file(folder, "noise.pdf", b"\xff", day=2)
    target.reload()
    invoices_df = sync_invoice_folder(
        str(folder), target, fallback=lambda content: [content.decode()]
    )
    assert collect_sorted_tuples(
        invoices_df.select("invoice_id", "file_key", "pages", "total_amount")
    ) == [
        ("A-1", "2024/a.pdf", 3, 1012.5),
        ("B-2", "reissue.pdf", 1, 7.0),
        ("C-3", "scan.pdf", 1, None),
    ]
    errors = dict(
        collect_sorted_tuples(target.table("failed_files").select("file_key", "error"))
    )
    assert errors.pop("noise.pdf").startswith("UnicodeDecodeError")
    assert errors == {"cut.pdf": "cut_off", "empty.pdf": "not_a_pdf"}
    skip_reasons = dict(
        collect_sorted_tuples(
            target.table("skipped_files").select("file_key", "reason")
        )
    )
    assert skip_reasons == dict.fromkeys([*errors, "noise.pdf"], "unreadable") | {
        "no pages.pdf": "no_invoice_number"
    }
