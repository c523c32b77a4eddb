"""DuckDB reference query for `invoices.document_text`."""

DOCUMENT_TEXT_SQL = """
SELECT file_key, page_texts IS NULL AS failed, len(page_texts)::INT AS pages,
    len([page FOR page IN page_texts IF page IS NULL])::INT AS unreadable_pages,
    if(len(page_texts) = 0, '', array_to_string([coalesce(page, '') FOR page IN page_texts], chr(10))) AS full_text
FROM invoice_files WHERE ends_with(file_key, '.pdf')
"""
