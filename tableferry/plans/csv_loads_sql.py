"""DuckDB reference query for `csv_loads.new_file_listing`."""

NEW_FILE_LISTING_SQL = """
SELECT object_key, last_modified, octet_length(content) AS size_bytes,
    row_number() OVER (ORDER BY last_modified, object_key) AS file_rank, max(last_modified) OVER () AS new_cursor
FROM bucket_files WHERE ends_with(object_key, '.csv') AND last_modified > TIMESTAMPTZ '2024-07-01 00:00:00+00'
"""
