"""DuckDB SQL equivalent of the job in `web_pages`."""

HTML_LINE_SYNC_SQL = r"""
WITH texts AS (SELECT page_id, regexp_replace(html, '<[^>]+>', '', 'g') AS text FROM pages),
lines AS (
    SELECT page_id, place, regexp_replace(line, '^[\t\p{Z}]+|[\t\p{Z}]+$', '', 'g') AS content
    FROM texts, unnest(regexp_split_to_array(text, '[\n\x0B\f\r\x1C-\x1E\x{85}\x{2028}\x{2029}]'))
        WITH ORDINALITY AS element(line, place)
)
SELECT row_number() OVER (ORDER BY page_id, place) - 1 AS id, page_id, content FROM lines WHERE content <> ''
"""
