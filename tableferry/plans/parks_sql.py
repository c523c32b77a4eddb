"""DuckDB reference query for the job in `parks`."""

from tableferry.plans.common_sql import RECORDS_CTE, qualify_latest, parse_decimal

PARK_DIRECTORY_SYNC_SQL = f"""
WITH {RECORDS_CTE}
SELECT table_name, coalesce(doc->>'id', 'Unknown ID') AS record_id,
    coalesce(
        if(table_name = 'parks', doc->>'fullName', doc->>'title'),
        if(table_name IN ('parks', 'park_people'), 'No Name', 'No Title')
    ) AS title,
    coalesce(
        if(table_name IN ('parks', 'alerts'), doc->>'description', doc->>'listingDescription'),
        if(table_name = 'articles', '', 'No Description')
    ) AS description,
    coalesce(array_to_string([
        coalesce(json_extract_string(part, if(table_name = 'parks', 'name', 'parkCode')), '')
        FOR part IN CASE table_name
            WHEN 'parks' THEN json_extract(doc, '$.activities[*]')
            WHEN 'alerts' THEN [doc]
            ELSE json_extract(doc, '$.relatedParks[*]') END
    ], ', '), '') AS related,
    if(table_name = 'parks', {parse_decimal("doc->>'latitude'", "DOUBLE")}, NULL) AS latitude,
    if(table_name = 'parks', {parse_decimal("doc->>'longitude'", "DOUBLE")}, NULL) AS longitude
FROM records WHERE table_name IN ('parks', 'alerts', 'articles', 'park_people')
{qualify_latest("table_name, record_id", "record_no")}
"""
