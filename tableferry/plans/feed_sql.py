"""DuckDB reference queries that reproduce the output of the jobs in the `feed_*` modules."""

from tableferry.plans.common_sql import (
    RECORDS_CTE,
    parse_compact_date,
    text_if_matches,
    parse_iso_timestamp,
    parse_iso_date,
    parse_json_object,
    qualify_latest,
    parse_decimal,
    json_to_bigint,
)

_ID_EXPR = json_to_bigint("doc->'id'")

MULTI_TABLE_FEED_SYNC_SQL = f"""
WITH {RECORDS_CTE},
keyed AS (
    SELECT *, json_extract(doc, CASE
        WHEN table_name IN ('samples', 'readings', 'posts', 'parks', 'alerts', 'articles', 'park_people') THEN 'id'
        WHEN table_name = 'visits' THEN 'name'
        WHEN table_name = 'food_recalls' THEN 'event_id'
        WHEN table_name = 'tobacco_reports' THEN 'report_id'
        WHEN table_name = 'vet_events' THEN 'unique_aer_id_number' END) AS member
    FROM records
)
SELECT table_name, member->>'$' AS row_key, record_no, payload,
    count(*) OVER (PARTITION BY table_name, row_key) AS upserts
FROM keyed WHERE json_type(member) IN ('VARCHAR', 'BIGINT', 'UBIGINT') AND row_key <> ''
{qualify_latest("table_name, row_key", "record_no")}
"""

NEW_TABLE_BACKFILL_SYNC_SQL = """
SELECT DISTINCT record_no, table_name, changed_at,
    coalesce(cursor_at, TIMESTAMPTZ '2024-01-01 00:00:00+00') AS read_from,
    if(cursor_at IS NULL, 'backfill', 'resume') AS sync_mode
FROM source_records LEFT JOIN sync_cursors ON state_key = 'records/' || table_name
WHERE changed_at > read_from AND changed_at <= TIMESTAMPTZ '2025-01-01 00:00:00+00'
"""

CURSOR_ADVANCE_SQL = f"""
WITH candidates AS (
    SELECT table_name, changed_at AS cursor_at, record_no AS id, false AS saved FROM source_records
    UNION ALL
    SELECT state_key[9:], cursor_at, last_id, true FROM sync_cursors WHERE starts_with(state_key, 'records/')
)
SELECT table_name, cursor_at, if(cursor_at IS NULL, NULL, id) AS last_id,
    cursor_at IS NOT NULL AND NOT saved AS advanced
FROM candidates {qualify_latest("table_name", "cursor_at", "id", "saved")}
"""

REPORT_DATE_RANGE_READ_SQL = f"""
WITH {RECORDS_CTE},
dated AS (
    SELECT record_no, table_name, json_extract_string(doc, CASE table_name
        WHEN 'drug_ndc' THEN 'listing_expiration_date' WHEN 'drug_event' THEN 'receivedate'
        WHEN 'drug_label' THEN 'effective_time' WHEN 'drug_enforcement' THEN 'report_date'
        WHEN 'food_recalls' THEN 'report_date' END) AS written,
        {parse_compact_date("written")} AS record_date
    FROM records
)
SELECT record_no, table_name, record_date, max(record_date) OVER (PARTITION BY table_name) AS new_cursor
FROM dated
WHERE if(table_name = 'food_recalls', record_date BETWEEN '2024-12-02' AND '2025-01-01', record_date >= '2024-07-01')
"""

_SAMPLE_COLUMN_EXPRS = {
    "flag": "if(json_type(doc->'flag') = 'BOOLEAN', doc->>'flag', NULL)::BOOLEAN",
    "small": "TRY_CAST(" + json_to_bigint("doc->'small'") + " AS SMALLINT)",
    "big": json_to_bigint("doc->'big'"),
    "amount": parse_decimal("doc->>'amount'", "DECIMAL(15, 2)"),
    "ratio": "TRY_CAST(TRY_CAST((doc->'ratio')::VARCHAR AS DOUBLE) AS FLOAT)",
    "score": "TRY_CAST((doc->'score')::VARCHAR AS DOUBLE)",
    "day": parse_iso_date("doc->>'day'"),
    "local_time": "try_strptime("
    + text_if_matches("doc->>'local_time'", r"\S{19}")
    + ", '%Y-%m-%dT%H:%M:%S')",
    "utc_time": parse_iso_timestamp("doc->>'utc_time'"),
    "blob": "hex(TRY(from_base64(doc->>'blob')))",
}
_SAMPLE_COLUMNS = ", ".join(
    f'{expr} AS "{name}"' for name, expr in _SAMPLE_COLUMN_EXPRS.items()
)
_SAMPLE_FAILURE_COUNT_EXPR = " + ".join(
    f"((doc->>'{name}') IS NOT NULL AND \"{name}\" IS NULL)::INT"
    for name in _SAMPLE_COLUMN_EXPRS
)

DECLARED_TYPES_SYNC_SQL = f"""
WITH {RECORDS_CTE},
samples AS (
    SELECT {_ID_EXPR} AS id, {_SAMPLE_COLUMNS}, doc
    FROM records WHERE table_name = 'samples' AND id IS NOT NULL {qualify_latest("id", "record_no")}
)
SELECT * EXCLUDE (doc) RENAME (blob AS blob_hex), doc->>'markup' AS markup, doc->>'label' AS label,
    (doc->>'extra')::JSON AS extra, doc->>'remark' AS remark, doc->>'origin' AS origin,
    {_SAMPLE_FAILURE_COUNT_EXPR} AS failed_values
FROM samples
"""

# One row per non-null field of each record, with the value's type in `kind`.
_FIELDS_CTE = f"""{RECORDS_CTE},
members AS (
    SELECT record_no, sync_no, table_name, doc, key AS column_name, value->>'$' AS text,
        {json_to_bigint("value")} AS whole,
        CASE WHEN whole BETWEEN -2147483648 AND 2147483647 THEN 'INT' WHEN whole IS NOT NULL THEN 'LONG'
            WHEN type IN ('OBJECT', 'ARRAY') THEN 'JSON' WHEN type = 'VARCHAR' THEN 'STRING'
            WHEN type = 'BOOLEAN' THEN 'BOOLEAN' ELSE 'DOUBLE' END AS kind
    FROM records, json_each(doc) WHERE type <> 'NULL'
)"""
_COLUMN_TYPE_EXPR = """CASE
    WHEN min(kind) = max(kind) THEN min(kind)
    WHEN bool_and(whole IS NOT NULL) THEN 'LONG'
    WHEN bool_and(coalesce(abs(whole::HUGEINT) <= 9007199254740992, kind = 'DOUBLE')) THEN 'DOUBLE'
    ELSE 'STRING' END"""

INFERRED_TYPES_SYNC_SQL = f"""
WITH {_FIELDS_CTE}
SELECT table_name, column_name, {_COLUMN_TYPE_EXPR} AS column_type, count(*) AS filled_records
FROM members GROUP BY table_name, column_name
"""

_JSON_NUMBER_EXPR = text_if_matches("text", r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?")

SCHEMA_CHANGE_SYNC_SQL = f"""
WITH {_FIELDS_CTE},
readings AS (SELECT {_ID_EXPR} AS id, sync_no, record_no FROM records WHERE table_name = 'readings' AND id IS NOT NULL),
final AS (FROM readings {qualify_latest("id", "sync_no", "record_no")}),
types AS (
    SELECT column_name, {_COLUMN_TYPE_EXPR} AS column_type
    FROM members SEMI JOIN readings USING (record_no) GROUP BY column_name
)
SELECT id, column_name, column_type, CAST({_JSON_NUMBER_EXPR} AS DOUBLE) AS number_value,
    if(number_value IS NULL, text, NULL) AS text_value
FROM final JOIN members USING (record_no) JOIN types USING (column_name) WHERE column_name <> 'id'
"""

SCHEMA_WIDENING_HISTORY_SQL = f"""
WITH {_FIELDS_CTE},
after_run AS (
    SELECT table_name, column_name, runs.sync_no, {_COLUMN_TYPE_EXPR} AS new_type
    FROM members JOIN (SELECT DISTINCT sync_no FROM records) runs ON members.sync_no <= runs.sync_no
    GROUP BY table_name, column_name, runs.sync_no
)
SELECT table_name, column_name, sync_no,
    lag(new_type) OVER (PARTITION BY table_name, column_name ORDER BY sync_no) AS old_type, new_type
FROM after_run QUALIFY old_type IS DISTINCT FROM new_type
"""

STRICT_POST_SYNC_SQL = f"""
WITH {RECORDS_CTE}
SELECT {_ID_EXPR} AS id, {json_to_bigint("doc->'userId'")} AS user_id, doc->>'title' AS title, doc->>'body' AS body
FROM records
WHERE table_name = 'posts' AND id IS NOT NULL AND list_sort(json_keys(doc)) = ['body', 'id', 'title', 'userId']
{qualify_latest("id", "record_no")}
"""

_VISIT_TIME_EXPR = text_if_matches(
    "doc->>'timestamp'", r"\d{4}.\d\d.\d\d \d\d:\d\d:\d\d"
)

MIXED_TIMESTAMP_SYNC_SQL = f"""
WITH {RECORDS_CTE},
visits AS (
    SELECT doc->>'name' AS name, try_strptime({_VISIT_TIME_EXPR}, ['%Y/%m/%d %H:%M:%S', '%Y-%m-%d %H:%M:%S']) AS clock
    FROM records WHERE table_name = 'visits' AND name IS NOT NULL AND clock IS NOT NULL
    {qualify_latest("name", "record_no")}
)
SELECT name, timezone('UTC', clock) AS event_time, strftime(clock, '%Y-%m-%dT%H:%M:%S+00:00') AS event_text
FROM visits
"""

_SLASH_DATE_EXPR = text_if_matches("doc->>'date_submitted'", r"\d\d/\d\d/\d{4}")

TOBACCO_REPORT_SYNC_SQL = f"""
WITH {RECORDS_CTE}
SELECT {json_to_bigint("doc->'report_id'")} AS report_id, coalesce(doc->>'nonuser_affected', '') AS nonuser_affected,
    coalesce(doc->>'reported_health_problems', '[]') AS reported_health_problems,
    coalesce((doc->>'number_health_problems')::BIGINT, 0) AS number_health_problems,
    coalesce((doc->>'number_product_problems')::BIGINT, 0) AS number_product_problems,
    coalesce((doc->>'number_tobacco_products')::BIGINT, 0) AS number_tobacco_products,
    number_health_problems + number_product_problems AS total_problems,
    number_health_problems > 0 AS has_health_problems, number_product_problems > 0 AS has_product_problems,
    coalesce(
        {parse_compact_date("doc->>'date_submitted'")}, try_strptime({_SLASH_DATE_EXPR}, '%m/%d/%Y')::DATE
    ) AS submitted_on,
    year(submitted_on)::INT AS submitted_year, month(submitted_on)::INT AS submitted_month,
    isodow(submitted_on)::INT - 1 AS day_of_week
FROM records WHERE table_name = 'tobacco_reports' AND report_id IS NOT NULL {qualify_latest("report_id", "record_no")}
"""


def _joined(field: str) -> str:
    return f"if((doc->>'{field}') = '[]', '', array_to_string((doc->>'{field}')::JSON->>'$[*]', '; '))"


FOOD_RECALL_SYNC_SQL = f"""
WITH {RECORDS_CTE}
SELECT doc->>'event_id' AS event_id, doc->>'recalling_firm' AS recalling_firm,
    doc->>'classification' AS classification, doc->>'report_date' AS report_date,
    {_joined("states")} AS states, {_joined("lot_numbers")} AS lot_numbers,
    if((doc->>'details') = '{{}}', '', doc->>'details') AS details,
    TIMESTAMPTZ '2025-01-01 00:00:00+00' AS _synced_at, 'batch_' || sync_no AS _batch_id,
    table_name AS _data_source
FROM records WHERE table_name = 'food_recalls' AND event_id IS NOT NULL {qualify_latest("event_id", "record_no")}
"""


def _row_key_sql(payload: str) -> str:
    key_expr = f"json_extract({parse_json_object(payload)}, 'id')"
    return f"if(json_type({key_expr}) IN ('VARCHAR', 'BIGINT', 'UBIGINT'), nullif({key_expr}->>'$', ''), NULL)"


QUARANTINE_REPLAY_SYNC_SQL = f"""
WITH repairs AS (
    SELECT record_no, repair_no, payload AS repaired FROM record_repairs {qualify_latest("record_no", "repair_no")}
),
first_load AS (
    SELECT DISTINCT *, changed_at IS NOT NULL AND {_row_key_sql("payload")} IS NOT NULL AS is_loaded FROM source_records
    WHERE table_name IN ('samples', 'readings', 'posts', 'parks', 'alerts', 'articles', 'park_people')
),
replay AS (
    SELECT record_no, table_name, is_loaded, if(is_loaded OR repair_no IS NULL, payload, repaired) AS tried
    FROM first_load LEFT JOIN repairs USING (record_no)
)
SELECT record_no, table_name, if(is_loaded, 'loaded', if(row_key IS NULL, 'quarantined', 'replayed')) AS outcome,
    row_key, tried AS payload,
    row_key IS NOT NULL AND record_no = max(record_no) OVER (PARTITION BY table_name, row_key) AS stored
FROM (SELECT *, {_row_key_sql("tried")} AS row_key FROM replay)
"""
