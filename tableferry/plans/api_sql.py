"""DuckDB SQL queries that reproduce the results of the jobs in the `api_*` modules."""

from tableferry.plans.common_sql import (
    RESPONSES_CTE,
    unnest_json_array,
    parse_iso_timestamp,
    parse_iso_date,
    parse_json_object,
    qualify_latest,
)

_USER_ENDPOINTS = "'users_offset', 'users_page', 'users_link', 'users_scroll'"
_UPDATED_AT = parse_iso_timestamp("item->>'updatedAt'")
_DATA_LENGTH = "coalesce(json_array_length(doc->'data'), 0)::BIGINT"


def _visits_cte(start_requests_sql: str, next_token: str) -> str:
    """Build the `visits` CTE: one row per request in each page chain, with its `step` and response `doc`."""
    return f"""RECURSIVE {RESPONSES_CTE},
    links AS (SELECT *, CAST({next_token} AS VARCHAR) AS next_token FROM answers),
    walk AS (
        SELECT endpoint, scope_id, chain, page_token, [page_token] AS seen FROM ({start_requests_sql})
        UNION ALL
        SELECT endpoint, scope_id, chain, next_token, list_append(seen, next_token)
        FROM walk JOIN links USING (endpoint, scope_id, page_token) WHERE NOT list_contains(seen, next_token)
    ),
    visits AS (SELECT *, len(seen) AS step FROM walk LEFT JOIN links USING (endpoint, scope_id, page_token))"""


def _first_pages_sql(endpoints: str) -> str:
    return f"""SELECT DISTINCT endpoint, scope_id, '' AS chain, '' AS page_token
        FROM api_responses WHERE endpoint IN ({endpoints})"""


def _users_sql(start_requests_sql: str, next_token: str) -> str:
    return f"""
    WITH {_visits_cte(start_requests_sql, f"CASE WHEN {_DATA_LENGTH} > 0 THEN {next_token} END")}
    SELECT scope_id, item->>'id' AS id, item->>'name' AS name, item->>'email' AS email,
        item->>'address' AS address, item->>'company' AS company, item->>'job' AS job,
        {_UPDATED_AT} AS updated_at, {parse_iso_timestamp("item->>'createdAt'")} AS created_at
    FROM visits, {unnest_json_array("data")} WHERE id IS NOT NULL {qualify_latest("scope_id, id", "step", "place")}"""


_NEXT_OFFSET = f"coalesce((doc->>'offset')::HUGEINT, 0) + {_DATA_LENGTH}"

OFFSET_USER_SYNC_SQL = _users_sql(
    _first_pages_sql("'users_offset'"),
    f"if({_NEXT_OFFSET} < coalesce((doc->>'total')::BIGINT, 0), {_NEXT_OFFSET}, NULL)",
)

_PAGE_NUMBER = "(doc->>'page')::BIGINT"

PAGE_NUMBER_USER_SYNC_SQL = _users_sql(
    _first_pages_sql("'users_page'"),
    f"if({_PAGE_NUMBER} > 0 AND {_PAGE_NUMBER} < (doc->>'total_pages')::BIGINT, {_PAGE_NUMBER} + 1, NULL)",
)

NEXT_LINK_USER_SYNC_SQL = _users_sql(
    _first_pages_sql("'users_link'"), "nullif(doc->>'next_page_url', '')"
)

SCROLL_TOKEN_USER_SYNC_SQL = _users_sql(
    """SELECT DISTINCT endpoint, scope_id, '' AS chain, coalesce(saved.page_token, '') AS page_token
    FROM api_responses LEFT JOIN sync_cursors saved ON state_key = 'users_scroll/' || scope_id
    WHERE endpoint = 'users_scroll'""",
    "nullif(doc->>'scroll_param', '')",
)

TIMESTAMP_USER_SYNC_SQL = f"""
WITH {RESPONSES_CTE},
users AS (
    SELECT scope_id, item->>'id' AS id, item->>'name' AS name, item->>'email' AS email,
        {_UPDATED_AT} AS updated_at, response_id, place
    FROM answers, {unnest_json_array("data")} WHERE endpoint = 'users_page'
)
SELECT scope_id, id, name, email, updated_at, max(updated_at) OVER (PARTITION BY scope_id) AS new_cursor
FROM users LEFT JOIN sync_cursors ON state_key = 'users_page/' || scope_id
WHERE id IS NOT NULL AND updated_at > coalesce(cursor_at, '-infinity')
{qualify_latest("scope_id, id", "updated_at", "response_id", "place")}
"""

VALIDATED_USER_SYNC_SQL = f"""
WITH {RESPONSES_CTE}
SELECT response_id, place::INT - 1 AS record_index, item->>'id' AS id,
    CASE WHEN id IS NULL THEN 'missing_id' WHEN (item->>'updatedAt') IS NULL THEN 'missing_updated_at'
        WHEN {_UPDATED_AT} IS NULL THEN 'bad_updated_at' ELSE 'loaded' END AS outcome
FROM answers, {unnest_json_array("data")} WHERE endpoint IN ({_USER_ENDPOINTS})
"""

CRM_CONTACT_SYNC_SQL = f"""
WITH {_visits_cte(_first_pages_sql("'crm_contacts'"), "if((doc->>'has-more') = 'true', doc->>'vid-offset', NULL)")},
contacts AS (
    SELECT scope_id, (item->>'vid')::BIGINT AS vid, item->'properties' AS properties,
        item->'$.identity-profiles[0].identities' AS identities, step, place
    FROM visits, {unnest_json_array("contacts")}
)
SELECT scope_id, vid, coalesce(properties->>'$.firstname.value', '') AS firstname,
    coalesce(properties->>'$.company.value', '') AS company,
    coalesce(properties->>'$.lastmodifieddate.value', '') AS lastmodifieddate,
    coalesce(identities->>'$[0].value', '') AS email
FROM contacts
WHERE vid IS NOT NULL AND len(json_keys(properties->'firstname')) > 0 AND json_array_length(identities) > 0
{qualify_latest("scope_id, vid", "step", "place")}
"""

COMPANY_DEPARTMENT_SYNC_SQL = f"""
WITH {RESPONSES_CTE},
fresh AS (
    SELECT endpoint, scope_id, item, place, {_UPDATED_AT} AS updated_at
    FROM answers LEFT JOIN sync_cursors ON state_key = endpoint || '/' || scope_id, {unnest_json_array("data")}
    WHERE answers.page_token = '' AND updated_at > coalesce(cursor_at, '-infinity')
)
SELECT scope_id AS company_id, item->>'department_id' AS department_id,
    item->>'department_name' AS department_name, updated_at,
    max(updated_at) OVER (PARTITION BY scope_id) AS new_cursor
FROM fresh
WHERE endpoint = 'departments' AND department_id IS NOT NULL
    AND scope_id IN (SELECT item->>'company_id' FROM fresh WHERE endpoint = 'companies')
{qualify_latest("scope_id, department_id", "place")}
"""

_COLLECTION_FIRST_PAGES = """SELECT 'collection_page' AS endpoint, scope_id, key AS chain, value->>'$' AS page_token
    FROM (SELECT scope_id, doc FROM answers WHERE endpoint = 'collection_root' AND page_token = ''), json_each(doc)"""

COLLECTION_DISCOVERY_SYNC_SQL = f"""
WITH {_visits_cte(_COLLECTION_FIRST_PAGES, "nullif(doc->>'next', '')")}
SELECT scope_id, chain AS collection_name, item->>'url' AS url, item->>'name' AS name,
    {parse_iso_timestamp("item->>'edited'")} AS edited_at, json_array_length(item->>'links')::INT AS link_count
FROM visits, {unnest_json_array("results")} WHERE url IS NOT NULL {qualify_latest("scope_id, chain, url", "step", "place")}
"""


def _url_id_sql(url: str) -> str:
    return f"TRY_CAST(regexp_extract(string_split(rtrim({url}, '/'), '/')[-1], '^[0-9]{{1,18}}$') AS BIGINT)"


def _creature_children_sql(name: str, resource_field: str, amount_field: str) -> str:
    return f"""SELECT doc, response_id, place, '{name}' AS child_table, item->'{resource_field}' AS child,
        (item->>'{amount_field}')::BIGINT AS amount FROM details, {unnest_json_array(name)}"""


LIST_DETAIL_SYNC_SQL = f"""
WITH {RESPONSES_CTE},
listed AS (SELECT item->>'url' FROM answers, {unnest_json_array("results")} WHERE endpoint = 'creature_list'),
details AS (FROM answers WHERE endpoint = 'creature_detail' AND page_token = '' AND scope_id IN (FROM listed)),
children AS (
    {_creature_children_sql("types", "type", "slot")}
    UNION ALL {_creature_children_sql("abilities", "ability", "slot")}
    UNION ALL {_creature_children_sql("stats", "stat", "base_stat")}
)
SELECT (doc->>'id')::BIGINT AS creature_id, child_table, {_url_id_sql("child->>'url'")} AS child_id,
    child->>'name' AS child_name, amount, {_url_id_sql("doc->>'$.species.url'")} AS species_id
FROM children WHERE creature_id IS NOT NULL AND child_id IS NOT NULL
{qualify_latest("creature_id, child_table, child_id", "response_id", "place")}
"""

ZIP_FORECAST_SYNC_SQL = f"""
WITH {RESPONSES_CTE},
lookups AS (FROM answers WHERE page_token = ''),
forecasts AS (
    SELECT zip.scope_id AS zip_code, zip.doc->>'$.places[0]."place name"' AS place_name, forecast.doc
    FROM lookups zip
    JOIN lookups point
        ON point.scope_id = (zip.doc->>'$.places[0].latitude') || ',' || (zip.doc->>'$.places[0].longitude')
    JOIN lookups forecast ON forecast.scope_id = (point.doc->>'$.properties.forecast')
    WHERE zip.endpoint = 'zip_places' AND point.endpoint = 'points' AND forecast.endpoint = 'forecast'
)
SELECT zip_code, {parse_iso_timestamp("item->>'startTime'")} AS start_time, {parse_iso_timestamp("item->>'endTime'")} AS end_time,
    (item->>'temperature')::BIGINT AS temperature, item->>'shortForecast' AS short_forecast, place_name
FROM forecasts, {unnest_json_array("properties.periods")} WHERE start_time >= TIMESTAMPTZ '2024-12-31 00:00:00+00'
{qualify_latest("zip_code, start_time", "place")}
"""

_PRICES_CTE = f"""{RESPONSES_CTE},
prices AS (
    SELECT item->>'symbol' AS symbol, {parse_iso_date("left(item->>'date', 10)")} AS price_date, item, response_id, place
    FROM answers, {unnest_json_array("data")} WHERE endpoint = 'prices' AND symbol IS NOT NULL AND price_date IS NOT NULL
)"""

TICKER_PRICE_SYNC_SQL = f"""
WITH {_PRICES_CTE}
SELECT symbol, price_date, (item->>'open')::DOUBLE AS open_price, (item->>'high')::DOUBLE AS high_price,
    (item->>'low')::DOUBLE AS low_price, (item->>'close')::DOUBLE AS close_price,
    (item->>'volume')::BIGINT AS volume
FROM prices WHERE price_date BETWEEN DATE '2024-12-17' AND DATE '2025-01-01'
{qualify_latest("symbol, price_date", "response_id", "place")}
"""

TICKER_LOAD_SUMMARY_SQL = f"""
WITH {_PRICES_CTE}
SELECT symbol, count(*) AS records, min(price_date) AS first_date, max(price_date) AS last_date,
    (sum(count(*)) OVER ())::BIGINT AS total_records, count(*) OVER () AS total_symbols,
    min(min(price_date)) OVER () AS load_first_date, max(max(price_date)) OVER () AS load_last_date
FROM prices GROUP BY symbol
"""

EXCHANGE_RATE_SYNC_SQL = f"""
WITH fetches AS (
    SELECT response_id, TRY_CAST(body AS JSON)->'$[0]' AS item
    FROM api_responses WHERE endpoint = 'rates' AND http_status = 200
)
SELECT {parse_iso_date("item->>'date'")} AS rate_date, item->>'base' AS from_currency, item->>'quote' AS to_currency,
    TRY_CAST(coalesce(item->>'rate', '0') AS DECIMAL(15, 6)) AS rate
FROM fetches WHERE rate_date IS NOT NULL AND from_currency IS NOT NULL AND to_currency IS NOT NULL
{qualify_latest("rate_date, from_currency, to_currency", "response_id")}
"""

ENVELOPE_RECORDS_SQL = f"""
WITH pages AS (
    SELECT response_id, endpoint, json_extract({parse_json_object("body")}, CASE
        WHEN endpoint IN ({_USER_ENDPOINTS}, 'companies', 'departments', 'prices') THEN '$.data'
        WHEN endpoint IN ('creature_list', 'collection_page') THEN '$.results'
        WHEN endpoint = 'forecast' THEN '$.properties.periods' END) AS list
    FROM api_responses WHERE http_status = 200
)
SELECT response_id, place::INT - 1 AS record_index, endpoint,
    coalesce(array_to_string(list_sort(json_keys(item)), ','), '') AS member_names, item AS record_json
FROM pages, unnest(json_extract(list, '$[*]')) WITH ORDINALITY AS element(item, place)
"""

SYNC_ERROR_COUNTS_SQL = f"""
WITH bodies AS (SELECT *, {parse_json_object("body")} AS doc FROM api_responses),
failures AS (
    SELECT endpoint, scope_id, CASE
        WHEN http_status IS NULL THEN 'connection' WHEN http_status = 429 THEN 'rate_limit'
        WHEN http_status // 100 = 4 THEN 'client' WHEN http_status // 100 = 5 THEN 'server'
        WHEN http_status <> 200 THEN 'unexpected' WHEN json_valid(body) IS NOT TRUE THEN 'bad_body' END AS category
    FROM bodies
    UNION ALL
    SELECT endpoint, scope_id, 'validation' FROM bodies, {unnest_json_array("data")}
    WHERE http_status = 200 AND endpoint IN ({_USER_ENDPOINTS})
        AND ((item->>'id') IS NULL OR (item->>'updatedAt') IS NULL)
)
SELECT endpoint, category, count(*) AS failures, count(DISTINCT scope_id) AS scopes
FROM failures WHERE category IS NOT NULL GROUP BY endpoint, category
"""

_NEXT_LINK = "nullif(if(endpoint = 'users_link', doc->>'next_page_url', doc->>'scroll_param'), '')"

PAGE_CHAIN_AUDIT_SQL = f"""
WITH {_visits_cte(_first_pages_sql("'users_link', 'users_scroll'"), f"if({_DATA_LENGTH} > 0, {_NEXT_LINK}, NULL)")},
answered AS (SELECT endpoint, scope_id, count(*) AS requests FROM answers GROUP BY endpoint, scope_id)
SELECT endpoint, scope_id,
    arg_max(CASE WHEN response_id IS NULL THEN 'unanswered' WHEN doc IS NULL THEN 'invalid_json'
        WHEN {_DATA_LENGTH} = 0 THEN 'empty_page' WHEN next_token IS NULL THEN 'complete'
        ELSE 'loop' END, step) AS end_reason,
    count(*) FILTER ({_DATA_LENGTH} > 0) AS pages, sum({_DATA_LENGTH})::BIGINT AS records,
    arg_max(page_token, step) AS last_token, coalesce(max(requests), 0) - count(response_id) AS unreached_pages
FROM visits LEFT JOIN answered USING (endpoint, scope_id) GROUP BY endpoint, scope_id
"""
