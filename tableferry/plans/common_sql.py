"""SQL fragments shared by the `*_sql` modules.

Those modules define the expected output of the corresponding jobs as DuckDB reference queries, independently of
Spark. The tests compare each job's output with the result of its query.
"""


def parse_json_object(expr: str) -> str:
    """Build SQL that parses a string as a JSON object, returning null for anything else."""
    return f"CASE WHEN json_type(TRY_CAST({expr} AS JSON)) = 'OBJECT' THEN TRY_CAST({expr} AS JSON) END"


def json_to_bigint(expr: str) -> str:
    """Build SQL that casts a JSON value to bigint if it is a number with no fraction or exponent."""
    return f"CASE WHEN json_type({expr}) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(({expr}) AS BIGINT) END"


def text_if_matches(expr: str, pattern: str) -> str:
    """Build SQL that returns a string if it fully matches the pattern, otherwise null."""
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN ({expr}) END"


def parse_iso_timestamp(expr: str) -> str:
    """Build SQL that parses an ISO 8601 string with `Z` or a UTC offset as a timestamp."""
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)"
    return f"TRY_CAST({text_if_matches(expr, pattern)} AS TIMESTAMPTZ)"


def parse_iso_date(expr: str) -> str:
    """Build SQL that parses a yyyy-MM-dd string as a date."""
    return f"TRY_CAST({text_if_matches(expr, '[0-9]{4}-[0-9]{2}-[0-9]{2}')} AS DATE)"


def parse_compact_date(expr: str) -> str:
    """Build SQL that parses a yyyyMMdd string as a date."""
    return f"try_strptime({text_if_matches(expr, '[0-9]{8}')}, '%Y%m%d')::DATE"


def parse_decimal(expr: str, sql_type: str) -> str:
    """Build SQL that casts a string of digits with an optional sign and decimal point to `sql_type`."""
    return f"TRY_CAST({text_if_matches(expr, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')} AS {sql_type})"


def qualify_latest(key: str, *order_by: str) -> str:
    """Build a QUALIFY clause that keeps the latest record per key."""
    order_clause = ", ".join(f"{column} DESC" for column in order_by)
    return f"QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order_clause}) = 1"


def unnest_json_array(path: str) -> str:
    """Build a lateral unnest of a JSON array in `doc`, yielding each `item` and its 1-based index `place`."""
    return f"unnest(json_extract(doc, '$.{path}[*]')) WITH ORDINALITY AS element(item, place)"


# The latest successful response to each request, with its parsed body as `doc`.
RESPONSES_CTE = f"""answers AS (
    SELECT endpoint, scope_id, page_token, response_id, {parse_json_object("body")} AS doc
    FROM api_responses WHERE http_status = 200
    {qualify_latest("endpoint, scope_id, page_token", "response_id")}
)"""

# Deduplicated feed records whose payload is a JSON object, with the parsed payload as `doc`.
RECORDS_CTE = f"""records AS (
    SELECT * FROM (SELECT DISTINCT *, {parse_json_object("payload")} AS doc FROM source_records) WHERE doc IS NOT NULL
)"""

# The latest version of each customer.
CURRENT_CUSTOMERS_CTE = f"""customers AS (
    SELECT * FROM customer_versions {qualify_latest("customer_id", "version_id")}
)"""
