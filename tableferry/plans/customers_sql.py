"""DuckDB reference queries for the jobs in `customers`."""

from tableferry.plans.common_sql import CURRENT_CUSTOMERS_CTE, qualify_latest

_RUN_DAYS = ("2024-04-01", "2024-07-01", "2024-10-01", "2025-01-01")
_COLUMNS = "customer_id, first_name, last_name, email, updated_at, _synced_at"


def _reads_cte(initial_filter: str, incremental_filter: str) -> str:
    """Build the `reads` CTE of rows read by all runs, using `incremental_filter` once a watermark (`mark`) exists."""
    ctes = [
        "reads_0 AS (SELECT *, visible_at AS _synced_at FROM customer_versions LIMIT 0)"
    ]
    for run_index, run_date in enumerate(_RUN_DAYS):
        now = f"TIMESTAMPTZ '{run_date} 00:00:00+00'"
        ctes.append(f"""reads_{run_index + 1} AS (
            SELECT * FROM reads_{run_index}
            UNION ALL
            SELECT source.*, {now}
            FROM (FROM customer_versions WHERE visible_at <= {now} {qualify_latest("customer_id", "version_id")}) source
            LEFT JOIN (FROM reads_{run_index} ORDER BY updated_at DESC, customer_id DESC LIMIT 1) mark ON true
            WHERE source.updated_at IS NOT NULL AND if(mark.customer_id IS NULL, {initial_filter}, {incremental_filter})
        )""")
    return f"{', '.join(ctes)}, reads AS (FROM reads_{len(_RUN_DAYS)})"


_AFTER_WATERMARK = "source.updated_at > mark.updated_at"
_AFTER_KEYSET = (
    "(source.updated_at, source.customer_id) > (mark.updated_at, mark.customer_id)"
)
_FROM_LATEST_READS = f"FROM reads {qualify_latest('customer_id', '_synced_at')}"

KEY_BASED_REPLICATION_SQL = f"""
WITH {_reads_cte("source.updated_at > TIMESTAMPTZ '2024-01-01 00:00:00+00'", _AFTER_WATERMARK)}
SELECT {_COLUMNS} {_FROM_LATEST_READS}
"""

DATABASE_KEYSET_SYNC_SQL = (
    f"WITH {_reads_cte('true', _AFTER_KEYSET)} SELECT {_COLUMNS} {_FROM_LATEST_READS}"
)

HISTORY_MODE_SYNC_SQL = f"""
WITH {_reads_cte("source.updated_at > TIMESTAMPTZ '1970-01-01 00:00:00+00'", _AFTER_KEYSET)}
SELECT {_COLUMNS} FROM reads
"""

REPLAY_WINDOW_SYNC_SQL = f"""
WITH {_reads_cte("true", "source.updated_at >= mark.updated_at - INTERVAL 2 HOUR")}
SELECT {_COLUMNS} {_FROM_LATEST_READS}
"""

FULL_RESYNC_REPAIR_SQL = f"""
WITH {_reads_cte("true", _AFTER_WATERMARK)},
replica AS (
    FROM customer_versions WHERE visible_at <= TIMESTAMPTZ '2025-01-01 00:00:00+00'
    {qualify_latest("customer_id", "version_id")}
)
SELECT customer_id, if(kept.version_id IS NULL, 'missing', 'stale') AS problem,
    kept.version_id AS stored_version_id, replica.version_id AS source_version_id,
    replica.updated_at AS source_updated_at
FROM replica LEFT JOIN ({_FROM_LATEST_READS}) kept USING (customer_id)
WHERE kept.version_id IS DISTINCT FROM replica.version_id
"""

KEYSET_PAGE_SQL = f"""
WITH {CURRENT_CUSTOMERS_CTE},
page AS (
    SELECT row_number() OVER (ORDER BY updated_at, customer_id)::INT AS page_position,
        customer_id, email, updated_at
    FROM customers
    WHERE updated_at IS NOT NULL AND (updated_at, customer_id) > (TIMESTAMPTZ '2024-06-30 23:59:59+00', 20000)
    QUALIFY page_position <= 25
)
SELECT *, max(updated_at) OVER () AS next_updated_at, arg_max(customer_id, page_position) OVER () AS next_id
FROM page
"""

OFFSET_PAGE_SQL = f"""
WITH {CURRENT_CUSTOMERS_CTE},
page AS (
    SELECT row_number() OVER (ORDER BY updated_at NULLS LAST, customer_id)::INT - 100 AS page_position,
        customer_id, email, updated_at
    FROM customers QUALIFY page_position BETWEEN 1 AND 25
)
SELECT *, 100 + count(*) OVER () AS next_offset FROM page
"""

BASE64_CUSTOMER_SYNC_SQL = f"""
WITH {CURRENT_CUSTOMERS_CTE}
SELECT customer_id, base64(encode(customer_id::VARCHAR)) AS id_base64, base64(encode(last_name)) AS name_base64,
    base64(encode(email)) AS email_base64, last_name AS name_decoded, email AS email_decoded
FROM customers
"""
