"""DuckDB reference queries for the jobs in `backfills`."""

from tableferry.plans.common_sql import CURRENT_CUSTOMERS_CTE

TIME_WINDOW_SYNC_SQL = """
WITH windows AS (
    SELECT row_number() OVER (ORDER BY opens)::INT AS window_no, opens,
        least(opens + INTERVAL 30 DAY, TIMESTAMP '2025-01-01') AS closes
    FROM range(TIMESTAMP '2024-06-01', TIMESTAMP '2025-01-01', INTERVAL 30 DAY) AS starts(opens)
)
SELECT window_no, strftime(opens, '%Y-%m-%dT%H:%M:%S.%gZ') AS from_text,
    strftime(closes, '%Y-%m-%dT%H:%M:%S.%gZ') AS to_text, count(DISTINCT version_id) AS versions,
    count(DISTINCT customer_id) AS customers, max(updated_at) AS last_updated_at
FROM windows LEFT JOIN customer_versions
    ON epoch_us(updated_at) > epoch_us(opens) AND epoch_us(updated_at) <= epoch_us(closes)
GROUP BY window_no, opens, closes
"""

ID_STEP_SYNC_SQL = f"""
WITH {CURRENT_CUSTOMERS_CTE}
SELECT customer_id, (customer_id - 1) // 1000 * 1000 + 1 AS start_id, start_id + 999 AS end_id,
    first_name, last_name, email, updated_at
FROM customers WHERE customer_id >= 1
"""

PRIORITY_FIRST_SYNC_SQL = f"""
WITH {CURRENT_CUSTOMERS_CTE},
loads AS (
    SELECT k::INT AS load_no, TIMESTAMPTZ '2025-01-01 00:00:00+00' - to_hours(24 * (k + 1)) AS slice_start
    FROM range(5) AS numbers(k)
)
SELECT customer_id, email, updated_at, if(load_no = 0, 'recent', 'backfill') AS phase, load_no, slice_start
FROM customers ASOF JOIN loads ON updated_at >= slice_start
"""

SHARDED_CHANGE_EXTRACT_SQL = """
WITH versions AS (
    SELECT DISTINCT *, (customer_id - 1) // 1000 * 1000 + 1 AS shard_start
    FROM customer_versions WHERE customer_id >= 1
)
SELECT shard_start, row_number() OVER (PARTITION BY shard_start ORDER BY version_id) - 1 AS emit_index,
    if(email <> '', 'upsert', 'delete') AS op, customer_id, version_id, nullif(email, '') AS email
FROM versions
"""
