"""DuckDB reference queries for the jobs in `inventory`."""

from tableferry.plans.common_sql import qualify_latest

_KEY_COLUMNS = "product_id, warehouse_id"
_KEYED_CTE = "keyed AS (FROM inventory_snapshots WHERE product_id IS NOT NULL AND warehouse_id IS NOT NULL)"

INVENTORY_PARTIAL_KEY_UPDATE_SQL = f"""
WITH {_KEYED_CTE},
loaded AS (
    SELECT *, product_id IN (SELECT product_id FROM products WHERE NOT in_stock) AS patched
    FROM keyed {qualify_latest(_KEY_COLUMNS, "read_no")}
)
SELECT {_KEY_COLUMNS}, if(patched, 100, quantity) AS quantity,
    if(patched, TIMESTAMPTZ '2025-03-14 00:00:00+00', last_updated) AS last_updated, read_no, patched
FROM loaded
"""

INVENTORY_PARTIAL_KEY_DELETE_SQL = f"""
WITH {_KEYED_CTE}
SELECT {_KEY_COLUMNS}, quantity, last_updated,
    product_id IN (SELECT product_id FROM products WHERE products._deleted) AS _deleted
FROM keyed {qualify_latest(_KEY_COLUMNS, "read_no")}
"""

INVENTORY_FULL_REFRESH_SQL = f"""
WITH {_KEYED_CTE}
SELECT {_KEY_COLUMNS}, quantity, last_updated, taken_at AS _synced_at,
    taken_at < (SELECT max(taken_at) FROM inventory_snapshots) AS _deleted
FROM keyed {qualify_latest(_KEY_COLUMNS, "taken_at", "read_no")}
"""

INVENTORY_FIRST_SEEN_SQL = f"""
WITH {_KEYED_CTE}
SELECT {_KEY_COLUMNS}, min(taken_at) AS first_seen_at, max(taken_at) AS last_seen_at,
    count(DISTINCT taken_at) AS runs_seen, last(quantity ORDER BY taken_at, read_no) AS quantity
FROM keyed GROUP BY {_KEY_COLUMNS}
"""

SNAPSHOT_DIFF_CHANGES_SQL = f"""
WITH {_KEYED_CTE},
newer AS (SELECT * FROM keyed {qualify_latest(f"taken_at, {_KEY_COLUMNS}", "read_no")}),
exports AS (
    SELECT taken_at, lead(taken_at) OVER (ORDER BY taken_at) AS next_at FROM inventory_snapshots GROUP BY taken_at
),
older AS (SELECT * REPLACE (next_at AS taken_at) FROM newer JOIN exports USING (taken_at) WHERE next_at IS NOT NULL),
compared AS (
    SELECT taken_at, {_KEY_COLUMNS}, newer.quantity, newer.last_updated,
        CASE WHEN older.read_no IS NULL THEN 'upsert' WHEN newer.read_no IS NULL THEN 'delete' ELSE 'update' END AS op,
        concat_ws(
            ',',
            if(newer.quantity IS DISTINCT FROM older.quantity, 'quantity', NULL),
            if(newer.last_updated IS DISTINCT FROM older.last_updated, 'last_updated', NULL)
        ) AS differing
    FROM newer FULL JOIN older USING (taken_at, {_KEY_COLUMNS})
)
SELECT taken_at, {_KEY_COLUMNS}, op, if(op = 'update', differing, NULL) AS set_names, quantity, last_updated
FROM compared WHERE op <> 'update' OR differing <> ''
"""

INVENTORY_TABLE_AUDIT_SQL = f"""
WITH numbered AS (
    SELECT *, if(
        product_id IS NULL OR warehouse_id IS NULL, 0, row_number() OVER (PARTITION BY taken_at, {_KEY_COLUMNS})
    ) AS nth
    FROM inventory_snapshots
)
SELECT taken_at, count(*) AS row_count, count(*) FILTER (nth = 0) AS null_key_rows,
    count(*) FILTER (nth = 1) AS distinct_keys, count(*) FILTER (nth = 2) AS duplicate_keys,
    count(*) FILTER (nth > 1) AS surplus_rows, count(*) - count(quantity) AS null_quantity,
    count(*) - count(unit_cost) AS null_unit_cost, count(*) - count(last_updated) AS null_last_updated,
    count(*) FILTER (NOT isfinite(unit_cost) OR abs(unit_cost) >= 1e13) AS bad_unit_cost
FROM numbered GROUP BY taken_at
"""

NAN_TO_NULL_SQL = f"""
SELECT read_no, {_KEY_COLUMNS}, quantity, if(isnan(unit_cost), NULL, unit_cost) AS unit_cost,
    if(isnan(fill_rate), NULL, fill_rate) AS fill_rate,
    if(isnan(stock.unit_cost), 1, 0) + if(isnan(stock.fill_rate), 1, 0) AS replaced
FROM inventory_snapshots AS stock
"""
