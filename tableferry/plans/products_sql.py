"""DuckDB SQL equivalents of the jobs in `products`."""

from tableferry.plans.common_sql import qualify_latest

_VALUE_COLUMNS = ("product_name", "category", "price", "in_stock")
_VALUE_COLUMNS_SQL = ", ".join(_VALUE_COLUMNS)


def _sets_column_sql(column: str) -> str:
    return (
        f"(op = 'upsert' OR (op = 'update' AND list_contains(set_columns, '{column}')))"
    )


def _latest_values_sql(order_by: str) -> str:
    return ", ".join(
        f"arg_max_null({name}, {order_by}) FILTER {_sets_column_sql(name)} AS {name}"
        for name in _VALUE_COLUMNS
    )


def _apply_changes_sql(changes_sql: str) -> str:
    """Build a query that applies changes in `step` order and returns a product snapshot for each `stage`."""
    return f"""
    WITH changes AS ({changes_sql}),
    history AS (
        SELECT stage, step, op, product_id, {_VALUE_COLUMNS_SQL}, set_columns FROM changes
        UNION ALL SELECT stage, -2, 'upsert', product_id, {_VALUE_COLUMNS_SQL}, NULL FROM products, stages
        UNION ALL SELECT stage, -1, 'delete', product_id, {_VALUE_COLUMNS_SQL}, NULL FROM products, stages WHERE _deleted
    ),
    truncates AS (SELECT stage, max(step) AS truncated FROM changes WHERE op = 'truncate' GROUP BY stage)
    SELECT stage, product_id, {_latest_values_sql("step")},
        coalesce(
            greatest(max(step) FILTER (op = 'delete'), max(truncated)) > max(step) FILTER (op = 'upsert'), false
        ) AS _deleted
    FROM history LEFT JOIN truncates USING (stage)
    WHERE product_id IS NOT NULL GROUP BY stage, product_id HAVING bool_or(op = 'upsert')"""


_CHANGES_BY_SEQ_SQL = (
    "SELECT 0 AS stage, rank() OVER (ORDER BY seq) AS step, * FROM product_changes"
)

PRODUCT_CHANGE_SYNC_SQL = f"""
WITH stages AS (SELECT 0 AS stage)
SELECT * EXCLUDE (stage) FROM ({_apply_changes_sql(_CHANGES_BY_SEQ_SQL)})
"""

_IS_COMMITTED = "seq < (SELECT max(seq) FROM product_changes WHERE op = 'checkpoint')"

CHECKPOINTED_CHANGE_COMMIT_SQL = f"""
WITH stages AS (SELECT 0 AS stage),
pending AS (
    SELECT product_id, count(DISTINCT seq) AS held FROM product_changes
    WHERE op IN ('upsert', 'update', 'delete') AND ({_IS_COMMITTED}) IS NOT TRUE GROUP BY product_id
)
SELECT * EXCLUDE (stage, held), coalesce(held, 0) AS pending_changes
FROM ({_apply_changes_sql(f"{_CHANGES_BY_SEQ_SQL} WHERE {_IS_COMMITTED}")}) LEFT JOIN pending USING (product_id)
"""

_CUMULATIVE_CHANGES_SQL = """
    SELECT stage, rank() OVER (ORDER BY sync_no, seq) AS step, product_changes.*
    FROM product_changes JOIN stages ON sync_no <= stage"""

PRODUCT_SYNC_RUNS_RESTART_SQL = f"""
WITH stages AS (SELECT sync_no AS stage, max(seq) AS last_seq FROM product_changes GROUP BY sync_no)
SELECT stage AS sync_no, count(*) FILTER (NOT _deleted) AS live_rows, count(*) FILTER (_deleted) AS deleted_rows,
    count(*) FILTER (in_stock AND NOT _deleted) AS live_in_stock,
    coalesce(sum(price) FILTER (NOT _deleted), 0) AS live_price_sum, last_seq
FROM stages LEFT JOIN ({_apply_changes_sql(_CUMULATIVE_CHANGES_SQL)}) USING (stage) GROUP BY stage, last_seq
"""

PRODUCT_UPSERT_SQL = f"""
WITH upserts AS (
    SELECT product_id, {_VALUE_COLUMNS_SQL}, false AS _deleted, emitted_at AS _synced_at FROM product_changes
    WHERE op = 'upsert' AND product_id IS NOT NULL {qualify_latest("product_id", "seq")}
)
SELECT * FROM upserts UNION ALL SELECT * FROM products ANTI JOIN upserts USING (product_id)
"""

PRODUCT_PATCH_SQL = f"""
WITH stages AS (SELECT 0 AS stage)
SELECT * EXCLUDE (stage) FROM ({_apply_changes_sql(f"{_CHANGES_BY_SEQ_SQL} WHERE op = 'update'")})
"""

PRODUCT_SOFT_DELETE_SQL = f"""
WITH deletes AS (SELECT DISTINCT product_id, true AS hit FROM product_changes WHERE op = 'delete')
SELECT product_id, {_VALUE_COLUMNS_SQL}, products._deleted OR hit IS NOT NULL AS _deleted,
    hit IS NOT NULL AND NOT products._deleted AS newly_deleted
FROM products LEFT JOIN deletes USING (product_id)
"""

PRODUCT_SOFT_TRUNCATE_SQL = f"""
SELECT product_id, {_VALUE_COLUMNS_SQL}, true AS _deleted, NOT products._deleted AS newly_deleted FROM products
"""

_SET_COLUMN_NAMES_SQL = ", ".join(
    f"CASE WHEN bool_or{_sets_column_sql(name)} THEN '{name}' END"
    for name in _VALUE_COLUMNS
)

CHANGE_LOG_COMPACTION_SQL = f"""
WITH net AS (
    SELECT product_id, concat_ws(',', {_SET_COLUMN_NAMES_SQL}) AS set_names, {_latest_values_sql("seq")},
        count(DISTINCT seq) AS changes, max(seq) FILTER (op = 'upsert') AS upserted,
        greatest(
            max(seq) FILTER (op = 'delete'), (SELECT max(seq) FROM product_changes WHERE op = 'truncate')
        ) AS removed
    FROM product_changes WHERE product_id IS NOT NULL AND op IN ('upsert', 'update', 'delete')
    GROUP BY product_id
)
SELECT product_id, upserted IS NOT NULL AS replaces, set_names, {_VALUE_COLUMNS_SQL},
    removed IS NOT NULL AND (upserted IS NULL OR removed > upserted) AS ends_deleted, changes
FROM net
"""

CHANGE_COUNTS_SQL = """
SELECT sync_no,
    count(DISTINCT seq) FILTER (op = 'upsert') AS upserts,
    count(DISTINCT seq) FILTER (op = 'update') AS updates,
    count(DISTINCT seq) FILTER (op = 'delete') AS deletes,
    count(DISTINCT seq) FILTER (op = 'truncate') AS truncates,
    count(DISTINCT seq) FILTER (op = 'checkpoint') AS checkpoints,
    count(DISTINCT seq) FILTER (op NOT IN ('upsert', 'update', 'delete', 'truncate', 'checkpoint')) AS other_ops,
    count(DISTINCT seq) FILTER (op IN ('upsert', 'update', 'delete') AND product_id IS NULL) AS missing_key,
    count(*) - count(DISTINCT seq) AS redelivered
FROM product_changes GROUP BY sync_no
"""
