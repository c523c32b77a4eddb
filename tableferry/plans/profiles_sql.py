"""DuckDB SQL equivalents of the jobs in `profiles`."""

from tableferry.plans.common_sql import qualify_latest

_USERS_CTE = f"users AS (FROM user_profiles WHERE user_id IS NOT NULL {qualify_latest('user_id', 'fetch_no')})"
_USER_ORDERS_CTE = f"""user_orders AS (
    SELECT user_id, item.order_id, login.username AS user_name, item.amount
    FROM user_profiles, unnest(order_list) WITH ORDINALITY AS element(item, place)
    WHERE user_id IS NOT NULL AND item.order_id IS NOT NULL
    {qualify_latest("user_id, item.order_id", "fetch_no", "place")}
)"""

PROFILE_SPLIT_SYNC_SQL = """
SELECT coalesce((SELECT last_id FROM sync_cursors WHERE state_key = 'profiles'), 0)
        + row_number() OVER (ORDER BY fetch_no) AS profile_id,
    fetch_no, concat_ws(' ', person.title, person.given, person.family) AS full_name, email, age,
    concat_ws(' ', home.street.house_no, home.street.road) AS street, home.city, home.country, home.postcode,
    login.uuid, login.username
FROM user_profiles
"""

USER_ORDERS_FLATTENED_SYNC_SQL = f"WITH {_USER_ORDERS_CTE} SELECT * FROM user_orders"

USER_ORDERS_CHILD_TABLE_SYNC_SQL = f"""
WITH {_USERS_CTE}, {_USER_ORDERS_CTE}
SELECT user_id, order_id, login.username AS user_name, amount FROM users LEFT JOIN user_orders USING (user_id)
"""

USER_ORDERS_JSON_SYNC_SQL = f"""
WITH {_USERS_CTE}
SELECT user_id, login.username AS user_name, to_json(coalesce(order_list, [])) AS orders_json,
    coalesce(len(order_list), 0)::INT AS order_count, order_list[-1].order_id AS last_order_id
FROM users
"""
