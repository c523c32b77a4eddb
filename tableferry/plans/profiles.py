"""Jobs that map nested `user_profiles` records to tables using four different strategies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat_ws,
    lit,
    try_element_at,
)

from tableferry.destination import Destination
from tableferry.operators.incremental import is_after_cursor
from tableferry.operators.lookups import join_lookup
from tableferry.operators.merge import get_latest_records
from tableferry.operators.numbering import assign_ids
from tableferry.operators.reshape import (
    explode_structs,
    nest_as_json,
    split_children,
    split_columns,
)
from tableferry.sources.tables import read_table
from tableferry.specs import TableSpec, text_columns

FETCH_ORDER = ("fetch_no",)
LIST_ORDER = (*FETCH_ORDER, "record_index")
PROFILE_TABLES = {
    "profiles": ("fetch_no", "full_name", "email", "age"),
    "locations": ("street", "city", "country", "postcode"),
    "logins": ("uuid", "username"),
}
_ORDER_KEY = ("user_id", "order_id")
USER_ORDERS = TableSpec(
    "user_orders",
    _ORDER_KEY,
    {**text_columns(*_ORDER_KEY, "user_name"), "amount": "DOUBLE"},
)
USERS = TableSpec("users", ("user_id",), text_columns("user_id", "user_name"))
ORDERS = TableSpec(
    "orders", _ORDER_KEY, {**text_columns(*_ORDER_KEY), "amount": "DOUBLE"}
)
USERS_WITH_ORDERS = TableSpec(
    "users",
    USERS.key,
    {
        **USERS.columns,
        "orders_json": "JSON",
        "order_count": "INT",
        "last_order_id": "STRING",
    },
)


def profile_split_sync(
    spark: SparkSession, data_dir: str, target: Destination | None = None
) -> DataFrame:
    """Assign surrogate keys to new profiles, continuing from the last saved ID, and split them into three tables.

    The tables share the key. Returns the new rows with the columns of all three tables.
    """
    target = target or Destination(spark)
    source_df = read_table(spark, data_dir, "user_profiles")
    profiles_df = source_df.where(
        is_after_cursor("fetch_no", target.state.get("last_fetch_no"))
    ).select(
        "fetch_no",
        concat_ws(" ", "person.title", "person.given", "person.family").alias(
            "full_name"
        ),
        "email",
        "age",
        concat_ws(" ", "home.street.house_no", "home.street.road").alias("street"),
        "home.city",
        "home.country",
        "home.postcode",
        "login.*",
    )
    keyed_df = assign_ids(
        profiles_df,
        FETCH_ORDER,
        "profile_id",
        first=_get_last_profile_id(data_dir, target) + 1,
    )
    for table_name, table_df in split_columns(
        keyed_df, ["profile_id"], PROFILE_TABLES
    ).items():
        target.append(table_name, table_df)
    target.commit(
        keyed_df.agg(
            F.max("profile_id").alias("last_id"),
            F.max("fetch_no").alias("last_fetch_no"),
        )
    )
    return keyed_df.select("profile_id", *profiles_df.columns)


def user_orders_flattened_sync(
    spark: SparkSession, data_dir: str, target: Destination | None = None
) -> DataFrame:
    """Flatten each user's orders into one denormalized table, repeating the user columns on every order."""
    target = target or Destination(spark)
    orders_df = explode_structs(_read_users(spark, data_dir), "order_list").dropna(
        subset="order_id"
    )
    target.upsert(USER_ORDERS, orders_df, order=LIST_ORDER)
    target.commit(last_synced_at=target.now)
    return target.rows(USER_ORDERS)


def user_orders_child_table_sync(
    spark: SparkSession, data_dir: str, target: Destination | None = None
) -> DataFrame:
    """Normalize users into a parent table and a child table of orders, and return their join."""
    target = target or Destination(spark)
    users_df, child_dfs = split_children(
        _read_users(spark, data_dir), ["user_id", *FETCH_ORDER], ["order_list"]
    )
    target.upsert(USERS, users_df, order=FETCH_ORDER)
    target.upsert(
        ORDERS, child_dfs["order_list"].dropna(subset="order_id"), order=LIST_ORDER
    )
    target.commit(last_synced_at=target.now)
    # Avoid skew: a left join from users would put all orders for a hot user_id into one task.
    users_df = target.rows(USERS)
    orders_df = target.rows(ORDERS)
    unmatched_users_df = users_df.join(
        orders_df.select("user_id").distinct(), "user_id", "left_anti"
    )
    joined_df = join_lookup(orders_df, users_df, "user_id").unionByName(
        unmatched_users_df, allowMissingColumns=True
    )
    return joined_df.select(*USER_ORDERS.columns)


def user_orders_json_sync(
    spark: SparkSession, data_dir: str, target: Destination | None = None
) -> DataFrame:
    """Upsert each user's latest record, with the orders serialized to a JSON column."""
    target = target or Destination(spark)
    users_df = nest_as_json(
        get_latest_records(_read_users(spark, data_dir), USERS.key, FETCH_ORDER),
        {"orders_json": "order_list"},
    )
    summary_columns = {
        "order_count": coalesce(array_size("order_list"), lit(0)),
        "last_order_id": try_element_at("order_list", lit(-1))["order_id"],
    }
    target.upsert(USERS_WITH_ORDERS, users_df.withColumns(summary_columns))
    target.commit(last_synced_at=target.now)
    return target.rows(USERS_WITH_ORDERS)


def _read_users(spark: SparkSession, data_dir: str) -> DataFrame:
    profiles_df = read_table(spark, data_dir, "user_profiles").dropna(subset="user_id")
    return profiles_df.select(
        "user_id", *FETCH_ORDER, col("login.username").alias("user_name"), "order_list"
    )


def _get_last_profile_id(data_dir: str, target: Destination) -> int:
    """Return the last assigned ID from the destination state, falling back to `sync_cursors`, then to 0."""
    if "last_id" in target.state:
        return target.state["last_id"]
    cursor_row = (
        read_table(target.spark, data_dir, "sync_cursors")
        .where(col("state_key") == "profiles")
        .first()
    )
    return cursor_row.last_id if cursor_row and cursor_row.last_id is not None else 0
