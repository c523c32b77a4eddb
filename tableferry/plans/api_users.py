"""Jobs that sync users for multiple accounts from `api_responses`, covering each pagination style."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_if,
    isnotnull,
    isnull,
    lit,
    posexplode,
    to_json,
    when,
)

from tableferry.destination import Destination
from tableferry.execution import materialize, with_computed
from tableferry.functions.json_text import read_json
from tableferry.loading import CURSOR_TABLE, commit_cursors, load_cursors
from tableferry.operators.cleaning import add_record_timestamps
from tableferry.operators.cursors import (
    advance_cursors,
    filter_cursors_by_prefix,
    filter_newer_than_cursor,
    update_page_tokens,
    state_key,
    add_cursor_time,
)
from tableferry.operators.merge import get_latest_records
from tableferry.operators.quality import first_failed_rule, quarantine
from tableferry.sources import responses as api
from tableferry.sources.tables import read_table
from tableferry.specs import TableSpec, text_columns

USER_FIELDS = """
    id: string, name: string, email: string, address: string, company: string, job: string,
    updatedAt: string, createdAt: string"""
OFFSET_USERS = api.Endpoint("users_offset", "data", USER_FIELDS, api.BY_OFFSET)
NUMBERED_USERS = api.Endpoint("users_page", "data", USER_FIELDS, api.BY_PAGE_NUMBER)
LINKED_USERS = api.Endpoint(
    "users_link", "data", USER_FIELDS, api.by_link("next_page_url")
)
SCROLLED_USERS = api.Endpoint(
    "users_scroll", "data", USER_FIELDS, api.by_link("scroll_param")
)
USER_ENDPOINTS = (
    OFFSET_USERS.name,
    NUMBERED_USERS.name,
    LINKED_USERS.name,
    SCROLLED_USERS.name,
)

USER_COLUMNS = {
    **text_columns("id", "name", "email", "address", "company", "job"),
    "updated_at": "UTC_DATETIME",
    "created_at": "UTC_DATETIME",
}
USERS = TableSpec("users", ("scope_id", "id"), {"scope_id": "STRING", **USER_COLUMNS})
USERS_BY_ENDPOINT = TableSpec(
    "users", ("endpoint", *USERS.key), {"endpoint": "STRING", **USERS.columns}
)


def sync_paged_users(
    responses: DataFrame, endpoint: api.Endpoint, target: Destination
) -> DataFrame:
    """Paginate from each account's first page, upsert its users and advance its timestamp cursor.

    Records without an ID are quarantined. Failed page chains are reported, and pages before the failure still load.
    """
    _load_users(
        responses,
        endpoint,
        api.get_first_page_requests(responses, endpoint.name),
        target,
    )
    users = target.rows(USERS)
    key = state_key(f"{endpoint.name}/", "scope_id")
    commit_cursors(
        target, advance_cursors(load_cursors(target), users, key, "updated_at")
    )
    return users


def offset_user_sync(
    spark: SparkSession, data_dir: str, target: Destination | None = None
) -> DataFrame:
    """Sync users from an API with offset/limit pagination."""
    responses = read_table(spark, data_dir, "api_responses")
    return sync_paged_users(responses, OFFSET_USERS, target or Destination(spark))


def page_number_user_sync(
    spark: SparkSession, data_dir: str, target: Destination | None = None
) -> DataFrame:
    """Sync users from an API with page-number pagination."""
    responses = read_table(spark, data_dir, "api_responses")
    return sync_paged_users(responses, NUMBERED_USERS, target or Destination(spark))


def next_link_user_sync(
    spark: SparkSession, data_dir: str, target: Destination | None = None
) -> DataFrame:
    """Sync users by following each response's link to the next page."""
    responses = read_table(spark, data_dir, "api_responses")
    return sync_paged_users(responses, LINKED_USERS, target or Destination(spark))


def scroll_token_user_sync(
    spark: SparkSession, data_dir: str, target: Destination | None = None
) -> DataFrame:
    """Resume each account's user sync from its saved scroll token and paginate to the end.

    A failed page chain saves its last token so the next run retries from there. A completed chain clears its token.
    """
    target = target or Destination(spark)
    responses = read_table(spark, data_dir, "api_responses")
    cursors = load_cursors(target, read_table(spark, data_dir, "sync_cursors"))
    prefix = f"{SCROLLED_USERS.name}/"
    start_requests = (
        api.get_first_page_requests(responses, SCROLLED_USERS.name)
        .drop("page_token")
        .join(filter_cursors_by_prefix(cursors, prefix, "scope_id"), "scope_id", "left")
        .select(*api.REQUEST_KEY)
        .fillna({"page_token": api.FIRST_PAGE_TOKEN})
    )
    chain_summaries = api.summarize_chains(
        _load_users(responses, SCROLLED_USERS, start_requests, target)
    )
    resume_token = when(
        ~col("end_reason").isin(*api.COMPLETED_END_REASONS), col("last_token")
    )
    commit_cursors(
        target,
        update_page_tokens(
            cursors, chain_summaries, state_key(prefix, "scope_id"), resume_token
        ),
    )
    return target.rows(USERS)


def timestamp_user_sync(
    spark: SparkSession, data_dir: str, target: Destination | None = None
) -> DataFrame:
    """Load only the users updated after their account's timestamp cursor, then advance the cursor."""
    target = target or Destination(spark)
    pages = api.read_pages(read_table(spark, data_dir, "api_responses"), NUMBERED_USERS)
    cursors = load_cursors(target, read_table(spark, data_dir, "sync_cursors"))
    prefix = f"{NUMBERED_USERS.name}/"

    records = add_record_timestamps(
        api.explode_page_records(pages, "scope_id", "response_id")
    ).where(isnotnull("id"))
    latest_records = get_latest_records(
        records, USERS.key, ["updated_at", *api.FETCH_ORDER]
    )
    target.upsert(
        USERS,
        filter_newer_than_cursor(
            latest_records, cursors, prefix, "scope_id", "updated_at"
        ),
    )
    users = target.rows(USERS)
    commit_cursors(
        target,
        advance_cursors(cursors, users, state_key(prefix, "scope_id"), "updated_at"),
    )
    result = users.select(*USERS.key, "name", "email", "updated_at")
    return add_cursor_time(
        result, target.table(CURSOR_TABLE), prefix, "scope_id", "new_cursor"
    )


def validated_user_sync(
    spark: SparkSession, data_dir: str, target: Destination | None = None
) -> DataFrame:
    """Validate fetched users, upsert valid records and quarantine the rest with their failure reason and raw JSON.

    The loaded and failed record counts are saved to the state. Returns each record's `outcome`.
    """
    target = target or Destination(spark)
    elements = posexplode(
        read_json(col("body"), "struct<data: array<variant>>")["data"]
    )
    records = (
        api.answers(read_table(spark, data_dir, "api_responses"), *USER_ENDPOINTS)
        .select(
            *api.SCOPE_KEY, "response_id", elements.alias("record_index", "element")
        )
        .transform(
            with_computed, "user", col("element").try_cast(f"struct<{USER_FIELDS}>")
        )
        .select("*", "user.*")
    )
    failure_reason = first_failed_rule(
        {
            "missing_id": isnull("id"),
            "missing_updated_at": isnull("updatedAt"),
            "bad_updated_at": isnull("updated_at"),
        }
    )
    is_loaded = col("outcome") == "loaded"
    validated = materialize(
        add_record_timestamps(records)
        .withColumn("outcome", coalesce(failure_reason, lit("loaded")))
        .withColumn("raw_record", when(~is_loaded, to_json("element")))
        .drop("element", "user")
    )

    target.upsert(USERS_BY_ENDPOINT, validated.where(is_loaded), order=api.FETCH_ORDER)
    reason = col("outcome").alias("reason")
    rejected = validated.where(~is_loaded).select(
        *api.SCOPE_KEY, "response_id", "record_index", reason, "raw_record"
    )
    target.quarantine("quarantined_users", rejected)
    key = concat_ws("/", *api.SCOPE_KEY)
    commit_cursors(
        target,
        advance_cursors(
            load_cursors(target), target.rows(USERS_BY_ENDPOINT), key, "updated_at"
        ),
        validated.agg(
            count_if(is_loaded).alias("loaded"), count_if(~is_loaded).alias("failed")
        ),
    )
    return validated.select("response_id", "record_index", "id", "outcome")


def _load_users(
    responses: DataFrame,
    endpoint: api.Endpoint,
    start_requests: DataFrame,
    target: Destination,
) -> DataFrame:
    """Paginate from `start_requests` and queue writes for users, rejected records and failed page chains.

    Returns the visited pages.
    """
    visited_pages = api.follow_pages(
        api.read_pages(responses, endpoint), start_requests
    )
    records = api.explode_page_records(
        visited_pages, "scope_id", "response_id", "position"
    )
    accepted, rejected = quarantine(records, {"missing_id": isnull("id")})
    target.upsert(USERS, add_record_timestamps(accepted), order=api.CHAIN_ORDER)
    target.quarantine("quarantined_users", rejected)
    target.replace("failed_chains", api.failed_chains(visited_pages))
    return visited_pages
