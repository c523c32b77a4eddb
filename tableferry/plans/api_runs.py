"""Jobs that sync paginated users across multiple runs, each resuming from the previous run's saved state."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, isnull, lit, when

from tableferry.destination import Destination
from tableferry.execution import create_local_df, run_concurrently, stage
from tableferry.functions.times import iso_instant
from tableferry.loading import commit_cursors, load_cursors
from tableferry.operators.cursors import advance_cursors, update_page_tokens
from tableferry.operators.incremental import is_after_cursor
from tableferry.operators.quality import quarantine
from tableferry.plans.api_users import LINKED_USERS, NUMBERED_USERS, OFFSET_USERS
from tableferry.sources import http
from tableferry.sources import responses as api
from tableferry.sources.tables import read_table
from tableferry.specs import TableSpec, text_columns

# The scan function that fetches each endpoint's pages.
SCANS_BY_ENDPOINT = {
    OFFSET_USERS: http.offset_scan,
    NUMBERED_USERS: http.page_scan,
    LINKED_USERS: partial(
        http.chain_scan, next_token=lambda body: body.get("next_page_url")
    ),
}
RUN_USERS = TableSpec(
    "users",
    key=(*api.SCOPE_KEY, "id"),
    columns={
        **text_columns(*api.SCOPE_KEY, "id", "name", "email"),
        "updated_at": "UTC_DATETIME",
        "run_no": "INT",
    },
)
CHANGED_USERS = TableSpec(
    RUN_USERS.name,
    RUN_USERS.key,
    {**RUN_USERS.columns, "updated_since": "UTC_DATETIME"},
)
# Page chain end reasons for which retrying the same request may succeed.
RETRIABLE_ERRORS = ("unanswered", "invalid_json")


def get_user_accounts(responses: DataFrame) -> DataFrame:
    """Return the `endpoint` and `scope_id` of every account with a logged request for paginated users."""
    return stage(
        api.get_first_page_requests(
            responses, *(endpoint.name for endpoint in SCANS_BY_ENDPOINT)
        ).select(*api.SCOPE_KEY)
    )


def get_pending_runs(responses: DataFrame, target: Destination) -> list[int]:
    """Return the logged run numbers not yet loaded into the destination, in ascending order."""
    run_numbers = (
        responses.where(is_after_cursor("run_no", target.state.get("run_no")))
        .select("run_no")
        .distinct()
    )
    return sorted(run_no for (run_no,) in run_numbers.collect())


def read_synced_users(target: Destination, spec: TableSpec) -> DataFrame:
    """Return the stored users, or an empty DataFrame before the first run."""
    return (
        target.rows(spec)
        if spec.name in target.table_names
        else create_local_df(target.spark, [], spec.schema)
    )


def sync_changed_users(
    accounts: DataFrame, transport: http.Transport, target: Destination, run_no: int
) -> None:
    """Run one incremental sync: fetch each account's users with its cursor as `updated_since`, and upsert them.

    The cursor advances to the latest `updated_at` among the accepted records, and is unchanged if none is newer.
    Each user is stored with the `run_no` and `updated_since` it was fetched with.
    """
    cursors = load_cursors(target)
    start_requests = _join_cursors(accounts, cursors).select(
        *api.SCOPE_KEY, col("cursor_at").alias("updated_since")
    )
    start_requests = stage(
        start_requests.withColumn("page_token", lit(api.FIRST_PAGE_TOKEN))
    )
    scans = [
        partial(
            scan,
            start_requests.where(start_requests["endpoint"] == endpoint.name),
            transport,
        )
        for endpoint, scan in SCANS_BY_ENDPOINT.items()
    ]
    responses = reduce(
        DataFrame.unionByName,
        (future.result() for future in run_concurrently(target.spark, scans)),
    )

    _, accepted = _load_run(responses, start_requests, CHANGED_USERS, run_no, target)
    commit_cursors(
        target, advance_cursors(cursors, accepted, _state_key(), "updated_at")
    )


def paged_resume_sync(
    spark: SparkSession, data_dir: str, target: Destination | None = None
) -> DataFrame:
    """Sync users for each pending run in `run_responses`, resuming each account at the page where its last run failed.

    A page chain with a retriable error saves the failed page's token. Any other chain saves the empty token, so the
    next run restarts from the first page.
    """
    target = target or Destination(spark)
    responses = read_table(spark, data_dir, "run_responses")
    accounts = get_user_accounts(responses)
    resume_token = when(
        col("end_reason").isin(*RETRIABLE_ERRORS), col("last_token")
    ).otherwise(api.FIRST_PAGE_TOKEN)
    for run_no in get_pending_runs(responses, target):
        target.reload()
        cursors = load_cursors(target)
        start_requests = (
            _join_cursors(accounts, cursors)
            .select(*api.REQUEST_KEY)
            .fillna({"page_token": api.FIRST_PAGE_TOKEN})
        )
        run_responses = responses.where(
            (col("run_no") == run_no) & isnull("updated_since")
        )
        visited_pages, _ = _load_run(
            run_responses, start_requests, RUN_USERS, run_no, target
        )
        commit_cursors(
            target,
            update_page_tokens(
                cursors, api.summarize_chains(visited_pages), _state_key(), resume_token
            ),
        )
    return read_synced_users(target, RUN_USERS)


def _load_run(
    responses: DataFrame,
    start_requests: DataFrame,
    spec: TableSpec,
    run_no: int,
    target: Destination,
) -> tuple[DataFrame, DataFrame]:
    """Paginate from `start_requests` and queue writes for users, rejected records and failed page chains.

    Returns the visited pages and the accepted records.
    """
    pages = reduce(
        DataFrame.unionByName,
        (api.read_pages(responses, endpoint) for endpoint in SCANS_BY_ENDPOINT),
    )
    visited_pages = api.follow_pages(
        pages, start_requests.select(*api.REQUEST_KEY)
    ).withColumn("run_no", lit(run_no))
    metadata = start_requests.drop("page_token")
    records = api.explode_page_records(
        visited_pages.join(metadata, list(api.SCOPE_KEY)),
        *metadata.columns,
        "run_no",
        "position"
    )
    accepted, rejected = quarantine(records, {"missing_id": isnull("id")})
    accepted = accepted.withColumn("updated_at", iso_instant(col("updatedAt")))
    target.upsert(spec, accepted, order=api.CHAIN_ORDER)
    target.quarantine("quarantined_users", rejected)
    target.append(
        "failed_chains", api.failed_chains(visited_pages, ["run_no", *api.SCOPE_KEY])
    )
    target.state["run_no"] = run_no
    return visited_pages, accepted


def _state_key() -> Column:
    return concat_ws("/", *api.SCOPE_KEY)


def _join_cursors(accounts: DataFrame, cursors: DataFrame) -> DataFrame:
    return accounts.withColumn("state_key", _state_key()).join(
        cursors, "state_key", "left"
    )
