"""Parse pages and records from a log of HTTP responses.

The log has one row per request attempt. A *request* is identified by its `endpoint`, `scope_id` (the account or
resource requested) and `page_token` (empty for the first page). `sources.http` produces these logs.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import getitem

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count_if,
    from_json,
    isnotnull,
    lit,
    max_by,
    posexplode,
    try_add,
    when,
)

from tableferry.execution import materialize, with_computed
from tableferry.functions.json_text import is_valid_json, read_json
from tableferry.functions.text import non_empty
from tableferry.operators.chains import walk_chains
from tableferry.operators.merge import get_latest_records
from tableferry.operators.reshape import explode_structs
from tableferry.specs import quoted

HTTP_OK = 200
FIRST_PAGE_TOKEN = ""
SCOPE_KEY = ("endpoint", "scope_id")
REQUEST_KEY = (*SCOPE_KEY, "page_token")
# Ordering columns for picking the latest record per key: within a pagination chain, or across all responses.
CHAIN_ORDER = ("position", "record_index")
FETCH_ORDER = ("response_id", "record_index")
# End reasons that mean a pagination chain was read in full.
COMPLETED_END_REASONS = ("complete", "empty_page")


@dataclass(frozen=True)
class Pagination:
    """A pagination strategy, which derives the next page token from a response.

    Attributes:
        members: The body fields that the strategy needs, in DDL.
        next_token: Computes the next token, or null, from the body and its record count.
        stops_when_empty: Whether an empty page ends pagination even if it has a next token.
    """

    members: tuple[str, ...]
    next_token: Callable[[Column, Column], Column]
    stops_when_empty: bool = True


def _next_offset(body: Column, count: Column) -> Column:
    offset = try_add(coalesce(body["offset"], lit(0)), count)
    return when(offset < coalesce(body["total"], lit(0)), offset)


def _next_page_number(body: Column, _: Column) -> Column:
    page = body["page"]
    return when((page > 0) & (page < body["total_pages"]), page + 1)


UNPAGED = Pagination((), lambda *_: lit(None))
BY_OFFSET = Pagination(("offset: bigint", "total: bigint"), _next_offset)
# Advance the requested offset by the number of records received, until a page is empty.
BY_RECEIVED_ROWS = Pagination(
    (), lambda _, count: try_add(col("page_token").try_cast("bigint"), count)
)
BY_PAGE_NUMBER = Pagination(("page: bigint", "total_pages: bigint"), _next_page_number)


def by_link(token_field: str, stops_when_empty: bool = True) -> Pagination:
    """Paginate by a field that holds the next page's URL or scroll token."""
    return Pagination(
        (f"{quoted(token_field)}: string",),
        lambda body, _: non_empty(body[token_field]),
        stops_when_empty,
    )


def by_has_more(flag_field: str, offset_field: str) -> Pagination:
    """Paginate by a has-more flag and a next-offset field."""
    fields = (f"{quoted(flag_field)}: boolean", f"{quoted(offset_field)}: bigint")
    return Pagination(
        fields,
        lambda body, _: when(body[flag_field], body[offset_field]),
        stops_when_empty=False,
    )


@dataclass(frozen=True)
class Endpoint:
    """An endpoint that returns lists of records.

    Attributes:
        name: The endpoint name in the response log.
        records: The dotted path to the record array in the response body.
        members: The record fields to read, in DDL.
        pagination: The pagination strategy.
    """

    name: str
    records: str
    members: str
    pagination: Pagination = UNPAGED


def filter_successful_responses(responses: DataFrame, *endpoints: str) -> DataFrame:
    """Return the HTTP 200 responses from the given endpoints."""
    return responses.where(
        col("endpoint").isin(*endpoints) & (col("http_status") == HTTP_OK)
    )


def filter_first_pages(responses: DataFrame) -> DataFrame:
    """Return the responses to first-page or unpaginated requests."""
    return responses.where(col("page_token") == FIRST_PAGE_TOKEN)


def answers(responses: DataFrame, *endpoints: str) -> DataFrame:
    """Return the latest successful response for each request to the given endpoints."""
    successful_df = filter_successful_responses(responses, *endpoints).select(
        *REQUEST_KEY, "response_id", "body"
    )
    return get_latest_records(successful_df, REQUEST_KEY, ["response_id"])


def read_documents(responses: DataFrame, endpoint: str, data_type: str) -> DataFrame:
    """Parse one `document` per `scope_id` from an unpaginated endpoint, keeping only valid JSON of `data_type`."""
    latest_df = answers(filter_first_pages(responses), endpoint)
    parsed_df = with_computed(latest_df, "document", read_json(col("body"), data_type))
    return parsed_df.where(isnotnull("document")).select(
        "scope_id", "response_id", "document"
    )


def parse_pages(responses: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Parse response bodies into pages.

    Returns:
        The request key columns, `response_id`, `records`, `record_count`, `next_token`, and the `end_reason` that
        applies if pagination stops at this page.
    """
    pagination = endpoint.pagination
    fields = (
        _nested_field_ddl(endpoint.records, f"array<struct<{endpoint.members}>>"),
        *pagination.members,
    )
    parsed_df = with_computed(
        responses, "page", read_json(col("body"), f"struct<{', '.join(fields)}>")
    )
    page = col("page")
    records = col(f"page.{endpoint.records}")
    count = coalesce(array_size(records), lit(0))
    is_empty_last_page = (count == 0) & lit(pagination.stops_when_empty)
    next_token = when(
        ~is_empty_last_page, pagination.next_token(page, count).cast("string")
    )
    end_reason = (
        when(page.isNull(), "invalid_json")
        .when(is_empty_last_page, "empty_page")
        .when(next_token.isNull(), "complete")
        .otherwise("loop")
    )
    page_cols = {
        "records": records,
        "record_count": count,
        "next_token": next_token,
        "end_reason": end_reason,
    }
    return parsed_df.withColumns(page_cols).select(
        *REQUEST_KEY, "response_id", *page_cols
    )


def read_pages(responses: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Parse the latest successful response for each request to an endpoint into a page."""
    return parse_pages(answers(responses, endpoint.name), endpoint)


def explode_page_records(pages: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode pages into one row per record, with `passthrough_cols`, `record_index` and the record's fields."""
    return explode_structs(pages.select(*passthrough_cols, "records"), "records")


def get_first_page_requests(responses: DataFrame, *endpoints: str) -> DataFrame:
    """Return the first-page request for every requested scope, whether or not it succeeded."""
    scopes_df = (
        responses.where(col("endpoint").isin(*endpoints)).select(*SCOPE_KEY).distinct()
    )
    return scopes_df.withColumn("page_token", lit(FIRST_PAGE_TOKEN))


def follow_pages(
    pages: DataFrame, start_requests: DataFrame, keep_unreached: bool = False
) -> DataFrame:
    """Follow pagination chains from `start_requests`, whose extra columns label each chain.

    Returns:
        One materialized row per visited request, with its `position` in the chain and its page. A request
        with no successful response has the `end_reason` `unanswered`. With `keep_unreached`, unreachable
        pages are also included, with a null position.
    """
    pages = materialize(pages)
    chains_df = walk_chains(start_requests, pages, SCOPE_KEY)
    # Force a sort-merge join: one task emits a chain's tokens, so a broadcast would put all its records in that task.
    visits = chains_df.join(
        pages.hint("merge"), list(REQUEST_KEY), "full" if keep_unreached else "left"
    )
    return materialize(visits.fillna({"end_reason": "unanswered", "record_count": 0}))


def summarize_chains(
    visits: DataFrame, chain_key: Sequence[str] = SCOPE_KEY
) -> DataFrame:
    """Aggregate `follow_pages` output per chain: end reason, last token, and page, record and unreached page counts."""
    position = col("position")
    count = col("record_count")
    is_visited = position.isNotNull()
    return visits.groupBy(*chain_key).agg(
        max_by("end_reason", position).alias("end_reason"),
        count_if(is_visited & (count > 0)).alias("pages"),
        F.sum(when(is_visited, count)).alias("records"),
        max_by("page_token", position).alias("last_token"),
        count_if(~is_visited).alias("unreached_pages"),
    )


def failed_chains(visits: DataFrame, chain_key: Sequence[str] = SCOPE_KEY) -> DataFrame:
    """Return summaries of the pagination chains that did not complete."""
    return (
        summarize_chains(visits, chain_key)
        .where(~col("end_reason").isin(*COMPLETED_END_REASONS))
        .drop("unreached_pages")
    )


def unpack_envelopes(
    responses: DataFrame, endpoints_by_path: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Explode successful responses into one JSON string per record, without needing a record schema.

    Args:
        responses: The response log.
        endpoints_by_path: Maps each dotted path to the endpoints whose record array is at that path.
    """
    body, endpoint = col("body"), col("endpoint")

    def extract_records(path: str) -> Column:
        envelope = from_json(
            body, f"struct<{_nested_field_ddl(path, 'array<string>')}>"
        )
        return when(
            endpoint.isin(*endpoints_by_path[path]),
            reduce(getitem, path.split("."), envelope),
        )

    records = coalesce(*map(extract_records, endpoints_by_path))
    successful_df = filter_successful_responses(
        responses, *(name for names in endpoints_by_path.values() for name in names)
    )
    return successful_df.where(is_valid_json(body)).select(
        "response_id",
        "endpoint",
        posexplode(records).alias("record_index", "record_json"),
    )


def _nested_field_ddl(path: str, data_type: str) -> str:
    """Build the DDL for a struct field with `data_type` nested at a dotted path."""
    name, _, rest = path.partition(".")
    return (
        f"{name}: struct<{_nested_field_ddl(rest, data_type)}>"
        if rest
        else f"{name}: {data_type}"
    )
