"""Fetch paginated APIs on the executors, producing a response log for `sources.responses`.

Requests go through a caller-supplied *transport*: a picklable function from `Request` to `Response`
that handles URLs, credentials, rate limits and retries. Failed requests are logged, not raised. Results
are staged eagerly, so requests are repeated only when a task is retried. Requests are rows with the
fields of `Request`; if the `updated_since` column is present, it is sent with every page request of its scope.
"""

import json
import sys
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import islice
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    col,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tableferry.execution import is_small_by_file_size, stage
from tableferry.operators.chains import walk_chains
from tableferry.sources.responses import HTTP_OK, REQUEST_KEY, SCOPE_KEY

# Wasted requests allowed per scope, in addition to one for each page received.
SPECULATIVE_REQUEST_BUDGET = 30
# Maximum number of pages per scope in a single wave.
MAX_PLANNED_PAGES = 100_000
# Waves of up to this many pages have their counters aggregated in a single task, without reading response bodies.
MAX_PAGES_IN_TALLY = 100_000

ATTEMPT_FIELDS = {
    "endpoint": pa.string(),
    "scope_id": pa.string(),
    "page_token": pa.string(),
    "updated_since": pa.timestamp("us", "UTC"),
    "fetched_at": pa.timestamp("us", "UTC"),
    "http_status": pa.int32(),
    "body": pa.string(),
}
_PROGRESS_FIELDS = {
    "next_token": pa.string(),
    "step": pa.int64(),
    "last": pa.int64(),
    "received": pa.int64(),
    "requested": pa.int64(),
    "is_break": pa.bool_(),
    "advances": pa.bool_(),
}
_RESPONSES_PER_BATCH = 100
_REQUEST_PARAM_COLUMNS = (*SCOPE_KEY, "updated_since")


class Request(NamedTuple):
    """A page request. The token is empty for the first page, and omitting `updated_since` requests a full load."""

    endpoint: str
    scope_id: str
    page_token: str
    updated_since: datetime | None = None


class Response(NamedTuple):
    """An HTTP response. The status is None if the connection failed."""

    http_status: int | None
    body: str | None


class PageInfo(NamedTuple):
    """Pagination metadata: the next token, the step between tokens, and the last token reported by the API."""

    next_token: str | None = None
    step: int | None = None
    last: int | None = None


Transport = Callable[[Request], Response]
NextToken = Callable[[dict[str, Any]], str | None]
Paging = Callable[[Request, dict[str, Any]], PageInfo]


def offset_paging(
    _: Request, body: dict[str, Any], max_rows: int = sys.maxsize
) -> PageInfo:
    """Paginate by offset, using the `data`, `offset` and `total` fields."""
    return _numeric_page_info(
        body.get("offset") or 0,
        len(body.get("data") or ()),
        min(body.get("total") or 0, max_rows) - 1,
    )


def endless_offset_paging(request: Request, body: dict[str, Any]) -> PageInfo:
    """Paginate by offset until `data` is empty, ignoring the reported total."""
    return _numeric_page_info(
        int(request.page_token or 0), len(body.get("data") or ()), sys.maxsize
    )


def numbered_paging(_: Request, body: dict[str, Any]) -> PageInfo:
    """Paginate by page number, using the `data`, `page` (1-based) and `total_pages` fields."""
    page = body.get("page") or 0
    return (
        _numeric_page_info(page, 1, body.get("total_pages") or 0)
        if body.get("data") and page > 0
        else PageInfo()
    )


def fetch(
    requests_df: DataFrame, transport: Transport, concurrency: int | None = None
) -> DataFrame:
    """Send each distinct request once, using `concurrency` tasks (one per core by default)."""
    return _to_response_log(
        Client(transport, lambda *_: PageInfo(), concurrency).get(requests_df)
    )


def chain_scan(
    starts: DataFrame,
    transport: Transport,
    next_token: NextToken,
    concurrency: int | None = None,
) -> DataFrame:
    """Follow links or scroll tokens from each request in `starts` until a request fails or a token is missing or repeats.

    Pages within a chain are fetched sequentially; separate chains are fetched in parallel.
    """
    client = Client(
        transport, lambda _, body: PageInfo(next_token(body) or None), concurrency
    )
    return _to_response_log(client.get(starts, follow=True))


def offset_scan(
    starts: DataFrame,
    transport: Transport,
    max_rows: int | None = None,
    concurrency: int | None = None,
) -> DataFrame:
    """Run `fetch_numbered_pages` with offset pagination. Pages starting beyond `max_rows` records are not requested."""
    paging = (
        offset_paging if max_rows is None else partial(offset_paging, max_rows=max_rows)
    )
    return fetch_numbered_pages(starts, transport, paging, concurrency)


def page_scan(
    starts: DataFrame, transport: Transport, concurrency: int | None = None
) -> DataFrame:
    """Run `fetch_numbered_pages` with page-number pagination."""
    return fetch_numbered_pages(starts, transport, numbered_paging, concurrency)


def fetch_numbered_pages(
    starts: DataFrame,
    transport: Transport,
    paging: Paging,
    concurrency: int | None = None,
) -> DataFrame:
    """Fetch pages with increasing numeric tokens, in parallel within each scope, without trusting the reported total.

    Pages are fetched in waves, each about as large as all previous waves combined. A wave is split into page ranges,
    one per task, and a range stops at its first empty or failed page. A scope therefore usually overshoots by one
    request per task, and wasted requests never exceed `SPECULATIVE_REQUEST_BUDGET` plus the number of pages received.
    After a partial page, the next wave resumes where that range ended. If tokens stop increasing, fetching falls back
    to sequential pagination, which may request a page twice.
    """
    client = Client(transport, paging, concurrency)
    fetched_df = wave_df = initial_df = client.get(starts)
    is_advancing = col("advances")
    needs_fallback = False
    is_small_wave = is_small_by_file_size(initial_df)
    aggregate_progress = _build_progress_aggregator()
    plan_wave = _build_wave_planner(client.tasks(starts))
    summary_exprs = (
        count_if(is_advancing),
        F.count("next_token"),
        F.sum(when(is_advancing, _max_planned_pages())),
    )
    while True:
        # Coalesce small waves: shuffling their counters would take longer than fetching the pages.
        progress_df = aggregate_progress(
            wave_df.coalesce(1) if is_small_wave else wave_df
        )
        num_advancing, num_unfinished, max_pages = progress_df.agg(
            *summary_exprs
        ).first()
        needs_fallback |= num_unfinished > num_advancing
        if not num_advancing:
            break
        wave_df = client.get_runs(plan_wave(progress_df.where(is_advancing)))
        is_small_wave = max_pages <= MAX_PAGES_IN_TALLY
        fetched_df = fetched_df.unionByName(wave_df)
    if needs_fallback:
        reachable_df = walk_chains(
            initial_df.select(*REQUEST_KEY), fetched_df, SCOPE_KEY
        ).join(initial_df.select(*_REQUEST_PARAM_COLUMNS), list(SCOPE_KEY))
        missing_df = reachable_df.join(
            fetched_df.select(*REQUEST_KEY), list(REQUEST_KEY), "left_anti"
        )
        fetched_df = fetched_df.unionByName(client.get(missing_df, follow=True))
    return _to_response_log(fetched_df)


@dataclass(frozen=True)
class Client:
    """Sends requests from the executors in at most `concurrency` tasks and stages the responses."""

    transport: Transport
    paging: Paging
    concurrency: int | None = None

    def tasks(self, requests_df: DataFrame) -> int:
        """Return the number of tasks to distribute the requests across."""
        return (
            self.concurrency or requests_df.sparkSession.sparkContext.defaultParallelism
        )

    def get(self, requests_df: DataFrame, follow: bool = False) -> DataFrame:
        """Send each distinct request and, if `follow` is set, fetch its subsequent pages."""

        def fetch_pages(row: dict[str, Any]) -> Iterator[dict[str, Any]]:
            initial_progress = {"received": 1, "requested": 0, "is_break": True}
            return (
                attempt | initial_progress
                for attempt in islice(self.chain(Request(**row)), None if follow else 1)
            )

        if "updated_since" not in requests_df.columns:
            requests_df = requests_df.withColumn(
                "updated_since", lit(None).cast("timestamp")
            )
        partitioned_df = requests_df.select(*Request._fields).repartition(
            self.tasks(requests_df), *REQUEST_KEY
        )
        return _store(partitioned_df.distinct(), fetch_pages)

    def get_runs(self, ranges_df: DataFrame) -> DataFrame:
        """Fetch a wave's page ranges. A range's last page is flagged `is_break` unless it points to the next range's start."""

        def fetch_range(page_range: dict[str, Any]) -> Iterator[dict[str, Any]]:
            for count, attempt in enumerate(
                self.chain(Request(*map(page_range.get, Request._fields))), 1
            ):
                is_last = count == page_range["pages"] or not attempt["advances"]
                is_contiguous = (
                    attempt["advances"] and attempt["next_token"] == page_range["until"]
                )
                counters = {
                    "received": page_range["received"] + count,
                    "requested": page_range["requested"],
                }
                yield attempt | counters | {"is_break": is_last and not is_contiguous}
                if is_last:
                    return

        num_tasks = self.tasks(ranges_df)
        partition_id = (
            pmod(xxhash64(*SCOPE_KEY), lit(num_tasks)) + col("run_no")
        ) % num_tasks
        return _store(
            ranges_df.repartitionById(num_tasks, partition_id.cast("int")), fetch_range
        )

    def chain(self, request: Request) -> Iterator[dict[str, Any]]:
        """Lazily fetch the requested page and its subsequent pages, one at a time."""
        seen_tokens = {None}
        while request.page_token not in seen_tokens:
            seen_tokens.add(request.page_token)
            try:
                response = self.transport(request)
            except OSError as error:
                response = Response(None, str(error))
            page_info = self._onward(request, response)
            result = {
                "fetched_at": datetime.now(UTC),
                **response._asdict(),
                **page_info._asdict(),
            }
            yield request._asdict() | result | {
                "advances": _token_advances(request.page_token, page_info.next_token)
            }
            request = request._replace(page_token=page_info.next_token)

    def _onward(self, request: Request, response: Response) -> PageInfo:
        """Parse pagination metadata, returning an empty `PageInfo` for a failed request or malformed body."""
        try:
            body = (
                json.loads(response.body) if response.http_status == HTTP_OK else None
            )
            return self.paging(request, body) if isinstance(body, dict) else PageInfo()
        except (TypeError, ValueError):
            return PageInfo()


def _numeric_page_info(token: int, step: int, last: int) -> PageInfo:
    last = int(min(last, sys.maxsize))
    return (
        PageInfo(str(token + step), step, last)
        if step and -sys.maxsize <= token + step <= last
        else PageInfo()
    )


def _token_advances(token: str, next_token: str | None) -> bool:
    try:
        return int(next_token) > int(token or -1)
    except (TypeError, ValueError):
        return False


def _store(
    rows: DataFrame, fetch_pages: Callable[[dict[str, Any]], Iterable[dict[str, Any]]]
) -> DataFrame:
    schema = pa.schema(ATTEMPT_FIELDS | _PROGRESS_FIELDS)

    def fetch_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        attempts = (
            attempt
            for batch in batches
            for row in batch.to_pylist()
            for attempt in fetch_pages(row)
        )
        while results := list(islice(attempts, _RESPONSES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(results, schema)

    return stage(rows.mapInArrow(fetch_partition, from_arrow_schema(schema)))


def _build_progress_aggregator() -> Callable[[DataFrame], DataFrame]:
    """Build a function that computes each scope's progress after a wave, up to the first break in its page ranges."""
    position = struct("received", "next_token", "advances", "last")
    agg_exprs = (
        F.min(when(col("is_break"), position)).alias("place"),
        F.max("step").alias("step"),
        (F.max("requested") + F.count("*")).alias("requested"),
    )
    return (
        lambda wave_df: wave_df.groupBy(*_REQUEST_PARAM_COLUMNS)
        .agg(*agg_exprs)
        .select(*_REQUEST_PARAM_COLUMNS, "place.*", "step", "requested")
    )


def _max_planned_pages() -> Column:
    return least(col("received") + SPECULATIVE_REQUEST_BUDGET, lit(MAX_PLANNED_PAGES))


def _build_wave_planner(num_tasks: int) -> Callable[[DataFrame], DataFrame]:
    """Build a function that splits each scope's next pages into ranges.

    All ranges after the first are speculative and limited by the scope's remaining request budget.
    The expressions are expensive to build, so they are reused across all waves of a scan.
    """
    first_token, step, received, range_index = col("next_token").cast("bigint"), *map(
        col, ("step", "received", "run_no")
    )
    last_page_index = call_function("div", col("last") - first_token, step)
    wave_size = least(last_page_index, _max_planned_pages() - 1) + 1
    range_size = ceil(wave_size / num_tasks)
    budget = SPECULATIVE_REQUEST_BUDGET + received - (col("requested") - received)
    num_speculative = floor(greatest(least(wave_size - 1, budget), lit(0)) / range_size)
    plan_columns = {"size": wave_size, "length": range_size, "guesses": num_speculative}
    range_indices = explode(sequence(lit(0), "guesses"))
    end = col("size") - (col("guesses") - range_index) * col("length")
    start = when(range_index == 0, 0).otherwise(end - col("length"))
    range_columns = (
        *map(col, (*_REQUEST_PARAM_COLUMNS, "run_no", "requested")),
        (first_token + start * step).cast("string").alias("page_token"),
        when(range_index < col("guesses"), first_token + end * step)
        .cast("string")
        .alias("until"),
        (end - start).alias("pages"),
        (received + start).alias("received"),
    )
    return (
        lambda progress_df: progress_df.withColumns(plan_columns)
        .withColumn("run_no", range_indices)
        .select(*range_columns)
    )


def _to_response_log(fetched_df: DataFrame) -> DataFrame:
    return fetched_df.select(
        monotonically_increasing_id().alias("response_id"), *ATTEMPT_FIELDS
    )
