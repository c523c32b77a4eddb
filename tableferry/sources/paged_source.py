"""A Spark data source for a single large result set paginated by offset or page number.

    spark.dataSource.register(create_paged_source("shop", transport, http.offset_paging))
    log_df = spark.read.format("shop").options(endpoint="orders", scope_id="north").load()

The output is a response log (see `sources.responses`). Other options are `page_token` (the page to start from),
`updated_since` (ISO 8601) and `tasks` (maximum concurrent requests). As with any source, every action reads it
again, so materialize the log before reusing it. To fetch many result sets at once, use `http.fetch_numbered_pages`.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from itertools import pairwise
from typing import Any

import pyarrow as pa
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tableferry.errors import require_settings
from tableferry.sources import http
from tableferry.sources.responses import FIRST_PAGE_TOKEN

DEFAULT_TASKS = 16

_PAGE_BITS = 40


@dataclass
class PageRange(InputPartition):
    """A range of page tokens, optionally unbounded. A single-page range may hold a prefetched response in `answer`."""

    number: int
    first: str
    until: int | None = None
    answer: dict[str, Any] | None = None


class PagedReader(DataSourceReader):
    """Probes the actual size of a result set and assigns a page range to each task."""

    def __init__(self, client: http.Client, initial_request: http.Request):
        self._client = client
        self._opening = initial_request

    def partitions(self) -> list[PageRange]:
        """Probe 1, 2, 4, ... pages ahead until the results end, then split those pages into equal ranges.

        The reported total is only used as an upper bound. The last range is unbounded in case the result set grows.
        """
        first_page = self._ask(self._opening.page_token)
        ranges = [PageRange(0, self._opening.page_token, answer=first_page)]
        if not first_page["advances"]:
            return ranges
        next_token, step, num_pages = (
            int(first_page["next_token"]),
            first_page["step"],
            1,
        )
        reported_pages = (first_page["last"] - next_token) // step + 1
        while (
            num_pages < reported_pages
            and self._ask(str(next_token + (num_pages - 1) * step))["advances"]
        ):
            num_pages = min(2 * num_pages, reported_pages)
        num_tasks = min(self._client.concurrency, num_pages)
        start_tokens = [
            next_token + num_pages * task_index // num_tasks * step
            for task_index in range(num_tasks)
        ]
        bounds = enumerate(pairwise([*start_tokens, None]), 1)
        return ranges + [
            PageRange(partition_id, str(start), end)
            for partition_id, (start, end) in bounds
        ]

    def read(self, partition: PageRange) -> Iterator[tuple]:
        """Yield a range's request attempts, with IDs increasing in page order. Ranges overlap slightly after a partial page."""
        attempts = self._client.chain(
            self._opening._replace(page_token=partition.first)
        )
        for index, attempt in enumerate(
            [partition.answer] if partition.answer else attempts
        ):
            yield (
                partition.number << _PAGE_BITS | index,
                *map(attempt.get, http.ATTEMPT_FIELDS),
            )
            if (
                not attempt["advances"]
                or partition.until is not None
                and int(attempt["next_token"]) >= partition.until
            ):
                return

    def _ask(self, token: str) -> dict[str, Any]:
        return next(self._client.chain(self._opening._replace(page_token=token)))


def create_paged_source(
    format_name: str, transport: http.Transport, paging: http.Paging
) -> type[DataSource]:
    """Create a data source class that, once registered with a session, reads a paginated API as `format_name`."""

    class PagedSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return format_name

        def schema(self) -> StructType:
            return from_arrow_schema(
                pa.schema({"response_id": pa.int64(), **http.ATTEMPT_FIELDS})
            )

        def reader(self, schema: StructType) -> PagedReader:
            options = self.options
            require_settings(options, "endpoint")
            updated_since = (
                datetime.fromisoformat(options["updated_since"])
                if "updated_since" in options
                else None
            )
            request_key = (
                options["endpoint"],
                options.get("scope_id", ""),
                options.get("page_token", FIRST_PAGE_TOKEN),
            )
            client = http.Client(
                transport, paging, int(options.get("tasks", DEFAULT_TASKS))
            )
            return PagedReader(client, http.Request(*request_key, updated_since))

    return PagedSource
