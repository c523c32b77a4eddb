"""Replicate a table from an API that has only offset/limit pagination and no reliable total count."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull

from tableferry.destination import Destination
from tableferry.execution import create_local_df, stage
from tableferry.functions.keys import has_null_key
from tableferry.operators.quality import quarantine
from tableferry.sources import http
from tableferry.sources import responses as api
from tableferry.sources.paged_source import create_paged_source
from tableferry.specs import TableSpec, quoted

PAGE_SIZE = 25

# Takes an offset and a limit and returns a response with the rows in its `data` array. Runs on the executors.
PageReader = Callable[[int, int], http.Response]


def sync_from_offset(
    read_page: PageReader,
    spec: TableSpec,
    target: Destination,
    page_rows: int = PAGE_SIZE,
    concurrency: int | None = None,
) -> None:
    """Run one incremental sync: upsert pages from the saved offset to the first empty page, then save the new offset.

    The offset advances by the number of rows received, so a row that shifts below it is never read. A run stops at
    a failed page, and the next run resumes there. Rows are stored with their source `page_offset`, rows with a null
    key are quarantined, and `sync_runs` records each run's page, row and request counts.
    """
    offset = target.state.get(_offset_state_key(spec), 0)
    request_rows = [(spec.name, "", str(offset))]
    start_request = create_local_df(
        target.spark,
        request_rows,
        "endpoint string, scope_id string, page_token string",
    )
    responses = http.fetch_numbered_pages(
        start_request,
        _build_transport(read_page, page_rows),
        http.endless_offset_paging,
        concurrency,
    )
    visited_pages = api.follow_pages(
        api.read_pages(responses, _build_endpoint(spec)), start_request
    )
    _upsert_pages(visited_pages, spec, target)

    summary = api.summarize_chains(visited_pages).first()
    audit_row = (
        target.now,
        spec.name,
        offset,
        summary["pages"],
        summary["records"],
        responses.count(),
        summary["end_reason"],
    )
    metric_fields = (
        "first_offset bigint, loaded_pages bigint, loaded_rows bigint, requests bigint"
    )
    schema = (
        f"synced_at timestamp, table_name string, {metric_fields}, end_reason string"
    )
    target.append("sync_runs", create_local_df(target.spark, [audit_row], schema))
    target.commit(
        last_synced_at=target.now,
        **{_offset_state_key(spec): offset + summary["records"]},
    )


def load_listing(
    read_page: PageReader,
    spec: TableSpec,
    target: Destination,
    page_rows: int = PAGE_SIZE,
) -> None:
    """Run a full load (initial or re-sync) in one Spark job and save the offset for `sync_from_offset`.

    Pages after a failed page are still loaded, but the offset stays at the failure so the next run fills the gap.
    """
    source = create_paged_source(
        f"listing_{spec.name}",
        _build_transport(read_page, page_rows),
        http.endless_offset_paging,
    )
    target.spark.dataSource.register(source)
    responses = (
        target.spark.read.format(source.name())
        .options(endpoint=spec.name, page_token="0")
        .load()
    )
    pages = stage(api.parse_pages(responses, _build_endpoint(spec)))
    _upsert_pages(pages, spec, target)
    resume_offset = pages.where(isnull("next_token")).agg(
        F.min(col("page_token").cast("bigint")).alias(_offset_state_key(spec))
    )
    target.commit(resume_offset, last_synced_at=target.now)


def _offset_state_key(spec: TableSpec) -> str:
    return f"{spec.name}_offset"


def _build_transport(read_page: PageReader, page_rows: int) -> http.Transport:
    return lambda request: read_page(int(request.page_token), page_rows)


def _build_endpoint(spec: TableSpec) -> api.Endpoint:
    record_fields = ", ".join(
        f"{quoted(field.name)}: {field.dataType.simpleString()}"
        for field in spec.schema
    )
    return api.Endpoint(spec.name, "data", record_fields, api.BY_RECEIVED_ROWS)


def _upsert_pages(pages: DataFrame, spec: TableSpec, target: Destination) -> None:
    records = api.explode_page_records(
        pages.withColumn("page_offset", col("page_token").cast("bigint")), "page_offset"
    )
    accepted, rejected = quarantine(records, {"missing_key": has_null_key(spec.key)})
    target_spec = replace(spec, columns={**spec.columns, "page_offset": "LONG"})
    target.upsert(target_spec, accepted, order=["page_offset", "record_index"])
    target.quarantine(f"quarantined_{spec.name}", rejected)
