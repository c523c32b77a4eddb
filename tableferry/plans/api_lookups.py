"""Jobs on `api_responses` with dependent requests, where one response determines the next request."""

from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    get,
    isnotnull,
    isnull,
    json_array_length,
    lit,
    when,
)

from tableferry.destination import Destination
from tableferry.execution import materialize, stage, with_computed
from tableferry.functions.json_text import read_json
from tableferry.functions.text import url_id
from tableferry.functions.times import iso_instant
from tableferry.loading import commit_cursors, load_cursors, get_saved_timestamp
from tableferry.operators.cursors import update_page_tokens, state_key
from tableferry.operators.lookups import enrich, join_lookup
from tableferry.operators.quality import first_failed_rule
from tableferry.operators.reshape import (
    explode_structs,
    project_columns,
    split_children,
)
from tableferry.sources import http
from tableferry.sources import responses as api
from tableferry.sources.tables import read_table
from tableferry.specs import TableSpec, text_columns

COLLECTION_PAGES = api.Endpoint(
    "collection_page",
    records="results",
    members="url: string, name: string, edited: string, links: array<string>",
    pagination=api.by_link("next", stops_when_empty=False),
)
COLLECTIONS = TableSpec(
    "collections",
    key=("scope_id", "collection_name", "url"),
    columns={
        **text_columns("scope_id", "collection_name", "url", "name"),
        "edited_at": "UTC_DATETIME",
        "links": "JSON",
    },
)

CREATURE_LIST = api.Endpoint("creature_list", "results", "name: string, url: string")
_RESOURCE_SCHEMA = "struct<name: string, url: string>"
_CREATURE_DETAIL_SCHEMA = f"""struct<
    id: bigint, height: bigint, weight: bigint, species: {_RESOURCE_SCHEMA},
    types: array<struct<slot: bigint, type: {_RESOURCE_SCHEMA}>>,
    abilities: array<struct<slot: bigint, is_hidden: boolean, ability: {_RESOURCE_SCHEMA}>>,
    stats: array<struct<base_stat: bigint, effort: bigint, stat: {_RESOURCE_SCHEMA}>>>"""
# Maps each child array of a creature to its resource field and its numeric value field.
_CREATURE_CHILDREN = {
    "types": ("type", "slot"),
    "abilities": ("ability", "slot"),
    "stats": ("stat", "base_stat"),
}
CREATURES = TableSpec(
    "creatures",
    key=("creature_id",),
    columns={
        "creature_id": "LONG",
        "height": "LONG",
        "weight": "LONG",
        "species_id": "LONG",
        "species_name": "STRING",
    },
)
FETCHED_CREATURES = TableSpec(
    CREATURES.name,
    CREATURES.key,
    {
        **dict.fromkeys(("creature_id", "height", "weight"), "LONG"),
        **text_columns("name", "url", "species_name"),
    },
)

_PLACES_SCHEMA = "struct<places: array<struct<`place name`: string, state: string, latitude: string, longitude: string>>>"
_POINT_SCHEMA = "struct<properties: struct<forecast: string>>"
_FORECAST_SCHEMA = """struct<properties: struct<periods: array<
    struct<startTime: string, endTime: string, temperature: bigint, shortForecast: string>>>>"""
ZIP_CODES = TableSpec(
    "zip_codes",
    ("zip_code",),
    text_columns("zip_code", "place_name", "state", "latitude", "longitude"),
)
FORECASTS = TableSpec(
    "forecasts",
    key=("zip_code", "start_time"),
    columns={
        "zip_code": "STRING",
        "start_time": "UTC_DATETIME",
        "end_time": "UTC_DATETIME",
        "temperature": "LONG",
        **text_columns("short_forecast", "place_name"),
    },
)


def collection_discovery_sync(
    spark: SparkSession, data_dir: str, target: Destination | None = None
) -> DataFrame:
    """Discover each account's collections from its root document and paginate through each collection.

    Collections are written to separate `collections/<name>` tables in a single pass, with links stored as JSON.
    `discovered_tables` lists those tables. Accounts with no collections are reported.
    """
    target = target or Destination(spark)
    responses = read_table(spark, data_dir, "api_responses")
    start_requests = (
        api.read_documents(responses, "collection_root", "map<string, string>")
        .select("scope_id", explode("document").alias("collection_name", "page_token"))
        .dropna(subset="page_token")
        .withColumn("endpoint", lit(COLLECTION_PAGES.name))
    )
    visited_pages = api.follow_pages(
        api.read_pages(responses, COLLECTION_PAGES), start_requests
    )

    records = api.explode_page_records(
        visited_pages, "scope_id", "collection_name", "position"
    ).dropna(subset="url")
    items = records.withColumn("edited_at", iso_instant(col("edited")))
    target.upsert(
        COLLECTIONS, items, order=api.CHAIN_ORDER, routed_by="collection_name"
    )
    table_name = concat(lit(f"{COLLECTIONS.name}/"), "collection_name").alias(
        "table_name"
    )
    target.replace(
        "discovered_tables",
        visited_pages.select("collection_name", table_name).distinct(),
    )
    accounts = api.get_first_page_requests(responses, "collection_root").select(
        "scope_id"
    )
    target.replace(
        "accounts_without_collections",
        accounts.subtract(visited_pages.select("scope_id").distinct()),
    )
    target.commit(last_synced_at=target.now)
    return (
        target.rows(COLLECTIONS)
        .withColumn("link_count", json_array_length("links"))
        .drop("links")
    )


def list_detail_sync(
    spark: SparkSession, data_dir: str, target: Destination | None = None
) -> DataFrame:
    """Look up each listed creature's details and normalize them into a parent table and three child tables.

    Species and child IDs are parsed from URLs. Failed lookups are reported, and each account's listed item count
    is saved as its cursor. Returns the union of the child tables.
    """
    target = target or Destination(spark)
    responses = read_table(spark, data_dir, "api_responses")
    list_items = materialize(
        api.explode_page_records(api.read_pages(responses, CREATURE_LIST), "scope_id")
    )
    details = api.read_documents(
        responses, "creature_detail", _CREATURE_DETAIL_SCHEMA
    ).select(col("scope_id").alias("url"), "response_id", "document.*")
    parent_columns = {
        "creature_id": "id",
        "species_id": url_id(col("species.url")),
        "species_name": "species.name",
    }
    urls = list_items.select("url").dropna().distinct()
    matched, unmatched = enrich(
        urls,
        project_columns(details.dropna(subset="id"), parent_columns),
        "url",
        reason="no_detail",
    )

    inherited_columns = ("creature_id", "species_id", "response_id")
    parents, children = split_children(
        matched, inherited_columns, list(_CREATURE_CHILDREN)
    )
    target.upsert(CREATURES, parents, order=["response_id"])
    for name, (resource_field, _) in _CREATURE_CHILDREN.items():
        child_columns = {
            "child_id": url_id(col(f"{resource_field}.url")),
            "child_name": f"{resource_field}.name",
        }
        valid_children = (
            project_columns(children[name], child_columns)
            .drop(resource_field)
            .dropna(subset="child_id")
        )
        target.upsert(
            TableSpec(f"creature_{name}", ("creature_id", "child_id")),
            valid_children,
            order=api.FETCH_ORDER,
        )
    target.replace("failed_lookups", unmatched)
    _commit_list_cursors(list_items, target)

    child_tables = (
        target.table(f"creature_{name}").withColumns(
            {"child_table": lit(name), "amount": col(amount_field)}
        )
        for name, (_, amount_field) in _CREATURE_CHILDREN.items()
    )
    columns = (
        "creature_id",
        "child_table",
        "child_id",
        "child_name",
        "amount",
        "species_id",
    )
    return reduce(DataFrame.union, (df.select(*columns) for df in child_tables))


def sync_fetched_details(
    responses: DataFrame, transport: http.Transport, target: Destination
) -> DataFrame:
    """Fetch details once per distinct URL in the logged creature lists and join them to the list items.

    Details are upserted into `creatures`, and items whose lookup failed are written to `failed_lookups`. Returns
    every list item with its `outcome`, plus its details when the outcome is `loaded`.
    """
    list_items = stage(
        api.explode_page_records(
            api.read_pages(responses, CREATURE_LIST), "scope_id", "response_id"
        )
    )
    requests = list_items.dropna(subset="url").select(
        lit("creature_detail"), "url", lit(api.FIRST_PAGE_TOKEN)
    )
    successful = api.filter_successful_responses(
        http.fetch(requests.toDF(*api.REQUEST_KEY), transport), "creature_detail"
    )
    parsed = with_computed(
        successful, "document", read_json(col("body"), _CREATURE_DETAIL_SCHEMA)
    )
    field_paths = {
        "creature_id": "id",
        "height": "height",
        "weight": "weight",
        "species_name": "species.name",
    }
    has_id = isnotnull("document.id")
    detail_columns = (
        when(has_id, col(f"document.{path}")).alias(name)
        for name, path in field_paths.items()
    )
    details = parsed.select(
        col("scope_id").alias("url"),
        isnotnull("document").alias("is_object"),
        *detail_columns,
    )

    rules = {
        "missing_url": isnull("url"),
        "unanswered": isnull("is_object"),
        "invalid_json": ~col("is_object"),
        "missing_id": isnull("creature_id"),
    }
    outcome = coalesce(first_failed_rule(rules), lit("loaded")).alias("outcome")
    joined = join_lookup(list_items, stage(details), "url", "left")
    items = stage(joined.select(*api.FETCH_ORDER, "name", "url", outcome, *field_paths))
    is_loaded = col("outcome") == "loaded"
    target.upsert(FETCHED_CREATURES, items.where(is_loaded), order=api.FETCH_ORDER)
    target.replace(
        "failed_lookups",
        items.where(~is_loaded)
        .drop(*field_paths)
        .withColumnRenamed("outcome", "reason"),
    )
    _commit_list_cursors(list_items, target)
    return items


def zip_forecast_sync(
    spark: SparkSession,
    data_dir: str,
    target: Destination | None = None,
    initial_cursor: datetime = datetime(2024, 12, 31, tzinfo=UTC),
) -> DataFrame:
    """Chain lookups from postal code to coordinates to forecast, and load periods starting at or after the cursor.

    Failed lookups are reported with the postal code and the step that failed. The cursor advances to the run time,
    so future periods are reloaded as their forecasts change.
    """
    target = target or Destination(spark)
    responses = read_table(spark, data_dir, "api_responses")
    requested_zip_codes = api.get_first_page_requests(responses, "zip_places").select(
        col("scope_id").alias("zip_code")
    )
    places = _lookup(
        responses,
        "zip_places",
        _PLACES_SCHEMA,
        "zip_code",
        place=get("document.places", 0),
    )
    points = _lookup(
        responses,
        "points",
        _POINT_SCHEMA,
        "point",
        forecast_url=col("document.properties.forecast"),
    )
    forecasts = _lookup(
        responses,
        "forecast",
        _FORECAST_SCHEMA,
        "forecast_url",
        periods=col("document.properties.periods"),
    )

    place_result = enrich(requested_zip_codes, places, "zip_code", reason="no_place")
    zip_codes = place_result.accepted.select("zip_code", "place.*").withColumnRenamed(
        "place name", "place_name"
    )
    point = concat("latitude", lit(","), "longitude")
    point_result = enrich(
        zip_codes.withColumn("point", point), points, "point", reason="no_point"
    )
    forecast_result = enrich(
        point_result.accepted, forecasts, "forecast_url", reason="no_forecast"
    )

    columns = {
        "start_time": iso_instant(col("startTime")),
        "end_time": iso_instant(col("endTime")),
        "short_forecast": "shortForecast",
    }
    periods = project_columns(
        explode_structs(forecast_result.accepted, "periods"), columns
    )
    periods_to_load = periods.where(
        col("start_time")
        >= (get_saved_timestamp(target, "forecast_cursor") or initial_cursor)
    )
    target.upsert(ZIP_CODES, zip_codes)
    target.upsert(FORECASTS, periods_to_load, order=["record_index"])
    failures = (
        result.rejected.select("zip_code", "reason")
        for result in (place_result, point_result, forecast_result)
    )
    target.replace("failed_lookups", reduce(DataFrame.union, failures))
    target.commit(forecast_cursor=target.now)
    return target.rows(FORECASTS)


def _commit_list_cursors(list_items: DataFrame, target: Destination) -> None:
    offset = col("count").cast("string")
    key = state_key(f"{CREATURE_LIST.name}/", "scope_id")
    commit_cursors(
        target,
        update_page_tokens(
            load_cursors(target), list_items.groupBy("scope_id").count(), key, offset
        ),
    )


def _lookup(
    responses: DataFrame,
    endpoint: str,
    data_type: str,
    join_key: str,
    **columns: Column,
) -> DataFrame:
    """Build a lookup table keyed by `join_key` from an endpoint's responses, dropping rows with any null column."""
    documents = api.read_documents(responses, endpoint, data_type)
    return (
        project_columns(documents, {join_key: "scope_id", **columns})
        .select(join_key, *columns)
        .dropna()
    )
