"""Audit reports on the `api_responses` log."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    from_json,
    json_object_keys,
    size,
    sort_array,
    when,
)

from tableferry.execution import with_computed
from tableferry.functions.json_text import is_valid_json
from tableferry.operators.quality import count_errors
from tableferry.plans.api_users import LINKED_USERS, SCROLLED_USERS, USER_ENDPOINTS
from tableferry.sources import responses as api
from tableferry.sources.tables import read_table

# Endpoints grouped by the path to the records in their response body.
ENDPOINTS_BY_RECORDS_FIELD = {
    "data": (*USER_ENDPOINTS, "companies", "departments", "prices"),
    "results": ("creature_list", "collection_page"),
    "properties.periods": ("forecast",),
}


def envelope_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the records from every successful response as JSON strings, along with their field names."""
    records = api.unpack_envelopes(
        read_table(spark, data_dir, "api_responses"), ENDPOINTS_BY_RECORDS_FIELD
    )
    member_names = array_join(sort_array(json_object_keys("record_json")), ",").alias(
        "member_names"
    )
    return records.select(
        "response_id", "record_index", "endpoint", member_names, "record_json"
    )


def sync_error_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed requests, malformed response bodies and invalid user records by endpoint and category."""
    status, body = col("http_status"), col("body")
    category = (
        when(status.isNull(), "connection")
        .when(status == 429, "rate_limit")
        .when(status.between(400, 499), "client")
        .when(status.between(500, 599), "server")
        .when(status != api.HTTP_OK, "unexpected")
        .when(~is_valid_json(body), "bad_body")
        .when(col("endpoint").isin(*USER_ENDPOINTS), "validation")
    )
    users = from_json(body, "data array<struct<id: string, updatedAt: string>>")["data"]
    num_invalid_users = size(
        F.filter(users, lambda user: user["id"].isNull() | user["updatedAt"].isNull())
    )
    failures = (
        with_computed(
            read_table(spark, data_dir, "api_responses"), "category", category
        )
        .dropna(subset="category")
        .transform(
            with_computed,
            "weight",
            when(col("category") == "validation", num_invalid_users).otherwise(1),
        )
        .where(col("weight") > 0)
    )
    return count_errors(failures, ["endpoint", "category"], "scope_id", col("weight"))


def page_chain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow each link- or scroll-based pagination chain of user pages, and report where and why it ends."""
    responses = read_table(spark, data_dir, "api_responses")
    link_pages, scroll_pages = (
        api.read_pages(responses, replace(endpoint, members="")).drop("records")
        for endpoint in (LINKED_USERS, SCROLLED_USERS)
    )
    first_requests = api.get_first_page_requests(
        responses, LINKED_USERS.name, SCROLLED_USERS.name
    )
    return api.summarize_chains(
        api.follow_pages(
            link_pages.unionByName(scroll_pages), first_requests, keep_unreached=True
        )
    )
