"""Jobs that sync contacts, companies and departments from `api_responses`."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, isnotnull, size

from tableferry.destination import Destination
from tableferry.execution import materialize, run_concurrently
from tableferry.loading import CURSOR_TABLE, commit_cursors, load_cursors
from tableferry.operators.cleaning import add_record_timestamps
from tableferry.operators.cursors import (
    advance_cursors,
    filter_new_children,
    filter_newer_than_cursor,
    state_key,
    add_cursor_time,
)
from tableferry.operators.reshape import project_columns
from tableferry.sources import responses as api
from tableferry.sources.tables import read_table
from tableferry.specs import TableSpec, text_columns

CONTACT_PAGES = api.Endpoint(
    "crm_contacts",
    records="contacts",
    members="""
        vid: bigint,
        properties: struct<
            firstname: map<string, string>, company: struct<value: string>,
            lastmodifieddate: struct<value: string>>,
        `identity-profiles`: array<struct<identities: array<struct<value: string>>>>""",
    pagination=api.by_has_more("has-more", "vid-offset"),
)
CRM_COMPANY_PAGES = api.Endpoint(
    "crm_companies",
    records="companies",
    members="companyId: bigint, properties: struct<name: struct<value: string, timestamp: bigint>>",
    pagination=api.by_has_more("has-more", "offset"),
)
COMPANY_LIST = api.Endpoint(
    "companies",
    "data",
    "company_id: string, company_name: string, createdAt: string, updatedAt: string",
)
DEPARTMENT_LIST = api.Endpoint(
    "departments",
    "data",
    "department_id: string, department_name: string, createdAt: string, updatedAt: string",
)

_CONTACT_PROPERTIES = ("firstname", "company", "lastmodifieddate", "email")
_TIMESTAMP_COLUMNS = {"created_at": "UTC_DATETIME", "updated_at": "UTC_DATETIME"}
CONTACTS = TableSpec(
    "contacts",
    key=("scope_id", "vid"),
    columns={"scope_id": "STRING", "vid": "LONG", **text_columns(*_CONTACT_PROPERTIES)},
)
CRM_COMPANIES = TableSpec(
    "companies",
    key=("scope_id", "companyId"),
    columns={
        "scope_id": "STRING",
        "companyId": "LONG",
        "name": "STRING",
        "timestamp": "LONG",
    },
)
COMPANIES = TableSpec(
    "companies",
    ("company_id",),
    {**text_columns("company_id", "company_name"), **_TIMESTAMP_COLUMNS},
)
DEPARTMENTS = TableSpec(
    "departments",
    key=("company_id", "department_id"),
    columns={
        **text_columns("company_id", "department_id", "department_name"),
        **_TIMESTAMP_COLUMNS,
    },
)


def crm_contact_sync(
    spark: SparkSession, data_dir: str, target: Destination | None = None
) -> DataFrame:
    """Sync CRM contacts and companies using has-more pagination, flattening nested properties into columns.

    Contacts without an id, a first name property or an identity are skipped. Returns the contacts table.
    """
    target = target or Destination(spark)
    responses = read_table(spark, data_dir, "api_responses")
    tasks = [
        partial(_get_paginated_records, responses, endpoint)
        for endpoint in (CONTACT_PAGES, CRM_COMPANY_PAGES)
    ]
    contacts, companies = (future.result() for future in run_concurrently(spark, tasks))

    identities = get("identity-profiles", 0)["identities"]
    is_valid = (
        isnotnull("vid") & (size("properties.firstname") > 0) & (size(identities) > 0)
    )
    columns = {
        "firstname": "properties.firstname.value",
        "company": "properties.company.value",
        "lastmodifieddate": "properties.lastmodifieddate.value",
        "email": get(identities, 0)["value"],
    }
    flat_contacts = project_columns(
        contacts.where(is_valid),
        columns,
        defaults=dict.fromkeys(_CONTACT_PROPERTIES, ""),
    )
    target.upsert(CONTACTS, flat_contacts, order=api.CHAIN_ORDER)

    columns = {
        "name": "properties.name.value",
        "timestamp": "properties.name.timestamp",
    }
    target.upsert(
        CRM_COMPANIES,
        project_columns(companies.dropna(subset="companyId"), columns),
        order=api.CHAIN_ORDER,
    )
    target.commit(last_synced_at=target.now)
    return target.rows(CONTACTS)


def company_department_sync(
    spark: SparkSession, data_dir: str, target: Destination | None = None
) -> DataFrame:
    """Incrementally sync changed companies, then their departments using a per-company cursor.

    Cursors are committed only after both tables are written. Returns the departments with their new cursor.
    """
    target = target or Destination(spark)
    responses = api.filter_first_pages(read_table(spark, data_dir, "api_responses"))
    cursors = load_cursors(target, read_table(spark, data_dir, "sync_cursors"))

    def read_records(endpoint: api.Endpoint, id_col: str) -> DataFrame:
        records = api.explode_page_records(
            api.read_pages(responses, endpoint), "scope_id", "response_id"
        )
        return add_record_timestamps(records.dropna(subset=id_col))

    companies = materialize(
        filter_newer_than_cursor(
            read_records(COMPANY_LIST, "company_id"),
            cursors,
            "companies/",
            "scope_id",
            "updated_at",
        )
    )
    all_departments = read_records(DEPARTMENT_LIST, "department_id").withColumnRenamed(
        "scope_id", "company_id"
    )
    departments = materialize(
        filter_new_children(
            companies,
            all_departments,
            cursors,
            "departments/",
            "company_id",
            "updated_at",
        )
    )
    target.upsert(COMPANIES, companies, order=api.FETCH_ORDER)
    target.upsert(DEPARTMENTS, departments, order=["record_index"])

    cursor_updates = companies.select(
        state_key("companies/", "scope_id").alias("key"), "updated_at"
    ).union(departments.select(state_key("departments/", "company_id"), "updated_at"))
    commit_cursors(
        target, advance_cursors(cursors, cursor_updates, col("key"), "updated_at")
    )
    result_df = target.rows(DEPARTMENTS).drop("created_at")
    return add_cursor_time(
        result_df,
        target.table(CURSOR_TABLE),
        "departments/",
        "company_id",
        "new_cursor",
    )


def _get_paginated_records(responses: DataFrame, endpoint: api.Endpoint) -> DataFrame:
    pages = api.follow_pages(
        api.read_pages(responses, endpoint),
        api.get_first_page_requests(responses, endpoint.name),
    )
    return api.explode_page_records(pages, "scope_id", "position")
