"""Jobs that load daily prices and exchange rates from `api_responses`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    from_json,
    get,
    isnull,
    substring,
    when,
)

from tableferry.destination import Destination
from tableferry.execution import with_computed
from tableferry.functions.json_text import read_json
from tableferry.functions.keys import has_null_key
from tableferry.functions.times import parse_date
from tableferry.operators.incremental import is_in_date_range, get_lookback_range
from tableferry.operators.quality import summarize_load, quarantine
from tableferry.operators.reshape import project_columns
from tableferry.sources import responses as api
from tableferry.sources.tables import read_table
from tableferry.specs import TableSpec, text_columns

PRICE_PAGES = api.Endpoint(
    "prices",
    records="data",
    members="symbol: string, date: string, open: double, high: double, low: double, close: double, volume: bigint",
)
_PRICE_COLUMNS = {
    "open": "open_price",
    "high": "high_price",
    "low": "low_price",
    "close": "close_price",
}
PRICES = TableSpec(
    "prices",
    key=("symbol", "price_date"),
    columns={
        "symbol": "STRING",
        "price_date": "NAIVE_DATE",
        **dict.fromkeys(_PRICE_COLUMNS.values(), "DOUBLE"),
        "volume": "LONG",
    },
)
RATES = TableSpec(
    "exchange_rates",
    key=("rate_date", "from_currency", "to_currency"),
    columns={
        "rate_date": "NAIVE_DATE",
        **text_columns("from_currency", "to_currency"),
        "rate": "DECIMAL(15,6)",
    },
)


def ticker_price_sync(
    spark: SparkSession,
    data_dir: str,
    target: Destination | None = None,
    lookback_days: int = 15,
) -> DataFrame:
    """Upsert prices within the lookback window, keeping the latest fetched record per symbol and date.

    Saves the window's row count, symbol count and earliest price date to the state, with the latest as the cursor.
    """
    target = target or Destination(spark)
    is_recent = is_in_date_range(
        col("price_date"), *get_lookback_range(target.now.date(), lookback_days)
    )
    target.upsert(
        PRICES, _read_prices(spark, data_dir).where(is_recent), order=api.FETCH_ORDER
    )
    prices = target.rows(PRICES)
    target.commit(
        prices.where(is_recent).agg(
            count("*").alias("loaded_rows"),
            count_distinct("symbol").alias("loaded_symbols"),
            F.min("price_date").alias("first_date"),
            F.max("price_date").alias("date_cursor"),
        )
    )
    return prices


def ticker_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and date range of the fetched prices, per symbol and for the whole load."""
    return summarize_load(_read_prices(spark, data_dir), "symbol", "price_date")


def exchange_rate_sync(
    spark: SparkSession, data_dir: str, target: Destination | None = None
) -> DataFrame:
    """Upsert polled exchange rates as exact decimals, keyed by date and currency pair.

    A missing rate defaults to 0. Responses with no quote or an incomplete key are quarantined.
    """
    target = target or Destination(spark)
    body = col("body")
    quote = get(
        read_json(
            body,
            "array<struct<date: string, base: string, quote: string, rate: double>>",
        ),
        0,
    )
    responses = with_computed(
        api.filter_successful_responses(
            read_table(spark, data_dir, "api_responses"), "rates"
        ),
        "first",
        quote,
    )
    # Parse directly as a decimal so that floating-point error cannot affect how halfway values are rounded.
    exact_rate = get(
        from_json(body, f"array<struct<rate: {RATES.columns['rate']}>>"), 0
    )["rate"]
    columns = {
        "rate_date": parse_date(col("first.date")),
        "from_currency": "first.base",
        "to_currency": "first.quote",
        "rate": when(isnull("first.rate"), 0).otherwise(exact_rate),
    }
    rules = {"no_quote": isnull("first"), "incomplete_key": has_null_key(RATES.key)}
    accepted, rejected = quarantine(project_columns(responses, columns), rules)
    target.upsert(RATES, accepted, order=["response_id"])
    target.quarantine(
        "quarantined_rates",
        rejected.select("response_id", "scope_id", "body", "reason"),
    )
    target.commit()
    return target.rows(RATES)


def _read_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = api.read_pages(read_table(spark, data_dir, "api_responses"), PRICE_PAGES)
    records = api.explode_page_records(pages, "response_id").withColumnsRenamed(
        _PRICE_COLUMNS
    )
    return with_computed(
        records, "price_date", parse_date(substring("date", 1, 10))
    ).dropna(subset=PRICES.key)
