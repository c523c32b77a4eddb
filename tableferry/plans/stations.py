"""Jobs that load polled weather station XML responses from `station_reports`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, upper, when

from tableferry.destination import Destination
from tableferry.execution import materialize
from tableferry.functions.numbers import plain_number
from tableferry.functions.text import strip
from tableferry.functions.times import rfc822_instant
from tableferry.operators.cleaning import lenient_cast
from tableferry.operators.merge import get_latest_records
from tableferry.operators.quality import first_failed_rule
from tableferry.sources.tables import read_table
from tableferry.sources.xml_documents import with_xml_fields
from tableferry.specs import TableSpec, spark_type, text_columns

ROOT_ELEMENT = "current_observation"
POLL_ORDER = ("poll_no",)
# Child elements of the response's root element.
TEXT_FIELDS = ("station_id", "observation_time_rfc822", "credit", "location", "weather")
NUMBER_FIELDS = {
    "latitude": "DOUBLE",
    "longitude": "DOUBLE",
    "temp_f": "DOUBLE",
    "temp_c": "DOUBLE",
    "relative_humidity": "INT",
    "wind_degrees": "INT",
    "wind_mph": "DOUBLE",
    "wind_kt": "DOUBLE",
    "pressure_mb": "DOUBLE",
    "dewpoint_c": "DOUBLE",
    "visibility_mi": "DOUBLE",
}
OBSERVATIONS = TableSpec("observations", key=("station_id", "observed_at"))
STATIONS = TableSpec(
    "stations",
    key=("station_id",),
    columns={
        **text_columns("station_id", "location"),
        "latitude": "DOUBLE",
        "longitude": "DOUBLE",
        "replies": "LONG",
    },
)


def station_observation_sync(
    spark: SparkSession, data_dir: str, target: Destination | None = None
) -> DataFrame:
    """Parse responses into typed observations and upsert the latest poll for each station and observation time.

    An invalid number does not reject the row: it becomes null and its raw value is preserved in `<field>_raw`. Returns
    the main measurements.
    """
    target = target or Destination(spark)
    observed_at = rfc822_instant(col("observation_time_rfc822"))
    responses_df = _read_station_responses(
        spark, data_dir, (*TEXT_FIELDS, *NUMBER_FIELDS)
    ).withColumn("observed_at", observed_at)
    valid_df = _validate_responses(
        target, responses_df, no_observation_time=isnull("observed_at")
    )
    column_types = {
        name: spark_type(type_name) for name, type_name in NUMBER_FIELDS.items()
    }
    target.upsert(
        OBSERVATIONS,
        lenient_cast(
            get_latest_records(valid_df, OBSERVATIONS.key, POLL_ORDER), column_types
        ),
    )
    target.commit(valid_df.agg(F.max("observed_at").alias("last_observed_at")))
    output_columns = (
        "weather",
        "temp_f",
        "wind_mph",
        "wind_mph_raw",
        "pressure_mb",
        "relative_humidity",
        "wind_degrees",
    )
    return target.table(OBSERVATIONS.name).select(*OBSERVATIONS.key, *output_columns)


def station_directory_sync(
    spark: SparkSession, data_dir: str, target: Destination | None = None
) -> DataFrame:
    """Upsert each station from its latest valid response, along with its response count."""
    target = target or Destination(spark)
    valid_df = _validate_responses(
        target,
        _read_station_responses(
            spark, data_dir, ("station_id", "location", "latitude", "longitude")
        ),
    )
    stations_df = get_latest_records(
        valid_df.distinct(), STATIONS.key, POLL_ORDER, count("*").alias("replies")
    )
    coordinates = {
        name: plain_number(stations_df[name]) for name in ("latitude", "longitude")
    }
    target.upsert(
        STATIONS, stations_df.withColumns(coordinates).fillna({"location": "Unknown"})
    )
    target.commit()
    return target.rows(STATIONS)


def _read_station_responses(
    spark: SparkSession, data_dir: str, fields: Sequence[str]
) -> DataFrame:
    """Read responses and extract XML fields as columns. A missing `station_id` defaults to the polled station."""
    reports_df = read_table(spark, data_dir, "station_reports")
    return (
        with_xml_fields(reports_df, "xml_body", ROOT_ELEMENT, fields, "reply")
        .select(
            "poll_no",
            "station_code",
            "xml_body",
            isnull("reply").alias("unparsed"),
            "reply.*",
        )
        .withColumn(
            "station_id", coalesce("station_id", upper(strip(col("station_code"))))
        )
    )


def _validate_responses(
    target: Destination, responses_df: DataFrame, **rules: Column
) -> DataFrame:
    """Quarantine responses that fail a rule and return the valid ones, materializing first to parse only once."""
    reason = col("reason")
    validated_df = materialize(
        responses_df.withColumn(
            "reason",
            first_failed_rule({"not_an_observation": col("unparsed"), **rules}),
        )
        .withColumn("xml_body", when(reason.isNotNull(), col("xml_body")))
        .drop("unparsed")
    )
    quarantine_columns = ("station_code", "xml_body", "reason")
    target.quarantine(
        "quarantined_replies",
        validated_df.where(reason.isNotNull()).select("poll_no", *quarantine_columns),
    )
    return validated_df.where(reason.isNull()).drop(*quarantine_columns)
