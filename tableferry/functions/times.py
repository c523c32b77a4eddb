"""Date and timestamp parsing and formatting."""

import re
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    struct,
    to_csv,
    try_to_date,
    try_to_timestamp,
    unix_seconds,
    when,
)

from tableferry.functions.binding import evaluate_once
from tableferry.functions.numbers import floor_div
from tableferry.functions.text import full_match_or_null

ISO_SECONDS = "yyyy-MM-dd'T'HH:mm:ss'Z'"
ISO_MILLISECONDS = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"
ISO_MICROSECONDS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"
ISO_LOCAL_MICROSECONDS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
ISO_WITH_OFFSET = "yyyy-MM-dd'T'HH:mm:ssxxx"

_SECONDS_PER_DAY = 86_400
_YEAR_PATTERN = r"(?!0000)\d{4}"
_LOCAL_TIME_PATTERN = rf"{_YEAR_PATTERN}-\d\d-\d\dT\d\d:\d\d:\d\d"
_ZONE_OFFSET_PATTERN = r"(Z|[+-]\d\d(?::?\d\d)?)"


def iso_text(instant: datetime) -> str:
    """Format a Python datetime as ISO 8601 in UTC with a `Z` suffix."""
    return instant.astimezone(UTC).isoformat().replace("+00:00", "Z")


def iso_instant(text: Column) -> Column:
    """Parse an ISO 8601 calendar date and time. A `Z` or UTC offset is required to make the instant unambiguous."""
    common_form = full_match_or_null(
        text, rf"{_LOCAL_TIME_PATTERN}(\.\d+)?{_ZONE_OFFSET_PATTERN}"
    )
    # ISO 8601 also allows a decimal comma, and omitting the seconds or all separators.
    extended_pattern = rf"{_YEAR_PATTERN}-\d\d-\d\dT\d\d:\d\d(:\d\d([.,]\d+)?)?"
    alternate_form = full_match_or_null(
        text,
        f"({extended_pattern}|{re.sub('[-:]', '', extended_pattern)}){_ZONE_OFFSET_PATTERN}",
    )
    fields_pattern = rf"({_YEAR_PATTERN})-?(\d\d)-?(\d\d)T(\d\d):?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?{_ZONE_OFFSET_PATTERN}"
    normalized = regexp_replace(
        alternate_form, fields_pattern, "$1-$2-$3T$4:$5:$6.$7$8"
    )
    return coalesce(common_form, regexp_replace(normalized, r":\.", ":00.")).try_cast(
        "timestamp"
    )


def parse_iso_local_time(text: Column) -> Column:
    """Parse `yyyy-MM-ddTHH:mm:ss` as a timestamp without a time zone."""
    return full_match_or_null(text, _LOCAL_TIME_PATTERN).try_cast("timestamp_ntz")


def rfc822_instant(text: Column) -> Column:
    """Read an instant written like `Tue, 9 Jan 2024 18:53:00 -0800`. The weekday is not checked."""
    pattern = rf"\A[A-Za-z]{{3}}, (\d\d? [A-Za-z]{{3}} {_YEAR_PATTERN} \d\d:\d\d:\d\d [+-]\d{{4}})\z"
    without_weekday = nullif(regexp_extract(text, pattern, 1), lit(""))
    return try_to_timestamp(without_weekday, lit("d MMM yyyy HH:mm:ss Z"))


def parse_timestamp(text: Column, formats: Sequence[str]) -> Column:
    """Parse a UTC timestamp using the first exactly matching format. Formats must be numeric and zero-padded."""
    candidates = (
        try_to_timestamp(
            concat(_match_datetime_format(text, fmt), lit("Z")), lit(fmt + "X")
        )
        for fmt in formats
    )
    return coalesce(*candidates)


def parse_date(text: Column, formats: Sequence[str] = ("yyyy-MM-dd",)) -> Column:
    """Parse a date using the first exactly matching format. Formats must be numeric and zero-padded."""
    return coalesce(
        *(try_to_date(_match_datetime_format(text, fmt), fmt) for fmt in formats)
    )


def _match_datetime_format(text: Column, fmt: str) -> Column:
    return full_match_or_null(
        text, re.sub("[MdHms]", r"\\d", re.escape(fmt)).replace("yyyy", _YEAR_PATTERN)
    )


def parse_written_date(text: Column, century: int = 20) -> Column:
    """Parse a free-form date such as `2024-03-05`, `3/5/24`, `25-3-2024` or `March 5, 2024`.

    When the year is last, the first number is the month unless it exceeds 12. Two-digit years are prefixed with
    `century`. Month names are English and case-insensitive, either in full or as three-letter abbreviations.
    """

    def parse_normalized(normalized: Column) -> Column:
        fmt = (
            when(normalized.rlike(rf"\A{_YEAR_PATTERN} \d\d \d\d\z"), "yyyy MM dd")
            .when(
                normalized.rlike(rf"\A(0?\d|1[0-2]) \d\d? {_YEAR_PATTERN}\z"),
                "M d yyyy",
            )
            .when(normalized.rlike(rf"\A\d\d \d\d? {_YEAR_PATTERN}\z"), "d M yyyy")
            .when(
                normalized.rlike(rf"\A[A-Za-z]{{3}} \d\d? {_YEAR_PATTERN}\z"),
                "MMM d yyyy",
            )
            .when(
                normalized.rlike(rf"\A[A-Za-z]+ \d\d? {_YEAR_PATTERN}\z"), "MMMM d yyyy"
            )
        )
        return try_to_timestamp(normalized, fmt).cast("date")

    space_separated = regexp_replace(text, r"(?U)[-/,\s]+", " ")
    return evaluate_once(
        regexp_replace(space_separated, r"\A(\d\d? \d\d?) (\d\d)\z", f"$1 {century}$2"),
        parse_normalized,
    )


def format_timestamp(instant: Column, fmt: str = ISO_SECONDS) -> Column:
    """Format a timestamp in UTC. Unlike `date_format`, this ignores the session time zone."""
    options = {"timestampFormat": fmt, "timeZone": "UTC", "sep": "\t"}
    return when(instant.isNotNull(), to_csv(struct(instant), options))


def utc_date(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor_div(unix_seconds(instant), _SECONDS_PER_DAY).cast("int")
    )
