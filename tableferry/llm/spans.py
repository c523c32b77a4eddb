"""Helpers for spans: half-open intervals of positions within documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    coalesce,
    collect_list,
    get,
    lit,
    sort_array,
)

SPANS_TYPE = "array<struct<start: int, end: int>>"


def merge_spans(ranges: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent `(doc_id, start, end)` intervals into a sorted `spans` array per document.

    Starts and ends are sorted independently, so a merged span ends wherever the next start exceeds the current end.
    """
    endpoints = ranges.groupBy("doc_id").agg(
        sort_array(collect_list("start")).alias("starts"),
        sort_array(collect_list("end")).alias("ends"),
    )
    starts = F.filter(
        "starts", lambda start, i: coalesce(start > get("ends", i - 1), lit(True))
    )
    ends = F.filter(
        "ends", lambda end, i: coalesce(get("starts", i + 1) > end, lit(True))
    )
    return endpoints.select(
        "doc_id", arrays_zip(starts, ends).cast(SPANS_TYPE).alias("spans")
    )


def spans_or_empty(spans: Column) -> Column:
    """Replace null spans, such as those from an outer join, with an empty array."""
    return coalesce(spans, array().cast(SPANS_TYPE))


def total_span_length(spans: Column | str) -> Column:
    """Return the number of positions covered by merged spans."""
    return aggregate(
        spans,
        lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
