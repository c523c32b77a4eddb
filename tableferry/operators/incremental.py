"""Filters, time slicing and pagination for incremental reads.

The predicates compare plain columns with literals, so they can be pushed down to Parquet and JDBC scans.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    isnotnull,
    lit,
    pmod,
    row_number,
    struct,
    try_add,
    unix_micros,
)

from tableferry.functions.numbers import floor_div

_MICROSECOND = timedelta(microseconds=1)


def is_after_cursor(column: str, cursor: Any) -> Column:
    """Return whether a row is strictly after the cursor. If the cursor is None, all non-null values match."""
    return isnotnull(column) if cursor is None else col(column) > cursor


def is_after_keyset(columns: Sequence[str], boundary: Sequence[Any]) -> Column:
    """Return whether a row's values are strictly after the boundary in lexicographic order.

    The comparison is expanded into AND and OR because Spark does not push struct comparisons down to the scan.
    """
    is_greater = col(columns[0]) > boundary[0]
    if len(columns) == 1:
        return is_greater
    return is_greater | (
        (col(columns[0]) == boundary[0]) & is_after_keyset(columns[1:], boundary[1:])
    )


def is_in_replay_window(
    column: str, cursor: datetime | Column, lookback: timedelta
) -> Column:
    """Return whether a row is at or after `cursor - lookback`, so that late-arriving rows are included."""
    return col(column) >= cursor - lookback


def is_in_date_range(
    day: Column, start: date | None = None, end: date | None = None
) -> Column:
    """Return whether a date is in an inclusive range. Either bound may be omitted."""
    condition = day.isNotNull() if start is None else day >= start
    return condition if end is None else condition & (day <= end)


def get_lookback_range(today: date, days: int) -> tuple[date, date]:
    """Return the inclusive date range from `days` days ago through `today`."""
    return today - timedelta(days=days), today


@dataclass(frozen=True)
class TimeCursor:
    """Configuration for reading a table incrementally by its last-updated column.

    The *watermark* is the saved position: a dict of the cursor column values from the latest row read so far,
    with the timestamp in ISO 8601 format.

    Attributes:
        column: The last-updated column. Rows where it is null are never read.
        tie_breakers: Additional watermark columns, so that rows with equal timestamps are not skipped on resume.
        start: The first run reads only rows strictly after this time.
        replay: How far before the watermark each run starts, to pick up late-arriving rows.
    """

    column: str
    tie_breakers: tuple[str, ...] = ()
    start: datetime | None = None
    replay: timedelta | None = None

    def unread(self, watermark: dict[str, Any] | None) -> Column:
        """Return the predicate for the rows to read in a run that starts from `watermark`."""
        if watermark and self.replay is not None:
            return is_in_replay_window(self.column, self._time(watermark), self.replay)
        return self._beyond(watermark)

    def earliest(self, watermark: dict[str, Any] | None) -> datetime | None:
        """Return the lower time bound of a run that starts from `watermark`, or None if it is unbounded."""
        return (
            datetime.fromisoformat(watermark[self.column])
            - (self.replay or timedelta())
            if watermark
            else self.start
        )

    def next_mark(
        self, df: DataFrame, watermark: dict[str, Any] | None, alias: str
    ) -> DataFrame:
        """Return the watermark after reading `df` as the struct column `alias`, or no rows if it has not advanced."""
        columns = (self.column, *self.tie_breakers)
        latest_df = (
            df.where(self._beyond(watermark)).orderBy(*map(desc, columns)).limit(1)
        )
        return latest_df.select(struct(*columns).alias(alias))

    def _beyond(self, watermark: dict[str, Any] | None) -> Column:
        if not watermark:
            return is_after_cursor(self.column, self.start)
        boundary = [
            self._time(watermark),
            *(watermark[name] for name in self.tie_breakers),
        ]
        return is_after_keyset((self.column, *self.tie_breakers), boundary)

    def _time(self, watermark: dict[str, Any]) -> Column:
        """Return the watermark's timestamp. Naive values use `timestamp_ntz` rather than the local time zone."""
        iso_time = watermark[self.column]
        return lit(iso_time).cast(
            "timestamp" if datetime.fromisoformat(iso_time).tzinfo else "timestamp_ntz"
        )


class TimeSlice(NamedTuple):
    """A numbered time interval."""

    number: int
    start: datetime
    end: datetime


def build_time_slices(
    start: datetime, end: datetime, step: timedelta
) -> list[TimeSlice]:
    """Split a time range into consecutive slices numbered from 1, clipping the last at `end`."""
    num_slices = -((start - end) // step)
    return [
        TimeSlice(n + 1, start + n * step, min(start + (n + 1) * step, end))
        for n in range(num_slices)
    ]


def time_slice_number(column: str, start: datetime, step: timedelta) -> Column:
    """Return the number of the slice that contains a row. Slices are start-exclusive and end-inclusive."""
    elapsed_micros = unix_micros(column) - unix_micros(lit(start))
    return (floor_div(elapsed_micros - 1, step // _MICROSECOND) + 1).cast("int")


def build_backfill_slices(
    newest: datetime, oldest: datetime, step: timedelta
) -> list[TimeSlice]:
    """Split a time range into slices numbered from 1, newest first, clipping the last at `oldest`."""
    num_slices = -((oldest - newest) // step)
    return [
        TimeSlice(n + 1, max(newest - (n + 1) * step, oldest), newest - n * step)
        for n in range(num_slices)
    ]


def assign_id_ranges(df: DataFrame, column: str, min_id: int, step: int) -> DataFrame:
    """Keep rows with an ID of at least `min_id` and add the `start_id` and `end_id` of their inclusive ID range."""
    start_id = col(column) - pmod(col(column) - min_id, lit(step))
    return df.where(col(column) >= min_id).withColumns(
        {"start_id": start_id, "end_id": try_add(start_id, lit(step - 1))}
    )


def get_keyset_page(
    df: DataFrame, columns: Sequence[str], boundary: Sequence[Any], page_size: int
) -> DataFrame:
    """Return the page after `boundary`, with `page_position` and the `next_boundary` struct to resume from."""
    page_df = (
        df.where(is_after_keyset(columns, boundary)).orderBy(*columns).limit(page_size)
    )
    return page_df.withColumns(
        {
            "page_position": row_number().over(Window.orderBy(*columns)),
            "next_boundary": F.max(struct(*columns)).over(_full_page_window(columns)),
        }
    )


def offset_page(
    df: DataFrame, order_by: Sequence[Column | str], offset: int, page_size: int
) -> DataFrame:
    """Return the page at `offset`, with `page_position` and `next_offset`.

    The cost grows with the offset, so use `get_keyset_page` to paginate through a whole table.
    """
    page_df = df.orderBy(*order_by).offset(offset).limit(page_size)
    return page_df.withColumns(
        {
            "page_position": row_number().over(Window.orderBy(*order_by)),
            "next_offset": offset + count("*").over(_full_page_window(order_by)),
        }
    )


def _full_page_window(order_by: Sequence[Column | str]) -> WindowSpec:
    return Window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
