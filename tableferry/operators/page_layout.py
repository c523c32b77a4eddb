"""Reconstruct reading order and tables from the text and rectangles on a page, regardless of draw order.

Each item has `x` and `y` coordinates (`y` increases upwards) and either `text` or a `width` and `height`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    dense_rank,
    desc,
    first,
    get,
    greatest,
    isnull,
    lag,
    least,
    lit,
    regexp_replace,
    row_number,
    sort_array,
    struct,
    transform,
    trim,
    when,
)

from tableferry.functions.binding import evaluate_once

CELL = ("table_no", "row_no", "column_no")

# Maximum distance at which two cell borders are treated as touching.
_TOLERANCE = 0.05


def page_texts(items: DataFrame, page_key: list[str]) -> DataFrame:
    """Return the `text` of each page that has items, with one line per baseline and single spaces between words."""
    return items.groupBy(*page_key).agg(_concat_in_reading_order().alias("text"))


def extract_table_cells(items: DataFrame, page_key: list[str]) -> DataFrame:
    """Return each rectangle's `text` with 1-based table, row and column numbers. A table is a contiguous grid."""
    x = (col("x"), col("x") + col("width"))
    y = (col("y"), col("y") + col("height"))
    edges = {
        "left": least(*x),
        "right": greatest(*x),
        "bottom": least(*y),
        "top": greatest(*y),
    }
    boxes = (
        items.where(isnull("text"))
        .withColumns(edges)
        .select(*page_key, *edges)
        .distinct()
    )

    page_window = Window.partitionBy(*page_key).orderBy(desc("top"), "left")
    row_window = Window.partitionBy(*page_key, "top").orderBy("left")
    rows = boxes.withColumns(
        {
            "column_no": row_number().over(row_window),
            "margin": first("left").over(row_window),
        }
    )
    gaps = (
        lag("bottom").over(page_window) - col("top"),
        F.abs(lag("margin").over(page_window) - col("margin")),
    )
    is_table_start = (col("column_no") == 1) & coalesce(
        greatest(*gaps) > _TOLERANCE, lit(True)
    )
    tables = rows.withColumn("begins", is_table_start).withColumn(
        "table_no", count_if("begins").over(page_window)
    )
    row_no = dense_rank().over(
        Window.partitionBy(*page_key, "table_no").orderBy(desc("top"))
    )
    cells = tables.withColumns(
        {"table_no": col("table_no").cast("int"), "row_no": row_no}
    )

    text_items = items.dropna(subset="text").select(
        struct(*page_key).alias("on_page"), "x", "y", "text"
    )
    is_inside = col("x").between(col("left"), col("right")) & col("y").between(
        col("bottom"), col("top")
    )
    cells_with_text = cells.join(
        text_items, (struct(*page_key) == col("on_page")) & is_inside, "left"
    )
    return cells_with_text.groupBy(*page_key, *CELL).agg(
        _concat_in_reading_order().alias("text")
    )


def _concat_in_reading_order() -> Column:
    """Return an aggregate expression that joins a group's text fragments into lines, in reading order."""

    def join_fragments(fragments: Column) -> Column:
        def prepend_separator(fragment: Column, index: Column) -> Column:
            on_same_line = fragment["depth"] == get(fragments, index - 1)["depth"]
            return concat(
                when(index == 0, "").when(on_same_line, " ").otherwise("\n"),
                fragment["words"],
            )

        return array_join(transform(fragments, prepend_separator), "")

    words = trim(regexp_replace("text", " +", " "))
    sortable_fragment = when(
        words != "", struct((-col("y")).alias("depth"), "x", words.alias("words"))
    )
    return evaluate_once(sort_array(collect_list(sortable_fragment)), join_fragments)
