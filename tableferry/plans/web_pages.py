"""A job that extracts and stores the text of the fetched web pages in `pages`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode

from tableferry.destination import Destination
from tableferry.functions.text import html_lines
from tableferry.operators.incremental import is_after_cursor
from tableferry.operators.numbering import number_sorted_rows
from tableferry.sources.tables import read_table


def html_line_sync(
    spark: SparkSession, data_dir: str, target: Destination | None = None
) -> DataFrame:
    """Strip HTML tags from new pages and append their lines with sequential IDs continuing from the previous run."""
    target = target or Destination(spark)
    pages_df = read_table(spark, data_dir, "pages").where(
        is_after_cursor("page_id", target.state.get("last_page_id"))
    )
    # Sort before exploding so that text extraction does not also run in the sort's sampling pass.
    lines_df = pages_df.orderBy("page_id").select(
        "page_id", explode(html_lines(col("html"))).alias("content")
    )
    numbered_df = number_sorted_rows(
        lines_df, "id", first=target.state.get("last_id", -1) + 1
    )
    target.append("page_lines", numbered_df.select("id", "page_id", "content"))
    target.commit(
        numbered_df.agg(
            F.max("id").alias("last_id"), F.max("page_id").alias("last_page_id")
        )
    )
    return target.table("page_lines")
