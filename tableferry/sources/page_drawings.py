"""Parse the page content streams extracted by `pdf_objects`, using column expressions and window sums.

A content stream positions WinAnsi strings with `Td` and `Tj`, and draws cell borders with `re`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    char,
    col,
    concat,
    conv,
    count_if,
    get,
    length,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    substr,
    transform,
    translate,
    unhex,
    when,
)

from tableferry.execution import with_computed
from tableferry.sources.pdf_objects import STRING, decode_latin1, normalize_pdf_syntax

_COORDINATE_TYPE = "decimal(14,6)"
# Matches a string, a name, the start of a text block, or numeric operands together with their operator.
_TOKEN_PATTERN = rf"(?s){STRING}|<[^<>]*+>|/[^\s\x00/()<>\[\]]*+|BT|[-+.\d][-+.\d\s\x00]*+(?:Td|re)?+"
# Character mapping for the codes where WinAnsi differs from Latin-1.
_WIN_ANSI = {
    chr(code): text
    for code in range(0x80, 0xA0)
    if (text := bytes([code]).decode("cp1252", "ignore"))
}


def extract_drawn_items(pages_df: DataFrame, page_keys: list[str]) -> DataFrame:
    """Return one row per string or rectangle, with the `page_keys` columns and its `x` and `y` coordinates.

    Strings have `text` and are positioned by the cumulative sum of `Td` offsets within their text block.
    Rectangles have `width` and `height` and are positioned by their corner.
    """
    token = col("step")
    operands = when(
        token.endswith("Td") | token.endswith("re"), split(token, r"[\s\x00]+")
    )
    geometry_columns = ("x", "y", "width", "height")
    tokens = regexp_extract_all(
        normalize_pdf_syntax(col("drawing")), lit(_TOKEN_PATTERN), 0
    )
    # Repartition before exploding: it is cheaper than shuffling tokens for the windows, and parallelizes long documents.
    num_partitions = int(pages_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tokens_df = pages_df.repartition(num_partitions, *page_keys).select(
        *page_keys, posexplode(tokens).alias("turn", "step")
    )
    tokens_df = with_computed(
        tokens_df.where(token.rlike(r"\A(?:[(<B]|[^/a-zA-Z]++[Tr])")),
        "numbers",
        operands,
    ).withColumns(
        {
            name: get("numbers", index).try_cast(_COORDINATE_TYPE)
            for index, name in enumerate(geometry_columns)
        }
    )

    block_id = count_if(token == "BT").over(
        Window.partitionBy(*page_keys).orderBy("turn")
    )
    block_window = Window.partitionBy(*page_keys, "block").orderBy("turn")
    is_string = token.rlike("^[(<]")
    text_position = {
        name: F.sum(when(token.endswith("Td"), col(name)).otherwise(0)).over(
            block_window
        )
        for name in "xy"
    }
    positioned_df = tokens_df.drop("numbers").withColumn("block", block_id)
    positioned_df = positioned_df.withColumns(
        {
            name: when(is_string, text_position[name]).otherwise(col(name))
            for name in text_position
        }
    )
    items_df = positioned_df.where(is_string | token.endswith("re"))
    return items_df.select(
        *page_keys,
        *geometry_columns,
        when(is_string, _decode_pdf_string(token)).alias("text"),
    )


def _decode_pdf_string(string: Column) -> Column:
    def unescape(segment: Column) -> Column:
        escape_code = substr(segment, lit(2))
        return (
            when(~segment.startswith("\\"), segment)
            .when(
                escape_code.rlike(r"\A[0-7]"),
                char(conv(escape_code, 8, 10).cast("int")),
            )
            .otherwise(translate(escape_code, "nrtbf\r\n", "\n\r\t\b\f"))
        )

    body = string.substr(lit(2), length(string) - 2)
    segments = regexp_extract_all(body, lit(r"(?s)\\(?:[0-7]{1,3}|\r\n|.)|[^\\]++"), 0)
    # Pad an odd number of hex digits with a trailing zero.
    hex_digits = regexp_extract(
        concat(regexp_replace(body, r"[\s\x00]", ""), lit("0")), r"\A(?:..)*+", 0
    )
    literal = array_join(transform(segments, unescape), "")
    latin1_text = when(
        string.startswith("<"), decode_latin1(unhex(hex_digits))
    ).otherwise(literal)
    return translate(latin1_text, "".join(_WIN_ANSI), "".join(_WIN_ANSI.values()))
