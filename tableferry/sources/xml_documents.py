"""Parse flat XML documents into columns."""

import re
from collections.abc import Sequence
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, from_xml, get, isnotnull, struct, when
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from tableferry.execution import with_computed
from tableferry.functions.text import non_empty, strip

_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_NAME_PATTERN = r"(?!(?i:xml))[A-Za-z][\w.-]*+"
_DECLARATION_PATTERN = r'<\?xml version="1\.0"(?: encoding="(?i:utf-8)")? ?\?>'
_TEXT_PATTERN = r"(?:[^<&\]\x00-\x08\x0B\x0C\x0E-\x1F\uFFFE\uFFFF]++|&(?:amp|lt|gt|quot|apos|#[1-9]\d{2,3});)*+"


def with_xml_fields(
    rows: DataFrame, xml_col: str, root: str, fields: Sequence[str], name: str
) -> DataFrame:
    """Add a struct column `name` with the trimmed text of the root's first direct child for each tag in `fields`.

    A child's text ends at its first nested element, and is null if it is missing or empty. The struct is null unless
    the document is well-formed and has the given root. Spark's `from_xml` validates neither the root tag nor trailing
    content, so it only parses simple documents where a regex verifies both. Only the rest are sent to a strict parser.
    """
    text = col(xml_col)
    is_simple = col("_is_plain")
    schema = StructType(
        [StructField(field, ArrayType(StringType())) for field in fields]
    )
    flagged_df = with_computed(
        rows, "_is_plain", text.rlike(_build_simple_xml_pattern(root, fields))
    )
    flagged_df = flagged_df.withColumn(
        "_doubtful", _parse_strictly(when(~is_simple, text), root, schema)
    )
    parsed_df = with_computed(
        flagged_df,
        "_children",
        when(is_simple, from_xml(text, schema)).otherwise(col("_doubtful")),
    )
    first_values = (
        non_empty(strip(get(col("_children")[field], 0))).alias(field)
        for field in fields
    )
    return parsed_df.select(
        *rows.columns, when(isnotnull("_children"), struct(*first_values)).alias(name)
    )


def _build_simple_xml_pattern(root: str, fields: Sequence[str]) -> str:
    """Build a regex for well-formed documents with text-only `fields` and other children nested at most one level."""
    field_tags = "|".join(map(re.escape, fields))
    root = re.escape(root)
    other_tags = f"(?!(?i:{field_tags})[ />]){_NAME_PATTERN}"

    def build_leaf_pattern(tags: str, group_name: str) -> str:
        return rf"<(?<{group_name}>{tags})(?: ?/>|>{_TEXT_PATTERN}</\k<{group_name}>>)"

    nested = rf"<(?<outer>{other_tags})>(?:{_WHITESPACE_PATTERN}{build_leaf_pattern(_NAME_PATTERN, 'inner')})*+{_WHITESPACE_PATTERN}</\k<outer>>"
    children = f"(?:{_WHITESPACE_PATTERN}(?:{build_leaf_pattern(f'{field_tags}|{other_tags}', 'child')}|{nested}))*+{_WHITESPACE_PATTERN}"
    return rf'\A(?:{_DECLARATION_PATTERN})?{_WHITESPACE_PATTERN}<{root}(?: {_NAME_PATTERN}="[\w .:/-]*+")?>{children}</{root}>{_WHITESPACE_PATTERN}\z'


def _parse_strictly(document: Column, root: str, schema: StructType) -> Column:
    def parse_document(text: str | None) -> dict[str, list[str | None]] | None:
        try:
            element = None if text is None else ElementTree.fromstring(text)
        except ElementTree.ParseError:
            return None
        if element is None or element.tag != root:
            return None
        return {child.tag: [child.text] for child in reversed(element)}

    @arrow_udf(schema)
    def parse_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(parse_document, texts.to_pylist()),
            pa.struct(dict.fromkeys(schema.names, pa.list_(pa.string()))),
        )

    return parse_batch(document)
