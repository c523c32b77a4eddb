"""Extract pages from simple, generated PDF files by parsing objects into rows and resolving references with joins.

Supported files are unencrypted, with one cross-reference table and at most one plain or deflated content stream per
page. Unsupported files and files with dangling references are rejected with a reason and never partially read. Python
is only used to decompress streams. Other documents need a full PDF library, which `documents.decode_pdfs` accepts as
a fallback.
"""

import zlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    array_size,
    arrow_udf,
    bool_and,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    decode,
    explode,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    row_number,
    rtrim,
    sort_array,
    substr,
    substring_index,
    transform,
    try_url_decode,
    when,
)

from tableferry.execution import stage, with_computed
from tableferry.functions.binding import evaluate_once
from tableferry.functions.scans import scan_tokens
from tableferry.operators.quality import ValidationResult, first_failed_rule
from tableferry.operators.trees import build_paths_from_root

# Matches a PDF literal string in text processed by `normalize_pdf_syntax`.
STRING = r"\((?:[^()\\]++|\\.)*+\)"

_TRAILER_NODE = -1
_IN_COMMENT = -1
_REFERENCE_PATTERN = r"(?<!\d)(\d++)\s++\d++\s++R"


def extract_page_streams(
    files_df: DataFrame, key: str = "file_key"
) -> ValidationResult:
    """Extract page content streams from each file's `content`, in time linear in file size. `key` must be unique.

    Returns:
        Accepted: one row per page with the key, a 1-based `page_no`, and the content stream in `drawing` (null if
        missing or corrupt). Rejected: the key and a `reason` for each unreadable file.
    """
    objects_df = stage(_parse_objects(files_df, key))
    edges_df = objects_df.select(
        key, col("node").alias("parent"), posexplode("children").alias("place", "node")
    )
    paths_df = build_paths_from_root(edges_df, [key], _TRAILER_NODE)
    nodes_df = objects_df.drop("data").join(paths_df, [key, "node"], "left")
    reachable_df = stage(
        nodes_df.where(isnotnull("path") | (col("node") == _TRAILER_NODE))
    )

    page_no = (
        row_number().over(Window.partitionBy(key).orderBy("path")).alias("page_no")
    )
    leaves_df = reachable_df.where(isnull("children") & isnotnull("path")).select(
        key, page_no, "contents"
    )
    pages_df = stage(_with_content_streams(leaves_df, objects_df, key))

    # In a valid tree, every edge points to a distinct, existing object.
    is_tree = F.sum(array_size("children")) == count("path")
    is_valid = is_tree & bool_and(isnotnull("children") | col("may_be_page"))
    reject_reason = coalesce(
        F.max("reason"), when(~is_valid.eqNullSafe(True), "broken_page_tree")
    ).alias("reason")
    errors_df = (
        reachable_df.groupBy(key)
        .agg(reject_reason)
        .union(pages_df.select(key, "reason"))
        .dropna(subset="reason")
    )
    rejected_df = stage(errors_df.groupBy(key).agg(F.min("reason").alias("reason")))
    return ValidationResult(
        pages_df.drop("reason").join(rejected_df, key, "anti"), rejected_df
    )


def normalize_pdf_syntax(text: Column) -> Column:
    """Strip PDF comments and escape parentheses inside strings, at any nesting depth."""

    def update_depth(depth: Column, token: Column) -> Column:
        return (
            when(
                depth == _IN_COMMENT,
                when(token.isin("\r", "\n"), 0).otherwise(_IN_COMMENT),
            )
            .when(token == "(", depth + 1)
            .when(token == ")", greatest(depth - 1, lit(0)))
            .when((token == "%") & (depth == 0), _IN_COMMENT)
            .otherwise(depth)
        )

    def rewrite_token(
        token: Column, depth_before: Column, depth_after: Column, _: Column
    ) -> Column:
        is_nested_paren = (depth_before != depth_after) & (
            least(depth_before, depth_after) > 0
        )
        return (
            when(depth_after == _IN_COMMENT, "")
            .when(is_nested_paren, concat(lit("\\"), token))
            .otherwise(token)
        )

    tokens = scan_tokens(
        text, r"[^()%\r\n\\]++|\\[()\\]?+|[()%\r\n]", update_depth, rewrite_token
    )
    return when(text.rlike(rf"(?s)\A(?:[^(%]++|{STRING})*+\z"), text).otherwise(
        array_join(tokens, "")
    )


def decode_latin1(data: Column) -> Column:
    """Decode bytes as Latin-1, producing one character per byte."""
    return decode(data, "ISO-8859-1")


def _parse_objects(files_df: DataFrame, key: str) -> DataFrame:
    """Return one row per object, with its number in `node`, plus a trailer row with the file's rejection `reason`, if any."""
    text = rtrim(decode_latin1(col("content")), lit(" \t\r\n\f\0"))
    rules = {"not_a_pdf": ~text.startswith("%PDF-"), "cut_off": ~text.endswith("%%EOF")}
    validated_df = with_computed(
        files_df,
        "reason",
        first_failed_rule({"unreadable": isnull("content"), **rules}),
    )
    xref_df = with_computed(
        validated_df,
        "index",
        when(isnull("reason"), substring_index(text, "endobj", -1)),
    )
    trailer = concat_ws(
        " ",
        lit(f"{_TRAILER_NODE} 0 obj"),
        regexp_extract("index", r"(?s)trailer(.*)startxref", 1),
    )
    raw_objects = concat(
        array(trailer.cast("binary")),
        coalesce(_slice_objects(col("content"), col("index")), array()),
    )
    objects_df = xref_df.select(key, "reason", explode(raw_objects).alias("piece"))

    header = regexp_extract(
        decode_latin1(col("piece")),
        r"(?s)\A.*?(?:>>(?:[\s\x00]|%[^\r\n]*+)*+stream\r?\n|\z)",
        0,
    )
    parsed_df = with_computed(
        with_computed(objects_df, "head", header),
        "value",
        _strip_nested_values(col("head")),
    )
    value = col("value")
    is_stream = col("value").rlike(r">>\s*+stream\s*+\z")
    is_dictionary = value.startswith("<<")
    filter_prefix = r"/Filter[\s\[]*+"
    is_array_or_ref = value.rlike(rf"\A(\[|{_REFERENCE_PATTERN})")
    children = when(is_dictionary, _get_dict_entry(["Root", "Pages", "Kids"])).when(
        is_array_or_ref, value
    )
    is_encrypted = col("head").startswith(str(_TRAILER_NODE)) & value.contains(
        "/Encrypt"
    )
    has_unsupported_filter = value.rlike(
        rf"{filter_prefix}(/FlateDecode\s*+/\w++\s*+\]|/(?!FlateDecode))"
    )
    return parsed_df.select(
        key,
        regexp_extract("head", r"-?\d+", 0).try_cast("int").alias("node"),
        coalesce("reason", when(is_encrypted, "unsupported")).alias("reason"),
        _extract_references(children).alias("children"),
        _extract_references(_get_dict_entry(["Contents"])).alias("contents"),
        (is_dictionary & ~is_stream & ~value.rlike(r"/Type\s*+/(?!Page\b)")).alias(
            "may_be_page"
        ),
        ((is_stream & ~has_unsupported_filter) | value.startswith("null")).alias(
            "may_be_drawing"
        ),
        value.rlike(rf"{filter_prefix}[/\d]").alias("is_packed"),
        when(is_stream, substr("piece", length("head") + 1)).alias("data"),
    )


def _slice_objects(content: Column, xref: Column) -> Column:
    """Return the bytes of each object, sliced at the offsets in the cross-reference table."""

    def split_at_offsets(data: Column, offsets: Column) -> Column:
        def slice_object(offset: Column, index: Column) -> Column:
            return substr(
                data,
                offset + 1,
                coalesce(get(offsets, index + 1), length(data)) - offset,
            )

        return transform(offsets, slice_object)

    raw_offsets = regexp_extract_all(xref, lit(r"(\d{10}) \d{5} n")).try_cast(
        "array<int>"
    )
    offsets = sort_array(array_distinct(array_remove(raw_offsets, 0)))
    # Evaluate once: every reference to a binary column copies it, which would make slicing quadratic.
    return evaluate_once(
        content,
        lambda data: evaluate_once(
            offsets, lambda sorted_offsets: split_at_offsets(data, sorted_offsets)
        ),
    )


def _strip_nested_values(header: Column) -> Column:
    """Return an object's value without strings or nested dictionary entries, which could be mistaken for top-level entries."""

    def update_depth(depth: Column, token: Column) -> Column:
        return depth + when(token == "<<", 1).when(token == ">>", -1).otherwise(0)

    def keep_top_level(
        token: Column, depth_before: Column, depth_after: Column, _: Column
    ) -> Column:
        return when(least(depth_before, depth_after) < 2, token)

    stripped = replace(
        regexp_replace(normalize_pdf_syntax(header), f"(?s){STRING}", "()"),
        lit("\0"),
        lit(" "),
    )
    value = regexp_extract(stripped, r"(?s)obj\s*+(.*?)(?:endobj|\z)", 1)
    # PDF names may hex-escape letters as #XX, similar to URL percent-encoding.
    decoded = try_url_decode(
        regexp_replace(value, r"(?i)#([46][1-9A-F]|[57][0-9A])", "%$1")
    )
    return array_join(
        scan_tokens(decoded, r"<<|>>|<[^<>]*+>|[^<>]++", update_depth, keep_top_level),
        "",
    )


def _get_dict_entry(keys: Sequence[str]) -> Column:
    """Return the reference or array stored under one of the given dictionary keys, if any."""
    return regexp_substr(
        "value",
        lit(rf"/(?:{'|'.join(keys)})(?:\s++{_REFERENCE_PATTERN}|\s*+\[[^\]]*+)"),
    )


def _extract_references(text: Column) -> Column:
    return regexp_extract_all(text, lit(_REFERENCE_PATTERN)).try_cast("array<int>")


def _with_content_streams(
    pages_df: DataFrame, objects_df: DataFrame, key: str
) -> DataFrame:
    """Resolve each page's `contents` reference to a stream, either directly or through an indirect array object."""
    arrays_df = objects_df.dropna(subset="children").select(key, "node", "children")
    page_refs_df = pages_df.withColumn("node", get("contents", 0)).join(
        arrays_df, [key, "node"], "left"
    )
    streams_df = objects_df.select(key, "node", "may_be_drawing", "is_packed", "data")
    resolved_df = page_refs_df.withColumn(
        "node", get(coalesce("children", "contents"), 0)
    ).join(streams_df, [key, "node"], "left")
    is_unsupported = (
        (array_size("contents") > 1)
        | (array_size("children") > 1)
        | ~col("may_be_drawing")
    )
    content_stream = decode_latin1(_inflate_stream(col("data"), col("is_packed")))
    return resolved_df.select(
        key,
        "page_no",
        content_stream.alias("drawing"),
        when(is_unsupported, "unsupported").alias("reason"),
    )


def _inflate_stream(data: Column, is_compressed: Column) -> Column:
    def inflate(stream: bytes | None, compressed: bool | None) -> bytes | None:
        try:
            return stream and (
                zlib.decompress(stream)
                if compressed
                else stream.rpartition(b"endstream")[0]
            )
        except zlib.error:
            return None

    @arrow_udf("binary")
    def inflate_batch(streams: pa.Array, compressed_flags: pa.Array) -> pa.Array:
        return pa.array(
            map(inflate, streams.to_pylist(), compressed_flags.to_pylist()), pa.binary()
        )

    return inflate_batch(data, is_compressed)
