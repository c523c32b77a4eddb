"""Readers for CSV files with a header and RFC 4180 quoting.

`csv_scan` reads files that share a header into columns. `scan_csv_files` parses each listed file using its own header
and reports every rejected row and skipped file. `parse_csv_files` does the same for file contents held in a DataFrame.
Stored files of any size can be split across tasks, even if they contain multiline cells (see `csv_blocks`).
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    get,
    is_valid_utf8,
    isnotnull,
    isnull,
    length,
    lit,
    map_from_arrays,
    posexplode,
    posexplode_outer,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    split,
    substr,
    substring_index,
    transform,
    when,
)

from tableferry.errors import SchemaError
from tableferry.execution import stage, with_computed
from tableferry.functions.binding import evaluate_once
from tableferry.operators.quality import first_failed_rule
from tableferry.sources.csv_blocks import BLOCK_BYTES, read_row_chunks
from tableferry.sources.files import FileTree, list_files
from tableferry.specs import quoted

# Ordering columns used to select the latest row for each key.
FILE_ORDER = ("last_modified", "object_key", "row_no")
MALFORMED_COLUMN = "_malformed_row"
_ROWS_PER_BLOCK = 1000
_COMPRESSED_SUFFIXES = (".gz", ".bz2", ".deflate", ".lz4", ".snappy", ".zst")
# Overrides Spark's default `nullValue`, the empty string, which would turn even quoted empty cells into null.
_NULL_SENTINEL = "null-7c1f9e52"

# Match a non-empty row, and a cell with its trailing comma. Possessive quantifiers keep stack usage constant.
_ROW_PATTERN = r'(?:[^"\r\n]++|"[^"]*+")++'
_CELL_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'


class ParsedCsv(NamedTuple):
    """CSV parse results: one outcome per row of each valid file, including the header, and one per skipped file."""

    outcomes: DataFrame

    def staged(self) -> "ParsedCsv":
        """Materialize the results to avoid reparsing when reading more than one kind of outcome."""
        return ParsedCsv(stage(self.outcomes))

    @property
    def rows(self) -> DataFrame:
        """Valid data rows, with file metadata, a 1-based `row_no`, and `fields`, a map from column name to value."""
        return self.outcomes.where(isnull("reason") & (col("row_no") > 0)).drop(
            "raw_row", "reason"
        )

    @property
    def headers(self) -> DataFrame:
        """One row per valid file, with its column names in `fields`."""
        return self.outcomes.where(col("row_no") == 0).drop(
            "row_no", "raw_row", "reason"
        )

    @property
    def rejected(self) -> DataFrame:
        """Rows that failed validation, with their `raw_row` and a `reason`."""
        return self.outcomes.where(isnotnull("raw_row")).drop("fields")

    @property
    def skipped(self) -> DataFrame:
        """Unreadable or invalid files, with a `reason`."""
        return self.outcomes.where(isnull("row_no")).drop("row_no", "fields", "raw_row")


def csv_scan(
    spark: SparkSession,
    directory: str,
    glob: str = "*.csv",
    columns: Sequence[str] = (),
    multi_line: bool = False,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Read CSV files that share a header, as text columns, failing on a file with another header.

    An empty cell is null unless it is quoted. A row with too few or too many cells has its text in `_malformed_row`.
    Pass `multi_line` if cells may span lines. Large files are then read twice, `block_bytes` to a task, and must keep
    the quoting rules. Only a compressed file, which cannot be entered in the middle, is left to a single task.
    """
    if multi_line and not glob.endswith(_COMPRESSED_SUFFIXES):
        df = _scan_in_blocks(spark, FileTree.at(spark, directory), glob, block_bytes)
    else:
        format_options = {
            "header": True,
            "escape": '"',
            "nullValue": _NULL_SENTINEL,
            "multiLine": multi_line,
        }
        validation_options = {
            "enforceSchema": False,
            "columnPruning": False,
            "columnNameOfCorruptRecord": MALFORMED_COLUMN,
        }
        reader = spark.read.options(
            recursiveFileLookup=True,
            pathGlobFilter=glob,
            **format_options,
            **validation_options,
        )
        df = reader.schema(
            reader.csv(directory).schema.add(MALFORMED_COLUMN, "string")
        ).csv(directory)
    return df.select(*map(quoted, columns), MALFORMED_COLUMN) if columns else df


def table_name_from_key(object_key: Column) -> Column:
    """Extract the CSV file name without its directory or extension."""
    return regexp_extract(substring_index(object_key, "/", -1), r"(?s)\A(.*)\.csv\z", 1)


def parse_csv_files(
    files_df: DataFrame,
    key_column: Column | str,
    columns: Sequence[str] = (),
    key_may_be_empty: bool = False,
) -> ParsedCsv:
    """Parse each file's `content` in a single scan, ignoring a byte order mark and empty lines.

    Args:
        files_df: One row per `object_key`.
        key_column: The name of the required key column, which may vary by file.
        columns: The columns to include in `fields`. Defaults to all columns.
        key_may_be_empty: Whether to accept rows with an empty key.
    """
    fault = when(~is_valid_utf8(_decode_content()), "invalid_utf8").when(
        isnull("content"), "unreadable"
    )
    with_header_df = _with_header(
        files_df, regexp_extract(_decode_content(), _ROW_PATTERN, 0), fault, key_column
    )
    return _parse_and_validate_rows(
        _explode_raw_rows(with_header_df), key_column, columns, key_may_be_empty
    )


def scan_csv_files(
    files_df: DataFrame,
    tree: FileTree,
    key_column: Column | str,
    columns: Sequence[str] = (),
    key_may_be_empty: bool = False,
    block_bytes: int = BLOCK_BYTES,
) -> ParsedCsv:
    """Like `parse_csv_files`, but read files returned by `list_files` in chunks to bound memory usage."""
    chunks_df = _with_header(
        read_row_chunks(files_df, tree, block_bytes),
        col("header_row"),
        col("fault"),
        key_column,
    )
    is_valid = isnull("reason")
    raw_rows = posexplode_outer(when(is_valid, col("raw_rows"))).alias(
        "place", "raw_row"
    )
    rows_df = chunks_df.where(is_valid | (col("first_row") == 0)).select("*", raw_rows)
    row_no = (col("first_row") + col("place")).alias("row_no")
    return _parse_and_validate_rows(
        rows_df.select(*files_df.columns, "header", "reason", row_no, "raw_row"),
        key_column,
        columns,
        key_may_be_empty,
    )


def select_fields(df: DataFrame, *names: str) -> DataFrame:
    """Select the `FILE_ORDER` columns and the named `fields` as string columns. Missing fields are null."""
    return df.select(*FILE_ORDER, *(f"fields.{quoted(name)}" for name in names))


def _scan_in_blocks(
    spark: SparkSession, tree: FileTree, glob: str, block_bytes: int
) -> DataFrame:
    # Skip hidden files and writers' temporary directories, as Spark's reader does.
    files_df = list_files(spark, tree, glob).where(
        ~col("object_key").rlike(r"(\A|/)(\.|_[^/=]*+(/|\z))")
    )
    chunks_df = read_row_chunks(files_df, tree, block_bytes).where(
        ~col("fault").eqNullSafe("empty_file")
    )
    with_header_df = with_computed(chunks_df, "header", _split_cells(col("header_row")))
    first_chunk = with_header_df.select("header", "object_key", "fault").first()
    if first_chunk is None or first_chunk["fault"]:
        raise SchemaError(
            f"{first_chunk['object_key']}: {first_chunk['fault']}"
            if first_chunk
            else f"no CSV file below {tree.root}"
        )
    column_names = first_chunk["header"]
    file_error = raise_error(
        concat_ws(": ", "object_key", coalesce("fault", lit("another header")))
    )
    raw_rows = posexplode(
        when(col("header") == lit(column_names), col("raw_rows")).otherwise(file_error)
    )
    rows_df = with_header_df.select("first_row", raw_rows).where(
        col("first_row") + col("pos") > 0
    )
    parsed_df = with_computed(
        rows_df, "cells", _split_cells(col("col"), empty_is_null=True)
    )
    malformed_row = when(size("cells") != len(column_names), col("col")).alias(
        MALFORMED_COLUMN
    )
    return parsed_df.select(
        *(get("cells", index).alias(name) for index, name in enumerate(column_names)),
        malformed_row,
    )


def _with_header(
    df: DataFrame, header_row: Column, fault: Column, key_column: Column | str
) -> DataFrame:
    """Add `header`, the parsed column names, and `reason`, the file-level validation error if any."""
    header = col("header")
    rules = {
        "empty_file": header == array(lit("")),
        "missing_key_column": ~array_contains(header, lit(key_column)),
        "repeated_column": size(array_distinct(header)) < size(header),
    }
    with_header_df = with_computed(
        df, "header", evaluate_once(header_row, _split_cells)
    )
    return with_computed(
        with_header_df, "reason", coalesce(fault, first_failed_rule(rules))
    )


def _parse_and_validate_rows(
    raw_df: DataFrame,
    key_column: Column | str,
    columns: Sequence[str],
    key_may_be_empty: bool,
) -> ParsedCsv:
    """Parse each `raw_row` into `fields` using its `header`, or set a rejection `reason`."""
    header = col("header")
    values = col("_values")
    reason = col("reason")
    passthrough_columns = [
        name
        for name in raw_df.columns
        if name not in ("header", "reason", "row_no", "raw_row")
    ]
    rules = {"wrong_cell_count": size(values) != size(header)}
    if not key_may_be_empty:
        rules["empty_key"] = _get_cell_by_name(lit(key_column)) == ""
    parsed_df = with_computed(raw_df, "_values", _split_cells(col("raw_row")))
    selected_fields = create_map(
        *(
            expr
            for name in columns
            for expr in (lit(name), _get_cell_by_name(lit(name)))
        )
    )
    fields = when(
        reason.isNull(), selected_fields if columns else map_from_arrays(header, values)
    ).alias("fields")
    raw_row = when(reason.isNotNull(), col("raw_row")).alias("raw_row")
    validated_df = parsed_df.withColumn(
        "reason", coalesce(reason, first_failed_rule(rules))
    )
    return ParsedCsv(
        validated_df.select(*passthrough_columns, "row_no", fields, raw_row, "reason")
    )


def _decode_content() -> Column:
    text = col("content").cast("string")
    return when(text.startswith("\N{BYTE ORDER MARK}"), substr(text, lit(2))).otherwise(
        text
    )


def _explode_raw_rows(files_df: DataFrame) -> DataFrame:
    """Explode `content` into `raw_row` and `row_no` (0 for the header). Both are null if the file has a `reason`.

    Identifying quoted line breaks requires a sequential scan from the start of the file. That scan only splits the
    file into blocks of complete rows, which are then repartitioned across tasks.
    """
    passthrough_columns = [name for name in files_df.columns if name != "content"]
    is_valid = isnull("reason")
    blocks = regexp_extract_all(
        _decode_content(),
        lit(rf"(?:{_ROW_PATTERN}[\r\n]*+){{1,{_ROWS_PER_BLOCK}}}+"),
        0,
    )
    return (
        files_df.select(
            *passthrough_columns,
            posexplode_outer(when(is_valid, blocks)).alias("block_no", "block"),
        )
        .repartition("object_key", "block_no")
        .select(
            "*",
            posexplode_outer(regexp_extract_all("block", lit(_ROW_PATTERN), 0)).alias(
                "place", "raw_row"
            ),
        )
        .select(
            *passthrough_columns,
            (col("block_no") * _ROWS_PER_BLOCK + col("place")).alias("row_no"),
            "raw_row",
        )
    )


def _get_cell_by_name(name: Column) -> Column:
    return get("_values", array_position("header", name).cast("int") - 1)


def _split_cells(row: Column, empty_is_null: bool = False) -> Column:
    def parse_unquoted_cell(cell: Column) -> Column:
        return when(cell != "", cell) if empty_is_null else cell

    def parse_cell(cell: Column) -> Column:
        inner_text = cell.substr(lit(2), length(cell) - 2)
        return when(
            cell.startswith('"'), replace(inner_text, lit('""'), lit('"'))
        ).otherwise(parse_unquoted_cell(cell))

    quoted_cells = regexp_extract_all(concat(row, lit(",")), lit(_CELL_PATTERN), 1)
    unquoted_cells = (
        transform(split(row, ","), parse_unquoted_cell)
        if empty_is_null
        else split(row, ",")
    )
    return when(row.contains('"'), transform(quoted_cells, parse_cell)).otherwise(
        unquoted_cells
    )
