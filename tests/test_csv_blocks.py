"""Test block-based CSV reads against Python's sequential reader. All files are synthetic, some deliberately malformed."""

import csv
import io
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import map_values, spark_partition_id

from tableferry import TableSpec
from tableferry.errors import SchemaError
from tableferry.plans.folders import sync_csv_file
from tableferry.sources import csv_blocks
from tableferry.sources.csv_files import csv_scan, scan_csv_files
from tableferry.sources.files import FileTree, list_files
from tests.support import write_file, collect_sorted_tuples, utc_datetime

CELLS = st.sampled_from(
    [
        "",
        "a",
        "é😀",
        '""',
        '""""',
        '"a,\r\n\r\n""b""\n"',
        '"\n"',
        "x\N{BYTE ORDER MARK}",
    ]
)
ROWS = st.lists(CELLS, min_size=1, max_size=3).map(",".join)
LINES = st.lists(st.tuples(ROWS, st.sampled_from(["\n", "\r\n", "\r"])), max_size=8)
BYTE_FRAGMENTS = st.sampled_from(
    [
        b"a",
        b"\x80",
        b"\xc3",
        b"\xed\xa0\x80",
        *map(str.encode, "é\N{BYTE ORDER MARK}😀"),
    ]
)
EDGE_CASE_CSV = (
    '\N{BYTE ORDER MARK}\r\n"i\nd",note\r\n1,"say ""hi"",\r\n2,not a row\r\n"\r\n\r\n2,é漢😀\n3,""""\r4,""\r\n'
    f'5,"{"a cell longer than any block\n" * 5}"\r\n6,no line end'
)


def scan(spark, directory, key_column, block_bytes):
    return scan_csv_files(
        list_files(spark, str(directory)),
        FileTree.at(spark, str(directory)),
        key_column,
        block_bytes=block_bytes,
    )


def get_block_reports(data, block_bytes):
    reader = pa.BufferReader(data)
    offsets = range(0, len(data), block_bytes)
    return [
        csv_blocks.compute_block_stats(
            reader, start, min(start + block_bytes, len(data))
        )
        for start in offsets
    ]


@settings(max_examples=300, deadline=None)
@given(LINES, st.integers(1, 40), st.integers(1, 40), st.booleans())
def test_rows_are_independent_of_block_and_batch_size(
    lines, block_bytes, batch_bytes, has_bom
):
    data = "".join(row + line_ending for row, line_ending in lines).encode(
        "utf-8-sig" if has_bom else "utf-8"
    )
    with patch.object(csv_blocks, "BYTES_PER_BATCH", batch_bytes):
        in_quotes, splits = 0, []
        for stats in get_block_reports(data, block_bytes):
            splits += [(stats.firsts[in_quotes], stats.rows[in_quotes])] * bool(
                stats.rows[in_quotes]
            )
            in_quotes = (in_quotes + stats.quotes) % 2
        actual_rows = []
        for (start, row_count), (end, _) in zip(
            splits, [*splits[1:], (len(data), 0)], strict=False
        ):
            rows = [
                row.as_py()
                for batch in csv_blocks.read_rows(pa.BufferReader(data), start, end)
                for row in batch
            ]
            assert len(rows) == row_count
            actual_rows += rows
    assert actual_rows == [row for row, _ in lines if row]


@given(st.lists(BYTE_FRAGMENTS), st.integers(1, 9))
def test_block_utf8_validation_matches_full_decode(fragments, block_bytes):
    data = b"".join(fragments)
    assert any(stats.fault for stats in get_block_reports(data, block_bytes)) == (
        "�" in data.decode(errors="replace")
    )


@pytest.mark.parametrize("block_bytes", [1, 7, 50, 10_000])
def test_handles_block_boundaries_in_quotes_line_endings_and_multibyte_chars(
    spark, tmp_path, block_bytes
):
    write_file(tmp_path, "awkward.csv", EDGE_CASE_CSV.encode())
    write_file(tmp_path, "blank.csv", b"\r\n" * 30)
    write_file(tmp_path, "broken.csv", EDGE_CASE_CSV.encode() + b"\xff")
    write_file(tmp_path, "cut off.csv", EDGE_CASE_CSV.encode()[:-30])
    write_file(tmp_path, "keyless.csv", b"other\n" + b"1\n" * 40)
    parsed = scan(spark, tmp_path, "i\nd", block_bytes)
    _, *expected_rows = filter(
        None, csv.reader(io.StringIO(EDGE_CASE_CSV[1:], newline=""))
    )
    actual_rows = collect_sorted_tuples(
        parsed.rows.select("row_no", map_values("fields"), spark_partition_id())
    )
    assert [(row_no, cells) for row_no, cells, _ in actual_rows] == list(
        enumerate(expected_rows, 1)
    )
    assert (len({partition_id for *_, partition_id in actual_rows}) > 1) == (
        block_bytes < len(EDGE_CASE_CSV)
    )
    reasons = [
        reason
        for _, reason in collect_sorted_tuples(
            parsed.skipped.select("object_key", "reason")
        )
    ]
    assert reasons == [
        "empty_file",
        "invalid_utf8",
        "unclosed_quote",
        "missing_key_column",
    ]


def test_read_fails_if_file_changes_between_passes(spark, tmp_path):
    write_file(tmp_path, "a.csv", b"id\n1\n2\n3\n")
    parsed = scan(spark, tmp_path, "id", 4)
    write_file(tmp_path, "a.csv", b"id\n11\n22\n", day=2)
    with pytest.raises(PySparkException, match="changed while it was read"):
        parsed.rows.count()


def test_multiline_scan_is_partitioned_and_rejects_header_mismatch(spark, tmp_path):
    write_file(
        tmp_path,
        "1.csv",
        b"id,note\n" + b"".join(b'%d,"a\nb"\n' % row_id for row_id in range(500)),
    )
    write_file(tmp_path, "_temporary/2.csv", b"half,written")
    rows = collect_sorted_tuples(
        csv_scan(spark, str(tmp_path), multi_line=True, block_bytes=999).select(
            "*", spark_partition_id()
        )
    )
    assert [row[:3] for row in rows] == sorted(
        (str(row_id), "a\nb", None) for row_id in range(500)
    )
    assert len({partition_id for *_, partition_id in rows}) > 1
    write_file(tmp_path, "3.csv", b"note,id\na,1\n")
    with pytest.raises(PySparkException, match="another header"):
        csv_scan(spark, str(tmp_path), multi_line=True).count()


def test_sync_casts_to_declared_types_and_keeps_last_valid_row_per_key(
    target, tmp_path
):
    lines = [
        ",01,x,first",
        "2024-01-01T01:00:00+01:00,1,x,",
        "soon,1,x,c",
        ",,x,d",
        "short",
        ",2,x, e ",
    ]
    write_file(tmp_path, "one.csv", "\n".join(["at,id,unused,n.b", *lines]).encode())
    spec = TableSpec(
        "items", ("id",), {"id": "LONG", "at": "UTC_DATETIME", "n.b": "STRING"}
    )
    result_df = sync_csv_file(str(tmp_path / "one.csv"), spec, target, block_bytes=16)
    assert collect_sorted_tuples(result_df.select("row_no", "stored")) == [
        (row_no, row_no in (2, 6)) for row_no in range(1, 7)
    ]
    assert collect_sorted_tuples(target.rows(spec)) == [
        (1, utc_datetime(2024, 1, 1), None),
        (2, None, " e "),
    ]
    rejected = collect_sorted_tuples(
        target.table("quarantined_rows").select("row_no", "reason")
    )
    assert rejected == [(3, "bad_value"), (4, "empty_key"), (5, "wrong_cell_count")]
    assert (target.state["rows_read"], target.state["loaded_file"]["object_key"]) == (
        6,
        "one.csv",
    )


def test_sync_rejects_malformed_file_before_writing(target, tmp_path):
    write_file(tmp_path, "one.csv", b'id\n1\n"2')
    with pytest.raises(SchemaError, match="unclosed_quote"):
        sync_csv_file(
            str(tmp_path / "one.csv"),
            TableSpec("items", ("id",), {"id": "LONG"}),
            target,
        )
    assert not target.table_names
