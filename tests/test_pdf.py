"""Tests for parsing equivalent PDF structures. All files are synthetic, and some are deliberately malformed."""

import time
import zlib

import pytest

from tableferry import Destination
from tableferry.execution import create_local_df
from tableferry.operators.trees import build_paths_from_root
from tableferry.plans.documents import pdf_text_decode
from tests.odd_tables import build_pdf_from_objects, build_simple_pdf
from tests.support import collect_sorted_tuples, utc_datetime, write_rows

CATALOG = b"<< /Type /Catalog /Pages 2 0 R >>"


def stream(data, entries=b""):
    return b"<< /Length %d %s >>\nstream\n%s\nendstream" % (len(data), entries, data)


def make_text_content(text):
    return b"BT /F1 9 Tf 10 700 Td (%s) Tj ET" % text


def page(contents):
    return b"<< /Type /Page /Contents %s >>" % contents


def pages(kids):
    return b"<< /Type /Pages /Kids %s >>" % kids


def make_single_page_objects(content, page_object=page(b"4 0 R"), *extra_objects):
    return [CATALOG, pages(b"[3 0 R]"), page_object, stream(content), *extra_objects]


def make_skewed_page_tree(depth):
    """Build a page tree in which each node's children are the remaining subtree followed by one page."""
    objects = [CATALOG]
    for level in range(depth):
        node_id = len(objects) + 1
        objects += [
            pages(b"[%d 0 R %d 0 R]" % (node_id + 3, node_id + 1)),
            page(b"%d 0 R" % (node_id + 2)),
        ]
        objects.append(stream(make_text_content(b"%d" % (depth - level))))
    return [*objects, pages(b"[]")]


DEEPLY_NESTED_TEXT = "before " + "(" * 3000 + "x" + ")" * 3000 + " after"
READABLE_PDFS = {
    "deep brackets": (
        make_single_page_objects(make_text_content(DEEPLY_NESTED_TEXT.encode())),
        [DEEPLY_NESTED_TEXT],
    ),
    "indirect kids": (
        [
            CATALOG,
            pages(b"7 0 R"),
            page(b"4 0 R"),
            stream(make_text_content(b"b")),
            page(b"6 0 R"),
            stream(make_text_content(b"a")),
        ]
        + [b"[5 0 R 3 0 R]"],
        ["a", "b"],
    ),
    "indirect contents": (
        make_single_page_objects(make_text_content(b"a"), page(b"5 0 R"), b"[4 0 R]"),
        ["a"],
    ),
    "comments": (
        make_single_page_objects(
            b"BT 10 700 % a ( comment \\\n Td (top %) Tj ET %) (no) Tj\rBT 10 %9 9 Td\n 600 Td (low) Tj ET"
        ),
        ["top %\nlow"],
    ),
    "tight and odd spacing": (
        make_single_page_objects(
            b"BT/F-BT 9 Tf 0 9 Td(b)Tj/A.BT 9 Tf 0\x00+5. Td<61>Tj ET"
        ),
        ["a\nb"],
    ),
    "entries that only look like links": (
        make_single_page_objects(
            make_text_content(b"a"),
            b"<</Note((/Kids [2 0 R]) endobj)/Id<0A>/Resources<</Font<</Contents 5 0 R/Kids 5 0 R/X<0A>>>>>"
            b"% /Kids [2 0 R]\n/C#6Fntents[4 % four\n0 R]/Annots 6 0 R>>",
            b"<< /Type /Font >>",
            b"[3 0 R 6 0 R]",
        ),
        ["a"],
    ),
    "keywords as words": (
        make_single_page_objects(make_text_content(b"endstream endobj 3 0 obj")),
        ["endstream endobj 3 0 obj"],
    ),
    "shared and absent contents": (
        [CATALOG, pages(b"[4 0 R 5 0 R 6 0 R 7 0 R 8 0 R]")]
        + [stream(zlib.compress(make_text_content(b"a")), b"/Filter[/FlateDecode]")]
        + [
            page(b"3 0 R"),
            page(b"[]"),
            page(b"99 0 R"),
            b"<< /Type /Page >>",
            page(b"[3 0 R]"),
        ],
        ["a", "", "", "", "a"],
    ),
    "deep tree": (make_skewed_page_tree(40), list(map(str, range(1, 41)))),
    "no pages": ([CATALOG, pages(b"[]")], []),
}
REJECTED_PDFS = {
    "missing page": (
        [CATALOG, pages(b"[3 0 R 9 0 R]"), page(b"[]")],
        "broken_page_tree",
    ),
    "loop": (
        [CATALOG, pages(b"[3 0 R 4 0 R]"), page(b"[]"), pages(b"[2 0 R]")],
        "broken_page_tree",
    ),
    "no tree": ([b"<< /Type /Catalog >>"], "broken_page_tree"),
    "no objects": ([], "broken_page_tree"),
    "two streams": (
        make_single_page_objects(make_text_content(b"a"), page(b"[4 0 R 4 0 R]")),
        "unsupported",
    ),
    "other filter": (
        make_single_page_objects(
            b"", page(b"5 0 R"), stream(b"00>", b"/Filter /ASCIIHexDecode")
        ),
        "unsupported",
    ),
}


def decode(spark, folder, contents):
    target = Destination(spark)
    files = [
        (f"{name}.pdf", utc_datetime(2024, 1, 1), content)
        for name, content in contents.items()
    ]
    text_df = pdf_text_decode(
        spark, write_rows(folder, "pdf_files", files), target
    ).select("file_key", "page_no", "text")
    return collect_sorted_tuples(text_df), dict(
        collect_sorted_tuples(target.table("failed_files").select("file_key", "reason"))
    )


@pytest.fixture(scope="module")
def decoded(spark, tmp_path_factory):
    contents = {
        name: build_pdf_from_objects(objects)
        for name, (objects, _) in (READABLE_PDFS | REJECTED_PDFS).items()
    }
    return decode(spark, tmp_path_factory.mktemp("pdf"), contents)


@pytest.mark.parametrize("name", READABLE_PDFS)
def test_valid_pdf_returns_pages_in_order(decoded, name):
    page_rows, failures = decoded
    assert [row[1:] for row in page_rows if row[0] == f"{name}.pdf"] == list(
        enumerate(READABLE_PDFS[name][1], 1)
    )
    assert f"{name}.pdf" not in failures


@pytest.mark.parametrize("name", REJECTED_PDFS)
def test_rejected_pdf_is_reported_and_returns_no_pages(decoded, name):
    page_rows, failures = decoded
    assert failures[f"{name}.pdf"] == REJECTED_PDFS[name][1]
    assert all(key != f"{name}.pdf" for key, *_ in page_rows)


def test_decode_time_scales_at_most_linearly_with_page_count(spark, tmp_path):
    elapsed_seconds = {}
    for page_count in (1000, 4000):
        content = build_simple_pdf(
            [make_text_content(b"%d" % n) for n in range(page_count)], packed=True
        )
        start_time = time.perf_counter()
        page_rows, _ = decode(spark, tmp_path / str(page_count), {"long": content})
        elapsed_seconds[page_count] = time.perf_counter() - start_time
        assert [text for *_, text in page_rows] == list(map(str, range(page_count)))
    assert elapsed_seconds[4000] < 4 * elapsed_seconds[1000]


def test_build_paths_skips_unreachable_nodes_and_returns_shortest_paths(spark):
    edges = [
        (0, 1, 0),
        (1, 2, 0),
        (2, 3, 0),
        (0, 3, 1),
        (3, 1, 0),
        (3, 0, 1),
        (7, 8, 0),
        (8, 7, 0),
        (9, 2, 0),
    ]
    edges_df = create_local_df(
        spark,
        [("a", *edge) for edge in edges],
        "tree string, parent int, node int, place int",
    )
    assert collect_sorted_tuples(build_paths_from_root(edges_df, ["tree"], 0)) == [
        ("a", 1, [0]),
        ("a", 2, [0, 0]),
        ("a", 3, [1]),
    ]
