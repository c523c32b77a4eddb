"""Test decontamination against a brute-force search over all windows."""

import random
from hashlib import sha256

from tableferry.execution import create_local_df, stage
from tableferry.llm import queries
from tableferry.llm.decontamination import detect_contamination
from tests.llm import models
from tests.llm.support import (
    documents,
    random_text,
    with_clashing_columns,
    with_edge_case_rows,
)
from tests.support import assert_same_rows, read_rows, collect_sorted_tuples


def benchmark(spark, items):
    return with_clashing_columns(
        create_local_df(spark, items, "item_id bigint, text string").coalesce(1)
    )


def test_handles_window_matches_short_items_and_edge_case_rows(spark):
    rng = random.Random(0)
    item_text = random_text(1, 30)
    words = item_text.split()
    items = [
        (10, item_text),
        (9, item_text),
        (9, item_text),
        (3, "Zoë NAïVE"),
        (4, "tab"),
        (5, None),
        (6, "?!"),
        (None, "say d"),
    ]
    items += [
        (item_id, " ".join(rng.choices("xy", k=item_id - 15)))
        for item_id in range(20, 29)
    ]
    texts = [
        f"{random_text(2, 20)} {item_text.upper()}",
        ", ".join(words[:10]),
        " ".join(words[:9]),
        " ".join([*words[21:], "gap", *words[:9]]),
        " ".join(sorted(words)),
        "ZOË naïve zoë",
        f"{random_text(3, 30_000)} {' '.join(words[5:17])} {random_text(4, 30_000)}",
        *(" ".join(rng.choices("xy", k=12)) for _ in range(40)),
    ]
    rows = with_edge_case_rows(texts)
    assert_same_rows(
        detect_contamination(documents(spark, rows), benchmark(spark, items)),
        models.contamination(rows, items),
    )


def test_word_delimiters_and_case_folding_are_ascii_only(spark):
    rows = [
        (code_point, f"a{chr(code_point)}k")
        for code_point in [*range(256), 0x212A, 0x3000, 0x1F600]
    ]
    items = [(1, "a k"), (2, "akk"), (3, "aék")]
    assert_same_rows(
        detect_contamination(documents(spark, rows), benchmark(spark, items)),
        models.contamination(rows, items),
    )


def test_word_count_does_not_rescan_corpus(spark):
    docs_df = stage(documents(spark, [(1, "a b c"), (2, None)]))
    result_df = detect_contamination(docs_df, benchmark(spark, [(1, "b")]))
    assert set(result_df.inputFiles()).isdisjoint(docs_df.inputFiles())
    assert collect_sorted_tuples(result_df.select("doc_id", "n_words", "n_hit")) == [
        (1, 3, 1),
        (2, 0, 0),
    ]


def test_lower_containment_threshold_tolerates_one_changed_word(spark):
    rows = [
        (1, "a b c d X f g h i j"),
        (2, "a b X d e f X h i j"),
        (3, "c d e f g h i j"),
    ]
    result_df = detect_contamination(
        documents(spark, rows),
        benchmark(spark, [(1, "a b c d e f g h i j")]),
        containment=0.6,
    )
    assert collect_sorted_tuples(result_df.select("doc_id", "n_hit")) == [
        (1, 10),
        (2, 0),
        (3, 0),
    ]


def test_handles_empty_inputs(spark):
    assert collect_sorted_tuples(
        detect_contamination(documents(spark, [(1, "a b")]), benchmark(spark, []))
    ) == [(1, 2, [], 0, [], False)]
    assert detect_contamination(
        documents(spark, []), benchmark(spark, [(1, "a b")])
    ).isEmpty()


def test_query_matches_reference(spark, sample_dir, sample_docs):
    items = [
        (row["item_id"], row["text"]) for row in read_rows(sample_dir, "benchmark")
    ]
    expected = list(models.contamination(sample_docs, items))
    for row in expected:
        item_ids = sorted(map(str, row.pop("item_ids")))
        row |= {
            "n_items": len(item_ids),
            "items_sha256": sha256(",".join(item_ids).encode()).hexdigest(),
        }
        del row["spans"]
    assert any(row["contaminated"] for row in expected)
    assert_same_rows(queries.decontamination(spark, sample_dir), expected)
