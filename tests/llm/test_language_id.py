"""Test language ID against a brute-force reference and check its accuracy on held-out documents."""

import zlib
from collections import Counter

import pytest
import regex

from tableferry.execution import create_local_df
from tableferry.llm import language_id, queries
from tableferry.llm.language_id import (
    fit_profiles,
    identify_languages,
    filter_by_language,
)
from tests.llm.support import documents, with_edge_case_rows
from tests.support import (
    assert_same_rows,
    collect_dicts,
    read_rows,
    collect_sorted_tuples,
)

# Synthetic training sentences.
LABELLED_DOCS = [
    (1, "The quick brown fox jumps over the lazy dog, and then the dog sleeps.", "en"),
    (2, "There is nothing that they would rather think of.", "en"),
    (
        3,
        "Der schnelle braune Fuchs springt über den faulen Hund und schläft nicht.",
        "de",
    ),
    (4, "Быстрая рыжая лиса прыгает через ленивую собаку.", "ru"),
    (5, "never learned", None),
    (6, None, "fr"),
    (7, "12 + 34", "xx"),
]


def build_ngram_profile(texts, size):
    words = [
        f" {word} ".encode()
        for text in texts
        for word in regex.findall(r"[\pL\pM]+", text)
    ]
    words = [
        "".join(char.lower()[0] for char in word.decode()).encode() for word in words
    ]
    ngrams = (
        word[start : start + n]
        for word in words
        for n in range(1, 5)
        for start in range(len(word) - n + 1)
    )
    counts = Counter(
        int.from_bytes(ngram.ljust(4, b"\0")) for ngram in ngrams if ngram != b" "
    )
    return sorted(counts, key=lambda ngram: (-counts[ngram], ngram))[:size]


def nearest_language(text, profiles, size):
    if not regex.search(r"\pL", text or ""):
        return {"lang_pred": "und", "score": 0.0}
    doc_profile = build_ngram_profile([text], size)
    penalty = max(map(len, profiles.values()))
    distance, language = min(
        (
            sum(
                abs(ngrams.index(ngram) - rank) if ngram in ngrams else penalty
                for rank, ngram in enumerate(doc_profile)
            ),
            language,
        )
        for language, ngrams in profiles.items()
    )
    return {"lang_pred": language, "score": 1 - distance / (penalty * len(doc_profile))}


@pytest.fixture(scope="module")
def labelled(spark):
    return create_local_df(
        spark, LABELLED_DOCS, "doc_id bigint, text string, lang string"
    ).coalesce(2)


@pytest.fixture(scope="module")
def profiles(labelled):
    return fit_profiles(labelled, size=120, docs_per_language=None)


def test_profiles_contain_most_frequent_ngrams_per_language(profiles):
    texts_by_language = {
        language: [text for _, text, label in LABELLED_DOCS if label == language]
        for language in ("de", "en", "ru")
    }
    assert profiles == {
        language: build_ngram_profile(texts, 120)
        for language, texts in texts_by_language.items()
    }


def test_training_respects_docs_per_language_limit(labelled):
    assert fit_profiles(labelled, 120, docs_per_language=1)["en"] in [
        build_ngram_profile([row[1]], 120) for row in LABELLED_DOCS[:2]
    ]


def test_predictions_match_reference_for_edge_case_rows_and_long_text(spark, profiles):
    long_text = "the other dog " * 30_000 + "über den faulen Hund " * 35_000
    rows = with_edge_case_rows(["Über den Hund", "лиса", "123 !?", "\u0301", long_text])
    expected = [
        {"doc_id": doc_id, **nearest_language(text, profiles, 30)}
        for doc_id, text in rows
    ]
    assert_same_rows(
        identify_languages(documents(spark, rows), profiles, size=30), expected
    )


def test_ties_break_alphabetically_and_empty_profiles_return_und(
    spark, profiles, labelled
):
    docs_df = documents(spark, [(1, "the dog")], 1)
    assert (
        identify_languages(docs_df, {"b": profiles["en"], "a": profiles["en"]}).first()[
            "lang_pred"
        ]
        == "a"
    )
    assert collect_sorted_tuples(
        identify_languages(docs_df, fit_profiles(labelled.limit(0)))
    ) == [(1, "und", 0.0)]
    assert identify_languages(docs_df.limit(0), profiles).isEmpty()


def test_filter_keeps_requested_languages_and_preserves_columns(spark, profiles):
    docs_df = documents(
        spark,
        [
            (1, LABELLED_DOCS[0][1]),
            (2, LABELLED_DOCS[2][1]),
            (3, "漢字かな"),
            (4, "42"),
        ],
        1,
    )
    assert collect_dicts(
        filter_by_language(docs_df, profiles, wanted=["de"])
    ) == collect_dicts(docs_df.where("doc_id = 2"))
    assert collect_sorted_tuples(
        filter_by_language(docs_df, profiles).select("doc_id")
    ) == [(1,), (2,)]


def test_query_accuracy_on_held_out_documents(spark, sample_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_rows(sample_dir, "documents")}
    predictions = collect_dicts(queries.language_id(spark, sample_dir))
    expected_held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in labels
    }
    assert {row["doc_id"]: row["held_out"] for row in predictions} == expected_held_out
    is_correct = [
        row["lang_pred"] == labels[row["doc_id"]]
        for row in predictions
        if row["held_out"]
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct)


def test_training_raises_when_profiles_exceed_entry_limit(spark, monkeypatch):
    labelled = create_local_df(
        spark, LABELLED_DOCS, "doc_id bigint, text string, lang string"
    )
    monkeypatch.setattr(language_id, "MAX_PROFILE_ENTRIES", 30)
    assert len(fit_profiles(labelled, 10, None)) == 3
    with pytest.raises(ValueError, match="more than 2 languages"):
        fit_profiles(labelled, 11, None)
