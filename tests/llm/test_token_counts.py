"""Test token counts against the unigram models in Hugging Face Tokenizers and SentencePiece."""

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from tableferry.llm import queries
from tableferry.llm.token_counts import (
    SPACE_MARK,
    PieceCounter,
    UnigramVocabulary,
    count_tokens,
)
from tableferry.llm.words import get_tokenizer_path
from tests.llm.support import documents, random_text, with_edge_case_rows
from tests.support import assert_same_rows


def reference_tokenizer(vocabulary):
    min_score = min(vocabulary.scores.values())
    fallback_pieces = [
        (f"<0x{byte:02X}>", min_score)
        for byte in range(256)
        if vocabulary.byte_fallback
    ]
    pieces = [("<unk>", min_score), *fallback_pieces, *vocabulary.scores.items()]
    return Tokenizer(models.Unigram(pieces, 0, vocabulary.byte_fallback))


def reference_token_counts(vocabulary, rows):
    tokenizer = reference_tokenizer(vocabulary)
    for doc_id, text in rows:
        normalized_text = (
            (" " * vocabulary.add_prefix + text).replace(" ", SPACE_MARK)
            if text
            else ""
        )
        yield {"doc_id": doc_id, "n_tokens": len(tokenizer.encode(normalized_text))}


@pytest.fixture(scope="module")
def vocabulary():
    return UnigramVocabulary.from_sentencepiece(
        get_tokenizer_path(queries.PIECE_VOCABULARY)
    )


@settings(max_examples=300, deadline=None)
@given(
    st.dictionaries(
        st.text(f"abé{SPACE_MARK}", min_size=1, max_size=4),
        st.integers(-3, -1).map(float),
        min_size=1,
    ),
    st.lists(st.text("abé ", max_size=14), min_size=1, max_size=5),
    st.booleans(),
    st.booleans(),
)
def test_tie_breaking_and_unknown_character_handling_match_reference(
    scores, texts, byte_fallback, add_prefix
):
    vocabulary = UnigramVocabulary(scores, byte_fallback, add_prefix)
    expected = [
        row["n_tokens"] for row in reference_token_counts(vocabulary, enumerate(texts))
    ]
    assert PieceCounter(*vocabulary).count_texts(pa.array(texts)).tolist() == expected


def test_tie_breaking_prefers_longest_final_piece_over_fewer_tokens():
    scores = {"a": -1.0, "b": -1.0, "cd": -1.0, "abc": -2.0, "d": -1.0, "c": -9.0}
    assert PieceCounter(scores, False, False).count("abcd") == 3


def test_counts_match_sentencepiece_in_unigram_mode(sample_docs, tmp_path):
    proto = pytest.importorskip("sentencepiece.sentencepiece_model_pb2")
    processor = sentencepiece.SentencePieceProcessor(
        model_file=get_tokenizer_path(queries.PIECE_VOCABULARY)
    )
    model = proto.ModelProto.FromString(processor.serialized_model_proto())
    model.trainer_spec.model_type = proto.TrainerSpec.UNIGRAM
    # Clamp scores: SentencePiece sums in float32, where the model's -1e9 whitespace score would swamp all others.
    for piece in model.pieces:
        piece.score = max(piece.score, -40_000)
    (path := tmp_path / "unigram.model").write_bytes(model.SerializeToString())
    texts = [text for _, text in sample_docs]
    counts = PieceCounter(*UnigramVocabulary.from_sentencepiece(str(path))).count_texts(
        pa.array(texts)
    )
    assert counts.tolist() == list(
        map(
            len,
            sentencepiece.SentencePieceProcessor(model_file=str(path)).encode(texts),
        )
    )


def test_handles_edge_case_rows_and_long_texts(spark, vocabulary):
    rows = with_edge_case_rows(
        [random_text(1, 50), random_text(2, 60_000), "x" * 30_000]
    )
    assert_same_rows(
        count_tokens(documents(spark, rows), vocabulary),
        reference_token_counts(vocabulary, rows),
    )
    assert count_tokens(documents(spark, []), vocabulary).isEmpty()


def test_loads_unigram_model_from_tokenizer_json(tmp_path):
    reference_tokenizer(UnigramVocabulary({"a": -1.0, "aa": -1.5}, False)).save(
        str(tmp_path / "model.json")
    )
    loaded = UnigramVocabulary.from_tokenizer_json(
        str(tmp_path / "model.json"), add_prefix=False
    )
    assert PieceCounter(*loaded).count("aaazz") == 3


def test_query_matches_reference(spark, sample_dir, sample_docs, vocabulary):
    assert_same_rows(
        queries.token_counts(spark, sample_dir),
        reference_token_counts(vocabulary, sample_docs),
    )
