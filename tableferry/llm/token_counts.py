"""Count the tokens a unigram tokenizer would produce for each text, without materializing them."""

import heapq
import json
import math
import re
from collections.abc import Iterable, Mapping, Sequence
from operator import itemgetter
from pathlib import Path
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from tableferry.llm.batches import (
    WorkerSingleton,
    flatten_bytes,
    map_texts,
    lengths_to_offsets,
)
from tableferry.llm.words import RaggedArray, WordCache

SPACE_MARK = "\u2581"
# The tokenizers score an out-of-vocabulary character this far below the lowest-scoring piece.
UNKNOWN_PENALTY = 10.0


class UnigramVocabulary(NamedTuple):
    """Vocabulary pieces and their scores. Spaces are encoded as `SPACE_MARK`; no other normalization is applied.

    With `byte_fallback`, an unknown character counts as one token per byte; otherwise a run of unknown characters
    counts as one token. With `add_prefix`, a space is prepended to non-empty text.
    """

    scores: Mapping[str, float]
    byte_fallback: bool = True
    add_prefix: bool = True

    @classmethod
    def from_sentencepiece(cls, path: str) -> "UnigramVocabulary":
        """Load the non-special pieces and scores from a SentencePiece model, regardless of its model type."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        piece_ids = range(model.vocab_size())
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        scores = {
            model.id_to_piece(i): model.get_score(i)
            for i in piece_ids
            if not any(check(i) for check in special_checks)
        }
        return cls(
            scores,
            any(map(model.is_byte, piece_ids)),
            model.normalize("a").startswith(SPACE_MARK),
        )

    @classmethod
    def from_tokenizer_json(
        cls, path: str, add_prefix: bool = True
    ) -> "UnigramVocabulary":
        """Load the pieces and scores from a unigram model saved by the `tokenizers` library."""
        model = json.loads(Path(path).read_text(encoding="utf-8"))["model"]
        return cls(dict(model["vocab"]), model.get("byte_fallback", False), add_prefix)


def count_tokens(
    docs: DataFrame,
    vocabulary: UnigramVocabulary,
    keep_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return `keep_cols` and `n_tokens`, the number of tokens in the highest-scoring segmentation of each text.

    Ties are broken by the longest last piece, then the longest piece before it, and so on. This matches the unigram
    models in SentencePiece and `tokenizers`. Null or empty text has zero tokens.
    """
    counter = WorkerSingleton(
        docs.sparkSession, PieceCounter, dict(vocabulary.scores), *vocabulary[1:]
    )
    return map_texts(
        docs,
        lambda texts: [pa.array(counter.get().count_texts(texts))],
        "n_tokens bigint",
        keep_cols,
    )


class PieceCounter:
    """Viterbi search that tracks the best score and token count at each position, without storing backpointers."""

    def __init__(
        self, scores: Mapping[str, float], byte_fallback: bool, add_prefix: bool
    ):
        self._scores = scores
        self._byte_fallback = byte_fallback
        self._add_prefix = add_prefix
        self._unknown_score = min(scores.values(), default=0.0) - UNKNOWN_PENALTY
        self._letters = frozenset(piece for piece in scores if len(piece) == 1)
        self._matcher = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._matcher.add_word(piece, (len(piece), score, True))
        self._matcher.make_automaton()
        # Words can be segmented independently if no piece or run of unknown characters crosses a word boundary.
        crosses_word_boundary = re.compile(f"[^{SPACE_MARK}]{SPACE_MARK}").search
        self._by_word = SPACE_MARK in scores and not any(
            map(crosses_word_boundary, scores)
        )
        self._cache = WordCache()

    def count_texts(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        texts = pc.replace_substring(texts.cast(pa.string()), SPACE_MARK, " ")
        if self._add_prefix:
            texts = pc.binary_join_element_wise(
                pc.if_else(pc.equal(texts, ""), "", " "), texts, ""
            )
        data, offsets = flatten_bytes(texts)
        is_space = data == ord(" ")
        word_boundaries = (
            np.flatnonzero(is_space[1:] & ~is_space[:-1] & self._by_word) + 1
        )
        token_counts, first_word_idx = self._cache.look_up(
            data, offsets, word_boundaries, self._count_words
        )
        return np.diff(lengths_to_offsets(token_counts)[first_word_idx])

    def count(self, text: str) -> int:
        """Return the token count of a single text, without adding a prefix space."""
        text = text.replace(" ", SPACE_MARK)
        best_scores = [0.0] + [-math.inf] * len(text)
        token_counts = [0] * len(best_scores)
        ends_with_unknown = [False] * len(best_scores)
        for last_idx, (length, score, is_known) in self._steps(text):
            end = last_idx + 1
            start = end - length
            candidate_score = best_scores[start] + score
            if candidate_score > best_scores[end]:
                best_scores[end] = candidate_score
                if is_known:
                    token_counts[end] = token_counts[start] + 1
                else:
                    added_tokens = (
                        len(text[last_idx].encode())
                        if self._byte_fallback
                        else not ends_with_unknown[start]
                    )
                    token_counts[end], ends_with_unknown[end] = (
                        token_counts[start] + added_tokens,
                        True,
                    )
        return token_counts[-1]

    def _count_words(self, words: list[str]) -> RaggedArray:
        return np.fromiter(map(self.count, words), np.int32), np.arange(len(words) + 1)

    def _steps(self, text: str) -> Iterable[tuple[int, tuple[int, float, bool]]]:
        """Return all matches ordered by end position, longest first, so that a strict comparison breaks ties."""
        matches = self._matcher.iter(text) if self._scores else ()
        if self._letters.issuperset(text):
            return matches
        unknown_entry = (1, self._unknown_score, False)
        unknown_matches = (
            (i, unknown_entry)
            for i, char in enumerate(text)
            if char not in self._letters
        )
        return heapq.merge(matches, unknown_matches, key=itemgetter(0))
