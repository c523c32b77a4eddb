"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists a text's most frequent n-grams in rank order. A document is assigned the language whose profile has the
smallest out-of-place distance to its own. N-grams are 1 to 4 bytes of a lowercased, space-padded word, so each fits in
a 32-bit integer. Frequency ties are broken by byte order.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    isnotnull,
    make_valid_utf8,
    row_number,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)

from tableferry.execution import stage
from tableferry.llm.batches import (
    WorkerSingleton,
    flatten_bytes,
    map_texts,
    lengths_to_offsets,
    find_run_starts,
    slice_batches,
)
from tableferry.llm.joins import join_skewed, unique_column_name
from tableferry.specs import quoted

UNDETERMINED = "und"
LANGUAGE_PROFILE_SIZE = 2000
DOCUMENT_PROFILE_SIZE = 400
TRAINING_DOCS_PER_LANGUAGE = 1000
MIN_SCORE = 0.3
# All profiles are sent to every worker. At the default profile size, this limit allows 2,000 languages.
MAX_PROFILE_ENTRIES = 4_000_000

Profiles = Mapping[str, Sequence[int]]

_MAX_NGRAM_LENGTH = 4
_SPACE = ord(" ")
# Small enough to fit in the CPU cache, and to pack a row index and a count into 32 bits of a sort key.
_SLICE_BYTES = 64 << 10
_BYTES_PER_COUNT = 1 << 20


def fit_profiles(
    labeled_df: DataFrame,
    size: int = LANGUAGE_PROFILE_SIZE,
    docs_per_language: int | None = TRAINING_DOCS_PER_LANGUAGE,
) -> Profiles:
    """Return the `size` most frequent n-grams of each `lang`, given rows with `doc_id`, `text` and `lang`.

    Each language is trained on the `docs_per_language` documents with the lowest ID hashes, or on all documents if
    that is None. Unlabeled rows are ignored, and a language whose texts contain no letters gets no profile.

    Raises:
        ValueError: The profiles could exceed `MAX_PROFILE_ENTRIES`, e.g. when `lang` does not hold language labels.
    """
    rows = labeled_df.where(isnotnull("lang") & isnotnull("text"))
    sample_key = shiftrightunsigned(xxhash64("doc_id"), 11) / 2**53
    rows = rows.select(
        "lang", make_valid_utf8("text").alias("text"), sample_key.alias("draw")
    )
    if docs_per_language is not None:
        rows = _sample_per_language(rows, docs_per_language)

    counts = rows.select("lang", "text").mapInArrow(
        _count_ngrams_by_language, "lang string, gram bigint, n bigint"
    )
    totals = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("n"), "gram"))
    ranked = totals.withColumn("rank", rank).where(col("rank") <= size)
    ngrams = sort_array(collect_list(struct("rank", "gram"))).getField("gram")
    max_languages = MAX_PROFILE_ENTRIES // size
    profiles = dict(ranked.groupBy("lang").agg(ngrams).take(max_languages + 1))
    if len(profiles) > max_languages:
        raise ValueError(
            f"more than {max_languages} languages do not fit into profiles of size {size}"
        )
    return profiles


def identify_languages(
    docs: DataFrame,
    profiles: Profiles,
    size: int = DOCUMENT_PROFILE_SIZE,
    keep: Sequence[str] = ("doc_id",),
    names: tuple[str, str] = ("lang_pred", "score"),
) -> DataFrame:
    """Return the `keep` columns with each text's predicted language and score, based on its top `size` n-grams.

    The score is 1 minus the normalized out-of-place distance: 1 if every n-gram has the same rank as in the language
    profile, 0 if the profile contains none of them. Ties go to the language that sorts first. A text that is null or
    has no letters is labeled `und` with score 0, as is every text if there are no profiles.
    """
    classifier = WorkerSingleton(
        docs.sparkSession, RankClassifier, dict(profiles), size
    )
    schema = f"{names[0]} string, {names[1]} double"
    return map_texts(
        docs, lambda texts: classifier.get().classify(texts), schema, keep, _SLICE_BYTES
    )


def filter_by_language(
    docs: DataFrame,
    profiles: Profiles,
    wanted: Sequence[str] | None = None,
    min_score: float = MIN_SCORE,
    fill: str | None = None,
) -> DataFrame:
    """Keep rows whose predicted language is in `wanted` (default: any known language) and scores at least `min_score`.

    All input columns are preserved. If `fill` names a column, its nulls are filled with the predicted language.
    """
    lang_col = unique_column_name(docs, "lang_pred")
    score_col = unique_column_name(docs, "score")
    predictions = identify_languages(
        docs, profiles, keep=docs.columns, names=(lang_col, score_col)
    )
    is_wanted = (
        col(lang_col) != UNDETERMINED
        if wanted is None
        else col(lang_col).isin(list(wanted))
    )
    filled = (
        predictions.withColumn(fill, coalesce(quoted(fill), lang_col))
        if fill
        else predictions
    )
    return filled.where(is_wanted & (col(score_col) >= min_score)).drop(
        lang_col, score_col
    )


class RankClassifier:
    """Language classifier that stores profiles as sorted arrays for vectorized n-gram lookups across many texts."""

    def __init__(self, profiles: Profiles, size: int):
        self._size = size
        self._labels = pa.array([*sorted(profiles), UNDETERMINED])
        self._penalty = max([size, *map(len, profiles.values())])
        ranked_ngrams = [
            np.array(profiles[language], np.uint32) for language in sorted(profiles)
        ]
        # No n-gram has all bits set, so this sentinel keeps every binary search result in bounds.
        self._grams = np.unique(
            np.concatenate([*ranked_ngrams, np.array([0xFFFFFFFF], np.uint32)])
        )
        self._places = [
            np.searchsorted(self._grams, ngrams) for ngrams in ranked_ngrams
        ]

    def classify(self, texts: pa.Array) -> list[pa.Array]:
        """Return the nearest language and its score for each text."""
        rows, ngrams, ranks = self._profiles_of(texts)
        indices = np.searchsorted(self._grams, ngrams)
        indices[self._grams[indices] != ngrams] = len(self._grams) - 1
        max_distance = self._penalty * np.maximum(
            np.bincount(rows, minlength=len(texts)), 1
        )
        distances = [
            np.bincount(rows, self._out_of_place(profile, indices, ranks), len(texts))
            for profile in self._places
        ]
        distances.append(max_distance)
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        nearest = np.where(has_letter, np.argmin(distances, axis=0), len(self._places))
        return [
            self._labels.take(nearest),
            pa.array(has_letter * (1 - np.min(distances, axis=0) / max_distance)),
        ]

    def _profiles_of(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row index, n-gram and rank of every entry in the texts' profiles."""
        rows, ngrams, counts = _count_ngrams(texts, np.arange(len(texts)))
        max_count = int(counts.max(initial=0))
        sorted_keys = np.sort(
            (rows * max_count + max_count - counts).astype(np.uint64) << 32 | ngrams
        )
        ranks = np.arange(len(rows)) - lengths_to_offsets(np.bincount(rows))[rows]
        in_top_k = ranks < self._size
        return rows[in_top_k], sorted_keys[in_top_k].astype(np.uint32), ranks[in_top_k]

    def _out_of_place(
        self, profile_indices: np.ndarray, places: np.ndarray, ranks: np.ndarray
    ) -> np.ndarray:
        expected_ranks = np.full(len(self._grams), 2 * self._penalty, np.int32)
        expected_ranks[profile_indices] = np.arange(len(profile_indices))
        return np.minimum(np.abs(expected_ranks[places] - ranks), self._penalty)


def _sample_per_language(rows: DataFrame, sample_size: int) -> DataFrame:
    """Return the `sample_size` rows with the lowest `draw` per language.

    `draw` is uniform on [0, 1), so only a small prefiltered set of candidates needs to be ranked.
    """

    def filter_by_cutoff(cutoff: Column, source_df: DataFrame) -> DataFrame:
        cutoffs = stage(source_df.groupBy("lang").agg(cutoff.alias("cutoff")))
        return join_skewed(rows, cutoffs, "lang").where(col("draw") <= col("cutoff"))

    candidates = filter_by_cutoff(
        F.min("draw") + (2 * sample_size + 50) / count("*"), rows
    )
    ranked = candidates.withColumn(
        "turn", row_number().over(Window.partitionBy("lang").orderBy("draw"))
    )
    return filter_by_cutoff(F.max("draw"), ranked.where(col("turn") <= sample_size))


def _count_ngrams_by_language(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text", 8 * _SLICE_BYTES):
        labels = batch["lang"].dictionary_encode()
        lang_ids, ngrams, counts = _count_ngrams(
            batch["text"], labels.indices.to_numpy()
        )
        yield pa.record_batch(
            {
                "lang": labels.dictionary.take(lang_ids),
                "gram": ngrams.astype(np.int64),
                "n": counts,
            }
        )


def _count_ngrams(
    texts: pa.Array, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count n-grams per group of texts and return the group IDs, n-grams and counts, sorted by group."""
    words = pc.replace_substring_regex(
        pc.utf8_lower(texts.cast(pa.string())), r"[^\pL\pM ]+", " "
    )
    data, offsets = flatten_bytes(pc.binary_join_element_wise("", words, "", " "))
    padded = np.append(data, np.full(_MAX_NGRAM_LENGTH, _SPACE, np.uint8))
    chunks = (
        offsets.clip(start, start + _BYTES_PER_COUNT)
        for start in range(0, len(data), _BYTES_PER_COUNT)
    )
    keys, counts = reduce(
        _merge_counts,
        (_count_ngram_keys(padded, bounds, group_ids) for bounds in chunks),
    )
    return (keys >> 32).astype(np.int64), keys & 0xFFFFFFFF, counts


def _count_ngram_keys(
    data: np.ndarray, bounds: np.ndarray, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Count the n-grams that start within `bounds`, keyed by group ID (high 32 bits) and n-gram (low 32 bits)."""
    size, data = (
        bounds[-1] - bounds[0],
        data[bounds[0] : bounds[-1] + _MAX_NGRAM_LENGTH],
    )
    first, second, third = (
        data[offset : offset + size] != _SPACE for offset in range(3)
    )
    key = np.repeat(group_ids.astype(np.uint64) << 32, np.diff(bounds))
    keys = []
    for offset, is_within_word in enumerate(
        [first, first | second, second, second & third]
    ):
        key |= data[offset : offset + size].astype(np.uint64) << 8 * (
            _MAX_NGRAM_LENGTH - 1 - offset
        )
        keys.append(key.compress(is_within_word))
    sorted_keys = np.concatenate(keys)
    sorted_keys.sort()
    run_starts = find_run_starts(sorted_keys)
    return sorted_keys[run_starts], np.diff(run_starts, append=len(sorted_keys))


def _merge_counts(
    *parts: tuple[np.ndarray, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = map(np.concatenate, zip(*parts, strict=True))
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    return unique_keys, np.bincount(inverse, counts).astype(np.int64)
