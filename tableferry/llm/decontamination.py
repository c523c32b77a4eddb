"""Detect benchmark passages in documents with a prefix-filtered set similarity join, using only DataFrame operations.

Each window of a benchmark item is a set of shingles, ordered by ascending corpus frequency. A document span that
contains enough of the set must contain one of its first few shingles (the prefix), so only those are joined. A matched
shingle determines where the window would start; if the window fits in the document there, the words are compared.

The corpus is scanned twice: once to count shingle frequencies and once to match the prefixes.
"""

from collections.abc import Sequence
from decimal import Decimal
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    asc_nulls_first,
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    md5,
    posexplode,
    posexplode_outer,
    row_number,
    sequence,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    translate,
    unhex,
    when,
    xxhash64,
)

from tableferry.execution import broadcast_if_small, stage
from tableferry.llm.joins import join_skewed, unique_column_name
from tableferry.llm.spans import total_span_length, merge_spans, spans_or_empty

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
# A word is a run of ASCII letters, ASCII digits and non-ASCII characters.
SEPARATORS = "".join(char for char in map(chr, range(128)) if not char.isalnum())

_BITMAP_SLOT_BITS = 20


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    containment: float = 1.0,
) -> DataFrame:
    """Return `doc_id`, `n_words`, matched word `spans`, `n_hit`, sorted `item_ids` and `contaminated` for each row.

    `benchmark` has `item_id` and `text`. A window is `window_words` consecutive words of an item, or all the words of
    a shorter item, with A to Z lowercased. It matches any document span of the same length that has at least the
    `containment` fraction of its shingles at the same positions; 1 requires identical words. Every word in a match
    counts as a hit. Texts that are null or have no words never match, duplicate items count once, and an item with a
    null id produces hits but is not listed. Each document is evaluated on its own text, even if its id is null or
    duplicated.
    """
    windows = _build_benchmark_windows(benchmark, window_words)
    word_counts, matches = _find_window_matches(
        docs, windows, window_words, containment
    )
    window_items = windows.select("window_id", "item_id")
    items = join_skewed(
        matches.select("doc_id", "window_id").distinct(), window_items, "window_id"
    )
    items = items.groupBy("doc_id").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    spans = spans_or_empty(col("spans"))
    return (
        word_counts.join(merge_spans(matches), "doc_id", "left")
        .join(items, "doc_id", "left")
        .select(
            "doc_id.doc_id",
            "n_words",
            spans.alias("spans"),
            total_span_length(spans).alias("n_hit"),
            coalesce("item_ids", array()).alias("item_ids"),
            isnotnull("spans").alias("contaminated"),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    containment: float = 1.0,
) -> DataFrame:
    """Return the rows that `detect_contamination` does not flag, with all their columns."""
    _, matches = _find_window_matches(
        docs,
        _build_benchmark_windows(benchmark, window_words),
        window_words,
        containment,
    )
    key_col = unique_column_name(docs, "contaminated")
    contaminated_keys = broadcast_if_small(
        matches.select(col("doc_id").alias(key_col)).distinct()
    )
    return docs.join(contaminated_keys, _row_fingerprint() == col(key_col), "left_anti")


def _row_fingerprint() -> Column:
    """Build the join key that replaces `doc_id` in this module. It works even when ids are null or duplicated."""
    return struct("doc_id", xxhash64("text").alias("digest")).alias("doc_id")


def _split_words(text_col: str) -> Column:
    from_chars = ascii_uppercase + SEPARATORS
    to_chars = ascii_lowercase + " " * len(SEPARATORS)
    return array_remove(
        split(translate(coalesce(text_col, lit("")), from_chars, to_chars), " "), ""
    )


def _shingle_hash(words_col: str, start_col: str, size: int) -> Column:
    """Hash up to `size` words, starting at the position in `start_col`."""
    return xxhash64(
        *(get(words_col, col(start_col) + offset) for offset in range(size))
    )


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    items = benchmark.select("item_id", _split_words("text").alias("words"))
    positions = items.select("*", posexplode("words").alias("place", "word"))
    starts = positions.where(
        (col("place") == 0) | (col("place") + window_words <= F.size("words"))
    )
    window = F.slice("words", col("place") + 1, window_words)
    window_id = unhex(md5(array_join(window, " ")))
    return stage(
        starts.select(
            "item_id", window.alias("window"), window_id.alias("window_id")
        ).distinct()
    )


def _find_window_matches(
    docs: DataFrame, windows: DataFrame, window_words: int, containment: float
) -> tuple[DataFrame, DataFrame]:
    """Return `(doc_id, n_words)` per row, and matches `(doc_id, start, end, window_id)` in zero-based word offsets."""
    length = F.size("window")
    n_shingles = greatest(length - SHINGLE_WORDS + 1, lit(1))
    min_overlap = ceil(n_shingles * lit(Decimal(str(containment))))
    shingles = (
        windows.drop("item_id")
        .distinct()
        .withColumn("offset", explode(sequence(lit(0), n_shingles - 1)))
    )
    shingles = stage(
        shingles.withColumn("shingle", _shingle_hash("window", "offset", SHINGLE_WORDS))
    )
    sizes = windows.select(collect_set(least(length, lit(SHINGLE_WORDS)))).first()[
        0
    ] or [SHINGLE_WORDS]

    frequencies = _prefilter_shingles(docs, sizes, shingles).groupBy("shingle").count()
    rarest_first = Window.partitionBy("window_id").orderBy(
        asc_nulls_first("count"), "shingle", "offset"
    )
    ranked = shingles.join(stage(frequencies), "shingle", "left").withColumn(
        "rank", row_number().over(rarest_first)
    )
    prefixes = stage(
        ranked.where(col("rank") <= n_shingles - min_overlap + 1).drop("count", "rank")
    )

    # Each probe row keeps only the words that a window containing its shingle could cover.
    context_start = greatest(col("place") - window_words + 1, lit(0))
    context = when(
        isnotnull("shingle"), F.slice("words", context_start + 1, 2 * window_words - 1)
    )
    probe_cols = {
        "n_words": F.size("words").cast("bigint"),
        "first": context_start,
        "context": context,
    }
    probes = stage(
        _prefilter_shingles(docs, sizes, prefixes).withColumns(probe_cols).drop("words")
    )
    start = col("place") - col("offset")
    candidates = join_skewed(probes.where(isnotnull("shingle")), prefixes, "shingle")
    doc_span = F.slice("context", start - col("first") + 1, length)
    in_bounds = (start >= 0) & (start + length <= col("n_words"))
    verified = candidates.where(
        when(
            in_bounds,
            _count_aligned_shingles(doc_span, col("window"), n_shingles) >= min_overlap,
        )
    )
    matches = stage(
        verified.select(
            "doc_id", start.alias("start"), (start + length).alias("end"), "window_id"
        )
    )
    return probes.where("is_head").select("doc_id", "n_words"), matches


def _prefilter_shingles(
    docs: DataFrame, sizes: Sequence[int], targets: DataFrame
) -> DataFrame:
    """Return every position (`place`) in `words` whose `shingle` is in `targets`, plus a few false positives.

    The filter is a bitmap of the target hashes. It has at most 2**20 rows regardless of benchmark size, so it is
    always broadcast and the corpus words are never shuffled. Each document also gets exactly one `is_head` row, whose
    `shingle` is null unless it passes the filter, so that its words can be counted in the same pass.
    """
    slot = shiftrightunsigned("shingle", 64 - _BITMAP_SLOT_BITS)
    bit = expr("shiftleft(1L, int(shingle & 63))")
    bitmap = targets.groupBy(slot.alias("slot")).agg(bit_or(bit).alias("bits"))
    tokenized = docs.select(_row_fingerprint(), _split_words("text").alias("words"))
    # Use posexplode_outer so that Spark does not evaluate each array a second time just to check whether it is empty.
    positions = tokenized.select("*", posexplode_outer("words").alias("place", "word"))
    hashes = array(*(_shingle_hash("words", "place", size) for size in sizes))
    shingles = positions.select(
        "*", posexplode_outer(hashes).alias("size_no", "shingle")
    )
    in_bitmap = bit.bitwiseAND(col("bits")) != 0
    is_head = (coalesce("place", lit(0)) == 0) & (col("size_no") == 0)
    filtered = shingles.join(broadcast(bitmap), slot == col("slot"), "left").where(
        in_bitmap | is_head
    )
    shingle = when(in_bitmap, col("shingle"))
    return filtered.select(
        "doc_id", "words", "place", shingle.alias("shingle"), is_head.alias("is_head")
    )


def _count_aligned_shingles(
    doc_span: Column, window: Column, n_shingles: Column
) -> Column:
    def matches_at(position: Column) -> Column:
        return F.slice(doc_span, position, SHINGLE_WORDS) == F.slice(
            window, position, SHINGLE_WORDS
        )

    return when(doc_span == window, n_shingles).otherwise(
        F.size(F.filter(sequence(lit(1), n_shingles), matches_at))
    )
