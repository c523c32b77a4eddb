"""Queries that run each operator with its production settings over a full table in a data directory."""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    crc32,
    floor,
    forall,
    get,
    isnotnull,
    lit,
    posexplode,
    sha2,
    size,
    sort_array,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    when,
)

from tableferry.execution import new_scratch_path, stage
from tableferry.llm import byte_bpe
from tableferry.llm.conversation_repair import build_repair_report, repair_segments
from tableferry.llm.decontamination import detect_contamination
from tableferry.llm.language_id import fit_profiles, identify_languages
from tableferry.llm.line_dedup import dedup_lines
from tableferry.llm.mixing import assign_cyclic_weights, plan_mix
from tableferry.llm.near_dedup import find_near_duplicates
from tableferry.llm.substring_dedup import dedup_substrings
from tableferry.llm.tables import read_corpus_table
from tableferry.llm.token_counts import UnigramVocabulary, count_tokens
from tableferry.llm.token_files import read_token_files, write_token_files
from tableferry.llm.top_k import quantize, top_k_join
from tableferry.llm.url_filter import ALLOW, BLOCK, filter_urls, create_rules_df
from tableferry.llm.whitening import fit_whitening, identity_error, whiten
from tableferry.llm.words import get_tokenizer_path

PIECE_VOCABULARY = "piece_bpe_32k.model"
BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
WORD_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
URL_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)
SOURCE_WEIGHTS = (5, 2, 1)


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the unigram tokens in each document."""
    vocabulary = UnigramVocabulary.from_sentencepiece(
        get_tokenizer_path(PIECE_VOCABULARY, tokenizer_dir)
    )
    return count_tokens(read_corpus_table(spark, data_dir, "documents"), vocabulary)


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return digests of its token ids and decoded bytes."""
    tokenizer = byte_bpe.load_tokenizer(
        get_tokenizer_path(BYTE_VOCABULARY, tokenizer_dir)
    )
    return byte_bpe.encode(
        read_corpus_table(spark, data_dir, "documents"), tokenizer, round_trip=True
    ).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded_bytes", 256).alias("decoded_sha256"),
    )


def token_file_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write documents to compressed token files, read them back, and return each document's offset and checksum."""
    output_dir = new_scratch_path(spark, "tokens")
    docs = read_corpus_table(spark, data_dir, "documents")
    write_token_files(
        docs,
        output_dir,
        get_tokenizer_path(WORD_VOCABULARY, tokenizer_dir),
        END_OF_DOCUMENT_ID,
    )
    tokens_df = read_token_files(spark, output_dir, packed=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents is held out of training, to measure accuracy."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)
    predictions = identify_languages(docs, fit_profiles(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the three-line windows that occur earlier in the corpus."""
    return dedup_lines(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_lines",
        "n_removed",
        size("spans").cast("bigint").alias("n_spans"),
        "text",
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using three-word shingles and a similarity threshold of 0.85."""
    return find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.85
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 10-gram overlap with benchmark items, and a digest of the matched item ids."""
    overlap_df = detect_contamination(
        *(
            read_corpus_table(spark, data_dir, name)
            for name in ("documents", "benchmark")
        )
    )
    item_ids = sort_array(col("item_ids").cast("array<string>"))
    n_items = size(item_ids).cast("bigint")
    digest = sha2(array_join(item_ids, ","), 256)
    return overlap_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        n_items.alias("n_items"),
        digest.alias("items_sha256"),
        "contaminated",
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, based on its own URL or the URLs of its aliases."""
    return filter_urls(
        read_corpus_table(spark, data_dir, "pages"), create_rules_df(spark, URL_RULES)
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents, and return byte counts and a digest of the retained text."""
    n_spans = size("spans").cast("bigint")
    digest = sha2("kept", 256)
    return dedup_substrings(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans.alias("n_spans"),
        digest.alias("kept_sha256"),
    )


def top_k_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours of every twentieth embedding, ranked by inner product after quantization."""
    vectors = quantize(read_corpus_table(spark, data_dir, "embeddings"), scale=64)
    return top_k_join(vectors.where(col("vec_id") % 20 == 0), vectors, k=20)


def embedding_whitening(
    spark: SparkSession,
    data_dir: str,
    components: int = 32,
    scale: int = 64,
    zero_point: int = 1_000_000,
) -> DataFrame:
    """Quantize embeddings to `floor(scale * value) + zero_point` and whiten them, one row per vector and component.

    Besides `whitened` and the explained variance ratio `explained`, each row has columns for auditing the fit: the
    vector count `n`, the exact squared distance between `n` times the vector and the sum of all vectors as `deviation`
    (null on bigint overflow), and the `identity_error` of the output. Vectors that do not fit in bigints are excluded.
    """

    def quantize_element(element: Column) -> Column:
        scaled = element.cast("double") * scale
        return when(F.abs(scaled) < 2.0**63, try_add(floor(scaled), lit(zero_point)))

    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = stage(
        embeddings.select(
            "vec_id", transform("embedding", quantize_element).alias("embedding")
        )
    )
    model = fit_whitening(vectors, components)
    dimensions = len(model.centre)
    valid_df = vectors.where(
        (size("embedding") == dimensions) & forall("embedding", isnotnull)
    )
    deviation_df = valid_df.withColumn(
        "deviation", _sum_squared_deviations(valid_df, model.count)
    )
    return (
        whiten(deviation_df, model, keep=("vec_id", "deviation"))
        .select("*", posexplode("whitened"))
        .select(
            "vec_id",
            (col("pos") + 1).alias("component"),
            lit(model.count).cast("bigint").alias("n"),
            "deviation",
            col("col").alias("whitened"),
            get(lit(model.explained), "pos").alias("explained"),
            lit(identity_error(whiten(vectors, model), model)).alias("identity_error"),
        )
    )


def conversation_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each conversation's errors, the minimum-cost edits that repair it, and a digest of the result."""
    return build_repair_report(
        repair_segments(read_corpus_table(spark, data_dir, "conversations"))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the words to take from each document for a corpus-sized mix, cycling through source weights 5, 2, 1."""
    docs = read_corpus_table(spark, data_dir, "documents")
    plan = plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "rate"
    )


def _sum_squared_deviations(vectors: DataFrame, count: int) -> Column:
    """Return the sum of `(count * element - total) ** 2` over the dimensions of each vector.

    Each per-dimension total is split into `count * quotient + remainder` to keep intermediate values small.
    """
    elements = vectors.select(posexplode("embedding"))
    totals = sorted(
        elements.groupBy("pos").agg(F.sum(col("col").cast("decimal(28,0)"))).collect()
    )
    divmods = [divmod(int(total), count) for _, total in totals]
    quotients, remainders = (
        lit(np.array([pair[i] for pair in divmods], np.int64)) for i in range(2)
    )

    def compute_deviation(element: Column, index: Column) -> Column:
        return try_subtract(
            try_multiply(try_subtract(element, quotients[index]), lit(count)),
            remainders[index],
        )

    deviations = transform("embedding", compute_deviation)
    zero = lit(0).cast("bigint")
    return aggregate(deviations, zero, lambda acc, x: try_add(acc, try_multiply(x, x)))
