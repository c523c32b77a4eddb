"""Surrogate keys for texts with non-unique `doc_id`s, for operators that find spans in one pass and cut in another."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, sha2, struct

from tableferry.execution import stage
from tableferry.llm.joins import join_skewed, unique_column_name
from tableferry.operators.numbering import assign_ids


class TextsWithIds(NamedTuple):
    """Rows with a numeric text id. Ignoring its lowest `variant_bits` bits, the id sorts exactly like `doc_id`."""

    rows: DataFrame
    variant_bits: int


def with_text_ids(docs: DataFrame, id_col: str) -> TextsWithIds:
    """Add a numeric `id_col` that rows share only if they have the same `doc_id` and text. It is null if `doc_id` is.

    The text id equals `doc_id` unless there are duplicate ids, which is checked without reading any text. In that
    case, distinct texts with the same `doc_id` are numbered in SHA-256 order.
    """
    docs_with_id = docs.where(isnotnull("doc_id"))
    if docs_with_id.groupBy("doc_id").count().where(col("count") > 1).isEmpty():
        return TextsWithIds(docs.withColumn(id_col, col("doc_id").cast("bigint")), 0)

    digest = sha2(coalesce("text", lit("")), 256).alias("digest")
    texts = stage(
        assign_ids(
            docs_with_id.select("doc_id", digest).distinct(),
            ["doc_id", "digest"],
            "number",
        )
    )
    doc_stats = stage(
        texts.groupBy("doc_id").agg(
            F.min("number").alias("first"), count("*").alias("variants")
        )
    )
    variant_bits = (doc_stats.agg(F.max("variants")).first()[0] - 1).bit_length()
    join_key = unique_column_name(docs, f"{id_col}_key")
    text_id = col("first") * 2**variant_bits + col("number") - col("first")
    id_lookup = stage(
        join_skewed(texts, doc_stats, "doc_id")
        .select(struct("doc_id", "digest"), text_id)
        .toDF(join_key, id_col)
    )
    joined = join_skewed(
        docs.withColumn(join_key, struct("doc_id", digest)), id_lookup, join_key, "left"
    )
    return TextsWithIds(stage(joined.drop(join_key)), variant_bits)
