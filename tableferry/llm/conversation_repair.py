"""Repair conversations so that each is an optional system turn followed by user/assistant turn pairs.

Turns are rows `(conv_id, turn, role, text)`, ordered by `turn` (nulls first), then by role and text. Each turn is
flagged with at most one issue, the first that applies:

- `blank`: its text is null or only ASCII whitespace;
- `duplicate`: an earlier turn in the conversation has the same role and text;
- `truncated`: its text, ignoring trailing whitespace, does not end in `.`, `!` or `?`.

Blank and duplicate turns are deleted. The rest are kept, relabeled or deleted, and empty turns are inserted, so as to
minimize the edit cost (see `transfers`). Roles are identified by their first character; a null role is never valid.
Rows with a null `conv_id` form one conversation, a repeated row is a duplicate, and other columns are ignored.

A conversation within the size limit is a single segment, and its texts are shuffled once. A larger one is split into
segments, whose transfer matrices are multiplied in a tree reduction to find the state at each segment boundary. Each
segment is then repaired independently.
"""

import hashlib
import math
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from itertools import groupby, islice, pairwise
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    bool_or,
    char,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    floor,
    get,
    greatest,
    lag,
    lit,
    octet_length,
    posexplode,
    right,
    row_number,
    rpad,
    rtrim,
    sha2,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    udf,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema

from tableferry.execution import stage, with_computed
from tableferry.llm import transfers
from tableferry.llm.batches import (
    SLICE_BYTES,
    SLICE_ROWS,
    find_run_starts,
    slice_batches,
)
from tableferry.llm.joins import join_skewed, with_group_minimum
from tableferry.operators.numbering import assign_ids

# Maximum segment size, estimating each turn as the size of the conversation's longest turn plus `_TURN_BYTES`.
SEGMENT_BYTES = 4 << 20
FAN_IN = 256
COUNT_COLUMNS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

_TURN_BYTES = 1024
_SYMBOLS_PER_GRAMMAR = 1 << 17
_SEGMENT_KEY = ["conversation", "segment"]
_TURN_ORDER = ("turn", "role", "text")
_REPAIR_TYPE = pa.struct(
    {
        "cost": pa.int64(),
        "audit": pa.string(),
        "turns": pa.list_(pa.struct({"place": pa.int32(), "role": pa.string()})),
    }
)


def repair_segments(
    turns: DataFrame, segment_bytes: int = SEGMENT_BYTES, fan_in: int = FAN_IN
) -> DataFrame:
    """Repair every conversation. `segment_bytes` and `fan_in` control task size and do not affect the repairs.

    Returns:
        One row per `conv_id` and zero-based `segment`, or no rows for empty input. Each row has the `repaired` turns
        (`role`, `text` and the original `turn`), the `audit`, `is_whole` (true for a conversation's only segment) and
        the `COUNT_COLUMNS`. `gaps` counts skipped turn numbers and `illegal` counts invalid transitions between
        adjacent roles, both before the repair. `gaps` is null if it overflows a bigint.
    """
    # Wrap the id in a struct to make joins on it null-safe.
    conversation_key = struct("conv_id").alias("conversation")
    string_cols = (col(name).cast("string") for name in ("role", "text"))
    df = turns.select(conversation_key, col("turn").cast("bigint"), *string_cols)
    max_turn_bytes = F.max(octet_length(concat_ws("", "role", "text"))) + _TURN_BYTES
    capacity = greatest(floor(segment_bytes / max_turn_bytes), lit(1)).alias("capacity")
    oversized = stage(
        df.groupBy("conversation")
        .agg(count("*").alias("length"), capacity)
        .where("length > capacity")
    )
    if oversized.isEmpty():
        return _apply_repairs(_segment_small_conversations(df))
    small_segments = _segment_small_conversations(
        join_skewed(df, oversized, "conversation", "anti")
    )
    return _apply_repairs(small_segments).unionByName(
        _apply_repairs(
            _segment_large_conversations(
                join_skewed(df, oversized, "conversation"), fan_in
            )
        )
    )


def explode_repaired_turns(segments: DataFrame) -> DataFrame:
    """Explode the output of `repair_segments` into one row per turn. `segment` and `place` give the turn order."""
    exploded = segments.select(
        "conv_id", "segment", posexplode("repaired").alias("place", "repaired")
    )
    return exploded.select("conv_id", "segment", "place", "repaired.*")


def build_repair_report(
    segments: DataFrame, expected: DataFrame | None = None
) -> DataFrame:
    """Summarize `repair_segments` per conversation: `conv_id`, the `COUNT_COLUMNS`, `audit` and `repaired_sha256`.

    The digest covers the `role:text` lines. SHA-256 must be computed sequentially, so all segments of a large
    conversation are streamed through one task. A `conv_id` in `expected` that has no turns is reported as empty.
    """
    lines = transform(
        "repaired", lambda turn: concat(turn["role"], lit(":"), turn["text"])
    )
    transcript = array_join(lines, "\n").cast("binary").alias("script")
    summaries = segments.select(
        "conv_id", *COUNT_COLUMNS, "audit", transcript, "segment", "is_whole"
    )
    report = summaries.where("is_whole").select(
        *summaries.columns[:-3], sha2("script", 256).alias("repaired_sha256")
    )
    schema = to_arrow_schema(report.schema.toNullable())

    def merge_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment_rows = (
            row
            for batch in slice_batches(batches, "script", SLICE_BYTES)
            for row in batch.to_pylist()
        )
        reports = (
            _joined(conv_id, rows)
            for conv_id, rows in groupby(segment_rows, itemgetter("conv_id"))
        )
        while rows := list(islice(reports, SLICE_ROWS)):
            yield pa.RecordBatch.from_pylist(rows, schema)

    multi_segment = (
        summaries.where("NOT is_whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "segment")
    )
    report = report.union(
        multi_segment.mapInArrow(merge_segments, report.schema.toNullable())
    )
    if expected is None:
        return report
    defaults = _joined(None, []) | dict.fromkeys(COUNT_COLUMNS, lit(0).cast("bigint"))
    empty_report = struct(
        *(lit(defaults[name]).alias(name) for name in report.columns[1:])
    )
    keyed_report = report.select(
        struct("conv_id").alias("key"), struct(*report.columns[1:]).alias("report")
    )
    full_report = keyed_report.join(
        expected.select(struct("conv_id").alias("key")).distinct(), "key", "full"
    )
    return full_report.withColumn("report", coalesce("report", empty_report)).select(
        "key.conv_id", "report.*"
    )


def _segment_small_conversations(df: DataFrame) -> DataFrame:
    """Build one segment per conversation. These conversations are small enough to use window functions safely."""
    turn_window = Window.partitionBy("conversation").orderBy(*_TURN_ORDER)
    duplicate_window = Window.partitionBy("conversation", "role", "text").orderBy(
        "place"
    )
    numbered = _with_turn_features(df).withColumns(
        {
            "place": row_number().over(turn_window),
            "previous": lag(struct("turn", "initial")).over(turn_window),
        }
    )
    flagged = numbered.withColumns(
        {"is_repeat": row_number().over(duplicate_window) > 1, "is_last": lit(True)}
    )
    states = dict.fromkeys(("before", "after"), lit(transfers.CLOSED))
    segments = flagged.groupBy("conversation").agg(
        *_issue_aggregates(), _collect_turns()
    )
    return segments.withColumns(
        {"segment": lit(0).cast("bigint"), "is_whole": lit(True), **states}
    )


def _segment_large_conversations(df: DataFrame, fan_in: int) -> DataFrame:
    """Split conversations into segments of `capacity` turns, using a range sort and joins instead of windows."""
    # Identical rows are interchangeable, so the source partition id can spread them across range partitions.
    with_origin = df.withColumn("origin", spark_partition_id())
    numbered = assign_ids(
        with_origin, ["conversation", *_TURN_ORDER, "origin"], "place"
    )
    start_offsets = stage(
        numbered.groupBy("conversation").agg(F.min("place").alias("first"))
    )
    position = col("place") - col("first")
    segmented = join_skewed(numbered, start_offsets, "conversation").withColumns(
        {
            "segment": floor(position / col("capacity")),
            "is_last": position == col("length") - 1,
        }
    )

    content_hash = unhex(sha2(concat_ws(":", sha2("role", 256), lit(""), "text"), 256))
    features = stage(
        _with_turn_features(segmented)
        .withColumn("content", content_hash)
        .drop("role", "text")
    )
    duplicates = with_group_minimum(
        features, ["conversation", "content"], col("place"), "original"
    )
    repeat_flags = duplicates.select(
        "place", (col("place") > col("original")).alias("is_repeat")
    )
    previous = features.where("NOT is_last").select(
        col("place") + 1, struct("turn", "initial")
    )
    flagged = features.join(repeat_flags, "place", "left").join(
        previous.toDF("place", "previous"), "place", "left"
    )
    segments = stage(flagged.groupBy(*_SEGMENT_KEY).agg(*_issue_aggregates()))

    @arrow_udf("binary")
    def matrix_udf(symbols: pa.Array) -> pa.Array:
        return _solve_distinct(
            transfers.transfer_matrices, symbols.to_pylist(), len, pa.binary()
        )

    max_segments = segments.agg(F.max("segment")).first()[0] + 1
    states = _compute_boundary_states(
        segments.select(*_SEGMENT_KEY, matrix_udf("symbols").alias("matrix")),
        max_segments,
        fan_in,
    )
    texts = segmented.groupBy(*_SEGMENT_KEY).agg(_collect_turns())
    return texts.join(segments.join(states, _SEGMENT_KEY), _SEGMENT_KEY).withColumn(
        "is_whole", lit(False)
    )


def _compute_boundary_states(
    matrices: DataFrame, max_segments: int, fan_in: int
) -> DataFrame:
    """Compute the states `before` and `after` each segment, given at most `max_segments` per conversation."""
    if max_segments == 1:
        return matrices.select(
            *_SEGMENT_KEY,
            *(lit(transfers.CLOSED).alias(name) for name in ("before", "after")),
        )
    grouped = matrices.groupBy(
        "conversation", floor(col("segment") / fan_in).alias("bundle")
    )
    chains = stage(
        grouped.agg(_collect_ordered("segment", col("matrix"))).toDF(
            *_SEGMENT_KEY, "chain"
        )
    )
    product_udf = udf(transfers.chain_product, "binary", useArrow=True)
    states_udf = udf(
        transfers.chain_states, "array<struct<before: int, after: int>>", useArrow=True
    )
    parent_states = _compute_boundary_states(
        chains.withColumn("matrix", product_udf("chain")),
        math.ceil(max_segments / fan_in),
        fan_in,
    )
    child_states = chains.join(parent_states, _SEGMENT_KEY).select(
        *_SEGMENT_KEY, posexplode(states_udf("chain", "before", "after"))
    )
    return child_states.select(
        "conversation", (col("segment") * fan_in + col("pos")).alias("segment"), "col.*"
    )


def _apply_repairs(segments: DataFrame) -> DataFrame:
    """Compute minimum-cost edits from the symbols in Python and apply them to the texts, which stay in the JVM."""

    @arrow_udf(from_arrow_type(_REPAIR_TYPE))
    def repair_udf(symbols: pa.Array, before: pa.Array, after: pa.Array) -> pa.Array:
        runs = map(
            transfers.Run, symbols.to_pylist(), before.to_pylist(), after.to_pylist()
        )
        return _solve_distinct(
            transfers.repair_runs, runs, lambda run: len(run.symbols), _REPAIR_TYPE
        )

    def apply_edit(edit: Column) -> Column:
        turn = get("turns", edit["place"])
        role = coalesce(edit["role"], turn["role"])
        text = coalesce(turn["text"], lit(""))
        return struct(
            turn["turn"].alias("turn"), role.alias("role"), text.alias("text")
        )

    return segments.withColumn(
        "repair", repair_udf("symbols", "before", "after")
    ).select(
        "conversation.conv_id",
        "segment",
        "is_whole",
        *COUNT_COLUMNS[:-1],
        "repair.cost",
        "repair.audit",
        transform("repair.turns", apply_edit).alias("repaired"),
    )


def _with_turn_features(df: DataFrame) -> DataFrame:
    """Add `initial`, the role's first character, and `ending`, the text's last non-whitespace character, if any."""
    last_char = right(rtrim(coalesce("text", lit("")), lit(" \t\n\v\f\r")), lit(1))
    return with_computed(df, "ending", last_char).withColumn(
        "initial", rpad(coalesce("role", lit("")), 1, " ")
    )


def _issue_aggregates() -> list[Column]:
    """Return the aggregate expressions for a segment's issue counts and its encoded turns, `symbols`."""
    issue = (
        when(col("ending") == "", "blank")
        .when(col("is_repeat"), "duplicate")
        .when(~col("ending").isin(".", "!", "?"), "truncated")
    )
    status = when(issue.isNull(), transfers.SOUND).when(
        issue == "truncated", transfers.TRUNCATED
    )
    symbol = char(
        status.otherwise(transfers.WORTHLESS)
        + F.position("initial", lit(transfers.ROLE_INITIALS))
    )
    symbols = concat_ws(
        "",
        _collect_ordered("place", symbol),
        when(bool_or("is_last"), chr(transfers.END)),
    )
    gap_size = greatest(
        col("turn").cast("decimal(20,0)") - col("previous.turn") - 1, lit(0)
    )
    return [
        F.sum(gap_size).try_cast("bigint").alias("gaps"),
        *(
            count_if(issue == name).alias(name)
            for name in ("blank", "duplicate", "truncated")
        ),
        count_if(~concat("previous.initial", "initial").isin("su", "ua", "au")).alias(
            "illegal"
        ),
        symbols.cast("binary").alias("symbols"),
    ]


def _collect_turns() -> Column:
    return _collect_ordered("place", struct(*_TURN_ORDER)).alias("turns")


def _collect_ordered(order_col: str, value: Column) -> Column:
    return sort_array(collect_list(struct(order_col, value.alias("value")))).getField(
        "value"
    )


def _solve_distinct(
    solve: Callable[[Sequence], list],
    problems: Iterable[Hashable],
    length_fn: Callable[..., int],
    dtype: pa.DataType,
) -> pa.Array:
    """Deduplicate `problems`, solve them in batches that bound the grammar size, and return one result per input."""
    index_by_problem: dict[Hashable, int] = {}
    indices = pa.array(
        [
            index_by_problem.setdefault(problem, len(index_by_problem))
            for problem in problems
        ],
        pa.int32(),
    )
    distinct = list(index_by_problem)
    batch_bounds = [
        *find_run_starts(
            np.cumsum(list(map(length_fn, distinct))) // _SYMBOLS_PER_GRAMMAR
        ),
        len(distinct),
    ]
    solutions = [
        pa.array(solve(distinct[start:end]), dtype)
        for start, end in pairwise(batch_bounds)
    ]
    return pa.chunked_array(solutions, dtype).combine_chunks().take(indices)


def _joined(conv_id: Any, segments: Iterable[dict[str, Any]]) -> dict[str, Any]:
    totals = dict.fromkeys(COUNT_COLUMNS, 0)
    audits = []
    digest = hashlib.sha256()
    separator = b""
    for segment in segments:
        for name in COUNT_COLUMNS:
            totals[name] += math.inf if segment[name] is None else segment[name]
        audits.append(segment["audit"])
        if segment["script"]:
            digest.update(separator + segment["script"])
            separator = b"\n"
    counts = {name: total if total < 2**63 else None for name, total in totals.items()}
    return {
        "conv_id": conv_id,
        **counts,
        "audit": "".join(audits),
        "repaired_sha256": digest.hexdigest(),
    }
