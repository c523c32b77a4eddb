"""Resample sources to match target weights using entropy balancing (Hainmueller, 2012).

Among all sampling rates up to `max_copies` that meet each source's token target, the mix uses those with the lowest
relative entropy to sampling every document once. These rates are `min(max_copies, exp(tilt * size))`, where the tilt is
a per-source Lagrange multiplier. Long documents' rates change the most, so as few documents as possible are dropped or
repeated. The tilts minimize a convex dual objective, and each Newton step takes one aggregation.

Documents with the same source and size form a class and share a rate, so every step runs on the table of classes.
Per-source values also stay in a DataFrame: only scalar totals are collected to the driver.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    col,
    count,
    count_if,
    exp,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    ln,
    regexp_count,
    signum,
    sqrt,
    struct,
    to_json,
    try_divide,
    when,
    xxhash64,
)

from tableferry.execution import stage
from tableferry.operators.lookups import join_lookup
from tableferry.operators.numbering import assign_ids, number_sorted_rows
from tableferry.specs import quoted

MAX_COPIES = 3
PLAN_COLUMNS = ("size", "source_size", "target", "rate", "copies", "taken")

# A tilt has converged once the expected token count is within half a token, or this relative tolerance, of the target.
_TOLERANCE = 1e-7
_MAX_NEWTON_STEPS = 200


def word_count(text: Column | str) -> Column:
    """Count the words in `text`, delimited by ASCII whitespace."""
    return regexp_count(text, lit(r"[^\x20\x09-\x0D]++"))


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each distinct `source` a `weight` round-robin from `weight_cycle`, in code point order with nulls last."""
    sources = docs.select("source").distinct().orderBy(asc_nulls_last("source"))
    weight = get(
        lit(list(map(float, weight_cycle))),
        (col("place") % len(weight_cycle)).cast("int"),
    )
    return number_sorted_rows(sources, "place", first=0).select(
        "source", weight.alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    size: Column | None = None,
    budget: float = 1.0,
    max_copies: int = MAX_COPIES,
    keep: Sequence[str] = ("doc_id",),
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each row to sample. The plan is deterministic regardless of partitioning.

    Null is treated as a regular source. A source without a positive weight is not sampled. A null or negative size
    counts as 0, and rows of size 0 are never sampled. Duplicate rows are planned separately, and empty input returns
    no rows.

    Args:
        docs: Rows with `doc_id`, `source` and any columns that `size` references.
        weights: The `weight` of each `source`. Multiple weights for the same source are summed.
        size: Expression for a row's token count. Defaults to the word count of `text`.
        budget: The size of the mix, as a multiple of the total input size.
        max_copies: Maximum copies per row. Any shortfall this causes in a source is redistributed to the others.
        keep: Columns to pass through. A column with the same name as a plan column is replaced.
        seed: Determines which rows of a class get an extra copy.

    Returns:
        For each row: the `keep` columns, its `size`, its source's `source_size` and `target`, its sampling `rate`,
        that rate rounded up or down to `copies`, and the number of tokens `taken`. Each source deviates from its
        target by at most half the size of its longest row.
    """
    if max_copies < 1 or budget < 0:
        raise ValueError(
            "max_copies must be 1 or more, and budget must not be negative"
        )
    row = struct(*(quoted(name) for name in keep if name.lower() not in PLAN_COLUMNS))
    tokens = greatest(
        (word_count("text") if size is None else size).cast("bigint"), lit(0)
    ).alias("size")
    sample_key = xxhash64(lit(seed), "doc_id").alias("draw")
    sized = stage(
        docs.select(
            _origin(),
            tokens,
            sample_key,
            xxhash64(to_json(row)).alias("tie"),
            row.alias("row"),
        )
    )

    classes = stage(sized.groupBy("origin", "size").agg(count("*").alias("members")))
    targets = _with_targets(_aggregate_sources(classes, weights), budget, max_copies)
    tilts = _solve_dual(classes, targets, max_copies).select(
        "origin", "source_size", "target", "tilt"
    )
    rates = (
        join_lookup(classes, tilts, "origin")
        .withColumn("rate", _sampling_rate(max_copies))
        .drop("tilt")
    )
    schema = rates.withColumn("rounded_up", col("members")).schema.toNullable()
    quotas = stage(rates.groupBy("origin").applyInArrow(_round_source_copies, schema))

    # Rows in a class are numbered consecutively, so `number % members` is unique within the class.
    numbered = join_lookup(
        assign_ids(sized, ["origin", "size", "draw", "tie"], "number"),
        quotas,
        ["origin", "size"],
    )
    copies = floor("rate") + (col("number") % col("members") < col("rounded_up")).cast(
        "bigint"
    )
    return numbered.withColumns(
        {"copies": copies, "taken": copies * col("size")}
    ).select("row.*", *PLAN_COLUMNS)


def mix_documents(
    docs: DataFrame, weights: DataFrame, **plan_options: Column | float
) -> DataFrame:
    """Return each row, with all its columns, as many times as `plan_mix` specifies for the same options."""
    packed = docs.withColumn("_document", struct(*map(quoted, docs.columns)))
    plan = plan_mix(packed, weights, keep=["_document"], **plan_options)
    return plan.select(inline(array_repeat("_document", col("copies").cast("int"))))


def _origin() -> Column:
    """Wrap `source` in a struct to make it a null-safe join key."""
    return struct(col("source").cast("string").alias("source")).alias("origin")


def _sampling_rate(max_copies: int) -> Column:
    capped_rate = least(exp(col("tilt") * col("size")), lit(float(max_copies)))
    return when((col("size") > 0) & (col("target") > 0), capped_rate).otherwise(0.0)


def _aggregate_sources(classes: DataFrame, weights: DataFrame) -> DataFrame:
    size = col("size")
    tokens = col("size") * col("members")
    sources = classes.groupBy("origin").agg(
        F.sum(tokens).alias("source_size"),
        F.min(when(size > 0, size)).alias("shortest"),
        try_divide(
            F.sum(tokens.cast("decimal(19,0)") * size).cast("double"), F.sum(tokens)
        ).alias("typical"),
    )
    source_weights = weights.groupBy(_origin()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    return stage(sources.join(source_weights, "origin", "left").fillna({"weight": 0.0}))


def _with_targets(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Allocate the budget by weight, iteratively redistributing the excess from sources that reach capacity."""
    weight = greatest("weight", lit(0.0))
    capacity = col("source_size") * max_copies
    allocation, prev_n_capped = lit(0.0), -1
    while True:
        is_capped = allocation >= capacity
        remaining = budget * F.sum("source_size") - F.sum(
            when(is_capped, capacity).otherwise(0)
        )
        n_capped, tokens, uncapped_weight = sources.agg(
            count_if(is_capped), remaining, F.sum(when(~is_capped, weight))
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target", least(allocation, capacity.cast("double"))
            )
        allocation = weight * float(tokens) / uncapped_weight
        prev_n_capped = n_capped


def _solve_dual(classes: DataFrame, targets: DataFrame, max_copies: int) -> DataFrame:
    """Solve for each source's `tilt` using a safeguarded Newton's method.

    The dual's gradient is a source's expected token count minus its target, and its Hessian is diagonal. Steps use the
    log of the expected token count, which is much closer to linear. The cap makes this function non-smooth, so each
    tilt is bracketed, and a step that would leave the bracket falls back to its geometric midpoint.
    """
    tilt, target, size, expected = map(col, ("tilt", "target", "size", "expected"))
    log_ratio = ln(try_divide(target, "source_size"))
    # At this tilt, even the shortest document's rate exceeds the cap.
    max_tilt = math.log(2 * max_copies) / col("shortest")
    # By Jensen's inequality, this is an upper bound on the tilt that solves the uncapped problem.
    guess = when(target >= col("source_size") * max_copies, max_tilt).otherwise(
        log_ratio / col("typical")
    )
    low = least(2 * log_ratio / col("shortest"), lit(0.0))
    high = when(log_ratio > 0, max_tilt).otherwise(0.0)
    tilts = targets.select(
        "origin",
        "source_size",
        "target",
        guess.alias("tilt"),
        low.alias("low"),
        high.alias("high"),
    )

    rate = _sampling_rate(max_copies)
    tokens = rate * size * col("members")
    slope = when(rate < max_copies, tokens * size)
    sums = (
        _deterministic_sum(tokens).alias("expected"),
        _deterministic_sum(slope).alias("slope"),
    )
    is_converged = F.abs(expected - target) <= greatest(_TOLERANCE * target, lit(0.5))
    low = when(expected < target, tilt).otherwise(col("low"))
    high = when(expected > target, tilt).otherwise(col("high"))
    newton = tilt + ln(try_divide(target, expected)) * try_divide(expected, "slope")
    midpoint = when(low * high > 0, signum(high) * sqrt(low * high)).otherwise(
        (low + high) / 2
    )
    next_tilt = (
        when(is_converged, tilt)
        .when((low < newton) & (newton < high), newton)
        .otherwise(midpoint)
    )
    for _ in range(_MAX_NEWTON_STEPS):
        totals = (
            join_lookup(classes, tilts, "origin").groupBy(*tilts.columns).agg(*sums)
        )
        updated = totals.withColumns(
            {"tilt": next_tilt, "low": low, "high": high, "is_final": is_converged}
        )
        tilts = stage(updated.drop("expected", "slope"))
        if tilts.where(~col("is_final")).isEmpty():
            return tilts
    raise ArithmeticError(f"the tilts have not settled after {_MAX_NEWTON_STEPS} steps")


def _deterministic_sum(values: Column) -> Column:
    """Sum using exact decimal arithmetic, so the result does not depend on partitioning."""
    return F.sum(values.cast("decimal(38,9)")).cast("double")


def _round_source_copies(classes: pa.Table) -> pa.Table:
    """Add `rounded_up`, the number of rows in each class of a source whose rate is rounded up.

    The number of classes per source is bounded by the token count of its longest row. Classes are rounded from longest
    to shortest so that shorter rows can absorb the rounding error. Each class's quota is rounded in the direction that
    leaves the least error they cannot absorb, with ties going to the nearer value.
    """
    classes = classes.sort_by([("size", "descending")])
    sizes, counts, rates = (
        classes[name].to_numpy() for name in ("size", "members", "rate")
    )
    tokens, fractions = sizes * counts, rates % 1
    suffix_expected, suffix_capacity = (
        x.sum() - x.cumsum() for x in (tokens * fractions, tokens * (fractions > 0))
    )
    deficit, quotas = classes["target"][0].as_py() - (
        tokens * np.floor(rates)
    ).sum(), np.zeros(len(sizes), np.int64)
    for i in np.flatnonzero(fractions):
        ideal = min(max((deficit - suffix_expected[i]) / sizes[i], 0), counts[i])
        residuals = {
            quota: deficit - quota * sizes[i]
            for quota in (math.floor(ideal), math.ceil(ideal))
        }
        _, _, quotas[i], deficit = min(
            (
                max(-residual, residual - suffix_capacity[i], 0),
                abs(quota - ideal),
                quota,
                residual,
            )
            for quota, residual in residuals.items()
        )
    return classes.append_column("rounded_up", pa.array(quotas))
