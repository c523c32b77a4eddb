"""Setting bad rows aside without stopping a sync, and reporting on what was loaded."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    count_distinct,
    count_if,
    isnull,
    lit,
    size,
    struct,
    when,
)
from pyspark.sql.types import DataType, DecimalType, NumericType

from tableferry.execution import materialize, with_computed
from tableferry.functions.keys import has_null_key
from tableferry.specs import TableSpec


class ValidationResult(NamedTuple):
    """Rows that passed, and the others with a column `reason`."""

    accepted: DataFrame
    rejected: DataFrame


def first_failed_rule(rules: Mapping[str, Column]) -> Column:
    """The name of the first rule whose condition holds, or null."""
    return coalesce(*(when(condition, reason) for reason, condition in rules.items()))


def quarantine(rows: DataFrame, rules: Mapping[str, Column]) -> ValidationResult:
    """Split rows by rules, which map a reason for rejecting a row to the condition under which it applies."""
    reason = first_failed_rule(rules)
    return ValidationResult(
        rows.where(reason.isNull()),
        rows.where(reason.isNotNull()).withColumn("reason", reason),
    )


def validate_strict_schema(
    rows: DataFrame,
    members: Column,
    expected: Sequence[str],
    rules: Mapping[str, Column] | None = None,
) -> ValidationResult:
    """Accept the records whose member names are exactly the expected ones and that break no further rule.

    Adds the lists `missing_fields` and `extra_fields`. Null `members` mean that there was no record.
    """
    wanted = lit(list(expected))
    given = col("_members")
    differences = {
        "missing_fields": array_except(wanted, given),
        "extra_fields": array_except(given, wanted),
    }
    compared = (
        with_computed(rows, "_members", members)
        .withColumns(differences)
        .drop("_members")
    )
    shape = {name: size(name) > 0 for name in differences}
    return quarantine(
        compared,
        {"not_a_json_object": isnull("missing_fields"), **shape, **(rules or {})},
    )


def count_errors(
    failures: DataFrame, by: Sequence[str], scope: str, weight: Column
) -> DataFrame:
    """Count `failures` per group, each row standing for `weight` of them, and the `scopes` they affect."""
    return failures.groupBy(*by).agg(
        F.sum(weight).alias("failures"), count_distinct(scope).alias("scopes")
    )


def summarize_load(rows: DataFrame, group: str, day: str) -> DataFrame:
    """Count a load's rows and find its date span, per group and in total."""
    span = (F.min(day).alias("first_date"), F.max(day).alias("last_date"))
    groups = materialize(rows.groupBy(group).agg(F.count("*").alias("records"), *span))
    totals = struct(
        F.sum("records").alias("total_records"),
        F.count("*").alias(f"total_{group}s"),
        F.min("first_date").alias("load_first_date"),
        F.max("last_date").alias("load_last_date"),
    )
    return groups.withColumn("_totals", groups.select(totals).scalar()).select(
        *groups.columns, "_totals.*"
    )


def audit_table(rows: DataFrame, spec: TableSpec, by: Sequence[str] = ()) -> DataFrame:
    """Check rows against a declaration, per group of the `by` columns, in one scan.

    Returns:
        `row_count`; `null_key_rows`; `distinct_keys`, `duplicate_keys` and `surplus_rows` among the other
        rows; and per declared column outside the key, `null_<name>` and `bad_<name>`, the number of values
        that its type cannot hold.
    """
    findings = {}
    for name in spec.value_columns:
        findings[f"null_{name}"] = isnull(name)
        findings[f"bad_{name}"] = _has_type_mismatch(
            col(name), rows.schema[name].dataType, spec.schema[name].dataType
        )
    per_key = rows.groupBy(*by, *spec.key).agg(
        F.count("*").alias("_rows"),
        *(count_if(found).alias(name) for name, found in findings.items()),
    )
    has_key = ~has_null_key(spec.key)
    count = col("_rows")
    return per_key.groupBy(*by).agg(
        F.sum(count).alias("row_count"),
        F.sum(when(has_key, 0).otherwise(count)).alias("null_key_rows"),
        count_if(has_key).alias("distinct_keys"),
        count_if(has_key & (count > 1)).alias("duplicate_keys"),
        F.sum(when(has_key, count - 1).otherwise(0)).alias("surplus_rows"),
        *(F.sum(name).alias(name) for name in findings),
    )


def _has_type_mismatch(value: Column, actual: DataType, declared: DataType) -> Column:
    if isinstance(declared, DecimalType) and isinstance(actual, NumericType):
        # NaN compares above every number, so this also catches NaN and the infinities.
        return F.abs(value) >= 10.0 ** (declared.precision - declared.scale)
    return value.isNotNull() & value.try_cast(declared).isNull()
