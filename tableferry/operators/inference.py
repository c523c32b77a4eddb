"""Schema inference for schemaless records, based on their `cells` column (see `functions.cells`)."""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import bit_or, col, count, explode, expr, isnotnull, lag

from tableferry.execution import with_computed
from tableferry.functions.cells import narrowest_type, narrowest_type_name
from tableferry.specs import quoted, spark_type

# Up to this many columns, one map lookup per column is faster than aligning the cells into an array.
_MAX_SEARCHED_COLUMNS = 16


def explode_fields(df: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
    """Return one row per non-null field, with the passthrough columns, `column_name`, `kind` and `text`."""
    fields_df = df.select(
        *passthrough_cols, explode("cells").alias("column_name", "_cell")
    )
    return fields_df.where(isnotnull("_cell")).select(
        *passthrough_cols, "column_name", "_cell.*"
    )


def infer_columns(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the `kinds` bitmask, narrowest `column_type` and non-null count `filled_records` per group and field."""
    return (
        explode_fields(df, by)
        .groupBy(*by, "column_name")
        .agg(bit_or("kind").alias("kinds"), count("*").alias("filled_records"))
        .withColumn("column_type", narrowest_type_name(col("kinds")))
    )


def get_schema_history(df: DataFrame, table_col: str, run_col: str) -> DataFrame:
    """Return one row each time a run added a column or widened its type, with `old_type` and `new_type`."""
    run_window = Window.partitionBy(table_col, "column_name").orderBy(run_col)
    return (
        infer_columns(df, [table_col, run_col])
        .withColumn("new_type", narrowest_type_name(bit_or("kinds").over(run_window)))
        .withColumn("old_type", lag("new_type").over(run_window))
        .where(~col("new_type").eqNullSafe(col("old_type")))
        .select(table_col, "column_name", run_col, "old_type", "new_type")
    )


def collect_field_kinds(columns_df: DataFrame, by: str) -> dict[Any, dict[str, int]]:
    """Collect `infer_columns` output into one schema per group, mapping fields to kinds, most populated first."""
    schemas = defaultdict(dict)
    kinds_df = columns_df.select(-col("filled_records"), "column_name", by, "kinds")
    for _, field_name, group, kinds in sorted(kinds_df.collect()):
        schemas[group][field_name] = kinds
    return dict(schemas)


@dataclass(frozen=True)
class Layout:
    """The inferred schema of a table. It is saved with the sync state, and columns are only added or widened.

    Attributes:
        kinds: A bitmask of the value kinds observed for each field.
        names: The column name for each field. It differs from the field name where the name would collide under
            Spark's case-insensitive resolution.
    """

    kinds: dict[str, int] = field(default_factory=dict)
    names: dict[str, str] = field(default_factory=dict)

    @property
    def types(self) -> dict[str, str]:
        """The column type for each field."""
        return {
            field_name: narrowest_type(kinds)
            for field_name, kinds in self.kinds.items()
        }

    @property
    def signature(self) -> frozenset[tuple[str, str, str]]:
        """An order-independent key that is equal for layouts that expand cells into the same columns."""
        return frozenset(
            (key, self.names[key], type_name) for key, type_name in self.types.items()
        )

    def widened(
        self, observed_kinds: Mapping[str, int], reserved: Iterable[str] = ()
    ) -> "Layout":
        """Return a copy widened to include the observed fields and kinds. New columns avoid `reserved` names."""
        kinds, names = dict(self.kinds), dict(self.names)
        used_names = {name.casefold() for name in ("", *reserved, *names.values())}
        for field_name, flags in observed_kinds.items():
            if field_name not in names:
                name = field_name
                while name.casefold() in used_names:
                    name += "_"
                names[field_name] = name
                used_names.add(name.casefold())
            kinds[field_name] = kinds.get(field_name, 0) | flags
        return Layout(kinds, names)

    def spread(self, df: DataFrame) -> DataFrame:
        """Expand `cells` into typed columns, at a per-cell cost that does not grow with the number of columns.

        Spark map lookups are linear scans. For wide tables, the cells are therefore first aligned with the columns
        in a single hash-based pass, and each column then reads its value by index.
        """
        passthrough_cols = [name for name in df.columns if name != "cells"]
        keys = list(map(_sql_string_literal, self.kinds))
        text_exprs = [f"cells[{key}].text" for key in keys]
        if len(keys) > _MAX_SEARCHED_COLUMNS:
            index_map = (
                f"map_from_arrays(array({', '.join(keys)}), sequence(1, {len(keys)}))"
            )
            aligned_cells = expr(
                f"map_values(map_zip_with({index_map}, cells, (member, place, cell) -> cell.text))"
            )
            df, text_exprs = with_computed(df, "cells", aligned_cells), [
                f"cells[{n}]" for n in range(len(keys))
            ]
        types = (
            spark_type(type_name).simpleString() for type_name in self.types.values()
        )
        cast_exprs = [
            f"CAST({text} AS {data_type})"
            for text, data_type in zip(text_exprs, types, strict=True)
        ]
        names = [self.names[field_name] for field_name in self.kinds]
        return df.selectExpr(*map(quoted, passthrough_cols), *cast_exprs).toDF(
            *passthrough_cols, *names
        )

    def gather(self, df: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
        """Unpivot a table with this layout to one row per non-null value, with `column_name` and `text`."""

        def cast_to_string(field_name: str, type_name: str) -> str:
            text = f"CAST({quoted(self.names[field_name])} AS STRING)"
            # JSON has no Infinity literal, so use a number that overflows a double instead.
            return (
                f"replace({text}, 'Infinity', '1e999')"
                if type_name == "DOUBLE"
                else text
            )

        pairs = (
            f"{_sql_string_literal(key)}, {cast_to_string(key, type_name)}"
            for key, type_name in self.types.items()
        )
        value_map = expr(f"CAST(map({', '.join(pairs)}) AS MAP<STRING, STRING>)")
        return df.select(
            *passthrough_cols, explode(value_map).alias("column_name", "text")
        ).where(isnotnull("text"))


def _sql_string_literal(text: str) -> str:
    """Return a SQL string literal for a name taken from the data. Hex encoding avoids the need for escaping."""
    return f"CAST(X'{text.encode().hex()}' AS STRING)"
