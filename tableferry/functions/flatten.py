"""Flatten JSON of any depth with column expressions, one nesting level at a time."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat_ws,
    flatten,
    lit,
    sequence,
    size,
    struct,
    transform,
    when,
)

from tableferry.functions import json_tokens as tokens
from tableferry.functions.binding import evaluate_once
from tableferry.functions.cells import JsonKind, build_cell_map, named_cell


def flat_cells(
    document: Column, separator: str = "_", count_child_lists: bool = False
) -> Column:
    """Flatten a valid JSON object into cells (see `functions.cells`).

    Field `b` of object `a` becomes `a_b`, and element `i` of an array of objects `a` becomes `a_i`. Any other
    array remains a single value. Nulls, empty arrays and empty objects are omitted. If names collide, the last
    value is kept.

    Args:
        document: A column of JSON objects or nulls.
        separator: The delimiter between path segments in a flattened name.
        count_child_lists: Replace each top-level array of objects `a` with its length `a_count`, for records
            whose arrays are written to child tables.
    """

    def expand_node(parent: Column, level: Column) -> Column:
        def make_child(name: Column, value: Column) -> Column:
            return _make_node(
                concat_ws(separator, parent["path"], name),
                value,
                tokens.is_nested(value),
            )

        def expand_array(items: Column) -> Column:
            children = transform(
                items, lambda item, i: make_child(i.cast("string"), item)
            )
            if count_child_lists:
                count_node = make_child(lit("count"), size(items).cast("string"))
                children = when(level == 1, array(count_node)).otherwise(children)
            return when(
                items.isNull(), array(parent.withField("is_open", lit(False)))
            ).otherwise(children)

        return (
            when(~parent["is_open"], array(parent))
            .when(
                parent["value"].startswith("["),
                evaluate_once(tokens.parse_object_array(parent["value"]), expand_array),
            )
            .otherwise(tokens.members(parent["value"], make_child))
        )

    def expand_level(nodes: Column, level: Column) -> Column:
        return flatten(transform(nodes, lambda node: expand_node(node, level)))

    def get_leaves(text: Column) -> Column:
        root = _make_node(lit(None).cast("string"), text, lit(True))
        return aggregate(
            sequence(lit(0), tokens.depth(text) - 1), array(root), expand_level
        )

    def is_non_empty(entry: Column) -> Column:
        return (entry["cell"]["kind"] != JsonKind.JSON.value) | (
            entry["cell"]["text"] != "[]"
        )

    leaves = evaluate_once(tokens.label_brackets(document), get_leaves)
    return build_cell_map(
        F.filter(
            transform(leaves, lambda leaf: named_cell(leaf["path"], leaf["value"])),
            is_non_empty,
        )
    )


def _make_node(path: Column, value: Column, is_expandable: Column) -> Column:
    return struct(
        path.alias("path"), value.alias("value"), is_expandable.alias("is_open")
    )
