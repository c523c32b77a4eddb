"""Compute root-to-node paths in trees stored as parent-child edges."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_if,
    isnotnull,
    size,
    struct,
    when,
)

from tableferry.execution import stage

_DOUBLINGS_PER_CHECK = 2


def build_paths_from_root(
    edges: DataFrame, scope_cols: Sequence[str], root: int
) -> DataFrame:
    """Return each `node` under `root` with its `path` of child positions. Sorting by path gives depth-first order.

    Uses pointer doubling: each node stores its path from an ancestor, and each self-join doubles that distance, so the
    number of joins is logarithmic in the depth. If the edges do not form a tree, each node gets its shortest path,
    with ties broken by sort order.

    Args:
        edges: The scope columns, `parent`, `node` and `place` (the node's position within its parent).
        scope_cols: The columns that identify a tree. Nodes are unique within a scope.
        root: The root node of every scope. It is excluded from the result.
    """
    edges = edges.where(col("node") != root)
    is_rooted = col("top") == root
    paths = edges.select(
        *scope_cols, "node", col("parent").alias("top"), array("place").alias("path")
    )
    max_hops = 1
    while True:
        for _ in range(_DOUBLINGS_PER_CHECK):
            paths = _pointer_doubling_step(paths, list(scope_cols), root)
            max_hops = 2 * max_hops
        shortest_path = F.min(struct(size("path"), "path"))["path"].alias("path")
        paths = stage(paths.groupBy(*scope_cols, "node", "top").agg(shortest_path))
        num_unrooted, max_depth = paths.agg(
            count_if(~is_rooted), F.max(when(is_rooted, size("path")))
        ).first()
        # If no rooted path is `max_hops` long, the remaining unrooted paths lead to a cycle rather than the root.
        if not num_unrooted or max_depth != max_hops:
            return paths.where(is_rooted).drop("top")


def _pointer_doubling_step(
    paths: DataFrame, scope_cols: list[str], root: int
) -> DataFrame:
    ancestors = paths.toDF(*scope_cols, "top", "higher", "approach")
    joined_df = paths.join(ancestors, [*scope_cols, "top"], "left").where(
        isnotnull("higher") | (col("top") == root)
    )
    path = coalesce(concat("approach", "path"), "path")
    return joined_df.select(
        *scope_cols, "node", coalesce("higher", "top").alias("top"), path.alias("path")
    )
