"""Connected components using only DataFrame operations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from tableferry.execution import stage
from tableferry.llm.joins import join_skewed


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return `(node, component)` rows for undirected edges `(a, b)`, where `component` is the smallest reachable node.

    The smallest node of each component has no row. Self-loops and edges with a null endpoint are ignored. Each
    iteration links every node to its smallest neighbour and contracts the resulting trees to their roots. Every two
    iterations at least halve the number of nodes that still have edges, and adjacency lists are never materialized.
    """
    edges_df = _canonicalize_edges(edges_df)
    forest_df = edges_df.toDF("node", "component").limit(0)
    while not edges_df.isEmpty():
        forest_df = _compress_paths(
            stage(forest_df.union(edges_df.groupBy("a").agg(F.min("b"))))
        )
        edges_df = _canonicalize_edges(
            map_to_component(map_to_component(edges_df, "a", forest_df), "b", forest_df)
        )
    return forest_df


def map_to_component(df: DataFrame, column: str, components_df: DataFrame) -> DataFrame:
    """Replace each node in `column` with its component ID, leaving unmatched nodes unchanged."""
    joined_df = join_skewed(
        df,
        components_df.select("node", "component").toDF(column, "_root"),
        column,
        "left",
    )
    return joined_df.withColumn(column, coalesce("_root", column)).select(*df.columns)


def _canonicalize_edges(edges_df: DataFrame) -> DataFrame:
    """Drop self-loops and null endpoints, orient edges so that `a > b`, and deduplicate."""
    valid_edges_df = edges_df.where(col("a") != col("b"))
    return stage(
        valid_edges_df.select(
            greatest("a", "b").alias("a"), least("a", "b").alias("b")
        ).distinct()
    )


def _compress_paths(forest_df: DataFrame) -> DataFrame:
    """Link every node to the root of its tree by pointer jumping, which halves path lengths with each join."""
    while True:
        updated_df = stage(
            map_to_component(
                forest_df.withColumn("parent", col("component")), "component", forest_df
            )
        )
        forest_df = updated_df.drop("parent")
        if updated_df.where(col("parent") != col("component")).isEmpty():
            return forest_df
