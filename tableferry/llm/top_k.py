"""Exact top-k inner product search, implemented as a Voronoi kNN join (Lu, Shen, Chen and Ooi, 2012).

1. Assign each query and data vector to the cell of its nearest pivot (see `voronoi`). Group neighbouring query cells.
2. Bound the distance to each query's k-th neighbour using the data in its own cell and summaries of all other cells.
   The bounds give the routes: which cells each group needs, and the minimum distance from each cell's pivot.
3. Replicate only that data to the group, and score it exactly in tiles of bounded size.

Duplicate vectors are never fully cross joined. Identical queries are searched once and share the result. Among
identical data vectors, only those with the smallest ids are kept, since they win the tie-break.
"""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    array_position,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    floor,
    forall,
    isnotnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_add,
    try_multiply,
    xxhash64,
)

from tableferry.execution import create_local_df, stage, with_computed
from tableferry.llm.batches import concat_ranges
from tableferry.llm.joins import explode_salts, join_skewed, deterministic_salt
from tableferry.llm.voronoi import (
    ROWS_PER_STEP,
    VoronoiCells,
    SphereProjection,
    pairwise_distances,
    find_nearest_pivots,
    fit_kmeans_pivots,
)

# The pivot count is the square root of the vector count, capped by these limits to bound the data sent to each task.
MAX_PIVOTS = 4096
MAX_PIVOT_ENTRIES = 1 << 19
SAMPLE_PER_PIVOT = 16
TILE_QUERIES = 2048
TILE_ROWS = 8192
TILE_KEY = ("group", "query_block", "data_block")

_SCORES_SCHEMA = "query_id bigint, vec_id bigint, score bigint"
_INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32, "bigint": 64}


def quantize(embeddings: DataFrame, scale: int) -> DataFrame:
    """Return `(vec_id, vector)` rows, mapping each component `x` of `embedding` to `floor(scale * x)`.

    Embeddings that are null or contain a null or non-finite value are dropped.
    """
    is_valid = forall("embedding", lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    vector = transform("embedding", lambda x: floor(x.cast("double") * scale))
    return embeddings.where(is_valid).select("vec_id", vector.alias("vector"))


def top_k_join(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    tile_queries: int = TILE_QUERIES,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return each query's top `k` vectors by inner product, as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs have `vec_id` and `vector`, an integer array. Ties are broken by the smaller `vec_id`. Duplicate rows
    and rows that share an id count separately, both as queries and as candidates. Each query excludes only its
    self-match: one row with the same id and a score equal to the query's inner product with itself. Rows with a null
    id, vector or component are ignored. Shorter vectors are zero-padded, and scores that overflow 64 bits are clipped.
    Pivots are fitted on at most `MAX_PIVOTS * SAMPLE_PER_PIVOT` vectors and do not affect the result.
    """
    # Retrieve `k + 1` matches throughout, because one of them may be the query's self-match.
    valid_queries = stage(_filter_valid_vectors(queries))
    candidates = stage(limit_duplicate_vectors(_filter_valid_vectors(vectors), k + 1))
    distinct_queries = stage(
        valid_queries.select("vector")
        .distinct()
        .select(monotonically_increasing_id().alias("vec_id"), "*")
    )
    top_matches = _top_k_per_query(
        _scores(distinct_queries, candidates, k + 1, tile_queries, tile_rows), k + 1
    )
    matches_by_vector = stage(
        distinct_queries.withColumnRenamed("vec_id", "query_id")
        .join(top_matches, "query_id")
        .drop("query_id")
    )

    query_matches = join_skewed(
        valid_queries.withColumnRenamed("vec_id", "query_id"),
        matches_by_vector,
        "vector",
    )
    self_match = struct(
        col("query_id").alias("vec_id"), _self_inner_product("vector").alias("score")
    )
    other_matches = F.slice(F.filter("best", lambda _, i: i + 1 != col("own")), 1, k)
    return (
        with_computed(query_matches, "own", array_position("best", self_match))
        .select("query_id", posexplode(other_matches).alias("place", "match"))
        .select(
            "query_id", (col("place") + 1).alias("rank"), "match.vec_id", "match.score"
        )
    )


def limit_duplicate_vectors(df: DataFrame, max_copies: int) -> DataFrame:
    """Keep the `max_copies` rows with the smallest `vec_id` for each distinct `vector`.

    For limits up to `spark.sql.optimizer.windowGroupLimitThreshold`, each task applies the limit before the shuffle.
    """
    row_num = row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    return (
        df.select("vec_id", "vector", row_num.alias("turn"))
        .where(col("turn") <= max_copies)
        .drop("turn")
    )


def assign_to_tiles(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    tile_queries: int = TILE_QUERIES,
    tile_rows: int = TILE_ROWS,
) -> DataFrame | None:
    """Return the rows a search shuffles: one per assignment of a query or data vector to a tile (see `TILE_KEY`).

    `asks` is true for query rows. Each query shares exactly one tile with every vector that could be in its top `k`.
    Both inputs must have only `vec_id` and `vector`, with no nulls. Returns None if `vectors` is empty.
    """
    spark = vectors.sparkSession
    num_vectors, dim, max_norm = vectors.select(
        count("*"), F.max(size("vector")), F.max(_l2_norm("vector"))
    ).first()
    if not num_vectors:
        return None

    projection = SphereProjection(dim, max_norm or 1.0)
    pivots = _choose_pivots(
        vectors,
        projection,
        min(math.isqrt(num_vectors), MAX_PIVOTS, MAX_PIVOT_ENTRIES // (dim + 1) or 1),
    )
    queries = _assign_to_cells(queries, projection.lift_queries, pivots)
    vectors = _assign_to_cells(vectors, projection.lift_data, pivots)
    query_cells = sorted(_compute_cell_bounds(queries).collect())
    data_cells = _collect_cell_summaries(vectors, k)
    downcast_vector = col("vector").cast(
        f"array<{_narrowest_integer_type([*query_cells, *data_cells])}>"
    )
    queries = queries.withColumn("vector", downcast_vector)
    vectors = vectors.withColumn("vector", downcast_vector)

    cell_sizes = np.zeros(len(pivots), np.int64)
    layout_rows = []
    cell_sizes[[cell.cell for cell in data_cells]] = [cell.n for cell in data_cells]
    for group, cells in enumerate(_group_cells(pivots, query_cells, tile_queries)):
        num_query_blocks = math.ceil(sum(cell.n for cell in cells) / tile_queries)
        for cell in cells:
            num_parts = math.ceil(
                max(cell.n / tile_queries, cell_sizes[cell.cell] / tile_rows)
            )
            layout_rows.append((cell.cell, group, num_query_blocks, num_parts))
    layout = broadcast(
        create_local_df(
            spark, layout_rows, "cell int, group int, query_blocks bigint, parts bigint"
        )
    )

    routes = stage(
        _route_groups_to_cells(
            queries,
            vectors,
            layout,
            projection,
            _build_cells(pivots, data_cells, k),
            cell_sizes,
        )
    )
    # Safe to broadcast: like the layout, this has at most one row per pivot.
    data_block_counts = broadcast(
        routes.groupBy("group").agg(ceil(F.sum("n") / tile_rows).alias("data_blocks"))
    )
    block_counts = broadcast(
        layout.select("group", "query_blocks")
        .distinct()
        .join(data_block_counts, "group")
    )
    routed_queries = queries.join(layout, "cell").join(data_block_counts, "group")
    candidates = (
        join_skewed(vectors, routes, "cell")
        .where(col("distance") >= col("floor"))
        .join(block_counts, "group")
    )
    return _replicate_to_tiles(routed_queries, "query", "data").unionByName(
        _replicate_to_tiles(candidates, "data", "query")
    )


def _scores(
    queries: DataFrame, vectors: DataFrame, k: int, tile_queries: int, tile_rows: int
) -> DataFrame:
    """Return `(query_id, vec_id, score)` rows for each query's top `k` matches in every tile it is assigned to."""
    assignments = assign_to_tiles(queries, vectors, k, tile_queries, tile_rows)
    if assignments is None:
        return create_local_df(vectors.sparkSession, [], _SCORES_SCHEMA)
    return assignments.groupBy(*TILE_KEY).applyInArrow(
        lambda tile: _search_tile(tile, k), _SCORES_SCHEMA
    )


def _route_groups_to_cells(
    queries: DataFrame,
    vectors: DataFrame,
    layout: DataFrame,
    projection: SphereProjection,
    cells: VoronoiCells,
    cell_sizes: np.ndarray,
) -> DataFrame:
    """Return each `cell` a `group` needs, with its size `n` and `floor`, the minimum candidate distance from its pivot.

    Large cells are salted into `parts` without replicating rows, since any `k` vectors give a valid bound.
    """

    def compute_bounds(part: pa.Table) -> pa.Table:
        is_query = part["asks"].to_numpy()
        cell_id = part["cell"][0].as_py()
        group_id = part["group"][0].as_py()
        matrix = _to_matrix(part["vector"].combine_chunks(), projection.width)
        query_points = projection.lift_queries(matrix[is_query])
        data_points = projection.lift_data(matrix[~is_query])
        lower_bounds = np.full(len(cell_sizes), np.inf)
        for start in range(0, len(query_points), ROWS_PER_STEP):
            query_batch = query_points[start : start + ROWS_PER_STEP]
            lower_bounds = np.minimum(
                lower_bounds,
                cells.floors(
                    query_batch,
                    cell_id,
                    cells.ceilings(query_batch, cell_id, data_points),
                ),
            )
        required_cells = np.flatnonzero(lower_bounds < np.inf).astype(np.int32)
        group_ids = np.full_like(required_cells, group_id)
        return pa.table(
            {
                "group": group_ids,
                "cell": required_cells,
                "n": cell_sizes[required_cells],
                "floor": lower_bounds[required_cells],
            }
        )

    combined = queries.withColumn("asks", lit(True)).union(
        vectors.withColumn("asks", lit(False))
    )
    salted = combined.join(layout, "cell").withColumn(
        "part", deterministic_salt("parts", "vec_id", "vector")
    )
    partial_routes = salted.groupBy("cell", "part").applyInArrow(
        compute_bounds, "group int, cell int, n bigint, floor double"
    )
    return partial_routes.groupBy("group", "cell", "n").agg(
        F.min("floor").alias("floor")
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    valid_df = df.where(isnotnull("vec_id") & forall("vector", lambda x: x.isNotNull()))
    return valid_df.select(
        col("vec_id").cast("bigint"), col("vector").cast("array<bigint>")
    )


def _l2_norm(vector_col: str) -> Column:
    return sqrt(
        aggregate(vector_col, lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )


def _self_inner_product(vector_col: str) -> Column:
    sum_of_squares = aggregate(
        vector_col,
        lit(0).cast("bigint"),
        lambda acc, x: try_add(acc, try_multiply(x, x)),
    )
    return coalesce(sum_of_squares, lit(np.iinfo(np.int64).max))


def _choose_pivots(
    vectors: DataFrame, projection: SphereProjection, num_pivots: int
) -> np.ndarray:
    sample = (
        vectors.orderBy(xxhash64("vec_id", "vector"))
        .limit(num_pivots * SAMPLE_PER_PIVOT)
        .toArrow()
    )
    return fit_kmeans_pivots(
        projection.lift_data(
            _to_matrix(sample["vector"].combine_chunks(), projection.width)
        ),
        num_pivots,
    )


def _assign_to_cells(
    df: DataFrame, project_fn: Callable[[np.ndarray], np.ndarray], pivots: np.ndarray
) -> DataFrame:
    def assign_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), ROWS_PER_STEP):
                batch_slice = batch.slice(start, ROWS_PER_STEP)
                cell_ids, distances = find_nearest_pivots(
                    project_fn(_to_matrix(batch_slice["vector"], pivots.shape[1] - 1)),
                    pivots,
                )
                yield batch_slice.append_column(
                    "cell", pa.array(cell_ids)
                ).append_column("distance", pa.array(distances))

    return stage(
        df.mapInArrow(
            assign_partition,
            "vec_id bigint, vector array<bigint>, cell int, distance double",
        )
    )


def _compute_cell_bounds(df: DataFrame) -> DataFrame:
    """Return the row count `n`, `radius`, and minimum (`low`) and maximum (`high`) component of each `cell`."""
    low = F.min(array_min("vector")).alias("low")
    high = F.max(array_max("vector")).alias("high")
    return df.groupBy("cell").agg(
        count("*").alias("n"), F.max("distance").alias("radius"), low, high
    )


def _collect_cell_summaries(df: DataFrame, k: int) -> list[Row]:
    """Collect each cell's bounds (see `_compute_cell_bounds`) and its `k` smallest pivot distances as `nearest`."""
    row_num = row_number().over(Window.partitionBy("cell").orderBy("distance"))
    nearest_df = df.select("cell", "distance", row_num.alias("turn")).where(
        col("turn") <= k
    )
    return (
        _compute_cell_bounds(df)
        .join(
            nearest_df.groupBy("cell").agg(collect_list("distance").alias("nearest")),
            "cell",
        )
        .collect()
    )


def _build_cells(pivots: np.ndarray, summaries: list[Row], k: int) -> VoronoiCells:
    cells = VoronoiCells(
        pivots, np.full(len(pivots), -np.inf), np.full((len(pivots), k), np.inf)
    )
    for summary in summaries:
        cells.radii[summary.cell] = summary.radius
        cells.nearest[summary.cell, : len(summary.nearest)] = summary.nearest
    return cells


def _narrowest_integer_type(cells: list[Row]) -> str:
    """Return the smallest integer type that fits every component, to reduce the size of rows replicated to tiles."""
    required_bits = max(
        max(cell.high or 0, ~(cell.low or 0)) for cell in cells
    ).bit_length()
    return next(
        type_name
        for type_name, type_bits in _INTEGER_BITS.items()
        if required_bits < type_bits
    )


def _group_cells(
    pivots: np.ndarray, cells: list[Row], max_queries: int
) -> Iterator[list[Row]]:
    """Greedily group neighbouring cells, which need mostly the same data, up to `max_queries` queries per group."""
    cell_pivots = pivots[[cell.cell for cell in cells]]
    query_counts = np.array([cell.n for cell in cells])
    remaining = np.arange(len(cells))
    while len(remaining):
        remaining = remaining[
            np.argsort(
                pairwise_distances(cell_pivots[remaining[:1]], cell_pivots[remaining])[
                    0
                ],
                kind="stable",
            )
        ]
        group_size = max(
            np.searchsorted(np.cumsum(query_counts[remaining]), max_queries, "right"), 1
        )
        yield [cells[i] for i in remaining[:group_size]]
        remaining = remaining[group_size:]


def _replicate_to_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
    """Salt each row into one block of `side`, and replicate it across all blocks of `other_side`."""
    side_block = deterministic_salt(f"{side}_blocks", "vec_id", "vector")
    other_block = explode_salts(f"{other_side}_blocks")
    block_cols = [
        side_block.alias(f"{side}_block"),
        other_block.alias(f"{other_side}_block"),
    ]
    return df.select(
        "vec_id", "vector", lit(side == "query").alias("asks"), "group", *block_cols
    )


def _search_tile(tile: pa.Table, k: int) -> pa.Table:
    tile = tile.sort_by("vec_id")
    ids = tile["vec_id"].to_numpy()
    is_query = tile["asks"].to_numpy()
    vector_array = tile["vector"].combine_chunks()
    vectors = _to_matrix(vector_array, vector_array.value_lengths().to_numpy().max())
    query_idx = np.flatnonzero(is_query)
    candidates = vectors[~is_query]
    candidate_ids = ids[~is_query]
    results = [np.zeros((3, 0), np.int64)]
    for start in range(0, len(query_idx) if len(candidates) else 0, ROWS_PER_STEP):
        batch_idx = query_idx[start : start + ROWS_PER_STEP]
        scores = _inner_products(vectors[batch_idx], candidates)
        rows, columns = _top_k_indices(scores, k)
        results.append(
            np.stack(
                [ids[batch_idx[rows]], candidate_ids[columns], scores[rows, columns]]
            )
        )
    return pa.table(
        list(np.concatenate(results, axis=1)), names=["query_id", "vec_id", "score"]
    )


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact inner products. Floating point is much faster, and exact if no partial sum exceeds 2**53."""
    left_floats = left.astype(np.float64)
    right_floats = right.astype(np.float64)
    float_products = left_floats @ right_floats.T
    if (
        np.linalg.norm(left_floats, axis=1).max()
        * np.linalg.norm(right_floats, axis=1).max()
        < 2**52
    ):
        return float_products.astype(np.int64)
    limits = np.iinfo(np.int64)
    return np.select(
        [float_products >= 2.0**63, float_products <= -(2.0**63)],
        [limits.max, limits.min],
        left @ right.T,
    )


def _top_k_indices(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each row's `k` highest scores, breaking ties by lowest column index."""
    kth = max(scores.shape[1] - k, 0)
    rows, columns = np.nonzero(
        scores >= np.partition(scores, kth, axis=1)[:, kth, None]
    )
    order = np.lexsort((~scores[rows, columns], rows))
    selected = order[concat_ranges(0, np.bincount(rows)) < k]
    return rows[selected], columns[selected]


def _top_k_per_query(scores: DataFrame, k: int) -> DataFrame:
    """Collect the top `k` matches for each `query_id` into the array `best`, ordered by rank."""
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    top_scores = scores.withColumn("rank", rank).where(col("rank") <= k)
    ranked_matches = sort_array(
        collect_list(struct("rank", struct("vec_id", "score").alias("match")))
    )
    return top_scores.groupBy("query_id").agg(ranked_matches["match"].alias("best"))


def _to_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    """Convert vectors to a matrix with `dim` columns, zero-padding or truncating each as needed.

    Truncation is safe because the extra components would only be multiplied by zeros.
    """
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), dim), np.int64)
    matrix[np.arange(dim) < lengths[:, None]] = vectors.flatten().to_numpy()[
        concat_ranges(0, lengths) < dim
    ]
    return matrix
