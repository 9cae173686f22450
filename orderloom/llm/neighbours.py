"""Exact top-k inner product search, implemented as a Voronoi kNN join (Lu, Shen, Chen and Ooi, 2012).

1. Queries and data rows are assigned to the cell of their nearest pivot. A query's norm does not affect its
   ranking, so angular distance is used.
2. Each data cell is summarised by its leaders, the few rows with the largest projection onto the pivot. Scoring a
   query against them gives a lower bound on its k-th best score. Each query cell is summarised by its radius and
   smallest lower bound.
3. Neighbouring query cells are packed into groups. A data row is replicated to a group only if the triangle
   inequality and the bisector between the cells both allow it to reach the lower bound of a cell in that group.
4. Each group is processed in bounded-size tiles, so a skewed cell is spread over many tasks, and the per-tile
   top-k results are merged.

Pivot selection affects only the amount of replication, never the result. On unclustered data the bounds cannot
prune anything, and the search degrades to a block nested loop join of the queries with all rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.llm.tasks import to_list_array, flatten_lists, lengths_to_offsets
from orderloom.session import checkpoint_to_parquet

# The default pivot count is about the square root of the row count, clamped to this range.
MIN_PIVOTS, MAX_PIVOTS = 64, 4096
# Maximum number of vector components per task from either side of the join.
TILE_VALUES = 2**22

_MIN_GROUPS = 4
_SCORE_BATCH_SIZE = 2**21
# Bounds are widened by this angle, which far exceeds their rounding error.
_ANGLE_TOLERANCE_RADIANS = 1e-5
# At or above this magnitude, every double is an integer, and sums of integers may be rounded.
_EXACT_DOUBLE_LIMIT = float(2**52)
# A score that exceeds 64 bits is stored as its sign in ``overflow``, since it may not end up in the final top k.
_MATCHES_SCHEMA = "query_id long, vec_id long, score long, overflow long"


def _is_finite(vector: Column | str) -> Column:
    return F.forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)


def quantize(embedding: Column, scale: int = 256) -> Column:
    """Quantize each component to ``floor(scale * x)``, stored as a double so that it is exact at any magnitude.

    Return null if any component is null or non-finite.
    """
    scaled = F.transform(embedding, lambda x: x.cast("double") * scale)
    floored = F.transform(
        scaled,
        lambda x: F.when(
            F.abs(x) < _EXACT_DOUBLE_LIMIT, F.floor(x).cast("double")
        ).otherwise(x),
    )
    return F.when(_is_finite(scaled), floored)


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    values, offsets = flatten_lists(
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    matrix = np.zeros((len(vectors), dim), values.dtype)
    matrix[np.arange(dim) < np.diff(offsets)[:, None]] = values
    return matrix


def _map_vectors(
    func: Callable[[np.ndarray], pa.Array],
    return_type: str,
    dim: int,
    n_comparisons: int,
) -> Column:
    """Apply ``func`` to the ``vector`` column in batches sized for ``n_comparisons`` comparisons per row."""
    batch_size = _SCORE_BATCH_SIZE // max(n_comparisons, dim) + 1

    def apply_in_batches(vectors):
        batches = (
            vectors[start : start + batch_size]
            for start in range(0, len(vectors), batch_size)
        )
        return pa.concat_arrays([func(_to_matrix(batch, dim)) for batch in batches])

    return F.arrow_udf(apply_in_batches, return_type)("vector")


def _norms_and_directions(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's L2 norm and unit vector. The zero vector normalises to zero."""
    max_abs = np.abs(matrix.astype(float)).max(axis=1, initial=1, keepdims=True)
    scaled_norms = np.linalg.norm(matrix / max_abs, axis=1, keepdims=True)
    return (max_abs * scaled_norms)[:, 0], matrix / max_abs / np.maximum(
        scaled_norms, 1
    )


def _angles(directions: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(directions @ pivots.T, -1, 1))


def _choose_pivots(data: DataFrame, count: int, dim: int) -> np.ndarray:
    sample = data.orderBy(F.xxhash64("vec_id", "vector")).limit(count).toArrow()
    norms, directions = _norms_and_directions(_to_matrix(sample["vector"], dim))
    directions = np.vstack([directions[norms > 0], np.eye(1, dim)])
    # Drop near-duplicate pivots, since rounding error would dominate the bisector between them.
    is_duplicate = np.tril(
        _angles(directions, directions) < 100 * _ANGLE_TOLERANCE_RADIANS, -1
    ).any(axis=1)
    return directions[~is_duplicate]


def _select_cell_leaders(data: DataFrame, pivots: np.ndarray, count: int) -> np.ndarray:
    """Return the ``count`` vectors in each cell with the largest projection onto its pivot."""

    def assign_cells(matrix: np.ndarray) -> pa.Array:
        projections = matrix @ pivots.T
        return pa.StructArray.from_arrays(
            [projections.argmax(axis=1), projections.max(axis=1)], ["cell", "along"]
        )

    assignment = _map_vectors(
        assign_cells, "cell long, along double", pivots.shape[1], len(pivots)
    )
    assigned = data.withColumn("place", assignment).select("*", "place.*")
    rank = F.row_number().over(
        Window.partitionBy("cell").orderBy(F.desc("along"), "vec_id")
    )
    leaders = (
        assigned.withColumn("rank", rank)
        .filter(F.col("rank") <= count)
        .select("vec_id", "vector")
        .toArrow()
    )
    # Deduplicate by id so that at most one leader is a self-match for any query.
    _, first_indices = np.unique(leaders["vec_id"].to_numpy(), return_index=True)
    return _to_matrix(leaders["vector"], pivots.shape[1])[first_indices]


def _assign_query_cells(
    queries: DataFrame, pivots: np.ndarray, leaders: np.ndarray, count: int
) -> DataFrame:
    """Add each query's ``cell``, ``angle`` to its pivot and ``floor``, the bound from its ``count``-th best leader."""
    leaders_broadcast = queries.sparkSession.sparkContext.broadcast(
        _norms_and_directions(leaders)
    )

    def assign_cells(matrix: np.ndarray) -> pa.Array:
        (norms, directions), (leader_norms, leader_directions) = (
            _norms_and_directions(matrix),
            leaders_broadcast.value,
        )
        angles = _angles(directions, pivots)
        thresholds = np.full(len(matrix), -np.inf)
        if len(leader_norms) >= count:
            lower_bounds = (
                directions @ leader_directions.T - _ANGLE_TOLERANCE_RADIANS
            ) * leader_norms
            lower_bounds[~np.isfinite(lower_bounds)] = -np.inf
            # All rows tie for a zero query vector, so none can be pruned.
            thresholds = np.where(
                norms > 0,
                np.partition(lower_bounds, -count, axis=1)[:, -count],
                thresholds,
            )
        columns = [angles.argmin(axis=1), angles.min(axis=1), thresholds]
        return pa.StructArray.from_arrays(columns, ["cell", "angle", "floor"])

    assignment = _map_vectors(
        assign_cells,
        "cell long, angle double, floor double",
        pivots.shape[1],
        len(pivots) + len(leaders),
    )
    return queries.withColumn("place", assignment).select("vec_id", "vector", "place.*")


@dataclass(frozen=True)
class _QueryCells:
    """Statistics per non-empty query cell: pivot index, size, radius and smallest score bound for a unit query."""

    pivots: np.ndarray
    cells: np.ndarray
    sizes: np.ndarray
    radii: np.ndarray
    floors: np.ndarray

    @classmethod
    def summarise(cls, assigned: DataFrame, pivots: np.ndarray) -> _QueryCells:
        cell_stats = assigned.groupBy("cell").agg(
            F.count("*"), F.max("angle"), F.min("floor")
        )
        return cls(
            pivots,
            *(
                column.to_numpy()
                for column in cell_stats.toArrow().sort_by("cell").columns
            ),
        )

    def pack(self, capacity: int) -> np.ndarray:
        """Return each cell's group, greedily adding the unassigned cells nearest a seed cell up to ``capacity``."""
        groups = np.full(len(self.cells), -1)
        centres = self.pivots[self.cells]
        while len(unassigned := np.flatnonzero(groups < 0)):
            nearest = unassigned[
                np.argsort(-centres[unassigned] @ centres[unassigned[0]], kind="stable")
            ]
            n_cells = max(
                1, np.searchsorted(np.cumsum(self.sizes[nearest]), capacity, "right")
            )
            groups[nearest[:n_cells]] = groups.max() + 1
        return groups

    def could_need(self, data: np.ndarray) -> np.ndarray:
        """Return a row-by-cell mask of whether each data row could be in the top k of a query in each cell."""
        norms, directions = _norms_and_directions(data)
        cosines = directions @ self.pivots.T
        radius_bounds = np.arccos(np.clip(cosines[:, self.cells], -1, 1)) - self.radii
        data_cells, row_to_cell = np.unique(cosines.argmax(axis=1), return_inverse=True)
        chords = (
            2
            * np.sin(_angles(self.pivots[data_cells], self.pivots[self.cells]) / 2)[
                row_to_cell
            ]
        )
        margins = cosines.max(axis=1)[:, None] - cosines[:, self.cells]
        bisector_bounds = np.arcsin(
            np.clip(margins / (chords + _ANGLE_TOLERANCE_RADIANS), 0, 1)
        )
        min_angles = np.maximum(radius_bounds, bisector_bounds)
        return (
            norms[:, None] * (np.cos(min_angles) + _ANGLE_TOLERANCE_RADIANS)
            + _ANGLE_TOLERANCE_RADIANS
            >= self.floors
        )


def _replicate(data: DataFrame, summary: _QueryCells, groups: np.ndarray) -> DataFrame:
    """Replicate each data row to every candidate ``group``. Checkpointing avoids recomputing the bounds."""
    membership = (groups[:, None] == np.arange(groups.max() + 1)).astype(np.float32)

    def find_candidate_groups(matrix: np.ndarray) -> pa.Array:
        is_candidate = summary.could_need(matrix) @ membership > 0
        return to_list_array(
            np.nonzero(is_candidate)[1].astype(np.int32),
            lengths_to_offsets(is_candidate.sum(axis=1)),
        )

    candidate_groups = _map_vectors(
        find_candidate_groups,
        "array<int>",
        summary.pivots.shape[1],
        len(summary.pivots),
    )
    return checkpoint_to_parquet(data.withColumn("group", candidate_groups)).withColumn(
        "group", F.explode("group")
    )


def _array_lookup(values: np.ndarray, index_col: str) -> Column:
    return F.get(
        F.from_json(F.lit(str(values.tolist())), "array<int>"),
        F.col(index_col).cast("int"),
    )


def _replicate_to_tiles(
    rows: DataFrame,
    own_col: str,
    own_parts: np.ndarray,
    other_col: str,
    other_parts: np.ndarray,
) -> DataFrame:
    """Hash-partition each group's rows on one side of the join and replicate them to every partition of the other."""
    return rows.select(
        "vec_id",
        "vector",
        "group",
        F.pmod(F.hash("vec_id", "vector"), _array_lookup(own_parts, "group")).alias(
            own_col
        ),
        F.explode(F.sequence(F.lit(0), _array_lookup(other_parts, "group") - 1)).alias(
            other_col
        ),
    )


def _top_k_by_doubles(scores: np.ndarray, k: int) -> Iterator[np.ndarray]:
    """Yield the row, column, score and overflow of each row's top k. Requires scores with no rounding error."""
    for _ in range(min(k, scores.shape[1])):
        # On ties, argmax returns the first column, which has the smallest id.
        columns = scores.argmax(axis=1)
        rows = np.flatnonzero(scores[np.arange(len(scores)), columns] > -np.inf)
        yield np.stack(
            [
                rows,
                columns[rows],
                scores[rows, columns[rows]].astype(np.int64),
                np.zeros_like(rows),
            ]
        )
        scores[rows, columns[rows]] = -np.inf


def _top_k_by_integers(
    left: np.ndarray, right: np.ndarray, is_allowed: np.ndarray, k: int
) -> Iterator[np.ndarray]:
    """Yield the top k at any magnitude by pruning with doubles and rescoring with arbitrary-precision integers."""
    with np.errstate(over="ignore", invalid="ignore"):
        approx_scores = left.astype(float) @ right.astype(float).T
        error = (
            np.abs(left.astype(float))
            @ np.abs(right.astype(float)).T
            * ((left.shape[1] + 4) / _EXACT_DOUBLE_LIMIT)
        )
        lower_bounds = np.where(
            is_allowed & np.isfinite(error), approx_scores - error, -np.inf
        )
        kth = -min(k, len(right))
        thresholds = np.partition(lower_bounds, kth, axis=1)[:, kth, None]
        is_candidate = is_allowed & ~(approx_scores + error < thresholds)
    to_int = np.frompyfunc(int, 1, 1)
    for row, columns in enumerate(map(np.flatnonzero, is_candidate)):
        scores = to_int(right[columns]) @ to_int(left[row])
        for i in np.argsort(-scores, kind="stable")[:k]:
            overflow = int(scores[i] >= 2**63) - int(scores[i] < -(2**63))
            yield np.array(
                [[row], [columns[i]], [0 if overflow else scores[i]], [overflow]]
            )


def _top_k_in_tile(
    queries: pa.Table, data: pa.Table, k: int, dim: int, skip_own_id: bool
) -> pa.Table:
    data = data.sort_by("vec_id")
    query_ids = queries["vec_id"].to_numpy()
    data_ids = data["vec_id"].to_numpy()
    left = _to_matrix(queries["vector"], dim)
    right = _to_matrix(data["vector"], dim)
    max_norm = _norms_and_directions(right)[0].max(initial=1)
    right_t = right.astype(float, copy=False).T
    matches = [np.empty((4, 0), np.int64)]
    batch_size = _SCORE_BATCH_SIZE // (len(right) + 1) + 1
    for start in range(0, len(left) if len(right) else 0, batch_size):
        batch_ids, batch = (
            query_ids[start : start + batch_size],
            left[start : start + batch_size],
        )
        is_self_match = (batch_ids[:, None] == data_ids) & skip_own_id
        if _norms_and_directions(batch)[0].max() < _EXACT_DOUBLE_LIMIT / max_norm:
            top_k = _top_k_by_doubles(
                np.where(is_self_match, -np.inf, batch @ right_t), k
            )
        else:
            top_k = _top_k_by_integers(batch, right, ~is_self_match, k)
        matches += [
            np.stack([batch_ids[rows], data_ids[columns], *scores])
            for rows, columns, *scores in top_k
        ]
    return pa.table(
        dict(zip(["query_id", "vec_id", "score", "overflow"], np.hstack(matches)))
    )


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    vector_type = (
        "array<double>"
        if dict(rows.dtypes)["vector"] in ("array<float>", "array<double>")
        else "array<long>"
    )
    typed = rows.selectExpr(
        "CAST(vec_id AS long) AS vec_id", f"CAST(vector AS {vector_type}) AS vector"
    )
    return typed.filter(F.isnotnull("vec_id") & _is_finite("vector"))


def top_k_join(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    *,
    skip_own_id: bool = True,
    pivots: int | None = None,
    tile_values: int = TILE_VALUES,
) -> DataFrame:
    """Return each query's top ``k`` data rows by inner product, as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer-valued ``vector`` of integers or doubles; other columns are ignored.
    ``data`` is scanned four times, so it should be cheap to read. Ties go to the smaller id, and a query with fewer
    than ``k`` candidates returns them all. ``skip_own_id`` excludes rows with the same id as the query. Scores are
    exact for components of any magnitude. A score that exceeds 64 bits raises an error only if it is in the result.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Short vectors are zero-padded.
    Data rows that share an id are separate candidates, while queries are deduplicated by id, keeping the greatest
    vector. If either input is empty, the result is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = (
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
    )
    data = _filter_valid_vectors(data)
    n_rows, dim = (
        data.unionByName(queries)
        .agg(F.count("*"), F.greatest(F.max(F.size("vector")), F.lit(1)))
        .first()
    )
    centres = _choose_pivots(
        data, pivots or min(max(math.isqrt(n_rows), MIN_PIVOTS), MAX_PIVOTS), dim
    )
    n_leaders = k + skip_own_id
    assigned = checkpoint_to_parquet(
        _assign_query_cells(
            queries, centres, _select_cell_leaders(data, centres, n_leaders), n_leaders
        )
    )
    summary = _QueryCells.summarise(assigned, centres)
    if not len(summary.cells):
        return assigned.selectExpr(
            "vec_id AS query_id", "1 AS rank", "vec_id", "0L AS score"
        )

    tile_rows = max(1, tile_values // dim)
    groups = summary.pack(min(tile_rows, math.ceil(summary.sizes.sum() / _MIN_GROUPS)))
    pivot_to_group = np.zeros(len(centres), int)
    pivot_to_group[summary.cells] = groups
    replicas = _replicate(data, summary, groups)
    counts = dict(replicas.groupBy("group").count().collect())
    data_parts = np.array(
        [counts.get(group, 0) // tile_rows + 1 for group in range(groups.max() + 1)]
    )
    query_parts = np.ceil(np.bincount(groups, summary.sizes) / tile_rows).astype(int)

    def search_tile(tile_queries: pa.Table, tile_data: pa.Table) -> pa.Table:
        return _top_k_in_tile(tile_queries, tile_data, k, dim, skip_own_id)

    tile_keys = ["group", "query_part", "data_part"]
    grouped = assigned.withColumn("group", _array_lookup(pivot_to_group, "cell"))
    query_tiles = _replicate_to_tiles(
        grouped, "query_part", query_parts, "data_part", data_parts
    ).groupBy(*tile_keys)
    data_tiles = _replicate_to_tiles(
        replicas, "data_part", data_parts, "query_part", query_parts
    ).groupBy(*tile_keys)
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(
            F.desc("overflow"), F.desc("score"), "vec_id"
        )
    )
    top_k = (
        query_tiles.cogroup(data_tiles)
        .applyInArrow(search_tile, _MATCHES_SCHEMA)
        .withColumn("rank", rank)
        .filter(f"rank <= {k}")
    )
    overflow_error = F.raise_error(
        F.format_string(
            "The score of rows %d and %d exceeds 64 bits", "query_id", "vec_id"
        )
    )
    score = F.when(F.col("overflow") == 0, F.col("score")).otherwise(overflow_error)
    return top_k.select("query_id", "rank", "vec_id", score.alias("score"))
