"""Exact top-k inner product search using a Voronoi join (based on Lu et al., 2012).

Candidates and queries are assigned to the cell of their nearest pivot. For a query q, a candidate x
in the cell of pivot p scores within |q| |x - p| of q.p. Per-cell statistics therefore give a lower
bound on each query's k-th best score, and the minimum distance from each pivot at which a candidate
could reach it. Queries are grouped by cell into blocks, each candidate is replicated only to the
blocks that cannot prune it, and each task scores one block against one bounded slice of its
candidates.

Pruning is effective on clustered vectors. On uniformly distributed high-dimensional vectors nothing
is pruned and every block is scored against every candidate, as any exact method would require.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    forall,
    isnotnull,
    row_number,
    xxhash64,
)

from seqframe.llm.frames import (
    deduplicate_by_id,
    salted_join,
    save_result,
    scratch_tables,
)
from seqframe.llm.texts import enumerate_runs
from seqframe.operators.arrow import as_batch, extend
from seqframe.operators.ordering import number_rows

_PLACED = "id long, vector array<long>, cell int, radius double, norm double"
_ROWS_AT_ONCE = 256
# Cells used to compute a query's score lower bound. Fewer give a looser but still valid bound.
_CELLS_TRIED = 32
# Relative tolerance used to widen the bounds, well above any floating-point rounding error.
_SLACK = 1e-9
_LONG = np.iinfo(np.int64)


class _CellStats(NamedTuple):
    """Each cell's pivot and its candidates' maximum radius, maximum norm and smallest radii."""

    pivots: np.ndarray
    max_radius: np.ndarray
    max_norm: np.ndarray
    least_radii: np.ndarray


def top_k_join(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    max_pivots: int = 2048,
    block_rows: int = 2048,
    slice_rows: int = 8192,
) -> DataFrame:
    """Return each query's top `k` candidates: `query_id`, 1-based `rank`, `candidate_id`, `score`.

    Both inputs have an `id` and an integer `vector`. A query never matches the candidate with the
    same id, and matches all others if there are fewer than `k`. Ties are broken by smaller id.
    Scores are exact and clamped to the range of a long. The tuning parameters do not affect the
    result.

    Inputs are deduplicated by id, and rows with a null id, null vector or null vector element are
    dropped. Shorter vectors are zero-padded. Other columns are ignored. Empty input produces an
    empty result.
    """
    if min(k, max_pivots, block_rows, slice_rows) < 1:
        raise ValueError("k and all sizes must be positive")
    with scratch_tables(queries.sparkSession, "voronoi") as save:
        queries, candidates = _get_valid_vectors(queries), _get_valid_vectors(
            candidates
        )
        n_candidates = candidates.count()
        pivots = _sample_pivots(
            candidates, min(max_pivots, math.isqrt(n_candidates) + 1)
        )
        assign_cells = partial(_assign_cells, pivots=pivots)
        candidates = save(candidates.mapInArrow(assign_cells, _PLACED), heavy=True)
        queries = save(queries.mapInArrow(assign_cells, _PLACED), heavy=True)
        numbered = number_rows(queries, "n", ["cell", "id"])
        queries = save(
            numbered.selectExpr("id", "vector", f"n div {block_rows} AS block")
        )

        max_aggs = (F.max(name).alias(name) for name in ("radius", "norm"))
        cell_sizes = save(
            candidates.groupBy("cell").agg(count("*").alias("n_rows"), *max_aggs)
        )
        # Use k + 1, since one of the candidates may be a self-match.
        compute_bounds = partial(
            _compute_pruning_bounds,
            cells=_compute_cell_stats(candidates, cell_sizes, pivots, k + 1),
        )
        pruning_bounds = (
            queries.mapInArrow(
                compute_bounds, "block long, cell int, min_radius double"
            )
            .groupBy("block", "cell")
            .agg(F.min("min_radius").alias("min_radius"))
        )
        pruning_bounds = save(
            pruning_bounds.join(broadcast(cell_sizes.select("cell", "n_rows")), "cell")
        )

        def score_tile(tile: pa.Table) -> pa.Table:
            return _solve(as_batch(tile.sort_by("id")), k)

        rank_window = Window.partitionBy("query_id").orderBy(
            desc("score"), "candidate_id"
        )
        ranked = (
            _build_tiles(queries, candidates, pruning_bounds, cell_sizes, slice_rows)
            .groupBy("block", "slice")
            .applyInArrow(score_tile, "query_id long, candidate_id long, score long")
            .withColumn("rank", row_number().over(rank_window))
            .filter(col("rank") <= k)
        )
        return save_result(
            ranked.select("query_id", "rank", "candidate_id", "score"), "top-k"
        )


def _build_tiles(
    queries: DataFrame,
    candidates: DataFrame,
    pruning_bounds: DataFrame,
    cell_sizes: DataFrame,
    slice_rows: int,
) -> DataFrame:
    """Hash-partition each block's candidates into slices and replicate its queries to every slice."""
    blocks = pruning_bounds.groupBy("block").agg(
        ceil(F.sum("n_rows") / slice_rows).alias("n_slices")
    )
    candidate_rows = (
        salted_join(
            candidates,
            pruning_bounds.join(blocks, "block"),
            ["cell"],
            ["id"],
            counts=cell_sizes,
        )
        .filter("radius >= min_radius")
        .selectExpr(
            "block",
            "pmod(hash(id), n_slices) AS slice",
            "id",
            "vector",
            "false AS asks",
        )
    )
    query_rows = queries.join(blocks, "block").selectExpr(
        "block",
        "explode(sequence(0L, n_slices - 1)) AS slice",
        "id",
        "vector",
        "true AS asks",
    )
    return candidate_rows.union(query_rows)


def _get_valid_vectors(rows: DataFrame) -> DataFrame:
    rows = rows.select(col("id").cast("long"), col("vector").cast("array<long>"))
    return deduplicate_by_id(rows, "id").filter(forall("vector", isnotnull))


def _sample_pivots(candidates: DataFrame, n_pivots: int) -> np.ndarray:
    """Sample candidates as pivots, prepending the origin to guarantee at least one cell."""
    sampled = candidates.orderBy(xxhash64("id"), "id").limit(n_pivots).toArrow()
    return np.pad(
        _to_padded_matrix(sampled["vector"].combine_chunks()), ((1, 0), (0, 0))
    ).astype(float)


def _compute_cell_stats(
    candidates: DataFrame, cell_sizes: DataFrame, pivots: np.ndarray, n_nearest: int
) -> _CellStats:
    radius_window = Window.partitionBy("cell").orderBy("radius")
    nearest = (
        candidates.select(
            "cell", row_number().over(radius_window).alias("place"), "radius"
        )
        .filter(col("place") <= n_nearest)
        .toArrow()
    )
    least_radii = np.full((len(pivots), n_nearest), np.nan)
    least_radii[nearest["cell"].to_numpy(), nearest["place"].to_numpy() - 1] = nearest[
        "radius"
    ]
    maxima = np.full((2, len(pivots)), np.nan)
    nonempty_cells = cell_sizes.toArrow()
    maxima[:, nonempty_cells["cell"].to_numpy()] = (
        nonempty_cells["radius"],
        nonempty_cells["norm"],
    )
    return _CellStats(pivots, *maxima, least_radii)


def _to_padded_matrix(vectors: pa.ListArray, min_width: int = 0) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=min_width)), np.int64)
    matrix[enumerate_runs(lengths)] = vectors.flatten()
    return matrix


def _iter_padded_chunks(
    batches: Iterator[pa.RecordBatch], pivots: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield small chunks of rows, with their vectors and the pivots padded to the same width."""
    for batch in batches:
        for start in range(0, len(batch), _ROWS_AT_ONCE):
            chunk = batch.slice(start, _ROWS_AT_ONCE)
            vectors = _to_padded_matrix(chunk["vector"], pivots.shape[1]).astype(float)
            yield chunk, vectors, np.pad(
                pivots, ((0, 0), (0, vectors.shape[1] - pivots.shape[1]))
            )


def _assign_cells(
    batches: Iterator[pa.RecordBatch], pivots: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for chunk, vectors, padded_pivots in _iter_padded_chunks(batches, pivots):
        cell = (
            vectors @ padded_pivots.T - (padded_pivots**2).sum(axis=1) / 2
        ).argmax(axis=1)
        radius, norm = np.linalg.norm([vectors - padded_pivots[cell], vectors], axis=2)
        yield extend(chunk, cell=cell.astype(np.int32), radius=radius, norm=norm)


def _compute_pruning_bounds(
    batches: Iterator[pa.RecordBatch], cells: _CellStats
) -> Iterator[pa.RecordBatch]:
    """For each query block and cell, compute the radius below which candidates can be pruned."""
    n_nearest = cells.least_radii.shape[1]
    max_magnitude = np.nanmax(cells.max_norm + cells.max_radius, initial=0)
    for chunk, vectors, padded_pivots in _iter_padded_chunks(batches, cells.pivots):
        # Nonzero integer vectors have norm >= 1, and overestimating a norm only loosens the bounds.
        norms = np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
        pivot_scores = vectors @ padded_pivots.T
        best_cells = np.argsort(norms * cells.least_radii[:, 0] - pivot_scores, axis=1)[
            :, :_CELLS_TRIED
        ]
        lower_bounds = np.take_along_axis(pivot_scores, best_cells, 1)[:, :, None]
        lower_bounds = (
            lower_bounds - norms[:, :, None] * cells.least_radii[best_cells]
        ).reshape(len(chunk), -1)
        threshold = np.sort(np.nan_to_num(lower_bounds, nan=-np.inf), axis=1)[
            :, [-n_nearest]
        ]
        threshold -= _SLACK * norms * max_magnitude

        min_radius = (threshold - pivot_scores) / norms
        is_eligible = (min_radius <= cells.max_radius) & (
            norms * cells.max_norm >= threshold
        )
        min_radius = np.where(is_eligible, min_radius, np.inf)
        blocks = chunk["block"].to_numpy()
        for block in np.unique(blocks):
            block_min_radius = min_radius[blocks == block].min(axis=0)
            cell = np.flatnonzero(block_min_radius < np.inf).astype(np.int32)
            block_bounds = {
                "block": np.full(len(cell), block),
                "cell": cell,
                "min_radius": block_min_radius[cell],
            }
            yield pa.record_batch(block_bounds)


def _solve(tile: pa.RecordBatch, k: int) -> pa.Table:
    """Select the top k + 1 candidates for each query in the tile, then drop self-matches."""
    ids = tile["id"].to_numpy()
    vectors = _to_padded_matrix(tile["vector"])
    is_query = np.asarray(tile["asks"])
    # Use the fastest dtype that keeps scores exact: float64, int64 or arbitrary-precision integers.
    score_bound = np.abs(vectors.astype(float)).max(initial=0) ** 2 * vectors.shape[1]
    if score_bound < 2**53:
        vectors = vectors.astype(float)
    elif score_bound >= 2**62:
        vectors = vectors.astype(object)
    candidates = vectors[~is_query].T
    candidate_ids = ids[~is_query]
    query_positions = np.flatnonzero(is_query)
    n_best = min(k + 1, len(candidate_ids))
    results = [np.empty((3, 0), np.int64)]
    for start in range(0, len(query_positions) if n_best else 0, _ROWS_AT_ONCE):
        chunk = query_positions[start : start + _ROWS_AT_ONCE]
        scores = np.clip(vectors[chunk] @ candidates, _LONG.min, _LONG.max).astype(
            np.int64
        )
        threshold = np.partition(scores, -n_best, axis=1)[:, [-n_best]]
        query_idx, candidate_idx = np.nonzero(scores >= threshold)
        order = np.lexsort(
            (-candidate_idx, scores[query_idx, candidate_idx], -query_idx)
        )[::-1]
        order = order[enumerate_runs(np.bincount(query_idx))[1] < n_best]
        query_idx = query_idx[order]
        candidate_idx = candidate_idx[order]
        results.append(
            [
                ids[chunk][query_idx],
                candidate_ids[candidate_idx],
                scores[query_idx, candidate_idx],
            ]
        )
    results = np.concatenate(results, axis=1)
    return pa.table(
        [*results[:, results[0] != results[1]].copy()],
        ["query_id", "candidate_id", "score"],
    )
