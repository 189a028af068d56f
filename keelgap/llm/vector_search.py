"""Exact nearest neighbour search on integer vectors, pruned by multi-resolution segment statistics.

Split two vectors into segments of length ``l``. Their squared distance is at least the sum over the
segments of ``l * ((mean - mean')**2 + (std - std')**2)``, and shorter segments give a tighter
lower bound. Each pair is tested against the bounds from coarse to fine, and its exact score is
computed only if it is not pruned. An inner product is ``(|q|**2 + |x|**2 - distance**2) / 2``, so
the same bounds apply to it.

Queries and candidates are partitioned into bounded blocks; each task searches one pair of blocks.
"""

import math
from collections.abc import Iterator
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    floor,
    forall,
    lit,
    row_number,
    transform,
    when,
)

from keelgap.llm.arrays import positions_within_runs
from keelgap.storage.workspace import materialise

Metric = Literal["inner_product", "euclidean"]

# Upper limit on the average number of vector components per block.
BLOCK_COMPONENTS = 2**20

_QUERY_BATCH_SIZE = 256
_CANDIDATE_BATCH_SIZE = 1024
# Above this fraction of unpruned pairs, a dense matrix product is cheaper than gathering them.
_DENSITY_THRESHOLD = 1 / 32
_MAX_SCORE = 2**63 - 1024


def quantise(vector: Column, scale: float) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any is null or not finite."""
    all_finite = forall(vector, lambda x: coalesce(F.abs(x) < float("inf"), lit(False)))
    return when(
        all_finite, transform(vector, lambda x: floor(x.cast("double") * scale))
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    metric: Metric = "inner_product",
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have a ``vec_id`` and an integer ``vector``. The score is the inner product or the
    negated squared distance, saturating at the limits of a long. Ties go to the smaller id, and a
    query never matches its own id. Rows with a null id, vector or component are dropped. Rows are
    deduplicated by id, keeping the lexicographically smallest vector. Short vectors are zero-padded.
    """
    if k < 1 or metric not in ("inner_product", "euclidean"):
        raise ValueError(f"cannot search for {k} neighbours by {metric}")
    queries, n_query_blocks = _assign_blocks(queries, "query_block", block_components)
    candidates, n_candidate_blocks = _assign_blocks(
        candidates, "candidate_block", block_components
    )
    tile_keys = ("query_block", "candidate_block")

    def search(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        return _search_tile(query_table, candidate_table, k, metric)

    tile_results = (
        _replicate_across_blocks(queries, "candidate_block", n_candidate_blocks)
        .groupBy(*tile_keys)
        .cogroup(
            _replicate_across_blocks(candidates, "query_block", n_query_blocks).groupBy(
                *tile_keys
            )
        )
        .applyInArrow(search, "query_id long, vec_id long, score long")
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = tile_results.withColumn("rank", row_number().over(rank_window))
    return ranked.filter(col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _assign_blocks(
    df: DataFrame, block_col: str, block_components: int
) -> tuple[DataFrame, int]:
    valid_rows = df.selectExpr(
        "CAST(vec_id AS BIGINT) AS vec_id", "CAST(vector AS ARRAY<BIGINT>) AS vector"
    ).filter("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    vectors = materialise(
        valid_rows.groupBy("vec_id").agg(F.min("vector").alias("vector")), "vectors"
    )
    n_components = vectors.selectExpr(
        "count(*) * greatest(max(size(vector)), 1)"
    ).first()[0]
    n_blocks = max(1, math.ceil(n_components / block_components))
    return (
        vectors.withColumn(block_col, expr(f"int(pmod(xxhash64(vec_id), {n_blocks}))")),
        n_blocks,
    )


def _replicate_across_blocks(df: DataFrame, block_col: str, n_blocks: int) -> DataFrame:
    return df.withColumn(block_col, expr(f"explode(sequence(0, {n_blocks - 1}))"))


def segment_statistics(vectors: np.ndarray, length: int) -> np.ndarray:
    """Return segment means and standard deviations, scaled so row distances are lower bounds."""
    padded = np.pad(vectors.astype(float), ((0, 0), (0, -vectors.shape[1] % length)))
    segments = padded.reshape(len(vectors), -1, length)
    return math.sqrt(length) * np.hstack([segments.mean(axis=2), segments.std(axis=2)])


class _VectorBlock:
    """Vectors sorted by id, with their segment statistics from coarse to fine."""

    def __init__(self, table: pa.Table, width: int) -> None:
        table = table.sort_by("vec_id")
        list_array = table["vector"].combine_chunks()
        self.ids = table["vec_id"].to_numpy()
        self.vectors = np.zeros((len(list_array), width), np.int64)
        value_mask = np.arange(width) < list_array.value_lengths().to_numpy()[:, None]
        self.vectors[value_mask] = list_array.flatten().to_numpy()
        self.norms = np.square(self.vectors.astype(float)).sum(axis=1)
        lengths = sorted(
            {max(2, math.ceil(width / n_segments)) for n_segments in (2, 8, 16, 32)}
        )
        self.levels = [
            segment_statistics(self.vectors, length) for length in reversed(lengths)
        ]


def _search_tile(
    query_table: pa.Table, candidate_table: pa.Table, k: int, metric: Metric
) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if query_table.num_rows and candidate_table.num_rows:
        lengths_by_table = (
            table["vector"].combine_chunks().value_lengths()
            for table in (query_table, candidate_table)
        )
        width = max(
            1, *(int(np.max(lengths.to_numpy())) for lengths in lengths_by_table)
        )
        queries = _VectorBlock(query_table, width)
        candidates = _VectorBlock(candidate_table, width)
        for start in range(0, len(queries.ids), _QUERY_BATCH_SIZE):
            batch_rows = np.arange(
                start, min(start + _QUERY_BATCH_SIZE, len(queries.ids))
            )
            results.append(_search(queries, batch_rows, candidates, k, metric))
    return pa.table(
        dict(zip(("query_id", "vec_id", "score"), np.hstack(results), strict=True))
    )


def _search(
    queries: _VectorBlock,
    rows: np.ndarray,
    candidates: _VectorBlock,
    k: int,
    metric: Metric,
):
    """Scan candidates in ascending id order, so later ones must strictly exceed the k-th score."""
    best = np.empty((3, 0), np.int64)
    min_scores = np.full(len(queries.ids), -np.inf)
    for columns in _growing_ranges(len(candidates.ids), k):
        query_indices, candidate_indices = _prune_candidate_pairs(
            queries, rows, candidates, columns, min_scores, metric
        )
        scores = _exact_scores(
            queries.vectors[query_indices],
            candidates.vectors[candidate_indices],
            metric,
        )
        best = np.hstack([best, [query_indices, candidate_indices, scores]])
        best = best[:, np.lexsort((best[1], -best[2], best[0]))]
        rank = positions_within_runs(np.unique(best[0], return_counts=True)[1])
        min_scores[best[0, rank == k - 1]] = best[2, rank == k - 1] + 1
        best = best[:, rank < k]
    return np.array([queries.ids[best[0]], candidates.ids[best[1]], best[2]])


def _growing_ranges(n: int, k: int) -> Iterator[np.ndarray]:
    """Yield growing index ranges, starting small because pruning needs initial top-k scores."""
    start = 0
    while start < n:
        end = min(n, start + min(max(start, 4 * k), _CANDIDATE_BATCH_SIZE))
        yield np.arange(start, end)
        start = end


def _prune_candidate_pairs(
    queries: _VectorBlock,
    rows: np.ndarray,
    candidates: _VectorBlock,
    columns: np.ndarray,
    min_scores: np.ndarray,
    metric: Metric,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs whose lower bound at every level is within the distance ``min_scores`` allows."""
    norms = queries.norms[rows, None] + candidates.norms[columns]
    thresholds = min_scores[rows, None]
    max_sq_distance = (
        norms - 2 * thresholds if metric == "inner_product" else -thresholds
    )
    max_sq_distance = (
        max_sq_distance + 1e-9 * norms
    )  # Add a tolerance so rounding never prunes a pair.
    active = queries.ids[rows, None] != candidates.ids[columns]
    for query_stats, candidate_stats in zip(
        queries.levels, candidates.levels, strict=True
    ):
        if active.mean() > _DENSITY_THRESHOLD:
            active &= (
                norms - 2 * query_stats[rows] @ candidate_stats[columns].T
                <= max_sq_distance
            )
        else:
            pairs = np.nonzero(active)
            products = np.einsum(
                "ij,ij->i",
                query_stats[rows[pairs[0]]],
                candidate_stats[columns[pairs[1]]],
            )
            active[pairs] = norms[pairs] - 2 * products <= max_sq_distance[pairs]
    row, column = np.nonzero(active)
    return rows[row], columns[column]


def _exact_scores(left: np.ndarray, right: np.ndarray, metric: Metric) -> np.ndarray:
    def compute_scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        if metric == "euclidean":
            return -np.einsum("ij,ij->i", a - b, a - b)
        return np.einsum("ij,ij->i", a, b)

    approx_scores = compute_scores(left.astype(float), right.astype(float))
    limit = np.where(approx_scores < 0, -_MAX_SCORE, _MAX_SCORE)
    return np.where(
        np.abs(approx_scores) < _MAX_SCORE, compute_scores(left, right), limit
    )
