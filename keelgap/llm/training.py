"""Shared training utilities: bounded sampling, vocabulary selection and an optimiser."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    greatest,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from keelgap.operators.lookups import skew_aware_left_join
from keelgap.storage.workspace import materialise

Weights = dict[str, np.ndarray]


def held_out(n_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the first of ``n_folds`` folds; false for null ids."""
    return expr(f"coalesce(crc32(CAST(doc_id AS STRING)) % {n_folds} = 0, false)")


def balanced_sample(df: DataFrame, label_col: str, limit: int) -> DataFrame:
    """Sample at most ``limit`` distinct rows by hash, stratified equally by ``label_col``.

    ``stands_for`` is the sample weight: how many rows with the same label a sampled row represents.
    """
    label_counts = materialise(
        df.groupBy(label_col).agg(count("*").alias("n_rows")), "label-sizes"
    )
    rows_per_label = limit / max(1, label_counts.count())
    weighted = skew_aware_left_join(df, label_counts, [label_col], "n_rows").select(
        *df.columns,
        greatest(col("n_rows") / rows_per_label, lit(1.0)).alias("stands_for"),
    )
    priority = shiftrightunsigned(xxhash64(*df.columns), 11) / 2**53 * col("stands_for")
    return (
        weighted.filter(priority < 1)
        .distinct()
        .orderBy(priority, *df.columns)
        .limit(limit)
    )


def select_most_frequent(counts: DataFrame, count_col: str, limit: int) -> DataFrame:
    """Filter a materialised table by the lowest ``count_col`` cutoff that keeps at most ``limit`` rows."""
    histogram = (
        counts.groupBy(col(count_col).alias("value")).count().orderBy(desc("value"))
    )
    # The sum of distinct counts grows quickly, so the histogram has far fewer than ``limit`` rows.
    values, n_rows = (
        column.to_numpy() for column in histogram.limit(limit).toArrow().columns
    )
    cutoffs = values[np.cumsum(n_rows) <= limit]
    return (
        counts.filter(col(count_col) >= int(cutoffs[-1]))
        if len(cutoffs)
        else counts.limit(0)
    )


def softmax(logits: np.ndarray, axis: int) -> np.ndarray:
    """Convert logits to probabilities in place."""
    logits -= logits.max(axis=axis, keepdims=True)
    np.exp(logits, out=logits)
    logits *= 1 / logits.sum(axis=axis, keepdims=True)
    return logits


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def sum_by_row(row_indices: np.ndarray, columns: np.ndarray, n_rows: int) -> np.ndarray:
    """Accumulate per-lookup gradients into an embedding table gradient, one column at a time."""
    sums = [np.bincount(row_indices, column, n_rows) for column in columns]
    return np.stack(sums, axis=1).astype(columns.dtype)


class Adam:
    """Adam optimiser (Kingma and Ba, 2015). Updates the given weights in place."""

    def __init__(self, weights: Weights) -> None:
        self._weights = weights
        self._mean = {name: np.zeros_like(values) for name, values in weights.items()}
        self._square = {name: np.zeros_like(values) for name, values in weights.items()}
        self._steps = 0

    def step(self, gradients: Weights, rate: float) -> None:
        """Apply one update from ``gradients`` with learning rate ``rate``."""
        self._steps += 1
        rate *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            first_moment = self._mean[name]
            second_moment = self._square[name]
            gradient = (
                gradient + 1e-15
            )  # Stops zero gradients decaying the moments into slow subnormals.
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            self._weights[name] -= rate * first_moment / (np.sqrt(second_moment) + 1e-7)
