"""Tests for the pruned vector search against a brute-force baseline."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from keelgap.llm import plain_sql, queries, vector_search
from keelgap.llm.vector_search import quantise, segment_statistics, top_k
from keelgap.storage.workspace import create_local_table
from tests.comparing import assert_rows_equal, assert_tables_equal
from tests.llm.corpus import run_duckdb_query, with_clashing_columns


def table(session, rows: list[tuple]):
    return with_clashing_columns(
        create_local_table(session, rows, "vec_id long, vector array<long>")
    )


@given(
    st.lists(st.tuples(*[st.integers(-300, 300)] * 2), min_size=1), st.integers(1, 9)
)
def test_segment_statistics_give_lower_bound_on_distance(components, length):
    pair = np.array(components).T
    left_stats, right_stats = segment_statistics(pair, length)
    assert (
        np.square(left_stats - right_stats).sum()
        <= np.square(pair[0] - pair[1]).sum() + 1e-6
    )


@pytest.mark.parametrize("metric", ["inner_product", "euclidean"])
def test_top_k_matches_brute_force_across_blocks_with_duplicate_vectors(
    cramped, metric
):
    vectors = np.random.default_rng(1).integers(-4, 5, (600, 13))
    vectors[::3] = vectors[0]
    vectors_df = table(cramped, list(enumerate(vectors.tolist())))
    expected = []
    for query_id in range(0, 600, 20):
        query = vectors[query_id]
        scores = (
            -np.square(vectors - query).sum(axis=1)
            if metric == "euclidean"
            else vectors @ query
        )
        neighbours = sorted(
            (-int(score), id_) for id_, score in enumerate(scores) if id_ != query_id
        )[:7]
        expected += [
            (query_id, rank, id_, -score)
            for rank, (score, id_) in enumerate(neighbours, 1)
        ]
    actual = top_k(
        vectors_df.filter("vec_id % 20 = 0"),
        vectors_df,
        7,
        metric,
        block_components=300,
    )
    assert_rows_equal(actual, expected)


def test_pruning_skips_exact_scoring_for_most_pairs(monkeypatch):
    vectors = np.random.default_rng(2).integers(-9, 10, (5000, 64)).cumsum(axis=1)
    arrow_table = pa.table({"vec_id": range(5000), "vector": vectors.tolist()})
    batch_sizes = []
    original_exact_scores = vector_search._exact_scores

    def spy_exact_scores(left, right, metric):
        batch_sizes.append(len(left))
        return original_exact_scores(left, right, metric)

    monkeypatch.setattr(vector_search, "_exact_scores", spy_exact_scores)
    assert (
        vector_search._search_tile(
            arrow_table[:50], arrow_table, 5, "inner_product"
        ).num_rows
        == 250
    )
    assert sum(batch_sizes) < 0.02 * 50 * 5000


def test_top_k_handles_duplicates_nulls_mixed_lengths_and_overflow(spark):
    rows = [
        (1, [1, 2]),
        (1, [1, 2]),
        (2, [3]),
        (3, []),
        (4, None),
        (5, [9, None]),
        (None, [9, 9]),
        (6, [2**62, 2**62]),
    ]
    actual = top_k(table(spark, rows[:2]), table(spark, rows), k=5)
    assert_rows_equal(actual, [(1, 1, 6, 2**63 - 1024), (1, 2, 2, 3), (1, 3, 3, 0)])


def test_quantise_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    input_vectors = [[-0.001, 0.999], [float("nan")], [float("-inf")], [None], None]
    df = create_local_table(
        spark, [(vector,) for vector in input_vectors], "v array<float>"
    )
    actual = [vector for (vector,) in df.select(quantise(col("v"), 256)).collect()]
    assert actual == [[-1, 255], None, None, None, None]


def test_top_k_is_empty_without_queries_or_candidates(spark):
    empty_df = table(spark, [])
    single_row_df = table(spark, [(1, [1])])
    for inputs in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert top_k(*inputs, k=3).isEmpty()


def test_nearest_vectors_matches_reference_sql(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    assert_tables_equal(
        queries.nearest_vectors(spark, data_dir),
        run_duckdb_query(data_dir, plain_sql.NEAREST_VECTORS),
    )
