"""Tests for water-filling budget allocation and seeded document resampling."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from keelgap.llm import mixing, plain_sql, queries
from keelgap.llm.mixing import MixConfig
from keelgap.storage.workspace import create_local_table
from tests.comparing import assert_rows_equal, assert_tables_equal, to_sorted_rows
from tests.llm.corpus import run_duckdb_query, make_documents, uses_python_udf


def make_corpus(session, rows: list[tuple]):
    return make_documents(session, rows, "source string")


def make_weights(session, **weights: float):
    return create_local_table(
        session, list(weights.items()), "source string, weight double"
    )


def sum_taken_by_source(allocation):
    return allocation.groupBy("source", "target").agg(F.sum("taken"))


def test_redistributed_budget_can_push_another_source_to_its_cap(spark, capsys):
    """With a 300-word budget, a's share of 100 is capped at 20, then b's 140 is capped at 120."""
    rows = [
        (i, "word", source) for i, source in enumerate("a" * 10 + "b" * 60 + "c" * 130)
    ]
    allocation = mixing.allocate_copies(
        make_corpus(spark, rows), make_weights(spark, a=1, b=1, c=1), MixConfig(1.5, 2)
    )
    assert_rows_equal(
        sum_taken_by_source(allocation),
        [("a", 20, 20), ("b", 120, 120), ("c", 160, 160)],
    )
    assert not uses_python_udf(allocation, capsys)


def test_excess_budget_respects_caps_and_skips_unweighted_or_empty_sources(spark):
    rows = [(1, "a b", "a"), (2, "a", "unlisted"), (3, "a", "zero"), (4, None, "empty")]
    weights = make_weights(spark, a=1, zero=0, empty=5, absent=9)
    allocation = mixing.allocate_copies(
        make_corpus(spark, rows), weights, MixConfig(budget=10, max_epochs=3)
    )
    unused = [(source, 0, 0) for source in ("unlisted", "zero", "empty")]
    assert_rows_equal(sum_taken_by_source(allocation), [("a", 6, 6), *unused])


def test_round_robin_weights_follow_code_point_order_with_nulls_last(spark):
    rows = [(1, "", source) for source in (None, "b", "😀", "Z", "", "￮", "b")]
    expected = zip(["", "Z", "b", "￮", "😀", None], [3, 1, 2, 3, 1, 2])
    assert_rows_equal(
        mixing.assign_round_robin_weights(make_corpus(spark, rows), (3, 1, 2)), expected
    )


@pytest.fixture(scope="module")
def skewed() -> list[tuple]:
    rng = random.Random(1)
    sources = ["hot", "hot", "hot", None, *map(str, range(5))]
    rows = [(i, "w\t" * rng.randint(0, 20), rng.choice(sources)) for i in range(2000)]
    return [*rows, rows[0], (None, "a b\x0bc", "hot"), (-1, None, None)]


def test_allocation_is_within_half_a_document_of_target_regardless_of_partitioning(
    spark, cramped, skewed
):
    def allocate(docs, seed: int = 0):
        return mixing.allocate_copies(
            docs,
            mixing.assign_round_robin_weights(docs, (3, 1, 2)),
            MixConfig(1.2, 2, seed),
        )

    allocation = allocate(make_corpus(spark, skewed))
    totals = to_sorted_rows(sum_taken_by_source(allocation))
    assert all(abs(taken - target) <= 10 for _, target, taken in totals)
    [total_words] = allocation.agg(F.sum("size")).first()
    assert sum(target for _, target, _ in totals) == pytest.approx(1.2 * total_words)
    assert_rows_equal(
        allocation.filter("doc_id IS NULL OR doc_id < 0").select("size"), [(2,), (0,)]
    )
    assert_tables_equal(
        allocation, allocate(make_corpus(cramped, skewed[::-1]).repartition(7))
    )
    assert to_sorted_rows(allocation) != to_sorted_rows(
        allocate(make_corpus(spark, skewed), seed=1)
    )


def test_mix_corpus_replicates_full_rows_as_allocated(spark, skewed):
    docs = make_corpus(spark, skewed)
    weights = make_weights(spark, hot=1, **{"0": 1, "1": 0.01})
    mixed = mixing.mix_corpus(docs, weights)
    expected = Counter()
    for doc_id, copies in (
        mixing.allocate_copies(docs, weights).select("doc_id", "copies").collect()
    ):
        expected[doc_id, "copies"] += copies
    assert mixed.columns == docs.columns
    assert Counter(to_sorted_rows(mixed.select("doc_id", "copies"))) == +expected


def test_empty_input(spark):
    docs = make_corpus(spark, [])
    assert mixing.allocate_copies(
        docs, mixing.assign_round_robin_weights(docs, (1,))
    ).isEmpty()


def test_query_targets_match_reference_sql(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    result = queries.source_mix(spark, data_dir)
    expected = run_duckdb_query(data_dir, plain_sql.MIX_TARGETS)
    assert_tables_equal(result.select(expected.column_names), expected)
    assert result.filter("taken > 2 * size").isEmpty()
