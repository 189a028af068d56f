"""Tests for exact deduplication against a reference that groups by the full text."""

import hashlib
import random

import pytest

from keelgap.llm import exact_dedup, plain_sql, queries
from keelgap.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    tree_aggregate,
)
from tests.comparing import assert_rows_equal, assert_tables_equal
from tests.llm.corpus import run_duckdb_query, make_documents, uses_python_udf

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, "a"),
    (4, "a "),
    (5, "A"),
    (6, "twice"),
    (6, "twice"),
    (6, "same id"),
    (None, "a"),
    (None, "no id"),
    (None, "no id"),
    (-(2**63), "é" * 1_000_000),
    (2**63 - 1, "é" * 1_000_000),
]


def reference_dedup(rows: list[tuple], pick) -> list[tuple]:
    ids_by_text = {}
    for doc_id, text in rows:
        ids_by_text.setdefault(text or "", []).append(doc_id)
    expected = []
    for text, ids in ids_by_text.items():
        canonical_id = pick(
            (doc_id for doc_id in ids if doc_id is not None), default=None
        )
        digest, canonical_index = hashlib.sha256(text.encode()).hexdigest(), ids.index(
            canonical_id
        )
        expected += [
            (id_, canonical_id, len(ids), i == canonical_index, digest)
            for i, id_ in enumerate(ids)
        ]
    return expected


@pytest.mark.parametrize(("keep", "pick"), [("smallest", min), ("largest", max)])
def test_edge_cases_match_reference(spark, keep, pick, capsys):
    result = find_exact_duplicates(make_documents(spark, EDGE_CASE_ROWS), keep)
    assert_rows_equal(result, reference_dedup(EDGE_CASE_ROWS, pick))
    assert not uses_python_udf(result, capsys)


def test_handles_skewed_text_across_many_partitions_and_lanes(cramped):
    rng = random.Random(1)
    rows = [(i, "hot" if i % 3 == 0 else str(rng.randrange(1500))) for i in range(3000)]
    result = find_exact_duplicates(
        make_documents(cramped, rows).repartition(19), run_length=50
    )
    assert_rows_equal(result, reference_dedup(rows, min))


def test_equal_digests_merge_only_when_length_and_sha256_match(spark):
    entries = spark.range(60).selectExpr(
        "struct(7L AS digest, id % 2 AS n_bytes, binary(string(id % 3)) AS sha256) AS identity",
        "id AS origin",
        "id AS identifier",
    )
    merged = tree_aggregate(entries, lanes=2, rounds=3)
    assert_rows_equal(
        merged.select("least", "copies"), [(min_id, 10) for min_id in range(6)]
    )


def test_raises_when_all_hashes_collide(spark, monkeypatch):
    constant_identity = (
        "named_struct('digest', 0L, 'n_bytes', 0, 'sha256', X'00') AS identity"
    )
    monkeypatch.setattr(exact_dedup, "_IDENTITY", constant_identity)
    with pytest.raises(RuntimeError, match="different texts"):
        find_exact_duplicates(make_documents(spark, [(1, "a"), (2, "b")]))


def test_drop_exact_duplicates_keeps_one_full_row_per_text(spark):
    docs = make_documents(spark, EDGE_CASE_ROWS)
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = [
        (row[0], "copies") for row in reference_dedup(EDGE_CASE_ROWS, min) if row[3]
    ]
    assert_rows_equal(deduplicated.select("doc_id", "copies"), expected)


def test_empty_input(spark):
    assert find_exact_duplicates(make_documents(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    assert_tables_equal(
        queries.exact_dedup(spark, data_dir),
        run_duckdb_query(data_dir, plain_sql.EXACT_DEDUP),
    )
