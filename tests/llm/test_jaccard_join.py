"""Tests for DivideSkip and the Jaccard join against brute-force pairwise comparison."""

import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from keelgap.llm import jaccard_screen, plain_sql, queries
from keelgap.llm.divide_skip import InvertedIndex
from keelgap.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from keelgap.llm.shingles import SimilarityConfig
from tests.comparing import assert_rows_equal, assert_tables_equal
from tests.llm.corpus import run_duckdb_query, make_documents, words

ELEMENT_SETS = st.sets(st.integers(0, 12), min_size=1)


def reference_jaccard_join(
    rows: list[tuple], similarity: SimilarityConfig
) -> list[tuple]:
    def extract_shingles(text: str | None) -> set:
        tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        starts = range(max(len(tokens) - similarity.words + 1, 1) if tokens else 0)
        return {tuple(tokens[start : start + similarity.words]) for start in starts}

    sets = [extract_shingles(text) for _, text in rows]
    threshold = Fraction(str(similarity.threshold))
    clusters = [{i} for i in range(len(rows))]
    n_links = [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(sets[a] & sets[b])
        if overlap and overlap >= threshold * (len(sets[a]) + len(sets[b]) - overlap):
            n_links[a], n_links[b] = n_links[a] + 1, n_links[b] + 1
            for member in (merged := clusters[a] | clusters[b]):
                clusters[member] = merged
    return [
        (
            doc_id,
            len(shingles),
            min({rows[i][0] for i in members} - {None}, default=None),
            links,
        )
        for (doc_id, _), shingles, members, links in zip(rows, sets, clusters, n_links)
    ]


def apply_random_edits(
    rng: random.Random, original: list[str], n_edits: int
) -> list[str]:
    edited = original.copy()
    for _ in range(n_edits):
        pos = rng.randrange(len(edited))
        edited[pos : pos + rng.randint(0, 1)] = words(rng, rng.randint(0, 2))
    return edited


@given(
    st.lists(ELEMENT_SETS, min_size=1),
    ELEMENT_SETS,
    st.integers(1, 8),
    st.integers(0, 3),
)
def test_search_returns_sets_meeting_min_overlap(sets, query, min_overlap, first_slot):
    elements = np.array([element for element_set in sets for element in element_set])
    index = InvertedIndex(elements, np.array(list(map(len, sets))))
    overlaps = [
        (slot, len(element_set & query)) for slot, element_set in enumerate(sets)
    ][first_slot:]
    result = index.search(np.array(list(query)), min_overlap, first_slot)
    assert list(zip(*result)) == [(slot, n) for slot, n in overlaps if n >= min_overlap]


@given(
    st.lists(st.sampled_from("ab="), min_size=1, max_size=80).filter(
        lambda tags: "=" in tags
    )
)
def test_prefilter_keeps_pairs_at_similarity_threshold(membership):
    similarity = SimilarityConfig(threshold=membership.count("=") / len(membership))
    sets = [
        [i for i, tag in enumerate(membership) if tag in (side, "=")] for side in "ab"
    ]
    sizes = np.array(list(map(len, sets)))
    samples, max_misses = jaccard_screen.sample_shingles(
        np.concatenate(sets), sizes, similarity
    )
    left, right = map(set, samples.to_pylist())
    assert len(left - right) <= max_misses[0] and len(right - left) <= max_misses[1]


@pytest.fixture(scope="module")
def odd_rows() -> list[tuple]:
    rng = random.Random(1)
    words_a = words(rng, 23)
    words_b = words(rng, 23)
    long_doc_words = words(rng, 100_000)
    return [
        (1, " ".join(words_a)),
        (2, " ".join(words_a[:20])),
        (3, " ".join(words_b)),
        (4, " ".join(words_b[:19])),
        (5, None),
        (6, ""),
        (7, " \t\n"),
        (8, "Two  WORDS"),
        (9, "two\x0bwords\r"),
        (10, "two words"),
        (11, "É"),
        (12, "é"),
        (13, "la " * 50),
        (14, "la " * 4),
        (15, "la " * 3),
        (16, "repeated row"),
        (16, "repeated row"),
        (16, "same id"),
        (None, "two words"),
        (None, "no id"),
        (17, " ".join(long_doc_words)),
        (18, " ".join(apply_random_edits(rng, long_doc_words, 500))),
    ]


def test_edge_cases_and_threshold_boundary_match_reference(spark, odd_rows):
    expected = reference_jaccard_join(odd_rows, SimilarityConfig(4, 0.85))
    assert [row[2] for row in expected[:4]] == [1, 1, 3, 4]
    assert_rows_equal(
        cluster_near_duplicates(
            make_documents(spark, odd_rows), SimilarityConfig(4, 0.85)
        ),
        expected,
    )


@pytest.mark.parametrize("count_links", [True, False])
def test_handles_large_cluster_long_chain_and_common_passage_across_blocks(
    cramped, count_links
):
    rng = random.Random(2)
    cluster_words = words(rng, 80)
    passage = words(rng, 50)
    chain_words = words(rng, 400)
    texts = [
        *(
            apply_random_edits(rng, cluster_words, rng.randint(0, 3))
            for _ in range(200)
        ),
        *(passage + words(rng, rng.randint(1, 60)) for _ in range(100)),
        *(chain_words[start : start + 60] for start in range(0, 340, 5)),
        *(words(rng, 30) for _ in range(30)),
    ]
    rows = list(enumerate(" ".join(text) for text in rng.sample(texts, len(texts))))
    result = cluster_near_duplicates(
        make_documents(cramped, rows), count_links=count_links, block_shingles=8000
    )
    assert_rows_equal(
        result,
        [
            row[: 3 + count_links]
            for row in reference_jaccard_join(rows, SimilarityConfig())
        ],
    )


def test_drop_near_duplicates_keeps_one_full_row_per_cluster(spark, odd_rows):
    docs = make_documents(spark, odd_rows)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected_ids = [1, 3, 4, 5, 6, 7, 8, 10, 11, 12, 13, 14, 15, 16, 16, None, 17]
    assert_rows_equal(
        deduplicated.select("doc_id", "node"),
        [(doc_id, "node") for doc_id in expected_ids],
    )


def test_empty_input(spark):
    assert cluster_near_duplicates(make_documents(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    assert_tables_equal(
        queries.jaccard_join(spark, data_dir),
        run_duckdb_query(data_dir, plain_sql.JACCARD_CLASSES),
    )
