"""Tests for the GRU against a step-by-step reference, and for scores against unigram counts."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from keelgap.llm import gru, queries
from keelgap.llm.gru import END, Architecture
from keelgap.llm.lm_scoring import score_documents
from keelgap.llm.training import held_out
from tests.comparing import assert_rows_equal, assert_tables_equal, to_sorted_rows
from tests.llm.corpus import run_duckdb_query, make_documents, random_text
from tests.llm.gradients import assert_gradients

TINY_ARCHITECTURE = Architecture(embedding=3, hidden=4, classes=3, class_size=4)
BASELINE_COLUMNS = (
    "doc_id",
    "held_out",
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
)


@pytest.fixture
def weights() -> dict:
    rng = np.random.default_rng(1)
    initial_weights = gru.initialise_weights(
        TINY_ARCHITECTURE, np.arange(1.0, 13), seed=0
    )
    return {
        name: values + rng.normal(0, 0.5, values.shape)
        for name, values in initial_weights.items()
    }


def reference_score(weights: dict, token_ids: list[int]) -> float:
    state = np.zeros(TINY_ARCHITECTURE.hidden)
    total = 0.0
    for prev_id, token_id in zip([END, *token_ids], token_ids):
        input_proj = np.split(
            weights["input"] @ weights["embedding"][prev_id] + weights["bias"][:, 0], 3
        )
        hidden_proj = np.split(weights["recurrent"] @ state, 3)
        reset, update = (
            1 / (1 + np.exp(-input_proj[i] - hidden_proj[i])) for i in (0, 1)
        )
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        class_id, member_id = divmod(token_id, TINY_ARCHITECTURE.class_size)
        for layer, target in (
            (weights["class"], class_id),
            (weights["member"][class_id], member_id),
        ):
            logits = layer @ np.append(state, 1)
            total += logits[target] - np.logaddexp.reduce(logits)
    return total


def reference_baseline_scores(rows: list[tuple]) -> list[tuple]:
    tokens = [[*(text or "").encode().lower().split(), None] for _, text in rows]
    held_out_mask = [
        id_ is not None and zlib.crc32(str(id_).encode()) % 10 == 0 for id_, _ in rows
    ]
    counts = Counter(
        token
        for doc_tokens, held_out in zip(tokens, held_out_mask)
        if not held_out
        for token in doc_tokens
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    return [
        (
            doc_id,
            held_out,
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
            counts.total(),
            base_score,
        )
        for (doc_id, _), doc_tokens, held_out in zip(rows, tokens, held_out_mask)
        for base_score in [
            math.fsum(
                math.log10((counts[token] + 0.1) / smoothed_total)
                for token in doc_tokens
            )
        ]
    ]


def test_window_gradients_with_initial_state_match_numerical_gradients(weights):
    rng = np.random.default_rng(2)
    (inputs, targets), state = rng.integers(0, 12, (2, 9, 5)), rng.normal(size=(4, 5))

    def loss() -> float:
        states = gru.forward(weights, inputs, state).after
        return (
            -gru.HierarchicalSoftmax(weights, states, targets).log_likelihoods().mean()
        )

    assert END in inputs
    assert_gradients(loss, weights, gru.gradients(weights, inputs, targets, state)[0])


def test_batched_scores_across_windows_match_per_text_reference(weights):
    rng = np.random.default_rng(3)
    texts = [[*rng.integers(1, 12, n), END] for n in (3000, 0, 7, 2900, 0, 150, 1)]
    scores = gru.log_likelihoods(
        weights, np.concatenate(texts), np.array(list(map(len, texts)))
    )
    assert scores == pytest.approx([reference_score(weights, text) for text in texts])


def test_softmax_probabilities_sum_to_one(weights):
    states = np.tile(np.array([0.3, -0.8, 0.1, 0.9])[:, None], (1, 1, 12))
    log_probs = gru.HierarchicalSoftmax(
        weights, states, np.arange(12)[None]
    ).log_likelihoods()
    assert np.exp(log_probs).sum() == pytest.approx(1)


def test_edge_case_scores_match_for_broadcast_and_joined_counts(spark):
    rng = random.Random(1)
    rows = [(i, random_text(rng, 40, "abC")) for i in range(60)]
    rows += [rows[0], (None, "no id"), (60, None), (61, ""), (62, " \x0bÉ é x\x1f\r\n")]
    rows += [(63, random_text(rng, 20_000)), (64, "x" * 100_000)]
    broadcast, joined = (
        score_documents(
            make_documents(spark, rows),
            held_out(10),
            TINY_ARCHITECTURE,
            common_tokens=limit,
        )
        for limit in (10**6, 1)
    )
    assert_rows_equal(
        broadcast.select(*BASELINE_COLUMNS), reference_baseline_scores(rows)
    )
    assert_tables_equal(broadcast, joined)
    assert broadcast.filter("NOT (score < 0 AND score > -1e9)").isEmpty()


def test_model_learns_word_order_from_training_split_only(spark):
    rng = random.Random(2)
    cycle = [f"w{i}" for i in range(20)] * 3
    train_rows = [(i, " ".join(cycle[rng.randrange(20) :])) for i in range(600)]
    held_out_rows = [(-1, " ".join(cycle)), *[(-2, " ".join(cycle[::-1]))] * 600]
    scores = score_documents(
        make_documents(spark, train_rows + held_out_rows), col("doc_id") < 0
    ).filter("held_out")
    (_, reversed_baseline, reversed_score), (_, forward_baseline, forward_score) = (
        to_sorted_rows(scores.groupBy("doc_id").avg("base_score", "score"))
    )
    assert reversed_baseline == pytest.approx(forward_baseline)
    assert reversed_score < reversed_baseline < 3 * forward_score


@pytest.mark.parametrize(
    "rows", [[], [(1, "a b")]], ids=["no rows", "no training rows"]
)
def test_empty_training_set(spark, rows):
    scores = score_documents(make_documents(spark, rows), lit(True), TINY_ARCHITECTURE)
    assert_rows_equal(
        scores.select(*BASELINE_COLUMNS), [(1, True, 3, 0, 0, 0.0) for _ in rows]
    )


def test_query_matches_reference_counts_and_beats_baseline_on_held_out_split(
    spark, data_root
):
    data_dir = f"{data_root}/sf0.01"
    scores = queries.language_model_scores(spark, data_dir)
    rows = to_sorted_rows(
        run_duckdb_query(data_dir, "SELECT doc_id, text FROM documents")
    )
    assert_rows_equal(scores.select(*BASELINE_COLUMNS), reference_baseline_scores(rows))
    [gain] = (
        scores.filter("held_out")
        .selectExpr("sum(score - base_score) / sum(n_tokens)")
        .first()
    )
    assert gain > 0.2
