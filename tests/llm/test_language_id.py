"""Tests for the byte-level CNN and language identification on held-out texts."""

import random

import numpy as np
import pytest

from keelgap.llm import language_id, queries, training
from keelgap.llm.byte_cnn import Architecture, ByteCnn
from tests.comparing import assert_rows_equal, to_sorted_rows
from tests.llm.corpus import make_documents
from tests.llm.gradients import assert_gradients

# Synthetic languages. The first two have identical letter frequencies and differ only in order.
SYLLABLES = {
    "up": ["abc", "bcd", "cde"],
    "down": ["cba", "dcb", "edc"],
    "far": ["海", "船", "港"],
}
FAST_ARCHITECTURE = Architecture(steps=120)


def random_language_text(rng: random.Random, language: str, n_syllables: int) -> str:
    return " ".join(rng.choices(SYLLABLES[language], k=n_syllables))


@pytest.fixture(scope="module")
def labelled() -> list[tuple]:
    rng = random.Random(1)
    languages = rng.choices(list(SYLLABLES), [20, 2, 1], k=400)
    rows = [
        (i, random_language_text(rng, lang, rng.randint(3, 400)), lang)
        for i, lang in enumerate(languages)
    ]
    return [*rows, (400, "abc", None), (401, None, "mute"), (402, "123", "digits")]


@pytest.fixture(scope="module")
def model(spark, labelled) -> language_id.LanguageModel:
    return language_id.train(
        make_documents(spark, labelled, "lang string"),
        FAST_ARCHITECTURE,
        max_examples=90,
    )


def test_cross_entropy_gradients_match_numerical_gradients():
    rng = np.random.default_rng(1)
    network = ByteCnn(Architecture(window=12, filters=3), 3, rng)
    network.weights = {
        name: values.astype(float) for name, values in network.weights.items()
    }
    data = rng.integers(0, 256, 60, np.uint8)
    classes = np.array([0, 1, 2, 1])
    windows = network.windows(data, np.array([0, 12, 30, 55]), np.array([12, 12, 7, 5]))

    def loss() -> float:
        return -np.log(network.probabilities(windows)[np.arange(4), classes]).mean()

    assert_gradients(loss, network.weights, network.gradients(windows, classes))


def test_identifies_unseen_texts_edge_cases_and_long_documents(spark, model):
    rng = random.Random(2)
    rows = [(i, random_language_text(rng, lang, 8)) for i, lang in enumerate(SYLLABLES)]
    rows += [
        (
            3,
            random_language_text(rng, "up", 200_000)
            + random_language_text(rng, "down", 400_000),
        )
    ]
    rows += [(None, "0 " * 5000 + random_language_text(rng, "far", 5))]
    rows += [(4, None), (5, ""), *[(6, "1 + 2 → 3")] * 2]
    predictions = language_id.identify(make_documents(spark, rows), model)
    expected_langs = ["up", "down", "far", "down", "far", "und", "und", "und", "und"]
    assert model.languages == ("down", "far", "up")
    assert_rows_equal(
        predictions.select("doc_id", "lang_pred"),
        zip([row[0] for row in rows], expected_langs),
    )
    for _, lang, score in to_sorted_rows(predictions):
        assert score == 0 if lang == "und" else 0.5 < score <= 1


def test_training_is_independent_of_ids_row_order_and_partitioning(
    cramped, labelled, model
):
    renumbered = make_documents(
        cramped, [(0, *row[1:]) for row in labelled[::-1]], "lang string"
    )
    retrained = language_id.train(
        renumbered.repartition(5), FAST_ARCHITECTURE, max_examples=90
    )
    np.testing.assert_equal(retrained.network.weights, model.network.weights)


def test_balanced_sample_is_bounded_and_keeps_rare_labels(spark):
    df = spark.range(20_000).selectExpr("id", "if(id < 5, 'rare', 'common') AS label")
    label_counts = (
        training.balanced_sample(df, "label", 200)
        .groupBy("label", "stands_for")
        .count()
    )
    (_, sample_weight, n_common), rare_row = to_sorted_rows(label_counts)
    assert rare_row == ("rare", 1, 5)
    assert sample_weight == pytest.approx(199.95) and 70 < n_common < 130


def test_empty_training_set_and_empty_input(spark, model):
    empty_model = language_id.train(make_documents(spark, [], "lang string"))
    assert_rows_equal(
        language_id.identify(make_documents(spark, [(1, "abc")]), empty_model),
        [(1, "und", 0)],
    )
    assert language_id.identify(make_documents(spark, []), model).isEmpty()


def test_query_is_accurate_on_held_out_split(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    ground_truth = queries.read_table(spark, data_dir, "documents")
    predictions = (
        queries.languages(spark, data_dir)
        .filter("held_out")
        .join(ground_truth, "doc_id")
    )
    n, accuracy = predictions.selectExpr(
        "count(*)", "avg(int(lang = lang_pred))"
    ).first()
    assert 150 < n < 250 and accuracy > 0.97
