"""Tests for ordinal regression and toxicity scoring on held-out texts. The insults are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from keelgap.llm import ordinal, queries, toxicity
from keelgap.llm.ordinal import SparseFeatureMatrix, OrdinalModel
from keelgap.storage.workspace import create_local_table
from tests.comparing import assert_rows_equal, to_sorted_rows
from tests.llm.corpus import make_documents, random_text
from tests.llm.gradients import assert_gradients

# Insult inserted into the generated text for each toxicity grade.
INSULTS = {0: "", 1: "zwuzz", 2: "zwuzz, Xyrtö!", 4: "zwuzz «xyrtö» QUVVY"}


def labels(spark, rows: list[tuple]):
    return create_local_table(spark, rows, "doc_id long, grade int")


@pytest.fixture(scope="module")
def model(spark) -> toxicity.ToxicityModel:
    rng = random.Random(1)
    grades = rng.choices(list(INSULTS), [10, 1, 1, 1], k=900)
    rows = [
        (i, f"{random_text(rng, 20)} {INSULTS[grade]}")
        for i, grade in enumerate(grades)
    ]
    label_rows = [
        *enumerate(grades),
        (0, grades[0]),
        (1, None),
        (None, 4),
        (-1, 4),
        (900, 0),
    ]
    return toxicity.train(
        make_documents(spark, [*rows, (900, None)]), labels(spark, label_rows), 600
    )


def test_log_likelihood_gradients_match_numerical_gradients():
    rng = np.random.default_rng(1)
    features = SparseFeatureMatrix(*np.nonzero(rng.random((40, 6)) < 0.4), 40)
    grades = np.arange(40) % 4
    sample_weights = rng.uniform(1, 3, 40)
    params = {"weights": rng.normal(size=6), "steps": rng.normal(size=3)}

    def loss() -> float:
        ordinal_model = OrdinalModel(
            params["weights"], ordinal.steps_to_thresholds(params["steps"])
        )
        exceedance_probs = ordinal_model.exceeds(features)
        grade_probs = -np.diff(exceedance_probs, axis=1, prepend=1.0, append=0.0)
        return -sample_weights @ np.log(grade_probs[np.arange(40), grades])

    assert_gradients(
        loss, params, ordinal.gradients(params, features, grades, sample_weights)
    )


def test_predicts_grade_and_severity_for_unseen_texts(spark, model):
    rng = random.Random(2)
    rows = [
        (grade, f"{insult} {random_text(rng, 50)}") for grade, insult in INSULTS.items()
    ]
    predictions = to_sorted_rows(toxicity.score(make_documents(spark, rows), model))
    assert (np.diff(model.regression.thresholds) > 0).all()
    for true_grade, severity, grade, _, toxic in predictions:
        assert (grade, toxic) == (true_grade, true_grade > 0)
        assert severity == pytest.approx(true_grade, abs=0.2)


def test_drop_toxic_handles_edge_cases_and_insult_at_end_of_long_text(spark, model):
    long_text = random_text(random.Random(3), 500_000, "qrstu")
    rows = [
        (1, None),
        (2, ""),
        (None, "fine"),
        (3, long_text),
        (4, f"{long_text} ZWUZZ."),
        *[(5, "ok")] * 2,
    ]
    docs = make_documents(spark, rows)
    clean_docs = toxicity.drop_toxic(docs, model)
    assert clean_docs.columns == docs.columns
    expected = [(doc_id, "verdict") for doc_id in (1, 2, None, 3, 5, 5)]
    assert_rows_equal(clean_docs.select("doc_id", "verdict"), expected)
    assert toxicity.score(make_documents(spark, []), model).isEmpty()


@pytest.mark.parametrize("given", [[], [(1, 0)]], ids=["no labels", "only clean ones"])
def test_predicts_clean_when_trained_without_toxic_labels(spark, given):
    docs = make_documents(spark, [(1, "zwuzz")])
    trivial_model = toxicity.train(docs, labels(spark, given))
    assert_rows_equal(toxicity.score(docs, trivial_model), [(1, 0, 0, 0, False)])


def test_learns_grades_from_labels_and_detects_held_out_toxic_texts(spark, data_root):
    docs = queries.read_table(spark, f"{data_root}/sf0.1", "documents")
    raw_labels = queries.read_table(spark, f"{data_root}/sf0.1", "labels")
    grade_labels = raw_labels.selectExpr("doc_id", "toxic AS grade")
    trained_model = toxicity.train(docs, grade_labels.filter("doc_id % 4 > 0"))
    held_out = grade_labels.filter("doc_id % 4 = 0").toDF("doc_id", "flag")
    predictions = toxicity.score(docs, trained_model).join(held_out, "doc_id")
    rejection_rates = dict(
        predictions.groupBy("flag").agg(avg(col("toxic").cast("int"))).collect()
    )
    assert trained_model.grades.tolist() == [0, 1, 2]
    assert rejection_rates[0] < 0.01 and rejection_rates[1] > 0.85
