"""Document toxicity scoring, using ordinal regression on bag-of-words features.

A text's features are the hashes of its distinct words and word prefixes. They are not normalised by
length, so an insult is not diluted in a long document. Feature selection runs on the cluster and
picks the features most associated with higher grades. The model is fitted on those features only,
using a bounded sample.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    count,
    desc,
    expr,
    max_by,
    sqrt,
    xxhash64,
)

from keelgap.llm import arrays, ordinal
from keelgap.llm.documents import DOC_ID_EXPRESSION, TEXT_EXPRESSION
from keelgap.llm.ordinal import SparseFeatureMatrix, OrdinalModel
from keelgap.llm.training import balanced_sample
from keelgap.storage.workspace import materialise

MAX_EXAMPLES = 30_000
MAX_FEATURES = 4096

_STEM_BYTES = 6
# Minimum z-score of association with toxic texts for a feature to be considered.
_MIN_Z_SCORE = 3.0
# A feature is an abusive term if at least this fraction of the texts containing it are toxic.
_ABUSIVE_SHARE = 0.8
# ASCII letters and digits, and all non-ASCII bytes.
_IS_TERM_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])

_PREDICTION_SCHEMA = "struct<severity: double, grade: int, p_toxic: double>"


@dataclass(frozen=True)
class ToxicityModel:
    """An ordinal regression model with its sorted feature hashes and ascending ``grades``."""

    features: np.ndarray
    grades: np.ndarray
    regression: OrdinalModel

    def judge(self, texts: pa.Array) -> pa.StructArray:
        """Predict each text's expected ``severity``, median ``grade`` and P(grade > 0)."""
        exceedance_probs = self.regression.exceeds(
            _build_feature_matrix(*extract_text_features(texts), self.features)
        )
        grade_probs = -np.diff(exceedance_probs, axis=1, prepend=1.0, append=0.0)
        median = self.grades[(exceedance_probs >= 0.5).sum(axis=1)].astype(np.int32)
        columns = [grade_probs @ self.grades, median, grade_probs @ (self.grades > 0)]
        return pa.StructArray.from_arrays(columns, ["severity", "grade", "p_toxic"])


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_features: int = MAX_FEATURES,
) -> ToxicityModel:
    """Train a model on ``labels`` of ``doc_id`` and ``grade`` (0 is clean, higher is more toxic).

    Uses at most ``max_examples`` labelled documents, untruncated and balanced by grade. Binary
    labels are refined: a toxic text with more abusive terms than the median toxic text gets grade 2.
    Labels with a null id or grade are ignored, duplicates count once, and conflicting labels resolve
    to the highest grade. With no labels, the model predicts every text as clean.
    """
    valid_labels = labels.selectExpr(
        DOC_ID_EXPRESSION, "CAST(grade AS INT) AS grade"
    ).dropna()
    max_grades = valid_labels.groupBy("doc_id").agg(F.max("grade").alias("grade"))
    sample = balanced_sample(max_grades, "grade", max_examples)
    examples = (
        docs.selectExpr(DOC_ID_EXPRESSION, f"{TEXT_EXPRESSION} AS text")
        .join(broadcast(sample), "doc_id")
        .groupBy("text")
        .agg(
            F.max("grade").alias("grade"),
            max_by("stands_for", "grade").alias("stands_for"),
        )
        .mapInArrow(_featurise, "grade int, stands_for double, features array<long>")
    )
    examples = materialise(examples, "toxicity-examples")
    features = _select_features(examples, max_features)
    train_table = (
        examples.withColumn("order", xxhash64("features", "grade"))
        .mapInArrow(
            partial(_filter_known_features, features=features),
            "order long, grade int, stands_for double, features array<int>",
        )
        .orderBy("order")
        .limit(max_examples)
        .toArrow()
    )
    feature_indices, lengths = arrays.flatten_list_array(train_table["features"])
    matrix = SparseFeatureMatrix(
        arrays.parent_indices(lengths), feature_indices, train_table.num_rows
    )
    targets = train_table["grade"].to_numpy()
    sample_weights = train_table["stands_for"].to_numpy()
    if set(targets) == {0, 1}:
        targets = _flags_to_grades(matrix, targets, sample_weights, len(features))
    grades, ranks = np.unique(targets, return_inverse=True)
    regression = ordinal.fit(matrix, ranks, sample_weights, len(features))
    return ToxicityModel(
        features, grades if len(grades) else np.zeros(1, int), regression
    )


def score(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """Return ``doc_id``, expected ``severity``, ``grade``, ``p_toxic`` and ``toxic`` for every row.

    A text is toxic if ``p_toxic`` is at least ``threshold``. An empty or null text has no features,
    so it gets the lowest severity the model can predict.
    """
    predictions = _with_prediction(
        docs.selectExpr(DOC_ID_EXPRESSION, f"{TEXT_EXPRESSION} AS text"), model
    )
    return predictions.select("doc_id", "verdict.*").withColumn(
        "toxic", col("p_toxic") >= threshold
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Drop the rows that :func:`score` classifies as toxic, preserving all columns."""
    predictions = _with_prediction(
        docs.selectExpr("struct(*) AS row", f"{TEXT_EXPRESSION} AS text"), model
    )
    return predictions.filter(col("verdict.p_toxic") < threshold).select("row.*")


def _with_prediction(texts: DataFrame, model: ToxicityModel) -> DataFrame:
    @arrow_udf(_PREDICTION_SCHEMA)
    def predict(batch: pa.Array) -> pa.Array:
        chunks = arrays.slice_by_weight(
            pc.binary_length(batch).to_numpy(), arrays.CHUNK_BYTES
        )
        return pa.concat_arrays([model.judge(batch[rows]) for rows in chunks])

    return texts.withColumn("verdict", predict("text"))


def extract_text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct feature hashes in one flat array, and the count per text."""
    data, offsets = arrays.flatten_bytes(pc.utf8_lower(texts))
    starts, lengths, n_terms = arrays.find_token_spans(_term_byte_mask(data), offsets)
    terms = arrays.hash_spans(data, starts, lengths)
    stems = arrays.hash_spans(data, starts, np.minimum(lengths, _STEM_BYTES))
    hashes = np.column_stack([terms, stems]).ravel().view(np.int64)
    return arrays.deduplicate_within_runs(hashes, 2 * n_terms)


def _term_byte_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of term bytes, also treating U+0080-U+00BF and U+2000-U+2FFF as separators."""
    mask = _IS_TERM_BYTE[data]
    for lead_byte, length in ((0xC2, 2), (0xE2, 3)):
        mask[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = False
    return mask


def _build_feature_matrix(
    hashes: np.ndarray, lengths: np.ndarray, features: np.ndarray
) -> SparseFeatureMatrix:
    indices = pc.index_in(hashes, pa.array(features)).fill_null(-1).to_numpy()
    return SparseFeatureMatrix(
        arrays.parent_indices(lengths)[indices >= 0],
        indices[indices >= 0],
        len(lengths),
    )


def _featurise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.chunk_by_bytes(batches):
        features = arrays.to_list_array(*extract_text_features(chunk["text"]))
        yield chunk.select(["grade", "stands_for"]).append_column("features", features)


def _filter_known_features(
    batches: Iterable[pa.RecordBatch], features: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        matrix = _build_feature_matrix(
            *arrays.flatten_list_array(batch["features"]), features
        )
        feature_indices = arrays.to_list_array(
            matrix.feature, np.bincount(matrix.row, minlength=matrix.n)
        )
        yield batch.select(["order", "grade", "stands_for"]).append_column(
            "features", feature_indices
        )


def _select_features(examples: DataFrame, limit: int) -> np.ndarray:
    """Select up to ``limit`` features significantly associated with toxic texts, using a z-test."""
    labelled = examples.withColumn("toxic", expr("CAST(grade > 0 AS INT)"))
    base_rate = labelled.agg(avg("toxic")).first()[0]
    if base_rate in (None, 0, 1):
        return np.empty(0, np.int64)
    expected = count("*") * base_rate
    z_score = (F.sum("toxic") - expected) / sqrt(expected * (1 - base_rate))
    selected = (
        labelled.selectExpr("toxic", "explode(features) AS feature")
        .groupBy("feature")
        .agg(z_score.alias("evidence"), F.sum("toxic").alias("n_toxic"))
        .filter(f"n_toxic > 1 AND evidence >= {_MIN_Z_SCORE}")
        .orderBy(desc("evidence"), "feature")
        .limit(limit)
    )
    return np.sort(selected.toArrow()["feature"].to_numpy())


def _flags_to_grades(
    matrix: SparseFeatureMatrix,
    flags: np.ndarray,
    sample_weights: np.ndarray,
    n_features: int,
):
    """Promote flagged texts to grade 2 if they have more abusive terms than the median flagged text."""
    toxic_counts = np.bincount(
        matrix.feature, (sample_weights * flags)[matrix.row], n_features
    )
    total_counts = np.bincount(matrix.feature, sample_weights[matrix.row], n_features)
    n_abusive = matrix.times(toxic_counts >= _ABUSIVE_SHARE * total_counts)
    return flags * (1 + (n_abusive > np.median(n_abusive[flags == 1])))
