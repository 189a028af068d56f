"""Document language identification with a byte-level convolutional network.

Each text is split into fixed-length windows. The network's probabilities are averaged over all
windows, weighted by the number of bytes in each window that could be part of a letter.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, struct

from keelgap.llm import arrays
from keelgap.llm.byte_cnn import Architecture, ByteCnn
from keelgap.llm.documents import TEXT_EXPRESSION
from keelgap.llm.training import balanced_sample

UNDETERMINED = "und"
MAX_EXAMPLES = 12_000
EXCERPT_BYTES = 1024

_LETTER_PATTERN = r"\p{L}"
_WINDOWS_PER_BATCH = 24


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier: a ``network`` and the ``languages`` that label its output classes."""

    languages: tuple[str, ...]
    network: ByteCnn

    def identify(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's predicted language, ``lang_pred``, and its vote share, ``score``."""
        predictions = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        rows_with_letters = np.flatnonzero(
            pc.match_substring_regex(texts, _LETTER_PATTERN)
        )
        if self.languages and len(rows_with_letters):
            votes = self._votes(*arrays.flatten_bytes(texts.take(rows_with_letters)))
            predictions[rows_with_letters] = votes.argmax(axis=1)
            scores[rows_with_letters] = votes.max(axis=1) / votes.sum(axis=1)
        labels = pa.array([*self.languages, UNDETERMINED]).take(predictions)
        return pa.StructArray.from_arrays([labels, scores], ["lang_pred", "score"])

    def _votes(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        window = self.network.shape.window
        n_windows = -(-np.diff(offsets) // window)
        text_indices = arrays.parent_indices(n_windows)
        starts = offsets[text_indices] + window * arrays.positions_within_runs(
            n_windows
        )
        lengths = np.minimum(window, offsets[text_indices + 1] - starts)
        votes = np.empty((len(starts), len(self.languages)))
        for batch_start in range(0, len(starts), _WINDOWS_PER_BATCH):
            batch = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
            windows = self.network.windows(data, starts[batch], lengths[batch])
            votes[batch] = self.network.probabilities(windows)
        is_letter_byte = (data > 127) | ((data | 0x20) - np.uint8(ord("a")) < 26)
        votes *= np.add.reduceat(is_letter_byte, starts, dtype=np.int32)[:, None]
        return np.add.reduceat(votes, arrays.lengths_to_offsets(n_windows)[:-1])


def train(
    labelled_docs: DataFrame,
    shape: Architecture = Architecture(),
    max_examples: int = MAX_EXAMPLES,
    seed: int = 0,
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` of at most ``max_examples`` rows, balanced by language.

    Each row contributes up to ``EXCERPT_BYTES`` from a hash-derived offset in its text. Rows with a
    null language or no letters are ignored. The model is independent of row order and partitioning.
    """
    n_offsets_sql = f"greatest(octet_length(text) - {EXCERPT_BYTES}, 0) + 1"
    excerpts = (
        labelled_docs.selectExpr(
            "CAST(lang AS STRING) AS lang", f"{TEXT_EXPRESSION} AS text"
        )
        .filter(col("lang").isNotNull() & col("text").rlike(_LETTER_PATTERN))
        .selectExpr(
            "lang",
            f"substr(CAST(text AS BINARY), CAST(pmod(xxhash64(text), {n_offsets_sql}) AS INT) + 1, "
            f"{EXCERPT_BYTES}) AS excerpt",
        )
    )
    sample = balanced_sample(excerpts, "lang", max_examples).toArrow()
    languages, classes = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    rng = np.random.default_rng(seed)
    network = ByteCnn(shape, len(languages), rng)
    if len(languages) > 1:
        network.fit(
            *arrays.flatten_bytes(sample["excerpt"].combine_chunks()), classes, rng
        )
    return LanguageModel(tuple(languages), network)


def identify(
    docs: DataFrame, model: LanguageModel, carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``carry`` columns, ``lang_pred`` and a ``score`` from 0 to 1 for each row.

    Predictions use only the text. Null texts and texts without letters are labelled ``und`` with a
    score of 0, as are all texts if the model had no training examples.
    """

    @arrow_udf("struct<lang_pred: string, score: double>")
    def predict_language(texts: pa.Array) -> pa.Array:
        chunks = arrays.slice_by_weight(
            pc.binary_length(texts).to_numpy(), arrays.CHUNK_BYTES
        )
        return pa.concat_arrays([model.identify(texts[rows]) for rows in chunks])

    predictions = docs.select(
        struct(*carry).alias("carried"),
        predict_language(expr(TEXT_EXPRESSION)).alias("verdict"),
    )
    return predictions.select("carried.*", "verdict.*")
