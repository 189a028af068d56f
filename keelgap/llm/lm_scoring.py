"""Score whole documents with a GRU language model trained on the corpus itself.

Tokens are ASCII-lowercased words, plus one end token per text. The most frequent tokens each get
their own symbol. Every other token maps to a suffix bucket, whose probability is split among its
tokens in proportion to their smoothed counts, so every text has a probability.

Counting and training use all training documents. Training runs in rounds over disjoint shards:
each task updates the weights on its own partition, and the updates are averaged. Counts for a
bounded number of common tokens are broadcast; the rest contain no hot keys and are joined.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    log10,
    monotonically_increasing_id,
)

from keelgap.llm import arrays, gru
from keelgap.llm.documents import DOC_ID_EXPRESSION, TEXT_EXPRESSION
from keelgap.llm.gru import Architecture
from keelgap.llm.training import Adam, Weights, select_most_frequent
from keelgap.storage.workspace import materialise

SMOOTHING = 0.1
MAX_COMMON_TOKENS = 400_000
# One learning rate per training round.
LEARNING_RATES = (0.02, 0.015, 0.01, 0.005)

_END_TOKEN = ""
_CHUNK_BYTES = 2**23
_MIN_SUFFIXES = 128
# Weight updates are summed as fixed-point integers, so the result is independent of task order.
_WEIGHT_UNIT = 2**-16

_PARTIAL_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, log_counts double, "
    "log_model double, uncommon array<string>"
)

Batches = Iterable[pa.RecordBatch]


@dataclass(frozen=True)
class Vocabulary:
    """The model's symbols: ``n_words`` tokens (end token first), followed by the suffix buckets.

    ``common`` is a broadcast table of tokens and their training ``count``, starting with those
    ``n_words`` tokens. ``mass`` is the smoothed count of each symbol.
    """

    common: Broadcast
    n_words: int
    mass: np.ndarray
    n_train_tokens: int
    n_train_types: int

    def encode(
        self, tokens: pa.Array, limit: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's symbol and its index in the first ``limit`` common tokens, or -1."""
        lookup = self.common.value["token"][:limit]
        indices = pc.index_in(tokens, lookup).fill_null(-1).to_numpy()
        suffix_symbols = self.n_words + _endings(tokens) % (
            len(self.mass) - self.n_words
        )
        return (
            np.where(
                (indices >= 0) & (indices < self.n_words), indices, suffix_symbols
            ),
            indices,
        )


def score_documents(
    docs: DataFrame,
    held_out: Column,
    shape: Architecture = Architecture(),
    common_tokens: int = MAX_COMMON_TOKENS,
    seed: int = 0,
) -> DataFrame:
    """Train on the rows that are not ``held_out``, then score every row.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, and two log10 probabilities: ``base_score`` from smoothed unigram counts and
    ``score`` from the GRU. An empty or null text has only the end token. Duplicate rows are all
    counted. With no training rows, the model keeps its initial weights. Scores vary slightly with
    partitioning, which determines the rows each task trains on.
    """
    texts = docs.select(
        expr(DOC_ID_EXPRESSION),
        coalesce(held_out, lit(False)).alias("held_out"),
        expr(TEXT_EXPRESSION).alias("text"),
    )
    counts = texts.mapInArrow(
        _count_tokens, "token string, ending int, count long, anywhere long"
    )
    counts = counts.groupBy("token", "ending").agg(
        F.sum("count").alias("count"), F.sum("anywhere").alias("anywhere")
    )
    counts = materialise(counts, "token-counts")
    vocabulary = _build_vocabulary(counts, shape, common_tokens)
    weights = _train(texts.filter("NOT held_out"), vocabulary, shape, seed)

    scored = texts.mapInArrow(
        partial(_score_partition, vocabulary=vocabulary, weights=weights),
        _PARTIAL_SCHEMA,
    )
    partial_scores = materialise(
        scored.withColumn("row", monotonically_increasing_id()), "scores"
    )
    uncommon_totals = (
        partial_scores.selectExpr("row", "explode(uncommon) AS token")
        .join(counts.select("token", "count"), "token")
        .groupBy("row")
        .agg(
            count_if(col("count") > 0).alias("more_known"),
            F.sum(log10(col("count") + SMOOTHING)).alias("more_log_counts"),
        )
    )
    total_mass = vocabulary.n_train_tokens + SMOOTHING * (vocabulary.n_train_types + 1)
    log_counts = col("log_counts") + col("more_log_counts")
    return (
        partial_scores.join(uncommon_totals, "row", "left")
        .fillna(0, ["more_known", "more_log_counts"])
        .select(
            "doc_id",
            "held_out",
            "n_tokens",
            expr("n_known + more_known AS n_known"),
            lit(vocabulary.n_train_tokens).cast("long").alias("train_tokens"),
            (log_counts - col("n_tokens") * math.log10(total_mass)).alias("base_score"),
            expr("log_model + more_log_counts AS score"),
        )
    )


def _build_vocabulary(
    counts: DataFrame, shape: Architecture, common_tokens: int
) -> Vocabulary:
    train_counts = counts.filter("count > 0")
    is_end = col("token") == _END_TOKEN
    max_words = max(shape.classes * shape.class_size - _MIN_SUFFIXES, 1)
    # Tokens seen once go to the suffix buckets, so the model learns the rate of unseen tokens.
    frequent = train_counts.filter(is_end | (col("count") > 1)).orderBy(
        ~is_end, desc("count"), "token"
    )
    words = frequent.limit(max_words).select("token", "count").toArrow()
    if words.num_rows == 0:
        words = pa.table({"token": [_END_TOKEN], "count": [0]}, words.schema)
    is_oov = ~col("token").isin(words["token"].to_pylist())

    n_buckets = _MIN_SUFFIXES + -(words.num_rows + _MIN_SUFFIXES) % shape.class_size
    suffix_buckets = train_counts.filter(is_oov).groupBy(col("ending") % n_buckets)
    token_counts, type_counts = np.zeros((2, n_buckets), np.int64)
    for bucket, *totals in suffix_buckets.agg(F.sum("count"), count("*")).collect():
        token_counts[bucket], type_counts[bucket] = totals
    word_counts = words["count"].to_numpy()

    common_oov = select_most_frequent(counts, "anywhere", common_tokens).filter(is_oov)
    common_oov = common_oov.select(words.column_names)
    common = pa.concat_tables(
        [words, common_oov.toArrow().cast(words.schema)]
    ).combine_chunks()
    return Vocabulary(
        common=counts.sparkSession.sparkContext.broadcast(common),
        n_words=words.num_rows,
        mass=np.concatenate(
            [word_counts + SMOOTHING, token_counts + SMOOTHING * (type_counts + 1)]
        ),
        n_train_tokens=int(word_counts.sum() + token_counts.sum()),
        n_train_types=int(np.count_nonzero(word_counts) + type_counts.sum()),
    )


def _train(
    texts: DataFrame, vocabulary: Vocabulary, shape: Architecture, seed: int
) -> Weights:
    weights = gru.initialise_weights(shape, vocabulary.mass, seed)
    for round_index, rate in enumerate(LEARNING_RATES):
        shard = texts.filter(
            f"pmod(xxhash64(doc_id, octet_length(text)), {len(LEARNING_RATES)}) = {round_index}"
        )
        train_fn = partial(
            _train_partition,
            vocabulary=vocabulary,
            start=weights,
            shape=shape,
            rate=rate,
        )
        deltas = shard.select("text").mapInArrow(
            train_fn, "place long, change long, share long"
        )
        mean_deltas = (
            deltas.groupBy("place")
            .agg(expr("sum(change) / sum(share) AS change"))
            .toArrow()
        )
        if mean_deltas.num_rows:
            flat_weights = (
                _flatten_weights(weights)
                + mean_deltas.sort_by("place")["change"].to_numpy() * _WEIGHT_UNIT
            )
            weights = _unflatten_weights(weights, flat_weights)
    return weights


def _flatten_weights(weights: Weights) -> np.ndarray:
    return np.concatenate([values.ravel() for values in weights.values()]).astype(
        np.float64
    )


def _unflatten_weights(weights: Weights, flat_weights: np.ndarray) -> Weights:
    parts = np.split(
        flat_weights, np.cumsum([values.size for values in weights.values()])[:-1]
    )
    return {
        name: part.reshape(values.shape).astype(values.dtype)
        for (name, values), part in zip(weights.items(), parts, strict=True)
    }


def tokenise(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all tokens and the token count of each text."""
    # Splitting on the appended space yields a trailing empty string, which is the end token.
    terminated = pc.binary_join_element_wise(
        pc.ascii_lower(texts).cast(pa.string()), _END_TOKEN, " "
    )
    token_lists = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(terminated))
    return token_lists.flatten(), token_lists.value_lengths().to_numpy().astype(
        np.int64
    )


def _endings(tokens: pa.Array) -> np.ndarray:
    """Hash the last two bytes of each token."""
    data, offsets = arrays.flatten_bytes(tokens)
    padded = np.concatenate([np.zeros(2, np.uint8), data])
    lengths = np.diff(offsets)
    last_byte = padded[offsets[1:] + 1] * (lengths > 0)
    prev_byte = padded[offsets[1:]] * (lengths > 1)
    return 8191 * prev_byte.astype(np.int32) + 131 * last_byte.astype(np.int32)


def _count_tokens(batches: Batches) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.chunk_by_bytes(batches, _CHUNK_BYTES):
        tokens, lengths = tokenise(chunk["text"])
        encoded = tokens.dictionary_encode()
        distinct_tokens = encoded.dictionary
        indices = encoded.indices.to_numpy()
        train_mask = ~chunk["held_out"].to_numpy(zero_copy_only=False).repeat(lengths)
        yield pa.record_batch(
            {
                "token": distinct_tokens,
                "ending": _endings(distinct_tokens),
                "count": np.bincount(
                    indices[train_mask], minlength=len(distinct_tokens)
                ),
                "anywhere": np.bincount(indices),
            }
        )


def _train_partition(
    batches: Batches,
    vocabulary: Vocabulary,
    start: Weights,
    shape: Architecture,
    rate: float,
) -> Iterator[pa.RecordBatch]:
    """Train on one partition and yield its weight deltas, scaled by ``share`` for averaging."""
    weights = {name: values.copy() for name, values in start.items()}
    optimiser, n_tokens = Adam(weights), 0
    for chunk in arrays.chunk_by_bytes(batches, _CHUNK_BYTES):
        symbols, _ = vocabulary.encode(tokenise(chunk["text"])[0], vocabulary.n_words)
        gru.train_epoch(weights, optimiser, symbols, shape.window, rate)
        n_tokens += len(symbols)
    if n_tokens:
        partition_weight = math.ceil(n_tokens / 1024)
        deltas = np.rint(
            (_flatten_weights(weights) - _flatten_weights(start)) / _WEIGHT_UNIT
        ).astype(np.int64)
        indices = np.arange(len(deltas))
        yield pa.record_batch(
            {
                "place": indices,
                "change": deltas * partition_weight,
                "share": np.full_like(indices, partition_weight),
            }
        )


def _score_partition(
    batches: Batches, vocabulary: Vocabulary, weights: Weights
) -> Iterator[pa.RecordBatch]:
    """Yield two partial scores per text, both excluding the log counts of ``uncommon`` tokens."""
    counts = vocabulary.common.value["count"].to_numpy()
    # Append a sentinel entry for uncommon tokens, whose index is -1.
    is_known = np.append(counts > 0, False)
    token_log_counts = np.append(np.log10(counts + SMOOTHING), 0)
    log_mass = np.log10(vocabulary.mass)
    for chunk in arrays.chunk_by_bytes(batches, _CHUNK_BYTES):
        tokens, lengths = tokenise(chunk["text"])
        symbols, indices = vocabulary.encode(tokens)
        sum_per_text = partial(
            np.add.reduceat, indices=arrays.lengths_to_offsets(lengths)[:-1]
        )
        log_counts = sum_per_text(token_log_counts[indices])
        log_likelihoods = gru.log_likelihoods(weights, symbols, lengths) / math.log(10)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "held_out": chunk["held_out"],
                "n_tokens": lengths,
                "n_known": sum_per_text(is_known[indices]),
                "log_counts": log_counts,
                "log_model": log_likelihoods
                + log_counts
                - sum_per_text(log_mass[symbols]),
                "uncommon": arrays.to_list_array(
                    tokens.filter(indices < 0), sum_per_text(indices < 0)
                ),
            }
        )
