"""SentencePiece encoding and decoding of documents; words are segmented in ``lattice``.

A bounded number of the most frequent words are segmented once and broadcast. Each chunk of
documents is then dictionary-encoded into a binary payload (the ``bundle`` column), which passes
through the lattice stage with the chunk's uncommon words. Occurrences of common words are never
exploded into rows, and the corpus is shuffled once, at about a third of its original size.

Words are ranked by the number of chunks containing them, since each chunk would otherwise segment
the word once. A word found in only one chunk offers no saving, so it is never broadcast, however
small the corpus.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, count

from keelgap.llm import arrays
from keelgap.llm.documents import DOC_ID_EXPRESSION, TEXT_EXPRESSION
from keelgap.llm.lattice import segment_words
from keelgap.llm.pieces import SPACE_MARKER, PieceModel
from keelgap.llm.training import select_most_frequent
from keelgap.storage.workspace import materialise

MAX_COMMON_WORDS = 1_000_000

_CHUNK_BYTES = 2**22
_SPLIT_BYTES = 2**18
_WORDS_PER_BATCH = 2**17

Batches = Iterable[pa.RecordBatch]


def encode(
    docs: DataFrame,
    model: PieceModel,
    common_words: int = MAX_COMMON_WORDS,
    decoded: bool = False,
) -> DataFrame:
    """Encode each row's text, returning ``doc_id``, ``n_tokens`` and the SentencePiece ``ids``.

    An empty or null text has no ids, control strings are treated as plain text, and unknown
    characters use byte fallback if the model supports it. Duplicate rows are preserved. Words may
    be any length, as they are split only at piece boundaries. User-defined symbols are not forced
    to encode as single pieces.

    If ``decoded`` is set, the ids are also decoded into ``text`` in the same pass, which is cheaper
    than calling :func:`decode` afterwards.
    """
    texts = docs.selectExpr(DOC_ID_EXPRESSION, f"{TEXT_EXPRESSION} AS text")
    counts = texts.select("text").mapInArrow(
        partial(_count_words, model=model), "word string, n long"
    )
    counts = counts.groupBy("word").agg(
        F.sum("n").alias("n"), count("*").alias("chunks")
    )
    counts = materialise(counts, "word-counts")
    n_shared_words, n_word_chunk_pairs = counts.selectExpr(
        "count_if(chunks > 1)", "coalesce(sum(chunks), 0)"
    ).first()
    frequent = select_most_frequent(counts.filter("chunks > 1"), "chunks", common_words)
    common = segment_words(
        frequent, model, "word", min(n_shared_words, common_words)
    ).toArrow()
    common = common.sort_by([("n", "descending"), ("word", "ascending")])
    broadcast_words, broadcast_ids = (
        docs.sparkSession.sparkContext.broadcast(common[name].combine_chunks())
        for name in ("word", "ids")
    )

    # Sort so that a retried task produces the same chunk boundaries.
    packed = texts.sortWithinPartitions("doc_id", "text").mapInArrow(
        partial(_pack_chunks, model=model, common=broadcast_words),
        "chunk long, slot int, word string, bundle binary",
    )
    n_uncommon = n_word_chunk_pairs - pc.sum(common["chunks"], min_count=0).as_py()
    decoder = model.decoder() if decoded else None
    return (
        segment_words(packed, model, "chunk", n_uncommon)
        .sortWithinPartitions("chunk", "slot")
        .select("chunk", "bundle", "ids")
        .mapInArrow(
            partial(
                _unpack_chunks,
                unknown_id=model.unknown_id,
                common=broadcast_ids,
                decoder=decoder,
            ),
            "doc_id long, n_tokens long, ids array<int>" + ", text string" * decoded,
        )
    )


def decode(
    encoded: DataFrame, model: PieceModel, output_col: str = "text"
) -> DataFrame:
    """Decode the ``ids`` column into ``output_col``.

    Text round-trips except for the model's normalisation and U+2581, which SentencePiece cannot
    distinguish from a space. Null lists and control ids decode to an empty string, out-of-range
    ids to the unknown piece, and invalid UTF-8 bytes to U+FFFD.
    """
    decoder = model.decoder()

    @arrow_udf("string")
    def decode_ids(ids: pa.Array) -> pa.Array:
        slices = arrays.slice_by_weight(
            pc.list_value_length(ids).fill_null(0).to_numpy(), _WORDS_PER_BATCH
        )
        return pa.concat_arrays([decoder(ids[row_slice]) for row_slice in slices])

    return encoded.withColumn(output_col, decode_ids("ids"))


def _split_into_words(batches: Batches, model: PieceModel):
    """Yield each document chunk, its dictionary-encoded words and the word count of each text."""
    normalise = model.normaliser()
    for chunk in arrays.chunk_by_bytes(batches, _CHUNK_BYTES):
        parts = [
            model.words(normalise(part["text"]))
            for part in arrays.chunk_by_bytes([chunk], _SPLIT_BYTES)
        ]
        words, lengths = zip(*parts, strict=True)
        encoded = pa.concat_arrays(words).dictionary_encode()
        del parts, words
        yield chunk, encoded, np.concatenate(lengths)


def _count_words(batches: Batches, model: PieceModel) -> Iterator[pa.RecordBatch]:
    for _, words, _ in _split_into_words(batches, model):
        yield pa.record_batch(
            {"word": words.dictionary, "n": np.bincount(words.indices)}
        )


def _pack_chunks(
    batches: Batches, model: PieceModel, common: Broadcast
) -> Iterator[pa.RecordBatch]:
    """For each chunk, yield one row per distinct uncommon word, then a row with the payload."""
    partition_id = TaskContext.get().partitionId()
    for chunk_index, (chunk, words, lengths) in enumerate(
        _split_into_words(batches, model)
    ):
        # Looking up the common words in the chunk builds a smaller hash table than the reverse.
        indices = pc.index_in(common.value, words.dictionary).fill_null(-1).to_numpy()
        word_ids = np.full(len(words.dictionary), -1, np.int32)
        word_ids[indices[indices >= 0]] = np.flatnonzero(indices >= 0)
        uncommon = words.dictionary.filter(word_ids < 0)
        word_ids[word_ids < 0] = len(common.value) + np.arange(len(uncommon))

        payload = pa.BufferOutputStream()
        doc_word_ids = arrays.to_list_array(word_ids[words.indices.to_numpy()], lengths)
        pq.write_table(
            pa.table({"doc_id": chunk["doc_id"], "words": doc_word_ids}),
            payload,
            compression="zstd",
            use_dictionary=False,
            column_encoding="BYTE_STREAM_SPLIT",
        )
        slots = np.arange(len(uncommon) + 1, dtype=np.int32)
        yield pa.record_batch(
            {
                "chunk": np.full(len(slots), partition_id << 32 | chunk_index),
                "slot": slots,
                "word": pa.concat_arrays([uncommon, pa.array([SPACE_MARKER])]),
                "bundle": pa.array(
                    [None] * len(uncommon) + [payload.getvalue().to_pybytes()]
                ),
            }
        )


def _unpack_chunks(
    batches: Batches, unknown_id: int, common: Broadcast, decoder: Callable | None
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.rebatch_by_key(batches, "chunk"):
        start = 0
        for payload_index in np.flatnonzero(batch["bundle"].is_valid()).tolist():
            payload = pa.BufferReader(batch["bundle"][payload_index].as_buffer())
            docs = pq.ParquetFile(payload).read(use_threads=False)
            uncommon_ids = batch["ids"][start:payload_index].cast(common.value.type)
            for encoded in _expand_to_piece_ids(
                docs, pa.concat_arrays([common.value, uncommon_ids]), unknown_id
            ):
                yield (
                    encoded.append_column("text", decoder(encoded["ids"]))
                    if decoder
                    else encoded
                )
            start = payload_index + 1


def _expand_to_piece_ids(
    docs: pa.Table, piece_ids_by_word: pa.Array, unknown_id: int
) -> Iterator[pa.RecordBatch]:
    for row_slice in arrays.slice_by_weight(
        pc.list_value_length(docs["words"]).to_numpy(), _WORDS_PER_BATCH
    ):
        word_ids, n_words = arrays.flatten_list_array(docs["words"][row_slice])
        ids, pieces_per_word = arrays.flatten_list_array(
            piece_ids_by_word.take(word_ids)
        )
        doc_offsets = arrays.lengths_to_offsets(pieces_per_word)[
            arrays.lengths_to_offsets(n_words)
        ]
        # SentencePiece collapses consecutive unknown characters into a single id.
        repeated_unknowns = (
            np.flatnonzero((ids[1:] == unknown_id) & (ids[:-1] == unknown_id)) + 1
        )
        repeated_unknowns = np.setdiff1d(repeated_unknowns, doc_offsets)
        n_tokens = np.diff(
            doc_offsets - np.searchsorted(repeated_unknowns, doc_offsets)
        )
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"][row_slice].combine_chunks(),
                "n_tokens": n_tokens,
                "ids": arrays.to_list_array(
                    np.delete(ids, repeated_unknowns), n_tokens
                ),
            }
        )
