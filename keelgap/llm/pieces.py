"""Load a SentencePiece model into a piece table for lattice construction."""

import math
import os
from bisect import bisect_left
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from keelgap.llm import arrays
from keelgap.llm.long_words import WordSplitter

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARKER = "▁"

# A word's lattice is stored in one row, so longer words are split at piece boundaries.
MAX_WORD_BYTES = 2**14

# Subtracted from the minimum piece score to score unknown characters, as in SentencePiece.
_UNKNOWN_PENALTY = 10


class MergeRule(NamedTuple):
    """The condition under which BPE merges a left and a right half into a piece.

    ``right`` is the length of the right half. The left half must be the last piece before the merge
    boundary, or a suffix that is only merged into that piece later. ``place`` is a piece's position
    in an ordering where all qualifying pieces are contiguous, from ``first_place`` to
    ``last_place``.
    """

    right: int
    place: int
    first_place: int
    last_place: int


_PIECE_SCHEMA = pa.schema(
    {"piece": "string", "id": "int32", "score": "float"}
    | dict.fromkeys(MergeRule._fields, "int32")
)


@dataclass(frozen=True)
class PieceModel:
    """The unigram or BPE model data needed for encoding and decoding.

    ``table`` holds each ``piece`` with its ``id``, ``score`` and, if ``is_bpe``, its
    :class:`MergeRule` fields. ``joinable`` marks the byte pairs that may be adjacent within a word.
    """

    serialised: bytes
    is_bpe: bool
    table: pa.Table
    joinable: np.ndarray
    unknown_id: int
    first_byte_id: int | None

    @classmethod
    def load(cls, path: str | None = None) -> "PieceModel":
        """Load a model file, defaulting to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``."""
        model_path = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        )
        return cls.parse(model_path.read_bytes())

    @classmethod
    def parse(cls, serialised: bytes) -> "PieceModel":
        """Parse a serialised SentencePiece model."""
        model = SentencePieceProcessor(model_proto=serialised)
        all_ids = range(model.get_piece_size())
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        ids = [
            id_
            for id_ in all_ids
            if not any(is_special(id_) for is_special in special_checks)
        ]
        scores = {model.id_to_piece(id_): model.get_score(id_) for id_ in ids}
        # BPE scores are integer ranks, whereas unigram scores are log-probabilities.
        is_bpe = all(score.is_integer() for score in scores.values())
        rows = [
            {"piece": piece, "id": id_, "score": score}
            for id_, (piece, score) in zip(ids, scores.items(), strict=True)
        ]
        if is_bpe:
            rules = build_merge_rules(scores)
            rows = [
                row | rules[row["piece"]]._asdict()
                for row in rows
                if row["piece"] in rules
            ]
        joinable = np.zeros((256, 256), bool)
        joinable[:, 0x80:0xC0] = True  # UTF-8 continuation bytes.
        for piece in scores:
            for pair in pairwise(piece.encode()):
                joinable[pair] = True
        return cls(
            serialised=serialised,
            is_bpe=is_bpe,
            table=pa.Table.from_pylist(rows, _PIECE_SCHEMA),
            joinable=joinable,
            unknown_id=model.unk_id(),
            first_byte_id=next(filter(model.is_byte, all_ids), None),
        )

    @property
    def unknown_score(self) -> float:
        """The score of an out-of-vocabulary character."""
        return pc.min(self.table["score"]).as_py() - _UNKNOWN_PENALTY

    def processor(self) -> SentencePieceProcessor:
        """Create a SentencePiece processor, which provides the model's normalisation rules."""
        return SentencePieceProcessor(model_proto=self.serialised)

    def normaliser(self) -> Callable[[pa.Array], pa.Array]:
        """Return a text normaliser, using an Arrow fast path if the model only marks spaces."""
        normalise = self.processor().normalize
        probe = f"  {''.join(map(chr, [*range(0xD800), *range(0xE000, 0x20000)]))}  "
        if normalise(probe) == SPACE_MARKER + probe.replace(" ", SPACE_MARKER):
            return _mark_spaces
        return lambda texts: pa.array(
            map(normalise, texts.cast(pa.binary()).to_pylist())
        )

    def decoder(self) -> Callable[[pa.Array], pa.Array]:
        """Return a function that decodes lists of ids into texts."""
        model = self.processor()
        surfaces = pa.array(
            [_surface_bytes(model, id_) for id_ in range(model.get_piece_size())]
        )
        dummy_prefix = " " * model.normalize("a").startswith(SPACE_MARKER)
        return partial(
            _decode, surfaces=surfaces, unknown_id=self.unknown_id, added=dummy_prefix
        )

    def words(self, normalised: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts at boundaries no piece can span; return all words and the count per text."""
        data, text_offsets = arrays.flatten_bytes(normalised)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.joinable.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        if len(oversized := np.flatnonzero(np.diff(boundaries) > MAX_WORD_BYTES)):
            splitter = WordSplitter(self.table, self.is_bpe, self.unknown_score)
            for start, end in zip(
                boundaries[oversized], boundaries[oversized + 1], strict=True
            ):
                is_boundary[start + splitter.cuts(data[start:end])] = True
            boundaries = np.flatnonzero(is_boundary)
        word_offsets = pa.py_buffer(boundaries.astype(np.int32))
        words = pa.StringArray.from_buffers(
            len(boundaries) - 1, word_offsets, pa.py_buffer(data)
        )
        return words, np.diff(np.searchsorted(boundaries, text_offsets))


def build_merge_rules(scores: dict[str, float]) -> dict[str, MergeRule]:
    """Build a merge rule for every piece reachable through BPE merges."""
    traces = {
        piece: trace for piece in scores if (trace := _trace_merges(piece, scores))
    }
    # In trace order, each piece is followed by the pieces that extend it, latest merge first.
    sorted_traces = sorted(traces.values())
    rules = {}
    for piece, trace in traces.items():
        position = bisect_left(sorted_traces, trace)
        if len(piece) == 1:
            rules[piece] = MergeRule(0, position, 0, 0)
        else:
            right, score = trace[-3:-1]
            left_trace = traces[piece.removesuffix(right)]
            start = bisect_left(sorted_traces, left_trace)
            end = bisect_left(sorted_traces, (*left_trace, score))
            rules[piece] = MergeRule(len(right), position, start, end - 1)
    return rules


def _trace_merges(piece: str, scores: dict[str, float]) -> tuple | None:
    """Return a piece's last character, then the score and result of each merge that extends it."""
    symbols = list(piece)
    trace = (piece[-1],)
    min_score = math.inf
    while len(symbols) > 1:
        pair_scores = [
            scores.get(left + right, -math.inf) for left, right in pairwise(symbols)
        ]
        index = pair_scores.index(max(pair_scores))
        min_score = min(min_score, max(pair_scores))
        if min_score == -math.inf:
            return None
        symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        if index == len(symbols) - 1:
            trace += (min_score, symbols[-1])
    return trace


def _mark_spaces(texts: pa.Array) -> pa.Array:
    marked = pc.binary_replace_slice(
        pc.replace_substring(texts, " ", SPACE_MARKER), 0, 0, SPACE_MARKER
    )
    return pc.if_else(pc.equal(pc.binary_length(texts), 0), texts, marked)


def _decode(
    encoded: pa.Array, surfaces: pa.Array, unknown_id: int, added: str
) -> pa.Array:
    ids = pc.list_flatten(encoded).fill_null(-1).to_numpy()
    ids = np.where((ids >= 0) & (ids < len(surfaces)), ids, unknown_id)
    data, offsets = arrays.flatten_bytes(surfaces.take(ids))
    lengths = pc.list_value_length(encoded).fill_null(0).to_numpy()
    texts = (
        data[start:end].tobytes().decode(errors="replace").removeprefix(added)
        for start, end in pairwise(offsets[arrays.lengths_to_offsets(lengths)].tolist())
    )
    return pa.array(texts, pa.string())


def _surface_bytes(model: SentencePieceProcessor, id_: int) -> bytes:
    piece = model.id_to_piece(id_)
    if model.is_byte(id_):
        return bytes([int(piece[1:-1], 16)])
    if model.is_control(id_) or model.is_unknown(id_):
        return model.decode([id_]).encode()
    return piece.replace(SPACE_MARKER, " ").encode()
