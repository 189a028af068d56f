"""Find split points for words whose lattice is too large for a single row.

Every subpath of an optimal path is optimal for its own text, so splitting at the path's piece
boundaries preserves the segmentation. Those boundaries can depend on the very start of the word,
as in a long run of one character. They are therefore computed with the same recurrence as the
lattice, streamed so that no edges are stored.
"""

from array import array
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECES_PER_PART = 32


class WordSplitter:
    """Splits words at the piece boundaries defined by a unigram or BPE ``table``."""

    def __init__(self, table: pa.Table, is_bpe: bool, unknown_score: float) -> None:
        self._pieces = {row["piece"]: row for row in table.to_pylist()}
        self._endings = {
            piece[start:] for piece in self._pieces for start in range(len(piece))
        }
        self._longest = max(map(len, self._pieces))
        self._unknown = {"score": unknown_score, "place": -1}
        self._last_lengths = self._by_merging if is_bpe else self._by_score

    def cuts(self, word: np.ndarray) -> np.ndarray:
        """Return UTF-8 byte offsets that split a word every ``PIECES_PER_PART`` pieces."""
        lengths = array("H", self._last_lengths(word.tobytes().decode()))
        boundaries, end = array("q"), len(lengths)
        while end := end - lengths[end - 1]:
            boundaries.append(end)
        character_starts = np.flatnonzero(word >> 6 != 2)
        return character_starts[
            np.array(boundaries[PIECES_PER_PART - 1 :: PIECES_PER_PART], np.int64)
        ]

    def _longer_edges(self, word: str, end: int) -> Iterator[tuple[int, dict]]:
        """Yield the multi-character pieces ending at offset ``end``, shortest first."""
        for length in range(2, end + 1):
            if (suffix := word[end - length : end]) not in self._endings:
                return
            if edge := self._pieces.get(suffix):
                yield length, edge

    def _by_merging(self, word: str) -> Iterator[int]:
        """Yield the length of the last BPE piece for each prefix of the word."""
        positions = deque(maxlen=self._longest)
        for end, character in enumerate(word, 1):
            best_length = 1
            position = self._pieces.get(character, self._unknown)["place"]
            for length, edge in self._longer_edges(word, end):
                is_left_available = (
                    edge["first_place"]
                    <= positions[-edge["right"]]
                    <= edge["last_place"]
                )
                if edge["right"] == best_length and is_left_available:
                    best_length, position = length, edge["place"]
            positions.append(position)
            yield best_length

    def _by_score(self, word: str) -> Iterator[int]:
        """Yield the length of the last piece on the Viterbi path for each prefix of the word."""
        path_scores = deque([0.0], maxlen=self._longest)
        for end, character in enumerate(word, 1):
            best = (
                path_scores[-1] + self._pieces.get(character, self._unknown)["score"],
                1,
            )
            for length, edge in self._longer_edges(word, end):
                best = max(best, (path_scores[-length] + edge["score"], length))
            path_scores.append(best[0])
            yield best[1]
