"""Convert texts to sets of word shingles, each represented by a 64-bit hash."""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from keelgap.llm import arrays


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size in ``words`` and the inclusive Jaccard ``threshold`` for near-duplicates."""

    words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(f"{self} links nothing or everything")

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as numerator and denominator, to avoid rounding errors in comparisons."""
        return Fraction(self.threshold).limit_denominator().as_integer_ratio()

    def least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum shingle overlap a set of each size needs to meet the threshold."""
        numerator, denominator = self.ratio
        return -(-sizes * numerator // denominator)


def build_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes in one flat array, and the count per text.

    ASCII letters are lowercased. A text with fewer than ``shingle_size`` words produces one shingle,
    and a text with no words produces none.
    """
    data, offsets = arrays.flatten_bytes(pc.ascii_lower(texts))
    starts, lengths, n_words = arrays.find_token_spans(
        arrays.non_whitespace_mask(data), offsets
    )
    # Zero padding stops shingles from spanning two texts and completes the shingle of a short text.
    padded_offsets = arrays.lengths_to_offsets(n_words + shingle_size)
    hashes = np.zeros(padded_offsets[-1] + shingle_size, np.uint64)
    hashes[arrays.concat_ranges(padded_offsets[:-1], n_words)] = arrays.hash_spans(
        data, starts, lengths
    )
    rolling_hashes = hashes[:-shingle_size].copy()
    for i in range(1, shingle_size):
        rolling_hashes *= arrays.GOLDEN_GAMMA
        rolling_hashes += hashes[i : i - shingle_size]

    counts = np.minimum(n_words, np.maximum(n_words - shingle_size + 1, 1))
    shingles = arrays.mix64(
        rolling_hashes[arrays.concat_ranges(padded_offsets[:-1], counts)]
    ).view(np.int64)
    return arrays.deduplicate_within_runs(shingles, counts)
