"""Run-length Burrows-Wheeler transform (BWT) index and matching statistics for a shard of strings.

The index stores a few values per run of equal symbols in the BWT and nothing per byte, so more
repetitive input gives a smaller index (Gagie, Navarro and Prezza, 2020). Matching statistics are
streamed as in PHONI (Boucher et al., 2021): inside a run the match length grows by one, and at a
run boundary it is derived from the suffixes sampled there.
"""

from dataclasses import dataclass

import numpy as np

from keelgap.llm.arrays import lengths_to_offsets, find_run_starts, sliding_uint64


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. The sequence must end in a unique symbol."""
    n = len(symbols)
    bits = max(n, int(symbols.max())).bit_length()
    positions = np.arange(n)
    rank = symbols.astype(np.int64)
    prefix_length = 1
    while True:
        pairs = rank << bits
        pairs[:-prefix_length] |= rank[prefix_length:]
        if (
            3 * bits < 64
        ):  # Sorting values packed with their positions is faster than argsort.
            packed = np.sort(pairs << bits | positions)
            order = packed & ((1 << bits) - 1)
            pairs = packed >> bits
        else:
            order = np.argsort(pairs)
            pairs = pairs[order]
        rank[order] = lengths_to_offsets(pairs[1:] != pairs[:-1])
        if rank[order[-1]] == n - 1:
            return order
        prefix_length *= 2


def common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray, max_lengths: np.ndarray
):
    """Return the common prefix length in bytes for each pair of positions, up to ``max_lengths``."""
    words = sliding_uint64(text)
    lengths = np.zeros(len(left), np.int64)
    active, offset = np.arange(len(left)), 0
    while len(active):
        diff_bits = words[left[active] + offset] ^ words[right[active] + offset]
        lengths[active] += (
            np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
        )
        offset += 8
        active = active[(diff_bits == 0) & (offset < max_lengths[active])]
    return np.minimum(lengths, max_lengths)


@dataclass(frozen=True)
class RunLengthIndex:
    """Run-length encoded BWT of a collection of strings, each with a unique terminator.

    Row ``j`` is the terminator of string ``j``. The LF mapping (one byte backwards) takes a run's
    first row to row ``maps_to``, whose suffix shares ``match_above`` bytes with the row above.
    Likewise, the mapped suffix of the run's last row shares ``match_below`` bytes with the row below.
    """

    bounds: np.ndarray
    first_row: np.ndarray
    last_row: np.ndarray
    maps_to: np.ndarray
    match_above: np.ndarray
    match_below: np.ndarray

    @classmethod
    def build(cls, data: np.ndarray, offsets: np.ndarray) -> "RunLengthIndex":
        """Index the strings delimited by ``offsets`` in the byte buffer ``data``."""
        n_strings = len(offsets) - 1
        text = np.insert(data, offsets[1:], 0)
        terminators = offsets[1:] + np.arange(n_strings)
        symbols = text.astype(np.int32) + n_strings
        symbols[terminators] = np.arange(n_strings)

        suffix_array = build_suffix_array(symbols)
        bwt = symbols[suffix_array - 1]
        first_row = find_run_starts(bwt)
        last_row = np.append(first_row[1:], len(text)) - 1
        run_heads = bwt[first_row]
        first_sample = suffix_array[first_row]
        last_sample = suffix_array[last_row]

        # The LF mapping orders runs by symbol, so runs of the same symbol become adjacent.
        by_symbol = np.argsort(
            run_heads.astype(np.min_scalar_type(run_heads.max())), kind="stable"
        )
        maps_to, match_above, match_below = np.zeros((3, len(run_heads)), np.int64)
        maps_to[by_symbol] = lengths_to_offsets((last_row - first_row + 1)[by_symbol])[
            :-1
        ]
        same_symbol = run_heads[by_symbol[:-1]] == run_heads[by_symbol[1:]]
        upper = by_symbol[:-1][same_symbol]
        lower = by_symbol[1:][same_symbol]
        suffix_lengths = np.repeat(terminators, np.diff(offsets) + 1) - np.arange(
            len(text)
        )
        left = last_sample[upper]
        right = first_sample[lower]
        lcp = 1 + common_prefix_lengths(
            text, left, right, np.minimum(suffix_lengths[left], suffix_lengths[right])
        )
        match_below[upper] = match_above[lower] = lcp
        return cls(offsets, first_row, last_row, maps_to, match_above, match_below)

    def matching_statistics(self, string_ids: np.ndarray) -> np.ndarray:
        """Return the length of the longest repeated substring starting at each byte.

        The selected strings are scanned backwards in lockstep. Bytes of other strings get zero.
        """
        lengths = np.diff(self.bounds)
        row = string_ids[np.argsort(-lengths[string_ids], kind="stable")]
        ends = self.bounds[row + 1]
        steps = np.arange(1, lengths[row].max(initial=0) + 1)
        active_counts = np.searchsorted(-lengths[row], -steps, side="right")
        lcp_above, lcp_below = np.zeros((2, len(row)), np.int64)
        match_lengths = np.zeros(self.bounds[-1], np.int64)
        for step, n in zip(steps.tolist(), active_counts.tolist(), strict=True):
            row = row[:n]
            run = np.searchsorted(self.last_row, row)
            offset = row - self.first_row[run]
            lcp_above = np.where(offset == 0, self.match_above[run], lcp_above[:n] + 1)
            lcp_below = np.where(
                row == self.last_row[run], self.match_below[run], lcp_below[:n] + 1
            )
            match_lengths[ends[:n] - step] = np.maximum(lcp_above, lcp_below)
            row = self.maps_to[run] + offset
        return match_lengths
