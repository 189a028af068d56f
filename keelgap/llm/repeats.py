"""Exact substring deduplication of a corpus, using sharded run-length indexes.

A *window* is ``min_length`` consecutive bytes. Its *anchor* (minimiser) is its substring with the
lowest hash, so equal windows have equal anchors. A *segment* is the text of consecutive windows that
share an anchor. Sharding segments by anchor therefore sends all occurrences of a window to one index:

1. Count the anchors only. Text with a unique anchor cannot repeat and is never shuffled.
2. Deduplicate the remaining segments into a dictionary with occurrence counts. The dictionary is
   highly repetitive, since the segments of a shard overlap in at least their anchor.
3. Build a run-length Burrows-Wheeler index per shard and stream its segments through it to compute
   matching statistics. A window repeats if its match length reaches ``min_length``.
4. If an anchor is too frequent for one shard, split its segments again using longer anchors.
   At the last level an anchor is a whole window, which is a single dictionary entry.

Only the windows that do *not* repeat are joined back to their documents. Each belongs to a single
document, so even a passage found in a third of all documents causes no hot key in that join.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, octet_length

from keelgap.llm import arrays, documents
from keelgap.llm.documents import KEY, KEY_SCHEMA
from keelgap.llm.run_index import RunLengthIndex
from keelgap.operators.lookups import (
    skew_aware_left_join,
    broadcast_if_small,
    repartition_without_coalescing,
)
from keelgap.storage.workspace import materialise

MIN_LENGTH = 200
SHARD_BYTES = 2**19

# Anchor length at each level, in eighths of a window.
_ANCHOR_EIGHTHS = (2, 5, 7, 8)
_WINDOWS_PER_BATCH = 2**16
_POSITION_MASK = np.uint64(2**32 - 1)

_RANGE_SCHEMA = f"{KEY_SCHEMA}, start long, end long"
_SEGMENT_SCHEMA = f"{KEY_SCHEMA}, start long, copies long, anchor long, text binary"
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_RESULT_SCHEMA = (
    "doc_id long, n_bytes long, spans array<struct<start long, end long>>, kept binary"
)

Batches = Iterable[pa.RecordBatch]


def remove_repeated_spans(
    docs: DataFrame, min_length: int = MIN_LENGTH, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes for every row.

    A byte of UTF-8 text is removed if it is part of a ``min_length``-byte substring that also occurs
    elsewhere, in the same text or another. All occurrences are removed. Spans are maximal
    ``[start, end)`` ranges and may split a multi-byte character. Nothing is removed from null texts
    or those shorter than ``min_length``. Duplicate rows count as separate occurrences.
    """
    if min_length < 1:
        raise ValueError("min_length must be positive")
    texts = documents.select_with_key(docs).withColumn(
        "text", col("text").cast("binary")
    )
    cutters = [
        Cutter(min_length, -(-min_length * eighths // 8)) for eighths in _ANCHOR_EIGHTHS
    ]

    unique_anchor_ranges = materialise(
        _merge_ranges_by_document(_find_unique_anchor_ranges(texts, cutters[0])),
        "lone-windows",
    )
    segments = texts.join(
        broadcast_if_small(unique_anchor_ranges, "size(starts)"), KEY, "left"
    ).mapInArrow(
        partial(_extract_candidate_segments, cutter=cutters[0]), _SEGMENT_SCHEMA
    )
    range_dfs = [
        unique_anchor_ranges.selectExpr(
            *KEY, "inline(arrays_zip(starts, ends)) AS (start, end)"
        ),
        *_find_unmatched_windows(segments, cutters[1:], min_length, shard_bytes),
    ]
    unique_ranges = materialise(
        _merge_ranges_by_document(reduce(DataFrame.union, range_dfs)), "unique-windows"
    )
    return texts.join(
        broadcast_if_small(unique_ranges, "size(starts)"), KEY, "left"
    ).mapInArrow(partial(_remove_spans, window=min_length), _RESULT_SCHEMA)


def _find_unique_anchor_ranges(texts: DataFrame, cutter: "Cutter") -> DataFrame:
    """Return the window ranges whose anchor occurs only once in the corpus."""
    anchor_ranges = texts.drop("doc_id").mapInArrow(
        partial(_extract_anchor_ranges, cutter=cutter), f"{_RANGE_SCHEMA}, anchor long"
    )
    location_aggs = [F.min(name).alias(name) for name in (*KEY, "start", "end")]
    anchor_counts = anchor_ranges.groupBy("anchor").agg(
        count("*").alias("copies"), *location_aggs
    )
    return anchor_counts.filter("copies = 1").select(*KEY, "start", "end")


def _find_unmatched_windows(
    segments: DataFrame,
    remaining_cutters: list["Cutter"],
    window: int,
    shard_bytes: int,
) -> Iterator[DataFrame]:
    """Yield the window ranges with no match in the indexes, one DataFrame per anchor level."""
    location_aggs = [F.min(name).alias(name) for name in (*KEY, "start")]
    entries = segments.groupBy("anchor", "text").agg(
        F.sum("copies").alias("copies"), *location_aggs
    )
    if remaining_cutters:
        entries = materialise(entries, "segments")
        anchor_sizes = entries.groupBy("anchor").agg(
            F.sum(octet_length("text")).alias("crowd")
        )
        hot_anchors = materialise(
            anchor_sizes.filter(col("crowd") > shard_bytes), "crowded-anchors"
        )
        if not hot_anchors.isEmpty():
            joined = skew_aware_left_join(entries, hot_anchors, ["anchor"], "crowd")
            resegmented = joined.filter("crowd IS NOT NULL").mapInArrow(
                partial(_split_into_segments, cutter=remaining_cutters[0]),
                _SEGMENT_SCHEMA,
            )
            yield from _find_unmatched_windows(
                resegmented, remaining_cutters[1:], window, shard_bytes
            )
            entries = joined.filter("crowd IS NULL").drop("crowd")
    yield (
        repartition_without_coalescing(entries, "anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(
            partial(_search_shards, window=window, shard_bytes=shard_bytes),
            _RANGE_SCHEMA,
        )
    )


def _merge_ranges_by_document(ranges: DataFrame) -> DataFrame:
    """Collect disjoint ranges into sorted ``starts`` and ``ends`` per document, merging adjacent ones."""
    grouped = (
        ranges.repartition(*KEY)
        .groupBy(*KEY)
        .agg(
            collect_list("start").alias("opening"), collect_list("end").alias("closing")
        )
    )
    return grouped.selectExpr(
        *KEY,
        "sort_array(array_except(opening, closing)) AS starts",
        "sort_array(array_except(closing, opening)) AS ends",
    )


class Segments(NamedTuple):
    """Window ranges, each with the ``row`` index of its text and the hash of its ``anchor``."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray


class Cutter(NamedTuple):
    """Splits texts into segments, given the ``window`` and ``anchor`` lengths in bytes."""

    window: int
    anchor: int

    def cut(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[Segments]:
        """Yield segments of the texts delimited by ``offsets``, in bounded batches of windows."""
        for chunk_start in range(0, len(data) - self.window + 1, _WINDOWS_PER_BATCH):
            chunk = data[
                chunk_start : chunk_start + _WINDOWS_PER_BATCH + self.window - 1
            ]
            anchors = self._anchor_positions(chunk)
            chunk_end = chunk_start + len(anchors)
            text_starts = offsets[
                slice(*np.searchsorted(offsets, [chunk_start, chunk_end]))
            ]
            start = np.sort(
                np.append(chunk_start + arrays.find_run_starts(anchors), text_starts)
            )
            row = np.searchsorted(offsets, start, side="right") - 1
            end = np.minimum(
                np.append(start[1:], chunk_end), offsets[row + 1] - self.window + 1
            )
            row, start, end = (column[start < end] for column in (row, start, end))
            hashes = arrays.hash_spans(
                chunk, anchors[start - chunk_start], np.full(len(row), self.anchor)
            )
            yield Segments(
                row, start - offsets[row], end - offsets[row], hashes.view(np.int64)
            )

    def _anchor_positions(self, chunk: np.ndarray) -> np.ndarray:
        """Return each window's anchor position: the leftmost candidate with the lowest prefix hash."""
        prefixes = arrays.sliding_uint64(chunk)[: len(chunk) - self.anchor + 1]
        minima = (
            prefixes << np.uint64(8 * max(8 - self.anchor, 0))
        ) * arrays.GOLDEN_GAMMA
        minima &= ~_POSITION_MASK
        minima |= np.arange(len(minima), dtype=np.uint64)
        n_candidates = self.window - self.anchor + 1
        covered = 1
        while covered < n_candidates:
            step = min(covered, n_candidates - covered)
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        return (minima & _POSITION_MASK).view(np.int64)


def _extract_anchor_ranges(
    batches: Batches, cutter: Cutter
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for segments in cutter.cut(*arrays.flatten_bytes(batch["text"])):
            doc_keys = {name: batch[name].take(segments.row) for name in KEY}
            yield pa.record_batch(
                doc_keys
                | {
                    "start": segments.start,
                    "end": segments.end,
                    "anchor": segments.anchor,
                }
            )


def _split_into_segments(
    stretches: Batches, cutter: Cutter
) -> Iterator[pa.RecordBatch]:
    """Split text spans, each with a document key, ``start`` and ``copies``, into segments."""
    for batch in stretches:
        data, offsets = arrays.flatten_bytes(batch["text"])
        for segments in cutter.cut(data, offsets):
            byte_starts = offsets[segments.row] + segments.start
            byte_ends = offsets[segments.row] + segments.end + cutter.window - 1
            spans = zip(byte_starts.tolist(), byte_ends.tolist(), strict=True)
            texts = [data[start:end].tobytes() for start, end in spans]
            yield pa.record_batch(
                {
                    **{name: batch[name].take(segments.row) for name in KEY},
                    "start": batch["start"].to_numpy()[segments.row] + segments.start,
                    "copies": batch["copies"].take(segments.row),
                    "anchor": segments.anchor,
                    "text": pa.array(texts, pa.binary()),
                }
            )


def _complement_window_ranges(
    batch: pa.RecordBatch, window: int
) -> Iterator[tuple[bytes, list]]:
    """Yield each text with the window ranges not covered by its ``starts`` and ``ends``."""
    columns = (batch[name].to_pylist() for name in ("text", "starts", "ends"))
    for text, starts, ends in zip(*columns, strict=True):
        gaps = zip(
            [0, *(ends or [])], [*(starts or []), len(text) - window + 1], strict=True
        )
        yield text, [(start, end) for start, end in gaps if start < end]


def _extract_candidate_segments(
    batches: Batches, cutter: Cutter
) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.chunk_by_bytes(batches):
        candidates = [
            (row, start, text[start : end + cutter.window - 1])
            for row, (text, gaps) in enumerate(
                _complement_window_ranges(chunk, cutter.window)
            )
            for start, end in gaps
        ]
        if candidates:
            rows, starts, texts = map(list, zip(*candidates, strict=True))
            doc_keys = {name: chunk[name].take(rows) for name in KEY}
            columns = doc_keys | {
                "start": starts,
                "copies": [1] * len(rows),
                "text": texts,
            }
            yield from _split_into_segments([pa.record_batch(columns)], cutter)


def _search_shards(
    batches: Batches, window: int, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    for shard in _rebatch_into_shards(batches, shard_bytes):
        data, offsets = arrays.flatten_bytes(shard["text"])
        is_unique = shard["copies"].to_numpy() == 1
        match_lengths = RunLengthIndex.build(data, offsets).matching_statistics(
            np.flatnonzero(is_unique)
        )
        window_starts = arrays.concat_ranges(
            offsets[:-1][is_unique], np.diff(offsets)[is_unique] - window + 1
        )
        unmatched = np.zeros(len(data), bool)
        unmatched[window_starts] = match_lengths[window_starts] < window
        starts, lengths, ranges_per_segment = arrays.find_token_spans(
            unmatched, offsets
        )
        rows = arrays.parent_indices(ranges_per_segment)
        starts += shard["start"].to_numpy()[rows] - offsets[rows]
        doc_keys = {name: shard[name].take(rows) for name in KEY}
        yield pa.record_batch(doc_keys | {"start": starts, "end": starts + lengths})


def _rebatch_into_shards(
    batches: Batches, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch entries sorted by anchor into shards, keeping each anchor's entries together.

    A duplicated segment matches in full, so anchors with only duplicated segments need no index.
    """
    for batch in arrays.rebatch_by_key(batches, "anchor"):
        group_starts = arrays.find_run_starts(batch["anchor"].to_numpy())
        n_entries = np.diff(group_starts, append=batch.num_rows)
        n_bytes = np.add.reduceat(
            np.diff(arrays.flatten_bytes(batch["text"])[1]), group_starts
        )
        needs_index = np.minimum.reduceat(batch["copies"].to_numpy(), group_starts) == 1
        group_starts = group_starts[needs_index]
        n_entries = n_entries[needs_index]
        for anchors in arrays.slice_by_weight(n_bytes[needs_index], shard_bytes):
            yield batch.take(
                arrays.concat_ranges(group_starts[anchors], n_entries[anchors])
            )


def _remove_spans(batches: Batches, window: int) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.chunk_by_bytes(batches):
        sizes, removed_spans, cleaned_texts = [], [], []
        for text, repeated_ranges in _complement_window_ranges(chunk, window):
            spans = _windows_to_byte_spans(repeated_ranges, window)
            offsets = [0, *(offset for span in spans for offset in span), len(text)]
            sizes.append(len(text))
            removed_spans.append(spans)
            cleaned_texts.append(
                b"".join(
                    text[start:end]
                    for start, end in zip(offsets[::2], offsets[1::2], strict=True)
                )
            )
        yield pa.record_batch(
            [
                chunk["doc_id"],
                pa.array(sizes),
                pa.array(removed_spans, _SPANS_TYPE),
                pa.array(cleaned_texts),
            ],
            ["doc_id", "n_bytes", "spans", "kept"],
        )


def _windows_to_byte_spans(
    window_ranges: list[tuple[int, int]], window: int
) -> list[tuple[int, int]]:
    spans = []
    for start, end in window_ranges:
        if spans and start <= spans[-1][1]:
            start = spans.pop()[0]
        spans.append((start, end + window - 1))
    return spans
