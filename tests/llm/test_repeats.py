"""Tests for the run-length index and repeated-span removal against brute-force window counts."""

import hashlib
import random
from collections import Counter
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from keelgap.llm import arrays, queries
from keelgap.llm.repeats import Cutter, remove_repeated_spans
from keelgap.llm.run_index import RunLengthIndex, build_suffix_array
from tests.comparing import assert_rows_equal, to_sorted_rows
from tests.llm.corpus import run_duckdb_query, make_documents, random_text

STRINGS = st.lists(
    st.lists(st.sampled_from(b"\0\0ab\xff"), max_size=40).map(bytes), min_size=1
)


def flatten_strings(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(strings), np.uint8), arrays.lengths_to_offsets(
        list(map(len, strings))
    )


def reference_remove_repeats(rows: list[tuple], min_length: int) -> list[tuple]:
    """Return each row's ID, byte length, removed span starts and ends, and remaining bytes."""
    texts = [(text or "").encode() for _, text in rows]
    windows = [
        [
            hash(text[pos : pos + min_length])
            for pos in range(len(text) - min_length + 1)
        ]
        for text in texts
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    expected = []
    for (doc_id, _), text, doc_windows in zip(rows, texts, windows):
        removed_mask = np.zeros(len(text), bool)
        for pos in (
            pos for pos, window in enumerate(doc_windows) if counts[window] > 1
        ):
            removed_mask[pos : pos + min_length] = True
        boundaries = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).tolist()
        kept_bytes = np.frombuffer(text, np.uint8)[~removed_mask].tobytes()
        expected.append(
            (doc_id, len(text), boundaries[::2], boundaries[1::2], kept_bytes)
        )
    return expected


def assert_matches_reference(
    session, rows: list[tuple], min_length: int, **options
) -> None:
    result = remove_repeated_spans(make_documents(session, rows), min_length, **options)
    columns = ("doc_id", "n_bytes", "spans.start", "spans.end", "kept")
    assert_rows_equal(
        result.select(*columns), reference_remove_repeats(rows, min_length)
    )


@given(st.lists(st.integers(1, 3)), st.sampled_from([1, 2**22]))
def test_suffixes_are_sorted(symbols, scale):
    sequence = [symbol * scale for symbol in symbols] + [0]
    expected = sorted(range(len(sequence)), key=lambda pos: sequence[pos:])
    assert build_suffix_array(np.array(sequence)).tolist() == expected


@given(STRINGS)
def test_matching_statistics_equal_longest_match_at_other_positions(strings):
    suffixes = [string[pos:] for string in strings for pos in range(len(string))]
    expected = [
        max(
            len(commonprefix([suffix, other]))
            for other in (b"", *suffixes[:i], *suffixes[i + 1 :])
        )
        for i, suffix in enumerate(suffixes)
    ]
    index = RunLengthIndex.build(*flatten_strings(strings))
    assert index.matching_statistics(np.arange(len(strings))).tolist() == expected


def test_duplicate_texts_add_few_index_runs():
    text = random_text(random.Random(1), 200).encode()
    n_runs_single, n_runs_duplicated = (
        len(RunLengthIndex.build(*flatten_strings([text] * n)).first_row)
        for n in (1, 50)
    )
    assert n_runs_duplicated <= n_runs_single + 50


@given(STRINGS, st.integers(1, 12), st.integers(0, 12))
def test_each_window_is_in_one_segment_and_equal_windows_share_an_anchor(
    strings, anchor_size, slack
):
    window_size = anchor_size + slack
    windows = sorted(
        (strings[row][pos : pos + window_size], row, pos, anchor_hash)
        for segments in Cutter(window_size, anchor_size).cut(*flatten_strings(strings))
        for row, start, end, anchor_hash in zip(*segments)
        for pos in range(start, end)
    )
    expected_positions = [
        (row, pos)
        for row, text in enumerate(strings)
        for pos in range(len(text) - window_size + 1)
    ]
    assert sorted(entry[1:3] for entry in windows) == expected_positions
    for _, group in groupby(windows, lambda entry: entry[0]):
        assert len({entry[3] for entry in group}) == 1


def test_edge_cases_and_min_length_boundary_match_reference(spark):
    rng = random.Random(2)
    at_threshold, below_threshold, intra_doc_repeat, duplicate_text = (
        random_text(rng, 90)[:n] for n in (200, 199, 230, 300)
    )
    long_text = random_text(rng, 60_000, "aäbcdeßfg漢")
    rows = [
        (1, f"1{at_threshold}1"),
        (2, f"2{at_threshold}{intra_doc_repeat}2{intra_doc_repeat}"),
        (3, f"3{below_threshold}3"),
        (None, f"4{below_threshold}4"),
        (None, None),
        (5, ""),
        (6, "z" * 200),
        (7, "y" * 201),
        (8, duplicate_text),
        (8, duplicate_text),
        (8, random_text(rng, 100)),
        (9, long_text),
        (10, f"é{long_text[50_000:50_400]}é"),
    ]
    assert_matches_reference(spark, rows, 200)


def test_skewed_passage_is_resegmented_at_every_level(cramped):
    rng = random.Random(3)
    passage = random_text(rng, 12)
    rows = [
        (
            i,
            random_text(rng, 4, "ab")
            + passage[: rng.randint(10, 60)]
            + random_text(rng, 4, "ab"),
        )
        for i in range(300)
    ]
    assert_matches_reference(cramped, rows + [(300, "ab" * 500)], 32, shard_bytes=200)


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["no rows", "no text"])
def test_empty_input(spark, rows):
    assert_matches_reference(spark, rows, 200)


def test_query_matches_reference_on_sample_data(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    rows = to_sorted_rows(
        run_duckdb_query(data_dir, "SELECT doc_id, text FROM documents")
    )
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(starts),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, starts, _, kept_bytes in reference_remove_repeats(rows, 200)
    ]
    assert_rows_equal(queries.repeated_passages(spark, data_dir), expected)
