"""Tests for the relational lattice tokeniser: SentencePiece parity and round-trip decoding."""

import hashlib
import random
import struct

import pytest

from keelgap.llm import lattice, piece_encoding, pieces, queries
from keelgap.llm.pieces import PieceModel
from keelgap.storage.workspace import materialise, create_local_table
from tests.comparing import assert_rows_equal, to_sorted_rows
from tests.llm.corpus import (
    run_duckdb_query,
    make_documents,
    random_text,
    uses_python_udf,
)
from tests.measuring import collect_shuffles


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return PieceModel.load()


def make_unigram_model(scores: dict[str, float]) -> PieceModel:
    """Build a model from a hand-encoded protobuf containing <unk> followed by the given pieces."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text: str, score: float, piece_type: int) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    encoded_pieces = [
        encode_piece("<unk>", 0, 2),
        *(encode_piece(*entry, 1) for entry in scores.items()),
    ]
    return PieceModel.parse(
        b"".join(encoded_pieces) + encode_field(3, encode_field(1, b"identity"))
    )


@pytest.mark.parametrize("common_words", [0, 50, 10**6])
def test_edge_cases_match_sentencepiece_and_round_trip(spark, model, common_words):
    rng = random.Random(1)
    fragments = ["  ", "the", "ing", "--", "<s>", *" \n\t\0=aéß漢🚢𓀀1"]
    rows = [
        (i, "".join(rng.choices(fragments, k=rng.randint(1, 40)))) for i in range(200)
    ]
    rows += [(200 + n, f"{' ' * n}x{'=' * n}{'a' * n}") for n in range(70)]
    rows += [rows[0], (None, "no id"), (-1, None), (-2, "")]
    rows += [(-3, random_text(rng, 600).replace(" ", ""))]
    encoded = materialise(
        piece_encoding.encode(make_documents(spark, rows), model, common_words), "ids"
    )
    expected_ids = model.processor().encode([text or "" for _, text in rows])
    assert_rows_equal(
        encoded,
        [(doc_id, len(ids), ids) for (doc_id, _), ids in zip(rows, expected_ids)],
    )
    decoded = piece_encoding.decode(encoded, model).select("doc_id", "text")
    assert_rows_equal(decoded, [(doc_id, text or "") for doc_id, text in rows])


def test_unigram_model_selects_best_path_and_merges_unknown_characters(spark):
    rng = random.Random(2)
    vocab = {
        "▁",
        *"abc",
        *random_text(rng, 60, "abc").split(),
        *(f"▁{x}" for x in ("a", "ab", "cc")),
    }
    model = make_unigram_model({piece: -rng.uniform(2, 9) for piece in sorted(vocab)})
    rows = [(i, f"  {random_text(rng, 12, 'aabbcc?!')} ") for i in range(200)]
    encoded = piece_encoding.encode(
        make_documents(spark, rows), model, common_words=100
    )
    # Compare sorted IDs: permutations of the same pieces tie, and rounding breaks the tie in SentencePiece.
    processor = model.processor()
    expected_ids = [processor.encode(text) for _, text in rows]
    expected = [
        (i, sorted(ids), processor.decode(ids)) for i, ids in enumerate(expected_ids)
    ]
    decoded = piece_encoding.decode(encoded, model)
    assert_rows_equal(decoded.selectExpr("doc_id", "sort_array(ids)", "text"), expected)


def test_long_texts_and_oversized_words_round_trip(spark, model):
    rows = [
        (1, "the ship sails on " * 600_000),
        (2, "на" * pieces.MAX_WORD_BYTES),
        (3, "end"),
    ]
    encoded = piece_encoding.encode(
        make_documents(spark, rows).coalesce(1), model, common_words=4
    )
    assert_rows_equal(
        piece_encoding.decode(encoded, model).select("doc_id", "text"), rows
    )


def test_oversized_words_match_sentencepiece(spark, model):
    rng = random.Random(3)
    length = 3 * pieces.MAX_WORD_BYTES + 1
    runs = [
        "=" * length,
        "x" + "a" * length,
        " " * length,
        "the" * length,
        "нас" * length,
    ]
    runs += [
        "".join(rng.choices(letters, k=length)) for letters in ("aeinrst", "аеностѯ")
    ]
    rows = [(i, f"before {run} after") for i, run in enumerate(runs)]
    expected_ids = model.processor().encode([text for _, text in rows])
    expected = [(i, len(ids), ids) for i, ids in enumerate(expected_ids)]
    assert_rows_equal(
        piece_encoding.encode(make_documents(spark, rows), model, common_words=20),
        expected,
    )


def test_unigram_model_splits_oversized_words_at_piece_boundaries(spark):
    model = make_unigram_model(
        {"▁": -2.5, "a": -4.25, "b": -4.5, "c": -4.75, "abc": -3.5}
    )
    text = "c" + "abc" * pieces.MAX_WORD_BYTES
    ids = model.processor().encode(text)
    assert_rows_equal(
        piece_encoding.encode(make_documents(spark, [(1, text)]), model),
        [(1, len(ids), ids)],
    )


def test_shuffle_size_scales_linearly_beyond_common_words_limit(spark, model):
    def count_shuffled_rows(n_documents: int) -> int:
        rng = random.Random(4)
        rows = [(i, random_text(rng, 20)) for i in range(n_documents)]
        [chunk_shuffle] = collect_shuffles(
            piece_encoding.encode(make_documents(spark, rows), model, 1500)
        )
        return chunk_shuffle.rows

    assert count_shuffled_rows(150) < 6 * count_shuffled_rows(30)


def test_decode_handles_null_special_and_invalid_ids(spark, model):
    lead_byte_id = model.first_byte_id + 0xC3
    edge_case_ids = [None, [1, 2], [lead_byte_id], [-1, 10**6, None]]
    encoded = create_local_table(
        spark, [(ids,) for ids in edge_case_ids], "ids array<int>"
    )
    texts = [row.text for row in piece_encoding.decode(encoded, model).collect()]
    assert texts == ["", "", "�", "⁇  ⁇  ⁇ "]


def test_lattice_uses_no_python_udf(spark, model, capsys):
    words = spark.sql("SELECT 'sail' AS word")
    assert not uses_python_udf(lattice.segment_words(words, model, "word", 1), capsys)


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["no rows", "no text"])
def test_empty_input(spark, model, rows):
    assert_rows_equal(
        piece_encoding.encode(make_documents(spark, rows), model),
        [(1, 0, []) for _ in rows],
    )


def test_query_matches_sentencepiece_on_sample_data(spark, model, data_root):
    data_dir = f"{data_root}/sf0.001"
    encode = model.processor().encode
    expected = [
        (
            doc_id,
            len(encode(text)),
            encode(text),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in to_sorted_rows(
            run_duckdb_query(data_dir, "SELECT doc_id, text FROM documents")
        )
    ]
    assert_rows_equal(queries.sentence_pieces(spark, data_dir), expected)
