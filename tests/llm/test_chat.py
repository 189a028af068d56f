"""Tests for chat formatting. All turns and attachment references are synthetic."""

import random

from pyspark.sql.functions import asc_nulls_last, col

from keelgap.llm import chat
from keelgap.storage.workspace import create_local_table
from tests.comparing import assert_rows_equal
from tests.llm.corpus import uses_python_udf, with_clashing_columns

TURN = "conv_id long, turn long, role string"
PART_SCHEMA = "type string, text string, uri string, width int, height int, seconds double, pages int"


def format_rows(spark, rows: list[tuple], **options):
    turns = with_clashing_columns(
        create_local_table(spark, rows, f"{TURN}, text string")
    )
    return chat.format_conversations(turns, **options)


def parse_records(records) -> list[tuple]:
    text = col("text")
    parsed = records.orderBy(
        asc_nulls_last("conv_id"), asc_nulls_last("record")
    ).select(
        "conv_id",
        chat.parse_turns(text),
        chat.extract_loss_text(text, col("loss_spans")),
    )
    return [
        (conv_id, list(map(tuple, turns)), loss_text)
        for conv_id, turns, loss_text in parsed.collect()
    ]


def test_typed_parts_become_placeholders_and_attachments_in_order(spark, capsys):
    user_parts = [
        {"type": "image", "uri": "a.png", "width": 56, "height": 57},
        {"type": "text", "text": "Is this <|image|>?"},
        {"type": "AUDIO", "uri": "b.wav", "seconds": 2.01},
    ]
    assistant_parts = [
        {"text": "See"},
        {"type": "document", "uri": "c.pdf", "pages": 3},
        {"type": "image", "width": -5},
        {"type": "video", "uri": "d.mp4"},
        None,
    ]
    rows = [
        (1, 1, "assistant", assistant_parts),
        (1, 0, "user", user_parts),
        (1, 2, "user", None),
    ]
    turns = create_local_table(
        spark, rows, f"{TURN}, parts array<struct<{PART_SCHEMA}>>"
    )
    records = chat.format_conversations(turns, content="parts")
    [record] = records.collect()
    assert record.text == (
        "<|role|>user<|content|><|image|>\nIs this <\\|image|>?\n<|audio|></s>"
        "<|role|>assistant<|content|>See\n<|document|>\n<|image|>\n<|attachment|>\n</s>"
        "<|role|>user<|content|></s>"
    )
    assert list(map(tuple, record.attachments)) == [
        (0, 0, "image", "a.png", 2 * 3),
        (0, 2, "audio", "b.wav", 51),
        (1, 1, "document", "c.pdf", 3 * 258),
        (1, 2, "image", None, 1),
        (1, 3, "unknown", "d.mp4", 1),
    ]
    assert (record.n_turns, record.attachment_tokens) == (3, 833)
    assert not uses_python_udf(records, capsys)


def test_text_and_roles_round_trip_with_control_strings_escaped(spark):
    rng = random.Random(1)
    fragments = [
        *chat.CONTROL_STRINGS,
        "/s>",
        "s>",
        "|role|>",
        "INST]",
        "$1",
        *"<[\\\n🚢a",
    ]

    def random_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    conversations = [
        [
            (
                rng.choice(["assistant", random_adversarial_text()]),
                random_adversarial_text(),
            )
            for _ in range(6)
        ]
        for _ in range(300)
    ]
    rows = [
        (conv_id, turn, *message)
        for conv_id, messages in enumerate(conversations)
        for turn, message in enumerate(messages)
    ]
    records = format_rows(spark, rng.sample(rows, len(rows)))
    assert parse_records(records) == [
        (
            conv_id,
            messages,
            "".join(text for role, text in messages if role == "assistant"),
        )
        for conv_id, messages in enumerate(conversations)
    ]
    for (text,) in records.select("text").collect():
        assert sum(text.count(control) for control in chat.CONTROL_STRINGS) == 3 * 6


def test_handles_nulls_ties_duplicates_and_long_text(spark):
    long_text = "<" + "\\" * 200_000 + "/s>" + "é" * 500_000
    rows = [
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 1, "assistant", "x"),
        (1, 1, "assistant", "x"),
        (1, 2, None, None),
        (1, None, "assistant", "last"),
        (None, 0, "assistant", long_text),
    ]
    assert parse_records(format_rows(spark, rows)) == [
        (
            1,
            [
                ("user", "a"),
                ("user", "b"),
                ("assistant", "x"),
                ("assistant", "x"),
                ("", ""),
            ],
            "xx",
        ),
        (1, [("assistant", "last")], "last"),
        (None, [("assistant", long_text)], long_text),
    ]


def test_splits_long_conversation_into_records_without_data_loss(spark):
    records = format_rows(
        spark, [(1, turn, "assistant", f"{turn},") for turn in range(1000)]
    )
    assert_rows_equal(
        records.select("record", "n_turns"), [(0, 256), (1, 256), (2, 256), (3, 232)]
    )
    assert "".join(loss_text for *_, loss_text in parse_records(records)) == "".join(
        f"{n}," for n in range(1000)
    )


def test_empty_input(spark):
    assert format_rows(spark, []).isEmpty()
