"""Tests for chat formatting. All conversations are synthetic."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from passbook.llm.chat_format import (
    PART_SCHEMA,
    ChatTemplate,
    format_conversations,
    text_parts,
)
from passbook.llm.queries import chat_digests, read_corpus_table
from tests.llm.corpus import sha256, with_clashing_columns
from tests.support import load, rows, create_dataframe

CONVERSATIONS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
DIGEST_COLUMNS = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256")


def compute_expected_digests(records) -> set[tuple]:
    turns_by_conv_id = defaultdict(list)
    for conv_id, turn, role, text in records:
        turns_by_conv_id[conv_id].append(
            (turn is None, turn or 0, role or "", text or "")
        )
    digests = set()
    for conv_id, turns in turns_by_conv_id.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        digests.add(
            (conv_id, len(turns), sha256(transcript), len(loss_text), sha256(loss_text))
        )
    return digests


def part(part_type, **fields) -> tuple:
    return part_type, *(
        fields.get(name)
        for name in ("text", "uri", "width", "height", "seconds", "pages")
    )


def test_renders_typed_parts_as_placeholders_with_references_and_token_counts(spark):
    user_parts = [
        part("text", text="é <|image|>?"),
        part("image", uri="a.png", width=57, height=28),
    ]
    assistant_parts = [
        part("audio", uri="b.wav", seconds=1.01),
        part(None, text="</"),
        part("text", text="s>"),
    ]
    unsized_parts = [
        part("image", uri="d.png"),
        part("video", uri="e.mp4"),
        None,
        part("audio", seconds=float("nan")),
    ]
    records = [
        (1, 1, "assistant", [*assistant_parts, part("document", uri="c.pdf", pages=2)]),
        (1, 0, "user", user_parts),
    ]
    records += [(2, 0, "user", unsized_parts), (2, 1, "assistant", None)]
    turns_df = spark.createDataFrame(
        records, f"conv_id bigint, turn int, role string, parts array<{PART_SCHEMA}>"
    )
    first, second = format_conversations(turns_df).orderBy("conv_id").collect()

    expected_user_turn = "<s>user<|says|>é <\\|image|>?\n<|image|></s>"
    expected_assistant_turn = "<s>assistant<|says|><|audio|>\n</\ns>\n<|document|></s>"
    assert first.formatted == expected_user_turn + expected_assistant_turn
    assert [first.formatted[span.start : span.end] for span in first.loss_spans] == [
        "</",
        "s>",
    ]
    attachments = [(item.type, item.uri, item.tokens) for item in first.attachments]
    assert attachments == [
        ("image", "a.png", 3),
        ("audio", "b.wav", 26),
        ("document", "c.pdf", 512),
    ]
    assert all(
        first.formatted.startswith(f"<|{item.type}|>", item.start)
        for item in first.attachments
    )
    assert first.attachment_tokens == 541

    assert (
        second.formatted
        == "<s>user<|says|><|image|>\n<|unknown|>\n\n<|audio|></s><s>assistant<|says|></s>"
    )
    assert [(item.type, item.tokens) for item in second.attachments] == [
        ("image", None),
        ("video", 1),
        ("audio", None),
    ]
    assert (second.loss_spans, second.attachment_tokens) == ([], None)


def test_escaping_round_trips_and_prevents_control_token_injection(spark):
    template, rng = ChatTemplate(), random.Random(2)
    fragments = [
        *template.controls,
        "<",
        "[",
        "\\",
        "\\\\",
        "/s>",
        "s>",
        "INST]",
        "|says|>",
        "\n",
        "$1",
        "😀",
        " ",
    ]

    def generate_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 9)))

    records = [
        (i % 50, i, rng.choice(["user", "assistant", generate_text()]), generate_text())
        for i in range(600)
    ]
    conversations_df = create_dataframe(spark, CONVERSATIONS_SCHEMA, records)
    assert set(
        rows(chat_digests(conversations_df), *DIGEST_COLUMNS)
    ) == compute_expected_digests(records)
    for section in format_conversations(
        conversations_df.withColumn("parts", text_parts("text"))
    ).collect():
        counts = [section.formatted.count(control) for control in template.controls]
        assert counts == [section.n_turns] * 3 + [0] * (len(counts) - 3)


def test_splits_long_conversation_into_sections(spark):
    turns_df = spark.range(3000).selectExpr(
        "7 AS conv_id", "id AS turn", "'assistant' AS role", "string(id) AS text"
    )
    sections_df = format_conversations(turns_df.withColumn("parts", text_parts("text")))
    assert rows(sections_df, "section", "n_turns") == [(i, 256) for i in range(11)] + [
        (11, 184)
    ]
    assert set(
        rows(chat_digests(turns_df), *DIGEST_COLUMNS)
    ) == compute_expected_digests(turns_df.collect())


def test_handles_edge_case_rows(spark):
    records = [
        *[
            (1, 0, "user", None),
            (1, 1, "assistant", ""),
            (1, None, "assistant", "last"),
            (1, -300, None, "first"),
        ],
        *[
            (2, 0, "assistant", "b"),
            (2, 0, "assistant", "a"),
            (2, 0, "assistant", "a"),
            (2, 0, "Assistant", "c"),
        ],
        *[
            (None, 0, "user", "no id"),
            (3, 0, "assistant", "é</s>" * 300_000),
            (4, 0, "user", "<" + "\\" * 50_000),
        ],
    ]
    digests_df = chat_digests(
        with_clashing_columns(create_dataframe(spark, CONVERSATIONS_SCHEMA, records))
    )
    assert set(rows(digests_df, *DIGEST_COLUMNS)) == compute_expected_digests(records)
    assert chat_digests(create_dataframe(spark, CONVERSATIONS_SCHEMA, [])).isEmpty()


def test_rejects_template_that_cannot_be_escaped():
    with pytest.raises(ValueError, match="cannot be escaped"):
        ChatTemplate(turn_end="\n\n")


def test_sample_conversations(spark, small_dir):
    digests_df = chat_digests(read_corpus_table(spark, small_dir, "conversations"))
    assert set(rows(digests_df, *DIGEST_COLUMNS)) == compute_expected_digests(
        row.values() for row in load(small_dir, "conversations")
    )
