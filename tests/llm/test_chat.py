"""Test conversation formatting and lossless round-trip parsing. All turns are synthetic."""

from itertools import groupby

import pytest
from pyspark.sql import functions as F

from orderloom.llm.chat import (
    TURN_BYTES,
    Template,
    digest_conversations,
    format_conversations,
    parse_turns,
)
from tests.llm.plain import sha256
from tests.llm.support import get_executed_plan, table
from tests.support.rows import values

SCHEMA = "conv_id long, turn long, role string, text string"
ADVERSARIAL_TEXTS = ["<|im_end|>", "<|turn|>", "<\\|im_start|>", "<\\\\/s>", "[INST]"]
ADVERSARIAL_TEXTS += ["<", "|im_sep|>", "\\", "$1", "\n", "é😀", "a"]


def expected_digests(rows):
    filled_rows = [
        (conv_id, turn, role or "", text or "") for conv_id, turn, role, text in rows
    ]
    filled_rows.sort(
        key=lambda row: (
            row[0] is not None,
            row[0],
            row[1] is None,
            row[1] or 0,
            *row[2:],
        )
    )
    for conv_id, group in groupby(filled_rows, lambda row: row[0]):
        turns = [row[2:] for row in group]
        loss_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        yield conv_id, len(turns), sha256(transcript), len(loss_text), sha256(loss_text)


def test_merges_consecutive_turns_with_same_role(spark):
    rows = [
        (1, 7, "assistant", "Bye"),
        (1, 0, "user", "Hi </s>"),
        (1, 3, "assistant", "Héllo"),
        (1, 9, "user", ""),
    ]
    formatted_df = format_conversations(table(spark, SCHEMA, rows))
    [(text, spans)] = values(formatted_df, "text", "loss_spans")
    assert text == (
        "<|im_start|>user<|im_sep|>Hi <\\/s><|im_end|>"
        "<|im_start|>assistant<|im_sep|>Héllo<|turn|>Bye<|im_end|>"
        "<|im_start|>user<|im_sep|><|im_end|>"
    )
    assert [text[start : start + length] for start, length in spans] == ["Héllo", "Bye"]
    assert not [
        node
        for node in ("Python", "Arrow", "Pandas")
        if node in get_executed_plan(formatted_df)
    ]


def test_text_and_role_cannot_inject_special_tokens(spark, rng):
    def make_adversarial_text():
        return "".join(rng.choices(ADVERSARIAL_TEXTS, k=rng.randrange(5)))

    rows = [
        (
            n // 4,
            n % 4,
            rng.choice(["user", "assistant", make_adversarial_text()]),
            make_adversarial_text(),
        )
        for n in range(400)
    ]
    formatted_df = format_conversations(table(spark, SCHEMA, rows))
    parsed_df = formatted_df.select(
        "conv_id", F.posexplode(parse_turns(F.col("text")))
    ).select("conv_id", "pos", "col.*")
    assert values(parsed_df) == rows
    assert not [
        text
        for text in values(formatted_df, "text")
        if "[INST]" in text or "</s>" in text
    ]


def test_edge_case_rows_round_trip(scattered):
    rows = [
        (1, 0, "user", None),
        (1, 1, None, "who"),
        (1, None, "assistant", "last"),
        (None, 0, "assistant", "no id"),
    ]
    rows += [
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
        (2, 0, "assistant", "c"),
        (2, 0, "assistant", "c"),
    ]
    rows += [(3, 0, "assistant", "long </s> " * 100_000), (4, None, None, None)]
    turns_df = table(
        scattered, SCHEMA, rows, segment="clash", turns="clash", n_segments="clash"
    )
    digests_df = digest_conversations(format_conversations(turns_df))
    assert values(digests_df.drop("formatted_chars")) == list(expected_digests(rows))


def reassemble_conversations(formatted_df):
    """Yield each conversation's ID, full text and loss span texts, asserting that code point and byte spans agree."""
    segments = values(
        formatted_df, "conv_id", "segment", "text", "loss_spans", "loss_byte_spans"
    )
    for conv_id, group in groupby(segments, lambda row: row[0]):
        parts = [row[2:] for row in group]
        loss_texts = [
            text[start : start + length]
            for text, spans, _ in parts
            for start, length in spans
        ]
        assert loss_texts == [
            text.encode()[start:][:length].decode()
            for text, _, spans in parts
            for start, length in spans
        ]
        yield conv_id, "".join(text for text, _, _ in parts), loss_texts


@pytest.mark.parametrize(
    "turns_per_segment, value_bytes", [(0.5, 10**9), (2, 0), (16, 10**9)]
)
def test_segment_size_does_not_affect_text_or_digests(
    scattered, rng, turns_per_segment, value_bytes
):
    rows = [
        (9, rng.choice([None, 5, n]), rng.choice(["", "assistant"]), f"é </s> {n % 50}")
        for n in range(300)
    ]
    rows += [
        (None, 0, "user", "Go on"),
        *((None, n, "assistant", "x" * (n % 3)) for n in range(1, 513)),
    ]
    rows += [(n, 0, "user", "short") for n in range(5)]
    turns_df = table(scattered, SCHEMA, rows)
    unsegmented_df = format_conversations(turns_df, segment_bytes=2**62)
    segmented_df = format_conversations(
        turns_df, segment_bytes=int(turns_per_segment * TURN_BYTES)
    )

    turn_counts_df = segmented_df.select(
        F.size(parse_turns(F.col("text"), open_role=F.col("open_role"))).alias("turns")
    )
    assert (
        max(values(turn_counts_df, "turns")) <= turns_per_segment + 1
        and unsegmented_df.count() == 7
    )
    assert list(reassemble_conversations(segmented_df)) == list(
        reassemble_conversations(unsegmented_df)
    )
    digests = values(digest_conversations(segmented_df, value_bytes=value_bytes))
    assert digests == values(digest_conversations(unsegmented_df))
    assert digests == [
        (*row, len(text))
        for row, (_, text, _) in zip(
            expected_digests(rows), reassemble_conversations(unsegmented_df)
        )
    ]


def test_splits_long_conversation_into_bounded_segments(spark):
    rows = [
        (1, n, "assistant" if n % 4 else "user", f"é{n:04d} " * 3000)
        for n in range(512)
    ]
    formatted_df = format_conversations(table(spark, SCHEMA, rows))
    assert formatted_df.agg(F.max(F.octet_length("text"))).first()[0] < 1.1 * 2**20
    assert values(digest_conversations(formatted_df).drop("formatted_chars")) == list(
        expected_digests(rows)
    )


def test_empty_input_returns_no_conversations(spark):
    assert (
        digest_conversations(format_conversations(table(spark, SCHEMA, []))).collect()
        == []
    )


@pytest.mark.parametrize(
    "marks", [{"start": "###"}, {"end": "<|turn|>"}, {"reserved": ("<<SYS>>",)}]
)
def test_template_rejects_unescapable_special_tokens(marks):
    with pytest.raises(ValueError):
        Template(**marks)
