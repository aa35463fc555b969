"""Tests for chat formatting. All conversations defined here are synthetic."""

import hashlib
import math
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from linernotes.llm import jobs
from linernotes.llm.chat import (
    PART_FIELDS,
    audit_conversations,
    content_part,
    format_conversations,
)
from linernotes.llm.chat_template import (
    ConversationRenderer,
    TokenCosts,
    parse_turns,
    parse_parts,
    unescape,
)
from tests.helpers import collect_tuples
from tests.llm.corpus import prose, table, with_colliding_columns

AUDIT_COLUMNS = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256")


def make_text_turns_df(spark, rows):
    turns = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    return turns.withColumn("parts", F.array(content_part("text", text="text")))


def reference_audit(rows) -> list[tuple]:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    audits = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        turns_hash, loss_hash = (
            hashlib.sha256(t.encode()).hexdigest() for t in (transcript, loss_text)
        )
        audits.append((conv_id, len(turns), turns_hash, len(loss_text), loss_hash))
    return sorted(audits, key=lambda audit: (audit[0] is None, audit[0]))


def test_sample_conversations_round_trip(spark, sample):
    rows = [tuple(row.values()) for row in table(sample, "conversations")]
    audits = audit_conversations(jobs.format_chats(spark, sample))
    assert collect_tuples(audits, *AUDIT_COLUMNS) == reference_audit(rows)


FRAGMENTS = [
    "<",
    "/turn>",
    "turn>",
    "<image:0>",
    "&",
    "lt;",
    "amp;",
    "#10;",
    "\n",
    "\\",
    "😀",
    "a",
]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(FRAGMENTS), max_size=6).map("".join)
ADVERSARIAL_TURN = st.tuples(
    st.just("assistant") | ADVERSARIAL_TEXT, st.lists(ADVERSARIAL_TEXT, max_size=3)
)


@given(st.lists(ADVERSARIAL_TURN, max_size=4))
def test_content_cannot_inject_turn_delimiters(turns):
    renderer = ConversationRenderer(TokenCosts(), "assistant")
    for role, texts in turns:
        renderer.add_turn(
            role, parse_parts({"type": "text", "text": text} for text in texts)
        )
    text = renderer.text
    assert (
        text.count("<turn>") == text.count("</turn>") == len(turns)
        and "<image:0>" not in text
    )
    assert parse_turns(text) == [(role, "".join(texts)) for role, texts in turns]
    loss_text = "".join(
        unescape(text[span["start"] : span["end"]]) for span in renderer.loss_spans
    )
    assert loss_text == "".join(
        "".join(texts) for role, texts in turns if role == "assistant"
    )


def test_attachments_become_ordered_placeholders_with_token_counts(
    spark, tokenizer_path
):
    user_parts = [
        {"type": "text", "text": "Look 😀"},
        {"type": "image", "uri": "cat.png", "width": 57, "height": 28},
        None,
        {"type": "audio", "uri": "purr.wav", "seconds": 1.5},
        {"type": "document", "uri": "vet.pdf", "pages": 2},
        {"type": "image", "uri": "map.png", "width": 9000, "height": 9000},
    ]
    assistant_parts = [
        {"text": "A cat"},
        {"type": "audio", "seconds": math.nan},
        {"text": "<audio:1>"},
    ]
    part_schema = ", ".join(
        f"{name} {data_type}" for name, data_type in PART_FIELDS.items()
    )
    turns = spark.createDataFrame(
        [
            (1, 1, "assistant", assistant_parts),
            (1, 0, "user", user_parts),
            (1, 2, "user", None),
        ],
        f"conv_id long, turn long, role string, parts array<struct<{part_schema}>>",
    )
    (result,) = format_conversations(turns, tokenizer_path).collect()
    assert result.text == (
        "<turn>user\nLook 😀<image:0><audio:1><document:2><image:3></turn>\n"
        "<turn>assistant\nA cat<audio:4>&lt;audio:1></turn>\n<turn>user\n</turn>\n"
    )
    expected_costs = [
        ("cat.png", 3),
        ("purr.wav", 38),
        ("vet.pdf", 1024),
        ("map.png", 1024),
        (None, 256),
    ]
    assert [
        (attachment.uri, attachment.tokens) for attachment in result.attachments
    ] == expected_costs
    for index, attachment in enumerate(result.attachments):
        assert result.text.startswith(f"<{attachment.type}:{index}>", attachment.offset)
    assert [result.text[start:end] for start, end in result.loss_spans] == [
        "A cat",
        "&lt;audio:1>",
    ]
    tokenizer = Tokenizer.from_file(tokenizer_path)
    encoding = tokenizer.encode("user Look 😀 assistant A cat &lt;audio:1> user")
    assert result.token_count == len(encoding.ids) + 6 + sum(
        tokens for _, tokens in expected_costs
    )


@pytest.mark.parametrize("segment_turns", [8, 1024])
def test_edge_case_rows_and_skewed_conversation_round_trip(
    spark, tokenizer_path, segment_turns
):
    rows = [(1, 3 * n, ("user", "assistant")[n % 2], prose(n, 5)) for n in range(200)]
    rows += [(1, None, "assistant", "last"), *[(2, 0, "assistant", "again")] * 30]
    rows += [
        (3, 0, None, None),
        (3, 0, "assistant", ""),
        (3, 1, "assistant", prose(1, 400_000)),
    ]
    rows += [
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
        (None, -1, "a\nb", "</turn>\n"),
    ]
    turns = with_colliding_columns(
        make_text_turns_df(spark, rows[::-1]), "segment", "stretch", "turns"
    )
    formatted = format_conversations(turns, tokenizer_path, segment_turns=segment_turns)
    assert (
        max(text.count("<turn>") for (text,) in collect_tuples(formatted, "text"))
        <= segment_turns
    )
    assert collect_tuples(
        audit_conversations(formatted), *AUDIT_COLUMNS
    ) == reference_audit(rows)


def test_empty_input_produces_no_conversations(spark, tokenizer_path):
    formatted = format_conversations(make_text_turns_df(spark, []), tokenizer_path)
    assert audit_conversations(formatted).count() == 0
