"""Tests for chat formatting, using synthetic conversations."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from edgewright.llm.chat import (
    ChatTemplate,
    audit_examples,
    format_conversations,
    parse_turns,
)
from edgewright.llm.tables import TURN_SCHEMA
from tests.llm.corpus import (
    assert_no_python_udfs_or_cartesian,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, table

TEMPLATE = ChatTemplate()


def make_adversarial_turns() -> list[tuple]:
    rng = random.Random(0)
    fragments = [
        *TEMPLATE.controls,
        "\\",
        "\\\\",
        "<",
        "<|",
        "s>",
        "\n",
        "$1",
        "\U0001f9ec",
        " ok ",
    ]
    roles = ["user", "assistant", "assistant", "system", None, "<|text|>\\"]
    turns = [
        (
            rng.choice([None, 0, 0, 0, *range(30)]),
            rng.choice([None, *range(8)]),
            rng.choice(roles),
            "".join(rng.choices(fragments, k=rng.randint(0, 6))) if i % 9 else None,
        )
        for i in range(300)
    ]
    return [*turns, *turns[:5], (99, 0, "assistant", generate_text(200_000, 0))]


def reference_audit(turns: list[tuple]) -> list[tuple]:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in turns:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    audits = []
    for conv_id, rows in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(rows))
        loss_text = "".join(
            text for *_, role, text in sorted(rows) if role == "assistant"
        )
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        ]
        audits.append((conv_id, len(rows), digests[0], len(loss_text), digests[1]))
    return audits


def test_merges_same_role_turns_and_loss_mask_covers_assistant_text(spark):
    rows = [
        (1, 2, "assistant", "é</s>"),
        (1, 3, "assistant", "\\"),
        (1, 1, "user", "[INST]"),
    ]
    (example,) = format_conversations(table(spark, TURN_SCHEMA, rows)).collect()
    assert example.formatted == (
        r"<s><|role|>user<|text|>[\INST]<|end|>"
        r"<|role|>assistant<|text|>é<\/s><|text|>\\<|end|></s>"
    )
    loss_texts = [
        example.formatted[start : start + length]
        for start, length in example.loss_spans
    ]
    assert loss_texts == [r"é<\/s>", r"\\"]


@pytest.mark.parametrize("turns_per_example", [1000, 7])
def test_adversarial_turns_round_trip(spark, as_at_scale, turns_per_example):
    turns = make_adversarial_turns()
    turns_df = with_conflicting_columns(table(spark, TURN_SCHEMA, turns))
    examples = format_conversations(turns_df, turns_per_example=turns_per_example)
    audits = audit_examples(examples)
    assert to_multiset(audits.drop("formatted_chars")) == to_multiset(
        reference_audit(turns)
    )
    assert_no_python_udfs_or_cartesian(audits)
    parsed_df = examples.select("formatted", parse_turns(col("formatted")))
    for formatted, parsed in parsed_df.collect():
        assert formatted.count(TEMPLATE.text) == len(parsed) <= turns_per_example
        assert formatted.count(TEMPLATE.begin) == formatted.count(TEMPLATE.end) == 1
        assert not any(token in formatted for token in TEMPLATE.reserved)


def test_custom_template_round_trips(spark):
    template = ChatTemplate(
        "[go]", "[who]", "[say]", "[over]", "[out]", trained_roles=["user"]
    )
    turns_df = table(spark, TURN_SCHEMA, [(1, 0, "user", "[say][[over]")])
    audit = audit_examples(format_conversations(turns_df, template), template).first()
    assert audit.loss_sha256 == hashlib.sha256(b"[say][[over]").hexdigest()


@pytest.mark.parametrize("marker", ["#", "a\\b", "<s>>", "<<"])
def test_rejects_ambiguous_markers(marker):
    with pytest.raises(ValueError):
        ChatTemplate(end=marker)


def test_empty_input_returns_no_examples(spark):
    assert (
        audit_examples(format_conversations(table(spark, TURN_SCHEMA, []))).collect()
        == []
    )
