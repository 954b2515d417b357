"""Tests for chat formatting, using synthetic conversations."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.made_up import EDGE_CASE_TEXTS, table
from tillwatch.llm import queries
from tillwatch.llm.chat_format import (
    ChatTemplate,
    validate_turn_order,
    format_conversations,
    parse_turns,
)

TURN_SCHEMA = "conv_id long, turn long, role string, text string"

CHATML_TEMPLATE = ChatTemplate(
    "<|im_start|>", "\n", "<|im_end|>\n", reserved=("###",), learn_turn_end=True
)


def compute_digests(rows: list[tuple]) -> dict:
    """Return each conversation's turn count and digest, and assistant text length and digest."""
    turns_by_conv = defaultdict(list)
    for conv_id, _, role, text in sorted(
        rows, key=lambda row: (row[1] is None, row[1] or 0)
    ):
        turns_by_conv[conv_id].append((role or "", text or ""))
    digests = {}
    for conv_id, turns in turns_by_conv.items():
        full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        full_digest, assistant_digest = (
            hashlib.sha256(t.encode()).hexdigest() for t in (full_text, assistant_text)
        )
        digests[conv_id] = (
            len(turns),
            full_digest,
            len(assistant_text),
            assistant_digest,
        )
    return digests


def make_adversarial_turns(template: ChatTemplate) -> list[tuple]:
    rng = random.Random(1)
    parts = [
        template.turn_start,
        template.text_start,
        template.turn_end,
        *template.controls,
    ]
    parts += [*"\\\\<>/|#\n $1é😀", "turn", "assistant"]
    roles = [
        "user",
        "assistant",
        "assistant",
        None,
        "é 100%+",
        template.turn_end + template.text_start,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(parts, k=rng.randint(0, 8))) for _ in range(1500)),
    ]
    return [(n // 5, n % 5, rng.choice(roles), text) for n, text in enumerate(texts)]


def test_formats_segments_with_loss_mask(spark):
    turns = table(
        spark, [(1, 1, "assistant", r"a\b </turn>"), (1, 0, "user", "Hi")], TURN_SCHEMA
    )
    example = format_conversations(turns).first()
    assert (
        example.text
        == "<turn user>\nHi</turn>\n<turn assistant>\na\\\\b <\\/turn></turn>\n"
    )
    assert [s.text for s in example.segments if s.loss] == [
        r"a\\b <\/turn>"
    ] and example.valid
    chatml_example = format_conversations(turns, CHATML_TEMPLATE).first()
    assert [s.text for s in chatml_example.segments if s.loss] == [
        r"a\\b </turn>",
        "<|im_end|>\n",
    ]


@pytest.mark.parametrize("template", [ChatTemplate(), CHATML_TEMPLATE])
def test_escaping_prevents_turn_injection(spark, template):
    rows = make_adversarial_turns(template)
    examples = format_conversations(table(spark, rows, TURN_SCHEMA), template)
    examples = sorted(
        examples.withColumn("turns", parse_turns(col("text"), template)).collect()
    )
    assert [turn for e in examples for turn in e.turns] == [
        (r or "", t or "") for _, _, r, t in rows
    ]
    contents = [
        s.text for example in examples for s in example.segments if s.kind == "content"
    ]
    assert not any(
        control in text for text in contents for control in template.controls
    )


def test_digests_match_reference_without_python_udfs(spark, tiny_shop):
    edge_cases = [
        (None, 0, "user", "a"),
        (None, None, "assistant", "b"),
        *[(-1, 0, "assistant", "c")] * 2,
    ]
    samples = queries.read_corpus_table(spark, tiny_shop, "conversations").collect()
    rows = [
        *make_adversarial_turns(ChatTemplate()),
        *edge_cases,
        *((1000 + row[0], *row[1:]) for row in samples),
    ]
    turns = table(spark, rows, TURN_SCHEMA).withColumns(
        {n: lit(7) for n in ("segments", "valid", "slice")}
    )
    result = queries.compute_conversation_digests(turns)
    assert {row.conv_id: row[1:5] for row in result.collect()} == compute_digests(rows)
    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("spacing", [1, 3000])
def test_validates_turn_order_within_and_across_slices(spark, spacing):
    roles = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "?": None}
    violations_by_order = {
        "suaua": [],
        "uatta": [],
        "uau": [],
        "aua": [0],
        "uuaa": [1, 3],
        "uas": [2],
        "u?a": [1, 2],
    }
    rows = [
        (n, spacing * position, roles[letter], "")
        for n, order in enumerate(violations_by_order)
        for position, letter in enumerate(order)
    ]
    assert sorted(validate_turn_order(table(spark, rows, TURN_SCHEMA)).collect()) == [
        (
            n,
            len(violations),
            spacing * violations[0] if violations else None,
            not violations and order[-1] == "a",
        )
        for n, (order, violations) in enumerate(violations_by_order.items())
    ]


@pytest.mark.parametrize(
    "markers", [{"turn_end": "\n"}, {"turn_end": "###"}, {"text_start": "says"}]
)
def test_rejects_ambiguous_template(markers):
    with pytest.raises(ValueError):
        ChatTemplate(**markers)


def test_empty_input(spark):
    assert (
        queries.compute_conversation_digests(table(spark, [], TURN_SCHEMA)).collect()
        == []
    )
