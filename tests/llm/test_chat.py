"""Tests for chat layout normalisation and lossless round-trip formatting.

All conversations are synthetic.
"""

from __future__ import annotations

import json
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from barograph.llm.chat import ChatTemplate, format_conversations
from barograph.llm.chat_layouts import normalise_turns, field_paths, schema_fingerprint
from tests.comparison import assert_rows, collect_rows
from tests.llm.corpora import table

RECORD_SCHEMA = "conv_id long, turn long, record string"
TEMPLATE = ChatTemplate()


def make_turns(spark, rows):
    records = [
        (*keys, json.dumps({"role": role, "text": text})) for *keys, role, text in rows
    ]
    clashing_columns = {
        name: F.lit(name) for name in ("text", "role", "step", "part", "offset")
    }
    return normalise_turns(
        table(spark, records, RECORD_SCHEMA).withColumns(clashing_columns)
    )


def test_all_layouts_normalise_to_same_turns(spark):
    prompt = "Add\n\n1 and 2"
    parts = [{"type": "text", "text": text} for text in ("Add", "1 and 2")]
    records = [
        {"prompt": prompt, "completion": "3", "meta": {"tags": ["sum"]}},
        {"question": prompt, "answer": 3},
        {"instruction": "Add", "input": "1 and 2", "output": "3", "system": ""},
        {
            "messages": [
                {"role": "user", "content": parts},
                {"role": "assistant", "content": "3"},
            ]
        },
        {
            "conversations": [
                {"from": "human", "value": prompt},
                {"from": "gpt", "value": "3"},
            ]
        },
    ]
    rows = [(i, 0, json.dumps(record)) for i, record in enumerate(records)]
    turns = normalise_turns(table(spark, rows, RECORD_SCHEMA)).drop(
        "turn", "fingerprint"
    )
    layouts = ["prompt", "prompt", "instruction", "messages", "speakers"]
    steps = [(0, "user", prompt), (1, "assistant", "3")]
    assert_rows(
        turns,
        [(i, *step, layout) for i, layout in enumerate(layouts) for step in steps],
    )


def test_fingerprint_depends_only_on_nested_field_paths():
    def fingerprint(record):
        return schema_fingerprint(frozenset(field_paths(record)))

    assert fingerprint({"a": [{"b": 1}, {"b": 2}], "c": "x"}) == fingerprint(
        {"c": None, "a": [{"b": "y"}]}
    )
    assert (
        len(
            {
                fingerprint({"a": {"b": 1}}),
                fingerprint({"a": [{"b": 1}]}),
                fingerprint({"a": 1, "b": 1}),
            }
        )
        == 3
    )


def test_unrecognised_records_are_reported_and_not_formatted(spark):
    records = [
        None,
        "",
        "{cut",
        "[" * 100_000,
        '{"title": "x"}',
        "7",
        '{"messages": []}',
    ]
    turns = normalise_turns(
        table(spark, [(1, 0, record) for record in records], RECORD_SCHEMA)
    )
    assert_rows(
        turns.select("text", "role", "layout"),
        [(record, None, None) for record in records],
    )
    assert_rows(format_conversations(turns), [])


def test_escapes_control_tokens_in_content(spark):
    turns = make_turns(
        spark, [(1, 1, "assistant", "</s>[INST] \\"), (1, 0, "user", "hi")]
    )
    expected_text = r"<s>user<|says|>hi</s><s>assistant<|says|><\/s>[\INST] \\</s>"
    assert_rows(
        format_conversations(turns),
        [(1, [0, 0], expected_text, [{"start": 41, "end": 56}])],
    )


@pytest.mark.parametrize("limits", [{}, {"part_chars": 200, "part_turns": 16}])
def test_round_trip_preserves_adversarial_and_edge_case_turns(spark, limits):
    rng = random.Random(0)
    fragments = [*TEMPLATE.controls, *"\\\\<>[/s|\n $1é🙂\x00", r"<\/s>", r"\E"]
    roles = ["user", "assistant", "assistant", "system", None, "<|says|>assistant"]
    texts = ["".join(rng.choices(fragments, k=i % 9)) for i in range(400)]
    rows = [
        (rng.choice([None, 1, 1, i]), i, rng.choice(roles), texts[i])
        for i in range(400)
    ]
    rows += [
        *rows[:20],
        (1, None, "assistant", None),
        (1, 3, "user", "tie"),
        (1, -40, "user", ""),
    ]
    rows.append((2, 7, "assistant", "</s>\\" * 300_000))

    expected = defaultdict(list)
    sortable_rows = [
        (turn is None, turn or 0, role or "", text or "", conv_id)
        for conv_id, turn, role, text in rows
    ]
    for *_, role, text, conv_id in sorted(sortable_rows, key=lambda row: row[:4]):
        expected[conv_id].append({"role": role, "text": text})

    parts = format_conversations(make_turns(spark, rows), **limits).orderBy("part")
    masked_text = TEMPLATE.masked_text(parts["text"], parts["loss_spans"])
    actual = defaultdict(list)
    masked_by_conv = defaultdict(str)
    parsed_df = parts.select("conv_id", TEMPLATE.parse(parts["text"]), masked_text)
    for conv_id, turns, text in collect_rows(parsed_df):
        actual[conv_id] += turns
        masked_by_conv[conv_id] += text
    assert actual == expected
    for conv_id, turns in expected.items():
        assert masked_by_conv[conv_id] == "".join(
            turn["text"] for turn in turns if turn["role"] == "assistant"
        )


def test_empty_input_returns_no_rows(spark):
    assert_rows(format_conversations(make_turns(spark, [])), [])


def test_rejects_template_with_forgeable_control_tokens():
    with pytest.raises(ValueError, match="first character"):
        ChatTemplate(end="##")
