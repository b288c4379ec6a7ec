"""Tests for chat layouts and templates. All conversations are synthetic."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from evenkeel.frames import create_small_df
from evenkeel.llm.chat_layouts import (
    FieldLayout,
    normalize_turns,
    fingerprint,
    nest_turn_rows,
)
from evenkeel.llm.chat_template import INSTRUCT, ChatTemplate, format_chats, parse_chats

TURN_SCHEMA = "conv_id long, turn long, role string, text string, turns string"
GREETING = [("user", "Hi"), ("assistant", "Yo")]
GREETING_WITH_SYSTEM_PROMPT = [("system", "Be brief"), *GREETING]

fragments = [
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "[ROLE]",
    "[\\REPLY]",
    "INST]",
    "/s>",
    *"<[\\\n🦉",
]
adversarial_texts = st.lists(st.sampled_from(fragments), max_size=6).map("".join)
roles = st.sampled_from(["system", "user", "assistant"]) | adversarial_texts


def make_json_df(spark, directory, records):
    lines = (json.dumps({"n": i, **record}) for i, record in enumerate(records))
    (directory / "records.json").write_text("\n".join(lines))
    return spark.read.json(str(directory / "records.json"))


def in_order(df):
    return df.orderBy("n").collect()


@settings(max_examples=300)
@given(st.lists(st.tuples(roles, adversarial_texts), max_size=5))
def test_turns_round_trip_and_loss_mask_covers_only_assistant_text(turns):
    formatted, spans = INSTRUCT.render(turns)
    assert INSTRUCT.parse(formatted) == turns
    replies = [text for role, text in turns if role == "assistant"]
    assert [INSTRUCT.unescape(formatted[start:end]) for start, end in spans] == replies
    assert formatted.count("</s>") == len(replies)


def test_only_control_strings_are_escaped():
    formatted, _ = INSTRUCT.render(
        [("user", r"a[0] <b> \n [\INST]"), ("assistant", "</s>")]
    )
    assert formatted == r"<s>[INST]a[0] <b> \n [\\INST][/INST][REPLY]<\/s></s>"
    assert INSTRUCT.parse("<s>[INST]never closed") is None
    with pytest.raises(ValueError):
        ChatTemplate("<s>", {"user": ("User: ", "\n")}, ("[A]", "[B]", "[C]"))


def test_detects_layout_per_row(spark, tmp_path):
    messages = [{"role": role, "content": text, "weight": 1} for role, text in GREETING]
    speakers = [{"from": "human", "value": "Hi"}, {"from": "gpt", "value": "Yo"}]
    contents = [
        {"role": "model", "parts": [{"text": "a"}, {"image": "b"}, {"text": "c"}]}
    ]
    cases = [
        ({"messages": messages, "layout": "clashes"}, "messages", GREETING),
        ({"messages": [{"role": "tool"}, None]}, "messages", [("tool", ""), ("", "")]),
        (
            {"system": "Be brief", "conversations": speakers},
            "speakers",
            GREETING_WITH_SYSTEM_PROMPT,
        ),
        ({"contents": contents}, "contents", [("assistant", "a\nc")]),
        ({"prompt": "Hi", "completion": "Yo"}, "prompt", GREETING),
        ({"instruction": "Hi", "input": "", "output": "Yo"}, "instruction", GREETING),
        ({"instruction": "a", "context": "b"}, "instruction", [("user", "a\n\nb")]),
        (
            {"system_prompt": "Be brief", "question": "Hi", "response": "Yo"},
            "question",
            GREETING_WITH_SYSTEM_PROMPT,
        ),
        ({"prompt": "Hi", "messages": messages}, None, None),
        ({"prompt": None}, "turns", []),
    ]
    chats = format_chats(make_json_df(spark, tmp_path, [case[0] for case in cases]))
    rows = in_order(chats)
    assert [(row.layout, row.turns) for row in rows] == [case[1:] for case in cases]
    assert rows[4].fingerprint == fingerprint(["prompt", "completion"])
    assert rows[4].formatted == "<s>[INST]Hi[/INST][REPLY]Yo</s>"
    assert rows[4].loss_spans == [(25, 27)]
    assert [row.turns for row in in_order(parse_chats(chats))] == [
        case[2] for case in cases
    ]


def test_nesting_depth_determines_layout(spark, tmp_path):
    messages = [
        {"role": role, "content": [{"type": "text", "text": t}]} for role, t in GREETING
    ]
    [row] = normalize_turns(
        make_json_df(spark, tmp_path, [{"messages": messages}])
    ).collect()
    assert (row.layout, row.turns) == ("message_parts", GREETING)


def test_supports_custom_field_layout(spark, tmp_path):
    layout = FieldLayout(
        "ticket", {"user": ["ticket.asked"], "assistant": ["ticket.reply.body"]}
    )
    records = make_json_df(
        spark, tmp_path, [{"ticket": {"asked": "Hi", "reply": {"body": "Yo"}}}]
    )
    assert normalize_turns(records, [layout]).first().turns == GREETING


def test_turn_order_is_deterministic_with_nulls_ties_and_duplicates(spark):
    long_text = "é</s>" * 200_000
    ordered = [
        (0, "user", None),
        (1, "assistant", "a"),
        (1, "assistant", "a"),
        (1, "user", "a"),
    ]
    ordered += [(2, None, "who?"), (None, "assistant", long_text)]
    rows = [(1, *turn, "clashes") for turn in reversed(ordered)] + [
        (None, 0, "user", "lost", None)
    ]
    nested = nest_turn_rows(create_small_df(spark, rows, TURN_SCHEMA))
    [chat] = parse_chats(format_chats(nested)).collect()
    assert chat.turns == [(role or "", text or "") for _, role, text in ordered]
    loss_texts = [
        INSTRUCT.unescape(chat.formatted[start:end]) for start, end in chat.loss_spans
    ]
    assert loss_texts == ["a", "a", long_text]
    assert (
        format_chats(nest_turn_rows(create_small_df(spark, [], TURN_SCHEMA))).collect()
        == []
    )
