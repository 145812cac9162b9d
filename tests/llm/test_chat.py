"""All conversations in these tests are synthetic."""

import hashlib
import json
import random

import pytest
from pyspark.errors import PySparkException

from aforo.llm.chat_audit import conversation_checksums
from aforo.llm.chat_layouts import (
    LAYOUTS,
    FixedRoleRule,
    Layout,
    LayoutRegistry,
    extract_canonical_turns,
    detect_layouts,
)
from aforo.llm.chat_template import format_conversations, parse_turns, extract_loss_text
from tests.llm.corpus import LONG_TEXT
from tests.support import create_df, collect_rows, collect_sorted_tuples

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
EXCHANGE = [("user", "Hi"), ("assistant", "Ho")]
RECORDS = [
    (
        "messages",
        {"messages": [{"role": role, "content": text} for role, text in EXCHANGE]},
    ),
    (
        "messages",
        {"messages": [{"role": r, "content": [{"text": t}]} for r, t in EXCHANGE]},
    ),
    (
        "speakers",
        {
            "conversations": [
                {"from": "human", "value": "Hi"},
                {"from": "gpt", "value": "Ho"},
            ]
        },
    ),
    (
        "parts",
        {
            "contents": [
                {"role": role, "parts": [{"text": text}]} for role, text in EXCHANGE
            ]
        },
    ),
    ("exchanges", {"history": [{"assistant": "Ho", "user": "Hi"}]}),
    (
        "prompt",
        {"prompt": "Hi", "completion": "Ho", "instruction": None, "messages": None},
    ),
    ("instruction", {"instruction": "Hi", "input": "", "output": "Ho"}),
    ("question", {"answer": "Ho", "question": "Hi", "meta": {"prompt": "elsewhere"}}),
]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(("layout", "record"), RECORDS)
def test_all_layouts_parse_to_same_turns(layout, record):
    assert LayoutRegistry(LAYOUTS).read(json.dumps(record))[1:] == (layout, EXCHANGE)


def test_schema_fingerprint_depends_only_on_paths():
    records = [
        '{"a":[{"b":1}],"c":2}',
        '{"c":"x","a":[{"b":3},{"b":4}]}',
        '{"a":{"b":1},"c":2}',
    ]
    first, second, third = (
        LayoutRegistry(LAYOUTS).read(record)[0] for record in records
    )
    assert first == second != third


def test_registry_accepts_custom_layouts_and_rejects_overlaps():
    nested = Layout(
        "ticket",
        ("mail.body",),
        (FixedRoleRule("user", ("mail.subject", "mail.body")),),
    )
    _, _, turns = LayoutRegistry([nested]).read(
        '{"mail": {"body": 1.50, "subject": "\\ud800"}}'
    )
    assert turns == [("user", "?\n\n1.50")]
    with pytest.raises(ValueError, match="both claim"):
        LayoutRegistry([*LAYOUTS, Layout("again", ("prompt",), ())])


def test_unparseable_records_are_reported_not_skipped(spark):
    texts = [
        '{"role": null}',
        '{"prompt": "a", "question": "b"}',
        "[]",
        "{broken",
        "",
        None,
    ]
    records = create_df(spark, "conv_id long, record string", enumerate(texts))
    detected_df = detect_layouts(records.selectExpr("*", "1 AS layout"))
    rows = collect_sorted_tuples(
        detected_df.selectExpr("conv_id", "schema_id IS NOT NULL", "layout")
    )
    assert [row[1:] for row in rows] == [
        (True, "turn"),
        *[(True, None)] * 2,
        *[(False, None)] * 3,
    ]
    assert collect_sorted_tuples(
        extract_canonical_turns(records.filter("conv_id IN (0, 5)"))
    ) == [(0, 0, 0, "", "")]
    with pytest.raises(PySparkException, match="no known layout"):
        collect_sorted_tuples(extract_canonical_turns(records))


def test_formats_records_with_loss_mask_on_assistant_turns(spark):
    rows = [(f"c{n}", json.dumps(record)) for n, (_, record) in enumerate(RECORDS)]
    turns = extract_canonical_turns(
        create_df(spark, "conv_id string, record string", rows)
    )
    formatted = collect_rows(format_conversations(turns))
    assert len(formatted) == len(RECORDS)
    for row in formatted:
        assert (
            row["formatted"]
            == "<turn>user<text>Hi</turn>\n<turn>assistant<text>Ho</turn>\n"
        )
        assert row["loss_spans"] == [{"start": 47, "end": 49}]


def test_control_strings_in_roles_and_texts_round_trip(spark):
    rng = random.Random(1)
    fragments = [
        "<turn>",
        "</turn>",
        "<text>",
        "\\",
        "<",
        "/turn>",
        "turn>",
        "\n",
        "😀",
        "$1",
        "\r",
    ]

    def generate_fuzz_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    messages = [
        (rng.choice(["assistant", generate_fuzz_text()]), generate_fuzz_text())
        for _ in range(600)
    ]
    formatted = format_conversations(
        create_df(spark, TURNS_SCHEMA, [(1, n, *m) for n, m in enumerate(messages)])
    )
    [(text, turns, loss_text)] = formatted.select(
        "formatted",
        parse_turns("formatted"),
        extract_loss_text("formatted", "loss_spans"),
    ).collect()
    assert (
        text.count("<turn>")
        == text.count("<text>")
        == text.count("</turn>")
        == len(messages)
    )
    assert list(map(tuple, turns)) == messages
    assert loss_text == "".join(
        content for role, content in messages if role == "assistant"
    )


@pytest.mark.parametrize(
    ("limits", "parts"), [({}, 4), ({"section_turns": 2, "part_chars": 9}, 8)]
)
def test_edge_case_checksums_are_independent_of_chunking(spark, limits, parts):
    ordered_turns = [
        (-5, None, None),
        (0, "assistant", "b"),
        (0, "assistant", "b"),
        (0, "user", "a"),
        (7, "assistant", LONG_TEXT),
        (8, "user", ""),
        (None, "assistant", "é"),
    ]
    rows = [(1, *turn) for turn in reversed(ordered_turns)] + [(None, 0, "user", "x")]
    turns = create_df(spark, TURNS_SCHEMA, rows).selectExpr(
        "*", "0 AS formatted", "0 AS section"
    )
    formatted = format_conversations(turns, **limits)
    transcript = "".join(
        f"{role or ''}\n{text or ''}\n" for _, role, text in ordered_turns
    )
    loss_text = f"bb{LONG_TEXT}é"
    assert formatted.count() == parts
    assert collect_sorted_tuples(conversation_checksums(formatted)) == [
        (None, 1, sha256("user\nx\n"), 0, sha256(""), 25),
        (
            1,
            7,
            sha256(transcript),
            len(loss_text),
            sha256(loss_text),
            len(transcript) + 7 * 18,
        ),
    ]


def test_empty_input_returns_no_conversations(spark):
    turns = extract_canonical_turns(create_df(spark, "conv_id long, record string", []))
    assert (
        collect_sorted_tuples(conversation_checksums(format_conversations(turns))) == []
    )
