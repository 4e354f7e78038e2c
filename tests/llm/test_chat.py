"""Tests for chat record parsing and chat templates. All conversations are synthetic."""

import json
import random

import pytest
from pyspark.sql.functions import col, concat, concat_ws, expr, lit, when

from ratewright.llm.chat_layouts import (
    LAYOUTS,
    TURNS_TYPE,
    ChatLayout,
    TurnSpec,
    parse_chat_records,
)
from ratewright.llm.chat_template import ChatTemplate
from ratewright.llm.conversations import group_turns
from ratewright.sources.tables import create_small_table
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    add_conflicting_columns,
)

SAMPLE_TURNS = [("user", "Hi"), ("assistant", "Hello")]

RECORDS = [
    ({"prompt": "Hi", "completion": "Hello"}, "completion", SAMPLE_TURNS),
    (
        {"completion": "Hello", "meta": {"prompt": 1}, "prompt": "Hi"},
        "completion",
        SAMPLE_TURNS,
    ),
    (
        {"prompt": "Hi", "response": "Hello", "messages": None},
        "prompt_response",
        SAMPLE_TURNS,
    ),
    (
        {"instruction": "Hi", "input": "", "output": "Hello"},
        "instruction",
        SAMPLE_TURNS,
    ),
    (
        {"system": "Be brief", "instruction": "Add", "input": "1 2", "output": 3},
        "instruction",
        [("system", "Be brief"), ("user", "Add\n\n1 2"), ("assistant", "3")],
    ),
    (
        {"question": "", "answer": LONG_TEXT},
        "question",
        [("user", ""), ("assistant", LONG_TEXT)],
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "Hi"},
                {"from": "gpt", "value": "Hello"},
            ]
        },
        "conversations",
        SAMPLE_TURNS,
    ),
    (
        {"dialog": {"turns": [{"speaker": {"name": "bot"}, "utterance": "Hello"}]}},
        "dialog",
        [("assistant", "Hello")],
    ),
    (
        {
            "messages": [
                {
                    "role": "user",
                    "content": [{"type": "text", "text": "H"}, {"text": "i"}],
                },
                {"role": "human", "content": None},
                {"content": '[{"text": "stays"}]'},
                None,
            ]
        },
        "messages",
        [("user", "Hi"), ("human", ""), ("", '[{"text": "stays"}]'), ("", "")],
    ),
    (
        {"prompt": {"say": ["it's", 1]}, "completion": True},
        "completion",
        [("user", '{"say":["it\'s",1]}'), ("assistant", "true")],
    ),
    ({"prompt": "Hi"}, None, None),
    ({"prompt": "Hi", "completion": "Hello", "answer": "Which?"}, None, None),
    ({"dialog.turns": [{"utterance": "Not nested"}]}, None, None),
    ({"messages": []}, None, None),
    ([1, 2], None, None),
]


def make_records_df(spark, records):
    return create_small_table(spark, enumerate(records), "position int, record string")


def as_pairs(turns):
    return turns and [tuple(turn) for turn in turns]


def test_detects_each_layout_from_field_paths(spark):
    records = [json.dumps(record) for record, _, _ in RECORDS] + [None, "", "{broken"]
    actual = (
        parse_chat_records(make_records_df(spark, records * 2))
        .orderBy("position")
        .collect()
    )

    expected = [(layout, turns) for _, layout, turns in RECORDS] + [(None, None)] * 3
    assert [(row.layout, as_pairs(row.turns)) for row in actual] == expected * 2
    assert actual[0].schema_fingerprint == actual[1].schema_fingerprint
    assert actual[0].schema_fingerprint != actual[2].schema_fingerprint
    assert actual[1].field_paths == ["completion", "meta", "meta.prompt", "prompt"]
    assert "dialog.turns[].speaker.name" in actual[7].field_paths


def test_accepts_custom_layouts_and_rejects_ambiguous_ones(spark):
    nested_layout = ChatLayout(
        "nested", (TurnSpec("user", ("in.text",)), TurnSpec("assistant", ("out.text",)))
    )
    records = make_records_df(
        spark, [json.dumps({"in": {"text": "Hi"}, "out": {"text": "Hello"}})]
    )
    assert (
        as_pairs(parse_chat_records(records, layouts=[nested_layout]).first().turns)
        == SAMPLE_TURNS
    )
    with pytest.raises(ValueError, match="both read"):
        parse_chat_records(
            records, layouts=[*LAYOUTS, ChatLayout("again", LAYOUTS[0].parts)]
        )


def test_text_over_default_json_parser_limit_is_not_truncated(spark):
    prefix = lit('{"prompt": "", "completion": "')
    text = expr("repeat('x', 21000000 + id)")
    suffix = when(col("id") == 0, '"}')
    records = spark.range(2).withColumn("record", concat_ws("", prefix, text, suffix))
    actual = parse_chat_records(records, layouts=LAYOUTS[5:6]).selectExpr(
        "id", "length(turns[1].text)"
    )
    assert sorted(actual.collect()) == [(0, 21_000_000), (1, None)]


@pytest.mark.parametrize("n_bytes", [1_000, 21_000_000, 2**27 + 1])
def test_duplicate_json_keys_parse_consistently_at_any_record_size(spark, n_bytes):
    prefix = lit(
        '{"seen": 1, "seen": 2, "prompt": "first", "prompt": "next", "completion": "'
    )
    record = concat(prefix, expr(f"repeat('x', {n_bytes} + id)"), lit('"}')).alias(
        "record"
    )
    parsed = parse_chat_records(spark.range(1).select(record), layouts=LAYOUTS[5:6])
    texts = parsed.selectExpr("turns[0].text", "length(turns[1].text)")
    assert texts.collect() == [("first", n_bytes)]


def test_json_strings_round_trip_and_are_not_parsed_as_nested_fields(spark):
    rng = random.Random(1)
    fragments = [
        '"',
        "\\",
        "'",
        '{"a": 1}',
        "[",
        "null",
        "\n",
        "\x00",
        "🙂",
        "\ufeff",
        "\\u0041",
        "\"'",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(6))) for _ in range(300)]
    records = [
        " " * (i % 3)
        + json.dumps({"dialog": {"turns": [{"utterance": text}]}}, ensure_ascii=i % 2)
        for i, text in enumerate(texts)
    ]
    parsed = parse_chat_records(
        make_records_df(spark, records), layouts=LAYOUTS[2:3]
    ).orderBy("position")
    rows = parsed.collect()
    assert [as_pairs(row.turns) for row in rows] == [[("", text)] for text in texts]
    assert {len(row.field_paths) for row in rows} == {4}


def test_parsing_preserves_extra_columns_and_handles_empty_input(spark):
    records = add_conflicting_columns(
        make_records_df(spark, [json.dumps(RECORDS[0][0])])
    )
    row = parse_chat_records(records, layouts=LAYOUTS[5:6]).first().asDict()
    assert as_pairs(row.pop("turns")) == SAMPLE_TURNS
    assert all(
        row[name] == name for name in CONFLICTING_COLUMN_NAMES if name != "turns"
    )
    assert parse_chat_records(records.limit(0), layouts=LAYOUTS[:1]).isEmpty()


def test_groups_turns_in_deterministic_order(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 1, "user", "b"),
        (1, 1, "user", "a"),
        (1, 1, "user", "a"),
        (1, 0, None, None),
        (None, 0, "user", "lost"),
    ]
    df = create_small_table(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    (row,) = group_turns(add_conflicting_columns(df)).collect()
    assert as_pairs(row.turns) == [
        ("", ""),
        *(("user", text) for text in ("a", "a", "b", "last")),
    ]
    assert group_turns(df.limit(0)).isEmpty()


def round_trip(spark, template, conversations):
    df = create_small_table(
        spark, enumerate(conversations), f"position int, turns {TURNS_TYPE}"
    )
    rendered = df.select("position", template.render("turns").alias("chat"))
    parsed = rendered.select(
        "position",
        "chat.*",
        template.parse("chat.text").alias("turns"),
        template.trained_texts(col("chat")).alias("trained"),
    )
    return sorted(parsed.collect(), key=lambda row: row.position)


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("[ROLE]", "[SAYS]", "{end}", reserved=("{$1}",))],
)
def test_template_prevents_turn_injection_and_round_trips_any_text(spark, template):
    rng = random.Random(0)
    control_fragments = [
        part
        for token in template.controls
        for part in (token, token[:3], token[3:], token[1:])
    ]
    fragments = [
        *control_fragments,
        "\\",
        "\\\\",
        "\n",
        "<",
        "[",
        "$0",
        "🙂",
        "﻿",
        "a",
        "",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    def make_conversation(n_turns):
        return [
            (
                rng.choice(["assistant", "user", make_adversarial_text()]),
                make_adversarial_text(),
            )
            for _ in range(n_turns)
        ]

    conversations = [
        make_conversation(n) for n in [0, 127, 128, 129, 700, *range(1, 60)]
    ]
    conversations.append([("assistant", text or "") for text in EDGE_CASE_TEXTS])

    for turns, row in zip(
        conversations, round_trip(spark, template, conversations), strict=True
    ):
        assert as_pairs(row.turns) == turns
        assert row.trained == [text for role, text in turns if role == "assistant"]
        counts = [row.text.count(token) for token in template.controls]
        assert counts == [len(turns)] * 3 + [0] * len(template.reserved)
        for start, length in row.loss_spans:
            assert row.text.endswith(f"assistant{template.text_start}", 0, start)
            assert row.text.startswith(template.turn_end, start + length)


def test_rendered_text_matches_documented_format(spark):
    turns = [("user", "</s>"), (None, None), ("assistant", "a\\b")]
    row, null_row = round_trip(spark, ChatTemplate(), [turns, None])
    assert row.text == (
        r"<|turn|>user<|text|><\/s></s><|turn|><|text|></s><|turn|>assistant<|text|>a\\b</s>"
    )
    assert row.loss_spans == [(74, 4)]
    assert null_row[1:] == (None, None, None, None)


@pytest.mark.parametrize("reserved", ["x", "<a<b>", "\\n", "<a\\b>"])
def test_rejects_control_tokens_that_cannot_be_escaped(reserved):
    with pytest.raises(ValueError, match="must open"):
        ChatTemplate(reserved=(reserved,))


def test_formatting_plan_has_no_python_udf_or_shuffle(spark, capsys):
    records = spark.range(1).select(col("id").cast("string").alias("record"))
    parse_chat_records(records, layouts=LAYOUTS[:1]).select(
        ChatTemplate().render("turns")
    ).explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan
    assert "Exchange" not in plan
