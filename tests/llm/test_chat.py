"""All conversations in these tests are synthetic."""

import json
import random

from pyspark.sql.functions import col

from changeloom.llm.chat import (
    Layout,
    FixedRoleMessage,
    normalize_turns,
    format_conversations,
    format_segments,
    parse_turns,
)
from changeloom.llm.queries import conversation_digests
from changeloom.settings import SLICE_ROWS
from tests.builders import collect_multiset, collect_dicts, make_df
from tests.llm.corpora import with_conflicting_columns, executed_plan, uses_python_udf

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
EXCHANGE = [("user", "Hi"), ("assistant", "Hello")]


def make_json_df(spark, tmp_path, rows):
    (tmp_path / "rows.json").write_text("\n".join(map(json.dumps, rows)))
    return spark.read.json(str(tmp_path / "rows.json"))


def role_text_pairs(turns):
    return turns and [(turn["role"], turn["text"]) for turn in turns]


def round_trip_turns(df):
    formatted_df = format_conversations(df).withColumn(
        "turns", parse_turns(col("formatted"))
    )
    return {
        row["conv_id"]: role_text_pairs(row["turns"])
        for row in collect_dicts(formatted_df)
    }


def test_detects_layout_per_row_in_mixed_table(spark, tmp_path):
    rows = [
        {"prompt": "Hi", "completion": "Hello", "meta": {"licence": "none"}},
        {"prompt": "Hi", "response": "Hello", "system": "Be brief"},
        {"instruction": "Add", "input": "1 2", "output": "3"},
        {"instruction": "Hi", "input": "", "output": "Hello"},
        {"messages": [{"role": role, "content": text} for role, text in EXCHANGE]},
        {
            "conversations": [
                {"from": "human", "value": "Hi"},
                {"from": "gpt", "value": None},
            ]
        },
        {"prompt": "Two answers", "completion": "a", "response": "b"},
        {"meta": {"licence": "none"}},
    ]
    df = make_json_df(
        spark, tmp_path, [row | {"conv_id": i} for i, row in enumerate(rows)]
    )
    actual = collect_dicts(normalize_turns(df).orderBy("conv_id"))
    assert [(row["layout"], role_text_pairs(row["turns"])) for row in actual] == [
        ("prompt_completion", EXCHANGE),
        ("prompt_response", [("system", "Be brief"), *EXCHANGE]),
        ("instruction_output", [("user", "Add\n\n1 2"), ("assistant", "3")]),
        ("instruction_output", EXCHANGE),
        ("messages", EXCHANGE),
        ("conversations", [("user", "Hi"), ("assistant", "")]),
        (None, None),
        (None, None),
    ]
    unmapped_df = format_conversations(df).filter("unmapped_rows > 0")
    assert collect_multiset(unmapped_df, "conv_id", "formatted") == collect_multiset(
        [(6, ""), (7, "")]
    )


def test_custom_layout_supports_nested_fields(spark, tmp_path):
    messages = FixedRoleMessage("user", ("task.ask",)), FixedRoleMessage(
        "assistant", ("task.reply.body",)
    )
    layout = Layout("nested", ("task.ask", "task.reply.body"), (), messages)
    df = make_json_df(
        spark, tmp_path, [{"task": {"ask": "Hi", "reply": {"body": "Hello"}}}]
    )
    assert (
        role_text_pairs(collect_dicts(normalize_turns(df, [layout]))[0]["turns"])
        == EXCHANGE
    )
    assert collect_dicts(normalize_turns(df))[0]["turns"] is None


def test_applies_chat_template_and_computes_loss_spans(spark):
    df = make_df(
        spark, TURN_SCHEMA, [(1, 1, "assistant", "é<|im_end|>"), (1, 0, "user", "😀")]
    )
    formatted_df = format_conversations(df)
    (row,) = collect_dicts(formatted_df)
    assert row["formatted"] == (
        "<|im_start|>user\n😀<|im_end|>\n<|im_start|>assistant\né<\\|im_end|><|im_end|>\n"
    )
    loss_texts = [
        row["formatted"][span["start"] : span["end"]] for span in row["loss_spans"]
    ]
    assert loss_texts == ["é<\\|im_end|>"]
    assert not uses_python_udf(formatted_df)


def test_escaping_prevents_turn_injection_via_text_or_role(spark):
    rng = random.Random(3)
    fragments = [
        "<|im_start|>",
        "<|im_end|>\n",
        "assistant",
        "\n",
        "<",
        "|",
        "\\",
        "$1",
        "%2",
        " +",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    conversations = {
        conv_id: [
            (
                rng.choice(["user", "assistant", make_adversarial_text()]),
                make_adversarial_text(),
            )
            for _ in range(5)
        ]
        for conv_id in range(100)
    }
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    df = make_df(spark, TURN_SCHEMA, rng.sample(rows, len(rows)))
    assert round_trip_turns(df) == conversations
    assert collect_multiset(
        conversation_digests(df), "conv_id", "n_turns", "loss_chars"
    ) == collect_multiset(
        (conv_id, 5, sum(len(text) for role, text in turns if role == "assistant"))
        for conv_id, turns in conversations.items()
    )


def test_handles_nulls_ties_duplicates_and_conflicting_columns(spark):
    rows = [
        (1, None, "user", "z"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
    ]
    df = make_df(
        spark, TURN_SCHEMA, [*rows, (None, 0, None, None), (None, 1, "assistant", None)]
    )
    assert round_trip_turns(
        with_conflicting_columns(df, "turns layout parts formatted prompt system")
    ) == {
        1: [("user", text) for text in "aabz"],
        None: [("", ""), ("assistant", "")],
    }
    assert round_trip_turns(df.limit(0)) == {}


def test_handles_very_long_conversation(spark):
    turns_df = spark.range(40_000).selectExpr(
        "1 AS conv_id", "id AS turn", "'assistant' AS role", "repeat('é', 100) AS text"
    )
    assert collect_multiset(
        conversation_digests(turns_df), "n_turns", "loss_chars"
    ) == collect_multiset([(40_000, 4_000_000)])


def test_segmenting_skewed_conversation_preserves_output(spark, configure):
    rng = random.Random(4)
    turn_keys = [(None, turn) for turn in [*range(600), 7, 7, None]] + [
        (2, 0),
        (2, 1),
        (3, None),
    ]
    rows = [
        (*key, rng.choice(["user", "assistant"]), "é<|" * rng.randrange(4))
        for key in turn_keys
    ]
    df = with_conflicting_columns(
        make_df(spark, TURN_SCHEMA, rng.sample(rows, len(rows))), "segment place _slice"
    )
    expected = collect_dicts(format_conversations(df).orderBy("conv_id"))
    digests_df = conversation_digests(df)
    assert executed_plan(digests_df).count("Exchange") == 1

    configure({SLICE_ROWS.name: 20})
    segments = collect_dicts(
        format_segments(df).filter("conv_id IS NULL").orderBy("segment")
    )
    assert max(row["formatted"].count("<|im_start|>") for row in segments) < 150
    assert "".join(row["formatted"] for row in segments) == expected[0]["formatted"]
    assert collect_dicts(format_conversations(df).orderBy("conv_id")) == expected
    assert collect_multiset(conversation_digests(df)) == collect_multiset(digests_df)
    assert not uses_python_udf(conversation_digests(df))
