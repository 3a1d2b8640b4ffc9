"""Test that formatted conversations round-trip exactly. All turns defined here are synthetic."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from callsheet.llm import queries
from callsheet.llm.chat import (
    format_conversations,
    format_in_parts,
    render_incrementally,
)
from callsheet.llm.chat_digests import compute_digests
from callsheet.llm.chat_templates import (
    CONTROL_STRINGS,
    INSTRUCTION_TEMPLATE,
    ChatTemplate,
    Turn,
    escape,
    parse_instructions,
    unescape,
)
from callsheet.sql_definitions import load_sql_definition
from tests.builders import make_df, collect_sorted_rows
from tests.comparison import assert_matches_sql

TURN_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"

FRAGMENTS = [*CONTROL_STRINGS, *"\\<>[]/01 \n😀", "s>", "INST]", "<SYS>>"]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(FRAGMENTS), max_size=6).map("".join)
ROLES = st.sampled_from(["system", "user", "assistant"]) | ADVERSARIAL_TEXT


def extract_loss_texts(text, spans):
    return [
        text[text_start:text_end]
        for _, _, text_start, text_end, _, loss in spans
        if loss
    ]


@settings(database=None, deadline=None, max_examples=300)
@given(st.lists(st.builds(Turn, ROLES, ADVERSARIAL_TEXT), min_size=1, max_size=5))
def test_adversarial_text_cannot_inject_turns_or_shift_loss_spans(turns):
    ((text, spans, rewrites_history),) = render_incrementally(
        turns, INSTRUCTION_TEMPLATE, ["assistant"]
    )
    assert not rewrites_history
    assert parse_instructions(text) == turns
    responses = [turn.text for turn in turns if turn.role == "assistant"]
    assert list(map(unescape, extract_loss_texts(text, spans))) == responses
    assert [span[1] for span in spans] + [len(text)] == [0] + [
        span[4] for span in spans
    ]
    assert not any(
        marker in escape(turn.text) for turn in turns for marker in CONTROL_STRINGS
    )


def test_spans_locate_text_when_template_trims_and_numbers_turns():
    def render(turns):
        lines = (
            f"{i}. {role}: {text.strip()} (end)\n"
            for i, (role, text) in enumerate(turns)
        )
        return "Transcript\n" + "".join(lines)

    turns = [Turn("bot", text) for text in (" bot: 0 ", "", "1 (end)")]
    ((text, spans, _),) = render_incrementally(turns, ChatTemplate(render), ["bot"])
    assert extract_loss_texts(text, spans) == ["bot: 0", "", "1 (end)"]


def test_history_rewriting_template_emits_one_example_per_version(spark):
    def render(turns):
        history = [(role, re.sub(r"\(.*\)", "", text)) for role, text in turns[:-1]]
        return "".join(f"{role[0]}:{text};" for role, text in [*history, turns[-1]])

    messages = [
        ("user", "a?"),
        ("assistant", "(hm)b"),
        ("user", "c?"),
        ("assistant", "(so)d"),
    ]
    turns_df = make_df(
        spark, TURN_SCHEMA, [(1, i, *turn) for i, turn in enumerate(messages)]
    )
    formatted_df = format_conversations(turns_df, ChatTemplate(render))
    examples = collect_sorted_rows(
        formatted_df, "example", "rewrites_history", "text", "spans"
    )
    assert [(*row[:3], extract_loss_texts(*row[2:])) for row in examples] == [
        (0, False, "u:a?;a:(hm)b;", ["(hm)b"]),
        (1, True, "u:a?;a:b;u:c?;a:(so)d;", ["(so)d"]),
    ]


def test_orders_edge_case_rows_and_splits_long_conversations(spark, as_at_scale):
    long_text = "very long " * 100_000
    rows = [
        *[
            (1, None, "user", "last"),
            (1, 7, "user", "b"),
            (1, 7, "user", "a"),
            (1, 7, "user", "a"),
        ],
        *[(1, -5, None, None), (2, 0, "assistant", long_text)],
        *[(None, 1, "tool", "y"), (None, 0, "", "x")],
        *((3, 10 * turn, "assistant", str(turn)) for turn in reversed(range(23))),
    ]
    colliding_cols = {
        name: lit("own") for name in ("part", "entry", "conversation", "turns", "count")
    }
    turns_df = (
        make_df(spark, TURN_SCHEMA, rows).repartition(3).withColumns(colliding_cols)
    )
    formatted_df = format_in_parts(turns_df, turns_per_part=10)
    parts = collect_sorted_rows(formatted_df, "conv_id", "part", "is_split", "text")
    numbered_turns = [("assistant", str(turn)) for turn in range(23)]
    assert [(*row[:3], parse_instructions(row[3])) for row in parts] == [
        (
            1,
            0,
            False,
            [("", ""), *(("user", text) for text in ("a", "a", "b", "last"))],
        ),
        (2, 0, False, [("assistant", long_text)]),
        *((3, part, True, numbered_turns[10 * part :][:10]) for part in range(3)),
        (None, 0, False, [("", "x"), ("tool", "y")]),
    ]


@pytest.mark.parametrize("forgets", [False, True])
def test_split_conversation_preserves_context_and_history_rewrites(spark, forgets):
    def render(turns):
        *history, last = (
            f"{i}.{role[0]}:{text};" for i, (role, text) in enumerate(turns)
        )
        return (
            "Transcript "
            + "".join(history).replace("(hm)", "" if forgets else "(hm)")
            + last
        )

    # Synthetic turns. The first split follows a response whose reasoning may be dropped.
    messages = [
        Turn("system", "be brief"),
        *[Turn("user", "a?"), Turn("assistant", "(hm)b")] * 4,
    ]
    turns_df = make_df(
        spark, TURN_SCHEMA, [(1, i, *turn) for i, turn in enumerate(messages)]
    )
    formatted_df = format_in_parts(turns_df, ChatTemplate(render), turns_per_part=3)
    rows = formatted_df.orderBy("part", "example").collect()
    prefixes = [row.text[: span.end] for row in rows for span in row.spans]
    assert prefixes == [render(messages[: i + 1]) for i in range(len(messages))]
    unsplit = render_incrementally(messages, ChatTemplate(render), ["assistant"])
    assert [span for row in rows for span in row.spans] == [
        s for _, spans, _ in unsplit for s in spans
    ]
    assert all(row.spans for row in rows)
    assert next(row.rewrites_history for row in rows if row.part == 1) == forgets


@pytest.mark.parametrize("is_stateless", [True, False])
def test_emits_one_row_per_conversation_to_keep_prompts_with_responses(
    spark, is_stateless
):
    template = INSTRUCTION_TEMPLATE._replace(is_stateless=is_stateless)
    turn_counts = {1: 2, 2: 513, None: 1_030}
    messages = [Turn(("assistant", "user")[i % 2], f"t{i} 😀") for i in range(1_030)]
    rows = [
        (conv_id, i, *messages[i])
        for conv_id, count in turn_counts.items()
        for i in range(count)
    ]
    assert collect_sorted_rows(
        format_conversations(make_df(spark, TURN_SCHEMA, rows), template)
    ) == [
        (
            conv_id,
            0,
            *next(render_incrementally(messages[:count], template, ["assistant"])),
        )
        for conv_id, count in turn_counts.items()
    ]


def test_digests_match_input_with_and_without_splitting(spark, sample):
    digests_df = queries.conversation_digests(spark, sample)
    reference_sql = load_sql_definition("conversation_digests")
    assert_matches_sql(digests_df.drop("formatted_chars"), reference_sql, sample)
    split_df = format_in_parts(
        queries.read_input(spark, sample, "conversations"), turns_per_part=3
    )
    assert collect_sorted_rows(compute_digests(split_df)) == collect_sorted_rows(
        digests_df
    )


def test_empty_input_returns_no_rows(spark):
    assert format_conversations(make_df(spark, TURN_SCHEMA, [])).count() == 0
