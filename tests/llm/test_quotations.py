"""Tests for quotation linking and reply ordering. All messages are synthetic."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from entreposto.llm.quotations import (
    build_conversations,
    format_conversations,
    link_quotations,
)
from entreposto.llm.reply_order import MAX_COLLECTED_MESSAGES, order_replies
from tests.llm.corpus import assert_native_plan, with_conflicting_columns
from tests.support import create_df, sort_rows, get_query_plan, rows

MESSAGES_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
CODE_BLOCK_MESSAGE = "Run this:\n```\n>>> Does the pump run dry?\n```"

EMAIL_THREAD = [
    (0, "Does the pump run dry? It hums all night long.\nGreetings from the cellar"),
    (1, "On Monday, Ana wrote:\n\n> DOES the pump\n> run dry?\nOnly without priming."),
    (2, "> Greetings from the cellar\r\nGreetings back."),
    (
        3,
        ">> Does the pump run dry? It hums all night long.\n > Only without priming.\nHow so?",
    ),
    (
        4,
        "> > It hums all night long.\n> A message that was lost.\nMine too.\n> How so?\nJust so.",
    ),
    (5, f"{CODE_BLOCK_MESSAGE}\n> Said by a later turn only."),
    (6, "Said by a later turn only.\nAs the manual wrote:"),
]


def test_links_and_orders_replies_and_strips_quotes(spark):
    values = [(1, turn, "user", text) for turn, text in EMAIL_THREAD]
    values.append((2, 9, "assistant", "> Does the pump run dry?\nAnother list."))
    linked_df = link_quotations(create_df(spark, MESSAGES_SCHEMA, values))

    columns = (
        "turn",
        "thread_turn",
        "position",
        "depth",
        "parent_turn",
        "quote_level",
        "text",
    )
    assert rows(linked_df, *columns) == [
        (0, 0, 0, 0, None, None, EMAIL_THREAD[0][1]),
        (1, 0, 1, 1, 0, 1, "Only without priming."),
        (2, 0, 4, 1, 0, 1, "Greetings back."),
        (3, 0, 2, 2, 1, 1, "How so?"),
        (4, 0, 3, 3, 3, 1, "Mine too.\nJust so."),
        (5, 5, 0, 0, None, None, CODE_BLOCK_MESSAGE),
        (6, 6, 0, 0, None, None, EMAIL_THREAD[6][1]),
        (9, 9, 0, 0, None, None, "Another list."),
    ]
    conversations = format_conversations(linked_df, "%s: %s", part_messages=3)
    assert rows(
        conversations.filter("thread_turn = 0"), "part", "turns", "transcript"
    ) == [
        (
            0,
            [0, 1, 3],
            f"user: {EMAIL_THREAD[0][1]}\nuser: Only without priming.\nuser: How so?",
        ),
        (1, [4, 2], "user: Mine too.\nJust so.\nuser: Greetings back."),
    ]
    assert_native_plan(conversations)


def test_short_quotes_are_linked(spark):
    # Synthetic chat turns as (text, expected parent turn) pairs.
    thread = [
        ("Help.", None),
        ("> Help.\nWhy? How?\nTell me more.", 0),
        ("> > Help.\n> Why? How?\n:-(", 1),
        ("> :-(\nHow?", 2),
        ("> How?\nSo.", 3),
        ("> Tell me more.\n> So.\nThe longer quote decides.", 1),
        (">\nAn empty quote names nobody.", None),
    ]
    values = [(1, turn, "user", text) for turn, (text, _) in enumerate(thread)]
    linked_df = link_quotations(create_df(spark, MESSAGES_SCHEMA, values))
    expected = [(turn, parent) for turn, (_, parent) in enumerate(thread)]
    assert rows(linked_df, "turn", "parent_turn") == expected


def test_texts_are_shuffled_once_unless_conversation_is_large(spark):
    values = [
        (conv_id, turn, "user", text)
        for conv_id in (None, 1)
        for turn, text in EMAIL_THREAD
    ]
    messages = create_df(spark, MESSAGES_SCHEMA, values)
    expected = rows(format_conversations(link_quotations(messages)))

    conversations = build_conversations(messages)
    assert get_query_plan(conversations).count(") Exchange") == 1
    assert_native_plan(conversations)
    assert rows(conversations) == expected
    skewed_df = create_df(
        spark, MESSAGES_SCHEMA, values + values[:1] * MAX_COLLECTED_MESSAGES
    )
    assert rows(build_conversations(skewed_df)) == expected


@pytest.mark.parametrize("gathered", [5, 400])
def test_reply_order_matches_depth_first_traversal_for_wide_and_deep_threads(
    spark, gathered
):
    rng, replies = random.Random(0), defaultdict(list)
    parents = {0: None}
    for i in range(1, 400):
        parents[i] = (
            i - 1 if i > 330 else rng.choice([None, 0, i - 1, rng.randrange(i)])
        )
    parents |= {1000: None, 1001: 1000, 1002: None, 1003: 1000, 1004: 1001}
    for i, parent in parents.items():
        replies[parent].append(i)

    def traverse(message, depth):
        yield message, depth
        for reply in replies[message]:
            yield from traverse(reply, depth + 1)

    links = create_df(spark, "message bigint, parent bigint", parents.items())
    result_df = order_replies(links, col("message") >= 1000, gathered)
    assert rows(result_df, "message", "root", "depth", "position") == sort_rows(
        (message, root, depth, position)
        for root in replies[None]
        for position, (message, depth) in enumerate(traverse(root, 0))
    )


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(f"This is line number {i}" for i in range(40_000))
    values = [
        (None, None, None, long_text),
        (None, 1, "user", "> This is line number 39999"),
        (None, 1, "user", "> This is line number 39999"),
        (1, 1, "user", None),
        (1, 1, "assistant", ""),
    ]
    messages = with_conflicting_columns(
        create_df(spark, MESSAGES_SCHEMA, values), "message", "parent", "lines", "level"
    )

    assert rows(
        link_quotations(messages), "conv_id", "turn", "role", "position", "text"
    ) == [
        (None, None, "unknown", 0, long_text),
        (None, 1, "user", 1, ""),
        (1, 1, "assistant", 0, ""),
        (1, 1, "user", 0, ""),
    ]
    assert format_conversations(link_quotations(messages.limit(0))).count() == 0
    assert build_conversations(messages.limit(0)).count() == 0
