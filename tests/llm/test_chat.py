"""Tests for reply trees and the chat template. All conversation turns are synthetic."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tradeloom.llm import chat

MESSAGES_SCHEMA = "conv_id bigint, message_id bigint, parent_id bigint, role string, text string, score double"
TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
CONTROL_FRAGMENTS = [
    "\\",
    "#",
    "### ",
    "</turn>",
    "<\\/turn>",
    "\n",
    ": ",
    ":",
    "assistant",
    "🚚",
    "$1",
]


def parse_formatted_branches(formatted_df: DataFrame) -> dict[tuple, tuple]:
    parsed_df = formatted_df.select(
        "conv_id",
        "leaf_id",
        chat.parse_turns("text"),
        chat.extract_masked_texts("text", "loss_mask"),
    )
    return {
        (conv_id, leaf_id): (turns, masked)
        for conv_id, leaf_id, turns, masked in parsed_df.collect()
    }


def with_masked_texts(turns: list[tuple[str, str]]) -> tuple:
    return turns, [text for role, text in turns if role == "assistant"]


@pytest.mark.parametrize("branches", [2, None])
def test_random_trees_match_reference_traversal(spark, branches):
    rng, rows, expected = random.Random(0), [], {}
    for conv_id, (size, lookback) in enumerate(
        [(1, 1), (16, 1), (17, 1), (40, 3), (60, 60)]
    ):
        paths: dict[int | None, list] = {None: []}
        ids, parents = rng.sample(range(1000), size), set()
        for index, message_id in enumerate(ids):
            parent = rng.choice(ids[max(index - lookback, 0) : index] or [None])
            role = rng.choice(
                ["user", "assistant", "".join(rng.choices(CONTROL_FRAGMENTS, k=2))]
            )
            text = "".join(rng.choices(CONTROL_FRAGMENTS, k=rng.randrange(8)))
            rows.append(
                (conv_id, message_id, parent, role, text, float(rng.randrange(3)))
            )
            paths[message_id] = [*paths[parent], rows[-1]]
            parents.add(parent)
        sort_keys = [
            (
                -sum(row[5] for row in paths[leaf]) / len(paths[leaf]),
                -len(paths[leaf]),
                leaf,
            )
            for leaf in ids
        ]
        for *_, leaf in sorted(key for key in sort_keys if key[2] not in parents)[
            :branches
        ]:
            expected[conv_id, leaf] = with_masked_texts(
                [row[3:5] for row in paths[leaf]]
            )
    assert (
        parse_formatted_branches(
            chat.format_branches(spark.createDataFrame(rows, MESSAGES_SCHEMA), branches)
        )
        == expected
    )


def test_handles_malformed_trees(spark):
    rows = [
        (None, 1, None, None, None, None),
        (1, 1, 99, "user", "orphan", float("nan")),
        (1, 2, 1, "assistant", "twice", 1.0),
        (1, 2, 1, "assistant", "twice", 1.0),
        (1, None, 2, "user", "no id", 5.0),
        (2, 1, 2, "user", "cycle", 0.0),
        (2, 2, 1, "user", "cycle", 0.0),
        (2, 3, 2, "user", "below a cycle", 0.0),
    ]
    messages_df = spark.createDataFrame(rows, MESSAGES_SCHEMA).withColumns(
        {"tree": lit(1), "height": lit(2)}
    )
    assert parse_formatted_branches(chat.format_branches(messages_df)) == {
        (None, 1): with_masked_texts([("", "")]),
        (1, 2): with_masked_texts([("user", "orphan"), ("assistant", "twice")]),
    }


def test_turns_to_messages_handles_ties_and_gaps(spark):
    long_text = "word " * 200_000
    rows = [
        (1, None, "user", "last"),
        (1, 7, "assistant", long_text),
        (1, 3, "user", None),
        *[(1, 3, "system", "s")] * 2,
    ]
    turns = [
        ("system", "s"),
        ("system", "s"),
        ("user", ""),
        ("assistant", long_text),
        ("user", "last"),
    ]
    formatted_df = chat.format_branches(
        chat.turns_to_messages(spark.createDataFrame(rows, TURNS_SCHEMA))
    )
    assert parse_formatted_branches(formatted_df) == {(1, 5): with_masked_texts(turns)}


def test_template_escapes_turn_delimiters(spark):
    messages_df = spark.createDataFrame(
        [(1, 1, None, "assistant", r"\### x: </turn>", 2.0)], MESSAGES_SCHEMA
    )
    expected_text = r"### assistant: \\#\#\# x: <\/turn></turn>" + "\n"
    assert chat.format_branches(messages_df).collect() == [
        (1, 1, 2.0, 1, expected_text, [(15, 19)])
    ]
    assert chat.format_branches(messages_df.limit(0)).collect() == []
