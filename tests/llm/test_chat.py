"""Formatted conversations against turns merged and measured one by one."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from ordermart.llm import chat

ROWS = "conv_id long, turn long, role string, text string"


def expected(turns):
    """Format turns that hold no marks; also the spans of what the assistant says."""
    text, spans = "", []
    for role, block in groupby(turns, key=lambda turn: turn[0]):
        text += chat.ROLE + role + chat.TEXT
        for i, (_, said) in enumerate(block):
            text += chat.NEXT if i else ""
            if role == "assistant":
                spans.append((len(text), len(said)))
            text += said
        text += chat.END
    return text, spans


@pytest.mark.parametrize("size", [1, 127, 128, 129, 20_000])
def test_blocks_and_spans_of_short_and_very_long_conversations(spark, size):
    # Made-up turns: few roles, so that many neighbours share one; some texts are empty.
    pick = random.Random(size)
    turns = [(pick.choice(["user", "assistant", ""]), pick.choice(["", "é", "two words", "\n", "x" * 40])) for _ in range(size)]
    rows = spark.createDataFrame([(5, i, *turn) for i, turn in enumerate(turns)], ROWS).orderBy(F.rand(3))
    made = chat.format_conversations(rows).first()
    text, spans = expected(turns)
    assert made.formatted == text
    assert [(s.start, s.length) for s in made.loss_spans] == spans


def test_rows_without_turn_role_text_or_key(spark):
    # Made-up rows: ties and NULLs in every column, and a repeated row.
    rows = [(1, 2, "user", "b"), (1, None, None, None), (1, 2, "user", "a"), (1, 2, "user", "a"), (None, 1, "assistant", "c"), (None, 1, "assistant", None)]
    made = {r.conv_id: r.formatted for r in chat.format_conversations(spark.createDataFrame(rows, ROWS)).collect()}
    assert made == {1: expected([("", ""), ("user", "a"), ("user", "a"), ("user", "b")])[0], None: expected([("assistant", ""), ("assistant", "c")])[0]}
    assert chat.format_conversations(spark.createDataFrame([], ROWS)).collect() == []
