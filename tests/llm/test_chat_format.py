"""Conversation repair: cheapest repairs, rendering, and conversations in several parts."""

from __future__ import annotations

import random
from itertools import groupby

import pytest

from starloom.llm.chat_format import MOVES, RELABEL, STATES, _closing, render_conversations, repair


def _slow_cost(roles: list[str | None], start: str = "") -> float:
    """The least cost over all sequences of new roles."""
    if not roles:
        return _closing(start)
    return min(MOVES[start, new].cost + RELABEL * (new != roles[0]) + _slow_cost(roles[1:], new)
               for new in STATES if (start, new) in MOVES)


def _chats(df) -> dict[int, str]:
    rows = sorted(df.collect(), key=lambda row: (row.conv_id, row.place))
    return {i: "".join(row.rendered for row in own) for i, own in groupby(rows, lambda r: r.conv_id)}


def test_repairs_are_cheapest():
    pick = random.Random(2)
    for _ in range(100):
        roles = pick.choices(["system", "user", "assistant", "tool", None], k=pick.randrange(1, 6))
        cost, chosen = repair(roles, "", None)
        assert cost + _closing(chosen[-1][0]) == _slow_cost(roles)


def test_rendered_chats(spark):
    # Invented chat turns.
    turns = [(1, 0, "user", "Hi"), (1, 1, "assistant", "Hello"), (2, 0, " User", "one"),
             (2, 1, "user", "two"), (2, 2, "assistant", None), (3, 0, "user", "no answer"),
             (4, 0, "system", "Be brief."), (4, 1, "user", "Why?"), (4, 2, "assistant", "So.")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    user, assistant, end = "<|im_start|>user\n", "<|im_start|>assistant\n", "<|im_end|>\n"
    assert _chats(render_conversations(df)) == {
        1: f"{user}Hi{end}{assistant}Hello{end}", 2: f"{user}one\ntwo{end}{assistant}{end}",
        3: f"{user}no answer{end}{assistant}{end}",
        4: f"<|im_start|>system\nBe brief.{end}{user}Why?{end}{assistant}So.{end}"}
    assert render_conversations(df.limit(0)).count() == 0


@pytest.mark.parametrize("parts", [1, 7])
def test_parts_do_not_change_chats(spark, parts):
    """One conversation holds most rows, so it lies in most of the parts."""
    pick = random.Random(9)
    turns = [(5 if pick.random() < 0.7 else pick.randrange(9), pick.choice([None, *range(90)]),
              pick.choice(["user", "assistant", "system", "bot", None]), pick.choice(["a", "b"]))
             for _ in range(300)]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    try:
        rendered = render_conversations(df)
        chats = _chats(rendered)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    for conv_id, chat in chats.items():
        own = sorted((t[1:] for t in turns if t[0] == conv_id), key=lambda t: (
            t[0] is not None, t[0] or 0, t[1] is not None, t[1] or "", t[2]))
        marks = [x.split("\n")[0] for x in chat.split("<|im_start|>")[1:]]
        assert marks[0] in ("system", "user") and marks[-1] == "assistant"
        assert all(b in {"": "", "system": "user", "user": "assistant", "assistant": "user"}[a]
                   for a, b in zip(marks, marks[1:], strict=False))
        assert chat.count("<|im_start|>") == chat.count("<|im_end|>\n")
        cost, chosen = repair([t[1] for t in own], "", None)
        fewest = [role for (role, move) in chosen for role in (*move.inserted, role)]
        assert len(fewest) >= len(marks) - 2
