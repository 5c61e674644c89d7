"""Repairing and rendering conversations for chat training.

A conversation must follow an automaton of legal turns: a system turn may come first, then user
and assistant alternate, and the assistant has the last word. Dynamic programming over the
automaton's states finds the cheapest repair: turns can be merged into the one before, given
another role, or preceded by empty turns.

A conversation can be spread over many tasks. Each part gives the least cost from every state to
every other; these few numbers are chained to find the state in which each part begins and ends,
and then every part is repaired by itself. So no conversation is ever gathered in one place.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby, product
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from starloom.session import checkpoint_root

# States are named for the turn that was rendered last; "" is the start.
STATES = ("", "system", "user", "assistant")
NEXT = {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
LAST = "assistant"
MERGE, RELABEL, INSERT = 1.0, 1.5, 2.0
NEVER = float("inf")
TURN_SCHEMA = "conv_id long, turn long, role string, text string, part int"
RENDERED_SCHEMA = ("conv_id long, part int, place int, role string, text string, repair string,"
                   " rendered string")
EDGE_SCHEMA = "conv_id long, part int, first boolean, last boolean, costs array<double>"


class Move(NamedTuple):
    """How a turn takes the conversation from one state to another."""

    cost: float
    inserted: tuple[str, ...]
    merged: bool


def _moves() -> dict[tuple[str, str], Move]:
    """The cheapest move between any two states, but for relabelling, with empty turns between
    where no single step is legal. A merge stays in its state."""
    found = {(state, state): Move(MERGE, (), True) for state in STATES if state}
    paths = [(state, ()) for state in STATES]
    while paths:
        state, between = paths.pop(0)
        here = between[-1] if between else state
        for role in NEXT[here]:
            move = Move(INSERT * len(between), between, False)
            if move.cost < found.get((state, role), Move(NEVER, (), False)).cost:
                found[state, role] = move
            if len(between) < len(STATES):
                paths.append((state, (*between, role)))
    return found


MOVES = _moves()


def repair(roles: list[str | None], start: str, end: str | None) -> tuple[float, list]:
    """The cheapest moves for turns with these roles from state ``start`` to ``end`` (``None``:
    wherever it is cheapest to stop): cost, and for each turn its new role and move. Unknown roles
    cost as much as any relabelled one."""
    costs, steps = {start: 0.0}, []
    for role in roles:
        options: dict[str, tuple[float, str]] = {}
        for (state, new), move in MOVES.items():
            if state in costs:
                cost = costs[state] + move.cost + RELABEL * (new != role)
                if cost < options.get(new, (NEVER,))[0]:
                    options[new] = cost, state
        steps.append(options)
        costs = {new: cost for new, (cost, _) in options.items()}
    if end is None:
        end = min(costs, key=lambda state: (costs[state] + _closing(state), state))
    if end not in costs:
        return NEVER, []
    total, chosen = costs[end], []
    for options in reversed(steps):
        before = options[end][1]
        chosen.append((end, MOVES[before, end]))
        end = before
    return total, chosen[::-1]


def render_conversations(conversations: DataFrame) -> DataFrame:
    """Repaired conversations, one row for each turn given and each empty turn added.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``. Turns are taken in the order of ``turn``
    (null first), then role and text; repeated rows are turns of their own, which merge. Roles
    are compared in lower case without white space around them; null texts are empty. Returns
    ``conv_id``, ``place`` (order within the conversation), ``role`` (repaired), ``text``,
    ``repair`` (keep, merge, relabel, insert or several of them) and ``rendered``: joined in order,
    these are the chat in the format of <|im_start|> and <|im_end|> marks. A merged turn continues
    the one before, so an end mark stands before the next turn's start and after the last.
    """
    checkpoint_root(conversations.sparkSession)
    turns = conversations.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"),
        F.lower(F.trim("role")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = ["conv_id", "turn", "role", "text", "row"]
    ranged = (turns.withColumn("row", F.monotonically_increasing_id()).repartitionByRange(*order)
              .sortWithinPartitions(*order))
    # Stored, so that both passes below see the same parts whatever happens to executors.
    turns = ranged.select("conv_id", "turn", "role", "text",
                          F.spark_partition_id().alias("part")).checkpoint()
    # The first and last conversation of each part: two rows a task at most.
    edges = turns.select("conv_id", "part", "role").mapInArrow(_edges, EDGE_SCHEMA).collect()
    rendered = turns.mapInArrow(_renderer(_borders(edges)), RENDERED_SCHEMA)
    return rendered.select("conv_id", (F.col("part").cast("long") * 2**32 + F.col("place")).alias("place"),
                           "role", "text", "repair", "rendered")


def _closing(state: str) -> float:
    """Cost of the empty turns that must follow the last one."""
    return 0.0 if state == LAST else MOVES[state, LAST].cost + INSERT


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, Iterator[dict]]]:
    rows = (row for batch in batches for row in batch.to_pylist())
    return groupby(rows, key=lambda row: row["conv_id"])


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Costs between all states for the part's first and last conversation."""
    first = last = None
    for conv_id, turns in _runs(batches):
        turns = list(turns)
        last = conv_id, turns[0]["part"], [turn["role"] for turn in turns]
        first = first or last
    for (conv_id, part, roles), is_last in [(first, first is last), (last, True)][first is last:] if first else []:
        costs = [repair(roles, a, b)[0] for a, b in product(STATES, STATES)]
        yield pa.RecordBatch.from_arrays(
            [pa.array([conv_id], pa.int64()), pa.array([part], pa.int32()),
             pa.array([not is_last or first is last]), pa.array([is_last]),
             pa.array([costs], pa.list_(pa.float64()))],
            names=["conv_id", "part", "first", "last", "costs"])


def _borders(edges: list[Row]) -> dict[tuple[int | None, int], tuple[str, str | None, bool]]:
    """For conversations in several parts: the states in which each part begins and ends, and
    whether it is the last."""
    found = {}
    edges = sorted(edges, key=lambda edge: (edge.part, edge.last))
    for conv_id, parts in groupby(edges, key=lambda edge: edge.conv_id):
        parts = list(parts)
        if len(parts) == 1:
            continue
        costs, steps = {"": 0.0}, []
        for part in parts:
            between = dict(zip(product(STATES, STATES), part.costs, strict=True))
            options = {b: min((costs[a] + between[a, b], a) for a in costs) for b in STATES if b}
            steps.append(options)
            costs = {b: cost for b, (cost, _) in options.items()}
        end = min(costs, key=lambda state: (costs[state] + _closing(state), state))
        for part, options in zip(reversed(parts), reversed(steps), strict=True):
            before = options[end][1]
            found[conv_id, part.part] = before, end, part is parts[-1]
            end = before
    return found


def _renderer(borders: dict) -> Callable:
    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, rows = 0, []
        for conv_id, turns in _runs(batches):
            turns = list(turns)
            part = turns[0]["part"]
            start, end, closes = borders.get((conv_id, part), ("", None, True))
            _, chosen = repair([turn["role"] for turn in turns], start, end)
            for role, text, change, rendered in _fragments(turns, chosen, start, closes):
                rows.append((conv_id, part, place, role, text, change, rendered))
                place += 1
            if len(rows) > 10_000:
                yield _batch(rows)
                rows = []
        yield _batch(rows)
    return render


def _fragments(turns: list[dict], chosen: list, start: str, closes: bool) -> Iterator[tuple]:
    """Role, text, repair and rendered text of every turn, with the empty ones."""
    is_open = bool(start)

    def opened(role: str) -> str:
        return "<|im_end|>\n" * is_open + f"<|im_start|>{role}\n"

    for turn, (role, move) in zip(turns, chosen, strict=True):
        for empty in move.inserted:
            yield empty, "", "insert", opened(empty)
            is_open = True
        changes = ["merge"] * move.merged + ["relabel"] * (role != turn["role"])
        begin = "\n" if move.merged else opened(role)
        is_open = True
        yield role, turn["text"], "+".join(changes) or "keep", begin + turn["text"]
    if closes:
        last = chosen[-1][0]
        for empty in () if last == LAST else (*MOVES[last, LAST].inserted, LAST):
            yield empty, "", "insert", opened(empty)
        yield None, "", "end", "<|im_end|>\n"


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int32(), pa.int32(), *[pa.string()] * 4]
    columns = list(zip(*rows, strict=True)) or [()] * len(kinds)
    return pa.RecordBatch.from_arrays(
        [pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)],
        names=["conv_id", "part", "place", "role", "text", "repair", "rendered"])
