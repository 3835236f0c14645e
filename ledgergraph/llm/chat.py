"""Repairing the roles of chat turns at the least cost, and rendering the result.

A legal chat may open with a system turn and then alternates between user
and assistant, ending with the assistant.  Each turn of a broken one may
keep its role, take another, or merge into the turn before, and empty turns
may be inserted.  Dynamic programming over the last turn's role finds the
cheapest legal repair.

Conversations may be of any length.  Turns are sorted and cut into ranges,
so a huge conversation spreads over many tasks.  A task sums up its part of
a conversation as the cheapest cost from each role before it to each role
after it.  Only conversations that cross a cut need more: their few sums
are chained on the driver (two for each task at most), which fixes the
roles at the cuts.  Each task then repairs its own turns.

The result has one row per turn with the piece of rendered text it adds;
the pieces of a conversation, by ``position``, make up its text, and no row
grows with the conversation.  Markers of turns inside a text are escaped, so
that no text can pass for another turn.

Defined results: a null or unknown role takes whichever is cheapest; null
text is empty; turns without a number come last; ties are ordered by role,
then by a hash of the text; repeated rows are turns of their own; rows
without a conversation id form one conversation.  Other columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, product

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgergraph.llm.tables import read_table
from ledgergraph.session import ensure_rdd_checkpoint_dir

#: The state before the first turn, then the roles.
STATES = ("", "system", "user", "assistant")
#: Turns that may follow each state.
LEGAL = {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
END = "assistant"

MERGE, INSERT, RELABEL, NAME_UNKNOWN = 1.0, 2.0, 3.0, 0.5

SCHEMA = (
    "conv_id bigint, position bigint, turn bigint, role string, action string, "
    "inserted array<string>, rendered string"
)


@dataclass(frozen=True)
class Step:
    cost: float
    merged: bool
    inserted: tuple[str, ...]


def _inserts(before: str, role: str | None) -> tuple[str, ...] | None:
    """The fewest empty turns between two states that make ``role`` legal;
    without a role, those that make an end legal."""
    for n in range(3):
        for between in product(STATES[1:], repeat=n):
            path = (before, *between, *([role] if role else []))
            if all(b in LEGAL[a] for a, b in zip(path, path[1:])) and (role or path[-1] == END):
                return between
    return None


def _step(before: str, role: str) -> Step | None:
    if before == role:
        return Step(MERGE, True, ())
    between = _inserts(before, role)
    return None if between is None else Step(INSERT * len(between), False, between)


STEPS = {(a, b): s for a in STATES for b in STATES[1:] if (s := _step(a, b))}
ENDINGS = {s: _inserts(s, None) if s else () for s in STATES}


def _costs(role: str | None) -> np.ndarray:
    """Cost of a turn with this role, by the state before (row) and after (column)."""
    out = np.full((len(STATES),) * 2, np.inf)
    for (a, b), step in STEPS.items():
        rename = 0.0 if role == b else RELABEL if role in STATES[1:] else NAME_UNKNOWN
        out[STATES.index(a), STATES.index(b)] = step.cost + rename
    return out


_BY_ROLE = {r: _costs(r) for r in (*STATES[1:], None)}
_UNCHANGED = np.where(np.eye(len(STATES), dtype=bool), 0.0, np.inf)
_END_COSTS = np.array([INSERT * len(ENDINGS[s]) for s in STATES])


def turn_costs(role: str | None) -> np.ndarray:
    return _BY_ROLE.get(role, _BY_ROLE[None])


def chained(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cheapest costs through two stretches of turns, one after the other."""
    return (a[:, :, None] + b[None, :, :]).min(1)


def cheapest_states(stretches: list[np.ndarray], first: int, last: int | None) -> list[int]:
    """The state after each stretch on the cheapest way from ``first`` to
    ``last``, or to any legal end."""
    cost, back = np.where(np.arange(len(STATES)) == first, 0.0, np.inf), []
    for s in stretches:
        ways = cost[:, None] + s
        back.append(ways.argmin(0))
        cost = ways.min(0)
    at = int((cost + _END_COSTS).argmin()) if last is None else last
    states = []
    for choice in reversed(back):
        states.append(at)
        at = int(choice[at])
    return states[::-1]


def _runs(batches: Iterator[pa.RecordBatch], columns: list[str]) -> Iterator[tuple[int | None, list]]:
    rows = (row for b in batches for row in zip(*(b.column(c).to_pylist() for c in columns)))
    for conv_id, run in groupby(rows, key=lambda row: row[0]):
        yield conv_id, run


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first and last conversation of a task: turns and costs by state."""
    ends = []
    for conv_id, run in _runs(batches, ["conv_id", "role"]):
        total, n = _UNCHANGED, 0
        for _, role in run:
            total, n = chained(total, turn_costs(role)), n + 1
        ends[1:] = [(conv_id, n, total.ravel().tolist())]
    task = TaskContext.get().partitionId()
    yield pa.RecordBatch.from_pydict(
        {
            "task": [task] * len(ends),
            "run": list(range(len(ends))),
            "conv_id": [e[0] for e in ends],
            "n": [e[1] for e in ends],
            "costs": [e[2] for e in ends],
        },
        pa.schema([
            ("task", pa.int64()), ("run", pa.int64()), ("conv_id", pa.int64()), ("n", pa.int64()),
            ("costs", pa.list_(pa.float64())),
        ]),
    )


def states_at_cuts(ends: list) -> dict[tuple[int, int | None], tuple[int, int | None, int]]:
    """For the first and last conversation of each task, by (task, conversation):
    the state before its turns there, the state after them (None: it ends
    there) and the number of its turns before."""
    known = {}
    for _, parts in groupby(sorted(ends, key=lambda e: (e["task"], e["run"])), key=lambda e: e["conv_id"]):
        parts = list(parts)
        costs = [np.array(p["costs"]).reshape(_UNCHANGED.shape) for p in parts]
        before = position = 0
        for p, after in zip(parts, cheapest_states(costs, 0, None)):
            known[p["task"], p["conv_id"]] = (before, None if p is parts[-1] else after, position)
            before, position = after, position + p["n"]
    return known


def _opening(role: str, first: bool) -> str:
    return f"{'' if first else '<|end|>\n'}<|{role}|>\n"


def escaped(text: str | None) -> str:
    """Text in which nothing reads as a marker: each ``<|`` gets a backslash in between,
    and those that have some one more, so that taking one out gives the text back."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text or "")


def repaired_turns(rows: list[tuple], before: int, after: int | None, position: int) -> Iterator[tuple]:
    """Result rows for a stretch of (conv_id, role, turn, text)."""
    states = cheapest_states([turn_costs(r[1]) for r in rows], before, after)
    for i, ((conv_id, role, turn, text), state) in enumerate(zip(rows, states)):
        name, step = STATES[state], STEPS[STATES[before], STATES[state]]
        inserted = list(step.inserted)
        if step.merged:
            rendered = "\n" + escaped(text)
        else:
            opened = [_opening(r, not before and not n) for n, r in enumerate([*inserted, name])]
            rendered = "".join(opened) + escaped(text)
        if after is None and i == len(rows) - 1:
            inserted += ENDINGS[name]
            rendered += "".join(_opening(r, False) for r in ENDINGS[name]) + "<|end|>\n"
        action = " and ".join(["relabel"] * (role != name) + ["merge"] * step.merged) or "keep"
        yield conv_id, position + i, turn, name, action, inserted, rendered
        before = state


def repair_chats(turns: DataFrame) -> DataFrame:
    """Repaired and rendered turns of (conv_id, turn, role, text); see the module's notes."""
    spark = turns.sparkSession
    ensure_rdd_checkpoint_dir(spark)
    order = ["conv_id", F.col("turn").asc_nulls_last(), "role", "tie"]
    sorted_turns = (
        turns.select(
            F.col("conv_id").cast("bigint").alias("conv_id"),
            "role",
            F.col("turn").cast("bigint").alias("turn"),
            "text",
            F.xxhash64("text").alias("tie"),
        )
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .checkpoint()
    )
    ends = sorted_turns.select("conv_id", "role").mapInArrow(
        _summed, "task bigint, run bigint, conv_id bigint, n bigint, costs array<double>"
    )
    cuts = states_at_cuts(ends.collect())

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "position", "turn", "role", "action", "inserted", "rendered"]
        types = [pa.int64()] * 3 + [pa.string()] * 2 + [pa.list_(pa.string()), pa.string()]
        task, out, size = TaskContext.get().partitionId(), [], 0

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)

        for conv_id, run in _runs(batches, ["conv_id", "role", "turn", "text"]):
            place = cuts.get((task, conv_id), (0, None, 0))
            for row in repaired_turns(list(run), *place):
                out.append(row)
                size += len(row[-1])
                if size > 8_000_000:
                    yield batch()
                    out, size = [], 0
        if out:
            yield batch()

    return sorted_turns.drop("tie").mapInArrow(repair, SCHEMA)


def repaired_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation turn with its repaired role and rendered text."""
    return repair_chats(read_table(spark, folder, "conversations"))
