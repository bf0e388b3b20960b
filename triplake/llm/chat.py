"""Repair of chat roles at the least cost, and rendering for training.

A legal conversation is an optional system turn, then user and assistant turns in alternation, the
last one by the assistant. An automaton with one state for each role that spoke last (and one for
the start) accepts these. A turn may be kept, merged into the one before, given another role, or
preceded by an empty turn, each at a cost; dynamic programming over the automaton's states finds
the cheapest repair.

The cost of a run of turns is a matrix over entry and exit states, and matrices of consecutive runs
compose. Conversations are sorted into ranges that may cut a long one anywhere. A first pass takes the
matrices of the ranges' first and last conversations, their composition fixes the states at the cuts,
and a second pass repairs all ranges side by side, so no conversation has to fit into one task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from triplake.session import cut_lineage

ROLES = ("system", "user", "assistant")
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
MERGE, RELABEL, INSERT = 1, 2, 3
OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"


def _moves() -> list[list[tuple[int, int, int, str, int]]]:
    """For each role (0: unknown) all repairs of one turn: (state before, state after, cost, action,
    role of the empty turn put before, 0 for none)."""
    found = []
    for role in range(4):
        moves = []
        for state in range(4):
            if state == role and role:
                moves.append((state, state, MERGE, "merge", 0))
            for new in (SYSTEM, USER, ASSISTANT):
                extra, action = (0, "keep") if new == role else (RELABEL, "relabel")
                if new in NEXT[state]:
                    moves.append((state, new, extra, action, 0))
                else:
                    between = [s for s in NEXT[state] if new in NEXT[s]]
                    moves += [(state, new, extra + INSERT, action, s) for s in between]
        found.append(sorted(moves, key=lambda m: m[2]))
    return found


MOVES = _moves()
FINAL = np.array([np.inf, np.inf, INSERT, 0.0])
_COSTS = np.full((4, 4, 4), np.inf)
for _role, _all in enumerate(MOVES):
    for _from, _to, _cost, *_ in _all:
        _COSTS[_role, _from, _to] = min(_COSTS[_role, _from, _to], _cost)


def run_costs(roles: list[int]) -> np.ndarray:
    """The least cost of a run of turns from each entry state to each exit state."""
    total = np.where(np.eye(4, dtype=bool), 0.0, np.inf)
    for role in roles:
        total = (total[:, :, None] + _COSTS[role][None]).min(1)
    return total


def repair(roles: list[int], entry: int = START, exit_: int | None = None) -> list[tuple[int, str, int]]:
    """For each turn its new role, the action, and the role of an empty turn before it (0: none), on the
    cheapest path from ``entry`` to ``exit_`` (default: any state in which a conversation may end)."""
    cost = np.full(4, np.inf)
    cost[entry] = 0
    steps = []
    for role in roles:
        after, how = np.full(4, np.inf), [None] * 4
        for move in MOVES[role]:
            if cost[move[0]] + move[2] < after[move[1]]:
                after[move[1]], how[move[1]] = cost[move[0]] + move[2], move
        steps.append(how)
        cost = after
    state = int(np.argmin(cost + FINAL)) if exit_ is None else exit_
    path = []
    for how in reversed(steps):
        move = how[state]
        path.append((move[1], move[3], move[4]))
        state = move[0]
    return path[::-1]


def _fragments(batches, column: int):
    """Consecutive rows of one conversation, as tables."""
    held, last = [], None
    for batch in batches:
        ids = batch.column(column).to_pylist()
        start = 0
        for i, value in enumerate(ids):
            if (value,) != last:
                if i > start:
                    held.append(batch.slice(start, i - start))
                if held:
                    yield pa.Table.from_batches(held)
                held, start, last = [], i, (value,)
        if ids:
            held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held)


def _codes(roles: list[str | None]) -> list[int]:
    return [ROLES.index(r.strip().lower()) + 1 if r and r.strip().lower() in ROLES else 0 for r in roles]


def _cuts(ends: list) -> dict[int, dict[str, tuple[int, int | None]]]:
    """The states at the cuts: for each range, entry and exit state of its first and last fragment. An
    exit of None is the conversation's end."""
    ends = sorted(ends, key=lambda r: (r.range, r.last))
    chains, fixed = [], {}
    for r in ends:
        if chains and chains[-1][-1].id == r.id and chains[-1][-1].range < r.range:
            chains[-1].append(r)
        else:
            chains.append([r])
    for chain in chains:
        matrices = [np.array(r.costs).reshape(4, 4) for r in chain]
        best, choices = np.where(np.arange(4) == START, 0.0, np.inf), []
        for m in matrices:
            choices.append((best[:, None] + m).argmin(0))
            best = (best[:, None] + m).min(0)
        state, exit_ = int(np.argmin(best + FINAL)), None
        for r, choice in zip(reversed(chain), reversed(choices)):
            entry = int(choice[state])
            fixed.setdefault(r.range, {})["last" if r.last else "first"] = (entry, exit_)
            state = exit_ = entry
    return fixed


def format_chats(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per turn: its conversation and number, ``place`` (orders all rows), ``role`` as given,
    ``new_role``, ``action`` (keep, relabel, merge), ``inserted`` (role of an empty turn put before it, or
    null), ``added_end`` (an empty assistant turn closes the conversation) and ``rendered``. The rendered
    pieces of a conversation, joined by place, are its training text.

    Unknown and null roles are relabelled; null texts are empty; null turn numbers come first; repeated
    rows are turns of their own; rows with a null conversation form one. Marks of the template inside
    texts are broken up by a blank, so that no text can open or close a turn."""
    rows = turns.select(F.col(conversation).alias("id"), F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(text).alias("text"))
    keys = ["id", "turn", F.xxhash64("role", "text"), F.col("tie")]
    rows = rows.withColumn("tie", F.monotonically_increasing_id())
    parts = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = cut_lineage(rows.repartitionByRange(parts, *keys).sortWithinPartitions(*keys).drop("tie"))
    kind = dict(rows.dtypes)
    id_type = to_arrow_type(rows.schema["id"].dataType)

    def ends(batches):
        number, first, last = TaskContext.get().partitionId(), None, None
        for table in _fragments(batches, 0):
            last = (table["id"][0].as_py(), _codes(table["role"].to_pylist()))
            first = first or last
        found = [] if first is None else [(first, False)] if first is last else [(first, False), (last, True)]
        yield pa.RecordBatch.from_arrays(
            [pa.array([number] * len(found), pa.int32()), pa.array([f[0][0] for f in found], id_type),
             pa.array([f[1] for f in found], pa.bool_()), pa.array([run_costs(f[0][1]).ravel() for f in found], pa.list_(pa.float64()))],
            ["range", "id", "last", "costs"],
        )

    summaries = rows.mapInArrow(ends, f"range int, id {kind['id']}, last boolean, costs array<double>").collect()
    cuts = turns.sparkSession.sparkContext.broadcast(_cuts(summaries))

    def run(batches):
        number, place = TaskContext.get().partitionId(), 0
        fixed = cuts.value.get(number, {})
        is_first = True
        for table, is_last in _with_end(_fragments(batches, 0)):
            name = "first" if is_first else "last" if is_last else None
            entry, exit_ = fixed.get(name, (START, None)) if name else (START, None)
            is_first = False
            path = repair(_codes(table["role"].to_pylist()), entry, exit_)
            out, state = [], entry
            for i, ((new, action, inserted), value) in enumerate(zip(path, table["text"].to_pylist())):
                value = (value or "").replace("<|", "< |")
                piece = "\n" if action == "merge" else CLOSE * (state != START) + (f"{OPEN}{ROLES[inserted - 1]}\n{CLOSE}" if inserted else "") + f"{OPEN}{ROLES[new - 1]}\n"
                closes = exit_ is None and i == len(path) - 1
                added = closes and new == USER
                tail = CLOSE * closes + (f"{OPEN}assistant\n{CLOSE}" if added else "")
                out.append((number << 40 | place, ROLES[new - 1], action, ROLES[inserted - 1] if inserted else None, added, piece + value + tail))
                state, place = new, place + 1
            columns = list(zip(*out))
            types = (pa.int64(), pa.string(), pa.string(), pa.string(), pa.bool_(), pa.string())
            table = table.combine_chunks()
            yield from pa.Table.from_arrays(
                [table["id"], table["turn"], table["role"], *(pa.array(c, t) for c, t in zip(columns, types))],
                ["id", "turn", "role", "place", "new_role", "action", "inserted", "added_end", "rendered"],
            ).to_batches()

    schema = f"id {kind['id']}, turn {kind['turn']}, role string, place long, new_role string, action string, inserted string, added_end boolean, rendered string"
    return rows.mapInArrow(run, schema).withColumnsRenamed({"id": conversation, "turn": turn})


def _with_end(items):
    """Each item with whether it is the last one."""
    items = iter(items)
    for held in items:
        for item in items:
            yield held, False
            held = item
        yield held, True
