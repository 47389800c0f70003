"""Repairs the order of roles in conversations at the least cost, and renders them.

A legal conversation may begin with a system turn; then user and assistant alternate,
the user first.  For each turn, dynamic programming chooses whether it keeps its
role, gets another, continues the turn before it, or follows an inserted empty turn.

Turns are sorted over all tasks, so a conversation of any length is spread over
as many as it needs.  What a stretch of turns costs between any two states is a
small table.  The tables of stretches that meet at the edge of a task fix the states
there, and each task then repairs its own turns.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuspide.llm.frames import unused_name

ROLES = ("system", "user", "assistant")
#: Which turns may follow; state 0 is the start, the others are ROLES in order.
NEXT = {0: (1, 2), 1: (2,), 2: (3,), 3: (2,)}
MERGE, RELABEL, INSERT = 1, 2, 3
OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
REPAIR = "new_role string, action string, inserted_role string, rendered string"


def _options(role: int) -> list[list[tuple[int, str, int] | None]]:
    """Cost, action and inserted state for each move between states with a turn of ``role`` (0: none of ROLES)."""
    table: list[list] = [[None] * 4 for _ in range(4)]
    for before in range(4):
        for after in (1, 2, 3):
            change = 0 if after == role else RELABEL
            action = "relabel" if change else "keep"
            if after in NEXT[before]:
                table[before][after] = (change, action, 0)
            elif after == before:
                table[before][after] = (change + MERGE, "merge", 0)
            elif between := [m for m in NEXT[before] if after in NEXT[m]]:
                table[before][after] = (change + INSERT, action, between[0])
    return table


OPTIONS = [_options(role) for role in range(4)]


def _forward(roles: list[int], costs: list[float]) -> tuple[list[float], list[list[int]]]:
    """Least cost of each state after the turns, and the best state before each turn."""
    back = []
    for role in roles:
        moves, new, best = OPTIONS[role], [math.inf] * 4, [0] * 4
        for before in range(4):
            for after in (1, 2, 3):
                if (move := moves[before][after]) and costs[before] + move[0] < new[after]:
                    new[after], best[after] = costs[before] + move[0], before
        costs = new
        back.append(best)
    return costs, back


def _from(state: int) -> list[float]:
    return [0 if s == state else math.inf for s in range(4)]


def repair(roles: list[int], entry: int = 0, leave: int | None = None) -> list[int]:
    """The states before the first and after every turn, at the least total cost."""
    costs, back = _forward(roles, _from(entry))
    state = costs.index(min(costs)) if leave is None else leave
    states = [state]
    for best in reversed(back):
        state = best[state]
        states.append(state)
    return states[::-1]


def _stretches(keys: list) -> Iterator[tuple[int, int]]:
    start = 0
    for k in range(1, len(keys) + 1):
        if k == len(keys) or keys[k] != keys[start]:
            yield start, k
            start = k


def _borders(rows: list) -> dict[tuple[int, str], tuple[int, int | None]]:
    """States at both ends of each stretch that continues in another task, by task and conversation."""
    parts = defaultdict(list)
    for row in sorted(rows, key=lambda r: (r["task"], r["last"])):
        parts[row["key"]].append((row["task"], [row["costs"][4 * s : 4 * s + 4] for s in range(4)]))
    found = {}
    for key, own in parts.items():
        if len(own) > 1:
            costs, back = _from(0), []
            for _, table in own:
                total = [[costs[s] + table[s][t] for s in range(4)] for t in range(4)]
                costs = [min(x) for x in total]
                back.append([x.index(min(x)) for x in total])
            state = costs.index(min(costs))
            for k in range(len(own) - 1, -1, -1):
                before = back[k][state]
                found[own[k][0], key] = (before, state, k == len(own) - 1)
                state = before
    return found


def repair_roles(
    turns: DataFrame,
    conversation_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    turns_per_task: int = 50_000,
) -> DataFrame:
    """``turns`` with the repaired role, what was done, the role of an empty turn inserted before, and the text rendered.

    ``rendered`` of a conversation's turns, in order, make up the conversation.  Turns
    with an equal number stand in the order of role and text.  Unknown and null roles are
    relabelled, null texts are empty, and turns without a conversation form one together.
    """
    key, role = unused_name(turns, "key"), unused_name(turns, "role_number")
    number = F.coalesce(sum((F.when(F.trim(F.lower(role_col)) == r, k + 1).otherwise(0) for k, r in enumerate(ROLES)), F.lit(0)), F.lit(0))
    keyed = turns.withColumns({key: F.coalesce(F.col(conversation_col).cast("string"), F.lit("")), role: number})
    tasks = max(1, math.ceil(turns.count() / turns_per_task))
    order = [key, turn_col, role_col, text_col]
    # The checkpoint keeps each turn in its task for both passes.
    dealt = keyed.repartitionByRange(tasks, *order).sortWithinPartitions(*order).checkpoint()

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = list(batches)
        keys, roles = ([x for b in own for x in b[name].to_pylist()] for name in (key, role))
        cuts = list(_stretches(keys))
        rows = [
            {"task": TaskContext.get().partitionId(), "last": a > 0, "key": keys[a],
             "costs": [float(c) for s in range(4) for c in _forward(roles[a:b], _from(s))[0]]}
            for a, b in dict.fromkeys([*cuts[:1], *cuts[-1:]])
        ]
        yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([
            ("task", pa.int32()), ("last", pa.bool_()), ("key", pa.string()), ("costs", pa.list_(pa.float64())),
        ]))

    # Two rows of each task at most.
    borders = _borders(dealt.select(key, role).mapInArrow(ends, "task int, last boolean, key string, costs array<double>").collect())
    passed = [c for c in turns.columns if c not in ("new_role", "action", "inserted_role", "rendered")]
    schema = turns.select(*passed).schema
    for name in ("new_role", "action", "inserted_role", "rendered"):
        schema = schema.add(name, "string")

    def mend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = list(batches)
        if not own:
            return
        table, task = pa.Table.from_batches(own), TaskContext.get().partitionId()
        keys, roles, texts = (table[name].to_pylist() for name in (key, role, text_col))
        rows = []
        for a, b in _stretches(keys):
            entry, leave, ends_here = borders.get((task, keys[a]), (0, None, True))
            states = repair(roles[a:b], entry, leave)
            rows += [_render(s, t, r, text) for s, t, r, text in zip(states, states[1:], roles[a:b], texts[a:b])]
            if ends_here:
                rows[-1] = (*rows[-1][:3], rows[-1][3] + CLOSE)
        table = table.select(passed)
        for name, values in zip(("new_role", "action", "inserted_role", "rendered"), zip(*rows)):
            table = table.append_column(name, pa.array(values, type=pa.string()))
        yield from table.to_batches(max_chunksize=5000)

    return dealt.mapInArrow(mend, schema)


def _render(before: int, after: int, role: int, text: str | None) -> tuple[str, str, str | None, str]:
    _, action, between = OPTIONS[role][before][after]
    text = (text or "").replace("<|im_", "<| im_")  # a text can't open or close turns
    if action == "merge":
        return ROLES[after - 1], action, None, "\n\n" + text
    empty = f"{OPEN}{ROLES[between - 1]}\n{CLOSE}" if between else ""
    new = f"{CLOSE if before else ''}{empty}{OPEN}{ROLES[after - 1]}\n{text}"
    return ROLES[after - 1], action, ROLES[between - 1] if between else None, new
