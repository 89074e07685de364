"""Repair conversations whose turns were lost, doubled, emptied, cut off or given the wrong role.

A repaired conversation may start with a system turn, and then user and assistant take turns until an assistant ends it.
Every row is kept, given another role or deleted, and empty turns may be inserted. The cheapest edits win.

A conversation can only be in four states: nothing said yet, or the system, the user or the assistant spoke last. The least cost of
reaching each state from the front, and of ending well from each state, are two vectors of four numbers. They are computed up to the
middle of the conversation, where the cheapest crossing splits the problem in two, and so on down to single rows. No table of
rows by states is ever kept.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Which state follows when the role with this initial speaks. Empty is the start; the others are named by who spoke last.
FOLLOWS = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
STATES = ("", "s", "u", "a")
#: Costs of the edits Rerole, Delete and Insert, and of leaving a text cut off. Keeping a row is free.
REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
ROLES = {"u": "user", "a": "assistant"}
BLANKS = " \t\n\v\f\r"
#: The kind of the place after the last row.
END = ("end", None)
NEVER = (1 << 60,)


def faults(turns: Sequence[tuple[str, str]]) -> list[str | None]:
    """The first fault of each row: ``blank``, ``duplicate`` of an earlier row, ``truncated`` before an end mark, or none."""
    seen, out = set(), []
    for turn in turns:
        text = turn[1].rstrip(BLANKS)
        out.append("blank" if not text else "duplicate" if turn in seen else None if text[-1] in ".!?" else "truncated")
        seen.add(turn)
    return out


def _next_speaker(state: str) -> str:
    """The user or the assistant, whoever may speak next."""
    return "a" if state == "u" else "u"


@cache
def moves(kind: tuple[str, str | None]) -> dict[str, dict[str, tuple[int, str]]]:
    """From each state to each state that one row can lead to: the least cost, and the edits' initials.

    ``kind`` is the row's role initial and its fault. Insertions come before the edit of the row."""
    initial, fault = kind
    out: dict[str, dict[str, tuple[int, str]]] = {}
    for start in STATES:
        ways: dict[str, tuple[int, str]] = {}
        state, cost, edits = start, 0, ""
        for _ in STATES:
            if kind == END:
                options = [("a", 0, "")] if state in ("", "a") else []
            else:
                options = [(state, DELETE, "D")]
                if fault in (None, "truncated"):
                    left = CUT_OFF if fault else 0
                    options += [(FOLLOWS.get((state, initial)), left, "K"), (_next_speaker(state), left + REROLE, "R")]
            for after, more, edit in options:
                if after is not None:
                    ways[after] = min(ways.get(after, NEVER), (cost + more, edits + edit))
            state, cost, edits = _next_speaker(state), cost + INSERT, edits + "I"
        out[start] = ways
    return out


def forward(kinds: Sequence, start: str) -> dict[str, tuple[int, int]]:
    """For each state after these rows: its least cost from ``start``, and its place among the states by the edits' initials.

    The edits that lead to two states never start one another, as each covers all rows, so their order settles that of all that follows."""
    best = {start: (0, 0)}
    for kind in kinds:
        found: dict[str, tuple] = {}
        for state, (cost, place) in best.items():
            for after, (more, edits) in moves(kind)[state].items():
                found[after] = min(found.get(after, NEVER), (cost + more, place, edits))
        order = sorted(way[1:] for way in found.values())
        best = {state: (way[0], order.index(way[1:])) for state, way in found.items()}
    return best


def backward(kinds: Sequence, end: str) -> dict[str, int]:
    """For each state before these rows: the least cost of getting to ``end``."""
    best = {end: 0}
    for kind in reversed(kinds):
        costs = {state: [more + best[after] for after, (more, _) in ways.items() if after in best] for state, ways in moves(kind).items()}
        best = {state: min(found) for state, found in costs.items() if found}
    return best


def cheapest_edits(kinds: Sequence, start: str = "", end: str = "a") -> str:
    """Initials of the cheapest edits from ``start`` to ``end``, the first in ASCII order if several cost the same."""
    if len(kinds) == 1:
        return moves(kinds[0])[start][end][1]
    middle = len(kinds) // 2
    rest = backward(kinds[middle:], end)
    ways = forward(kinds[:middle], start)
    crossing = min((cost + rest[state], place, state) for state, (cost, place) in ways.items() if state in rest)[2]
    return cheapest_edits(kinds[:middle], start, crossing) + cheapest_edits(kinds[middle:], crossing, end)


def apply_edits(turns: Sequence[tuple[str, str]], edits: str) -> list[tuple[str, str]]:
    """The turns after the edits."""
    rows, out, state = iter(turns), [], ""
    for edit in edits:
        role, text = (ROLES[_next_speaker(state)], "") if edit == "I" else next(rows)
        if edit == "D":
            continue
        if edit == "R":
            role = ROLES[_next_speaker(state)]
        out.append((role, text))
        state = role[0]
    return out


def repaired(rows: DataFrame, ids: DataFrame | None = None, id_col: str = "conv_id") -> DataFrame:
    """One row per conversation: ``<id_col>, gaps, blank, duplicate, truncated, illegal, cost, audit, turns``.

    ``rows`` has a ``turn``, a ``role`` and a ``text`` for each turn, which are ordered by turn (nulls first), then by role and text. Null roles
    and texts are read as one space. ``gaps`` counts missing turn numbers, the next three the rows by their first fault, ``illegal`` the
    neighbours whose roles can't follow each other. ``audit`` holds the initials of the edits Keep, Rerole, Delete and Insert that cost
    least, ``turns`` the conversation after them. Conversations of ``ids`` without any rows are reported as empty ones.
    Rows without a conversation id form one conversation.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    said = rows.select(F.col(id_col).alias("id"), turn.alias("said"))
    if ids is not None:
        said = said.unionByName(ids.select(F.col(id_col).alias("id")).distinct(), allowMissingColumns=True)
    talks = said.groupBy("id").agg(F.sort_array(F.collect_list("said")).alias("said"), F.min("said.turn").alias("first"),
                                   F.max("said.turn").alias("last"), F.count_distinct("said.turn").alias("turns")) \
        .select("id", F.coalesce(F.col("last") - F.col("first") + 1 - F.col("turns"), F.lit(0)).cast("long").alias("gaps"),
                F.col("said.role").alias("roles"), F.col("said.text").alias("texts"))
    counts = ("blank", "duplicate", "truncated", "illegal", "cost")
    said_type = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[str, list] = {name: [] for name in (*counts, "audit", "turns")}
            for roles, texts in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
                turns = list(zip(roles, texts, strict=True))
                wrong, initials = faults(turns), [role[:1] for role in roles]
                kinds = [*zip(initials, wrong, strict=True), END]
                edits = cheapest_edits(kinds)
                for name in ("blank", "duplicate", "truncated"):
                    found[name].append(wrong.count(name))
                found["illegal"].append(sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])))
                found["cost"].append(forward(kinds, "")["a"][0])
                found["audit"].append(edits)
                found["turns"].append([{"role": role, "text": text} for role, text in apply_edits(turns, edits)])
            yield pa.record_batch([batch.column(0), batch.column(1), *[pa.array(found[c], pa.int64()) for c in counts],
                                   pa.array(found["audit"], pa.string()), pa.array(found["turns"], said_type)],
                                  names=["id", "gaps", *counts, "audit", "turns"])

    kind = talks.schema["id"].dataType.simpleString()
    return talks.mapInArrow(repair, f"id {kind}, gaps long, {', '.join(f'{c} long' for c in counts)}, audit string, "
                                    "turns array<struct<role:string,text:string>>").withColumnRenamed("id", id_col)


def repair_report(rows: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """What ``repaired`` found and did, with the SHA-256 of the repaired ``role:text`` lines instead of the turns."""
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    return repaired(rows, ids).withColumn("repaired_sha256", F.sha2(lines, 256)).drop("turns")
