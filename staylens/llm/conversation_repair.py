"""Repair of the turn order of conversations with the fewest edits.

A sound conversation is empty, or an optional system turn followed by pairs of a user
and an assistant turn. Each turn can be kept, given another role or deleted, and empty
turns can be inserted, at the costs below. Blank and repeated turns must go.

Which roles may follow depends on the last role alone, so four states describe any
place in a conversation. The repair is found by divide and conquer: costs carried
forward from the start and backward from the end meet in the middle, where the state
of the cheapest path is fixed; both halves then follow. Only the four costs are kept
for a place, never a table of the conversation. Of equally cheap paths the one whose
edit letters come first in ASCII wins, which the forward costs carry as a ranking.

A conversation of any length is cut into pieces of bounded size. Each piece is summed up
by its cost from every state to every other, the same method fixes the states between
pieces, and then the pieces are repaired on their own.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache
from math import inf

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.session import cut_lineage

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
PIECE_CHARS = 1 << 20

#: States: nothing yet, or the role of the last turn. Names of the roles that edits give.
START, SYSTEM, USER, ASSISTANT = STATES = range(4)
NAMES = {USER: "user", ASSISTANT: "assistant"}
FOLLOWING = (USER, USER, ASSISTANT, USER)
_KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
#: Turns to insert after the last one.
_MISSING = (0, 2, 1, 0)
ENDING = tuple(INSERT * n for n in _MISSING)
_SPACE = " \t\n\v\f\r"
_FAULTS = ("sound", "truncated", "blank", "duplicate")


@lru_cache
def turn_edits(initial: str, fault: str) -> tuple:
    """(cost, letters) of the cheapest edits over one turn, by state before and after."""
    table = []
    for state in STATES:
        best, cost, letters = {}, 0, ""
        for _ in range(3):
            options = [(state, DELETE, "D")]
            if fault not in ("blank", "duplicate"):
                extra = TRUNCATED if fault == "truncated" else 0
                options.append((FOLLOWING[state], REROLE + extra, "R"))
                if (state, initial) in _KEPT:
                    options.append((_KEPT[state, initial], extra, "K"))
            for after, more, letter in options:
                way = (cost + more, letters + letter)
                best[after] = min(best.get(after, way), way)
            state, cost, letters = FOLLOWING[state], cost + INSERT, letters + "I"
        table.append(tuple(best.get(s) for s in STATES))
    return tuple(table)


@lru_cache(1 << 16)
def forward(before: tuple, edits: tuple) -> tuple[int, tuple]:
    """(least cost, then by state: cost above it and rank of the letters so far) after ``edits``."""
    found = {}
    for state, path in enumerate(before):
        for after, step in enumerate(edits[state] if path else ()):
            if step:
                way = (path[0] + step[0], path[1], step[1])
                found[after] = min(found.get(after, way), way)
    least = min(way[0] for way in found.values())
    ranked = sorted(way[1:] for way in found.values())
    return least, tuple((found[s][0] - least, ranked.index(found[s][1:])) if s in found else None for s in STATES)


@lru_cache(1 << 16)
def backward(after: tuple, edits: tuple) -> tuple:
    """Cost from each state to the end, above the least of them, given those after ``edits``."""
    costs = [min(step[0] + after[s] for s, step in enumerate(edits[state]) if step) for state in STATES]
    return tuple(c - min(costs) for c in costs)


def _only(state: int, value, other) -> tuple:
    return tuple(value if s == state else other for s in STATES)


def crossings(steps: list[tuple], start: int, after: tuple) -> list[int]:
    """State after each step on the cheapest path, the first in ASCII of these."""
    if len(steps) == 1:
        ways = steps[0][start]
        return [min((s for s in STATES if ways[s]), key=lambda s: (ways[s][0] + after[s], ways[s][1]))]
    middle = len(steps) // 2
    ahead, behind = _only(start, (0, 0), None), after
    for edits in steps[:middle]:
        ahead = forward(ahead, edits)[1]
    for edits in reversed(steps[middle:]):
        behind = backward(behind, edits)
    state = min((s for s in STATES if ahead[s]), key=lambda s: (ahead[s][0] + behind[s], ahead[s][1]))
    return crossings(steps[:middle], start, _only(state, 0, inf)) + crossings(steps[middle:], state, after)


@lru_cache(1 << 14)
def edit_turns(turns: tuple, start: int, end: int | None) -> tuple[int, str]:
    """(cost, letters) of the repair of ``turns``, pairs of initial and fault.

    Without ``end`` they end a conversation.
    """
    steps = [turn_edits(*turn) for turn in turns]
    cost, letters, state = 0, [], start
    for edits, after in zip(steps, crossings(steps, start, ENDING if end is None else _only(end, 0, inf))):
        cost += edits[state][after][0]
        letters.append(edits[state][after][1])
        state = after
    if end is None:
        cost += ENDING[state]
        letters.append("I" * _MISSING[state])
    return cost, "".join(letters)


@lru_cache(1 << 14)
def summary(turns: tuple) -> str:
    """(cost, rank of the letters) of ``turns`` by state before and after, as JSON."""
    table = []
    for start in STATES:
        total, path = 0, _only(start, (0, 0), None)
        for turn in turns:
            least, path = forward(path, turn_edits(*turn))
            total += least
        table.append([p and (p[0] + total, p[1]) for p in path])
    return json.dumps(table)


class _Piece:
    """Consecutive turns of one conversation."""

    def __init__(self, conversation):
        self.conversation, self.chars = conversation, 0
        self.roles, self.texts, self.faults, self.turns = [], [], [], []

    def add(self, turn, role: str, text: str, fault: str) -> None:
        self.roles.append(role)
        self.texts.append(text)
        self.faults.append(fault)
        self.chars += len(text)
        if turn is not None and self.turns[-1:] != [turn]:
            self.turns.append(turn)

    def row(self, number: int) -> dict:
        initials = "".join(role[:1] or "-" for role in self.roles)
        return {
            "conv_id": self.conversation,
            "piece": number,
            "roles": self.roles,
            "texts": self.texts,
            "faults": self.faults,
            "first_turn": self.turns[0] if self.turns else None,
            "last_turn": self.turns[-1] if self.turns else None,
            "distinct_turns": len(self.turns),
            "illegal": sum(initials[i : i + 2] not in ("su", "ua", "au") for i in range(len(initials) - 1)),
            "summary": summary(tuple(zip(initials, self.faults))),
        }


def _fault(text: str) -> str:
    end = text.rstrip(_SPACE)[-1:]
    return "blank" if not end else "sound" if end in ".!?" else "truncated"


def _pieces(rows: DataFrame, piece_turns: int) -> DataFrame:
    """The turns of each conversation in order, as rows of up to ``piece_turns`` turns."""
    lines = rows.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    lines = lines.groupBy("conv_id", "turn", "role", "text").agg(F.count("*").alias("copies"))
    lines = lines.withColumn("code", F.sha2(F.concat_ws(":", "role", "text"), 256))
    # Only what is said at several turns needs its first turn; null turns come first.
    place = F.struct(F.col("turn").isNotNull(), "turn")
    said = lines.groupBy("conv_id", "code").agg(F.min(place).alias("first"), F.count("*").alias("times")).where("times > 1")
    said = said.select(F.col("conv_id").alias("c"), F.col("code").alias("k"), "first")
    again = place > F.col("first")
    lines = lines.join(said, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("code") == F.col("k")), "left")
    lines = lines.select("conv_id", "turn", "role", "text", "copies", F.coalesce(again, F.lit(False)).alias("again"))
    order = ["conv_id", "turn", "role", "text"]
    id_type = rows.schema["conv_id"].dataType.simpleString()
    schema = (
        f"conv_id {id_type}, piece long, roles array<string>, texts array<string>, faults array<string>, "
        "first_turn long, last_turn long, distinct_turns long, illegal long, summary string"
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, piece, full, arrow = TaskContext.get().partitionId() << 32, None, [], None

        def table() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([p.row(number + i) for i, p in enumerate(full)], arrow)

        for batch in batches:
            if arrow is None:
                texts, long = pa.list_(pa.string()), pa.int64()
                arrow = pa.schema({
                    "conv_id": batch.schema.field("conv_id").type, "piece": long, "roles": texts, "texts": texts, "faults": texts,
                    "first_turn": long, "last_turn": long, "distinct_turns": long, "illegal": long, "summary": pa.string(),
                })
            for conversation, turn, role, text, copies, again in zip(*(c.to_pylist() for c in batch.columns)):
                fault = _fault(text)
                for copy in range(copies):
                    if piece is None or piece.conversation != conversation or len(piece.roles) >= piece_turns or piece.chars >= PIECE_CHARS:
                        if piece:
                            full.append(piece)
                        piece = _Piece(conversation)
                        if len(full) >= 1000 or sum(p.chars for p in full[-50:]) > PIECE_CHARS:
                            yield table()
                            number, full = number + len(full), []
                    repeated = fault != "blank" and (again or copy > 0)
                    piece.add(turn, role, text, "duplicate" if repeated else fault)
        if piece:
            full.append(piece)
            yield table()

    return lines.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(pack, schema)


def repair_conversations(rows: DataFrame, piece_turns: int = 4096) -> DataFrame:
    """Pieces of the repaired conversations: conv_id, piece, audit, cost and repaired, with counts.

    ``rows`` has conv_id, turn, role and text; other columns are ignored. Turns are taken by
    number, null ones first; turns of one number by role and text. Null roles and texts
    count as empty. ``piece`` ascends within a conversation, and most have one. ``repaired``
    holds the turns as ``role:text``; ``audit`` the edits as K, R, D and I; ``faults`` the fault
    found in each turn before the repair.
    """
    pieces = cut_lineage(_pieces(rows, piece_turns))
    parts = pieces.select("conv_id", "piece", "summary")
    several = parts.groupBy("conv_id").agg(F.count("*").alias("n")).where("n > 1").select(F.col("conv_id").alias("c"))
    id_type = rows.schema["conv_id"].dataType.simpleString()

    def settle(table: pa.Table) -> pa.Table:
        table = table.sort_by("piece")
        steps = [tuple(tuple(way and tuple(way) for way in ways) for ways in json.loads(s)) for s in table.column("summary").to_pylist()]
        states = crossings(steps, START, ENDING)
        return pa.table({
            "c": table.column("conv_id"), "p": table.column("piece"),
            "enter": pa.array([START, *states[:-1]], pa.int32()), "leave": pa.array([*states[:-1], None], pa.int32()),
        })

    same = F.col("conv_id").eqNullSafe(F.col("c"))
    settled = parts.join(several, same, "left_semi").groupBy("conv_id").applyInArrow(settle, f"c {id_type}, p long, enter int, leave int")
    states = pieces.drop("summary").join(settled, same & (F.col("piece") == F.col("p")), "left").drop("c", "p")
    kept = ["conv_id", "piece", "faults", "first_turn", "last_turn", "distinct_turns", "illegal"]

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            costs, audits, repaired, edges = [], [], [], []
            for roles, texts, faults, enter, leave in zip(*(batch.column(c).to_pylist() for c in ("roles", "texts", "faults", "enter", "leave"))):
                cost, audit = edit_turns(tuple((role[:1] or "-", fault) for role, fault in zip(roles, faults)), enter or START, leave)
                costs.append(cost)
                audits.append(audit)
                repaired.append(_apply(audit, roles, texts, enter or START))
                edges.append((roles[0][:1], roles[-1][:1]))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array([e[0] for e in edges]), pa.array([e[1] for e in edges]),
                 pa.array(costs, pa.int64()), pa.array(audits, pa.string()), pa.array(repaired, pa.list_(pa.string()))],
                names=[*kept, "first_role", "last_role", "cost", "audit", "repaired"],
            )

    schema = (
        f"conv_id {id_type}, piece long, faults array<string>, first_turn long, last_turn long, distinct_turns long, illegal long, "
        "first_role string, last_role string, cost long, audit string, repaired array<string>"
    )
    return states.mapInArrow(repair, schema)


def _apply(audit: str, roles: list[str], texts: list[str], state: int) -> list[str]:
    """The turns that the edits leave, as ``role:text``."""
    turns, at = [], 0
    for letter in audit:
        if letter == "K":
            state = _KEPT[state, roles[at][:1]]
            turns.append(f"{roles[at]}:{texts[at]}")
        elif letter != "D":
            state = FOLLOWING[state]
            turns.append(f"{NAMES[state]}:{texts[at] if letter == 'R' else ''}")
        at += letter != "I"
    return turns


def digest_conversations(pieces: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the edits and the SHA-256 of the repaired turns.

    The turns are joined by newlines. A digest has to see them in order, so a conversation
    streams through one task, a piece at a time. ``gaps`` counts the turn numbers missing
    between the first and the last.
    """
    fields = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    id_type = pieces.schema["conv_id"].dataType.simpleString()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, done, kind = None, [], None

        def close() -> dict:
            spread = now["last"] - now["first"] + 1 - now["turns"] if now["first"] is not None else 0
            return now | {"gaps": spread, "audit": "".join(now["audit"]), "repaired_sha256": now["hash"].hexdigest()}

        def table() -> pa.RecordBatch:
            columns = {"conv_id": kind, **{f: pa.int64() for f in fields}, "audit": pa.string(), "repaired_sha256": pa.string()}
            return pa.RecordBatch.from_arrays([pa.array([d[c] for d in done], t) for c, t in columns.items()], names=list(columns))

        for batch in batches:
            kind = batch.schema.field("conv_id").type
            for row in batch.to_pylist():
                if now is None or now["conv_id"] != row["conv_id"]:
                    if now:
                        done.append(close())
                    now = {"conv_id": row["conv_id"], "first": None, "last": None, "turns": 0, "role": None, "audit": [], "hash": hashlib.sha256(), "any": False}
                    now |= dict.fromkeys(fields, 0)
                if row["first_turn"] is not None:
                    now["turns"] += row["distinct_turns"] - (now["last"] == row["first_turn"])
                    now["first"], now["last"] = row["first_turn"] if now["first"] is None else now["first"], row["last_turn"]
                for fault in _FAULTS[1:]:
                    now[fault] += row["faults"].count(fault)
                between = now["role"] is not None and now["role"] + row["first_role"] not in ("su", "ua", "au")
                now["illegal"] += row["illegal"] + between
                now["role"] = row["last_role"]
                now["cost"] += row["cost"]
                now["audit"].append(row["audit"])
                for turn in row["repaired"]:
                    now["hash"].update(("\n" * now["any"] + turn).encode())
                    now["any"] = True
            if done:
                yield table()
                done = []
        if now:
            done.append(close())
            yield table()

    ordered = pieces.repartition("conv_id").sortWithinPartitions("conv_id", "piece")
    return ordered.mapInArrow(merge, f"conv_id {id_type}, {', '.join(f'{f} long' for f in fields)}, audit string, repaired_sha256 string")
