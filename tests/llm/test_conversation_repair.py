"""The repair of conversations against a search of every edit. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from staylens.llm.conversation_repair import digest_conversations, edit_turns, repair_conversations

SOUND = re.compile("(s?(ua)+)?")


def every_edit(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """(cost, letters) of the best repair, from all orders of edits with up to two inserted turns in each place."""
    found = []
    for letters in itertools.product(*[[("I" * n) + e for n in range(3) for e in "KRD"] for _ in turns], ["", "I", "II"]):
        options, cost, at = [""], 0, 0
        for letter in "".join(letters):
            if letter == "I":
                options, cost = [o + r for o in options for r in "ua"], cost + 3
                continue
            initial, fault = turns[at]
            at += 1
            if letter == "D":
                cost += 4
                continue
            if fault in ("blank", "duplicate"):
                break
            cost += 3 * (fault == "truncated") + 3 * (letter == "R")
            options = [o + r for o in options for r in ("ua" if letter == "R" else initial)]
        else:
            if any(SOUND.fullmatch(o) for o in options):
                found.append((cost, "".join(letters)))
    return min(found)


def test_repairs_are_the_cheapest_and_first_in_order():
    source = random.Random(4)
    kinds = [(i, f) for i in "suax" for f in ("sound", "truncated", "duplicate")]
    for length in (1, 1, 2, 2, 3, 3, 3, 4):
        for _ in range(12):
            turns = tuple(source.choices(kinds, k=length))
            assert edit_turns(turns, 0, None) == every_edit(list(turns))


def plain(turns: list[tuple]) -> tuple:
    """Faults and repair of one conversation, turn by turn."""
    turns = sorted(((n, r or "", t or "") for n, r, t in turns), key=lambda x: (x[0] is not None, x[0], x[1].encode(), x[2].encode()))
    seen, faults = set(), []
    for _, role, text in turns:
        words = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not words else "duplicate" if (role, text) in seen else "sound" if words[-1] in ".!?" else "truncated")
        seen.add((role, text))
    initials = [role[:1] or "-" for _, role, _ in turns]
    numbers = [n for n, _, _ in turns if n is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    cost, audit = edit_turns(tuple(zip(initials, faults)), 0, None)
    left, lines = iter(turns), []
    for letter in audit:
        _, role, text = next(left) if letter != "I" else (0, "", "")
        if letter in "RI":
            role = "assistant" if lines and lines[-1][0] == "u" else "user"
        lines += [f"{role}:{text}"] if letter != "D" else []
    assert SOUND.fullmatch("".join(line[0] for line in lines))
    return gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()


@pytest.mark.parametrize("piece_turns", [3, 4096])
def test_conversations_of_any_length_are_repaired_whole(spark, piece_turns):
    source = random.Random(8)
    talks = {i: [(source.choice([None, *range(12)]), source.choice(["user", "assistant", "system", "tool", None]), source.choice(["Hi.", "Well", "", None, " ", "Is it? ", "Né!"])) for _ in range(source.randint(1, 12))] for i in range(60)}
    talks[60] = [(n, "ua"[n % 2] + "x", f"Turn {n}.") for n in range(300)]
    talks[61] = [(5, "user", "Again.")] * 9
    talks[None] = [(0, "user", "No id."), (1, "assistant", "None")]
    rows = [(i, *turn, "x") for i, turns in talks.items() for turn in turns]
    source.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, piece string").repartition(5)
    got = {row[0]: tuple(row)[1:] for row in digest_conversations(repair_conversations(table, piece_turns)).collect()}
    assert got == {i: plain(turns) for i, turns in talks.items()}


def test_no_conversations(spark):
    assert digest_conversations(repair_conversations(spark.createDataFrame([], "conv_id string, turn int, role string, text string"))).count() == 0
