"""Repair of conversations, compared with an exhaustive search over edits.

All conversations are made up for the tests, and damaged on purpose.
"""

from __future__ import annotations

import hashlib
import random

import pytest

from curbside.llm import conversation_repair as repair

NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
FOLLOWS = {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}
NAMES = {"u": "user", "a": "assistant"}


def cheapest(ways):
    """By state, the first of the ways of least cost; several, in case what follows decides between them."""
    return {state: sorted({w for w in own if w[0] == min(own)[0]})[:5] for state, own in ways.items()}


def inserted(ways):
    out, new = {s: list(own) for s, own in ways.items()}, ways
    for _ in range(2):
        step = {}
        for state, own in new.items():
            step.setdefault(NEXT[state], []).extend((c + 2, e + "I", lines + (NAMES[NEXT[state]] + ":",)) for c, e, lines in own)
        for state, own in step.items():
            out.setdefault(state, []).extend(own)
        new = step
    return cheapest(out)


def expected(rows):
    """(gaps, blank, duplicate, truncated, illegal, cost, edits, digest) of one conversation's (turn, role, text)."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, faults, ways = set(), [], {"": [(0, "", ())]}
    for _, role, text in rows:
        end = text.rstrip(repair.WHITE_SPACE)[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "" if end in ".!?" else "truncated")
        seen.add((role, text))
        after = {}
        for state, own in inserted(ways).items():
            for cost, edits, lines in own:
                after.setdefault(state, []).append((cost + 3, edits + "D", lines))
                if faults[-1] in ("blank", "duplicate"):
                    continue
                cost += faults[-1] == "truncated"
                if (state, role[:1]) in FOLLOWS:
                    after.setdefault(role[0], []).append((cost, edits + "K", lines + (f"{role}:{text}",)))
                after.setdefault(NEXT[state], []).append((cost + 2, edits + "R", lines + (f"{NAMES[NEXT[state]]}:{text}",)))
        ways = cheapest(after)
    cost, edits, lines = min(way for state, own in inserted(ways).items() if state in ("", "a") for way in own)
    turns = {t for t, _, _ in rows if t is not None}
    initials = [role[:1] for _, role, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    return gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, edits, hashlib.sha256("\n".join(lines).encode()).hexdigest()


@pytest.fixture(scope="module")
def conversations():
    r = random.Random(4)
    roles, texts = ["user", "assistant", "user", "assistant", "system", "tool", "u", None], ["Yes.", "No", "So? ", "Oh!", " ", None, "1.", "2.", "3.", "4."]
    made = {i: [(r.choice([None, *range(9)]), r.choice(roles), r.choice(texts)) for _ in range(r.randint(1, 9))] for i in range(300)}
    made[1000] = [(i // 2 * 3, r.choice(roles), f"{i}{r.choice('.?x')}") for i in range(700)]  # one far longer than all others
    made[None] = [(1, "user", "Hello.")]
    return made


@pytest.mark.parametrize("partitions", [1, 12])
def test_repair_against_exhaustive_search(spark, conversations, partitions, monkeypatch):
    monkeypatch.setattr(repair, "ROW_TURNS", 50)
    rows = [(i, *row, "x") for i, own in conversations.items() for row in own]
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, code string").repartition(5)
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        repaired = repair.repair(frame)
        if partitions > 1:
            assert repaired.where("conv_id = 1000").selectExpr("count(distinct part >> 32)").first()[0] > 2
        got = {r[0]: tuple(r)[1:] for r in repair.digest(repaired).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert got == {i: expected(own) for i, own in conversations.items()}


def test_repaired_turns_alternate(spark, conversations):
    rows = [(str(i), *row) for i, own in conversations.items() if i != 1000 for row in own]
    frame = spark.createDataFrame(rows, "conv_id string, turn long, role string, text string")
    for row in repair.repair(frame).where("whole").collect():
        initials = "".join(turn.role[0] for turn in row.turns)
        assert initials.removeprefix("s") == "ua" * (len(initials) // 2) and initials != "s"


def test_empty_table(spark):
    assert repair.digest(repair.repair(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))).count() == 0
