"""Conversation repair against an exhaustive search over small, made-up conversations."""

import hashlib
import random
import re

import pytest

from roadlens.llm import conversations

SPACE = " \t\n\x0b\x0c\r"


def all_repairs(turns):
    """The cheapest (cost, edits, lines) of (role, text, fault) turns, by trying every edit."""
    best = (3 * len(turns), "D" * len(turns), [])

    def go(i, cost, edits, lines):
        nonlocal best
        roles = "".join(line[0] for line in lines)
        if cost > best[0] or not re.fullmatch("s?(ua)*u?", roles):
            return
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            best = min(best, (cost, edits, lines))
        for role in ("user", "assistant"):
            go(i, cost + 2, edits + "I", [*lines, f"{role}:"])
        if i < len(turns):
            role, text, fault = turns[i]
            go(i + 1, cost + 3, edits + "D", lines)
            if fault in (None, "truncated"):
                extra = fault == "truncated"
                if role[:1] and role[0] in "sua":
                    go(i + 1, cost + extra, edits + "K", [*lines, f"{role}:{text}"])
                for new in ("user", "assistant"):
                    go(i + 1, cost + 2 + extra, edits + "R", [*lines, f"{new}:{text}"])

    go(0, 0, "", [])
    return best


def audit(rows):
    """What the audit of one conversation's (turn, role, text) rows has to say."""
    blank = lambda value: " " if value is None else value
    rows = sorted(((t, blank(r), blank(x)) for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, turns = set(), []
    for _, role, text in rows:
        bare = text.strip(SPACE)
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None
        seen.add((role, text))
        turns.append((role, text, fault))
    numbers = {t for t, _, _ in rows if t is not None}
    faults = [fault for _, _, fault in turns]
    cost, edits, lines = all_repairs(turns)
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        **{name: faults.count(name) for name in ("blank", "duplicate", "truncated")},
        "illegal": sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:])),
        "cost": cost,
        "audit": edits,
        "repaired_sha256": hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    }


@pytest.fixture(scope="module")
def damaged(spark):
    """Made-up chat turns, damaged in every way, with odd numbers, roles and texts."""
    rng = random.Random(6)
    texts = ["Yes.", "Why?", "and then", "é!\n", " \t", "", None, "\xa0", "Fine. \r\n"]
    roles = ["user", "assistant", "user", "assistant", "system", "unknown", "", None]
    rows = [
        (conversation, rng.choice([None, *range(6)]), rng.choice(roles), rng.choice(texts), "extra")
        for conversation in [None, *range(150)]
        for _ in range(rng.randrange(1, 7))
    ]
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string")


def test_repairs_match_an_exhaustive_search(damaged):
    given = {}
    for r in damaged.collect():
        given.setdefault(r.conv_id, []).append((r.turn, r.role, r.text))
    got = {r.conv_id: r.asDict() for r in conversations.audit_conversations(damaged).collect()}
    assert got == {i: {"conv_id": i, **audit(rows)} for i, rows in given.items()}


def test_repaired_turns_are_those_of_the_digest(damaged):
    lines = {}
    for r in sorted(conversations.repair_conversations(damaged).collect(), key=lambda r: r.turn):
        assert r.turn == len(lines.setdefault(r.conv_id, []))
        lines[r.conv_id].append(f"{r.role}:{r.text}")
    for r in conversations.audit_conversations(damaged).collect():
        assert r.repaired_sha256 == hashlib.sha256("\n".join(lines.get(r.conv_id, [])).encode()).hexdigest()


def test_a_long_conversation_is_repaired_in_one_go(spark):
    rows = [(1, i, "user" if i % 2 == 0 or i % 50 == 1 else "assistant", f"Turn {i}.") for i in range(20_000)]
    got = conversations.audit_conversations(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")).first()
    assert (got.cost, got.audit.count("R"), len(got.audit)) == (2 * 400, 400, 20_000)


def test_no_conversations(damaged):
    assert conversations.audit_conversations(damaged.limit(0)).count() == 0
    assert conversations.repair_conversations(damaged.limit(0)).count() == 0
