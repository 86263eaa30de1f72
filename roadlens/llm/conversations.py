"""Repair of damaged conversations at the least cost.

A well-formed conversation is an optional system turn followed by pairs of a
user and an assistant turn, or nothing. Every turn is kept, given another role
or deleted, and empty turns may be put in between; each of these edits has a
price. The cheapest edits are found by depth-first branch and bound.

A conversation's turns are brought together once and sorted. The search needs
one byte per turn, so the texts stream past it: the edits found are put before
the conversation's turns by a second sort inside the partition, and applied as
the turns stream by again. No step holds the texts of a whole conversation.
"""

from __future__ import annotations

import hashlib
import math
from array import array
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.window import Window

from roadlens.llm.streams import batches_of, rows_of

REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1  #: prices; the last one is for a truncated turn that stays

#: Where a repaired conversation may stand: at its start, or after a turn of one of these roles.
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: The role that an added or changed turn must have after each of them.
NEXT = (USER, USER, ASSISTANT, USER)
#: What has to be added to end well after each of them.
ENDING = (0, 2 * INSERT, INSERT, 0)

#: A turn's code is its fault times four and one of the roles above, or 0 for any other role.
TRUNCATED_TURN, REPEATED_TURN, BLANK_TURN = 1, 2, 3

_SPACE = r"\x20\x09-\x0D"


def _kept(code: int, place: int) -> int | None:
    """Where a conversation stands after a turn that keeps its role, if it may follow here."""
    role = code & 3
    return role if role and (role == NEXT[place] or (role == SYSTEM and place == START)) else None


def _bounds(codes: bytes) -> array:
    """For each turn and place the least cost of all that follows; the last four are for the end."""
    least = array("q", bytes(32 * len(codes)) + array("q", ENDING).tobytes())
    after = list(ENDING)
    for i in range(len(codes) - 1, -1, -1):
        fault, here = codes[i] >> 2, []
        for place in range(4):
            cost = DELETE + after[place]
            if fault < REPEATED_TURN:
                stays = REROLE + after[NEXT[place]]
                if (kept := _kept(codes[i], place)) is not None:
                    stays = min(stays, after[kept])
                cost = min(cost, stays + TRUNCATED * fault)
            here.append(cost)
        # A turn may be put in before; two in a row lead back to where one was.
        here[USER], here[ASSISTANT] = min(here[USER], INSERT + here[ASSISTANT]), min(here[ASSISTANT], INSERT + here[USER])
        here[START], here[SYSTEM] = min(here[START], INSERT + here[USER]), min(here[SYSTEM], INSERT + here[USER])
        least[4 * i : 4 * i + 4] = array("q", here)
        after = here
    return least


def cheapest_edits(codes: bytes) -> tuple[int, str]:
    """Cost and edits (``K`` keep, ``R`` change the role, ``D`` delete, ``I`` insert) that repair the turns.

    Of equally cheap edits, the ones that come first in ASCII order. Branches
    are tried in the order of their bound, then of their letter. One is left
    when its bound is above the incumbent's cost, or equal with later letters,
    or when its place was reached before at no higher cost: the bounds are
    tight, so the earlier way there has the smaller letters.
    """
    n, least = len(codes), _bounds(codes)
    reached = array("q", [2**62]) * (4 * n + 4)
    best = (math.inf, b"")
    path, stack = bytearray(), [(0, 0, START, 0, b"")]
    while stack:
        depth, i, place, cost, edit = stack.pop()
        path[max(depth - 1, 0) :] = edit
        at = 4 * i + place
        if cost >= reached[at] or (cost + least[at], path) > best:
            continue
        reached[at] = cost
        if i == n and place in (START, ASSISTANT):
            best = min(best, (cost, bytes(path)))
            continue
        ways = [(INSERT, b"I", i, NEXT[place])]
        if i < n:
            fault = codes[i] >> 2
            ways.append((DELETE, b"D", i + 1, place))
            if fault < REPEATED_TURN:
                ways.append((REROLE + TRUNCATED * fault, b"R", i + 1, NEXT[place]))
                if (kept := _kept(codes[i], place)) is not None:
                    ways.append((TRUNCATED * fault, b"K", i + 1, kept))
        ways.sort(key=lambda way: (way[0] + least[4 * way[2] + way[3]], way[1]), reverse=True)
        stack += [(depth + 1, row, to, cost + price, letter) for price, letter, row, to in ways]
    return best[0], best[1].decode()


def _turns(conversations: DataFrame) -> DataFrame:
    """All turns with their code, sorted; the turns of a conversation lie in one partition."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(" "))
    role = F.coalesce(F.col("role").cast("string"), F.lit(" "))
    turns = conversations.select("conv_id", F.col("turn").cast("bigint"), role.alias("role"), text.alias("text")).repartition("conv_id")
    # Equal turns are numbered inside the partition that the conversation is in anyway.
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    fault = (
        F.when(~F.col("text").rlike(f"[^{_SPACE}]"), BLANK_TURN)
        .when(copy > 1, REPEATED_TURN)
        .when(~F.col("text").rlike(rf"[.!?][{_SPACE}]*\z"), TRUNCATED_TURN)
        .otherwise(0)
    )
    initial = F.substring("role", 1, 1)
    known = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(0)
    return turns.withColumn("code", (4 * fault + known).cast("int")).sortWithinPartitions("conv_id", "turn", "role", "text", "code")


def _with_edits(conversations: DataFrame) -> DataFrame:
    """Each conversation's turns numbered from 0, after a row of number -1 with its measurements and edits."""
    kind = conversations.schema["conv_id"].dataType.simpleString()
    measured = "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"
    result = f"conv_id {kind}, at bigint, role string, text string, {measured}"
    turns = _turns(conversations)
    schema = to_arrow_schema(turns.sparkSession.createDataFrame([], result).schema)

    def search(rows: Iterable[tuple]) -> Iterator[tuple]:
        for conversation, turns in groupby(rows, itemgetter(0)):
            codes, first, last, distinct = bytearray(), None, None, 0
            for at, (_, turn, role, text, code) in enumerate(turns):
                codes.append(code)
                if turn is not None and turn != last:
                    first, last, distinct = turn if first is None else first, turn, distinct + 1
                yield conversation, at, role, text, *[None] * 7
            gaps = last - first + 1 - distinct if distinct else 0
            faults = [sum(codes.count(4 * fault + role) for role in range(4)) for fault in (BLANK_TURN, REPEATED_TURN, TRUNCATED_TURN)]
            roles = bytes(code & 3 for code in codes)
            legal = {(SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}
            illegal = sum(pair not in legal for pair in zip(roles, roles[1:]))
            yield conversation, -1, None, None, gaps, *faults, illegal, *cheapest_edits(bytes(codes))

    found = turns.mapInArrow(lambda batches: batches_of(search(rows_of(batches)), schema), result)
    return found.sortWithinPartitions("conv_id", "at")


def _repaired(edits: str, turns: Iterator[tuple]) -> Iterator[tuple[str, str, str]]:
    """Edit, role and text of each turn of the repaired conversation."""
    place = START
    for edit in edits:
        _, _, role, text, *_ = next(turns) if edit != "I" else (None, None, None, "")
        if edit == "D":
            continue
        place = SYSTEM if edit == "K" and role[0] == "s" else NEXT[place]
        yield edit, role if edit == "K" else ROLES[place], text


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """The turns of all repaired conversations: ``conv_id``, ``turn`` (from 0), ``role``, ``text``, ``edit``.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``, a row
    per turn. Turns are taken in order, those without a number first, and
    equal numbers by role and text. A NULL role or text is a blank. Blank
    turns and repeated ones (role and text seen earlier) are deleted. A role
    counts by its first letter. Rows without a conv_id form a conversation.
    Other columns are ignored. An empty table gives an empty one.
    """
    kind = conversations.schema["conv_id"].dataType.simpleString()
    result = f"conv_id {kind}, turn bigint, role string, text string, edit string"
    found = _with_edits(conversations)
    schema = to_arrow_schema(found.sparkSession.createDataFrame([], result).schema)

    def apply(rows: Iterable[tuple]) -> Iterator[tuple]:
        for conversation, turns in groupby(rows, itemgetter(0)):
            edits = next(turns)[-1]
            for turn, (edit, role, text) in enumerate(_repaired(edits, turns)):
                yield conversation, turn, role, text, edit

    return found.mapInArrow(lambda batches: batches_of(apply(rows_of(batches)), schema), result)


def audit_conversations(conversations: DataFrame) -> DataFrame:
    """One row per conversation: what was wrong, what its repair costs, the edits, and a digest of the result.

    ``gaps`` counts the missing numbers between the first and last turn;
    ``blank``, ``duplicate`` and ``truncated`` the turns with each fault, the
    first that applies; ``illegal`` the neighbours whose roles may not follow
    each other. ``audit`` has a letter per edit (see ``cheapest_edits``), and
    ``repaired_sha256`` is the digest of the repaired turns as lines of
    ``role:text``. Odd rows are treated as in ``repair_conversations``.
    """
    kind = conversations.schema["conv_id"].dataType.simpleString()
    measured = "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"
    result = f"conv_id {kind}, {measured}, repaired_sha256 string"
    found = _with_edits(conversations)
    schema = to_arrow_schema(found.sparkSession.createDataFrame([], result).schema)

    def digest(rows: Iterable[tuple]) -> Iterator[tuple]:
        for conversation, turns in groupby(rows, itemgetter(0)):
            _, _, _, _, *measured = next(turns)
            sha, gap = hashlib.sha256(), ""
            for _, role, text in _repaired(measured[-1], turns):
                sha.update(f"{gap}{role}:{text}".encode())
                gap = "\n"
            yield conversation, *measured, sha.hexdigest()

    return found.mapInArrow(lambda batches: batches_of(digest(rows_of(batches)), schema), result)
