"""Repair of damaged conversations by the cheapest edits.

A conversation should read: perhaps a system turn, then user and assistant in
turns.  Its rows are repaired by keeping, deleting or re-labelling turns and by
inserting empty ones.  The cheapest repair is found as a lightest derivation, by
Knuth's generalisation of Dijkstra's algorithm: an item says that the first
rows are repaired and which role came last; an item and an edit of the next row
together derive the item after it.  A derivation weighs (cost, edits), and as
both only grow, an item is final once it leaves the agenda.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from healthlens.llm.ordered import stream_groups
from healthlens.llm.text import free_name

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
#: What a turn that breaks off costs when it stays.
UNFINISHED = 5
#: Which role may follow the last one, by initials.  A conversation may end
#: before its first turn or after an assistant.
START = ""
FOLLOWS = {START: ("s", "u"), "s": ("u",), "u": ("a",), "a": ("u",)}
MAY_END = (START, "a")
ROLES = {"u": "user", "a": "assistant"}
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
#: Rows repaired by one search.  Longer conversations are taken in such blocks,
#: each starting from the lightest derivations that the one before ended with.
BLOCK = 32
SPACE = r"\x20\x09-\x0D"
COUNTS = ["gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost"]


def _edits(row: tuple[str, str | None], last: str) -> Iterator[tuple[int, str, str]]:
    """(cost, edit, last role) of each edit of a row (initial, fault) after the role `last`."""
    initial, fault = row
    yield COSTS[DELETE], DELETE, last
    if fault in (BLANK, DUPLICATE):
        return
    extra = UNFINISHED if fault == TRUNCATED else 0
    for role in FOLLOWS[last]:
        if role == initial:
            yield COSTS[KEEP] + extra, KEEP, role
        elif role in ROLES:
            yield COSTS[REROLE] + extra, REROLE, role


@lru_cache(maxsize=1 << 16)
def lightest_repairs(rows: tuple, starts: tuple, ends: bool) -> list[tuple]:
    """The lightest derivations over a block of rows, from `starts`, a tuple of
    (cost, last role) in the order of their edits so far.

    Returns (cost, number of the start, edits, last role), lightest first: the goal
    alone if the conversation `ends` here, else one for each role that can come last.
    Insertions after the last row belong to the next block.
    """
    agenda = [((cost, i, ""), 0, last) for i, (cost, last) in enumerate(starts)]
    agenda.sort()
    final, found = set(), []
    while agenda:
        weight, done, last = heappop(agenda)
        if (done, last) in final:
            continue
        final.add((done, last))
        cost, start, edits = weight
        if done == len(rows):
            if not ends:
                found.append((*weight, last))
                continue
            if last in MAY_END:
                return [(*weight, last)]
        else:
            for more, edit, role in _edits(rows[done], last):
                heappush(agenda, ((cost + more, start, edits + edit), done + 1, role))
        for role in FOLLOWS[last]:
            if role in ROLES:
                heappush(agenda, ((cost + COSTS[INSERT], start, edits + INSERT), done, role))
    return found


def cheapest_repair(rows: list[tuple[str, str | None]]) -> tuple[int, str]:
    """Cost and edits of the cheapest repair of rows (initial of the role, fault);
    of equally cheap ones that whose edits come first in the alphabet."""
    heads = [(0, "", START)]
    for at in range(0, max(1, len(rows)), BLOCK):
        # All edits so far end with that of a row, so none is the beginning of another.
        heads.sort(key=lambda h: h[1])
        least = min(h[0] for h in heads)
        starts = tuple((cost - least, last) for cost, _, last in heads)
        block = lightest_repairs(tuple(rows[at : at + BLOCK]), starts, at + BLOCK >= len(rows))
        heads = [(cost + least, heads[start][1] + edits, last) for cost, start, edits, last in block]
    return heads[0][:2]


def _text(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(" ")).alias(name)


def _examined(turns: DataFrame) -> DataFrame:
    """Adds each row's first fault and its role's initial."""
    text, again = F.col("text"), free_name(turns, "again")
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    # Spread by conversation already, so that the window and the later sort need no other shuffle.
    rows = turns.repartition("conv_id").withColumn(again, F.row_number().over(same) > 1)
    fault = (
        F.when(~text.rlike(f"[^{SPACE}]"), BLANK)
        .when(F.col(again), DUPLICATE)
        .when(~text.rlike(rf"[.!?][{SPACE}]*\z"), TRUNCATED)
    )
    return rows.select("conv_id", "turn", "role", "text", F.substring("role", 1, 1).alias("initial"), fault.alias("fault"))


def _plans(rows: Iterator[tuple]) -> Iterator[tuple]:
    for conversation, group in groupby(rows, key=lambda r: r[0]):
        faults, seen, least, most, distinct, illegal = dict.fromkeys([BLANK, DUPLICATE, TRUNCATED], 0), [], None, None, 0, 0
        for _, turn, initial, fault in group:
            if turn is not None and turn != most:
                least, most, distinct = turn if least is None else least, turn, distinct + 1
            if seen and seen[-1][0] + initial not in ("su", "ua", "au"):
                illegal += 1
            if fault:
                faults[fault] += 1
            seen.append((initial, fault))
        cost, edits = cheapest_repair(seen)
        gaps = most - least + 1 - distinct if distinct else 0
        yield conversation, gaps, *faults.values(), illegal, cost, edits


def plan_repairs(turns: DataFrame) -> DataFrame:
    """One row per conversation: what is wrong with it and its cheapest repair.

    `turns` has conv_id, turn, role and text; other columns are left out.  Rows are
    taken by turn (null first), role and text.  A null role or text is one space.
    Returns conv_id, gaps (turn numbers missing between the first and the last),
    the rows whose first fault is blank, duplicate (an earlier row has its role and
    text) or truncated (no full stop, question or exclamation mark at the end),
    illegal (neighbours that may not follow each other), the repair's cost and its
    edits in order: K keep, R re-label, D delete, I insert.  Rows with a null
    conv_id are one conversation.  An empty table gives no rows.

    Only the texts' faults reach the search, so a conversation of any length takes
    little memory.
    """
    rows = _examined(turns.select("conv_id", F.col("turn").cast("long"), _text("role"), _text("text")))
    fields = [T.StructField("conv_id", turns.schema["conv_id"].dataType), *[T.StructField(c, T.LongType()) for c in COUNTS], T.StructField("edits", T.StringType())]
    return stream_groups(rows, "conv_id", ["turn", "role", "text"], ["conv_id", "turn", "initial", "fault"], _plans, T.StructType(fields))


def _planned_turns(turns: DataFrame) -> tuple[DataFrame, list[str], list[str]]:
    """Turns and plans in one table, a conversation's plan first, with its order and columns."""
    plans = plan_repairs(turns).select("*", F.lit(0).alias("after"))
    rows = turns.select("conv_id", F.col("turn").cast("long"), _text("role"), _text("text"), F.lit(1).alias("after"))
    return plans.unionByName(rows, allowMissingColumns=True), ["after", "turn", "role", "text"], ["conv_id", *COUNTS, "edits", "role", "text"]


def _applied(edits: str, rows: Iterator[tuple]) -> Iterator[tuple[str, str, str]]:
    """(edit, role, text) of the turns that the edits leave."""
    last = START
    for edit in edits:
        role, text = next(rows)[-2:] if edit != INSERT else ("", "")
        if edit == DELETE:
            continue
        if edit != KEEP:
            role = ROLES[next(r for r in FOLLOWS[last] if r in ROLES)]
        last = role[:1]
        yield edit, role, text


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The repaired turns: conv_id, position, edit, role and text.

    Input, odd values and edits are as in `plan_repairs`.  Conversations that lose
    all their turns have no row.
    """

    def repaired(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conversation, group in groupby(rows, key=lambda r: r[0]):
            for position, turn in enumerate(_applied(next(group)[-3], group)):
                yield conversation, position, *turn

    fields = [T.StructField("conv_id", turns.schema["conv_id"].dataType), T.StructField("position", T.LongType())]
    fields += [T.StructField(c, T.StringType()) for c in ("edit", "role", "text")]
    joined, order, columns = _planned_turns(turns)
    return stream_groups(joined, "conv_id", order, columns, repaired, T.StructType(fields))


def repair_digests(turns: DataFrame) -> DataFrame:
    """The plans of `plan_repairs`, each with the SHA-256 of the repaired turns:
    their `role:text`, joined by line feeds."""

    def digested(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, group in groupby(rows, key=lambda r: r[0]):
            plan = next(group)[:-2]
            digest, between = hashlib.sha256(), ""
            for _, role, text in _applied(plan[-1], group):
                digest.update(f"{between}{role}:{text}".encode())
                between = "\n"
            yield *plan, digest.hexdigest()

    joined, order, columns = _planned_turns(turns)
    fields = [f for f in joined.schema if f.name in columns[:-2]] + [T.StructField("repaired_sha256", T.StringType())]
    return stream_groups(joined, "conv_id", order, columns, digested, T.StructType(fields))
