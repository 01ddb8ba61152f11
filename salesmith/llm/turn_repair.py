"""Repairing the order of turns in damaged conversations at the least cost.

A sound conversation has an optional system turn, then user and assistant in
turn, the assistant last. Faulty turns are named (blank, duplicate, truncated),
and the cheapest edits that make the conversation sound are found by depth-first
branch and bound:

* An explicit stack holds the openings still to be tried, the most promising on top.
* A lower bound for every suffix of turns prunes openings that can't beat the
  incumbent, the cheapest whole repair so far.
* Each node (turns read, role said last) remembers the cheapest opening that led
  to it, and drops worse ones.

The search ends when the stack is empty, so its answer is proved to be the best.
Only role initials and digests of the turns reach Python; texts stay where they are.
"""

from __future__ import annotations

from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REROLE_COST = 3
DELETE_COST = 4
INSERT_COST = 3
TRUNCATED_COST = 3

NAMES = {"u": "user", "a": "assistant"}
# What may follow each role; "" stands for the beginning.
FOLLOWING = {"": "su", "s": "u", "u": "a", "a": "u"}
LEGAL_PAIRS = ("su", "ua", "au")

_FOUND = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
          "audit string, places array<int>, roles array<string>")


class Turn(NamedTuple):
    """What the search needs to know of a turn."""

    initial: str
    fault: str | None = None


class _Edit(NamedTuple):
    """The last edit of an opening; ``before`` leads to the others."""

    letter: str
    role: str
    length: int
    before: _Edit | None


def _comes_first(one: _Edit | None, other: _Edit | None) -> bool:
    """Whether the letters of one opening sort before those of another."""
    short, long = (o.length if o else 0 for o in (one, other))
    shorter = short < long
    while short > long:
        one, short = one.before, short - 1
    while long > short:
        other, long = other.before, long - 1
    verdict = shorter
    while one is not other:
        if one.letter != other.letter:
            verdict = one.letter < other.letter
        one, other = one.before, other.before
    return verdict


def _moves(turn: Turn | None, last: str) -> list[tuple[str, int, str]]:
    """The edits possible before or at a turn: letter, cost, and the role said last after it."""
    due = FOLLOWING[last][-1]
    found = [("I", INSERT_COST, due)]
    if turn:
        found.append(("D", DELETE_COST, last))
        if turn.fault not in ("blank", "duplicate"):
            kept = TRUNCATED_COST if turn.fault else 0
            found.append(("R", kept + REROLE_COST, due))
            if turn.initial and turn.initial in FOLLOWING[last]:
                found.append(("K", kept, turn.initial))
    return found


def _suffix_bounds(turns: list[Turn]) -> list[dict[str, int]]:
    """What the turns from each position on cost at least, for each role said last.

    Only costs count here, not which of several equally cheap edits comes first.
    """
    bounds = [{"": 0, "s": 2 * INSERT_COST, "u": INSERT_COST, "a": 0}]
    for turn in reversed(turns):
        after = bounds[-1]
        least = {last: min(cost + after[to] for letter, cost, to in _moves(turn, last)
                           if letter != "I") for last in FOLLOWING}
        for last in ("a", "u", "s", "", "a"):  # an insertion leads to a role seen before
            least[last] = min(least[last], INSERT_COST + least[FOLLOWING[last][-1]])
        bounds.append(least)
    return bounds[::-1]


def cheapest_repair(turns: list[Turn]) -> tuple[int, str, list[tuple[int | None, str | None]]]:
    """The cheapest edits that make the turns sound.

    Edits: K keeps a turn, R gives it the role ``user`` or ``assistant``, D
    deletes it (as blank and duplicate turns must be), I inserts an empty turn.
    Of equally cheap repairs the one whose letters sort first is taken. Returns
    the cost, the letters, and the repaired turns as (position, new role): no
    position for an inserted turn, no role for one that keeps its own.
    """
    bounds = _suffix_bounds(turns)
    best: tuple[int, _Edit | None] | None = None
    reached: dict[tuple[int, str], tuple[int, _Edit | None]] = {}
    stack: list[tuple[int, str, int, _Edit | None]] = [(0, "", 0, None)]
    while stack:
        at, last, cost, edits = stack.pop()
        if best and cost + bounds[at][last] > best[0]:
            continue
        node = reached.get((at, last))
        if node and (cost > node[0] or (cost == node[0] and not _comes_first(edits, node[1]))):
            continue
        reached[at, last] = cost, edits
        if at == len(turns) and last in ("", "a"):
            if not best or cost < best[0] or _comes_first(edits, best[1]):
                best = cost, edits
        length = edits.length + 1 if edits else 1
        moves = [(cost + more, letter, at + (letter != "I"), role)
                 for letter, more, role in _moves(turns[at] if at < len(turns) else None, last)]
        for total, letter, to, role in sorted(
                moves, key=lambda m: (m[0] + bounds[m[2]][m[3]], m[1]), reverse=True):
            stack.append((to, role, total, _Edit(letter, role, length, edits)))

    cost, edits = best
    done = []
    while edits:
        done.append(edits)
        edits = edits.before
    repaired, at = [], 0
    for edit in reversed(done):
        if edit.letter in "KR":
            repaired.append((at, NAMES[edit.role] if edit.letter == "R" else None))
        elif edit.letter == "I":
            repaired.append((None, NAMES[edit.role]))
        at += edit.letter != "I"
    return cost, "".join(e.letter for e in reversed(done)), repaired


def _repair(numbers, initials, faults, digests) -> tuple:
    """One conversation: its faults, and its cheapest repair."""
    seen: set[str] = set()
    turns = []
    for initial, fault, digest in zip(initials, faults, digests):
        if fault != "blank" and digest in seen:
            fault = "duplicate"
        seen.add(digest)
        turns.append(Turn(initial, fault or None))
    known = {int(n) for n in numbers if not pd.isna(n)}
    gaps = max(known) - min(known) + 1 - len(known) if known else 0
    count = [sum(t.fault == kind for t in turns) for kind in ("blank", "duplicate", "truncated")]
    illegal = sum(a.initial + b.initial not in LEGAL_PAIRS for a, b in zip(turns, turns[1:]))
    cost, audit, repaired = cheapest_repair(turns)
    return (gaps, *count, illegal, cost, audit,
            [None if at is None else at + 1 for at, _ in repaired], [role for _, role in repaired])


def _repairs(*columns: Column | str) -> Column:
    """:func:`_repair` of arrays of turn numbers, role initials, faults and digests."""

    @F.pandas_udf(_FOUND)
    def of(numbers: pd.Series, initials: pd.Series, faults: pd.Series, digests: pd.Series
           ) -> pd.DataFrame:
        names = [part.split()[0] for part in _FOUND.split(", ")]
        return pd.DataFrame([_repair(*c) for c in zip(numbers, initials, faults, digests)],
                            columns=names)

    return of(*columns)


def _fault(text: Column) -> Column:
    """``blank``, ``truncated`` (no closing mark) or empty."""
    said = F.regexp_replace(text, r"[\x20\x09-\x0D]+\z", "")
    return (F.when(said == "", "blank").when(~F.substring(said, -1, 1).isin(".", "!", "?"), "truncated")
            .otherwise(""))


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None,
                         key: str = "conv_id") -> DataFrame:
    """The cheapest sound form of every conversation, and the faults it had.

    ``turns`` has ``key``, ``turn``, ``role`` and ``text``; other columns are
    ignored. Turns follow their number, unnumbered ones first, equal numbers by
    role and text. A NULL role or text counts as one space, which makes the turn
    blank or gives it no valid role. ``conversations`` may name more keys, whose
    conversations have no turns left; turns without a key form one conversation.

    Returns ``key``, the counts ``gaps`` (missing numbers), ``blank``,
    ``duplicate``, ``truncated`` (each turn's first fault) and ``illegal``
    (neighbours that can't follow each other), ``cost``, ``audit`` (the letters
    of :func:`cheapest_repair`) and ``repaired``, an array of ``role`` and
    ``text``. A conversation is one row, so its turns meet in one task.
    """
    space = F.lit(" ")
    said = turns.select(F.col(key).alias("_key"), F.struct(
        F.col("turn").cast("long").alias("turn"), F.coalesce("role", space).alias("role"),
        F.coalesce("text", space).alias("text")).alias("t"))
    grouped = said.groupBy("_key").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    if conversations is not None:
        keys = conversations.select(F.col(key).alias("_any")).distinct()
        grouped = keys.join(grouped, F.col("_any").eqNullSafe(F.col("_key")), "left").select(
            F.col("_any").alias("_key"),
            F.coalesce("turns", F.array().cast(grouped.schema["turns"].dataType)).alias("turns"))
    marked = grouped.withColumn("r", _repairs(
        "turns.turn", F.transform("turns", lambda t: F.substring(t["role"], 1, 1)),
        F.transform("turns", lambda t: _fault(t["text"])),
        F.transform("turns", lambda t: F.sha2(F.concat_ws("\n", t["role"], t["text"]), 256))))
    repaired = F.transform(F.arrays_zip("r.places", "r.roles"), lambda e: F.struct(
        F.coalesce(e["roles"], F.get("turns.role", e["places"] - 1)).alias("role"),
        F.coalesce(F.get("turns.text", e["places"] - 1), F.lit("")).alias("text")))
    return marked.select(F.col("_key").alias(key), "r.gaps", "r.blank", "r.duplicate", "r.truncated",
                         "r.illegal", "r.cost", "r.audit", repaired.alias("repaired"))
