"""Repair of conversations: the cheapest edits after which user and assistant take turns.

A good conversation is empty, or has turns of user and assistant in pairs, after at most one system turn. Each turn
can be kept, given another role or deleted, and empty turns can be inserted. The edits are found by Knuth's
generalisation of Dijkstra's algorithm. An item says that a stretch of turns leads from one state to another, and
its weight is the pair of cost and edits. Rules deduce items from lighter ones. The lightest item on the agenda
is final, and the search ends with the goal.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.texts import prepare_session

#: By state, the initials of roles that may follow and the state after each. A conversation may end in ENDS.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
ENDS = (START, ASSISTANT)
#: What each edit costs; a truncated turn that is not deleted costs one more.
KEEP, REROLE, DELETE, INSERT = ("K", 0), ("R", 2), ("D", 3), ("I", 2)
TRUNCATED = 1
#: Roles that a turn can get, by initial.
ROLES = {"u": "user", "a": "assistant"}
#: Turns that one search covers. Longer conversations are put together from such stretches.
STRETCH = 128

WHITE = " \t\n\v\f\r"
PAIRS = {"su", "ua", "au"}


class Turn(NamedTuple):
    """What the search needs to know of a turn: the initial of its role, and its fault."""

    initial: str
    fault: str | None

    def edits(self, state: int) -> Iterator[tuple[str, int, int]]:
        """(edit, cost, next state) for each way to treat the turn in this state."""
        yield *DELETE, state
        if self.fault not in ("blank", "duplicate"):
            more = TRUNCATED if self.fault == "truncated" else 0
            for initial, after in NEXT[state].items():
                if initial == self.initial:
                    yield KEEP[0], KEEP[1] + more, after
                if initial in ROLES:
                    yield REROLE[0], REROLE[1] + more, after


def lightest(turns: list[Turn], state: int) -> dict[int, tuple[int, str]]:
    """The lightest (cost, edits) that lead over the turns, by the state they lead to.

    Of equally costly edits, those first in the alphabet are lighter. The agenda orders equal costs by place first, so
    that a free edit never leads back to a place already left. No edits over the same turns at the same cost begin
    with one another, so a lighter beginning stays lighter whatever follows.
    """
    agenda, final = [(0, 0, "", state)], {}
    while agenda:
        cost, at, edits, state = heapq.heappop(agenda)
        if (at, state) in final:
            continue
        final[at, state] = cost, edits
        steps = [(at, *INSERT, after) for initial, after in NEXT[state].items() if initial in ROLES]
        if at < len(turns):
            steps += [(at + 1, *edit) for edit in turns[at].edits(state)]
        for place, edit, more, after in steps:
            if (place, after) not in final:
                heapq.heappush(agenda, (cost + more, place, edits + edit, after))
    return {s: weight for (at, s), weight in final.items() if at == len(turns)}


def cheapest_edits(turns: list[Turn]) -> tuple[int, str]:
    """The cost and the edits of the lightest repair."""
    items = {START: (0, "")}
    for at in range(0, len(turns), STRETCH):
        # Two items make one: the way so far, and a way over the next stretch from where that ends.
        ways = [((cost + more, edits + rest), after) for state, (cost, edits) in items.items()
                for after, (more, rest) in lightest(turns[at : at + STRETCH], state).items()]
        items = {after: min(weight for weight, to in ways if to == after) for _, after in ways}
    return min(items[state] for state in ENDS if state in items)


def apply(roles: list[str], texts: list[str], edits: str) -> list[tuple[str, str]]:
    """The repaired turns. Which role a changed or new turn gets follows from its place."""
    left = len(edits) - edits.count("D")
    turns, found = iter(zip(roles, texts, strict=True)), []
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(turns)
        if edit != "D":
            due = "user" if (left - len(found)) % 2 == 0 else "assistant"
            found.append((role if edit == "K" else due, text))
    return found


def faults(roles: list[str], texts: list[str]) -> list[str | None]:
    """The first fault of each turn: blank, duplicate (same role and text as an earlier turn), truncated or none."""
    seen, found = set(), []
    for said in zip(roles, texts, strict=True):
        end = said[1].rstrip(WHITE)[-1:]
        found.append("blank" if not end else "duplicate" if said in seen else None if end in ".!?" else "truncated")
        seen.add(said)
    return found


def repair(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row for each conversation, with its faults, the cheapest edits and the repaired turns.

    Columns: the key; ``gaps`` (numbers missing between the smallest and the largest turn number); ``blank``, ``duplicate``
    and ``truncated`` (turns by their first fault); ``illegal`` (neighbours whose roles must not follow one another);
    ``cost``; ``audit`` (initials of the edits Keep, Rerole, Delete and Insert, in order); ``repaired`` (array of role and text).

    Turns are in ascending order, null first; turns with equal numbers are ordered by role and text. Null roles and
    texts count as empty. A row without number, role and text stands for a conversation, but for no turn
    of it. Rows without a key are left out. A conversation is repaired as a whole, so it must fit into one row.
    """
    prepare_session(turns.sparkSession)
    there = F.col(turn).isNotNull() | F.col(role).isNotNull() | F.col(text).isNotNull()
    said = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((role, "role"), (text, "text"))]
    rows = turns.where(F.col(key).isNotNull()).select(F.col(key), F.when(there, F.struct(F.col(turn).cast("long").alias("turn"), *said)).alias("said"))
    whole = rows.groupBy(key).agg(F.sort_array(F.collect_list("said")).alias("said"))

    @F.pandas_udf("blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired array<struct<role:string,text:string>>")
    def repaired(all_roles: pd.Series, all_texts: pd.Series) -> pd.DataFrame:
        found = []
        for roles, texts in zip(map(list, all_roles), map(list, all_texts), strict=True):
            wrong = faults(roles, texts)
            initials = [r[:1] for r in roles]
            illegal = sum(a + b not in PAIRS for a, b in zip(initials, initials[1:]))
            cost, audit = cheapest_edits([Turn(i, w) for i, w in zip(initials, wrong, strict=True)])
            now = [{"role": r, "text": t} for r, t in apply(roles, texts, audit)]
            found.append((*map(wrong.count, ("blank", "duplicate", "truncated")), illegal, cost, audit, now))
        return pd.DataFrame(found, columns=["blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired"])

    numbers = F.array_compact("said.turn")
    gaps = F.coalesce(F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(F.array_distinct(numbers)), F.lit(0)).cast("long")
    return whole.select(key, gaps.alias("gaps"), repaired("said.role", "said.text").alias("found")).select(key, "gaps", "found.*")
