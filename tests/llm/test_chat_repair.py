"""The cheapest repair against a search over all edits, on invented chats made up for these tests."""

from __future__ import annotations

import random
import re
from hashlib import sha256

from storelens.llm import chat_repair, queries
from storelens.llm.chat_repair import Turn

SCHEMA = "conv_id long, turn int, role string, text string, audit string, said int"
GOOD = re.compile("(s?(ua)+)?")


def brute_force(turns: list[Turn]) -> tuple[int, str]:
    """All ways to keep, change or delete each turn, with up to two new turns at every place."""
    ways = {("", 0, "")}
    for turn in [*turns, None]:
        for _ in range(2):
            ways |= {(roles + new, cost + 2, edits + "I") for roles, cost, edits in ways for new in "ua"}
        if turn:
            more = turn.fault == "truncated"
            kept = turn.fault not in ("blank", "duplicate")
            ways = {(roles, cost + 3, edits + "D") for roles, cost, edits in ways} | {
                (roles + new, cost + 2 * changed + more, edits + "KR"[changed])
                for roles, cost, edits in ways for changed, new in ((0, turn.initial), (1, "u"), (1, "a")) if kept and new}
        ways = {w for w in ways if w[1] <= 3 * len(turns)}
    return min((cost, edits) for roles, cost, edits in ways if GOOD.fullmatch(roles))


def some_turns(rng: random.Random, n: int) -> list[Turn]:
    return [Turn(rng.choice("uuaasx"), rng.choice([None, None, None, "truncated", "blank", "duplicate"])) for _ in range(n)]


def test_edits_are_the_cheapest_and_first_in_the_alphabet():
    rng = random.Random(2)
    for n in [0, 1, 1, 2, 2, 3, 3, 3, 4, 4] * 12:
        turns = some_turns(rng, n)
        assert chat_repair.cheapest_edits(turns) == brute_force(turns), turns


def test_long_conversations_give_the_same_in_stretches(monkeypatch):
    rng = random.Random(3)
    for n in (5, 40, 120):
        turns = some_turns(rng, n)
        whole = chat_repair.cheapest_edits(turns)
        monkeypatch.setattr(chat_repair, "STRETCH", 7)
        assert chat_repair.cheapest_edits(turns) == whole
        monkeypatch.undo()


def test_repaired_conversations(spark):
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"),  # nothing to repair
            (2, 0, "system", "Be kind."), (2, 2, "user", "Why?"), (2, 2, "user", "Why?"), (2, 5, "user", "It stops in the"),
            (3, None, None, None),  # a conversation without turns
            (4, None, "user", " \t"), (4, None, None, "A."), (4, 7, "assistant", "B. \n"),
            (None, 1, "user", "lost")]
    got = {r["conv_id"]: tuple(r)[1:] for r in queries.repair_conversations(spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)).collect()}

    def told(*turns: str) -> str:
        return sha256("\n".join(turns).encode()).hexdigest()

    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KK", told("user:Hi.", "assistant:Hello!")),
        2: (3, 0, 1, 1, 2, 6, "KKDR", told("system:Be kind.", "user:Why?", "assistant:It stops in the")),
        3: (0, 0, 0, 0, 0, 0, "", told()),
        4: (0, 1, 0, 0, 1, 5, "RDK", told("user:A.", "assistant:B. \n"))}
    assert queries.repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
