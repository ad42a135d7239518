"""The tree of conversation beginnings against plain Python, on invented chats made up for these tests."""

from __future__ import annotations

import random
from hashlib import sha256

from storelens.llm import prefix_tree, queries

SCHEMA = "conv_id long, turn int, role string, text string, name string, path int"


def chats(n: int) -> dict[int, list[tuple[int | None, str | None, str | None]]]:
    rng, found = random.Random(3), {}
    for c in range(n):
        if c % 3 == 0:  # copies of one chat
            found[c] = [(0, "user", "hello"), (1, "assistant", "hi"), (2, "user", "bye")]
        elif c % 50 == 1:  # long ones with a common beginning
            found[c] = [(i, "user", f"line {i}" if i < 150 else f"{c} line {i}") for i in range(200)]
        else:
            found[c] = [(i, rng.choice(["user", "assistant"]), rng.choice(["é", "hello", ""])) for i in range(rng.randrange(6))]
    found[n] = [(None, None, "first"), (0, None, None), (7, "", "hello")]
    return found


def expected(told: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for c, turns in told.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    children: dict[tuple, list[tuple]] = {node: [] for node in members}
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (len(members[node]) - 1) * len(node[-1][1].encode() if node else b"")
    ends = {node: ",".join(str(c) for c in sorted(members[node]) if tuple(told[c]) == node) for node in members}
    return {(min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(children[node]),
             leaves[node], saved[node], sha256(ends[node].encode()).hexdigest()) for node in members}


def test_tree_matches_plain_python(spark):
    found = chats(700)
    rows = [(c, *turn, "x", 1) for c, turns in found.items() for turn in turns or [(None, None, None)]] + [(None, 0, "user", "lost", "x", 1)]
    random.Random(1).shuffle(rows)
    told = {c: [(role or "", text or "") for _, role, text in turns] for c, turns in found.items()}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so that the tree has several shards
    try:
        got = {tuple(r) for r in queries.describe_beginnings(spark.createDataFrame(rows, SCHEMA)).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert got == expected(told)


def test_no_conversations_and_only_empty_ones(spark):
    assert queries.describe_beginnings(spark.createDataFrame([], SCHEMA)).count() == 0
    (root,) = queries.describe_beginnings(spark.createDataFrame([(4, None, None, None, "x", 1), (2, None, None, None, "x", 1)], SCHEMA)).collect()
    assert tuple(root) == (2, 0, None, 2, 0, 1, 0, sha256(b"2,4").hexdigest())


def test_mail_that_spills_arrives_complete():
    mail, rng = prefix_tree.Mailbox(most=50), random.Random(5)
    sent = [((-rng.randrange(20), bytes([rng.randrange(9)])), prefix_tree.Totals(i, 1, 1, 1, 0)) for i in range(5000)]
    for address, message in sent:
        mail.send(address, message)
    assert len(mail.runs) > 50
    for address in sorted({a for a, _ in sent}):
        assert sorted(mail.take(address)) == [m for a, m in sent if a == address]
