"""The prefix trie against one built in memory, also with a sketch so small that it proves little."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from akindo.llm.prefix_trie import prefix_nodes

SCHEMA = "conv_id long, turn int, role string, text string, depth int, key string"


def plain_nodes(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    out = []
    for node, convs in members.items():
        below = [p for p in members if p[: len(node)] == node]
        children = [p for p in below if len(p) == len(node) + 1]
        leaves = [p for p in below if not any(q != p and q[: len(p)] == p for q in below)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        out.append((min(convs), len(node), parent, len(convs), len(children), len(leaves), saved, sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("cells", [32768, 4])
def test_against_a_plain_trie(spark, cells):
    # Made-up turns: few different ones, so that many conversations begin alike.
    rng = random.Random(4)
    conversations = {c: [(rng.choice(["user", ""]), rng.choice(["", "hé", "a", "longer text"])) for _ in range(rng.randint(1, 5))] for c in range(-3, 90)}
    conversations |= {c: [("user", "same"), ("assistant", "chat")] for c in range(200, 260)}
    conversations[300] = [("user", f"turn {i}") for i in range(200)]
    rows = [(c, None if i == 0 else i, r or None, t or None, 1, "k") for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "of no conversation", 1, "k")], SCHEMA)
    conversations[500] = conversations[7777] = []
    ids = spark.createDataFrame([(500,), (7777,), (500,), (0,), (None,)], "conv_id int")
    got = [tuple(r) for r in prefix_nodes(turns, ids, cells).collect()]
    assert sorted(got, key=repr) == sorted(plain_nodes(conversations), key=repr)


def test_repeated_turns_and_no_turns(spark):
    rows = [(1, 1, "user", "x", 0, ""), (1, 1, "user", "x", 0, ""), (2, 5, "user", "x", 0, "")]
    got = {(r.conv_id, r.depth): (r.n_convs, r.saved_tokens) for r in prefix_nodes(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {(1, 0): (2, 1), (1, 1): (2, 1), (1, 2): (1, 0)}
    assert prefix_nodes(spark.createDataFrame([], SCHEMA)).count() == 0
