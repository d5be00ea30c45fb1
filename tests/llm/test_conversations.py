"""The conversation trie against a trie built in memory.  All turns are made up for the tests."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict
from hashlib import sha256

import pytest

from reefscore.llm.conversations import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string"


def expected(rows: list[tuple], rebranch: bool) -> set[tuple]:
    turns = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, (role or "").encode(), (text or "").encode()))
    own = {conv: [t[2:] for t in sorted(found)] for conv, found in turns.items()}
    if rebranch:
        taken = {conv: zlib.crc32(str(conv).encode()) % 9 for conv in own}
        own = {conv: own.get(conv - conv % 5, [])[: taken[conv]] + found[taken[conv] :] for conv, found in own.items()}
    members = defaultdict(list)
    for conv, found in own.items():
        for depth in range(len(found) + 1):
            members[tuple(found[:depth])].append(conv)
    nodes = set()
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        leaves = [n for n in below if not any(m[:-1] == n for m in below if m)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        ends = ",".join(map(str, sorted(c for c in convs if len(own[c]) == len(node))))
        parent = min(members[node[:-1]]) if node else None
        children = sum(len(n) == len(node) + 1 for n in below)
        nodes.add((min(convs), len(node), parent, len(convs), children, len(leaves), saved, sha256(ends.encode()).hexdigest()))
    return nodes


@pytest.fixture(scope="module")
def talks() -> list[tuple]:
    rng = random.Random(12)
    rows = [(c, t, rng.choice(["user", "bot"]), rng.choice(["a", "bé", "ccc"]), "x") for c in range(60) for t in range(rng.choice([1, 3, 9, 20]))]
    long = [(c, t, "user", f"{t}" if t < 30 else f"{t} {c % 2}", "x") for c in range(70, 75) for t in range(40)]
    odd = [(80, None, None, None, "x"), (80, None, "user", "b", "x"), (80, 0, "", "", "x"), (80, 0, "", "", "x"), (None, 0, "user", "a", "x")]
    return rows + long + odd


@pytest.mark.parametrize("rebranch", [False, True])
def test_trie(spark, talks, rebranch):
    table = spark.createDataFrame(talks, SCHEMA).repartition(5)
    found = [tuple(r) for r in prefix_trie(table, rebranch).collect()]
    want = expected(talks, rebranch)
    assert len(found) == len(want) and set(found) == want
    assert prefix_trie(table.where("false"), rebranch).count() == 0
