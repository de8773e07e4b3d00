"""The conversation trie against a plain recursion, with shards so small that they share many nodes."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from tally.llm import prefix_trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string, path string, n int"


def expected(conversations):
    """(smallest id, depth, parent, members, children, leaves, saved, ids that end here) of every node."""
    found = []

    def visit(members, depth, parent, last):
        below, ends = defaultdict(list), []
        for c in members:
            (below[conversations[c][depth]] if len(conversations[c]) > depth else ends).append(c)
        leaves, saved = int(not below), (len(members) - 1) * len(last)
        for turn, some in below.items():
            more = visit(some, depth + 1, min(members), turn[1])
            leaves, saved = leaves + more[0], saved + more[1]
        text = ",".join(map(str, sorted(ends))).encode()
        found.append((min(members), depth, parent, len(members), len(below), leaves, saved, hashlib.sha256(text).hexdigest() if ends else None))
        return leaves, saved

    if conversations:
        visit(list(conversations), 0, None, "")
    return sorted(found, key=repr)


def nodes(trie):
    rows = trie.nodes.join(prefix_trie.id_digests(trie.ends), "path", "left")
    names = ["conv_id", "depth", "parent_conv_id", *prefix_trie.SUMS, "digest"]
    return sorted((tuple(r) for r in rows.select(*names).collect()), key=repr)


@pytest.fixture(scope="module")
def conversations():
    """Made-up turns: a common start, copies, conversations that go on where others end, one long one and one without turns."""
    rng = np.random.default_rng(2)
    found = {i: [("user", "hello")] * (i % 3 > 0) + [("user" if k % 2 else "bot", f"t{rng.integers(4)}é") for k in range(rng.integers(0, 6))] for i in range(1, 150)}
    found |= {i: [("user", "hello"), ("bot", "hi")] for i in range(200, 240)} | {300: [("user", str(k % 7)) for k in range(400)], 301: []}
    return found


def frame(spark, conversations):
    rows = [(c, k if k else None, role, text or None, "x", 1) for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    return spark.createDataFrame(rows + [(None, 1, "user", "nobody's", "x", 1)], SCHEMA)


def test_equals_plain_recursion(spark, conversations):
    members = spark.createDataFrame([(c,) for c in conversations] + [(301,)], "conv_id bigint")
    got = nodes(prefix_trie.build(frame(spark, conversations).repartition(7), members=members))
    assert got == expected(conversations)


def test_small_shards_give_the_same_nodes(spark, conversations, monkeypatch):
    monkeypatch.setattr(prefix_trie, "SHARD_TURNS", 40)
    some = {c: turns for c, turns in conversations.items() if turns}
    assert nodes(prefix_trie.build(frame(spark, some))) == expected(some)


def test_no_rows_empty_and_repeated_turns(spark):
    assert nodes(prefix_trie.build(frame(spark, {}))) == []
    rows = [(5, 1, None, None, "x", 1), (5, 1, None, None, "x", 1), (4, 1, "", "", "x", 1), (6, 2, "user", "b", "x", 1), (6, None, "user", "a", "x", 1)]
    got = nodes(prefix_trie.build(spark.createDataFrame(rows, SCHEMA)))
    assert got == expected({4: [("", "")], 5: [("", ""), ("", "")], 6: [("user", "a"), ("user", "b")]})


def test_double_array_finds_exactly_its_children():
    rng = np.random.default_rng(8)
    have = set()
    parent, code = np.zeros(300, np.int64), np.zeros(300, np.int64)
    for i in range(300):  # each node hangs below an earlier one, often an early one
        while (edge := (int(rng.integers(0, i + 1) ** 2 // (i + 1)), int(rng.integers(60)))) in have:
            pass
        have.add(edge)
        parent[i], code[i] = edge
    trie = prefix_trie.DoubleArray(parent, code)
    cell = {0: 0}
    for i, (p, c) in enumerate(zip(parent, code)):
        cell[i + 1] = int(trie.child(np.array([cell[int(p)]]), np.array([c]))[0])
    assert len(set(cell.values())) == 301 and min(cell.values()) >= 0
    for node in range(301):
        hits = trie.child(np.full(60, cell[node]), np.arange(60)) >= 0
        assert {(node, int(c)) for c in np.flatnonzero(hits)} == {e for e in have if e[0] == node}
