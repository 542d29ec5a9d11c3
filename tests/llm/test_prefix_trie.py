"""The conversation trie against a plain dictionary of all beginnings.  The chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from keelson.llm import prefix_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string, node string"  # the last one clashes with a working column


def by_hand(rows: list[tuple], everyone: list[int] = ()) -> set[tuple]:
    turns: dict[int, list] = {c: [] for c in everyone}
    for c, turn, role, text, *_ in rows:
        if c is not None:
            turns.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    whole = {c: tuple(t[2:] for t in sorted(ts)) for c, ts in turns.items()}
    nodes: dict[tuple, list] = {}
    for c, ts in whole.items():
        for d in range(len(ts) + 1):
            nodes.setdefault(ts[:d], []).append(c)
    out = set()
    for path, members in nodes.items():
        below = [p for p in nodes if p[: len(path)] == path]
        leaf = lambda p: not any(len(q) == len(p) + 1 and q[: len(p)] == p for q in nodes)
        words = lambda p: len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) if p else 0
        ends = ",".join(str(c) for c in sorted(members) if whole[c] == path)
        out.add((min(members), len(path), min(nodes[path[:-1]]) if path else None, len(members),
                 sum(len(p) == len(path) + 1 for p in below), sum(map(leaf, below)), sum((len(nodes[p]) - 1) * words(p) for p in below),
                 hashlib.sha256(ends.encode()).hexdigest()))
    return out


def check(spark, stage, rows, everyone=()):
    given = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    ids = spark.createDataFrame([(c,) for c in everyone], "conv_id long") if everyone else None
    got = [tuple(r) for r in trie.prefix_trie(given, stage, ids).collect()]
    want = by_hand(rows, everyone)
    assert len(got) == len(want) and set(got) == want


@pytest.mark.parametrize("task_turns", [25, 10**6])
def test_trie_equals_all_beginnings(spark, stage, monkeypatch, task_turns):
    monkeypatch.setattr(trie, "TASK_TURNS", task_turns)  # few turns a task: many nodes lie on borders
    r = random.Random(3)
    rows = [(c, t, r.choice(["user", "bot", None]), r.choice(["a b", "a", "", None, "c  d\te"]) if t else "hello there")
            for c in range(60) for t in range(r.randrange(1, 6))]
    rows += [(c, t, "user", f"same {t}") for c in range(100, 130) for t in range(3)]  # copies over several tasks
    check(spark, stage, rows, everyone=[*range(60), *range(100, 130), 200, 7])


def test_odd_conversations(spark, stage):
    rows = [(1, None, "user", "first"), (1, 5, "user", "last"), (1, 5, "user", "last"), (2, None, "user", "first"), (None, 1, "user", "x"),
            (3, 1, "us", "era"), (4, 1, "user", "a"), (5, 1, "", "usera"), (6, 1, None, None)]
    check(spark, stage, rows)


def test_wide_nodes_and_long_conversations(spark, stage):
    rows = [(c, 0, "user", f"turn {c}") for c in range(600)] + [(c, t, "bot", f"{t}") for c in (700, 701) for t in range(1200 + c)]
    got = trie.prefix_trie(spark.createDataFrame(rows, SCHEMA.rsplit(",", 1)[0]), stage)
    root = got.where("depth = 0").first()
    assert (root["n_convs"], root["n_children"], root["n_leaves"]) == (602, 601, 601)
    assert got.agg({"depth": "max"}).first()[0] == 1901 and got.count() == 1 + 600 + 1901


def test_no_conversations(spark, stage):
    assert trie.prefix_trie(spark.createDataFrame([], SCHEMA), stage).count() == 0


def test_tree_nodes_grow(spark):
    keys = sorted({bytes([a, b]) for a in range(0, 256, 2) for b in range(a % 60)})
    root = trie.build_tree(keys)
    rooms = set()

    def walk(node, before):
        rooms.add(node.room)
        for row in node.ends:
            yield before
        for byte, kid in node.branches():
            yield from walk(kid, before + bytes([byte]) + kid.path)

    assert list(walk(root, b"")) == keys and rooms == {4, 16, 48, 256}
