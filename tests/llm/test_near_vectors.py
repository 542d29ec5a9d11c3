"""Linked vectors against all pairs compared directly."""

from __future__ import annotations

import numpy as np
import pytest

from keelson.llm import near_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, cells string"


def by_hand(rows: list[tuple], cosine: float = 0.93) -> set[tuple]:
    usable = [(i, np.array(v, np.float32).astype(float), lab) for i, v, lab, _ in rows
              if v and lab is not None and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    links: dict[int, set] = {i: set() for i, *_ in rows if i is not None}
    for i, u, a in usable:
        for j, v, b in usable:
            if i < j and a == b and len(u) == len(v) and u @ v / np.linalg.norm(u) / np.linalg.norm(v) >= cosine:
                links[i].add(j)
                links[j].add(i)
    out = set()
    for i in links:
        seen, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        out.add((i, len(links[i]), min(seen), i == min(seen)))
    return out


def families(seed: int, count: int, size: int, spread: float) -> list[list[float]]:
    r = np.random.default_rng(seed)
    return [(c + spread * r.standard_normal(16)).tolist() for c in r.standard_normal((count, 16)) for _ in range(size)]


@pytest.mark.parametrize("block", [2048, 7])
def test_links_equal_all_pairs(spark, stage, monkeypatch, block):
    monkeypatch.setattr(near_vectors, "BLOCK", block)  # few rows a block: cells are cut
    vectors = families(1, 12, 12, 0.15) + families(2, 60, 1, 0)
    rows = [(i, v, i % 3 if i % 5 else 0, "x") for i, v in enumerate(vectors)]
    rows += [(1000 + i, vectors[3], rows[3][2], "x") for i in range(20)]  # copies
    got = near_vectors.similar_vectors(spark.createDataFrame(rows, SCHEMA), "vec_id", "embedding", "label", stage)
    want = by_hand(rows)
    assert sum(w[1] for w in want) > 1000 and {tuple(r) for r in got.collect()} == want


def test_odd_vectors_link_with_nothing(spark, stage):
    one = [1.0, 2.0]
    rows = [(1, None, 1, "x"), (2, [0.0, 0.0], 1, "x"), (3, [0.0, 0.0], 1, "x"), (4, [float("nan"), 1.0], 1, "x"), (5, [None, 1.0], 1, "x"),
            (6, one, None, "x"), (7, one, None, "x"), (8, one, 1, "x"), (9, [2.0, 4.0], 1, "x"), (10, [1.0, 2.0, 0.0], 1, "x"), (11, [], 1, "x"),
            (12, one, 2, "x")]
    df = spark.createDataFrame([*rows, rows[7], (None, one, 1, "x")], SCHEMA)
    got = {tuple(r) for r in near_vectors.similar_vectors(df, "vec_id", "embedding", "label", stage).collect()}
    assert got == by_hand(rows) and (9, 1, 8, False) in got


def test_no_vectors(spark, stage):
    assert near_vectors.similar_vectors(spark.createDataFrame([], SCHEMA), "vec_id", "embedding", "label", stage).count() == 0


def test_tables_meet_as_planned():
    tables = near_vectors.Tables.fitting(50_000, 0.93)
    r = np.random.default_rng(4)
    a = r.standard_normal((4000, 32))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b = r.standard_normal((4000, 32))
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b = 0.93 * a + (1 - 0.93**2) ** 0.5 * b / np.linalg.norm(b, axis=1, keepdims=True)
    met = tables.cells(a) == tables.cells(b)
    assert met.any(axis=1).mean() > 0.995
    assert 50_000 * (tables.cells(a[:2000]) == tables.cells(a[2000:])).mean() < 400
