"""Vector searches against all products."""

from __future__ import annotations

import numpy as np
import pytest

from keelson.llm import ann, exact_topk, vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.fixture(scope="module")
def table(spark):
    r = np.random.default_rng(1)
    centres = r.standard_normal((12, 20))
    data = [(i, (centres[i % 12] + 0.5 * r.standard_normal(20)).astype("f4").tolist(), None) for i in range(600)]
    data += [(600 + i, data[0][1], 1) for i in range(30)]  # copies: ties
    odd = [(700, None, 1), (701, [], 1), (702, [float("nan")] * 20, 1), (703, [None] * 20, 1), (704, [0.0] * 20, 1), (705, [1.0], 1),
           (None, data[0][1], 1), (3, data[3][1], 1)]
    return spark.createDataFrame(data + odd, SCHEMA), data


def expected(ids, scores, own, k):
    return [(int(ids[j]), scores[j]) for j in np.lexsort((ids, -scores)) if ids[j] != own][:k]


def test_exact(table, monkeypatch):
    monkeypatch.setattr(vectors, "BASE_ROWS", 100)
    monkeypatch.setattr(vectors, "QUERY_ROWS", 20)
    df, data = table
    data = data + [(704, [0.0] * 20, 1)]
    ids, whole = np.array([d[0] for d in data]), np.floor(256 * np.array([d[1] for d in data], "f4").astype("f8")).astype("i8")
    index = exact_topk.build_table(df, "vec_id", "embedding").cache()
    got = exact_topk.top_k(index, index.where("id % 20 = 0"), 5).orderBy("query_id", "rank").collect()
    want = [(int(q), n + 1, *hit) for q in ids[ids % 20 == 0] for n, hit in enumerate(expected(ids, whole @ whole[ids == q][0], q, 5))]
    assert [tuple(r) for r in got] == sorted(want)


def test_approximate(table, monkeypatch):
    monkeypatch.setattr(vectors, "BASE_ROWS", 150)
    df, data = table
    ids, whole = np.array([d[0] for d in data]), np.array([d[1] for d in data], "f4").astype("f8")
    index = ann.build_index(df, "vec_id", "embedding").cache()
    assert index.count() == len(data)
    got: dict = {}
    for r in ann.nearest(index, index.where("id % 10 = 0"), 10).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    found = 0
    for q, hits in got.items():
        want = expected(ids, np.round(whole @ whole[ids == q][0], 9), q, 10)
        found += len({h[0] for h in hits} & {w[0] for w in want})
        assert len(hits) == 10 and all(abs(s - whole[ids == v][0] @ whole[ids == q][0]) < 1e-9 for v, s in hits)
    assert found >= 0.9 * 10 * len(got) and len(got) == 63


def test_few_vectors(spark, table):
    df = table[0]
    few, none = ann.build_index(df.where("vec_id < 3"), "vec_id", "embedding"), ann.build_index(df.limit(0), "vec_id", "embedding")
    assert ann.nearest(few, few, 20).count() == 6 and ann.nearest(none, none, 20).count() == 0
    none = exact_topk.build_table(df.limit(0), "vec_id", "embedding")
    assert exact_topk.top_k(none, none, 5).count() == 0
