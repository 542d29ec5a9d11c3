"""Groups of near-duplicates against all pairs compared."""

from __future__ import annotations

import random

from keelson.llm import near_dup
from tests.llm.conftest import SCHEMA, prose, rows


def edited(text: str, seed: int, changes: int) -> str:
    words, r = text.split(), random.Random(seed)
    for _ in range(changes):
        words[r.randrange(len(words))] = f"w{r.randrange(10**6)}"
    return " ".join(words)


def groups(texts: list[str | None], width: int, percent: int) -> list[tuple[int, int]]:
    """Shingle count and smallest linked id of each text, by comparing every pair."""
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} if w else set())
    least = list(range(len(sets)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and 100 * len(a & b) >= percent * len(a | b) and least[j] < least[i]:
                    least[i], changed = least[j], True
    return [(len(s), k + 1) for s, k in zip(sets, least)]


def test_against_all_pairs(spark, stage):
    base = [prose(i, 150) for i in range(8)]
    texts = [None, "", " \n", "One", "one", "two words", "TWO  words"]
    texts += [edited(b, 10 * i + k, k % 9) for i, b in enumerate(base) for k in range(12)] + [base[0]] * 20
    docs = spark.createDataFrame(rows(texts), SCHEMA)
    how = near_dup.Forest(width=3, percent=85)
    got = {r.doc_id: r for r in near_dup.report(docs, stage, how=how).collect()}
    assert [(got[i + 1].n_shingles, got[i + 1].component_id) for i in range(len(texts))] == groups(texts, 3, 85)
    assert all(r.kept == (r.component_id == r.doc_id) for r in got.values())
    kept = near_dup.keep_one(docs, stage, how=how)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i, r in got.items() if r.kept)


def test_odd_rows(spark, stage):
    text = prose(1, 50)
    docs = spark.createDataFrame([(1, text, None, None, 1), (1, text, None, None, 1), (None, text, "x", "y", 2), (None, None, None, None, None),
                                  (2, None, None, None, None)], SCHEMA).withColumnRenamed("lang", "stays")
    kept = near_dup.keep_one(docs, stage)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text is None) for r in kept.collect()) == [(0, True), (1, False), (2, True)]
    assert near_dup.report(docs, stage).count() == 5
    assert near_dup.keep_one(docs.limit(0), stage).count() == 0 == near_dup.report(docs.limit(0), stage).count()


def test_a_family_larger_than_a_batch_is_one_group(spark, stage):
    original = prose(3, 400)
    # Copies share 85 to 90 % with the original and less with each other.
    texts = [original] + [edited(original, k, 8 + k % 3) for k in range(400)]
    docs = spark.createDataFrame(rows(texts), SCHEMA)
    how, batch = near_dup.Forest(width=3, percent=85), "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(batch)
    spark.conf.set(batch, "100")
    try:
        got = {r.doc_id: r.component_id for r in near_dup.report(docs, stage, how=how).collect()}
    finally:
        spark.conf.set(batch, before)
    assert all(groups([original, t], 3, 85)[1][1] == 1 for t in texts)
    assert set(got.values()) == {1} and len(got) == len(texts)


def test_groups_that_no_candidate_joined_are_linked(spark, stage):
    original = prose(4, 300)
    texts = [edited(original, k, k % 4) for k in range(12)] + [prose(5, 300)]
    how = near_dup.Forest(width=3, percent=85)
    docs = spark.createDataFrame(rows(texts), SCHEMA)
    signed = stage(near_dup.sign(docs, "doc_id", "text", how))
    ids = signed.select("set_id").distinct()
    sets = stage(near_dup.full_sets(ids, signed, docs, "text", how))
    rare = stage(near_dup.rare_shingles(sets, how, stage))
    nothing = ids.limit(0).selectExpr("set_id", "set_id AS linked_id")
    found = near_dup.confirm(near_dup.between_groups(rare, nothing, how, stage), sets, how)
    full = {bytes(r.set_id): {r.shingles[i : i + 8] for i in range(0, len(r.shingles), 8)} for r in sets.collect()}
    alike = {(a, b) for a, x in full.items() for b, y in full.items() if a < b and 100 * len(x & y) >= 85 * len(x | y)}
    assert {(bytes(r.a), bytes(r.b)) for r in found.collect()} == alike and alike


def test_links_do_not_depend_on_the_number_of_centres(spark, stage):
    original = prose(6, 600)
    texts = [original] + [edited(original, k, 1 + k % 5 if k % 3 else 15) for k in range(150)]
    docs = spark.createDataFrame(rows(texts), SCHEMA)
    how = near_dup.Forest(width=3, percent=85, trees=1, depth=90, centres=1, neighbours=1)
    got = near_dup.report(docs, stage, how=how).collect()
    assert all(groups([original, t], 3, 85)[1][1] == 1 for t in texts)
    assert {r.component_id for r in got} == {1}


def test_unrelated_documents_are_not_crowded_by_chance(spark, stage):
    shallow = near_dup.Forest(region_depth=1)
    docs = spark.createDataFrame(rows([prose(i, 30) for i in range(1500)]), SCHEMA)
    signed = stage(near_dup.sign(docs, "doc_id", "text", shallow), "signed")
    assert near_dup.crowded(signed, shallow).count() > 1000
    deep = shallow.for_rows(1500)
    assert deep.region_depth == 2 and near_dup.crowded(signed, deep).count() < 15
    assert near_dup.Forest().for_rows(50_000_000).region_depth == 4
