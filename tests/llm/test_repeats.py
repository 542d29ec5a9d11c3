"""Repeated strings and chunks against brute force."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from keelson.llm import chunk_dedup, repeats
from tests.llm.conftest import SCHEMA, prose, rows

PASSAGE = prose(7, 60)
TEXTS = [None, "", "short", PASSAGE, prose(1, 40) + PASSAGE + prose(2, 30), "é" + PASSAGE[3:-5] + "ü" + prose(3, 20), "z" * 700,
         prose(4, 200), prose(4, 200), prose(4, 100) + "!" + prose(4, 200)[300:], prose(5, 80) * 2, prose(6, 500)]


def removed(texts: list[str | None], length: int) -> list[tuple]:
    """Every string of ``length`` bytes counted one by one."""
    raw = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + length] for t in raw for i in range(len(t) - length + 1))
    out = []
    for t in raw:
        gone = set()
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone.update(range(i, i + length))
        kept = bytes(b for i, b in enumerate(t) if i not in gone)
        out.append((len(t), len(gone), sum(i - 1 not in gone for i in gone), hashlib.sha256(kept).hexdigest()))
    return out


@pytest.mark.parametrize("length,piece", [(50, 1 << 19), (200, 700), (1, 1 << 19), (400, 1000)])
def test_against_brute_force(spark, stage, monkeypatch, length, piece):
    monkeypatch.setattr(repeats, "PIECE", piece)
    docs = spark.createDataFrame(rows(TEXTS), SCHEMA)
    found = sorted(repeats.report(docs, length, stage).collect())
    assert [tuple(r)[:5] for r in found] == [(i + 1, *r) for i, r in enumerate(removed(TEXTS, length))]
    for r in found:  # of partly covered characters, the text keeps what the bytes lose
        left = len(r.text.encode()) - (r.n_bytes - r.n_removed)
        assert 0 <= left <= 2 * r.n_spans and (left or hashlib.sha256(r.text.encode()).hexdigest() == r.kept_sha256)


def test_cut_keeps_rows_and_columns(spark, stage):
    docs = spark.createDataFrame(rows(TEXTS) + rows(TEXTS)[7:8], SCHEMA).withColumnRenamed("lang", "repeats")
    got = repeats.cut_repeats(docs, 100, stage, size="n_chars")
    assert got.schema == docs.schema
    texts = {r.doc_id: r for r in got.collect()}
    assert got.count() == len(TEXTS) + 1
    assert texts[1].text is None and texts[3].text == "short" and texts[8].text == "" and texts[12].text == TEXTS[11]
    assert texts[5].text == prose(1, 40) + prose(2, 30) and texts[5].n_chars == len(texts[5].text)
    assert repeats.cut_repeats(docs.limit(0), 100, stage).count() == 0


def test_chunks_resist_shifts(spark, stage):
    body = prose(8, 400)
    docs = spark.createDataFrame(rows([body, "new start " + body, None, "", prose(9, 300), body, "é" * 3000]), SCHEMA)
    got = {r.doc_id: r for r in chunk_dedup.drop_repeated_chunks(docs, stage).collect()}
    assert got[1].text == body and got[1].removed_bytes == 0 and got[1].n_repeated > 0
    assert got[2].removed_bytes > 0.9 * len(body) and got[2].repeats_of == [1]
    assert got[6].removed_bytes > 0.95 * len(body)
    assert got[5].text == prose(9, 300) and got[5].n_repeated == 0
    assert got[3].text == got[4].text == "" and got[3].n_chunks == 0
    assert chunk_dedup.drop_repeated_chunks(docs.limit(0), stage).count() == 0


def test_chunks_equal_a_plain_pass_and_keep_characters_whole(spark, stage):
    words = ["größe", "naïve", "病假", "łódź", "ñandú", "𝔘nd", "été"]
    r = random.Random(4)
    common = [" ".join(r.choices(words, k=60)) for _ in range(4)]
    texts = [" ".join([r.choice(words), *r.sample(common, 2), r.choice(words)]) for _ in range(40)] + ["é" * 5000, "病" * 5000, None]
    how, seen, want = chunk_dedup.Chunking(), set(), []
    for text in texts:
        raw = (text or "").encode()
        kept, begin = [], 0
        for end in chunk_dedup.chunk(np.frombuffer(raw, np.uint8), np.array([0, len(raw)]), how)[0]:
            part = raw[begin:end].decode()  # an error if a character is cut
            if end - begin < how.least or part not in seen:
                kept.append(part)
            if end - begin >= how.least:
                seen.add(part)
            begin = end
        want.append("".join(kept))
    got = sorted(chunk_dedup.drop_repeated_chunks(spark.createDataFrame(rows(texts), SCHEMA), stage).collect(), key=lambda x: x.doc_id)
    assert [x.text for x in got] == want and sum(x.removed_bytes for x in got) > 5000
    assert all(len(x.text.encode()) == x.n_bytes - x.removed_bytes for x in got)


def test_a_common_string_is_not_one_task(spark, stage):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        # Nine tenths of the blocks have one string in common; one in a hundred shares its string with nobody.
        blocks = spark.range(0, 100_000, 1, 16).selectExpr(
            "id AS text_id", "CASE WHEN id % 10 > 0 THEN 0 WHEN id % 100 = 0 THEN -id - 1 ELSE id % 1000 END AS common", "false AS known")
        tasks = [r["count"] for r in repeats._in_common(blocks, stage).groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sum(tasks) == 99_000 and max(tasks) < 50_000
