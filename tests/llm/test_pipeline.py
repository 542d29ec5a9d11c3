"""What each stage of the corpus pipeline keeps of a small collection made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.conftest import SCHEMA
from tests.llm.conftest import prose as new_words

WORDS = new_words(0, 400).split()


def prose(seed: int, words: int) -> str:
    """Made-up text with words that other texts have too."""
    return " ".join(random.Random(seed).choices(WORDS, k=words))


def test_each_stage_keeps_what_it_should(spark, tmp_dir):
    r = random.Random(6)
    passage = prose(999, 80)
    texts = {i: prose(i, 120) for i in range(400)}
    toxic = {i for i in range(400) if i % 4 == 1}
    for i in toxic:  # stand-ins for offensive words
        texts[i] += " " + " ".join(f"zz{c}rr" for c in "abcdefghijkl")
    texts[1000] = texts[2]  # a copy
    texts[1001] = " ".join(w if k != 60 else "changed" for k, w in enumerate(texts[4].split()))  # a near copy
    texts[1002], texts[1003] = (prose(s, 60) + " " + passage + " " + prose(s + 1, 60) for s in (2000, 3000))
    rows = [(i, t, "en", f"s{i % 2}", len(t)) for i, t in texts.items()] + [(2000, None, None, None, None), (2001, "", "en", "s1", 0)]
    docs = spark.createDataFrame([(*x, 0.25) for x in rows], SCHEMA + ", toxicity double")
    spark.createDataFrame([(i, int(i in toxic)) for i in range(400) if r.random() < 0.9], "doc_id long, toxic int").write.parquet(f"{tmp_dir}/labels.parquet")

    spark.sparkContext.setCheckpointDir(f"{tmp_dir}/checkpoints")
    left, stages = docs, dict(corpus_pipeline.STAGES)
    assert list(stages) == ["toxicity", "near_duplicates", "repeated_passages", "source_mix", "tokens"]
    left = stages["toxicity"](spark, left, tmp_dir).checkpoint()
    clean = {x.doc_id for x in left.collect()}
    assert (set(texts) | {2000, 2001}) - toxic <= clean and len(toxic & clean) < 20  # held-out recall is 0.8 or more
    left = left.where(~left["doc_id"].isin(list(toxic)))
    clean -= toxic
    for name, gone in [("near_duplicates", {1000, 1001}), ("repeated_passages", set())]:
        left = stages[name](spark, left, tmp_dir)
        clean -= gone
        assert left.columns == docs.columns and {x.doc_id for x in left.collect()} == clean, name
    after = {x.doc_id: x for x in left.collect()}
    assert {x.toxicity for x in after.values()} == {0.25}  # the input's own column
    for i, s in ((1002, 2000), (1003, 3000)):  # letters next to the passage may be equal by chance and go, too
        assert passage[10:-10] not in after[i].text and prose(s, 60)[:-10] in after[i].text
    assert after[0].text == texts[0] and after[2000].text is None

    mixed = stages["source_mix"](spark, left, tmp_dir)
    assert mixed.columns == docs.columns and {x.doc_id for x in mixed.collect()} <= clean
    tokens = stages["tokens"](spark, left, tmp_dir)
    assert {x.doc_id: x.text for x in tokens.collect()} == {i: x.text or "" for i, x in after.items()}
