"""Toxicity scores by non-negative positive-unlabelled learning.

Confirmed toxic documents are few and the rest is unlabelled text that holds
toxic documents too.  The classifier, a linear one over hashed words, is
trained on both with an estimate of the ordinary risk: the unlabelled part
counts as clean, minus what the toxic share of it (the class prior) adds.
That difference can't be negative for a true risk; where training drives it
below zero, the step goes back, which keeps the model from memorising.

Only a bounded sample of documents is gathered for training (``Training``);
the class prior is counted over all labels, and every text is scored whole.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.llm.texts import add_columns

LETTERS = re.compile(r"[^\W\d_]+")

#: Words a scoring task remembers before it starts its table anew.
REMEMBERED_WORDS = 100_000


@dataclass(frozen=True)
class Training:
    """Bounds and settings of the training run.

    At most about ``positives`` confirmed toxic and ``unlabelled`` other
    documents are gathered; which ones depends on a hash of their ids.
    ``epochs`` are spent on choosing words, with weights pulled to zero by
    ``sparsity``, and as many on giving the chosen words their full weights.
    """

    positives: int = 8_000
    unlabelled: int = 16_000
    features: int = 1 << 18
    epochs: int = 30
    batches: int = 8
    rate: float = 0.3
    damping: float = 0.03
    sparsity: float = 0.005


def word_features(text: str | None, features: int) -> np.ndarray:
    """Sorted distinct buckets of the words of a text; letters only, in lower case."""
    words = set(LETTERS.findall(text.lower())) if text else ()
    return np.unique(np.fromiter((zlib.crc32(w.encode()) % features for w in words), np.int32, len(words)))


@dataclass
class Model:
    """A linear classifier: ``bias`` plus the weights of the distinct words of a text."""

    weights: np.ndarray
    bias: float

    def logit(self, buckets: np.ndarray) -> float:
        return float(self.bias + self.weights[buckets].sum())


def non_negative_risk(positive: np.ndarray, unlabelled: np.ndarray, prior: float) -> tuple[float, float]:
    """Both parts of the risk of logits: of missing toxic documents, and of flagging clean ones (corrected, may be negative)."""
    loss = lambda z: np.logaddexp(0, -z).mean()
    return prior * loss(positive), loss(-unlabelled) - prior * loss(-positive)


def fit(positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, how: Training = Training()) -> Model:
    """Train by minibatches with momentum; the draws are fixed, so a rerun gives the same model.

    Without positive examples the model gives every text the class prior, or 0.01 if that is 0.
    """
    start = float(np.clip(prior, 0.01, 0.99))
    model = Model(np.zeros(how.features, np.float64), float(np.log(start / (1 - start))))
    if not positive or not unlabelled:
        return model
    # Frequent words take smaller steps, so that they don't drown the telling ones.
    pace = how.rate / (np.bincount(np.concatenate(unlabelled), minlength=how.features) / len(unlabelled) + how.damping)
    speed, bias_speed, random = np.zeros(how.features), 0.0, np.random.default_rng(0)
    p_order, u_order = random.permutation(len(positive)), random.permutation(len(unlabelled))
    rounds = min(how.batches, len(positive), len(unlabelled))
    for epoch in range(2 * how.epochs):
        if epoch == how.epochs:  # the words are chosen: now their weights grow to full size
            pace, speed = pace * (model.weights != 0), speed * 0
        shrink = pace * how.sparsity * prior * (epoch < how.epochs)
        for k in range(rounds):
            p = [positive[i] for i in p_order[k::rounds]]
            u = [unlabelled[i] for i in u_order[k::rounds]]
            rows = np.repeat(np.arange(len(p) + len(u)), [len(x) for x in (*p, *u)])
            at = np.concatenate([*p, *u])
            z = model.bias + np.bincount(rows, model.weights[at], len(p) + len(u))
            toxic = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
            miss = np.concatenate([prior * (toxic[: len(p)] - 1) / len(p), np.zeros(len(u))])
            flag = np.concatenate([-prior * toxic[: len(p)] / len(p), toxic[len(p) :] / len(u)])
            slope = miss + flag if non_negative_risk(z[: len(p)], z[len(p) :], prior)[1] >= 0 else -flag
            speed = 0.9 * speed + 0.1 * np.bincount(at, slope[rows], how.features)
            bias_speed = 0.9 * bias_speed + 0.1 * slope.sum()
            moved = model.weights - pace * speed
            model.weights = np.sign(moved) * np.maximum(np.abs(moved) - shrink, 0)
            model.bias -= 0.5 * bias_speed
    return model


def held_out(key: Column) -> Column:
    """Whether a document is kept from learning: one in five, by a checksum of its id; also those without id."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 5 == 0, F.lit(True))


def _chosen(key: str, rows: int, count: int) -> Column:
    """About ``rows`` of ``count`` ids, chosen by a hash."""
    share = min(1.0, rows / max(count, 1))
    return F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1 << 30)) < int(share * (1 << 30))


def _examples(docs: DataFrame, key: str, text: str, how: Training) -> list[np.ndarray]:
    """Word buckets of a few documents, in the order of their ids."""
    def make(texts: pa.Array) -> dict[str, pa.Array]:
        return {"buckets": pa.array([word_features(t.as_py(), how.features) for t in texts], pa.list_(pa.int32()))}

    found = add_columns(docs.select(key, text), text, make, [T.StructField("buckets", T.ArrayType(T.IntegerType()))])
    table = found.select(key, "buckets").toArrow()
    rows = sorted(zip(table[key].to_pylist(), (np.asarray(x.values) for x in table["buckets"])), key=lambda r: (r[0], r[1].tolist()))
    return [buckets for _, buckets in rows]


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", how: Training = Training()) -> Model:
    """Fit on documents outside the held-out fifth.

    ``labels`` has ``(key, toxic)``; NULL labels count as none, and a document
    labelled both ways is toxic.  The class prior is the toxic share of all
    labels that may be learnt from.
    """
    marks = (labels.where(F.col("toxic").isNotNull() & ~held_out(F.col(key)))
             .groupBy(key).agg(F.max("toxic").alias("is_toxic")))
    n, toxic = marks.agg(F.count(F.lit(1)), F.coalesce(F.sum("is_toxic"), F.lit(0))).first()
    learnt = docs.select(key, text).where(~held_out(F.col(key)))
    # The ids are chosen before they meet the texts: a list of about ``how.positives`` ids, whatever the tables' sizes.
    confirmed = F.broadcast(marks.where((F.col("is_toxic") == 1) & _chosen(key, how.positives, toxic)).select(key))
    others = learnt.where(_chosen(key, how.unlabelled, learnt.select(key).count()))
    return fit(_examples(learnt.join(confirmed, key, "left_semi"), key, text, how), _examples(others, key, text, how),
               toxic / max(n, 1), how)


class _WordWeights(dict):
    """Weight of each word, looked up in the model when first seen."""

    def __init__(self, model: Model):
        super().__init__()
        self.model = model

    def __reduce__(self) -> tuple:
        return _WordWeights, (self.model,)

    def __missing__(self, word: str) -> float:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        self[word] = weight = float(self.model.weights[zlib.crc32(word.encode()) % len(self.model.weights)])
        return weight


def score(docs: DataFrame, model: Model, text: str = "text", into: str = "toxicity") -> DataFrame:
    """Add the probability, from 0 to 1, that each whole text is toxic; NULL and empty texts get that of no words."""
    shared = docs.sparkSession.sparkContext.broadcast(_WordWeights(model))

    def make(texts: pa.Array) -> dict[str, pa.Array]:
        weights = shared.value
        words = (set(LETTERS.findall((t.as_py() or "").lower())) for t in texts)
        logits = np.array([sum(map(weights.__getitem__, sorted(w))) for w in words]) + weights.model.bias
        return {into: pa.array(1 / (1 + np.exp(-np.clip(logits, -700, 700))), pa.float64())}

    return add_columns(docs, text, make, [T.StructField(into, T.DoubleType())])
