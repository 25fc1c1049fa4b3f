"""Toxicity of documents from character n-grams.

A document is the set of n-grams that occur in it. Each n-gram's feature is scaled by
its naive Bayes log-count ratio, how much likelier it is in toxic than in other
documents, and a logistic model over the scaled features gives the score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffwise.llm.ngrams import hashed_ngrams
from staffwise.llm.rows import documents, fold, keep_texts, map_texts
from staffwise.llm.samples import labelled_documents
from staffwise.sources.tables import read_table

ORDERS = (6, 9)  # short enough for stems, long enough for what only whole word beginnings tell
BITS = 18
TRAINING_DOCUMENTS = 2500  # of either class
EPOCHS = 12
LEARNING_RATE = 0.02
DECAY = 1e-4
TOXIC_SCORE = 0.3
FOLDS, HELD_OUT = 4, 2


def present(text: bytes) -> np.ndarray:
    """The distinct n-gram buckets of ``text``, ascending."""
    seen = np.zeros(1 << BITS, bool)
    for buckets in hashed_ngrams(text, ORDERS, BITS):
        seen[buckets] = True
    return np.flatnonzero(seen)


@dataclass
class ToxicityModel:
    """The weight of every n-gram bucket, log-count ratio included, and the bias."""

    weights: np.ndarray
    bias: float

    def score(self, text: bytes) -> float:
        """The probability, 0 to 1, that ``text`` is toxic."""
        return float(1 / (1 + np.exp(-np.clip(self.weights[present(text)].sum(dtype=np.float64) + self.bias, -500, 500))))


def fit_toxicity(labels: np.ndarray, features: list[np.ndarray], toxic_share: float, seed: int = 0) -> ToxicityModel:
    """A model of texts whose n-gram buckets are ``features``; label 1 is toxic.

    ``toxic_share`` is how frequent toxic documents are outside the sample.
    """
    if not len(labels) or labels.min() == labels.max():
        known = labels[0] if len(labels) else 0
        return ToxicityModel(np.zeros(1 << BITS, np.float32), 10.0 if known else -10.0)
    counts = [
        np.bincount(np.concatenate([f for f, y in zip(features, labels) if y == side]), minlength=1 << BITS) + 1.0
        for side in (1, 0)
    ]
    ratio = np.log((counts[0] / (labels == 1).sum()) / (counts[1] / (labels == 0).sum())).astype(np.float32)
    random, weights, bias = np.random.default_rng(seed), np.zeros(1 << BITS, np.float32), 0.0
    steps = np.concatenate([random.permutation(len(labels)) for _ in range(EPOCHS)])
    for step, i in enumerate(steps):
        rate = LEARNING_RATE * (1 - step / len(steps))
        scaled = ratio[features[i]]
        error = 1 / (1 + np.exp(-np.clip(scaled @ weights[features[i]] + bias, -30, 30))) - labels[i]
        weights[features[i]] -= rate * (error * scaled + DECAY * weights[features[i]])
        bias -= rate * error
    sampled = labels.mean()
    share = min(max(toxic_share, 1e-6), 1 - 1e-6)
    prior = np.log(share / (1 - share)) - np.log(sampled / (1 - sampled))
    return ToxicityModel(weights * ratio, float(bias + prior))


def train_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Learn from about ``per_class`` toxic and as many other labelled documents, none of them held out."""
    sample = labelled_documents(docs, labels, "toxic", per_class, FOLDS, HELD_OUT)
    rows = map_texts(
        sample, lambda texts: {"buckets": [present(t).astype(np.int32).tobytes() for t in texts]}, "buckets binary", ("label", "doc_id")
    ).collect()
    rows.sort(key=lambda r: (r.doc_id, r.buckets))
    share = labels.where(fold(FOLDS) != HELD_OUT).agg(F.avg("toxic")).first()[0]
    return fit_toxicity(np.array([r.label for r in rows]), [np.frombuffer(r.buckets, np.int32) for r in rows], share or 0.0)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The toxicity of every document: doc_id, held_out, score and predicted (1 from ``TOXIC_SCORE`` up).

    Only the text decides. A null text scores like an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: list[bytes]) -> dict[str, object]:
        scores = [shared.value.score(t) for t in texts]
        return {"score": scores, "predicted": [int(s >= TOXIC_SCORE) for s in scores]}

    held_out = (fold(FOLDS) == HELD_OUT).alias("held_out")
    return map_texts(docs, score, "score double, predicted int", ("doc_id", held_out))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The documents that score below ``TOXIC_SCORE``, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return keep_texts(docs, lambda texts: [shared.value.score(t) < TOXIC_SCORE for t in texts])


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every one of the ``documents`` of ``folder``, after learning from its ``labels``."""
    docs = documents(spark, folder)
    return score_toxicity(docs, train_toxicity(docs, read_table(spark, folder, "labels")))
