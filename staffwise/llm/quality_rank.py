"""Document quality learned from preference pairs.

Every good document of a labelled sample is preferred to bad ones. In the Bradley-Terry
model the chance that one document is preferred to another is the logistic function of
the difference of their scores; scores are linear in features of the text, some counts and
how often it uses each of many groups of words, so the model is a logistic regression on
feature differences. The pass mark is the quantile of
all documents' scores below which as large a share lies as is labelled bad.
"""

from __future__ import annotations

import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffwise.llm.measures import Measures
from staffwise.llm.rows import documents, fold, map_texts
from staffwise.llm.samples import labelled_documents
from staffwise.session import checkpoint_root
from staffwise.sources.tables import read_table

TRAINING_DOCUMENTS = 3000  # of either class
PAIRS = 60000
STEPS = 400
DECAY = 1e-3
WORD_GROUPS = 256  # words are grouped by a hash
SURE = 10.0
MOST_ABOVE = 500.0
FOLDS, HELD_OUT = 3, 1
# The pass mark's rank is right to one part in this many.
RANKS = 10_000


def word_use(m: Measures) -> np.ndarray:
    """The share of the text's words, in lower case, in each group."""
    counts = Counter(m.words)
    groups = np.fromiter((zlib.crc32(word.lower()) % WORD_GROUPS for word in counts), np.int64, len(counts))
    return np.bincount(groups, np.fromiter(counts.values(), float, len(counts)), WORD_GROUPS) / max(m.n_words, 1)


def features(text: bytes) -> np.ndarray:
    """What the score of ``text`` depends on; shares are on a logarithmic scale."""
    m = Measures(text)
    words, chars = max(m.n_words, 1), max(len(text), 1)
    shares = [
        m.n_symbols / chars,
        m.n_dup_lines / max(len(m.lines), 1),
        m.n_repeat_words / words,
        m.n_same_as_next / words,
        m.n_capitals / chars,
        m.n_shouts / words,
        1 - m.n_distinct_words / words,
    ]
    size = np.log1p([m.n_words, m.word_bytes / words, m.n_words / max(len(m.lines), 1)])
    return np.concatenate([np.log1p(np.multiply(shares, 200)), size, [m.n_words < 50], word_use(m)])


@dataclass
class QualityModel:
    """The weight of every feature, and the share of bad documents among the labelled ones."""

    weights: np.ndarray
    bad_share: float


def fit_weights(labels: np.ndarray, rows: np.ndarray, seed: int = 0) -> np.ndarray:
    """The weights learned from texts with the features ``rows``; label 1 is good, and both occur."""
    random = np.random.default_rng(seed)
    scale = rows.std(axis=0) + 1e-6
    scale[-WORD_GROUPS:] *= np.sqrt(WORD_GROUPS)  # together they weigh like one of the counts
    good, bad = (random.choice(np.flatnonzero(labels == side), PAIRS) for side in (1, 0))
    rows = (rows / scale).astype(np.float32)
    difference = rows[good] - rows[bad]
    weights = np.zeros(rows.shape[1], np.float32)
    for _ in range(STEPS):
        lost = 1 / (1 + np.exp(np.clip(difference @ weights, -30, 30)))
        weights += 2.0 * (lost @ difference / PAIRS - DECAY * weights)
    return weights / scale


def pass_mark(scores: DataFrame, bad_share: float) -> float:
    """The middle between the values of ``raw`` on either side of the ``bad_share`` quantile of all ``scores``.

    A share of 0 or 1 passes or fails every document.
    """
    if bad_share in (0, 1):
        return SURE if bad_share else -SURE
    below = scores.agg(F.percentile_approx("raw", bad_share, RANKS)).first()[0]
    above = scores.where(F.col("raw") > below).agg(F.min("raw")).first()[0] if below is not None else None
    return (below or 0.0) if above is None else (below + above) / 2


def train_quality(docs: DataFrame, labels: DataFrame, per_class: int = TRAINING_DOCUMENTS) -> QualityModel:
    """Learn from about ``per_class`` good and as many bad labelled documents, none of them held out.

    With one class only there are no pairs, and every text passes or fails with it.
    """
    sample = labelled_documents(docs, labels, "quality", per_class, FOLDS, HELD_OUT)
    rows = map_texts(
        sample, lambda texts: {"features": [features(t).tolist() for t in texts]}, "features array<double>", ("label", "doc_id")
    ).collect()
    rows.sort(key=lambda r: (r.doc_id, r.features))
    known = np.array([r.label for r in rows])
    if not len(known) or known.min() == known.max():
        return QualityModel(np.zeros(len(features(b""))), 0.0 if len(known) and known[0] else 1.0)
    good = labels.where(fold(FOLDS) != HELD_OUT).agg(F.avg("quality")).first()[0]
    return QualityModel(fit_weights(known, np.array([r.features for r in rows])), 1 - good)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The quality of every document: doc_id, held_out, score and predicted (1 from the pass mark up).

    Texts are read once. The pass mark, a score of 0.5, is the quantile of all ``docs`` that
    the share of bad documents gives. A null text scores like an empty one.
    """
    checkpoint_root(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model.weights)
    held_out = (fold(FOLDS) == HELD_OUT).alias("held_out")
    scores = map_texts(
        docs, lambda texts: {"raw": [float(features(t) @ shared.value) for t in texts]}, "raw double", ("doc_id", held_out)
    ).checkpoint()
    above = F.col("raw") - pass_mark(scores, model.bad_share)
    score = 1 / (1 + F.exp(-F.greatest(F.least(above, F.lit(MOST_ABOVE)), F.lit(-MOST_ABOVE))))
    return scores.select("doc_id", "held_out", score.alias("score"), (above >= 0).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every one of the ``documents`` of ``folder``, after learning from its ``labels``."""
    docs = documents(spark, folder)
    return score_quality(docs, train_quality(docs, read_table(spark, folder, "labels")))
