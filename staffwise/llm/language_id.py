"""Language identification with hashed subword embeddings.

A text is the average of the embeddings of its character n-grams, and a linear softmax
over that average gives the language. Embeddings and softmax are trained together by
stochastic gradient descent on a bounded sample of documents. Part of the sample is kept
back to calibrate the model: a temperature makes scores mean probabilities, and texts that
score nearer to a blind guess than any text of a known language did are rejected.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffwise.llm.ngrams import hashed_ngrams
from staffwise.llm.rows import documents, fold, keep_texts, map_texts
from staffwise.llm.samples import balanced_sample

UNDETERMINED = "und"
ORDERS = (3, 5)
BITS = 16
DIMENSIONS = 16
TRAINING_DOCUMENTS = 600  # of each language
TRAINING_BUCKETS = 4096  # of each text, the most frequent ones
EPOCHS = 8
LEARNING_RATE = 2.0
FOLDS, HELD_OUT = 4, 2


@dataclass
class LanguageModel:
    """The embedding of every n-gram bucket, and what turns their average into scores.

    With few languages, ``embeddings`` has each bucket's softmax inputs and ``weights`` is None.
    """

    languages: list[str]
    embeddings: np.ndarray
    weights: np.ndarray | None
    bias: np.ndarray
    temperature: float = 1.0
    least_score: float = 0.0

    def raw(self, text: bytes) -> np.ndarray:
        total, count = np.zeros(self.embeddings.shape[1]), 0
        for buckets in hashed_ngrams(text, ORDERS, BITS):
            total += self.embeddings.take(buckets, axis=0).sum(axis=0, dtype=np.float64)
            count += len(buckets)
        return self.from_average(total / max(count, 1))

    def from_average(self, average: np.ndarray) -> np.ndarray:
        return (average if self.weights is None else average @ self.weights) + self.bias

    def predict(self, text: bytes) -> tuple[str, float]:
        """The language of ``text`` and its probability; ``und`` and 0 if it has no letter."""
        if not self.languages or not has_letter(text):
            return UNDETERMINED, 0.0
        scores = softmax(self.raw(text) / self.temperature)
        best = int(scores.argmax())
        return self.languages[best], float(scores[best])

    def accepts(self, language: str, score: float) -> bool:
        return language != UNDETERMINED and score >= self.least_score


def has_letter(text: bytes) -> bool:
    return bool(re.search(rb"[A-Za-z]", text)) or any(map(str.isalpha, text.decode("utf-8", "replace")))


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def _counted(texts: list[bytes]) -> dict[str, list[bytes]]:
    """Each text's n-gram buckets and their shares, as packed arrays of a bounded size."""
    buckets, shares = [], []
    for text in texts:
        own, counts = np.unique(np.concatenate([*hashed_ngrams(text, ORDERS, BITS), np.empty(0, np.int32)]), return_counts=True)
        if len(own) > TRAINING_BUCKETS:
            most = np.sort(np.argsort(-counts, kind="stable")[:TRAINING_BUCKETS])
            own, counts = own[most], counts[most]
        buckets.append(own.astype(np.int32).tobytes())
        shares.append((counts / max(counts.sum(), 1)).astype(np.float32).tobytes())
    return {"buckets": buckets, "shares": shares}


def fit_languages(labels: list[str], features: list[tuple[np.ndarray, np.ndarray]], seed: int = 0) -> LanguageModel:
    """A model of the languages in ``labels``; ``features`` has the buckets of each text and their shares."""
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((1 << BITS, 0), np.float32), None, np.zeros(0))
    random = np.random.default_rng(seed)
    target = np.array([languages.index(x) for x in labels])
    order = random.permutation(len(labels))
    kept_back, train = order[::5], np.delete(order, np.s_[::5]) if len(order) > 4 else order
    embeddings = random.normal(0, 0.01, (1 << BITS, DIMENSIONS)).astype(np.float32)
    weights, bias = np.zeros((DIMENSIONS, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    for step, i in enumerate(np.concatenate([random.permutation(train) for _ in range(EPOCHS)])):
        rate = LEARNING_RATE * (1 - step / (EPOCHS * len(train)))
        buckets, shares = features[i]
        mean = shares @ embeddings[buckets]
        error = softmax(mean @ weights + bias)
        error[target[i]] -= 1
        back = weights @ error
        weights -= rate * np.outer(mean, error)
        bias -= rate * 0.1 * error
        embeddings[buckets] -= rate * shares[:, None] * back * len(buckets) ** 0.5
    few = len(languages) <= DIMENSIONS
    model = LanguageModel(languages, *((embeddings @ weights, None) if few else (embeddings, weights)), bias.astype(np.float64))
    raw = np.array([model.from_average(shares @ model.embeddings[buckets]) for buckets, shares in (features[i] for i in kept_back)])
    # Smoothed targets keep the temperature finite when every kept-back text is right.
    sure = (len(raw) + 1) / (len(raw) + 1 + len(languages))
    wanted = np.full(raw.shape, (1 - sure) / max(len(languages) - 1, 1))
    wanted[np.arange(len(raw)), target[kept_back]] = sure
    model.temperature = min(
        np.geomspace(0.01, 10, 61), key=lambda t: -(wanted * np.log(softmax(raw / t) + 1e-12)).sum()
    )
    scores = softmax(raw / model.temperature)
    right = scores.max(axis=1)[scores.argmax(axis=1) == target[kept_back]]
    model.least_score = float((1 / len(languages) + min(right, default=0.5)) / 2)
    return model


def train_languages(docs: DataFrame, per_language: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Learn every value of ``lang`` from about ``per_language`` of its documents, none of them held out.

    With many languages each has fewer, so that what the driver gathers stays bounded.
    """
    known = docs.where(fold(FOLDS) != HELD_OUT).select("doc_id", "text", "lang")
    rows = map_texts(
        balanced_sample(known, "lang", per_language), _counted, "buckets binary, shares binary", ("lang", "doc_id")
    ).collect()
    rows.sort(key=lambda r: (r.doc_id is None, r.doc_id, r.buckets))
    features = [(np.frombuffer(r.buckets, np.int32), np.frombuffer(r.shares, np.float32)) for r in rows]
    return fit_languages([r.lang for r in rows], features)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The language of every document: doc_id, held_out, lang_pred, score and whether it is accepted.

    Only the text decides. A null text and one without a letter are ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: list[bytes]) -> dict[str, object]:
        languages, scores = zip(*map(shared.value.predict, texts))
        return {"lang_pred": languages, "score": scores, "accepted": list(map(shared.value.accepts, languages, scores))}

    held_out = (fold(FOLDS) == HELD_OUT).alias("held_out")
    return map_texts(docs, predict, "lang_pred string, score double, accepted boolean", ("doc_id", held_out))


def keep_known_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents whose language is accepted, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return keep_texts(docs, lambda texts: [shared.value.accepts(*shared.value.predict(t)) for t in texts])


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify the language of every one of the ``documents`` of ``folder``."""
    docs = documents(spark, folder)
    return identify_languages(docs, train_languages(docs))
