"""Language, toxicity and quality: held-out accuracy and unusual rows."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from conftest import data_root
from staffwise.llm import language_id, quality_rank, quality_rules, toxicity
from staffwise.llm.measures import Measures
from staffwise.sources.tables import read_table

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, held_out string"
# Made up for these tests: a null, an empty, a letterless and a very long text, a repeated row and a null id.
ODD_ROWS = [
    (1, None, "en", None, None, "x", "y"),
    (2, "", None, "s", 0, "x", None),
    (3, "12 34 !!", "en", "s", 8, None, "y"),
    (4, "the cat and the dog " * 60_000, "en", "s", 1, "x", "y"),
    (4, "the cat and the dog " * 60_000, "en", "s", 1, "x", "y"),
    (None, "der Hund und die Katze", "de", "s", 1, "x", "y"),
]


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="module")
def docs(spark, folder):
    return read_table(spark, folder, "documents")


@pytest.fixture(scope="module")
def labels(spark, folder):
    return read_table(spark, folder, "labels")


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD_ROWS, SCHEMA)


def test_languages_of_held_out_documents(spark, folder, docs):
    rows = language_id.document_languages(spark, folder).where("held_out").join(docs, "doc_id").collect()
    assert len(rows) > 100
    assert np.mean([r.lang_pred == r.lang for r in rows]) > 0.95
    assert all(r.accepted for r in rows)


def test_languages_of_odd_rows(odd, docs):
    model = language_id.train_languages(docs)
    rows = language_id.identify_languages(odd, model).collect()
    assert sorted((r.doc_id or 0, r.lang_pred) for r in rows) == [(0, "de"), (1, "und"), (2, "und"), (3, "und"), (4, "en"), (4, "en")]
    assert all(0 <= r.score <= 1 for r in rows)
    kept = language_id.keep_known_languages(odd, model)
    assert kept.schema == odd.schema
    assert kept.count() == 3
    assert language_id.keep_known_languages(odd.limit(0), model).count() == 0


def test_an_unknown_language_is_rejected(docs):
    model = language_id.train_languages(docs)
    text = "Кошка сидит на окне и смотрит на птиц, которые летят над рекой"
    assert not model.accepts(*model.predict(text.encode()))


def test_hundreds_of_languages_are_all_learned(spark):
    """300 made-up languages of a few hundred words each, and a bounded number of documents to learn from."""
    rng = random.Random(1)
    rows = []
    for number in range(300):
        words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(4, 8))) for _ in range(60)]
        rows += [(400 * number + i, " ".join(rng.choices(words, k=60)), f"l{number}") for i in range(50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train_languages(docs)
    assert len(model.languages) == 300
    found = language_id.identify_languages(docs, model).where("held_out").join(docs, "doc_id").collect()
    assert np.mean([r.lang_pred == r.lang for r in found]) > 0.9


def test_languages_without_training_rows(odd):
    model = language_id.train_languages(odd.limit(0))
    assert {r.lang_pred for r in language_id.identify_languages(odd, model).collect()} == {"und"}


def test_toxicity_of_held_out_documents(spark):
    """A few hundred toxic documents to learn from, in four languages, some with only a dozen."""
    folder = os.path.join(data_root(), "sf0.1")
    rows = toxicity.document_toxicity(spark, folder).where("held_out").join(read_table(spark, folder, "labels"), "doc_id").collect()
    toxic, other = [r for r in rows if r.toxic], [r for r in rows if not r.toxic]
    assert len(toxic) > 50
    assert np.mean([r.predicted for r in toxic]) > 0.75
    assert np.mean([r.predicted for r in other]) < 0.01


def test_toxicity_of_odd_rows(odd, docs, labels):
    model = toxicity.train_toxicity(docs, labels.union(labels))
    rows = toxicity.score_toxicity(odd, model).collect()
    assert len(rows) == len(ODD_ROWS) and all(0 <= r.score <= 1 for r in rows)
    assert toxicity.drop_toxic(odd, model).schema == odd.schema
    untrained = toxicity.train_toxicity(docs, labels.limit(0))
    assert toxicity.drop_toxic(odd, untrained).count() == len(ODD_ROWS)


def test_quality_of_held_out_documents(spark, folder, labels):
    rows = quality_rank.document_quality(spark, folder).where("held_out").join(labels, "doc_id").collect()
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.95


def test_quality_is_learned_from_words_too(spark):
    """Made-up texts that differ in nothing but which words they use."""
    rng = random.Random(2)
    words = [["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(80)] for _ in range(2)]
    docs = spark.createDataFrame([(i, " ".join(rng.sample(words[i % 2], 60))) for i in range(600)], "doc_id long, text string")
    known = docs.selectExpr("doc_id", "CAST(doc_id % 2 AS int) AS quality")
    rows = quality_rank.score_quality(docs, quality_rank.train_quality(docs, known)).where("held_out").collect()
    assert len(rows) > 100 and np.mean([r.predicted == r.doc_id % 2 for r in rows]) > 0.9


def test_quality_mark_is_a_quantile_of_all_documents(docs, labels):
    known = labels.where(quality_rank.fold(quality_rank.FOLDS) != quality_rank.HELD_OUT).toPandas()
    model = quality_rank.train_quality(docs, labels, per_class=20)
    rows = quality_rank.score_quality(docs, model).collect()
    assert abs(np.mean([r.predicted == 0 for r in rows]) - np.mean(known.quality == 0)) < 0.005


def test_quality_of_odd_rows(odd, docs, labels):
    for known in (labels, labels.limit(0)):
        rows = quality_rank.score_quality(odd, quality_rank.train_quality(docs, known)).collect()
        assert len(rows) == len(ODD_ROWS) and all(0 <= r.score <= 1 for r in rows)


def _plain_measures(text: str) -> tuple:
    """The counts, worked out word by word."""
    words = [w for w in "".join(" " if c in " \t\n\x0b\x0c\r" else c for c in text).split(" ") if w]
    lines = [x for x in text.split("\n") if x.strip(" \t\x0b\x0c\r")]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    return (
        len(words),
        sum(map(len, words)),
        sum(c in "#*$%&|<>" for c in text),
        sum(x in lines[:i] for i, x in enumerate(lines)),
        len(covered),
    )


def test_measures_against_plain_counting():
    rng = random.Random(5)
    parts = ["a", "b", "é", "中", "#", "a$", " ", " ", " ", "\n", "\t", "\x0b", " ", "\x85", "a b c "]
    for _ in range(500):
        text = "".join(rng.choices(parts, k=rng.randint(0, 40)))
        m = Measures(text.encode())
        assert (m.n_words, m.word_chars, m.n_symbols, m.n_dup_lines, m.n_repeat_words) == _plain_measures(text), repr(text)


def test_rules_keep_the_same_documents_in_any_order(odd, docs):
    order = quality_rules.rule_order(docs)
    assert sorted(order) == sorted(quality_rules.RULES)
    texts = [r.text.encode() for r in docs.limit(200).collect()]
    for text in texts:
        assert quality_rules.passes(Measures(text), order) == quality_rules.passes(Measures(text), order[::-1])
    rows = quality_rules.check_quality(odd, quality_rules.rule_order(odd.limit(0))).collect()
    assert {r.doc_id for r in rows if r.base_failed} == {1, 2, 3, 4, None}
