"""Rules that documents must pass, checked in the order that rejects most for its cost.

On a bounded sample every rule is timed and its rejections are counted. Rules then run
by falling rejections per second, and a document leaves at the first rule that it fails.
The order decides how much work is done and never which documents are kept.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffwise.llm.measures import Measures
from staffwise.llm.rows import documents, id_text, map_texts

SAMPLE_DOCUMENTS = 2000

# True for a text that breaks the rule.
RULES: dict[str, Callable[[Measures], bool]] = {
    "too few words": lambda m: m.n_words < 50,
    "repeated passages": lambda m: 100 * m.n_repeat_words > 50 * m.n_words,
    "many symbols": lambda m: 10 * m.n_symbols > m.n_words,
    "repeated lines": lambda m: 2 * m.n_dup_lines > len(m.lines),
    "odd word length": lambda m: not 2 * m.n_words <= m.word_chars <= 15 * m.n_words,
    "capitals": lambda m: 100 * m.n_capitals > 30 * m.word_bytes,
    "shouting": lambda m: 10 * m.n_shouts > m.n_words,
    "stuttering": lambda m: 10 * m.n_same_as_next > 3 * m.n_words,
}
BASE_RULES = ("too few words", "repeated passages")


def rule_order(docs: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> list[str]:
    """The names of ``RULES`` by falling rejections per second on a sample of ``docs``."""

    def trial(texts: list[bytes]) -> dict[str, list]:
        made: dict[str, list] = {"broken": [], "seconds": []}
        for text in texts:
            broken, seconds = [], []
            for rule in RULES.values():
                fresh, start = Measures(text), time.perf_counter()
                broken.append(int(rule(fresh)))
                seconds.append(time.perf_counter() - start)
            made["broken"].append(broken)
            made["seconds"].append(seconds)
        return made

    share = sample_documents / max(docs.count(), 1)
    drawn = docs.where(F.pmod(F.xxhash64(id_text(), F.lit(11)), F.lit(1 << 30)) < share * (1 << 30))
    tried = map_texts(drawn, trial, "broken array<int>, seconds array<double>")
    totals = tried.agg(
        *(F.sum(F.col("broken")[i]).alias(f"broken{i}") for i in range(len(RULES))),
        *(F.sum(F.col("seconds")[i]).alias(f"seconds{i}") for i in range(len(RULES))),
    ).first()
    worth = {name: (totals[f"broken{i}"] or 0) / (totals[f"seconds{i}"] or 1.0) for i, name in enumerate(RULES)}
    return sorted(worth, key=worth.get, reverse=True)


def passes(measures: Measures, order: list[str]) -> bool:
    """Whether a text breaks none of the rules; the first broken one ends the search."""
    return not any(RULES[name](measures) for name in order)


def check_quality(docs: DataFrame, order: list[str]) -> DataFrame:
    """The verdict on every document with the counts that it rests on.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed (it breaks one of ``BASE_RULES``) and kept. A null text has no words.
    """

    def check(texts: list[bytes]) -> dict[str, list]:
        measures = [Measures(t) for t in texts]
        made = {"kept": [passes(m, order) for m in measures]}
        made["base_failed"] = [any(RULES[name](m) for name in BASE_RULES) for m in measures]
        for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"):
            made[name] = [getattr(m, name) for m in measures]
        return made

    return map_texts(
        docs,
        check,
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean",
    )


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Check every one of the ``documents`` of ``folder``, rules in the order a sample suggests."""
    docs = documents(spark, folder)
    return check_quality(docs, rule_order(docs))
