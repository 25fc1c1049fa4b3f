"""Removal of passages that the corpus has seen before, by windows of up to three lines.

Every run of three lines that hold a word is hashed, and so is every run of one or two
such lines that has more than 50 words. Where a hash occurs more than once, the first
occurrence, by doc_id and position, stays and the lines of all later ones are removed.
Since windows overlap, a longer repeated passage is covered and removed whole.
Of any line, the earliest copy always stays somewhere in the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffwise.llm.rows import documents
from staffwise.session import checkpoint_root

WINDOW_LINES = 3
# Shorter windows count only with more words than this.
SHORT_PASSAGE_WORDS = 50
BLANK = r"[ \t\x0B\f\r]*"
WORD = r"[^ \t\x0B\f\r]+"


def _lines() -> Column:
    return F.split("text", "\n")


def _windows(docs: DataFrame) -> DataFrame:
    """One row per window: its document, its first and last line, and 128 bits of hash.

    Rows with equal doc_id and text count as one document.
    """
    spots = docs.select("doc_id", F.xxhash64("text").alias("version"), _lines().alias("lines")).select(
        "doc_id",
        "version",
        F.filter(
            F.transform(
                "lines",
                lambda line, i: F.struct(
                    i.alias("at"), F.rtrim(line).alias("line"), F.regexp_count(line, F.lit(WORD)).alias("words")
                ),
            ),
            lambda spot: ~spot["line"].rlike(f"^{BLANK}$"),
        ).alias("spots"),
    )

    def windows(size: int) -> Column:
        def lines(i: Column) -> list[Column]:
            return [F.col("spots")[i + step] for step in range(size)]

        def window(i: Column) -> Column:
            run = lines(i)
            return F.struct(
                run[0]["at"].alias("first"),
                run[-1]["at"].alias("last"),
                F.xxhash64(*(x["line"] for x in run)).alias("key"),
                F.xxhash64(F.lit(size), *(x["line"] for x in reversed(run))).alias("check"),
            )

        starts = F.sequence(F.lit(0), F.size("spots") - size)
        if size < WINDOW_LINES:
            starts = F.filter(starts, lambda i: sum(x["words"] for x in lines(i)) > SHORT_PASSAGE_WORDS)
        return F.when(F.size("spots") >= size, F.transform(starts, window)).otherwise(F.array())

    found = F.concat(*(windows(size) for size in range(1, WINDOW_LINES + 1)))
    return spots.select("doc_id", "version", F.explode(found).alias("window")).select("doc_id", "version", "window.*")


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, version, spans): the windows of a document that occur earlier in the corpus.

    ``version`` is the hash of the text; a span is the first and last line of a window.
    """
    checkpoint_root(docs.sparkSession)
    windows = _windows(docs).checkpoint()
    place = F.struct("doc_id", "version", "first")
    earliest = (
        windows.groupBy("key", "check")
        .agg(F.count("*").alias("n"), F.min(place).alias("earliest"))
        .where("n > 1")
        .drop("n")
    )
    return (
        windows.join(earliest, ["key", "check"])
        .where(place > F.col("earliest"))
        .groupBy("doc_id", "version")
        .agg(F.collect_set(F.struct("first", "last")).alias("spans"))
    )


def _deduplicated(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as ``doc``, with its remaining ``text`` and the number of ``removed_lines``."""
    spans = repeated_spans(docs).select(F.col("doc_id").alias("span_id"), "version", "spans")
    rows = docs.select(F.struct("*").alias("doc"), "text", "doc_id", F.xxhash64("text").alias("text_version"))
    joined = rows.join(
        spans, F.col("doc_id").eqNullSafe(F.col("span_id")) & (F.col("text_version") == F.col("version")), "left"
    )
    covered = F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s["first"], s["last"]))))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "covered")
    text = F.array_join(F.transform(kept, lambda i: F.col("lines")[i]), "\n")
    return joined.select(
        "doc", "text", F.when(F.col("spans").isNotNull(), _lines()).alias("lines"), covered.alias("covered")
    ).select(
        "doc",
        F.when(F.col("lines").isNull(), F.col("text")).otherwise(text).alias("text"),
        F.when(F.col("lines").isNull(), 0).otherwise(F.size("covered")).alias("removed_lines"),
    )


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without the lines of repeated passages, all other columns and rows as they were.

    ``n_chars``, if there is one, is counted anew for changed texts. A document that was
    seen before as a whole keeps an empty text, unless it has fewer than three lines and at
    most 50 words: such a document is never changed. A null text stays null.
    """
    changed = F.col("removed_lines") > 0
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        length = F.char_length("text").cast(docs.schema["n_chars"].dataType)
        new["n_chars"] = F.when(changed, length).otherwise(F.col("doc")["n_chars"])
    return _deduplicated(docs).select(*(new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` of ``folder`` without repeated passages: doc_id, text and removed_lines."""
    return _deduplicated(documents(spark, folder)).select("doc.doc_id", "text", "removed_lines")
