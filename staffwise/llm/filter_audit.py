"""How quality filters interact: what each removes in every order they could run in.

Which filters a document fails fixes which sets of filters it survives. With five filters
there are 32 sets, so a document becomes a 32-bit word with a bit per set that it survives.
Counting the words' bits by position gives the survivors of every set of filters, and the
figures of all orders follow from those counts without another look at the documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffwise.llm.blocks import blocks
from staffwise.llm.rows import documents, map_texts
from staffwise.session import checkpoint_root
from staffwise.sources.tables import read_table

# A: few words. B: few distinct words. C: many capitals. D: symbols. E: copy of an earlier document.
FILTERS = "ABCDE"
SETS = 1 << len(FILTERS)
COPY = 1 << FILTERS.index("E")

LEAST_WORDS = 200
LEAST_DISTINCT_PERCENT = 50
MOST_CAPITALS_PERCENT = 2
SYMBOLS = b"#$%&*|"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# By the set of filters that a document fails: the word of the sets that it survives.
SURVIVED = np.array([sum(1 << s for s in range(SETS) if not s & failed) for failed in range(SETS)], np.uint32)

REPORT = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long,"
    " good_lost long, toxic_lost long, shapley long"
)


def failed_by_text(text: bytes) -> int:
    """The set of filters A to D that ``text`` fails, filter A being the lowest bit."""
    words, distinct = 0, set()
    for part in blocks(text):
        found = part.split()
        words += len(found)
        distinct.update(found)
    capitals = len(text) - len(text.translate(None, CAPITALS))
    continued = np.count_nonzero(np.frombuffer(text, np.uint8) & 0xC0 == 0x80)
    return (
        (words < LEAST_WORDS)
        | (100 * len(distinct) < LEAST_DISTINCT_PERCENT * words) << 1
        | (100 * capitals > MOST_CAPITALS_PERCENT * (len(text) - int(continued))) << 2
        | any(symbol in text for symbol in SYMBOLS) << 3
    )


def failed_filters(docs: DataFrame) -> DataFrame:
    """(doc_id, source, failed): the set of filters that each document fails.

    A document is a copy if a smaller doc_id has the same text; one without an id is none.
    """

    def judge(texts: list[bytes]) -> dict[str, list]:
        return {"failed": list(map(failed_by_text, texts)), "digest": [hashlib.sha256(t).digest() for t in texts]}

    checkpoint_root(docs.sparkSession)
    judged = map_texts(docs, judge, "failed int, digest binary", ("doc_id", "source")).checkpoint()
    repeated = judged.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    copy = F.when(F.col("doc_id") > F.col("first"), COPY).otherwise(0)
    return judged.join(repeated, "digest", "left").select("doc_id", "source", F.col("failed").bitwiseOR(copy).alias("failed"))


def positional_popcount(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit ``words`` have each bit set, lowest bit first.

    Carry-save adders turn three words of one weight into a sum and a carry of twice the
    weight, all bits at once, until two words at most are left of each weight.
    """
    counts, weight = np.zeros(32, np.int64), 1
    while len(words):
        carries = [words[:0]]
        while len(words) > 2:
            third = len(words) // 3
            a, b, c = words[: 3 * third].reshape(3, third)
            carries.append(a & b | (a ^ b) & c)
            words = np.concatenate([a ^ b ^ c, words[3 * third :]])
        for word in words:
            counts += weight * (word >> np.arange(32, dtype=np.uint32) & 1).astype(np.int64)
        words, weight = np.concatenate(carries), 2 * weight
    return counts


def survivors(marked: DataFrame) -> DataFrame:
    """Per part and set of filters: the documents that survive it, and the good and toxic ones among them.

    ``marked`` has a part, the booleans good and toxic, and the set of failed filters of each document.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = SURVIVED[batch.column("failed").to_numpy()]
            groups: dict[tuple, list[int]] = {}
            for row, key in enumerate(zip(*(batch.column(c).to_pylist() for c in ("part", "good", "toxic")))):
                groups.setdefault(key, []).append(row)
            counts = [positional_popcount(words[rows]) for rows in groups.values()]
            columns = [*map(list, zip(*groups)), counts] if groups else [[], [], [], []]
            types = (pa.string(), pa.bool_(), pa.bool_(), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns, types)), ["part", "good", "toxic", "counts"])

    counted = marked.select("part", "good", "toxic", "failed").mapInArrow(count, "part string, good boolean, toxic boolean, counts array<long>")
    return (
        counted.select("part", "good", "toxic", F.posexplode("counts").alias("filters", "n"))
        .groupBy("part", "filters")
        .agg(F.sum("n").alias("kept"), F.sum(F.when(F.col("good"), F.col("n")).otherwise(0)).alias("good"),
             F.sum(F.when(F.col("toxic"), F.col("n")).otherwise(0)).alias("toxic"))
    )


def report_orders(key: tuple, sets: pa.Table) -> pa.Table:
    """The figures of every order and step of one part, from its survivors of each set."""
    sets = sets.sort_by("filters")
    kept, good, toxic = (sets.column(c).to_pylist() for c in ("kept", "good", "toxic"))
    rows, shares = [], dict.fromkeys(FILTERS, 0)
    for order in permutations(FILTERS):
        before = 0
        for step, letter in enumerate(order, 1):
            own = 1 << FILTERS.index(letter)
            after = before | own
            removed = kept[before] - kept[after]
            shares[letter] += removed
            rows.append([
                key[0].as_py(), "".join(order), step, kept[after], removed, kept[0] - kept[own] - removed,
                kept[SETS - 1 - own] - kept[SETS - 1], good[before] - good[after], toxic[before] - toxic[after],
            ])
            before = after
    rows = [[*row, shares[row[1][row[2] - 1]]] for row in rows]
    names = [column.split()[0] for column in REPORT.split(", ")]
    types = [pa.string(), pa.string(), pa.int32(), *[pa.int64()] * 7]
    return pa.table([pa.array(column, kind) for column, kind in zip(zip(*rows), types)], names)


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """For every part of the corpus, order of the five filters and step in it, in documents:

    those kept after the step, removed in it, failing its filter but removed earlier
    (redundant), failing no other filter (unique_fails), labelled good or toxic among the
    removed, and what the filter removes summed over all orders (shapley).

    A part is a source; documents without one form the part of the empty string. A null text
    counts as empty. A doc_id that is labelled more than once counts with its highest labels.
    """
    marks = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    marked = failed_filters(docs).join(marks, "doc_id", "left").select(
        F.coalesce("source", F.lit("")).alias("part"), "failed",
        F.coalesce(F.col("quality") == 1, F.lit(False)).alias("good"), F.coalesce(F.col("toxic") == 1, F.lit(False)).alias("toxic"),
    )
    return survivors(marked).groupBy("part").applyInArrow(report_orders, REPORT)


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the filters over the ``documents`` and ``labels`` of ``folder``."""
    return audit_filters(documents(spark, folder), read_table(spark, folder, "labels"))
