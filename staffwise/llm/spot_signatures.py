"""Document fingerprints from the words that follow very common ones.

Each common word of a text is an anchor. The next content words after it form a chain,
and the set of hashed chains is the text's fingerprint. Boilerplate has few common words
and so hardly counts. Fingerprints are compared by Jaccard similarity: the sets' sizes
bound it, so only sets of near sizes, in the same or in neighbouring partitions, can
reach a given similarity, and a comparison ends early once it can't.
"""

from __future__ import annotations

import base64
import hashlib
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffwise.llm.common_words import COMMON_WORDS
from staffwise.llm.rows import documents, slices

CHAIN_WORDS = 2
SIMILAR = 0.8
PARTS_PER_TASK = 4


def signatures(text: str) -> np.ndarray:
    """The distinct chain hashes of ``text``, ascending.

    A text without a common word has a chain at every word instead, so only a text
    without words has none.
    """
    content: list[str] = []
    anchors: list[tuple[str, int]] = []
    for word in text.lower().split():
        if word in COMMON_WORDS:
            anchors.append((word, len(content)))
        else:
            content.append(word)
    anchors = anchors or [("", i) for i in range(len(content))]
    chains = {" ".join([word, *content[i : i + CHAIN_WORDS]]) for word, i in anchors}
    return np.unique(np.fromiter((zlib.crc32(c.encode("utf-8", "replace")) for c in chains), np.uint32, len(chains)))


def size_partition(size: int, similar: float = SIMILAR) -> int:
    """The partition of sets of ``size``; sets two or more partitions apart are never ``similar``."""
    return int(math.log(size) / -math.log(similar)) if size else -1


def likeness(a: np.ndarray, b: np.ndarray, at_least: float = 0.0) -> float:
    """The Jaccard similarity of two fingerprints, or 0 if it is below ``at_least``.

    Two empty fingerprints are alike. Sizes that rule ``at_least`` out end it at once.
    """
    if not len(a) and not len(b):
        return 1.0
    if min(len(a), len(b)) < at_least * max(len(a), len(b)):
        return 0.0
    common = len(np.intersect1d(a, b, assume_unique=True))
    found = common / (len(a) + len(b) - common)
    return found if found >= at_least else 0.0


def fingerprint_text(hashes: np.ndarray) -> str:
    """A fingerprint as text: its hashes, four bytes each, in Base64."""
    return base64.b64encode(hashes.astype("<u4").tobytes()).decode("ascii")


def beside_next(docs: DataFrame) -> DataFrame:
    """``docs`` dealt and sorted so that each document is followed by the one with the next doc_id.

    Rows have ``part``, ``ahead``, ``doc_id`` and ``text``. Documents are dealt into
    ranges of doc_ids; the first of each range comes once more, with ``ahead`` set, at
    the end of the range before it, and the first of all at the end of the last one.
    """
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    at = F.coalesce(F.col("doc_id").cast("double"), F.lit(-math.inf))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), at.alias("at"))
    parts = PARTS_PER_TASK * tasks
    found = rows.approxQuantile("at", [i / parts for i in range(parts)], 1 / (4 * parts))
    starts = sorted({*found, *(r[0] for r in rows.agg(F.min("at")).collect() if r[0] is not None)})
    # Every start is some document's doc_id, so no range is empty.
    splits = [-math.inf, *starts[1:], math.inf]
    if len(splits) > 2:
        rows = Bucketizer(splits=splits, inputCol="at", outputCol="part").transform(rows)
    else:
        rows = rows.withColumn("part", F.lit(0.0))
    own = F.struct(F.col("part").cast("int").alias("part"), F.lit(False).alias("ahead"))
    before = F.struct(F.pmod(F.col("part").cast("int") - 1, F.lit(len(splits) - 1)).alias("part"), F.lit(True).alias("ahead"))
    places = F.when(F.col("at").isin(starts), F.array(own, before)).otherwise(F.array(own))
    return (
        rows.select("doc_id", "text", F.explode(places).alias("place"))
        .select("place.part", "place.ahead", "doc_id", "text")
        .repartition(parts, "part")
        .sortWithinPartitions("part", "ahead", "doc_id", F.xxhash64("text"))
    )


FINGERPRINTS = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string,"
    " near_edited double, near_next double, size_partition int"
)


def _compare(text: str, own: np.ndarray, following: str, next_own: np.ndarray) -> tuple:
    moved = len(text) // 4
    edited = text[: len(text) - moved] + following[:moved]
    changed = signatures(edited) if moved else own
    return (
        len(text),
        hashlib.sha256(edited.encode("utf-8", "replace")).hexdigest(),
        fingerprint_text(own),
        fingerprint_text(changed),
        likeness(own, changed),
        likeness(own, next_own),
        size_partition(len(own)),
    )


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """The fingerprint of every document, and how it stands an edit.

    The edited text has the last quarter of the text's characters replaced by as many
    from the start of the next document, by doc_id; the last one is followed by the
    first. Returns the fingerprints of both, their likeness, and the likeness of the
    document to the next one. A null text counts as empty; among equal doc_ids the text
    decides the order, and a null doc_id comes first.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            for part, texts in slices(batch, "text"):
                made = []
                places = zip(*(part.column(c).to_pylist() for c in ("part", "ahead", "doc_id")))
                for (number, ahead, doc_id), data in zip(places, texts):
                    text = data.decode("utf-8", "replace")
                    now = (number, ahead, doc_id, text, signatures(text))
                    if held and held[0] == number and not held[1]:
                        made.append((held[2], *_compare(held[3], held[4], text, now[4])))
                    held = now
                if made:
                    names = [c.split()[0] for c in FINGERPRINTS.split(",")]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*made)], names).cast(arrow)

    arrow = pa.schema(
        [pa.field(n, {"long": pa.int64(), "string": pa.string(), "double": pa.float64(), "int": pa.int32()}[t])
         for n, t in (c.split() for c in FINGERPRINTS.split(","))]
    )
    return beside_next(docs).mapInArrow(run, FINGERPRINTS)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every one of the ``documents`` of ``folder``."""
    return fingerprint_documents(documents(spark, folder))
