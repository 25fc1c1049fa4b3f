"""Drawing the documents whose words are most like those of a target corpus.

Words, or words and word pairs, are hashed into buckets. A bucket that is more frequent in
the target than in the corpus has a positive gain. A document's weight is its mean gain, and
random noise of the Gumbel distribution on top of it makes the highest scores a sample drawn
by weight, without replacement.

The words of a corpus have a short head and a long tail. The most frequent ones are sent to
all tasks with their CRC-32 worked out; a pair continues from the state of its first word.
All others are hashed where they are met, so the totals are exact whatever the head holds.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffwise.llm.blocks import blocks
from staffwise.llm.rows import documents, id_text, map_texts, slices
from staffwise.session import checkpoint_root
from staffwise.sources.tables import read_table

BUCKETS = 10_000
LONGEST_RUN = 1
LEAST_WORDS = 20
DRAWN_PERCENT = 10
SEED = 2024

# The head that is sent to all tasks: so many features, each of so many bytes at most.
HEAD_FEATURES = 1 << 15
HEAD_BYTES = 48
# Frequent features that a few megabytes of text put forward for the head.
PUT_FORWARD = 4000

# Capital letters become small ones, and whatever is no digit, letter or part of a longer character a space.
WORD_BYTES = bytes(
    byte + 32 if 65 <= byte <= 90 else byte if 48 <= byte <= 57 or 97 <= byte <= 122 or byte >= 128 else 32 for byte in range(256)
)


def words_and_pairs(text: bytes, longest_run: int) -> Iterator[tuple[list[bytes], list[tuple[bytes, bytes]]]]:
    """The words of ``text`` and, if runs of two are wanted, its pairs of neighbours, a part at a time."""
    last: list[bytes] = []
    for part in blocks(text):
        words = part.translate(WORD_BYTES).split()
        joined = last + words
        yield words, list(zip(joined, joined[1:])) if longest_run > 1 else []
        last = joined[-1:]


class WordStates(dict):
    """CRC-32 states of frequent words; any other word's is worked out when asked for."""

    def __missing__(self, word: bytes) -> int:
        return zlib.crc32(word)


class PairBuckets(dict):
    """Buckets of frequent pairs; any other pair's follows from the state of its first word."""

    def __init__(self, pairs: dict, states: WordStates, buckets: int):
        super().__init__(pairs)
        self.states, self.buckets = states, buckets

    def __missing__(self, pair: tuple[bytes, bytes]) -> int:
        return zlib.crc32(b" " + pair[1], self.states[pair[0]]) % self.buckets


class Vocabulary:
    """Finds the bucket of every feature, quickly for those of ``head``: words, and pairs joined by a space."""

    def __init__(self, head: list[bytes], buckets: int = BUCKETS, longest_run: int = LONGEST_RUN):
        if longest_run not in (1, 2):
            raise ValueError(f"runs of up to {longest_run} words aren't supported, only of one or two")
        self.buckets, self.longest_run = buckets, longest_run
        self.states = WordStates((f, zlib.crc32(f)) for f in head if b" " not in f)
        self.pairs = PairBuckets({tuple(f.split(b" ")): zlib.crc32(f) % buckets for f in head if b" " in f}, self.states, buckets)

    def __reduce__(self):
        return Vocabulary, ([*self.states, *map(b" ".join, self.pairs)], self.buckets, self.longest_run)

    def bucket_runs(self, text: bytes) -> Iterator[tuple[np.ndarray, int]]:
        """The buckets of all features of ``text`` and the number of words they stand for, a part at a time."""
        for words, pairs in words_and_pairs(text, self.longest_run):
            found = np.fromiter(map(self.states.__getitem__, words), np.int64, len(words)) % self.buckets
            if pairs:
                found = np.concatenate([found, np.fromiter(map(self.pairs.__getitem__, pairs), np.int64, len(pairs))])
            yield found, len(words)


def head_features(texts: DataFrame, longest_run: int = LONGEST_RUN) -> list[bytes]:
    """The most frequent features of ``texts``, ``HEAD_FEATURES`` at most, each of a bounded length."""

    def put_forward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, part in slices(batch, "text"):
                counts: Counter = Counter()
                for text in part:
                    for words, pairs in words_and_pairs(text, longest_run):
                        counts.update(words)
                        counts.update(map(b" ".join, pairs))
                frequent = [(f, n) for f, n in counts.most_common(PUT_FORWARD) if len(f) <= HEAD_BYTES]
                columns = zip(*frequent) if frequent else ([], [])
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns, (pa.binary(), pa.int64()))), ["feature", "n"])

    counted = texts.select("text").mapInArrow(put_forward, "feature binary, n long").groupBy("feature").agg(F.sum("n").alias("n"))
    return [bytes(r.feature) for r in counted.orderBy(F.desc("n"), "feature").limit(HEAD_FEATURES).collect()]


def bucket_totals(texts: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """How many features of all ``texts`` fall in each bucket."""

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocabulary.buckets, np.int64)
        for batch in batches:
            for _, part in slices(batch, "text"):
                for text in part:
                    for found, _ in vocabulary.bucket_runs(text):
                        np.add.at(counts, found, 1)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])

    summed = texts.select("text").mapInArrow(total, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    totals = np.zeros(vocabulary.buckets, np.int64)
    for row in summed.collect():  # a row per bucket at most
        totals[row.bucket] = row.n
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much more frequent each bucket is in the target, one added to every count."""
    above = (target + 1) * float(corpus.sum() + len(corpus))
    below = (corpus + 1) * float(target.sum() + len(target))
    return np.floor(1000 * np.log(above / below)).astype(np.int64)


def weigh_documents(docs: DataFrame, vocabulary: Vocabulary, gains: np.ndarray) -> DataFrame:
    """Per document: doc_id, n_features, n_words and weight, the floored mean gain of its features or 0."""

    def weigh(texts: list[bytes]) -> dict[str, list]:
        made: dict[str, list] = {"n_features": [], "n_words": [], "weight": []}
        for text in texts:
            features = n_words = gain = 0
            for found, words in vocabulary.bucket_runs(text):
                features, n_words, gain = features + len(found), n_words + words, gain + int(gains[found].sum())
            for name, value in zip(made, (features, n_words, gain // features if features else 0)):
                made[name].append(value)
        return made

    return map_texts(docs, weigh, "n_features long, n_words long, weight long")


def draw_highest(scored: DataFrame, share_percent: int = DRAWN_PERCENT) -> DataFrame:
    """``scored`` with the rank of the rows drawn: of those in_draw, ``share_percent`` with the highest scores.

    Ties go to the smaller doc_id. Rows are counted by score first, and only rows with one of the
    drawn scores are put in order, each score by itself. Scores are whole thousandths of a
    logarithm, so however many rows there are, there are only some ten thousand scores.
    """
    entered = scored.where("in_draw")
    drawn = share_percent * entered.count() // 100
    through = F.sum("rows").over(Window.orderBy(F.desc("score")))
    places = (
        entered.groupBy("score").agg(F.count("*").alias("rows")).withColumn("above", through - F.col("rows")).where(F.col("above") < drawn)
    )
    lowest = places.agg(F.min("score")).first()[0]
    near = F.col("in_draw") & (F.col("score") >= F.lit(lowest)) if lowest is not None else F.lit(False)
    place = F.col("above") + F.row_number().over(Window.partitionBy("score").orderBy("doc_id"))
    ranked = scored.where(near).join(places.select("score", "above"), "score")
    ranked = ranked.withColumn("rank", place).withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    rest = scored.where(~near).withColumn("rank", F.lit(None).cast("long"))
    return rest.unionByName(ranked.select(*rest.columns))


def resample_toward(docs: DataFrame, target: DataFrame, longest_run: int = LONGEST_RUN, seed: int = SEED) -> DataFrame:
    """Per document: doc_id, n_features, weight, score and its rank among the drawn ones, or null.

    ``target`` holds texts of the wanted kind. Only documents of ``LEAST_WORDS`` words or more
    can be drawn. A null text has no words. Rows with equal ids are told apart by their weights
    alone, and an absent id counts as the smallest.
    """
    checkpoint_root(docs.sparkSession)
    vocabulary = Vocabulary(head_features(docs, longest_run), BUCKETS, longest_run)
    gains = bucket_gains(bucket_totals(docs, vocabulary), bucket_totals(target, vocabulary))
    # A draw from 0 to 2 ** 32 - 1 that depends on the seed and the id alone.
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), id_text()), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((draw + 0.5) / float(1 << 32))))
    scored = (
        weigh_documents(docs, vocabulary, gains)
        .withColumn("score", F.col("weight") + noise)
        .withColumn("in_draw", F.col("n_words") >= LEAST_WORDS)
        .checkpoint()
    )
    return draw_highest(scored).select("doc_id", "n_features", "weight", "score", "rank")


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a tenth of the ``documents`` of ``folder``, those most like its ``benchmark`` texts."""
    return resample_toward(documents(spark, folder), read_table(spark, folder, "benchmark"))
