"""Token counts that are worked out once per distinct text and tokenizer.

A store holds the counts of all texts seen before, under a digest of the tokenizer and a
digest of the text. A run joins its documents with the store, tokenizes only distinct texts
that it lacks, and appends their counts. Later runs over grown or overlapping corpora
tokenize new texts alone.
"""

from __future__ import annotations

import hashlib
import os
from dataclasses import dataclass
from functools import cache

import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffwise.llm.blocks import blocks
from staffwise.llm.rows import documents, map_texts
from staffwise.session import run_folder
from staffwise.sources.files import path_exists

TOKEN_LIMIT = 2048
WORD_PIECES = "word_bpe_49k.json"
STORED = "digest binary, n_tokens long"
# A worker remembers the counts of words of up to so many bytes, and begins anew after so many words.
REMEMBERED_BYTES = 64
REMEMBERED_WORDS = 1 << 19


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's file, which must lie at ``path`` on every machine: ``.json`` for the
    tokenizers library, ``.model`` for sentencepiece.

    ``by_word`` says that the tokenizer drops white space, never joins characters across it
    and reads capital letters as small ones. Texts that differ only there then share a count.
    """

    path: str
    by_word: bool = False

    def version(self) -> str:
        """A digest of the file and of the library that reads it."""
        library = sentencepiece if self.path.endswith(".model") else tokenizers
        with open(self.path, "rb") as file:
            return hashlib.sha256(library.__version__.encode() + file.read()).hexdigest()


class TokenCounter:
    """Numbers of tokens as the tokenizer's own library gives them, without added marks."""

    def __init__(self, vocabulary: Vocabulary):
        self.by_word = vocabulary.by_word
        self.known: dict[bytes, int] = {}
        if vocabulary.path.endswith(".model"):
            pieces = sentencepiece.SentencePieceProcessor(model_file=vocabulary.path)
            self.sizes = lambda texts: list(map(len, pieces.encode(texts, num_threads=1)))
        else:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
            library = tokenizers.Tokenizer.from_file(vocabulary.path)
            library.no_truncation()
            library.no_padding()
            self.sizes = lambda texts: list(map(len, library.encode_batch_fast(texts, add_special_tokens=False)))

    def count(self, text: bytes) -> int:
        """The number of tokens of ``text``."""
        if not self.by_word:
            return self.sizes([text.decode("utf-8", "replace")])[0]
        return sum(self._count_words(part.split()) for part in blocks(text))

    def _count_words(self, words: list[bytes]) -> int:
        if len(self.known) > REMEMBERED_WORDS:
            self.known = {}
        new = list(set(words).difference(self.known))
        self.known.update(zip(new, self.sizes([word.decode("utf-8", "replace") for word in new])))
        total = sum(map(self.known.__getitem__, words))
        for word in new:
            if len(word) > REMEMBERED_BYTES:
                del self.known[word]
        return total


@cache
def token_counter(vocabulary: Vocabulary) -> TokenCounter:
    """The worker's counter for ``vocabulary``."""
    return TokenCounter(vocabulary)


def content(vocabulary: Vocabulary) -> Column:
    """The text of a document without what makes no difference to its tokens; null counts as empty."""
    text = F.coalesce("text", F.lit(""))
    if not vocabulary.by_word:
        return text
    spaced = F.trim(F.regexp_replace(text, r"[ \t\n\x0B\f\r]+", " "))
    # Special marks such as <|endoftext|> are told by their letter case, and accents may
    # combine with small letters only.
    plain = (F.octet_length(text) == F.char_length(text)) & ~F.contains(text, F.lit("<|"))
    return F.when(plain, F.lower(spaced)).otherwise(spaced)


def count_tokens(docs: DataFrame, vocabulary: Vocabulary, store: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Per document: doc_id, n_bytes (UTF-8), n_tokens and whether they are more than ``limit``.

    Every row of ``docs`` gives one, repeated and absent ids included; a null text counts as
    empty. ``store`` is a folder that all machines see. It may be new, or hold the counts of
    earlier runs and other tokenizers. A run that stops while it appends leaves counts that
    are right and are used by the next one.
    """
    spark = docs.sparkSession
    path = os.path.join(store, f"tokenizer={vocabulary.version()}")

    def stored() -> DataFrame:
        rows = spark.read.schema(STORED).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], STORED)
        return rows.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))

    def count(texts: list[bytes]) -> dict[str, list]:
        return {"n_tokens": list(map(token_counter(vocabulary).count, texts))}

    digest = F.unhex(F.sha2(content(vocabulary).cast("binary"), 256)).alias("digest")
    # Copies meet on the map side, so a text that fills much of the corpus is shuffled once a task.
    distinct = docs.select(digest, content(vocabulary).alias("text")).groupBy("digest").agg(F.any_value("text").alias("text"))
    missing = distinct.join(stored(), "digest", "left_anti")
    map_texts(missing, count, "n_tokens long", ("digest",)).write.mode("append").parquet(path)
    rows = docs.select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"), digest)
    return rows.join(stored(), "digest").select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def document_token_counts(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Count the tokens of the ``documents`` of ``folder`` with the public word-piece
    tokenizer in TOKENIZER_DIR. Without a ``store``, the run begins a new one."""
    vocabulary = Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], WORD_PIECES), by_word=True)
    return count_tokens(documents(spark, folder), vocabulary, store or run_folder(spark, "token_counts"))
