"""Packing tokenized documents into training sequences of a fixed length.

Documents are tokenized once, in place. Only the positions and lengths of their pieces
are shuffled. Pieces are dealt into groups at random, and each group is packed by itself
with first-fit decreasing: longest piece first, each into the first sequence with room.
A tournament tree over the sequences' free room finds that sequence in logarithmic time.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffwise.llm.rows import documents, slices
from staffwise.session import checkpoint_root

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
# Large enough that the one part-filled sequence a group may end with hardly counts.
GROUP_PIECES = 16384

RANKS = "byte_bpe_50k.tiktoken"
# The same vocabulary as the tokenizers library reads it.
LIBRARY_FILE = "byte_bpe_50k.json"
END_OF_TEXT = "<|endoftext|>"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


class ByteTokenizer:
    """The public byte-level tokenizer, with the ids that the tokenizers library gives by default.

    tiktoken is several times as fast but can't read some texts, such as a million spaces in
    a row. Those go to the library itself.
    """

    def __init__(self, folder: str):
        self.library_path = os.path.join(folder, LIBRARY_FILE)
        with open(os.path.join(folder, RANKS), "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        marks = {END_OF_TEXT: len(ranks)}
        self.fast = tiktoken.Encoding(RANKS, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=marks)

    @cached_property
    def library(self) -> tokenizers.Tokenizer:
        return tokenizers.Tokenizer.from_file(self.library_path)

    def encode(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            return np.array(self.library.encode(text, add_special_tokens=False).ids, np.uint32)


@cache
def tokenizer(folder: str) -> ByteTokenizer:
    """The worker's tokenizer, read from the vocabulary files in ``folder``."""
    return ByteTokenizer(folder)


def token_ids(text: bytes, encoding: ByteTokenizer) -> np.ndarray:
    """The ids of ``text``, closed by the end-of-document id."""
    return np.append(encoding.encode(text.decode("utf-8", "replace")), END_OF_DOCUMENT).astype("<u4")


def tokenized_pieces(docs: DataFrame, tokenizer_folder: str | None = None, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """The pieces of every document: runs of ``sequence_tokens`` ids and what is left at its end.

    A null or empty text is a document of the end id alone. ``tokenizer_folder``
    must hold the same files on every machine; it defaults to TOKENIZER_DIR.
    """
    folder = tokenizer_folder or os.environ["TOKENIZER_DIR"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tokenizer(folder)
        for batch in batches:
            for part, texts in slices(batch, "text"):
                rows = []
                for doc_id, text in zip(part.column("doc_id").to_pylist(), texts):
                    ids = token_ids(text, encoding)
                    for start in range(0, len(ids), sequence_tokens):
                        piece = ids[start : start + sequence_tokens]
                        rows.append((doc_id, start, len(piece), zlib.crc32(piece), len(ids)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, pa.int64()) for column in zip(*rows)], [c.split()[0] for c in PIECES.split(", ")]
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECES)


def first_fit_decreasing(lengths: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset in it of every item, for bins that hold ``room`` each."""
    leaves = 1 << max(0, int(len(lengths) - 1).bit_length())
    free = [room] * (2 * leaves)  # a parent has the most room that either of its children has
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for item in np.argsort(-lengths, kind="stable").tolist():
        need, node = int(lengths[item]), 1
        while node < leaves:
            node *= 2
            if free[node] < need:
                node += 1
        bins[item], offsets[item] = node - leaves, room - free[node]
        free[node] -= need
        while node > 1:
            node //= 2
            most = max(free[2 * node], free[2 * node + 1])
            if free[node] == most:
                break
            free[node] = most
    return bins, offsets


def pack_pieces(
    pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES
) -> DataFrame:
    """``pieces`` with the sequence and the offset where each of them goes.

    ``pieces`` has the columns of ``tokenized_pieces`` and may be of any size; a group
    of about ``group_pieces`` is packed at a time.
    """
    checkpoint_root(pieces.sparkSession)
    pieces = pieces.checkpoint()
    groups = max(1, round(pieces.count() / group_pieces))

    def pack(key: tuple, group: pa.Table) -> pa.Table:
        group = group.sort_by([(name, "ascending") for name in ("doc_id", "start", "ids_crc32")])
        bins, offsets = first_fit_decreasing(group.column("length").to_numpy(), sequence_tokens)
        return (
            group.drop_columns(["group"])
            .append_column("sequence_id", pa.array(bins + (key[0].as_py() << 32)))
            .append_column("offset", pa.array(offsets))
        )

    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)))
    return dealt.groupBy("group").applyInArrow(pack, f"{PIECES}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """One row per piece of the packed documents.

    It has the piece's doc_id, its ``start`` and ``length`` in the document's ids, the
    CRC-32 of its ids, the document's number of ids, and the sequence and offset where
    it lies. Every id of every document is in exactly one piece.
    """
    return pack_pieces(tokenized_pieces(docs, tokenizer_folder))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the ``documents`` of ``folder``."""
    return pack_documents(documents(spark, folder))
