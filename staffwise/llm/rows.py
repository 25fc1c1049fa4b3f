"""Running a function of whole texts over a table of documents.

Functions get their texts as UTF-8 bytes, a few megabytes at a time, whatever the size
of the Arrow batches, so that a task's memory does not depend on how rows are batched.
A null text reaches them as an empty one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from staffwise.sources.tables import read_table

SLICE_BYTES = 4 << 20


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of ``folder``."""
    return read_table(spark, folder, "documents")


def id_text() -> Column:
    """A document's id as text; an absent id counts as empty text."""
    return F.coalesce(F.col("doc_id").cast("string"), F.lit(""))


def fold(folds: int) -> Column:
    """The fold, 0 to ``folds`` - 1, that a document's id puts it in."""
    return F.crc32(id_text().cast("binary")) % folds


def slices(batch: pa.RecordBatch, column: str) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Parts of ``batch`` with their texts, each part of about ``SLICE_BYTES`` at most."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
    start = held = 0
    for row, size in enumerate([*sizes, SLICE_BYTES + 1]):
        if held + size > SLICE_BYTES and row > start:
            part = batch.slice(start, row - start)
            values = part.column(column).cast(pa.binary()).to_pylist()
            yield part, [v or b"" for v in values]
            start, held = row, 0
        held += size


def map_texts(
    docs: DataFrame,
    function: Callable[[list[bytes]], dict[str, object]],
    schema: str,
    keys: tuple[str | Column, ...] = ("doc_id",),
) -> DataFrame:
    """One row per document: its ``keys`` and what ``function`` makes of its text.

    ``function`` maps a list of texts to one sequence per column of ``schema``.
    Other columns of ``docs`` are neither read nor returned.
    """
    rows = docs.select(*keys, F.col("text").cast("binary").alias("_text"))
    out = StructType(rows.schema.fields[:-1] + StructType.fromDDL(schema).fields)
    fields = to_arrow_schema(out)
    n_keys = len(keys)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch, "_text"):
                made = function(texts)
                columns = [part.column(i).cast(fields.field(i).type) for i in range(n_keys)]
                columns += [pa.array(made[f.name], f.type) for f in list(fields)[n_keys:]]
                yield pa.RecordBatch.from_arrays(columns, names=fields.names)

    return rows.mapInArrow(run, out)


def keep_texts(docs: DataFrame, keep: Callable[[list[bytes]], object]) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, for whose text ``keep`` is true."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch, "text"):
                yield part.filter(pa.array(keep(texts), pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
