"""Bounded training samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffwise.llm.rows import fold, id_text

# About so many rows are drawn at most, whatever the number of labels.
MOST_ROWS = 8192


def balanced_sample(rows: DataFrame, label: str, per_label: int, most_rows: int = MOST_ROWS) -> DataFrame:
    """About ``per_label`` rows of each value of ``label``, drawn by a hash of the doc_id.

    With many values, each has an equal share of ``most_rows`` instead. Rows without a value
    are left out.
    """
    counts = rows.where(F.col(label).isNotNull()).groupBy(F.col(label).alias("_label")).count()
    labels = counts.count()
    shares = counts.select("_label", (min(per_label, most_rows / max(labels, 1)) / F.col("count")).alias("_share"))
    if labels <= most_rows:
        shares = F.broadcast(shares)  # texts stay where they are
    draw = F.pmod(F.xxhash64(id_text(), F.lit(7)), F.lit(1 << 30)) / (1 << 30)
    return rows.join(shares, F.col(label) == F.col("_label")).where(draw < F.col("_share")).drop("_label", "_share")


def labelled_documents(docs: DataFrame, labels: DataFrame, label: str, per_label: int, folds: int, held_out: int) -> DataFrame:
    """(doc_id, text, label) of a sample of about ``per_label`` documents of either class.

    Documents of fold ``held_out`` of ``folds`` are never drawn. A doc_id that is
    labelled more than once counts with its highest label.
    """
    known = labels.where(fold(folds) != held_out).groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    drawn = balanced_sample(known, "label", per_label)
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
