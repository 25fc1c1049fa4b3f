"""A corpus made ready for training: cleaned, free of copies, and packed.

Each stage takes the session, the documents that the stage before kept and the folder of
the other tables. ``run`` applies all of them, and writes each stage's result to the
shared checkpoint folder, where the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from staffwise.llm.language_id import keep_known_languages, train_languages
from staffwise.llm.line_dedup import remove_repeated_lines
from staffwise.llm.packing import pack_documents
from staffwise.llm.rows import documents
from staffwise.llm.simhash import keep_one_of_each_group
from staffwise.llm.toxicity import drop_toxic, train_toxicity
from staffwise.session import run_folder
from staffwise.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the languages that the corpus itself labels."""
    return keep_known_languages(docs, train_languages(docs))


def not_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that aren't toxic, as the table of labels marks it."""
    return drop_toxic(docs, train_toxicity(docs, read_table(spark, sf_dir, "labels")))


def unrepeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones hold."""
    return remove_repeated_lines(docs)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return keep_one_of_each_group(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of the documents lies in the training sequences."""
    return pack_documents(docs)


STAGES = [
    ("language ID", known_language),
    ("toxicity", not_toxic),
    ("line dedup", unrepeated_lines),
    ("SimHash near-dedup", one_of_near_duplicates),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``sf_dir``."""
    out, docs = run_folder(spark, "corpus-pipeline"), documents(spark, sf_dir)
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(out, str(number))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
