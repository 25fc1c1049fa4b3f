"""Incremental curation of provider extracts, file by file.

Extract files arrive over several runs and a file may arrive again with changed
content. Each run fingerprints every arriving file with an order-independent
aggregate over its rows, compares the fingerprints with the manifest of files already
curated, and curates only new or changed files. Month fallbacks are decided per file,
so curating one file never changes another file's rows.

Each file is a part of the curated table, and all parts of a run are replaced in one step,
so readers never miss a file's rows or see a mix of old and new ones. A new version of the
manifest is published after the table, so a run stopped at any point simply reprocesses the
same files on restart and writes the same rows again.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampNTZType

from staffwise.operators import curate as cur
from staffwise.session import run_folder
from staffwise.sources import provider_extracts
from staffwise.sources.files import current_version, publish
from staffwise.sources.tables import EXTRACT_TEXT_COLUMNS
from staffwise.sources.versions import read_parts, replace_parts

INCREMENTAL_SCHEMA = StructType(
    [
        StructField("source_file", StringType()),
        StructField("line_no", LongType()),
        StructField("PROVNUM", StringType()),
        StructField("PROVNAME", StringType()),
        StructField("STATE", StringType()),
        StructField("PROCESSING_DATE", TimestampNTZType()),
        StructField("month", StringType()),
        StructField("TOTAL_HPRD_REPORTED", DoubleType()),
        StructField("TOTAL_HPRD_ADJ", DoubleType()),
        StructField("TOTAL_HPRD", DoubleType()),
    ]
)


def file_fingerprints(extracts: DataFrame) -> DataFrame:
    """One row per ``source_file``: row count and two sums of row hashes.

    The sums do not depend on row order and change when any value of any row changes;
    they are combined on the map side, so a file of any size costs one small aggregate.
    Spark's hashes pass over nulls, so each value is hashed with a flag that says whether it
    is there: moving a value to an empty neighbouring column changes the sums.
    """
    values = ["line_no", *EXTRACT_TEXT_COLUMNS]
    cols = [*values, *[F.col(c).isNull() for c in values]]
    return extracts.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.xxhash64(*cols).cast("decimal(38,0)")).alias("hash_a"),
        F.sum(F.hash(*cols).cast("decimal(38,0)")).alias("hash_b"),
    )


def files_to_curate(spark: SparkSession, arriving: DataFrame, manifest_path: str) -> DataFrame:
    """Fingerprints of the arriving files that are new or changed since the manifest."""
    prints = file_fingerprints(arriving)
    version = current_version(spark, manifest_path)
    if version is None:
        return prints
    done = spark.read.parquet(os.path.join(manifest_path, version))
    return prints.join(done, ["source_file", "rows", "hash_a", "hash_b"], "left_anti")


def curate_increment(spark: SparkSession, arriving: DataFrame, table_path: str, manifest_path: str) -> int:
    """Curate the new or changed files of ``arriving`` into the table at ``table_path``.

    Returns the number of files curated in this run (0 when everything is current).
    """
    todo = files_to_curate(spark, arriving, manifest_path).checkpoint(eager=True)
    n_files = todo.count()
    if n_files == 0:
        return 0
    rows = arriving.join(todo.select("source_file"), "source_file", "left_semi")
    curated = cur.curate_provider_snapshot(rows).select(*INCREMENTAL_SCHEMA.names)
    replace_parts(spark, table_path, curated.withColumn("file", F.col("source_file")), "file")
    manifest, earlier = todo, current_version(spark, manifest_path)
    if earlier is not None:
        done = spark.read.parquet(os.path.join(manifest_path, earlier))
        manifest = done.join(todo.select("source_file"), "source_file", "left_anti").unionByName(todo)
    version = f"files-{uuid.uuid4().hex}"
    manifest.write.parquet(os.path.join(manifest_path, version))
    publish(spark, manifest_path, version)
    return n_files


def read_incremental(spark: SparkSession, table_path: str) -> DataFrame:
    """The incrementally curated table in its column order."""
    return read_parts(spark, table_path, INCREMENTAL_SCHEMA)


def incremental_curate_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Curate the extracts of ``folder`` incrementally into a table in a new run folder.

    The first run curates every file; the second finds every file current and does no
    work, as a scheduled rerun would. Returns the curated table.
    """
    run = run_folder(spark, "incremental_curated")
    table = os.path.join(run, "curated")
    manifest = os.path.join(run, "manifest")
    extracts = provider_extracts(spark, folder)
    curate_increment(spark, extracts, table, manifest)
    curate_increment(spark, extracts, table, manifest)
    return read_incremental(spark, table)
