"""Streaming ingest of landed CSV files into the raw zone.

Landed files arrive as Parquet parts of text lines (``file_path``, ``line_no``,
``line``); a part carries whole landed files. The parts are read as a file stream, so
each new part is picked up exactly once and the query's checkpoint records which
parts are done. Every micro-batch is parsed exactly as the batch ingest parses a
folder and is stored under its own number, so a batch replayed after a failure takes the
place of its earlier attempt instead of adding copies. A ``files`` table names the files of
each batch, with the reason if one can't be parsed. It is written last, and readers take
each file from the latest batch that it names: a file that lands again replaces its earlier
version whole, also when it has no cells or is rejected this time.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staffwise.operators import landing as land
from staffwise.session import run_folder
from staffwise.sources.files import balanced_by, path_exists, table_stream_location, write_parquet
from staffwise.sources.tables import RAW_FILES_SCHEMA

CELL_COLUMNS = ["file_path", "line_no", "column_index", "header", "value"]
CELLS_SCHEMA = "line_no bigint, column_index int, header string, value string, batch bigint, file_path string"
FILES_SCHEMA = "file_path string, reason string, batch bigint"


def landed_line_stream(
    spark: SparkSession,
    source_dir: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Lines of landed files arriving as Parquet parts in ``source_dir``, read as a stream."""
    reader = spark.readStream.schema(RAW_FILES_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def ingest_batch(lines: DataFrame, zone: str, batch_id: int) -> None:
    """Parse the landed files in ``lines`` and store them in ``zone`` as batch ``batch_id``."""
    split = land.split_once(lines)
    cells = balanced_by(land.ingest_cells(split), "file_path")
    write_parquet(cells, os.path.join(zone, "cells", f"batch={batch_id}"), partition_by=["file_path"])
    files = split.select("file_path").distinct().join(land.rejected_files(split), "file_path", "left")
    write_parquet(files, os.path.join(zone, "files", f"batch={batch_id}"))


def start_ingest_stream(stream: DataFrame, zone: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start ingesting ``stream`` into the raw zone at ``zone``, which belongs to this ``checkpoint`` alone.

    ``available_now`` processes what has landed and stops; otherwise the query keeps
    running and picks up new parts as they land.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(batch, zone, batch_id)

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _read_zone(spark: SparkSession, zone: str, table: str, schema: str) -> DataFrame:
    path = os.path.join(zone, table)
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def _latest_files(spark: SparkSession, zone: str) -> DataFrame:
    """One row per landed file: the latest ``batch`` that holds it, and why it was rejected, if it was."""
    files = _read_zone(spark, zone, "files", FILES_SCHEMA)
    latest = files.groupBy("file_path").agg(F.max(F.struct("batch", "reason")).alias("latest"))
    return latest.select("file_path", "latest.*")


def read_zone_cells(spark: SparkSession, zone: str) -> DataFrame:
    """The raw-zone cells in the column order of the batch ingest."""
    cells = _read_zone(spark, zone, "cells", CELLS_SCHEMA)
    return cells.join(_latest_files(spark, zone), ["file_path", "batch"], "left_semi").select(*CELL_COLUMNS)


def read_zone_rejected(spark: SparkSession, zone: str) -> DataFrame:
    """The files the raw zone set aside, with the reason."""
    return _latest_files(spark, zone).where("reason is not null").select("file_path", "reason")


def stream_raw_folder_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the landed files of ``folder`` (its ``raw_files`` table, read as a file
    stream) into a raw zone in a new run folder; return the zone's cells."""
    run = run_folder(spark, "raw_stream")
    zone = os.path.join(run, "raw_zone")
    source, glob = table_stream_location(spark, folder, "raw_files")
    stream = landed_line_stream(spark, source, file_glob=glob)
    start_ingest_stream(stream, zone, os.path.join(run, "checkpoint")).awaitTermination()
    return read_zone_cells(spark, zone)
