"""Streaming upkeep of the daily staffing tables.

Submissions land as Parquet files in a folder and are read as a file stream with the
declared submission schema. Every micro-batch is merged into the provider-day table
(latest ``submitted_at`` wins, partitioned by work month); the monthly nurse-hours
mart is then recomputed for just the months the batch touched, and those months are
replaced in one step.

Both steps are idempotent, so when a batch is replayed after a failure (the sink is
at-least-once) nothing is counted twice, and a late row or correction lands in its
workdate's month whenever it arrives: there is no watermark and nothing is dropped
for lateness. Progress is kept in the query's checkpoint folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from staffwise.operators import daily as d
from staffwise.plans.daily import read_current, touched_months, upsert_into
from staffwise.session import run_folder
from staffwise.sources.files import table_stream_location
from staffwise.sources.tables import DAILY_STAFFING_SCHEMA
from staffwise.sources.versions import expire_parts, read_parts, replace_parts

NURSE_HOURS_SCHEMA = StructType(
    [
        StructField("PROVNUM", StringType()),
        StructField("PROVNAME", StringType()),
        StructField("STATE", StringType()),
        StructField("month", StringType()),
        StructField("total_hours", DoubleType()),
    ]
)


def submission_stream(
    spark: SparkSession,
    source_dir: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Daily submissions arriving as Parquet files in ``source_dir``, read as a stream.

    ``file_glob`` restricts the files picked up by name; ``max_files_per_trigger``
    bounds how many new files one micro-batch takes.
    """
    reader = spark.readStream.schema(DAILY_STAFFING_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def refresh_nurse_hours(spark: SparkSession, day_table: str, mart_path: str, months: list[str]) -> None:
    """Recompute total nurse hours for ``months`` from the provider-day table and replace
    those months of the mart in one step; other months are not read or written."""
    if not months:
        return
    current = read_current(spark, day_table, months)
    totals = d.total_nurse_hours(current)
    replace_parts(spark, mart_path, totals.withColumn("work_month", F.col("month")), "work_month")


def read_nurse_hours(spark: SparkSession, mart_path: str) -> DataFrame:
    """The streamed nurse-hours mart in the column order of the batch mart."""
    return read_parts(spark, mart_path, NURSE_HOURS_SCHEMA)


def start_upsert_stream(
    stream: DataFrame,
    day_table: str,
    checkpoint: str,
    nurse_hours_mart: str | None = None,
    available_now: bool = True,
    expire: bool = False,
) -> StreamingQuery:
    """Start applying ``stream`` to the provider-day table at ``day_table``.

    With ``nurse_hours_mart`` set, the monthly nurse-hours mart is kept current too.
    ``available_now`` processes what has landed and stops; otherwise the query keeps
    running and picks up new files as they land. ``expire`` removes months that a batch has
    replaced, so that disk use stays bounded; readers must then use ``open_parts``.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        upsert_into(spark, batch, day_table)
        if nurse_hours_mart is not None:
            refresh_nurse_hours(spark, day_table, nurse_hours_mart, touched_months(batch))
        for table in (day_table, nurse_hours_mart) if expire else ():
            if table is not None:
                expire_parts(spark, table)

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_daily_staffing(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the submissions of ``folder`` (its ``daily_staffing`` table, read as a file
    stream) to a provider-day table in a new run folder; return the table."""
    run = run_folder(spark, "daily_stream")
    table = os.path.join(run, "provider_days")
    source, glob = table_stream_location(spark, folder, "daily_staffing")
    stream = submission_stream(spark, source, file_glob=glob)
    start_upsert_stream(stream, table, os.path.join(run, "checkpoint")).awaitTermination()
    return read_current(spark, table)


def stream_daily_nurse_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Keep monthly nurse hours per facility current from the streamed submissions of
    ``folder``; return the mart."""
    run = run_folder(spark, "nurse_hours_stream")
    table = os.path.join(run, "provider_days")
    mart = os.path.join(run, "total_nurse_hours")
    source, glob = table_stream_location(spark, folder, "daily_staffing")
    stream = submission_stream(spark, source, file_glob=glob)
    start_upsert_stream(stream, table, os.path.join(run, "checkpoint"), nurse_hours_mart=mart).awaitTermination()
    return read_nurse_hours(spark, mart)
