"""Alerts for providers whose quarter is still incomplete when it is due.

Submissions are read as a file stream. Time passes as they say: the latest time of receipt seen
so far is the clock. A quarter is due on the same day for all providers, so each batch looks
only for quarters that have come due since the batch before and decides those once, for every
provider that is watched. A provider is watched from its submissions for that quarter or the
one before, so it is also found when nothing of the quarter arrived.

Everything lies in one store: the stream's progress, the days received, the clock and the
alerts. Each batch has its own folders there, and a batch that is replayed after a failure
writes them anew from the same rows, so no alert is lost or repeated.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staffwise.functions import quarter_of
from staffwise.session import run_folder
from staffwise.sources.files import balanced_by, path_exists, table_stream_location, write_parquet
from staffwise.streaming.daily import submission_stream

DAYS_TO_REPORT = 45  # after a quarter's last day
DAYS_SCHEMA = "provnum string, workdate date, received date, batch bigint, quarter_start date"
CLOCK_SCHEMA = "today date, batch bigint"
ALERTS_SCHEMA = "provnum string, quarter string, due_date date, received_days bigint, missing_days bigint, batch bigint"


def _next_quarter(start: Column) -> Column:
    return F.add_months(start, 3)


def _due(start: Column) -> Column:
    return F.date_add(_next_quarter(start), DAYS_TO_REPORT - 1)


def _read(spark: SparkSession, store: str, table: str, schema: str) -> DataFrame:
    path = os.path.join(store, table)
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def incomplete_quarters(days: DataFrame, since: dt.date | None, today: dt.date) -> DataFrame:
    """The watched providers with missing days in the quarters due from ``since`` up to the day before ``today``.

    ``days`` holds provider-days with the date of receipt and the first day of their quarter.
    """
    start, following = F.col("quarter_start"), _next_quarter(F.col("quarter_start"))
    if since is not None:
        days = days.where(_due(following) >= F.lit(since))
    watched = F.inline(F.array(
        F.struct(start.alias("start"), F.col("workdate").alias("day")),
        F.struct(following.alias("start"), F.lit(None).cast("date").alias("day")),
    ))
    due = _due(F.col("start"))
    newly_due = (due < F.lit(today)) & (F.lit(True) if since is None else due >= F.lit(since))
    in_time = days.select("provnum", "received", watched).where(newly_due & (F.col("received") <= due))
    counts = in_time.groupBy("provnum", "start").agg(F.count_distinct("day").alias("received_days"))
    length = F.date_diff(_next_quarter(F.col("start")), F.col("start"))
    return counts.select(
        "provnum", quarter_of(F.col("start")).alias("quarter"), due.alias("due_date"), "received_days",
        (length - F.col("received_days")).alias("missing_days"),
    ).where("missing_days > 0")


def raise_alerts(submissions: DataFrame, store: str, batch_id: int) -> None:
    """Add ``submissions`` to ``store`` as batch ``batch_id`` and write the alerts that have come due.

    Submissions without a provider number, work date or time of receipt are left out.
    """
    spark = submissions.sparkSession
    received = F.col("submitted_at").cast("date")
    days = (
        submissions.na.drop(subset=["provnum", "workdate", "submitted_at"])
        .groupBy("provnum", "workdate").agg(F.min(received).alias("received"), F.max(received).alias("last_received"))
        .withColumn("quarter_start", F.trunc("workdate", "quarter"))
    )
    write_parquet(balanced_by(days, "quarter_start"), os.path.join(store, "days", f"batch={batch_id}"), ["quarter_start"])
    before = _read(spark, store, "clock", CLOCK_SCHEMA).where(F.col("batch") < batch_id).agg(F.max("today")).first()[0]
    written = _read(spark, store, "days", f"{DAYS_SCHEMA}, last_received date").where(F.col("batch") <= batch_id)
    latest = written.where(F.col("batch") == batch_id).agg(F.max("last_received")).first()[0]
    today = max((day for day in (before, latest) if day is not None), default=None)
    if today is None:
        return
    write_parquet(incomplete_quarters(written, before, today), os.path.join(store, "alerts", f"batch={batch_id}"))
    write_parquet(spark.createDataFrame([(today,)], "today date"), os.path.join(store, "clock", f"batch={batch_id}"))


def read_alerts(spark: SparkSession, store: str) -> DataFrame:
    """All alerts raised so far."""
    return _read(spark, store, "alerts", ALERTS_SCHEMA).drop("batch")


def start_alert_stream(stream: DataFrame, store: str, available_now: bool = True) -> StreamingQuery:
    """Start raising alerts from ``stream`` into ``store``, and go on where an earlier run stopped.

    Within a batch, submissions may come in any order. One that comes in a later batch than the
    alert of its quarter changes nothing. ``available_now`` processes what has landed and stops.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        raise_alerts(batch, store, batch_id)

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", os.path.join(store, "progress"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def incomplete_quarter_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Raise the alerts of the submissions of ``folder``, read as a file stream, in a new run folder."""
    store = run_folder(spark, "quarter_alerts")
    source, glob = table_stream_location(spark, folder, "daily_staffing")
    start_alert_stream(submission_stream(spark, source, file_glob=glob), store).awaitTermination()
    return read_alerts(spark, store)
