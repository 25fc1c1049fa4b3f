"""Monthly facility marts that are kept current from the changes of each batch alone.

The store at a path holds two tables. ``versions`` has every row that was ever current, with
the rows that it replaced, by run, work month and bucket of providers. ``marts`` has the sums
of every facility-month, by month. A run reads only the folders of months and buckets that its
submissions touch, and of those only the provider-days that were submitted again. It writes
new folders beside the old ones and then publishes them together in one step.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffwise.functions import month_of
from staffwise.operators import changes as ch
from staffwise.operators import daily as d
from staffwise.operators.curate import ORG
from staffwise.session import checkpoint_root, run_folder
from staffwise.sources import daily_staffing, write_parquet
from staffwise.sources.files import balanced_by, current_version, publish, subfolders
from staffwise.sources.tables import DAILY_STAFFING_SCHEMA

PROVIDER_BUCKETS = 8
_DAILY = ", ".join(f"{c} {DAILY_STAFFING_SCHEMA[c].dataType.simpleString()}" for c in d.DAILY_COLUMNS)
VERSIONS = f"batch_date date, sign int, {_DAILY}, run string, work_month string, bucket int"
MARTS = f"PROVNUM string, PROVNAME string, STATE string, month string, {ch.MART_SUMS}"


def _state(spark: SparkSession, store: str) -> dict:
    """The runs that were completed, where each month's marts lie, and the number of provider buckets."""
    return json.loads(current_version(spark, store) or "null") or {"runs": [], "marts": {}, "buckets": PROVIDER_BUCKETS}


def _parts(buckets: int) -> dict[str, Column]:
    return {
        "work_month": F.coalesce(month_of(F.col("workdate")), F.lit("none")),
        "bucket": F.pmod(F.xxhash64("provnum"), F.lit(buckets)).cast("int"),
    }


def _versions(spark: SparkSession, store: str, runs: list[str]) -> DataFrame:
    """All rows that ``runs`` made current or replaced; folders of unfinished runs are passed over."""
    if not runs:
        return spark.createDataFrame([], VERSIONS).limit(0)  # tells Spark to skip what would be joined with it
    return spark.read.schema(VERSIONS).parquet(os.path.join(store, "versions")).where(F.col("run").isin(runs))


def _read_marts(spark: SparkSession, store: str, folders: list[str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], MARTS)
    return spark.read.schema(MARTS).parquet(*[os.path.join(store, "marts", folder) for folder in folders])


def apply_submissions(spark: SparkSession, submissions: DataFrame, store: str) -> DataFrame:
    """Bring the marts in ``store`` up to date with ``submissions``, of one batch or of many, and
    return what each batch changed per facility-month.

    Batches may come in any order and more than once: the marts end the same, and a repeated
    batch changes nothing. A run that stops leaves the marts as they were.
    """
    state = _state(spark, store)
    parts = _parts(state["buckets"])
    touched = [tuple(r) for r in submissions.select(*[c.alias(n) for n, c in parts.items()]).distinct().collect()]
    folders = F.concat_ws("/", "work_month", "bucket").isin([f"{month}/{bucket}" for month, bucket in touched])
    earlier = _versions(spark, store, state["runs"]).where(folders).where("sign = 1")
    resubmitted = earlier.join(submissions.select(*d.DAY_KEY).distinct(), d.DAY_KEY, "left_semi")
    known = d.latest_per_day(resubmitted, rows=submissions.count())

    run = uuid.uuid4().hex
    path = os.path.join(store, "versions", f"run={run}")
    write_parquet(ch.replaced_rows(known, submissions, parts), path, partition_by=list(parts))
    checkpoint_root(spark)
    changes = ch.mart_changes(_versions(spark, store, [run])).checkpoint()  # the marts and the caller take them

    months = {month for month, _ in touched}
    old = _read_marts(spark, store, [folder for month, folder in state["marts"].items() if month in months])
    marts = ch.apply_changes(old, changes).withColumn("work_month", F.coalesce("month", F.lit("none")))
    path = os.path.join(store, "marts", run)
    write_parquet(balanced_by(marts, "work_month"), path, partition_by=["work_month"])
    kept = {month: folder for month, folder in state["marts"].items() if month not in months}
    written = {name.removeprefix("work_month="): f"{run}/{name}" for name in subfolders(spark, path)}
    publish(spark, store, json.dumps(state | {"runs": [*state["runs"], run], "marts": kept | written}))
    return changes.withColumns({c: F.col(c).cast("double") for c in ("hours_change", "contract_hours_change")})


def monthly_hours(spark: SparkSession, store: str) -> DataFrame:
    """The stored marts in the form that the daily marts take: total and contract hours and census."""
    return _read_marts(spark, store, list(_state(spark, store)["marts"].values())).select(
        *ORG, "month", F.col("hours").cast("double").alias("total_hours"),
        F.col("contract_hours").cast("double").alias("overtime_hours"), F.col("census").cast("double").alias("census"),
    )


def refresh_marts_from_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all batches of ``folder`` to new marts and report what each of them changed."""
    return apply_submissions(spark, daily_staffing(spark, folder), os.path.join(run_folder(spark, "mart_changes"), "store"))
