"""Submissions are dealt out before their rows are sorted or grouped, to more tasks the more there are."""

from __future__ import annotations

import datetime as dt

import pytest

from staffwise.operators import as_of, changes, daily, quality
from staffwise.sources.tables import DAILY_STAFFING_SCHEMA


def steps_before_shuffle(df):
    """For each time that the plan of ``df`` reads a table, the steps that it runs before the first shuffle."""
    *reads, _ = df._jdf.queryExecution().executedPlan().toString().split("Scan parquet")
    return [read[read.rindex("Exchange") :] for read in reads]


def replaced(rows):
    known = rows.sparkSession.createDataFrame([], DAILY_STAFFING_SCHEMA)
    return changes.replaced_rows(known, rows)


@pytest.mark.parametrize(
    "operator",
    [
        daily.latest_per_day,
        replaced,
        as_of.submission_spans,
        quality.profile_daily_staffing,
    ],
)
def test_submissions_are_not_sorted_as_they_are_read(spark, tmp_path, operator):
    spark.createDataFrame([], DAILY_STAFFING_SCHEMA).write.parquet(str(tmp_path / "rows"))
    steps = steps_before_shuffle(operator(spark.read.parquet(str(tmp_path / "rows"))))
    assert steps and not any("Aggregate" in s or "Sort" in s for s in steps)
