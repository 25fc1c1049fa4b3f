"""Alerts for incomplete quarters while submissions, made up for the tests, stream in."""

from __future__ import annotations

import datetime as dt
import os

from staffwise.sources.tables import DAILY_STAFFING_SCHEMA
from staffwise.streaming import alerts
from staffwise.streaming.daily import submission_stream


def _land(spark, folder, rows):
    """Add a file of submissions, given as (provider, first work date, number of days, time of receipt)."""
    full = []
    for provider, first, days, received in rows:
        for i in range(days):
            row = {"provnum": provider, "workdate": first and first + dt.timedelta(i), "submitted_at": received}
            full.append(tuple(row.get(name) for name in DAILY_STAFFING_SCHEMA.names))
    spark.createDataFrame(full, DAILY_STAFFING_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _alerts(spark, store):
    return sorted(tuple(r) for r in alerts.read_alerts(spark, store).collect())


def test_each_quarter_is_decided_once_over_restarts(spark, scratch_dir):
    landing, store = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "store")
    due_q1, due_q2 = dt.date(2024, 5, 15), dt.date(2024, 8, 14)

    def run():
        alerts.start_alert_stream(submission_stream(spark, landing), store).awaitTermination()
        return _alerts(spark, store)

    first = dt.date(2024, 1, 1)
    _land(spark, landing, [
        ("late", first, 90, dt.datetime(2024, 4, 2)),
        ("full", first, 91, dt.datetime(2024, 5, 15, 23, 59)),
        ("full", first, 2, dt.datetime(2024, 4, 1)),
        (None, first, 1, dt.datetime(2024, 4, 1)), ("full", None, 1, dt.datetime(2024, 4, 1)), ("full", first, 1, None),
    ])
    assert run() == []  # the quarter is due today
    _land(spark, landing, [("late", dt.date(2024, 3, 31), 1, dt.datetime(2024, 5, 16)), ("new", first, 91, dt.datetime(2024, 5, 16))])
    q1 = [("late", "2024Q1", due_q1, 90, 1)]
    assert run() == q1
    assert run() == q1  # nothing new has landed
    _land(spark, landing, [("full", dt.date(2024, 4, 1), 91, dt.datetime(2024, 8, 1)), ("late", first, 91, dt.datetime(2024, 8, 15))])
    both = sorted([*q1, ("late", "2024Q2", due_q2, 0, 91), ("new", "2024Q2", due_q2, 0, 91)])
    assert run() == both
    # A batch that is repeated after a failure leaves the same alerts.
    alerts.raise_alerts(spark.read.schema(DAILY_STAFFING_SCHEMA).parquet(landing).where("submitted_at >= '2024-08-01'"), store, 2)
    assert _alerts(spark, store) == both


def test_no_submissions(spark, scratch_dir):
    alerts.raise_alerts(spark.createDataFrame([], DAILY_STAFFING_SCHEMA), scratch_dir, 0)
    assert _alerts(spark, scratch_dir) == []
