"""Stored tables when a job stops between its steps, and changes that are easy to miss."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from staffwise.operators import daily as d
from staffwise.operators import dashboard as dash
from staffwise.operators.ordinal import numbered_where
from staffwise.plans import incremental as inc
from staffwise.sources.files import current_version, publish
from staffwise.sources.tables import DAILY_STAFFING_SCHEMA


def _days(spark, *rows):
    """Made-up submissions of (provider, work date, RN hours, submission day)."""
    full = [
        {f.name: None for f in DAILY_STAFFING_SCHEMA.fields}
        | dict(provnum=p, workdate=day, hrs_rn_emp=rn, submitted_at=dt.datetime(2024, 5, sent))
        for p, day, rn, sent in rows
    ]
    return spark.createDataFrame(full, DAILY_STAFFING_SCHEMA)


def _hours(df):
    return sorted((r.provnum, r.workdate.isoformat(), r.hrs_rn_emp) for r in df.collect())


def test_publishing_keeps_the_earlier_version_until_the_last_step(spark, scratch_dir):
    assert current_version(spark, scratch_dir) is None
    for version in ("first", "second\nof two lines"):
        publish(spark, scratch_dir, version)
        assert current_version(spark, scratch_dir) == version
    # A draft left by a stopped job is never read.
    with open(os.path.join(scratch_dir, "_draft-left"), "w") as draft:
        draft.write("half")
    assert current_version(spark, scratch_dir) == "second\nof two lines"


def test_value_moved_to_the_next_column_changes_the_fingerprint(spark):
    columns = ["source_file", "line_no", *inc.EXTRACT_TEXT_COLUMNS]
    first, second = inc.EXTRACT_TEXT_COLUMNS[-2:]

    def prints(filled):
        values = [F.lit("f.csv"), F.lit(1), *[F.lit("2.5" if c == filled else None).cast("string") for c in columns[2:]]]
        return inc.file_fingerprints(spark.range(1).select(*[v.alias(c) for v, c in zip(values, columns)])).first()

    assert prints(first) == prints(first)
    assert prints(first) != prints(second)


def test_positions_of_chosen_rows(spark):
    rows = [(f, n, n % 3 == 0) for f, size in [("b", 7), ("a", 10), (None, 2), ("c", 5)] for n in range(size)]
    df = spark.createDataFrame(rows, "file string, line int, chosen boolean").repartition(4)
    got = numbered_where(df, F.col("chosen"), "file", "line", bucket_rows=4).collect()
    order = sorted(rows, key=lambda r: (r[0] or "", r[1]))
    assert sorted((r.position, r.file, r.line) for r in got) == [
        (i, f, n) for i, (f, n, chosen) in enumerate(order, start=1) if chosen
    ]


def test_small_groups_of_facilities_are_estimated_closely(spark):
    groups = spark.range(19 * 2000).select(
        F.concat(F.lit("S"), (F.col("id") % 2000).cast("string")).alias("state"),
        F.lit(dt.date(2024, 1, 1)).alias("workdate"),
        F.col("id").cast("string").alias("provnum"),
    )
    estimates = d.approx_facilities_by_state(groups)
    assert estimates.where(F.abs(F.col("facilities_estimate") - 19) > 0.95).count() == 0


def test_a_state_stored_as_all_is_listed_but_has_no_view_of_its_own(spark):
    hours = spark.createDataFrame(
        [("1", "A", "ALL", "2024-01", 2.0), ("2", "B", "TX", "2024-01", 4.0), ("3", "C", None, "2024-01", 6.0)],
        "PROVNUM string, PROVNAME string, STATE string, month string, total_hours double",
    )
    ratio = hours.select("STATE", F.lit(1.5).alias("nurse_hours_per_patient"))
    overtime = hours.select("STATE", F.when(F.col("STATE") == "TX", 0.25).alias("overtime_pct"))
    assert [(r.position, r.state) for r in dash.state_options(hours).collect()] == [(1, "ALL"), (2, "ALL"), (3, "TX")]
    table = {r.view_state: r for r in dash.state_kpi_table(hours, ratio, overtime).collect()}
    assert len(table) == dash.state_kpi_table(hours, ratio, overtime).count() == 2
    assert (table["ALL"].facilities, table["ALL"].avg_hprd, table["ALL"].overtime_text) == (3, 4.0, "25.0%")
    assert (table["TX"].facilities, table["TX"].nurse_hours_per_patient) == (1, 1.5)
    trends = sorted((r.view_state, r.avg_hprd) for r in dash.state_monthly_trends(hours).collect())
    assert trends == [("ALL", 4.0), ("TX", 4.0)]
    board = sorted((r.view_state, r.rank, r.PROVNUM) for r in dash.state_leaderboards(hours).collect())
    assert board == [("ALL", 1, "3"), ("ALL", 2, "2"), ("ALL", 3, "1"), ("TX", 1, "2")]
