"""Submission quality, the star schema and recovered numbers, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from staffwise.operators import curate as cur
from staffwise.operators import submissions as sub
from staffwise.sources.tables import DAILY_STAFFING_SCHEMA, PROVIDER_EXTRACTS_SCHEMA

HOURS = {name: 1.0 for name in DAILY_STAFFING_SCHEMA.names if name.startswith("hrs_")}


def _submissions(spark, *rows):
    base = {"provnum": "000001", "state": "TX", "cy_qtr": "2024Q1", "mdscensus": 4, **HOURS}
    full = [dict.fromkeys(DAILY_STAFFING_SCHEMA.names) | base | row for row in rows]
    for row in full:
        row["submitted_at"] = row["submitted_at"] or dt.datetime(2024, 4, 10)
    return spark.createDataFrame([tuple(r[c] for c in DAILY_STAFFING_SCHEMA.names) for r in full], DAILY_STAFFING_SCHEMA)


def _extracts(spark, *rows):
    names = PROVIDER_EXTRACTS_SCHEMA.names
    full = [{"source_file": "f.csv", "line_no": i} | row for i, row in enumerate(rows, start=1)]
    return spark.createDataFrame([tuple(r.get(c) for c in names) for r in full], PROVIDER_EXTRACTS_SCHEMA)


def test_failing_rows_name_every_broken_rule(spark):
    rows = _submissions(
        spark,
        {"workdate": dt.date(2024, 1, 1)},
        {"workdate": dt.date(2024, 4, 1), "state": " t1", "mdscensus": 0},
        {"workdate": dt.date(2024, 1, 2), "hrs_rn_emp": float("nan"), "submitted_at": dt.datetime(2024, 1, 1, 23)},
        {"workdate": dt.date(2024, 1, 3), "hrs_rn_emp": None, "state": " tx "},
    )
    got = {r.workdate.isoformat(): r.broken_rules for r in sub.failing_submissions(rows).collect()}
    assert got == {
        "2024-04-01": ["quarter", "state", "census"],
        "2024-01-02": ["hours", "submitted"],
        "2024-01-03": ["hours"],
    }
    failed = {r.rule: (r.rows, r.failed_rows) for r in sub.rule_failures(rows).collect()}
    assert failed == {"quarter": (4, 1), "state": (4, 1), "census": (4, 1), "hours": (4, 2), "submitted": (4, 1)}


def test_gaps_are_cut_at_quarter_ends(spark):
    rows = _submissions(spark, *({"workdate": day} for day in (dt.date(2023, 12, 30), dt.date(2024, 4, 2), dt.date(2024, 4, 4))))
    gaps = sub.reporting_gaps(rows)
    got = {r.quarter: tuple(r)[2:] for r in sub.quarter_reporting_gaps(rows, gaps).collect()}
    assert got == {"2023Q4": (2, 1, 1, 1), "2024Q1": (91, 0, 91, 91), "2024Q2": (4, 2, 2, 1)}
    assert sub.missing_days(gaps).count() == 94


def test_numbers_are_recovered_only_when_clear(spark):
    home = {"provider_name": "Home", "provider_city": "Waco", "provider_state": "TX"}
    twin = {"provider_name": "Twin", "provider_city": "Waco", "provider_state": "TX"}
    extracts = _extracts(
        spark, home | {"ccn": "1"}, home | {"provider_name": " HOME ", "provider_city": "waco "},
        twin | {"ccn": "2"}, twin | {"ccn": "3"}, twin, {"provider_name": "Home"},
    )
    got = {r.line_no: (r.PROVNUM, r.candidates) for r in cur.recover_provider_numbers(cur.curate_provider_snapshot(extracts)).collect()}
    assert got == {2: ("000001", 1), 5: (None, 2), 6: (None, 0)}


def test_curation_report_counts_what_was_lost(spark):
    extracts = _extracts(
        spark,
        {"ccn": "1", "processing_date": "soon", "reported_rn_hprd": "x", "casemix_rn_hprd": "?"},
        {"ccn": "NA", "processing_date": "2024-02-30", "reported_rn_hprd": "NA"},
        {"source_file": "f_2024_03.csv", "processing_date": "2024-02-01"},
        {"source_file": "f_2024_05.csv", "ccn": "4"},
    )
    got = {r.source_file: tuple(r)[1:] for r in cur.curation_report(extracts, cur.curate_provider_snapshot(extracts)).collect()}
    assert got == {
        "f.csv": (2, "default", 1, 0, 2, 2, 2),
        "f_2024_03.csv": (1, "date", 1, 0, 1, 0, 0),
        "f_2024_05.csv": (1, "file name", 0, 0, 1, 0, 0),
    }


def test_restated_quarter_compares_first_and_current(spark):
    day = {"workdate": dt.date(2024, 1, 1)}
    rows = _submissions(
        spark, day, day, day | {"hrs_rn_emp": 5.0, "submitted_at": dt.datetime(2024, 5, 1)},
        {"workdate": dt.date(2024, 1, 2)}, {"workdate": dt.date(2024, 4, 1)},
    )
    assert [tuple(r) for r in sub.restated_quarters(rows).collect()] == [("000001", "2024Q1", 1, 16.0, 20.0, 2.0, 2.5)]


@pytest.mark.parametrize("arrivals", [[(-1, 1, 1, 0.5), (10, 1, 2, 1.0)]])
def test_arrivals_count_once(spark, arrivals):
    rows = _submissions(
        spark,
        {"workdate": dt.date(2024, 1, 1), "submitted_at": dt.datetime(2024, 3, 30, 23)},
        {"workdate": dt.date(2024, 1, 1)},
        {"workdate": dt.date(2024, 1, 2)},
    )
    assert [tuple(r)[1:] for r in sub.submission_arrival_curve(rows).orderBy("days_after_end").collect()] == arrivals
