"""Staffing jobs on seven made-up extract rows and four made-up provider-days, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from staffwise.operators import curate as cur
from staffwise.plans import incremental, snapshot
from staffwise.sources import versions
from staffwise.sources.files import write_parquet
from staffwise.sources.tables import DAILY_STAFFING_SCHEMA, PROVIDER_EXTRACTS_SCHEMA, RAW_FILES_SCHEMA

EXTRACT_COLUMNS = PROVIDER_EXTRACTS_SCHEMA.names[2:12]
EXTRACTS = [
    ("15009.0", " Alder House ", " al", "2024-10-01", "0.5", "1.0", "2.5", "0.25", "0.75", "2.0"),
    ("015009", "Alder House", "AL", "2024-10-15", "1.0", None, "2.0", "0.25", "0.75", "2.0"),
    ("015009", "Alder House", "AL", "2024-11-01", "1.0", "1.0", "3.0", None, None, None),
    ("5A123", "Birch Court", "ca", "2024-10-01", None, "NA", "pending", "0.5", "1.0", "2.0"),
    ("5A123", "Birch Court", "ca", "2024-10-01", None, "NA", "pending", "0.5", "1.0", "2.0"),
    ("1234567", "Cedar Lodge", "TX", "not a date", "2.0", "1.0", "3.0", None, None, None),
    (None, None, None, "2024-11-01", None, None, None, None, None, None),
]
DAYS = [
    ("000001", dt.date(2024, 4, 1), 40, 90.0, 30.0), ("000001", dt.date(2024, 4, 2), 10, 70.0, 10.0),
    ("000001", dt.date(2024, 5, 1), 0, 50.0, 50.0), ("000002", dt.date(2024, 4, 1), 20, 0.0, None),
]
RAW = [("pbj/a.csv", 1, "a,b"), ("pbj/a.csv", 2, "1,x"), ("pbj/a.csv", 3, "01,x"), ("pbj/a.csv", 4, "1.0,")]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("worked"))
    extracts = [{"source_file": "providers_Oct2024.csv", "line_no": n} | dict(zip(EXTRACT_COLUMNS, row)) for n, row in enumerate(EXTRACTS, 1)]
    days = [
        {"provnum": p, "provname": "P", "state": "TX", "workdate": day, "mdscensus": census, "hrs_rn_emp": emp, "hrs_rn_ctr": ctr,
         "submitted_at": dt.datetime(2024, 8, 1)}
        for p, day, census, emp, ctr in DAYS
    ]
    tables = {"provider_extracts": (extracts, PROVIDER_EXTRACTS_SCHEMA), "daily_staffing": (days, DAILY_STAFFING_SCHEMA)}
    for name, (rows, schema) in tables.items():
        rows = [tuple(row.get(column) for column in schema.names) for row in rows]
        write_parquet(spark.createDataFrame(rows, schema), os.path.join(path, f"{name}.parquet"))
    write_parquet(spark.createDataFrame(RAW, RAW_FILES_SCHEMA), os.path.join(path, "raw_files.parquet"))
    return path


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_hours_and_leaders(spark, folder):
    assert rows_of(snapshot.hours_by_org(spark, folder)) == [
        ("015009", "Alder House", "AL", "2024-10", 2.0), ("015009", "Alder House", "AL", "2024-11", 5.0),
        ("05A123", "Birch Court", "CA", "2024-10", 3.5), ("1234567", "Cedar Lodge", "TX", "ALL", 6.0), ("7", "UNKNOWN", "UNK", "2024-11", 0.0),
    ]
    assert [r.HPRD for r in snapshot.leaderboard_from_top(spark, folder).collect()] == [6.0, 3.5, 3.0, 0.0]
    assert [r.HPRD for r in snapshot.leaderboard_recomputed(spark, folder).collect()] == [6.0, 3.5, 3.5, 0.0]
    assert rows_of(snapshot.fill_null_provider_id(spark, folder))[-1] == ("providers_Oct2024.csv", 7, "7")


def test_headline_figures(spark, folder):
    assert rows_of(snapshot.kpi_nurse_hours_per_patient(spark, folder)) == [("ALL", 0.0)]
    assert rows_of(snapshot.kpi_overtime_pct(spark, folder)) == [("ALL", None)]
    assert rows_of(snapshot.trend_fallback(spark, folder, "TX")) == [("TX", 6.0)]
    assert rows_of(snapshot.trend_fallback(spark, folder, "CA")) == rows_of(snapshot.trend_fallback(spark, folder)) == []
    quantiles = {r.STATE: tuple(r)[1:] for r in snapshot.approx_hprd_quantiles_by_state(spark, folder).collect()}
    assert quantiles == {"AL": (2, 2.0, 5.0), "CA": (1, 3.5, 3.5), "TX": (1, 6.0, 6.0), "UNK": (1, 0.0, 0.0)}


def test_extracts_are_curated_once(spark, folder):
    for job in (snapshot.hours_by_org, snapshot.state_leaderboards, snapshot.fill_null_provider_id):
        plan = job(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
        assert "provider_extracts" not in plan and "parquet" not in plan


def test_a_failed_curation_keeps_the_earlier_table(spark, folder, scratch_dir, monkeypatch):
    extracts = spark.read.parquet(os.path.join(folder, "provider_extracts.parquet"))
    with pytest.raises(FileNotFoundError):
        snapshot.read_curated(spark, scratch_dir)
    assert snapshot.run_curation(spark, extracts.where("line_no < 4"), scratch_dir)[0] == 3
    whole = cur.curate_provider_snapshot
    monkeypatch.setattr(cur, "curate_provider_snapshot", lambda rows: whole(rows).limit(5))
    with pytest.raises(RuntimeError):
        snapshot.run_curation(spark, extracts, scratch_dir)
    assert snapshot.read_curated(spark, scratch_dir).count() == 3


def test_a_stopped_replacement_keeps_the_earlier_rows(spark, folder, scratch_dir, monkeypatch):
    extracts = spark.read.parquet(os.path.join(folder, "provider_extracts.parquet"))
    table, manifest = os.path.join(scratch_dir, "table"), os.path.join(scratch_dir, "manifest")
    incremental.curate_increment(spark, extracts.where("line_no < 4"), table, manifest)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(versions, "publish", stop)
        with pytest.raises(RuntimeError):
            incremental.curate_increment(spark, extracts, table, manifest)
    assert incremental.read_incremental(spark, table).count() == 3
    assert incremental.curate_increment(spark, extracts, table, manifest) == 1
    assert incremental.read_incremental(spark, table).count() == 7
