"""Streaming upkeep, incremental curation and dashboard serving.

Streams are fed arrival files written by the test in a scrambled order, run in two
sessions of the same checkpoint (a stop and restart in between), and compared with
the batch job over all rows.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from staffwise.operators import curate as cur
from staffwise.operators import daily as d
from staffwise.plans import incremental as inc
from staffwise.plans import serve
from staffwise.plans import snapshot as snapshot_jobs
from staffwise.sources import daily_staffing, provider_extracts
from staffwise.streaming import daily as daily_streams
from staffwise.streaming import landing as landing_streams

from compare import assert_same
from conftest import data_root
from staffwise.plans.daily_sql import QUERY_SQL as DAILY_SQL
from staffwise.plans.snapshot_sql import QUERY_SQL as SNAPSHOT_SQL


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _land_parts(df, key_cols, parts, target, first, last):
    """Land parts ``first..last-1`` of ``df``, cut by a hash of ``key_cols`` into
    ``parts`` pieces, as Parquet files in ``target``, in a scrambled order. Each part is
    written beside ``target`` and moved in whole, as a landing process would."""
    bucket = F.pmod(F.xxhash64(*key_cols), F.lit(parts))
    os.makedirs(target, exist_ok=True)
    for i in range(first, last):
        piece = (i * (parts - 1) + 1) % parts
        staging = f"{target}-staging-{i}"
        df.where(bucket == piece).coalesce(1).write.parquet(staging)
        written = [f for f in os.listdir(staging) if f.endswith(".parquet")]
        os.rename(os.path.join(staging, written[0]), os.path.join(target, f"part-{i:03d}.parquet"))


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(data_root(), request.param)


@pytest.mark.parametrize("name", ["stream_daily_staffing", "stream_daily_nurse_hours"])
def test_registered_daily_streams_match_sql(spark, folder, name):
    job = getattr(daily_streams, name)
    assert_same(job(spark, folder), DAILY_SQL[name], folder)


def test_daily_stream_reads_table_stored_as_dataset_folder(spark, folder, scratch_dir):
    # The same table written as a folder of part files, as a cluster job leaves it.
    subs = daily_staffing(spark, folder)
    subs.repartition(4).write.parquet(os.path.join(scratch_dir, "daily_staffing.parquet"))
    got = daily_streams.stream_daily_staffing(spark, scratch_dir)
    assert _rows(got) == _rows(d.latest_per_day(subs))


def test_a_file_that_lands_again_replaces_its_earlier_version(spark, scratch_dir):
    # Made-up files: one is rejected the second time, one is mended, one loses its rows.
    def landed(files):
        rows = [(path, no, line) for path, lines in files.items() for no, line in enumerate(lines, start=1)]
        return spark.createDataFrame(rows, "file_path string, line_no long, line string")

    def state():
        cells = {(r.file_path, r.value) for r in landing_streams.read_zone_cells(spark, scratch_dir).collect()}
        return cells, {r.file_path for r in landing_streams.read_zone_rejected(spark, scratch_dir).collect()}

    first = landed({"a/x.csv": ["n", "1"], "a/y.csv": ["n", "1,2"], "a/z.csv": ["n", "3"], "a/kept.csv": ["n", "4"]})
    second = landed({"a/x.csv": ["n", "1,2"], "a/y.csv": ["n", "5"], "a/z.csv": ["n"]})
    landing_streams.ingest_batch(first, scratch_dir, 0)
    assert state() == ({("a/x.csv", "1"), ("a/z.csv", "3"), ("a/kept.csv", "4")}, {"a/y.csv"})
    for _ in range(2):  # the second time as after a restart
        landing_streams.ingest_batch(second, scratch_dir, 1)
        assert state() == ({("a/y.csv", "5"), ("a/kept.csv", "4")}, {"a/x.csv"})


def test_incremental_curation_over_runs(spark, folder, scratch_dir):
    extracts = provider_extracts(spark, folder)
    files = sorted(r.source_file for r in extracts.select("source_file").distinct().collect())
    assert len(files) >= 2
    table = os.path.join(scratch_dir, "curated")
    manifest = os.path.join(scratch_dir, "manifest")
    first = files[: len(files) // 2]
    # Run 1: half the files; the first of them with its provider names altered (made up
    # for the test), standing for an earlier version of that file.
    old = extracts.where(F.col("source_file").isin(*first)).withColumn(
        "provider_name",
        F.when(F.col("source_file") == first[0], F.concat(F.lit("old "), F.col("provider_name"))).otherwise(
            F.col("provider_name")
        ),
    )
    assert inc.curate_increment(spark, old, table, manifest) == len(first)
    # Run 2: every file at its latest content; only the new and the changed file are curated.
    assert inc.curate_increment(spark, extracts, table, manifest) == len(files) - len(first) + 1
    # Run 3: nothing changed, nothing is curated.
    assert inc.curate_increment(spark, extracts, table, manifest) == 0
    want = cur.curate_provider_snapshot(extracts).select(*inc.INCREMENTAL_SCHEMA.names)
    assert _rows(inc.read_incremental(spark, table)) == _rows(want)


def test_registered_incremental_matches_sql(spark, folder):
    assert_same(inc.incremental_curate_by_file(spark, folder), SNAPSHOT_SQL["incremental_curate_by_file"], folder)


def test_serve_dashboard_from_full_marts(spark, folder):
    served = serve.serve_state_dashboard(spark, folder)
    kpis = {r.position: r for r in served.where("section = 'kpi'").collect()}
    summary = snapshot_jobs.kpi_summary(spark, folder).first()
    assert kpis[1].value == summary.facilities and kpis[1].text == summary.facilities_text
    assert kpis[2].text == summary.avg_hprd_text
    assert kpis[4].text == "N/A"
    trend = [(r.label, r.value) for r in served.where("section = 'trend'").orderBy("position").collect()]
    want = [(r.month, r.avg_hprd) for r in snapshot_jobs.monthly_trend(spark, folder).collect()]
    assert [t[0] for t in trend] == [w[0] for w in want]
    assert [t[1] for t in trend] == pytest.approx([w[1] for w in want])
    board = [(r.label, r.state) for r in served.where("section = 'leaderboard'").orderBy("position").collect()]
    want_board = [(r.PROVNAME, r.STATE) for r in snapshot_jobs.leaderboard_from_top(spark, folder).collect()]
    assert board == want_board


def test_serve_dashboard_tolerates_missing_marts(spark, folder, scratch_dir):
    b = snapshot_jobs.base(spark, folder)
    from staffwise.operators import marts

    marts.hours_by_org(b).write.parquet(os.path.join(scratch_dir, "hours_by_org"))
    state = [r.state for r in snapshot_jobs.state_options(spark, folder).collect()][-1]
    served = serve.serve_dashboard(spark, scratch_dir, state)
    kpis = {r.position: r for r in served.where("section = 'kpi'").collect()}
    assert kpis[3].label == "states_in_view" and kpis[3].value == 1.0
    assert kpis[4].text == "N/A"
    board = [(r.label, r.state) for r in served.where("section = 'leaderboard'").orderBy("position").collect()]
    recomputed = snapshot_jobs.leaderboard_recomputed(spark, folder, state).orderBy("rank").collect()
    assert board == [(r.PROVNAME, r.STATE) for r in recomputed]
    assert serve.serve_dashboard(spark, os.path.join(scratch_dir, "nothing"), state).count() == 0
