"""Marts kept from changes, facility identities, spans of months and level shifts, on made-up rows."""

from __future__ import annotations

import datetime as dt
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from staffwise.operators import shifts
from staffwise.operators import daily as d
from staffwise.operators.changes import replaced_rows
from staffwise.operators.groups import lowest_connected
from staffwise.operators.identity import link_facility_identities, similar_names
from staffwise.plans import changes
from staffwise.sources import daily_staffing
from staffwise.sources.tables import DAILY_STAFFING_SCHEMA
from conftest import data_root


def figures(monthly):
    """Facility-months with their sums, rounded to what hours are recorded in."""
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in monthly.collect()), key=str)


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_marts_equal_a_rebuild_after_every_batch(spark, sf, scratch_dir):
    submissions = daily_staffing(spark, os.path.join(data_root(), sf)).where("provnum < '3'")
    received = F.date_trunc("quarter", "submitted_at")
    quarters = [r[0] for r in submissions.select(received).distinct().collect()]
    random.Random(1).shuffle(quarters)
    done = submissions.limit(0)
    for quarter in quarters[:2]:
        batch = submissions.where(received == F.lit(quarter)).cache()
        changes.apply_submissions(spark, batch, scratch_dir)
        done = done.union(batch)
        assert figures(changes.monthly_hours(spark, scratch_dir)) == figures(d.monthly_hours(d.latest_per_day(done)))
    assert changes.apply_submissions(spark, batch, scratch_dir).count() == 0
    changes.apply_submissions(spark, submissions, scratch_dir)
    assert figures(changes.monthly_hours(spark, scratch_dir)) == figures(d.monthly_hours(d.latest_per_day(submissions)))


def provider_day(number, day, received, **values):
    row = dict.fromkeys(DAILY_STAFFING_SCHEMA.names) | {"provnum": number, "provname": "A", "state": "TX", "cy_qtr": "2024Q1", "mdscensus": 10}
    row |= {"workdate": dt.date(2024, 1, day), "submitted_at": dt.datetime(2024, 4, received), "hrs_rn_emp": 8.1} | values
    return tuple(row[name] for name in DAILY_STAFFING_SCHEMA.names)


def test_a_correction_moves_a_day_between_facility_months(spark, scratch_dir):
    first = spark.createDataFrame([provider_day("1", 1, 2), provider_day("1", 2, 2), provider_day("1", 2, 2)], DAILY_STAFFING_SCHEMA)
    renamed = [provider_day("1", day, 5, provname="B", hrs_rn_ctr=1.0) for day in (1, 2)]
    later = spark.createDataFrame([*renamed, provider_day("1", 1, 1, hrs_rn_emp=99.0)], DAILY_STAFFING_SCHEMA)
    changes.apply_submissions(spark, first, scratch_dir)
    got = sorted(tuple(r)[2:] for r in changes.apply_submissions(spark, later, scratch_dir).collect())
    assert got == [("A", "TX", "2024-01", 0, 2, -16.2, 0.0, -20), ("B", "TX", "2024-01", 2, 0, 18.2, 2.0, 20)]
    assert [tuple(r) for r in changes.monthly_hours(spark, scratch_dir).collect()] == [("1", "B", "TX", "2024-01", 18.2, 2.0, 20.0)]


def test_replaced_rows_are_dealt_out_once_to_be_stored(spark, monkeypatch):
    # Made-up submissions: one twice, some corrected by a later batch, and days without a number, name or date.
    rows = [provider_day(str(n), day, 2) for n in range(40) for day in range(1, 11)]
    rows += [rows[0], provider_day("1", 1, 3, mdscensus=None), provider_day("2", 1, 3, provname=None)]
    rows += [provider_day(None, 1, received) for received in (2, 3)] + [provider_day("3", 1, 2, workdate=None)]
    submissions = spark.createDataFrame(rows, DAILY_STAFFING_SCHEMA)
    known = spark.createDataFrame([provider_day("1", 1, 1), provider_day("5", 1, 9), provider_day(None, 1, 1)], DAILY_STAFFING_SCHEMA)
    expected = replaced_rows(known, submissions).withColumns(changes._parts(8))
    monkeypatch.setattr(d, "ROWS_PER_TASK", 30)
    stored = replaced_rows(known, submissions, changes._parts(8))
    assert stored._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    assert sorted(map(str, stored.collect())) == sorted(map(str, expected.collect()))
    assert stored.where("provnum IS NULL").count() == 4 and stored.where("provnum = '5' AND workdate = '2024-01-01'").count() == 0
    pieces = stored.select("work_month", "bucket", F.spark_partition_id().alias("task")).distinct().collect()
    tasks = {r.task for r in pieces}
    assert len(tasks) > 13 and len(pieces) < 9 + len(tasks)


def test_untouched_days_are_not_read_and_a_stopped_run_changes_nothing(spark, scratch_dir, monkeypatch):
    days = spark.createDataFrame([provider_day(str(n), 1, 2) for n in range(20)], DAILY_STAFFING_SCHEMA)
    changes.apply_submissions(spark, days, scratch_dir)
    before = figures(changes.monthly_hours(spark, scratch_dir))
    read = []
    latest = d.latest_per_day
    monkeypatch.setattr(d, "latest_per_day", lambda days, rows=None: read.append([r.provnum for r in days.collect()]) or latest(days, rows))
    more = spark.createDataFrame([provider_day("7", 1, 3, hrs_rn_emp=1.0)], DAILY_STAFFING_SCHEMA)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(changes, "publish", stop)
        with pytest.raises(RuntimeError):
            changes.apply_submissions(spark, more, scratch_dir)
    assert figures(changes.monthly_hours(spark, scratch_dir)) == before
    changes.apply_submissions(spark, more, scratch_dir)
    assert read == [["7"], ["7"]]
    assert ("7", "A", "TX", "2024-01", 1.0, 0.0, 10.0) in figures(changes.monthly_hours(spark, scratch_dir))


def edits(one, other):
    row = list(range(len(other) + 1))
    for i, a in enumerate(one, 1):
        last, row[0] = row[0], i
        for j, b in enumerate(other, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (a != b))
    return row[-1]


def test_similar_names_are_those_within_two_edits(spark):
    rng, names = random.Random(2), set()
    for size in (1, 2, 3, 12, 62, 63, 64, 65, 66, 67, 90):
        base = "".join(rng.choices("abcé ", k=size))
        for _ in range(12):
            name = list(base)
            for _ in range(rng.randint(0, 3)):
                at = rng.randint(0, len(name))
                name[at : at + rng.randint(0, 1)] = rng.choices("abx", k=rng.randint(0, 1))
            names.add("".join(name) or "a")
    named = spark.createDataFrame([("p", name) for name in names], "place string, name string")
    got = {(r.name, r.other) for r in similar_names(named).collect()}
    assert got == {(a, b) for a in names for b in names if a <= b and edits(a, b) <= 2}


# Made-up facilities: number, name, city, state, month.
FACILITIES = [
    ("1", "Oak Manor", "Waco", "TX", "2023-01"), ("2", "Oak Maner", "waco ", "TX", "2023-02"), ("3", "OAK MANRE", "Waco", "TX", "2023-03"),
    ("4", "Oak Manor", "Waco", "TX", "2023-01"), ("5", "Oak Manor East", "Waco", "TX", "2023-02"), ("6", "Oak Manor", "Ames", "IA", "2023-02"),
    (" 7 ", "Elm", "Ames", "IA", "2023-01"), ("7", "Pine", "Ames", "IA", "2023-02"), ("8", "Pina", "Ames", "IA", "2023-03"),
    ("9", None, "Ames", "IA", None), ("10", None, "Ames", "IA", None), ("11", "Fir", "Ames", "IA", "ALL"), ("12", "Firs", "Ames", "IA", None),
    (" ", "Fir", "Ames", "IA", "2023-01"), (None, "Fir", "Ames", "IA", "2023-01"),
]


def test_facilities_are_followed_through_typos_and_new_numbers(spark):
    rows = spark.createDataFrame(FACILITIES * 2, "PROVNUM string, PROVNAME string, provider_city string, STATE string, month string")
    got = {r.PROVNUM: (r.facility_id, r.numbers) for r in link_facility_identities(rows).collect()}
    # 1 and 4 are two facilities by their months, but both could have become 2.
    alone = {number: (number, 1) for number in ("5", "6", "9", "10")}
    assert got == {**alone, **dict.fromkeys(["1", "2", "3", "4"], ("1", 4)), **dict.fromkeys(["7", "8"], ("7", 2)), **dict.fromkeys(["11", "12"], ("11", 2))}
    assert link_facility_identities(rows.limit(0)).count() == 0


def test_lowest_connected_of_long_chains(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(60, 50), (70, 60), (80, 80)]
    got = {r.member: r.lowest for r in lowest_connected(spark.createDataFrame(links, "a int, b int")).collect()}
    assert got == {**dict.fromkeys(range(1, 41), 1), **dict.fromkeys([50, 60, 70], 50), 80: 80}


def cheapest_cut(levels, least):
    """Every way to cut ``levels``, tried one by one."""
    n = len(levels)
    noise = 3 * np.log(n) * np.mean(np.diff(levels) ** 2) / 2

    def ways(start):
        for end in range(start + least, n + 1):
            if end == n:
                yield [start]
            yield from ([start, *rest] for rest in ways(end))

    def cost(starts):
        return sum(np.sum((part - part.mean()) ** 2) + noise for part in np.split(levels, starts[1:]))

    return min(ways(0), key=lambda starts: (round(cost(starts), 9), len(starts), starts))


def test_cuts_equal_those_of_trying_every_way():
    rng = np.random.default_rng(3)
    for _ in range(60):
        n = int(rng.integers(6, 17))
        levels = np.where(np.arange(n) < rng.integers(0, n), 3.0, 5.0) + rng.choice([0.0, 0.5]) * rng.integers(-1, 2, n)
        assert shifts.cut_levels(levels, 3) == cheapest_cut(levels, 3)


def test_cuts_of_long_series():
    rng = np.random.default_rng(5)
    levels = np.repeat([3.0, 5.0, 4.0, 4.5], [400, 28, 350, 29]) + rng.normal(0, 0.01, 807)
    assert shifts.cut_levels(levels) == [0, 400, 428, 778]
    assert shifts.cut_levels(np.full(400, 3.3)) == [0]
    assert shifts.cut_levels(np.tile([3.0, 4.0], 200)) == [0]


@pytest.mark.parametrize("level", [np.nan, np.inf])
def test_levels_that_are_no_numbers_are_refused(level):
    with pytest.raises(ValueError, match="not a finite number"):
        shifts.cut_levels(np.array([3.0] * 60 + [level]))


def test_planted_shifts_are_found_and_bad_days_are_not(spark):
    rng = np.random.default_rng(4)
    start = dt.date(2024, 1, 1)
    hours = {"1": [30.0] * 60 + [40.0] * 70, "2": [30.0] * 130, "3": [30.0] * 55, "4": [30.0]}
    hours["2"][50] = 0.0
    rows = []
    for number, values in hours.items():
        for i, value in enumerate(values):
            day = start + dt.timedelta(days=i + (i > 20))
            rows.append(provider_day(number, 1, 2, workdate=day, hrs_rn_emp=value + float(rng.normal()), mdscensus=10))
    rows.append(provider_day("5", 1, 2, mdscensus=0))
    got = shifts.staffing_level_shifts(spark.createDataFrame(rows, DAILY_STAFFING_SCHEMA)).collect()
    assert sorted((r.provnum, r.period, r.days) for r in got) == [("1", 1, 60), ("1", 2, 70), ("2", 1, 130), ("3", 1, 55), ("4", 1, 1)]
    second = next(r for r in got if r.period == 2)
    assert second.from_date == start + dt.timedelta(days=61) and abs(second.change - 1.0) < 0.1
