"""Drift of extract columns and forecasts of nurse hours, against plain recomputations."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from staffwise.operators import drift
from staffwise.operators.forecast import forecast_nurse_hours
from staffwise.plans import snapshot
from staffwise.sources.tables import DAILY_STAFFING_SCHEMA

from conftest import data_root


def distance(new, old):
    """The exact distance between two lists of values."""
    if not new or not old:
        return None
    if isinstance(new[0], str):
        a, b = Counter(new), Counter(old)
        return sum(abs(a[x] / len(new) - b[x] / len(old)) for x in {*a, *b}) / 2
    at = np.union1d(new, old)
    shares = [np.searchsorted(np.sort(values), at, side="right") / len(values) for values in (new, old)]
    return float(np.max(np.abs(shares[0] - shares[1])))


def check_drift(rows, got):
    values, got = rows.toPandas(), {(r.column, r.month): r for r in got.collect()}
    months = sorted(values.month.unique())
    columns = [c for c in values.columns if c != "month"]
    assert got.keys() == {(c, m) for c in columns for m in months[1:]}
    for before, month in zip(months, months[1:]):
        new, old = values[values.month == month], values[values.month == before]
        for c in columns:
            row, exact = got[c, month], distance(new[c].dropna().tolist(), old[c].dropna().tolist())
            assert row.previous_month == before
            assert row.null_change == pytest.approx(new[c].isna().mean() - old[c].isna().mean(), abs=1e-9)
            assert (row.distance is None) == (exact is None)
            if exact is not None:
                fewer = min(new[c].count(), old[c].count())
                assert abs(row.distance - exact) < 0.01
                assert row.drifted == (row.distance > 0.1 + 2 / np.sqrt(fewer))
            else:
                assert row.drifted is False
    return got


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_drift_lies_near_the_exact_distances(spark, folder):
    path = os.path.join(data_root(), folder)
    check_drift(drift.comparable_rows(snapshot.curated(spark, path)), snapshot.extract_column_drift(spark, path))


def test_a_change_of_unit_is_flagged_and_normal_months_are_not(spark):
    rng, rows = np.random.default_rng(5), []
    names = ["month", *drift.MEASURES, *drift.TEXT_NUMBERS, *drift.TEXTS]
    for month, unit in (("2024-01", 1.0), ("2024-02", 1.0), ("2024-04", 60.0)):
        for i in range(3000):
            row = dict.fromkeys(names) | {"month": month, "RN_HPRD": float(rng.gamma(4.0)) * unit, "overall_rating": str(rng.integers(1, 6)), "STATE": "TX"}
            row |= {"certified_beds": "inf" if i % 2 else " 80 ", "ownership_type": "a" if month == "2024-04" or i % 3 else None}
            rows.append(tuple(row[n] for n in names))
    rows += [(None, *[1.0] * 6, *["1"] * 5), ("ALL", *[1.0] * 6, *["1"] * 5)]
    schema = ", ".join(f"{n} {'double' if n in drift.MEASURES else 'string'}" for n in names)
    compared = drift.comparable_rows(spark.createDataFrame(rows, schema)).cache()
    got = check_drift(compared, drift.extract_column_drift(compared))
    assert [key for key, row in got.items() if row.drifted] == [("RN_HPRD", "2024-04")]
    assert drift.extract_column_drift(compared.limit(0)).count() == 0


def test_forecasts_follow_weekdays_and_ignore_later_days(spark):
    start, rows = dt.date(2024, 1, 1), []
    for number, days in (("1", range(210)), ("2", [181]), ("3", range(100))):
        for i in days:
            day = start + dt.timedelta(days=i)
            row = dict.fromkeys(DAILY_STAFFING_SCHEMA.names) | {"provnum": number, "workdate": day, "hrs_rn_emp": 50.0 if day.weekday() > 4 else 100.0}
            rows.append(tuple(row.values()))
    current, cutoff = spark.createDataFrame(rows, DAILY_STAFFING_SCHEMA), start + dt.timedelta(days=181)
    got = {(r.provnum, r.workdate): r.forecast_hours for r in forecast_nurse_hours(current, cutoff).collect()}
    assert {p for p, _ in got} == {"1", "2"} and len(got) == 56
    saturday, monday = (next(h for (p, day), h in got.items() if p == "1" and day.weekday() == w) for w in (5, 0))
    assert monday - saturday == pytest.approx(50.0 * 26 / 34)  # seen for 26 weeks
    later = current.withColumn("hrs_rn_emp", F.when(F.col("workdate") > F.lit(cutoff), 9.0).otherwise(F.col("hrs_rn_emp")))
    assert {(r.provnum, r.workdate): r.forecast_hours for r in forecast_nurse_hours(later, cutoff).collect()} == got
    assert forecast_nurse_hours(current.limit(0)).count() == 0
