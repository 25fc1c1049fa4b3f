"""Headline figures of one view against the all-states table and the single figures."""

from __future__ import annotations

import math
import os

import pytest

from staffwise.operators import dashboard as dash
from staffwise.operators import marts
from staffwise.plans import snapshot as snapshot_jobs

from conftest import data_root


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def built(request, spark):
    folder = os.path.join(data_root(), request.param)
    b = snapshot_jobs.base(spark, folder)
    return marts.hours_by_org(b).cache(), marts.nurse_patient_ratio(b).cache(), marts.overtime_placeholder(b).cache()


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def test_summary_of_every_state_matches_state_table(spark, built):
    hours, ratio, overtime = built
    table = {r.view_state: r for r in dash.state_kpi_table(hours, ratio, overtime).collect()}
    for state in [r.state for r in dash.state_options(hours).collect()]:
        one = dash.kpi_summary(hours, ratio, overtime, state).first()
        for c in dash.SUMMARY_COLUMNS:
            assert _same(one[c], table[state][c]), (state, c, one[c], table[state][c])


def test_summary_without_optional_marts(spark, built):
    hours, _, _ = built
    for state in [r.state for r in dash.state_options(hours).collect()][:3]:
        one = dash.kpi_summary(hours, None, None, state).first()
        assert one.nurse_hours_per_patient is None
        assert one.states_in_view == dash.kpi_states_in_view(hours, state).first().states_in_view
        assert one.avg_overtime_pct is None and one.overtime_text == "N/A"
        assert one.facilities == dash.kpi_facilities(hours, state).first().facilities
        assert _same(one.avg_hprd, dash.kpi_avg_hprd(hours, state).first().avg_hprd)


def test_summary_of_unknown_state_is_empty_view(spark, built):
    hours, ratio, overtime = built
    one = dash.kpi_summary(hours, ratio, overtime, "no such state").first()
    assert one.facilities == 0 and one.avg_hprd == 0.0
    assert one.states_in_view == 0 and one.nurse_hours_per_patient is None
    assert one.overtime_text == "N/A"
