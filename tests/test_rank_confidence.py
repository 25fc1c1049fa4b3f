"""Limits of the overtime ranks against every possible drawing of a few facilities' months."""

from __future__ import annotations

import itertools
import os
from collections import Counter
from fractions import Fraction

import numpy as np

from staffwise.operators.confidence import overtime_rank_confidence

SCHEMA = "PROVNUM string, PROVNAME string, STATE string, month string, overtime_pct double"
# Tenths of hours worked as overtime. The second and third facility always share a rank.
MONTHS = {"1": [1, 3], "2": [2], "3": [2, 2, 2], "4": [0, 5, 1], "5": [9, 9], "6": [0, 0, 4]}


def _rows(spark, months):
    rows = [(p, None if p == "5" else "Home", "TX", str(i), None if v is None else v / 10) for p, values in months.items() for i, v in enumerate(values)]
    return spark.createDataFrame(rows, SCHEMA)


def _ranks(averages):
    return [1 + sum(other > own for other in averages) for own in averages]


def _is_quantile(value, shares, low, high):
    """Whether ``value`` is a q-quantile for some q from ``low`` to ``high``, given the share of every rank."""
    up_to, below = sum(s for r, s in shares.items() if r <= value), sum(s for r, s in shares.items() if r < value)
    return max(low, below) <= min(high, up_to)


def test_limits_match_all_possible_draws(spark):
    means = []
    for values in MONTHS.values():
        drawn = Counter(Fraction(sum(d), len(d)) for d in itertools.product(values, repeat=len(values)))
        means.append([(mean, Fraction(n, len(values) ** len(values))) for mean, n in drawn.items()])
    shares = [Counter() for _ in MONTHS]
    for case in itertools.product(*means):
        chance = np.prod([float(p) for _, p in case])
        for facility, rank in zip(shares, _ranks([m for m, _ in case])):
            facility[rank] += chance
    got = overtime_rank_confidence(_rows(spark, MONTHS | {"none": [None, None]})).orderBy("PROVNUM").collect()
    assert [r.PROVNUM for r in got] == list(MONTHS)
    assert [r["rank"] for r in got] == _ranks([Fraction(sum(v), len(v)) for v in MONTHS.values()])
    for row, values, share in zip(got, MONTHS.values(), shares):
        assert abs(row.avg_overtime_pct - sum(values) / len(values) / 10) < 1e-12
        assert _is_quantile(row.rank_low, share, 0.02, 0.08) and _is_quantile(row.rank_high, share, 0.92, 0.98)


def test_no_facilities(spark):
    assert overtime_rank_confidence(_rows(spark, {"1": [None]})).count() == 0
