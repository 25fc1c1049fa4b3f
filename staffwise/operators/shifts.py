"""Lasting shifts in a provider's staffing level.

A provider's days are cut into periods of one level each. Of all ways to cut them, the one
counts whose days lie closest to the levels of their periods, where every further period must
pay for itself. Single bad days don't, because a period lasts four weeks at least.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffwise.operators.daily import sum_hours
from staffwise.sources.tables import DAILY_HOUR_COLUMNS

LEAST_DAYS = 28
PERIOD_COST = 3.0
PERIODS = "provnum string, period int, from_date date, to_date date, days long, mean_level double, change double"


def cut_levels(levels: np.ndarray, least_days: int = LEAST_DAYS, period_cost: float = PERIOD_COST) -> list[int]:
    """Where the periods of ``levels`` begin.

    A cut costs the squared distances of all days to their period's mean, and ``period_cost``
    times ln(days) times the noise for each period. The noise is half the mean squared step
    from one day to the next. Equal costs go to fewer periods, then to earlier cuts.
    """
    n = len(levels)
    if n < 2 * least_days:
        return [0]
    levels = levels - levels.mean()
    each = period_cost * np.log(n) * np.mean(np.diff(levels) ** 2) / 2
    sums, squares = (np.concatenate([[0.0], np.cumsum(values)]) for values in (levels, levels**2))
    if not np.isfinite(squares[-1]):
        raise ValueError("a staffing level is not a finite number")
    slack = 1e-10 * max(squares[-1], each)  # costs this close are equal but for rounding
    # For the days from each day on: the least cost, its number of periods and where the second begins.
    cost, periods, following = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64), np.full(n + 1, n)
    cost[n] = 0.0
    # No period runs from one to another of least_days neighbouring days, so their costs are found together.
    for last in range(n - least_days, -1, -least_days):
        starts = np.arange(max(last - least_days + 1, 0), last + 1)
        ends = np.arange(starts[0] + least_days, n + 1)
        days = ends - starts[:, None]
        apart = squares[ends] - squares[starts, None] - (sums[ends] - sums[starts, None]) ** 2 / days
        costs = np.where(days >= least_days, np.maximum(apart, 0.0) + each + cost[ends], np.inf)
        close = costs <= costs.min(axis=1, keepdims=True) + slack
        best = np.where(close, periods[ends], n).argmin(axis=1)
        cost[starts] = costs[np.arange(len(starts)), best]
        periods[starts], following[starts] = periods[ends[best]] + 1, ends[best]
    starts = [0]
    while following[starts[-1]] < n:
        starts.append(int(following[starts[-1]]))
    return starts


def _periods(key: tuple, days: pa.Table) -> pa.Table:
    days = days.sort_by("workdate")
    levels, dates = days.column("level").to_numpy(), days.column("workdate")
    starts = cut_levels(levels)
    ends = [*starts[1:], len(levels)]
    means = [float(levels[start:end].mean()) for start, end in zip(starts, ends)]
    columns = {
        "provnum": [key[0].as_py()] * len(starts),
        "period": range(1, len(starts) + 1),
        "from_date": dates.take(starts).to_pylist(),
        "to_date": dates.take([end - 1 for end in ends]).to_pylist(),
        "days": [end - start for start, end in zip(starts, ends)],
        "mean_level": means,
        "change": [None, *(after - before for before, after in zip(means, means[1:]))],
    }
    types = (pa.string(), pa.int32(), pa.date32(), pa.date32(), pa.int64(), pa.float64(), pa.float64())
    return pa.table([pa.array(values, kind) for values, kind in zip(columns.values(), types)], list(columns))


def staffing_level_shifts(current: DataFrame) -> DataFrame:
    """Per provider and period of one staffing level: its first and last day, its days, its mean
    hours per resident and the change from the period before.

    ``current`` has one row per provider-day, so a provider's series is as long as the calendar
    and is cut in one task. Days without residents have no level.
    """
    level = sum_hours(DAILY_HOUR_COLUMNS) / F.col("mdscensus")
    days = current.where("mdscensus >= 1").select("provnum", "workdate", level.alias("level"))
    return days.groupBy("provnum").applyInArrow(_periods, PERIODS)
