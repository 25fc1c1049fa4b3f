"""Daily nurse hours expected over the coming weeks.

A facility's level is its mean over the last four weeks, and its weekdays differ from that
level as they did over the last half year. Differences seen on few days count for less.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffwise.operators.daily import sum_hours
from staffwise.sources.tables import DAILY_HOUR_COLUMNS

AHEAD = 28
RECENT_DAYS = 28
WEEKDAY_DAYS = 182
DOUBT = 8.0  # a weekday's difference counts half when it was seen this many times


def expected_hours(days: DataFrame, cutoff: dt.date) -> DataFrame:
    """(provnum, workdate, forecast_hours) for the ``AHEAD`` days after ``cutoff``, from the days up to it.

    ``days`` has provnum, workdate and hours, one row per provider-day. Providers without a
    day in the last ``RECENT_DAYS`` are left out.
    """
    since = cutoff - dt.timedelta(days=WEEKDAY_DAYS - 1)
    recent = F.col("workdate") > F.lit(cutoff - dt.timedelta(days=RECENT_DAYS))
    weekdays = days.where(F.col("workdate").between(F.lit(since), F.lit(cutoff))).groupBy("provnum", F.weekday("workdate").alias("weekday")).agg(
        F.count("*").alias("n"), F.sum("hours").alias("total"),
        F.count_if(recent).alias("recent_n"), F.sum(F.when(recent, F.col("hours")).otherwise(0.0)).alias("recent_total"),
    )
    facilities = weekdays.groupBy("provnum").agg(
        (F.sum("total") / F.sum("n")).alias("mean"),
        F.sum("recent_n").alias("recent_n"), F.sum("recent_total").alias("recent_total"),
        F.collect_list(F.struct("weekday", "n", "total", "recent_n")).alias("weekdays"),  # seven at most
    ).where("recent_n > 0")

    def effect(day: Column) -> Column:
        return (day["total"] - day["n"] * F.col("mean")) / (day["n"] + DOUBT)

    effects = F.map_from_entries(F.transform("weekdays", lambda day: F.struct(day["weekday"], effect(day))))
    explained = F.aggregate("weekdays", F.lit(0.0), lambda sum_, day: sum_ + day["recent_n"] * effect(day))
    coming = F.explode(F.sequence(F.lit(cutoff + dt.timedelta(days=1)), F.lit(cutoff + dt.timedelta(days=AHEAD))))
    levels = facilities.select("provnum", effects.alias("effects"), ((F.col("recent_total") - explained) / F.col("recent_n")).alias("level"))
    hours = F.col("level") + F.coalesce(F.try_element_at("effects", F.weekday("workdate")), F.lit(0.0))
    return levels.select("*", coming.alias("workdate")).select("provnum", "workdate", F.greatest(hours, F.lit(0.0)).alias("forecast_hours"))


def forecast_nurse_hours(current: DataFrame, cutoff: dt.date | None = None) -> DataFrame:
    """Expected and, where they are known, actual nurse hours of every facility and coming day.

    ``current`` has one row per provider-day. ``cutoff`` is the last day that the forecast may
    use; by default it lies ``AHEAD`` days before the last day there is, which shows how far
    forecasts are off. Without any day there is nothing to forecast.
    """
    days = current.select("provnum", "workdate", sum_hours(DAILY_HOUR_COLUMNS).alias("hours"))
    if cutoff is None:
        last = days.agg(F.max("workdate")).first()[0]
        cutoff = (last or dt.date(1970, 1, 31)) - dt.timedelta(days=AHEAD)
    actual = days.withColumnRenamed("hours", "actual_hours").where(F.col("workdate") > F.lit(cutoff))
    return expected_hours(days, cutoff).join(actual, ["provnum", "workdate"], "left")
