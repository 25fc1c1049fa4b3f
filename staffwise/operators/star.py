"""A star schema for staffing analysis: provider and date dimensions and a daily fact table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffwise.functions import month_of, quarter_of
from staffwise.operators.daily import CONTRACT_COLUMNS, ROLE_COLUMNS, sum_hours
from staffwise.sources.tables import DAILY_HOUR_COLUMNS


def date_key(day: Column) -> Column:
    """A date as the number yyyyMMdd."""
    return F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)


def date_dimension(current: DataFrame) -> DataFrame:
    """One row per calendar day from the first to the last work date."""
    span = current.agg(F.min("workdate").alias("first"), F.max("workdate").alias("last")).where("first is not null")
    days = span.select(F.explode(F.sequence("first", "last")).alias("date"))
    day = F.col("date")
    return days.select(
        date_key(day).alias("date_key"),
        "date",
        month_of(day).alias("month"),
        quarter_of(day).alias("quarter"),
        F.dayofweek(day).isin(1, 7).alias("is_weekend"),
    )


def staffing_facts(current: DataFrame, versions: DataFrame) -> DataFrame:
    """One row per current provider-day, linked to the version of its provider then in force.

    ``versions`` is the provider dimension with history. A day takes the latest version
    that starts by its month, and days before the first version take that one. Each
    version thus covers the months up to the next one's start, so a day meets exactly one.
    Without any version the name and state are ``UNKNOWN`` and ``UNK``. Null hours count 0.
    """
    by_start = Window.partitionBy("PROVNUM").orderBy("valid_from")
    periods = versions.select(
        F.col("PROVNUM").alias("version_of"),
        F.col("valid_from").alias("provider_from"),
        "PROVNAME",
        "STATE",
        F.when(F.lag("valid_from").over(by_start).isNull(), F.lit("")).otherwise(F.col("valid_from")).alias("from_month"),
        F.lead("valid_from").over(by_start).alias("next_month"),
    )
    roles = {name.replace("hprd", "hours"): columns for name, columns in ROLE_COLUMNS.items()}
    sums = roles | {"contract_hours": CONTRACT_COLUMNS, "total_hours": DAILY_HOUR_COLUMNS}
    days = current.select(
        "provnum",
        "workdate",
        date_key(F.col("workdate")).alias("date_key"),
        F.col("mdscensus").alias("census"),
        *[sum_hours(columns).alias(name) for name, columns in sums.items()],
        month_of(F.col("workdate")).alias("work_month"),
    )
    in_force = (
        (F.col("provnum") == F.col("version_of"))
        & (F.col("work_month") >= F.col("from_month"))
        & (F.col("next_month").isNull() | (F.col("work_month") < F.col("next_month")))
    )
    return days.join(periods, in_force, "left").select(
        "provnum", "workdate", "date_key", "provider_from",
        F.coalesce("PROVNAME", F.lit("UNKNOWN")).alias("PROVNAME"),
        F.coalesce("STATE", F.lit("UNK")).alias("STATE"),
        "census", *sums,
    )


def unmatched_keys(facts: DataFrame, providers: DataFrame, dates: DataFrame) -> DataFrame:
    """The distinct dimension keys of ``facts`` that their dimension lacks."""
    of_provider = facts.where("provider_from is not null").select("provnum", "provider_from").distinct()
    known = providers.select(F.col("PROVNUM").alias("provnum"), F.col("valid_from").alias("provider_from"))
    of_date = facts.where("date_key is not null").select("date_key").distinct()
    return (
        of_provider.join(known, ["provnum", "provider_from"], "left_anti")
        .select(F.concat_ws(" from ", "provnum", "provider_from").alias("key"))
        .union(of_date.join(dates, "date_key", "left_anti").select(F.col("date_key").cast("string")))
    )
