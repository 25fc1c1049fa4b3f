"""Staffing marts derived from the base rows.

The three provider-month marts share one grouping, so ``provider_month_means``
computes it once and each mart projects what it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffwise.operators.curate import ORG
from staffwise.operators.topk import top_k



def null_double() -> F.Column:
    """A null of type double."""
    return F.lit(None).cast("double")


def provider_month_means(base: DataFrame) -> DataFrame:
    """Means of the four base measures per provider, name, state and month (every row weighs the same)."""
    return base.groupBy(*ORG, "month").agg(
        F.avg("RN_HPRD").alias("rn_hprd"),
        F.avg("LPN_HPRD").alias("lpn_hprd"),
        F.avg("CNA_HPRD").alias("cna_hprd"),
        F.avg("TOTAL_HPRD").alias("total_hprd"),
    )


def role_mix(base: DataFrame) -> DataFrame:
    """Mean RN, LPN, nurse-aide and total hours per resident per day per provider-month."""
    return provider_month_means(base).select(*ORG, "month", "rn_hprd", "lpn_hprd", "cna_hprd", "total_hprd")


def hours_by_org(base: DataFrame = None, means: DataFrame = None) -> DataFrame:
    """Mean total hours per resident per day per provider-month, as ``total_hours``."""
    if means is None:
        return base.groupBy(*ORG, "month").agg(F.avg("TOTAL_HPRD").alias("total_hours"))
    return means.select(*ORG, "month", F.col("total_hprd").alias("total_hours"))


def nurse_patient_ratio(base: DataFrame = None, means: DataFrame = None) -> DataFrame:
    """The snapshot nurse-patient mart: the monthly mean level with empty census and ratio."""
    hours = hours_by_org(base, means)
    return hours.select(
        *ORG, "month",
        F.col("total_hours").alias("nurse_hours"),
        null_double().alias("census"),
        null_double().alias("nurse_hours_per_patient"),
    )


def overtime_placeholder(base: DataFrame) -> DataFrame:
    """The snapshot overtime mart: one ungrouped row per base row with zero overtime."""
    return base.select(
        *ORG, "month",
        F.lit(0.0).alias("overtime_hours"),
        null_double().alias("base_hours"),
        null_double().alias("overtime_pct"),
    )


def top_staffing(base: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` providers with the highest mean total over all their rows; ties by ORG."""
    per_org = base.groupBy(*ORG).agg(F.avg("TOTAL_HPRD").alias("avg_total_hprd"))
    ranked = top_k(per_org, [F.desc("avg_total_hprd"), *[F.asc(c) for c in ORG]], k)
    return ranked.select(F.col("rank").cast("int").alias("rank"), *ORG, "avg_total_hprd")


def top_overtime_export(top: DataFrame) -> DataFrame:
    """The exported top-providers mart: ``top_staffing`` rows with an empty overtime column."""
    return top.select(*ORG, null_double().alias("avg_overtime_pct"), "avg_total_hprd")


def staffing_by_rating(curated: DataFrame) -> DataFrame:
    """Per curated state and overall star rating (text as extracted, null kept as a
    value): distinct providers, rows, and the mean chosen total hours per resident per
    day over the rows that have one."""
    return curated.groupBy("STATE", "overall_rating").agg(
        F.count_distinct("PROVNUM").alias("providers"),
        F.count(F.lit(1)).alias("rows"),
        F.avg("TOTAL_HPRD").alias("avg_total_hprd"),
    )
