"""What each day's submissions change in the monthly marts.

Submissions come in daily batches. When a batch brings a newer row for a provider-day, the
facility-month of the old row loses it and that of the new row gains the new one. Marts are
sums over rows, so these differences are all it takes to bring them up to date.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffwise.functions import month_of
from staffwise.operators.curate import ORG
from staffwise.operators.daily import CONTRACT_COLUMNS, DAILY_COLUMNS, DAY_KEY, TIE_ORDER, by_provider_day, sum_hours
from staffwise.sources.tables import DAILY_HOUR_COLUMNS

# Hours are added up as decimals, so that what was gained and later lost leaves nothing behind.
EXACT_HOURS = "decimal(28,10)"


def replaced_rows(known: DataFrame, submissions: DataFrame, parts: dict[str, Column] | None = None) -> DataFrame:
    """The rows that each batch of ``submissions`` made current (``sign`` 1) or replaced (-1).

    ``known`` holds the current rows so far, one per provider-day; those that no submission
    touches play no part. A batch is the submissions received on one date, and batches apply
    in the order of their dates. A batch that holds nothing newer than ``known`` changes nothing.

    ``parts`` are columns to add that follow from the provider-day. The rows then lie in their
    order, each task's in few of them, ready to be written by them.
    """
    parts = parts or {}
    day = [*parts, *DAY_KEY]
    version = F.struct("submitted_at", *TIE_ORDER)
    before = known.select(*DAILY_COLUMNS, F.lit(0).alias("given"))
    rows = submissions.select(*DAILY_COLUMNS, F.lit(1).alias("given")).unionByName(before).withColumns(parts)
    batch_date = F.when(F.col("given") == 1, F.to_date("submitted_at")).alias("batch_date")
    dealt = by_provider_day(rows, 2 * submissions.count(), within=parts)  # each may meet a known row
    batches = dealt.groupBy(*day, "given", batch_date).agg(F.max(version).alias("row"))
    in_order = Window.partitionBy(*day).orderBy("given", "batch_date")
    steps = batches.withColumn("new", F.max("row").over(in_order))
    steps = steps.withColumn("old", F.lag("new").over(in_order)).where("given = 1 AND NOT new <=> old")
    both = F.array(F.struct(F.lit(1).alias("sign"), F.col("new").alias("row")), F.struct(F.lit(-1).alias("sign"), F.col("old").alias("row")))
    rows = steps.select(*day, "batch_date", F.inline(both)).where("row IS NOT NULL")
    return rows.select("batch_date", "sign", *day, "row.*").select("batch_date", "sign", *DAILY_COLUMNS, *parts)


def exact_hours(columns: Iterable[str]) -> Column:
    """The sum of the hour ``columns`` as a decimal; what is no finite number counts 0."""
    return F.coalesce(sum_hours(columns).try_cast(EXACT_HOURS), F.lit(0).cast(EXACT_HOURS))


def mart_changes(replaced: DataFrame) -> DataFrame:
    """Per batch and facility-month: the rows gained and lost, and by how much its sums change."""
    sign = F.col("sign")
    return replaced.groupBy(
        "batch_date", F.col("provnum").alias("PROVNUM"), F.col("provname").alias("PROVNAME"), F.col("state").alias("STATE"),
        month_of(F.col("workdate")).alias("month"),
    ).agg(
        F.count_if(sign > 0).alias("gained_days"),
        F.count_if(sign < 0).alias("lost_days"),
        F.sum(sign * exact_hours(DAILY_HOUR_COLUMNS)).alias("hours_change"),
        F.sum(sign * exact_hours(CONTRACT_COLUMNS)).alias("contract_hours_change"),
        F.sum(sign * F.coalesce("mdscensus", F.lit(0))).alias("census_change"),
    )


MART_SUMS = "days long, hours decimal(38,10), contract_hours decimal(38,10), census long"


def apply_changes(marts: DataFrame, changes: DataFrame) -> DataFrame:
    """The sums of every facility-month after ``changes``; one that has lost all its rows is gone."""
    names = [column.split()[0] for column in MART_SUMS.split(", ")]
    moved = changes.select(
        *ORG, "month", (F.col("gained_days") - F.col("lost_days")).alias("days"), F.col("hours_change").alias("hours"),
        F.col("contract_hours_change").alias("contract_hours"), F.col("census_change").alias("census"),
    )
    summed = marts.select(*ORG, "month", *names).unionByName(moved).groupBy(*ORG, "month").agg(*[F.sum(n).alias(n) for n in names])
    types = dict(column.split() for column in MART_SUMS.split(", "))
    return summed.where("days > 0").select(*ORG, "month", *[F.col(n).cast(types[n]).alias(n) for n in names])
