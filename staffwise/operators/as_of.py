"""State staffing figures as they stood on past dates.

Every submission is stored with the dates from and until which it was its provider-day's
current one. The rows of any date can be picked from that table. For a series of dates, days
are first added up by facility and month, and only those sums are carried from date to date.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffwise.functions import month_of, strip_ws
from staffwise.operators.changes import exact_hours
from staffwise.operators.daily import DAILY_COLUMNS, DAY_KEY, TIE_ORDER, by_provider_day
from staffwise.sources.tables import DAILY_HOUR_COLUMNS


def submission_spans(submissions: DataFrame) -> DataFrame:
    """The submissions that were current at the end of a date, with the first such date
    (current_from) and the date on which another one took their place, or null (replaced_on)."""
    version = F.struct("submitted_at", *TIE_ORDER)
    daily = by_provider_day(submissions).groupBy(*DAY_KEY, F.to_date("submitted_at").alias("current_from")).agg(F.max(version).alias("row"))
    next_date = F.lead("current_from").over(Window.partitionBy(*DAY_KEY).orderBy("current_from"))
    spans = daily.withColumn("replaced_on", next_date).select(*DAY_KEY, "current_from", "replaced_on", "row.*")
    return spans.select("current_from", "replaced_on", *DAILY_COLUMNS)


def current_on(spans: DataFrame, date: dt.date) -> DataFrame:
    """The provider-days as they stood at the end of ``date``."""
    day = F.lit(date)
    return spans.where((F.col("current_from") <= day) & (F.col("replaced_on").isNull() | (F.col("replaced_on") > day))).select(*DAILY_COLUMNS)


def state_figures_on(spans: DataFrame, dates: Iterable[dt.date]) -> DataFrame:
    """Per date, cleaned state and month: facilities, total hours, resident days and hours per resident day.

    ``dates`` are those of a calendar, such as month ends.
    """
    dates = F.array(*map(F.lit, sorted(dates))).cast("array<date>")

    def first_from(day: str):
        """The first of the dates by whose end the change of ``day`` had come."""
        return F.array_min(F.filter(dates, lambda date: date >= F.col(day)))

    steps = F.array(
        F.struct(first_from("current_from").alias("as_of"), F.lit(1).alias("sign")),
        F.struct(first_from("replaced_on").alias("as_of"), F.lit(-1).alias("sign")),
    )
    moves = spans.select("*", F.inline(steps)).where("as_of IS NOT NULL")
    facility = ["STATE", "month", "provnum"]
    moved = moves.groupBy(
        strip_ws(F.upper("state")).alias("STATE"), month_of(F.col("workdate")).alias("month"), "provnum", "as_of"
    ).agg(
        F.sum("sign").alias("days"),
        F.sum(F.col("sign") * exact_hours(DAILY_HOUR_COLUMNS)).alias("hours"),
        F.sum(F.col("sign") * F.coalesce("mdscensus", F.lit(0))).alias("census"),
    )
    so_far = Window.partitionBy(*facility).orderBy("as_of")
    held = moved.select(
        *facility, "as_of", F.lead("as_of").over(so_far).alias("until"), *[F.sum(c).over(so_far).alias(c) for c in ("days", "hours", "census")]
    ).where("days > 0")
    lasting = F.filter(dates, lambda date: (date >= F.col("as_of")) & (F.col("until").isNull() | (date < F.col("until"))))
    figures = (
        held.withColumn("as_of", F.explode(lasting))
        .groupBy("as_of", "STATE", "month")
        .agg(F.count("*").alias("facilities"), F.sum("hours").cast("double").alias("total_hours"), F.sum("census").alias("census_days"))
    )
    return figures.withColumn("hprd", F.try_divide("total_hours", F.nullif(F.col("census_days").cast("double"), F.lit(0.0))))
