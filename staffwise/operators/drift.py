"""Columns whose values no longer look as they did the month before.

A number column is summarised per month by points at equal steps of its distribution, so a
month takes as much memory whether it has a thousand rows or a billion. Text values are
counted. Two months are then compared by their shares of values alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffwise.functions import parse_measure
from staffwise.operators.curate import CASEMIX, REPORTED

MEASURES = [*REPORTED, *CASEMIX]
TEXT_NUMBERS = ["certified_beds", "avg_residents_per_day", "overall_rating"]
TEXTS = ["STATE", "ownership_type"]
POINTS = 500  # a share read off the points is wrong by half a step at most: 0.001
ACCURACY = 10_000  # and each point lies within 1 in 10,000 of its place


def comparable_rows(curated: DataFrame) -> DataFrame:
    """The month and the compared columns of every dated row, numbers as doubles."""
    numbers = [*MEASURES, *(parse_measure(F.col(c)).alias(c) for c in TEXT_NUMBERS)]
    return curated.where("month IS NOT NULL AND month <> 'ALL'").select("month", *numbers, *TEXTS)


def _months(rows: DataFrame) -> DataFrame:
    """Per column and month: rows, values and points of the distribution, and those of the month before."""
    numbers = [*MEASURES, *TEXT_NUMBERS]
    places = F.array(*[F.lit((i + 0.5) / POINTS) for i in range(POINTS)])
    summary = rows.groupBy("month").agg(
        F.count("*").alias("n_rows"),
        *[F.count(c).alias(f"{c}_values") for c in (*numbers, *TEXTS)],
        *[F.percentile_approx(c, places, ACCURACY).alias(f"{c}_points") for c in numbers],
    )
    no_points = F.lit(None).cast("array<double>")
    each = [
        F.struct(F.lit(c).alias("column"), F.col(f"{c}_values").alias("n"), (F.col(f"{c}_points") if c in numbers else no_points).alias("points"))
        for c in (*numbers, *TEXTS)
    ]
    by_month = Window.partitionBy("column").orderBy("month")
    before = {f"previous_{c}": F.lag(c).over(by_month) for c in ("month", "n_rows", "n", "points")}
    return summary.select("month", "n_rows", F.inline(F.array(*each))).withColumns(before)


def _number_distances(months: DataFrame) -> DataFrame:
    """The greatest difference between two months' shares of values at or below any number."""
    new = F.transform("points", lambda x: F.struct(x.alias("x"), F.lit(1).alias("step")))
    old = F.transform("previous_points", lambda x: F.struct(x.alias("x"), F.lit(-1).alias("step")))
    steps = months.select("column", "month", F.inline(F.concat(new, old))).groupBy("column", "month", "x").agg(F.sum("step").alias("step"))
    apart = F.sum("step").over(Window.partitionBy("column", "month").orderBy("x"))
    return steps.select("column", "month", F.abs(apart).alias("apart")).groupBy("column", "month").agg((F.max("apart") / POINTS).alias("distance"))


def _text_distances(rows: DataFrame, months: DataFrame) -> DataFrame:
    """Half the summed differences between two months' shares of each text."""
    cells = rows.select("month", F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("text")) for c in TEXTS])))
    counts = cells.where("text IS NOT NULL").groupBy("column", "month", "text").count()
    new = months.select("column", "month", F.col("month").alias("counted"), (1 / F.nullif("n", F.lit(0))).alias("weight"))
    old = months.select("column", "month", F.col("previous_month").alias("counted"), (-1 / F.nullif("previous_n", F.lit(0))).alias("weight"))
    shares = counts.withColumnRenamed("month", "counted").join(new.union(old), ["column", "counted"])
    each = shares.groupBy("column", "month", "text").agg(F.sum(F.col("count") * F.col("weight")).alias("apart"))
    return each.groupBy("column", "month").agg((F.sum(F.abs("apart")) / 2).alias("distance"))


def extract_column_drift(rows: DataFrame) -> DataFrame:
    """How far each column's values lie from those of the latest earlier month, per column and month.

    ``rows`` come from ``comparable_rows`` and are read twice. ``distance`` is 0 for equal and
    1 for wholly different distributions, and null when either month has no value. A column
    has ``drifted`` when its distance exceeds what the fewer values of both months explain.
    The first month has nothing before it and is left out.
    """
    months = _months(rows)
    distances = _number_distances(months).union(_text_distances(rows, months))
    fewer = F.least("n", "previous_n")
    distance = F.when(fewer > 0, F.col("distance"))
    return months.where("previous_month IS NOT NULL").join(distances, ["column", "month"], "left").select(
        "column", "month", "previous_month",
        (F.col("previous_n") / F.col("previous_n_rows") - F.col("n") / F.col("n_rows")).alias("null_change"),
        distance.alias("distance"),
        F.coalesce(distance > 0.1 + 2 / F.sqrt(F.nullif(fewer, F.lit(0))), F.lit(False)).alias("drifted"),
    )
