"""Distinct facilities over any span of months, from one small summary per state and month.

Monthly counts can't be added up, because most facilities report every month. A summary is a
sketch of the facilities' numbers instead. Sketches of several months merge into one that
counts a facility once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffwise.functions import month_of, strip_ws
from staffwise.operators.daily import FACILITY_SKETCH_BITS


def facility_summaries(current: DataFrame, sketch_bits: int = FACILITY_SKETCH_BITS) -> DataFrame:
    """(STATE, month, facilities): a sketch of the facilities with current rows, of 16 KB at most."""
    rows = current.select(strip_ws(F.upper("state")).alias("STATE"), month_of(F.col("workdate")).alias("month"), "provnum")
    return rows.groupBy("STATE", "month").agg(F.hll_sketch_agg("provnum", F.lit(sketch_bits)).alias("facilities"))


def facilities_by_span(summaries: DataFrame) -> DataFrame:
    """Per state and span of months, from any of its months to any later one: the estimated distinct facilities.

    Every month is added to the spans that it can be in, one for each month up to it, and
    each span's sketches are merged in the order of the months.
    """
    so_far = Window.partitionBy("STATE").orderBy("month")
    begun = summaries.withColumn("begun", F.collect_list("month").over(so_far)).withColumn("from_month", F.explode("begun"))
    span = Window.partitionBy("STATE", "from_month").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    merged = F.hll_union_agg("facilities").over(span)
    return begun.select(
        "STATE", "from_month", F.col("month").alias("to_month"),
        F.hll_sketch_estimate(merged).cast("double").alias("facilities_estimate"),
    )
