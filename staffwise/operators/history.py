"""Provider dimension with history (slowly changing, type 2) from the curated extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def provider_dimension_history(curated: DataFrame) -> DataFrame:
    """Periods over which each provider number kept the same name and state.

    Each provider-month takes the (name, state) pair on most of its rows, ties to the
    smallest pair. Walking a provider's months in order, a new version starts wherever
    the pair differs from the previous month present. Windows are partitioned by
    provider, so each holds one provider's months.
    """
    rows = curated.where(
        F.col("PROVNUM").isNotNull() & F.col("month").isNotNull() & (F.upper(F.col("month")) != F.lit("ALL"))
    ).select(
        "PROVNUM",
        "month",
        F.coalesce("PROVNAME", F.lit("UNKNOWN")).alias("PROVNAME"),
        F.coalesce("STATE", F.lit("UNK")).alias("STATE"),
    )
    counts = rows.groupBy("PROVNUM", "month", "PROVNAME", "STATE").agg(F.count(F.lit(1)).alias("_n"))
    # min over (-count, name, state) picks the most frequent pair, ties to the smallest.
    pick = F.min(F.struct((-F.col("_n")).alias("n"), F.col("PROVNAME").alias("name"), F.col("STATE").alias("state")))
    monthly = counts.groupBy("PROVNUM", "month").agg(pick.alias("_p")).select(
        "PROVNUM", "month", F.col("_p.name").alias("PROVNAME"), F.col("_p.state").alias("STATE")
    )
    by_month = Window.partitionBy("PROVNUM").orderBy("month")
    prev_name = F.lag("PROVNAME").over(by_month)
    prev_state = F.lag("STATE").over(by_month)
    starts = monthly.withColumn(
        "_start",
        (prev_name.isNull() | (prev_name != F.col("PROVNAME")) | (prev_state != F.col("STATE"))).cast("int"),
    )
    running = Window.partitionBy("PROVNUM").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    versioned = starts.withColumn("_version", F.sum("_start").over(running))
    versions = versioned.groupBy("PROVNUM", "_version", "PROVNAME", "STATE").agg(
        F.min("month").alias("valid_from"),
        F.max("month").alias("valid_to"),
        F.count(F.lit(1)).cast("long").alias("months"),
    )
    latest = Window.partitionBy("PROVNUM")
    return versions.select(
        "PROVNUM", "valid_from", "valid_to", "PROVNAME", "STATE", "months",
        (F.col("_version") == F.max("_version").over(latest)).alias("is_current"),
    )
