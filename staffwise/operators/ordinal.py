"""Exact row positions without moving all rows into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_ROWS = 1 << 16


def numbered_where(
    df: DataFrame,
    wanted: Column,
    group_col: str,
    seq_col: str,
    name: str = "position",
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """The rows of ``df`` that satisfy ``wanted``, with their 1-based position among all rows
    ordered by ``group_col`` then ``seq_col`` (an integer column) in ``name``.

    Rows are counted in buckets of ``bucket_rows`` consecutive order values. Only buckets
    that hold a wanted row are numbered, each on its own, and start after the rows of the
    groups and buckets before them. The one window over the whole table has a row per group.
    ``(group_col, seq_col)`` must identify a row; rows with the same pair are numbered in any order.
    """
    before = (Window.unboundedPreceding, -1)
    bucketed = df.withColumn("_bucket", F.floor(F.col(seq_col) / F.lit(bucket_rows)))
    sizes = bucketed.groupBy(F.col(group_col).alias("_group"), F.col("_bucket").alias("_part")).agg(
        F.count(F.lit(1)).alias("_rows"), F.count_if(wanted).alias("_wanted")
    )
    groups = sizes.groupBy(F.col("_group").alias("_whole")).agg(F.sum("_rows").alias("_group_rows"))
    groups = groups.select("_whole", F.sum("_group_rows").over(Window.orderBy("_whole").rowsBetween(*before)).alias("_start"))
    in_group = Window.partitionBy("_group").orderBy("_part").rowsBetween(*before)
    offsets = (
        sizes.withColumn("_earlier", F.sum("_rows").over(in_group))
        .where(F.col("_wanted") > 0)
        .join(groups, F.col("_group").eqNullSafe(F.col("_whole")))
        .select("_group", "_part", (F.coalesce("_start", F.lit(0)) + F.coalesce("_earlier", F.lit(0))).alias("_offset"))
    )
    same_bucket = F.col(group_col).eqNullSafe(F.col("_group")) & F.col("_bucket").eqNullSafe(F.col("_part"))
    place = F.row_number().over(Window.partitionBy("_group", "_part").orderBy(seq_col))
    numbered = bucketed.join(offsets, same_bucket).withColumn(name, F.col("_offset") + place)
    return numbered.where(wanted).select(*df.columns, name)
