"""Top-k per group that stays balanced when one group holds most rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SALT_BUCKETS = 64


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
    salt_on: Sequence[str] = (),
    salt_buckets: int = SALT_BUCKETS,
) -> DataFrame:
    """Keep the first ``k`` rows of every group under ``order`` and number them from 1.

    When ``salt_on`` names columns, each group is first cut into ``salt_buckets``
    slices by a hash of those columns and trimmed to ``k`` rows per slice, so a hot
    group is ranked by many tasks; the exact top ``k`` survives this step because
    every row of it is among the top ``k`` of its slice. ``order`` must be a total order.
    """
    if salt_on:
        salt = F.pmod(F.xxhash64(*salt_on), F.lit(salt_buckets))
        sliced = df.withColumn("_slice", salt)
        pre = Window.partitionBy(*group_cols, "_slice").orderBy(*order)
        df = sliced.withColumn("_pre", F.row_number().over(pre)).where(F.col("_pre") <= k).drop("_slice", "_pre")
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of the whole table under ``order``, numbered from 1.

    Spark plans the sort and limit as a per-partition top-k followed by a merge of at
    most ``k`` rows per partition; only that merged result is numbered.
    """
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
