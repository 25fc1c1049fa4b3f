"""How sure a facility's place in the overtime ranking is.

A facility's average rests on a few months, so a close ranking owes much to chance. Every
facility's months are drawn anew many times, with replacement, and all facilities are ranked
by the new averages of each draw. The ranks that a facility gets show how far its place moves.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from staffwise.operators.daily import ORG
from staffwise.session import checkpoint_root

# With this many draws, the share of ranks below the reported limits is within 0.02 of the
# intended one for practically every facility: four times its standard error.
DRAWS = 2000
DRAWS_AT_ONCE = 100  # per row that Python handles, so that a batch of rows stays small
DECIMALS = 12  # averages that differ by less are the same but for rounding


@F.pandas_udf(ArrayType(DoubleType()))
def _averages(shares: pd.Series, seeds: pd.Series, block: pd.Series) -> pd.Series:
    """The averages of one block of draws from ``shares``; block 0 is the plain average."""

    def draw(values: np.ndarray, seed: int, number: int) -> np.ndarray:
        if number == 0:
            return np.array([values.mean()])
        random = np.random.default_rng([seed % 2**64, number])
        return values[random.integers(0, len(values), (DRAWS_AT_ONCE, len(values)))].mean(axis=1)

    return pd.Series([draw(*row) for row in zip(shares, seeds, block)])


def overtime_rank_confidence(overtime: DataFrame, draws: int = DRAWS) -> DataFrame:
    """Per facility: its mean monthly overtime share, its rank by it, and the limits of the
    middle 90% of its ranks over ``draws`` draws, rounded up to whole hundreds.

    Facilities with equal means share a rank, and those without any overtime share are left
    out. The draws depend on a facility's name and months alone, so repeated runs agree. Each
    draw is ranked apart from the others: a task sorts one row per facility at a time. Only
    numbers travel with the many averages; names are joined to the result.
    """
    checkpoint_root(overtime.sparkSession)
    facilities = overtime.where("overtime_pct IS NOT NULL").groupBy(*ORG)
    shares = facilities.agg(F.sort_array(F.collect_list("overtime_pct")).alias("shares"))
    # Stored, as a facility's number is only good while its row stays where it is.
    shares = shares.withColumn("facility", F.monotonically_increasing_id()).checkpoint()
    blocks = F.explode(F.sequence(F.lit(0), F.lit(-(-draws // DRAWS_AT_ONCE)))).alias("block")
    tasks = int(overtime.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    averages = (
        shares.select("facility", "shares", F.xxhash64(*ORG).alias("seed"), blocks)
        .repartition(tasks, "facility", "block")  # by number, as the small rows here turn into many
        .select("facility", "block", F.posexplode(_averages("shares", "seed", "block")).alias("nth", "average"))
        .select("facility", (F.col("block") * DRAWS_AT_ONCE + F.col("nth")).alias("draw"), "average")
    )
    in_draw = Window.partitionBy("draw").orderBy(F.desc(F.round("average", DECIMALS)))
    ranked = averages.withColumn("place", F.rank().over(in_draw))
    observed = F.col("draw") == 0
    drawn = ranked.withColumn("drawn_place", F.when(~observed, F.col("place")))
    places = drawn.groupBy("facility").agg(
        F.max(F.when(observed, F.col("average"))).alias("avg_overtime_pct"),
        F.max(F.when(observed, F.col("place"))).cast("bigint").alias("rank"),
        F.expr("percentile_disc(0.05) WITHIN GROUP (ORDER BY drawn_place)").cast("bigint").alias("rank_low"),
        F.expr("percentile_disc(0.95) WITHIN GROUP (ORDER BY drawn_place)").cast("bigint").alias("rank_high"),
    )
    return shares.select("facility", *ORG).join(places, "facility").drop("facility")
