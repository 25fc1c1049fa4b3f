"""The facilities most like each facility, and how their staffing compares.

Facilities are points in a space of size, occupancy and care needs. The space is cut into
cubes of ever smaller sizes. A facility searches among cubes of the smallest size at which its
own holds enough others. The farthest of the nearest in its own cube then limits the search:
the peers lie no farther away, and at most a cube's diagonal, so two cubes to each side hold
them all. Searches stay short where facilities lie close together, and no facility is compared
with all others unless there are few.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffwise.functions import parse_measure

PEERS = 10
SIZES = 21  # each half of the one before, the first as wide as all points
LIKENESS = ["certified_beds", "avg_residents_per_day", "TOTAL_HPRD_ADJ"]
AXES = ["x", "y", "z"]
ROUNDING = 1e-6  # of a cube's side: far more than rounding can move a point


def facility_means(curated: DataFrame) -> DataFrame:
    """(PROVNUM, the means of ``LIKENESS``, hprd) of every provider with a finite value of each."""
    values = {
        "certified_beds": parse_measure(F.col("certified_beds")), "avg_residents_per_day": parse_measure(F.col("avg_residents_per_day")),
        "TOTAL_HPRD_ADJ": F.col("TOTAL_HPRD_ADJ"), "hprd": F.col("TOTAL_HPRD"),
    }
    finite = [F.avg(F.when(F.abs(c) < float("inf"), c)).alias(name) for name, c in values.items()]
    return curated.where("PROVNUM IS NOT NULL").groupBy("PROVNUM").agg(*finite).na.drop()


def _points(facilities: DataFrame) -> tuple[DataFrame, float]:
    """Every facility with its place, in standard deviations from the lowest, and the greatest width."""
    spread = facilities.agg(*[f(c).alias(f"{f.__name__}_{c}") for c in LIKENESS for f in (F.min, F.max, F.stddev_pop)]).first()
    places, width = [], 0.0
    for axis, c in zip(AXES, LIKENESS):
        low, high, deviation = spread[f"min_{c}"], spread[f"max_{c}"], spread[f"stddev_pop_{c}"]
        varies = low is not None and high > low and deviation > 0
        places.append(((F.col(c) - low) / deviation if varies else F.lit(0.0)).alias(axis))
        width = max(width, (high - low) / deviation if varies else 0.0)
    return facilities.select("PROVNUM", "hprd", *places), width or 1.0


def _candidates(points: DataFrame, width: float, needed: int) -> DataFrame:
    """For every place in ``points``, all facilities that may be among the ``needed`` nearest."""
    at_place = Window.partitionBy(*AXES).orderBy("PROVNUM")
    found = points.withColumn("nth", F.row_number().over(at_place)).where(F.col("nth") <= needed)
    side = F.lit(width) / F.pow(F.lit(2.0), F.col("size"))
    last = F.pow(F.lit(2.0), F.col("size")) - 1  # the highest point belongs to the last cube
    cube = [F.least(F.floor(F.col(a) / side), last).cast("long").alias(f"cube_{a}") for a in AXES]
    key = ["size", *[f"cube_{a}" for a in AXES]]
    cubes = found.select("*", F.explode(F.sequence(F.lit(0), F.lit(SIZES - 1))).alias("size")).select("*", *cube)
    enough = cubes.groupBy(*key).count().where((F.col("count") >= needed) | (F.col("size") == 0))
    searches = cubes.where("nth = 1").join(enough, key).groupBy(*AXES).agg(F.max("size").alias("size")).select("*", *cube)
    others = cubes.select(*key, F.col("PROVNUM").alias("peer"), F.col("hprd").alias("peer_hprd"), *[F.col(a).alias(f"peer_{a}") for a in AXES])
    apart = F.sqrt(sum(((F.col(a) - F.col(f"peer_{a}")) ** 2 for a in AXES), F.lit(0.0)))
    in_cube = searches.join(others, key).select(*AXES, "size", apart.alias("distance"))
    in_cube = in_cube.withColumn("nth", F.row_number().over(Window.partitionBy(*AXES).orderBy("distance")))
    searches = in_cube.where(F.col("nth") <= needed).groupBy(*AXES, "size").agg(F.max("distance").alias("limit")).select("*", *cube)
    reach = F.col("limit") + side * ROUNDING
    for a in AXES:
        low, high = (F.floor(end / side).cast("long") for end in (F.col(a) - reach, F.col(a) + reach))
        ends = F.greatest(low, F.col(f"cube_{a}") - 2), F.least(high, F.col(f"cube_{a}") + 2)
        searches = searches.withColumn(f"cube_{a}", F.explode(F.sequence(*ends)))
    return searches.join(others, key).select(*AXES, "limit", "peer", "peer_hprd", apart.alias("distance")).where("distance <= limit").drop("limit")


def compare_with_peers(facilities: DataFrame, peers: int = PEERS) -> DataFrame:
    """Each facility beside the ``peers`` facilities nearest to it, nearest first.

    ``facilities`` come from ``facility_means`` and are read several times. Facilities at the
    very same place search once, and only as many of them as anyone could need are found by
    others; which of equally distant facilities are shown is therefore open.
    """
    points, width = _points(facilities)
    needed = peers + 1  # a facility finds itself too
    near = _candidates(points, width, needed)
    nearest = Window.partitionBy(*AXES).orderBy("distance", "peer")
    near = near.withColumn("nth", F.row_number().over(nearest)).where(F.col("nth") <= needed)
    rank = F.row_number().over(Window.partitionBy("PROVNUM").orderBy("nth"))
    pairs = points.join(near, AXES).where("PROVNUM <> peer").withColumn("peer_rank", rank)
    return pairs.where(F.col("peer_rank") <= peers).select("PROVNUM", "peer_rank", "peer", "distance", "hprd", "peer_hprd")
