"""Groups of things that are connected by links, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffwise.session import checkpoint_root


def lowest_connected(links: DataFrame) -> DataFrame:
    """(member, lowest): for every end of a link, the lowest value that it is connected with.

    ``links`` has two columns of one type, in any direction. In each round a member takes over
    the lowest value known to its neighbours, and then what that value itself has found, so
    long chains need few rounds. Only a checksum of each round reaches the driver.
    """
    checkpoint_root(links.sparkSession)
    one, other = links.columns
    ends = [(one, other), (other, one), (one, one), (other, other)]
    near = links.select(F.inline(F.array(*[F.struct(F.col(a).alias("member"), F.col(b).alias("near")) for a, b in ends])))
    near = near.distinct().checkpoint()
    found = near.groupBy("member").agg(F.min("near").alias("lowest"))
    state = None
    while True:
        found = found.checkpoint()
        now = found.agg(F.count("*"), F.bit_xor(F.xxhash64("member", "lowest"))).first()
        if now == state:
            return found
        state = now
        known = found.select(F.col("member").alias("near"), "lowest")
        taken = near.join(known, "near").groupBy("member").agg(F.min("lowest").alias("near"))
        found = taken.join(known, "near").select("member", F.least("near", "lowest").alias("lowest"))
