"""Connected components of a large graph given as links between numbered nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.session import reliable_checkpoint


def _signature(links: DataFrame) -> tuple:
    row = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first()
    return row[0], row[1]


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` (smallest node reachable) for every node with a link.

    ``links`` has two long columns ``high`` > ``low``. Each round hangs every
    neighbour of a node on the smallest node in its neighbourhood, first for the
    larger and then for the smaller neighbours, until nothing changes; the number
    of rounds grows with the logarithm of the longest path. Links stay in Spark,
    and each round is checkpointed so that a lost executor costs one round only.
    """
    links = reliable_checkpoint(links.distinct())
    before = _signature(links)
    while before[0]:
        both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        nearest = both.groupBy("high").agg(F.min("low").alias("least"))
        larger = (
            both.join(nearest, "high")
            .where("low > high")
            .select(F.col("low").alias("high"), F.least("least", "high").alias("low"))
            .distinct()
        )
        nearest = larger.groupBy("high").agg(F.min("low").alias("least"))
        smaller = (
            larger.join(nearest, "high")
            .where("low != least")
            .select(F.col("low").alias("high"), F.col("least").alias("low"))
            .unionByName(nearest.select("high", F.col("least").alias("low")))
            .distinct()
        )
        links = reliable_checkpoint(smaller)
        after = _signature(links)
        if after == before:
            break
        before = after
    nodes = links.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return nodes.unionByName(links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
