"""Connected components of a link table, computed on Spark alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetsense.session import shared_work_root


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``root``, the smallest node reachable, for every node but the roots.

    Large-star and small-star steps alternate until the links no longer change.  Minima are
    aggregated before the shuffle, so a node with very many links is no burden, and every round
    is written to the shared checkpoint folder.
    """
    shared_work_root(links.sparkSession)
    current = (links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
               .where("node != root").distinct().checkpoint())
    seen = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return current
        seen = state
        both = current.select(F.col("node").alias("u"), F.col("root").alias("v")).union(
            current.select(F.col("root").alias("u"), F.col("node").alias("v")))
        nearest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (both.where("v > u").join(nearest, "u")
                 .select(F.col("v").alias("node"), F.col("m").alias("root")).where("node != root").distinct())
        lowest = large.groupBy("node").agg(F.min("root").alias("m"))
        small = large.join(lowest, "node").select(F.col("root").alias("node"), F.col("m").alias("root")).where("node != root")
        current = small.union(lowest).distinct().checkpoint()
