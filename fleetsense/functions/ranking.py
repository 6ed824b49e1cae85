"""Positions and running totals in a total order over a whole table, without a
single-partition window.

The rows are range-partitioned and sorted, the sorted table is checkpointed to the shared
folder (so both passes below see the same partitioning even if an executor is lost), each
partition computes its own running totals, and a one-row-per-partition table of partition
totals gives each partition its offsets.  Only that small table is ordered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetsense.session import shared_work_root


def running_totals(df: DataFrame, order: list[Column], sums: dict[str, Column]) -> DataFrame:
    """``df`` plus, for each ``name: expr`` in ``sums``, the inclusive running total of ``expr``
    in ``order`` (which must be total)."""
    shared_work_root(df.sparkSession)
    values = df.select("*", *[e.alias(f"_v_{n}") for n, e in sums.items()])
    ordered = values.orderBy(*order).withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)
    upto = Window.partitionBy("_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = ordered.select("*", *[F.sum(f"_v_{n}").over(upto).alias(f"_l_{n}") for n in sums])
    totals = ordered.groupBy("_pid").agg(*[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in sums])
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", *[F.coalesce(F.sum(f"_t_{n}").over(before), F.lit(0)).alias(f"_o_{n}")
                                      for n in sums])
    out = local.join(F.broadcast(offsets), "_pid")
    for n in sums:
        out = out.withColumn(n, F.col(f"_l_{n}") + F.col(f"_o_{n}"))
    return out.drop("_pid", *[f"_{k}_{n}" for n in sums for k in ("v", "l", "o")])


def global_row_number(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """``df`` plus a 1-based ``name`` column numbering rows in ``order`` (which must be total)."""
    return running_totals(df, order, {name: F.lit(1)}).withColumn(name, F.col(name).cast("int"))


def global_rank(df: DataFrame, keys: list[str], descending: bool = True, name: str = "rank") -> DataFrame:
    """Competition rank (1, 1, 3) of ``df`` by ``keys``: ties share the first position of their group."""
    order = [F.col(k).desc() if descending else F.col(k).asc() for k in keys]
    groups = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    # rows up to and including a key group, minus the group itself, is the rows ranked above it
    firsts = running_totals(groups, order, {"_upto": F.col("_n")})
    starts = firsts.select(*keys, (F.col("_upto") - F.col("_n") + 1).cast("int").alias(name))
    return df.join(starts, keys, "left")
