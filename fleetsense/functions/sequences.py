"""Ordered scans per key that stay parallel when one key holds a large share of the rows.

A key's rows are ordered by (ts, id).  Instead of one window over the whole key, each key
is cut into time buckets: windows run per (key, bucket) in parallel, and what crosses a
bucket boundary (the previous row, the run that goes on) comes from a small
table with one row per (key, non-empty bucket), itself ordered per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetsense.functions.columns import hour_bucket, order_key
from fleetsense.functions.sizing import spread


def hour_of(ts: str) -> Column:
    return hour_bucket(ts)


def with_previous(df: DataFrame, keys: list[str], ts: str, seq: str, cols: list[str],
                  prefix: str = "previous_") -> DataFrame:
    """Add ``previous_<c>`` for each of ``cols``: its value in the key's preceding row by (ts, seq)."""
    in_bucket = Window.partitionBy(*keys, "_bucket").orderBy(ts, seq)
    d = df.withColumn("_bucket", hour_of(ts)).withColumn("_pos", F.row_number().over(in_bucket))
    for c in cols:
        d = d.withColumn(prefix + c, F.lag(c).over(in_bucket))
    key = order_key(ts, seq)
    last = d.groupBy(*keys, "_bucket").agg(*[F.max_by(c, key).alias(f"_last_{c}") for c in cols])
    across = Window.partitionBy(*keys).orderBy("_bucket")
    carried = last.select(*keys, "_bucket", *[F.lag(f"_last_{c}").over(across).alias(f"_carry_{c}") for c in cols])
    d = d.join(carried, [*keys, "_bucket"], "left")
    for c in cols:
        d = d.withColumn(prefix + c, F.when(F.col("_pos") == 1, F.col(f"_carry_{c}")).otherwise(F.col(prefix + c)))
    return d.drop("_bucket", "_pos", *[f"_carry_{c}" for c in cols])


def latest_marker(df: DataFrame, keys: list[str], ts: str, seq: str, marker: str, name: str) -> DataFrame:
    """Add ``name``: the greatest non-null ``marker`` at or before each row of its key.

    ``marker`` must not decrease along (ts, seq) where it is set (a start time does not)."""
    upto = Window.partitionBy(*keys, "_bucket").orderBy(ts, seq).rowsBetween(Window.unboundedPreceding, 0)
    d = df.withColumn("_bucket", hour_of(ts)).withColumn("_in", F.max(marker).over(upto))
    # from the windowed rows, so both branches share one shuffle of the input
    per_bucket = d.groupBy(*keys, "_bucket").agg(F.max("_in").alias("_m"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select(*keys, "_bucket", F.max("_m").over(before).alias("_before"))
    return (d.join(carried, [*keys, "_bucket"], "left")
            .withColumn(name, F.coalesce("_in", "_before")).drop("_bucket", "_in", "_before"))


def run_summaries(df: DataFrame, keys: list[str], ts: str, seq: str, state: str, value: str,
                  max_gap_minutes: int | None = None, count: int = 0, least: int = 1) -> DataFrame:
    """One row per maximal run of consecutive rows of a key, by (ts, seq), that share ``state``.

    A gap of more than ``max_gap_minutes`` ends a run too.  Returns the keys, the state,
    ``start_ts``, ``end_ts``, ``readings``, ``min_value`` and ``max_value``.  ``state`` and ``value`` are never null.
    ``count`` is about how many rows there are: many are spread over more tasks.  Runs of fewer than ``least`` rows may be
    left out.

    Rows are summed up within their hour.  Only the first and last run of an hour can go on in
    another one, so a key has at most two summaries an hour to be joined in order."""
    def goes_on(order, start: str, end: str) -> Column:
        same = F.lag(state).over(order) == F.col(state)
        if max_gap_minutes is None:
            return F.coalesce(same, F.lit(False))
        gap = F.unix_micros(start) - F.unix_micros(F.lag(end).over(order))
        return F.coalesce(same & (gap <= max_gap_minutes * 60_000_000), F.lit(False))

    hour = [*keys, "_bucket"]
    in_hour = Window.partitionBy(*hour).orderBy(ts, seq)
    so_far = (Window.unboundedPreceding, 0)
    runs = (spread(df.withColumn("_bucket", hour_of(ts)), count, *hour).withColumn("_new", (~goes_on(in_hour, ts, ts)).cast("int"))
            .withColumn("_run", F.sum("_new").over(in_hour.rowsBetween(*so_far)))
            .groupBy(*hour, "_run")
            .agg(F.max(state).alias(state), F.min(ts).alias("start_ts"), F.max(ts).alias("end_ts"), F.count(F.lit(1)).alias("readings"),
                 F.min(value).alias("min_value"), F.max(value).alias("max_value")))
    # Runs inside an hour are complete and stay with it; those at its edges meet in one place.
    inside = (F.col("_run") > 1) & (F.col("_run") < F.max("_run").over(Window.partitionBy(*hour)))
    runs = runs.withColumn("_inside", F.when(inside, F.col("_bucket"))).where(F.col("_inside").isNull() | (F.col("readings") >= least))
    runs = spread(runs, count, *keys, "_inside")
    edges = Window.partitionBy(*keys, "_inside").orderBy("_bucket", "_run")
    new = ~((F.col("_run") == 1) & goes_on(edges, "start_ts", "end_ts"))
    return (runs.withColumn("_new", new.cast("int")).withColumn("_whole", F.sum("_new").over(edges.rowsBetween(*so_far)))
            .groupBy(*keys, "_inside", "_whole")
            .agg(F.max(state).alias(state), F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"),
                 F.sum("readings").alias("readings"), F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value"))
            .drop("_inside", "_whole"))
