"""The part of telemetry a rule cycle can still need, kept small for repeated cycles.

At time ``as_of`` a cycle reads, per (asset_code, metric), the readings inside the widest
threshold window and the newest N readings (N = the largest sample count of any rule,
at least 1 for latest-value rules).  Readings stamped after ``as_of`` are kept too, since a
later cycle will see them.  Because cycle times only move forward, a reading dropped from
the tail can never matter again, so a cycle on the tail returns exactly what it would on
the whole history.  Policies that reach further than the tail does (a new metric, a wider
window, a larger N) need it made anew from stored telemetry; :func:`reaches_further` tells.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetsense.functions.columns import finite
from fleetsense.functions.timeparams import ts_lit
from fleetsense.operators.rules import (active_policies, newest_readings, policy_reach, reads_newest, reads_window,
                                        recent_sample_count)

REACH_SCHEMA = "metric string, widest_minutes int, newest_n int"


def tail_reach(policies: DataFrame) -> DataFrame:
    """Per metric of an active policy: the widest threshold window (minutes, 0 if none) and
    the largest number of newest readings any of its rules reads (at least 1)."""
    widest = F.max(F.when(reads_window(), F.col("window_minutes")))
    newest = F.max(F.when(reads_newest(), recent_sample_count("window_minutes")))
    return active_policies(policies).where("metric is not null").groupBy("metric").agg(
        F.coalesce(widest, F.lit(0)).alias("widest_minutes"), F.coalesce(newest, F.lit(1)).alias("newest_n"))


def reaches_further(reach: DataFrame, covered: DataFrame) -> bool:
    """Whether ``reach`` asks for readings that a tail of reach ``covered`` may have dropped."""
    had = covered.select("metric", F.col("widest_minutes").alias("_widest"), F.col("newest_n").alias("_newest"))
    more = F.col("_newest").isNull() | (F.col("widest_minutes") > F.col("_widest")) | (F.col("newest_n") > F.col("_newest"))
    return not reach.join(had, "metric", "left").where(more).isEmpty()


def rule_tail(readings: DataFrame, policies: DataFrame, as_of: datetime) -> DataFrame:
    """The readings (measurement columns) that any cycle at or after ``as_of`` can use:
    per metric of an active policy, those inside its widest window, its newest N, and all
    stamped after ``as_of``.  Metrics no active policy reads are dropped."""
    columns = readings.columns
    usable = readings.where(finite("value")).join(tail_reach(policies), "metric")
    window_start = ts_lit(as_of) - F.make_dt_interval(mins=F.col("widest_minutes"))
    in_window = (F.col("widest_minutes") > 0) & (F.col("ts") >= window_start)
    newest = newest_readings(usable.where(F.col("ts") <= ts_lit(as_of)), policy_reach(policies).newest_n or 1)
    return (usable.where(in_window | (F.col("ts") > ts_lit(as_of))).select(*columns)
            .unionByName(newest.where((F.col("rank") <= F.col("newest_n")) & ~in_window).select(*columns)))
