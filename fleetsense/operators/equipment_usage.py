"""How much equipment runs, and how it does beside others of its type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetsense.functions.columns import finite, hour_bucket, mean_of_sums, mean_terms, utc_date
from fleetsense.functions.ranking import running_totals
from fleetsense.functions.sequences import with_previous
from fleetsense.session import shared_work_root

# Metrics that only grow until they are reset.
COUNTERS = ["run_hours", "door_cycles"]


def daily_counter_usage(measurements: DataFrame) -> DataFrame:
    """What each counter grew by on every UTC day.

    Growth between two readings is spread evenly over the time between them, so a gap of several days gives each
    its share.  A fall to less than half is a reset, after which the counter has grown by its new value.
    """
    keys = ["asset_code", "metric"]
    readings = (measurements.where(F.col("metric").isin(COUNTERS) & finite("value")).groupBy(*keys, "ts")
                .agg(F.min_by("value", "point_id").alias("value")).withColumns({"seq": F.lit(0), "at": F.col("ts")}))
    spans = with_previous(readings, keys, "ts", "seq", ["value", "at"]).where("previous_at is not null")
    reset = F.col("value") < F.col("previous_value") / 2
    growth = F.when(reset, F.col("value")).otherwise(F.col("value") - F.col("previous_value"))
    last_day = utc_date(F.col("ts") - F.expr("INTERVAL 1 MICROSECOND"))
    days = spans.select(*keys, growth.alias("growth"), reset.alias("reset"), last_day.alias("last_day"),
                        F.unix_micros("previous_at").alias("start"), F.unix_micros("ts").alias("stop"),
                        F.explode(F.sequence(utc_date("previous_at"), last_day)).alias("day"))
    midnight = F.unix_date("day").cast("bigint") * 86_400_000_000
    part = F.least("stop", midnight + 86_400_000_000) - F.greatest("start", midnight)
    return days.groupBy(*keys, "day").agg(
        F.sum(F.col("growth") * (part / (F.col("stop") - F.col("start")))).alias("used"), (F.sum(part) / 3.6e9).alias("covered_hours"),
        F.count(F.when(F.col("reset") & (F.col("day") == F.col("last_day")), 1)).alias("resets"))


def peer_comparison(measurements: DataFrame, assets: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Each asset's hourly means against the exact median of all equipment of its type.

    The median is read off at the middle positions of one sorted order over the whole table, so no
    task has to hold all equipment of a type.
    """
    shared_work_root(measurements.sparkSession)
    fixed, scaled = mean_terms("value")
    means = (measurements.where(finite("value") & ~F.col("metric").isin(COUNTERS)).groupBy("asset_code", "metric", hour_bucket("ts").alias("hour"))
             .agg(mean_of_sums(F.sum(fixed), F.sum(scaled), F.count("*")).alias("mean")))
    hourly = means.join(assets.select(F.col("code").alias("asset_code"), F.col("id").alias("asset_id"), "type"), "asset_code").drop("asset_code")
    peers = ["type", "metric", "hour"]
    placed = running_totals(hourly, [F.col(c) for c in (*peers, "mean", "asset_id")], {"position": F.lit(1).cast("bigint")})
    groups = placed.groupBy(*peers).agg(F.min("position").alias("first"), F.count("*").alias("n"))
    middle = (F.col("position") == F.col("first") + F.floor((F.col("n") - 1) / 2)) | (F.col("position") == F.col("first") + F.floor(F.col("n") / 2))
    medians = placed.join(groups, peers).where(middle).groupBy(*peers).agg(F.avg("mean").alias("median"))
    apart = F.col("mean") - F.col("median")
    return placed.join(medians, peers).groupBy("asset_id", "metric").agg(
        F.count("*").alias("hours"), F.avg(apart).alias("mean_difference"),
        F.count(F.when(apart > tolerance, 1)).alias("hours_above"), F.count(F.when(apart < -tolerance, 1)).alias("hours_below"))
