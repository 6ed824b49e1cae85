"""Rule variants and rule diagnostics built on the same pairs and readings as the engine.

    consecutive breaches   fire only when the newest n readings all breach
    runtime since reset    evaluate a counter on its growth since the last recorded reset
    anomaly episodes       runs of consecutive breaching readings, gaps of at most 15 minutes
    policy coverage        how many assets a policy targets and how many report its metric
    counter forecast       least-squares growth of a counter and hours left to its threshold
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetsense.functions.columns import compare, finite, order_key
from fleetsense.functions.sequences import run_summaries, with_previous
from fleetsense.functions.sizing import broadcast_if_small
from fleetsense.functions.timeparams import restrict_time, shifted, ts_lit
from fleetsense.operators.rules import latest_readings, newest_readings, policy_pairs, readings_for, usable_readings


def _breach() -> F.Column:
    return compare(F.col("value"), F.col("threshold"), F.col("condition"))


def consecutive_breach_rule(measurements: DataFrame, assets: DataFrame, policies: DataFrame, as_of,
                            n: int = 5) -> DataFrame:
    """Threshold pairs whose newest ``n`` readings all breach, with the span of those readings."""
    pairs = policy_pairs(assets, policies, "threshold")
    readings = readings_for(usable_readings(measurements, as_of), policies, F.col("rule_type") == "threshold")
    top = newest_readings(readings, n)
    return (pairs.join(top, ["asset_code", "metric"])
            .groupBy("asset_id", "policy_id")
            .agg(F.count(F.lit(1)).alias("_n"), F.count(F.when(_breach(), 1)).alias("_b"),
                 F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
            .where((F.col("_n") == n) & (F.col("_b") == n))
            .select("asset_id", "policy_id", "first_ts", "last_ts"))


def runtime_since_reset_rule(measurements: DataFrame, assets: DataFrame, policies: DataFrame,
                             resets: DataFrame, as_of) -> DataFrame:
    """Runtime pairs evaluated on counter growth since the last recorded reset (baseline 0 without one)."""
    pairs = policy_pairs(assets, policies, "runtime")
    readings = (readings_for(usable_readings(measurements, as_of), policies, F.col("rule_type") == "runtime")
                .select("asset_code", "metric", "ts", "point_id", "value"))
    last_reset = broadcast_if_small(
        resets.where(F.col("reset_at") <= ts_lit(as_of)).groupBy("asset_code", "metric")
        .agg(F.max("reset_at").alias("last_reset_at")))
    latest = latest_readings(readings).select("asset_code", "metric", F.col("value").alias("latest"))
    baseline = (readings.join(last_reset, ["asset_code", "metric"])
                .where(F.col("ts") >= F.col("last_reset_at"))
                .groupBy("asset_code", "metric")
                .agg(F.min_by("value", order_key("ts", "point_id")).alias("_base")))
    j = (pairs.join(latest, ["asset_code", "metric"])
         .join(last_reset, ["asset_code", "metric"], "left")
         .join(baseline, ["asset_code", "metric"], "left"))
    base = F.when(F.col("last_reset_at").isNull(), F.lit(0.0)).otherwise(F.col("_base"))
    growth = F.col("latest") - F.col("baseline")
    return (j.withColumn("baseline", base).withColumn("growth", growth)
            .select("asset_id", "policy_id", "last_reset_at", "latest", "baseline", "growth",
                    compare(F.col("growth"), F.col("threshold"), F.col("condition")).alias("fires")))


def anomaly_episodes(measurements: DataFrame, assets: DataFrame, policies: DataFrame,
                     max_gap_minutes: int = 15) -> DataFrame:
    """Maximal runs of consecutive breaching readings per threshold pair.

    A reading that does not breach, or a gap of more than ``max_gap_minutes``, ends an episode."""
    pairs = policy_pairs(assets, policies, "threshold")
    readings = (readings_for(measurements.where(finite("value")), policies, F.col("rule_type") == "threshold")
                .select("asset_code", "metric", "ts", "point_id", "value"))
    keys = ["asset_id", "policy_id"]
    judged = (pairs.join(readings, ["asset_code", "metric"])
              .select(*keys, "ts", "point_id", "value", F.coalesce(_breach(), F.lit(False)).alias("breach")))
    return (run_summaries(judged, keys, "ts", "point_id", "breach", "value", max_gap_minutes, measurements.count()).where("breach")
            .select(*keys, "start_ts", "end_ts", "readings", "min_value", "max_value"))


def policy_coverage(policies: DataFrame, assets: DataFrame, measurements: DataFrame) -> DataFrame:
    """Per policy: assets of its exact type, and how many of them ever reported its metric."""
    pol = broadcast_if_small(policies.select(F.col("id").alias("policy_id"), "active", "asset_type", "metric"))
    by_type = assets.groupBy(F.col("type").alias("asset_type")).agg(F.count(F.lit(1)).alias("matching_assets"))
    reported = measurements.where(F.col("value").isNotNull()).select("asset_code", "metric").distinct()
    a = assets.select(F.col("code").alias("asset_code"), F.col("type").alias("asset_type"))
    reporting = (reported.join(a, "asset_code").join(pol, ["asset_type", "metric"])
                 .groupBy("policy_id").agg(F.count(F.lit(1)).alias("reporting_assets")))
    zero = F.lit(0).cast("bigint")
    return (pol.join(by_type, "asset_type", "left").join(reporting, "policy_id", "left")
            .select("policy_id", "active", F.coalesce("matching_assets", zero).alias("matching_assets"),
                    F.coalesce("reporting_assets", zero).alias("reporting_assets")))


def forecast_counter_crossing(measurements: DataFrame, assets: DataFrame, policies: DataFrame, as_of,
                              history_hours: float = 24) -> DataFrame:
    """Ordinary least squares of counter value on hours over the last day, per runtime pair with
    an upward condition; hours until the fitted line crosses the threshold."""
    pairs = policy_pairs(assets, policies, "runtime").where(F.col("condition").isin(">", ">="))
    start = shifted(as_of, hours=-history_hours)
    r = (restrict_time(readings_for(measurements.where(finite("value")), policies, F.col("rule_type") == "runtime"),
                       start, as_of)
         .withColumn("h", (F.unix_micros("ts") - F.unix_micros(ts_lit(start))) / F.lit(3_600_000_000.0)))
    fit = (r.groupBy("asset_code", "metric")
           .agg(F.count("value").alias("readings"), F.regr_slope("value", "h").alias("b"),
                F.regr_intercept("value", "h").alias("a"), F.min("ts").alias("_t0"), F.max("ts").alias("_t1"))
           .where((F.col("readings") >= 3) & (F.col("_t0") < F.col("_t1"))))
    fitted_now = F.col("a") + F.lit(history_hours) * F.col("b")
    left = F.when(F.col("b") > 0, F.greatest(F.lit(0.0), (F.col("threshold") - F.col("fitted_now")) / F.col("b")))
    return (pairs.join(fit, ["asset_code", "metric"])
            .withColumn("fitted_now", fitted_now)
            .select("asset_id", "policy_id", "readings", F.col("b").alias("slope_per_hour"), "fitted_now",
                    left.alias("hours_to_threshold")))


# Cumulative counters whose drops are checked against recorded resets.
COUNTER_METRICS = ["run_hours", "door_cycles"]


def counter_reset_detection(measurements: DataFrame, resets: DataFrame, drop_ratio: float = 0.5) -> DataFrame:
    """Counter readings below ``drop_ratio`` of the previous reading, and whether a recorded
    reset in (previous ts, ts] explains the drop."""
    r = (measurements.where(F.col("metric").isin(COUNTER_METRICS) & finite("value"))
         .select("point_id", "asset_code", "metric", "ts", "value"))
    drops = (with_previous(r, ["asset_code", "metric"], "ts", "point_id", ["ts", "value"])
             .where(F.col("value") < F.col("previous_value") * drop_ratio))
    rs = broadcast_if_small(resets.select(F.col("asset_code").alias("_c"), F.col("metric").alias("_m"), "reset_at").distinct())
    drop = [F.col(c) for c in ("point_id", "asset_code", "metric", "ts", "value", "previous_ts", "previous_value")]
    explained = ((F.col("asset_code") == F.col("_c")) & (F.col("metric") == F.col("_m"))
                 & (F.col("reset_at") > F.col("previous_ts")) & (F.col("reset_at") <= F.col("ts")))
    return drops.join(rs, explained, "left").groupBy(*drop).agg((F.count("reset_at") > 0).alias("recorded"))
