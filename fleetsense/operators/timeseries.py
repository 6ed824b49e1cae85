"""Time-series operators over stored telemetry (``measurements``).

Readings are reduced per (asset_code, metric[, bucket]) with aggregates that Spark splits
into partial and final steps, so a gateway that sends a third of all points is combined on
the map side before any shuffle.  Time ranges are literals that reach the parquet scan as
pushed filters.
"""

from __future__ import annotations


from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetsense.functions.columns import (finite, hour_bucket, key_ts, minute_bucket, order_key, seconds_between,
                                         utc_date)
from fleetsense.functions.sizing import spread
from fleetsense.functions.timeparams import restrict_time, shifted, ts_lit
from fleetsense.operators.reports import open_alert_counts
from fleetsense.operators.rules import latest_readings, newest_readings, usable_readings
from fleetsense.sources.schemas import METRIC_CATALOG

MEASUREMENT_COLUMNS = ["point_id", "asset_code", "site_code", "asset_type", "metric", "value", "ts", "received_at"]


def between(c: str, start, end) -> F.Column:
    return (F.col(c) >= ts_lit(start)) & (F.col(c) <= ts_lit(end))


def in_range(df: DataFrame, start, end, end_inclusive: bool = True) -> DataFrame:
    """Rows with event time in the range; day partitions outside it are pruned."""
    return restrict_time(df, start, end, end_inclusive=end_inclusive)


def latest_value(measurements: DataFrame, as_of) -> DataFrame:
    """Latest finite reading per (asset_code, metric) at or before ``as_of``."""
    return latest_readings(usable_readings(measurements, as_of))


def recent_values(measurements: DataFrame, as_of, n: int = 5) -> DataFrame:
    """Newest ``n`` finite readings per (asset_code, metric), however old."""
    top = newest_readings(usable_readings(measurements, as_of), n)
    return top.select("asset_code", "metric", F.col("rank").cast("int"), "point_id", "ts", "value")


def trailing_aggregate(measurements: DataFrame, as_of, minutes: int) -> DataFrame:
    """avg, min, max and count per (asset_code, metric) over [as_of - minutes, as_of]."""
    r = in_range(measurements.where(finite("value")), shifted(as_of, minutes=-minutes), as_of)
    return (r.groupBy("asset_code", "metric")
            .agg(F.avg("value").alias("avg_value"), F.min("value").alias("min_value"),
                 F.max("value").alias("max_value"), F.count("value").alias("readings")))


def scan_telemetry(measurements: DataFrame, asset_code: str, metric: str, start, end) -> DataFrame:
    """Stored rows of one asset and metric with a value, ts in [start, end]."""
    return (in_range(measurements.where((F.col("asset_code") == asset_code) & (F.col("metric") == metric)
                                        & F.col("value").isNotNull()), start, end)
            .select(*MEASUREMENT_COLUMNS))


def asset_metric_history(measurements: DataFrame, assets: DataFrame, asset_id: int, start, end) -> DataFrame:
    """All measurements of one registered asset in [start, end], nulls and copies included."""
    code = assets.where(F.col("id") == F.lit(asset_id)).select(F.col("code").alias("_code"))
    r = in_range(measurements, start, end)
    # the code side is one row per matching asset; adaptive execution broadcasts it once its
    # runtime size is known
    return (r.join(code, r["asset_code"] == code["_code"], "left_semi")
            .select("point_id", "metric", "ts", "value", "received_at"))


def metric_series(measurements: DataFrame, metrics: list[str], start, end) -> DataFrame:
    """Per-minute averages on a full grid: every series with data gets every bucket of
    [start, end); buckets without readings keep a null average (T4)."""
    r = in_range(measurements.where(F.col("metric").isin(metrics) & finite("value")), start, end, end_inclusive=False)
    buckets = (r.groupBy("asset_code", "metric", minute_bucket("ts").alias("bucket_start"))
               .agg(F.avg("value").alias("avg_value"), F.count("value").alias("readings")))
    series = buckets.select("asset_code", "metric").distinct()
    grid_end = shifted(end, minutes=-1)
    grid = series.select("asset_code", "metric", F.explode(F.sequence(
        ts_lit(start), ts_lit(grid_end), F.expr("INTERVAL 1 MINUTE"))).alias("bucket_start"))
    return (grid.join(buckets, ["asset_code", "metric", "bucket_start"], "left")
            .select("asset_code", "metric", "bucket_start", "avg_value",
                    F.coalesce(F.col("readings"), F.lit(0).cast("bigint")).alias("readings")))


def series_summary(series: DataFrame) -> DataFrame:
    """Mean, max and min of bucket averages (each bucket weighs the same) (T5)."""
    return (series.groupBy("asset_code", "metric")
            .agg(F.avg("avg_value").alias("mean_of_buckets"), F.max("avg_value").alias("max_of_buckets"),
                 F.min("avg_value").alias("min_of_buckets"), F.count("avg_value").alias("filled_buckets")))


# Dashboard colour steps: a band starts at its bound (metric, yellow from, red from).
BAND_STEPS = [("temp_supply_air", 18.0, 20.0), ("vibration_level", 5.0, 7.0)]


def classify_bands(measurements: DataFrame) -> DataFrame:
    """green / yellow / red per reading of the banded metrics (P10)."""
    steps = measurements.sparkSession.createDataFrame(BAND_STEPS, "metric string, yellow double, red double")
    r = measurements.where(F.col("metric").isin([m for m, _, _ in BAND_STEPS]) & finite("value"))
    v = F.col("value")
    band = F.when(v >= F.col("red"), "red").when(v >= F.col("yellow"), "yellow").otherwise("green")
    return r.join(F.broadcast(steps), "metric").select("point_id", "asset_code", "metric", "value", band.alias("band"))


def daily_asset_metric_stats(measurements: DataFrame) -> DataFrame:
    r = measurements.where(finite("value"))
    return (r.groupBy("asset_code", "metric", utc_date("ts").alias("day"))
            .agg(F.count("value").alias("readings"), F.avg("value").alias("avg_value"),
                 F.min("value").alias("min_value"), F.max("value").alias("max_value"),
                 F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))


def metric_drift(measurements: DataFrame, as_of, window_hours: float = 24) -> DataFrame:
    """(last - first) per elapsed minute over the trailing window, per (asset_code, metric)."""
    r = in_range(measurements.where(finite("value")), shifted(as_of, hours=-window_hours), as_of)
    key = order_key("ts", "point_id")
    g = (r.groupBy("asset_code", "metric")
         .agg(F.count("value").alias("readings"), F.min(key).alias("_fk"), F.max(key).alias("_lk"),
              F.min_by("value", key).alias("first_value"), F.max_by("value", key).alias("last_value"))
         .where(F.col("readings") >= 2)
         .withColumn("first_ts", key_ts(F.col("_fk"))).withColumn("last_ts", key_ts(F.col("_lk"))))
    minutes = seconds_between("last_ts", "first_ts") / 60.0
    return g.select("asset_code", "metric", "readings", "first_ts", "last_ts", "first_value", "last_value",
                    F.when(minutes != 0, (F.col("last_value") - F.col("first_value")) / minutes).alias("drift_per_minute"))


def pivot_readings_wide(measurements: DataFrame) -> DataFrame:
    """One row per (asset_code, ts), one column per catalogued metric; the greatest point_id wins."""
    names = [m for m, _ in METRIC_CATALOG]
    r = (measurements.where(F.col("value").isNotNull() & F.col("metric").isin(names))
         .select("asset_code", "ts", "metric", "point_id", "value"))
    r = spread(r, measurements.count(), "asset_code", "ts")
    aggs = [F.max_by("value", F.when(F.col("metric") == m, F.col("point_id"))).alias(m) for m in names]
    return r.groupBy("asset_code", "ts").agg(*aggs)


def telemetry_volume(measurements: DataFrame) -> DataFrame:
    """Points per UTC hour of ts, rate per minute and distinct asset codes."""
    return (measurements.groupBy(hour_bucket("ts").alias("bucket_start"))
            .agg(F.count(F.lit(1)).alias("points"), F.count_distinct("asset_code").alias("assets"))
            .select("bucket_start", "points", (F.col("points") / 60.0).alias("per_minute"), "assets"))


def telemetry_share(measurements: DataFrame) -> DataFrame:
    """Point counts and shares by asset type and by site, from one scan with grouping sets."""
    g = (measurements.groupingSets([["asset_type"], ["site_code"], []], "asset_type", "site_code")
         .agg(F.count(F.lit(1)).alias("points"), F.grouping_id().alias("gid")))
    total = g.where(F.col("gid") == 3).select(F.col("points").alias("total"))
    parts = g.where(F.col("gid") != 3).select(
        F.when(F.col("gid") == 1, F.lit("asset_type")).otherwise(F.lit("site_code")).alias("dimension"),
        F.when(F.col("gid") == 1, F.col("asset_type")).otherwise(F.col("site_code")).alias("value"),
        "points")
    joined = parts.withColumn("_one", F.lit(1)).join(F.broadcast(total.withColumn("_one", F.lit(1))), "_one")
    return joined.select("dimension", "value", "points", (F.col("points") / F.col("total")).alias("share"))


# Curves of the fleet panel: one average column per metric.
FLEET_CURVE_METRICS = ["temp_supply_air", "vibration_level", "water_temp_out", "motor_temp"]


def fleet_metric_series(measurements: DataFrame, metrics: list[str] = FLEET_CURVE_METRICS) -> DataFrame:
    """Hourly average per asset for several metrics side by side."""
    r = measurements.where(F.col("metric").isin(metrics) & finite("value"))
    return (r.groupBy("asset_code", hour_bucket("ts").alias("bucket_start"))
            .pivot("metric", metrics).agg(F.avg("value"))
            .select("asset_code", "bucket_start", *[F.col(m).alias(f"avg_{m}") for m in metrics]))


def hourly_asset_power(measurements: DataFrame) -> DataFrame:
    r = measurements.where((F.col("metric") == "power_kw") & finite("value"))
    return (r.groupBy("site_code", "asset_code", hour_bucket("ts").alias("bucket_start"))
            .agg(F.avg("value").alias("mean_kw")))


def fleet_power_series(measurements: DataFrame) -> DataFrame:
    """Per hour: sum over assets of each asset's mean power."""
    r = measurements.where((F.col("metric") == "power_kw") & finite("value"))
    per_asset = r.groupBy("asset_code", hour_bucket("ts").alias("bucket_start")).agg(F.avg("value").alias("kw"))
    return (per_asset.groupBy("bucket_start")
            .agg(F.sum("kw").alias("total_power_kw"), F.count(F.lit(1)).alias("assets_reporting")))


def hourly_site_power(measurements: DataFrame) -> DataFrame:
    """Per site and hour: sum over its assets of each asset's mean power."""
    return (hourly_asset_power(measurements).groupBy("site_code", "bucket_start")
            .agg(F.sum("mean_kw").alias("total_power_kw"), F.count(F.lit(1)).alias("assets_reporting")))


def ingest_lag_by_hour(measurements: DataFrame, late_seconds: float = 600.0) -> DataFrame:
    lag = seconds_between("received_at", "ts")
    return (measurements.withColumn("lag", lag)
            .groupBy(hour_bucket("received_at").alias("bucket_start"))
            .agg(F.count(F.lit(1)).alias("points"),
                 F.count(F.when(F.col("lag") > late_seconds, 1)).alias("late_points"),
                 F.count(F.when(F.col("lag") < 0, 1)).alias("negative_points"),
                 F.avg("lag").alias("avg_lag_seconds"), F.max("lag").alias("max_lag_seconds")))


def reading_stats_per_code(measurements: DataFrame, as_of, recent_hours: float) -> DataFrame:
    """Per asset_code (non-null values, ts <= as_of): last ts and readings in the recent span."""
    r = restrict_time(measurements.where(F.col("value").isNotNull()), end=as_of)
    recent = F.col("ts") >= ts_lit(shifted(as_of, hours=-recent_hours))
    return (r.groupBy("asset_code")
            .agg(F.max("ts").alias("last_ts"), F.count(F.when(recent, 1)).alias("recent_readings")))


def silent_assets(assets: DataFrame, measurements: DataFrame, as_of, quiet_hours: float = 6) -> DataFrame:
    """Registered assets with no reading in [as_of - quiet, as_of], with when they were last heard."""
    stats = reading_stats_per_code(measurements, as_of, quiet_hours)
    j = assets.join(stats, assets["code"] == stats["asset_code"], "left")
    return (j.where(F.coalesce(F.col("recent_readings"), F.lit(0)) == 0)
            .select("id", "code", "type", "site_id", "last_ts"))


def asset_health_snapshot(assets: DataFrame, measurements: DataFrame, alerts: DataFrame, as_of) -> DataFrame:
    stats = reading_stats_per_code(measurements, as_of, 24)
    counts = open_alert_counts(alerts).select("asset_id", "open_alerts", "open_high")
    j = (assets.join(stats, assets["code"] == stats["asset_code"], "left")
         .join(counts, assets["id"] == counts["asset_id"], "left"))
    zero = F.lit(0).cast("bigint")
    return j.select("id", "code", "type", "status", "last_ts",
                    F.coalesce(F.col("recent_readings"), zero).alias("readings_24h"),
                    F.coalesce(F.col("open_alerts"), zero).alias("open_alerts"),
                    F.coalesce(F.col("open_high"), zero).alias("open_high"))


def unregistered_asset_codes(measurements: DataFrame, assets: DataFrame) -> DataFrame:
    """Asset codes in telemetry that match no registered code exactly."""
    stats = (measurements.groupBy("asset_code")
             .agg(F.count(F.lit(1)).alias("points"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))
    codes = assets.select(F.col("code").alias("_code"))
    upper_codes = assets.select(F.upper("code").alias("_ucode")).distinct()
    unknown = stats.join(codes, stats["asset_code"] == codes["_code"], "left_anti")
    return (unknown.join(upper_codes, F.upper(unknown["asset_code"]) == upper_codes["_ucode"], "left")
            .select("asset_code", "points", "first_ts", "last_ts", F.col("_ucode").isNotNull().alias("case_only_match")))


def dedupe_measurements(measurements: DataFrame) -> DataFrame:
    """First stored copy (smallest point_id) of each (asset_code, metric, ts, value)."""
    first = F.min_by(F.struct(*MEASUREMENT_COLUMNS), "point_id")
    return (measurements.groupBy("asset_code", "metric", "ts", "value").agg(first.alias("r"))
            .select(*[F.col(f"r.{c}").alias(c) for c in MEASUREMENT_COLUMNS]))


def metric_zscore_anomalies(measurements: DataFrame, baseline_start, baseline_end, score_start, score_end,
                            min_samples: int = 30, z_limit: float = 4.0) -> DataFrame:
    """Readings of the scored span more than ``z_limit`` population deviations from their
    own (asset_code, metric) baseline mean."""
    r = measurements.where(finite("value"))
    base = (in_range(r, baseline_start, baseline_end, end_inclusive=False)
            .groupBy("asset_code", "metric")
            .agg(F.count("value").alias("n"), F.avg("value").alias("mean"), F.stddev_pop("value").alias("sd"))
            .where((F.col("n") >= min_samples) & (F.col("sd") > 0)))
    scored = in_range(r, score_start, score_end, end_inclusive=False)
    z = (F.col("value") - F.col("mean")) / F.col("sd")
    return (scored.join(base, ["asset_code", "metric"]).withColumn("z", z)
            .where(F.abs(F.col("z")) > z_limit)
            .select("point_id", "asset_code", "metric", "ts", "value", "z"))


def ingest_lag_seconds(measurements: DataFrame) -> DataFrame:
    return measurements.withColumn("lag", seconds_between("received_at", "ts"))


