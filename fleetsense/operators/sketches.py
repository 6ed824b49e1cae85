"""Approximate statistics for very large telemetry: quantile and distinct-count sketches.

``percentile_approx`` (a Greenwald-Khanna summary) and ``approx_count_distinct``
(HyperLogLog++) both merge partial sketches, so a hot key costs one small sketch per task
rather than a sort of all its values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetsense.functions.columns import finite, hour_bucket, seconds_between

# Relative rank error of percentile_approx is 1 / accuracy.
QUANTILE_ACCURACY = 1000
DISTINCT_RSD = 0.01


def metric_quantiles(measurements: DataFrame) -> DataFrame:
    """n and estimated p50, p95, p99 per (asset_type, metric) over finite values."""
    q = F.percentile_approx("value", [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    return (measurements.where(finite("value")).groupBy("asset_type", "metric")
            .agg(F.count("value").alias("n"), q.alias("q"))
            .select("asset_type", "metric", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"),
                    F.col("q")[2].alias("p99")))


def distinct_reporting_assets(measurements: DataFrame) -> DataFrame:
    """Per UTC hour: exact point count and estimated distinct asset codes (rows with a value)."""
    return (measurements.where(F.col("value").isNotNull())
            .groupBy(hour_bucket("ts").alias("bucket_start"))
            .agg(F.count(F.lit(1)).alias("points"),
                 F.approx_count_distinct("asset_code", DISTINCT_RSD).alias("assets_estimate")))


def ingest_lag_quantiles(measurements: DataFrame) -> DataFrame:
    """Per site_code: n, estimated median and p99 of storage delay (seconds) and exact max."""
    lag = seconds_between("received_at", "ts")
    q = F.percentile_approx(lag, [0.5, 0.99], QUANTILE_ACCURACY)
    return (measurements.groupBy("site_code")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"), F.max(lag).alias("max_lag"))
            .select("site_code", "n", F.col("q")[0].alias("p50_lag"), F.col("q")[1].alias("p99_lag"), "max_lag"))
