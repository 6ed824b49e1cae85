"""Maintenance reviews: team throughput, energy baselines and threshold tuning.

    work order throughput   per UTC day and priority: orders opened, orders closed and the
                            mean hours from creation to closure of those closed
    site power baseline     each site's hourly power against the mean of the same UTC hour
                            on the site's earlier days
    threshold review        per policy and margin band, how many alerts' orders were closed
                            as real faults or cancelled as false alarms
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetsense.functions.columns import finite, hour_bucket, seconds_between, utc_date
from fleetsense.functions.sequences import run_summaries, with_previous
from fleetsense.functions.sizing import broadcast_if_small
from fleetsense.functions.timeparams import restrict_time, shifted, ts_lit
from fleetsense.operators.timeseries import hourly_site_power
from fleetsense.session import shared_work_root


def work_order_throughput(work_orders: DataFrame) -> DataFrame:
    opened = (work_orders.groupBy(utc_date("created_at").alias("day"), "priority")
              .agg(F.count(F.lit(1)).alias("opened")))
    closed = (work_orders.where(F.col("closed_at").isNotNull())
              .groupBy(utc_date("closed_at").alias("day"), "priority")
              .agg(F.count(F.lit(1)).alias("closed"),
                   F.avg(seconds_between("closed_at", "created_at") / 3600.0).alias("avg_hours_to_close")))
    zero = F.lit(0).cast("bigint")
    return (opened.join(closed, ["day", "priority"], "full")
            .select("day", "priority", F.coalesce("opened", zero).alias("opened"),
                    F.coalesce("closed", zero).alias("closed"), "avg_hours_to_close"))


def site_power_baseline_deviation(measurements: DataFrame) -> DataFrame:
    """Hourly site power with the mean of the same UTC hour on the site's earlier days
    (null on its first day) and the relative deviation from it."""
    hourly = hourly_site_power(measurements).withColumn("_hour", F.floor(F.unix_micros("bucket_start") / 3_600_000_000) % 24)
    # one row per site, hour of day and day: the frame holds at most the number of days
    earlier = (Window.partitionBy("site_code", "_hour").orderBy("bucket_start")
               .rowsBetween(Window.unboundedPreceding, -1))
    base = F.avg("total_power_kw").over(earlier)
    return (hourly.withColumn("baseline_kw", base)
            .select("site_code", "bucket_start", "total_power_kw", "baseline_kw",
                    F.when(F.col("baseline_kw") != 0,
                           (F.col("total_power_kw") - F.col("baseline_kw")) / F.col("baseline_kw"))
                    .alias("relative_deviation")))


# Relative threshold margins |value - threshold| / |threshold| that bound the review bands.
MARGIN_BANDS = [(0.02, "under_2pct"), (0.10, "2_to_10pct")]
WIDE_BAND = "over_10pct"


def policy_threshold_review(alerts: DataFrame, work_orders: DataFrame, policies: DataFrame) -> DataFrame:
    """Per policy and margin band: alerts whose orders were closed done or cancelled."""
    outcome = (work_orders.where(F.col("status").isin("done", "cancelled"))
               .groupBy("alert_id").agg(F.max(F.when(F.col("status") == "cancelled", 1).otherwise(0)).alias("false_alarm")))
    p = broadcast_if_small(policies.select(F.col("id").alias("_pid"), "threshold"))
    a = (alerts.where(F.col("policy_id").isNotNull() & F.col("metric_value").isNotNull())
         .join(p, F.col("policy_id") == p["_pid"]).join(outcome, F.col("id") == outcome["alert_id"]))
    margin = F.abs(F.col("metric_value") - F.col("threshold")) / F.greatest(F.abs(F.col("threshold")), F.lit(1e-9))
    band = F.lit(WIDE_BAND)
    for bound, name in reversed(MARGIN_BANDS):
        band = F.when(margin < bound, F.lit(name)).otherwise(band)
    return (a.groupBy("policy_id", band.alias("margin_band"))
            .agg(F.count(F.lit(1)).alias("reviewed"), F.sum("false_alarm").cast("bigint").alias("false_alarms"))
            .withColumn("false_alarm_share", F.col("false_alarms") / F.col("reviewed")))


def sensor_flatlines(measurements: DataFrame, min_readings: int = 30) -> DataFrame:
    """Runs of at least ``min_readings`` consecutive readings of one series (by ts, point_id)
    with exactly the same value: a stuck sensor that rules would keep trusting.

    Readings are summed up per hour first, so one very busy series spreads over tasks."""
    keys = ["asset_code", "metric"]
    readings = measurements.where(finite("value")).select(*keys, "ts", "point_id", "value")
    runs = run_summaries(readings, keys, "ts", "point_id", "value", "value", count=measurements.count(), least=min_readings)
    return (runs.where(F.col("readings") >= min_readings)
            .select(*keys, "start_ts", "end_ts", "readings", "value"))


# Age bands of open alerts, in hours: (upper bound, name); older ones are OLDEST_BAND.
AGE_BANDS = [(1, "under_1h"), (24, "1h_to_1d"), (168, "1d_to_7d")]
OLDEST_BAND = "over_7d"


def open_alert_ageing(alerts: DataFrame, assets: DataFrame, as_of) -> DataFrame:
    """Open alerts per site, severity and age band at ``as_of`` (site null when the asset or
    its site is unknown)."""
    age_hours = seconds_between(ts_lit(as_of), F.col("triggered_at")) / 3600.0
    band = F.lit(OLDEST_BAND)
    for bound, name in reversed(AGE_BANDS):
        band = F.when(age_hours < bound, F.lit(name)).otherwise(band)
    a = assets.select(F.col("id").alias("_aid"), "site_id")
    return (alerts.where((F.col("status") == "open") & (F.col("triggered_at") <= ts_lit(as_of)))
            .join(a, F.col("asset_id") == a["_aid"], "left")
            .groupBy("site_id", "severity", band.alias("age_band"))
            .agg(F.count(F.lit(1)).alias("open_alerts"), F.min("triggered_at").alias("oldest_triggered_at")))


def asset_downtime(assets: DataFrame, measurements: DataFrame, start, end) -> DataFrame:
    """Per registered asset, the UTC hours of [start, end) in which it sent no reading with a
    value, and the longest run of such hours: a dead gateway shows long runs, quiet
    equipment short ones.  Each asset's grid has one row per hour of the span."""
    last_hour = shifted(end, hours=-1)
    heard = (restrict_time(measurements.where(F.col("value").isNotNull()), start, end, end_inclusive=False)
             .select("asset_code", hour_bucket("ts").alias("hour")).distinct())
    grid = assets.select("id", "code", F.explode(F.sequence(ts_lit(start), ts_lit(last_hour),
                                                            F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    marked = (grid.join(heard, (grid["code"] == heard["asset_code"]) & (grid["hour"] == heard["hour"]), "left")
              .select("id", "code", grid["hour"], heard["asset_code"].isNull().alias("silent")))
    w = Window.partitionBy("id").orderBy("hour")
    runs = (marked.withColumn("_run", F.sum(F.when(~F.col("silent"), 1).otherwise(0)).over(
        w.rowsBetween(Window.unboundedPreceding, 0))))
    per_run = runs.where("silent").groupBy("id", "_run").agg(F.count(F.lit(1)).alias("_len"))
    longest = per_run.groupBy("id").agg(F.max("_len").alias("longest_silent_hours"))
    totals = marked.groupBy("id", "code").agg(F.count(F.when(F.col("silent"), 1)).alias("silent_hours"))
    return (totals.join(longest, "id", "left")
            .select("id", "code", "silent_hours",
                    F.coalesce("longest_silent_hours", F.lit(0).cast("bigint")).alias("longest_silent_hours")))


def repeat_alert_pairs(alerts: DataFrame, within_hours: float = 24) -> DataFrame:
    """Asset-policy pairs whose alert came back within ``within_hours`` after the previous
    alert of the pair was acknowledged: faults acknowledged without being fixed.

    Alerts of a pair are ordered by (triggered_at, id); the previous alert is found with the
    bucketed ordered scan, so a pair with very many alerts still spreads over tasks."""
    keys = ["asset_id", "policy_id"]
    a = alerts.where(F.col("policy_id").isNotNull()).select(*keys, "id", "triggered_at", "acknowledged_at")
    shared_work_root(alerts.sparkSession)
    prev = with_previous(a, keys, "triggered_at", "id", ["acknowledged_at"])
    back = (F.col("previous_acknowledged_at").isNotNull()
            & (F.col("triggered_at") >= F.col("previous_acknowledged_at"))
            & (seconds_between("triggered_at", "previous_acknowledged_at") <= within_hours * 3600))
    return (prev.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("alerts"), F.count(F.when(back, 1)).alias("raised_again_after_ack"))
            .where(F.col("raised_again_after_ack") > 0))
