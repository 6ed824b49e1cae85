"""Rule engine: maintenance policies evaluated against telemetry as one set-based plan.

A policy names an asset type, a metric, a rule type, a comparator and a threshold.  Every
asset of the type is paired with every active policy; the value the rule observes is
computed for all pairs at once, and pairs whose value breaches the threshold raise alerts,
unless an open alert of the same asset and policy already exists.

Rule types and what they observe at ``as_of`` (readings are finite values with ts <= as_of):
    threshold, window > 0        mean over [as_of - window, as_of], both ends included
    threshold, window null/<= 0  the latest reading (greatest ts, then point_id)
    runtime                      the latest reading; the window is ignored
    rate_of_change               max of the newest N readings, N = window or 5 when null/0,
                                 only when at least two readings are in that set
Anything else observes nothing and never fires.

Scale: readings are reduced per (asset_code, metric) by partial aggregates (decimal sums,
``max_by``, a map-side per-group row limit) before they meet the pairs, so a hot asset
never lands whole in one task.  Policies may be any number: only their widest window and
largest sample count come to the driver, to bound the scan.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetsense.functions.columns import compare, finite, key_seq, key_ts, mean_of_sums, mean_terms, order_key
from fleetsense.functions.formatting import alert_message
from fleetsense.functions.timeparams import restrict_time, shifted, ts_lit

DEFAULT_RECENT_SAMPLES = 5
# Spark limits groups before a shuffle up to this many rows each.
GROUP_LIMIT = 1000
GROUP_PARTS = 64

PAIR_COLUMNS = ["asset_id", "asset_code", "policy_id", "metric", "rule_type", "threshold",
                "condition", "window_minutes", "severity", "description"]


def active_policies(policies: DataFrame) -> DataFrame:
    """Policies whose ``active`` is true; null counts as inactive."""
    return policies.where(F.col("active") == F.lit(True))


def recent_sample_count(window_minutes) -> F.Column:
    """N of a rate_of_change rule: the window read as a sample count, 5 when null or 0."""
    w = F.col(window_minutes) if isinstance(window_minutes, str) else window_minutes
    return F.when(w.isNull() | (w == 0), F.lit(DEFAULT_RECENT_SAMPLES)).otherwise(w)


def reads_window() -> F.Column:
    """Whether a policy observes the mean over a window."""
    return (F.col("rule_type") == "threshold") & (F.coalesce("window_minutes", F.lit(0)) > 0)


def reads_latest() -> F.Column:
    """Whether a policy observes the latest reading."""
    return (F.col("rule_type") == "runtime") | ((F.col("rule_type") == "threshold") & ~reads_window())


def reads_newest() -> F.Column:
    """Whether a policy observes the highest of the newest N readings, which must be two at least."""
    return (F.col("rule_type") == "rate_of_change") & (recent_sample_count("window_minutes") >= 2)


def policy_reach(policies: DataFrame):
    """One row: ``widest_minutes`` and ``newest_n`` over all active policies, null where none reads so."""
    return active_policies(policies).agg(
        F.max(F.when(reads_window(), F.col("window_minutes"))).alias("widest_minutes"),
        F.max(F.when(reads_newest(), recent_sample_count("window_minutes"))).alias("newest_n")).first()


def readings_for(readings: DataFrame, policies: DataFrame, reads: F.Column) -> DataFrame:
    """The readings of metrics that an active policy of the given kind observes."""
    metrics = active_policies(policies).where(reads).select("metric").distinct()
    return readings.join(metrics, "metric", "left_semi").select(*readings.columns)


def policy_pairs(assets: DataFrame, policies: DataFrame, rule_type: str | None = None) -> DataFrame:
    """Every asset with every active policy of its exact type."""
    pol = active_policies(policies)
    if rule_type is not None:
        pol = pol.where(F.col("rule_type") == rule_type)
    pol = pol.select(
        F.col("id").alias("policy_id"), "asset_type", "metric", "rule_type", "threshold", "condition",
        "window_minutes", "severity", "description")
    a = assets.select(F.col("id").alias("asset_id"), F.col("code").alias("asset_code"),
                      F.col("type").alias("asset_type"))
    return a.join(pol, "asset_type").select(*PAIR_COLUMNS)


def usable_readings(measurements: DataFrame, as_of: datetime | str | None = None) -> DataFrame:
    """Readings a rule may use: finite values, event time at or before ``as_of``."""
    r = measurements.where(finite("value"))
    return restrict_time(r, end=as_of) if as_of is not None else r


def latest_readings(readings: DataFrame) -> DataFrame:
    """Latest reading per (asset_code, metric): greatest ts, then greatest point_id.

    A hash aggregate over a packed (ts, point_id) key, combined on the map side."""
    key = order_key("ts", "point_id")
    return (readings.groupBy("asset_code", "metric").agg(F.max(key).alias("_k"), F.max_by("value", key).alias("value"))
            .select("asset_code", "metric", key_seq(F.col("_k")).alias("point_id"), key_ts(F.col("_k")).alias("ts"),
                    "value"))


def newest_readings(readings: DataFrame, n: int) -> DataFrame:
    """The newest ``n`` readings per (asset_code, metric) with their rank, 1 = newest.

    ``n`` is a literal, so Spark applies the limit per group on the map side before the
    shuffle (WindowGroupLimit), and a hot group ships at most ``n`` rows per task.  Spark does
    so for small ``n`` only; for others, parts of each group are cut to ``n`` first.
    """
    newest = [F.col("ts").desc(), F.col("point_id").desc()]
    if n > GROUP_LIMIT:
        part = F.pmod(F.xxhash64("ts", "point_id"), F.lit(GROUP_PARTS))
        within = Window.partitionBy("asset_code", "metric", part).orderBy(*newest)
        readings = readings.withColumn("rank", F.row_number().over(within)).where(F.col("rank") <= F.lit(n)).drop("rank")
    w = Window.partitionBy("asset_code", "metric").orderBy(*newest)
    return readings.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= F.lit(n))


def _window_means(readings: DataFrame, policies: DataFrame, as_of, max_window: int) -> DataFrame:
    """Mean per (asset_code, metric, window) for every distinct window of a threshold
    policy; the scan is cut to the widest window, and each reading meets only the windows of
    its own metric."""
    specs = active_policies(policies).where(reads_window()).select("metric", "window_minutes").distinct()
    start = ts_lit(as_of) - F.make_dt_interval(mins=F.col("window_minutes"))
    fixed, scaled = mean_terms("value")
    return (restrict_time(readings, start=shifted(as_of, minutes=-max_window))
            .join(specs, "metric")
            .where(F.col("ts") >= start)
            .groupBy("asset_code", "metric", "window_minutes")
            .agg(mean_of_sums(F.sum(fixed), F.sum(scaled), F.count("value")).alias("observed")))


def observe_policies(measurements: DataFrame, assets: DataFrame, policies: DataFrame,
                     as_of: datetime | str) -> DataFrame:
    """Every pair with the value its rule observes at ``as_of`` and whether it fires.

    Columns: PAIR_COLUMNS + observed, fires.
    """
    reach = policy_reach(policies)
    pairs = policy_pairs(assets, policies)
    keep = ["point_id", "asset_code", "metric", "value", "ts"] + [c for c in ["event_date"] if c in measurements.columns]
    readings = usable_readings(measurements, as_of).select(*keep)

    latest = latest_readings(readings_for(readings, policies, reads_latest()))
    observed = (pairs.where(reads_latest()).join(latest, ["asset_code", "metric"])
                .select("asset_id", "policy_id", F.col("value").alias("observed")))
    if reach.widest_minutes:
        means = _window_means(readings, policies, as_of, reach.widest_minutes)
        observed = observed.unionByName(pairs.where(reads_window()).join(means, ["asset_code", "metric", "window_minutes"])
                                        .select("asset_id", "policy_id", "observed"))
    if reach.newest_n:
        top = newest_readings(readings_for(readings, policies, reads_newest()), reach.newest_n)
        observed = observed.unionByName(
            pairs.where(reads_newest()).join(top, ["asset_code", "metric"])
            .where(F.col("rank") <= recent_sample_count("window_minutes"))
            .groupBy("asset_id", "policy_id")
            .agg(F.when(F.count("value") >= 2, F.max("value")).alias("observed")))
    out = pairs.join(observed, ["asset_id", "policy_id"], "left")
    return out.withColumn("fires", compare(F.col("observed"), F.col("threshold"), F.col("condition")))


def open_alert_keys(alerts: DataFrame) -> DataFrame:
    """(asset_id, policy_id) of alerts whose status is exactly 'open'; null policies suppress nothing."""
    return (alerts.where((F.col("status") == "open") & F.col("policy_id").isNotNull())
            .select("asset_id", "policy_id").distinct())


def raise_alerts(observations: DataFrame, alerts: DataFrame, as_of: datetime | str) -> DataFrame:
    """New open alerts: firing pairs without an open alert."""
    fired = observations.where(F.col("fires")).join(open_alert_keys(alerts), ["asset_id", "policy_id"], "left_anti")
    return fired.select(
        "asset_id", "policy_id",
        ts_lit(as_of).alias("triggered_at"),
        "severity",
        F.lit("open").alias("status"),
        F.col("observed").alias("metric_value"),
        alert_message(F.col("description"), F.col("observed"), F.col("threshold")).alias("message"),
    )


def evaluate_policies(measurements: DataFrame, assets: DataFrame, policies: DataFrame,
                      alerts: DataFrame, as_of: datetime | str) -> DataFrame:
    """One rule-engine cycle's new alerts (without ids)."""
    return raise_alerts(observe_policies(measurements, assets, policies, as_of), alerts, as_of)


def open_work_orders(new_alerts: DataFrame, as_of: datetime | str) -> DataFrame:
    """One open order per new HIGH or MEDIUM alert, priority = severity."""
    return (new_alerts.where(F.col("severity").isin("HIGH", "MEDIUM"))
            .select(*[c for c in ("alert_id",) if c in new_alerts.columns], "asset_id", "policy_id",
                    F.lit("open").alias("status"), F.col("severity").alias("priority"),
                    ts_lit(as_of).alias("created_at"),
                    F.lit(None).cast("string").alias("assigned_to"),
                    F.lit(None).cast("string").alias("notes"),
                    F.lit(None).cast("timestamp").alias("closed_at")))


def escalate_asset_status(assets: DataFrame, new_alerts: DataFrame) -> DataFrame:
    """Asset statuses after escalation: HIGH -> CRITICAL, MEDIUM -> WARNING unless CRITICAL.

    Columns: all asset columns plus status_before; ``status`` holds the new value.
    """
    level = (new_alerts.groupBy("asset_id")
             .agg(F.max(F.when(F.col("severity") == "HIGH", 2)
                        .when(F.col("severity") == "MEDIUM", 1).otherwise(0)).alias("level")))
    joined = assets.join(level, assets["id"] == level["asset_id"], "left")
    after = (F.when(F.col("level") == 2, F.lit("CRITICAL"))
             .when((F.col("level") == 1) & ~F.col("status").eqNullSafe("CRITICAL"), F.lit("WARNING"))
             .otherwise(F.col("status")))
    return joined.select(*[c for c in assets.columns if c != "status"],
                         F.col("status").alias("status_before"), after.alias("status"))
