"""The rule engine over history: every policy observed at every tick of a span, in one plan.

Each reading becomes visible at the first tick at or after its event time (and, when arrival
matters, its storage time).  From there:

    windowed means    exact decimal sums per (series, event hour, visible tick) are spread to
                      the ticks whose window [t - w, t] holds them and added up per tick
    latest value      the greatest (ts, point_id, value) among readings visible by each tick:
                      a per-tick maximum carried forward by a running max over the tick grid
    newest N values   per-tick top N (a map-side per-group limit), folded over each series'
                      ticks keeping only the newest N, then carried forward over the grid

Ticks are a parameter (hourly here), so a series costs at most one row per tick.  The
replay then decides per (asset, policy) which firing ticks raise an alert: the first one,
and afterwards only a firing tick preceded by a release since the previous raise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetsense.functions.columns import compare, finite, hour_bucket, mean_of_sums, mean_terms, order_key
from fleetsense.functions.timeparams import as_utc, restrict_time, ts_lit
from fleetsense.operators.rules import (active_policies, policy_pairs, policy_reach, readings_for, reads_latest, reads_newest,
                                        reads_window, recent_sample_count)

HOUR = "INTERVAL 1 HOUR"


def ceil_hour(c: Column) -> Column:
    t = hour_bucket(c)
    return F.when(t == c, c).otherwise(t + F.expr(HOUR))


def _visible_tick(first, respect_arrival: bool) -> Column:
    seen = F.greatest(F.col("ts"), F.col("received_at")) if respect_arrival else F.col("ts")
    return F.greatest(ceil_hour(seen), ts_lit(first))


def observe_at_ticks(measurements: DataFrame, assets: DataFrame, policies: DataFrame, first, last,
                     respect_arrival: bool = False) -> DataFrame:
    """Every pair at every hourly tick in [first, last] with observed and fires.

    Columns: asset_id, policy_id, severity, tick, observed, fires.
    """
    first, last = as_utc(first), as_utc(last)
    if first.minute or first.second or first.microsecond:
        raise ValueError("ticks must fall on whole hours")
    reach = policy_reach(policies)
    pairs = policy_pairs(assets, policies)
    cols = ["asset_code", "metric", "ts", "point_id", "value"] + (["received_at"] if respect_arrival else [])
    readings = (restrict_time(measurements.where(finite("value")), end=last).select(*cols)
                .withColumn("vtick", _visible_tick(first, respect_arrival))
                .where(F.col("vtick") <= ts_lit(last)))
    fixed, scaled = mean_terms("value")
    branches = []

    if reach.widest_minutes:
        specs = active_policies(policies).where(reads_window()).select("metric", "window_minutes").distinct()
        whole_hours = F.col("window_minutes") % 60 == 0
        # Whole-hour windows: [t - w, t] holds exactly the readings whose event hour starts at or
        # after t - w, so readings are first summed per (series, event hour, visible tick) and
        # only those sums are spread over ticks.  Other windows spread single readings, over at
        # most two ticks when shorter than an hour.  Fixed-point sums regroup exactly.
        hourly = (readings.withColumn("_hour", hour_bucket("ts"))
                  .groupBy("asset_code", "metric", "_hour", "vtick")
                  .agg(F.sum(fixed).alias("s"), F.sum(scaled).alias("r"), F.count("value").alias("c"))
                  .join(specs.where(whole_hours), "metric")
                  .withColumn("_end", F.least(F.col("_hour") + F.make_dt_interval(mins=F.col("window_minutes")),
                                              ts_lit(last))))
        single = (readings.join(specs.where(~whole_hours), "metric")
                  .withColumn("_end", F.least(hour_bucket(F.col("ts") + F.make_dt_interval(mins=F.col("window_minutes"))),
                                              ts_lit(last)))
                  .select("asset_code", "metric", "vtick", "window_minutes", "_end",
                          fixed.alias("s"), scaled.alias("r"), F.lit(1).cast("bigint").alias("c")))
        parts = hourly.select("asset_code", "metric", "vtick", "window_minutes", "_end", "s", "r", "c").unionByName(single)
        spread = (parts.where(F.col("vtick") <= F.col("_end"))
                  .withColumn("tick", F.explode(F.sequence("vtick", "_end", F.expr(HOUR)))))
        means = (spread.groupBy("asset_code", "metric", "window_minutes", "tick")
                 .agg(mean_of_sums(F.sum("s"), F.sum("r"), F.sum("c")).alias("observed")))
        branches.append(pairs.where(reads_window())
                        .join(means, ["asset_code", "metric", "window_minutes"])
                        .select("asset_id", "policy_id", "tick", "observed"))

    def grid(per_tick: DataFrame) -> DataFrame:
        starts = per_tick.groupBy("asset_code", "metric").agg(F.min("vtick").alias("_s"))
        return starts.select("asset_code", "metric",
                             F.explode(F.sequence("_s", ts_lit(last), F.expr(HOUR))).alias("tick"))

    carry = Window.partitionBy("asset_code", "metric").orderBy("tick").rowsBetween(Window.unboundedPreceding, 0)
    key = order_key("ts", "point_id")
    per_tick = (readings_for(readings, policies, reads_latest())
                .groupBy("asset_code", "metric", "vtick").agg(F.max(key).alias("_k"), F.max_by("value", key).alias("_v"))
                .select("asset_code", "metric", "vtick", F.struct("_k", "_v").alias("m")))
    latest = (grid(per_tick).join(per_tick.withColumnRenamed("vtick", "tick"), ["asset_code", "metric", "tick"], "left")
              .withColumn("m", F.max("m").over(carry))
              .select("asset_code", "metric", "tick", F.col("m._v").alias("observed")))
    branches.append(pairs.where(reads_latest())
                    .join(latest, ["asset_code", "metric"]).select("asset_id", "policy_id", "tick", "observed"))

    if reach.newest_n:
        max_n = reach.newest_n
        order = Window.partitionBy("asset_code", "metric", "vtick").orderBy(F.col("ts").desc(), F.col("point_id").desc())
        reading = "struct<ts:timestamp,point_id:bigint,value:double>"
        per_tick = (readings_for(readings, policies, reads_newest())
                    .withColumn("_rn", F.row_number().over(order)).where(F.col("_rn") <= F.lit(max_n))
                    .groupBy("asset_code", "metric", "vtick")
                    .agg(F.collect_list(F.struct("ts", "point_id", "value")).alias("top")))
        # fold each series' ticks in order, keeping only the newest max_n readings seen so far:
        # one array of at most max_n per tick with data, linear in the number of ticks
        steps = (per_tick.groupBy("asset_code", "metric")
                 .agg(F.sort_array(F.collect_list(F.struct("vtick", "top"))).alias("steps")))
        start_acc = F.struct(F.array().cast(f"array<{reading}>").alias("cur"),
                             F.array().cast(f"array<struct<tick:timestamp,top:array<{reading}>>>").alias("out"))

        def merge(acc, step):
            cur = F.slice(F.sort_array(F.concat(acc["cur"], step["top"]), asc=False), 1, max_n)
            return F.struct(cur.alias("cur"),
                            F.array_append(acc["out"], F.struct(step["vtick"].alias("tick"), cur.alias("top"))).alias("out"))

        folded = (steps.select("asset_code", "metric",
                               F.explode(F.aggregate("steps", start_acc, merge, lambda acc: acc["out"])).alias("s"))
                  .select("asset_code", "metric", F.col("s.tick").alias("tick"), F.col("s.top").alias("top")))
        merged = (grid(per_tick).join(folded, ["asset_code", "metric", "tick"], "left")
                  .withColumn("top", F.last("top", ignorenulls=True).over(carry)))
        n = recent_sample_count("window_minutes")
        window_values = F.transform(F.slice("top", 1, n), lambda x: x["value"])
        branches.append(pairs.where(reads_newest()).join(merged, ["asset_code", "metric"])
                        .select("asset_id", "policy_id", "tick",
                                F.when(F.size(window_values) >= 2, F.array_max(window_values)).alias("observed")))

    pair_cols = pairs.select("asset_id", "policy_id", "severity", "threshold", "condition")
    observed = branches[0]
    for b in branches[1:]:
        observed = observed.unionByName(b)
    return (observed.join(pair_cols, ["asset_id", "policy_id"])
            .select("asset_id", "policy_id", "severity", "tick", "observed",
                    compare(F.col("observed"), F.col("threshold"), F.col("condition")).alias("fires")))


def policy_backtest_hourly(measurements: DataFrame, assets: DataFrame, policies: DataFrame, first, last) -> DataFrame:
    """Per active policy and tick: how many assets it would flag, zeros included."""
    obs = observe_at_ticks(measurements, assets, policies, first, last, respect_arrival=False)
    counts = obs.where("fires").groupBy("policy_id", "tick").agg(F.count(F.lit(1)).alias("violating_assets"))
    full = active_policies(policies).select(
        F.col("id").alias("policy_id"), F.explode(F.sequence(ts_lit(first), ts_lit(last), F.expr(HOUR))).alias("tick"))
    return (full.join(counts, ["policy_id", "tick"], "left")
            .select("policy_id", "tick", F.coalesce("violating_assets", F.lit(0).cast("bigint")).alias("violating_assets")))


def release_ticks(alerts: DataFrame, changes: DataFrame, first, last) -> DataFrame:
    """``asset_id, policy_id, tick``: when an 'ack' or 'closed' change of a pair's alert takes
    effect, which is the first tick at or after the change."""
    rel = changes.where(F.col("status").isin("ack", "closed")).select("id", ceil_hour(F.col("changed_at")).alias("tick"))
    a = alerts.select(F.col("id").alias("_id"), "asset_id", "policy_id")
    return (rel.where((F.col("tick") > ts_lit(first)) & (F.col("tick") <= ts_lit(last)))
            .join(a, F.col("id") == a["_id"]).select("asset_id", "policy_id", "tick").distinct())


def replay_alerts(measurements: DataFrame, assets: DataFrame, policies: DataFrame, alerts: DataFrame,
                  changes: DataFrame, first, last) -> DataFrame:
    """Alerts the periodic engine would have raised over [first, last] at hourly ticks, with
    suppression carried from tick to tick and released by acknowledgements or closures.

    A firing tick raises an alert unless the pair fired before with no release since: any earlier
    release was already used up by that firing.  So the event just before it decides."""
    firing = (observe_at_ticks(measurements, assets, policies, first, last, respect_arrival=True).where("fires")
              .select("asset_id", "policy_id", "tick", "severity", "observed", F.lit(True).alias("fires")))
    events = firing.unionByName(release_ticks(alerts, changes, first, last).withColumn("fires", F.lit(False)), True)
    # At one tick, releases come before the rules run.
    before = F.lag("fires").over(Window.partitionBy("asset_id", "policy_id").orderBy("tick", "fires"))
    return (events.withColumn("_before", before).where(F.col("fires") & ~F.coalesce("_before", F.lit(False)))
            .select("asset_id", "policy_id", F.col("tick").alias("triggered_at"), "severity",
                    F.col("observed").alias("metric_value")))
