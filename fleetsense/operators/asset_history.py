"""How faults on an asset follow one another: health over time, early signs, and whether repairs helped.

Assets with very many alerts or readings are common, so nothing here gathers all rows of an asset: counts
run within days and carry over, alerts look up two day summaries instead of each other, and readings are
summed by the hour before they meet the repairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetsense.functions.columns import compare, finite, hour_bucket, mean_of_sums, mean_terms, seconds_between, utc_date
from fleetsense.functions.sequences import latest_marker, with_previous
from fleetsense.functions.timeparams import as_utc, ts_lit
from fleetsense.operators.rules import policy_pairs
from fleetsense.session import shared_work_root


def asset_health_timeline(alerts: DataFrame, assets: DataFrame, as_of) -> DataFrame:
    """Longest unbroken periods that each asset spent in critical or warning health, up to ``as_of``.

    An alert weighs on its asset from its trigger until it is closed, or until ``as_of`` while it is open or
    acknowledged.  HIGH ones make the asset CRITICAL, MEDIUM ones at least WARNING.  Closed alerts without
    a closing time and alerts of unknown assets are left out.
    """
    shared_work_root(alerts.sparkSession)
    end = F.least(F.when(F.col("status") == "closed", F.col("closed_at"))
                  .when(F.col("status").isin("open", "ack"), ts_lit(as_of)), ts_lit(as_of))
    ended = F.col("closed_at").isNotNull() | (F.col("status") != "closed")
    weighing = (alerts.where(F.col("severity").isin("HIGH", "MEDIUM") & F.col("status").isin("open", "ack", "closed") & ended)
                .withColumn("end", end).where("end > triggered_at"))
    high, medium = ((F.col("severity") == s).cast("bigint") for s in ("HIGH", "MEDIUM"))
    turns = weighing.select("asset_id", F.explode(F.array(
        F.struct(F.col("triggered_at").alias("ts"), high.alias("high"), medium.alias("medium")),
        F.struct(F.col("end").alias("ts"), (-high).alias("high"), (-medium).alias("medium")))).alias("t"))
    moments = (turns.groupBy("asset_id", F.col("t.ts").alias("ts")).agg(F.sum("t.high").alias("high"), F.sum("t.medium").alias("medium"))
               .withColumn("day", utc_date("ts")))
    # Running counts within each day, on top of what earlier days left open.
    within = Window.partitionBy("asset_id", "day").orderBy("ts")
    earlier = Window.partitionBy("asset_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = moments.groupBy("asset_id", "day").agg(F.sum("high").alias("h"), F.sum("medium").alias("m")).select(
        "asset_id", "day", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in ("h", "m")])
    count = {"high": F.sum("high").over(within), "medium": F.sum("medium").over(within)}
    running = moments.withColumns(count).join(days, ["asset_id", "day"])
    health = (F.when(F.col("high") + F.col("h") > 0, "CRITICAL").when(F.col("medium") + F.col("m") > 0, "WARNING").otherwise("OK"))
    states = with_previous(running.select("asset_id", "ts", F.lit(0).alias("seq"), health.alias("health")),
                           ["asset_id"], "ts", "seq", ["health"])
    changes = states.where(F.col("health") != F.coalesce("previous_health", F.lit("OK")))
    periods = changes.withColumn("end_ts", F.lead("ts").over(Window.partitionBy("asset_id").orderBy("ts"))).where("health != 'OK'")
    return (periods.join(assets.select(F.col("id").alias("asset_id"), "code"), "asset_id")
            .select("asset_id", "code", F.col("ts").alias("start_ts"), "end_ts", "health"))


def alert_precursors(alerts: DataFrame) -> DataFrame:
    """For each policy and each other one: how many of its alerts the other's followed, or preceded, within 24 hours on the same asset.

    An alert is followed within a day if the other policy's last alert of the same UTC day came later, or its
    first one of the next day came no more than 24 hours later; likewise backwards.  So each alert needs only the first
    and last alert of a policy's neighbouring days.  Only pairs of policies with a follower are returned.
    """
    day = F.expr("INTERVAL 24 HOURS")
    known = (alerts.where("policy_id is not null").groupBy("asset_id", "policy_id", "triggered_at").agg(F.count("*").alias("n"))
             .withColumn("day", utc_date("triggered_at")))
    ends = known.groupBy("asset_id", F.col("policy_id").alias("next_policy_id"), "day").agg(
        F.min("triggered_at").alias("first"), F.max("triggered_at").alias("last"))
    same = ends.select("asset_id", "next_policy_id", "day", F.col("first").alias("same_first"), F.col("last").alias("same_last"))
    after = ends.select("asset_id", "next_policy_id", F.date_sub("day", 1).alias("day"), F.col("first").alias("next_first"))
    before = ends.select("asset_id", "next_policy_id", F.date_add("day", 1).alias("day"), F.col("last").alias("previous_last"))
    near = same.unionByName(after, True).unionByName(before, True).groupBy("asset_id", "next_policy_id", "day").agg(
        *[F.max(c).alias(c) for c in ("same_first", "same_last", "next_first", "previous_last")])
    t = F.col("triggered_at")
    followed = F.coalesce(F.col("same_last") > t, F.lit(False)) | F.coalesce(F.col("next_first") <= t + day, F.lit(False))
    preceded = F.coalesce(F.col("same_first") < t, F.lit(False)) | F.coalesce(F.col("previous_last") >= t - day, F.lit(False))
    pairs = (known.join(near, ["asset_id", "day"]).where("policy_id != next_policy_id").groupBy("policy_id", "next_policy_id")
             .agg(F.sum(F.when(followed, F.col("n")).otherwise(0)).alias("followed"),
                  F.sum(F.when(preceded, F.col("n")).otherwise(0)).alias("preceded")).where("followed > 0"))
    totals = known.groupBy("policy_id").agg(F.sum("n").alias("alerts"))
    return pairs.join(totals, "policy_id").select("policy_id", "next_policy_id", "alerts", "followed", "preceded",
                                                  (F.col("followed") / F.col("alerts")).alias("followed_share"))


def maintenance_effect(work_orders: DataFrame, alerts: DataFrame, assets: DataFrame, policies: DataFrame,
                       measurements: DataFrame, hours: int = 24) -> DataFrame:
    """Readings of an asset in the ``hours`` before a done work order was opened and after it was closed, for every
    active policy of the asset, and whether the repair brought them back within the policy's threshold.

    Hours that lie whole inside a window are taken from hourly sums; single readings are looked at only in the
    hours at its edges.
    """
    a = alerts.select(F.col("id").alias("alert_id"), "asset_id", F.col("policy_id").alias("raised_by"))
    repairs = (work_orders.where((F.col("status") == "done") & F.col("closed_at").isNotNull())
               .select(F.col("id").alias("work_order_id"), "alert_id", "created_at", "closed_at").join(a, "alert_id"))
    pairs = policy_pairs(assets, policies)
    watched = repairs.join(pairs, "asset_id").select(
        "work_order_id", "policy_id", "asset_id", "metric", F.coalesce(F.col("raised_by") == F.col("policy_id"), F.lit(False)).alias("raised_it"))

    tick, span = F.expr("INTERVAL 1 MICROSECOND"), F.make_dt_interval(hours=F.lit(hours))
    # Both windows as [start, stop).
    windows = repairs.select("work_order_id", "asset_id", F.explode(F.array(
        F.struct(F.lit("before").alias("side"), (F.col("created_at") - span).alias("start"), F.col("created_at").alias("stop")),
        F.struct(F.lit("after").alias("side"), (F.col("closed_at") + tick).alias("start"), (F.col("closed_at") + span + tick).alias("stop")))).alias("w"))
    windows = windows.select("work_order_id", "asset_id", "w.*").withColumn(
        "hour", F.explode(F.sequence(hour_bucket("start"), hour_bucket(F.col("stop") - tick), F.expr("INTERVAL 1 HOUR"))))
    whole = (F.col("hour") >= F.col("start")) & (F.col("hour") + F.expr("INTERVAL 1 HOUR") <= F.col("stop"))

    repaired = pairs.join(repairs.select("asset_id").distinct(), "asset_id", "left_semi")
    fixed, scaled = mean_terms("value")
    readings = (measurements.where(finite("value")).select("asset_code", "metric", "ts", "value")
                .join(repaired, ["asset_code", "metric"])
                .select("asset_id", "policy_id", hour_bucket("ts").alias("hour"), "ts", F.lit(1).cast("bigint").alias("n"),
                        fixed.alias("s"), scaled.alias("r"),
                        compare(F.col("value"), F.col("threshold"), F.col("condition")).cast("bigint").alias("breaches")))
    sums = [F.sum(c).alias(c) for c in ("n", "s", "r", "breaches")]
    hourly = readings.groupBy("asset_id", "policy_id", "hour").agg(*sums)
    columns = ["work_order_id", "policy_id", "side", "n", "s", "r", "breaches"]
    inside = windows.where(whole).join(hourly, ["asset_id", "hour"]).select(*columns)
    edges = windows.where(~whole).join(readings, ["asset_id", "hour"]).where("ts >= start and ts < stop").select(*columns)
    found = inside.unionByName(edges).groupBy("work_order_id", "policy_id", "side").agg(*sums)
    side = {name: F.col("side") == name for name in ("before", "after")}
    mean = mean_of_sums(F.col("s"), F.col("r"), F.col("n"))
    both = found.groupBy("work_order_id", "policy_id").agg(
        *[F.max(F.when(is_side, value)).alias(f"{what}_{name}") for what, value in (("readings", F.col("n")), ("mean", mean), ("breaches", F.col("breaches")))
          for name, is_side in side.items()])
    filled = watched.join(both, ["work_order_id", "policy_id"], "left").withColumns(
        {c: F.coalesce(c, F.lit(0).cast("bigint")) for c in ("readings_before", "readings_after", "breaches_before", "breaches_after")})
    restored = F.when((F.col("breaches_before") > 0) & (F.col("readings_after") > 0), F.col("breaches_after") == 0)
    return filled.select("work_order_id", "policy_id", "asset_id", "metric", "raised_it", "readings_before", "readings_after",
                         "mean_before", "mean_after", "breaches_before", "breaches_after", restored.alias("restored"))


def reliability_report(alerts: DataFrame, assets: DataFrame, start, end) -> DataFrame:
    """Failures, availability, mean time between failures and mean time to repair per site and equipment type.

    A failure is a CRITICAL period of :func:`asset_health_timeline`.  Every asset counts for the whole period
    [start, end), and hours down count also where the failure began before it.
    """
    period = (as_utc(end) - as_utc(start)).total_seconds() / 3600
    failures = asset_health_timeline(alerts, assets, end).where("health = 'CRITICAL'")
    inside = (F.col("start_ts") >= ts_lit(start)) & (F.col("start_ts") < ts_lit(end))
    down = F.greatest(seconds_between(F.least("end_ts", ts_lit(end)), F.greatest("start_ts", ts_lit(start))), F.lit(0.0)) / 3600
    repaired = inside & (F.col("end_ts") < ts_lit(end))
    per_asset = failures.groupBy("asset_id").agg(
        F.count(F.when(inside, 1)).alias("failures"), F.sum(down).alias("down"), F.count(F.when(repaired, 1)).alias("repaired"),
        F.sum(F.when(repaired, seconds_between("end_ts", "start_ts") / 3600)).alias("repair_hours"))
    total = (assets.select(F.col("id").alias("asset_id"), "site_id", "type").join(per_asset, "asset_id", "left").groupBy("site_id", "type")
             .agg(F.count("*").alias("assets"), F.coalesce(F.sum("failures"), F.lit(0)).cast("bigint").alias("failures"),
                  F.coalesce(F.sum("down"), F.lit(0.0)).alias("down_hours"), (F.sum("repair_hours") / F.sum("repaired")).alias("mttr_hours")))
    hours = F.col("assets") * period
    return total.select("site_id", "type", "assets", "failures", "down_hours", (1 - F.col("down_hours") / hours).alias("availability"),
                        F.when(F.col("failures") > 0, (hours - F.col("down_hours")) / F.col("failures")).alias("mtbf_hours"), "mttr_hours")


def alert_incidents(alerts: DataFrame, assets: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Runs of a site's alerts in which each comes at most ``gap_minutes`` after the one before.

    Runs are found over the site's distinct alert times, in hourly parts that join at their edges, so that one
    large site spreads over many tasks.
    """
    sited = alerts.join(assets.where("site_id is not null").select(F.col("id").alias("asset_id"), "site_id"), "asset_id")
    times = sited.select("site_id", F.col("triggered_at").alias("ts")).distinct().withColumns({"seq": F.lit(0), "at": F.col("ts")})
    starts = F.col("previous_at").isNull() | (seconds_between("ts", "previous_at") > gap_minutes * 60)
    marked = with_previous(times, ["site_id"], "ts", "seq", ["at"]).select("site_id", "ts", "seq", F.when(starts, F.col("ts")).alias("start"))
    runs = latest_marker(marked, ["site_id"], "ts", "seq", "start", "start_ts").select("site_id", F.col("ts").alias("triggered_at"), "start_ts")
    rank = F.when(F.col("severity") == "HIGH", 3).when(F.col("severity") == "MEDIUM", 2).when(F.col("severity") == "LOW", 1)
    found = sited.join(runs, ["site_id", "triggered_at"]).groupBy("site_id", "start_ts").agg(
        F.max("triggered_at").alias("end_ts"), F.count("*").alias("alerts"), F.count_distinct("asset_id").alias("assets"),
        F.count(F.when(F.col("status").isin("open", "ack"), 1)).alias("unresolved"), F.max(rank).alias("rank"),
        F.min(F.when(F.col("triggered_at") == F.col("start_ts"), F.col("id"))).alias("first_alert_id"))
    severity = F.when(F.col("rank") == 3, "HIGH").when(F.col("rank") == 2, "MEDIUM").when(F.col("rank") == 1, "LOW")
    return found.select("site_id", "start_ts", "end_ts", "alerts", "assets", "unresolved", severity.alias("severity"), "first_alert_id")
