"""What every rule observes over a span of ticks, as stretches of ticks with one and the same value.

Between two ticks at which a reading comes into view or leaves a rule's window, the observed value cannot
change.  So a span is described by those ticks alone: a quiet sensor costs one row, however many ticks pass, and a
busy one costs no more than one row a tick.  Running sums give the means, so no reading is copied to the ticks it counts for.

Readings come into view at the first tick at or after their event time, which is their arrival here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetsense.functions.columns import compare, mean_of_sums, mean_terms, order_key
from fleetsense.functions.timeparams import as_utc, ts_lit
from fleetsense.operators.rules import (active_policies, policy_pairs, policy_reach, readings_for, reads_latest, reads_newest,
                                        reads_window, recent_sample_count, usable_readings)

SERIES = ["asset_code", "metric"]
PAIR = ["asset_id", "policy_id"]


class Ticks:
    """Ticks from ``first`` on, every ``seconds``."""

    def __init__(self, first, seconds: int) -> None:
        self.first, self.seconds = as_utc(first), seconds

    def _step(self, t: Column, rounded) -> Column:
        origin = F.unix_micros(ts_lit(self.first))
        width = F.lit(self.seconds * 1_000_000)
        return F.timestamp_micros((origin + rounded((F.unix_micros(t) - origin) / width) * width).cast("bigint"))

    def at_or_after(self, t: Column) -> Column:
        return self._step(t, F.ceil)

    def at_or_before(self, t: Column) -> Column:
        return self._step(t, F.floor)

    def next(self, tick: Column) -> Column:
        return tick + F.make_dt_interval(secs=F.lit(self.seconds))


def _until_next(changes: DataFrame, keys: list[str], ticks: Ticks, last) -> DataFrame:
    following = Window.partitionBy(*keys).orderBy("tick")
    return changes.withColumn("until", F.coalesce(F.lead("tick").over(following), ticks.next(ts_lit(last))))


def _window_means(readings: DataFrame, policies: DataFrame, ticks: Ticks, first, last) -> DataFrame:
    specs = active_policies(policies).where(reads_window()).select("metric", "window_minutes").distinct()
    keys = [*SERIES, "window_minutes"]
    fixed, scaled = mean_terms("value")
    seen = (readings.join(specs, "metric")
            .withColumn("enter", F.greatest(ticks.at_or_after(F.col("ts")), ts_lit(first)))
            .withColumn("leave", ticks.next(ticks.at_or_before(F.col("ts") + F.make_dt_interval(mins=F.col("window_minutes")))))
            .where("enter < leave").select(*keys, "enter", "leave", fixed.alias("s"), scaled.alias("r")))
    moves = seen.select(*keys, F.explode(F.array(
        F.struct(F.col("enter").alias("tick"), "s", "r", F.lit(1).alias("n")),
        F.struct(F.col("leave").alias("tick"), (-F.col("s")).cast("decimal(18,0)").alias("s"), (-F.col("r")).alias("r"),
                 F.lit(-1).alias("n")))).alias("m"))
    odd = F.when(F.col("m.r") != 0, F.col("m.n")).otherwise(0)
    steps = (moves.where(F.col("m.tick") <= ts_lit(last)).groupBy(*keys, F.col("m.tick").alias("tick"))
             .agg(F.sum("m.s").alias("s"), F.sum("m.r").alias("r"), F.sum("m.n").alias("n"), F.sum(odd).alias("odd")))
    upto = Window.partitionBy(*keys).orderBy("tick").rowsBetween(Window.unboundedPreceding, 0)
    total = {c: F.sum(c).over(upto) for c in ("s", "r", "n", "odd")}
    # Once the last value that is summed as a double has left, its rounding leaves with it.
    mean = mean_of_sums(F.col("s"), F.when(F.col("odd") > 0, F.col("r")).otherwise(0.0), F.col("n"))
    return (_until_next(steps.withColumns(total), keys, ticks, last)
            .select(*keys, "tick", "until", F.when(F.col("n") > 0, mean).alias("observed")))


def observed_stretches(readings: DataFrame, assets: DataFrame, policies: DataFrame, ticks: Ticks, first, last) -> DataFrame:
    """Every asset-policy pair with the value observed from tick ``tick`` up to, not including, tick ``until``.

    The stretches cover the ticks of [first, last] from the first one at which both the asset and the policy
    exist.  Ticks at which a pair observes nothing may be missing.  ``readings`` needs all that a rule can still
    see at ``first``.  Columns: asset_id, policy_id, severity, tick, until, observed, fires.
    """
    reach = policy_reach(policies)
    born = {c: F.col("created_at").alias(c) for c in ("asset_since", "policy_since")}
    pairs = (policy_pairs(assets, policies)
             .join(assets.select(F.col("id").alias("asset_id"), born["asset_since"]), "asset_id")
             .join(policies.select(F.col("id").alias("policy_id"), born["policy_since"]), "policy_id"))
    usable = usable_readings(readings, last).select("point_id", *SERIES, "value", "ts")
    enter = F.greatest(ticks.at_or_after(F.col("ts")), ts_lit(first)).alias("tick")
    key = order_key("ts", "point_id")

    latest = (readings_for(usable, policies, reads_latest()).groupBy(*SERIES, enter)
              .agg(F.max_by("value", key).alias("observed")))
    latest = _until_next(latest, SERIES, ticks, last)
    found = [pairs.where(reads_latest()).join(latest, SERIES)]
    if reach.widest_minutes:
        means = _window_means(usable, policies, ticks, first, last)
        found.append(pairs.where(reads_window()).join(means, [*SERIES, "window_minutes"]))
    if reach.newest_n:
        newest = Window.partitionBy(*SERIES).orderBy(F.col("ts"), F.col("point_id")).rowsBetween(1 - reach.newest_n, 0)
        held = (readings_for(usable, policies, reads_newest()).withColumn("held", F.collect_list("value").over(newest))
                .groupBy(*SERIES, enter).agg(F.max_by("held", key).alias("held")))
        n = F.least(recent_sample_count("window_minutes"), F.size("held"))
        found.append(pairs.where(reads_newest()).join(_until_next(held, SERIES, ticks, last), SERIES)
                     .withColumn("observed", F.when(n >= 2, F.array_max(F.slice("held", -n, n)))))
    columns = [*PAIR, "severity", "threshold", "condition", "asset_since", "policy_since", "tick", "until", "observed"]
    every = found[0].select(*columns)
    for more in found[1:]:
        every = every.unionByName(more.select(*columns))
    exists = ticks.at_or_after(F.greatest("asset_since", "policy_since"))
    return (every.withColumn("tick", F.greatest("tick", exists)).where("tick < until")
            .select(*PAIR, "severity", "tick", "until", "observed",
                    compare(F.col("observed"), F.col("threshold"), F.col("condition")).alias("fires")))


def first_firing_ticks(firing: DataFrame, starts: DataFrame) -> DataFrame:
    """Alerts of pairs that may raise one from each tick in ``starts`` (asset_id, policy_id, tick) on.

    ``firing`` has the stretches of :func:`observed_stretches` that fire.  A pair raises at its first firing
    tick from there.  Releases before that tick lead to the same alert, so one row stands for each raised
    alert: asset_id, policy_id, triggered_at, severity, metric_value.
    """
    firing = firing.select(*PAIR, "tick", F.struct("tick", "until", "severity", "observed").alias("s"))
    both = firing.unionByName(starts.select(*PAIR, "tick"), allowMissingColumns=True)
    # Of a stretch and a start at the same tick, the stretch comes first.
    order = Window.partitionBy(*PAIR).orderBy("tick", F.col("s").isNull())
    running = F.last("s", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    coming = F.first("s", ignorenulls=True).over(order.rowsBetween(1, Window.unboundedFollowing))
    at_start = both.withColumns({"running": running, "coming": coming}).where("s is null")
    inside = F.col("running.until") > F.col("tick")
    hit = F.when(inside, F.col("running")).otherwise(F.col("coming"))
    return (at_start.select(*PAIR, F.when(inside, F.col("tick")).otherwise(F.col("coming.tick")).alias("triggered_at"), hit.alias("hit"))
            .where("triggered_at is not null").groupBy(*PAIR, "triggered_at")
            .agg(F.first("hit").alias("hit"))
            .select(*PAIR, "triggered_at", "hit.severity", F.col("hit.observed").alias("metric_value")))
