"""Stored alerts checked again against the telemetry of their moment.

Every alert asks at a time of its own, twice: with all readings up to then, and with those that had also arrived.
Means are taken over the hours of the alert's window.  For the newest readings, each series keeps a short list per hour, joined
with the lists of the hours before.  An alert whose list is used up by readings that came too late asks again with a longer one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetsense.functions.columns import compare, finite, hour_bucket, mean_of_sums, mean_terms
from fleetsense.operators.rules import reads_latest, reads_newest, reads_window, recent_sample_count
from fleetsense.session import shared_work_root

SERIES = ["asset_code", "metric"]
HOUR = "INTERVAL 1 HOUR"
ANSWER = "alert_id bigint, observed_then double, observed_all double"


def _window_answers(alerts: DataFrame, readings: DataFrame) -> DataFrame:
    start = F.col("at") - F.make_dt_interval(mins=F.col("window_minutes"))
    hours = alerts.select("alert_id", *SERIES, "at", start.alias("start"),
                          F.explode(F.sequence(hour_bucket(start), hour_bucket("at"), F.expr(HOUR))).alias("hour"))
    met = hours.join(readings, [*SERIES, "hour"]).where("ts >= start and ts <= at")
    fixed, scaled = mean_terms("value")

    def mean(counts: Column) -> Column:
        return mean_of_sums(F.sum(F.when(counts, fixed)), F.sum(F.when(counts, scaled)), F.count(F.when(counts, 1)))

    return met.groupBy("alert_id").agg(mean(F.col("received_at") <= F.col("at")).alias("observed_then"), mean(F.lit(True)).alias("observed_all"))


def _newest_lists(alerts: DataFrame, readings: DataFrame, n: int) -> DataFrame:
    """``alerts`` with ``newest``, the last ``n`` readings up to ``at``, newest first."""
    def cut(lists: Column) -> Column:
        return F.slice(F.sort_array(lists, asc=False), 1, n)

    reading = F.struct("ts", "point_id", "value", "received_at")
    latest = Window.partitionBy(*SERIES, "hour").orderBy(F.col("ts").desc(), F.col("point_id").desc())
    by_hour = (readings.withColumn("place", F.row_number().over(latest)).where(F.col("place") <= n)
               .groupBy(*SERIES, "hour").agg(F.collect_list(reading).alias("own")))
    # Each hour listed has a reading at least, so n of them hold the newest n.
    hours = Window.partitionBy(*SERIES).orderBy("hour")
    upto = by_hour.select(*SERIES, "hour", cut(F.flatten(F.collect_list("own").over(hours.rowsBetween(1 - n, 0)))).alias("upto"))
    asked = alerts.select(*SERIES, hour_bucket("at").alias("hour")).distinct()
    before = (asked.join(upto, [*SERIES, "hour"], "full")
              .withColumn("before", F.last("upto", ignorenulls=True).over(hours.rowsBetween(Window.unboundedPreceding, -1))))
    same_hour = (alerts.withColumn("hour", hour_bucket("at")).join(readings, [*SERIES, "hour"]).where("ts <= at")
                 .withColumn("place", F.row_number().over(Window.partitionBy("alert_id").orderBy(F.col("ts").desc(), F.col("point_id").desc())))
                 .where(F.col("place") <= n).groupBy("alert_id").agg(F.collect_list(reading).alias("within")))
    none = F.array().cast("array<struct<ts: timestamp, point_id: bigint, value: double, received_at: timestamp>>")
    return (alerts.withColumn("hour", hour_bucket("at")).join(before.select(*SERIES, "hour", "before"), [*SERIES, "hour"], "left")
            .join(same_hour, "alert_id", "left")
            .select(*alerts.columns, cut(F.concat(F.coalesce("within", none), F.coalesce("before", none))).alias("newest")))


def _newest_answers(alerts: DataFrame, readings: DataFrame, n: int) -> DataFrame:
    """Answers of rules that read the latest value or the highest of the newest few."""
    wanted = F.when(reads_latest(), 1).otherwise(recent_sample_count("window_minutes"))
    answers, left = alerts.sparkSession.createDataFrame([], ANSWER), alerts.withColumn("wanted", wanted)
    while not left.isEmpty():
        listed = _newest_lists(left, readings, n).withColumn("arrived", F.filter("newest", lambda r: r["received_at"] <= F.col("at"))).checkpoint()
        enough = (F.size("newest") < n) | (F.size("arrived") >= F.col("wanted"))

        def observed(found: str) -> Column:
            values = F.transform(F.slice(found, 1, F.col("wanted")), lambda r: r["value"])
            return F.when((F.size(values) >= 2) | ((F.col("wanted") == 1) & (F.size(values) == 1)), F.array_max(values))

        answers = answers.union(listed.where(enough).select("alert_id", observed("arrived"), observed("newest")))
        left, n = listed.where(~enough).drop("newest", "arrived"), 4 * n
    return answers


def alert_evidence_audit(alerts: DataFrame, assets: DataFrame, policies: DataFrame, measurements: DataFrame, newest: int = 8) -> DataFrame:
    """What each stored alert's policy observed at its moment, from all readings and from those that had arrived, and a verdict.

    ``confirmed``: all readings support the alert.  ``late_data``: only readings that arrived later speak against it.
    ``unsupported``: the readings of the time did not support it either.  ``no_data``: there is nothing to observe.
    ``newest`` is the length of the first lists and does not change the result.
    """
    shared_work_root(alerts.sparkSession)
    a = assets.select(F.col("id").alias("asset_id"), F.col("code").alias("asset_code"))
    p = policies.select(F.col("id").alias("policy_id"), "metric", "rule_type", "window_minutes", "threshold", "condition")
    asked = (alerts.select(F.col("id").alias("alert_id"), "asset_id", "policy_id", "metric_value", F.col("triggered_at").alias("at"))
             .join(a, "asset_id").join(p, "policy_id"))
    readings = (measurements.where(finite("value")).join(asked.select(*SERIES).distinct(), SERIES, "left_semi")
                .select(*SERIES, "ts", "point_id", "value", "received_at", hour_bucket("ts").alias("hour")))
    question = asked.select("alert_id", *SERIES, "at", "rule_type", "window_minutes")
    longest = asked.where(reads_newest()).agg(F.max(recent_sample_count("window_minutes"))).first()[0] or 1
    answers = _window_answers(question.where(reads_window()), readings).unionByName(
        _newest_answers(question.where(reads_latest() | reads_newest()), readings, max(newest, longest)))
    breach = {c: compare(F.col(c), F.col("threshold"), F.col("condition")) for c in ("observed_then", "observed_all")}
    verdict = (F.when(F.col("observed_all").isNull(), "no_data").when(breach["observed_all"], "confirmed")
               .when(breach["observed_then"], "late_data").otherwise("unsupported"))
    return asked.join(answers, "alert_id", "left").select("alert_id", "asset_id", "policy_id", "metric_value", "observed_then", "observed_all",
                                                          verdict.alias("verdict"))
