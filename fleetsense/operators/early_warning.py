"""Which equipment will pass a HIGH threshold within the next hour.

A moment of asking, a cut, sees only readings that had happened and had arrived by then.  Readings are first
summed per pair, hour and the first cut that can see them; each sum then counts for the cuts of the following
day.  Values are taken as their distance from the threshold, relative to it and positive beyond it, so one
logistic regression serves all policies.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetsense.functions.columns import compare, finite, hour_bucket, order_key
from fleetsense.functions.timeparams import as_utc, ts_lit
from fleetsense.operators.rules import policy_pairs

HOUR = "INTERVAL 1 HOUR"
KEY = ["asset_id", "policy_id", "cut"]
FEATURES = ["newest", "highest", "mean"]
# Relative distances beyond this say no more.
FAR = 3.0


def _hour_end(c: F.Column) -> F.Column:
    """The full hour at or after a time."""
    start = hour_bucket(c)
    return F.when(start == c, c).otherwise(start + F.expr(HOUR))


def watched_readings(measurements: DataFrame, assets: DataFrame, policies: DataFrame) -> DataFrame:
    """Readings with each HIGH threshold policy they fall under: margin, breach, the hour's end and the first full hour that sees them."""
    high = policies.where((F.col("severity") == "HIGH") & (F.col("rule_type") == "threshold"))
    value, threshold, condition = F.col("value"), F.col("threshold"), F.col("condition")
    beyond = (F.when(condition.isin(">", ">="), value - threshold).when(condition.isin("<", "<="), threshold - value)
              .otherwise(-F.abs(value - threshold)))
    margin = F.greatest(F.lit(-FAR), F.least(F.lit(FAR), beyond / F.greatest(F.abs(threshold), F.lit(1e-9))))
    end = _hour_end(F.col("ts"))
    return (measurements.where(finite("value")).join(policy_pairs(assets, high), ["asset_code", "metric"])
            .select("asset_id", "policy_id", "ts", "received_at", "point_id", margin.alias("margin"),
                    compare(value, threshold, condition).cast("bigint").alias("breach"), end.alias("hour"),
                    F.greatest(end, _hour_end(F.col("received_at"))).alias("seen")))


def cut_features(readings: DataFrame, first, last) -> DataFrame:
    """Per pair and full hour in [first, last]: its newest, highest and mean margin of the last 24 hours, from what had arrived by then."""
    key = order_key("ts", "point_id")
    hourly = readings.groupBy("asset_id", "policy_id", "hour", "seen").agg(
        F.max(key).alias("k"), F.max_by("margin", key).alias("newest"), F.max("margin").alias("highest"),
        F.sum("margin").alias("total"), F.count("*").alias("n"))
    until = F.least(F.col("hour") + F.expr("INTERVAL 23 HOURS"), ts_lit(last))
    start = F.greatest("seen", ts_lit(first))
    return (hourly.where(start <= until).withColumn("cut", F.explode(F.sequence(start, until, F.expr(HOUR))))
            .groupBy(*KEY).agg(F.max_by("newest", "k").alias("newest"), F.max("highest").alias("highest"),
                               (F.sum("total") / F.sum("n")).alias("mean")))


def cut_labels(readings: DataFrame, first, last) -> DataFrame:
    """Pairs with a reading in the 24 hours up to a cut and one in the hour after it, and whether that hour has a breach."""
    hours = readings.groupBy("asset_id", "policy_id", "hour").agg(F.max("breach").cast("int").alias("label"),
                                                                  F.max(F.col("ts") == F.col("hour")).alias("on_the_hour"))
    reach = F.when(F.col("on_the_hour"), 24).otherwise(23)
    until = F.least(F.col("hour") + F.make_dt_interval(hours=reach), ts_lit(last))
    start = F.greatest("hour", ts_lit(first))
    heard = hours.where(start <= until).select("asset_id", "policy_id", F.explode(F.sequence(start, until, F.expr(HOUR))).alias("cut")).distinct()
    return hours.select("asset_id", "policy_id", (F.col("hour") - F.expr(HOUR)).alias("cut"), "label").join(heard, KEY)


def breach_early_warning(measurements: DataFrame, assets: DataFrame, policies: DataFrame, learn_until, first, last) -> DataFrame:
    """Probability at each full hour in [first, last] that a pair breaches its HIGH threshold within the next hour.

    Learns from readings that had happened and arrived before ``learn_until``.  Pairs of which nothing had arrived by a cut,
    and all pairs where there is nothing to learn from, get the share of breaches seen in learning.
    """
    known = measurements.where((F.col("ts") < ts_lit(learn_until)) & (F.col("received_at") < ts_lit(learn_until)))
    past = watched_readings(known, assets, policies)
    span = past.agg(F.min("hour").alias("start")).first().start
    last_lesson = as_utc(learn_until) - timedelta(hours=1)
    assemble = VectorAssembler(inputCols=FEATURES, outputCol="features")
    readings = watched_readings(measurements, assets, policies)
    asked = cut_labels(readings, first, last).join(cut_features(readings, first, last), KEY, "left")
    share, model = 0.5, None
    if span is not None:
        begin = min(as_utc(span), last_lesson)
        lessons = cut_labels(past, begin, last_lesson).join(cut_features(past, begin, last_lesson), KEY).persist()
        seen = lessons.agg(F.avg("label").alias("share"), F.count_distinct("label").alias("kinds")).first()
        share = share if seen.share is None else seen.share
        if seen.kinds == 2:
            model = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.001, maxIter=50).fit(assemble.transform(lessons))
        lessons.unpersist()
    if model is None:
        return asked.select(*KEY, "label", F.lit(float(share)).alias("p_breach"))
    scored = model.transform(assemble.transform(asked.withColumn("known", F.col("newest").isNotNull()).fillna(0.0, FEATURES)))
    p = F.when(F.col("known"), vector_to_array("probability")[1]).otherwise(F.lit(float(share)))
    return scored.select(*KEY, "label", p.alias("p_breach"))
