"""False-alarm scoring: learn from closed-out work orders which alerts were false alarms.

An order closed as 'cancelled' marks its alert a false alarm (label 1); 'done' marks a real
fault (label 0).  False alarms cluster where the observed value barely passed the
threshold, so the main feature is the relative margin |value - threshold| / |threshold|,
taken from the alert and its policy, or read back from the alert text when the policy is
gone.  Severity, priority, rule type and equipment type join it as indicator features.  A
Spark ML logistic regression is fitted on the training orders; held-out orders get
p_false_alarm.  Nothing about the order's outcome (status, closure, assignee, notes) is used
as a feature.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetsense.functions.formatting import THRESHOLD_LABEL, VALUE_LABEL
from fleetsense.sources.schemas import ASSET_TYPES, RULE_TYPES, SEVERITIES

MESSAGE_NUMBERS = VALUE_LABEL.strip() + r" (-?[0-9.]+)" + THRESHOLD_LABEL.rstrip() + r" (-?[0-9.E]+)"


def labelled_orders(work_orders: DataFrame) -> DataFrame:
    st = F.col("status")
    return (work_orders.where(st.isin("done", "cancelled"))
            .select("id", "alert_id", "created_at", "priority", F.when(st == "cancelled", 1).otherwise(0).alias("label")))


def alert_features(orders: DataFrame, alerts: DataFrame, policies: DataFrame, assets: DataFrame) -> DataFrame:
    """Orders with numeric features built from their alert, the alert's policy and asset."""
    a = alerts.select(F.col("id").alias("_aid"), "policy_id", "asset_id", "severity", "metric_value", "message",
                      "triggered_at")
    p = policies.select(F.col("id").alias("_pid"), "threshold", "rule_type")
    s = assets.select(F.col("id").alias("_sid"), F.col("type").alias("asset_type"))
    j = (orders.join(a, orders["alert_id"] == a["_aid"], "left").join(p, F.col("policy_id") == p["_pid"], "left")
         .join(s, F.col("asset_id") == s["_sid"], "left"))
    text_value = F.regexp_extract("message", MESSAGE_NUMBERS, 1)
    text_threshold = F.regexp_extract("message", MESSAGE_NUMBERS, 2)
    value = F.coalesce(F.col("metric_value"), F.when(text_value != "", text_value.try_cast("double")))
    threshold = F.coalesce(F.col("threshold"), F.when(text_threshold != "", text_threshold.try_cast("double")))
    margin = F.abs(value - threshold) / F.greatest(F.abs(threshold), F.lit(1e-9))
    feats = {
        "log_margin": F.coalesce(F.log1p(margin), F.lit(0.0)),
        "margin_missing": margin.isNull().cast("double"),
        "alert_missing": F.col("_aid").isNull().cast("double"),
        "lag_hours": F.coalesce((F.unix_micros("created_at") - F.unix_micros("triggered_at")) / 3.6e9, F.lit(0.0)),
    }
    for v in SEVERITIES:
        feats[f"severity_{v}"] = (F.col("severity") == v).cast("double")
        feats[f"priority_{v}"] = (F.col("priority") == v).cast("double")
    for v in RULE_TYPES:
        feats[f"rule_{v}"] = (F.col("rule_type") == v).cast("double")
    for v in ASSET_TYPES:
        feats[f"type_{v}"] = (F.col("asset_type") == v).cast("double")
    cols = [F.coalesce(c, F.lit(0.0)).alias(k) for k, c in feats.items()]
    return j.select("id", "alert_id", "label", *cols), list(feats)


def false_alarm_scores(work_orders: DataFrame, alerts: DataFrame, policies: DataFrame, assets: DataFrame,
                       holdout_modulus: int = 5) -> DataFrame:
    """Held-out labelled orders (id % modulus == 0) scored by a model fitted on the others.

    Without both outcomes among the others there is nothing to tell apart: every order then gets their
    share of false alarms, or one half if there are none.
    """
    data, names = alert_features(labelled_orders(work_orders), alerts, policies, assets)
    data = VectorAssembler(inputCols=names, outputCol="features").transform(data)
    held_out = F.col("id") % holdout_modulus == 0
    known = data.where(~held_out).agg(F.avg("label").alias("share"), F.count_distinct("label").alias("kinds")).first()
    if known.kinds < 2:
        share = 0.5 if known.share is None else known.share
        return data.where(held_out).select("id", "alert_id", F.col("label").cast("int"), F.lit(float(share)).alias("p_false_alarm"))
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01).fit(
        data.where(~held_out))
    scored = model.transform(data.where(held_out))
    return scored.select("id", "alert_id", F.col("label").cast("int"),
                         vector_to_array("probability")[1].alias("p_false_alarm"))

