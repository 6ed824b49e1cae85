"""Past repairs that resemble the faults now waiting.

A fault resembles another of the same policy, the more so on the same asset and the closer its measured value.
Policies can have very many repairs, so faults are not compared with all of them.  The distinct values are put in one sorted order;
a fault's nearest repairs then are at the next few positions on either side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetsense.functions.columns import finite, seconds_between
from fleetsense.functions.ranking import running_totals
from fleetsense.functions.timeparams import ts_lit

REPAIR = ["repair_id", "repair_asset", "repair_value", "closed_at", "repair_hours", "assigned_to", "notes"]


def nearest_repairs(faults: DataFrame, repairs: DataFrame, keys: list[str], n: int) -> DataFrame:
    """Each fault (``keys``, ``value``, ``id``) with at least its ``n`` nearest repairs of equal keys, and few others."""
    newest = Window.partitionBy(*keys, "value").orderBy(F.col("closed_at").desc(), F.col("repair_id").desc())
    best = repairs.withColumn("place", F.row_number().over(newest)).where(F.col("place") <= n)
    values = (best.select(*keys, "value", F.lit(1).alias("held")).union(faults.select(*keys, "value", F.lit(0).alias("held")))
              .groupBy(*keys, "value").agg(F.max("held").alias("held")))
    ordered = running_totals(values, [F.col(k) for k in (*keys, "value")], {"upto": F.col("held").cast("bigint")})
    around = (ordered.join(faults.select(*keys, "value").distinct(), [*keys, "value"], "left_semi")
              .select(*keys, "value", F.explode(F.sequence(F.col("upto") - (n - 1), F.col("upto") + n)).alias("position")))
    there = ordered.where("held = 1").select(*keys, F.col("value").alias("repair_value"), F.col("upto").alias("position"))
    met = around.join(there, [*keys, "position"]).drop("position")
    found = met.join(best.drop("place").withColumnRenamed("value", "repair_value"), [*keys, "repair_value"])
    return faults.join(found.select(*keys, "value", *REPAIR), [*keys, "value"]).select("id", "asset_id_of_fault", "value", *REPAIR)


def similar_past_repairs(work_orders: DataFrame, alerts: DataFrame, as_of, n: int = 3) -> DataFrame:
    """The ``n`` repairs most like the fault of each active work order: who did them, how long they took and their notes.

    Repairs of the same asset come first, then those of the nearest value, the latest closed and the greatest id.
    """
    a = alerts.where(F.col("policy_id").isNotNull() & finite("metric_value")).select(
        F.col("id").alias("alert_id"), "policy_id", "asset_id", (F.col("metric_value") + 0.0).alias("value"))
    orders = work_orders.join(a, "alert_id")
    faults = orders.where(F.col("status").isin("open", "in_progress")).select(
        "id", "policy_id", "asset_id", F.col("asset_id").alias("asset_id_of_fault"), "value")
    repairs = orders.where((F.col("status") == "done") & (F.col("closed_at") <= ts_lit(as_of))).select(
        "policy_id", "asset_id", "value", F.col("id").alias("repair_id"), F.col("asset_id").alias("repair_asset"), "closed_at",
        (seconds_between("closed_at", "created_at") / 3600).alias("repair_hours"), "assigned_to", "notes")
    found = (nearest_repairs(faults, repairs, ["policy_id", "asset_id"], n)
             .unionByName(nearest_repairs(faults, repairs, ["policy_id"], n)).dropDuplicates(["id", "repair_id"]))
    same = F.col("repair_asset") == F.col("asset_id_of_fault")
    order = Window.partitionBy("id").orderBy(same.desc(), F.abs(F.col("value") - F.col("repair_value")), F.col("closed_at").desc(),
                                             F.col("repair_id").desc())
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
            .select("id", "rank", "repair_id", same.alias("same_asset"), "repair_hours", "assigned_to", "notes"))
