"""The rule engine as a repeatable job over a store of alerts, work orders and asset status.

Parquet has no multi-table transaction, so a cycle writes its three outputs under its own
cycle id and every write replaces only that cycle's folder:

    <store>/alerts/cycle=<id>/        new alerts of the cycle (ids derived from the pair and as_of)
    <store>/work_orders/cycle=<id>/   orders opened for those alerts, derived from what was written
    <store>/asset_status/cycle=<id>/  status of the assets that the cycle escalated

Assets themselves are read from their own table, so new ones take part at once; the newest
escalation of each lies over the status there.  Alerts that people acknowledge or close are
known from the log of alert changes, laid over the stored alerts up to the cycle's time.

A cycle reads only earlier cycles, so retrying a cycle (after a lost executor or a failed
write) recomputes and replaces the same folders: nothing is raised, opened or escalated
twice.  New ids continue the stored serials: the largest earlier id plus the row's place in
a fixed order, so they are unique and a retry hands out the same ones.  The seed tables
live under the smallest cycle id.  A cycle id is the time of the cycle, followed in a stream
by the number of the micro-batch, so two batches at one moment are two cycles.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetsense.functions.ranking import global_row_number
from fleetsense.functions.timeparams import as_utc, ts_lit
from fleetsense.operators import rules
from fleetsense.operators.lifecycle import apply_alert_changes
from fleetsense.sources.schemas import ALERT_COLUMNS, ASSET_COLUMNS, WORK_ORDER_COLUMNS, schema
from fleetsense.sources.storage import child_dirs

SEED_CYCLE = "00000000000000"


def cycle_id(as_of: datetime | str, batch_id: int | None = None) -> str:
    stamp = as_utc(as_of).strftime("%Y%m%d%H%M%S%f")
    return stamp if batch_id is None else f"{stamp}-{batch_id:012d}"


def _schema_with_cycle(name: str):
    s = schema(name)
    return s.add("cycle", "string")


def read_store_table(spark: SparkSession, store: str, name: str, before: str | None = None) -> DataFrame:
    """All cycles of one store table (alerts, work_orders), optionally only cycles before ``before``."""
    df = spark.read.schema(_schema_with_cycle(name)).option("basePath", f"{store}/{name}").parquet(f"{store}/{name}")
    if before is not None:
        df = df.where(F.col("cycle") < before)
    return df.drop("cycle")


def read_store_assets(spark: SparkSession, store: str, before: str | None = None,
                      assets: DataFrame | None = None) -> DataFrame:
    """``assets`` (or the seed) with the newest escalated status of each (before cycle ``before`` when given)."""
    if assets is None:
        assets = spark.read.schema(schema("assets")).parquet(f"{store}/assets/cycle={SEED_CYCLE}")
    assets = assets.select(*ASSET_COLUMNS)
    if not child_dirs(spark, f"{store}/asset_status"):
        return assets
    raised = spark.read.schema("id bigint, status string, cycle string").parquet(f"{store}/asset_status")
    if before is not None:
        raised = raised.where(F.col("cycle") < before)
    newest = raised.groupBy(F.col("id").alias("_id")).agg(F.max_by("status", "cycle").alias("_status"))
    return (assets.join(newest, assets["id"] == newest["_id"], "left")
            .withColumn("status", F.coalesce("_status", "status")).select(*ASSET_COLUMNS))


def next_ids(new: DataFrame, existing: DataFrame, order: list) -> DataFrame:
    """``new`` with ``id`` = largest id in ``existing`` + 1-based place in ``order``."""
    base = existing.agg(F.max("id")).first()[0] or 0
    return global_row_number(new, order, "_place").withColumn(
        "id", (F.lit(base) + F.col("_place")).cast("bigint")).drop("_place")


def init_rule_store(store: str, alerts: DataFrame, work_orders: DataFrame, assets: DataFrame) -> None:
    """Write the seed tables of a store."""
    alerts.select(*ALERT_COLUMNS).write.mode("overwrite").parquet(f"{store}/alerts/cycle={SEED_CYCLE}")
    work_orders.select(*WORK_ORDER_COLUMNS).write.mode("overwrite").parquet(f"{store}/work_orders/cycle={SEED_CYCLE}")
    assets.select(*ASSET_COLUMNS).write.mode("overwrite").parquet(f"{store}/assets/cycle={SEED_CYCLE}")


def run_rule_cycle(spark: SparkSession, store: str, measurements: DataFrame, policies: DataFrame,
                   as_of: datetime | str, assets: DataFrame | None = None, changes: DataFrame | None = None,
                   batch_id: int | None = None) -> dict[str, DataFrame]:
    """One cycle at ``as_of``: raise, open orders, escalate; returns what was written.

    ``assets`` is the current table of assets (default: the seed), ``changes`` the log of alert
    changes: an alert acknowledged or closed there may be raised again.
    """
    cid = cycle_id(as_of, batch_id)
    alerts = read_store_table(spark, store, "alerts", before=cid)
    known = alerts if changes is None else apply_alert_changes(alerts, changes.where(F.col("changed_at") <= ts_lit(as_of)))[0]
    current = read_store_assets(spark, store, cid, assets)
    new = rules.evaluate_policies(measurements, current, policies, known, as_of)
    new = next_ids(new, alerts, [F.col("asset_id"), F.col("policy_id")])
    (new.withColumn("acknowledged_at", F.lit(None).cast("timestamp"))
     .withColumn("closed_at", F.lit(None).cast("timestamp"))
     .select(*ALERT_COLUMNS).write.mode("overwrite").parquet(f"{store}/alerts/cycle={cid}"))
    written = spark.read.schema(schema("alerts")).parquet(f"{store}/alerts/cycle={cid}")
    orders = rules.open_work_orders(written.withColumnRenamed("id", "alert_id"), as_of)
    orders = next_ids(orders, read_store_table(spark, store, "work_orders", before=cid), [F.col("alert_id")])
    orders.select(*WORK_ORDER_COLUMNS).write.mode("overwrite").parquet(f"{store}/work_orders/cycle={cid}")
    (rules.escalate_asset_status(current, written).where(~F.col("status").eqNullSafe(F.col("status_before")))
     .select("id", "status").write.mode("overwrite").parquet(f"{store}/asset_status/cycle={cid}"))
    return {"alerts": written,
            "work_orders": spark.read.schema(schema("work_orders")).parquet(f"{store}/work_orders/cycle={cid}"),
            "assets": read_store_assets(spark, store, assets=assets)}
