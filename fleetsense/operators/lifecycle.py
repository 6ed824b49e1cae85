"""Bulk application of alert and work-order change logs.

A change log is reduced per target id with order-aware aggregates (``max_by`` over
(changed_at, seq)), so the result does not depend on file order or on how the log was cut
into batches: applying it whole or in time-ordered pieces gives the same table.  Rows
sharing ``seq`` are one change.  Invalid changes are returned with a reason, never applied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetsense.sources.schemas import ALERT_COLUMNS, ALERT_STATUSES, WORK_ORDER_COLUMNS, WORK_ORDER_STATUSES

def change_order() -> Column:
    """Order of changes to one target: time of the request, then its sequence number."""
    return F.struct("changed_at", "seq")


def _last_non_null(c: str) -> Column:
    """Value of ``c`` in the last change (by changed_at, seq) where it is not null."""
    return F.max_by(F.col(c), F.when(F.col(c).isNotNull(), change_order()))


def classify_changes(changes: DataFrame, targets: DataFrame, allowed: list[str], one_per_seq: bool = True) -> DataFrame:
    """Changes (one per seq) with ``reason``: null when valid, else unknown_id or invalid_status.

    Streams pass ``one_per_seq=False``: their aggregates are maxima, which a repeated change
    cannot alter, so no unbounded de-duplication state is needed."""
    ids = targets.select(F.col("id").alias("_tid")).distinct()
    st = F.col("status")
    reason = (F.when(F.col("_tid").isNull(), F.lit("unknown_id"))
              .when(st.isNotNull() & ~st.isin(allowed), F.lit("invalid_status")))
    one = changes.dropDuplicates(["seq"]) if one_per_seq else changes
    return one.join(ids, one["id"] == ids["_tid"], "left").withColumn("reason", reason).drop("_tid")


def apply_alert_changes(alerts: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(updated alerts, rejected changes).  'ack' stamps acknowledged_at, 'closed' stamps
    closed_at, 'open' stamps and clears nothing; any status may follow any other."""
    classified = classify_changes(changes, alerts, ALERT_STATUSES)
    valid = classified.where(F.col("reason").isNull())
    st = F.col("status")
    per_id = (valid.groupBy(F.col("id").alias("_cid"))
              .agg(_last_non_null("status").alias("_status"),
                   F.max(F.when(st == "ack", F.col("changed_at"))).alias("_ack"),
                   F.max(F.when(st == "closed", F.col("changed_at"))).alias("_closed")))
    j = alerts.join(per_id, alerts["id"] == per_id["_cid"], "left")
    updated = {"status": F.coalesce("_status", "status"),
               "acknowledged_at": F.coalesce("_ack", "acknowledged_at"),
               "closed_at": F.coalesce("_closed", "closed_at")}
    out = j.select(*[updated.get(c, F.col(c)).alias(c) for c in ALERT_COLUMNS])
    rejected = classified.where(F.col("reason").isNotNull())
    return out, rejected


def apply_work_order_changes(work_orders: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(updated orders, rejected changes).  Each field takes its last non-null value; an
    empty string overwrites; only 'done' stamps closed_at."""
    classified = classify_changes(changes, work_orders, WORK_ORDER_STATUSES)
    valid = classified.where(F.col("reason").isNull())
    per_id = (valid.groupBy(F.col("id").alias("_cid"))
              .agg(_last_non_null("status").alias("_status"), _last_non_null("assigned_to").alias("_assigned_to"),
                   _last_non_null("notes").alias("_notes"),
                   F.max(F.when(F.col("status") == "done", F.col("changed_at"))).alias("_closed")))
    j = work_orders.join(per_id, work_orders["id"] == per_id["_cid"], "left")
    updated = {"status": F.coalesce("_status", "status"), "assigned_to": F.coalesce("_assigned_to", "assigned_to"),
               "notes": F.coalesce("_notes", "notes"), "closed_at": F.coalesce("_closed", "closed_at")}
    out = j.select(*[updated.get(c, F.col(c)).alias(c) for c in WORK_ORDER_COLUMNS])
    rejected = classified.where(F.col("reason").isNotNull())
    return out, rejected
