"""Batch jobs that write their results: ingest, indexing, snapshots and quarantines.

Every job is idempotent.  Appends go under a caller-chosen ``batch_id`` and replace only
that batch's folders (dynamic partition overwrite), so rerunning a batch after a failure
never duplicates rows.  Table updates are written as new snapshots under a version, never
in place, so readers of the previous version are unaffected and a retry converges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetsense.functions.columns import utc_date
from fleetsense.operators import ingest, integrity, lifecycle
from fleetsense.operators.timeseries import MEASUREMENT_COLUMNS, dedupe_measurements


def _append_partitioned(df: DataFrame, path: str, batch_id: str, *partitions: str) -> None:
    (df.withColumn("batch_id", F.lit(str(batch_id))).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*partitions, "batch_id").parquet(path))


def _batch(path: str, batch_id: str) -> str:
    return f"{path}/batch_id={batch_id}"


def publish_bus_records(raw: DataFrame, bus_dir: str, quarantine_dir: str, batch_id: str,
                        sink_format: str = "text", sink_options: dict | None = None) -> None:
    """Bridge raw messages: accepted ones as one UTF-8 JSON object each (text files, or any
    sink such as ``kafka`` with its options), refused ones to the quarantine with a reason."""
    decoded = ingest.decode_messages(ingest.one_per_seq(raw)).persist()
    values = ingest.bus_record_json(ingest.bridge_records(decoded))
    if sink_format == "text":
        values.write.mode("overwrite").text(_batch(bus_dir, batch_id))
    else:
        values.write.format(sink_format).options(**(sink_options or {})).save()
    ingest.rejected_messages(decoded).write.mode("overwrite").parquet(_batch(quarantine_dir, batch_id))
    decoded.unpersist()


def ingest_device_messages(raw: DataFrame, readings_dir: str, quarantine_dir: str, batch_id: str) -> None:
    """Raw messages to readings partitioned by event_date; rejects quarantined."""
    decoded = ingest.decode_messages(ingest.one_per_seq(raw)).persist()
    _append_partitioned(ingest.readings_from_records(ingest.bridge_records(decoded)), readings_dir, batch_id,
                        "event_date")
    ingest.rejected_messages(decoded).write.mode("overwrite").parquet(_batch(quarantine_dir, batch_id))
    decoded.unpersist()


def index_bus_records(records: DataFrame, documents_dir: str, batch_id: str) -> None:
    """Bus records to telemetry documents partitioned by event_date."""
    _append_partitioned(ingest.index_bus_records(records), documents_dir, batch_id, "event_date")


def store_api_points(raw: DataFrame, sites: DataFrame, assets: DataFrame, points_dir: str, refused_dir: str,
                     batch_id: str) -> None:
    """One stored measurement per inserted point of accepted self-describing payloads;
    refused payloads with their status."""
    checked = ingest.api_payload_checks(ingest.decode_messages(ingest.one_per_seq(raw)), sites, assets).persist()
    _append_partitioned(ingest.api_points(checked).withColumn("event_date", utc_date("ts")), points_dir, batch_id,
                        "event_date")
    (checked.where(F.col("status") != "ok").drop("keys", "values")
     .write.mode("overwrite").parquet(_batch(refused_dir, batch_id)))
    checked.unpersist()


def write_deduplicated_measurements(measurements: DataFrame, out_dir: str) -> None:
    """Stored telemetry without re-sent copies, partitioned by UTC date of event time."""
    (dedupe_measurements(measurements).select(*MEASUREMENT_COLUMNS).withColumn("event_date", utc_date("ts"))
     .write.mode("overwrite").partitionBy("event_date").parquet(out_dir))


def write_alert_snapshot(alerts: DataFrame, changes: DataFrame, out_dir: str, version: str) -> None:
    """alerts/version=V with the change log applied; rejected_changes/version=V with reasons."""
    updated, rejected = lifecycle.apply_alert_changes(alerts, changes)
    updated.write.mode("overwrite").parquet(f"{out_dir}/alerts/version={version}")
    rejected.select("id", "changed_at", "seq", "status", "reason").write.mode("overwrite").parquet(
        f"{out_dir}/rejected_changes/version={version}")


def write_work_order_snapshot(work_orders: DataFrame, changes: DataFrame, out_dir: str, version: str) -> None:
    """work_orders/version=V with the partial updates applied; rejected_changes/version=V."""
    updated, rejected = lifecycle.apply_work_order_changes(work_orders, changes)
    updated.write.mode("overwrite").parquet(f"{out_dir}/work_orders/version={version}")
    rejected.select("id", "changed_at", "seq", "status", "assigned_to", "notes", "reason").write.mode(
        "overwrite").parquet(f"{out_dir}/rejected_changes/version={version}")


def write_cascade_snapshots(sites: DataFrame, assets: DataFrame, alerts: DataFrame, work_orders: DataFrame,
                            policies: DataFrame, site_ids: list[int], policy_ids: list[int], out_dir: str,
                            version: str) -> None:
    """New snapshots of the five tables after a cascading delete, plus the affected-row log."""
    result = integrity.cascade_delete(sites, assets, alerts, work_orders, policies, site_ids, policy_ids)
    for name, df in result.items():
        df.write.mode("overwrite").parquet(f"{out_dir}/{name}/version={version}")
