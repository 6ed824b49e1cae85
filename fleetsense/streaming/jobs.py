"""The streaming jobs."""

from __future__ import annotations

from datetime import timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetsense.functions.columns import finite, utc_date
from fleetsense.operators import ingest, tails
from fleetsense.operators.lifecycle import classify_changes
from fleetsense.plans import rule_store
from fleetsense.sources.schemas import ALERT_COLUMNS, ALERT_STATUSES, schema
from fleetsense.sources.storage import child_dirs
from fleetsense.streaming import start

READING_COLUMNS = ["seq", "metric", "value", "ts", "event_date", "site_code", "asset_type", "asset_code"]


def _batch_dir(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def latest_batch(spark, root: str) -> str | None:
    """Folder of the newest batch written under ``root`` by a foreachBatch job."""
    ids = [int(d.split("=", 1)[1]) for d in child_dirs(spark, root) if d.startswith("batch_id=")]
    return _batch_dir(root, max(ids)) if ids else None


def append_new(rows: DataFrame, root: str, keys: list[str], batch_id: int) -> None:
    """Store a micro-batch's rows whose keys no earlier batch stored, under event_date=D/batch_id=N.

    A repeated row has the same event date, so only the days of this batch are looked at, and
    there only files whose range of the last key meets the batch's.  Keys that rise with time
    therefore leave nearly all files unread, while a row may still arrive at any lateness.  A
    replayed batch sees the same earlier batches and replaces its own output.
    """
    spark = rows.sparkSession
    day = F.coalesce(F.col("event_date").cast("string"), F.lit("__HIVE_DEFAULT_PARTITION__"))
    low, high, days = rows.agg(F.min(keys[-1]), F.max(keys[-1]), F.collect_set(day)).first()
    touched = {f"event_date={d}" for d in days}.intersection(child_dirs(spark, root))
    if touched:
        stored = (spark.read.option("basePath", root).parquet(*[f"{root}/{d}" for d in sorted(touched)])
                  .where((F.col("batch_id") < batch_id) & F.col(keys[-1]).between(low, high)).select(*keys))
        rows = rows.join(stored, keys, "left_anti")
    (rows.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("event_date", "batch_id").parquet(root))


# ---- device messages -> readings ----

def start_device_ingest(raw: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Continuous ingest: raw messages to readings, rejected ones quarantined with their reason.

    Both tables are partitioned by day of arrival.  Rows sharing ``seq`` are one message and
    give one set of readings, in whichever micro-batches they arrive; none is too late.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        decoded = ingest.decode_messages(ingest.one_per_seq(batch)).persist()
        append_new(ingest.readings_from_records(ingest.bridge_records(decoded)), f"{out_dir}/readings", ["seq"], batch_id)
        append_new(ingest.rejected_messages(decoded).withColumn("event_date", utc_date("received_at")),
                   f"{out_dir}/rejects", ["seq"], batch_id)
        decoded.unpersist()

    return start(raw.writeStream.foreachBatch(write), checkpoint, trigger, "device_ingest")


def read_ingested_readings(spark, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/readings").select(*READING_COLUMNS)


# ---- bus records -> telemetry documents ----

def start_bus_indexing(records: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Continuous indexing of bus records into event-day partitioned telemetry documents.

    A record read again has the same partition and offset and is stored once.  Records of a
    lagging bus partition and late event times are stored like any other.  Records without
    coordinates, as text files have them, get the number of their micro-batch and their place in it: a
    file is read in one micro-batch, and a repeated one reads the same files in the same order.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        if "kafka_offset" not in batch.columns:
            batch = batch.select(F.lit(batch_id).cast("int").alias("kafka_partition"),
                                 F.monotonically_increasing_id().alias("kafka_offset"), "kafka_ts", "value")
        documents = ingest.index_bus_records(batch).persist()
        append_new(documents, out_dir, ["kafka_partition", "kafka_offset"], batch_id)
        documents.unpersist()

    return start(records.writeStream.foreachBatch(write), checkpoint, trigger, "bus_indexing")


# ---- raw message de-duplication ----

RAW_COLUMNS = ["seq", "topic", "payload", "received_at"]


def start_message_dedupe(raw: DataFrame, out_dir: str, checkpoint: str, tolerance_minutes: int = 60,
                         trigger: dict | None = None) -> StreamingQuery:
    """Drop redelivered messages (same topic, byte-equal payload) within the tolerance.

    Each micro-batch keeps, per (topic, SHA-256 of the payload), its first copy by
    (received_at, seq), drops keys already emitted within the tolerance, and writes the rest
    to out/batch_id=N.  The emitted keys with their first arrival form a state table
    (checkpoint/seen/batch_id=N) holding only keys that a later copy could still match; it is
    versioned by batch id, so a replayed batch starts from the previous version and replaces
    its own output.  All of it runs in the JVM.
    """
    keyed = raw.withColumn("digest", F.sha2(F.col("payload"), 256))
    seen_root = f"{checkpoint}/seen"

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        firsts = (batch.groupBy("topic", "digest")
                  .agg(F.min_by(F.struct(*RAW_COLUMNS), F.struct("received_at", "seq")).alias("r")))
        earlier = [int(d.split("=", 1)[1]) for d in child_dirs(spark, seen_root) if d.startswith("batch_id=")]
        earlier = [b for b in earlier if b < batch_id]
        if earlier:
            seen = spark.read.parquet(_batch_dir(seen_root, max(earlier)))
        else:
            seen = spark.createDataFrame([], "topic string, digest string, first_received timestamp")
        fresh = firsts.join(seen, ["topic", "digest"], "left_anti").persist()
        fresh.select("r.*").write.mode("overwrite").parquet(_batch_dir(out_dir, batch_id))
        newest = batch.agg(F.max("received_at")).first()[0]
        kept = seen.unionByName(fresh.select("topic", "digest", F.col("r.received_at").alias("first_received")))
        if newest is not None:
            horizon = newest - timedelta(minutes=tolerance_minutes)
            kept = kept.where(F.col("first_received") >= F.lit(horizon))
        kept.write.mode("overwrite").parquet(_batch_dir(seen_root, batch_id))
        fresh.unpersist()

    return start(keyed.writeStream.foreachBatch(step), checkpoint, trigger, "message_dedupe")


def read_deduplicated_messages(spark, out_dir: str) -> DataFrame:
    return spark.read.parquet(out_dir).select(*RAW_COLUMNS)


# ---- alert changes ----

def start_alert_changes(changes: DataFrame, alerts: DataFrame, out_dir: str, checkpoint: str,
                        trigger: dict | None = None) -> tuple[StreamingQuery, StreamingQuery]:
    """Apply alert status changes as they arrive.

    Per alert id the state keeps the last valid status by (changed_at, seq) and the last
    'ack' and 'closed' times: maxima, so arrival order and repeated deliveries of a change
    cannot alter the result.  Each micro-batch writes only the ids it changed, with their
    full state, to updates/batch_id=N (update mode), and publishes the alerts table with them as
    snapshots/upto_batch=N, which :func:`read_current_alerts` reads.  Rejected changes go to a second query, which stores each ``seq`` once.
    """
    classified = classify_changes(changes, alerts, ALERT_STATUSES, one_per_seq=False)
    st = F.col("status")
    state = (classified.where(F.col("reason").isNull()).groupBy("id")
             .agg(F.max(F.when(st.isNotNull(), F.struct("changed_at", "seq", "status"))).alias("last"),
                  F.max(F.when(st == "ack", F.col("changed_at"))).alias("ack_at"),
                  F.max(F.when(st == "closed", F.col("changed_at"))).alias("closed_at")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.select("id", F.col("last.status").alias("status"), "ack_at", "closed_at").write.mode(
            "overwrite").parquet(_batch_dir(f"{out_dir}/updates", batch_id))
        compact_alert_updates(batch.sparkSession, out_dir, alerts)

    applied = start(state.writeStream.outputMode("update").foreachBatch(publish), f"{checkpoint}/state",
                    trigger, "alert_changes")

    def store_rejects(batch: DataFrame, batch_id: int) -> None:
        rows = batch.dropDuplicates(["seq"]).withColumn("event_date", utc_date("changed_at")).persist()
        append_new(rows, f"{out_dir}/rejects", ["seq"], batch_id)
        rows.unpersist()

    rejects = classified.where(F.col("reason").isNotNull()).writeStream.foreachBatch(store_rejects)
    return applied, start(rejects, f"{checkpoint}/rejects", trigger, "alert_change_rejects")


def _updates(spark, out_dir: str) -> DataFrame:
    return (spark.read.schema("id bigint, status string, ack_at timestamp, closed_at timestamp, batch_id int")
            .parquet(f"{out_dir}/updates"))


def _apply_updates(base: DataFrame, updates: DataFrame) -> DataFrame:
    newest = (updates.groupBy(F.col("id").alias("_cid"))
              .agg(*[F.max_by(c, "batch_id").alias(f"_{c}") for c in ("status", "ack_at", "closed_at")]))
    j = base.join(newest, base["id"] == newest["_cid"], "left")
    updated = {"status": F.coalesce("_status", "status"), "acknowledged_at": F.coalesce("_ack_at", "acknowledged_at"),
               "closed_at": F.coalesce("_closed_at", "closed_at")}
    return j.select(*[updated.get(c, F.col(c)).alias(c) for c in ALERT_COLUMNS])


def _latest_snapshot(spark, out_dir: str) -> tuple[DataFrame | None, int]:
    versions = sorted(int(d.split("=", 1)[1]) for d in child_dirs(spark, f"{out_dir}/snapshots")
                      if d.startswith("upto_batch="))
    if not versions:
        return None, -1
    path = f"{out_dir}/snapshots/upto_batch={versions[-1]}"
    return spark.read.schema(schema("alerts")).parquet(path), versions[-1]


def read_current_alerts(spark, out_dir: str, alerts: DataFrame) -> DataFrame:
    """Stored alerts (or the newest compacted snapshot) with the newest streamed state of
    each id changed since applied."""
    snapshot, upto = _latest_snapshot(spark, out_dir)
    base = snapshot if snapshot is not None else alerts.select(*ALERT_COLUMNS)
    if not child_dirs(spark, f"{out_dir}/updates"):
        return base
    return _apply_updates(base, _updates(spark, out_dir).where(F.col("batch_id") > upto))


def compact_alert_updates(spark, out_dir: str, alerts: DataFrame) -> int:
    """Fold every update published so far into snapshots/upto_batch=N (N = last folded
    batch); later reads start from it.  Rerunning for the same N rewrites the same snapshot.
    Returns N, or -1 when nothing was published."""
    if not child_dirs(spark, f"{out_dir}/updates"):
        return -1
    upto = _updates(spark, out_dir).agg(F.max("batch_id")).first()[0]
    snapshot, folded = _latest_snapshot(spark, out_dir)
    if upto is None or upto <= folded:
        return folded
    base = snapshot if snapshot is not None else alerts.select(*ALERT_COLUMNS)
    current = _apply_updates(base, _updates(spark, out_dir).where((F.col("batch_id") > folded)
                                                                  & (F.col("batch_id") <= upto)))
    current.write.mode("overwrite").parquet(f"{out_dir}/snapshots/upto_batch={upto}")
    return upto


# ---- rollups ----

def start_metric_series(measurements: DataFrame, out_dir: str, checkpoint: str, lateness: str = "10 minutes",
                        bucket: str = "1 minute", trigger: dict | None = None) -> StreamingQuery:
    """Per (asset_code, metric, minute) averages, each written once its bucket is final.

    Only rows with a usable value move event time, so one without cannot make readings late.
    """
    agg = (measurements.where(finite("value")).withWatermark("ts", lateness)
           .groupBy("asset_code", "metric", F.window("ts", bucket).alias("w"))
           .agg(F.avg("value").alias("avg_value"), F.count("value").alias("readings"))
           .select("asset_code", "metric", F.col("w.start").alias("bucket_start"), "avg_value", "readings"))
    return start(agg.writeStream.format("parquet").option("path", out_dir).outputMode("append"), checkpoint,
                 trigger, "metric_series")


def start_telemetry_volume(measurements: DataFrame, out_dir: str, checkpoint: str, lateness: str = "1 hour",
                           trigger: dict | None = None) -> StreamingQuery:
    """Points per UTC hour of event time, each hour written once it is final."""
    agg = (measurements.withWatermark("ts", lateness)
           .groupBy(F.window("ts", "1 hour").alias("w"))
           .agg(F.count("asset_code").alias("points"))
           .where(F.col("points") > 0)
           .select(F.col("w.start").alias("bucket_start"), "points"))
    return start(agg.writeStream.format("parquet").option("path", out_dir).outputMode("append"), checkpoint,
                 trigger, "telemetry_volume")


# ---- periodic rule engine ----

def with_heartbeat(readings: DataFrame) -> DataFrame:
    """The readings stream plus one empty row per second from a ``rate`` source, so a
    processing-time trigger still runs cycles while no telemetry arrives; the empty rows
    carry only an arrival time and never count as readings."""
    spark = readings.sparkSession
    beat = spark.readStream.format("rate").option("rowsPerSecond", "1").load()
    cols = [F.col("timestamp").alias(f.name) if f.name == "received_at" else F.lit(None).cast(f.dataType).alias(f.name)
            for f in schema("measurements")]
    return readings.select(*schema("measurements").fieldNames()).unionByName(beat.select(*cols))


def start_policy_evaluation(readings: DataFrame, store: str, policies_path: str, checkpoint: str,
                            every: str = "120 seconds", trigger: dict | None = None, assets_path: str | None = None,
                            changes_path: str | None = None, history_path: str | None = None,
                            heartbeat: bool | None = None) -> StreamingQuery:
    """Run a rule-engine cycle per micro-batch of arriving readings, on a processing-time timer.

    Cycles evaluate a tail of telemetry (see :mod:`fleetsense.operators.tails`) kept under
    checkpoint/tail/batch_id=N: the previous tail plus the batch, cut back to what later
    cycles can use, so a cycle costs the size of the fleet rather than of its history.
    Policies, assets (``assets_path``, default: the store's seed), alerts and the log of alert
    changes (``changes_path``) are re-read every cycle.  Stored telemetry (``history_path``)
    fills the first tail, and a new one whenever a policy comes to need readings that the tail
    has dropped; without it such a policy starts from the readings that arrive from then on.

    The cycle time is the newest arrival seen so far, so a replayed batch repeats the same
    cycle and overwrites its own output.  With ``heartbeat`` (the default on the timer, not with
    a ``trigger`` of your own) a cycle runs every period even when no telemetry arrives (see
    :func:`with_heartbeat`).
    """
    tail_root, reach_root = f"{checkpoint}/tail", f"{checkpoint}/reach"
    columns = schema("measurements").fieldNames()
    if heartbeat or (heartbeat is None and trigger is None):
        readings = with_heartbeat(readings)

    def table(spark, name: str, path: str | None) -> DataFrame | None:
        return None if path is None else spark.read.schema(schema(name)).parquet(path)

    def cycle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        as_of = batch.agg(F.max("received_at").alias("t")).first().t
        if as_of is None:
            return
        policies = table(spark, "maintenance_policies", policies_path).cache()
        earlier = [int(d.split("=", 1)[1]) for d in child_dirs(spark, tail_root) if d.startswith("batch_id=")]
        earlier = [b for b in earlier if b < batch_id]
        recent = batch.select(*columns)
        covered = spark.createDataFrame([], tails.REACH_SCHEMA)
        if earlier:
            previous = spark.read.schema(schema("measurements").add("as_of", "timestamp")).parquet(
                _batch_dir(tail_root, max(earlier)))
            as_of = max(as_of, previous.agg(F.max("as_of")).first()[0] or as_of)
            recent = recent.unionByName(previous.select(*columns))
            covered = spark.read.schema(tails.REACH_SCHEMA).parquet(_batch_dir(reach_root, max(earlier)))
        as_of = as_of if as_of.tzinfo else as_of.replace(tzinfo=timezone.utc)
        reach = tails.tail_reach(policies)
        if history_path is not None and tails.reaches_further(reach, covered):
            stored = table(spark, "measurements", history_path).where(F.col("received_at") <= F.lit(as_of))
            recent = stored.unionByName(recent.join(stored.select("point_id"), "point_id", "left_anti").select(*columns))
        reach.write.mode("overwrite").parquet(_batch_dir(reach_root, batch_id))
        tail = tails.rule_tail(recent, policies, as_of)
        tail.withColumn("as_of", F.lit(as_of)).write.mode("overwrite").parquet(_batch_dir(tail_root, batch_id))
        kept = table(spark, "measurements", _batch_dir(tail_root, batch_id))
        rule_store.run_rule_cycle(spark, store, kept, policies, as_of, table(spark, "assets", assets_path),
                                  table(spark, "alert_changes", changes_path), batch_id)
        policies.unpersist()

    return start(readings.writeStream.foreachBatch(cycle), checkpoint, trigger or {"processingTime": every},
                 "policy_evaluation")
