"""The whole monitoring loop as one stream: raw device messages in, alerts, work orders and asset status out.

A clock of fixed ticks in arrival time drives the rules.  A micro-batch stores its readings and then runs every
tick that has become due: all ticks before the newest arrival, since a message of that very moment may still
follow.  Ticks without any telemetry are run too, and rows that carry nothing but a time move the clock through quiet
spells.  Policies, assets and alert changes are read anew each time.

All results of a micro-batch lie under its number, together with what the next one needs: the last tick
that has run, each pair's last alert and the readings that a later tick can still see.  A batch that is
repeated after a stop starts from the same state and replaces its own results, so every tick runs exactly once.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetsense.functions.columns import utc_date
from fleetsense.functions.timeparams import as_utc, ts_lit
from fleetsense.operators import ingest, rules, tails
from fleetsense.operators.tick_timeline import PAIR, Ticks, first_firing_ticks, observed_stretches
from fleetsense.sources.schemas import schema
from fleetsense.sources.storage import child_dirs
from fleetsense.streaming import start
from fleetsense.streaming.jobs import append_new

ALERTS = "asset_id bigint, policy_id bigint, triggered_at timestamp, severity string, metric_value double"
LAST_ALERTS = "asset_id bigint, policy_id bigint, triggered_at timestamp"
ORDERS = "asset_id bigint, policy_id bigint, status string, priority string, created_at timestamp"
TAIL = "point_id bigint, asset_code string, metric string, value double, ts timestamp"


def alert_releases(alerts: DataFrame, changes: DataFrame) -> DataFrame:
    """Times at which an acknowledgement or closure lets a pair raise an alert again: asset_id, policy_id, changed_at."""
    released = changes.where(F.col("status").isin("ack", "closed")).select(F.col("id").alias("_alert"), "changed_at")
    return (alerts.where("policy_id is not null").join(released, F.col("id") == F.col("_alert"))
            .select(*PAIR, "changed_at").distinct())


def with_clock(messages: DataFrame) -> DataFrame:
    """The message stream with one row a second that has only an arrival time, so that ticks run on time in quiet spells."""
    beat = messages.sparkSession.readStream.format("rate").option("rowsPerSecond", "1").load()
    columns = [F.col("timestamp").alias(f.name) if f.name == "received_at" else F.lit(None).cast(f.dataType).alias(f.name)
               for f in schema("device_messages")]
    return messages.unionByName(beat.select(*columns))


def start_monitoring(messages: DataFrame, store: str, assets_path: str, policies_path: str, alerts_path: str,
                     changes_path: str, checkpoint: str, first_tick: datetime | str, last_tick: datetime | str | None = None,
                     every_seconds: int = 120, trigger: dict | None = None) -> StreamingQuery:
    """Run the loop over ``messages`` (the columns of device_messages), read in the order of their arrival.

    ``alerts_path`` and ``changes_path`` tell which acknowledgement or closure releases which pair.  Rows without
    ``seq`` only move the clock.  Without a ``trigger`` of your own the loop also has a clock of its own
    (:func:`with_clock`) and runs every ``every_seconds``.

    Written under ``store``: readings (by event day), rejects with their reason, alerts, work_orders (one for
    each HIGH or MEDIUM alert) and asset_status (the assets whose status rose).
    """
    ticks = Ticks(first_tick, every_seconds)
    if trigger is None:
        messages = with_clock(messages)

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        now = batch.agg(F.max("received_at").alias("t")).first().t
        new = _store_messages(batch.where("seq is not null"), store, batch_id)
        before = _State(spark, store, batch_id)
        due = before.last_tick + timedelta(seconds=every_seconds) if before.last_tick else ticks.first
        last = before.last_tick
        if now is not None:
            # The newest tick before the newest arrival.
            passed = (now.replace(tzinfo=now.tzinfo or timezone.utc) - ticks.first - timedelta(microseconds=1)) // timedelta(seconds=every_seconds)
            newest = ticks.first + passed * timedelta(seconds=every_seconds)
            last = max(filter(None, (last, min(newest, as_utc(last_tick)) if last_tick else newest)))
        if last is None or last < ticks.first:
            last = None
        policies = spark.read.schema(schema("maintenance_policies")).parquet(policies_path).cache()
        assets = spark.read.schema(schema("assets")).parquet(assets_path)
        readings = before.readings(new, policies)
        raised, firing = spark.createDataFrame([], ALERTS), None
        if last is not None and last >= due:
            releases = alert_releases(spark.read.schema(schema("alerts")).parquet(alerts_path),
                                      spark.read.schema(schema("alert_changes")).parquet(changes_path))
            firing = observed_stretches(readings, assets, policies, ticks, due, last).where("fires").persist()
            raised = first_firing_ticks(firing, before.open_starts(firing, releases, ticks, due, last))
        raised.write.mode("overwrite").parquet(f"{store}/alerts/batch_id={batch_id}")
        if firing:
            firing.unpersist()
        written = spark.read.schema(ALERTS).parquet(f"{store}/alerts/batch_id={batch_id}")
        before.write_orders_and_status(written, assets)
        before.write_next(last, readings, written, policies)
        policies.unpersist()

    return start(messages.writeStream.foreachBatch(run), checkpoint, trigger or {"processingTime": f"{every_seconds} seconds"},
                 "monitoring")


def _store_messages(batch: DataFrame, store: str, batch_id: int) -> DataFrame:
    """Store a batch's readings and refused messages; returns the readings that no earlier batch had."""
    spark = batch.sparkSession
    decoded = ingest.decode_messages(ingest.one_per_seq(batch)).persist()
    append_new(ingest.readings_from_records(ingest.bridge_records(decoded)), f"{store}/readings", ["seq"], batch_id)
    append_new(ingest.rejected_messages(decoded).withColumn("event_date", utc_date("received_at")), f"{store}/rejects", ["seq"], batch_id)
    decoded.unpersist()
    days = [d for d in child_dirs(spark, f"{store}/readings") if f"batch_id={batch_id}" in child_dirs(spark, f"{store}/readings/{d}")]
    if not days:
        return spark.createDataFrame([], TAIL)
    return (spark.read.parquet(*[f"{store}/readings/{d}/batch_id={batch_id}" for d in days])
            .select(F.col("seq").alias("point_id"), "asset_code", "metric", "value", "ts"))


class _State:
    """What earlier batches left under ``state/<part>/batch_id=N``, and what this one leaves for the next."""

    def __init__(self, spark: SparkSession, store: str, batch_id: int) -> None:
        self.spark, self.store, self.batch_id = spark, store, batch_id
        earlier = [int(d.split("=", 1)[1]) for d in child_dirs(spark, f"{store}/state/clock") if d.startswith("batch_id=")]
        self.previous = max((b for b in earlier if b < batch_id), default=None)
        clock = self._read("clock", "last_tick timestamp").first()
        tick = clock.last_tick if clock else None
        self.last_tick = tick.replace(tzinfo=tick.tzinfo or timezone.utc) if tick else None
        self.last_alerts = self._read("last_alerts", LAST_ALERTS)

    def _read(self, part: str, columns: str) -> DataFrame:
        if self.previous is None:
            return self.spark.createDataFrame([], columns)
        return self.spark.read.schema(columns).parquet(f"{self.store}/state/{part}/batch_id={self.previous}")

    def _write(self, part: str, rows: DataFrame) -> None:
        rows.write.mode("overwrite").parquet(f"{self.store}/state/{part}/batch_id={self.batch_id}")

    def readings(self, new: DataFrame, policies: DataFrame) -> DataFrame:
        """All readings that a tick from now on can see.

        A policy that looks further back than those before it needs readings that were dropped; they are still stored.
        """
        reach = tails.tail_reach(policies)
        if self.previous is not None and tails.reaches_further(reach, self._read("reach", tails.REACH_SCHEMA)):
            return (self.spark.read.parquet(f"{self.store}/readings").where(F.col("batch_id") <= self.batch_id)
                    .select(F.col("seq").alias("point_id"), "asset_code", "metric", "value", "ts"))
        return self._read("tail", TAIL).unionByName(new)

    def open_starts(self, firing: DataFrame, releases: DataFrame, ticks: Ticks, due, last) -> DataFrame:
        """From which ticks pairs may raise an alert: the first one if they have none yet, else each release since the last."""
        never = firing.select(*PAIR).distinct().join(self.last_alerts, PAIR, "left_anti")
        since = releases.join(self.last_alerts, PAIR, "left").where("triggered_at is null or changed_at > triggered_at")
        tick = F.greatest(ticks.at_or_after(F.col("changed_at")), ts_lit(due))
        return never.select(*PAIR, ts_lit(due).alias("tick")).union(
            since.select(*PAIR, tick.alias("tick")).where(F.col("tick") <= ts_lit(last))).distinct()

    def write_orders_and_status(self, raised: DataFrame, assets: DataFrame) -> None:
        orders = raised.where(F.col("severity").isin("HIGH", "MEDIUM")).select(
            *PAIR, F.lit("open").alias("status"), F.col("severity").alias("priority"), F.col("triggered_at").alias("created_at"))
        orders.write.mode("overwrite").parquet(f"{self.store}/work_orders/batch_id={self.batch_id}")
        current = current_status(self.spark, self.store, assets, before=self.batch_id)
        risen = rules.escalate_asset_status(current, raised).where(~F.col("status").eqNullSafe(F.col("status_before")))
        risen.select("id", "status").write.mode("overwrite").parquet(f"{self.store}/asset_status/batch_id={self.batch_id}")

    def write_next(self, last: datetime | None, readings: DataFrame, raised: DataFrame, policies: DataFrame) -> None:
        kept = readings if last is None else tails.rule_tail(readings, policies, last)
        self._write("tail", kept.select("point_id", "asset_code", "metric", "value", "ts"))
        self._write("last_alerts", self.last_alerts.union(raised.select(*PAIR, "triggered_at")).groupBy(*PAIR)
                    .agg(F.max("triggered_at").alias("triggered_at")))
        self._write("reach", tails.tail_reach(policies))
        self._write("clock", self.spark.createDataFrame([(last,)], "last_tick timestamp"))


def current_status(spark: SparkSession, store: str, assets: DataFrame, before: int | None = None) -> DataFrame:
    """``assets`` with the status that the loop has raised them to."""
    if not child_dirs(spark, f"{store}/asset_status"):
        return assets
    risen = spark.read.schema("id bigint, status string, batch_id bigint").parquet(f"{store}/asset_status")
    if before is not None:
        risen = risen.where(F.col("batch_id") < before)
    newest = risen.groupBy(F.col("id").alias("_id")).agg(F.max_by("status", "batch_id").alias("_status"))
    return (assets.join(newest, F.col("id") == F.col("_id"), "left")
            .withColumn("status", F.coalesce("_status", "status")).select(*assets.columns))


def read_alerts(spark: SparkSession, store: str, alerts: DataFrame, changes: DataFrame, until: datetime | str) -> DataFrame:
    """All alerts raised by the loop, with the time of the earliest release after each, up to ``until``."""
    raised = spark.read.schema(ALERTS).parquet(f"{store}/alerts").drop("batch_id")
    events = raised.unionByName(alert_releases(alerts, changes).where(F.col("changed_at") <= ts_lit(until)), allowMissingColumns=True)
    # Behind a release of the same moment, so that only later ones count.
    order = F.coalesce("changed_at", "triggered_at"), F.col("triggered_at").isNotNull()
    later = Window.partitionBy(*PAIR).orderBy(*order).rowsBetween(1, Window.unboundedFollowing)
    return (events.withColumn("released_at", F.first("changed_at", ignorenulls=True).over(later))
            .where("triggered_at is not null").select(*raised.columns, "released_at"))


def read_work_orders(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(ORDERS).parquet(f"{store}/work_orders").drop("batch_id")
