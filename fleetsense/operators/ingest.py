"""Ingest: raw device messages -> bus records -> readings, and bus records -> telemetry documents.

The message bridge accepts a message when its topic has exactly three '/'-separated levels
(empty levels allowed) and its body is one JSON object.  It derives the asset identity from
the topic (site and type upper-cased, the unit kept as sent) and takes the metrics from the
body's ``metrics`` member when that key exists, else from the whole body.  Every refused
message keeps the first reason it fails, so good plus rejected always equals the input.

All steps but body decoding are column expressions, so ingest is one shuffle-free pass per
micro-batch apart from de-duplicating repeated deliveries of the same ``seq``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetsense.functions.columns import ISO_DATETIME, iso_timestamp, utc_date, utc_text
from fleetsense.functions.payloads import bus_value, device_body
from fleetsense.sources.schemas import METRIC_CATALOG

RAW_COLUMNS = ["seq", "topic", "payload", "received_at"]

# ISO-8601 date-time with a 'T', optional fraction and an optional zone (none means UTC).
ISO_DATETIME_ANY_ZONE = ISO_DATETIME.replace(")$", ")?$")


def one_per_seq(raw: DataFrame) -> DataFrame:
    """Rows sharing ``seq`` are copies of one message; keep one."""
    return raw.dropDuplicates(["seq"])


def topic_levels(topic: Column) -> Column:
    return F.split(topic, "/", -1)


def decode_messages(raw: DataFrame) -> DataFrame:
    """Raw rows with topic levels, the decoded body and the first failing check (``reason``)."""
    levels = topic_levels(F.col("topic"))
    d = raw.withColumn("_levels", levels).withColumn("body", device_body(F.col("payload")))
    reason = F.when(F.size("_levels") != 3, F.lit("bad_topic")).otherwise(F.col("body.reason"))
    return d.withColumn("reason", reason)


def identity_columns() -> list[Column]:
    site = F.upper(F.get(F.col("_levels"), 0))
    kind = F.upper(F.get(F.col("_levels"), 1))
    unit = F.get(F.col("_levels"), 2)
    return [site.alias("site_code"), kind.alias("asset_type"),
            F.concat(site, F.lit("-"), kind, F.lit("_"), unit).alias("asset_code")]


def bridge_records(decoded: DataFrame) -> DataFrame:
    """Accepted messages as bus records: seq, ts, identity, source_topic, metrics map."""
    metrics = F.when(F.col("body.metric_keys").isNotNull(),
                     F.map_from_arrays(F.col("body.metric_keys"), F.col("body.metric_values")))
    return (decoded.where(F.col("reason").isNull())
            .select("seq", F.col("received_at").alias("ts"), *identity_columns(),
                    F.col("topic").alias("source_topic"), metrics.alias("metrics")))


def rejected_messages(decoded: DataFrame) -> DataFrame:
    """Refused messages with the first reason they fail."""
    return decoded.where(F.col("reason").isNotNull()).select("seq", "topic", "received_at", "reason")


def bridge_device_messages(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(records, rejects) of the message bridge; one row per distinct seq in exactly one."""
    decoded = decode_messages(one_per_seq(raw))
    return bridge_records(decoded), rejected_messages(decoded)


def bus_record_json(records: DataFrame) -> DataFrame:
    """Each record as one UTF-8 JSON object in ``value``, as published on the bus."""
    stamp = utc_text("ts", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
    return records.select(F.to_json(F.struct(
        stamp.alias("@timestamp"), "site_code", "asset_type", "asset_code", "source_topic", "metrics"),
        {"ignoreNullFields": "false"}).alias("value"))


def readings_from_records(records: DataFrame) -> DataFrame:
    """Long-form readings: one row per record and numeric metric, partitioned by event day."""
    return (records.select("seq", "ts", "site_code", "asset_type", "asset_code",
                           F.explode("metrics").alias("metric", "value"))
            .select("seq", "metric", "value", "ts", utc_date("ts").alias("event_date"),
                    "site_code", "asset_type", "asset_code"))


def ingest_device_messages(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(readings, rejects) of whole-batch ingest."""
    records, rejects = bridge_device_messages(raw)
    return readings_from_records(records), rejects


def dedupe_device_messages(raw: DataFrame) -> DataFrame:
    """First copy (smallest received_at, then seq) of each byte-equal (topic, payload)."""
    first = F.min_by(F.struct(*RAW_COLUMNS), F.struct("received_at", "seq"))
    return (raw.groupBy("topic", "payload").agg(first.alias("r"))
            .select(*[F.col(f"r.{c}").alias(c) for c in RAW_COLUMNS]))


def ingest_daily_counts(raw: DataFrame) -> DataFrame:
    """Per UTC day of arrival: messages, accepted, rejected, readings and distinct accepted topics."""
    decoded = decode_messages(one_per_seq(raw))
    ok = F.col("reason").isNull()
    return (decoded.groupBy(utc_date("received_at").alias("event_date"))
            .agg(F.count(F.lit(1)).alias("messages"), F.count(F.when(ok, 1)).alias("accepted"),
                 F.count(F.when(~ok, 1)).alias("rejected"),
                 F.coalesce(F.sum(F.when(ok, F.coalesce(F.size("body.metric_keys"), F.lit(0)))), F.lit(0))
                 .cast("bigint").alias("readings"),
                 F.count_distinct(F.when(ok, F.col("topic"))).alias("distinct_topics")))


def api_payload_checks(decoded: DataFrame, sites: DataFrame, assets: DataFrame) -> DataFrame:
    """Self-describing payloads (accepted bodies with a 'site_code' key) checked in order and
    resolved to ids, keeping the decoded metrics for storing points.

    status: bad_metrics, bad_timestamp, unknown_site, unknown_asset or ok; ids stay null
    once a check before their resolution has failed.
    """
    cand = decoded.where(F.col("reason").isNull() & F.col("body.has_site_code"))
    stamp = F.col("body.timestamp")
    parsed = F.when(stamp.rlike(ISO_DATETIME_ANY_ZONE), stamp.try_cast("timestamp"))
    cand = cand.select("seq", F.col("body.site_code").alias("site_code"), F.col("body.asset_code").alias("asset_code"),
                       (F.col("body.has_metrics_key") & F.col("body.metric_keys").isNotNull()).alias("metrics_ok"),
                       parsed.alias("parsed_ts"), F.col("body.metric_keys").alias("keys"),
                       F.col("body.metric_values").alias("values"))
    # Codes may repeat: one site per code, but the one that owns the asset where there is one.
    s = sites.groupBy(F.col("code").alias("_site_code")).agg(F.min("id").alias("_any_site"))
    owned = (assets.join(sites.select(F.col("id").alias("site_id"), F.col("code").alias("_owner_code")), "site_id")
             .groupBy("_owner_code", F.col("code").alias("_asset_code")).agg(F.min(F.struct("site_id", "id")).alias("_own")))
    j = (cand.join(s, cand["site_code"] == s["_site_code"], "left")
         .join(owned, (F.col("asset_code") == owned["_asset_code"]) & (F.col("site_code") == owned["_owner_code"]), "left")
         .withColumns({"_site_id": F.coalesce("_own.site_id", "_any_site"), "_asset_id": F.col("_own.id")}))
    status = (F.when(~F.col("metrics_ok"), "bad_metrics").when(F.col("parsed_ts").isNull(), "bad_timestamp")
              .when(F.col("_site_id").isNull(), "unknown_site").when(F.col("_asset_id").isNull(), "unknown_asset")
              .otherwise("ok"))
    ok = status == "ok"
    site_resolved = F.col("metrics_ok") & F.col("parsed_ts").isNotNull()
    return j.select("seq", status.alias("status"),
                    F.when(site_resolved, F.col("_site_id")).alias("site_id"),
                    F.when(site_resolved, F.col("_asset_id")).alias("asset_id"),
                    F.when(ok, F.col("parsed_ts")).alias("ts"),
                    F.when(ok, F.size("keys")).otherwise(0).cast("int").alias("inserted_points"),
                    "keys", "values")


def ingest_api_payloads(raw: DataFrame, sites: DataFrame, assets: DataFrame) -> DataFrame:
    """One status row per self-describing payload with resolved ids and points inserted."""
    return api_payload_checks(decode_messages(one_per_seq(raw)), sites, assets).drop("keys", "values")


def api_points(checked: DataFrame) -> DataFrame:
    """One stored point per inserted metric of the payloads whose status is ok."""
    return (checked.where(F.col("status") == "ok")
            .select("seq", "asset_id", "ts", F.explode(F.map_from_arrays("keys", "values")).alias("metric", "value")))


# ---- bus records -> telemetry documents ----

def one_per_offset(records: DataFrame) -> DataFrame:
    """A record read twice (same partition and offset) is one record."""
    return records.dropDuplicates(["kafka_partition", "kafka_offset"])


def telemetry_documents(records: DataFrame) -> DataFrame:
    """Bus records as telemetry documents: event time, filled identity, lineage and one
    typed column per catalogued metric."""
    d = records.withColumn("b", bus_value(F.col("value")))
    ok = F.col("b.is_object")
    parsed = iso_timestamp(F.col("b.ts_text"))
    ts = F.when(ok, F.coalesce(parsed, F.col("kafka_ts"))).otherwise(F.col("kafka_ts"))
    unknown = F.lit("UNKNOWN")
    metrics = F.when(F.col("b.metric_keys").isNotNull(),
                     F.map_from_arrays(F.col("b.metric_keys"), F.col("b.metric_values")))
    d = d.select("kafka_partition", "kafka_offset", ts.alias("ts"),
                 *[F.when(ok, F.coalesce(F.col(f"b.{c}"), unknown)).otherwise(unknown).alias(c)
                   for c in ("site_code", "asset_type", "asset_code")],
                 F.when(ok, F.col("b.source_topic")).alias("source_topic"),
                 (~ok).alias("parse_error"), metrics.alias("_m"))
    metric_cols = [F.try_element_at(F.col("_m"), F.lit(name)).try_cast(kind).alias(f"metric_{name}")
                   for name, kind in METRIC_CATALOG]
    return d.select("kafka_partition", "kafka_offset", "ts", utc_date("ts").alias("event_date"),
                    "site_code", "asset_type", "asset_code", "source_topic",
                    F.lit("telemetry").alias("pipeline"),
                    utc_text("ts", "yyyy-MM-dd HH:mm:ss").alias("processed_at"),
                    "parse_error", *metric_cols)


def index_bus_records(records: DataFrame) -> DataFrame:
    return telemetry_documents(one_per_offset(records))
