"""Ingest jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetsense.operators import ingest as ops
from fleetsense.sources.tables import read_table, read_tables


def _raw(spark, data_dir):
    return read_table(spark, data_dir, "device_messages")


def bridge_device_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted raw messages as identified bus records with their metrics."""
    return ops.bridge_device_messages(_raw(spark, data_dir))[0]


def device_message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refused raw messages with the first reason they fail."""
    return ops.bridge_device_messages(_raw(spark, data_dir))[1]


def ingest_device_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw messages as long-form readings, one per message and numeric metric."""
    return ops.ingest_device_messages(_raw(spark, data_dir))[0]


def dedupe_device_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw messages without repeats and redeliveries."""
    return ops.dedupe_device_messages(_raw(spark, data_dir))


def ingest_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily ingest health counters."""
    return ops.ingest_daily_counts(_raw(spark, data_dir))


def ingest_api_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Self-describing payloads validated and resolved to ids, with points inserted."""
    return ops.ingest_api_payloads(*read_tables(spark, data_dir, "device_messages", "sites", "assets"))


def index_bus_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bus records stored as typed telemetry documents."""
    return ops.index_bus_records(read_table(spark, data_dir, "bus_records"))


DEDUPE_DEVICE_MESSAGES_SQL = """
SELECT seq, topic, payload, received_at FROM device_messages
QUALIFY row_number() OVER (PARTITION BY topic, payload ORDER BY received_at, seq) = 1
"""
