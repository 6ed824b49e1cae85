"""Declared schemas of every table the library reads, as Spark DDL.

Parquet, JSON and stream sources are always read with these schemas, never inferred, so a
new metric or a dirty file cannot change a job's column types.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

DDL = {
    # raw sensor messages as landed from the broker
    "device_messages": "seq BIGINT, topic STRING, payload BINARY, received_at TIMESTAMP",
    # enriched records on the message bus (Kafka-shaped)
    "bus_records": "kafka_partition INT, kafka_offset BIGINT, kafka_ts TIMESTAMP, value STRING",
    # stored telemetry points, one per asset, metric and event time
    "measurements": ("point_id BIGINT, asset_code STRING, site_code STRING, asset_type STRING, "
                     "metric STRING, value DOUBLE, ts TIMESTAMP, received_at TIMESTAMP"),
    "sites": "id BIGINT, code STRING, name STRING, address STRING, created_at TIMESTAMP",
    "assets": "id BIGINT, code STRING, type STRING, site_id BIGINT, status STRING, created_at TIMESTAMP",
    "maintenance_policies": ("id BIGINT, asset_type STRING, metric STRING, rule_type STRING, "
                             "threshold DOUBLE, condition STRING, window_minutes INT, severity STRING, "
                             "description STRING, active BOOLEAN, created_at TIMESTAMP"),
    "alerts": ("id BIGINT, asset_id BIGINT, policy_id BIGINT, triggered_at TIMESTAMP, severity STRING, "
               "status STRING, message STRING, metric_value DOUBLE, acknowledged_at TIMESTAMP, "
               "closed_at TIMESTAMP"),
    "work_orders": ("id BIGINT, alert_id BIGINT, created_at TIMESTAMP, closed_at TIMESTAMP, "
                    "status STRING, priority STRING, assigned_to STRING, notes STRING"),
    "alert_changes": "id BIGINT, changed_at TIMESTAMP, seq BIGINT, status STRING",
    "work_order_changes": ("id BIGINT, changed_at TIMESTAMP, seq BIGINT, status STRING, "
                           "assigned_to STRING, notes STRING"),
    "counter_resets": "asset_code STRING, metric STRING, reset_at TIMESTAMP",
}

# Columns of the entity tables in their declared order, used when writing snapshots.
ALERT_COLUMNS = ["id", "asset_id", "policy_id", "triggered_at", "severity", "status", "message",
                 "metric_value", "acknowledged_at", "closed_at"]
WORK_ORDER_COLUMNS = ["id", "alert_id", "created_at", "closed_at", "status", "priority",
                      "assigned_to", "notes"]
ASSET_COLUMNS = ["id", "code", "type", "site_id", "status", "created_at"]
SITE_COLUMNS = ["id", "code", "name", "address", "created_at"]

# Allowed values declared by the entity schema.
ASSET_TYPES = ["HVAC", "CHILLER", "ELEVATOR"]
ASSET_STATUSES = ["OK", "WARNING", "CRITICAL"]
RULE_TYPES = ["threshold", "runtime", "rate_of_change"]
CONDITIONS = [">", "<", ">=", "<=", "="]
SEVERITIES = ["LOW", "MEDIUM", "HIGH"]
ALERT_STATUSES = ["open", "ack", "closed"]
WORK_ORDER_STATUSES = ["open", "in_progress", "done", "cancelled"]

# Metric catalogue with the stored type of each typed telemetry column.
METRIC_CATALOG = [
    ("temp_out_air", "double"),
    ("temp_supply_air", "double"),
    ("power_kw", "double"),
    ("vibration_level", "double"),
    ("water_temp_in", "double"),
    ("water_temp_out", "double"),
    ("run_hours", "double"),
    ("motor_temp", "double"),
    ("door_cycles", "bigint"),
    ("speed", "double"),
]


def schema(name: str) -> StructType:
    return StructType.fromDDL(DDL[name])
