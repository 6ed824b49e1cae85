"""Lifecycle and integrity jobs over a folder of tables, with cross-check SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetsense.operators import integrity, lifecycle, maintenance_review
from fleetsense.plans import defaults
from fleetsense.sources.tables import read_table, read_tables

# Consecutive identical readings that make a series look stuck.
FLATLINE_READINGS = 8

# Deletion request of the standard cascade report: two sites and one policy.
CASCADE_SITE_IDS = [2, 3]
CASCADE_POLICY_IDS = [3]


def apply_alert_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts after applying the whole change log."""
    return lifecycle.apply_alert_changes(*read_tables(spark, data_dir, "alerts", "alert_changes"))[0]


def apply_work_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Work orders after applying the whole partial-update log."""
    return lifecycle.apply_work_order_changes(*read_tables(spark, data_dir, "work_orders", "work_order_changes"))[0]


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row breaking a declared rule of the entity tables."""
    return integrity.check_constraints(*read_tables(spark, data_dir, "sites", "assets", "maintenance_policies",
                                                    "alerts", "work_orders"))


def cascade_delete(spark: SparkSession, data_dir: str, site_ids: list[int] = CASCADE_SITE_IDS,
                   policy_ids: list[int] = CASCADE_POLICY_IDS) -> DataFrame:
    """Rows affected by deleting sites and a policy with the declared cascades."""
    t = read_tables(spark, data_dir, "sites", "assets", "alerts", "work_orders", "maintenance_policies")
    return integrity.cascade_delete(*t, site_ids, policy_ids)["affected"]


def duplicate_open_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Asset-policy pairs with more than one open alert."""
    return integrity.duplicate_open_alerts(read_table(spark, data_dir, "alerts"))


def work_order_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts and work orders that break the one-order-per-HIGH/MEDIUM-alert rule."""
    return integrity.work_order_consistency(*read_tables(spark, data_dir, "alerts", "work_orders"))


def work_order_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders opened and closed per day and priority, with mean hours to close."""
    return maintenance_review.work_order_throughput(read_table(spark, data_dir, "work_orders"))


def site_power_baseline_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly site power against the same hour on the site's earlier days."""
    return maintenance_review.site_power_baseline_deviation(read_table(spark, data_dir, "measurements"))


def policy_threshold_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """False-alarm share of each policy's closed-out alerts by threshold-margin band."""
    return maintenance_review.policy_threshold_review(*read_tables(spark, data_dir, "alerts", "work_orders",
                                                                   "maintenance_policies"))


def sensor_flatline_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series stuck on one exact value for eight or more readings in a row (values carry two
    decimals, so such a run is very unlikely from a live sensor)."""
    return maintenance_review.sensor_flatlines(read_table(spark, data_dir, "measurements"), FLATLINE_READINGS)


def open_alert_ageing(spark: SparkSession, data_dir: str, as_of: str = defaults.AS_OF) -> DataFrame:
    """Open alerts by site, severity and age band."""
    return maintenance_review.open_alert_ageing(*read_tables(spark, data_dir, "alerts", "assets"), as_of)


def asset_downtime(spark: SparkSession, data_dir: str, start: str = defaults.TELEMETRY_START,
                   end: str = defaults.AS_OF) -> DataFrame:
    """Hours of the telemetry span each registered asset stayed silent, and its longest silence."""
    return maintenance_review.asset_downtime(*read_tables(spark, data_dir, "assets", "measurements"), start, end)


def repeat_alert_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Asset-policy pairs raised again within a day of an acknowledgement."""
    return maintenance_review.repeat_alert_pairs(read_table(spark, data_dir, "alerts"), 24)


APPLY_ALERT_CHANGES_SQL = """
WITH c AS (SELECT DISTINCT ON (seq) * FROM alert_changes ORDER BY seq),
v AS (SELECT * FROM c WHERE id IN (SELECT id FROM alerts)
      AND (status IS NULL OR status IN ('open', 'ack', 'closed'))),
agg AS (SELECT id, arg_max(status, (changed_at, seq)) FILTER (WHERE status IS NOT NULL) AS s,
               max(changed_at) FILTER (WHERE status = 'ack') AS ack,
               max(changed_at) FILTER (WHERE status = 'closed') AS cl
        FROM v GROUP BY id)
SELECT a.id, a.asset_id, a.policy_id, a.triggered_at, a.severity, coalesce(g.s, a.status) AS status, a.message,
       a.metric_value, coalesce(g.ack, a.acknowledged_at) AS acknowledged_at, coalesce(g.cl, a.closed_at) AS closed_at
FROM alerts a LEFT JOIN agg g USING (id)
"""

APPLY_WORK_ORDER_CHANGES_SQL = """
WITH c AS (SELECT DISTINCT ON (seq) * FROM work_order_changes ORDER BY seq),
v AS (SELECT * FROM c WHERE id IN (SELECT id FROM work_orders)
      AND (status IS NULL OR status IN ('open', 'in_progress', 'done', 'cancelled'))),
agg AS (SELECT id, arg_max(status, (changed_at, seq)) FILTER (WHERE status IS NOT NULL) AS s,
               arg_max(assigned_to, (changed_at, seq)) FILTER (WHERE assigned_to IS NOT NULL) AS who,
               arg_max(notes, (changed_at, seq)) FILTER (WHERE notes IS NOT NULL) AS n,
               max(changed_at) FILTER (WHERE status = 'done') AS cl
        FROM v GROUP BY id)
SELECT w.id, w.alert_id, w.created_at, coalesce(g.cl, w.closed_at) AS closed_at, coalesce(g.s, w.status) AS status,
       w.priority, coalesce(g.who, w.assigned_to) AS assigned_to, coalesce(g.n, w.notes) AS notes
FROM work_orders w LEFT JOIN agg g USING (id)
"""

_NN = [("sites", c) for c in ("code", "name")] + [("assets", c) for c in ("code", "type")] + [
    ("maintenance_policies", c) for c in ("asset_type", "metric", "rule_type", "threshold", "condition", "severity",
                                          "description")] + [("alerts", c) for c in ("severity", "message")]
_LEN = [("sites", "code", 20), ("sites", "name", 100), ("assets", "code", 50), ("maintenance_policies", "asset_type", 20),
        ("maintenance_policies", "metric", 50), ("work_orders", "assigned_to", 100)]
_ENUM = [("assets", "type", "'HVAC','CHILLER','ELEVATOR'"), ("assets", "status", "'OK','WARNING','CRITICAL'"),
         ("maintenance_policies", "rule_type", "'threshold','runtime','rate_of_change'"),
         ("maintenance_policies", "condition", "'>','<','>=','<=','='"),
         ("maintenance_policies", "severity", "'LOW','MEDIUM','HIGH'"), ("alerts", "severity", "'LOW','MEDIUM','HIGH'"),
         ("alerts", "status", "'open','ack','closed'"), ("work_orders", "priority", "'LOW','MEDIUM','HIGH'"),
         ("work_orders", "status", "'open','in_progress','done','cancelled'")]
_UNIQ = [("sites", "code"), ("assets", "code")] + [(t, "id") for t in ("sites", "assets", "maintenance_policies",
                                                                       "alerts", "work_orders")]
_FK = [("assets", "site_id", "sites"), ("alerts", "asset_id", "assets"), ("alerts", "policy_id", "maintenance_policies"),
       ("work_orders", "alert_id", "alerts")]

CHECK_CONSTRAINTS_SQL = "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(
    [f"SELECT '{t}' AS table_name, id AS row_id, 'not_null' AS rule, '{c}' AS column_name FROM {t} WHERE {c} IS NULL"
     for t, c in _NN]
    + [f"SELECT '{t}', id, 'length', '{c}' FROM {t} WHERE length({c}) > {n}" for t, c, n in _LEN]
    + [f"SELECT '{t}', id, 'enum', '{c}' FROM {t} WHERE {c} IS NOT NULL AND {c} NOT IN ({v})" for t, c, v in _ENUM]
    + [f"SELECT '{t}', id, 'unique', '{c}' FROM {t} WHERE {c} IN (SELECT {c} FROM {t} WHERE {c} IS NOT NULL "
       f"GROUP BY {c} HAVING count(*) > 1)" for t, c in _UNIQ]
    + [f"SELECT '{t}', id, 'foreign_key', '{c}' FROM {t} WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT id FROM {p})"
       for t, c, p in _FK]) + "\n)"

CASCADE_DELETE_SQL = """
WITH s AS (SELECT id FROM sites WHERE id IN (2, 3)),
a AS (SELECT id FROM assets WHERE site_id IN (SELECT id FROM s)),
al AS (SELECT id FROM alerts WHERE asset_id IN (SELECT id FROM a)),
w AS (SELECT id FROM work_orders WHERE alert_id IN (SELECT id FROM al))
SELECT DISTINCT * FROM (
  SELECT 'sites' AS table_name, id AS row_id, 'deleted' AS action FROM s
  UNION ALL SELECT 'assets', id, 'deleted' FROM a
  UNION ALL SELECT 'alerts', id, 'deleted' FROM al
  UNION ALL SELECT 'work_orders', id, 'deleted' FROM w
  UNION ALL SELECT 'maintenance_policies', id, 'deleted' FROM maintenance_policies WHERE id = 3
  UNION ALL SELECT 'alerts', id, 'policy_nulled' FROM alerts WHERE policy_id = 3 AND id NOT IN (SELECT id FROM al))
"""

DUPLICATE_OPEN_ALERTS_SQL = """
SELECT asset_id, policy_id, count(*) AS open_alerts, min(triggered_at) AS first_triggered_at,
       max(triggered_at) AS last_triggered_at, arg_min(id, (triggered_at, id)) AS keep_id
FROM alerts WHERE status = 'open' AND policy_id IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1
"""

WORK_ORDER_CONSISTENCY_SQL = """
WITH w AS (SELECT alert_id, count(*) AS orders FROM work_orders GROUP BY 1)
SELECT 'missing_order' AS finding, a.id AS alert_id, CAST(0 AS BIGINT) AS orders FROM alerts a
  WHERE a.severity IN ('HIGH', 'MEDIUM') AND a.id NOT IN (SELECT alert_id FROM w)
UNION ALL SELECT 'extra_orders', a.id, w.orders FROM alerts a JOIN w ON w.alert_id = a.id WHERE w.orders >= 2
UNION ALL SELECT 'low_alert_order', a.id, w.orders FROM alerts a JOIN w ON w.alert_id = a.id WHERE a.severity = 'LOW'
UNION ALL SELECT 'orphan_order', w.alert_id, w.orders FROM w WHERE w.alert_id NOT IN (SELECT id FROM alerts)
"""

WORK_ORDER_THROUGHPUT_SQL = """
WITH o AS (SELECT CAST(created_at AS DATE) AS day, priority, count(*) AS opened FROM work_orders GROUP BY 1, 2),
c AS (SELECT CAST(closed_at AS DATE) AS day, priority, count(*) AS closed,
             avg((epoch_us(closed_at) - epoch_us(created_at)) / 1e6 / 3600.0) AS avg_hours_to_close
      FROM work_orders WHERE closed_at IS NOT NULL GROUP BY 1, 2)
SELECT coalesce(o.day, c.day) AS day, coalesce(o.priority, c.priority) AS priority, coalesce(o.opened, 0) AS opened,
       coalesce(c.closed, 0) AS closed, c.avg_hours_to_close
FROM o FULL JOIN c ON o.day = c.day AND o.priority IS NOT DISTINCT FROM c.priority
"""

SITE_POWER_BASELINE_DEVIATION_SQL = """
WITH a AS (SELECT site_code, asset_code, date_trunc('hour', ts) AS bucket_start, avg(value) AS kw FROM measurements
           WHERE metric = 'power_kw' AND value IS NOT NULL AND isfinite(value) GROUP BY 1, 2, 3),
s AS (SELECT site_code, bucket_start, sum(kw) AS total_power_kw FROM a GROUP BY 1, 2),
b AS (SELECT *, avg(total_power_kw) OVER (PARTITION BY site_code, hour(bucket_start) ORDER BY bucket_start
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS baseline_kw FROM s)
SELECT site_code, bucket_start, total_power_kw, baseline_kw,
       CASE WHEN baseline_kw <> 0 THEN (total_power_kw - baseline_kw) / baseline_kw END AS relative_deviation
FROM b
"""

POLICY_THRESHOLD_REVIEW_SQL = """
WITH o AS (SELECT alert_id, max(CASE WHEN status = 'cancelled' THEN 1 ELSE 0 END) AS false_alarm FROM work_orders
           WHERE status IN ('done', 'cancelled') GROUP BY 1),
x AS (SELECT a.policy_id, abs(a.metric_value - p.threshold) / greatest(abs(p.threshold), 1e-9) AS margin, o.false_alarm
      FROM alerts a JOIN maintenance_policies p ON p.id = a.policy_id JOIN o ON o.alert_id = a.id
      WHERE a.metric_value IS NOT NULL)
SELECT policy_id, CASE WHEN margin < 0.02 THEN 'under_2pct' WHEN margin < 0.10 THEN '2_to_10pct' ELSE 'over_10pct' END
         AS margin_band, count(*) AS reviewed, CAST(sum(false_alarm) AS BIGINT) AS false_alarms,
       sum(false_alarm) / count(*) AS false_alarm_share
FROM x GROUP BY 1, 2
"""

SENSOR_FLATLINE_DETECTION_SQL = """
WITH r AS (SELECT asset_code, metric, ts, point_id, value FROM measurements WHERE value IS NOT NULL AND isfinite(value)),
l AS (SELECT *, lag(value) OVER (PARTITION BY asset_code, metric ORDER BY ts, point_id) AS pv FROM r),
s AS (SELECT *, sum(CASE WHEN pv IS NULL OR value <> pv THEN 1 ELSE 0 END)
                 OVER (PARTITION BY asset_code, metric ORDER BY ts, point_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                 AS run FROM l)
SELECT asset_code, metric, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS readings, min(value) AS value
FROM s GROUP BY asset_code, metric, run HAVING count(*) >= 8
"""

OPEN_ALERT_AGEING_SQL = """
WITH o AS (SELECT al.*, a.site_id,
                  (epoch_us(TIMESTAMPTZ '2026-03-05 00:00:00+00') - epoch_us(al.triggered_at)) / 3600000000.0 AS age
           FROM alerts al LEFT JOIN assets a ON a.id = al.asset_id
           WHERE al.status = 'open' AND al.triggered_at <= TIMESTAMPTZ '2026-03-05 00:00:00+00')
SELECT site_id, severity, CASE WHEN age < 1 THEN 'under_1h' WHEN age < 24 THEN '1h_to_1d' WHEN age < 168 THEN '1d_to_7d'
       ELSE 'over_7d' END AS age_band, count(*) AS open_alerts, min(triggered_at) AS oldest_triggered_at
FROM o GROUP BY 1, 2, 3
"""

ASSET_DOWNTIME_SQL = """
WITH hours AS (SELECT unnest(generate_series(TIMESTAMPTZ '2026-03-02 00:00:00+00', TIMESTAMPTZ '2026-03-04 23:00:00+00',
                                             INTERVAL 1 HOUR)) AS hour),
heard AS (SELECT DISTINCT asset_code, date_trunc('hour', ts) AS hour FROM measurements
          WHERE value IS NOT NULL AND ts >= TIMESTAMPTZ '2026-03-02 00:00:00+00' AND ts < TIMESTAMPTZ '2026-03-05 00:00:00+00'),
g AS (SELECT a.id, a.code, h.hour, hd.asset_code IS NULL AS silent
      FROM assets a CROSS JOIN hours h LEFT JOIN heard hd ON hd.asset_code = a.code AND hd.hour = h.hour),
r AS (SELECT *, sum(CASE WHEN silent THEN 0 ELSE 1 END) OVER (PARTITION BY id ORDER BY hour
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM g),
l AS (SELECT id, max(n) AS longest FROM (SELECT id, run, count(*) AS n FROM r WHERE silent GROUP BY 1, 2) GROUP BY 1)
SELECT g.id, g.code, count(*) FILTER (WHERE g.silent) AS silent_hours, coalesce(l.longest, 0) AS longest_silent_hours
FROM g LEFT JOIN l USING (id) GROUP BY g.id, g.code, l.longest
"""

REPEAT_ALERT_PAIRS_SQL = """
WITH l AS (SELECT asset_id, policy_id, triggered_at,
                  lag(acknowledged_at) OVER (PARTITION BY asset_id, policy_id ORDER BY triggered_at, id) AS pa
           FROM alerts WHERE policy_id IS NOT NULL)
SELECT asset_id, policy_id, count(*) AS alerts,
       count(*) FILTER (WHERE pa IS NOT NULL AND triggered_at >= pa
                        AND (epoch_us(triggered_at) - epoch_us(pa)) / 1e6 <= 86400) AS raised_again_after_ack
FROM l GROUP BY 1, 2
HAVING count(*) FILTER (WHERE pa IS NOT NULL AND triggered_at >= pa AND (epoch_us(triggered_at) - epoch_us(pa)) / 1e6 <= 86400) > 0
"""

CHECKED = {
    "apply_alert_changes": (apply_alert_changes, APPLY_ALERT_CHANGES_SQL),
    "apply_work_order_changes": (apply_work_order_changes, APPLY_WORK_ORDER_CHANGES_SQL),
    "check_constraints": (check_constraints, CHECK_CONSTRAINTS_SQL),
    "cascade_delete": (cascade_delete, CASCADE_DELETE_SQL),
    "duplicate_open_alerts": (duplicate_open_alerts, DUPLICATE_OPEN_ALERTS_SQL),
    "work_order_consistency": (work_order_consistency, WORK_ORDER_CONSISTENCY_SQL),
    "work_order_throughput": (work_order_throughput, WORK_ORDER_THROUGHPUT_SQL),
    "site_power_baseline_deviation": (site_power_baseline_deviation, SITE_POWER_BASELINE_DEVIATION_SQL),
    "policy_threshold_review": (policy_threshold_review, POLICY_THRESHOLD_REVIEW_SQL),
    "sensor_flatline_detection": (sensor_flatline_detection, SENSOR_FLATLINE_DETECTION_SQL),
    "open_alert_ageing": (open_alert_ageing, OPEN_ALERT_AGEING_SQL),
    "asset_downtime": (asset_downtime, ASSET_DOWNTIME_SQL),
    "repeat_alert_pairs": (repeat_alert_pairs, REPEAT_ALERT_PAIRS_SQL),
}
