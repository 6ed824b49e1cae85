"""Jobs about how faults follow one another on an asset, with cross-check SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetsense.operators import alert_audit, asset_history, equipment_usage, past_repairs
from fleetsense.plans import defaults
from fleetsense.sources.tables import read_table, read_tables


def asset_health_timeline(spark: SparkSession, data_dir: str, as_of: str = defaults.AS_OF) -> DataFrame:
    """Periods each asset spent in critical or warning health because of unresolved alerts."""
    return asset_history.asset_health_timeline(*read_tables(spark, data_dir, "alerts", "assets"), as_of)


def alert_precursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Policies whose alerts tend to come within a day before another policy's on the same asset."""
    return asset_history.alert_precursors(read_table(spark, data_dir, "alerts"))


def maintenance_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each asset's readings in the day before and after every done work order, policy by policy."""
    return asset_history.maintenance_effect(*read_tables(spark, data_dir, "work_orders", "alerts", "assets", "maintenance_policies",
                                                         "measurements"))


def reliability_report(spark: SparkSession, data_dir: str, start: str = defaults.RELIABILITY_START, end: str = defaults.AS_OF) -> DataFrame:
    """Failures, availability and mean times between failures and to repair, per site and equipment type."""
    return asset_history.reliability_report(*read_tables(spark, data_dir, "alerts", "assets"), start, end)


def alert_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts of a site that follow closely on one another, as one incident."""
    return asset_history.alert_incidents(*read_tables(spark, data_dir, "alerts", "assets"))


def daily_counter_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running hours and door cycles of each asset per day, across resets and gaps."""
    return equipment_usage.daily_counter_usage(read_table(spark, data_dir, "measurements"))


def peer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each asset against the hourly median of all equipment of its type."""
    return equipment_usage.peer_comparison(*read_tables(spark, data_dir, "measurements", "assets"))


def similar_past_repairs(spark: SparkSession, data_dir: str, as_of: str = defaults.AS_OF) -> DataFrame:
    """How the three most similar faults of each active work order were repaired."""
    return past_repairs.similar_past_repairs(*read_tables(spark, data_dir, "work_orders", "alerts"), as_of)


def alert_evidence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the readings of its moment support each stored alert, late arrivals included."""
    return alert_audit.alert_evidence_audit(*read_tables(spark, data_dir, "alerts", "assets", "maintenance_policies", "measurements"))


ASSET_HEALTH_TIMELINE_SQL = """
WITH e AS (SELECT asset_id, severity, triggered_at AS a,
                  least(CASE status WHEN 'closed' THEN closed_at ELSE TIMESTAMPTZ '2026-03-05 00:00:00+00' END,
                        TIMESTAMPTZ '2026-03-05 00:00:00+00') AS b
           FROM alerts WHERE severity IN ('HIGH', 'MEDIUM') AND status IN ('open', 'ack', 'closed')
             AND NOT (status = 'closed' AND closed_at IS NULL)),
w AS (SELECT * FROM e WHERE b > a),
cuts AS (SELECT asset_id, a AS t FROM w UNION SELECT asset_id, b FROM w),
slices AS (SELECT asset_id, t, lead(t) OVER (PARTITION BY asset_id ORDER BY t) AS u FROM cuts),
state AS (SELECT s.asset_id, s.t, s.u, CASE WHEN bool_or(w.severity = 'HIGH') THEN 'CRITICAL' ELSE 'WARNING' END AS health
          FROM slices s JOIN w ON w.asset_id = s.asset_id AND w.a <= s.t AND w.b >= s.u GROUP BY 1, 2, 3),
starts AS (SELECT *, CASE WHEN lag(u) OVER o = t AND lag(health) OVER o = health THEN 0 ELSE 1 END AS fresh
           FROM state WINDOW o AS (PARTITION BY asset_id ORDER BY t)),
runs AS (SELECT *, sum(fresh) OVER (PARTITION BY asset_id ORDER BY t) AS run FROM starts)
SELECT r.asset_id, a.code, min(r.t) AS start_ts, max(r.u) AS end_ts, r.health
FROM runs r JOIN assets a ON a.id = r.asset_id GROUP BY r.asset_id, a.code, r.run, r.health
"""

ALERT_PRECURSORS_SQL = """
WITH a AS (SELECT id, asset_id, policy_id, triggered_at AS t FROM alerts WHERE policy_id IS NOT NULL),
near AS (SELECT a.id, a.policy_id, b.policy_id AS next_policy_id, bool_or(b.t > a.t) AS followed, bool_or(b.t < a.t) AS preceded
         FROM a JOIN a b ON a.asset_id = b.asset_id AND a.policy_id <> b.policy_id
          AND b.t BETWEEN a.t - INTERVAL 24 HOUR AND a.t + INTERVAL 24 HOUR GROUP BY 1, 2, 3),
n AS (SELECT policy_id, count(*) AS alerts FROM a GROUP BY 1),
f AS (SELECT policy_id, next_policy_id, count(*) FILTER (WHERE followed) AS followed, count(*) FILTER (WHERE preceded) AS preceded
      FROM near GROUP BY 1, 2)
SELECT policy_id, next_policy_id, alerts, followed, preceded, followed / alerts AS followed_share
FROM f JOIN n USING (policy_id) WHERE followed > 0
"""

MAINTENANCE_EFFECT_SQL = """
WITH w AS (SELECT w.id AS work_order_id, p.id AS policy_id, s.id AS asset_id, p.metric, s.code, p.threshold AS th, p.condition AS c,
                  coalesce(a.policy_id = p.id, false) AS raised_it, w.created_at, w.closed_at
           FROM work_orders w JOIN alerts a ON a.id = w.alert_id JOIN assets s ON s.id = a.asset_id
           JOIN maintenance_policies p ON p.asset_type = s.type AND p.active
           WHERE w.status = 'done' AND w.closed_at IS NOT NULL),
r AS (SELECT w.*, m.value,
             m.ts < w.created_at AND m.ts >= w.created_at - INTERVAL 24 HOUR AS b,
             m.ts > w.closed_at AND m.ts <= w.closed_at + INTERVAL 24 HOUR AS f,
             CASE c WHEN '>' THEN m.value > th WHEN '<' THEN m.value < th WHEN '>=' THEN m.value >= th WHEN '<=' THEN m.value <= th
                    WHEN '=' THEN m.value = th ELSE false END AS breach
      FROM w LEFT JOIN (SELECT * FROM measurements WHERE value IS NOT NULL AND isfinite(value)) m
        ON m.asset_code = w.code AND m.metric = w.metric),
g AS (SELECT work_order_id, policy_id, asset_id, metric, raised_it,
             count(*) FILTER (WHERE b) AS readings_before, count(*) FILTER (WHERE f) AS readings_after,
             avg(value) FILTER (WHERE b) AS mean_before, avg(value) FILTER (WHERE f) AS mean_after,
             count(*) FILTER (WHERE b AND breach) AS breaches_before, count(*) FILTER (WHERE f AND breach) AS breaches_after
      FROM r GROUP BY ALL)
SELECT *, CASE WHEN breaches_before > 0 AND readings_after > 0 THEN breaches_after = 0 END AS restored FROM g
"""

RELIABILITY_REPORT_SQL = """
WITH t AS (""" + ASSET_HEALTH_TIMELINE_SQL + """),
f AS (SELECT asset_id, start_ts >= TIMESTAMPTZ '2026-02-03 00:00:00+00' AS counted, end_ts < TIMESTAMPTZ '2026-03-05 00:00:00+00' AS done,
             (epoch_us(end_ts) - epoch_us(start_ts)) / 3.6e9 AS h,
             greatest(0, epoch_us(end_ts) - epoch_us(greatest(start_ts, TIMESTAMPTZ '2026-02-03 00:00:00+00'))) / 3.6e9 AS down
      FROM t WHERE health = 'CRITICAL'),
g AS (SELECT a.site_id, a.type, count(DISTINCT a.id) AS assets, count(*) FILTER (WHERE f.counted) AS failures,
             coalesce(sum(f.down), 0) AS down_hours, avg(f.h) FILTER (WHERE f.counted AND f.done) AS mttr_hours
      FROM assets a LEFT JOIN f ON f.asset_id = a.id GROUP BY 1, 2)
SELECT site_id, type, assets, failures, down_hours, 1 - down_hours / (assets * 720) AS availability,
       CASE WHEN failures > 0 THEN (assets * 720 - down_hours) / failures END AS mtbf_hours, mttr_hours
FROM g
"""

ALERT_INCIDENTS_SQL = """
WITH a AS (SELECT l.*, s.site_id FROM alerts l JOIN assets s ON s.id = l.asset_id WHERE s.site_id IS NOT NULL),
m AS (SELECT *, CASE WHEN triggered_at - lag(triggered_at) OVER o <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS fresh
      FROM a WINDOW o AS (PARTITION BY site_id ORDER BY triggered_at, id)),
r AS (SELECT *, sum(fresh) OVER (PARTITION BY site_id ORDER BY triggered_at, id) AS run FROM m)
SELECT site_id, min(triggered_at) AS start_ts, max(triggered_at) AS end_ts, count(*) AS alerts, count(DISTINCT asset_id) AS assets,
       count(*) FILTER (WHERE status IN ('open', 'ack')) AS unresolved,
       CASE max(CASE severity WHEN 'HIGH' THEN 3 WHEN 'MEDIUM' THEN 2 WHEN 'LOW' THEN 1 END)
            WHEN 3 THEN 'HIGH' WHEN 2 THEN 'MEDIUM' WHEN 1 THEN 'LOW' END AS severity,
       arg_min(id, (triggered_at, id)) AS first_alert_id
FROM r GROUP BY site_id, run
"""

DAILY_COUNTER_USAGE_SQL = """
WITH r AS (SELECT DISTINCT ON (asset_code, metric, ts) asset_code, metric, ts, value FROM measurements
           WHERE metric IN ('run_hours', 'door_cycles') AND value IS NOT NULL AND isfinite(value)
           ORDER BY asset_code, metric, ts, point_id),
i AS (SELECT asset_code, metric, lag(epoch_us(ts)) OVER o AS a, epoch_us(ts) AS b, lag(value) OVER o AS v, value AS w
      FROM r WINDOW o AS (PARTITION BY asset_code, metric ORDER BY ts)),
d AS (SELECT *, w < v / 2 AS reset, unnest(generate_series(a // 86400000000, (b - 1) // 86400000000)) AS n FROM i WHERE a IS NOT NULL),
p AS (SELECT *, least(b, (n + 1) * 86400000000) - greatest(a, n * 86400000000) AS part FROM d)
SELECT asset_code, metric, DATE '1970-01-01' + CAST(n AS INT) AS day,
       sum(CASE WHEN reset THEN w ELSE w - v END * (part / (b - a))) AS used, sum(part) / 3.6e9 AS covered_hours,
       count(*) FILTER (WHERE reset AND n = (b - 1) // 86400000000) AS resets
FROM p GROUP BY 1, 2, 3
"""

PEER_COMPARISON_SQL = """
WITH h AS (SELECT a.id AS asset_id, a.type, m.metric, epoch_us(m.ts) // 3600000000 AS hour,
                  CAST(sum(CAST(m.value AS DECIMAL(38, 12))) AS DOUBLE) / count(*) AS v
           FROM measurements m JOIN assets a ON a.code = m.asset_code
           WHERE m.value IS NOT NULL AND isfinite(m.value) AND m.metric NOT IN ('run_hours', 'door_cycles') GROUP BY ALL),
p AS (SELECT type, metric, hour, median(v) AS mid FROM h GROUP BY ALL)
SELECT asset_id, metric, count(*) AS hours, avg(v - mid) AS mean_difference, count(*) FILTER (WHERE v - mid > 0.000001) AS hours_above,
       count(*) FILTER (WHERE v - mid < -0.000001) AS hours_below
FROM h JOIN p USING (type, metric, hour) GROUP BY 1, 2
"""

SIMILAR_PAST_REPAIRS_SQL = """
WITH w AS (SELECT w.*, a.policy_id, a.asset_id, a.metric_value AS v FROM work_orders w JOIN alerts a ON a.id = w.alert_id
           WHERE a.policy_id IS NOT NULL AND a.metric_value IS NOT NULL AND isfinite(a.metric_value)),
r AS (SELECT o.id, d.id AS repair_id, o.asset_id = d.asset_id AS same_asset,
             (epoch_us(d.closed_at) - epoch_us(d.created_at)) / 3.6e9 AS repair_hours, d.assigned_to, d.notes,
             row_number() OVER (PARTITION BY o.id ORDER BY o.asset_id = d.asset_id DESC, abs(o.v - d.v), d.closed_at DESC, d.id DESC) AS rank
      FROM w o JOIN w d USING (policy_id)
      WHERE o.status IN ('open', 'in_progress') AND d.status = 'done' AND d.closed_at <= TIMESTAMPTZ '2026-03-05 00:00:00+00')
SELECT id, rank, repair_id, same_asset, repair_hours, assigned_to, notes FROM r WHERE rank <= 3
"""

ALERT_EVIDENCE_AUDIT_SQL = """
WITH q AS (SELECT l.id AS alert_id, l.asset_id, l.policy_id, l.metric_value, l.triggered_at AS t, a.code, p.metric, p.rule_type, p.threshold AS th,
                  p.condition AS c, p.rule_type = 'threshold' AND coalesce(p.window_minutes, 0) > 0 AS windowed, p.window_minutes AS w,
                  CASE WHEN p.rule_type = 'rate_of_change' THEN CASE WHEN coalesce(p.window_minutes, 0) = 0 THEN 5 ELSE p.window_minutes END
                       WHEN p.rule_type IN ('threshold', 'runtime') THEN 1 ELSE 0 END AS n
           FROM alerts l JOIN assets a ON a.id = l.asset_id JOIN maintenance_policies p ON p.id = l.policy_id),
r AS (SELECT q.*, m.value, m.received_at <= q.t AS seen, m.ts,
             row_number() OVER (PARTITION BY alert_id ORDER BY m.ts DESC, point_id DESC) AS k,
             row_number() OVER (PARTITION BY alert_id, m.received_at <= q.t ORDER BY m.ts DESC, point_id DESC) AS ks
      FROM q LEFT JOIN (SELECT * FROM measurements WHERE value IS NOT NULL AND isfinite(value)) m
        ON m.asset_code = q.code AND m.metric = q.metric AND m.ts <= q.t
       AND (NOT q.windowed OR m.ts >= q.t - to_minutes(greatest(q.w, 0)))),
o AS (SELECT alert_id, asset_id, policy_id, metric_value, th, c,
             CASE WHEN windowed THEN avg(value) FILTER (WHERE seen)
                  WHEN rule_type <> 'rate_of_change' OR count(*) FILTER (WHERE seen AND ks <= n) >= 2 THEN max(value) FILTER (WHERE seen AND ks <= n)
             END AS observed_then,
             CASE WHEN windowed THEN avg(value)
                  WHEN rule_type <> 'rate_of_change' OR count(value) FILTER (WHERE k <= n) >= 2 THEN max(value) FILTER (WHERE k <= n) END AS observed_all
      FROM r GROUP BY alert_id, asset_id, policy_id, metric_value, th, c, windowed, rule_type, n),
b AS (SELECT *, CASE c WHEN '>' THEN observed_all > th WHEN '<' THEN observed_all < th WHEN '>=' THEN observed_all >= th
                       WHEN '<=' THEN observed_all <= th WHEN '=' THEN observed_all = th END AS all_breach,
             CASE c WHEN '>' THEN observed_then > th WHEN '<' THEN observed_then < th WHEN '>=' THEN observed_then >= th
                    WHEN '<=' THEN observed_then <= th WHEN '=' THEN observed_then = th END AS then_breach FROM o)
SELECT alert_id, asset_id, policy_id, metric_value, observed_then, observed_all,
       CASE WHEN observed_all IS NULL THEN 'no_data' WHEN all_breach THEN 'confirmed' WHEN then_breach THEN 'late_data' ELSE 'unsupported' END AS verdict
FROM b
"""

CHECKED = {
    "asset_health_timeline": (asset_health_timeline, ASSET_HEALTH_TIMELINE_SQL),
    "alert_precursors": (alert_precursors, ALERT_PRECURSORS_SQL),
    "maintenance_effect": (maintenance_effect, MAINTENANCE_EFFECT_SQL),
    "reliability_report": (reliability_report, RELIABILITY_REPORT_SQL),
    "alert_incidents": (alert_incidents, ALERT_INCIDENTS_SQL),
    "daily_counter_usage": (daily_counter_usage, DAILY_COUNTER_USAGE_SQL),
    "peer_comparison": (peer_comparison, PEER_COMPARISON_SQL),
    "similar_past_repairs": (similar_past_repairs, SIMILAR_PAST_REPAIRS_SQL),
    "alert_evidence_audit": (alert_evidence_audit, ALERT_EVIDENCE_AUDIT_SQL),
}
