"""History jobs: hourly policy backtest and alert replay, with cross-check SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetsense.operators import replay as ops
from fleetsense.plans import defaults
from fleetsense.sources.tables import read_tables


def policy_backtest_hourly(spark: SparkSession, data_dir: str, first: str = defaults.FIRST_TICK,
                           last: str = defaults.LAST_TICK) -> DataFrame:
    """Assets each active policy would flag at every hour, ignoring suppression."""
    return ops.policy_backtest_hourly(*read_tables(spark, data_dir, "measurements", "assets", "maintenance_policies"),
                                      first, last)


def replay_alerts(spark: SparkSession, data_dir: str, first: str = defaults.FIRST_TICK,
                  last: str = defaults.LAST_TICK) -> DataFrame:
    """Alerts the hourly rule engine would have raised over the telemetry span."""
    return ops.replay_alerts(*read_tables(spark, data_dir, "measurements", "assets", "maintenance_policies", "alerts",
                                          "alert_changes"), first, last)


_TICK_OBS = """
ticks AS (SELECT unnest(generate_series(TIMESTAMPTZ '2026-03-02 01:00:00+00', TIMESTAMPTZ '2026-03-05 00:00:00+00',
                                        INTERVAL 1 HOUR)) AS t),
pairs AS (SELECT a.id AS asset_id, a.code AS asset_code, p.id AS policy_id, p.metric, p.rule_type, p.threshold,
                 p.condition, p.window_minutes, p.severity,
                 CASE WHEN p.window_minutes IS NULL OR p.window_minutes = 0 THEN 5 ELSE p.window_minutes END AS n
          FROM assets a JOIN maintenance_policies p ON a.type = p.asset_type WHERE p.active),
r AS (SELECT point_id, asset_code, metric, value, ts, received_at FROM measurements
      WHERE value IS NOT NULL AND isfinite(value)),
pt AS (SELECT * FROM pairs, ticks),
j AS (SELECT pt.asset_id, pt.policy_id, pt.t, pt.rule_type, pt.window_minutes, pt.n, r.value, r.ts, r.point_id
      FROM pt JOIN r ON r.asset_code = pt.asset_code AND r.metric = pt.metric AND r.ts <= pt.t {arrival}),
win AS (SELECT asset_id, policy_id, t, CAST(SUM(CAST(value AS DECIMAL(38,12))) AS DOUBLE) / COUNT(*) AS observed
        FROM j WHERE rule_type = 'threshold' AND window_minutes > 0 AND ts >= t - to_minutes(window_minutes)
        GROUP BY 1, 2, 3),
lat AS (SELECT asset_id, policy_id, t, arg_max(value, (ts, point_id)) AS observed FROM j
        WHERE rule_type = 'runtime' OR (rule_type = 'threshold' AND NOT coalesce(window_minutes > 0, false))
        GROUP BY 1, 2, 3),
rk AS (SELECT *, row_number() OVER (PARTITION BY asset_id, policy_id, t ORDER BY ts DESC, point_id DESC) AS rn
       FROM j WHERE rule_type = 'rate_of_change'),
roc AS (SELECT asset_id, policy_id, t, CASE WHEN count(*) >= 2 THEN max(value) END AS observed FROM rk
        WHERE rn <= n GROUP BY 1, 2, 3),
obs AS (SELECT * FROM win UNION ALL SELECT * FROM lat UNION ALL SELECT * FROM roc),
fire AS (SELECT o.asset_id, o.policy_id, o.t, o.observed, p.severity FROM obs o JOIN pairs p USING (asset_id, policy_id)
         WHERE coalesce(CASE p.condition WHEN '>' THEN o.observed > p.threshold WHEN '<' THEN o.observed < p.threshold
               WHEN '>=' THEN o.observed >= p.threshold WHEN '<=' THEN o.observed <= p.threshold
               WHEN '=' THEN o.observed = p.threshold ELSE false END, false))
"""

POLICY_BACKTEST_HOURLY_SQL = "WITH " + _TICK_OBS.format(arrival="") + """
SELECT p.id AS policy_id, k.t AS tick, count(f.asset_id) AS violating_assets
FROM maintenance_policies p CROSS JOIN ticks k LEFT JOIN fire f ON f.policy_id = p.id AND f.t = k.t
WHERE p.active GROUP BY 1, 2
"""

REPLAY_ALERTS_SQL = "WITH RECURSIVE " + _TICK_OBS.format(arrival="AND r.received_at <= pt.t") + """,
rel AS (SELECT al.asset_id, al.policy_id, c.changed_at FROM alert_changes c JOIN alerts al ON al.id = c.id
        WHERE c.status IN ('ack', 'closed')),
raised(asset_id, policy_id, t) AS (
  SELECT asset_id, policy_id, min(t) FROM fire GROUP BY 1, 2
  UNION ALL
  SELECT * FROM (
    SELECT x.asset_id, x.policy_id,
           (SELECT min(f.t) FROM fire f WHERE f.asset_id = x.asset_id AND f.policy_id = x.policy_id AND f.t > x.t
              AND EXISTS (SELECT 1 FROM rel WHERE rel.asset_id = x.asset_id AND rel.policy_id = x.policy_id
                          AND rel.changed_at > x.t AND rel.changed_at <= f.t)) AS t
    FROM raised x) WHERE t IS NOT NULL)
SELECT r.asset_id, r.policy_id, r.t AS triggered_at, f.severity, f.observed AS metric_value
FROM raised r JOIN fire f USING (asset_id, policy_id, t)
"""

CHECKED = {
    "policy_backtest_hourly": (policy_backtest_hourly, POLICY_BACKTEST_HOURLY_SQL),
    "replay_alerts": (replay_alerts, REPLAY_ALERTS_SQL),
}
