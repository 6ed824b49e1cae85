"""Rule-engine jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetsense.operators import rules
from fleetsense.plans import defaults
from fleetsense.sources.tables import read_tables


def policy_observations(spark: SparkSession, data_dir: str, as_of: str = defaults.AS_OF) -> DataFrame:
    """Value each asset-policy pair observes at ``as_of`` and whether it breaches."""
    m, a, p = read_tables(spark, data_dir, "measurements", "assets", "maintenance_policies")
    return rules.observe_policies(m, a, p, as_of).select("asset_id", "policy_id", "rule_type", "observed", "fires")


def evaluate_policies(spark: SparkSession, data_dir: str, as_of: str = defaults.AS_OF) -> DataFrame:
    """New open alerts of one rule-engine cycle at ``as_of``."""
    m, a, p, al = read_tables(spark, data_dir, "measurements", "assets", "maintenance_policies", "alerts")
    return rules.evaluate_policies(m, a, p, al, as_of)


def cycle_work_orders(spark: SparkSession, data_dir: str, as_of: str = defaults.AS_OF) -> DataFrame:
    """Work orders one cycle opens for its new HIGH and MEDIUM alerts."""
    return rules.open_work_orders(evaluate_policies(spark, data_dir, as_of), as_of)


def cycle_asset_status(spark: SparkSession, data_dir: str, as_of: str = defaults.AS_OF) -> DataFrame:
    """Every asset's status before and after one cycle's escalation."""
    m, a, p, al = read_tables(spark, data_dir, "measurements", "assets", "maintenance_policies", "alerts")
    new = rules.evaluate_policies(m, a, p, al, as_of)
    return rules.escalate_asset_status(a, new).select(
        "id", "code", "status_before", F.col("status").alias("status_after"))


# Cross-check SQL of the rule engine at the standard as_of, in DuckDB's dialect.
POLICY_OBSERVATIONS_SQL = """
WITH pairs AS (
  SELECT a.id AS asset_id, a.code AS asset_code, p.id AS policy_id, p.metric, p.rule_type,
         p.threshold, p.condition, p.window_minutes, p.severity, p.description,
         CASE WHEN p.window_minutes IS NULL OR p.window_minutes = 0 THEN 5 ELSE p.window_minutes END AS n
  FROM assets a JOIN maintenance_policies p ON a.type = p.asset_type
  WHERE p.active
),
r AS (
  SELECT point_id, asset_code, metric, value, ts FROM measurements
  WHERE value IS NOT NULL AND isfinite(value) AND ts <= TIMESTAMPTZ '2026-03-05 00:00:00+00'
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY asset_code, metric ORDER BY ts DESC, point_id DESC) AS rn FROM r
),
win AS (
  SELECT p.asset_id, p.policy_id,
         CAST(SUM(CAST(r.value AS DECIMAL(38,12))) AS DOUBLE) / COUNT(*) AS observed
  FROM pairs p JOIN r ON r.asset_code = p.asset_code AND r.metric = p.metric
   AND r.ts >= TIMESTAMPTZ '2026-03-05 00:00:00+00' - to_minutes(p.window_minutes)
  WHERE p.rule_type = 'threshold' AND p.window_minutes > 0
  GROUP BY 1, 2
),
latest AS (
  SELECT p.asset_id, p.policy_id, k.value AS observed
  FROM pairs p JOIN ranked k ON k.asset_code = p.asset_code AND k.metric = p.metric AND k.rn = 1
  WHERE p.rule_type = 'runtime' OR (p.rule_type = 'threshold' AND NOT coalesce(p.window_minutes > 0, false))
),
roc AS (
  SELECT p.asset_id, p.policy_id, CASE WHEN count(*) >= 2 THEN max(k.value) END AS observed
  FROM pairs p JOIN ranked k ON k.asset_code = p.asset_code AND k.metric = p.metric AND k.rn <= p.n
  WHERE p.rule_type = 'rate_of_change'
  GROUP BY 1, 2
),
obs AS (SELECT * FROM win UNION ALL SELECT * FROM latest UNION ALL SELECT * FROM roc)
SELECT p.asset_id, p.policy_id, p.rule_type, o.observed,
       coalesce(CASE p.condition WHEN '>' THEN o.observed > p.threshold WHEN '<' THEN o.observed < p.threshold
            WHEN '>=' THEN o.observed >= p.threshold WHEN '<=' THEN o.observed <= p.threshold
            WHEN '=' THEN o.observed = p.threshold ELSE false END, false) AS fires
FROM pairs p LEFT JOIN obs o USING (asset_id, policy_id)
"""

_NEW_ALERTS_SQL = """
WITH obs AS ({observations}),
pol AS (SELECT id AS policy_id, severity, description, threshold FROM maintenance_policies),
fired AS (
  SELECT o.asset_id, o.policy_id, o.observed, pol.severity, pol.description, pol.threshold
  FROM obs o JOIN pol USING (policy_id)
  WHERE o.fires AND NOT EXISTS (
    SELECT 1 FROM alerts al WHERE al.status = 'open' AND al.asset_id = o.asset_id AND al.policy_id = o.policy_id)
),
new_alerts AS (
  SELECT asset_id, policy_id, TIMESTAMPTZ '2026-03-05 00:00:00+00' AS triggered_at, severity,
         'open' AS status, observed AS metric_value,
         description || ' - Valeur: ' || printf('%.2f', floor(observed * 100 + 0.5) / 100)
           || ', Seuil: ' || CAST(threshold AS VARCHAR) AS message
  FROM fired
)
"""

EVALUATE_POLICIES_SQL = _NEW_ALERTS_SQL.format(observations=POLICY_OBSERVATIONS_SQL) + "SELECT * FROM new_alerts"

CYCLE_WORK_ORDERS_SQL = _NEW_ALERTS_SQL.format(observations=POLICY_OBSERVATIONS_SQL) + """
SELECT asset_id, policy_id, 'open' AS status, severity AS priority, triggered_at AS created_at,
       CAST(NULL AS VARCHAR) AS assigned_to, CAST(NULL AS VARCHAR) AS notes,
       CAST(NULL AS TIMESTAMPTZ) AS closed_at
FROM new_alerts WHERE severity IN ('HIGH', 'MEDIUM')
"""

CYCLE_ASSET_STATUS_SQL = _NEW_ALERTS_SQL.format(observations=POLICY_OBSERVATIONS_SQL) + """
, lvl AS (SELECT asset_id, max(CASE severity WHEN 'HIGH' THEN 2 WHEN 'MEDIUM' THEN 1 ELSE 0 END) AS level
         FROM new_alerts GROUP BY 1)
SELECT a.id, a.code, a.status AS status_before,
       CASE WHEN l.level = 2 THEN 'CRITICAL'
            WHEN l.level = 1 AND a.status IS DISTINCT FROM 'CRITICAL' THEN 'WARNING'
            ELSE a.status END AS status_after
FROM assets a LEFT JOIN lvl l ON l.asset_id = a.id
"""
