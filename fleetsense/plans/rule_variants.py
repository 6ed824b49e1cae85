"""Rule-variant and diagnostic jobs over a folder of tables, with cross-check SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetsense.operators import rule_variants as ops
from fleetsense.plans import defaults
from fleetsense.sources.tables import read_tables


def consecutive_breach_rule(spark: SparkSession, data_dir: str, as_of: str = defaults.AS_OF, n: int = 5) -> DataFrame:
    """Threshold policies that fire only on five breaching readings in a row."""
    return ops.consecutive_breach_rule(*read_tables(spark, data_dir, "measurements", "assets", "maintenance_policies"),
                                       as_of, n)


def runtime_since_reset_rule(spark: SparkSession, data_dir: str, as_of: str = defaults.AS_OF) -> DataFrame:
    """Runtime policies evaluated on growth since the last recorded reset."""
    return ops.runtime_since_reset_rule(*read_tables(spark, data_dir, "measurements", "assets", "maintenance_policies",
                                                     "counter_resets"), as_of)


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Episodes of consecutive threshold breaches per asset and policy."""
    return ops.anomaly_episodes(*read_tables(spark, data_dir, "measurements", "assets", "maintenance_policies"))


def policy_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assets each policy targets and how many report its metric."""
    return ops.policy_coverage(*read_tables(spark, data_dir, "maintenance_policies", "assets", "measurements"))


def forecast_counter_crossing(spark: SparkSession, data_dir: str, as_of: str = defaults.AS_OF) -> DataFrame:
    """Hours until each counter crosses its runtime threshold at its recent growth."""
    return ops.forecast_counter_crossing(*read_tables(spark, data_dir, "measurements", "assets", "maintenance_policies"),
                                         as_of)


def counter_reset_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counter drops and whether a recorded reset explains them."""
    return ops.counter_reset_detection(*read_tables(spark, data_dir, "measurements", "counter_resets"))


_PAIRS = """
pairs AS (SELECT a.id AS asset_id, a.code AS asset_code, p.id AS policy_id, p.metric, p.rule_type, p.threshold,
                 p.condition FROM assets a JOIN maintenance_policies p ON a.type = p.asset_type WHERE p.active)"""
_CMP = """coalesce(CASE {p}.condition WHEN '>' THEN {v} > {p}.threshold WHEN '<' THEN {v} < {p}.threshold
   WHEN '>=' THEN {v} >= {p}.threshold WHEN '<=' THEN {v} <= {p}.threshold WHEN '=' THEN {v} = {p}.threshold
   ELSE false END, false)"""
_R = """r AS (SELECT point_id, asset_code, metric, value, ts FROM measurements
           WHERE value IS NOT NULL AND isfinite(value) {extra})"""

CONSECUTIVE_BREACH_RULE_SQL = "WITH " + _PAIRS + ", " + _R.format(
    extra="AND ts <= TIMESTAMPTZ '2026-03-05 00:00:00+00'") + """,
k AS (SELECT *, row_number() OVER (PARTITION BY asset_code, metric ORDER BY ts DESC, point_id DESC) AS rn FROM r)
SELECT p.asset_id, p.policy_id, min(k.ts) AS first_ts, max(k.ts) AS last_ts
FROM pairs p JOIN k ON k.asset_code = p.asset_code AND k.metric = p.metric AND k.rn <= 5
WHERE p.rule_type = 'threshold'
GROUP BY 1, 2 HAVING count(*) = 5 AND count(*) FILTER (WHERE """ + _CMP.format(p="p", v="k.value") + """) = 5
"""

RUNTIME_SINCE_RESET_RULE_SQL = "WITH " + _PAIRS + ", " + _R.format(
    extra="AND ts <= TIMESTAMPTZ '2026-03-05 00:00:00+00'") + """,
lr AS (SELECT asset_code, metric, max(reset_at) AS last_reset_at FROM counter_resets
       WHERE reset_at <= TIMESTAMPTZ '2026-03-05 00:00:00+00' GROUP BY 1, 2),
lt AS (SELECT asset_code, metric, arg_max(value, (ts, point_id)) AS latest FROM r GROUP BY 1, 2),
bs AS (SELECT r.asset_code, r.metric, arg_min(r.value, (r.ts, r.point_id)) AS b FROM r
       JOIN lr ON lr.asset_code = r.asset_code AND lr.metric = r.metric AND r.ts >= lr.last_reset_at GROUP BY 1, 2),
x AS (SELECT p.*, lr.last_reset_at, lt.latest, CASE WHEN lr.last_reset_at IS NULL THEN 0.0 ELSE bs.b END AS baseline
      FROM pairs p JOIN lt ON lt.asset_code = p.asset_code AND lt.metric = p.metric
      LEFT JOIN lr ON lr.asset_code = p.asset_code AND lr.metric = p.metric
      LEFT JOIN bs ON bs.asset_code = p.asset_code AND bs.metric = p.metric
      WHERE p.rule_type = 'runtime')
SELECT asset_id, policy_id, last_reset_at, latest, baseline, latest - baseline AS growth,
       """ + _CMP.format(p="x", v="(latest - baseline)") + """ AS fires
FROM x
"""

ANOMALY_EPISODES_SQL = "WITH " + _PAIRS + ", " + _R.format(extra="") + """,
j AS (SELECT p.asset_id, p.policy_id, r.ts, r.point_id, r.value, """ + _CMP.format(p="p", v="r.value") + """ AS breach
      FROM pairs p JOIN r ON r.asset_code = p.asset_code AND r.metric = p.metric WHERE p.rule_type = 'threshold'),
l AS (SELECT *, lag(breach) OVER w AS pb, lag(ts) OVER w AS pts FROM j
      WINDOW w AS (PARTITION BY asset_id, policy_id ORDER BY ts, point_id)),
s AS (SELECT *, sum(CASE WHEN breach AND (NOT coalesce(pb, false) OR epoch_us(ts) - epoch_us(pts) > 900000000)
                    THEN 1 ELSE 0 END) OVER (PARTITION BY asset_id, policy_id ORDER BY ts, point_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS e FROM l)
SELECT asset_id, policy_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS readings, min(value) AS min_value,
       max(value) AS max_value
FROM s WHERE breach GROUP BY asset_id, policy_id, e
"""

POLICY_COVERAGE_SQL = """
SELECT p.id AS policy_id, p.active,
       (SELECT count(*) FROM assets a WHERE a.type = p.asset_type) AS matching_assets,
       (SELECT count(*) FROM assets a WHERE a.type = p.asset_type AND EXISTS (
          SELECT 1 FROM measurements m WHERE m.asset_code = a.code AND m.metric = p.metric AND m.value IS NOT NULL))
         AS reporting_assets
FROM maintenance_policies p
"""

FORECAST_COUNTER_CROSSING_SQL = "WITH " + _PAIRS + ", " + _R.format(
    extra="AND ts BETWEEN TIMESTAMPTZ '2026-03-04 00:00:00+00' AND TIMESTAMPTZ '2026-03-05 00:00:00+00'") + """,
f AS (SELECT asset_code, metric, count(*) AS readings,
             regr_slope(value, (epoch_us(ts) - epoch_us(TIMESTAMPTZ '2026-03-04 00:00:00+00')) / 3600000000.0) AS b,
             regr_intercept(value, (epoch_us(ts) - epoch_us(TIMESTAMPTZ '2026-03-04 00:00:00+00')) / 3600000000.0) AS a
      FROM r GROUP BY 1, 2 HAVING count(*) >= 3 AND min(ts) < max(ts))
SELECT p.asset_id, p.policy_id, f.readings, f.b AS slope_per_hour, f.a + 24 * f.b AS fitted_now,
       CASE WHEN f.b > 0 THEN greatest(0.0, (p.threshold - (f.a + 24 * f.b)) / f.b) END AS hours_to_threshold
FROM pairs p JOIN f ON f.asset_code = p.asset_code AND f.metric = p.metric
WHERE p.rule_type = 'runtime' AND p.condition IN ('>', '>=')
"""

COUNTER_RESET_DETECTION_SQL = """
WITH r AS (SELECT point_id, asset_code, metric, ts, value FROM measurements
           WHERE metric IN ('run_hours', 'door_cycles') AND value IS NOT NULL AND isfinite(value)),
l AS (SELECT *, lag(ts) OVER w AS previous_ts, lag(value) OVER w AS previous_value FROM r
      WINDOW w AS (PARTITION BY asset_code, metric ORDER BY ts, point_id))
SELECT point_id, asset_code, metric, ts, value, previous_ts, previous_value,
       EXISTS (SELECT 1 FROM counter_resets c WHERE c.asset_code = l.asset_code AND c.metric = l.metric
               AND c.reset_at > l.previous_ts AND c.reset_at <= l.ts) AS recorded
FROM l WHERE value < previous_value * 0.5
"""

CHECKED = {
    "consecutive_breach_rule": (consecutive_breach_rule, CONSECUTIVE_BREACH_RULE_SQL),
    "runtime_since_reset_rule": (runtime_since_reset_rule, RUNTIME_SINCE_RESET_RULE_SQL),
    "anomaly_episodes": (anomaly_episodes, ANOMALY_EPISODES_SQL),
    "policy_coverage": (policy_coverage, POLICY_COVERAGE_SQL),
    "forecast_counter_crossing": (forecast_counter_crossing, FORECAST_COUNTER_CROSSING_SQL),
    "counter_reset_detection": (counter_reset_detection, COUNTER_RESET_DETECTION_SQL),
}
