"""Time-series jobs over a folder of tables, with cross-check SQL where the result is exact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetsense.operators import sketches
from fleetsense.operators import timeseries as ts
from fleetsense.plans import defaults
from fleetsense.sources.tables import read_table, read_tables


def _m(spark, data_dir):
    return read_table(spark, data_dir, "measurements")


def latest_value(spark: SparkSession, data_dir: str, as_of: str = defaults.AS_OF) -> DataFrame:
    """Latest known value of every asset's metric."""
    return ts.latest_value(_m(spark, data_dir), as_of)


def recent_values(spark: SparkSession, data_dir: str, as_of: str = defaults.AS_OF, n: int = 5) -> DataFrame:
    """Newest five values of every asset's metric."""
    return ts.recent_values(_m(spark, data_dir), as_of, n)


def trailing_aggregate(spark: SparkSession, data_dir: str, as_of: str = defaults.AS_OF, minutes: int = 60) -> DataFrame:
    """Trailing-hour avg, min, max and count per asset and metric."""
    return ts.trailing_aggregate(_m(spark, data_dir), as_of, minutes)


def scan_telemetry(spark: SparkSession, data_dir: str, asset_code: str = defaults.SCAN_ASSET_CODE,
                   metric: str = defaults.SCAN_METRIC, start: str = defaults.SCAN_START,
                   end: str = defaults.SCAN_END) -> DataFrame:
    """Stored telemetry of one asset and metric over an inclusive range."""
    return ts.scan_telemetry(_m(spark, data_dir), asset_code, metric, start, end)


def asset_metric_history(spark: SparkSession, data_dir: str, asset_id: int = defaults.HISTORY_ASSET_ID,
                         start: str = defaults.HISTORY_START, end: str = defaults.HISTORY_END) -> DataFrame:
    """All measurements of one registered asset in a range."""
    m, a = read_tables(spark, data_dir, "measurements", "assets")
    return ts.asset_metric_history(m, a, asset_id, start, end)


def metric_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-minute curves of the last hour with gaps kept."""
    return ts.metric_series(_m(spark, data_dir), defaults.SERIES_METRICS, defaults.SERIES_START, defaults.SERIES_END)


def series_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, max and min of each per-minute curve's bucket averages."""
    return ts.series_summary(metric_series(spark, data_dir))


def classify_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supply-air and vibration readings tagged green, yellow or red."""
    return ts.classify_bands(_m(spark, data_dir))


def daily_asset_metric_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rollup per asset and metric."""
    return ts.daily_asset_metric_stats(_m(spark, data_dir))


def metric_drift(spark: SparkSession, data_dir: str, as_of: str = defaults.AS_OF) -> DataFrame:
    """Drift per minute over the last day."""
    return ts.metric_drift(_m(spark, data_dir), as_of, 24)


def pivot_readings_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Telemetry in wide form, one column per catalogued metric."""
    return ts.pivot_readings_wide(_m(spark, data_dir))


def telemetry_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points stored per hour."""
    return ts.telemetry_volume(_m(spark, data_dir))


def telemetry_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of points by asset type and by site."""
    return ts.telemetry_share(_m(spark, data_dir))


def fleet_metric_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly per-asset curves of four metrics side by side."""
    return ts.fleet_metric_series(_m(spark, data_dir))


def fleet_power_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly fleet power as a sum of per-asset averages."""
    return ts.fleet_power_series(_m(spark, data_dir))


def hourly_site_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly power per site."""
    return ts.hourly_site_power(_m(spark, data_dir))


def ingest_lag_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Storage delay per hour of arrival."""
    return ts.ingest_lag_by_hour(_m(spark, data_dir))


def silent_assets(spark: SparkSession, data_dir: str, as_of: str = defaults.AS_OF) -> DataFrame:
    """Registered assets silent for six hours."""
    a, m = read_tables(spark, data_dir, "assets", "measurements")
    return ts.silent_assets(a, m, as_of, 6)


def asset_health_snapshot(spark: SparkSession, data_dir: str, as_of: str = defaults.AS_OF) -> DataFrame:
    """One health line per registered asset."""
    a, m, al = read_tables(spark, data_dir, "assets", "measurements", "alerts")
    return ts.asset_health_snapshot(a, m, al, as_of)


def unregistered_asset_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Telemetry asset codes that match no registered asset."""
    m, a = read_tables(spark, data_dir, "measurements", "assets")
    return ts.unregistered_asset_codes(m, a)


def dedupe_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored telemetry without re-sent copies."""
    return ts.dedupe_measurements(_m(spark, data_dir))


def metric_zscore_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings of the last day far from their two-day baseline."""
    return ts.metric_zscore_anomalies(_m(spark, data_dir), defaults.TELEMETRY_START, "2026-03-04 00:00:00+00:00",
                                      "2026-03-04 00:00:00+00:00", defaults.AS_OF)


def metric_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated p50, p95, p99 per equipment type and metric."""
    return sketches.metric_quantiles(_m(spark, data_dir))


def distinct_reporting_assets_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct reporting assets per hour."""
    return sketches.distinct_reporting_assets(_m(spark, data_dir))


def ingest_lag_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median and p99 storage delay per site."""
    return sketches.ingest_lag_quantiles(_m(spark, data_dir))


# ---- cross-check SQL (DuckDB dialect) ----

_R = "(SELECT * FROM measurements WHERE value IS NOT NULL AND isfinite(value) AND ts <= TIMESTAMPTZ '2026-03-05 00:00:00+00')"

LATEST_VALUE_SQL = f"""
SELECT asset_code, metric, point_id, ts, value FROM {_R}
QUALIFY row_number() OVER (PARTITION BY asset_code, metric ORDER BY ts DESC, point_id DESC) = 1
"""

RECENT_VALUES_SQL = f"""
SELECT asset_code, metric, CAST(row_number() OVER (PARTITION BY asset_code, metric ORDER BY ts DESC, point_id DESC) AS INTEGER) AS rank,
       point_id, ts, value FROM {_R}
QUALIFY rank <= 5
"""

TRAILING_AGGREGATE_SQL = """
SELECT asset_code, metric, avg(value) AS avg_value, min(value) AS min_value, max(value) AS max_value, count(*) AS readings
FROM measurements WHERE value IS NOT NULL AND isfinite(value)
 AND ts BETWEEN TIMESTAMPTZ '2026-03-04 23:00:00+00' AND TIMESTAMPTZ '2026-03-05 00:00:00+00'
GROUP BY 1, 2
"""

SCAN_TELEMETRY_SQL = """
SELECT point_id, asset_code, site_code, asset_type, metric, value, ts, received_at FROM measurements
WHERE asset_code = 'CTR-000000-HVAC_1' AND metric = 'temp_supply_air' AND value IS NOT NULL
  AND ts BETWEEN TIMESTAMPTZ '2026-03-03 00:00:00+00' AND TIMESTAMPTZ '2026-03-03 06:00:00+00'
"""

ASSET_METRIC_HISTORY_SQL = """
SELECT point_id, metric, ts, value, received_at FROM measurements
WHERE asset_code IN (SELECT code FROM assets WHERE id = 1)
  AND ts BETWEEN TIMESTAMPTZ '2026-03-03 00:00:00+00' AND TIMESTAMPTZ '2026-03-04 00:00:00+00'
"""

_SERIES = """
WITH r AS (SELECT * FROM measurements WHERE metric IN ('temp_supply_air', 'vibration_level', 'power_kw')
           AND value IS NOT NULL AND isfinite(value)
           AND ts >= TIMESTAMPTZ '2026-03-04 23:00:00+00' AND ts < TIMESTAMPTZ '2026-03-05 00:00:00+00'),
b AS (SELECT asset_code, metric, date_trunc('minute', ts) AS bucket_start, avg(value) AS avg_value, count(*) AS readings
      FROM r GROUP BY 1, 2, 3),
grid AS (SELECT s.asset_code, s.metric, g.bucket_start
         FROM (SELECT DISTINCT asset_code, metric FROM b) s,
              (SELECT unnest(generate_series(TIMESTAMPTZ '2026-03-04 23:00:00+00', TIMESTAMPTZ '2026-03-04 23:59:00+00',
                                             INTERVAL 1 MINUTE)) AS bucket_start) g),
series AS (SELECT g.asset_code, g.metric, g.bucket_start, b.avg_value, coalesce(b.readings, 0) AS readings
           FROM grid g LEFT JOIN b USING (asset_code, metric, bucket_start))
"""

METRIC_SERIES_SQL = _SERIES + "SELECT * FROM series"

SERIES_SUMMARY_SQL = _SERIES + """
SELECT asset_code, metric, avg(avg_value) AS mean_of_buckets, max(avg_value) AS max_of_buckets,
       min(avg_value) AS min_of_buckets, count(avg_value) AS filled_buckets
FROM series GROUP BY 1, 2
"""

CLASSIFY_BANDS_SQL = """
SELECT point_id, asset_code, metric, value,
       CASE WHEN metric = 'temp_supply_air' THEN (CASE WHEN value >= 20 THEN 'red' WHEN value >= 18 THEN 'yellow' ELSE 'green' END)
            ELSE (CASE WHEN value >= 7 THEN 'red' WHEN value >= 5 THEN 'yellow' ELSE 'green' END) END AS band
FROM measurements WHERE metric IN ('temp_supply_air', 'vibration_level') AND value IS NOT NULL AND isfinite(value)
"""

DAILY_ASSET_METRIC_STATS_SQL = """
SELECT asset_code, metric, CAST(ts AS DATE) AS day, count(*) AS readings, avg(value) AS avg_value,
       min(value) AS min_value, max(value) AS max_value, min(ts) AS first_ts, max(ts) AS last_ts
FROM measurements WHERE value IS NOT NULL AND isfinite(value) GROUP BY 1, 2, 3
"""

METRIC_DRIFT_SQL = """
WITH r AS (SELECT * FROM measurements WHERE value IS NOT NULL AND isfinite(value)
           AND ts BETWEEN TIMESTAMPTZ '2026-03-04 00:00:00+00' AND TIMESTAMPTZ '2026-03-05 00:00:00+00'),
g AS (SELECT asset_code, metric, count(*) AS readings, arg_min(ts, (ts, point_id)) AS first_ts,
             arg_max(ts, (ts, point_id)) AS last_ts, arg_min(value, (ts, point_id)) AS first_value,
             arg_max(value, (ts, point_id)) AS last_value
      FROM r GROUP BY 1, 2 HAVING count(*) >= 2)
SELECT *, CASE WHEN last_ts <> first_ts THEN (last_value - first_value)
            / ((epoch_us(last_ts) - epoch_us(first_ts)) / 60000000.0) END AS drift_per_minute
FROM g
"""

PIVOT_READINGS_WIDE_SQL = """
SELECT asset_code, ts,
""" + ",\n".join(f"  arg_max(value, point_id) FILTER (WHERE metric = '{m}') AS {m}" for m in [
    "temp_out_air", "temp_supply_air", "power_kw", "vibration_level", "water_temp_in", "water_temp_out",
    "run_hours", "motor_temp", "door_cycles", "speed"]) + """
FROM measurements WHERE value IS NOT NULL AND metric IN ('temp_out_air', 'temp_supply_air', 'power_kw',
  'vibration_level', 'water_temp_in', 'water_temp_out', 'run_hours', 'motor_temp', 'door_cycles', 'speed')
GROUP BY 1, 2
"""

TELEMETRY_VOLUME_SQL = """
SELECT date_trunc('hour', ts) AS bucket_start, count(*) AS points, count(*) / 60.0 AS per_minute,
       count(DISTINCT asset_code) AS assets
FROM measurements GROUP BY 1
"""

TELEMETRY_SHARE_SQL = """
SELECT 'asset_type' AS dimension, asset_type AS value, count(*) AS points,
       count(*) / (SELECT count(*) FROM measurements) AS share FROM measurements GROUP BY 2
UNION ALL
SELECT 'site_code', site_code, count(*), count(*) / (SELECT count(*) FROM measurements) FROM measurements GROUP BY 2
"""

FLEET_METRIC_SERIES_SQL = """
SELECT asset_code, date_trunc('hour', ts) AS bucket_start,
       avg(value) FILTER (WHERE metric = 'temp_supply_air') AS avg_temp_supply_air,
       avg(value) FILTER (WHERE metric = 'vibration_level') AS avg_vibration_level,
       avg(value) FILTER (WHERE metric = 'water_temp_out') AS avg_water_temp_out,
       avg(value) FILTER (WHERE metric = 'motor_temp') AS avg_motor_temp
FROM measurements WHERE value IS NOT NULL AND isfinite(value)
 AND metric IN ('temp_supply_air', 'vibration_level', 'water_temp_out', 'motor_temp')
GROUP BY 1, 2
"""

FLEET_POWER_SERIES_SQL = """
WITH a AS (SELECT asset_code, date_trunc('hour', ts) AS bucket_start, avg(value) AS kw FROM measurements
           WHERE metric = 'power_kw' AND value IS NOT NULL AND isfinite(value) GROUP BY 1, 2)
SELECT bucket_start, sum(kw) AS total_power_kw, count(*) AS assets_reporting FROM a GROUP BY 1
"""

HOURLY_SITE_POWER_SQL = """
WITH a AS (SELECT site_code, asset_code, date_trunc('hour', ts) AS bucket_start, avg(value) AS kw FROM measurements
           WHERE metric = 'power_kw' AND value IS NOT NULL AND isfinite(value) GROUP BY 1, 2, 3)
SELECT site_code, bucket_start, sum(kw) AS total_power_kw, count(*) AS assets_reporting FROM a GROUP BY 1, 2
"""

INGEST_LAG_BY_HOUR_SQL = """
WITH l AS (SELECT received_at, (epoch_us(received_at) - epoch_us(ts)) / 1000000.0 AS lag FROM measurements)
SELECT date_trunc('hour', received_at) AS bucket_start, count(*) AS points,
       count(*) FILTER (WHERE lag > 600) AS late_points, count(*) FILTER (WHERE lag < 0) AS negative_points,
       avg(lag) AS avg_lag_seconds, max(lag) AS max_lag_seconds
FROM l GROUP BY 1
"""

SILENT_ASSETS_SQL = """
WITH r AS (SELECT asset_code, ts FROM measurements WHERE value IS NOT NULL AND ts <= TIMESTAMPTZ '2026-03-05 00:00:00+00')
SELECT a.id, a.code, a.type, a.site_id, (SELECT max(ts) FROM r WHERE r.asset_code = a.code) AS last_ts
FROM assets a
WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.asset_code = a.code AND r.ts >= TIMESTAMPTZ '2026-03-04 18:00:00+00')
"""

ASSET_HEALTH_SNAPSHOT_SQL = """
WITH r AS (SELECT asset_code, max(ts) AS last_ts,
                  count(*) FILTER (WHERE ts >= TIMESTAMPTZ '2026-03-04 00:00:00+00') AS readings_24h
           FROM measurements WHERE value IS NOT NULL AND ts <= TIMESTAMPTZ '2026-03-05 00:00:00+00' GROUP BY 1),
o AS (SELECT asset_id, count(*) AS n, count(*) FILTER (WHERE severity = 'HIGH') AS h FROM alerts
      WHERE status = 'open' GROUP BY 1)
SELECT a.id, a.code, a.type, a.status, r.last_ts, coalesce(r.readings_24h, 0) AS readings_24h,
       coalesce(o.n, 0) AS open_alerts, coalesce(o.h, 0) AS open_high
FROM assets a LEFT JOIN r ON r.asset_code = a.code LEFT JOIN o ON o.asset_id = a.id
"""

UNREGISTERED_ASSET_CODES_SQL = """
SELECT asset_code, count(*) AS points, min(ts) AS first_ts, max(ts) AS last_ts,
       EXISTS (SELECT 1 FROM assets a WHERE upper(a.code) = upper(m.asset_code)) AS case_only_match
FROM measurements m WHERE asset_code NOT IN (SELECT code FROM assets) GROUP BY asset_code
"""

DEDUPE_MEASUREMENTS_SQL = """
SELECT point_id, asset_code, site_code, asset_type, metric, value, ts, received_at FROM measurements
QUALIFY row_number() OVER (PARTITION BY asset_code, metric, ts, value ORDER BY point_id) = 1
"""

METRIC_ZSCORE_ANOMALIES_SQL = """
WITH r AS (SELECT * FROM measurements WHERE value IS NOT NULL AND isfinite(value)),
b AS (SELECT asset_code, metric, count(*) AS n, avg(value) AS mean, stddev_pop(value) AS sd FROM r
      WHERE ts >= TIMESTAMPTZ '2026-03-02 00:00:00+00' AND ts < TIMESTAMPTZ '2026-03-04 00:00:00+00'
      GROUP BY 1, 2 HAVING count(*) >= 30 AND stddev_pop(value) > 0),
s AS (SELECT r.point_id, r.asset_code, r.metric, r.ts, r.value, (r.value - b.mean) / b.sd AS z
      FROM r JOIN b USING (asset_code, metric)
      WHERE r.ts >= TIMESTAMPTZ '2026-03-04 00:00:00+00' AND r.ts < TIMESTAMPTZ '2026-03-05 00:00:00+00')
SELECT * FROM s WHERE abs(z) > 4
"""

CHECKED = {
    "latest_value": (latest_value, LATEST_VALUE_SQL),
    "recent_values": (recent_values, RECENT_VALUES_SQL),
    "trailing_aggregate": (trailing_aggregate, TRAILING_AGGREGATE_SQL),
    "scan_telemetry": (scan_telemetry, SCAN_TELEMETRY_SQL),
    "asset_metric_history": (asset_metric_history, ASSET_METRIC_HISTORY_SQL),
    "metric_series": (metric_series, METRIC_SERIES_SQL),
    "series_summary": (series_summary, SERIES_SUMMARY_SQL),
    "classify_bands": (classify_bands, CLASSIFY_BANDS_SQL),
    "daily_asset_metric_stats": (daily_asset_metric_stats, DAILY_ASSET_METRIC_STATS_SQL),
    "metric_drift": (metric_drift, METRIC_DRIFT_SQL),
    "pivot_readings_wide": (pivot_readings_wide, PIVOT_READINGS_WIDE_SQL),
    "telemetry_volume": (telemetry_volume, TELEMETRY_VOLUME_SQL),
    "telemetry_share": (telemetry_share, TELEMETRY_SHARE_SQL),
    "fleet_metric_series": (fleet_metric_series, FLEET_METRIC_SERIES_SQL),
    "fleet_power_series": (fleet_power_series, FLEET_POWER_SERIES_SQL),
    "hourly_site_power": (hourly_site_power, HOURLY_SITE_POWER_SQL),
    "ingest_lag_by_hour": (ingest_lag_by_hour, INGEST_LAG_BY_HOUR_SQL),
    "silent_assets": (silent_assets, SILENT_ASSETS_SQL),
    "asset_health_snapshot": (asset_health_snapshot, ASSET_HEALTH_SNAPSHOT_SQL),
    "unregistered_asset_codes": (unregistered_asset_codes, UNREGISTERED_ASSET_CODES_SQL),
    "dedupe_measurements": (dedupe_measurements, DEDUPE_MEASUREMENTS_SQL),
    "metric_zscore_anomalies": (metric_zscore_anomalies, METRIC_ZSCORE_ANOMALIES_SQL),
}
