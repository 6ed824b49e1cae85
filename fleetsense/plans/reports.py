"""Report jobs over a folder of tables, with cross-check SQL for each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetsense.operators import reports as ops, timeseries
from fleetsense.plans import defaults
from fleetsense.sources.tables import read_tables


def list_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every site with its asset count and open alerts by severity."""
    return ops.list_sites(*read_tables(spark, data_dir, "sites", "assets", "alerts"))


def site_detail(spark: SparkSession, data_dir: str, site_id: int = defaults.SITE_ID) -> DataFrame:
    """One site's record with its asset count and true open-alert counts."""
    return ops.site_detail(*read_tables(spark, data_dir, "sites", "assets", "alerts"), site_id)


def site_assets(spark: SparkSession, data_dir: str, site_id: int = defaults.SITE_ID) -> DataFrame:
    """A site's assets with site code and name and each asset's open alerts."""
    return ops.site_assets(*read_tables(spark, data_dir, "sites", "assets", "alerts"), site_id)


def asset_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every asset's type, status, site and open-alert count."""
    return ops.asset_detail(*read_tables(spark, data_dir, "sites", "assets", "alerts"))


def asset_status_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assets of existing sites with site code, name and open alerts."""
    return ops.asset_status_view(*read_tables(spark, data_dir, "sites", "assets", "alerts"))


def site_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site: assets, open alerts by severity and active work orders."""
    return ops.site_status_summary(*read_tables(spark, data_dir, "sites", "assets", "alerts", "work_orders"))


def fleet_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single-row fleet dashboard counters."""
    return ops.fleet_kpis(*read_tables(spark, data_dir, "sites", "assets", "alerts", "work_orders"))


def assets_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Asset count per stored status."""
    return ops.assets_by(*read_tables(spark, data_dir, "assets"), "status")


def assets_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Asset count per stored type."""
    return ops.assets_by(*read_tables(spark, data_dir, "assets"), "type")


def assets_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Asset count per site name."""
    return ops.assets_by_site(*read_tables(spark, data_dir, "sites", "assets"))


def rank_sites_by_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sites ordered by open HIGH, MEDIUM, then LOW alerts."""
    return ops.rank_sites_by_risk(*read_tables(spark, data_dir, "sites", "assets", "alerts"))


def list_alerts(spark: SparkSession, data_dir: str, status: str | None = "open", severity: str | None = None,
                site_id: int | None = defaults.SITE_ID, limit: int = defaults.PAGE_LIMIT, offset: int = 0) -> DataFrame:
    """One page of open alerts of the default site, newest first."""
    alerts, assets, sites = read_tables(spark, data_dir, "alerts", "assets", "sites")
    return ops.list_alerts(alerts, assets, sites, status, severity, site_id, limit, offset)


def list_work_orders(spark: SparkSession, data_dir: str, status: str | None = "open",
                     limit: int = defaults.PAGE_LIMIT, offset: int = 0) -> DataFrame:
    """One page of open work orders, newest first."""
    return ops.list_work_orders(*read_tables(spark, data_dir, "work_orders", "alerts", "assets", "sites"),
                                status, limit, offset)


def alert_triage_queue(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The open alerts to handle first."""
    return ops.alert_triage_queue(*read_tables(spark, data_dir, "alerts", "assets"), k)


def asset_alert_history(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Each asset's newest alerts."""
    return ops.asset_alert_history(*read_tables(spark, data_dir, "alerts", "assets"), k)


def recent_open_alerts(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The newest open alerts of the fleet."""
    return ops.recent_open_alerts(*read_tables(spark, data_dir, "alerts"), k)


def asset_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """All asset codes in binary order with their place."""
    return ops.asset_codes(*read_tables(spark, data_dir, "assets"))


def enrich_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All alerts with asset and site codes."""
    return ops.enrich_alerts(*read_tables(spark, data_dir, "alerts", "assets", "sites"))


def enrich_work_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """All work orders with alert message, severity, asset and site codes."""
    return ops.enrich_work_orders(*read_tables(spark, data_dir, "work_orders", "alerts", "assets", "sites"))


def export_alert_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert export with display labels and day-first dates."""
    return ops.export_alert_report(*read_tables(spark, data_dir, "alerts", "assets", "sites"))


def export_work_order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Work-order export with display labels, assignee placeholder and day-first dates."""
    return ops.export_work_order_report(*read_tables(spark, data_dir, "work_orders"))


def alerts_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily alert counts by severity."""
    return ops.alerts_per_day(*read_tables(spark, data_dir, "alerts"))


def alert_resolution_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time to acknowledge and close per site and severity."""
    return ops.alert_resolution_times(*read_tables(spark, data_dir, "alerts", "assets"))


def technician_briefing(spark: SparkSession, data_dir: str, as_of: str = defaults.AS_OF, minutes: int = 60) -> DataFrame:
    """Active work orders with place, equipment, reason and the equipment's recent metrics."""
    orders, alerts, assets, sites, measurements = read_tables(spark, data_dir, "work_orders", "alerts", "assets", "sites", "measurements")
    return ops.technician_briefing(orders, alerts, assets, sites, timeseries.latest_value(measurements, as_of),
                                   timeseries.trailing_aggregate(measurements, as_of, minutes))


def work_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active backlog per assignee and priority."""
    return ops.work_order_backlog(*read_tables(spark, data_dir, "work_orders"))


def policy_fire_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts raised per policy by current status."""
    return ops.policy_fire_counts(*read_tables(spark, data_dir, "alerts", "maintenance_policies"))


def asset_alert_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every asset's open-alert count coloured green, yellow or red as on the asset panel."""
    return ops.asset_alert_bands(*read_tables(spark, data_dir, "assets", "alerts"))


def fleet_alert_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fleet-wide open HIGH and MEDIUM alert counts coloured as on the overview panels."""
    return ops.fleet_alert_bands(*read_tables(spark, data_dir, "alerts"))


# ---- cross-check SQL (DuckDB dialect) ----

_SITE_COUNTS = """
WITH per_asset AS (
  SELECT asset_id, count(*) FILTER (WHERE severity = 'HIGH') AS h, count(*) FILTER (WHERE severity = 'MEDIUM') AS m,
         count(*) FILTER (WHERE severity = 'LOW') AS l
  FROM alerts WHERE status = 'open' GROUP BY 1),
per_site AS (
  SELECT a.site_id, count(*) AS total_assets, coalesce(sum(p.h), 0) AS h, coalesce(sum(p.m), 0) AS m,
         coalesce(sum(p.l), 0) AS l
  FROM assets a LEFT JOIN per_asset p ON p.asset_id = a.id WHERE a.site_id IS NOT NULL GROUP BY 1),
listed AS (
  SELECT s.id, s.code, s.name, s.address, s.created_at, coalesce(ps.total_assets, 0) AS total_assets,
         CAST(coalesce(ps.h, 0) AS BIGINT) AS high_alerts, CAST(coalesce(ps.m, 0) AS BIGINT) AS medium_alerts,
         CAST(coalesce(ps.l, 0) AS BIGINT) AS low_alerts
  FROM sites s LEFT JOIN per_site ps ON ps.site_id = s.id)
"""

LIST_SITES_SQL = _SITE_COUNTS + "SELECT * FROM listed"
SITE_DETAIL_SQL = _SITE_COUNTS + "SELECT * FROM listed WHERE id = 1"

_OPEN_PER_ASSET = "(SELECT asset_id, count(*) AS n FROM alerts WHERE status = 'open' GROUP BY 1)"

ASSET_DETAIL_SQL = f"""
SELECT a.id, a.code, a.type, a.status, a.site_id, a.created_at, s.code AS site_code, s.name AS site_name,
       coalesce(o.n, 0) AS open_alerts
FROM assets a LEFT JOIN sites s ON s.id = a.site_id LEFT JOIN {_OPEN_PER_ASSET} o ON o.asset_id = a.id
"""

SITE_ASSETS_SQL = f"""
SELECT a.id, a.code, a.type, a.status, a.site_id, a.created_at, s.code AS site_code, s.name AS site_name,
       coalesce(o.n, 0) AS open_alerts
FROM assets a JOIN sites s ON s.id = a.site_id LEFT JOIN {_OPEN_PER_ASSET} o ON o.asset_id = a.id
WHERE a.site_id = 1
"""

ASSET_STATUS_VIEW_SQL = f"""
SELECT a.id, a.code, a.type, a.status, s.code AS site_code, s.name AS site_name, coalesce(o.n, 0) AS open_alerts
FROM assets a JOIN sites s ON s.id = a.site_id LEFT JOIN {_OPEN_PER_ASSET} o ON o.asset_id = a.id
"""

SITE_STATUS_SUMMARY_SQL = _SITE_COUNTS + """
, wo AS (
  SELECT a.site_id, count(DISTINCT w.id) AS n
  FROM work_orders w JOIN alerts al ON al.id = w.alert_id JOIN assets a ON a.id = al.asset_id
  WHERE w.status IN ('open', 'in_progress') GROUP BY 1)
SELECT l.id, l.code, l.name, l.total_assets, l.high_alerts, l.medium_alerts, l.low_alerts,
       coalesce(wo.n, 0) AS open_work_orders
FROM listed l LEFT JOIN wo ON wo.site_id = l.id
"""

FLEET_KPIS_SQL = """
SELECT (SELECT count(*) FROM sites) AS sites, (SELECT count(*) FROM assets) AS assets,
       (SELECT count(*) FROM alerts WHERE status = 'open') AS open_alerts,
       (SELECT count(*) FROM alerts WHERE status = 'open' AND severity = 'HIGH') AS open_high,
       (SELECT count(*) FROM alerts WHERE status = 'open' AND severity = 'MEDIUM') AS open_medium,
       (SELECT count(*) FROM work_orders WHERE status IN ('open', 'in_progress')) AS active_work_orders
"""

ASSETS_BY_STATUS_SQL = "SELECT status, count(*) AS count FROM assets GROUP BY 1"
ASSETS_BY_TYPE_SQL = "SELECT type, count(*) AS count FROM assets GROUP BY 1"
ASSETS_BY_SITE_SQL = """
SELECT s.name, count(a.id) AS count FROM sites s LEFT JOIN assets a ON a.site_id = s.id GROUP BY 1
"""

RANK_SITES_BY_RISK_SQL = _SITE_COUNTS + """
SELECT id, code, name, high_alerts, medium_alerts, low_alerts,
       CAST(rank() OVER (ORDER BY high_alerts DESC, medium_alerts DESC, low_alerts DESC) AS INTEGER) AS risk_rank
FROM listed
"""

_ENRICH_ALERTS = """
SELECT al.*, a.code AS asset_code, a.type AS asset_type, s.code AS site_code
FROM alerts al LEFT JOIN assets a ON a.id = al.asset_id LEFT JOIN sites s ON s.id = a.site_id
"""

ENRICH_ALERTS_SQL = _ENRICH_ALERTS

LIST_ALERTS_SQL = f"""
WITH f AS (SELECT * FROM alerts WHERE status = 'open' AND asset_id IN (SELECT id FROM assets WHERE site_id = 1)),
page AS (SELECT * FROM f ORDER BY triggered_at DESC, id DESC LIMIT 100 OFFSET 0)
SELECT page.*, a.code AS asset_code, a.type AS asset_type, s.code AS site_code, (SELECT count(*) FROM f) AS total
FROM page LEFT JOIN assets a ON a.id = page.asset_id LEFT JOIN sites s ON s.id = a.site_id
"""

_ENRICH_WORK_ORDERS = """
SELECT w.*, al.message AS alert_message, al.severity AS alert_severity, a.code AS asset_code, s.code AS site_code
FROM {source} w LEFT JOIN alerts al ON al.id = w.alert_id LEFT JOIN assets a ON a.id = al.asset_id
LEFT JOIN sites s ON s.id = a.site_id
"""

ENRICH_WORK_ORDERS_SQL = _ENRICH_WORK_ORDERS.format(source="work_orders")

LIST_WORK_ORDERS_SQL = """
WITH f AS (SELECT * FROM work_orders WHERE status = 'open'),
page AS (SELECT * FROM f ORDER BY created_at DESC, id DESC LIMIT 100 OFFSET 0),
e AS (""" + _ENRICH_WORK_ORDERS.format(source="page") + """)
SELECT e.*, (SELECT count(*) FROM f) AS total FROM e
"""

ALERT_TRIAGE_QUEUE_SQL = """
SELECT al.id, a.code AS asset, al.severity, al.status, al.message, al.triggered_at,
       CAST(row_number() OVER (ORDER BY CASE al.severity WHEN 'HIGH' THEN 0 WHEN 'MEDIUM' THEN 1 ELSE 2 END,
                          al.triggered_at DESC, al.id DESC) AS INTEGER) AS position
FROM alerts al JOIN assets a ON a.id = al.asset_id
WHERE al.status = 'open'
QUALIFY position <= 20
"""

ASSET_ALERT_HISTORY_SQL = """
SELECT a.code, al.id, al.severity, al.status, al.message, al.triggered_at,
       CAST(row_number() OVER (PARTITION BY al.asset_id ORDER BY al.triggered_at DESC, al.id DESC) AS INTEGER) AS rank
FROM alerts al JOIN assets a ON a.id = al.asset_id
QUALIFY rank <= 10
"""

RECENT_OPEN_ALERTS_SQL = """
SELECT *, CAST(row_number() OVER (ORDER BY triggered_at DESC, id DESC) AS INTEGER) AS position
FROM alerts WHERE status = 'open' QUALIFY position <= 5
"""

ASSET_CODES_SQL = """
SELECT code, CAST(row_number() OVER (ORDER BY code COLLATE "binary") AS INTEGER) AS position FROM assets
"""

EXPORT_ALERT_REPORT_SQL = """
SELECT id, asset_code,
       CASE severity WHEN 'HIGH' THEN 'Critique' WHEN 'MEDIUM' THEN 'Moyenne' WHEN 'LOW' THEN 'Faible' ELSE severity END AS severity_label,
       CASE status WHEN 'open' THEN 'Ouverte' WHEN 'ack' THEN 'Acquittée' WHEN 'closed' THEN 'Fermée' ELSE status END AS status_label,
       coalesce(strftime(triggered_at, '%d/%m/%Y %H:%M'), '-') AS triggered,
       coalesce(strftime(acknowledged_at, '%d/%m/%Y %H:%M'), '-') AS acknowledged,
       coalesce(strftime(closed_at, '%d/%m/%Y %H:%M'), '-') AS closed,
       message
FROM (""" + _ENRICH_ALERTS + ")"

EXPORT_WORK_ORDER_REPORT_SQL = """
SELECT id, alert_id,
       CASE priority WHEN 'HIGH' THEN 'Haute' WHEN 'MEDIUM' THEN 'Moyenne' WHEN 'LOW' THEN 'Basse' ELSE priority END AS priority_label,
       CASE status WHEN 'open' THEN 'Ouvert' WHEN 'in_progress' THEN 'En cours' WHEN 'done' THEN 'Terminé'
                   WHEN 'cancelled' THEN 'Annulé' ELSE status END AS status_label,
       CASE WHEN assigned_to IS NULL OR assigned_to = '' THEN 'Non assigné' ELSE assigned_to END AS assignee,
       coalesce(strftime(created_at, '%d/%m/%Y %H:%M'), '-') AS created
FROM work_orders
"""

ALERTS_PER_DAY_SQL = """
SELECT CAST(triggered_at AS DATE) AS day, severity, count(*) AS alerts,
       count(*) FILTER (WHERE status = 'open') AS still_open, count(policy_id) AS with_policy
FROM alerts GROUP BY 1, 2
"""

ALERT_RESOLUTION_TIMES_SQL = """
SELECT a.site_id, al.severity, count(*) AS alerts, count(al.acknowledged_at) AS acknowledged,
       count(al.closed_at) AS closed,
       avg((epoch_us(al.acknowledged_at) - epoch_us(al.triggered_at)) / 60000000.0) AS avg_minutes_to_ack,
       avg((epoch_us(al.closed_at) - epoch_us(al.triggered_at)) / 60000000.0) AS avg_minutes_to_close
FROM alerts al LEFT JOIN assets a ON a.id = al.asset_id GROUP BY 1, 2
"""

WORK_ORDER_BACKLOG_SQL = """
WITH w AS (SELECT regexp_replace(assigned_to, '^\\s+|\\s+$', '', 'g') AS who, priority, created_at
           FROM work_orders WHERE status IN ('open', 'in_progress'))
SELECT CASE WHEN who IS NULL OR who = '' THEN 'unassigned' ELSE who END AS assignee, priority,
       count(*) AS orders, min(created_at) AS oldest_created_at
FROM w GROUP BY 1, 2
"""

POLICY_FIRE_COUNTS_SQL = """
WITH s AS (
  SELECT policy_id, count(*) AS alerts, count(*) FILTER (WHERE status = 'open') AS open_alerts,
         count(*) FILTER (WHERE status = 'ack') AS ack_alerts, count(*) FILTER (WHERE status = 'closed') AS closed_alerts,
         min(triggered_at) AS first_triggered_at, max(triggered_at) AS last_triggered_at
  FROM alerts GROUP BY 1)
SELECT coalesce(p.id, s.policy_id) AS policy_id, coalesce(s.alerts, 0) AS alerts,
       coalesce(s.open_alerts, 0) AS open_alerts, coalesce(s.ack_alerts, 0) AS ack_alerts,
       coalesce(s.closed_alerts, 0) AS closed_alerts, s.first_triggered_at, s.last_triggered_at
FROM maintenance_policies p FULL JOIN s ON s.policy_id = p.id
"""

ASSET_ALERT_BANDS_SQL = f"""
SELECT a.id, a.code, coalesce(o.n, 0) AS open_alerts,
       CASE WHEN coalesce(o.n, 0) >= 3 THEN 'red' WHEN coalesce(o.n, 0) >= 1 THEN 'yellow' ELSE 'green' END AS band
FROM assets a LEFT JOIN {_OPEN_PER_ASSET} o ON o.asset_id = a.id
"""

FLEET_ALERT_BANDS_SQL = """
WITH c AS (SELECT count(*) FILTER (WHERE severity = 'HIGH') AS h, count(*) FILTER (WHERE severity = 'MEDIUM') AS m
           FROM alerts WHERE status = 'open')
SELECT h AS open_high, CASE WHEN h >= 3 THEN 'red' WHEN h >= 1 THEN 'yellow' ELSE 'green' END AS high_band,
       m AS open_medium, CASE WHEN m >= 1 THEN 'yellow' ELSE 'green' END AS medium_band
FROM c
"""

# name -> (job, cross-check SQL)
CHECKED = {
    "list_sites": (list_sites, LIST_SITES_SQL),
    "site_detail": (site_detail, SITE_DETAIL_SQL),
    "site_assets": (site_assets, SITE_ASSETS_SQL),
    "asset_detail": (asset_detail, ASSET_DETAIL_SQL),
    "asset_status_view": (asset_status_view, ASSET_STATUS_VIEW_SQL),
    "site_status_summary": (site_status_summary, SITE_STATUS_SUMMARY_SQL),
    "fleet_kpis": (fleet_kpis, FLEET_KPIS_SQL),
    "assets_by_status": (assets_by_status, ASSETS_BY_STATUS_SQL),
    "assets_by_type": (assets_by_type, ASSETS_BY_TYPE_SQL),
    "assets_by_site": (assets_by_site, ASSETS_BY_SITE_SQL),
    "rank_sites_by_risk": (rank_sites_by_risk, RANK_SITES_BY_RISK_SQL),
    "list_alerts": (list_alerts, LIST_ALERTS_SQL),
    "list_work_orders": (list_work_orders, LIST_WORK_ORDERS_SQL),
    "alert_triage_queue": (alert_triage_queue, ALERT_TRIAGE_QUEUE_SQL),
    "asset_alert_history": (asset_alert_history, ASSET_ALERT_HISTORY_SQL),
    "recent_open_alerts": (recent_open_alerts, RECENT_OPEN_ALERTS_SQL),
    "asset_codes": (asset_codes, ASSET_CODES_SQL),
    "enrich_alerts": (enrich_alerts, ENRICH_ALERTS_SQL),
    "enrich_work_orders": (enrich_work_orders, ENRICH_WORK_ORDERS_SQL),
    "export_alert_report": (export_alert_report, EXPORT_ALERT_REPORT_SQL),
    "export_work_order_report": (export_work_order_report, EXPORT_WORK_ORDER_REPORT_SQL),
    "alerts_per_day": (alerts_per_day, ALERTS_PER_DAY_SQL),
    "alert_resolution_times": (alert_resolution_times, ALERT_RESOLUTION_TIMES_SQL),
    "work_order_backlog": (work_order_backlog, WORK_ORDER_BACKLOG_SQL),
    "policy_fire_counts": (policy_fire_counts, POLICY_FIRE_COUNTS_SQL),
    "asset_alert_bands": (asset_alert_bands, ASSET_ALERT_BANDS_SQL),
    "fleet_alert_bands": (fleet_alert_bands, FLEET_ALERT_BANDS_SQL),
}
