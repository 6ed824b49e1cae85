"""Fleet reports: sites, assets, alerts and work orders, counted, listed and exported.

Counting follows one pattern: aggregate the child table per parent key first (partial
aggregation on the map side), then join the small per-key counts to the parent.  That keeps
every join one-to-one, so no distinct count is needed to undo a fan-out.  Pages and top-k
lists sort with a bounded limit (Spark's TakeOrderedAndProject) before they are enriched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetsense.functions import formatting as fmt
from fleetsense.functions.columns import utc_date
from fleetsense.functions.ranking import global_rank, global_row_number
from fleetsense.sources.schemas import ALERT_COLUMNS, WORK_ORDER_COLUMNS

MAX_PAGE = 500


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def _one_row_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Attach the columns of a one-row table to every row of ``left``."""
    return left.withColumn("_one", F.lit(1)).join(F.broadcast(right.withColumn("_one", F.lit(1))), "_one").drop("_one")


def open_alert_counts(alerts: DataFrame) -> DataFrame:
    """Per asset_id: open alerts in total and by severity (status and severity compared exactly)."""
    sev = F.col("severity")
    return (alerts.where(F.col("status") == "open").groupBy("asset_id")
            .agg(F.count(F.lit(1)).alias("open_alerts"),
                 _count_if(sev == "HIGH").alias("open_high"),
                 _count_if(sev == "MEDIUM").alias("open_medium"),
                 _count_if(sev == "LOW").alias("open_low")))


def site_counts(assets: DataFrame, alerts: DataFrame) -> DataFrame:
    """Per site_id: assets and their open alerts by severity."""
    per_asset = open_alert_counts(alerts)
    return (assets.where(F.col("site_id").isNotNull()).select("id", "site_id")
            .join(per_asset, F.col("id") == per_asset["asset_id"], "left")
            .groupBy("site_id")
            .agg(F.count(F.lit(1)).alias("total_assets"),
                 F.coalesce(F.sum("open_high"), F.lit(0)).alias("high_alerts"),
                 F.coalesce(F.sum("open_medium"), F.lit(0)).alias("medium_alerts"),
                 F.coalesce(F.sum("open_low"), F.lit(0)).alias("low_alerts")))


def list_sites(sites: DataFrame, assets: DataFrame, alerts: DataFrame) -> DataFrame:
    """Every site with its asset count and open alerts by severity; zeros for empty sites."""
    counts = site_counts(assets, alerts)
    zero = F.lit(0).cast("bigint")
    return (sites.join(counts, sites["id"] == counts["site_id"], "left")
            .select("id", "code", "name", "address", "created_at",
                    *[F.coalesce(F.col(c), zero).alias(c)
                      for c in ("total_assets", "high_alerts", "medium_alerts", "low_alerts")]))


def site_detail(sites: DataFrame, assets: DataFrame, alerts: DataFrame, site_id: int) -> DataFrame:
    """One site's list row, with true open-alert counts."""
    return list_sites(sites.where(F.col("id") == F.lit(site_id)), assets, alerts)


def asset_rows(sites: DataFrame, assets: DataFrame, alerts: DataFrame, require_site: bool) -> DataFrame:
    """Assets with their site's code and name and their open-alert count."""
    s = sites.select(F.col("id").alias("_sid"), F.col("code").alias("site_code"), F.col("name").alias("site_name"))
    counts = open_alert_counts(alerts).select("asset_id", "open_alerts")
    joined = assets.join(s, assets["site_id"] == s["_sid"], "inner" if require_site else "left")
    return (joined.join(counts, joined["id"] == counts["asset_id"], "left")
            .withColumn("open_alerts", F.coalesce(F.col("open_alerts"), F.lit(0).cast("bigint"))))


def asset_detail(sites: DataFrame, assets: DataFrame, alerts: DataFrame) -> DataFrame:
    return asset_rows(sites, assets, alerts, require_site=False).select(
        "id", "code", "type", "status", "site_id", "created_at", "site_code", "site_name", "open_alerts")


def site_assets(sites: DataFrame, assets: DataFrame, alerts: DataFrame, site_id: int) -> DataFrame:
    return asset_rows(sites.where(F.col("id") == F.lit(site_id)),
                      assets.where(F.col("site_id") == F.lit(site_id)), alerts, require_site=True).select(
        "id", "code", "type", "status", "site_id", "created_at", "site_code", "site_name", "open_alerts")


def asset_status_view(sites: DataFrame, assets: DataFrame, alerts: DataFrame) -> DataFrame:
    return asset_rows(sites, assets, alerts, require_site=True).select(
        "id", "code", "type", "status", "site_code", "site_name", "open_alerts")


def site_status_summary(sites: DataFrame, assets: DataFrame, alerts: DataFrame, work_orders: DataFrame) -> DataFrame:
    """Per site: assets, open alerts by severity and active work orders of its assets' alerts."""
    active = (work_orders.where(F.col("status").isin("open", "in_progress"))
              .groupBy("alert_id").agg(F.count(F.lit(1)).alias("orders")))
    per_asset = (alerts.select("id", "asset_id").join(active, F.col("id") == active["alert_id"])
                 .groupBy("asset_id").agg(F.sum("orders").alias("orders")))
    per_site = (assets.where(F.col("site_id").isNotNull()).select(F.col("id").alias("_aid"), "site_id")
                .join(per_asset, F.col("_aid") == per_asset["asset_id"])
                .groupBy("site_id").agg(F.sum("orders").alias("open_work_orders")))
    base = list_sites(sites, assets, alerts)
    return (base.join(per_site, base["id"] == per_site["site_id"], "left")
            .select("id", "code", "name", "total_assets", "high_alerts", "medium_alerts", "low_alerts",
                    F.coalesce(F.col("open_work_orders"), F.lit(0)).cast("bigint").alias("open_work_orders")))


def fleet_kpis(sites: DataFrame, assets: DataFrame, alerts: DataFrame, work_orders: DataFrame) -> DataFrame:
    """One row of fleet counters over the whole tables."""
    sev = F.col("severity")
    a = alerts.where(F.col("status") == "open").agg(
        F.count(F.lit(1)).alias("open_alerts"), _count_if(sev == "HIGH").alias("open_high"),
        _count_if(sev == "MEDIUM").alias("open_medium"))
    out = sites.agg(F.count(F.lit(1)).alias("sites"))
    out = _one_row_join(out, assets.agg(F.count(F.lit(1)).alias("assets")))
    out = _one_row_join(out, a)
    out = _one_row_join(out, work_orders.agg(
        _count_if(F.col("status").isin("open", "in_progress")).alias("active_work_orders")))
    return out.select("sites", "assets", "open_alerts", "open_high", "open_medium", "active_work_orders")


def assets_by(assets: DataFrame, column: str) -> DataFrame:
    return assets.groupBy(column).agg(F.count(F.lit(1)).alias("count"))


def assets_by_site(sites: DataFrame, assets: DataFrame) -> DataFrame:
    """Asset count per site name; namesakes merge and empty names count 0."""
    per_site = assets.where(F.col("site_id").isNotNull()).groupBy("site_id").agg(F.count(F.lit(1)).alias("n"))
    return (sites.join(per_site, sites["id"] == per_site["site_id"], "left")
            .groupBy("name").agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("count")))


def rank_sites_by_risk(sites: DataFrame, assets: DataFrame, alerts: DataFrame) -> DataFrame:
    """Sites ranked by open HIGH, then MEDIUM, then LOW alerts; ties share a rank (1, 1, 3)."""
    base = list_sites(sites, assets, alerts).select("id", "code", "name", "high_alerts", "medium_alerts", "low_alerts")
    ranked = global_rank(base, ["high_alerts", "medium_alerts", "low_alerts"], name="risk_rank")
    return ranked.select("id", "code", "name", "high_alerts", "medium_alerts", "low_alerts", "risk_rank")


def _check_page(limit: int, offset: int) -> None:
    if limit < 0 or limit > MAX_PAGE:
        raise ValueError(f"limit must be between 0 and {MAX_PAGE}")
    if offset < 0:
        raise ValueError("offset must not be negative")


def _lookup(keys: DataFrame, table: DataFrame, key: str, table_key: str) -> DataFrame:
    """Rows of ``table`` whose ``table_key`` is among a bounded set of ``keys`` (a page):
    a broadcast semi join that filters the big table on the map side."""
    k = F.broadcast(keys.select(F.col(key).alias("_k")).where(F.col("_k").isNotNull()).distinct())
    return table.join(k, table[table_key] == k["_k"], "left_semi")


def asset_site_codes(assets: DataFrame, sites: DataFrame) -> DataFrame:
    """asset id -> asset_code, asset_type, site_code (null when the site is missing)."""
    s = sites.select(F.col("id").alias("_sid"), F.col("code").alias("site_code"))
    return (assets.select(F.col("id").alias("_aid"), F.col("code").alias("asset_code"),
                          F.col("type").alias("asset_type"), "site_id")
            .join(s, F.col("site_id") == s["_sid"], "left")
            .select("_aid", "asset_code", "asset_type", "site_code"))


def enrich_alerts(alerts: DataFrame, assets: DataFrame, sites: DataFrame) -> DataFrame:
    """Alerts with asset_code, asset_type and site_code; nulls when the chain breaks."""
    dims = asset_site_codes(assets, sites)
    return (alerts.join(dims, alerts["asset_id"] == dims["_aid"], "left")
            .select(*ALERT_COLUMNS, "asset_code", "asset_type", "site_code"))


def enrich_work_orders(work_orders: DataFrame, alerts: DataFrame, assets: DataFrame, sites: DataFrame) -> DataFrame:
    """Work orders with their alert's message and severity and the asset and site codes."""
    dims = asset_site_codes(assets, sites)
    al = (alerts.select(F.col("id").alias("_alid"), F.col("message").alias("alert_message"),
                        F.col("severity").alias("alert_severity"), F.col("asset_id").alias("_asid"))
          .join(dims, F.col("_asid") == dims["_aid"], "left"))
    return (work_orders.join(al, work_orders["alert_id"] == al["_alid"], "left")
            .select(*WORK_ORDER_COLUMNS, "alert_message", "alert_severity", "asset_code", "site_code"))


def filter_alerts(alerts: DataFrame, assets: DataFrame, status: str | None = None,
                  severity: str | None = None, site_id: int | None = None) -> DataFrame:
    """Optional exact filters combined with AND; empty, None or site 0 mean no filter."""
    out = alerts
    if status:
        out = out.where(F.col("status") == status)
    if severity:
        out = out.where(F.col("severity") == severity)
    if site_id:
        site_assets_ = assets.where(F.col("site_id") == F.lit(site_id)).select(F.col("id").alias("_aid"))
        out = out.join(site_assets_, out["asset_id"] == site_assets_["_aid"], "left_semi")
    return out


def list_alerts(alerts: DataFrame, assets: DataFrame, sites: DataFrame, status: str | None = None,
                severity: str | None = None, site_id: int | None = None,
                limit: int = 100, offset: int = 0) -> DataFrame:
    """One page of filtered alerts, newest first, enriched, with the total before paging."""
    _check_page(limit, offset)
    filtered = filter_alerts(alerts, assets, status, severity, site_id)
    total = filtered.agg(F.count(F.lit(1)).alias("total"))
    page = filtered.orderBy(F.col("triggered_at").desc(), F.col("id").desc()).offset(offset).limit(limit)
    needed_assets = _lookup(page, assets, "asset_id", "id")
    enriched = enrich_alerts(page, needed_assets, sites)
    return _one_row_join(enriched, total)


def list_work_orders(work_orders: DataFrame, alerts: DataFrame, assets: DataFrame, sites: DataFrame,
                     status: str | None = None, limit: int = 100, offset: int = 0) -> DataFrame:
    """One page of work orders, newest first, enriched, with the total before paging."""
    _check_page(limit, offset)
    filtered = work_orders.where(F.col("status") == status) if status else work_orders
    total = filtered.agg(F.count(F.lit(1)).alias("total"))
    page = filtered.orderBy(F.col("created_at").desc(), F.col("id").desc()).offset(offset).limit(limit)
    needed_alerts = _lookup(page, alerts, "alert_id", "id")
    needed_assets = _lookup(needed_alerts, assets, "asset_id", "id")
    enriched = enrich_work_orders(page, needed_alerts, needed_assets, sites)
    return _one_row_join(enriched, total)


def _severity_order() -> Column:
    sev = F.col("severity")
    return F.when(sev == "HIGH", 0).when(sev == "MEDIUM", 1).otherwise(2)


def alert_triage_queue(alerts: DataFrame, assets: DataFrame, k: int = 20) -> DataFrame:
    """The k open alerts to handle first: HIGH, MEDIUM, then others; newest first within each."""
    a = assets.select(F.col("id").alias("_aid"), F.col("code").alias("asset"))
    top = (alerts.where(F.col("status") == "open").join(a, F.col("asset_id") == a["_aid"])
           .withColumn("_sev", _severity_order())
           .orderBy(F.col("_sev"), F.col("triggered_at").desc(), F.col("id").desc()).limit(k))
    # k rows at most: numbering them in one window is bounded
    w = Window.orderBy(F.col("_sev"), F.col("triggered_at").desc(), F.col("id").desc())
    return top.select("id", "asset", "severity", "status", "message", "triggered_at",
                      F.row_number().over(w).alias("position"))


def recent_open_alerts(alerts: DataFrame, k: int = 5) -> DataFrame:
    """The k newest open alerts of the whole fleet with their place."""
    top = (alerts.where(F.col("status") == "open")
           .orderBy(F.col("triggered_at").desc(), F.col("id").desc()).limit(k))
    w = Window.orderBy(F.col("triggered_at").desc(), F.col("id").desc())
    return top.select(*ALERT_COLUMNS, F.row_number().over(w).alias("position"))


def asset_alert_history(alerts: DataFrame, assets: DataFrame, k: int = 10) -> DataFrame:
    """Each asset's k newest alerts of any status (per-asset limit applied before the join)."""
    w = Window.partitionBy("asset_id").orderBy(F.col("triggered_at").desc(), F.col("id").desc())
    top = alerts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= F.lit(k))
    a = assets.select(F.col("id").alias("_aid"), "code")
    return (top.join(a, top["asset_id"] == a["_aid"])
            .select("code", "id", "severity", "status", "message", "triggered_at", "rank"))


def asset_codes(assets: DataFrame) -> DataFrame:
    """Every asset code with its place in binary (code point) order."""
    return global_row_number(assets.select("code"), [F.col("code").asc()], "position")


def export_alert_report(alerts: DataFrame, assets: DataFrame, sites: DataFrame) -> DataFrame:
    e = enrich_alerts(alerts, assets, sites)
    return e.select("id", "asset_code",
                    fmt.label(F.col("severity"), fmt.SEVERITY_LABELS).alias("severity_label"),
                    fmt.label(F.col("status"), fmt.ALERT_STATUS_LABELS).alias("status_label"),
                    fmt.day_first(F.col("triggered_at")).alias("triggered"),
                    fmt.day_first(F.col("acknowledged_at")).alias("acknowledged"),
                    fmt.day_first(F.col("closed_at")).alias("closed"),
                    "message")


def export_work_order_report(work_orders: DataFrame) -> DataFrame:
    a = F.col("assigned_to")
    return work_orders.select(
        "id", "alert_id",
        fmt.label(F.col("priority"), fmt.PRIORITY_LABELS).alias("priority_label"),
        fmt.label(F.col("status"), fmt.WORK_ORDER_STATUS_LABELS).alias("status_label"),
        F.when(a.isNull() | (a == ""), F.lit(fmt.UNASSIGNED_LABEL)).otherwise(a).alias("assignee"),
        fmt.day_first(F.col("created_at")).alias("created"))


def alerts_per_day(alerts: DataFrame) -> DataFrame:
    return (alerts.groupBy(utc_date("triggered_at").alias("day"), "severity")
            .agg(F.count(F.lit(1)).alias("alerts"), _count_if(F.col("status") == "open").alias("still_open"),
                 F.count("policy_id").alias("with_policy")))


def alert_resolution_times(alerts: DataFrame, assets: DataFrame) -> DataFrame:
    """Per (site_id, severity): counts and mean minutes to acknowledge and to close."""
    a = assets.select(F.col("id").alias("_aid"), "site_id")
    minutes = lambda c: (F.unix_micros(F.col(c)) - F.unix_micros(F.col("triggered_at"))) / F.lit(60_000_000.0)
    return (alerts.join(a, alerts["asset_id"] == a["_aid"], "left")
            .groupBy("site_id", "severity")
            .agg(F.count(F.lit(1)).alias("alerts"), F.count("acknowledged_at").alias("acknowledged"),
                 F.count("closed_at").alias("closed"),
                 F.avg(minutes("acknowledged_at")).alias("avg_minutes_to_ack"),
                 F.avg(minutes("closed_at")).alias("avg_minutes_to_close")))


def work_order_backlog(work_orders: DataFrame) -> DataFrame:
    """Active orders per trimmed assignee ('unassigned' when blank) and priority."""
    who = F.regexp_replace(F.col("assigned_to"), r"(?U)^\s+|\s+$", "")
    assignee = F.when(who.isNull() | (who == ""), F.lit("unassigned")).otherwise(who)
    return (work_orders.where(F.col("status").isin("open", "in_progress"))
            .groupBy(assignee.alias("assignee"), "priority")
            .agg(F.count(F.lit(1)).alias("orders"), F.min("created_at").alias("oldest_created_at")))


def policy_fire_counts(alerts: DataFrame, policies: DataFrame) -> DataFrame:
    """Alerts per policy by current status, including unknown and null policy ids."""
    st = F.col("status")
    stats = (alerts.groupBy("policy_id")
             .agg(F.count(F.lit(1)).alias("alerts"), _count_if(st == "open").alias("open_alerts"),
                  _count_if(st == "ack").alias("ack_alerts"), _count_if(st == "closed").alias("closed_alerts"),
                  F.min("triggered_at").alias("first_triggered_at"),
                  F.max("triggered_at").alias("last_triggered_at")))
    p = policies.select(F.col("id").alias("_pid"))
    zero = F.lit(0).cast("bigint")
    return (p.join(stats, p["_pid"] == stats["policy_id"], "full")
            .select(F.coalesce(F.col("_pid"), F.col("policy_id")).alias("policy_id"),
                    *[F.coalesce(F.col(c), zero).alias(c) for c in ("alerts", "open_alerts", "ack_alerts", "closed_alerts")],
                    "first_triggered_at", "last_triggered_at"))


# Dashboard colour steps of alert counts: (yellow from, red from); None means no red step.
OPEN_ALERT_STEPS = (1, 3)
OPEN_HIGH_STEPS = (1, 3)
OPEN_MEDIUM_STEPS = (1, None)


def count_band(c: Column, steps: tuple[int, int | None]) -> Column:
    """green / yellow / red for a count by the dashboard's steps; a band starts at its bound."""
    yellow, red = steps
    out = F.when(c >= yellow, F.lit("yellow")).otherwise(F.lit("green"))
    return F.when(c >= red, F.lit("red")).otherwise(out) if red is not None else out


def asset_alert_bands(assets: DataFrame, alerts: DataFrame) -> DataFrame:
    """Every asset's open-alert count coloured as on the asset panel."""
    counts = open_alert_counts(alerts).select("asset_id", "open_alerts")
    j = assets.join(counts, assets["id"] == counts["asset_id"], "left")
    n = F.coalesce(F.col("open_alerts"), F.lit(0).cast("bigint"))
    return j.select("id", "code", n.alias("open_alerts"), count_band(n, OPEN_ALERT_STEPS).alias("band"))


def fleet_alert_bands(alerts: DataFrame) -> DataFrame:
    """Fleet-wide open HIGH and MEDIUM counts coloured as on the overview panels."""
    sev = F.col("severity")
    g = alerts.where(F.col("status") == "open").agg(_count_if(sev == "HIGH").alias("open_high"),
                                                   _count_if(sev == "MEDIUM").alias("open_medium"))
    return g.select("open_high", count_band(F.col("open_high"), OPEN_HIGH_STEPS).alias("high_band"),
                    "open_medium", count_band(F.col("open_medium"), OPEN_MEDIUM_STEPS).alias("medium_band"))


def technician_briefing(work_orders: DataFrame, alerts: DataFrame, assets: DataFrame, sites: DataFrame,
                        latest: DataFrame, hour_averages: DataFrame) -> DataFrame:
    """Active work orders with where to go, which equipment, why, and what the equipment measured lately.

    ``latest`` has a ``value`` and ``hour_averages`` an ``avg_value`` per (asset_code, metric).  They are gathered
    into one map per asset, of those assets alone that an active order concerns, before they meet the orders.
    A broken chain from order to site leaves nulls, and equipment without readings an empty map.
    """
    s = sites.select(F.col("id").alias("site_id"), F.col("code").alias("site_code"), F.col("name").alias("site_name"),
                     F.col("address").alias("site_address"))
    equipment = assets.select(F.col("id").alias("asset_id"), F.col("code").alias("asset_code"), F.col("type").alias("asset_type"), "site_id")
    why = alerts.select(F.col("id").alias("alert_id"), F.col("message").alias("alert_message"), F.col("severity").alias("alert_severity"), "asset_id")
    orders = (work_orders.where(F.col("status").isin("open", "in_progress"))
              .select("id", "priority", "assigned_to", "created_at", "alert_id")
              .join(why, "alert_id", "left").join(equipment, "asset_id", "left").join(s, "site_id", "left"))
    concerned = orders.select("asset_code").distinct()

    def by_asset(values: DataFrame, value: str, name: str) -> DataFrame:
        return (values.join(concerned, "asset_code", "left_semi").groupBy("asset_code")
                .agg(F.map_from_entries(F.collect_list(F.struct("metric", value))).alias(name)))

    empty = F.create_map().cast("map<string,double>")
    found = (orders.join(by_asset(latest, "value", "latest_values"), "asset_code", "left")
             .join(by_asset(hour_averages, "avg_value", "hour_averages"), "asset_code", "left"))
    return found.select("id", "priority", "assigned_to", "created_at", "alert_message", "alert_severity", "asset_code", "asset_type",
                        "site_code", "site_name", "site_address", F.coalesce("latest_values", empty).alias("latest_values"),
                        F.coalesce("hour_averages", empty).alias("hour_averages"))
