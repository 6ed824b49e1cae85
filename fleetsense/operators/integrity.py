"""Integrity of the entity tables: declared constraints, cascades and business invariants.

Checks are predicates and keyed aggregates over each table; the report is their union, so
the cost is one scan per table plus one shuffle per uniqueness or foreign-key rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetsense.sources import schemas as S

REPORT_COLUMNS = ["table_name", "row_id", "rule", "column_name"]


def _findings(df: DataFrame, table: str, rule: str, column: str, broken: Column) -> DataFrame:
    return df.where(broken).select(F.lit(table).alias("table_name"), F.col("id").alias("row_id"),
                                   F.lit(rule).alias("rule"), F.lit(column).alias("column_name"))


def _unique(df: DataFrame, table: str, column: str) -> DataFrame:
    dup = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    rows = df.join(dup.select(F.col(column).alias("_v")), df[column] == F.col("_v"), "left_semi")
    return _findings(rows, table, "unique", column, F.lit(True))


def _foreign_key(df: DataFrame, table: str, column: str, parent: DataFrame) -> DataFrame:
    keys = parent.select(F.col("id").alias("_pk")).distinct()
    orphans = df.where(F.col(column).isNotNull()).join(keys, df[column] == keys["_pk"], "left_anti")
    return _findings(orphans, table, "foreign_key", column, F.lit(True))


def _row_rules(df: DataFrame, table: str, rules: list[tuple[str, str, Column]]) -> DataFrame:
    """All row-level rules of one table from a single scan: an array of broken
    (rule, column) pairs per row, exploded."""
    found = F.array(*[F.when(broken, F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column_name")))
                      for rule, col, broken in rules])
    return (df.select(F.col("id").alias("row_id"), F.explode(F.filter(found, lambda x: x.isNotNull())).alias("f"))
            .select(F.lit(table).alias("table_name"), "row_id", "f.rule", "f.column_name"))


def check_constraints(sites: DataFrame, assets: DataFrame, policies: DataFrame, alerts: DataFrame,
                      work_orders: DataFrame) -> DataFrame:
    """One row per broken not-null, length, enum, unique or foreign-key rule, row and column."""
    tables = {"sites": sites, "assets": assets, "maintenance_policies": policies, "alerts": alerts,
              "work_orders": work_orders}
    rules: dict[str, list] = {t: [] for t in tables}
    not_null = {"sites": ["code", "name"], "assets": ["code", "type"],
                "maintenance_policies": ["asset_type", "metric", "rule_type", "threshold", "condition", "severity",
                                         "description"],
                "alerts": ["severity", "message"]}
    for t, cols in not_null.items():
        rules[t] += [("not_null", c, F.col(c).isNull()) for c in cols]
    lengths = [("sites", "code", 20), ("sites", "name", 100), ("assets", "code", 50),
               ("maintenance_policies", "asset_type", 20), ("maintenance_policies", "metric", 50),
               ("work_orders", "assigned_to", 100)]
    for t, c, n in lengths:
        rules[t].append(("length", c, F.char_length(c) > n))
    enums = [("assets", "type", S.ASSET_TYPES), ("assets", "status", S.ASSET_STATUSES),
             ("maintenance_policies", "rule_type", S.RULE_TYPES), ("maintenance_policies", "condition", S.CONDITIONS),
             ("maintenance_policies", "severity", S.SEVERITIES), ("alerts", "severity", S.SEVERITIES),
             ("alerts", "status", S.ALERT_STATUSES), ("work_orders", "priority", S.SEVERITIES),
             ("work_orders", "status", S.WORK_ORDER_STATUSES)]
    for t, c, values in enums:
        rules[t].append(("enum", c, F.col(c).isNotNull() & ~F.col(c).isin(values)))
    parts = [_row_rules(tables[t], t, r) for t, r in rules.items() if r]
    parts += [_unique(sites, "sites", "code"), _unique(assets, "assets", "code")]
    parts += [_unique(df, t, "id") for t, df in tables.items()]
    parts += [_foreign_key(assets, "assets", "site_id", sites), _foreign_key(alerts, "alerts", "asset_id", assets),
              _foreign_key(alerts, "alerts", "policy_id", policies),
              _foreign_key(work_orders, "work_orders", "alert_id", alerts)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def cascade_delete(sites: DataFrame, assets: DataFrame, alerts: DataFrame, work_orders: DataFrame,
                   policies: DataFrame, site_ids: list[int], policy_ids: list[int]) -> dict[str, DataFrame]:
    """Rows affected by deleting sites and policies, and the five tables after it.

    Returns {"affected": (table_name, row_id, action), "sites": ..., "assets": ..., "alerts": ...,
    "work_orders": ..., "maintenance_policies": ...}.
    """
    gone_sites = sites.where(F.col("id").isin(site_ids)).select(F.col("id").alias("_k"))
    gone_assets = assets.join(gone_sites, assets["site_id"] == gone_sites["_k"], "left_semi").select(F.col("id").alias("_k"))
    gone_alerts = alerts.join(gone_assets, alerts["asset_id"] == gone_assets["_k"], "left_semi").select(F.col("id").alias("_k"))
    gone_orders = (work_orders.join(gone_alerts, work_orders["alert_id"] == gone_alerts["_k"], "left_semi")
                   .select(F.col("id").alias("_k")))
    gone_policies = policies.where(F.col("id").isin(policy_ids)).select(F.col("id").alias("_k"))
    alerts_left = alerts.join(gone_alerts, alerts["id"] == gone_alerts["_k"], "left_anti")
    # Only policies that exist are deleted; they are no more than the ids asked for.
    alerts_left = alerts_left.join(F.broadcast(gone_policies.select(F.col("_k").alias("_gone")).distinct()),
                                   F.col("policy_id") == F.col("_gone"), "left")
    nulled = alerts_left.where("_gone is not null").select(F.col("id").alias("_k"))

    def tag(df: DataFrame, table: str, action: str) -> DataFrame:
        return df.select(F.lit(table).alias("table_name"), F.col("_k").alias("row_id"), F.lit(action).alias("action"))

    affected = (tag(gone_sites, "sites", "deleted").unionByName(tag(gone_assets, "assets", "deleted"))
                .unionByName(tag(gone_alerts, "alerts", "deleted"))
                .unionByName(tag(gone_orders, "work_orders", "deleted"))
                .unionByName(tag(gone_policies, "maintenance_policies", "deleted"))
                .unionByName(tag(nulled, "alerts", "policy_nulled")).distinct())
    policy_id = F.when(F.col("_gone").isNotNull(), F.lit(None).cast("bigint")).otherwise(F.col("policy_id"))
    return {
        "affected": affected,
        "sites": sites.where(~F.col("id").isin(site_ids)),
        "assets": assets.join(gone_assets, assets["id"] == gone_assets["_k"], "left_anti"),
        "alerts": alerts_left.select(*[policy_id.alias(c) if c == "policy_id" else F.col(c) for c in S.ALERT_COLUMNS]),
        "work_orders": work_orders.join(gone_orders, work_orders["id"] == gone_orders["_k"], "left_anti"),
        "maintenance_policies": policies.where(~F.col("id").isin(policy_ids)),
    }


def duplicate_open_alerts(alerts: DataFrame) -> DataFrame:
    """(asset, policy) pairs with more than one open alert, and the one to keep."""
    return (alerts.where((F.col("status") == "open") & F.col("policy_id").isNotNull())
            .groupBy("asset_id", "policy_id")
            .agg(F.count(F.lit(1)).alias("open_alerts"), F.min("triggered_at").alias("first_triggered_at"),
                 F.max("triggered_at").alias("last_triggered_at"),
                 F.min_by("id", F.struct("triggered_at", "id")).alias("keep_id"))
            .where(F.col("open_alerts") > 1))


def work_order_consistency(alerts: DataFrame, work_orders: DataFrame) -> DataFrame:
    """Findings: missing_order, extra_orders, low_alert_order and orphan_order."""
    per_alert = work_orders.groupBy("alert_id").agg(F.count(F.lit(1)).alias("orders"))
    a = alerts.select(F.col("id").alias("_aid"), "severity")
    j = a.join(per_alert, a["_aid"] == per_alert["alert_id"], "full")
    known, named = F.col("_aid").isNotNull(), F.col("alert_id").isNotNull()
    sev = F.col("severity")
    findings = [
        ("missing_order", known & ~named & sev.isin("HIGH", "MEDIUM"), F.col("_aid"), F.lit(0).cast("bigint")),
        ("extra_orders", known & named & (F.col("orders") >= 2), F.col("_aid"), F.col("orders")),
        ("low_alert_order", known & named & (sev == "LOW"), F.col("_aid"), F.col("orders")),
        ("orphan_order", ~known & named, F.col("alert_id"), F.col("orders")),
    ]
    out = None
    for name, cond, alert_id, orders in findings:
        part = j.where(cond).select(F.lit(name).alias("finding"), alert_id.alias("alert_id"), orders.alias("orders"))
        out = part if out is None else out.unionByName(part)
    return out
