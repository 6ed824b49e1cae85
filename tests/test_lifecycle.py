"""Change logs: hand-made cases and order independence.

The alerts, orders and change requests built below are made up for the tests."""

from datetime import datetime, timedelta, timezone

from fleetsense.operators import lifecycle
from fleetsense.plans import maintenance
from fleetsense.sources.schemas import schema

T = datetime(2026, 3, 1, tzinfo=timezone.utc)


def test_alert_ack_close_reopen(spark):
    alerts = spark.createDataFrame([(1, 1, 1, T, "HIGH", "open", "m", 1.0, None, None)], schema("alerts"))
    t1, t2, t3 = (T + timedelta(hours=h) for h in (1, 2, 3))
    changes = spark.createDataFrame([(1, t1, 1, "ack"), (1, t2, 2, "closed"), (1, t3, 3, "open"),
                                     (1, t3, 4, "resolved"), (7, t3, 5, "ack")], schema("alert_changes"))
    out, rejected = lifecycle.apply_alert_changes(alerts, changes)
    row = out.first()
    assert (row.status, row.acknowledged_at, row.closed_at) == ("open", t1.replace(tzinfo=None), t2.replace(tzinfo=None))
    assert sorted((r.seq, r.reason) for r in rejected.collect()) == [(4, "invalid_status"), (5, "unknown_id")]


def test_work_order_fields_and_rejection(spark):
    orders = spark.createDataFrame([(1, 1, T, None, "open", "HIGH", None, None)], schema("work_orders"))
    t = [T + timedelta(hours=h) for h in range(5)]
    changes = spark.createDataFrame([
        (1, t[1], 1, None, "a", None), (1, t[2], 2, None, None, "note"), (1, t[3], 3, "cancelled", "", None),
        (1, t[4], 4, "DONE", "b", "ignored")], schema("work_order_changes"))
    out, rejected = lifecycle.apply_work_order_changes(orders, changes)
    row = out.first()
    assert (row.status, row.assigned_to, row.notes, row.closed_at) == ("cancelled", "", "note", None)
    assert [r.reason for r in rejected.collect()] == ["invalid_status"]


def test_whole_log_equals_time_ordered_pieces(spark, sf_small, scratch):
    alerts = spark.read.parquet(f"{sf_small}/alerts.parquet")
    changes = spark.read.parquet(f"{sf_small}/alert_changes.parquet")
    whole = lifecycle.apply_alert_changes(alerts, changes)[0]
    middle = changes.selectExpr("percentile_approx(changed_at, 0.5) AS t").first().t
    first, _ = lifecycle.apply_alert_changes(alerts, changes.where(changes.changed_at <= middle))
    first.write.parquet(f"{scratch}/first")
    second, _ = lifecycle.apply_alert_changes(spark.read.parquet(f"{scratch}/first"),
                                              changes.where(changes.changed_at > middle))
    assert sorted(whole.collect()) == sorted(second.collect())


def test_integrity_findings_on_odd_tables(spark, odd_dir):
    report = maintenance.check_constraints(spark, odd_dir)
    assert report.count() > 0
    assert report.count() == report.dropDuplicates(["table_name", "row_id", "rule", "column_name"]).count()
