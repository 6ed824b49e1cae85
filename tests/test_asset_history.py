"""Health periods, precursors, repair effects, briefings and early warnings on made-up rows with results written by hand."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from fleetsense.operators import asset_history, reports
from fleetsense.operators.alert_audit import alert_evidence_audit
from fleetsense.operators.early_warning import breach_early_warning
from fleetsense.operators.equipment_usage import daily_counter_usage, peer_comparison
from fleetsense.operators.past_repairs import similar_past_repairs
from tests.fleet import frame

T0 = datetime(2026, 4, 6, 22, 0, tzinfo=timezone.utc)


def at(hours):
    return T0 + timedelta(hours=hours)


def alert(i, asset, policy, hours, severity="HIGH", status="open", closed=None):
    return i, asset, policy, at(hours), severity, status, "made up", 1.0, None, None if closed is None else at(closed)


def asset(i, code, kind="PUMP", site=1):
    return i, code, kind, site, "OK", at(-99)


def hours(t):
    return None if t is None else (t.replace(tzinfo=timezone.utc) - T0).total_seconds() / 3600


def test_health_periods(spark):
    alerts = frame(spark, "alerts", [
        alert(1, 1, 7, 0, "MEDIUM", "closed", 4), alert(2, 1, 7, 1, "HIGH", "closed", 2),   # critical inside warning
        alert(3, 1, 7, 4, "MEDIUM", "closed", 5),                                           # touches the first: one period
        alert(4, 1, 7, 30, "HIGH", "closed", 31), alert(5, 1, 8, 30, "HIGH", "closed", 55),  # equal start, over midnight
        alert(6, 1, 7, 57, "HIGH", "ack", 58), alert(7, 1, 7, 59, "LOW"),                   # acknowledged ones last until the end
        alert(8, 2, 7, 3, "HIGH", "closed"), alert(9, 2, 7, 3, "HIGH", "closed", 3), alert(10, 2, 7, 61), alert(11, 2, 7, 5, "HIGH", "Closed", 9),
        alert(12, 99, 7, 1)])
    found = asset_history.asset_health_timeline(alerts, frame(spark, "assets", [asset(1, "a"), asset(2, "b")]), at(60)).collect()
    assert sorted((r.code, hours(r.start_ts), hours(r.end_ts), r.health) for r in found) == [
        ("a", 0, 1, "WARNING"), ("a", 1, 2, "CRITICAL"), ("a", 2, 5, "WARNING"), ("a", 30, 55, "CRITICAL"), ("a", 57, 60, "CRITICAL")]


def test_precursors_count_each_alert_once(spark):
    alerts = frame(spark, "alerts", [
        alert(1, 1, 7, 0), alert(2, 1, 8, 1), alert(3, 1, 8, 23), alert(4, 1, 8, 24),  # many followers count once
        alert(5, 1, 7, 24), alert(6, 1, 7, 48.5),                                      # the first at the same instant as alert 4
        alert(7, 2, 8, 0), alert(8, 1, None, 2), alert(9, 3, 7, 0), alert(10, 3, 8, 24), alert(11, 4, 7, 0), alert(12, 4, 8, 24.01)])
    found = {(r.policy_id, r.next_policy_id): (r.alerts, r.followed, r.preceded, r.followed_share)
             for r in asset_history.alert_precursors(alerts).collect()}
    # 7: alert 1 and 9 are followed; 5 is preceded.  8: 2 and 3 are followed by 5, as 4 is not by 6; all but 7 and 12 come after a 7 within a day.
    assert found == {(7, 8): (5, 2, 1, 0.4), (8, 7): (6, 2, 4, 2 / 6)}


def test_repairs_compare_the_days_around_them(spark):
    policies = frame(spark, "maintenance_policies", [(7, "PUMP", "heat", "threshold", 50.0, ">", 5, "HIGH", "Hot", True, at(-99)),
                                                     (8, "PUMP", "flow", "runtime", 5.0, "<", None, "LOW", "Low", True, at(-99))])
    alerts = frame(spark, "alerts", [alert(1, 1, 7, 0), alert(2, 1, None, 0), alert(3, 99, 7, 0)])
    orders = frame(spark, "work_orders", [
        (1, 1, at(30), at(32), "done", "HIGH", None, None), (2, 2, at(31), at(80), "done", "LOW", None, None),  # they overlap
        (3, 3, at(30), at(32), "done", "HIGH", None, None), (4, 1, at(30), None, "done", "HIGH", None, None),
        (5, 1, at(30), at(32), "cancelled", "HIGH", None, None)])
    points = [(6, 60.0), (5.99, 999.0), (29.99, 40.0), (30, 70.0), (32, 80.0), (32.01, 45.0), (56, 35.0), (56.01, 99.0)]
    readings = frame(spark, "measurements", [(i, "a", "s", "PUMP", "heat", v, at(h), at(h)) for i, (h, v) in enumerate(points)]
                     + [(90, "a", "s", "PUMP", "heat", float("nan"), at(20), at(20)), (91, "b", "s", "PUMP", "heat", 99.0, at(20), at(20))])
    found = asset_history.maintenance_effect(orders, alerts, frame(spark, "assets", [asset(1, "a"), asset(2, "b")]), policies, readings).collect()
    assert {(r.work_order_id, r.policy_id): tuple(r)[4:] for r in found} == {
        (1, 7): (True, 2, 2, 50.0, 40.0, 1, 0, True), (1, 8): (False, 0, 0, None, None, 0, 0, None),
        (2, 7): (False, 2, 0, 55.0, None, 1, 0, None), (2, 8): (False, 0, 0, None, None, 0, 0, None)}


def test_briefing_with_broken_chains(spark):
    sites = frame(spark, "sites", [(1, "S", "Mill", "Weir lane", at(-99))])
    assets = frame(spark, "assets", [asset(1, "a"), asset(2, "b ", site=77)])
    alerts = frame(spark, "alerts", [alert(1, 1, 7, 0), alert(2, 2, 7, 0), alert(3, 99, 7, 0)])
    orders = frame(spark, "work_orders", [(i, a, at(0), None, s, "HIGH", None, None)
                                          for i, (a, s) in enumerate([(1, "open"), (2, "in_progress"), (3, "open"), (44, "open"), (1, "done")])])
    latest = spark.createDataFrame([("a", "heat", 1.5), ("a", "Heat ", 2.5), ("b", "heat", 9.0)], "asset_code string, metric string, value double")
    hour = spark.createDataFrame([("a", "heat", 1.25)], "asset_code string, metric string, avg_value double")
    found = {r.id: tuple(r)[4:] for r in reports.technician_briefing(orders, alerts, assets, sites, latest, hour).collect()}
    assert found == {
        0: ("made up", "HIGH", "a", "PUMP", "S", "Mill", "Weir lane", {"heat": 1.5, "Heat ": 2.5}, {"heat": 1.25}),
        1: ("made up", "HIGH", "b ", "PUMP", None, None, None, {}, {}),
        2: ("made up", "HIGH", None, None, None, None, None, {}, {}), 3: (None, None, None, None, None, None, None, {}, {})}


def warning_fleet(spark):
    """Pumps that run hot for three hours before they pass the threshold, and others that never do."""
    policies = frame(spark, "maintenance_policies", [(7, "PUMP", "heat", "threshold", 50.0, ">", 5, "HIGH", "Hot", True, at(-99))])
    rows = []
    for a in range(12):
        for h in range(60):
            hot = a % 2 and (h + a) % 12 >= 8
            passed = a % 2 and (h + a) % 12 == 11
            rows.append((len(rows), f"p{a}", "s", "PUMP", "heat", 55.0 if passed else 45.0 + a / 9 if hot else 20.0 + a, at(h + 0.5), at(h + 0.5)))
    return frame(spark, "measurements", rows), frame(spark, "assets", [asset(a, f"p{a}") for a in range(12)]), policies


def test_warnings_know_nothing_of_later_readings(spark):
    readings, assets, policies = warning_fleet(spark)

    def scores(measurements):
        return {(r.asset_id, hours(r.cut)): (r.p_breach, r.label) for r in
                breach_early_warning(measurements, assets, policies, at(40), at(40), at(58)).collect()}

    found = scores(readings)
    breaching, calm = ([p for p, label in found.values() if label == x] for x in (1, 0))
    assert len(found) == 12 * 19 and sum(b > c for b in breaching for c in calm) > 0.8 * len(breaching) * len(calm)
    # Later values, and earlier ones that arrive later, must not change a probability.
    late = F.col("ts") > F.lit(at(50))
    changed = readings.withColumn("value", F.when(late, 99.0).otherwise(F.col("value"))).unionByName(
        readings.where(~late).withColumns({"value": F.lit(99.0), "received_at": F.lit(at(50.5)), "point_id": F.col("point_id") + 10_000}))
    again = scores(changed)
    assert all(abs(again[k][0] - p) < 1e-9 for k, (p, _) in found.items() if k[1] <= 50)


def test_warnings_without_anything_to_learn(spark):
    readings, assets, policies = warning_fleet(spark)
    found = breach_early_warning(readings, assets, policies, at(-5), at(40), at(41)).collect()
    assert len(found) == 24 and {r.p_breach for r in found} == {0.5}


def point(i, code, metric, value, ts, received=None):
    return i, code, "s", "PUMP", metric, value, at(ts), at(ts if received is None else received)


def test_reliability_counts_failures_that_began_earlier(spark):
    alerts = frame(spark, "alerts", [alert(1, 1, 7, -5, "HIGH", "closed", 3), alert(2, 1, 7, 10, "HIGH", "closed", 14), alert(3, 1, 7, 38),
                                     alert(4, 2, 7, 10, "MEDIUM")])
    assets = frame(spark, "assets", [asset(1, "a"), asset(2, "b"), asset(3, "c", site=None)])
    found = {r.site_id: tuple(r)[2:] for r in asset_history.reliability_report(alerts, assets, at(0), at(40)).collect()}
    # Down for 3, 4 and 2 of 80 hours; the last failure is not over yet.
    assert found == {1: (2, 2, 9.0, 1 - 9 / 80, 71 / 2, 4.0), None: (1, 0, 0.0, 1.0, None, None)}


def test_incidents_join_at_exactly_the_gap(spark):
    minutes = [(1, 1, 50, "LOW", "closed"), (2, 2, 80, "odd", "ack"), (3, 1, 110, "MEDIUM", "open"), (4, 1, 141, "odd", "closed"), (6, 2, 50, "LOW", "closed"),
               (5, 3, 60, "HIGH", "open")]
    alerts = frame(spark, "alerts", [alert(i, a, 7, m / 60, severity, status) for i, a, m, severity, status in minutes])
    assets = frame(spark, "assets", [asset(1, "a"), asset(2, "b"), asset(3, "c", site=None)])
    found = sorted((round(hours(r.start_ts) * 60), round(hours(r.end_ts) * 60), *tuple(r)[3:]) for r in asset_history.alert_incidents(alerts, assets).collect())
    assert found == [(50, 110, 4, 2, 2, "MEDIUM", 1), (141, 141, 1, 1, 0, None, 4)]


def test_usage_over_midnight_gaps_and_resets(spark):
    # The first midnight is at hour 2, the next at 26 and 50.
    rows = [point(1, "a", "run_hours", 100.0, 0), point(2, "a", "run_hours", 104.0, 4), point(3, "a", "run_hours", 999.0, 4),
            point(4, "a", "run_hours", 10.0, 26), point(5, "a", "run_hours", 9.0, 50), point(6, "a", "heat", 1.0, 1), point(7, "b", "run_hours", 5.0, 1)]
    found = {str(r.day): (r.used, r.covered_hours, r.resets) for r in daily_counter_usage(frame(spark, "measurements", rows)).collect()}
    assert found == {"2026-04-06": (2.0, 2.0, 0), "2026-04-07": (12.0, 24.0, 1), "2026-04-08": (-1.0, 24.0, 0)}


def test_peers_of_an_even_number(spark):
    assets = frame(spark, "assets", [asset(i, c) for i, c in enumerate("abcd")] + [asset(9, "z", "HVAC")])
    rows = [point(i, c, "heat", v, 0.5) for i, (c, v) in enumerate([("a", 1.0), ("b", 2.0), ("b", 4.0), ("c", 5.0), ("d", 100.0), ("z", 7.0)])]
    rows.append(point(20, "a", "heat", 8.0, 2.5))
    found = {r.asset_id: tuple(r)[2:] for r in peer_comparison(frame(spark, "measurements", rows), assets).collect()}
    assert found == {0: (2, -1.5, 0, 1), 1: (1, -1.0, 0, 1), 2: (1, 1.0, 1, 0), 3: (1, 96.0, 1, 0), 9: (1, 0.0, 0, 0)}


def test_similar_repairs_prefer_the_same_asset_then_the_value(spark):
    values = {1: (1, 10.0), 2: (1, 90.0), 3: (2, 11.0), 4: (2, 9.0), 5: (3, 10.0), 6: (3, 12.0)}
    alerts = frame(spark, "alerts", [(i, a, 7, at(0), "HIGH", "open", "made up", v, None, None) for i, (a, v) in values.items()])
    orders = frame(spark, "work_orders", [(100, 1, at(0), None, "open", "HIGH", None, None)] + [
        (i, i, at(0), at(i), "done", "HIGH", f"tech {i}", None) for i in range(2, 7)] + [(7, 2, at(0), at(99), "done", "HIGH", None, None)])
    found = similar_past_repairs(orders, alerts, at(50)).orderBy("rank").collect()
    assert [tuple(r)[:6] for r in found] == [(100, 1, 2, True, 2.0, "tech 2"), (100, 2, 5, False, 5.0, "tech 5"), (100, 3, 4, False, 4.0, "tech 4")]


def test_audit_tells_late_readings(spark):
    policies = frame(spark, "maintenance_policies", [
        (1, "PUMP", "heat", "threshold", 50.0, ">", 60, "HIGH", "Mean", True, at(-99)), (2, "PUMP", "heat", "runtime", 50.0, ">", None, "HIGH", "Latest", False, at(-99)),
        (3, "HVAC", "heat", "rate_of_change", 50.0, ">", 2, "HIGH", "Peak", True, at(-99)), (4, "PUMP", "flow", "runtime", 1.0, ">", None, "LOW", "None", True, at(-99))])
    rows = [point(1, "a", "heat", 60.0, -30), point(2, "a", "heat", 70.0, 1.2)] + [point(3 + i, "a", "heat", 10.0, 1.3 + i / 100, 5) for i in range(9)]
    alerts = frame(spark, "alerts", [alert(i, 1, p, t) for i, (p, t) in enumerate([(1, 2), (2, 2), (3, 2), (4, 2), (2, 1), (1, 9), (2, 9), (None, 2), (99, 2)])])
    found = {r.alert_id: (r.observed_then, r.observed_all, r.verdict) for r in alert_evidence_audit(
        alerts, frame(spark, "assets", [asset(1, "a")]), policies, frame(spark, "measurements", rows), newest=1).collect()}
    assert found == {0: (70.0, 16.0, "late_data"), 1: (70.0, 10.0, "late_data"), 2: (70.0, 10.0, "late_data"), 3: (None, None, "no_data"),
                     4: (60.0, 60.0, "confirmed"), 5: (None, None, "no_data"), 6: (10.0, 10.0, "unsupported")}
