"""Whole rule-engine cycles and rule edges on the small made-up fleet.

Every reading, alert and policy built below is made up for the tests."""

import math
from datetime import timedelta

from pyspark.sql import functions as F

from fleetsense.operators import rules
from fleetsense.plans import rule_store
from fleetsense.sources.schemas import schema
from tests.fleet import AS_OF, fleet, frame, readings


def _store(spark, scratch):
    _, assets, _ = fleet(spark)
    store = f"{scratch}/store"
    rule_store.init_rule_store(store, frame(spark, "alerts", []), frame(spark, "work_orders", []), assets)
    return store


def _cycle(spark, store, rows, as_of):
    _, _, policies = fleet(spark)
    return rule_store.run_rule_cycle(spark, store, frame(spark, "measurements", rows), policies, as_of)


def test_normal_values_raise_nothing(spark, scratch):
    store = _store(spark, scratch)
    out = _cycle(spark, store, readings(), AS_OF)
    assert out["alerts"].count() == 0
    assert {r.status for r in out["assets"].collect()} == {"OK"}


def test_anomalous_cycle_then_repeat_then_ack(spark, scratch):
    store = _store(spark, scratch)
    rows = readings(anomalous=True)
    out = _cycle(spark, store, rows, AS_OF)
    alerts = out["alerts"].collect()
    # both pumps lack flow (HIGH), the filter is clogged and the cold room is damp (MEDIUM)
    assert sorted(a.severity for a in alerts) == ["HIGH", "HIGH", "MEDIUM", "MEDIUM"]
    assert out["work_orders"].count() == 4
    assert sorted(r.status for r in out["assets"].collect()) == ["CRITICAL", "CRITICAL", "WARNING", "WARNING"]
    # the same readings one cycle later raise nothing: every pair has an open alert
    again = _cycle(spark, store, rows, AS_OF + timedelta(minutes=2))
    assert again["alerts"].count() == 0 and again["work_orders"].count() == 0
    # retrying a cycle replaces its own output instead of adding to it
    retry = _cycle(spark, store, rows, AS_OF)
    assert retry["alerts"].count() == 4
    assert rule_store.read_store_table(spark, store, "alerts").count() == 4
    assert rule_store.read_store_table(spark, store, "work_orders").count() == 4


def test_acknowledged_alert_is_raised_again_and_status_never_falls(spark, scratch):
    _, assets, policies = fleet(spark)
    m = frame(spark, "measurements", readings(anomalous=True))
    new = rules.evaluate_policies(m, assets, policies, frame(spark, "alerts", []), AS_OF).withColumn("id", F.lit(1).cast("bigint"))
    acked = new.where("asset_id = 1 AND policy_id = 22").withColumn("status", F.lit("ack"))
    still_open = new.where("NOT (asset_id = 1 AND policy_id = 22)")
    alerts = (acked.unionByName(still_open).withColumn("acknowledged_at", F.lit(None).cast("timestamp"))
              .withColumn("closed_at", F.lit(None).cast("timestamp")).select(*schema("alerts").fieldNames()))
    later = rules.evaluate_policies(m, assets, policies, alerts, AS_OF + timedelta(minutes=2)).collect()
    assert [(r.asset_id, r.policy_id) for r in later] == [(1, 22)]
    # closing everything and sending normal values changes no status back
    critical = assets.withColumn("status", F.lit("CRITICAL"))
    calm = frame(spark, "measurements", readings())
    none = rules.evaluate_policies(calm, critical, policies, frame(spark, "alerts", []), AS_OF)
    after = rules.escalate_asset_status(critical, none).collect()
    assert {r.status for r in after} == {"CRITICAL"}


def test_runtime_counters(spark):
    _, assets, policies = fleet(spark)
    rows = readings(overrides={"MILL-7-PUMP_a": {"strokes": 750001.0}, "FARM-2-CHILLER_milk": {"humidity": 65.5}})
    new = rules.evaluate_policies(frame(spark, "measurements", rows), assets, policies, frame(spark, "alerts", []), AS_OF)
    got = {(r.asset_id, r.severity): r.message for r in new.collect()}
    assert got[(1, "LOW")] == "Seal change due - Valeur: 750001.00, Seuil: 750000.0"
    assert got[(4, "MEDIUM")] == "Cold room damp - Valeur: 65.50, Seuil: 65.0"
    orders = rules.open_work_orders(new, AS_OF).collect()
    assert [(o.asset_id, o.priority) for o in orders] == [(4, "MEDIUM")]
    status = {r.id: r.status for r in rules.escalate_asset_status(assets, new).collect()}
    assert status[1] == "OK" and status[4] == "WARNING"


def _one_series(spark, values, policy, as_of=AS_OF, step_seconds=60):
    """Policy 99 on asset 1 with readings oldest first, one per ``step_seconds`` ending at as_of."""
    _, assets, _ = fleet(spark)
    pol = frame(spark, "maintenance_policies", [policy])
    n = len(values)
    rows = [(i + 1, "DOCK-3-HVAC_roof", "DOCK-3", "HVAC", policy[2], float(v),
             as_of - timedelta(seconds=step_seconds * (n - 1 - i)), as_of) for i, v in enumerate(values)]
    obs = rules.observe_policies(frame(spark, "measurements", rows), assets, pol, as_of).collect()
    return obs[0] if obs else None


def _policy(rule, threshold, condition, window):
    from tests.fleet import T0
    return (99, "HVAC", "m", rule, threshold, condition, window, "HIGH", "Test", True, T0)


def test_window_mean_edges(spark):
    assert _one_series(spark, [19.0, 21.0], _policy("threshold", 20.0, ">", 15)).fires is False  # mean exactly 20
    # one reading at exactly as_of - 15 minutes is inside the window, one second earlier is not
    inside = _one_series(spark, [30.0], _policy("threshold", 20.0, ">", 15), as_of=AS_OF)
    assert inside.fires
    _, assets, _ = fleet(spark)
    pol = frame(spark, "maintenance_policies", [_policy("threshold", 20.0, ">", 15)])
    for offset, expected in ((0, True), (1, False)):
        ts = AS_OF - timedelta(minutes=15, seconds=offset)
        m = frame(spark, "measurements", [(1, "DOCK-3-HVAC_roof", "DOCK-3", "HVAC", "m", 30.0, ts, ts)])
        assert rules.observe_policies(m, assets, pol, AS_OF).first().fires is expected


def test_latest_value_has_no_age_limit(spark):
    obs = _one_series(spark, [600.0], _policy("runtime", 500.0, ">", None), step_seconds=365 * 86400)
    assert obs.observed == 600.0 and obs.fires


def test_rate_of_change_reads_window_as_sample_count(spark):
    assert _one_series(spark, [99.0, 1.0, 9.0, 2.0], _policy("rate_of_change", 5.0, ">", 3)).observed == 9.0
    assert _one_series(spark, [7.0], _policy("rate_of_change", 5.0, ">", 3)).observed is None
    assert _one_series(spark, [7.0, 8.0], _policy("rate_of_change", 5.0, ">", 1)).observed is None
    assert _one_series(spark, [7.0, 8.0], _policy("rate_of_change", 5.0, ">", -2)).observed is None


def test_means_hold_for_every_finite_value(spark):
    for values, mean in (([1e30, 3e30], 2e30), ([1.5e308, 1.5e308], 1.5e308), ([1e-13, 3e-13], 2e-13), ([0.1, 0.3], 0.2)):
        assert math.isclose(_one_series(spark, values, _policy("threshold", 0.0, ">", 15)).observed, mean, rel_tol=1e-12)


def test_peak_over_a_large_sample_count(spark):
    values = [50.0] + [float(i % 7) for i in range(1439)]
    assert _one_series(spark, values, _policy("rate_of_change", 5.0, ">", 1440)).observed == 50.0
    assert _one_series(spark, [99.0, *values], _policy("rate_of_change", 5.0, ">", 1440)).observed == 50.0


def test_any_number_of_policies(spark):
    _, assets, _ = fleet(spark)
    one = frame(spark, "maintenance_policies", [_policy("threshold", 20.0, ">", 15)])
    many = one.drop("id").crossJoin(spark.range(10_001)).select(*one.columns)
    m = frame(spark, "measurements", [(1, "DOCK-3-HVAC_roof", "DOCK-3", "HVAC", "m", 30.0, AS_OF, AS_OF)])
    assert rules.observe_policies(m, assets, many, AS_OF).where("fires").count() == 10_001


def test_instant_threshold_uses_latest(spark):
    obs = _one_series(spark, [7.0, 5.0], _policy("threshold", 5.0, "=", 0))
    assert obs.observed == 5.0 and obs.fires
    assert _one_series(spark, [7.0, 5.0], _policy("threshold", 5.0, "!=", 0)).fires is False


def test_tied_timestamps_take_higher_point_id(spark):
    _, assets, _ = fleet(spark)
    pol = frame(spark, "maintenance_policies", [_policy("runtime", 500.0, ">", None)])
    m = frame(spark, "measurements", [(2, "DOCK-3-HVAC_roof", "DOCK-3", "HVAC", "m", 600.0, AS_OF, AS_OF),
                                      (1, "DOCK-3-HVAC_roof", "DOCK-3", "HVAC", "m", 400.0, AS_OF, AS_OF)])
    assert rules.observe_policies(m, assets, pol, AS_OF).first().observed == 600.0


def test_open_alert_without_policy_suppresses_nothing(spark):
    _, assets, policies = fleet(spark)
    alerts = frame(spark, "alerts", [(1, 1, None, AS_OF, "HIGH", "open", "free text", None, None, None)])
    m = frame(spark, "measurements", readings(anomalous=True))
    assert rules.evaluate_policies(m, assets, policies, alerts, AS_OF).count() == 4


def test_unregistered_codes_are_never_evaluated(spark):
    _, assets, policies = fleet(spark)
    rows = [(1, "DOCK-9-HVAC_roof", "DOCK-9", "CHILLER", "humidity", 99.0, AS_OF, AS_OF)]
    assert rules.evaluate_policies(frame(spark, "measurements", rows), assets, policies,
                                   frame(spark, "alerts", []), AS_OF).count() == 0


def test_cycle_on_tail_equals_cycle_on_history(spark, sf_small):
    from fleetsense.operators import tails
    from fleetsense.sources.tables import read_tables

    m, assets, policies, alerts = read_tables(spark, sf_small, "measurements", "assets", "maintenance_policies", "alerts")
    for as_of in ("2026-03-03 12:00:00+00:00", "2026-03-05 00:00:00+00:00"):
        from fleetsense.functions.timeparams import as_utc

        t = as_utc(as_of)
        whole = rules.evaluate_policies(m, assets, policies, alerts, t)
        on_tail = rules.evaluate_policies(tails.rule_tail(m, policies, t), assets, policies, alerts, t)
        assert sorted(whole.collect()) == sorted(on_tail.collect())


def test_consecutive_breaches_need_all_newest_five(spark):
    from fleetsense.operators import rule_variants

    _, assets, _ = fleet(spark)
    pol = frame(spark, "maintenance_policies", [_policy("threshold", 20.0, ">", 15)])

    def fires(values):
        rows = [(i + 1, "DOCK-3-HVAC_roof", "DOCK-3", "HVAC", "m", v, AS_OF - timedelta(minutes=len(values) - i), AS_OF)
                for i, v in enumerate(values)]
        return rule_variants.consecutive_breach_rule(frame(spark, "measurements", rows), assets, pol, AS_OF).collect()

    hit = fires([10.0, 21.0, 22.0, 23.0, 24.0, 25.0])
    assert len(hit) == 1 and hit[0].first_ts == (AS_OF - timedelta(minutes=5)).replace(tzinfo=None)
    assert fires([21.0, 22.0, 19.0, 24.0, 25.0, 26.0]) == []
    assert fires([21.0, 22.0, 23.0, 24.0]) == []


def test_cycle_ids_continue_the_serials(spark, sf_small, scratch):
    from fleetsense.sources.tables import read_tables

    m, alerts, orders, assets, policies = read_tables(spark, sf_small, "measurements", "alerts", "work_orders",
                                                      "assets", "maintenance_policies")
    store = f"{scratch}/store"
    rule_store.init_rule_store(store, alerts, orders, assets)
    out = rule_store.run_rule_cycle(spark, store, m, policies, "2026-03-05T00:00:00Z")
    top = alerts.agg(F.max("id")).first()[0]
    new_ids = sorted(r.id for r in out["alerts"].collect())
    assert new_ids == list(range(top + 1, top + 1 + len(new_ids)))
    all_ids = [r.id for r in rule_store.read_store_table(spark, store, "alerts").collect()]
    assert len(all_ids) == len(set(all_ids))
    order_ids = [r.id for r in rule_store.read_store_table(spark, store, "work_orders").collect()]
    assert len(order_ids) == len(set(order_ids))


def test_empty_catalogue_and_empty_telemetry(spark):
    from fleetsense.operators import replay, tails

    _, assets, policies = fleet(spark)
    none_active = policies.withColumn("active", F.lit(False))
    m = frame(spark, "measurements", readings(anomalous=True))
    no_alerts = frame(spark, "alerts", [])
    assert rules.evaluate_policies(m, assets, none_active, no_alerts, AS_OF).count() == 0
    assert tails.rule_tail(m, none_active, AS_OF).count() == 0
    empty = frame(spark, "measurements", [])
    assert rules.evaluate_policies(empty, assets, policies, no_alerts, AS_OF).count() == 0
    backtest = replay.policy_backtest_hourly(empty, assets, policies, AS_OF - timedelta(hours=2), AS_OF).collect()
    assert len(backtest) == 3 * 5 and all(r.violating_assets == 0 for r in backtest)
    assert replay.replay_alerts(empty, assets, policies, no_alerts, frame(spark, "alert_changes", []),
                                AS_OF - timedelta(hours=2), AS_OF).count() == 0


def test_replayed_alerts_wait_for_a_release_after_the_last_one(spark):
    from fleetsense.operators import replay

    _, assets, policies = fleet(spark)
    policies = policies.withColumn("window_minutes", F.lit(0)).where("rule_type = 'threshold'").limit(1)
    p, a = policies.first(), assets.join(policies, assets["type"] == policies["asset_type"]).select(assets["*"]).first()
    first = AS_OF - timedelta(hours=8)
    beyond = p.threshold + {">": 1, ">=": 1, "<": -1, "<=": -1}[p.condition]
    m = frame(spark, "measurements", [(1, a.code, "S", a.type, p.metric, float(beyond), first, first)])
    # Made-up alert of the pair, and changes to it: at hours 0, 2.5 and 5, of which one is no release.
    alerts = frame(spark, "alerts", [(1, a.id, p.id, first, p.severity, "open", "made up", 1.0, None, None)])
    changes = frame(spark, "alert_changes", [(1, first, 1, "ack"), (1, first + timedelta(hours=2.5), 2, "closed"), (1, first + timedelta(hours=5), 3, "open"),
                                             (1, first + timedelta(hours=2.75), 4, "ack")])
    got = replay.replay_alerts(m, assets.where(F.col("id") == a.id), policies, alerts, changes, first, AS_OF).collect()
    ticks = sorted(r.triggered_at for r in got)
    assert len(ticks) == 2 and ticks[1] - ticks[0] == timedelta(hours=3)
    assert {(r.severity, r.metric_value) for r in got} == {(p.severity, float(beyond))}
