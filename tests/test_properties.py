"""Properties of the rule cycle on generated readings for the small made-up fleet (all
generated rows are made up for the tests)."""

from datetime import timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetsense.operators import rules
from fleetsense.plans import rule_store
from tests.fleet import ANOMALOUS, AS_OF, ASSETS, NORMAL, fleet, frame

RANK = {"OK": 0, "WARNING": 1, "CRITICAL": 2}


@st.composite
def readings(draw):
    rows, pid = [], 1
    for _, code, kind, _, _, _ in ASSETS:
        site = "-".join(code.split("-")[:2])
        for metric, normal in NORMAL[kind].items():
            high = ANOMALOUS[kind].get(metric, normal * 1.5)
            for _ in range(draw(st.integers(0, 4))):
                low, top = sorted((normal * 0.5, high * 1.2))
                value = draw(st.floats(min_value=low, max_value=top, allow_nan=False))
                age = draw(st.integers(0, 40 * 60))
                ts = AS_OF - timedelta(seconds=age)
                rows.append((pid, code, site, kind, metric, round(value, 2), ts, ts))
                pid += 1
    return rows


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=readings())
def test_cycle_laws(spark, tmp_path_factory, rows):
    _, assets, policies = fleet(spark)
    m = frame(spark, "measurements", rows)
    store = str(tmp_path_factory.mktemp("store"))
    rule_store.init_rule_store(store, frame(spark, "alerts", []), frame(spark, "work_orders", []), assets)
    first = rule_store.run_rule_cycle(spark, store, m, policies, AS_OF)
    new = first["alerts"].collect()
    # orders match new HIGH and MEDIUM alerts one to one
    orders = sorted(r.alert_id for r in first["work_orders"].collect())
    assert orders == sorted(a.id for a in new if a.severity in ("HIGH", "MEDIUM"))
    # status never falls
    before = {r.id: r.status for r in assets.collect()}
    after = {r.id: r.status for r in first["assets"].collect()}
    assert all(RANK[after[i]] >= RANK[before[i]] for i in before)
    # evaluating the same moment again, once its alerts are written, raises nothing
    written = rule_store.read_store_table(spark, store, "alerts")
    assert rules.evaluate_policies(m, assets, policies, written, AS_OF).count() == 0
    # input order does not matter
    shuffled = m.orderBy(F.rand(7)).repartition(5)
    again = rules.evaluate_policies(shuffled, assets, policies, frame(spark, "alerts", []), AS_OF)
    assert sorted(map(tuple, again.select("asset_id", "policy_id", "message").collect())) == \
        sorted((a.asset_id, a.policy_id, a.message) for a in new)
