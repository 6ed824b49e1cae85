"""Every job with cross-check SQL returns the same rows as DuckDB running that SQL."""

import pytest

from fleetsense.plans import history, ingest, maintenance, replay, reports, rule_variants, rules, timeseries
from tests.sqlcheck import assert_same

CASES = {
    **reports.CHECKED, **timeseries.CHECKED, **maintenance.CHECKED, **rule_variants.CHECKED, **replay.CHECKED, **history.CHECKED,
    "policy_observations": (rules.policy_observations, rules.POLICY_OBSERVATIONS_SQL),
    "evaluate_policies": (rules.evaluate_policies, rules.EVALUATE_POLICIES_SQL),
    "cycle_work_orders": (rules.cycle_work_orders, rules.CYCLE_WORK_ORDERS_SQL),
    "cycle_asset_status": (rules.cycle_asset_status, rules.CYCLE_ASSET_STATUS_SQL),
    "dedupe_device_messages": (ingest.dedupe_device_messages, ingest.DEDUPE_DEVICE_MESSAGES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_small_tables(spark, sf_small, name):
    job, sql = CASES[name]
    assert_same(job(spark, sf_small), sql, sf_small)


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_tables(spark, odd_dir, name):
    job, sql = CASES[name]
    assert_same(job(spark, odd_dir), sql, odd_dir)


def test_flagship_returns_rows(spark, sf_mid):
    assert rules.evaluate_policies(spark, sf_mid).count() > 0
