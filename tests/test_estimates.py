"""Approximate queries within their stated error, and the false-alarm model's held-out AUC."""

import os

import duckdb
import numpy as np
import pytest

from fleetsense.plans import learning, timeseries


def _rank_ok(sorted_values, estimate, q, tol=0.01):
    n = len(sorted_values)
    lo = np.searchsorted(sorted_values, estimate, side="left")
    hi = np.searchsorted(sorted_values, estimate, side="right")
    # any position among equal values, or between two values, counts
    return (lo - tol * n) <= q * n <= (hi + tol * n)


def test_metric_quantiles_rank_error(spark, sf_mid):
    con = duckdb.connect()
    df = con.execute(f"SELECT asset_type, metric, value FROM '{sf_mid}/measurements.parquet' "
                     "WHERE value IS NOT NULL AND isfinite(value)").fetchdf()
    groups = {k: np.sort(g.value.to_numpy()) for k, g in df.groupby(["asset_type", "metric"])}
    rows = timeseries.metric_quantiles_approx(spark, sf_mid).collect()
    assert len(rows) == len(groups)
    for r in rows:
        values = groups[(r.asset_type, r.metric)]
        assert r.n == len(values)
        for q, est in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert _rank_ok(values, est, q)


def test_distinct_assets_within_five_percent(spark, sf_mid):
    con = duckdb.connect()
    exact = dict(con.execute(f"SELECT date_trunc('hour', ts AT TIME ZONE 'UTC'), count(DISTINCT asset_code) FROM "
                             f"'{sf_mid}/measurements.parquet' WHERE value IS NOT NULL GROUP BY 1").fetchall())
    for r in timeseries.distinct_reporting_assets_approx(spark, sf_mid).collect():
        assert abs(r.assets_estimate - exact[r.bucket_start]) <= 0.05 * exact[r.bucket_start]


def test_lag_quantiles_rank_error(spark, sf_mid):
    con = duckdb.connect()
    df = con.execute(f"SELECT site_code, (epoch_us(received_at) - epoch_us(ts)) / 1e6 AS lag "
                     f"FROM '{sf_mid}/measurements.parquet'").fetchdf()
    groups = {k: np.sort(g.lag.to_numpy()) for k, g in df.groupby("site_code")}
    for r in timeseries.ingest_lag_quantiles_approx(spark, sf_mid).collect():
        values = groups[r.site_code]
        assert r.n == len(values) and abs(r.max_lag - values[-1]) < 1e-6
        assert _rank_ok(values, r.p50_lag, 0.5) and _rank_ok(values, r.p99_lag, 0.99)


def _auc(labels, scores):
    labels, scores = np.asarray(labels), np.asarray(scores)
    pos, neg = scores[labels == 1], scores[labels == 0]
    wins = sum((neg < p).sum() + 0.5 * (neg == p).sum() for p in pos)
    return wins / (len(pos) * len(neg))


def test_false_alarm_model_beats_the_bar(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    if not os.path.isdir(data_dir):
        pytest.skip("no sf0.1 tables")
    rows = learning.false_alarm_classifier(spark, data_dir).collect()
    labels = [r.label for r in rows]
    assert labels.count(1) >= 20 and labels.count(0) >= 20
    assert all(0.0 <= r.p_false_alarm <= 1.0 for r in rows)
    assert all(r.id % 5 == 0 for r in rows)
    assert _auc(labels, [r.p_false_alarm for r in rows]) >= 0.65
