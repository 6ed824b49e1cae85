"""Ingest against a row-by-row statement of the bridge rules, and hand-made edge cases."""

from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest

from fleetsense.operators import ingest
from fleetsense.plans import ingest as plans
from fleetsense.sources.schemas import schema
from tests import rowwise_ingest as ref
from tests.sqlcheck import spark_rows

T = datetime(2026, 3, 2, 12, 0, tzinfo=timezone.utc)


def _raw(spark, rows):
    return spark.createDataFrame([(i + 1, topic, body, T) for i, (topic, body) in enumerate(rows)],
                                 schema("device_messages"))


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_bridge_and_rejects_match_row_by_row_rules(spark, which, request):
    data_dir = request.getfixturevalue(which)
    rows = pq.read_table(f"{data_dir}/device_messages.parquet").to_pylist()
    records, rejects = ref.bridge(rows)
    _, got = spark_rows(plans.bridge_device_messages(spark, data_dir))
    assert {r[0]: (r[4], r[6]) for r in got} == {s: (v["asset_code"], v["metrics"]) for s, v in records.items()}
    _, got_rej = spark_rows(plans.device_message_rejects(spark, data_dir))
    assert {r[0]: r[3] for r in got_rej} == rejects
    assert not set(records) & {r[0] for r in got_rej}
    _, got_readings = spark_rows(plans.ingest_device_messages(spark, data_dir))
    assert sorted((r[0], r[1], r[2]) for r in got_readings) == sorted((r[0], r[1], r[2]) for r in ref.readings(rows))


def test_topic_and_body_cases(spark):
    # made-up topics and bodies covering each acceptance rule
    rows = [("st-1/hvac/a1", b'{"metrics": {"power_kw": 9}}'),
            ("st-1/hvac", b'{"a": 1}'), ("a/b/c/d", b'{"a": 1}'), ("a/b/c/", b'{"a": 1}'),
            ("st-1//1", b'{"a": 1}'),
            ("s/t/u", b"{bad"), ("s/t/u", b"[1]"), ("s/t/u", b"{'a':1}"), ("s/t/u", b"\xff\xfe{}"),
            ("s/t/u", b'{"power_kw": 9, "timestamp": "x"}'),
            ("s/t/u", b'{"metrics": null, "a": 1}'), ("s/t/u", b'{"metrics": 5}'),
            ("s/t/u", b'{"a": 1} trailing'), ("s/t/u", b''), ("s/t/u", b'{"a": NaN, "b": 2, "b": 3}')]
    records, rejects = ingest.bridge_device_messages(_raw(spark, rows))
    rec = {r.seq: r for r in records.collect()}
    rej = {r.seq: r.reason for r in rejects.collect()}
    assert rec[1].asset_code == "ST-1-HVAC_a1" and rec[1].metrics == {"power_kw": 9.0}
    assert rej[2] == rej[3] == rej[4] == "bad_topic"
    assert rec[5].asset_code == "ST-1-_1"
    assert (rej[6], rej[7], rej[8], rej[9]) == ("not_json", "not_object", "not_json", "not_utf8")
    assert rec[10].metrics == {"power_kw": 9.0}
    assert rec[11].metrics is None and rec[12].metrics is None
    assert rej[13] == rej[14] == "not_json"
    assert rec[15].metrics == {"b": 3.0}
    assert len(rec) + len(rej) == len(rows)


def test_bus_record_identity_and_typed_metrics(spark):
    # made-up bus records
    values = ['{"@timestamp": "2026-03-02T08:37:10.010664Z", "site_code": "S", "asset_type": "HVAC", '
              '"asset_code": "S-HVAC_1", "source_topic": "s/hvac/1", "metrics": {"power_kw": "10.8", '
              '"door_cycles": 12.9, "speed": "err"}}',
              '{"@timestamp": "2026-03-02 08:37:10", "metrics": null}',
              '<<not json>>']
    rows = [(0, i, T, v) for i, v in enumerate(values)] + [(0, 0, T, values[0])]
    docs = {r.kafka_offset: r for r in ingest.index_bus_records(spark.createDataFrame(rows, schema("bus_records"))).collect()}
    assert len(docs) == 3
    assert docs[0].metric_power_kw == 10.8 and docs[0].metric_door_cycles == 12 and docs[0].metric_speed is None
    assert docs[0].ts == datetime(2026, 3, 2, 8, 37, 10, 10664) and not docs[0].parse_error
    assert docs[1].site_code == "UNKNOWN" and docs[1].ts == datetime(2026, 3, 2, 12, 0)
    assert docs[2].parse_error and docs[2].asset_code == "UNKNOWN" and docs[2].pipeline == "telemetry"


def test_daily_counts_add_up(spark, sf_small):
    rows = plans.ingest_daily_counts(spark, sf_small).collect()
    assert all(r.accepted + r.rejected == r.messages for r in rows)
    assert sum(r.readings for r in rows) == plans.ingest_device_messages(spark, sf_small).count()


def test_bus_json_round_trip(spark, sf_small):
    from pyspark.sql import functions as F

    records, _ = ingest.bridge_device_messages(plans._raw(spark, sf_small))
    back = ingest.bus_record_json(records).select(F.from_json("value", "struct<asset_code string, metrics map<string,double>>").alias("v"))
    assert sorted(map(tuple, back.select("v.asset_code", "v.metrics").collect()), key=str) == \
        sorted(map(tuple, records.select("asset_code", "metrics").collect()), key=str)


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_bus_documents_match_row_by_row_rules(spark, which, request):
    data_dir = request.getfixturevalue(which)
    want = ref.documents(pq.read_table(f"{data_dir}/bus_records.parquet").to_pylist())
    got = {(r.kafka_partition, r.kafka_offset): r for r in plans.index_bus_records(spark, data_dir).collect()}
    assert set(got) == set(want)
    for key, w in want.items():
        g = got[key]
        assert g.ts == w["ts"].astimezone(timezone.utc).replace(tzinfo=None), key
        assert (g.site_code, g.asset_code, g.parse_error) == (w["site_code"], w["asset_code"], w["parse_error"]), key
        for m in ref.CATALOG:
            assert getattr(g, f"metric_{m}") == w[m], (key, m)


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_api_payloads_match_row_by_row_rules(spark, which, request):
    data_dir = request.getfixturevalue(which)
    rows = pq.read_table(f"{data_dir}/device_messages.parquet").to_pylist()
    sites = pq.read_table(f"{data_dir}/sites.parquet").to_pylist()
    assets = pq.read_table(f"{data_dir}/assets.parquet").to_pylist()
    want = ref.api_status(rows, sites, assets)
    got = {r.seq: (r.status, r.site_id, r.asset_id, r.inserted_points) for r in plans.ingest_api_payloads(spark, data_dir).collect()}
    assert got == want


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_daily_counts_match_row_by_row_rules(spark, which, request):
    data_dir = request.getfixturevalue(which)
    want = ref.daily_counts(pq.read_table(f"{data_dir}/device_messages.parquet").to_pylist())
    got = {r.event_date: (r.messages, r.accepted, r.rejected, r.readings, r.distinct_topics)
           for r in plans.ingest_daily_counts(spark, data_dir).collect()}
    assert got == want
