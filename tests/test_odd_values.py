"""Expected results written out by hand for values that ordinary data rarely holds."""

import json

from pyspark.sql import functions as F

from fleetsense.functions.formatting import shortest_decimal, two_decimals
from fleetsense.functions.payloads import finite_numbers, parse_strict
from fleetsense.operators import ingest, integrity, reports
from fleetsense.sources.schemas import schema
from tests.fleet import AS_OF, T0, frame


def test_numbers_print_in_full(spark):
    values = [1e17, 1e-13, -2.5e-9, 1.25e8, 123456789.125, 1e20, 0.5, -0.005]
    rows = spark.createDataFrame([(v,) for v in values], "v double").select(two_decimals(F.col("v")), shortest_decimal(F.col("v"))).collect()
    assert [r[1] for r in rows] == ["100000000000000000.0", "0.0000000000001", "-0.0000000025", "125000000.0",
                                    "123456789.125", "100000000000000000000.0", "0.5", "-0.005"]
    assert [r[0] for r in rows][:1] == ["100000000000000000.00"] and rows[4][0] == "123456789.13"


def test_long_integers_and_equal_keys_are_valid():
    reason, value = parse_strict('{"a": ' + "9" * 5000 + ', "b": 1}')
    assert reason is None and finite_numbers(value) == (["b"], [1.0])
    keys, values = finite_numbers(json.loads('{"\\ud800": 1, "\\ud801": 2}'))
    assert len(keys) == 1 and values == [2.0]


def test_null_metrics_keep_their_key(spark):
    row = spark.createDataFrame([(AS_OF, "S", "HVAC", "S-HVAC_1", "t", None)],
                                "ts timestamp, site_code string, asset_type string, asset_code string, source_topic string, "
                                "metrics map<string,double>")
    assert json.loads(ingest.bus_record_json(row).first()["value"])["metrics"] is None


def test_unknown_policy_ids_delete_nothing(spark):
    alerts = frame(spark, "alerts", [(1, 1, 77, AS_OF, "HIGH", "open", "m", 1.0, None, None), (2, 1, 5, AS_OF, "HIGH", "open", "m", 1.0, None, None)])
    policies = frame(spark, "maintenance_policies", [(5, "HVAC", "m", "runtime", 1.0, ">", None, "LOW", "d", True, T0)])
    sites, assets, orders = (frame(spark, n, []) for n in ("sites", "assets", "work_orders"))
    out = integrity.cascade_delete(sites, assets, alerts, orders, policies, [], [5, 77])
    assert {tuple(r) for r in out["affected"].collect()} == {("maintenance_policies", 5, "deleted"), ("alerts", 2, "policy_nulled")}
    assert {r["id"]: r["policy_id"] for r in out["alerts"].collect()} == {1: 77, 2: None}


def test_unicode_blanks_around_an_assignee(spark):
    order = dict.fromkeys(schema("work_orders").fieldNames())
    rows = [{**order, "id": i, "status": "open", "priority": "LOW", "assigned_to": who, "created_at": AS_OF}
            for i, who in enumerate([" Ada ", "Ada", "  "])]
    found = reports.work_order_backlog(spark.createDataFrame(rows, schema("work_orders"))).collect()
    assert {r["assignee"]: r["orders"] for r in found} == {"Ada": 2, "unassigned": 1}


def test_a_broken_metric_name_on_the_bus_does_not_stop_indexing(spark):
    from datetime import datetime

    from fleetsense.operators.ingest import index_bus_records

    # Made-up record whose metric name is half a surrogate pair.
    rows = [(0, 1, datetime(2026, 3, 3), '{"metrics": {"\\ud800": 1, "power_kw": 2}}')]
    df = spark.createDataFrame(rows, "kafka_partition int, kafka_offset long, kafka_ts timestamp, value string")
    assert index_bus_records(df).select("metric_power_kw", "parse_error").collect() == [(2.0, False)]


def test_false_alarms_without_orders_to_learn_from(spark):
    from fleetsense.operators.false_alarms import false_alarm_scores
    from tests.fleet import T0, frame

    orders = frame(spark, "work_orders", [(5, 1, T0, T0, "done", "HIGH", None, None), (10, 1, T0, T0, "cancelled", "HIGH", None, None)])
    others = [frame(spark, t, []) for t in ("alerts", "maintenance_policies", "assets")]
    assert {(r.id, r.label, r.p_false_alarm) for r in false_alarm_scores(orders, *others).collect()} == {(5, 0, 0.5), (10, 1, 0.5)}


def test_text_files_as_a_bus_are_stored_once(spark, scratch):
    from fleetsense.sources.messages import read_bus_records, write_bus_records
    from fleetsense.streaming.jobs import start_bus_indexing

    def run(*values):
        write_bus_records(spark.createDataFrame([(v,) for v in values], "value string").coalesce(1), "text", f"{scratch}/bus-{len(values)}")
        records = read_bus_records(spark, "text", f"{scratch}/bus-*", streaming=True)
        start_bus_indexing(records, f"{scratch}/documents", f"{scratch}/checkpoint", {"availableNow": True}).awaitTermination()
        return sorted(r.asset_code for r in spark.read.parquet(f"{scratch}/documents").collect())

    record = '{"@timestamp": "2026-03-03T00:00:00Z", "asset_code": "%s"}'
    assert run(record % "a", record % "b") == ["a", "b"]
    # After a restart only the new file is read; an equal record in it is one of its own.
    assert run(record % "b", record % "c", "not json") == ["UNKNOWN", "a", "b", "b", "c"]
