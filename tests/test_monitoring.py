"""The monitoring loop on a small made-up fleet: a restart between two ticks, a quiet spell, an acknowledgement, a new asset."""

from datetime import datetime, timedelta, timezone

import pytest

from fleetsense.sources.schemas import schema
from fleetsense.sources.tables import read_table_stream
from fleetsense.streaming.monitoring import current_status, read_alerts, read_work_orders, start_monitoring

T0 = datetime(2026, 5, 1, 8, 0, tzinfo=timezone.utc)


def at(minutes, seconds=0):
    return T0 + timedelta(minutes=minutes, seconds=seconds)


@pytest.fixture()
def world(spark, scratch):
    def put(name, rows, mode="overwrite"):
        spark.createDataFrame(rows, schema(name)).coalesce(1).write.mode(mode).parquet(f"{scratch}/{name}.parquet")

    def run():
        start_monitoring(read_table_stream(spark, f"{scratch}/device_messages.parquet", "device_messages", 1), f"{scratch}/store",
                         *[f"{scratch}/{t}.parquet" for t in ("assets", "maintenance_policies", "alerts", "alert_changes")],
                         f"{scratch}/checkpoint", at(0), every_seconds=120, trigger={"availableNow": True}).awaitTermination()
    return put, run


def test_loop_over_two_sessions(spark, scratch, world):
    put, run = world
    old = at(-9999)
    assets = [(1, "S-PUMP_a", "PUMP", 1, "OK", old), (2, "S-PUMP_b", "PUMP", 1, "OK", old)]
    put("assets", assets)
    put("maintenance_policies", [(7, "PUMP", "heat", "threshold", 50.0, ">", 4, "HIGH", "Hot", True, old),
                                 (8, "PUMP", "heat", "rate_of_change", 90.0, ">", 2, "LOW", "Peak", True, old)])
    # A stored alert of pump a and policy 7, so that changes of it release that pair.
    put("alerts", [(5, 1, 7, old, "HIGH", "closed", "made up", 60.0, None, None)])
    put("alert_changes", [(5, at(1), 1, "ack")])
    put("device_messages", [
        (1, "s/pump/a", bytearray(b'{"metrics": {"heat": 60}}'), at(1)),
        (2, "s/pump/b", bytearray(b'{"metrics": {"heat": 40}}'), at(1)),
        (3, "s/pump/b", bytearray(b"not json"), at(2)),
        (4, "s/pump/a", bytearray(b'{"metrics": {"heat": 95}}'), at(2, 30)),
    ])
    run()

    def alerts():
        found = read_alerts(spark, f"{scratch}/store", spark.read.parquet(f"{scratch}/alerts.parquet"),
                            spark.read.parquet(f"{scratch}/alert_changes.parquet"), at(60)).collect()
        return sorted((r.asset_id, r.policy_id, (r.triggered_at.replace(tzinfo=timezone.utc) - T0).seconds // 60, r.severity, r.metric_value,
                       r.released_at and (r.released_at.replace(tzinfo=timezone.utc) - T0).seconds // 60) for r in found)

    # Tick 2 has run: the newest message came after it.  The release at minute 1 was before the alert.
    assert alerts() == [(1, 7, 2, "HIGH", 60.0, None)]
    assert spark.read.parquet(f"{scratch}/store/rejects").select("seq", "reason").collect() == [(3, "not_json")]

    # Between ticks 2 and 4 the loop stops.  Meanwhile somebody acknowledges the alert, and an asset is added at minute 7.
    put("alert_changes", [(5, at(5), 2, "ack"), (5, at(5), 2, "ack"), (5, at(9), 3, "closed")], "append")
    put("assets", assets + [(3, "S-PUMP_c", "PUMP", 1, None, at(7))])
    put("device_messages", [
        (4, "s/pump/a", bytearray(b'{"metrics": {"heat": 95}}'), at(2, 30)),  # delivered again
        (5, "s/pump/c", bytearray(b'{"metrics": {"heat": 70}}'), at(5)),
    ], "append")
    # A quiet spell: nothing but the time arrives.
    put("device_messages", [(None, None, None, at(20))], "append")
    run()
    assert alerts() == [
        (1, 7, 2, "HIGH", 60.0, 5),
        (1, 7, 6, "HIGH", 95.0, 9),     # mean over minutes 2 to 6; from tick 8 on no reading is left, so the release at 9 raises none
        (1, 8, 4, "LOW", 95.0, None),   # highest of the newest two
        (3, 7, 8, "HIGH", 70.0, None),  # the asset's first tick
    ]
    orders = read_work_orders(spark, f"{scratch}/store").collect()
    assert sorted((r.asset_id, r.priority, r.status) for r in orders) == [(1, "HIGH", "open"), (1, "HIGH", "open"), (3, "HIGH", "open")]
    status = current_status(spark, f"{scratch}/store", spark.read.parquet(f"{scratch}/assets.parquet"))
    assert {r.id: r.status for r in status.collect()} == {1: "CRITICAL", 2: "OK", 3: "CRITICAL"}
    assert spark.read.parquet(f"{scratch}/store/readings").count() == 4
