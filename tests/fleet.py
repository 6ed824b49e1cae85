"""A small made-up fleet for unit tests: a mill with two pumps, a dock with a roof ventilator and
a farm with a milk chiller, watched by five policies.  All rows here are invented for the tests."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from fleetsense.sources.schemas import schema

AS_OF = datetime(2026, 3, 5, 12, 0, tzinfo=timezone.utc)
T0 = datetime(2026, 1, 1, tzinfo=timezone.utc)

SITES = [(11, "MILL-7", "Old mill", "Weir lane", T0), (12, "DOCK-3", "Grain dock", None, T0), (13, "FARM-2", "Hill farm", None, T0)]
ASSETS = [(1, "MILL-7-PUMP_a", "PUMP", 11, "OK", T0), (2, "MILL-7-PUMP_b", "PUMP", 11, "OK", T0),
          (3, "DOCK-3-HVAC_roof", "HVAC", 12, "OK", T0), (4, "FARM-2-CHILLER_milk", "CHILLER", 13, "OK", T0)]
POLICIES = [
    (21, "PUMP", "rssi", "threshold", -90.0, "<", 30, "LOW", "Weak radio signal", True, T0),
    (22, "PUMP", "flow_lpm", "threshold", 12.5, "<", 20, "HIGH", "Flow too low", True, T0),
    (23, "HVAC", "filter_dp", "rate_of_change", 220.0, ">=", 4, "MEDIUM", "Filter clogged", True, T0),
    (24, "CHILLER", "humidity", "threshold", 65.0, ">", None, "MEDIUM", "Cold room damp", True, T0),
    (25, "PUMP", "strokes", "runtime", 750000.0, ">", None, "LOW", "Seal change due", True, T0),
]
NORMAL = {"PUMP": {"rssi": -60.0, "flow_lpm": 40.0, "strokes": 12000.0},
          "HVAC": {"filter_dp": 90.0, "supply_fan_hz": 33.0},
          "CHILLER": {"humidity": 48.0}}
ANOMALOUS = {"PUMP": {"flow_lpm": 6.25}, "HVAC": {"filter_dp": 260.0}, "CHILLER": {"humidity": 81.0}}


def readings(as_of=AS_OF, minutes=15, anomalous=False, overrides=None, start_id=1):
    """Measurements every 25 s over the ``minutes`` before ``as_of`` for all assets."""
    rows, pid = [], start_id
    for _, code, kind, _, _, _ in ASSETS:
        values = dict(NORMAL[kind])
        if anomalous:
            values.update(ANOMALOUS[kind])
        values.update((overrides or {}).get(code, {}))
        for k in range(minutes * 60 // 25 + 1):
            ts = as_of - timedelta(seconds=25 * k)
            for metric, v in values.items():
                rows.append((pid, code, code.split("-")[0] + "-" + code.split("-")[1], kind, metric, float(v), ts, ts))
                pid += 1
    return rows


def frame(spark, name, rows):
    return spark.createDataFrame(rows, schema(name))


def fleet(spark):
    return frame(spark, "sites", SITES), frame(spark, "assets", ASSETS), frame(spark, "maintenance_policies", POLICIES)
