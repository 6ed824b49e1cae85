"""Plain-Python statement of the ingest rules, row by row, for checking the Spark jobs."""

from __future__ import annotations

import json
import math
import re
from datetime import timezone


def _decode(payload):
    try:
        text = bytes(payload).decode("utf-8")
    except UnicodeDecodeError:
        return "not_utf8", None
    try:
        v = json.loads(text)
    except ValueError:
        return "not_json", None
    if not isinstance(v, dict):
        return "not_object", None
    return None, v


def _numbers(obj):
    out = {}
    for k, v in obj.items():
        if isinstance(v, (int, float)) and not isinstance(v, bool):
            try:
                f = float(v)
            except OverflowError:
                continue
            if math.isfinite(f):
                out[k] = f
    return out


def bridge(rows):
    """rows: dicts of device_messages. Returns (records by seq, rejects by seq)."""
    seen, records, rejects = set(), {}, {}
    for r in rows:
        if r["seq"] in seen:
            continue
        seen.add(r["seq"])
        parts = r["topic"].split("/")
        if len(parts) != 3:
            rejects[r["seq"]] = "bad_topic"
            continue
        reason, body = _decode(r["payload"])
        if reason:
            rejects[r["seq"]] = reason
            continue
        member = body["metrics"] if "metrics" in body else body
        site, kind = parts[0].upper(), parts[1].upper()
        records[r["seq"]] = {
            "ts": r["received_at"], "site_code": site, "asset_type": kind,
            "asset_code": f"{site}-{kind}_{parts[2]}", "source_topic": r["topic"],
            "metrics": _numbers(member) if isinstance(member, dict) else None,
        }
    return records, rejects


def readings(rows):
    records, _ = bridge(rows)
    out = []
    for seq, rec in records.items():
        for k, v in (rec["metrics"] or {}).items():
            out.append((seq, k, v, rec["ts"], rec["ts"].astimezone(timezone.utc).date(), rec["site_code"],
                        rec["asset_type"], rec["asset_code"]))
    return out


ISO = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:?[0-9]{2})")


PLAIN = re.compile(r"-?[0-9]+(\.[0-9]+)?")
CATALOG = ["temp_out_air", "temp_supply_air", "power_kw", "vibration_level", "water_temp_in", "water_temp_out",
           "run_hours", "motor_temp", "door_cycles", "speed"]


def _iso(text):
    from datetime import datetime

    if not isinstance(text, str) or not ISO.fullmatch(text):
        return None
    try:
        return datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return None


def _bus_number(v):
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        try:
            f = float(v)
        except OverflowError:
            return None
        return f if math.isfinite(f) else None
    if isinstance(v, str) and PLAIN.fullmatch(v):
        return float(v)
    return None


def documents(rows):
    """rows: dicts of bus_records. One document per (partition, offset)."""
    out = {}
    for r in rows:
        key = (r["kafka_partition"], r["kafka_offset"])
        if key in out:
            continue
        try:
            v = json.loads(r["value"])
        except (ValueError, TypeError):
            v = None
        if not isinstance(v, dict):
            out[key] = {"ts": r["kafka_ts"], "site_code": "UNKNOWN", "asset_code": "UNKNOWN", "parse_error": True,
                        **{m: None for m in CATALOG}}
            continue
        ts = _iso(v.get("@timestamp")) or r["kafka_ts"]
        m = v.get("metrics")
        metrics = {name: (_bus_number(m.get(name)) if isinstance(m, dict) else None) for name in CATALOG}
        if metrics["door_cycles"] is not None:
            metrics["door_cycles"] = int(metrics["door_cycles"])
        out[key] = {"ts": ts, "site_code": v.get("site_code") if v.get("site_code") is not None else "UNKNOWN",
                    "asset_code": v.get("asset_code") if v.get("asset_code") is not None else "UNKNOWN",
                    "parse_error": False, **metrics}
    return out


def api_status(rows, sites, assets):
    """rows: device_messages; sites, assets: lists of dicts. seq -> (status, site_id, asset_id, points)."""
    site_by_code = {s["code"]: s["id"] for s in sites}
    asset_by_code_site = {(a["code"], a["site_id"]): a["id"] for a in assets}
    seen, out = set(), {}
    for r in rows:
        if r["seq"] in seen:
            continue
        seen.add(r["seq"])
        if len(r["topic"].split("/")) != 3:
            continue
        reason, body = _decode(r["payload"])
        if reason or "site_code" not in body:
            continue
        if not isinstance(body.get("metrics"), dict):
            out[r["seq"]] = ("bad_metrics", None, None, 0)
        elif not (isinstance(body.get("timestamp"), str) and ISO_ANY.fullmatch(body["timestamp"])):
            out[r["seq"]] = ("bad_timestamp", None, None, 0)
        elif body.get("site_code") not in site_by_code:
            out[r["seq"]] = ("unknown_site", None, None, 0)
        else:
            site = site_by_code[body["site_code"]]
            asset = asset_by_code_site.get((body.get("asset_code"), site))
            if asset is None:
                out[r["seq"]] = ("unknown_asset", site, None, 0)
            else:
                out[r["seq"]] = ("ok", site, asset, len(_numbers(body["metrics"])))
    return out


ISO_ANY = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:?[0-9]{2})?")


def daily_counts(rows):
    records, rejects = bridge(rows)
    first = {}
    for r in rows:
        first.setdefault(r["seq"], r)
    days = {}
    for seq, r in first.items():
        d = days.setdefault(r["received_at"].astimezone(timezone.utc).date(), [0, 0, 0, 0, set()])
        d[0] += 1
        if seq in records:
            d[1] += 1
            d[3] += len(records[seq]["metrics"] or {})
            d[4].add(r["topic"])
        else:
            d[2] += 1
    return {k: (v[0], v[1], v[2], v[3], len(v[4])) for k, v in days.items()}
