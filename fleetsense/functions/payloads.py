"""Strict JSON decoding of message bodies, as Arrow-batched pandas UDFs.

Spark's JSON readers are lenient in ways that change results here: they accept single
quotes and trailing text, and the variant parser refuses ``NaN``.  A body must be exactly
one JSON value (``NaN`` and ``Infinity`` literals allowed, a repeated key keeps its last
value), which is what Python's ``json`` module implements.  Decoding is the only per-row
Python step; it runs on the executors in Arrow batches and returns compact arrays that the
rest of the plan handles in the JVM.
"""

from __future__ import annotations

import json
import math
import re
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, StringType, StructField, StructType


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


_KEYS, _VALUES = ArrayType(StringType()), ArrayType(DoubleType())
DEVICE_BODY = _struct(("reason", StringType()), ("has_metrics_key", BooleanType()), ("metric_keys", _KEYS),
                      ("metric_values", _VALUES), ("has_site_code", BooleanType()), ("site_code", StringType()),
                      ("asset_code", StringType()), ("timestamp", StringType()))
BUS_BODY = _struct(("is_object", BooleanType()), ("ts_text", StringType()), ("site_code", StringType()),
                   ("asset_type", StringType()), ("asset_code", StringType()), ("source_topic", StringType()),
                   ("metric_keys", _KEYS), ("metric_values", _VALUES))

# Ship this module's code with each task, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PLAIN_DECIMAL = re.compile(r"-?[0-9]+(\.[0-9]+)?")


def _clean_text(s: str) -> str:
    """Text that Arrow can carry: lone surrogates from escapes become U+FFFD."""
    return s.encode("utf-8", "surrogatepass").decode("utf-8", "replace") if any(0xD800 <= ord(c) <= 0xDFFF for c in s) else s


def _is_number(v) -> bool:
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def finite_numbers(obj: dict) -> tuple[list[str], list[float]]:
    """Keys whose value is a finite JSON number, with the value as a double."""
    keys, values = [], []
    # Cleaned keys may become equal; as with repeated keys, the last value stands.
    for k, v in {_clean_text(k): v for k, v in obj.items()}.items():
        if _is_number(v):
            try:
                f = float(v)
            except OverflowError:
                continue
            if math.isfinite(f):
                keys.append(k)
                values.append(f)
    return keys, values


def parse_strict(raw: bytes | str):
    """(reason, value): reason is None, 'not_utf8', 'not_json' or 'not_object'."""
    if isinstance(raw, (bytes, bytearray, memoryview)):
        try:
            raw = bytes(raw).decode("utf-8")
        except UnicodeDecodeError:
            return "not_utf8", None
    try:
        try:
            value = json.loads(raw)
        except json.JSONDecodeError:
            return "not_json", None
        except ValueError:
            # Valid JSON with an integer too long for Python to parse; as a double it is infinite.
            value = json.loads(raw, parse_int=float)
    except (ValueError, RecursionError):
        return "not_json", None
    if not isinstance(value, dict):
        return "not_object", None
    return None, value


def _text(v):
    if v is None:
        return None
    return _clean_text(v) if isinstance(v, str) else json.dumps(v)


def decode_device_body(raw: bytes) -> tuple:
    reason, body = parse_strict(raw)
    if reason:
        return (reason, False, None, None, False, None, None, None)
    has_metrics = "metrics" in body
    member = body["metrics"] if has_metrics else body
    keys, values = finite_numbers(member) if isinstance(member, dict) else (None, None)
    site, asset, stamp = body.get("site_code"), body.get("asset_code"), body.get("timestamp")
    return (None, has_metrics, keys, values, "site_code" in body,
            _clean_text(site) if isinstance(site, str) else None,
            _clean_text(asset) if isinstance(asset, str) else None,
            _clean_text(stamp) if isinstance(stamp, str) else None)


def _bus_number(v):
    if _is_number(v):
        try:
            f = float(v)
        except OverflowError:
            return None
        return f if math.isfinite(f) else None
    if isinstance(v, str) and PLAIN_DECIMAL.fullmatch(v):
        return float(v)
    return None


def decode_bus_value(raw: str) -> tuple:
    reason, body = parse_strict(raw) if raw is not None else ("not_json", None)
    if reason:
        return (False, None, None, None, None, None, None, None)
    m = body.get("metrics")
    keys, values = None, None
    if isinstance(m, dict):
        keys, values = [], []
        for k, v in {_clean_text(k): v for k, v in m.items()}.items():
            f = _bus_number(v)
            if f is not None:
                keys.append(k)
                values.append(f)
    return (True, _text(body.get("@timestamp")) if isinstance(body.get("@timestamp"), str) else None,
            _text(body.get("site_code")), _text(body.get("asset_type")), _text(body.get("asset_code")),
            _text(body.get("source_topic")), keys, values)


def _frame(rows: list[tuple], schema: StructType) -> pd.DataFrame:
    return pd.DataFrame.from_records(rows, columns=schema.fieldNames())


def _device_body(payloads: pd.Series) -> pd.DataFrame:
    return _frame([decode_device_body(p) for p in payloads], DEVICE_BODY)


def _bus_value(values: pd.Series) -> pd.DataFrame:
    return _frame([decode_bus_value(v) for v in values], BUS_BODY)


# Marked non-deterministic only so the optimizer never copies the call into a pushed-down
# filter: each body is decoded exactly once per row.
device_body = F.pandas_udf(_device_body, DEVICE_BODY).asNondeterministic()
bus_value = F.pandas_udf(_bus_value, BUS_BODY).asNondeterministic()
