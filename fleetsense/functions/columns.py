"""Predicates and small expressions over columns."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def finite(c: Column | str) -> Column:
    """Non-null, not NaN and not infinite."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(INF))


def compare(value: Column, threshold: Column, condition: Column) -> Column:
    """A policy comparator: true only for a known condition that holds; null never fires."""
    test = (F.when(condition == ">", value > threshold)
            .when(condition == "<", value < threshold)
            .when(condition == ">=", value >= threshold)
            .when(condition == "<=", value <= threshold)
            .when(condition == "=", value == threshold)
            .otherwise(F.lit(False)))
    return F.coalesce(test, F.lit(False))


def _floor_micros(c: Column | str, unit: int) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.timestamp_micros(F.floor(F.unix_micros(c) / F.lit(unit)).cast("long") * F.lit(unit))


def hour_bucket(c: Column | str) -> Column:
    """Start of the UTC hour holding a timestamp, whatever the session time zone."""
    return _floor_micros(c, 3_600_000_000)


def minute_bucket(c: Column | str) -> Column:
    """Start of the minute holding a timestamp."""
    return _floor_micros(c, 60_000_000)


def utc_text(c: Column | str, pattern: str) -> Column:
    """A timestamp printed with ``pattern`` as UTC wall time, whatever the session time zone."""
    c = F.col(c) if isinstance(c, str) else c
    session_zone = F.current_timezone()
    return F.date_format(F.to_utc_timestamp(c, session_zone), pattern)


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """later - earlier in seconds, as a double with microsecond precision."""
    later = F.col(later) if isinstance(later, str) else later
    earlier = F.col(earlier) if isinstance(earlier, str) else earlier
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


# Values of up to six decimals are summed as whole millionths, others scaled down so that no sum overflows.
_MILLION = 1e6
_SCALE = 2.0 ** 40


def mean_terms(value: Column | str) -> tuple[Column, Column]:
    """A finite value as two terms, one of them zero, whose sums give :func:`mean_of_sums`.

    Values of up to six decimals are whole numbers of millionths: their sum does not depend on
    the order of the rows, so a retry can never flip a comparison against a threshold.  Any
    other value is summed as a double."""
    value = F.col(value) if isinstance(value, str) else value
    millionths = F.rint(value * _MILLION)
    held = (F.abs(value) < 1e9) & (millionths / _MILLION == value)
    return (F.when(held, millionths).otherwise(F.lit(0.0)).cast("bigint").cast("decimal(18,0)"),
            F.when(held, F.lit(0.0)).otherwise(value / _SCALE))


def mean_of_sums(fixed: Column, scaled: Column, count: Column) -> Column:
    """Mean of ``count`` values from the sums of their :func:`mean_terms`."""
    return fixed.cast("double") / _MILLION / count + scaled / count * _SCALE


def utc_date(c: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    c = F.col(c) if isinstance(c, str) else c
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


# ISO-8601 date-time with a 'T', optional fraction and a 'Z' or numeric offset.
ISO_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:?[0-9]{2})$"


def iso_timestamp(text: Column) -> Column:
    """The instant an ISO-8601 date-time string names, or null for anything else."""
    return F.when(text.rlike(ISO_DATETIME), text.try_cast("timestamp"))


# (ts, seq) packed into one decimal(38,0): microseconds * 1e20 + (seq + 2^63).  The key orders
# exactly like the pair, and being fixed-width it lets "latest by (ts, seq)" run as a hash
# aggregate with map-side partial results instead of sorting every reading.
_SHIFT = Decimal(10**20)
_OFFSET = Decimal(2**63)


def order_key(ts: Column | str, seq: Column | str) -> Column:
    ts = F.col(ts) if isinstance(ts, str) else ts
    seq = F.col(seq) if isinstance(seq, str) else seq
    return F.unix_micros(ts).cast("decimal(38,0)") * F.lit(_SHIFT) + (seq.cast("decimal(38,0)") + F.lit(_OFFSET))


def key_ts(key: Column) -> Column:
    return F.timestamp_micros(F.floor(key / F.lit(_SHIFT)).cast("long"))


def key_seq(key: Column) -> Column:
    return (F.pmod(key, F.lit(_SHIFT)) - F.lit(_OFFSET)).cast("long")
