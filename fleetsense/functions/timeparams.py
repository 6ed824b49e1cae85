"""Point-in-time parameters as literals the optimizer can fold and push into scans."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_utc(t: datetime | str) -> datetime:
    """A timezone-aware UTC datetime from a datetime or an ISO-8601 string; naive means UTC."""
    if isinstance(t, str):
        t = datetime.fromisoformat(t.strip().replace("Z", "+00:00"))
    if t.tzinfo is None:
        t = t.replace(tzinfo=timezone.utc)
    return t.astimezone(timezone.utc)


def ts_lit(t: datetime | str) -> Column:
    return F.lit(as_utc(t))


def shifted(t: datetime | str, **delta: float) -> datetime:
    return as_utc(t) + timedelta(**delta)


def hourly_ticks(first: datetime | str, last: datetime | str) -> list[datetime]:
    out, t, end = [], as_utc(first), as_utc(last)
    while t <= end:
        out.append(t)
        t += timedelta(hours=1)
    return out


PARTITION_DATE = "event_date"


def restrict_time(df: DataFrame, start=None, end=None, ts: str = "ts", end_inclusive: bool = True) -> DataFrame:
    """Rows with ``start <= ts`` and ``ts <= end`` (``< end`` when not inclusive).

    When the table is partitioned by the UTC ``event_date`` of its event time, the same
    bounds are stated on that column too, so only the days in range are listed and read."""
    if start is not None:
        df = df.where(F.col(ts) >= ts_lit(start))
    if end is not None:
        df = df.where(F.col(ts) <= ts_lit(end)) if end_inclusive else df.where(F.col(ts) < ts_lit(end))
    if ts == "ts" and PARTITION_DATE in df.columns:
        if start is not None:
            df = df.where(F.col(PARTITION_DATE) >= F.lit(as_utc(start).date()))
        if end is not None:
            df = df.where(F.col(PARTITION_DATE) <= F.lit(as_utc(end).date()))
    return df
