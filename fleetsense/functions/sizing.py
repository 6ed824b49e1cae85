"""Size-checked broadcast.

A side is broadcast only after counting it and finding it under a row bound; beyond the
bound the join is left to the planner (sort-merge or shuffled hash, with adaptive skew
handling).  The count is one small aggregate over a table that is meant to be a catalogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_BROADCAST_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


# Rows that one task sorts or aggregates; telemetry takes about 500 MB of its memory then.
ROWS_PER_TASK = 1_000_000


def spread(rows: DataFrame, count: int, *keys: str) -> DataFrame:
    """``rows`` dealt by ``keys`` over enough tasks for ``count`` rows, so that a task's memory does not grow with the table.

    Grouping and windows by these keys need no other shuffle.  What fits one task stays as it is."""
    if count <= ROWS_PER_TASK:
        return rows
    least = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(max(least, -(-count // ROWS_PER_TASK)), *keys)
