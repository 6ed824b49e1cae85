"""Structured Streaming jobs: continuous ingest, indexing, de-duplication, change
application, rollups and the periodic rule engine.

Every job takes a streaming DataFrame (file, Kafka or any other source), an output folder
and a checkpoint folder, and returns the started ``StreamingQuery``.  Exactly-once output
comes from the file sink's commit log or, for ``foreachBatch`` writers, from writing each
micro-batch under its batch id with overwrite, so a replayed batch replaces its own output.
"""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def start(writer: DataStreamWriter, checkpoint: str, trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
    """Start a writer with its checkpoint and trigger (default: every 10 seconds)."""
    writer = writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "10 seconds"}))
    if name:
        writer = writer.queryName(name)
    return writer.start()
