"""fleetsense: equipment-fleet telemetry, rule evaluation and reporting on Apache Spark.

The package turns raw sensor messages into day-partitioned telemetry, evaluates a table
of maintenance policies against it (in batch, on a timer or over history), applies alert
and work-order changes in bulk and answers fleet reports.  Every operator is a
DataFrame -> DataFrame function, so batch jobs and Structured Streaming share them.

Layout:
    sources     table schemas, readers and writers (parquet, text, Kafka-shaped records)
    functions   column expressions shared by operators (comparators, formatting, decoding)
    operators   the data work: ingest, time series, rules, reports, lifecycle, integrity
    plans       ready-to-run jobs over a folder of tables: ``job(spark, data_dir)``
    streaming   continuous versions of ingest, change application and rollups
"""

__version__ = "0.1.0"
