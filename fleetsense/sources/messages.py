"""Readers and writers of the message flow: raw device messages, bus records and telemetry.

Raw messages and bus records come either from landed files (parquet) or from a live bus.
A Kafka topic is mapped onto the bus-record schema (partition, offset, timestamp and the
value as text); that path needs the Kafka connector on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetsense.sources.schemas import schema


def read_device_messages(spark: SparkSession, path: str, streaming: bool = False,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw device messages (seq, topic, payload, received_at) landed as parquet files."""
    if not streaming:
        return spark.read.schema(schema("device_messages")).parquet(path)
    reader = spark.readStream.schema(schema("device_messages"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def kafka_as_bus_records(kafka: DataFrame) -> DataFrame:
    """A Kafka source's rows in the bus-record schema."""
    return kafka.select(F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
                        F.col("timestamp").alias("kafka_ts"), F.col("value").cast("string").alias("value"))


def read_bus_records(spark: SparkSession, source: str = "parquet", path: str | None = None,
                     streaming: bool = False, options: dict | None = None) -> DataFrame:
    """Bus records from parquet files, text files of JSON values (as a stream without partition
    and offset, which the indexing job gives them), or a Kafka topic
    (``source="kafka"`` with ``kafka.bootstrap.servers`` and ``subscribe`` in options)."""
    reader = spark.readStream if streaming else spark.read
    if source == "kafka":
        return kafka_as_bus_records(reader.format("kafka").options(**(options or {})).load())
    if source == "text":
        # text files carry no bus coordinates: one partition, a file-and-row offset, read time
        text = reader.options(**(options or {})).text(path)
        if streaming:
            return text.select(F.current_timestamp().alias("kafka_ts"), "value")
        return text.select(F.lit(0).alias("kafka_partition"), F.monotonically_increasing_id().alias("kafka_offset"),
                           F.current_timestamp().alias("kafka_ts"), F.col("value"))
    return reader.schema(schema("bus_records")).options(**(options or {})).parquet(path)


def write_bus_records(values: DataFrame, sink: str = "text", path: str | None = None,
                      options: dict | None = None) -> None:
    """Publish JSON values: as text files, or to Kafka (``sink="kafka"``, topic in options)."""
    if sink == "kafka":
        values.select("value").write.format("kafka").options(**(options or {})).save()
    else:
        values.select("value").write.mode("append").text(path)


def write_daily_telemetry(documents: DataFrame, path: str) -> None:
    """Append telemetry documents to the partition of their UTC event day; no document id,
    so repeated content stays (a re-read record is removed upstream by partition and offset)."""
    documents.write.mode("append").partitionBy("event_date").parquet(path)


# Column defaults declared for the entity tables: they fill a column a source omits, never an
# explicit null.
ENTITY_DEFAULTS = {
    "assets": {"status": "OK"},
    "maintenance_policies": {"active": True},
    "alerts": {"status": "open"},
    "work_orders": {"status": "open", "priority": "MEDIUM"},
}


def load_entity(spark: SparkSession, path: str, table: str, fmt: str = "parquet",
                options: dict | None = None) -> DataFrame:
    """An entity table from any file format or a JDBC source, typed to its declared schema;
    columns the source lacks get their declared default (or now for ``created_at``)."""
    df = spark.read.format(fmt).options(**(options or {})).load(path) if fmt != "jdbc" else \
        spark.read.format("jdbc").options(**(options or {})).load()
    out = []
    for field in schema(table):
        if field.name in df.columns:
            out.append(F.col(field.name).cast(field.dataType).alias(field.name))
        elif field.name == "created_at":
            out.append(F.current_timestamp().alias(field.name))
        else:
            default = ENTITY_DEFAULTS.get(table, {}).get(field.name)
            out.append(F.lit(default).cast(field.dataType).alias(field.name))
    return df.select(*out)
