"""Load the tables of a data folder (``<data_dir>/<name>.parquet``) with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetsense.sources.schemas import schema


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table read with its declared schema; filters and projections push into the scan."""
    return spark.read.schema(schema(name)).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


def read_table_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of parquet files of one table as a file stream with the declared schema."""
    reader = spark.readStream.schema(schema(name)).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)
