"""Spark session defaults and the shared working folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "fleetsense", extra: dict | None = None) -> SparkSession:
    """Session with the settings the library assumes: UTC time, adaptive execution, no UI."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_work_root(spark: SparkSession) -> str:
    """Folder for checkpoints and intermediate tables: the cluster's ``spark.checkpoint.dir``.

    On a cluster the setting must name a shared folder, since executors may be lost and
    lineage is cut by writing there.  Only a local session without the setting gets a
    fresh folder of its own.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="fleetsense-")
    sc.setCheckpointDir(root)
    return (sc.getCheckpointDir() or root).rstrip("/")


def fresh_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared work root for one run of a job."""
    import uuid

    return f"{shared_work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
