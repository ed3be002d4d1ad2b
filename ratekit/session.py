"""Session helpers: a tuned local session and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: ANSI semantics stay on (the default), time is
# UTC, and adaptive execution re-plans joins and partition counts at runtime.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(
    cores: int = 8,
    shuffle_partitions: int = 8,
    app: str = "ratekit",
    checkpoint_dir: str | None = None,
) -> SparkSession:
    """A local session for tests and single-machine runs (UI off).

    ``checkpoint_dir`` names the folder for stored tables; without it they go
    under the session's warehouse folder.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The folder shared by all executors, for tables that a job stores.

    It is the one ``spark.checkpoint.dir`` names (a builder or ``--conf``
    setting; it cannot change once the session runs), else the context's
    checkpoint folder, else a folder in the warehouse, which every executor
    can reach as well.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_work"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the shared folder; Spark's writers create it."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def ship_library_code() -> None:
    """Send this package's Python functions to workers by value.

    Grouped pandas functions and UDFs defined here then run on executors
    even where the package is not installed; on a cluster, installing the
    package (or passing it with ``--py-files``) works as well.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules["ratekit"])
