"""Spark session and shared-folder helpers."""

from __future__ import annotations

import importlib
import uuid

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

#: Parquet bytes whose rows one task aggregates: about half a million bars.
FILE_BYTES_PER_TASK = 16 << 20

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "weekcast", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the settings the operators assume.

    Weeks are computed from zone-less timestamps, so the session time zone is
    pinned to UTC.  AQE stays on: joins against calendar-bounded tables are
    turned into broadcasts at run time only when their measured size is small,
    and skewed partitions are split.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint
    directory).  A job never invents a machine-local folder: if the setting is
    missing, the caller must set it.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Root folder for the stage tables this library writes.

    ``weekcast.output.dir`` wins when set; otherwise a ``weekcast`` folder
    under the shared checkpoint folder is used.
    """
    path = spark.conf.get("weekcast.output.dir", None)
    return (path or f"{shared_dir(spark)}/weekcast").rstrip("/")


def partitions_for(df: DataFrame) -> int:
    """How many partitions to shuffle the rows of ``df`` into: as configured, or more when its files are large.

    A task then has no more to hold in memory when the tables grow.
    """
    jvm, conf = df.sparkSession.sparkContext._jvm, df.sparkSession.sparkContext._jsc.hadoopConfiguration()
    paths = [jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file)) for file in df.inputFiles()]
    size = sum(path.getFileSystem(conf).getFileStatus(path).getLen() for path in paths)
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // FILE_BYTES_PER_TASK))


def fresh_run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the output root for one run of a job."""
    return f"{output_root(spark)}/{name}/{uuid.uuid4().hex}"


def ship_with_tasks() -> None:
    """Serialise this package's Python functions by value into the tasks that run them.

    Executors then need only PySpark, NumPy and pandas, not an installed copy
    of this package, for the few operators that run Python (the per-fold solve,
    custom estimators and micro-batch handlers).
    """
    cloudpickle.register_pickle_by_value(importlib.import_module("weekcast"))
