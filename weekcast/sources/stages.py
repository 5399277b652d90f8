"""Versioned stage snapshots: write a new version, read the latest complete one or a pinned one.

Layout: ``{root}/{stage}/{stage}_{yyyyMMdd_HHmmss_ffffff}_{tag}/`` holding Parquet
(or JSON) files and Spark's ``_SUCCESS`` marker.  Version names sort in time
order, so the latest version is the greatest name.  A version without
``_SUCCESS`` was interrupted and is never read, which lets a stopped run resume
from its last complete stage.  Listing goes through Hadoop's FileSystem API so
the same code works on HDFS, object stores and local disks.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession

SUCCESS = "_SUCCESS"


class StageStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- file system -------------------------------------------------------
    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs, p

    def _exists(self, path: str) -> bool:
        fs, p = self._fs_path(path)
        return bool(fs.exists(p))

    def _children(self, path: str) -> list[str]:
        fs, p = self._fs_path(path)
        if not fs.exists(p):
            return []
        return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())

    # -- versions ----------------------------------------------------------
    def stage_dir(self, stage: str) -> str:
        return f"{self.root}/{stage}"

    def new_version(self, stage: str) -> str:
        stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d_%H%M%S_%f")
        return f"{stage}_{stamp}_{uuid.uuid4().hex[:8]}"

    def versions(self, stage: str) -> list[str]:
        """Complete versions of ``stage``, oldest first; snapshots under a given name are not among them."""
        base = self.stage_dir(stage)
        return [v for v in self._children(base) if v.startswith(f"{stage}_") and self._exists(f"{base}/{v}/{SUCCESS}")]

    def latest(self, stage: str) -> str:
        found = self.versions(stage)
        if not found:
            raise FileNotFoundError(f"no complete snapshot of stage {stage!r} under {self.root}")
        return found[-1]

    def has(self, stage: str) -> bool:
        return bool(self.versions(stage))

    def path(self, stage: str, version: str | None = None) -> str:
        return f"{self.stage_dir(stage)}/{version or self.latest(stage)}"

    # -- read / write -------------------------------------------------------
    def write(self, df: DataFrame, stage: str, fmt: str = "parquet", partition_by=(), name: str | None = None) -> str:
        """Write ``df`` as a new version of ``stage``; returns the version name.

        Under a ``name`` of the caller's choice it is kept aside: it can be read
        as a pinned version, but is never taken for the latest one.
        """
        if name is not None and (name.startswith(f"{stage}_") or "/" in name):
            raise ValueError(f"a snapshot of {stage} cannot be named {name!r}")
        version = name or self.new_version(stage)
        writer = df.write.mode("errorifexists").format(fmt)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(f"{self.stage_dir(stage)}/{version}")
        return version

    def read(self, stage: str, version: str | None = None, fmt: str = "parquet", schema=None) -> DataFrame:
        """Read a pinned version, or the latest complete one."""
        reader = self.spark.read.format(fmt)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.load(self.path(stage, version))

    def write_and_read(self, df: DataFrame, stage: str, fmt: str = "parquet", partition_by=()) -> DataFrame:
        """Write a new version and continue from the written files (cuts lineage)."""
        version = self.write(df, stage, fmt, partition_by)
        return self.read(stage, version, fmt, schema=df.schema).select(*df.columns)
