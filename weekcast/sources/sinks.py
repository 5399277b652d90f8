"""Writers that cut lineage: write a table, then read it back from the shared folder.

Reading back what was written makes the next stage start from durable files,
so a lost executor costs a re-read rather than a recomputation of the whole
upstream plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet under ``path`` and return the table read back."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_per_series(df: DataFrame, key: str, path: str) -> DataFrame:
    """One folder per series value (``{path}/{key}=<value>``); returns the table read back.

    Series names are kept exactly, including case and trailing blanks, which
    needs a case-sensitive file system (HDFS, object stores, Linux).
    """
    return write_table(df, path, partition_by=[key])
