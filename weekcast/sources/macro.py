"""Macro observations with vintages and the series catalog.

Observations are re-published: weekly, monthly and quarterly values are
revised in later vintages.  The catalog is a fixed, small table (one row per
series), so joins against it broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weekcast.functions.columns import nan_to_null

CATALOG_SCHEMA = T.StructType([
    T.StructField("series_code", T.StringType()),
    T.StructField("panel_name", T.StringType()),
    T.StructField("frequency", T.StringType()),
    T.StructField("units", T.StringType()),
    T.StructField("title", T.StringType()),
])

OBSERVATION_SCHEMA = T.StructType([
    T.StructField("series_code", T.StringType()),
    T.StructField("obs_date", T.DateType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("vintage", T.DateType()),
])


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CATALOG_SCHEMA).parquet(path)


def read_observations(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(OBSERVATION_SCHEMA).parquet(path)


def latest_vintage(obs: DataFrame, start: str | None = None) -> DataFrame:
    """One row per (series_code, obs_date): the value of the greatest vintage (NaN is NULL).

    A NULL at the greatest vintage stays NULL.
    """
    if start is not None:
        obs = obs.filter(F.col("obs_date") >= F.to_date(F.lit(start)))
    return (obs.groupBy("series_code", "obs_date")
               .agg(F.max_by(nan_to_null(F.col("value")), F.col("vintage")).alias("value")))


def with_catalog(obs: DataFrame, catalog: DataFrame, frequencies: list[str] | None = None) -> DataFrame:
    """Keep catalogued series and attach their panel name (broadcast join to the fixed catalog)."""
    cat = catalog.select("series_code", F.col("panel_name").alias("name"), "frequency")
    if frequencies:
        cat = cat.filter(F.col("frequency").isin(frequencies))
    return obs.join(F.broadcast(cat), "series_code")
