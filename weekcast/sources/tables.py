"""Access to the landed tables of one data folder, each read with its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weekcast.sources.bars import read_bars, read_securities
from weekcast.sources.macro import read_catalog, read_observations
from weekcast.sources.search import read_exports


class Tables:
    """The five landed tables under ``root`` (``{root}/{name}.parquet``)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def bars(self) -> DataFrame:
        return read_bars(self.spark, self.path("bars"))

    def securities(self) -> DataFrame:
        return read_securities(self.spark, self.path("securities"))

    def search_exports(self) -> DataFrame:
        return read_exports(self.spark, self.path("search_exports"))

    def macro_catalog(self) -> DataFrame:
        return read_catalog(self.spark, self.path("macro_catalog"))

    def macro_observations(self) -> DataFrame:
        return read_observations(self.spark, self.path("macro_observations"))
