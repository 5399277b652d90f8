"""Series files: a header, then lines of a time and a value; and raw monthly exports, which add lines before these.

Any number of files is one scan of text lines, and nothing is inferred from
them: a line counts when its first field is a time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.functions.columns import nan_to_null
from weekcast.operators.resample import resample_weekly


def _file_name(spark: SparkSession, folder: str, path: str) -> Column:
    """The part of a path right below the folder."""
    base = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    below = F.substring_index(path, base.toUri().getPath().rstrip("/") + "/", -1)
    return F.substring_index(below, "/", 1)


def file_observations(spark: SparkSession, folder: str) -> DataFrame:
    """(name, obs_date, value) of every file: its lines with a time and, after the first comma, a number or nothing.

    Of lines with the same time, the last one in the file counts.  NaN and text
    that is no number are null.
    """
    lines = spark.read.option("recursiveFileLookup", True).text(folder).select(
        _file_name(spark, folder, "_metadata.file_path").alias("name"),
        F.struct("_metadata.file_path", "_metadata.file_block_start", F.monotonically_increasing_id()).alias("place"),
        F.regexp_replace("value", r"\s+$", "").alias("line"))
    time = F.substring_index("line", ",", 1).try_cast("timestamp_ntz")
    number = nan_to_null(F.expr("substr(line, instr(line, ',') + 1)").try_cast("double"))
    found = lines.where(F.col("line").contains(",")).select("name", "place", time.alias("obs_date"), number.alias("value"))
    return (found.where("obs_date is not null").groupBy("name", "obs_date")
            .agg(F.max_by("value", "place").alias("value")))


def require_files(spark: SparkSession, folder: str, listed: DataFrame) -> None:
    """Fail when a listed file is not in the folder.  Only names are read."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    names = found.select(_file_name(spark, folder, "path").alias("file")).distinct()
    missing = [row.file for row in listed.select("file").distinct().join(names, "file", "left_anti").limit(5).collect()]
    if missing:
        raise FileNotFoundError(f"{folder} lacks {', '.join(map(str, missing))}")


def weekly_series_files(spark: SparkSession, folder: str, day: str = "MON") -> DataFrame:
    """(name, week, value): the last non-null value a week of every series in a folder of one-series files.

    A file has a time column, whatever its header, and a value column whose
    header is the series' exact name (``"`` doubled within quotes).  All files
    are read as one input of lines, so any number of them is one scan; the
    line without a time is the file's header.  Other lines may come in any order.
    """
    fields = F.from_csv("value", "time string, value string", {"escape": '"'})
    lines = (spark.read.option("recursiveFileLookup", True).text(folder).filter(F.length("value") > 0)
             .select(F.col("_metadata.file_path").alias("file"), fields.alias("line"))
             .select("file", F.col("line.time").try_cast("timestamp_ntz").alias("time"), "line.value"))
    names = lines.filter(F.col("time").isNull()).select("file", F.col("value").alias("name"))
    values = lines.filter(F.col("time").isNotNull()).withColumn("value", F.col("value").try_cast("double"))
    weekly = resample_weekly(values, ["file"], "time", {"value": "last"}, day=day)
    return weekly.join(names, "file").select("name", "week", "value")


def wide_closes(weekly: DataFrame, symbols: Sequence[str], start: str | None = None,
                end: str | None = None) -> DataFrame:
    """Weekly closes of the listed symbols, one column per symbol (one pivot, values listed up front)."""
    rows = weekly.filter(F.col("symbol").isin(list(symbols)))
    if start:
        rows = rows.filter(F.col("week") >= F.to_date(F.lit(start)))
    if end:
        rows = rows.filter(F.col("week") < F.to_date(F.lit(end)))
    return rows.groupBy("week").pivot("symbol", list(symbols)).agg(F.first("close"))
