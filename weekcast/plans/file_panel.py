"""A weekly panel per asset from a folder of files and a list of what each file is for.

The folder may mix series files (a header, then ``time,value`` lines) with raw
search exports (a title, a header, then ``yyyy-MM,value`` lines).  A file, or a
folder of parts that makes up one, is known by its name there.  All of them are
read in one scan, whatever their number.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.plans.weekly import require_treatments, treated
from weekcast.sources.csv_series import file_observations, require_files
from weekcast.sources.stages import StageStore

#: Assets that one copy of a file's weekly values serves when they are joined.
ASSETS_PER_COPY = 1_000


def panel_from_files(store: StageStore, folder: str, listed: DataFrame, columns: Sequence[str],
                     treatments: dict[str, str | Callable] | None = None) -> DataFrame:
    """One row per asset and week in which all ``columns`` have a value; written as a new panel snapshot.

    ``listed`` has a row per asset and column: security_id, column, file and
    treatment.  A treatment is a usual one or a key of ``treatments``, whose
    functions turn (name, obs_date, value) into (name, week, value).  Unknown
    treatments and missing files fail before any work.
    """
    own = treatments or {}
    chosen = sorted(row.treatment for row in listed.select("treatment").distinct().collect())
    require_treatments([own.get(how, how) for how in chosen])
    require_files(store.spark, folder, listed)
    observations = store.write_and_read(file_observations(store.spark, folder), "observations")
    uses = listed.groupBy("file", "treatment").agg(F.ceil(F.count("*") / ASSETS_PER_COPY).cast("int").alias("copies"))
    weekly = []
    for how in chosen:
        names = uses.where(F.col("treatment") == how).select(F.col("file").alias("name"))
        values = treated(observations.join(names, "name", "left_semi"), own.get(how, how))
        weekly.append(values.where("value is not null").withColumn("treatment", F.lit(how)))
    # a file that many assets share is copied, so that no task has to serve them all
    copied = (reduce(DataFrame.unionByName, weekly).withColumnRenamed("name", "file").join(uses, ["file", "treatment"])
              .withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))).drop("copies"))
    wanted = (listed.join(uses, ["file", "treatment"])
              .withColumn("copy", F.pmod(F.xxhash64("security_id"), "copies").cast("int")).drop("copies"))
    rows = wanted.join(copied, ["file", "treatment", "copy"]).groupBy("security_id", "week").agg(
        *[F.max(F.when(F.col("column") == c, F.col("value"))).alias(c) for c in columns])
    return store.write_and_read(rows.na.drop("any"), "preprocessing")
