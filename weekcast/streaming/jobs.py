"""Jobs over a folder of landed tables, or of landed bar files, for the versioned weekly tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weekcast.session import fresh_run_dir
from weekcast.sources.tables import Tables
from weekcast.streaming.incremental import (WeeklyTables, stream_weekly_tables, upsert_weekly_closes,
                                            weekly_close_changes)

#: Landing times that end a version each.
CUTOFFS = tuple(f"{year}-01-01 00:00:00" for year in (2019, 2021, 2023, 2025))


def upsert_weekly_closes_job(spark: SparkSession, root: str) -> DataFrame:
    return upsert_weekly_closes(spark, Tables(spark, root).bars(), fresh_run_dir(spark, "upsert_weekly_closes"))


def versioned_weekly_state_job(spark: SparkSession, root: str) -> DataFrame:
    """Weekly closes in numbered versions as deliveries land; returns what each version changed."""
    return weekly_close_changes(Tables(spark, root).bars(), fresh_run_dir(spark, "versioned_weekly_state"), CUTOFFS)


def stream_weekly_state(spark: SparkSession, landing: str) -> WeeklyTables:
    """The weekly tables after a stream over the landed bar files in ``landing``."""
    run = fresh_run_dir(spark, "stream_weekly_state")
    return stream_weekly_tables(spark, landing, f"{run}/tables", f"{run}/checkpoint")
