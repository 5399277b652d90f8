"""Backward as-of upsampling onto a weekly grid."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekcast.functions.calendar import week_ending


def upsample_asof(df: DataFrame, keys: Sequence[str], time: str, values: Sequence[str],
                  day: str = "MON", week: str = "week") -> DataFrame:
    """Give every ``day`` from a key's first to its last observation the latest row at or before it.

    The latest *row* wins even when its value is NULL (a null is carried, not
    skipped).  The grid runs from the first ``day`` on or after the first
    observation to the first ``day`` on or after the last one.  Each row expands
    to the weeks up to the next row's first week, so no join and no per-key
    collection is needed: one window pass and an ``explode``.
    """
    w = Window.partitionBy(*keys).orderBy(time)
    lo = week_ending(time, day)
    nxt = F.lead(time).over(w)
    hi = F.when(nxt.isNull(), lo).otherwise(F.date_sub(week_ending(nxt, day), 7))
    spans = df.select(*keys, *values, lo.alias("_lo"), hi.alias("_hi"))
    spans = spans.filter(F.col("_lo") <= F.col("_hi"))
    weeks = F.explode(F.sequence(F.col("_lo"), F.col("_hi"), F.expr("INTERVAL 7 DAYS")))
    return spans.select(*keys, weeks.alias(week), *values)
