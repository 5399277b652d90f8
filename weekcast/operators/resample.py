"""Weekly resampling and the calendar spine.

A resample groups rows by ``(*keys, week label)`` and emits every week from a
key's first bucket to its last; an empty week is NULL, except that a sum is 0.
All aggregates are partial-aggregation friendly (``max_by``/``min_by``/``avg``/
``sum``), so a hot key is combined map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekcast.functions.calendar import week_ending


def _agg_expr(how: str, c: str, ts: str) -> Column:
    x = F.col(c)
    if how == "last":
        # max_by(x, ts) alone would return a trailing NULL; order only the non-null rows.
        return F.max_by(x, F.when(x.isNotNull(), F.col(ts)))
    if how == "first":
        return F.min_by(x, F.when(x.isNotNull(), F.col(ts)))
    if how == "mean":
        return F.avg(x)
    if how == "sum":
        return F.sum(x)
    if how == "max":
        return F.max(x)
    if how == "min":
        return F.min(x)
    raise ValueError(f"unknown weekly aggregate {how!r}")


def fill_calendar(df: DataFrame, keys: Sequence[str], time: str = "week", step_days: int = 7,
                  zero_cols: Iterable[str] = ()) -> DataFrame:
    """Add the empty buckets between each key's first and last bucket.

    Each present bucket looks at the next one of its key (one window pass over
    the already small per-key bucket rows) and emits itself plus the missing
    buckets up to it.  Values of inserted rows are NULL, or 0 for ``zero_cols``.
    """
    zero_cols = set(zero_cols)
    w = Window.partitionBy(*keys).orderBy(time)
    nxt = F.lead(time).over(w)
    gaps = F.coalesce((F.datediff(nxt, F.col(time)) / F.lit(step_days)).cast("int") - 1, F.lit(0))
    value_cols = [c for c in df.columns if c not in keys and c != time]
    stepped = (df.withColumn("_gaps", gaps)
                 .withColumn("_g", F.explode(F.sequence(F.lit(0), F.col("_gaps")))))
    out = [F.col(k) for k in keys]
    out.append(F.date_add(F.col(time), F.col("_g") * step_days).alias(time))
    for c in value_cols:
        filled = F.when(F.col("_g") == 0, F.col(c))
        if c in zero_cols:
            filled = filled.otherwise(F.lit(0).cast(df.schema[c].dataType))
        out.append(filled.alias(c))
    return stepped.select(*out)


def resample_weekly(df: DataFrame, keys: Sequence[str], ts: str, values: dict[str, str] | Sequence[str],
                    how: str = "last", day: str = "MON", week: str = "week",
                    spine: bool = True) -> DataFrame:
    """Aggregate rows to weeks ending on ``day`` and fill empty weeks.

    ``values`` is a list of columns (all aggregated with ``how``) or a mapping
    ``{column: how}``.  ``how`` is ``last``/``first`` (null-skipping, by ``ts``),
    ``mean``, ``sum``, ``max`` or ``min``.
    """
    spec = dict(values) if isinstance(values, dict) else {c: how for c in values}
    labelled = df.withColumn(week, week_ending(ts, day))
    agg = labelled.groupBy(*keys, week).agg(*[_agg_expr(h, c, ts).alias(c) for c, h in spec.items()])
    if not spine:
        return agg
    sums = [c for c, h in spec.items() if h == "sum"]
    filled = fill_calendar(agg, keys, week, 7, zero_cols=sums)
    return filled


def ohlcv_bars(df: DataFrame, keys: Sequence[str], ts: str = "ts", day: str = "FRI",
               week: str = "week") -> DataFrame:
    """Weekly bars: first open, max high, min low, last close, summed volume (0 when empty)."""
    spec = {"open": "first", "high": "max", "low": "min", "close": "last", "volume": "sum"}
    out = resample_weekly(df, keys, ts, spec, day=day, week=week)
    return out.withColumn("volume", F.coalesce(F.col("volume"), F.lit(0)).cast("bigint"))
