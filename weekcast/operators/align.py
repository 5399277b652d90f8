"""Alignment, projection and row filters across weekly sources."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekcast.operators.windows import by_series


def align_on_keys(sources: Sequence[DataFrame], keys: Sequence[str],
                  unfold: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Full outer alignment of sources that are each unique on ``keys``.

    Instead of a chain of full outer joins (one shuffle each), the sources are
    stacked with ``unionByName`` and merged by one aggregation on the keys.
    Every value column comes from exactly one source, so ``max`` picks it.
    Rows are dealt out by the first key, a series, whose windows then need no
    further shuffle.  ``unfold`` turns rows into those to align once they are
    dealt out, so that what it adds is not shuffled.
    """
    keys = list(keys)
    stacked = sources[0]
    for s in sources[1:]:
        stacked = stacked.unionByName(s, allowMissingColumns=True)
    dealt = by_series(stacked, keys[:1])
    if unfold is not None:
        dealt = unfold(dealt)
    values = [c for c in dealt.columns if c not in keys]
    return dealt.groupBy(*keys).agg(*[F.max(c).alias(c) for c in values])


def select_context_columns(context: DataFrame, wanted: Sequence[str], keys: Sequence[str],
                           left_columns: Sequence[str]) -> DataFrame:
    """Keys plus the wanted columns (all when empty) that the other side does not already have."""
    wanted = list(wanted) or [c for c in context.columns if c not in keys]
    keep = [c for c in wanted if c not in left_columns and c not in keys]
    return context.select(*keys, *keep)


def left_enrich(left: DataFrame, context: DataFrame, keys: Sequence[str],
                wanted: Sequence[str] = ()) -> DataFrame:
    """Left join of ``left`` with context columns on ``keys``; left columns win."""
    ctx = select_context_columns(context, wanted, keys, left.columns)
    return left.join(ctx, list(keys), "left")


def skip_warmup(df: DataFrame, keys: Sequence[str], order: str, n: int) -> DataFrame:
    """Skip each series' first ``n`` rows by position."""
    w = Window.partitionBy(*keys).orderBy(order)
    return df.withColumn("_pos", F.row_number().over(w)).filter(F.col("_pos") > n).drop("_pos")
