"""Walk-forward folds over each series' rows.

Per key, rows are numbered ``i = 0..n-1`` by time.  With training window
``T`` and test block ``H`` there are ``K = floor((n - T) / H)`` folds (none if
``n < T + H``).  Fold ``k`` tests rows ``[T + kH, T + kH + H)`` and trains on
``[kH, T + kH)`` (rolling) or ``[0, T + kH)`` (expanding); a final partial
block is not tested and no gap separates training from testing.

Fold membership is computed per row from ``i``, ``n``, ``T`` and ``H`` alone,
so assigning folds is a window pass plus an ``explode``, never a join or a
driver loop.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROW, COUNT, FOLDS = "_row", "_n", "_k"


def number_rows(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Add the 0-based row number ``_row`` and the key's row count ``_n``."""
    w = Window.partitionBy(*keys).orderBy(order)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return df.withColumns({ROW: (F.row_number().over(w) - 1).cast("int"),
                           COUNT: F.count(F.lit(1)).over(whole).cast("int")})


def fold_count(n: Column, T: int, H: int) -> Column:
    return F.when(n >= T + H, F.floor((n - T) / H)).otherwise(0).cast("int")


def test_fold(i: Column, n: Column, T: int, H: int) -> Column:
    """The fold a row is tested in, or NULL."""
    k = F.floor((i - T) / H).cast("int")
    return F.when((i >= T) & (k < fold_count(n, T, H)), k)


def train_fold_range(i: Column, n: Column, T: int, H: int, expanding: bool,
                     size: int = 1) -> tuple[Column, Column]:
    """Lowest and highest fold whose training rows include rows ``[i, i + size)``."""
    K = fold_count(n, T, H)
    lo = F.greatest(F.lit(0), (F.floor((i + size - 1 - T) / H) + 1).cast("int"))
    hi = (K - 1) if expanding else F.least(K - 1, F.floor(i / H).cast("int"))
    return lo, hi


def assign_folds(numbered: DataFrame, keys: Sequence[str], order: str, T: int = 228, H: int = 4,
                 expanding: bool = False) -> DataFrame:
    """(keys, fold, role, order, row): each row once per fold it trains or tests in."""
    i, n = F.col(ROW), F.col(COUNT)
    lo, hi = train_fold_range(i, n, T, H, expanding)
    train = (numbered.filter(lo <= hi)
                     .select(*keys, F.explode(F.sequence(lo, hi)).alias("fold"),
                             F.lit("train").alias("role"), order, i.alias("row")))
    test = (numbered.withColumn("fold", test_fold(i, n, T, H)).filter(F.col("fold").isNotNull())
                    .select(*keys, "fold", F.lit("test").alias("role"), order, i.alias("row")))
    return train.unionByName(test)


def cutoff_rows(numbered: DataFrame, keys: Sequence[str], order: str, T: int = 228, H: int = 4) -> DataFrame:
    """Per key with at least one fold: the time of row ``T - 1``, the last one before any test row."""
    i, n = F.col(ROW), F.col(COUNT)
    return (numbered.filter((i == T - 1) & (fold_count(n, T, H) > 0))
                    .select(*keys, F.col(order).alias("cutoff_week")))
