"""Row-based window features over ordered series.

Lags and windows count rows, not time.  A rolling statistic includes the
current row and is NULL unless all ``n`` rows exist and are non-null (Spark
computes partial frames, so each is guarded by a count).  Percent changes
forward-fill their input first; lags and differences do not.  Ratios with a
zero or NULL divisor are NULL.

Every function takes ``keys`` (the series columns) and ``order`` (the time
column).  All windows of one series share the same partitioning and ordering,
so a chain of these operators costs one shuffle and one sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from weekcast.functions.columns import safe_div
from weekcast.session import partitions_for


def by_series(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash-partition by the series keys into ``partitions_for`` partitions.

    Per-series windows and moment sums are compute-bound on few bytes; an
    explicit partition count keeps AQE from merging them into a handful of
    tasks by size.  Later windows and aggregations on the same keys reuse this
    partitioning, so it is the only exchange of the block.
    """
    return df.repartition(partitions_for(df), *keys)


def series_window(keys: Sequence[str], order: str) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(order)


def trailing(keys: Sequence[str], order: str, n: int) -> WindowSpec:
    return series_window(keys, order).rowsBetween(-(n - 1), 0)


def running(keys: Sequence[str], order: str) -> WindowSpec:
    return series_window(keys, order).rowsBetween(Window.unboundedPreceding, 0)


def full(x: Column, keys: Sequence[str], order: str, n: int) -> Column:
    """True when the trailing ``n``-row frame has ``n`` non-null values."""
    return F.count(x).over(trailing(keys, order, n)) == n


def rolling_mean_col(x: Column, keys: Sequence[str], order: str, n: int) -> Column:
    return F.when(full(x, keys, order, n), F.avg(x).over(trailing(keys, order, n)))


def rolling_std_col(x: Column, keys: Sequence[str], order: str, n: int) -> Column:
    return F.when(full(x, keys, order, n), F.stddev_samp(x).over(trailing(keys, order, n)))


def forward_fill(df: DataFrame, columns: Sequence[str], keys: Sequence[str], order: str = "week",
                 suffix: str = "") -> DataFrame:
    """Carry each column's last non-null value forward without limit; leading nulls stay."""
    w = running(keys, order)
    return df.withColumns({f"{c}{suffix}": F.last(F.col(c), ignorenulls=True).over(w) for c in columns})


def lag(df: DataFrame, column: str, k: int = 1, keys: Sequence[str] = (), order: str = "week",
        name: str | None = None) -> DataFrame:
    """``x[t-k]``; a negative ``k`` looks ahead."""
    name = name or f"{column}_lag_{k}"
    w = series_window(keys, order)
    expr = F.lag(column, k).over(w) if k >= 0 else F.lead(column, -k).over(w)
    return df.withColumn(name, expr)


def diff(df: DataFrame, column: str, k: int = 1, keys: Sequence[str] = (), order: str = "week",
         name: str | None = None) -> DataFrame:
    """``x[t] - x[t-k]``, no filling."""
    name = name or f"{column}_diff_{k}"
    w = series_window(keys, order)
    prev = F.lag(column, k).over(w) if k >= 0 else F.lead(column, -k).over(w)
    return df.withColumn(name, F.col(column) - prev)


def pct_change(df: DataFrame, column: str, periods: int = 1, keys: Sequence[str] = (),
               order: str = "week", name: str | None = None) -> DataFrame:
    """``f[t] / f[t-periods] - 1`` with ``f`` the forward-filled input."""
    name = name or f"{column}_pct_{periods}"
    tmp = f"_ff_{name}"
    w = series_window(keys, order)
    out = df.withColumn(tmp, F.last(F.col(column), ignorenulls=True).over(running(keys, order)))
    out = out.withColumn(name, safe_div(F.col(tmp), F.lag(tmp, periods).over(w)) - 1)
    return out.drop(tmp)


def momentum(df: DataFrame, column: str, window: int = 4, keys: Sequence[str] = (),
             order: str = "week", name: str | None = None) -> DataFrame:
    """``{column}_mom_{window}``: percent change over ``window`` rows."""
    return pct_change(df, column, window, keys, order, name or f"{column}_mom_{window}")


def forward_return(df: DataFrame, column: str, periods: int = 1, keys: Sequence[str] = (),
                   order: str = "week", name: str | None = None) -> DataFrame:
    """``f[t+p] / f[t] - 1`` with ``f`` the forward-filled input."""
    name = name or f"{column}_ret_fwd_{periods}"
    tmp = f"_ff_{name}"
    w = series_window(keys, order)
    out = df.withColumn(tmp, F.last(F.col(column), ignorenulls=True).over(running(keys, order)))
    out = out.withColumn(name, safe_div(F.lead(tmp, periods).over(w), F.col(tmp)) - 1)
    return out.drop(tmp)


def rolling_mean(df: DataFrame, column: str, window: int = 4, keys: Sequence[str] = (),
                 order: str = "week", name: str | None = None) -> DataFrame:
    """``{column}_rm_{window}``: mean of the last ``window`` rows, all present."""
    return df.withColumn(name or f"{column}_rm_{window}",
                         rolling_mean_col(F.col(column), keys, order, window))


def rolling_std(df: DataFrame, column: str, window: int = 4, keys: Sequence[str] = (),
                order: str = "week", name: str | None = None) -> DataFrame:
    """Sample standard deviation of the last ``window`` rows, all present."""
    return df.withColumn(name or f"{column}_std_{window}",
                         rolling_std_col(F.col(column), keys, order, window))


def rolling_zscore(df: DataFrame, column: str, window: int = 8, keys: Sequence[str] = (),
                   order: str = "week", name: str | None = None) -> DataFrame:
    """``{column}_z_{window}``: ``(x - mean) / std`` over the trailing window; NULL on a constant window."""
    x = F.col(column)
    z = safe_div(x - rolling_mean_col(x, keys, order, window), rolling_std_col(x, keys, order, window))
    return df.withColumn(name or f"{column}_z_{window}", z)


def rolling_cov_var(df: DataFrame, a: str, b: str, window: int = 52, keys: Sequence[str] = (),
                    order: str = "week", cov_name: str | None = None,
                    var_name: str | None = None) -> DataFrame:
    """Trailing sample covariance of ``a`` and ``b`` and sample variance of ``b``.

    Both are NULL unless all ``window`` rows have both values.
    """
    fr = trailing(keys, order, window)
    both = F.count(F.when(F.col(a).isNotNull() & F.col(b).isNotNull(), 1)).over(fr) == window
    return df.withColumns({
        cov_name or f"cov_{window}": F.when(both, F.covar_samp(a, b).over(fr)),
        var_name or f"var_{window}": F.when(both, F.var_samp(b).over(fr)),
    })


def rolling_beta(df: DataFrame, asset_ret: str, bench_ret: str, window: int = 52,
                 keys: Sequence[str] = (), order: str = "week", name: str = "beta_roll") -> DataFrame:
    """``cov(asset, bench) / var(bench)`` over the trailing window; NULL on zero variance."""
    fr = trailing(keys, order, window)
    a, b = F.col(asset_ret), F.col(bench_ret)
    both = F.count(F.when(a.isNotNull() & b.isNotNull(), 1)).over(fr) == window
    beta = safe_div(F.covar_samp(a, b).over(fr), F.var_samp(b).over(fr))
    return df.withColumn(name, F.when(both, beta))


def latest_pct_change(df: DataFrame, column: str, eps: float = 1e-8, keys: Sequence[str] = (),
                      order: str = "week", name: str | None = None) -> DataFrame:
    """Most recent percent change larger than ``eps`` in size, carried forward."""
    name = name or f"{column}_latest_pct_change"
    tmp = f"_chg_{name}"
    out = pct_change(df, column, 1, keys, order, tmp)
    out = out.withColumn(tmp, F.when(F.abs(F.col(tmp)) > F.lit(eps), F.col(tmp)))
    out = out.withColumn(name, F.last(F.col(tmp), ignorenulls=True).over(running(keys, order)))
    return out.drop(tmp)


def lag_ma_bank(df: DataFrame, column: str = "alpha", lags: Sequence[int] = (1,),
                mas: Sequence[int] = (), keys: Sequence[str] = (), order: str = "week") -> DataFrame:
    """``{column}_lag{L}`` and ``{column}_ma{M}`` (no underscore before the number)."""
    w = series_window(keys, order)
    x = F.col(column)
    cols = {f"{column}_lag{k}": F.lag(x, k).over(w) for k in lags}
    cols.update({f"{column}_ma{m}": rolling_mean_col(x, keys, order, m) for m in mas})
    return df.withColumns(cols)
