"""Per-symbol return features and the per-asset beta / residual-alpha target.

An asset is a security with a benchmark.  Its rows pair its weekly close with
its benchmark's weekly close (see ``with_benchmark``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.functions.columns import safe_div
from weekcast.operators import windows as W
from weekcast.plans.weekly import DEFAULT_START, weekly_close_prices, weekly_macro_series
from weekcast.sources.tables import Tables

SYMBOL = ["symbol"]
ASSET = ["security_id"]


def assets(securities: DataFrame) -> DataFrame:
    """(security_id, symbol, benchmark_symbol) of securities measured against a benchmark."""
    return (securities.filter(F.col("benchmark_symbol").isNotNull())
                      .select("security_id", "symbol", "benchmark_symbol"))


def benchmark_series(weekly: DataFrame, asset_rows: DataFrame, value: str = "close") -> DataFrame:
    """Weekly rows of the symbols that serve as benchmarks, keyed by ``benchmark_symbol``."""
    marks = asset_rows.select(F.col("benchmark_symbol").alias("symbol")).distinct()
    return weekly.join(marks, "symbol", "left_semi").withColumnRenamed("symbol", "benchmark_symbol")


def with_benchmark(rows: DataFrame, bench: DataFrame, how: str = "inner", on: tuple[str, ...] = ("week",)) -> DataFrame:
    """Asset rows joined with their benchmark's rows, by ``benchmark_symbol`` and ``on``.

    One benchmark may serve every asset, so the assets are dealt over as many
    parts as a shuffle has and the benchmark's short series, a row a week, is
    repeated for each.
    """
    spread = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = F.explode(F.sequence(F.lit(0), F.lit(spread - 1)))
    dealt = rows.withColumn("_part", F.pmod(F.hash("security_id"), F.lit(spread)))
    return dealt.join(bench.withColumn("_part", parts), ["benchmark_symbol", *on, "_part"], how).drop("_part")


def paired_closes(weekly: DataFrame, securities: DataFrame) -> DataFrame:
    """(security_id, week, price, bench) for weeks where both closes are non-null."""
    a = assets(securities)
    price = (weekly.filter(F.col("close").isNotNull()).join(a, "symbol")
                   .select("security_id", "benchmark_symbol", "week", F.col("close").alias("price")))
    bench = (benchmark_series(weekly.filter(F.col("close").isNotNull()), a)
             .select("benchmark_symbol", "week", F.col("close").alias("bench")))
    return with_benchmark(price, bench).select("security_id", "week", "price", "bench")


def add_returns_beta_alpha(rows: DataFrame, window: int = 52, keys=ASSET, order: str = "week",
                           price: str = "price", bench: str = "bench") -> DataFrame:
    """asset_ret, bench_ret, beta_roll, alpha and the next row's alpha (alpha_fwd_1).

    Returns forward-fill their input first.  ``alpha = asset_ret - beta_roll *
    bench_ret`` with the same row's beta, no intercept and no risk-free rate.
    """
    keys = list(keys)
    out = W.pct_change(rows, price, 1, keys, order, "asset_ret")
    out = W.pct_change(out, bench, 1, keys, order, "bench_ret")
    out = W.rolling_beta(out, "asset_ret", "bench_ret", window, keys, order, "beta_roll")
    out = out.withColumn("alpha", F.col("asset_ret") - F.col("beta_roll") * F.col("bench_ret"))
    return out.withColumn("alpha_fwd_1", F.lead("alpha").over(W.series_window(keys, order)))


def residual_alpha(weekly: DataFrame, securities: DataFrame, window: int = 52) -> DataFrame:
    rows = add_returns_beta_alpha(paired_closes(weekly, securities), window)
    return rows.select("security_id", "week", "asset_ret", "bench_ret", "beta_roll", "alpha", "alpha_fwd_1")


def beta_alpha_slice(weekly: DataFrame, securities: DataFrame, window: int = 52) -> DataFrame:
    """For each asset and week: 52-row beta, residual alpha and next-row alpha, complete rows only."""
    return residual_alpha(weekly, securities, window).na.drop(
        "any", subset=["asset_ret", "bench_ret", "beta_roll", "alpha", "alpha_fwd_1"])


def rolling_cov_var(weekly: DataFrame, securities: DataFrame, n: int = 52) -> DataFrame:
    rows = paired_closes(weekly, securities)
    rows = W.pct_change(rows, "price", 1, ASSET, "week", "asset_ret")
    rows = W.pct_change(rows, "bench", 1, ASSET, "week", "bench_ret")
    rows = W.rolling_cov_var(rows, "asset_ret", "bench_ret", n, ASSET, "week", "cov_n", "var_n")
    return rows.select("security_id", "week", "cov_n", "var_n")


def rolling_beta(weekly: DataFrame, securities: DataFrame, n: int = 52) -> DataFrame:
    cv = rolling_cov_var(weekly, securities, n)
    return cv.select("security_id", "week", safe_div(F.col("cov_n"), F.col("var_n")).alias("beta_roll"))


def alpha_lag_bank(weekly: DataFrame, securities: DataFrame, lags=(1, 2, 4, 8), mas=(4, 12)) -> DataFrame:
    rows = residual_alpha(weekly, securities)
    rows = W.lag_ma_bank(rows, "alpha", lags, mas, ASSET, "week")
    names = [f"alpha_lag{k}" for k in lags] + [f"alpha_ma{m}" for m in mas]
    return rows.select("security_id", "week", *names)


def benchmark_relative_strength(weekly: DataFrame, securities: DataFrame, spans=(4, 12)) -> DataFrame:
    """Each asset's weekly close over its benchmark's, and that ratio's momentum; every asset week is kept."""
    a = assets(securities)
    bench = benchmark_series(weekly, a).select("benchmark_symbol", "week", F.col("close").alias("bench"))
    rows = with_benchmark(weekly.join(a, "symbol"), bench, "left").select(
        "security_id", "week", safe_div(F.col("close"), F.col("bench")).alias("rel_strength"))
    for n in spans:
        rows = W.momentum(rows, "rel_strength", n, ASSET, "week", f"rel_strength_mom_{n}")
    return rows.select("security_id", "week", "rel_strength", *[f"rel_strength_mom_{n}" for n in spans])


def excess_return(weekly: DataFrame, securities: DataFrame) -> DataFrame:
    """Next-week return of each asset, of its benchmark (on the benchmark's own rows), and the gap."""
    fwd = W.forward_return(weekly, "close", 1, SYMBOL, "week", "ret_fwd_1")
    a = assets(securities)
    asset_rows = fwd.join(a, "symbol").select("security_id", "benchmark_symbol", "week",
                                             F.col("ret_fwd_1").alias("asset_ret_fwd_1"))
    bench_rows = benchmark_series(fwd, a).select("benchmark_symbol", "week",
                                                 F.col("ret_fwd_1").alias("bench_ret_fwd_1"))
    out = with_benchmark(asset_rows, bench_rows, "left")
    return out.select("security_id", "week", "asset_ret_fwd_1", "bench_ret_fwd_1",
                      (F.col("asset_ret_fwd_1") - F.col("bench_ret_fwd_1")).alias("excess_ret_fwd_1"))


# ---------------------------------------------------------------- single-series features

def weekly_returns(weekly: DataFrame) -> DataFrame:
    return W.pct_change(weekly, "close", 1, SYMBOL, "week", "ret").select("symbol", "week", "ret")


def lag_features(weekly: DataFrame, k: int = 1) -> DataFrame:
    return W.lag(weekly, "close", k, SYMBOL, "week", "close_lag_k").select("symbol", "week", "close_lag_k")


def momentum_features(weekly: DataFrame, n: int = 4) -> DataFrame:
    return W.momentum(weekly, "close", n, SYMBOL, "week", "close_mom_n").select("symbol", "week", "close_mom_n")


def forward_return(weekly: DataFrame, p: int = 1) -> DataFrame:
    return W.forward_return(weekly, "close", p, SYMBOL, "week", "ret_fwd_p").select("symbol", "week", "ret_fwd_p")


def rolling_mean(weekly: DataFrame, n: int = 4) -> DataFrame:
    r = weekly_returns(weekly)
    return W.rolling_mean(r, "ret", n, SYMBOL, "week", "ret_rm_n").select("symbol", "week", "ret_rm_n")


def rolling_std(weekly: DataFrame, n: int = 4) -> DataFrame:
    r = weekly_returns(weekly)
    return W.rolling_std(r, "ret", n, SYMBOL, "week", "ret_std_n").select("symbol", "week", "ret_std_n")


def rolling_zscore(weekly: DataFrame, n: int = 8) -> DataFrame:
    r = weekly_returns(weekly)
    return W.rolling_zscore(r, "ret", n, SYMBOL, "week", "ret_z_n").select("symbol", "week", "ret_z_n")


def diff_features(weekly_macro: DataFrame, k: int = 1) -> DataFrame:
    return W.diff(weekly_macro, "value", k, ["name"], "week", "value_diff_k").select("name", "week", "value_diff_k")


def latest_pct_change(weekly_macro: DataFrame, eps: float = 1e-8) -> DataFrame:
    filled = W.forward_fill(weekly_macro, ["value"], ["name"], "week")
    out = W.latest_pct_change(filled, "value", eps, ["name"], "week", "value_latest_pct_change")
    return out.select("name", "week", "value_latest_pct_change")


# ---------------------------------------------------------------- jobs over a data folder

def _weekly(spark: SparkSession, root: str) -> DataFrame:
    return weekly_close_prices(Tables(spark, root).bars(), DEFAULT_START)


def _macro(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return weekly_macro_series(t.macro_observations(), t.macro_catalog())


def beta_alpha_slice_job(spark, root):
    return beta_alpha_slice(_weekly(spark, root), Tables(spark, root).securities())


def residual_alpha_job(spark, root):
    return residual_alpha(_weekly(spark, root), Tables(spark, root).securities())


def rolling_cov_var_job(spark, root):
    return rolling_cov_var(_weekly(spark, root), Tables(spark, root).securities())


def rolling_beta_job(spark, root):
    return rolling_beta(_weekly(spark, root), Tables(spark, root).securities())


def alpha_lag_bank_job(spark, root):
    return alpha_lag_bank(_weekly(spark, root), Tables(spark, root).securities())


def benchmark_relative_strength_job(spark, root):
    return benchmark_relative_strength(_weekly(spark, root), Tables(spark, root).securities())


def excess_return_job(spark, root):
    return excess_return(_weekly(spark, root), Tables(spark, root).securities())


def weekly_returns_job(spark, root):
    return weekly_returns(_weekly(spark, root))


def lag_features_job(spark, root):
    return lag_features(_weekly(spark, root))


def momentum_features_job(spark, root):
    return momentum_features(_weekly(spark, root))


def forward_return_job(spark, root):
    return forward_return(_weekly(spark, root))


def rolling_mean_job(spark, root):
    return rolling_mean(_weekly(spark, root))


def rolling_std_job(spark, root):
    return rolling_std(_weekly(spark, root))


def rolling_zscore_job(spark, root):
    return rolling_zscore(_weekly(spark, root))


def diff_features_job(spark, root):
    return diff_features(_macro(spark, root))


def latest_pct_change_job(spark, root):
    return latest_pct_change(_macro(spark, root))


def sector_momentum(weekly: DataFrame, securities: DataFrame, n: int = 4) -> DataFrame:
    """Peer signal: mean ``n``-week momentum of the *other* assets in each asset's sector.

    (security_id, week, sector, peers, sector_mom_n): per sector and week the
    momentum sum and count come from one partial aggregation; each asset then
    subtracts its own contribution (leave-one-out), so no asset is paired with
    every peer.  NULL when no other sector member has a momentum that week;
    securities without a sector have no rows.
    """
    mom = W.momentum(weekly, "close", n, SYMBOL, "week", "_mom")
    members = (securities.filter(F.col("benchmark_symbol").isNotNull() & F.col("sector").isNotNull())
                         .select("security_id", "symbol", "sector"))
    rows = mom.join(members, "symbol").select("security_id", "sector", "week", "_mom")
    totals = (rows.groupBy("sector", "week")
                  .agg(F.sum("_mom").alias("_sum"), F.count("_mom").alias("_cnt")))
    out = rows.join(totals, ["sector", "week"])
    own = F.when(F.col("_mom").isNotNull(), F.lit(1)).otherwise(F.lit(0))
    peers = (F.col("_cnt") - own).cast("bigint")
    rest = F.col("_sum") - F.coalesce(F.col("_mom"), F.lit(0.0))
    return out.select("security_id", "week", "sector", peers.alias("peers"),
                      F.when(peers > 0, rest / peers).alias("sector_mom_n"))


def sector_momentum_job(spark, root):
    return sector_momentum(_weekly(spark, root), Tables(spark, root).securities())
