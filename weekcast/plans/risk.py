"""How an asset moves with its benchmark week by week, and when it was calm or stormy."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekcast.functions.columns import safe_div
from weekcast.plans.assets import assets, benchmark_series, weekly_returns, with_benchmark
from weekcast.plans.weekly import weekly_close_prices
from weekcast.session import ship_with_tasks
from weekcast.sources.tables import Tables


def filtered_beta(weekly: DataFrame, securities: DataFrame, drift: float = 0.5, first_beta: float = 1.0,
                  first_variance: float = 100.0) -> DataFrame:
    """Each asset's beta after every week, from a Kalman filter in which beta is a random walk.

    ``drift`` is what a week adds to beta's variance, in units of the returns'
    noise.  Returns are from one calendar week to the next; in a week without
    one, beta stays and only grows less certain.  A later week changes no
    earlier row.
    """
    ship_with_tasks()
    before = F.lag("close").over(Window.partitionBy("symbol").orderBy("week"))
    returns = weekly.select("symbol", "week", (safe_div(F.col("close"), before) - 1).alias("ret"))
    a = assets(securities)
    bench = benchmark_series(returns, a).select("benchmark_symbol", "week", F.col("ret").alias("bench_ret"))
    rows = with_benchmark(returns.join(a, "symbol"), bench, "left").select("security_id", "week", "ret", "bench_ret")

    def follow(frame: pd.DataFrame) -> pd.DataFrame:
        frame, beta, variance, found = frame.sort_values("week"), first_beta, first_variance, []
        for own, market in zip(frame["ret"].tolist(), frame["bench_ret"].tolist(), strict=True):
            variance, alpha = variance + drift, None
            if not (math.isnan(own) or math.isnan(market)):
                gain = variance * market / (variance * market**2 + 1)
                alpha = own - beta * market
                beta, variance = beta + gain * alpha, variance * (1 - gain * market)
            found.append((beta, variance, alpha))
        return frame[["security_id", "week"]].reset_index(drop=True).join(
            pd.DataFrame(found, columns=["beta", "beta_var", "alpha"], dtype=float))

    return rows.withColumns({c: F.coalesce(c, F.lit(float("nan"))) for c in ("ret", "bench_ret")}).groupBy(
        "security_id").applyInPandas(follow, "security_id long, week date, beta double, beta_var double, alpha double")


def divide(returns: np.ndarray, least: int, penalty: float) -> list[int]:
    """Where each regime of a series ends, for the division of the least total cost.

    A regime of ``m`` returns costs ``m * ln(mean square + 1e-8)`` and the
    penalty.  The best division up to each row is built on those up to earlier rows.
    """
    n, squares = len(returns), np.concatenate([[0.0], np.cumsum(returns**2)])
    cost, origin = np.full(n + 1, np.inf), np.zeros(n + 1, int)
    cost[0] = 0.0
    for end in range(least, n + 1):
        starts = np.arange(end - least + 1)
        length = end - starts
        total = cost[starts] + length * np.log(np.maximum(squares[end] - squares[starts], 0) / length + 1e-8) + penalty
        origin[end] = np.argmin(total)
        cost[end] = total[origin[end]]
    ends = [n] if n >= least else []
    while ends and origin[ends[-1]]:
        ends.append(int(origin[ends[-1]]))
    return ends[::-1]


def volatility_regimes(weekly: DataFrame, securities: DataFrame, least: int = 8, penalty: float | None = None) -> DataFrame:
    """Each security's history in regimes of at least ``least`` weekly returns, each with its own volatility.

    The penalty of a further regime is three times the log of the number of
    returns if it is not given.  Histories shorter than one regime have none.
    """
    ship_with_tasks()
    rows = (weekly_returns(weekly).where("ret is not null")
            .join(securities.select("security_id", "symbol"), "symbol").select("security_id", "week", "ret"))

    def regimes(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("week")
        ret, weeks, n = frame["ret"].to_numpy(), frame["week"].tolist(), len(frame)
        ends = divide(ret, least, 3 * math.log(n) if penalty is None else penalty)
        parts = list(zip([0, *ends], ends, strict=False))
        return pd.DataFrame([(frame["security_id"].iloc[0], i, weeks[a], weeks[b - 1], b - a,
                              math.sqrt(np.mean(ret[a:b]**2))) for i, (a, b) in enumerate(parts, 1)],
                            columns=["security_id", "regime", "first_week", "last_week", "n_weeks", "volatility"])

    return rows.groupBy("security_id").applyInPandas(
        regimes, "security_id long, regime int, first_week date, last_week date, n_weeks long, volatility double")


def filtered_beta_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return filtered_beta(weekly_close_prices(t.bars()), t.securities())


def volatility_regimes_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return volatility_regimes(weekly_close_prices(t.bars()), t.securities())
