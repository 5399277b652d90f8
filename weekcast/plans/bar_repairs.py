"""Repairs of price bars: share splits taken out of raw prices, and bars with a wrong price set aside."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekcast.plans.weekly import closes_from_current
from weekcast.session import fresh_run_dir
from weekcast.sources import bars as B
from weekcast.sources.sinks import write_table
from weekcast.sources.stages import StageStore
from weekcast.sources.tables import Tables

#: A split turns a whole number of shares up to ``MANY`` into one up to ``FEW``, or the other way round.
FEW, MANY = 4, 50

#: How far a step may be from the ratio of a split, and how large it is at least.
TOLERANCE, LEAST_STEP = 0.02, 1.2


def split_ratio(step: Column) -> Column:
    """The ratio of whole numbers, of the least sum, that a step of raw over adjusted closes fits; null for dividends."""
    fits = []
    for few in range(1, FEW + 1):
        for many, ratio, most in (
                (F.ceil(step * few / (1 + TOLERANCE)), lambda n, k=few: n / k, step * few / (1 - TOLERANCE)),
                (F.ceil(F.lit(few) * (1 - TOLERANCE) / step), lambda n, k=few: k / n, few * (1 + TOLERANCE) / step)):
            fit = F.struct((many + few).alias("sum"), ratio(many).cast("double").alias("ratio"))
            fits.append(F.when((many <= most) & (many <= MANY), fit))
    large = (step > LEAST_STEP) | (step < 1 / LEAST_STEP)
    return F.when(large, F.array_min(F.array_compact(F.array(*fits)))["ratio"])


def find_splits(current: DataFrame) -> DataFrame:
    """(symbol, ts, ratio) of every split, at the first bar after it.

    Neighbouring bars are compared within a month, and months by their last and
    first bars, so that a symbol with a bar a second needs no task of its own.
    """
    raw = (current.where((F.col("close") > 0) & (F.col("adj_close") > 0))
           .select("symbol", F.trunc("ts", "month").alias("month"), "ts", (F.col("close") / F.col("adj_close")).alias("raw")))
    days = Window.partitionBy("symbol", "month").orderBy("ts")
    within = raw.select("symbol", "ts", (F.lag("raw").over(days) / F.col("raw")).alias("step"))
    months = raw.groupBy("symbol", "month").agg(F.min("ts").alias("ts"), F.min_by("raw", "ts").alias("first"),
                                                F.max_by("raw", "ts").alias("last"))
    before = F.lag("last").over(Window.partitionBy("symbol").orderBy("month"))
    between = months.select("symbol", "ts", (before / F.col("first")).alias("step"))
    steps = within.unionByName(between).where("step is not null")
    return steps.select("symbol", "ts", split_ratio(F.col("step")).alias("ratio")).where("ratio is not null")


def split_adjusted_bars(current: DataFrame, splits: DataFrame) -> DataFrame:
    """Current bars in today's shares: prices over, and volumes times, the ratios of all later splits.

    Dividends stay in the prices.  Nulls stay null.
    """
    of_symbol = splits.groupBy("symbol").agg(F.sort_array(F.collect_list(F.struct("ts", "ratio"))).alias("splits"))
    later = F.filter("splits", lambda s: s["ts"] > F.col("ts"))
    factor = F.coalesce(F.aggregate(later, F.lit(1.0), lambda product, s: product * s["ratio"]), F.lit(1.0))
    prices = [(F.col(c) / F.col("factor")).alias(c) for c in ("open", "high", "low", "close")]
    return (current.join(of_symbol, "symbol", "left").withColumn("factor", factor)
            .select("symbol", "ts", *prices, (F.col("volume") * F.col("factor")).alias("volume"), "factor"))


def split_adjusted_bars_job(spark: SparkSession, root: str) -> DataFrame:
    """Writes the table of splits found and returns the adjusted bars."""
    bars = Tables(spark, root).bars()
    found = find_splits(B.current_values(bars, ["close", "adj_close"]))
    splits = write_table(found, f"{fresh_run_dir(spark, 'split_adjusted_bars')}/splits")
    return split_adjusted_bars(B.current_values(bars, B.OHLCV_FIELDS), splits)


def find_outliers(current: DataFrame, reach: float = 5.0, least_bars: int = 10, least_spread: float = 0.01) -> DataFrame:
    """(symbol, ts, adj_close, side) of bars whose price is far from the other prices of their month.

    Far is beyond the month's quartiles, on a log scale, by ``reach`` times
    their distance.  The quartiles come from mergeable sketches, so a month of
    one-second bars is summed up in parts.  Prices that are not positive are
    always too low; missing ones are no outliers.
    """
    rows = current.where("adj_close is not null").select(
        "symbol", "ts", "adj_close", F.trunc("ts", "month").alias("month"),
        F.when(F.col("adj_close") > 0, F.ln("adj_close")).alias("level"))
    months = (rows.groupBy("symbol", "month")
              .agg(F.count("level").alias("n"), F.percentile_approx("level", [0.25, 0.75], 2_000).alias("quartiles"))
              .where(F.col("n") >= least_bars))
    low, high = F.col("quartiles")[0], F.col("quartiles")[1]
    far = reach * F.greatest(high - low, F.lit(least_spread))
    side = (F.when((F.col("adj_close") <= 0) | (F.col("level") < low - far), "low")
            .when(F.col("level") > high + far, "high"))
    return (rows.join(months, ["symbol", "month"], "left").select("symbol", "ts", "adj_close", side.alias("side"))
            .where("side is not null"))


def quarantine_outliers(current: DataFrame, store: StageStore) -> DataFrame:
    """Writes the outliers among current bars (``quarantine``) and the weekly closes of the others; returns the outliers."""
    outliers = store.write_and_read(find_outliers(current), "quarantine")
    kept = current.join(outliers.select("symbol", "ts"), ["symbol", "ts"], "left_anti")
    store.write(closes_from_current(kept), "weekly_closes")
    return outliers
