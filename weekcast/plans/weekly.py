"""Weekly series from the landed tables.

Prices: bars are reduced to their current delivery per (symbol, ts), then to
one row per symbol and week (``W-MON`` for closes, ``W-FRI`` for OHLCV bars),
with empty weeks between a symbol's first and last week filled in.  Bars are
dealt out by symbol and week, so the benchmark's dense intraday bars (or any hot
symbol) are spread over many tasks and produce one row per week like any symbol.

Macro: observations are reduced to their latest vintage and resampled per
catalogued series.  Search interest: monthly exports are parsed and spread
onto Mondays by a backward as-of expansion.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekcast.functions.calendar import week_ending
from weekcast.functions.columns import nan_to_null, safe_div
from weekcast.operators.asof import upsample_asof
from weekcast.operators.resample import fill_calendar, ohlcv_bars, resample_weekly
from weekcast.operators.windows import by_series, forward_fill, pct_change, rolling_std_col
from weekcast.session import fresh_run_dir, partitions_for
from weekcast.sources import bars as B
from weekcast.sources import macro as M
from weekcast.sources import search as S
from weekcast.sources.sinks import write_per_series, write_table
from weekcast.sources.tables import Tables

DEFAULT_START = "2018-01-01"
SYMBOL = ["symbol"]


# ---------------------------------------------------------------- prices

PANEL_BAR_FIELDS = ["adj_close", *B.OHLCV_FIELDS]


def current_bars(bars: DataFrame, start: str | None = DEFAULT_START, values=PANEL_BAR_FIELDS) -> DataFrame:
    """Current delivery of each (symbol, ts) from ``start``, with its Monday week in ``monday``.

    Deliveries are few a bar, so combining them before the shuffle saves little
    and widens every row.  They are dealt out by symbol and week as they are,
    and aggregations within such weeks need no shuffle of their own.
    """
    dated = B.since(bars, start).withColumn("monday", week_ending("ts", "MON"))
    dealt = dated.repartition(partitions_for(bars), "symbol", "monday")
    return B.current_values(dealt, values, carried=["monday"])


def closes_from_current(current: DataFrame) -> DataFrame:
    """(symbol, week, close) from current bars: adjusted close of the week's latest bar that has one."""
    week = F.col("monday") if "monday" in current.columns else week_ending("ts", "MON")
    latest = F.max_by("adj_close", F.when(F.col("adj_close").isNotNull(), F.col("ts")))
    return fill_calendar(current.groupBy("symbol", week.alias("week")).agg(latest.alias("close")), SYMBOL, "week", 7)


def ohlcv_from_current(current: DataFrame) -> DataFrame:
    """Saturday-to-Friday OHLCV bars from current bars."""
    return ohlcv_bars(current.select("symbol", "ts", *B.OHLCV_FIELDS), SYMBOL, "ts", day="FRI")


def subweek_bars(current: DataFrame, keys=SYMBOL) -> DataFrame:
    """Current bars reduced per series (``keys``), Monday week and Friday week.

    Every bar belongs to one Monday week and one Friday week, so these rows
    carry everything both calendars need.  The parts of a week follow each other
    in time as their weeks in the other calendar do, which orders first and last
    values in the roll-ups.  Current bars lie by symbol and Monday week already,
    so this needs no shuffle.
    """
    ts = F.col("ts")
    has = lambda c: F.when(F.col(c).isNotNull(), ts)
    return (current.withColumn("_fri", week_ending("ts", "FRI")).withColumnRenamed("monday", "_mon")
                   .groupBy(*keys, "_mon", "_fri")
                   .agg(F.max_by("adj_close", has("adj_close")).alias("adj_close"),
                        F.min_by("open", has("open")).alias("open"),
                        F.max("high").alias("high"), F.min("low").alias("low"),
                        F.max_by("close", has("close")).alias("close"),
                        F.sum("volume").alias("volume")))


def _part_with(value: str, other_week: str) -> Column:
    """Orders the parts of a week that have the value, by their week in the other calendar."""
    return F.when(F.col(value).isNotNull(), F.col(other_week))


def closes_from_subweeks(sub: DataFrame, keys=SYMBOL) -> DataFrame:
    """Monday-week closes from sub-week rows that lie by symbol."""
    closes = (sub.groupBy(*keys, F.col("_mon").alias("week"))
                 .agg(F.max_by("adj_close", _part_with("adj_close", "_fri")).alias("close")))
    return fill_calendar(closes, keys, "week", 7)


def ohlcv_from_subweeks(sub: DataFrame, keys=SYMBOL) -> DataFrame:
    """Friday-week OHLCV bars from sub-week rows that lie by symbol."""
    bars = (sub.groupBy(*keys, F.col("_fri").alias("week"))
               .agg(F.min_by("open", _part_with("open", "_mon")).alias("open"), F.max("high").alias("high"),
                    F.min("low").alias("low"), F.max_by("close", _part_with("close", "_mon")).alias("close"),
                    F.sum("volume").alias("volume")))
    bars = fill_calendar(bars, keys, "week", 7, zero_cols=["volume"])
    return bars.withColumn("volume", F.coalesce(F.col("volume"), F.lit(0)).cast("bigint"))


def weekly_closes_and_bars(current: DataFrame, materialize: bool = True) -> tuple[DataFrame, DataFrame]:
    """Monday-week closes and Friday-week OHLCV bars from one pass over the current bars.

    With ``materialize`` the sub-week rows are written to a new table under the
    output folder, so the bars are scanned and shuffled once even though
    both calendars (and the benchmark side of every asset) read them.
    """
    sub = subweek_bars(current)
    if materialize:
        sub = write_table(sub, fresh_run_dir(current.sparkSession, "subweek_bars"))
    dealt = by_series(sub, SYMBOL)
    return closes_from_subweeks(dealt), ohlcv_from_subweeks(dealt)


def treated_closes(current: DataFrame, how: str | Callable) -> DataFrame:
    """(symbol, week, close) from the adjusted closes of current bars, by any treatment."""
    obs = current.select(F.col("symbol").alias("name"), F.col("ts").alias("obs_date"), F.col("adj_close").alias("value"))
    return treated(obs, how).select(F.col("name").alias("symbol"), "week", F.col("value").alias("close"))


def weekly_close_prices(bars: DataFrame, start: str | None = DEFAULT_START) -> DataFrame:
    """(symbol, week, close): adjusted close of the week's latest bar that has one."""
    return closes_from_current(current_bars(bars, start, ["adj_close"]))


def weekly_mean_close(bars: DataFrame, start: str | None = None) -> DataFrame:
    """(symbol, week, close): mean of the week's non-null adjusted closes."""
    current = B.current_values(B.since(bars, start), ["adj_close"])
    return resample_weekly(current, SYMBOL, "ts", {"adj_close": "mean"}, day="MON") \
        .withColumnRenamed("adj_close", "close")


def weekly_ohlcv(bars: DataFrame, start: str | None = None) -> DataFrame:
    """(symbol, week, open, high, low, close, volume) on Saturday-to-Friday weeks."""
    B.require_columns(bars, B.OHLCV_FIELDS)
    return ohlcv_from_current(current_bars(bars, start, B.OHLCV_FIELDS))


def add_microstructure(weekly: DataFrame, keys=("symbol",), order: str = "week",
                       vol_window: int = 4) -> DataFrame:
    """Range, volume change, price impact and realised volatility of weekly bars.

    ``hl_range = high - low``; ``vol_norm`` is the percent change of volume
    (a change, not a normalisation); ``price_impact = (close - open) / volume``;
    ``volatility`` is the sample std of close-to-close percent changes over the
    last ``vol_window`` rows, not annualised.
    """
    keys = list(keys)
    out = weekly.withColumn("hl_range", F.col("high") - F.col("low"))
    out = pct_change(out, "volume", 1, keys, order, "vol_norm")
    out = out.withColumn("price_impact", safe_div(F.col("close") - F.col("open"), F.col("volume")))
    out = pct_change(out, "close", 1, keys, order, "_close_ret")
    out = out.withColumn("volatility", rolling_std_col(F.col("_close_ret"), keys, order, vol_window))
    return out.drop("_close_ret")


def microstructure_table(bars: DataFrame, start: str | None = DEFAULT_START,
                         vol_window: int = 4) -> DataFrame:
    """Friday-week OHLCV bars per symbol with their four liquidity features."""
    return add_microstructure(weekly_ohlcv(bars, start), SYMBOL, "week", vol_window)


def realized_volatility(bars: DataFrame, n: int = 4, start: str | None = DEFAULT_START) -> DataFrame:
    weekly = weekly_ohlcv(bars, start)
    out = pct_change(weekly, "close", 1, SYMBOL, "week", "_ret")
    return out.select("symbol", "week", rolling_std_col(F.col("_ret"), SYMBOL, "week", n).alias("volatility"))


def volume_change(bars: DataFrame, start: str | None = None) -> DataFrame:
    weekly = weekly_ohlcv(bars, start)
    return pct_change(weekly, "volume", 1, SYMBOL, "week", "vol_norm").select("symbol", "week", "vol_norm")


def weekly_gap_report(weekly: DataFrame) -> DataFrame:
    """Per symbol: first and last week, number of weekly rows and rows with a NULL close."""
    return (weekly.groupBy("symbol")
                  .agg(F.min("week").alias("first_week"), F.max("week").alias("last_week"),
                       F.count(F.lit(1)).alias("weeks"),
                       F.count_if(F.col("close").isNull()).alias("empty_weeks")))


# ---------------------------------------------------------------- macro

def weekly_macro_series(obs: DataFrame, catalog: DataFrame, start: str | None = DEFAULT_START) -> DataFrame:
    """(name, week, value): last non-null value of each catalogued series per Monday week."""
    latest = M.with_catalog(M.latest_vintage(obs, start), catalog)
    return resample_weekly(latest.select("name", "obs_date", "value"), ["name"], "obs_date",
                           {"value": "last"}, day="MON")


def _weekly_value(how: str) -> Callable[[DataFrame], DataFrame]:
    return lambda obs: resample_weekly(obs, ["name"], "obs_date", {"value": how}, day="MON")


#: Ways to turn the observations (name, obs_date, value) of any source into weekly values (name, week, value).
TREATMENTS = {"last": _weekly_value("last"), "mean": _weekly_value("mean"),
              "forward_fill": lambda obs: forward_fill_macro(_weekly_value("last")(obs)),
              "spread": lambda obs: upsample_asof(obs, ["name"], "obs_date", ["value"], day="MON")}


def require_treatments(chosen: Iterable[str | Callable]) -> None:
    """Fail on a treatment that is neither a function nor one of ``TREATMENTS``."""
    unknown = {how for how in chosen if not callable(how)} - set(TREATMENTS)
    if unknown:
        raise ValueError(f"unknown treatment {sorted(unknown)}; expected one of {', '.join(TREATMENTS)}")


def treated(obs: DataFrame, how: str | Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(name, week, value) from observations, by a named treatment or the caller's own function."""
    require_treatments([how])
    return (how if callable(how) else TREATMENTS[how])(obs).select("name", "week", "value")


def treated_macro_series(obs: DataFrame, catalog: DataFrame, treatments: dict[str, str | Callable],
                         start: str | None = DEFAULT_START) -> DataFrame:
    """(name, week, value) of the series in ``treatments``, each by its own treatment."""
    require_treatments(treatments.values())
    latest = M.with_catalog(M.latest_vintage(obs, start), catalog).select("name", "obs_date", "value")
    parts = []
    for how in dict.fromkeys(treatments.values()):
        names = [name for name, chosen in treatments.items() if chosen == how]
        parts.append(treated(latest.filter(F.col("name").isin(names)), how))
    return reduce(DataFrame.unionByName, parts)


def forward_fill_macro(weekly: DataFrame) -> DataFrame:
    """Weekly macro series with gaps filled by the last earlier non-null value."""
    return forward_fill(weekly, ["value"], ["name"], "week")


def upsample_monthly_asof(obs: DataFrame, catalog: DataFrame, frequencies=("M",)) -> DataFrame:
    """(series_code, week, value): each Monday takes the latest monthly row at or before it."""
    cat = catalog.filter(F.col("frequency").isin(list(frequencies))).select("series_code")
    latest = M.latest_vintage(obs).join(F.broadcast(cat), "series_code")
    return upsample_asof(latest, ["series_code"], "obs_date", ["value"], day="MON")


def point_in_time_macro_weekly(obs: DataFrame, catalog: DataFrame, first_week: str = "2017-01-02",
                               last_week: str = "2025-12-29") -> DataFrame:
    """(name, week, value, obs_date): each series as it was known on each Monday.

    Only vintages published on or before the Monday count.  Rows are reduced
    per (series, vintage) to the best (obs_date, vintage) pair, a running max
    over vintages gives the best known observation after each publication,
    and that state is spread onto the Mondays until the next publication.  A
    later revision can only change Mondays on or after its own vintage.
    """
    obs = obs.withColumn("value", nan_to_null(F.col("value"))).filter(F.col("value").isNotNull())
    best = F.max(F.struct(F.col("obs_date"), F.col("vintage"), F.col("value")))
    per_vintage = obs.groupBy("series_code", "vintage").agg(best.alias("_best"))
    w = Window.partitionBy("series_code").orderBy("vintage").rowsBetween(Window.unboundedPreceding, 0)
    state = per_vintage.withColumn("_known", F.max("_best").over(w))
    weekly = upsample_asof(state, ["series_code"], "vintage", ["_known"], day="MON")
    # The state after the last publication holds through the end of the calendar.
    w2 = Window.partitionBy("series_code").orderBy("week")
    weekly = weekly.withColumn("_last", F.lead("week").over(w2).isNull())
    weekly = weekly.withColumn("_to", F.when(F.col("_last"), F.greatest(F.col("week"), F.to_date(F.lit(last_week))))
                                      .otherwise(F.col("week")))
    weekly = weekly.select("series_code", "_known",
                           F.explode(F.sequence("week", "_to", F.expr("INTERVAL 7 DAYS"))).alias("week"))
    grid = (catalog.select("series_code", F.col("panel_name").alias("name"))
                   .select("series_code", "name",
                           F.explode(F.sequence(F.to_date(F.lit(first_week)), F.to_date(F.lit(last_week)),
                                                F.expr("INTERVAL 7 DAYS"))).alias("week")))
    out = grid.join(weekly, ["series_code", "week"], "left")
    return out.select("name", "week", F.col("_known.value").alias("value"),
                      F.col("_known.obs_date").alias("obs_date"))


# ---------------------------------------------------------------- search interest

def weekly_search_interest(lines: DataFrame) -> DataFrame:
    """(security_id, week, gt_interest): each Monday takes the latest month on or before it."""
    months = S.security_months(lines)
    return upsample_asof(months, ["security_id"], "month", ["gt_interest"], day="MON")


def treated_search_interest(lines: DataFrame, how: str | Callable) -> DataFrame:
    """(security_id, week, gt_interest) from each security's monthly values, by any treatment."""
    months = S.security_months(lines).select(F.col("security_id").alias("name"), F.col("month").alias("obs_date"),
                                             F.col("gt_interest").alias("value"))
    return treated(months, how).select(F.col("name").alias("security_id"), "week", F.col("value").alias("gt_interest"))


def known_search_interest(lines: DataFrame) -> DataFrame:
    """As ``weekly_search_interest``, but each Monday takes the latest month that had ended before it.

    The Mondays are the same; those before the end of the first month are null.
    """
    months = S.security_months(lines)
    weeks = upsample_asof(months, ["security_id"], "month", [], day="MON")
    ended = months.select("security_id", F.add_months("month", 1).alias("known"), "gt_interest")
    return weeks.join(upsample_asof(ended, ["security_id"], "known", ["gt_interest"], day="MON"),
                      ["security_id", "week"], "left")


# ---------------------------------------------------------------- jobs over a data folder

def dedup_bars_job(spark: SparkSession, root: str) -> DataFrame:
    return B.dedup_keep_last(Tables(spark, root).bars())


def daily_ohlcv_job(spark: SparkSession, root: str) -> DataFrame:
    return B.daily_ohlcv(Tables(spark, root).bars())


def parse_search_exports_job(spark: SparkSession, root: str) -> DataFrame:
    return S.parse_search_exports(Tables(spark, root).search_exports())


def weekly_close_prices_job(spark: SparkSession, root: str) -> DataFrame:
    """Weekly closes, written one folder per symbol, returned from the written table."""
    weekly = weekly_close_prices(Tables(spark, root).bars())
    return write_per_series(weekly, "symbol", fresh_run_dir(spark, "weekly_close_prices"))


def weekly_mean_close_job(spark: SparkSession, root: str) -> DataFrame:
    return weekly_mean_close(Tables(spark, root).bars())


def weekly_ohlcv_bars_job(spark: SparkSession, root: str) -> DataFrame:
    return weekly_ohlcv(Tables(spark, root).bars(), DEFAULT_START)


def microstructure_table_job(spark: SparkSession, root: str) -> DataFrame:
    table = microstructure_table(Tables(spark, root).bars())
    return write_table(table, fresh_run_dir(spark, "microstructure_table"))


def realized_volatility_job(spark: SparkSession, root: str) -> DataFrame:
    return realized_volatility(Tables(spark, root).bars())


def volume_change_job(spark: SparkSession, root: str) -> DataFrame:
    return volume_change(Tables(spark, root).bars(), DEFAULT_START)


def weekly_gap_report_job(spark: SparkSession, root: str) -> DataFrame:
    return weekly_gap_report(weekly_close_prices(Tables(spark, root).bars()))


def weekly_macro_series_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    weekly = weekly_macro_series(t.macro_observations(), t.macro_catalog())
    return write_per_series(weekly, "name", fresh_run_dir(spark, "weekly_macro_series"))


def forward_fill_macro_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return forward_fill_macro(weekly_macro_series(t.macro_observations(), t.macro_catalog()))


def upsample_monthly_asof_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return upsample_monthly_asof(t.macro_observations(), t.macro_catalog())


def point_in_time_macro_weekly_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return point_in_time_macro_weekly(t.macro_observations(), t.macro_catalog())


def weekly_search_interest_job(spark: SparkSession, root: str) -> DataFrame:
    weekly = weekly_search_interest(Tables(spark, root).search_exports())
    return write_table(weekly, fresh_run_dir(spark, "weekly_search_interest"))
