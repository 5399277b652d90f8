"""The weekly panel as it was on several past dates, worked out side by side.

Most bars, weeks and panel rows are the same on every date.  Such rows are kept
once, with the ``dates`` they hold on, wherever they are shuffled or written;
``unfold_dates`` gives each date its own again, in place, for windows and
aggregations that run per date.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekcast.functions.calendar import week_ending
from weekcast.functions.columns import nan_to_null
from weekcast.operators.align import align_on_keys
from weekcast.operators.windows import by_series
from weekcast.plans.assets import assets, with_benchmark
from weekcast.plans.panel import PANEL_COLUMNS, asset_sources, benchmark_weeks, macro_block
from weekcast.plans.weekly import (DEFAULT_START, PANEL_BAR_FIELDS, SYMBOL, add_microstructure, closes_from_subweeks,
                                   ohlcv_from_subweeks, subweek_bars)
from weekcast.session import partitions_for
from weekcast.sources import bars as B
from weekcast.sources.stages import StageStore
from weekcast.sources.tables import Tables

RUN, DATES = "run_date", "dates"


def _day(date: str) -> Column:
    return F.to_date(F.lit(date))


def fold_dates(rows: DataFrame, dates: Sequence[str]) -> DataFrame:
    """Rows that differ only in ``run_date`` as one, with their ``dates``; a row that a date has twice has it twice there."""
    values = [c for c in rows.columns if c != RUN]
    times = {f"_on_{i}": F.count_if(F.col(RUN) == _day(date)).cast("int") for i, date in enumerate(dates)}
    held = F.flatten(F.array(*[F.array_repeat(_day(date), F.col(c)) for c, date in zip(times, dates, strict=True)]))
    return rows.groupBy(*values).agg(*[n.alias(c) for c, n in times.items()]).select(*values, held.alias(DATES))


def unfold_dates(rows: DataFrame) -> DataFrame:
    """A row for each of its ``dates``, which is in ``run_date``."""
    return rows.withColumn(RUN, F.explode(DATES)).drop(DATES)


def current_bars_on(bars: DataFrame, dates: Sequence[str], start: str | None = DEFAULT_START) -> DataFrame:
    """As ``current_bars``, from what had been received by the beginning of each date.

    A delivery is a bar's current one from when it is received until the next
    one is, so the bars are shuffled once for all dates.
    """
    received = F.col("received_at")
    landed = B.since(bars, start).where(received <= F.to_timestamp_ntz(F.lit(f"{max(dates)} 00:00:00")))
    dealt = landed.withColumn("monday", week_ending("ts", "MON")).repartition(partitions_for(bars), "symbol", "monday")
    following = F.lead("received_at").over(Window.partitionBy("symbol", "monday", "ts").orderBy("received_at"))
    begins = lambda date: date.cast("timestamp_ntz")
    holds = lambda date: (received <= begins(date)) & (F.col("_next").isNull() | (F.col("_next") > begins(date)))
    values = [nan_to_null(F.col(c)).alias(c) if c in B.DOUBLE_FIELDS else F.col(c) for c in PANEL_BAR_FIELDS]
    return unfold_dates(dealt.withColumn("_next", following).select(
        "symbol", "ts", "monday", *values, F.filter(F.array(*map(_day, dates)), holds).alias(DATES)))


def panels_on(tables: Tables, dates: Sequence[str], weekly_macro: dict[str, DataFrame], search_weekly: DataFrame,
              store: StageStore) -> DataFrame:
    """The panel of every date (``run_date``), from the bars received by then; its rows lie by asset.

    ``weekly_macro`` has the macro values of each date.
    """
    bars, securities, series = tables.bars(), tables.securities(), [*SYMBOL, RUN]
    B.require_columns(bars, B.OHLCV_FIELDS)
    parts = store.write_and_read(fold_dates(subweek_bars(current_bars_on(bars, dates), series), dates), "subweek_bars")
    dealt = unfold_dates(by_series(parts, SYMBOL))
    weekly = closes_from_subweeks(dealt, series)
    micro = add_microstructure(ohlcv_from_subweeks(dealt, series), series)
    sources = asset_sources(fold_dates(weekly, dates), fold_dates(micro, dates),
                            search_weekly.withColumn(DATES, F.array(*map(_day, dates))), securities, (DATES,))
    own = fold_dates(align_on_keys(sources, ["security_id", "week", RUN], unfold_dates), dates)
    # a benchmark's week is one row for all dates, so each asset's week is joined once
    marks = benchmark_weeks(weekly, securities, (RUN,)).groupBy("benchmark_symbol", "week").agg(
        F.map_from_entries(F.collect_list(F.struct(RUN, "bench"))).alias("benches"))
    paired = with_benchmark(own.join(assets(securities), "security_id"), marks, "left")
    rows = unfold_dates(by_series(paired, ["security_id"])).withColumn("bench", F.try_element_at("benches", F.col(RUN)))
    macro = reduce(DataFrame.unionByName, [macro_block(weekly_macro[date]).withColumn(RUN, _day(date)) for date in dates])
    return rows.join(F.broadcast(macro), ["week", RUN], "left").select(*PANEL_COLUMNS, RUN).na.drop("any")
