"""The weekly panel: one row per asset and week aligning every source.

Per asset: its weekly close (``price``), its benchmark's weekly close
(``bench``), search interest and its Friday-week microstructure bars moved to
the following Monday.  Shared by all assets: five macro series, three taken
as weekly last values and two forward-filled.

An asset's own sources are stacked and merged by one aggregation on
(security_id, week), which aligns them without a chain of full outer joins;
its benchmark is joined to the rows that this gives.  The macro block is one row per calendar week (its size is
bounded by the calendar, not by the data), so it is broadcast.  The panel
keeps rows where every column is non-null; the alignment before that filter
is kept for the quality report.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.operators.align import align_on_keys
from weekcast.plans.assets import assets, benchmark_series, with_benchmark
from weekcast.plans.weekly import (DEFAULT_START, add_microstructure, current_bars, require_treatments, treated_closes,
                                   treated_macro_series, treated_search_interest, weekly_close_prices,
                                   weekly_closes_and_bars, weekly_macro_series)
from weekcast.sources.bars import OHLCV_FIELDS, require_columns
from weekcast.session import fresh_run_dir
from weekcast.sources.stages import StageStore
from weekcast.sources.tables import Tables

# The macro series of the panel, in order, and how each becomes weekly.
MACRO_TREATMENTS = {"treasury_10y": "last", "treasury_2y": "last", "vol_index": "last",
                    "policy_rate": "forward_fill", "cpi": "forward_fill"}
# How every source becomes weekly, by the panel column it fills.
SOURCE_TREATMENTS = {"price": "last", "bench": "last", **MACRO_TREATMENTS, "gt_interest": "spread"}
MARKET_SERIES = ["treasury_10y", "treasury_2y", "vol_index"]
MICRO_COLUMNS = {"open": "m_open", "high": "m_high", "low": "m_low", "close": "m_close",
                 "volume": "m_volume", "hl_range": "hl_range", "vol_norm": "vol_norm",
                 "price_impact": "price_impact", "volatility": "volatility"}
PANEL_COLUMNS = (["security_id", "symbol", "week", "price", "bench"] + list(MACRO_TREATMENTS)
                 + ["gt_interest"] + list(MICRO_COLUMNS.values()))
ALIGN_COLUMNS = ["security_id", "week", "price", "bench", "treasury_10y", "treasury_2y", "vol_index"]


def macro_block(weekly_macro: DataFrame) -> DataFrame:
    """One row per week with a column per macro series (pivot of the long weekly table)."""
    return (weekly_macro.filter(F.col("name").isin(list(MACRO_TREATMENTS)))
                        .groupBy("week").pivot("name", list(MACRO_TREATMENTS)).agg(F.first("value")))


def asset_sources(weekly: DataFrame, micro: DataFrame, search_weekly: DataFrame,
                  securities: DataFrame, carried: tuple[str, ...] = ()) -> list[DataFrame]:
    """Each asset's own weekly sources, unique on (security_id, week); ``carried`` columns of all three are kept."""
    a = assets(securities)
    price = weekly.join(a, "symbol").select("security_id", "week", *carried, F.col("close").alias("price"))
    gt = search_weekly.join(a, "security_id").select("security_id", "week", *carried, "gt_interest")
    m = (micro.join(a, "symbol")
              .select("security_id", F.date_add("week", 3).alias("week"), *carried,
                      *[F.col(k).alias(v) for k, v in MICRO_COLUMNS.items()]))
    return [price, gt, m]


def benchmark_weeks(weekly: DataFrame, securities: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
    """(benchmark_symbol, week, bench, in_bench) of every benchmark, with the ``carried`` columns."""
    return benchmark_series(weekly, assets(securities)).select(
        "benchmark_symbol", "week", *carried, F.col("close").alias("bench"), F.lit(True).alias("in_bench"))


def aligned_panel(weekly: DataFrame, micro: DataFrame, search_weekly: DataFrame, securities: DataFrame,
                  weekly_macro: DataFrame, bench_weekly: DataFrame) -> DataFrame:
    """The weeks of an asset's own sources, with its benchmark and the macro block attached.

    Weeks that only the benchmark or the macro series have cannot be complete,
    so they are not made; ``panel_quality_report`` counts them.  ``in_bench``
    and ``in_macro`` say which of the two has the week.
    """
    own = align_on_keys(asset_sources(weekly, micro, search_weekly, securities), ["security_id", "week"])
    out = with_benchmark(own.join(assets(securities), "security_id"), benchmark_weeks(bench_weekly, securities), "left")
    macro = macro_block(weekly_macro).withColumn("in_macro", F.lit(True))
    return out.join(F.broadcast(macro), "week", "left").select(*PANEL_COLUMNS, "in_bench", "in_macro")


def complete_rows(aligned: DataFrame) -> DataFrame:
    return aligned.select(*PANEL_COLUMNS).na.drop("any")


def panel_treatments(chosen: dict[str, str | Callable] | None = None) -> dict[str, str | Callable]:
    """The usual treatments with the caller's own in their place; an unknown source or treatment fails."""
    unknown = set(chosen or ()) - set(SOURCE_TREATMENTS)
    if unknown:
        raise ValueError(f"unknown source {sorted(unknown)}; expected one of {', '.join(SOURCE_TREATMENTS)}")
    treatments = {**SOURCE_TREATMENTS, **(chosen or {})}
    require_treatments(treatments.values())
    return treatments


def panel_inputs(spark: SparkSession, root: str, treatments: dict[str, str | Callable] | None = None,
                 received_by: str | None = None) -> dict[str, DataFrame]:
    """The panel's sources; ``treatments`` sets how each becomes weekly, by name or function.

    With ``received_by``, only bars received and macro vintages published by then are used.
    """
    how = panel_treatments(treatments)
    t = Tables(spark, root)
    bars, observations = t.bars(), t.macro_observations()
    require_columns(bars, OHLCV_FIELDS)
    if received_by is not None:
        cutoff = F.to_timestamp_ntz(F.lit(received_by))
        bars = bars.filter(F.col("received_at") <= cutoff)
        observations = observations.filter(F.col("vintage") <= cutoff.cast("date"))
    current = current_bars(bars, DEFAULT_START)
    closes, weekly_bars = weekly_closes_and_bars(current)
    return {
        "weekly": closes if how["price"] == "last" else treated_closes(current, how["price"]),
        "bench_weekly": closes if how["bench"] == "last" else treated_closes(current, how["bench"]),
        "micro": add_microstructure(weekly_bars),
        "search_weekly": treated_search_interest(t.search_exports(), how["gt_interest"]),
        "securities": t.securities(),
        "weekly_macro": treated_macro_series(observations, t.macro_catalog(), {c: how[c] for c in MACRO_TREATMENTS}),
    }


def build_panel(inputs: dict[str, DataFrame]) -> DataFrame:
    return complete_rows(aligned_panel(**inputs))


def panel_quality_report(inputs: dict[str, DataFrame]) -> DataFrame:
    """Per asset: weeks in the full outer alignment, weeks kept, first and last kept week.

    Weeks that only the benchmark or the macro series have belong to the
    alignment too; they are counted once per benchmark, not made per asset.
    """
    complete = reduce(and_, [F.col(c).isNotNull() for c in PANEL_COLUMNS])
    own = aligned_panel(**inputs).groupBy("security_id").agg(
        F.count(F.lit(1)).alias("own"), F.count_if(F.coalesce("in_bench", "in_macro").isNotNull()).alias("shared"),
        F.count_if(complete).alias("complete_weeks"),
        F.min(F.when(complete, F.col("week"))).alias("first_week"),
        F.max(F.when(complete, F.col("week"))).alias("last_week"))
    macro = macro_block(inputs["weekly_macro"]).select("week", F.lit(True).alias("in_macro"))
    n_macro = macro.agg(F.count(F.lit(1))).scalar()
    others = (benchmark_weeks(inputs["bench_weekly"], inputs["securities"]).join(F.broadcast(macro), "week", "left")
              .groupBy("benchmark_symbol").agg(F.count_if(F.col("in_macro").isNull()).alias("bench_only")))
    rows = with_benchmark(assets(inputs["securities"]), others, "left", on=()).join(own, "security_id", "left")
    weeks = (F.coalesce("own", F.lit(0)) + n_macro + F.coalesce("bench_only", F.lit(0))
             - F.coalesce("shared", F.lit(0)))
    return rows.filter(F.coalesce("own", "bench_only").isNotNull()).select(
        "security_id", weeks.cast("bigint").alias("aligned_weeks"),
        F.coalesce("complete_weeks", F.lit(0)).cast("bigint").alias("complete_weeks"), "first_week", "last_week")


def align_weekly_sources(weekly: DataFrame, securities: DataFrame, weekly_macro: DataFrame) -> DataFrame:
    """Asset close, benchmark close and three macro series on the union of their weeks.

    Rows run from the asset's first to last price week.  Candidate weeks are
    generated per asset inside that range, and each source is joined with a
    presence flag so that a week counts when any source has a row for it.
    """
    a = assets(securities)
    price = weekly.join(a, "symbol").select("security_id", "week", F.col("close").alias("price"),
                                            F.lit(True).alias("_p"))
    span = price.groupBy("security_id").agg(F.min("week").alias("_lo"), F.max("week").alias("_hi"))
    weeks = span.join(a, "security_id").select("security_id", "benchmark_symbol", F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 7 DAYS"))).alias("week"))
    macro = weekly_macro.filter(F.col("name").isin(MARKET_SERIES))
    macro_wide = (macro.groupBy("week").pivot("name", MARKET_SERIES).agg(F.first("value"))
                  .withColumn("_m", F.lit(True)))
    out = (with_benchmark(weeks, benchmark_weeks(weekly, securities), "left")
                .join(price, ["security_id", "week"], "left")
                .join(F.broadcast(macro_wide), "week", "left"))
    out = out.filter(F.col("_p").isNotNull() | F.col("in_bench").isNotNull() | F.col("_m").isNotNull())
    return out.select(*ALIGN_COLUMNS)


def _differs(name: str, dtype: str) -> Column:
    before, after = F.col(f"b.{name}"), F.col(f"a.{name}")
    if dtype != "double":
        return ~before.eqNullSafe(after)
    apart = F.abs(before - after) > 1e-9 * F.greatest(F.abs(before), F.abs(after))
    return F.coalesce(apart, ~before.eqNullSafe(after))


def compare_panels(before: DataFrame, after: DataFrame) -> DataFrame:
    """The asset-weeks in which two panels differ: ``added``, ``removed`` or ``changed``, and in which columns."""
    keys = ["security_id", "week"]
    both = before.withColumn("here", F.lit(True)).alias("b").join(
        after.withColumn("here", F.lit(True)).alias("a"), keys, "full")
    changed = F.array_compact(F.array(*[F.when(_differs(c, t), F.lit(c)) for c, t in before.dtypes if c not in keys]))
    status = (F.when(F.col("b.here").isNull(), "added").when(F.col("a.here").isNull(), "removed")
              .when(F.size(changed) > 0, "changed"))
    columns = F.when(status == "changed", changed).otherwise(F.array().cast("array<string>"))
    return both.select(*keys, status.alias("status"), columns.alias("changed_columns")).where("status is not null")


# ---------------------------------------------------------------- jobs over a data folder

def build_panel_job(spark: SparkSession, root: str) -> DataFrame:
    """Build the panel and write it as a new versioned snapshot; returns the written snapshot."""
    store = StageStore(spark, fresh_run_dir(spark, "build_panel"))
    return store.write_and_read(build_panel(panel_inputs(spark, root)), "preprocessing")


def panel_quality_report_job(spark: SparkSession, root: str) -> DataFrame:
    return panel_quality_report(panel_inputs(spark, root))


def align_weekly_sources_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return align_weekly_sources(weekly_close_prices(t.bars(), DEFAULT_START), t.securities(),
                                weekly_macro_series(t.macro_observations(), t.macro_catalog()))


def panel_revision_report_job(spark: SparkSession, root: str, before: str = "before", after: str = "after",
                              cutoff: str = "2024-12-30 00:00:00") -> DataFrame:
    """What data received after ``cutoff`` changed in the panel; both panels are kept under the given names."""
    store = StageStore(spark, fresh_run_dir(spark, "panel_revision_report"))
    store.write(build_panel(panel_inputs(spark, root, received_by=cutoff)), "preprocessing", name=before)
    store.write(build_panel(panel_inputs(spark, root)), "preprocessing", name=after)
    return compare_panels(store.read("preprocessing", before), store.read("preprocessing", after))
