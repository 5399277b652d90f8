"""Landed price bars: declared schema, validation and delivery de-duplication.

Bars arrive re-delivered (exact copies) and corrected (same symbol and bar
time, later ``received_at``).  The current row of a bar is the one with the
greatest ``received_at``; rows equal in (symbol, ts, received_at) are copies.
De-duplication is a ``max_by`` aggregation on (symbol, ts), which keeps one row
a bar in memory however often it was delivered.  ``symbol`` is used exactly as
stored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weekcast.functions.columns import nan_to_null

BAR_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("interval", T.StringType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("adj_close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("vendor", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

SECURITY_SCHEMA = T.StructType([
    T.StructField("security_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("sector", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("benchmark_symbol", T.StringType()),
    T.StructField("listed_on", T.DateType()),
    T.StructField("delisted_on", T.DateType()),
])

OHLCV_FIELDS = ("open", "high", "low", "close", "volume")
DOUBLE_FIELDS = ("open", "high", "low", "close", "adj_close")


def read_bars(spark: SparkSession, path: str) -> DataFrame:
    """Read landed bars with the declared schema.

    The files' own columns are looked at first: under a declared schema an
    absent price or volume field would read as nulls instead of failing.
    """
    require_columns(spark.read.parquet(path), OHLCV_FIELDS)
    return spark.read.schema(BAR_SCHEMA).parquet(path)


def read_securities(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SECURITY_SCHEMA).parquet(path)


def require_columns(df: DataFrame, columns: Sequence[str]) -> None:
    """Fail when any required column is absent from ``df``."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"input lacks required columns: {', '.join(missing)}")


def since(bars: DataFrame, start: str | None, ts: str = "ts") -> DataFrame:
    """Bars whose date is on or after ``start``; a timestamp bound the scan can push down."""
    if start is None:
        return bars
    return bars.filter(F.col(ts) >= F.to_timestamp_ntz(F.lit(f"{start} 00:00:00")))


def current_values(bars: DataFrame, values: Sequence[str], carried: Sequence[str] = ()) -> DataFrame:
    """One row per (symbol, ts) holding the latest delivery's ``values``.

    NaN prices become NULL.  Each value is ``max_by(value, received_at)``, a
    fixed-width aggregate that runs as a hash aggregation.  ``carried`` columns
    follow from the symbol and time; bars dealt out by them stay where they are.
    """
    aggs = []
    for c in values:
        x = nan_to_null(F.col(c)) if c in DOUBLE_FIELDS else F.col(c)
        aggs.append(F.max_by(x, F.col("received_at")).alias(c))
    return bars.groupBy("symbol", "ts", *carried).agg(*aggs)


def dedup_keep_last(bars: DataFrame) -> DataFrame:
    """The current delivery of every (symbol, ts), with all its columns."""
    others = [c for c in bars.columns if c not in ("symbol", "ts")]
    fields = [nan_to_null(F.col(c)).alias(c) if c in DOUBLE_FIELDS else F.col(c) for c in others]
    latest = bars.groupBy("symbol", "ts").agg(
        F.max_by(F.struct(*fields), F.col("received_at")).alias("_row"))
    return latest.select("symbol", "ts", *[F.col(f"_row.{c}").alias(c) for c in others])


def daily_ohlcv(bars: DataFrame, start: str | None = "2018-01-01",
                symbols: Sequence[str] | None = None) -> DataFrame:
    """Current daily (``1d``) bars from ``start`` for ``symbols`` (all when None).

    Raw open, high, low, close and volume as delivered, nulls kept.  Fails when
    the input lacks any of the five fields.
    """
    require_columns(bars, OHLCV_FIELDS)
    picked = since(bars, start)
    if symbols is not None:
        picked = picked.filter(F.col("symbol").isin(list(symbols)))
    # the current delivery decides the interval, so a bar corrected to another one is left out
    current = current_values(picked, [*OHLCV_FIELDS, "interval"]).filter(F.col("interval") == "1d")
    return current.select("symbol", F.to_date("ts").alias("date"), *OHLCV_FIELDS)
