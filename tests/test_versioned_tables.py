"""Weekly tables in versions: merges, streams, stops at any point and what each version changed."""

import os

import pytest
from pyspark.sql import functions as F

from weekcast.plans import weekly
from weekcast.sources.tables import Tables
from weekcast.streaming import incremental
from weekcast.streaming.incremental import (WeeklyTables, merge_by_cutoffs, stream_weekly_tables, upsert_weekly_closes,
                                            weekly_close_changes)

CUTOFFS = ["2020-01-01 00:00:00", "2022-01-14 05:53:51"]


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.fixture(scope="module")
def bars(spark, sf0001):
    symbols = spark.read.parquet(f"{sf0001}/bars.parquet").select("symbol").distinct().orderBy("symbol").limit(4)
    kept = [r.symbol for r in symbols.collect()] + ["MKTX"]
    return Tables(spark, sf0001).bars().where(F.col("symbol").isin(kept)).cache()


def test_every_version_equals_the_closes_of_what_had_landed(spark, bars, tmp_path):
    changes = weekly_close_changes(bars, str(tmp_path), CUTOFFS).cache()
    tables = WeeklyTables(spark, str(tmp_path))
    until = [F.col("received_at") <= F.to_timestamp_ntz(F.lit(c)) for c in CUTOFFS] + [F.lit(True)]
    for number, landed in enumerate(until, 1):
        closes = weekly.weekly_close_prices(bars.where(landed))
        assert same(tables.closes(number), closes)
        assert same(tables.ohlcv(number), weekly.weekly_ohlcv(bars.where(landed), weekly.DEFAULT_START))
        newest = (changes.where(F.col("version") <= number).groupBy("symbol", "week")
                  .agg(F.max_by("close", "version").alias("close")))
        assert same(newest, closes)
    assert changes.where("version = 1 and not is_new").isEmpty()
    assert changes.groupBy("symbol", "week").agg(F.count_if("is_new").alias("n")).where("n != 1").isEmpty()


def test_merging_again_changes_nothing(spark, bars, tmp_path):
    tables = WeeklyTables(spark, str(tmp_path))
    merge_by_cutoffs(bars, tables, CUTOFFS)
    number = tables.latest()
    assert tables.merge(bars, batch=2) == tables.latest() == number
    merge_by_cutoffs(bars, tables, CUTOFFS)
    assert same(tables.closes(), tables.closes(number))


@pytest.mark.parametrize("stop", range(4))
def test_a_merge_stopped_between_its_writes_leaves_the_version_before(spark, bars, tmp_path, stop):
    class Stopping(WeeklyTables):
        left = stop

        def _step(self, write, *args):
            if not self.left:
                raise KeyboardInterrupt
            self.left -= 1
            write(*args)

        def _write(self, *args):
            self._step(super()._write, *args)

        def _publish(self, version):
            self._step(super()._publish, version)

    early = F.col("received_at") <= F.to_timestamp_ntz(F.lit(CUTOFFS[1]))
    tables = WeeklyTables(spark, str(tmp_path))
    tables.merge(bars.where(early), batch=1)
    before = tables.closes().collect(), tables.ohlcv().collect()
    with pytest.raises(KeyboardInterrupt):
        Stopping(spark, str(tmp_path)).merge(bars.where(~early), batch=2)
    assert (tables.closes().collect(), tables.ohlcv().collect()) == before
    assert tables.merge(bars.where(~early), batch=2) == 2
    assert same(tables.closes(), weekly.weekly_close_prices(bars))


def test_a_small_batch_writes_only_its_own_weeks(spark, bars, tmp_path):
    tables = WeeklyTables(spark, str(tmp_path))
    tables.merge(bars)
    one = bars.where("symbol != 'MKTX' and ts >= '2021-03-30' and ts < '2021-04-02' and adj_close > 0").limit(1)
    late = one.withColumns({"adj_close": F.lit(123.0), "received_at": F.to_timestamp_ntz(F.lit("2030-01-01 00:00:00"))})
    tables.merge(late)
    merge = tables.version().merges[-1]
    assert len([m for m in os.listdir(tmp_path / "current" / f"merge={merge}") if m.startswith("month=")]) == 1
    assert spark.read.parquet(f"{tmp_path}/closes/merge={merge}").count() == 1
    assert same(tables.closes(), weekly.weekly_close_prices(bars.unionByName(late)))
    assert tables.changed_closes(2).count() <= 1


def test_many_late_bars_are_merged_as_few_are(spark, bars, tmp_path, monkeypatch):
    monkeypatch.setattr(incremental, "LATE_BARS", 0)
    tables = WeeklyTables(spark, str(tmp_path))
    merge_by_cutoffs(bars, tables, CUTOFFS)
    assert same(tables.closes(), weekly.weekly_close_prices(bars))
    assert same(tables.ohlcv(), weekly.weekly_ohlcv(bars, weekly.DEFAULT_START))


def test_compacting_keeps_earlier_versions(spark, bars, tmp_path):
    tables = WeeklyTables(spark, str(tmp_path), compact_after=2)
    merge_by_cutoffs(bars, tables, CUTOFFS)
    assert [len(tables.version(n).merges) for n in (1, 2, 3)] == [1, 2, 1]
    early = bars.where(F.col("received_at") <= F.to_timestamp_ntz(F.lit(CUTOFFS[1])))
    assert same(tables.closes(2), weekly.weekly_close_prices(early))
    assert same(tables.closes(), weekly.weekly_close_prices(bars))


def test_upserted_closes_do_not_depend_on_the_machines_time_zone(spark, bars, tmp_path, west_of_utc):
    assert same(upsert_weekly_closes(spark, bars, str(tmp_path), CUTOFFS[1]), weekly.weekly_close_prices(bars))


def test_a_stopped_stream_goes_on_where_it_stopped(spark, bars, tmp_path):
    landing, root, checkpoint = (str(tmp_path / name) for name in ("landing", "tables", "checkpoint"))
    early = F.col("received_at") <= F.to_timestamp_ntz(F.lit(CUTOFFS[0]))
    bars.where(early).coalesce(1).write.parquet(landing)
    stream_weekly_tables(spark, landing, root, checkpoint)
    # the last micro-batch is merged, but a stop keeps the stream from recording it
    for name in (f"{checkpoint}/commits/0", f"{checkpoint}/commits/.0.crc"):
        os.remove(name)
    bars.where(~early).repartition(2).write.mode("append").parquet(landing)
    tables = stream_weekly_tables(spark, landing, root, checkpoint)
    assert tables.latest() == 3 and tables.version().batch == 2
    assert same(tables.closes(), weekly.weekly_close_prices(bars))
    assert same(tables.ohlcv(), weekly.weekly_ohlcv(bars, weekly.DEFAULT_START))
