"""Week labels, resampling with empty weeks, and as-of upsampling."""

import datetime as dt

import pytest

from weekcast.operators.asof import upsample_asof
from weekcast.operators.resample import ohlcv_bars, resample_weekly


@pytest.fixture()
def boundary_rows(spark):
    rows = [("s", dt.datetime(2024, 1, 1, 0, 0), 1.0), ("s", dt.datetime(2024, 1, 1, 23, 0), 2.0),
            ("s", dt.datetime(2024, 1, 2), 3.0), ("s", dt.datetime(2024, 1, 8, 12, 0), None),
            ("s", dt.datetime(2024, 1, 23), 5.0)]
    return spark.createDataFrame(rows, "key string, ts timestamp_ntz, x double")


WEEKS = [dt.date(2024, 1, d) for d in (1, 8, 15, 22, 29)]


@pytest.mark.parametrize("how,expected", [("last", [2, 3, None, None, 5]),
                                          ("mean", [1.5, 3, None, None, 5]),
                                          ("sum", [3, 3, 0, 0, 5])])
def test_monday_weeks_fill_empty_weeks(spark, boundary_rows, how, expected):
    out = resample_weekly(boundary_rows, ["key"], "ts", ["x"], how, "MON").orderBy("week").collect()
    assert [r.week for r in out] == WEEKS
    assert [r.x for r in out] == expected


def test_friday_bars(spark):
    rows = [("s", dt.datetime(2024, 1, 6), 10.0, 12.0, 9.0, 11.0, 5),   # Saturday opens the week
            ("s", dt.datetime(2024, 1, 12), None, 13.0, 10.0, None, 7),   # Friday closes it
            ("s", dt.datetime(2024, 1, 11), 10.5, 12.5, 8.0, 12.0, None),
            ("s", dt.datetime(2024, 1, 22), 20.0, 21.0, 19.0, 20.5, 1)]
    df = spark.createDataFrame(rows, "symbol string, ts timestamp_ntz, open double, high double, low double, "
                                     "close double, volume bigint")
    out = ohlcv_bars(df, ["symbol"], "ts").orderBy("week").collect()
    assert [r.week for r in out] == [dt.date(2024, 1, 12), dt.date(2024, 1, 19), dt.date(2024, 1, 26)]
    first = out[0]
    assert (first.open, first.high, first.low, first.close, first.volume) == (10.0, 13.0, 8.0, 12.0, 12)
    assert (out[1].open, out[1].close, out[1].volume) == (None, None, 0)


def test_asof_carries_null_rows(spark):
    rows = [("s", dt.date(2024, 2, 1), 1.0), ("s", dt.date(2024, 3, 1), None), ("s", dt.date(2024, 4, 2), 3.0)]
    df = spark.createDataFrame(rows, "key string, d date, v double")
    out = upsample_asof(df, ["key"], "d", ["v"]).orderBy("week").collect()
    got = {r.week: r.v for r in out}
    assert min(got) == dt.date(2024, 2, 5) and max(got) == dt.date(2024, 4, 8)
    assert all(got[dt.date(2024, 2, d)] == 1.0 for d in (5, 12, 19, 26))
    assert all(got[w] is None for w in got if dt.date(2024, 3, 4) <= w <= dt.date(2024, 4, 1))
    assert got[dt.date(2024, 4, 8)] == 3.0
    assert len(got) == 10
