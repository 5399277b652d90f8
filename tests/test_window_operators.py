"""Edge cases of the row-based window operators with hand-computed expectations."""

import datetime as dt

import pytest

from weekcast.operators import windows as W
from weekcast.plans.assets import add_returns_beta_alpha


def series(spark, values, name="x"):
    rows = [("s", dt.date(2024, 1, 1) + dt.timedelta(days=7 * i), None if v is None else float(v))
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, f"key string, week date, {name} double")


def column(df, name):
    return [r[name] for r in df.orderBy("week").collect()]


def approx(values, expected, tol=1e-6):
    assert len(values) == len(expected)
    for a, b in zip(values, expected):
        if b is None:
            assert a is None
        else:
            assert a == pytest.approx(b, abs=tol)


def test_forward_fill_keeps_leading_nulls(spark):
    df = W.forward_fill(series(spark, [None, 1, None, None, 2]), ["x"], ["key"], "week")
    approx(column(df, "x"), [None, 1, 1, 1, 2])


def test_percent_change_fills_first_and_nulls_zero_divisors(spark):
    df = W.pct_change(series(spark, [None, 10, None, 12, 0, 0, 5, None]), "x", 1, ["key"], "week", "r")
    approx(column(df, "r"), [None, None, 0, 0.2, -1, None, None, 0])


def test_rolling_mean_needs_full_window(spark):
    df = W.rolling_mean(series(spark, [1, 2, None, 4, 6]), "x", 2, ["key"], "week", "m")
    approx(column(df, "m"), [None, 1.5, None, None, 5])


def test_zscore_is_null_on_constant_window(spark):
    df = W.rolling_zscore(series(spark, [1, 2, 3, 3, 3]), "x", 3, ["key"], "week", "z")
    approx(column(df, "z"), [None, None, 1, 0.57735, None])


def test_latest_pct_change_carries_material_changes(spark):
    df = W.latest_pct_change(series(spark, [100, 100, 102, 102, 102, 51]), "x", 1e-8, ["key"], "week", "c")
    approx(column(df, "c"), [None, None, 0.02, 0.02, 0.02, -0.5])


def test_lag_leads_for_negative_k(spark):
    df = W.lag(series(spark, [1, 2, 3]), "x", -1, ["key"], "week", "l")
    approx(column(df, "l"), [2, 3, None])


def test_lag_ma_bank_names(spark):
    df = W.lag_ma_bank(series(spark, [1, 2, 3, 4], "alpha"), "alpha", [1, 2], [2], ["key"], "week")
    assert {"alpha_lag1", "alpha_lag2", "alpha_ma2"} <= set(df.columns)
    approx(column(df, "alpha_ma2"), [None, 1.5, 2.5, 3.5])


def test_beta_alpha_and_target(spark):
    bench_ret = [0.01, -0.02, 0.03, 0.01]
    bench, price = [100.0], [100.0]
    for r in bench_ret:
        bench.append(bench[-1] * (1 + r))
        price.append(price[-1] * (1 + 2 * r + 0.001))
    rows = [("s", dt.date(2024, 1, 1) + dt.timedelta(days=7 * i), p, b) for i, (p, b) in enumerate(zip(price, bench))]
    df = spark.createDataFrame(rows, "key string, week date, price double, bench double")
    out = add_returns_beta_alpha(df, 3, ["key"], "week").orderBy("week").collect()[1:]
    approx([r.beta_roll for r in out], [None, None, 2, 2])
    approx([r.alpha for r in out], [None, None, 0.001, 0.001])
    approx([r.alpha_fwd_1 for r in out], [None, 0.001, 0.001, None])


def test_rows_not_time_count(spark):
    """A gap in dates does not change row-based results."""
    rows = [("s", dt.date(2024, 1, 1), 1.0), ("s", dt.date(2024, 3, 4), 2.0), ("s", dt.date(2024, 3, 11), 4.0)]
    df = spark.createDataFrame(rows, "key string, week date, x double")
    approx(column(W.diff(df, "x", 1, ["key"], "week", "d"), "d"), [None, 1, 2])


def test_series_do_not_affect_each_other(spark):
    a = series(spark, [1, 2, 3, 4])
    b = spark.createDataFrame([("t", dt.date(2024, 1, 1) + dt.timedelta(days=7 * i), 10.0 * i) for i in range(3)],
                              "key string, week date, x double")
    both = W.rolling_mean(a.unionByName(b), "x", 2, ["key"], "week", "m")
    alone = W.rolling_mean(a, "x", 2, ["key"], "week", "m")
    assert sorted(both.filter("key = 's'").collect()) == sorted(alone.collect())
