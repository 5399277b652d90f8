"""Splits, wrong prices, filtered betas and regimes against plain loops and exhaustive search."""

import datetime as dt
import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from weekcast.plans import bar_repairs, risk
from weekcast.sources.stages import StageStore

BARS = "symbol string, ts timestamp_ntz, open double, high double, low double, close double, volume long, adj_close double"
MONDAY = dt.date(2020, 1, 6)


def daily(symbol, closes, adjusted, start=dt.datetime(2020, 1, 20)):
    return [(symbol, start + dt.timedelta(i), c, c, c, c, 10, a) for i, (c, a) in enumerate(zip(closes, adjusted, strict=True))]


@pytest.mark.parametrize("ratio", [(2, 1), (3, 2), (1, 10), (4, 3), (50, 1), (1, 20), (7, 4)])
def test_planted_splits_are_found_and_dividends_are_not(spark, ratio):
    a, b = ratio
    later = [100 * b / a * (1 + i / 500) for i in range(20)]  # over a month's end, with a 5 % dividend after ten days
    raw = [*[100.0] * 15, *later]
    adjusted = [x * (b / a if i < 15 else 1) * (0.95 if i < 25 else 1) for i, x in enumerate(raw)]
    bars = spark.createDataFrame([*daily("S", raw, adjusted), *daily("T", [100.0, 90.0], [50.0, 90.0]),
                                  ("S", dt.datetime(2020, 1, 1), None, 1.0, None, None, None, None)], BARS)
    splits = bar_repairs.find_splits(bars)
    found = {(r.symbol, r.ts): r.ratio for r in splits.collect()}
    assert found == {("S", dt.datetime(2020, 2, 4)): pytest.approx(a / b), ("T", dt.datetime(2020, 1, 21)): 2.0}
    rows = bar_repairs.split_adjusted_bars(bars, splits).where("symbol = 'S'").orderBy("ts").collect()
    assert [r.factor for r in rows] == [pytest.approx(a / b)] * 16 + [1.0] * 20
    assert rows[0].open is None and rows[0].high == pytest.approx(b / a) and rows[0].volume is None
    assert rows[1].close == pytest.approx(100 * b / a) and rows[1].volume == pytest.approx(10 * a / b)


def test_ratios_equal_a_search_of_all_whole_numbers(spark):
    rng = np.random.default_rng(0)
    steps = [*np.exp(rng.uniform(-4.2, 4.2, 3_000)).tolist(), 1.1, 1 / 1.1]
    got = spark.createDataFrame([(s,) for s in steps], "s double").select("s", bar_repairs.split_ratio(F.col("s")).alias("r"))
    pairs = sorted((a + b, a / b) for a in range(1, 51) for b in range(1, 51) if min(a, b) <= 4)
    for step, ratio in got.collect():
        large = step > 1.2 or step < 1 / 1.2
        assert ratio == next((r for _, r in pairs if large and abs(step - r) <= 0.02 * r), None)


def test_wrong_prices_go_to_quarantine(spark, tmp_path):
    rng = np.random.default_rng(1)
    prices = (100 * np.exp(np.cumsum(rng.normal(0, 0.01, 60)))).tolist()
    prices[10], prices[20], prices[30], prices[40] = prices[10] * 10, prices[20] / 10, -1.0, None
    rows = [*daily("S", prices, prices, dt.datetime(2020, 1, 1)), *daily("T", [1.0, 90.0, 0.0], [1.0, 90.0, 0.0])]
    store = StageStore(spark, str(tmp_path))
    found = bar_repairs.quarantine_outliers(spark.createDataFrame(rows, BARS), store).collect()
    day = lambda i: dt.datetime(2020, 1, 1) + dt.timedelta(i)
    assert {(r.symbol, r.ts, r.side) for r in found} == {
        ("S", day(10), "high"), ("S", day(20), "low"), ("S", day(30), "low"), ("T", dt.datetime(2020, 1, 22), "low")}
    closes = store.read("weekly_closes").where("symbol = 'S'")
    assert closes.agg(F.min("close"), F.max("close")).first()[0] > 50


def weekly_table(spark, series):
    return spark.createDataFrame([(s, MONDAY + dt.timedelta(7 * i), c) for s, closes in series.items()
                                  for i, c in enumerate(closes)], "symbol string, week date, close double")


def securities(spark, symbols):
    return spark.createDataFrame([(i, s, None if s == "M" else "M") for i, s in enumerate(symbols)],
                                 "security_id long, symbol string, benchmark_symbol string")


def test_filtered_beta_equals_its_recursion_and_never_looks_ahead(spark):
    rng = np.random.default_rng(2)
    market, own = (100 * np.exp(np.cumsum(rng.normal(0, 0.02, 80)))).tolist(), (50 * np.exp(np.cumsum(rng.normal(0, 0.04, 80)))).tolist()
    own[20] = own[21] = market[30] = None
    table, listed = weekly_table(spark, {"A": own, "M": market, "B": [100.0, 120.0]}), securities(spark, ["M", "A", "B"])
    rows = risk.filtered_beta(table, listed).orderBy("security_id", "week").collect()
    b, p, want = 1.0, 100.0, []
    for i in range(80):
        p, alpha = p + 0.5, None
        if i and None not in (own[i], own[i - 1], market[i], market[i - 1]):
            ra, rb = own[i] / own[i - 1] - 1, market[i] / market[i - 1] - 1
            g = p * rb / (p * rb * rb + 1)
            alpha = ra - b * rb
            b, p = b + g * alpha, p * (1 - g * rb)
        want.append((b, p, alpha))
    for row, (beta, variance, alpha) in zip(rows[:80], want, strict=True):
        assert (row.beta, row.beta_var) == (pytest.approx(beta), pytest.approx(variance))
        assert row.alpha == (None if alpha is None else pytest.approx(alpha))
    earlier = risk.filtered_beta(table.where(F.col("week") < MONDAY + dt.timedelta(350)), listed)
    assert earlier.orderBy("security_id", "week").collect() == [r for r in rows if r.week < MONDAY + dt.timedelta(350)]


def test_a_split_history_costs_least(spark):
    rng = np.random.default_rng(3)

    def cost(ret, ends, penalty):
        return sum((b - a) * math.log(np.mean(ret[a:b]**2) + 1e-8) + penalty for a, b in itertools.pairwise([0, *ends]))

    for _ in range(40):
        ret, penalty = rng.normal(0, rng.choice([0.01, 0.1], 12).repeat(2)), rng.uniform(0, 6)
        every = [[*inner, 24] for k in range(4) for inner in itertools.combinations(range(1, 24), k)
                 if min(np.diff([0, *inner, 24])) >= 6]
        assert cost(ret, risk.divide(ret, 6, penalty), penalty) == pytest.approx(min(cost(ret, e, penalty) for e in every))


def test_regimes_follow_the_volatility(spark):
    rng = np.random.default_rng(4)
    closes = 100 * np.exp(np.cumsum(np.concatenate([rng.normal(0, s, 60) for s in (0.01, 0.08, 0.01)])))
    table = weekly_table(spark, {"A": closes.tolist(), "M": [1.0] * 7})
    rows = risk.volatility_regimes(table, securities(spark, ["M", "A"])).orderBy("regime").collect()
    assert [r.regime for r in rows] == [1, 2, 3] and sum(r.n_weeks for r in rows) == 179
    assert all(abs(r.n_weeks - 60) <= 4 for r in rows) and rows[1].volatility > 4 * rows[0].volatility
    assert [r.first_week for r in rows[1:]] == [r.last_week + dt.timedelta(7) for r in rows[:-1]]
