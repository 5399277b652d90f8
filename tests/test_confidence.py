"""Chosen penalties, ranges, skill and clusters against refits, plain loops and long simulations."""

import datetime as dt
import itertools
import math

import numpy as np
import pandas as pd
import pytest

from weekcast.operators.penalties import choose_penalty, fit_chosen_penalties
from weekcast.plans import confidence
from weekcast.plans import training as TR
from weekcast.sources.stages import StageStore

MONDAY = dt.date(2020, 1, 6)
PENALTIES = [0.1, 1.0, 5.0, 20.0, 100.0]


def test_leave_one_out_error_equals_refitting_without_each_row():
    rng = np.random.default_rng(0)
    for case in range(20):
        X = rng.normal(size=(30, 5))
        X[:, 4] = X[:, 3] if case % 2 else 0.0
        Z = X - X.mean(axis=0)
        y = Z @ rng.normal(size=5) * rng.choice([0.0, 1.0]) + rng.normal(size=30)
        y -= y.mean()
        errors = []
        for penalty in PENALTIES:
            left = []
            for i in range(30):
                A = np.column_stack([np.ones(29), np.delete(Z, i, 0)])
                b = np.linalg.solve(A.T @ A + penalty * np.diag([0, 1, 1, 1, 1, 1]), A.T @ np.delete(y, i))
                left.append(y[i] - b[0] - Z[i] @ b[1:])
            errors.append(np.sqrt(np.mean(np.square(left))))
        penalty, error, coef = choose_penalty(Z, y, PENALTIES[::-1])
        assert (penalty, error) == (PENALTIES[int(np.argmin(errors))], pytest.approx(min(errors)))
        np.testing.assert_allclose(coef, np.linalg.solve(Z.T @ Z + penalty * np.eye(5), Z.T @ y), atol=1e-10)


@pytest.fixture(scope="module")
def features(spark):
    rng, rows = np.random.default_rng(1), []
    for asset in range(3):
        for i in range(240 + 4 * asset):
            x = rng.normal(size=len(TR.MODEL_FEATURES))
            rows.append((asset, MONDAY + dt.timedelta(7 * i), *x.tolist(), float(x[0] / 9 + x[17] / 5 + rng.normal())))
    frame = pd.DataFrame(rows, columns=["security_id", "week", *TR.MODEL_FEATURES, TR.TARGET])
    return spark.createDataFrame(frame).cache()


def test_test_rows_do_not_change_the_penalty(spark, features, tmp_path):
    store = StageStore(spark, str(tmp_path))
    rows = confidence.nested_penalty_choice(features, store).orderBy("security_id", "fold").toPandas()
    assert len(rows) == 3 + 4 + 5 and store.read("run_metrics", fmt="json").count() == 3
    last = features.toPandas().sort_values(["security_id", "week"])
    last.loc[last.groupby("security_id").tail(4).index, TR.TARGET] = 99.0
    again = confidence.nested_penalty_choice(spark.createDataFrame(last), store).orderBy("security_id", "fold").toPandas()
    pd.testing.assert_frame_equal(again[["alpha", "loo_rmse"]], rows[["alpha", "loo_rmse"]])
    only = confidence.nested_penalty_choice(features, store, [20.0]).orderBy("security_id", "fold").toPandas()
    usual = TR.fold_diagnostics(features).orderBy("security_id", "fold").toPandas()
    np.testing.assert_allclose(only.rmse_oos, usual.rmse_oos, rtol=1e-9)
    assert fit_chosen_penalties(features.limit(9), ["security_id"], "week", TR.MODEL_FEATURES, TR.TARGET, [1.0]).count() == 0


def test_ranges_come_from_earlier_folds_alone(spark):
    rng = np.random.default_rng(2)
    tested = [(1, MONDAY + dt.timedelta(7 * i), i // 4, float(y), 0.0) for i, y in enumerate(rng.normal(size=400))]
    few = [(2, MONDAY + dt.timedelta(7 * i), i // 4, float(i + 1), 0.0) for i in range(9)]
    upcoming = [(1, dt.date(2030, 1, 7), 0.5), (2, dt.date(2030, 1, 7), 1.0)]
    ranges = confidence.forecast_intervals(spark.createDataFrame(tested + few, "security_id long, week date, fold int, y double, pred double"),
                                           spark.createDataFrame(upcoming, "security_id long, week date, pred double")).cache()
    rows = {(r.security_id, r.kind, r.week): r for r in ranges.collect()}
    for _, week, fold, y, _ in tested:
        errors, row = sorted(abs(t[3]) for t in tested if t[2] < fold), rows[1, "tested", week]
        rank = -(-9 * (len(errors) + 1) // 10)
        assert row.high == -row.low == errors[rank - 1] if rank <= len(errors) else row.high is row.low is None
        assert row.y == y
    assert (rows[2, "next", dt.date(2030, 1, 7)].low, rows[2, "next", dt.date(2030, 1, 7)].high) == (-8.0, 10.0)
    assert rows[2, "tested", few[8][1]].low is None and rows[1, "next", dt.date(2030, 1, 7)].y is None
    report = confidence.interval_coverage(ranges).collect()
    assert [r.security_id for r in report] == [1] and 0.85 < report[0].coverage < 0.95


def test_range_of_skill_equals_plain_redraws(spark):
    rng = np.random.default_rng(3)
    y = rng.normal(size=90) + 0.2
    pred = y / 3 + rng.normal(size=90) / 2
    rows = [(7, MONDAY + dt.timedelta(7 * i), float(a), float(b)) for i, (a, b) in enumerate(zip(y, pred, strict=True))]
    rows += [(8, *r[1:]) for r in rows[:31]] + [(9, MONDAY + dt.timedelta(7 * i), 1.0, 0.5) for i in range(40)]
    table = spark.createDataFrame(rows, "security_id long, week date, y double, pred double")
    got = {r.security_id: r for r in confidence.skill_confidence(table).collect()}
    gains = []
    for _ in range(20_000):
        at = np.concatenate([np.arange(s, s + 8) for s in rng.integers(0, 83, 12)])[:90]
        gains.append((np.mean(y[at]**2) - np.mean((y[at] - pred[at])**2)) / np.var(y[at]))
    low, high = np.percentile(gains, [5, 95])
    assert got[7].gain == pytest.approx((np.mean(y**2) - np.mean((y - pred)**2)) / np.var(y)) and got[7].n_oos == 90
    assert abs(got[7].low - low) < 0.05 * (high - low) and abs(got[7].high - high) < 0.05 * (high - low)
    assert got[8].gain is not None and got[8].low is None and got[9].gain is got[9].high is None
    assert got[7] in confidence.skill_confidence(table.orderBy("y").repartition(5)).collect()


def test_leaving_out_inputs(features):
    rows = confidence.feature_group_value(features).toPandas().set_index(["security_id", "left_out"])
    usual = TR.walk_forward_metrics(features).toPandas().set_index("security_id")
    for asset, metrics in usual.iterrows():
        assert rows.loc[asset, "none"].rmse_oos == pytest.approx(metrics.rmse_oos)
        assert len(rows.loc[asset]) == 6 and rows.loc[asset].n_oos.nunique() == 1
    assert sorted(c for g in confidence.FEATURE_GROUPS.values() for c in g) == sorted(TR.MODEL_FEATURES)
    with pytest.raises(ValueError, match="weather"):
        confidence.feature_group_value(features, {"sky": ["weather"]})


def test_clusters_equal_merging_by_hand(spark):
    rng, names = np.random.default_rng(4), [f"f{i}" for i in range(8)]
    rows, want = [], {}
    for asset in range(12):
        close = np.round(rng.uniform(size=(8, 8)), 1)  # one digit, so that many distances are equal
        pairs = {(a, b): float(close[a, b]) if rng.random() > 0.1 else None for a, b in itertools.combinations(range(8), 2)}
        rows += [(asset, names[a], names[b], c) for (a, b), c in pairs.items()]
        gap = lambda a, b, p=pairs: 1 - (p[min(a, b), max(a, b)] or 0)
        groups = [[i] for i in range(8)]
        while len(groups) > 1:
            mean = {(a[0], b[0]): math.fsum(gap(i, j) for i in a for j in b) / len(a) / len(b)
                    for a, b in itertools.combinations(sorted(groups), 2)}
            least = min(round(m, 9) for m in mean.values())
            if least > 0.5:
                break
            first = min(pair for pair, m in mean.items() if round(m, 9) == least)
            joined = sorted(i for g in groups if g[0] in first for i in g)
            groups = sorted([g for g in groups if g[0] not in first] + [joined])
        for number, group in enumerate(groups, 1):
            keep = min(group, key=lambda i: (round(math.fsum(gap(i, j) for j in group if j != i), 9), i))
            want |= {(asset, names[i]): (number, i == keep) for i in group}
    table = spark.createDataFrame(rows, "security_id long, feature_a string, feature_b string, abs_corr double")
    got = confidence.feature_clusters(table, names, limit=0.5).collect()
    assert {(r.security_id, r.feature): (r.cluster, r.keep) for r in got} == want
