"""Folds, closed-form fits, metrics, and a differential check of the fold solver."""

import datetime as dt

import numpy as np
import pytest

from weekcast.operators.estimators import StandardizedRidge
from weekcast.operators.folds import assign_folds, cutoff_rows, number_rows
from weekcast.operators.models import correlations, fit_folds, model_spec, regression_metrics, standardization


def rows_df(spark, xs, ys, key="a", extra=None):
    data = []
    for i, (x, y) in enumerate(zip(xs, ys)):
        feats = list(x) if isinstance(x, (list, tuple)) else [x]
        data.append((key, dt.date(2020, 1, 6) + dt.timedelta(days=7 * i), *[float(v) for v in feats], float(y)))
    p = len(data[0]) - 3
    names = [f"x{j}" for j in range(p)]
    schema = "key string, week date, " + ", ".join(f"{n} double" for n in names) + ", y double"
    return spark.createDataFrame(data, schema), names


def test_fold_layout(spark):
    df, _ = rows_df(spark, range(11), range(11))
    numbered = number_rows(df, ["key"], "week")
    got = {(r.fold, r.role): sorted(x.row for x in assign_folds(numbered, ["key"], "week", 4, 3).collect()
                                    if (x.fold, x.role) == (r.fold, r.role))
           for r in assign_folds(numbered, ["key"], "week", 4, 3).collect()}
    assert got == {(0, "train"): [0, 1, 2, 3], (0, "test"): [4, 5, 6],
                   (1, "train"): [3, 4, 5, 6], (1, "test"): [7, 8, 9]}
    exp = assign_folds(numbered, ["key"], "week", 4, 3, expanding=True)
    assert sorted(r.row for r in exp.collect() if r.fold == 1 and r.role == "train") == list(range(7))
    assert [r.cutoff_week for r in cutoff_rows(numbered, ["key"], "week", 4, 3).collect()] == \
        [dt.date(2020, 1, 6) + dt.timedelta(days=21)]


def test_too_short_has_no_folds(spark):
    df, _ = rows_df(spark, range(6), range(6))
    numbered = number_rows(df, ["key"], "week")
    assert assign_folds(numbered, ["key"], "week", 4, 3).count() == 0
    assert cutoff_rows(numbered, ["key"], "week", 4, 3).count() == 0


@pytest.mark.parametrize("kind,alpha,expected", [("linear", None, 2.236068), ("ridge", 4.0, 1.118034),
                                                 ("lasso", 1.0, 1.236068)])
def test_one_feature_closed_forms(spark, kind, alpha, expected):
    df, names = rows_df(spark, [1, 2, 3, 4], [2, 4, 6, 8])
    # The final fit covers keys with at least one fold, so window and horizon must fit in four rows.
    fit = fit_folds(df, ["key"], "week", names, "y", [model_spec(kind, alpha)], 3, 1, folds="none",
                    final=True).collect()[0]
    assert fit.intercept == pytest.approx(5.0)
    assert fit.coef[0] == pytest.approx(expected, abs=1e-6)
    assert fit.mean[0] == pytest.approx(2.5)
    assert fit.scale[0] == pytest.approx(np.sqrt(1.25))


def test_model_type_is_case_insensitive_and_checked():
    assert model_spec("RIDGE", 20)["model"] == "ridge"
    with pytest.raises(ValueError):
        model_spec("forest")


def test_metrics_and_zero_baseline(spark):
    df = spark.createDataFrame([("a", 1.0, 1.0), ("a", 2.0, 2.0), ("a", 3.0, 4.0)], "key string, y double, pred double")
    m = regression_metrics(df, ["key"]).collect()[0]
    assert (m.r2_oos, m.rmse_oos, m.n_oos) == (pytest.approx(0.5), pytest.approx(0.57735, abs=1e-6), 3)
    z = regression_metrics(df.selectExpr("key", "y", "0.0 AS pred"), ["key"]).collect()[0]
    assert (z.r2_oos, z.rmse_oos) == (pytest.approx(-6.0), pytest.approx(2.160247, abs=1e-6))


def test_constant_feature_gets_scale_one_and_zero_coefficient(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=12)
    xs = [(v, 3.0) for v in x]
    df, names = rows_df(spark, xs, 2 * x + 1)
    fits = fit_folds(df, ["key"], "week", names, "y", [model_spec("ridge", 1.0)], 8, 4)
    std = {r.feature: r for r in standardization(fits, ["key"], names).collect()}
    assert std["x1"].scale == 1.0 and std["x1"].mean == pytest.approx(3.0)
    assert fits.collect()[0].coef[1] == 0.0


def test_an_outlier_outside_the_fold_does_not_blur_its_statistics(spark):
    rng = np.random.default_rng(5)
    X, y = rng.normal(size=(24, 2)), rng.normal(size=24)
    X[0, 0] = 1e9
    df, names = rows_df(spark, [tuple(r) for r in X], y)
    fit = fit_folds(df, ["key"], "week", names, "y", [model_spec("ridge", 2.0)], 12, 4, folds="last").collect()[0]
    rows = slice(8, 20)
    assert fit.fold == 2
    np.testing.assert_allclose(fit.scale, X[rows].std(0), rtol=1e-12)
    np.testing.assert_allclose(fit.coef, _brute_force(X[rows], y[rows], "ridge", 2.0), rtol=1e-9)


def test_correlations_match_numpy_and_skip_constant_columns(spark):
    X = np.random.default_rng(6).normal(size=(30, 3))
    X[:, 1] = 0.1
    df, names = rows_df(spark, [tuple(r) for r in X], X[:, 0])
    got = {(r.feature_a, r.feature_b): r.abs_corr for r in correlations(df, ["key"], names).collect()}
    assert got[("x0", "x1")] is None and got[("x1", "x2")] is None
    assert got[("x0", "x2")] == pytest.approx(abs(np.corrcoef(X[:, 0], X[:, 2])[0, 1]))


def _brute_force(X, y, kind, alpha):
    mean, std = X.mean(0), X.std(0)
    scale = np.where(std > 0, std, 1.0)
    Z = (X - mean) / scale
    yc = y - y.mean()
    if kind == "linear":
        return np.linalg.lstsq(Z, yc, rcond=None)[0]
    if kind == "ridge":
        return np.linalg.solve(Z.T @ Z + alpha * np.eye(Z.shape[1]), Z.T @ yc)
    b = np.zeros(Z.shape[1])
    m = len(y)
    for _ in range(20000):
        old = b.copy()
        for j in range(len(b)):
            r = yc - Z @ b + Z[:, j] * b[j]
            rho = Z[:, j] @ r / m
            b[j] = np.sign(rho) * max(abs(rho) - alpha, 0) / (Z[:, j] @ Z[:, j] / m)
        if np.max(np.abs(b - old)) < 1e-14:
            break
    return b


@pytest.mark.parametrize("kind,alpha", [("linear", None), ("ridge", 20.0), ("lasso", 0.002)])
@pytest.mark.parametrize("expanding", [False, True])
def test_many_feature_fits_match_brute_force(spark, kind, alpha, expanding):
    rng = np.random.default_rng(7)
    n, p, T, H = 40, 6, 16, 4
    X = rng.normal(size=(n, p)) * np.array([1, 100, 1e-4, 5, 1, 0.1]) + np.array([0, 5000, 0, 3, -2, 0])
    X[:, 4] = np.cumsum(rng.normal(size=n))          # a trending level
    y = X @ rng.normal(size=p) * 0.01 + rng.normal(size=n) * 0.05
    df, names = rows_df(spark, [tuple(r) for r in X], y)
    fits = {r.fold: r for r in fit_folds(df, ["key"], "week", names, "y", [model_spec(kind, alpha)], T, H,
                                         expanding=expanding).collect()}
    K = (n - T) // H
    assert sorted(fits) == list(range(K))
    for k in range(K):
        lo = 0 if expanding else k * H
        rows = slice(lo, T + k * H)
        expected = _brute_force(X[rows], y[rows], kind, alpha)
        got = np.array(fits[k].coef)
        np.testing.assert_allclose(got, expected, rtol=1e-6, atol=1e-9)
        assert fits[k].intercept == pytest.approx(y[rows].mean())
        np.testing.assert_allclose(fits[k].mean, X[rows].mean(0), rtol=1e-9, atol=1e-9)
        if kind == "lasso":
            assert np.all((got == 0) == (np.abs(expected) < 1e-12))


def test_numpy_estimator_matches_fold_ridge(spark):
    rng = np.random.default_rng(3)
    X = rng.normal(size=(30, 3))
    y = X @ np.array([0.5, -1.0, 0.2]) + rng.normal(size=30) * 0.1
    df, names = rows_df(spark, [tuple(r) for r in X], y)
    fit = fit_folds(df, ["key"], "week", names, "y", [model_spec("ridge", 5.0)], 12, 4).filter("fold = 0").collect()[0]
    est = StandardizedRidge(5.0).fit(X[:12], y[:12])
    np.testing.assert_allclose(fit.coef, est.coef_, rtol=1e-9)
    assert fit.intercept == pytest.approx(est.intercept_)
